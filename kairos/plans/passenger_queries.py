"""Passenger manifest: titles, imputation, encoding, scaling, splits and profiles.

Statistics are always learnt from the labelled rows (``survived`` not null)
and applied to every row, as a fitted preprocessing step would be. Fitted
statistics are a handful of scalars per column, so they are brought to the
driver and applied as literals, like MLlib's own scalers and imputers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kairos.functions import passengers as PF
from kairos.operators import profile as PR
from kairos.operators.ranking import group_sizes, rank_in_groups
from kairos.session import scratch_path
from kairos.sources.csv_files import read_csv, write_csv
from kairos.sources.tables import SCHEMAS, read_table

SEED = 42
SCALE_COLS = ["pclass", "age", "sibsp", "parch", "fare"]
FEATURES = ["pclass", "sex", "age", "sibsp", "parch", "fare", "title_code",
            "embarked_C", "embarked_Q", "embarked_S"]


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "passengers")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col("survived").isNotNull())


def with_titles(df: DataFrame) -> DataFrame:
    title = PF.extract_title(F.col("name"))
    group = PF.title_group(title)
    return (df.withColumn("title", title).withColumn("title_group", group)
            .withColumn("title_code", PF.map_values(group, PF.TITLE_CODES).cast("int")))


def passenger_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of each passenger, its group and ordinal code."""
    return with_titles(load_passengers(spark, data_dir)).select(
        "passenger_id", "title", "title_group", "title_code")


_TITLE_SQL = """CASE WHEN strpos(name, ', ') > 0
      AND strpos(substr(name, strpos(name, ', ') + 2), '. ') > 0
     THEN substr(substr(name, strpos(name, ', ') + 2), 1,
                 strpos(substr(name, strpos(name, ', ') + 2), '. ') - 1) END"""

PASSENGER_TITLES_SQL = f"""
WITH t AS (SELECT passenger_id, {_TITLE_SQL} AS title FROM passengers),
g AS (SELECT *, CASE WHEN title IN ('Dr', 'Rev', 'Mlle', 'Major', 'Col', 'the Countess', 'Capt', 'Ms',
                     'Sir', 'Lady', 'Mme', 'Don', 'Jonkheer', 'Dona') THEN 'Others' ELSE title END AS title_group
      FROM t)
SELECT passenger_id, title, title_group,
       CASE title_group WHEN 'Master' THEN 0 WHEN 'Miss' THEN 1 WHEN 'Mr' THEN 2 WHEN 'Mrs' THEN 3
                        WHEN 'Others' THEN 4 END::INTEGER AS title_code
FROM g
"""


def exact_median(df: DataFrame, col: str):
    """The exact median of ``col`` over all rows (a driver-side scalar), computed by distributed ranks."""
    row = PR.exact_quantiles(df, col, [], [0.5], ["m"]).first()
    return row["m"] if row else None


def _train_stats(df: DataFrame) -> dict:
    train = labelled(df)
    stats = train.agg(F.avg("age").alias("age_mean"), F.avg("fare").alias("fare_mean")).first().asDict()
    stats["age_median"] = exact_median(train, "age")
    stats["fare_median"] = exact_median(train, "fare")
    stats["embarked_mode"] = PR.lowest_mode(train, "embarked")
    return stats


def impute_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing age and fare from the labelled mean or median; embarked from the lowest mode."""
    df = load_passengers(spark, data_dir)
    s = _train_stats(df)
    emb = F.coalesce(F.col("embarked"), F.lit(s["embarked_mode"]))
    strategies = F.array(
        F.struct(F.lit("mean").alias("strategy"), F.lit(s["age_mean"]).cast("double").alias("a"),
                 F.lit(s["fare_mean"]).cast("double").alias("f")),
        F.struct(F.lit("median").alias("strategy"), F.lit(s["age_median"]).cast("double").alias("a"),
                 F.lit(s["fare_median"]).cast("double").alias("f")))
    return (df.select("passenger_id", "age", "fare", emb.alias("embarked"),
                      F.explode(strategies).alias("_s"))
            .select("passenger_id", "_s.strategy", F.coalesce("age", "_s.a").alias("age"),
                    F.coalesce("fare", "_s.f").alias("fare"), "embarked"))


_MODE_SQL = """(SELECT embarked FROM passengers WHERE survived IS NOT NULL AND embarked IS NOT NULL
  GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1)"""

IMPUTE_PASSENGERS_SQL = f"""
WITH s AS (SELECT avg(age) am, median(age) amed, avg(fare) fm, median(fare) fmed
           FROM passengers WHERE survived IS NOT NULL)
SELECT passenger_id, 'mean' AS strategy, coalesce(age, am) AS age, coalesce(fare, fm) AS fare,
       coalesce(embarked, {_MODE_SQL}) AS embarked FROM passengers, s
UNION ALL
SELECT passenger_id, 'median', coalesce(age, amed), coalesce(fare, fmed),
       coalesce(embarked, {_MODE_SQL}) FROM passengers, s
"""


def _embarked_vocabulary(filled: DataFrame) -> list[str]:
    """Sorted distinct ports; a small, bounded vocabulary fitted once."""
    return sorted(r[0] for r in filled.select("embarked").distinct().collect() if r[0] is not None)


def one_hot_embarked(df: DataFrame, mode, vocab: list[str] | None = None):
    filled = df.withColumn("embarked", F.coalesce(F.col("embarked"), F.lit(mode)))
    vocab = vocab if vocab is not None else _embarked_vocabulary(filled)
    cols = {f"embarked_{v}": (F.col("embarked") == F.lit(v)).cast("int") for v in vocab}
    return filled, cols, vocab


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 0/1 column per port of embarkation after filling with the labelled mode."""
    df = load_passengers(spark, data_dir)
    mode = PR.lowest_mode(labelled(df), "embarked")
    filled, cols, _ = one_hot_embarked(df, mode)
    return filled.select("passenger_id", *[c.alias(name) for name, c in cols.items()])


ONE_HOT_ENCODE_SQL = f"""
WITH f AS (SELECT passenger_id, coalesce(embarked, {_MODE_SQL}) AS e FROM passengers)
SELECT passenger_id, (e = 'C')::INTEGER AS embarked_C, (e = 'Q')::INTEGER AS embarked_Q,
       (e = 'S')::INTEGER AS embarked_S FROM f
"""


def scaling_stats(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Mean and population std (0 counted as 1) of each column over non-null values."""
    row = train.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                    *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = row[f"m_{c}"], row[f"s_{c}"]
        out[c] = (m if m is not None else 0.0, s if s else 1.0)
    return out


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores with the labelled rows' mean and population std."""
    df = load_passengers(spark, data_dir)
    st = scaling_stats(labelled(df), SCALE_COLS)
    return df.select("passenger_id", *[((F.col(c).cast("double") - st[c][0]) / st[c][1]).alias(c)
                                       for c in SCALE_COLS])


STANDARD_SCALE_SQL = """
WITH s AS (SELECT avg(pclass) mp, stddev_pop(pclass) sp, avg(age) ma, stddev_pop(age) sa,
                  avg(sibsp) ms, stddev_pop(sibsp) ss, avg(parch) mr, stddev_pop(parch) sr,
                  avg(fare) mf, stddev_pop(fare) sf FROM passengers WHERE survived IS NOT NULL)
SELECT passenger_id,
       (pclass - mp) / CASE WHEN coalesce(sp, 0) = 0 THEN 1 ELSE sp END AS pclass,
       (age - ma) / CASE WHEN coalesce(sa, 0) = 0 THEN 1 ELSE sa END AS age,
       (sibsp - ms) / CASE WHEN coalesce(ss, 0) = 0 THEN 1 ELSE ss END AS sibsp,
       (parch - mr) / CASE WHEN coalesce(sr, 0) = 0 THEN 1 ELSE sr END AS parch,
       (fare - mf) / CASE WHEN coalesce(sf, 0) = 0 THEN 1 ELSE sf END AS fare
FROM passengers, s
"""


def feature_frame(df: DataFrame, train: DataFrame | None = None) -> DataFrame:
    """Model-ready columns: imputed, encoded, with ``features`` (10 doubles) and ``label``.

    Statistics (class median age, median fare, lowest mode of embarked)
    come from ``train``, by default the labelled rows of ``df``.
    """
    train = labelled(df) if train is None else train
    class_age = PR.exact_quantiles(train, "age", ["pclass"], [0.5], ["_class_age"])
    fare_median = exact_median(train, "fare")
    mode = PR.lowest_mode(train, "embarked")
    # One row per class is sent to every task; a shuffle by class would put half of all rows into one.
    titled = with_titles(df).join(F.broadcast(class_age), "pclass", "left")
    filled, emb_cols, _ = one_hot_embarked(titled, mode, ["C", "Q", "S"])
    parts = {
        "pclass": F.col("pclass").cast("double"),
        "sex": PF.map_values(F.col("sex"), PF.SEX_CODES).cast("double"),
        "age": F.coalesce(F.col("age"), F.col("_class_age")),
        "sibsp": F.col("sibsp").cast("double"),
        "parch": F.col("parch").cast("double"),
        "fare": F.coalesce(F.col("fare"), F.lit(fare_median)).cast("double"),
        "title_code": F.coalesce(F.col("title_code"), F.lit(4)).cast("double"),
    }
    for name, c in emb_cols.items():
        parts[name] = c.cast("double")
    return filled.select("passenger_id", *[v.alias(k) for k, v in parts.items()],
                         F.array(*[v for v in parts.values()]).alias("features"),
                         F.col("survived").alias("label"))


def passenger_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imputed, encoded and assembled passenger features with the label."""
    return feature_frame(load_passengers(spark, data_dir)).select("passenger_id", "features", "label")


PASSENGER_FEATURE_TABLE_SQL = f"""
WITH tr AS (SELECT * FROM passengers WHERE survived IS NOT NULL),
ca AS (SELECT pclass, median(age) AS cage FROM tr GROUP BY pclass),
t AS (SELECT p.*, {_TITLE_SQL} AS title, ca.cage FROM passengers p LEFT JOIN ca USING (pclass)),
f AS (SELECT *, coalesce(embarked, {_MODE_SQL}) AS e,
             CASE WHEN title IN ('Dr', 'Rev', 'Mlle', 'Major', 'Col', 'the Countess', 'Capt', 'Ms', 'Sir',
                                 'Lady', 'Mme', 'Don', 'Jonkheer', 'Dona') THEN 4
                  WHEN title = 'Master' THEN 0 WHEN title = 'Miss' THEN 1 WHEN title = 'Mr' THEN 2
                  WHEN title = 'Mrs' THEN 3 ELSE 4 END AS tc
      FROM t)
SELECT passenger_id,
       [pclass::DOUBLE, CASE sex WHEN 'male' THEN 0.0 WHEN 'female' THEN 1.0 END,
        coalesce(age, cage), sibsp::DOUBLE, parch::DOUBLE,
        coalesce(fare, (SELECT median(fare) FROM tr)), tc::DOUBLE,
        (e = 'C')::DOUBLE, (e = 'Q')::DOUBLE, (e = 'S')::DOUBLE] AS features,
       survived AS label
FROM f
"""


def seeded_key(id_col: str, seed: int):
    """A pseudo-random 64-bit key that depends only on the id and the seed."""
    return F.xxhash64(F.col(id_col), F.lit(seed))


def random_side(id_col: str, test_size: float, seed: int):
    """'test' for about ``test_size`` of the ids, decided by the id and seed alone."""
    u = F.pmod(seeded_key(id_col, seed), F.lit(1_000_000)) / 1_000_000.0
    return F.when(u < test_size, "test").otherwise("train")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of labelled passengers, independent of order and partitioning."""
    return labelled(load_passengers(spark, data_dir)).select(
        "passenger_id", random_side("passenger_id", 0.2, SEED).alias("side"))


def stratified_sides(df: DataFrame, label: str, test_size: float, seed: int,
                     id_col: str = "passenger_id") -> DataFrame:
    """Adds ``side``: per class exactly round-half-even(test_size * m) rows go to 'test'.

    Rows are ranked within their class by a seeded key (the id breaks ties);
    the rank is computed with range partitioning, so a class is never
    gathered into one task.
    """
    keyed = df.withColumn("_key", seeded_key(id_col, seed))
    ranked = rank_in_groups(keyed, [label], ["_key", id_col], "_rank")
    sized = group_sizes(ranked, [label], "_m")
    k = F.bround(F.col("_m") * test_size, 0)
    return (sized.withColumn("side", F.when(F.col("_rank") <= k, "test").otherwise("train"))
            .drop("_key", "_rank", "_m"))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 75/25 split keeping the survival share equal on both sides."""
    df = labelled(load_passengers(spark, data_dir)).select("passenger_id", "survived")
    return stratified_sides(df, "survived", 0.25, SEED).select("passenger_id", "survived", "side")


def stratified_fold_ids(df: DataFrame, label: str, k: int, id_col: str = "passenger_id") -> DataFrame:
    """Adds ``fold``: per class, rows by id cut into ``k`` consecutive blocks, larger blocks first."""
    ranked = rank_in_groups(df, [label], [id_col], "_rank")
    sized = group_sizes(ranked, [label], "_m")
    r = F.col("_rank") - 1
    q = F.floor(F.col("_m") / k)
    rem = F.col("_m") - q * k
    big = rem * (q + 1)
    fold = F.when(r < big, F.floor(r / (q + 1))).otherwise(rem + F.floor((r - big) / q))
    return sized.withColumn("fold", fold.cast("int")).drop("_rank", "_m")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced, unshuffled fold numbers 0-2 for three-fold cross-validation."""
    df = labelled(load_passengers(spark, data_dir)).select("passenger_id", "survived")
    return stratified_fold_ids(df, "survived", 3).select("passenger_id", "survived", "fold")


STRATIFIED_FOLDS_SQL = """
WITH r AS (SELECT passenger_id, survived,
                  row_number() OVER (PARTITION BY survived ORDER BY passenger_id) - 1 AS r,
                  count(*) OVER (PARTITION BY survived) AS m
           FROM passengers WHERE survived IS NOT NULL),
b AS (SELECT *, m // 3 AS q, m % 3 AS rem FROM r)
SELECT passenger_id, survived,
       (CASE WHEN r < rem * (q + 1) THEN r // (q + 1) ELSE rem + (r - rem * (q + 1)) // q END)::INTEGER AS fold
FROM b
"""


def age_impute_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the exact median age of the passenger's class."""
    df = load_passengers(spark, data_dir)
    med = PR.exact_quantiles(df, "age", ["pclass"], [0.5], ["group_median"])
    return (df.join(F.broadcast(med), "pclass", "left")
            .select("passenger_id", "pclass", F.coalesce("age", "group_median").alias("age_filled"),
                    "group_median"))


AGE_IMPUTE_BY_CLASS_SQL = """
WITH m AS (SELECT pclass, median(age) AS group_median FROM passengers GROUP BY pclass)
SELECT passenger_id, pclass, coalesce(age, group_median) AS age_filled, group_median
FROM passengers LEFT JOIN m USING (pclass)
"""


def passenger_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the numeric passenger columns."""
    return PR.describe(load_passengers(spark, data_dir),
                       ["pclass", "age", "sibsp", "parch", "fare", "survived"])


PASSENGER_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, max({c})::DOUBLE AS max FROM passengers"""
    for c in ["pclass", "age", "sibsp", "parch", "fare", "survived"])


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each non-null value of sex, embarked and pclass, most frequent first."""
    return PR.value_counts(load_passengers(spark, data_dir), ["sex", "embarked", "pclass"])


CATEGORY_VALUE_COUNTS_SQL = """
WITH l AS (SELECT 'sex' AS column_name, sex AS value FROM passengers
           UNION ALL SELECT 'embarked', embarked FROM passengers
           UNION ALL SELECT 'pclass', pclass::VARCHAR FROM passengers),
c AS (SELECT column_name, value, count(*) AS count FROM l WHERE value IS NOT NULL GROUP BY ALL)
SELECT column_name, value, count,
       (row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value))::INTEGER AS rank
FROM c
"""


def embarked_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All tied most frequent ports per class, lowest first."""
    return PR.modes(load_passengers(spark, data_dir), "embarked", ["pclass"])


EMBARKED_MODES_SQL = """
WITH c AS (SELECT pclass, embarked, count(*) AS c FROM passengers WHERE embarked IS NOT NULL GROUP BY ALL),
t AS (SELECT pclass, max(c) AS top FROM c GROUP BY pclass),
m AS (SELECT c.pclass, list_sort(list(embarked)) AS modes, top
      FROM c JOIN t ON c.pclass = t.pclass AND c.c = t.top GROUP BY c.pclass, top),
g AS (SELECT DISTINCT pclass FROM passengers)
SELECT g.pclass, coalesce(m.modes, []::VARCHAR[]) AS modes, m.modes[1] AS mode,
       coalesce(m.top, 0) AS count
FROM g LEFT JOIN m USING (pclass)
"""


def fare_median_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median fare and age per class, ignoring missing values."""
    df = load_passengers(spark, data_dir)
    fare = PR.exact_quantiles(df, "fare", ["pclass"], [0.5], ["median_fare"])
    age = PR.exact_quantiles(df, "age", ["pclass"], [0.5], ["median_age"])
    return df.select("pclass").distinct().join(fare, "pclass", "left").join(age, "pclass", "left")


FARE_MEDIAN_BY_CLASS_SQL = """
SELECT pclass, median(fare) AS median_fare, median(age) AS median_age FROM passengers GROUP BY pclass
"""


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density histograms of age and fare with 5-unit bins from each minimum."""
    return PR.histogram(load_passengers(spark, data_dir), ["age", "fare"], 5.0)


MEASURE_HISTOGRAMS_SQL = """
WITH l AS (SELECT 'age' AS column_name, age AS v FROM passengers WHERE age IS NOT NULL
           UNION ALL SELECT 'fare', fare FROM passengers WHERE fare IS NOT NULL),
s AS (SELECT column_name, min(v) AS m, count(*) AS n FROM l GROUP BY column_name),
b AS (SELECT l.column_name, floor((v - m) / 5.0)::INTEGER AS bin, m, n FROM l JOIN s USING (column_name))
SELECT column_name, bin, m + bin * 5.0 AS bin_start, count(*) AS count, count(*) / (n * 5.0) AS density
FROM b GROUP BY column_name, bin, m, n
"""


def measure_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of age and fare on a 500-point grid."""
    return PR.kde(load_passengers(spark, data_dir), ["age", "fare"], 500)


MEASURE_DENSITY_CURVES_SQL = """
WITH l AS (SELECT 'age' AS column_name, age AS v FROM passengers WHERE age IS NOT NULL
           UNION ALL SELECT 'fare', fare FROM passengers WHERE fare IS NOT NULL),
s AS (SELECT column_name, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h,
             min(v) AS lo, max(v) AS hi FROM l GROUP BY column_name),
g AS (SELECT column_name, i::INTEGER AS point, lo + i * (hi - lo) / 499 AS x, n, h
      FROM s, range(0, 500) r(i))
SELECT g.column_name, g.point, g.x,
       sum(exp(-0.5 * ((g.x - l.v) / g.h) ^ 2)) / sqrt(2 * pi()) / (g.n * g.h) AS density
FROM g JOIN l USING (column_name) GROUP BY g.column_name, g.point, g.x, g.n, g.h
"""


def passenger_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passengers exported as CSV and read back with the declared schema."""
    path = os.path.join(scratch_path(spark, "passengers-csv"), "passengers")
    write_csv(load_passengers(spark, data_dir), path)
    return read_csv(spark, path, SCHEMAS["passengers"])
