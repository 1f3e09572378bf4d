"""CSV files with a header that keep nulls, empty texts and types apart, with or without a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FORMAT = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "nullValue": "",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
           "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
# What a quoted empty field reads as until it is an empty text again; no text file holds this character.
_EMPTY = "\x00"

_NUMBER = r"^([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity)$"
# Types in the order in which they are tried, with the pattern a value must match and the type that must read it.
CANDIDATES = {"BIGINT": (r"^-?(0|[1-9]\d*)$", "bigint"), "DOUBLE": (_NUMBER, "double"), "DATE": (r"^\d{4}-\d\d-\d\d$", "date"),
              "TIMESTAMP": (r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?$", "timestamp_ntz")}

# So many rows are tested against all types first; the driver holds them.
FIRST_ROWS = 100


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` with a header line per file; a null is an empty field, an empty text a quoted one.

    Fields that hold the separator, quotes or line breaks are quoted, and quotes inside them doubled.
    """
    df.write.mode("errorifexists").options(**_FORMAT, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read files of ``write_csv`` with the declared schema, or as texts without one."""
    reader = spark.read.options(**_FORMAT, emptyValue=_EMPTY, multiLine="true")
    rows = (reader.schema(schema) if schema else reader).csv(path)
    return rows.select(*[F.when(F.col(f"`{f.name}`") != _EMPTY, F.col(f"`{f.name}`")).when(F.col(f"`{f.name}`") == _EMPTY, "").alias(f.name)
                         if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in rows.schema])


def _fits(value: Column, kind: str) -> Column:
    pattern, sql_type = CANDIDATES[kind]
    return value.rlike(pattern) & value.try_cast(sql_type).isNotNull()


def column_types(texts: DataFrame) -> list[tuple[str, str, int, int]]:
    """``(name, type, values, nulls)`` per column: the first type that fits all of a column's values.

    Every value of every file counts. Whole numbers with leading zeros or beyond 64 bits are not BIGINT, a date
    without a time is not a TIMESTAMP, and a column without values is STRING. One value that doesn't fit rules a type
    out for its column, so the types ruled out by the first rows are not tested again on all the others.
    """
    first = texts.sparkSession.createDataFrame(texts.head(FIRST_ROWS), texts.schema)
    possible = {i: list(CANDIDATES) for i in range(len(texts.columns))}
    for rows in (first, texts):
        counts = rows.agg(F.count(F.lit(1)).alias("rows"), *[
            count for i, c in enumerate(texts.columns) for count in
            (F.count(F.col(f"`{c}`")).alias(f"n{i}"), *[F.count_if(_fits(F.col(f"`{c}`"), kind)).alias(f"n{i}_{kind}") for kind in possible[i]])]).head()
        possible = {i: [kind for kind in kinds if counts[f"n{i}_{kind}"] == counts[f"n{i}"]] for i, kinds in possible.items()}
    out = []
    for i, c in enumerate(texts.columns):
        n = counts[f"n{i}"]
        out.append((c, possible[i][0] if n and possible[i] else "STRING", n, counts["rows"] - n))
    return out


def typed(texts: DataFrame, types: list[tuple[str, str, int, int]]) -> DataFrame:
    """The columns of ``texts`` cast to the types found for them."""
    cast = {kind: sql_type for kind, (_, sql_type) in CANDIDATES.items()} | {"STRING": "string"}
    return texts.select(*[F.col(f"`{name}`").cast(cast[kind]).alias(name) for name, kind, _, _ in types])
