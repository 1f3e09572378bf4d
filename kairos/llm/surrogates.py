"""Replacement of personal data and secrets by keyed surrogates.

Every detected entity is mapped to a made-up value of the same kind, format, script and, for names,
gender. The mapping depends on a secret key and the entity alone, so an entity gets the same surrogate
wherever and in whichever format it occurs. A collision check over all entities of the corpus keeps
different entities apart and keeps surrogates from being some other entity's real value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kairos.llm.common import materialise, row_identity, small_enough

# Titles before a name, by the gender they state; the empty entry states none.
TITLES = {"m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "г-н"),
          "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "г-жа"),
          "": ("Dr", "Prof")}
# Given names by gender and script.
GIVEN = {("m", "latin"): "Adam Boris Carl David Emil Felix Hugo Ivan Jonas Karl Leon Marco Noel Oscar Paul Rafael",
         ("f", "latin"): "Ada Bella Clara Dora Elena Flora Greta Hanna Irene Julia Klara Laura Maria Nora Olga Paula",
         ("m", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Олег Павел Роман Семён Тимур Юрий",
         ("f", "cyrillic"): "Алла Белла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лариса Мария Нина Ольга Полина Юлия"}
# Syllables of invented family names, one for each hexadecimal digit.
SYLLABLES = {"latin": "ba co da fe gi ho ka li mo na pe ri so ta vu we",
             "cyrillic": "ба во га де жи зо ка ли мо на пе ри со та фу ше"}

_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
KINDS = {
    "email": r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}|(?<![\d(-])\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\d-])",
    "number": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "key": r"(?<![\p{L}\p{N}])(?:AKIA|ghp_|sk-|pk-)[A-Za-z0-9_-]{16,}",
    "secret": r"(?<![\p{L}\p{N}])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,64}(?![\p{L}\p{N}])",
    "card": r"(?<![\d.])\d(?:[ -]?\d){12,18}(?!\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)",
    "name": rf"(?<!\p{{L}})(?:{_TITLE})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ENTITY = "|".join(f"(?:{pattern})" for pattern in KINDS.values())
ATTEMPTS = 20


def _kind(surface: Column) -> Column:
    return reduce(lambda rest, k: F.when(surface.rlike(f"^(?:{KINDS[k]})$"), k).otherwise(rest),
                  reversed(list(KINDS)), F.lit("name"))


def _bare_name(surface: Column) -> Column:
    return F.regexp_replace(surface, rf"^(?:{_TITLE})\.? ", "")


def _canonical(kind: Column, surface: Column) -> Column:
    """What all formats of one entity have in common."""
    return (F.when(kind.isin("phone", "card", "number"), F.regexp_replace(surface, r"\D", ""))
            .when(kind == "name", F.lower(_bare_name(surface))).otherwise(F.lower(surface)))


def _letters(value: Column, stream: Column, keep: Column) -> Column:
    """Replace letters and digits after the first ``keep`` characters by others of the same class."""
    def swap(char: Column, i: Column) -> Column:
        digit = F.conv(F.substring(stream, (i % 60) + 1, F.lit(3)), 16, 10).cast("int")
        pick = lambda alphabet: F.substring(F.lit(alphabet), digit % len(alphabet) + 1, F.lit(1))
        return (F.when(i < keep, char).when(char.rlike(r"\d"), pick("0123456789"))
                .when(char.rlike(r"\p{IsCyrillic}"), pick("абвгдежзиклмнопрстуфхцчшэюя"))
                .when(char.rlike(r"\p{L}"), pick("abcdefghijklmnopqrstuvwxyz")).otherwise(char))
    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _name(value: Column, gender: Column, stream: Column) -> Column:
    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    digits = F.transform(F.split(F.substring(stream, 1, 6), ""), lambda c: F.conv(c, 16, 10).cast("int"))
    pick = lambda words, at: F.get(F.split(F.lit(words), " "), at)
    given = reduce(lambda rest, k: F.when((gender == k[0]) & (script == k[1]), pick(GIVEN[k], F.get(digits, F.lit(5))))
                   .otherwise(rest), GIVEN, F.when(script == "cyrillic", "Саша").otherwise("Robin"))
    family = F.when(script == "cyrillic", F.array_join(F.transform(digits, lambda d: pick(SYLLABLES["cyrillic"], d)), "")
                    ).otherwise(F.array_join(F.transform(digits, lambda d: pick(SYLLABLES["latin"], d)), ""))
    return F.when(value.contains(" "), F.concat(given, F.lit(" "), F.initcap(family))).otherwise(F.initcap(family))


def _propose(key: str, attempt: int) -> Column:
    kind, value = F.col("kind"), F.col("value")
    stream = F.sha2(F.concat_ws("\u0001", F.lit(key), kind, value, F.lit(str(attempt))), 256)
    octet = lambda i: (F.conv(F.substring(stream, 4 * i + 1, 4), 16, 10).cast("int") % 223 + 1).cast("string")
    mail_end = F.regexp_extract(value, r"\.[^.]*$", 0)
    mail = F.concat(_letters(F.expr("left(value, length(value) - length(regexp_extract(value, '[.][^.]*$', 0)))"),
                             stream, F.lit(0)), mail_end)
    more = F.concat(stream, F.sha2(stream, 256))
    return (F.when(kind == "email", mail)
            .when(kind == "secret", F.substring(more, F.lit(1), F.length(value)))
            .when(kind == "address", F.concat_ws(".", *[octet(i) for i in range(4)]))
            .when(kind == "name", _name(value, F.col("gender"), stream))
            .when(kind == "key", _letters(value, stream, F.lit(4)))
            .otherwise(_letters(value, stream, F.lit(1))))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """One distinct surrogate for each ``(kind, value)``; never the real value of any entity.

    Proposals that two entities share go to the smaller value; the others propose again.
    """
    real = entities.select("kind", F.col("value").alias("real")).distinct()
    pending, done = entities, None
    for attempt in range(ATTEMPTS):
        proposed = pending.withColumn("surrogate", _propose(key, attempt)).withColumn("plain", F.lower("surrogate"))
        free = proposed.join(real.select("kind", F.col("real").alias("plain")), ["kind", "plain"], "left_anti")
        if done is not None:
            free = free.join(done.select("kind", "plain"), ["kind", "plain"], "left_anti")
        won = materialise(free.groupBy("kind", "plain").agg(F.min(F.struct("value", "gender", "surrogate")).alias("w"))
                          .select("kind", "plain", "w.*"), "surrogates")
        done = won if done is None else done.unionByName(won)
        pending = materialise(pending.join(won, ["kind", "value"], "left_anti"), "open-entities")
        if pending.isEmpty():
            return done.select("kind", "value", "surrogate")
    raise RuntimeError("too many entities for the space of surrogates")


def _in_format(kind: Column, surface: Column, surrogate: Column) -> Column:
    """The surrogate in the format of one mention: its separators, title and capitals."""
    start = F.struct(F.lit("").alias("out"), surrogate.alias("rest"))
    filled = F.aggregate(F.split(surface, ""), start, lambda acc, c: F.when(
        c.rlike(r"\d"), F.struct(F.concat(acc["out"], F.substring(acc["rest"], 1, 1)).alias("out"),
                                 F.substring(acc["rest"], 2, 1000).alias("rest"))
    ).otherwise(F.struct(F.concat(acc["out"], c).alias("out"), acc["rest"].alias("rest"))))["out"]
    title = F.regexp_extract(surface, rf"^(?:{_TITLE})\.? ", 0)
    return (F.when(kind.isin("phone", "card", "number"), filled).when(kind == "name", F.concat(title, surrogate))
            .when(surface == F.upper(surface), F.when(kind.isin("email", "key", "secret"), F.upper(surrogate)).otherwise(surrogate))
            .otherwise(surrogate))


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every detected entity in ``text`` replaced, plus the number of replacements.

    Detected are e-mail and IP addresses, phone, card and social security numbers, access keys, long
    hexadecimal secrets, and names after a title. All rows and columns stay; null and empty texts are unchanged; repeated rows get the
    same result. The count is the last column, ``n_replaced``, in place of any such column of the input.
    """
    docs = docs.drop("n_replaced")
    who = row_identity(F.col("doc_id"), F.col("text"))
    found = docs.select(who.alias("who"), F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0)))
                        .alias("pos", "surface"))
    gender = reduce(lambda rest, g: F.when(F.col("surface").rlike(rf"^(?:{'|'.join(TITLES[g])})\.? "), g)
                    .otherwise(rest), ("m", "f"), F.lit(""))
    mentions = materialise(found.withColumn("kind", _kind(F.col("surface"))).withColumn(
        "value", _canonical(F.col("kind"), F.col("surface"))).withColumn(
        "gender", F.when(F.col("kind") == "name", gender).otherwise("")), "mentions")
    entities = materialise(mentions.groupBy("kind", "value").agg(F.max("gender").alias("gender")), "entities")
    surrogates = assign_surrogates(entities, key)
    surrogates = F.broadcast(surrogates) if small_enough(surrogates, 150) else surrogates
    changes = materialise(
        mentions.join(surrogates, ["kind", "value"]).select(F.col("who").alias("key"), F.struct("pos", _in_format(
            F.col("kind"), F.col("surface"), F.col("surrogate")).alias("new")).alias("change"))
        .groupBy("key").agg(F.array_sort(F.collect_set("change")).alias("changes")), "replacements")
    changes = F.broadcast(changes) if small_enough(changes, 200) else changes
    rows = docs.select(F.struct("*").alias("doc"), who.alias("who")).join(changes, F.col("who") == F.col("key"), "left")
    rebuilt = F.array_join(F.flatten(F.zip_with(
        F.split("doc.text", ENTITY, -1), "changes",
        lambda part, change: F.array(part, F.coalesce(change["new"], F.lit(""))))), "")
    text = F.when(F.col("changes").isNull(), F.col("doc.text")).otherwise(rebuilt)
    return rows.select(F.col("doc").withField("text", text).alias("doc"),
                       F.coalesce(F.size("changes"), F.lit(0)).alias("n")).select(
        "doc.*", F.when(F.col("n") > 0, F.col("n")).otherwise(0).alias("n_replaced"))
