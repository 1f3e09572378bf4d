"""Text expressions: Unicode normalisation, script-run tokens and route parts."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROUTE_SEPARATOR = "・"

# Code-point classes of the tokenizer, one regular-expression class per script.
SCRIPT_CLASSES = {
    "kanji": r"\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{3005}",
    "katakana": r"\x{30A1}-\x{30FA}\x{30FC}",
    "hiragana": r"\x{3041}-\x{3096}",
    "latin": r"A-Za-z\x{FF21}-\x{FF3A}\x{FF41}-\x{FF5A}",
    "digit": r"0-9\x{FF10}-\x{FF19}",
}
TOKEN_PATTERN = "|".join(f"[{cls}]+" for cls in SCRIPT_CLASSES.values())

# Words dropped from word counts.
STOP_WORDS = ["こと", "もの", "それ", "の", "これ", "ため", "ん"]
CONTENT_SCRIPTS = ["kanji", "katakana"]


@F.pandas_udf(T.StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC of each value; each distinct value of a batch is normalised once."""
    uniq = {v: unicodedata.normalize("NFKC", v) for v in s.dropna().unique()}
    out = s.map(uniq)
    return out.astype(object).where(s.notna(), None)


def normalise_route(route: Column) -> Column:
    """NFKC (half-width dot to '・', full-width blank to ' '), then surrounding blanks trimmed."""
    return F.trim(nfkc(route))


def route_origin(route: Column) -> Column:
    return F.split_part(route, F.lit(ROUTE_SEPARATOR), F.lit(1))


def route_destination(route: Column) -> Column:
    pos = F.locate(ROUTE_SEPARATOR, route)
    return F.when(pos > 0, F.substring(route, pos + 1, 1 << 30))


def tokens(text: Column) -> Column:
    """All maximal single-script runs of ``text``, in order."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def token_script(token: Column) -> Column:
    expr = F.lit(None).cast("string")
    for name, cls in reversed(list(SCRIPT_CLASSES.items())):
        expr = F.when(F.substring(token, 1, 1).rlike(f"^[{cls}]$"), F.lit(name)).otherwise(expr)
    return expr
