"""Text expressions: Unicode-aware trimming, NFC normalisation and cell parsing.

All but :func:`nfc` are JVM expressions that stay inside whole-stage codegen.
Spark has no Unicode normalisation function, so :func:`nfc` is a vectorised pandas
UDF (one Arrow batch per call), used only where names must compare in NFC form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Java regex class of Unicode white space (the White_Space property).
WS = r"\p{IsWhite_Space}"


def trim_ws(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each value; nulls stay null."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else None)


# Every character that can make a text differ from its NFC form (characters NFC
# changes on their own, characters that compose with a preceding one, combining
# marks) lies at or above U+0300; the Latin letters with accents below it are
# already composed. Text with no character in this range is in NFC.
NFC_CANDIDATES = "[\\x{300}-\\x{10FFFF}]"


def maybe_not_nfc(c: Column) -> Column:
    """True when the text holds a character that NFC could change (a JVM-side pre-check)."""
    return F.coalesce(c.rlike(NFC_CANDIDATES), F.lit(False))


def nfc_where_needed(c: Column) -> Column:
    """NFC form of ``c``, sending to Python only the values that NFC could change.

    Values without any candidate character reach the normaliser as nulls (an Arrow
    validity bit, no text) and keep their JVM value.
    """
    return F.coalesce(nfc(F.when(maybe_not_nfc(c), c)), c)


def compared_name(c: Column, lower: bool = False) -> Column:
    """A name as the comparisons see it: trimmed, NFC and optionally lower-cased."""
    out = nfc_where_needed(trim_ws(c))
    return F.lower(out) if lower else out


def with_compared_name(df: DataFrame, column: str, alias: str, lower: bool = False) -> DataFrame:
    """Add ``alias``, the compared form of ``column`` (trimmed, NFC, optionally lower-cased)."""
    return df.withColumn(alias, compared_name(F.col(column), lower))


def digits_value(c: Column) -> Column:
    """A cell's value when, trimmed, it is a non-empty run of digits 0-9; else null."""
    t = trim_ws(c)
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("bigint"))


def is_digits(c: Column) -> Column:
    """Whether a cell, trimmed, is a non-empty run of digits 0-9, of any length."""
    return trim_ws(c).rlike("^[0-9]+$")


def is_unavailable(c: Column) -> Column:
    """The service's not-available markers, '...' and '-', after trimming."""
    return trim_ws(c).isin("...", "-")
