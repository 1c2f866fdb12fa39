"""Text helpers: canonical spellings, ISO dates and money formatting.

Spark has no built-in Unicode normalisation, so canonical forms are computed by
an Arrow-batched pandas UDF.  Callers apply it to *distinct* spellings (after a
grouping), never to every row, so the Python cost grows with the vocabulary and
not with the data.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITE_RUN = re.compile(r"\s+")


def canonical_label(value: str) -> str:
    """NFC, outer white space removed, lower-cased."""
    return unicodedata.normalize("NFC", value).strip().lower()


def canonical_name(value: str) -> str:
    """NFC, white-space runs collapsed to one space, outer white space removed, lower-cased."""
    return _WHITE_RUN.sub(" ", unicodedata.normalize("NFC", value)).strip().lower()


@F.pandas_udf(T.StringType())
def canonical_label_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else canonical_label(v))


@F.pandas_udf(T.StringType())
def canonical_name_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: None if v is None else canonical_name(v))


def iso_date(col: str | Column) -> Column:
    """A date rendered as ``YYYY-MM-DD``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy-MM-dd")


def format_money(col: str | Column, suffix: str = " руб.") -> Column:
    """Comma-grouped amount with exactly two decimals (half to even) and a currency suffix."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.format_number(c, 2), F.lit(suffix))
