"""Word rules and small row helpers shared by the corpus operators.

Texts arrive as UTF-8 bytes.  ``bytes.lower`` changes A-Z only, and every
character outside ASCII consists of bytes from 0x80 on, so the byte rules below
split exactly where the same rules on characters would.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTER_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def letter_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of digits, letters and characters outside ASCII; null has none."""
    return LETTER_WORD.findall(text.lower()) if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs between ASCII white space; null has none."""
    return text.lower().split() if text else []


def each(column: pa.Array) -> Iterator:
    """The column's values one by one, so that no second copy of all texts is held."""
    return (value.as_py() for value in column)


def bounded(texts: pa.Array, most: int = 4 << 20) -> Iterator[pa.Array]:
    """The texts in parts of about ``most`` bytes or a single text, so that a batch of long ones isn't held at once."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)) // most
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), len(texts)] if len(texts) else []
    return (texts.slice(start, end - start) for start, end in pairwise(edges))


def utf8(text: str) -> Column:
    """A text column as the UTF-8 bytes that the Python side reads."""
    return F.col(text).cast("string").cast("binary")


def packed(df: DataFrame) -> Column:
    """All columns of ``df`` in one struct, so that added columns can't clash with them."""
    return F.struct(*[F.col(f"`{name.replace('`', '``')}`") for name in df.columns])


def held_out(key: str) -> Column:
    """Whether a row is kept from training: crc32 of its key as text leaves 2 when divided by 4."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))
