"""Typing of sales values that arrive as text (CSV snapshots) against the sales schema.

Rules, one per declared column:

* blanks around ``id``, ``quantity``, ``price`` and ``sale_date`` are ignored, and a
  field that is empty after that is null, not an error;
* ``id`` is ASCII digits that fit BIGINT;
* ``quantity`` is an optional sign and digits that fit INTEGER;
* ``price`` is a decimal with at most two fraction digits and an absolute value of
  at most 99999999.99 (``1500`` is 1500.00);
* ``sale_date`` is ``YYYY-MM-DD``, a real calendar day, optionally followed by a
  time of day that is dropped;
* text columns are kept exactly as they are.  Their declared lengths are audited
  separately (:func:`length_violation`), never truncated.

``NA`` and ``null`` are ordinary text: they fail to parse as numbers or dates.
Everything here is a built-in expression, so parsing runs inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.schema import SALES_COLUMNS, SALES_CONTRACT, TEXT_COLUMNS

# Characters treated as blanks around a value (those of ``\s`` in Java regexes).
BLANKS = " \t\n\u000b\f\r"
_ID_PATTERN = r"^[0-9]+\z"
_INT_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]{0,2})?|\.[0-9]{1,2})\z"
_DATE_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]{1,9})?)?)?\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def stripped(col: str | Column) -> Column:
    """The value without surrounding white space; null when nothing is left."""
    s = F.btrim(_c(col), F.lit(BLANKS))
    return F.when(s != "", s)


def _id_of(s: Column) -> Column:
    return F.when(s.rlike(_ID_PATTERN), s.try_cast("bigint"))


def _int_of(s: Column) -> Column:
    return F.when(s.rlike(_INT_PATTERN), s.try_cast("int"))


def _price_of(s: Column) -> Column:
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("decimal(10,2)"))


def _day_of(s: Column) -> Column:
    return F.when(s.rlike(_DATE_PATTERN), F.substring(s, 1, 10).try_cast("date"))


# Parsers of a value already stripped of its blanks, per typed column.
_OF_STRIPPED = {"id": _id_of, "quantity": _int_of, "price": _price_of, "sale_date": _day_of}
TYPED_COLUMNS = [c for c in SALES_COLUMNS if c not in TEXT_COLUMNS]


def parse_id(col: str | Column) -> Column:
    return _id_of(stripped(col))


def parse_int(col: str | Column) -> Column:
    return _int_of(stripped(col))


def parse_price(col: str | Column) -> Column:
    return _price_of(stripped(col))


def parse_day(col: str | Column) -> Column:
    return _day_of(stripped(col))


_PARSERS = {"id": parse_id, "quantity": parse_int, "price": parse_price, "sale_date": parse_day}


def parse_failed(column: str, col: str | Column | None = None) -> Column:
    """True when a non-null, non-blank value of a typed column does not parse."""
    raw = _c(col if col is not None else column)
    if column in TEXT_COLUMNS:
        return F.lit(False)
    return stripped(raw).isNotNull() & _PARSERS[column](raw).isNull()


def length_violation(column: str, col: str | Column | None = None) -> Column:
    """True when a text value is longer than its declared VARCHAR length (code points)."""
    raw = _c(col if col is not None else column)
    kind, limit = SALES_CONTRACT[column]
    if kind != "varchar":
        return F.lit(False)
    return F.coalesce(F.char_length(raw) > limit, F.lit(False))


def type_violation(column: str, col: str | Column | None = None) -> Column:
    """A declared-type violation: a failed parse, or text over its length limit."""
    if column in TEXT_COLUMNS:
        return length_violation(column, col)
    return parse_failed(column, col)


def typed_value(column: str, col: str | Column | None = None) -> Column:
    """The value converted to its sales-schema type (text kept unchanged)."""
    raw = _c(col if col is not None else column)
    if column in TEXT_COLUMNS:
        return raw
    return _PARSERS[column](raw)


def parse_sales_text(df: DataFrame) -> DataFrame:
    """Adds the typed sales columns (prefixed ``t_``) and ``failed_columns``.

    ``failed_columns`` lists, in schema order, the columns whose non-empty text
    does not parse; it is empty for a row that types cleanly.  Each typed column
    is stripped once, as a column of its own, so that the parse and the failure
    check share it instead of each stripping the text again.
    """
    strip = df.select("*", *[stripped(c).alias(f"_s_{c}") for c in TYPED_COLUMNS])
    typed = strip.select("*", *[
        (F.col(c) if c in TEXT_COLUMNS else _OF_STRIPPED[c](F.col(f"_s_{c}"))).alias(f"t_{c}")
        for c in SALES_COLUMNS])
    failed = F.filter(
        F.array(*[F.when(F.col(f"_s_{c}").isNotNull() & F.col(f"t_{c}").isNull(), F.lit(c))
                  for c in TYPED_COLUMNS]),
        lambda x: x.isNotNull())
    return typed.select("*", failed.alias("failed_columns")).drop(*[f"_s_{c}" for c in TYPED_COLUMNS])


def contract_reasons(df: DataFrame) -> Column:
    """Sorted distinct ``null:COLUMN`` and ``type:COLUMN`` reasons for one text row."""
    entries = []
    for c in SALES_COLUMNS:
        entries.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
        entries.append(F.when(type_violation(c), F.lit(f"type:{c}")))
    return F.array_sort(F.array_distinct(F.filter(F.array(*entries), lambda x: x.isNotNull())))
