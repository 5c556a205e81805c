"""Lenient field typing that never fails a job on a bad value.

Delivered files carry stray spaces, carriage returns, ``123.0`` customer ids,
``n/a`` amounts and ``24:00:00`` midnights.  These expressions turn such
fields into typed values or NULL, independently of the session's ANSI
setting, and stay inside whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters removed from both ends before typing: every code point up to and
# including U+0020 (space, tab, carriage return and other controls).
_TRIMMED = "".join(chr(code) for code in range(0x21))

# An optional sign, digits and an optional fraction that is truncated.
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.[0-9]*)?$"
# A plain decimal number: digits with an optional fraction, or a bare fraction.
_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# The one accepted datetime layout, yyyy-MM-dd HH:mm:ss.
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(c: Column | str) -> Column:
    """Strip characters up to U+0020 from both ends."""
    return F.btrim(_col(c), F.lit(_TRIMMED))


def int_from_trimmed(text: Column, type_name: str = "int") -> Column:
    """Integer from an already trimmed field (see :func:`lenient_int`)."""
    return F.when(text.rlike(_INTEGER_TEXT), F.substring_index(text, ".", 1).try_cast(type_name))


def double_from_trimmed(text: Column) -> Column:
    """Amount from an already trimmed field (see :func:`lenient_double`)."""
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def datetime_from_trimmed(text: Column) -> Column:
    """Timestamp from an already trimmed field (see :func:`strict_datetime`)."""

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).cast("int")

    return F.when(
        text.rlike(_DATETIME_TEXT),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def lenient_int(c: Column | str, type_name: str = "int") -> Column:
    """Read an integer field; a fraction is truncated, anything else is NULL.

    ``type_name`` is a Spark SQL integral type (``smallint``, ``int``,
    ``bigint``); values outside it become NULL.
    """
    return int_from_trimmed(trim_controls(c), type_name)


def lenient_double(c: Column | str) -> Column:
    """Read a decimal amount; NaN, infinities, exponents and text are NULL."""
    return double_from_trimmed(trim_controls(c))


def strict_datetime(c: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp, else NULL.

    Seconds run 0 to 59 and hours 0 to 23, so a midnight written as ``24:00:00`` of the day
    before is NULL, as are impossible dates such as February 30.
    """
    return datetime_from_trimmed(trim_controls(c))


def read_once(df: DataFrame, *keep: str) -> DataFrame:
    """The same rows, but filters that follow use the columns as values.

    Spark would otherwise move a filter below the typing and read each text again for it.
    All columns are then computed, so this is for callers that need them; ``keep`` names
    those that are not computed, which filters may still reach.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c for c in df.columns if c not in keep]))))


def typed_fields(df: DataFrame, keep: list[str], spec: dict[str, tuple[str, str]]) -> DataFrame:
    """Select ``keep`` plus typed fields, trimming each source field once.

    ``spec`` maps an output name to (source field, kind), where kind is an
    integral type name, ``double`` or ``datetime``.  The trimmed strings are
    computed in their own projection, so each field is trimmed once per row
    however many expressions read it.
    """
    sources = sorted({source for source, _ in spec.values()})
    trimmed = df.select(*keep, *[trim_controls(F.col(s)).alias(f"_t_{s}") for s in sources])
    out = []
    for name, (source, kind) in spec.items():
        text = F.col(f"_t_{source}")
        if kind == "double":
            out.append(double_from_trimmed(text).alias(name))
        elif kind == "datetime":
            out.append(datetime_from_trimmed(text).alias(name))
        else:
            out.append(int_from_trimmed(text, kind).alias(name))
    return trimmed.select(*keep, *out)


def ntz_literal(value: datetime.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    return F.make_timestamp_ntz(
        F.lit(value.year),
        F.lit(value.month),
        F.lit(value.day),
        F.lit(value.hour),
        F.lit(value.minute),
        F.lit(value.second + value.microsecond / 1e6).cast("decimal(8,6)"),
    )
