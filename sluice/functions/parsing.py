"""Strict parsing of comma-separated readings.

A reading travels as text ``id,ts,vc``: no header, quoting, escaping or
trimming. Spark's own casts are lenient (they trim blanks and a trailing
carriage return), so integers are first checked against a strict pattern and
then converted with ``try_cast`` so that overflow gives null instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, and nothing else. ``\z`` (not ``$``) so that
# a trailing newline or carriage return does not pass.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

TOO_FEW_FIELDS = "too_few_fields"
BAD_TS = "bad_ts"
BAD_VC = "bad_vc"


def strict_integer(text: Column, type_name: str) -> Column:
    """``text`` as ``type_name`` when it is a signed run of digits that fits; else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_reading(text: Column) -> Column:
    """Parse ``id,ts,vc`` text into ``struct<id, ts, vc, reason>``.

    Fields are split on every comma, keeping empty ones; fields after the third
    are ignored. ``reason`` is null for an accepted reading, otherwise the first
    failing rule: ``too_few_fields``, ``bad_ts`` or ``bad_vc``. Rejected readings
    carry null ``id``, ``ts`` and ``vc``.
    """
    parts = F.split(text, ",", -1)
    ts = strict_integer(F.get(parts, 1), "bigint")
    vc = strict_integer(F.get(parts, 2), "int")
    reason = (F.when(text.isNull() | (F.size(parts) < 3), F.lit(TOO_FEW_FIELDS))
              .when(ts.isNull(), F.lit(BAD_TS))
              .when(vc.isNull(), F.lit(BAD_VC)))
    ok = reason.isNull()
    return F.struct(
        F.when(ok, F.get(parts, 0)).alias("id"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, vc).alias("vc"),
        reason.alias("reason"),
    )
