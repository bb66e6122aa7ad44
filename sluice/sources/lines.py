"""Raw sensor lines: parsing and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.parsing import parse_reading


def parse_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per line: kept columns, then ``id, ts, vc, reason``.

    ``reason`` is null for a usable reading and names the first failing rule
    otherwise; rejected rows carry null ``id``, ``ts`` and ``vc``. Works on
    batch and streaming DataFrames alike.
    """
    parsed = F.struct(*[F.col(c) for c in keep], parse_reading(F.col(text_col)).alias("r"))
    return lines.select(parsed.alias("p")).select(*[f"p.{c}" for c in keep], "p.r.*")


def accepted(parsed: DataFrame) -> DataFrame:
    """Readings that parsed, without the reason column."""
    return parsed.where(F.col("reason").isNull()).drop("reason")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


def quarantine_lines(lines: DataFrame, text_col: str = "line", keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Lines that cannot be parsed, with the line text and the reason."""
    cols = [F.col(c) for c in keep] + [F.col(text_col)]
    reading = parse_reading(F.col(text_col))
    return (lines.select(*cols, reading["reason"].alias("reason"))
            .where(F.col("reason").isNotNull()))
