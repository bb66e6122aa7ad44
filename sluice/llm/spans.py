"""Positions of pattern matches and texts with ranges replaced, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def scan(items: Column, start: Column, step: Callable[[Column, Column], Column],
         emit: Callable[[Column, Column], Column], kind: str) -> Column:
    """``emit(state, item)`` for every item as an array of the SQL type ``kind``.

    The state is ``start``, taken on by ``step(state, item)`` from item to item.
    Appending to an array copies it, so items are folded in blocks of
    about the square root of their number, and the blocks are joined at the end.
    """
    def fold(state: Column, item: Column) -> Column:
        return F.struct(step(state["now"], item).alias("now"),
                        F.concat(state["out"], F.array(emit(state["now"], item))).alias("out"))

    def fold_block(state: Column, block: Column) -> Column:
        done = F.aggregate(block, F.struct(state["now"].alias("now"), F.expr(f"cast(array() as array<{kind}>)").alias("out")), fold)
        return bind(done, lambda d: F.struct(d["now"].alias("now"), F.concat(state["out"], F.array(d["out"])).alias("out")))

    def blocks(items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(0), F.size(items), width), lambda at: F.slice(items, at + 1, width))

    nothing = F.struct(start.alias("now"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
    return F.aggregate(bind(items, blocks), nothing, fold_block, lambda state: F.flatten(state["out"]))


def match_spans(text: Column, pattern: Column | str, size: Callable[[Column], Column] = F.char_length) -> Column:
    """All non-overlapping matches, leftmost first, as ``array<struct<start: int, end: int, value: string>>``.

    ``size`` measures a piece of text; start and end (exclusive) are sums of
    the sizes of the pieces before and including the match. The default counts
    characters.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)),
                        lambda gap, value: F.struct(size(gap).alias("gap"), size(value).alias("size"), value.alias("value")))
    matches = F.filter(pieces, lambda p: p["value"].isNotNull())
    return scan(matches, F.lit(0), lambda at, m: at + m["gap"] + m["size"], lambda at, m: F.struct(
        (at + m["gap"]).alias("start"), (at + m["gap"] + m["size"]).alias("end"), m["value"].alias("value")),
        "struct<start: int, end: int, value: string>")


def no_spans(fields: str = "start: int, end: int, value: string") -> Column:
    return F.expr(f"cast(array() as array<struct<{fields}>>)")


def wide(text: Column) -> Column:
    """Four bytes for each character, so that ``cut`` reaches any of them without reading those before it."""
    return F.encode(text, "UTF-32")


def cut(wide_text: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to ``end`` (exclusive, at least ``start``) of a text made ``wide``."""
    return F.decode(F.substring(wide_text, start * 4 + 1, (end - start) * 4), "UTF-32")


def replace_spans(text: Column, spans: Column, replacement: Callable[[Column, Column, Column], Column]) -> Column:
    """A text with ranges replaced; ``spans`` are structs with ``start`` and ``end`` in order of start.

    ``replacement(span, value, fresh)`` gives the new text of ``value``, the part of
    the span after all earlier spans; ``fresh`` says that it doesn't overlap them.
    """
    def replaced(characters: Column) -> Column:
        def emit(at: Column, span: Column) -> Column:
            start = F.greatest(at, span["start"])
            return F.concat(cut(characters, at, start), replacement(
                span, cut(characters, start, F.greatest(start, span["end"])), span["start"] >= at))

        pieces = scan(spans, F.lit(0), lambda at, span: F.greatest(at, span["end"]), emit, "string")
        last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
        return F.concat(F.array_join(pieces, ""), cut(characters, last, F.greatest(last, F.char_length(text))))

    return bind(wide(text), replaced)
