"""Ordered work within a key, without sending a whole key to one task.

Running totals, positions within a key, row frames and gap sessions all need
the rows of a key in order. A plain ``Window.partitionBy(key)`` puts every row
of a key in one task, which fails when one sensor sends a third of all rows.
Instead the rows of a key that has more than ``rows_per_block`` are cut into
blocks along the order column, at its quantiles:

1. a small aggregate gives each ``(key, block)`` of such a key its totals;
2. a window over that small table gives each block the totals of the blocks
   before it (its offset);
3. a window over ``(key, block)`` gives running values within the block, to
   which the offset is added.

All other keys are one block each and need no offset. A key has about one block
for every ``rows_per_block`` of its rows, and blocks grow where there would be
more than ``MAX_BLOCKS``; that bound is what allows the tables of busy keys and of
offsets to be broadcast. Rows with a null order value come first in their key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BLOCK = 1_000_000
#: Blocks in all, which bounds what is broadcast, and blocks of one key.
MAX_BLOCKS, MAX_CUTS = 500_000, 10_000

_UNBOUNDED = Window.unboundedPreceding


#: Block of rows without an order value, before all others.
_FIRST_BLOCK = -(1 << 62)


def _bounds(order: str, blocks: int) -> Column:
    """Values that cut a group of rows into ``blocks`` of about the same size, however its values are spread."""
    return F.percentile_approx(order, [i / blocks for i in range(1, blocks)], 20 * blocks)


def _placed(df: DataFrame, order: str, bounds: Column, most: int) -> DataFrame:
    """Add ``_blk``, the number of ``bounds`` (``most`` at most, rising) up to each value, by halving what is left of them.

    The steps are plain columns, so they are compiled, and a row costs about the same however many bounds there are.
    """
    out = df.withColumn("_blk", F.lit(0))
    for bit in reversed(range(most.bit_length())):
        further = F.col("_blk") + (1 << bit)
        out = out.withColumn("_blk", F.when(F.get(bounds, further - 1) <= F.col(order), further).otherwise(F.col("_blk")))
    return out.withColumn("_blk", F.when(F.col(order).isNull(), _FIRST_BLOCK).otherwise(F.col("_blk")).cast("long"))


def with_blocks(df: DataFrame, keys: Sequence[str], order: str, rows_per_block: int | None = None,
                most_rows: int | None = None) -> DataFrame:
    """Add ``_blk``, the block of each row of a busy key; null for all other keys.

    Blocks are cut at quantiles of each busy key, so a burst of rows is spread over
    several. Rows with equal ``order`` share a block. Without ``keys`` all rows
    count as one busy key. Rows are not counted if no key can have more than
    ``most_rows`` and a block holds as many.
    """
    per_block = rows_per_block or DEFAULT_ROWS_PER_BLOCK
    if keys and most_rows is not None and most_rows <= per_block:
        return df.withColumn("_blk", F.lit(None).cast("long"))
    counts = df.groupBy(*keys).agg(F.count(order).alias("_n"))
    rows, most = (n or 0 for n in counts.agg(F.sum("_n"), F.max("_n")).first())
    target = max(per_block, rows // MAX_BLOCKS)
    if most <= target:
        return df.withColumn("_blk", F.lit(None if keys else 0).cast("long"))
    busy = counts.where(F.col("_n") > target)
    blocks = min(-(-most // target), MAX_CUTS)
    if not keys:
        cuts = F.array(*map(F.lit, df.agg(_bounds(order, blocks)).first()[0]))
        return _placed(df, order, cuts, blocks)
    # A key with fewer rows than the busiest takes every few of its cuts.
    every = F.greatest(F.floor(F.lit(blocks * target) / F.col("_n")), F.lit(1))
    found = _attach(df.select(*keys, order), busy, keys).where("_n IS NOT NULL").groupBy(*keys, "_n").agg(_bounds(order, blocks).alias("_cuts"))
    cuts = found.select(*keys, F.filter("_cuts", lambda b, i: (i + 1) % every == 0).alias("_cuts"))
    placed = _placed(_attach(df, cuts, keys), order, F.col("_cuts"), blocks)
    return placed.withColumn("_blk", F.when(F.col("_cuts").isNotNull(), F.col("_blk"))).drop("_cuts")


def _attach(rows: DataFrame, small: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add the columns of a table with one row per busy key or block; null where it has none."""
    right = small.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in small.columns if c not in on])
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in on]
    return rows.join(F.broadcast(right), on=cond, how="left").drop(*[f"_r_{c}" for c in on])


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   measures: dict[str, tuple[str, Column]], inclusive: bool = True,
                   rows_per_block: int | None = None, most_rows: int | None = None, ties_together: bool = False) -> DataFrame:
    """Add running ``sum`` or ``max`` columns per key, in ``order``.

    ``measures`` maps an output name to ``("sum" | "max", expression)``. With
    ``inclusive`` the row itself counts; otherwise only rows strictly before it.
    The first ``order`` column must be an integer (or a timestamp cast to long);
    the rest break ties. With ``ties_together``, rows that still tie all get the value
    after the last of them. ``most_rows`` bounds the rows of a key, if that is known.
    """
    keys, order = list(keys), list(order)
    base = df.select("*", *[expr.alias(f"_m_{n}") for n, (_, expr) in measures.items()])
    blocked = with_blocks(base, keys, order[0], rows_per_block, most_rows)
    agg_of = {"sum": F.sum, "max": F.max}
    stats = blocked.where(F.col("_blk").isNotNull()).groupBy(*keys, "_blk").agg(
        *[agg_of[kind](f"_m_{n}").alias(f"_b_{n}") for n, (kind, _) in measures.items()])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    offsets = stats.select(*keys, "_blk",
                           *[agg_of[kind](f"_b_{n}").over(before).alias(f"_o_{n}")
                             for n, (kind, _) in measures.items()])
    joined = _attach(blocked, offsets, [*keys, "_blk"])
    ordered = Window.partitionBy(*keys, "_blk").orderBy(*order)
    inner = ordered.rangeBetween(_UNBOUNDED, 0) if ties_together else ordered.rowsBetween(_UNBOUNDED, 0 if inclusive else -1)
    out = []
    for n, (kind, _) in measures.items():
        local = agg_of[kind](f"_m_{n}").over(inner)
        if kind == "sum":
            value = F.coalesce(F.col(f"_o_{n}"), F.lit(0)) + F.coalesce(local, F.lit(0))
        else:
            value = F.greatest(F.col(f"_o_{n}"), local)
        out.append(value.alias(n))
    helpers = [c for c in joined.columns if c.startswith(("_m_", "_o_")) or c == "_blk"]
    return joined.select(*[c for c in joined.columns if c not in helpers], *out)


def with_position(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "rn",
                  rows_per_block: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its key, in ``order``."""
    out = running_totals(df, keys, order, {name: ("sum", F.lit(1).cast("long"))},
                         rows_per_block=rows_per_block)
    return out.withColumn(name, F.col(name).cast("long"))


def frame_buckets(df: DataFrame, position: str, preceding: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Add ``_bk`` (bucket of positions) and ``_halo``; rows near a bucket end are copied into the next.

    A frame of a row and its ``preceding`` rows then lies within one
    ``(key, _bk)`` partition. Results of copied rows (``_halo``) are discarded.
    """
    size = max(rows_per_bucket or DEFAULT_ROWS_PER_BLOCK, preceding + 1)
    pos0 = F.col(position) - 1
    bucket = F.floor(pos0 / size).cast("long")
    home = F.struct(bucket.alias("b"), F.lit(False).alias("halo"))
    copy = F.struct((bucket + 1).alias("b"), F.lit(True).alias("halo"))
    targets = F.when((pos0 % size) >= size - preceding, F.array(home, copy)).otherwise(F.array(home))
    return df.select("*", F.explode(targets).alias("_t")).select(
        "*", F.col("_t.b").alias("_bk"), F.col("_t.halo").alias("_halo")).drop("_t")


def frame_aggregates(df: DataFrame, keys: Sequence[str], position: str, preceding: int,
                     aggregates: dict[str, Column], rows_per_bucket: int | None = None) -> DataFrame:
    """Aggregate over each row and the ``preceding`` rows before it in its key.

    Needs a dense 1-based ``position`` per key (see :func:`with_position`).
    Rows are bucketed by position; the last ``preceding`` rows of a bucket are
    also copied into the next bucket, so every frame lies inside one bucket and
    no key is ever processed whole. ``aggregates`` are bare aggregate
    expressions such as ``F.sum("vc")``; cast results afterwards.
    """
    spread = frame_buckets(df, position, preceding, rows_per_bucket)
    frame = Window.partitionBy(*keys, "_bk").orderBy(position).rowsBetween(-preceding, 0)
    out = spread.select("*", *[agg.over(frame).alias(n) for n, agg in aggregates.items()])
    return out.where(~F.col("_halo")).drop("_bk", "_halo")


def gap_sessions(df: DataFrame, keys: Sequence[str], time: str, gap: int, tiebreak: Sequence[str] = (),
                 name: str = "session_no", rows_per_block: int | None = None) -> DataFrame:
    """Number each key's gap sessions; ``time`` is a non-null integer column.

    Rows of a key sorted by ``time`` (then ``tiebreak``) start a new session
    when more than ``gap`` after the previous row; exactly ``gap`` stays in the
    session. Blocks are ranges of ``time``, so the row before the first row of
    a block is the latest row of the earlier blocks, taken from the block table.
    Session numbers are unique within a key and increase with time.
    """
    keys = list(keys)
    blocked = with_blocks(df, keys, time, rows_per_block)
    stats = blocked.where(F.col("_blk").isNotNull()).groupBy(*keys, "_blk").agg(F.max(time).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(_UNBOUNDED, -1)
    offsets = stats.select(*keys, "_blk", F.max("_bmax").over(before).alias("_prev_max"))
    joined = _attach(blocked, offsets, [*keys, "_blk"])
    inner = Window.partitionBy(*keys, "_blk").orderBy(time, *tiebreak)
    prev = F.coalesce(F.lag(time).over(inner), F.col("_prev_max"))
    starts = joined.withColumn("_brk", F.when(prev.isNull() | (F.col(time) - prev > gap), 1).otherwise(0))
    starts = starts.withColumn("_local", F.sum("_brk").over(inner.rowsBetween(_UNBOUNDED, 0)))
    totals = starts.where(F.col("_blk").isNotNull()).groupBy(*keys, "_blk").agg(F.sum("_brk").alias("_bb"))
    boffsets = totals.select(*keys, "_blk", F.sum("_bb").over(before).alias("_boff"))
    numbered = _attach(starts, boffsets, [*keys, "_blk"])
    session = (F.coalesce(F.col("_boff"), F.lit(0)) + F.col("_local")).cast("long")
    return numbered.withColumn(name, session).drop("_blk", "_prev_max", "_brk", "_local", "_boff")


def with_next(df: DataFrame, keys: Sequence[str], order: str, name: str, rows_per_block: int | None = None) -> DataFrame:
    """Add the next larger value of ``order`` within the key; null for the last one. Values are unique in a key."""
    back = running_totals(df.withColumn("_back", -F.col(order)), keys, ["_back"], {name: ("max", F.col("_back"))}, inclusive=False,
                          rows_per_block=rows_per_block)
    return back.withColumn(name, -F.col(name)).drop("_back")
