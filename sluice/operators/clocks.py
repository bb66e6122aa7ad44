"""Clock offset and drift of each sensor, from how late its readings arrive.

A reading's lag is the clock's error plus the delay of delivery, which is never
negative. So the clock shows in the readings with the least delay: in the line
that runs below all lags and comes nearest to them. That line is an edge of the
lower convex hull of the points (event time, lag), the one over their mean event
time, and is found without building the hull: from the line through the first and
the last point on, as long as a point lies below the line, the lowest one takes the
place of the one on its side. Only points below the line can be part of later
edges, so each step reads few of those of the step before. Every step is one
aggregate over all sensors, so a busy sensor is never gathered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import stored

LAST_TS = 253_402_300_799

_EXACT = "decimal(38,0)"


def _edges(points: DataFrame, sensors: DataFrame, mean_left: bool) -> DataFrame:
    """Per sensor, the points ``l`` and ``r`` of the hull edge over the mean; a point at the mean counts as ``l`` or ``r``."""
    wide = lambda a: a.cast("decimal(19,0)")
    above = (wide(F.col("lag") - F.col("l.lag")) * wide(F.col("r.ts") - F.col("l.ts"))
             - wide(F.col("r.lag") - F.col("l.lag")) * wide(F.col("ts") - F.col("l.ts")))
    weighed = F.col("p.ts").cast(_EXACT) * F.col("n")
    left = (weighed <= F.col("total")) if mean_left else (weighed < F.col("total"))
    edges = sensors.select("id", "n", "total", F.col("first").alias("l"), F.col("last").alias("r"))
    while True:
        between = points.select("id", "ts", "lag").join(edges, "id").where((F.col("ts") > F.col("l.ts")) & (F.col("ts") < F.col("r.ts")))
        points = stored(between.select("id", "ts", "lag", above.alias("above")).where("above < 0"), "clock-points")
        if points.isEmpty():
            return edges.select("id", "l", "r")
        lowest = points.groupBy("id").agg(F.min_by(F.struct("ts", "lag"), F.struct("above", "ts")).alias("p"))
        found = F.col("p").isNotNull()
        edges = stored(edges.join(lowest, "id", "left").select(
            "id", "n", "total", F.when(found & left, F.col("p")).otherwise(F.col("l")).alias("l"),
            F.when(found & ~left, F.col("p")).otherwise(F.col("r")).alias("r")), "clock-lines")


def _slope(edge: str) -> Column:
    """Microseconds of lag per second."""
    return (F.col(f"{edge}r.lag") - F.col(f"{edge}l.lag")) / (F.col(f"{edge}r.ts") - F.col(f"{edge}l.ts"))


def clock_drift(df: DataFrame) -> DataFrame:
    """Per sensor ``n`` (distinct event times), ``drift_ppm`` (positive if the clock runs slow) and ``offset_s`` at their mean.

    Readings without ``ts`` or with one that is no date are left out; of readings
    with equal ``ts`` the least late counts. If several lines come equally near, the
    one with the least drift is taken.
    """
    lag = F.unix_micros("pt") - F.col("ts") * 1_000_000
    points = stored(df.where(F.col("ts").between(0, LAST_TS)).groupBy("id", "ts").agg(F.min(lag).alias("lag")), "clock-points")
    sensors = stored(points.groupBy("id").agg(F.count("*").alias("n"), F.sum(F.col("ts").cast("decimal(20,0)")).cast(_EXACT).alias("total"),
                                              F.min("lag").alias("only"), F.min_by(F.struct("ts", "lag"), "ts").alias("first"),
                                              F.max_by(F.struct("ts", "lag"), "ts").alias("last")), "clock-sensors")
    lines = sensors.where("n > 1 AND id IS NOT NULL")
    right = _edges(points, lines, True)
    # With a point at the mean, all lines between the edges on both sides of it come equally near.
    at_mean = right.join(lines, "id").where(F.col("l.ts").cast(_EXACT) * F.col("n") == F.col("total")).select("id", "n", "total", "first", "last")
    left = _edges(points, at_mean, False).select("id", F.struct("l", "r").alias("b"))
    steepest, flattest = _slope(""), _slope("b.")
    slope = F.when(F.col("b").isNull(), steepest).otherwise(F.least(steepest, F.greatest(flattest, F.lit(0.0))))
    fitted = sensors.join(right, "id", "left").join(left, "id", "left").withColumn("slope", F.coalesce(slope, F.lit(0.0)))
    from_left = (F.col("total") - F.col("l.ts").cast(_EXACT) * F.col("n")).cast("double") / F.col("n")
    offset = F.when(F.col("n") == 1, F.col("only")).otherwise(F.col("l.lag") + F.col("slope") * from_left)
    return fitted.select("id", "n", F.col("slope").alias("drift_ppm"), (offset / 1_000_000).alias("offset_s"))
