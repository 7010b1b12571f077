"""How many trips could have shared a taxi."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Locations that stand for "unknown".
UNKNOWN_ZONES = (264, 265)
ROUTE = ["PULocationID", "DOLocationID"]


def shareable_pairs(trips: DataFrame, minutes: int = 5, unknown: Sequence[int] = UNKNOWN_ZONES) -> DataFrame:
    """For each route: ``trips``, and ``shared_pairs``, the most pairs of trips that can be
    formed at once if both start at most ``minutes`` apart and no trip is in two pairs.

    ``trips`` has one row per trip.  Trips without a pickup time or a location, or with an
    ``unknown`` one, are left out.

    Sorted by time, the trips of a route fall into chains with no gap over ``minutes``.
    Neighbours in a chain can always share, so a chain of n trips gives n // 2 pairs, and
    nothing gives more.  Chains are first found within each day, from one row per pickup
    time, and then linked across midnight.  As they lie more than ``minutes`` apart, a
    busy route has no more of them than its days have room for."""
    known = trips.where(F.col("tpep_pickup_datetime").isNotNull())
    for place in ROUTE:
        known = known.where(F.col(place).isNotNull() & ~F.col(place).isin(*unknown))
    instants = known.groupBy(*ROUTE, F.col("tpep_pickup_datetime").alias("first")).agg(F.count(F.lit(1)).alias("trips"))
    by_day = _chains(instants.select("*", F.col("first").alias("last")), [*ROUTE, F.to_date("first")], minutes)
    whole = _chains(by_day, ROUTE, minutes)
    return whole.groupBy(*ROUTE).agg(
        F.sum("trips").alias("trips"), F.sum(F.floor(F.col("trips") / 2)).cast("bigint").alias("shared_pairs")
    )


def _chains(spans: DataFrame, within: Sequence, minutes: int) -> DataFrame:
    """Spans of one ``within`` group joined where the next begins at most ``minutes`` after
    the last ends: route, ``first``, ``last`` and ``trips`` of each chain.

    Each chain is read off at its last span, from running values in the sorted order, so
    no task holds the chains of its routes in memory."""
    in_order = Window.partitionBy(*within).orderBy("first")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    apart = F.col("first") > F.lag("last").over(in_order) + F.make_dt_interval(mins=F.lit(minutes))
    summed = spans.withColumn("_starts", F.coalesce(apart, F.lit(True))).withColumn("_sum", F.sum("trips").over(so_far))
    start = F.when(F.col("_starts"), F.struct("first", (F.col("_sum") - F.col("trips")).alias("before")))
    chained = summed.select(
        "*", F.last(start, ignorenulls=True).over(so_far).alias("_start"), F.lead("_starts", 1, True).over(in_order).alias("_ends")
    )
    return chained.where("_ends").select(
        *ROUTE, F.col("_start.first").alias("first"), "last", (F.col("_sum") - F.col("_start.before")).alias("trips")
    )
