"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def daily_peaks(trips: DataFrame) -> DataFrame:
    """For each day on which a trip starts: ``trip_day``, ``trips_started``, ``peak`` (most
    trips under way at one instant of the day, those begun earlier included) and
    ``peak_at`` (the first such instant).

    ``trips`` has one row per trip with its pickup and drop-off time.  A trip is under way
    from its pickup up to, but not at, its drop-off; one without both times, or whose
    drop-off is not after its pickup, is left out.

    Starts and ends are first summed per instant, so a day has as many rows as it has
    different times, however many trips there are.  Only one sum per day is carried from
    day to day."""
    timed = trips.where("tpep_dropoff_datetime > tpep_pickup_datetime")
    event = F.array(
        F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    )
    instants = (
        timed.select(F.inline(event))
        .groupBy("at")
        .agg(F.sum("started").alias("started"), F.sum("change").alias("change"))
        .withColumn("trip_day", F.to_date("at"))
    )
    days = instants.groupBy("trip_day").agg(F.sum("started").alias("trips_started"), F.sum("change").alias("change"))
    earlier = Window.orderBy("trip_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per calendar day
    days = days.select("trip_day", "trips_started", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("carried"))
    midnight = days.select(F.col("trip_day").cast("timestamp_ntz").alias("at"), F.col("carried").alias("change"), "trip_day")
    so_far = Window.partitionBy("trip_day").orderBy("at")
    # Trips carried over count from midnight, together with what changes at that instant.
    at_once = (
        instants.select("at", "change", "trip_day").unionByName(midnight)
        .groupBy("trip_day", "at").agg(F.sum("change").alias("change"))
        .select("trip_day", "at", F.sum("change").over(so_far).alias("under_way"))
    )
    top = at_once.groupBy("trip_day").agg(F.min(F.struct((-F.col("under_way")).alias("n"), "at")).alias("top"))
    return days.where("trips_started > 0").join(top, "trip_day").select(
        "trip_day", "trips_started", (-F.col("top.n")).alias("peak"), F.col("top.at").alias("peak_at")
    )
