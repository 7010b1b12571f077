"""Trip counts that can be published without giving a passenger away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def private_counts(trips: DataFrame, zones: DataFrame, least: int = 5) -> DataFrame:
    """Trip counts as fine as they can be with at least ``least`` trips in every group.

    Level 1 counts by both locations, day and hour.  Trips in smaller groups are counted by
    both locations and day (level 2), those still left by both boroughs and day (level 3),
    and the rest is withheld; so no trip is counted twice.  ``trips`` has one row per trip.
    Trips without a pickup time, or with a location that ``zones`` lacks, are left out.

    All levels are sums of the hourly counts, which are made once.  What is gathered for two
    locations and a day is at most 24 hours."""
    hourly = (
        trips.where(F.col("tpep_pickup_datetime").isNotNull())
        .groupBy("PULocationID", "DOLocationID", F.to_date("tpep_pickup_datetime").alias("pickup_day"),
                 F.hour("tpep_pickup_datetime").alias("pickup_hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    for place, borough in (("PULocationID", "pickup_borough"), ("DOLocationID", "dropoff_borough")):
        hourly = hourly.join(zones.select(F.col("LocationID").alias(place), F.col("Borough").alias(borough)), place)

    enough = F.col("trips") >= least
    daily = hourly.groupBy("pickup_day", "PULocationID", "DOLocationID", "pickup_borough", "dropoff_borough").agg(
        F.collect_list(F.when(enough, _group(1, F.col("pickup_hour"), F.col("trips")))).alias("hours"),
        F.sum(F.when(enough, 0).otherwise(F.col("trips"))).alias("left"),
    )
    whole_day = F.array(_group(2, F.lit(None).cast("int"), F.col("left")))
    groups = F.concat("hours", F.filter(whole_day, lambda g: g["trips"] >= least))
    by_location = daily.select("*", F.inline(groups))
    by_borough = (
        daily.where(F.col("left") < least)
        .groupBy("pickup_day", "pickup_borough", "dropoff_borough")
        .agg(F.sum("left").alias("trips"))
        .where(enough)
        .withColumn("level", F.lit(3))
    )
    return by_location.unionByName(by_borough, allowMissingColumns=True).select(
        "level", "pickup_day", "pickup_hour", "PULocationID", "DOLocationID", "pickup_borough", "dropoff_borough", "trips"
    )


def _group(level: int, hour: Column, trips: Column) -> Column:
    return F.struct(F.lit(level).alias("level"), hour.alias("pickup_hour"), trips.alias("trips"))
