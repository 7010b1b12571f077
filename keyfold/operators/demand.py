"""How many pickups each zone can expect in every hour of a month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfold.functions.periods import period_end, period_start

#: The forecast is the mean week of this many weeks before the month.
WEEKS = 8
#: A zone's own week counts as much as the common one once it has had this many trips.
COMMON_TRIPS = 1000.0


def hourly_forecast(trips: DataFrame, zones: DataFrame, month: str, weeks: int = WEEKS) -> DataFrame:
    """``LocationID``, ``pickup_day``, ``hour`` and ``expected_trips`` for every zone and
    hour of ``month``, learned from the ``trips`` (one row each) of the weeks before it.

    A zone's weekly trips are spread over the hours of the week as they were in that zone,
    drawn towards the pattern of all zones where the zone had few trips.  A zone without
    trips expects none.

    Trips are counted per zone and hour of the week first; all that follows works on these
    168 rows a zone."""
    start, end = period_start(F.lit(month)), period_end(F.lit(month))
    pickup = F.col("tpep_pickup_datetime")
    counted = (
        trips.where((pickup >= start - F.make_dt_interval(days=F.lit(7 * weeks))) & (pickup < start))
        .groupBy(F.col("PULocationID").alias("LocationID"), F.weekday(pickup).alias("weekday"), F.hour(pickup).alias("hour"))
        .agg(F.count(F.lit(1)).alias("seen"))
    )
    week = zones.select("LocationID", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    seen = week.join(counted, ["LocationID", "weekday", "hour"], "left").fillna(0, ["seen"])
    in_zone = F.sum("seen").over(Window.partitionBy("LocationID"))
    in_hour = F.sum("seen").over(Window.partitionBy("weekday", "hour"))
    in_all = F.sum("seen").over(Window.partitionBy())  # 168 rows for each zone of the lookup
    shares = seen.select("*", in_zone.alias("in_zone"), in_hour.alias("in_hour"), in_all.alias("in_all"))
    pattern = (F.col("seen") + COMMON_TRIPS * F.col("in_hour") / F.col("in_all")) / (F.col("in_zone") + COMMON_TRIPS)
    expected = F.when(F.col("in_zone") > 0, F.col("in_zone") / weeks * pattern).otherwise(0.0)
    days = F.sequence(start.cast("date"), F.date_sub(end.cast("date"), 1))
    own_days = F.filter(days, lambda day: F.weekday(day) == F.col("weekday"))
    return shares.select("LocationID", F.explode(own_days).alias("pickup_day"), "hour", expected.alias("expected_trips"))


def with_pickups(forecast: DataFrame, trips: DataFrame) -> DataFrame:
    """The forecast beside the ``trips`` (one row each) that were picked up in each hour."""
    pickup = F.col("tpep_pickup_datetime")
    hours = F.col("PULocationID").alias("LocationID"), F.to_date(pickup).alias("pickup_day"), F.hour(pickup).alias("hour")
    counted = trips.groupBy(*hours).agg(F.count(F.lit(1)).alias("trips"))
    both = forecast.join(counted, ["LocationID", "pickup_day", "hour"], "left")
    hour = F.col("pickup_day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return both.select("LocationID", hour.alias("pickup_hour"), F.coalesce("trips", F.lit(0)).alias("trips"), "expected_trips")
