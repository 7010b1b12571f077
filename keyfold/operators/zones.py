"""Zone names for trips, from the zone lookup (one row per LocationID)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_zones(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips with ``pickup_borough``, ``pickup_zone``, ``dropoff_borough``,
    ``dropoff_zone``.  Left joins on a lookup with unique ids: rows are never dropped
    or multiplied, and an unknown or null id gives nulls.  Spark broadcasts the
    lookup while its size is under ``spark.sql.autoBroadcastJoinThreshold``."""
    lookup = zones.select("LocationID", "Borough", "Zone")
    pu = lookup.select(
        F.col("LocationID").alias("_pu_id"),
        F.col("Borough").alias("pickup_borough"),
        F.col("Zone").alias("pickup_zone"),
    )
    do = lookup.select(
        F.col("LocationID").alias("_do_id"),
        F.col("Borough").alias("dropoff_borough"),
        F.col("Zone").alias("dropoff_zone"),
    )
    out = trips.join(pu, F.col("PULocationID") == F.col("_pu_id"), "left")
    out = out.join(do, F.col("DOLocationID") == F.col("_do_id"), "left")
    return out.drop("_pu_id", "_do_id")


def zone_trip_counts(trips: DataFrame, zones: DataFrame, amount: str = "fare_amount") -> DataFrame:
    """Trips and summed fares per pickup zone (a null zone is a group), with the zone's
    borough and name.  Aggregated first, so the lookup join sees one row per zone."""
    per_zone = trips.groupBy(F.col("PULocationID").cast("bigint").alias("PULocationID")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(amount).alias("fare_total")
    )
    lookup = zones.select(F.col("LocationID").cast("bigint").alias("_id"), "Borough", "Zone")
    joined = per_zone.join(lookup, F.col("PULocationID") == F.col("_id"), "left")
    return joined.select("PULocationID", "Borough", "Zone", "trips", "fare_total")
