"""Revenue over the loads: a stored daily summary that follows them day by day, and how each
load restated the months."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyfold.operators.merge import merge_scd1
from keyfold.plans.targets import PERIOD_COLUMN, PeriodTarget
from keyfold.schema import KEY_COLUMNS, TRIP_COLUMNS
from keyfold.sinks.partitioned import PartitionedTable, is_one_of, values_of
from keyfold.sources.versions import read_version

SUMMARY_SCHEMA = T.StructType([
    T.StructField("pickup_date", T.DateType()),
    T.StructField("borough", T.StringType()),
    T.StructField("trips", T.LongType()),
    T.StructField("revenue", T.DecimalType(20, 2)),
])
DAY = "pickup_day"


def with_day(trips: DataFrame) -> DataFrame:
    """``trips`` with the ``yyyy-MM-dd`` of their pickup, null if there is none."""
    return trips.withColumn(DAY, F.to_date("tpep_pickup_datetime").cast("string"))


def daily_revenue(trips: DataFrame, zones: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Trips (distinct keys) and revenue per pickup day and borough.  Repeated rows count
    once; a charge and its reversal both count towards the revenue.

    Rows are summed per key and then per zone, before the zone's borough is looked up, so
    a busy zone or a day costs a few rows in every shuffle."""
    per_key = trips.distinct().groupBy(*keys).agg(F.sum("total_amount").alias("revenue"))
    per_zone = per_key.groupBy(F.to_date("tpep_pickup_datetime").alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("revenue").alias("revenue")
    )
    lookup = zones.select(F.col("LocationID").alias("_zone"), F.col("Borough").alias("borough"))
    placed = per_zone.join(lookup, F.col("PULocationID") == F.col("_zone"), "left")
    totals = placed.groupBy("pickup_date", "borough").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    return totals.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SUMMARY_SCHEMA])


@dataclass(frozen=True)
class DailyRevenue:
    """The stored summary, with one folder per pickup day."""

    path: str

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.path, T.StructType([*SUMMARY_SCHEMA, T.StructField(DAY, T.StringType())]))

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read(spark).select(*SUMMARY_SCHEMA.names)

    def write_all(self, trips: DataFrame, zones: DataFrame) -> None:
        """Summarise the whole trip table."""
        self.table.replace(_with_folder(daily_revenue(trips, zones)))

    def refresh(self, trips: DataFrame, batch: DataFrame, zones: DataFrame) -> None:
        """Renew the days that a load of ``batch`` into ``trips`` touches.  ``trips`` is the
        table before the load.

        Rows of one key share their pickup time, so a load changes only the days that it
        brings rows for.  The other days are neither read nor rewritten."""
        before = read_version(batch.sparkSession, self.path)
        touched = is_one_of(DAY, values_of(with_day(batch), DAY))
        earlier = with_day(trips).where(touched).select(*batch.columns)
        self.table.renew(_with_folder(daily_revenue(merge_scd1(earlier, batch), zones)), before)


def restated_revenue(spark: SparkSession, target: PeriodTarget, loads: dict[str, int]) -> DataFrame:
    """Trips (distinct keys) and revenue of every pickup month after each load, with the
    change since the table before it.  ``loads`` names the version that each load made.

    Repeated rows count once.  A month that a load left alone has the same files in both
    versions; every file is read and summed once, for all loads together.  The rows of one key
    are told apart by their amount and a 64-bit hash of their other columns, so that whole
    rows need not be shuffled."""
    versions = {n: read_version(spark, target.path, n) for number in loads.values() for n in (number - 1, number)}
    rows = target.table.rows_by_load(spark, list(versions.values())).select(*TRIP_COLUMNS, PERIOD_COLUMN, "load")
    # The hash passes over nulls, so it also gets where they are.
    others = [c for c in TRIP_COLUMNS if c not in (*KEY_COLUMNS, "total_amount")]
    row = F.struct("total_amount", F.xxhash64(*others, *[F.col(c).isNull() for c in others]).alias("others"))
    per_key = rows.groupBy("load", PERIOD_COLUMN, *KEY_COLUMNS).agg(F.collect_set(row).alias("rows"))
    months = per_key.select("load", PERIOD_COLUMN, F.posexplode("rows").alias("i", "row")).groupBy("load", PERIOD_COLUMN).agg(
        F.count_if(F.col("i") == 0).alias("trips"), F.sum("row.total_amount").alias("revenue")
    )
    # One short row for each month and load: which file set it had before and has now.
    held = [
        (label, target.table.value_of(part), load, number == after)
        for label, after in loads.items()
        for number in (after - 1, after)
        for part, load in versions[number].parts.items()
    ]
    uses = spark.createDataFrame(held, "loaded_month string, pickup_month string, used_load string, now boolean")
    same = (F.col("load") == F.col("used_load")) & F.col(PERIOD_COLUMN).eqNullSafe(F.col("pickup_month"))
    revenue, some = F.col("revenue"), F.coalesce("revenue", F.lit(0))
    totals = uses.join(months, same).groupBy("loaded_month", "pickup_month").agg(
        F.sum(F.when(F.col("now"), F.col("trips"))).alias("trips"),
        F.sum(F.when(F.col("now"), revenue)).cast("decimal(20,2)").alias("revenue"),
        F.sum(F.when(F.col("now"), some).otherwise(-some)).cast("decimal(20,2)").alias("revenue_change"),
    )
    return totals.where("trips IS NOT NULL")


def _with_folder(summary: DataFrame) -> DataFrame:
    return summary.withColumn(DAY, F.col("pickup_date").cast("string"))
