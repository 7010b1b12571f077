"""What a trip should cost, learned from earlier trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What counts as an ordinary trip: dollars, miles and minutes.
MOST_FARE, MOST_MILES, MOST_MINUTES = 1000.0, 100.0, 180.0
#: Rate codes with fewer ordinary trips are priced like all trips together.
LEAST_TRIPS = 50


def _miles() -> Column:
    return F.when(~F.isnan("trip_distance"), F.col("trip_distance").cast("double"))


def _minutes() -> Column:
    return F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 60.0


def _prices() -> list[Column]:
    """Least squares for fare = base + a * miles + b * minutes, from variances and
    covariances.  Where miles or minutes don't vary, the fare is the mean."""
    x, y, f = "miles", "minutes", "fare_amount"
    xx, yy, xy = F.var_pop(x), F.var_pop(y), F.covar_pop(x, y)
    xf, yf = F.covar_pop(x, f), F.covar_pop(y, f)
    spread = xx * yy - xy * xy
    solved = spread > 1e-6
    a = F.when(solved, (xf * yy - yf * xy) / spread).otherwise(0.0)
    b = F.when(solved, (yf * xx - xf * xy) / spread).otherwise(0.0)
    return [F.count(F.lit(1)).alias("trips"), F.avg(x).alias("mean_miles"), F.avg(y).alias("mean_minutes"),
            F.avg(f).alias("mean_fare"), a.alias("per_mile"), b.alias("per_minute")]


def learn_prices(trips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices per rate code, and those of all trips together in one row, learned from the
    ordinary trips of ``trips``."""
    ordinary = trips.select("RatecodeID", "fare_amount", _miles().alias("miles"), _minutes().alias("minutes")).where(
        (F.col("fare_amount") > 0) & (F.col("fare_amount") <= MOST_FARE)
        & F.col("miles").between(0.1, MOST_MILES) & F.col("minutes").between(1, MOST_MINUTES)
    )
    per_code = ordinary.groupBy(F.col("RatecodeID").alias("priced_code")).agg(*_prices())
    return per_code.where(F.col("trips") >= LEAST_TRIPS), ordinary.agg(*_prices())


def with_expected_fare(trips: DataFrame, per_code: DataFrame, overall: DataFrame) -> DataFrame:
    """``trips`` with ``expected_fare`` and ``deviation`` (fare minus expected fare).

    The estimate uses the rate code, miles and minutes, never an amount of money.  Miles
    and minutes beyond those of ordinary trips count as the nearest ordinary value, missing
    ones as the mean.  Without anything to learn from, every fare is expected to be 0."""
    names = ["mean_miles", "mean_minutes", "mean_fare", "per_mile", "per_minute"]
    prices = per_code.select("priced_code", F.struct(*names).alias("_price"))
    general = overall.select(F.struct(*names)).scalar()
    # One short row per rate code.  Without the broadcast, all trips of the usual code would
    # meet in one task.
    priced = trips.join(F.broadcast(prices), F.col("RatecodeID").eqNullSafe(F.col("priced_code")), "left")
    priced = priced.withColumn("_price", F.coalesce("_price", general))

    def beyond_mean(value: Column, most: float, mean: str) -> Column:
        kept = F.when(value.isNotNull(), F.greatest(F.lit(0.0), F.least(value, F.lit(most))))
        return F.coalesce(kept - F.col(f"_price.{mean}"), F.lit(0.0))

    expected = (
        F.col("_price.mean_fare")
        + F.col("_price.per_mile") * beyond_mean(_miles(), MOST_MILES, "mean_miles")
        + F.col("_price.per_minute") * beyond_mean(_minutes(), MOST_MINUTES, "mean_minutes")
    )
    priced = priced.withColumn("expected_fare", F.coalesce(expected, F.lit(0.0)))
    return priced.select(*trips.columns, "expected_fare", (F.col("fare_amount") - F.col("expected_fare")).alias("deviation"))
