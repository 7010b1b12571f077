"""Jobs that look across deliveries: the history of trips, corrections, withdrawals, revenue,
activity, shared rides, published counts, column profiles, expected fares and demand.

Where DuckDB can state a job's result exactly, the statement stands beside the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.conform import conform_trips
from keyfold.operators.activity import daily_peaks
from keyfold.operators.corrections import CANCELLED, corrected_keys, mark_reversed
from keyfold.operators.demand import hourly_forecast, with_pickups
from keyfold.operators.fares import learn_prices, with_expected_fare
from keyfold.operators.history import trip_history
from keyfold.operators.joins import rows_without_key
from keyfold.operators.profile import column_profile
from keyfold.operators.publishing import private_counts
from keyfold.operators.quality import distinct_trip_keys
from keyfold.operators.sharing import shareable_pairs
from keyfold.plans.common import (
    DEFAULT_LOAD_TS,
    DEFAULT_PERIOD,
    SQL_CONFORMED_BATCH,
    SQL_CONFORMED_COLUMNS,
    SQL_TRIP_COLUMNS,
    conformed_batch,
    sql_key_match,
    tables,
    target_trips,
)
from keyfold.plans.loads import load_period_by_month, rebuild_from_history, withdraw_period
from keyfold.plans.revenue import DailyRevenue, restated_revenue
from keyfold.plans.targets import PeriodTarget
from keyfold.schema import DECIMAL_COLUMNS, INTEGER_COLUMNS, KEY_COLUMNS, MONEY_COLUMNS, TIMESTAMP_COLUMNS, TRIP_COLUMNS
from keyfold.sinks.files import stage
from keyfold.sinks.partitioned import values_of
from keyfold.sources.tables import TripTables
from keyfold.sources.versions import read_version
from keyfold.sources.workspace import new_work_folder

_KEYS = ", ".join(KEY_COLUMNS)


def build_trip_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each trip over all deliveries, with the months it was valid."""
    t = tables(spark, root)
    return trip_history(target_trips(t), conform_trips(t.batches(), extra=["batch_month"]))


BUILD_TRIP_HISTORY_SQL = f"""WITH a AS (SELECT {SQL_TRIP_COLUMNS}, '' AS m FROM trip_target
  UNION ALL SELECT {SQL_CONFORMED_COLUMNS}, batch_month FROM trip_batch),
s AS (SELECT {_KEYS}, m, list_sort(list(CAST(ROW({SQL_TRIP_COLUMNS}) AS VARCHAR))) AS state FROM a GROUP BY ALL),
c AS (SELECT *, lag(state) OVER (PARTITION BY {_KEYS} ORDER BY m) IS DISTINCT FROM state AS starts FROM s),
v AS (SELECT {_KEYS}, m, row_number() OVER w AS version, lead(m) OVER w AS valid_to FROM c WHERE starts
  WINDOW w AS (PARTITION BY {_KEYS} ORDER BY m))
SELECT a.* EXCLUDE (m), version, nullif(a.m, '') AS valid_from, valid_to
FROM a JOIN v ON a.m = v.m AND {sql_key_match('a', 'v')}"""


def refresh_daily_revenue_job(
    spark: SparkSession, root: str, summary: str | None = None, period: str = DEFAULT_PERIOD
) -> DataFrame:
    """The daily revenue summary of the trip table, stored in ``summary`` (a new folder by
    default) and then brought up to date with one month's load: only the days that the
    load touches are renewed."""
    t = tables(spark, root)
    store = DailyRevenue(summary or new_work_folder(spark, "daily-revenue"))
    store.write_all(target_trips(t), t.zones())
    store.refresh(target_trips(t), conformed_batch(t, period), t.zones())
    return store.read(spark)


REFRESH_DAILY_REVENUE_SQL = f"""WITH b AS ({SQL_CONFORMED_BATCH}),
a AS (SELECT * FROM b UNION SELECT {SQL_TRIP_COLUMNS} FROM trip_target t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {sql_key_match('t', 'b')}))
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, Borough AS borough,
  count(DISTINCT CAST(ROW({_KEYS}) AS VARCHAR)) AS trips, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
FROM a LEFT JOIN zones ON PULocationID = LocationID GROUP BY ALL"""


def peak_trips_in_progress_job(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of each day over all trips, delivered or in the table."""
    t = tables(spark, root)
    return daily_peaks(distinct_trip_keys(t.batches(), t.target()))


PEAK_TRIPS_IN_PROGRESS_SQL = f"""WITH k AS (SELECT {_KEYS} FROM trip_batch UNION SELECT {_KEYS} FROM trip_target),
t AS (SELECT tpep_pickup_datetime AS p, tpep_dropoff_datetime AS d FROM k WHERE d > p),
days AS (SELECT CAST(p AS DATE) AS trip_day, count(*) AS trips_started FROM t GROUP BY ALL),
e AS (SELECT p AS moment, 1 AS n FROM t UNION ALL SELECT d, -1 FROM t UNION ALL SELECT CAST(trip_day AS TIMESTAMP), 0 FROM days),
r AS (SELECT moment, CAST(sum(sum(n)) OVER (ORDER BY moment) AS BIGINT) AS n FROM e GROUP BY moment)
SELECT trip_day, trips_started, max(n) AS peak, arg_min(moment, (-n, moment)) AS peak_at
FROM days JOIN r ON CAST(moment AS DATE) = trip_day GROUP BY ALL"""


def find_corrected_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered keys new to the table that differ from one of its keys in one part."""
    t = tables(spark, root)
    return corrected_keys(conform_trips(t.batches(), extra=["batch_month"]), t.target())


def _one_part_differs(part: str) -> str:
    same = " AND ".join(f"n.{k} = o.{k}" for k in KEY_COLUMNS if k != part)
    return f"SELECT n.*, '{part}' AS changed_part, o.* FROM n JOIN o ON {same} AND n.{part} IS DISTINCT FROM o.{part}"


FIND_CORRECTED_KEYS_SQL = f"""WITH o AS (SELECT DISTINCT {_KEYS} FROM trip_target),
n AS (SELECT DISTINCT batch_month, {_KEYS} FROM trip_batch b WHERE NOT EXISTS (SELECT 1 FROM o WHERE {sql_key_match('b', 'o')}))
{' UNION ALL '.join(_one_part_differs(k) for k in KEY_COLUMNS)}"""


def settle_reversed_charges_job(spark: SparkSession, root: str, cancelled: str | None = None) -> DataFrame:
    """The current table without charges that were reversed and without their reversals.
    Those rows are written to ``cancelled`` (a new folder by default)."""
    t = tables(spark, root)
    # The rebuilt rows have the keys of all deliveries, which are quicker to read from those.
    kept = rows_without_key(target_trips(t), t.batches())
    current, _ = stage(kept.unionByName(rebuild_from_history(t.batches())).distinct(), "current")
    marked = mark_reversed(current)
    marked.where(CANCELLED).drop(CANCELLED).write.mode("errorifexists").parquet(
        cancelled or new_work_folder(spark, "cancelled-charges")
    )
    return marked.where(~F.col(CANCELLED)).drop(CANCELLED)


SETTLE_REVERSED_CHARGES_SQL = f"""WITH b AS (SELECT {SQL_CONFORMED_COLUMNS}, batch_month,
  max(batch_month) OVER (PARTITION BY {_KEYS}) AS latest FROM trip_batch),
c AS (SELECT {SQL_TRIP_COLUMNS} FROM b WHERE batch_month = latest
  UNION SELECT {SQL_TRIP_COLUMNS} FROM trip_target t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {sql_key_match('t', 'b')}))
SELECT * FROM c WHERE NOT (({" OR ".join(f"coalesce({m}, 0) <> 0" for m in MONEY_COLUMNS)}) AND EXISTS (
  SELECT 1 FROM c r WHERE {sql_key_match('c', 'r')} AND {" AND ".join(f"r.{m} IS NOT DISTINCT FROM -c.{m}" for m in MONEY_COLUMNS)}))"""


def profile_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values and ranges of every trip column in every delivery month."""
    return column_profile(tables(spark, root).batches(), TRIP_COLUMNS)


def _profile_sql(column: str) -> str:
    value = f"CASE WHEN NOT isnan({column}) THEN {column} + 0.0 END" if column in MONEY_COLUMNS + ["trip_distance"] else column
    number = f"CAST({{}}({value}) AS DOUBLE)" if column in INTEGER_COLUMNS + DECIMAL_COLUMNS else "CAST(NULL AS DOUBLE)"
    time = f"{{}}({column})" if column in TIMESTAMP_COLUMNS else "CAST(NULL AS TIMESTAMP)"
    return f"""SELECT batch_month, '{column}' AS column_name, count(*) AS row_count, count(*) - count({value}) AS null_count,
  count(DISTINCT {value}) AS distinct_values, {number.format('min')} AS lowest, {number.format('max')} AS highest,
  {time.format('min')} AS earliest, {time.format('max')} AS latest FROM trip_batch GROUP BY batch_month"""


PROFILE_DELIVERIES_SQL = f"""WITH p AS ({' UNION ALL '.join(_profile_sql(c) for c in TRIP_COLUMNS)}),
q AS (SELECT *, lag(distinct_values) OVER (PARTITION BY column_name ORDER BY batch_month) AS b FROM p)
SELECT * EXCLUDE (b), CASE WHEN b = 0 AND distinct_values > 0 THEN 'appeared' WHEN b > 0 AND distinct_values = 0 THEN 'vanished' END AS change FROM q"""


def estimate_fares_job(spark: SparkSession, root: str, period: str = "2025-03") -> DataFrame:
    """What each trip of one month should have cost by the prices of the months before."""
    batches = tables(spark, root).batches()
    per_code, overall = learn_prices(batches.where(F.col("batch_month") < period))
    scored = batches.where(F.col("batch_month") == period)
    return with_expected_fare(scored, per_code, overall).select(
        *KEY_COLUMNS, "trip_distance", "fare_amount", "expected_fare", "deviation"
    )


def count_shareable_trips_job(spark: SparkSession, root: str) -> DataFrame:
    """For each route, how many pairs of trips could have shared a taxi."""
    t = tables(spark, root)
    return shareable_pairs(distinct_trip_keys(t.batches(), t.target()))


COUNT_SHAREABLE_TRIPS_SQL = f"""WITH k AS (SELECT {_KEYS} FROM trip_batch UNION SELECT {_KEYS} FROM trip_target),
t AS (SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS p,
  lag(p) OVER (PARTITION BY PULocationID, DOLocationID ORDER BY p) AS earlier
  FROM k WHERE p IS NOT NULL AND PULocationID NOT IN (264, 265) AND DOLocationID NOT IN (264, 265)),
c AS (SELECT *, sum(CASE WHEN p > earlier + INTERVAL 5 MINUTE THEN 1 ELSE 0 END)
  OVER (PARTITION BY PULocationID, DOLocationID ORDER BY p) AS chain FROM t),
n AS (SELECT PULocationID, DOLocationID, chain, count(*) AS trips FROM c GROUP BY ALL)
SELECT PULocationID, DOLocationID, sum(trips) AS trips, sum(trips // 2) AS shared_pairs FROM n GROUP BY ALL"""


def publish_private_trip_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Trip counts by place and time in groups of at least five trips."""
    t = tables(spark, root)
    return private_counts(distinct_trip_keys(t.batches(), t.target()), t.zones())


PUBLISH_PRIVATE_TRIP_COUNTS_SQL = f"""WITH k AS (SELECT {_KEYS} FROM trip_batch UNION SELECT {_KEYS} FROM trip_target),
t AS (SELECT CAST(tpep_pickup_datetime AS DATE) AS d, hour(tpep_pickup_datetime) AS h, PULocationID AS p, DOLocationID AS q,
  a.Borough AS pb, b.Borough AS qb FROM k JOIN zones a ON PULocationID = a.LocationID JOIN zones b ON DOLocationID = b.LocationID
  WHERE d IS NOT NULL),
one AS (SELECT *, count(*) OVER (PARTITION BY d, h, p, q) AS n1 FROM t),
two AS (SELECT *, count(*) OVER (PARTITION BY d, p, q) AS n2 FROM one WHERE n1 < 5),
three AS (SELECT *, count(*) OVER (PARTITION BY d, pb, qb) AS n3 FROM two WHERE n2 < 5)
SELECT DISTINCT 1 AS level, d, h, p, q, pb, qb, n1 FROM one WHERE n1 >= 5
UNION ALL SELECT DISTINCT 2, d, NULL, p, q, pb, qb, n2 FROM two WHERE n2 >= 5
UNION ALL SELECT DISTINCT 3, d, NULL, NULL, NULL, pb, qb, n3 FROM three WHERE n3 >= 5"""


def forecast_zone_demand_job(spark: SparkSession, root: str, period: str = "2025-03") -> DataFrame:
    """Expected pickups of each zone in every hour of one month, learned from what was
    delivered before, beside those that the month's delivery brought."""
    t = tables(spark, root)
    known = distinct_trip_keys(t.batches().where(F.col("batch_month") < period), t.target())
    came = distinct_trip_keys(t.batches().where(F.col("batch_month") == period))
    return with_pickups(hourly_forecast(known, t.zones(), period), came)


def restate_monthly_revenue_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Every delivery loaded in turn into a target in ``store`` (a new folder by default),
    and how each load restated the trips and revenue of the pickup months."""
    t = tables(spark, root)
    target = PeriodTarget(store or new_work_folder(spark, "restated"))
    return restated_revenue(spark, target, _load_all(t, target))


RESTATE_MONTHLY_REVENUE_SQL = f"""WITH loads AS (SELECT DISTINCT batch_month AS loaded_month FROM trip_batch),
a AS (SELECT {SQL_TRIP_COLUMNS}, '' AS m FROM trip_target UNION SELECT {SQL_CONFORMED_COLUMNS}, batch_month FROM trip_batch),
s AS (SELECT loaded_month, a.*, max(m) OVER (PARTITION BY loaded_month, {_KEYS}) AS latest
  FROM (SELECT '' AS loaded_month UNION ALL FROM loads) JOIN a ON m <= loaded_month),
r AS (SELECT loaded_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  count(DISTINCT CAST(ROW({_KEYS}) AS VARCHAR)) AS trips, sum(total_amount) AS revenue FROM s WHERE m = latest GROUP BY ALL)
SELECT * FROM (SELECT *, coalesce(revenue, 0) - coalesce(lag(revenue) OVER (PARTITION BY pickup_month ORDER BY loaded_month), 0) FROM r)
WHERE loaded_month <> ''"""


def withdraw_delivery_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, store: str | None = None
) -> DataFrame:
    """Every delivery loaded in turn into a target in ``store`` (a new folder by default), and
    that of ``period`` then taken back out."""
    t = tables(spark, root)
    target = PeriodTarget(store or new_work_folder(spark, "withdrawn"))
    _load_all(t, target)
    withdraw_period(t.batches(), period, target, DEFAULT_LOAD_TS)
    return target.read(spark).select(*TRIP_COLUMNS)


WITHDRAW_DELIVERY_SQL = f"""WITH b AS (SELECT {SQL_CONFORMED_COLUMNS}, batch_month,
  max(batch_month) OVER (PARTITION BY {_KEYS}) AS latest FROM trip_batch WHERE batch_month <> '{DEFAULT_PERIOD}')
SELECT {SQL_TRIP_COLUMNS} FROM b WHERE batch_month = latest
UNION ALL SELECT {SQL_TRIP_COLUMNS} FROM trip_target t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {sql_key_match('t', 'b')})"""


def _load_all(t: TripTables, target: PeriodTarget) -> dict[str, int]:
    """Load the table and then every delivery into ``target``; the version each load made."""
    target.write_all(t.target())
    made = {}
    for month in sorted(values_of(t.batches(), "batch_month")):
        load_period_by_month(t.batches(), month, target, DEFAULT_LOAD_TS)
        made[month] = read_version(t.spark, target.path).number
    return made
