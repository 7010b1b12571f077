"""Read-only jobs: scans, derived columns, fingerprints, change classes, data-quality and
monitoring reports over the delivered batches and the target."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyfold.functions.conform import conform_trips
from keyfold.functions.csvtext import strip_edges
from keyfold.functions.keys import key_hash, key_text
from keyfold.functions.periods import period_label
from keyfold.operators import changes, manifest, profile, quality, sample, zones
from keyfold.plans.common import (
    DEFAULT_LOAD_TS,
    DEFAULT_PERIOD,
    SQL_CONFORMED_BATCH,
    SQL_CONFORMED_COLUMNS,
    SQL_TRIP_COLUMNS,
    batch_of,
    conformed_batch,
    load_instant,
    SQL_KEY_TEXT,
    sql_key_match,
    sql_with_spark_hash,
    tables,
    target_trips,
)
from keyfold.schema import DECIMAL_COLUMNS, KEY_COLUMNS, TRIP_COLUMNS
from keyfold.sources.parquet import period_rows
from keyfold.sources.workspace import new_work_folder

_KEYS = ", ".join(KEY_COLUMNS)
_BATCH = f"(SELECT * FROM trip_batch WHERE batch_month = '{DEFAULT_PERIOD}')"


def scan_parquet_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered batch row with its stored schema."""
    return tables(spark, root).batches()


SCAN_PARQUET_SQL = "SELECT * FROM trip_batch"


def scan_month_job(spark: SparkSession, root: str, period: str = "2025-02") -> DataFrame:
    """All rows delivered for one ``yyyy-MM`` period, from every file of it."""
    return period_rows(tables(spark, root).batches(), period)


SCAN_MONTH_SQL = "SELECT * FROM trip_batch WHERE batch_month = '2025-02'"


def count_rows_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Row count of one period's batch, copies counted."""
    return batch_of(tables(spark, root), period).agg(F.count(F.lit(1)).alias("row_count"))


COUNT_ROWS_SQL = f"SELECT count(*)::BIGINT AS row_count FROM {_BATCH}"


def derive_column_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Batch rows with ``trip_seconds`` added and the flag trimmed and upper-cased."""
    batch = batch_of(tables(spark, root), period)
    flag = F.upper(strip_edges(F.col("store_and_fwd_flag")))
    seconds = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime"))
    return batch.withColumn("store_and_fwd_flag", flag).withColumn("trip_seconds", seconds.cast("bigint"))


DERIVE_COLUMN_SQL = f"""SELECT * REPLACE (upper(trim(store_and_fwd_flag)) AS store_and_fwd_flag),
date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)::BIGINT AS trip_seconds FROM {_BATCH}"""


def conform_schema_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The period's batch cast to the target's declared types."""
    return conformed_batch(tables(spark, root), period)


CONFORM_SCHEMA_SQL = SQL_CONFORMED_BATCH


def validate_batch_rows_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, quarantine: str | None = None
) -> DataFrame:
    """Batch rows that fit the declared types, conformed.  Rows that do not fit are
    written with their failing column names to ``quarantine`` (a new folder under the
    shared work folder by default)."""
    checked = quality.validate_rows(batch_of(tables(spark, root), period))
    checked.rejected.write.mode("errorifexists").parquet(
        quarantine or new_work_folder(spark, "quarantine")
    )
    return checked.valid


VALIDATE_BATCH_ROWS_SQL = f"""{SQL_CONFORMED_BATCH} AND {" AND ".join(
    f"({c} IS NULL OR TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2)) IS NOT NULL)" for c in DECIMAL_COLUMNS
)}"""


def limit_rows_job(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """The first ``n`` target rows ordered by the 20 trip columns, nulls first."""
    return sample.preview(tables(spark, root).target(), n, TRIP_COLUMNS)


LIMIT_ROWS_SQL = f"""SELECT * FROM trip_target
ORDER BY {", ".join(c + " ASC NULLS FIRST" for c in TRIP_COLUMNS)} LIMIT 50"""


def concat_key_job(spark: SparkSession, root: str) -> DataFrame:
    """Every batch row's key parts and undelimited key text."""
    return tables(spark, root).batches().select(*KEY_COLUMNS, key_text().alias("key_text"))


def hash_murmur3_job(spark: SparkSession, root: str) -> DataFrame:
    """32-bit Murmur3 fingerprint of every raw line of the CSV target."""
    return tables(spark, root).csv_lines().select(
        "file_name", "line_no", F.hash(F.col("line")).alias("line_hash")
    )


def add_key_hash_job(spark: SparkSession, root: str) -> DataFrame:
    """Every batch row with its 32-bit key fingerprint."""
    return tables(spark, root).batches().withColumn("key_hash", key_hash())


def add_load_ts_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, load_ts: datetime = DEFAULT_LOAD_TS
) -> DataFrame:
    """The period's batch stamped with one load instant."""
    return batch_of(tables(spark, root), period).withColumn("CREATE_TS", load_instant(load_ts))


ADD_LOAD_TS_SQL = f"SELECT *, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS CREATE_TS FROM {_BATCH}"


def period_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Every batch row's delivery month, pickup time and pickup month."""
    return tables(spark, root).batches().select(
        "batch_month", "tpep_pickup_datetime", period_label("tpep_pickup_datetime").alias("pickup_period")
    )


PERIOD_LABEL_SQL = "SELECT batch_month, tpep_pickup_datetime, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period FROM trip_batch"


def key_collision_report_job(spark: SparkSession, root: str) -> DataFrame:
    """32-bit fingerprints shared by distinct keys across the target and all batches."""
    t = tables(spark, root)
    return quality.key_collisions(quality.distinct_trip_keys(t.batches(), t.target()))


def wide_key_fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys against distinct 256-bit fingerprints over target and batches."""
    t = tables(spark, root)
    return quality.wide_fingerprint_check(quality.distinct_trip_keys(t.batches(), t.target()))


_DISTINCT_KEYS = f"""SELECT DISTINCT {_KEYS} FROM (
SELECT CAST(VendorID AS BIGINT) VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, CAST(PULocationID AS BIGINT) PULocationID, CAST(DOLocationID AS BIGINT) DOLocationID FROM trip_batch
UNION ALL SELECT {_KEYS} FROM trip_target)"""
WIDE_KEY_FINGERPRINT_SQL = f"SELECT count(*)::BIGINT AS distinct_keys, count(*)::BIGINT AS distinct_fingerprints FROM ({_DISTINCT_KEYS})"


def null_key_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a null key part, per delivery month and part."""
    return quality.null_key_parts(tables(spark, root).batches())


NULL_KEY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT batch_month, '{k}' AS key_part, count(*)::BIGINT AS rows FROM trip_batch WHERE {k} IS NULL GROUP BY batch_month"
    for k in KEY_COLUMNS
)


def duplicate_key_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys repeated within a delivery month, with row and distinct-row counts."""
    return quality.duplicate_key_groups(tables(spark, root).batches())


DUPLICATE_KEY_GROUPS_SQL = f"""WITH per_row AS (SELECT batch_month, {SQL_TRIP_COLUMNS}, count(*) AS copies FROM trip_batch GROUP BY ALL)
SELECT batch_month, {_KEYS}, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM per_row GROUP BY batch_month, {_KEYS} HAVING sum(copies) >= 2"""


def exact_duplicate_rows_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows and repeated copies per delivery month."""
    return quality.exact_duplicates(tables(spark, root).batches())


EXACT_DUPLICATE_ROWS_SQL = f"""WITH per_row AS (SELECT batch_month, {SQL_TRIP_COLUMNS}, count(*) AS copies FROM trip_batch GROUP BY ALL)
SELECT batch_month, sum(copies)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows, (sum(copies) - count(*))::BIGINT AS repeated
FROM per_row GROUP BY batch_month"""


def reversal_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys of a delivery month holding both a charge and a negative reversal."""
    return quality.reversal_pairs(tables(spark, root).batches())


REVERSAL_PAIRS_SQL = f"""SELECT batch_month, {_KEYS}, count(*) FILTER (WHERE total_amount > 0)::BIGINT AS positive_rows,
count(*) FILTER (WHERE total_amount < 0)::BIGINT AS negative_rows
FROM trip_batch GROUP BY batch_month, {_KEYS}
HAVING count(*) FILTER (WHERE total_amount > 0) > 0 AND count(*) FILTER (WHERE total_amount < 0) > 0"""


def rows_per_batch_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows per delivery month and pickup month."""
    return profile.rows_per_period(tables(spark, root).batches())


ROWS_PER_BATCH_MONTH_SQL = """SELECT batch_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_period, count(*)::BIGINT AS rows
FROM trip_batch GROUP BY ALL"""


def late_trip_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month: rows, pickups before the month, pickups after it."""
    return profile.late_trips(tables(spark, root).batches())


LATE_TRIP_REPORT_SQL = """SELECT batch_month, count(*)::BIGINT AS rows,
count(*) FILTER (WHERE tpep_pickup_datetime < strptime(batch_month || '-01', '%Y-%m-%d'))::BIGINT AS early_rows,
count(*) FILTER (WHERE tpep_pickup_datetime >= strptime(batch_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH)::BIGINT AS after_rows
FROM trip_batch GROUP BY batch_month"""


def batch_target_overlap_stats_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month: rows hitting target keys, new rows, distinct keys."""
    t = tables(spark, root)
    return profile.target_overlap(t.batches(), t.target())


BATCH_TARGET_OVERLAP_STATS_SQL = f"""WITH m AS (
SELECT b.*, EXISTS (SELECT 1 FROM trip_target t WHERE {sql_key_match('t', 'b')}) AS hit FROM trip_batch b)
SELECT batch_month, count(*)::BIGINT AS batch_rows, count(*) FILTER (WHERE hit)::BIGINT AS matched_rows,
count(*) FILTER (WHERE NOT hit)::BIGINT AS new_rows,
(SELECT count(*) FROM (SELECT DISTINCT {_KEYS} FROM trip_batch x WHERE x.batch_month = m.batch_month))::BIGINT AS distinct_keys
FROM m GROUP BY batch_month"""


def enrich_trip_zones_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The period's batch with pickup and drop-off borough and zone names."""
    t = tables(spark, root)
    return zones.enrich_zones(batch_of(t, period), t.zones())


ENRICH_TRIP_ZONES_SQL = f"""SELECT b.*, p.Borough AS pickup_borough, p.Zone AS pickup_zone, d.Borough AS dropoff_borough, d.Zone AS dropoff_zone
FROM {_BATCH} b LEFT JOIN zones p ON b.PULocationID = p.LocationID LEFT JOIN zones d ON b.DOLocationID = d.LocationID"""


def zone_trip_counts_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Trips and fares per pickup zone of the period's batch, with zone names."""
    t = tables(spark, root)
    return zones.zone_trip_counts(batch_of(t, period), t.zones())


ZONE_TRIP_COUNTS_SQL = f"""SELECT CAST(b.PULocationID AS BIGINT) AS PULocationID, any_value(z.Borough) AS Borough, any_value(z.Zone) AS Zone,
count(*)::BIGINT AS trips, sum(b.fare_amount) AS fare_total
FROM {_BATCH} b LEFT JOIN zones z ON b.PULocationID = z.LocationID GROUP BY b.PULocationID"""


def batch_manifest_gaps_job(
    spark: SparkSession, root: str, first_period: str = "2024-12", last_period: str = "2025-04"
) -> DataFrame:
    """Expected months with their delivered file count and first and last delivery."""
    return manifest.manifest_gaps(tables(spark, root).manifest(), first_period, last_period)


BATCH_MANIFEST_GAPS_SQL = """WITH months AS (SELECT strftime(d, '%Y-%m') AS batch_month
FROM range(DATE '2024-12-01', DATE '2025-05-01', INTERVAL 1 MONTH) r(d))
SELECT m.batch_month, count(f.file_name)::BIGINT AS files, min(f.delivered_at) AS first_delivered_at, max(f.delivered_at) AS last_delivered_at
FROM months m LEFT JOIN batch_files f ON f.batch_month = m.batch_month GROUP BY m.batch_month"""


def redelivered_file_check_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file: rows, and the earlier file it exactly repeats, if any."""
    t = tables(spark, root)
    return manifest.redelivered_files(t.batches(), t.manifest())


def sample_rows_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, fraction: float = 0.0001
) -> DataFrame:
    """Bernoulli sample of the period's batch for a small trial load."""
    return sample.bernoulli_sample(batch_of(tables(spark, root), period), fraction)


def sample_rows_repeatable_job(
    spark: SparkSession, root: str, period: str = DEFAULT_PERIOD, fraction: float = 0.0001
) -> DataFrame:
    """Key-hash sample of the period's batch: the same trips on every run."""
    return sample.key_sample(batch_of(tables(spark, root), period), fraction)


SAMPLE_ROWS_REPEATABLE_SQL = f"""SELECT * FROM {_BATCH} b WHERE
('0x' || substr(md5(concat_ws('|', {", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in KEY_COLUMNS)})), 1, 8))::UBIGINT
< 0.0001 * 4294967296"""


def approx_distinct_keys_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct keys per delivery month."""
    return profile.approx_distinct_keys(tables(spark, root).batches())


def approx_fare_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 99th percentile of total_amount per delivery month."""
    return profile.amount_quantiles(tables(spark, root).batches())


def classify_changes_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Change class of every key before a Type 1 load of the period."""
    t = tables(spark, root)
    return changes.classify_changes(target_trips(t), conformed_batch(t, period))


_CLASSES = f"""WITH b AS ({SQL_CONFORMED_BATCH}), t AS (SELECT {SQL_TRIP_COLUMNS} FROM trip_target),
per_row AS (SELECT {SQL_TRIP_COLUMNS}, sum(tc) AS tc, sum(bc) AS bc FROM (
  SELECT *, 1 AS tc, 0 AS bc FROM t UNION ALL SELECT *, 0, 1 FROM b) GROUP BY ALL),
per_key AS (SELECT {_KEYS}, sum(tc)::BIGINT AS target_rows, sum(bc)::BIGINT AS batch_rows, max(CASE WHEN tc <> bc THEN 1 ELSE 0 END) AS differs
FROM per_row GROUP BY {_KEYS})
SELECT {_KEYS}, CASE WHEN target_rows = 0 THEN 'insert' WHEN batch_rows = 0 THEN 'retain'
WHEN differs = 0 THEN 'unchanged' ELSE 'update' END AS change, target_rows, batch_rows FROM per_key"""
CLASSIFY_CHANGES_SQL = _CLASSES


def change_summary_counts_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Keys and rows per change class, for the load report."""
    return changes.change_summary(classify_changes_job(spark, root, period))


CHANGE_SUMMARY_COUNTS_SQL = f"""SELECT change, count(*)::BIGINT AS keys, sum(target_rows)::BIGINT AS target_rows, sum(batch_rows)::BIGINT AS batch_rows
FROM ({_CLASSES}) GROUP BY change"""


def target_snapshot_diff_job(spark: SparkSession, root: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Rows a Type 1 load of the period adds to and removes from the target."""
    t = tables(spark, root)
    return changes.snapshot_diff(target_trips(t), conformed_batch(t, period))


TARGET_SNAPSHOT_DIFF_SQL = f"""WITH b AS ({SQL_CONFORMED_BATCH}), t AS (SELECT {SQL_TRIP_COLUMNS} FROM trip_target),
after AS (SELECT * FROM b UNION ALL SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM b WHERE {sql_key_match('t', 'b')})),
net AS (SELECT {SQL_TRIP_COLUMNS}, sum(d) AS n FROM (SELECT *, 1 AS d FROM after UNION ALL SELECT *, -1 FROM t) GROUP BY ALL)
SELECT {SQL_TRIP_COLUMNS}, CASE WHEN n > 0 THEN 'added' ELSE 'removed' END AS change, abs(n)::BIGINT AS copies FROM net WHERE n <> 0"""


def trip_anomaly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Per delivery month, rows showing each kind of implausible trip value."""
    return quality.trip_anomalies(tables(spark, root).batches())


TRIP_ANOMALY_COUNTS_SQL = f"""SELECT batch_month, count(*)::BIGINT AS rows,
count(*) FILTER (WHERE tpep_dropoff_datetime < tpep_pickup_datetime)::BIGINT AS dropoff_before_pickup,
count(*) FILTER (WHERE tpep_dropoff_datetime = tpep_pickup_datetime)::BIGINT AS zero_duration,
count(*) FILTER (WHERE tpep_dropoff_datetime > tpep_pickup_datetime + INTERVAL 1 DAY)::BIGINT AS over_a_day,
count(*) FILTER (WHERE trip_distance = 0)::BIGINT AS zero_distance,
count(*) FILTER (WHERE trip_distance > 500)::BIGINT AS absurd_distance,
count(*) FILTER (WHERE {" OR ".join(f"({c} IS NOT NULL AND TRY_CAST(CAST({c} AS VARCHAR) AS DECIMAL(10,2)) IS NULL)" for c in DECIMAL_COLUMNS)})::BIGINT AS unfit_amounts,
count(*) FILTER (WHERE tpep_pickup_datetime < strptime(batch_month || '-01', '%Y-%m-%d') - INTERVAL 31 DAY
  OR tpep_pickup_datetime >= strptime(batch_month || '-01', '%Y-%m-%d') + INTERVAL 1 MONTH + INTERVAL 31 DAY)::BIGINT AS stray_pickups
FROM trip_batch GROUP BY batch_month"""


CONCAT_KEY_SQL = f"""SELECT {_KEYS}, {" || ".join(f"CAST({k} AS VARCHAR)" for k in KEY_COLUMNS)} AS key_text FROM trip_batch"""

REDELIVERED_FILE_CHECK_SQL = f"""WITH bags AS (SELECT source_file, {SQL_TRIP_COLUMNS}, count(*) AS c FROM trip_batch GROUP BY ALL),
files AS (SELECT f.file_name, f.batch_month, f.delivered_at,
  (SELECT count(*) FROM trip_batch b WHERE b.source_file = f.file_name)::BIGINT AS rows FROM batch_files f),
pairs AS (SELECT a.file_name AS a, b.file_name AS b, b.delivered_at AS b_at FROM files a JOIN files b
  ON a.batch_month = b.batch_month AND a.rows = b.rows
  AND (b.delivered_at < a.delivered_at OR (b.delivered_at = a.delivered_at AND b.file_name < a.file_name))),
equal AS (SELECT p.* FROM pairs p
  WHERE NOT EXISTS (SELECT {SQL_TRIP_COLUMNS}, c FROM bags WHERE source_file = p.a
                    EXCEPT SELECT {SQL_TRIP_COLUMNS}, c FROM bags WHERE source_file = p.b)
  AND NOT EXISTS (SELECT {SQL_TRIP_COLUMNS}, c FROM bags WHERE source_file = p.b
                  EXCEPT SELECT {SQL_TRIP_COLUMNS}, c FROM bags WHERE source_file = p.a))
SELECT f.file_name, f.rows, (SELECT e.b FROM equal e WHERE e.a = f.file_name ORDER BY e.b_at, e.b LIMIT 1) AS same_as
FROM files f"""


HASH_MURMUR3_SQL = (
    "SELECT file_name, line_no, line_hash FROM ("
    + sql_with_spark_hash("SELECT file_name, line_no, line FROM target_csv_lines", "line", "line_hash")
    + ")"
)

ADD_KEY_HASH_SQL = sql_with_spark_hash("SELECT * FROM trip_batch", SQL_KEY_TEXT, "key_hash")

KEY_COLLISION_REPORT_SQL = f"""SELECT key_hash, count(*)::BIGINT AS distinct_keys
FROM ({sql_with_spark_hash(_DISTINCT_KEYS, SQL_KEY_TEXT, "key_hash")})
GROUP BY key_hash HAVING count(*) >= 2"""


def monthly_change_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Keys and rows per change class for every delivery month against the target."""
    t = tables(spark, root)
    batches = conform_trips(t.batches(), extra=["batch_month"])
    return changes.change_summary_by_month(target_trips(t), batches)


MONTHLY_CHANGE_SUMMARY_SQL = f"""WITH b AS (SELECT {SQL_CONFORMED_COLUMNS}, batch_month FROM trip_batch),
months AS (SELECT DISTINCT batch_month FROM b),
t AS (SELECT {SQL_TRIP_COLUMNS} FROM trip_target),
tagged AS (SELECT m.batch_month, t.*, 1 AS tc, 0 AS bc FROM months m CROSS JOIN t
           UNION ALL SELECT batch_month, {SQL_TRIP_COLUMNS}, 0, 1 FROM b),
per_row AS (SELECT batch_month, {SQL_TRIP_COLUMNS}, sum(tc) AS tc, sum(bc) AS bc FROM tagged GROUP BY ALL),
per_key AS (SELECT batch_month, {_KEYS}, sum(tc) AS target_rows, sum(bc) AS batch_rows,
            max(CASE WHEN tc <> bc THEN 1 ELSE 0 END) AS differs FROM per_row GROUP BY ALL)
SELECT batch_month, change, count(*)::BIGINT AS keys, sum(target_rows)::BIGINT AS target_rows,
       sum(batch_rows)::BIGINT AS batch_rows
FROM (SELECT *, CASE WHEN target_rows = 0 THEN 'insert' WHEN batch_rows = 0 THEN 'retain'
                     WHEN differs = 0 THEN 'unchanged' ELSE 'update' END AS change FROM per_key)
GROUP BY batch_month, change"""
