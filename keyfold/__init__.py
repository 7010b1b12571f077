"""keyfold: incremental loads of monthly trip batches into a current-state table, on Spark.

A load reads one period's batch from Parquet, conforms it to the target's declared
types, fingerprints and stamps its rows, and folds it into the target by business key,
either as a Type 1 upsert (incoming rows win) or insert-only (existing rows win).
Targets live in Parquet, CSV or a JDBC database.  Every step is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

from keyfold.schema import KEY_COLUMNS, TARGET_SCHEMA, TRIP_COLUMNS

__all__ = ["KEY_COLUMNS", "TARGET_SCHEMA", "TRIP_COLUMNS"]
