"""Spark settings these loads are planned for on a large cluster.

Pass them when building the session (``SparkSession.builder.config(map=LOAD_SETTINGS)``);
the library never changes a session's settings by itself.
"""

LOAD_SETTINGS = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones, and turn
    # sort-merge joins into broadcast joins when a side proves small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Read Parquet in 256 MB splits; prune month folders from join keys at run time.
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "true",
    # Shuffle partitions sized for about 100 TB at 256 MB each; adaptive execution
    # coalesces them for smaller stages.
    "spark.sql.shuffle.partitions": "40000",
    # Wall-clock columns are timestamp_ntz; instants are shown in UTC.
    "spark.sql.session.timeZone": "UTC",
}
