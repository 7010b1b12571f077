"""Readers: delivered batches, the target in Parquet, CSV or a database, the delivery
manifest and the zone lookup, plus the shared work folder loads stage into."""
