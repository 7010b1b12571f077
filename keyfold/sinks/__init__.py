"""Writers: CSV and Parquet targets (whole, single-file or by pickup month) and JDBC
tables.  Every replacement of a target is staged: the new contents are complete in
the shared work folder before the old contents are touched."""
