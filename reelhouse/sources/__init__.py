"""Sources and sinks: Parquet tables, raw CSV snapshots, silver Parquet
partitions, versioned gold tables and JDBC export."""
