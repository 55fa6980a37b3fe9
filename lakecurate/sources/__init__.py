"""Sources and sinks: typed CSV, partitioned Parquet, catalog, database full load."""
