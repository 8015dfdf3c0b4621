"""Writers: Parquet, JSON, partitioned and clustered tables, JDBC."""
