"""Writers: CSV files, versioned Parquet datasets and JDBC tables."""
