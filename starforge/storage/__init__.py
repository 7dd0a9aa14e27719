"""Storage for results: Parquet tables, date-partitioned facts, the file ledger and the warehouse."""
