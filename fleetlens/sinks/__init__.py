"""Result tables: plain Parquet writes and tables of the newest row per key."""
