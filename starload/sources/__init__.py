"""Sources: Parquet tables and schema-driven JSON ingestion."""
