"""Ingestion of payment transactions from CSV files into a typed table partitioned by month."""
