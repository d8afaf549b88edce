"""A merchant-payments warehouse on Spark, with CSV ingestion, a star schema and reports."""
