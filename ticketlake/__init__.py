"""Spark jobs that build status history and analytics for service desk requests on plain Parquet."""
