"""The warehouse build, quality checks, reports and ingestion runs."""
