"""End-to-end jobs and named queries. Every query is a function ``(spark, root)`` that reads
the raw tables under ``root`` and returns a DataFrame."""
