"""End-to-end jobs over the marketplace tables, each a function of ``(spark, data_dir)``.

Every job module keeps, beside its jobs, DuckDB reference SQL named for what it
computes; the test suite runs both and compares the results.
"""
