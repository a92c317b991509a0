"""Built-in reports on house sales.

Each report takes a SparkSession and the directory containing the Parquet tables, and returns a DataFrame. Where a
report can be expressed in SQL, the DuckDB reference query used by the tests is in a sibling module ending in ``_sql``.
"""
