"""End-to-end pipelines that run on an archive of the raw sources.

Every plan takes ``(spark, data_dir)`` and returns a DataFrame. Reports read the archive directly. Plans that
run a job create a new warehouse in the shared scratch folder, so they are safe to run alongside production.

Each module has a companion ``_sql`` module with independent reference queries, written in DuckDB SQL over
views named after the archive's tables. The tests compare the plans' output against these queries.
"""
