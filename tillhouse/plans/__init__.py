"""Predefined plans that run the library's jobs and reports on a snapshot (a directory of Parquet tables).

Each plan takes `(spark, data_dir)` and returns a DataFrame. Plans that write tables use a new scratch
directory and read the result back from it; the snapshot itself is never modified. Use plans to try a
job on real data, or to validate a change to it, without touching production tables.

Throughout this package, an "order" is the first Bronze row for an `order_id`, with Silver cleaning applied.
"""
