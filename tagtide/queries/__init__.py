"""Built-in queries over a data directory. Each is a function of (spark, data_dir) that returns a DataFrame.

A data directory contains the Parquet tables posts, topic_posts, raw_posts, post_lines, post_updates and
report_requests. Queries that run a file-to-file job use a new scratch directory under `spark.checkpoint.dir`.

The NAME_SQL constant next to each query is its DuckDB SQL reference implementation. Tests check that they match.
"""
