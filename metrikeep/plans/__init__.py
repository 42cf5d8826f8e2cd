"""Predefined queries. Each takes a session and a directory of input tables and returns a DataFrame.

The input directory is never modified. A query that runs a job gives it a new target under the
shared `spark.checkpoint.dir` directory and returns what the job wrote or reported, so it serves as
a dry run of the job. The `sql` directory has equivalent DuckDB SQL for most of the queries.
"""
