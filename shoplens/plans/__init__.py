"""The analytics jobs.

Each module holds DataFrame-in, DataFrame-out transforms for one subject and,
for each job, a ``run_*`` function taking ``(spark, root)`` where ``root`` is
the folder holding the input tables as ``<name>.parquet``.  Modules also
carry the DuckDB SQL that states what a job returns, used as a test oracle.
"""
