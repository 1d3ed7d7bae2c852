"""Scalar functions registered for use from SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), so
Catalyst inlines their bodies: calls stay JVM-side and inside generated
code, with no Python evaluation.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

# name -> (signature, return type, body)
PROFILE_FUNCTIONS = {
    "name_length": ("s STRING", "INT", "char_length(s)"),
    "is_adult": ("age INT", "BOOLEAN", "age > 18"),
    "upper_text": ("s STRING", "STRING", "upper(s)"),
}


def register_profile_functions(spark: SparkSession) -> list[str]:
    """Register name length, adult flag and upper-casing as session SQL functions."""
    for name, (args, returns, body) in PROFILE_FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
                  f"RETURNS {returns} RETURN {body}")
    return list(PROFILE_FUNCTIONS)


def register_python_function(spark: SparkSession, name: str, fn, return_type: str):
    """Register a vectorized (pandas) Python function for SQL use.

    For logic that no SQL expression can state; Arrow batches keep the
    per-row cost low, but prefer a SQL function whenever one suffices.
    """
    return spark.udf.register(name, pandas_udf(fn, return_type))
