"""Shop-user queries: profile filters, sampling, placement, flags and means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.registered import register_profile_functions
from shoplens.operators.filters import filter_missing, filter_prefix
from shoplens.operators.layout import partition_by_rule
from shoplens.operators.sampling import sample_exact
from shoplens.sources.catalog import replace_table
from shoplens.sources.tables import SCHEMAS, load


def users_missing_fields(users: DataFrame, col: str = "sex", keep: bool = True) -> DataFrame:
    return filter_missing(users, col, keep)


def users_name_prefix(users: DataFrame, prefix: str = "Ka") -> DataFrame:
    return filter_prefix(users, "name", prefix)


def last_digit_rule(n: int):
    """Partition of a user: the id's last decimal digit modulo ``n``."""
    return (F.abs(F.col("user_id")) % 10) % n


def users_by_id_digit_partition(users: DataFrame, n: int = 3) -> DataFrame:
    """Users laid out in exactly ``n`` partitions by the last-digit rule, tagged with it."""
    placed = partition_by_rule(users.select("user_id"), n, last_digit_rule(n))
    return placed.withColumn("partition", F.spark_partition_id())


def user_profile_flags(spark: SparkSession, users: DataFrame) -> DataFrame:
    """Name length, adult flag and upper-cased city through the registered SQL functions."""
    register_profile_functions(spark)
    return users.selectExpr("user_id", "name_length(name) AS name_length",
                            "is_adult(age) AS is_adult", "upper_text(city) AS city_upper")


def age_means_by_profession(users: DataFrame) -> DataFrame:
    """Exact mean age and the whole-number-division mean, per profession."""
    return users.groupBy("professional").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("age").alias("mean_age"),
        F.expr("sum(age) div nullif(count(age), 0)").cast("double").alias("truncated_mean_age"))


def users_active_and_rating(actions: DataFrame, ratings: DataFrame) -> DataFrame:
    return actions.select("user_id").intersect(ratings.select("user_id"))


def users_rated_never_visited(actions: DataFrame, ratings: DataFrame) -> DataFrame:
    return ratings.select("user_id").subtract(actions.select("user_id"))


def users_from_json(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Take in users delivered as JSON lines and return the catalog table ``registered_users``.

    They are stored as Parquet in the new folder ``folder`` and replace the
    earlier copy.  A line that is no JSON stops the load, and that copy stays.
    """
    users = spark.read.schema(SCHEMAS["shop_users"]).option("mode", "FAILFAST").json(path)
    replace_table(spark, "registered_users", users, folder)
    return spark.table("registered_users")


def run_users_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    return users_missing_fields(load(spark, root, "shop_users"))


def run_users_name_prefix(spark: SparkSession, root: str) -> DataFrame:
    return users_name_prefix(load(spark, root, "shop_users"))


def run_users_sample_exact(spark: SparkSession, root: str, n: int = 100, replace: bool = False,
                           seed: int = 7) -> DataFrame:
    return sample_exact(load(spark, root, "shop_users"), n, replace, seed)


def run_users_by_id_digit_partition(spark: SparkSession, root: str) -> DataFrame:
    return users_by_id_digit_partition(load(spark, root, "shop_users"))


def run_user_profile_flags(spark: SparkSession, root: str) -> DataFrame:
    return user_profile_flags(spark, load(spark, root, "shop_users"))


def run_age_means_by_profession(spark: SparkSession, root: str) -> DataFrame:
    return age_means_by_profession(load(spark, root, "shop_users"))


def run_users_active_and_rating(spark: SparkSession, root: str) -> DataFrame:
    return users_active_and_rating(load(spark, root, "visit_actions"),
                                   load(spark, root, "item_ratings"))


def run_users_rated_never_visited(spark: SparkSession, root: str) -> DataFrame:
    return users_rated_never_visited(load(spark, root, "visit_actions"),
                                     load(spark, root, "item_ratings"))


# ---------------------------------------------------------------- oracles (DuckDB SQL)

USERS_MISSING_FIELDS_SQL = "SELECT * FROM shop_users WHERE sex IS NULL OR sex IN ('', 'NULL')"

USERS_NAME_PREFIX_SQL = "SELECT * FROM shop_users WHERE starts_with(name, 'Ka')"

USERS_BY_ID_DIGIT_PARTITION_SQL = """
SELECT user_id, CAST((abs(user_id) % 10) % 3 AS INTEGER) AS partition FROM shop_users
"""

USER_PROFILE_FLAGS_SQL = """
SELECT user_id, CAST(length(name) AS INTEGER) AS name_length, age > 18 AS is_adult,
       upper(city) AS city_upper FROM shop_users
"""

AGE_MEANS_BY_PROFESSION_SQL = """
SELECT professional, count(*) AS users, avg(age) AS mean_age,
       CAST(CASE WHEN count(age) > 0 THEN trunc(sum(age) / count(age)) END AS DOUBLE)
         AS truncated_mean_age
FROM shop_users GROUP BY professional
"""

USERS_ACTIVE_AND_RATING_SQL = """
SELECT user_id FROM visit_actions INTERSECT SELECT user_id FROM item_ratings
"""

USERS_RATED_NEVER_VISITED_SQL = """
SELECT user_id FROM item_ratings EXCEPT SELECT user_id FROM visit_actions
"""
