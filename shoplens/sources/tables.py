"""Declared schemas of the raw shop inputs and a reader for them.

Every input is read with its schema spelled out, so a changed file fails at
the scan rather than somewhere downstream, and Parquet pushdown and column
pruning see typed columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "visit_actions": (
        "date string, user_id bigint, session_id string, page_id bigint, action_time string, "
        "search_keyword string, click_category_id bigint, click_product_id bigint, "
        "order_category_ids string, order_product_ids string, pay_category_ids string, "
        "pay_product_ids string, city_id bigint"
    ),
    "shop_users": (
        "user_id bigint, username string, name string, age int, professional string, "
        "city string, sex string"
    ),
    "topic_messages": (
        "topic string, partition int, offset bigint, timestamp timestamp, key string, value string"
    ),
    "device_traffic": "ts bigint, device_id string, up bigint, down bigint",
    "stock_orders": "ordernumber string, locationid string, dateid string",
    "stock_order_lines": (
        "ordernumber string, rownum int, itemid string, number int, price double, amount double"
    ),
    "calendar_days": (
        "dateid string, years int, theyear int, month int, day int, weekday int, week int, "
        "quarter int, period int, halfmonth int"
    ),
    "access_log_lines": "line string",
    "page_view_lines": "line string",
    "taxi_trips": "id bigint, lng double, lat double, time string",
    "item_ratings": "user_id bigint, item_id bigint, rating int",
    "ip_ranges": (
        "start_ip string, end_ip string, start_num bigint, end_num bigint, continent string, "
        "country string, province string, city string, district string, isp string, "
        "area_code string, country_en string, country_code string, lng double, lat double"
    ),
}

ACTION_COLUMNS = [f.strip().split(" ")[0] for f in SCHEMAS["visit_actions"].split(",")]
USER_COLUMNS = [f.strip().split(" ")[0] for f in SCHEMAS["shop_users"].split(",")]


def table_location(root: str, name: str) -> str:
    return posixpath.join(root, f"{name}.parquet")


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(root, name))
