"""Storage jobs: date-partitioned action folders, catalog loads, order cells,
and reloading stored report rows.

Every job writes into a fresh folder under the shared work folder, so
replacing a copy never deletes files that another run or another job made.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize, run_dir
from shoplens.operators.ranking import with_row_index
from shoplens.plans.sessions import run_session_report
from shoplens.sources.catalog import replace_bucketed_table, replace_table
from shoplens.sources.cells import put_cells, read_cells, scan_cells, write_cells
from shoplens.sources.files import (load_delimited, read_parquet, write_delimited,
                                    write_parquet)
from shoplens.sources.tables import ACTION_COLUMNS, SCHEMAS, load

ORDER_FAMILY = "id"
ORDER_QUALIFIERS = {"order_id": "ordernumber", "dateid": "dateid"}


def actions_to_date_folders(spark: SparkSession, actions: DataFrame, path: str,
                            replace: bool = True) -> DataFrame:
    """Store actions as Parquet with one folder per filing date, replacing what
    ``path`` held, and read them back.

    The read names the schema, so ``date`` comes back as text exactly as
    written rather than as an inferred date.
    """
    write_parquet(actions, path, partition_by=["date"], replace=replace)
    return read_parquet(spark, path, SCHEMAS["visit_actions"]).select(*ACTION_COLUMNS)


def shop_tables_load(spark: SparkSession, actions: DataFrame, users: DataFrame,
                     folder: str) -> DataFrame:
    """Replace catalog tables ``user_visit_action`` and ``user_info`` with the inputs."""
    tables = {"user_visit_action": actions, "user_info": users}
    for name, df in tables.items():
        replace_table(spark, name, df, f"{folder}/{name}")
    counts = [spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count") for name in tables]
    return counts[0].unionByName(counts[1])


def store_actions_by_session(spark: SparkSession, actions: DataFrame, name: str, folder: str,
                             buckets: int) -> DataFrame:
    """Store actions as a catalog table bucketed by ``session_id`` and return it.

    Paid once, this layout lets every later session job run its whole-row
    de-duplication and its per-session aggregation without a shuffle, because
    both groupings contain ``session_id``.
    """
    replace_bucketed_table(spark, name, actions, folder, buckets, "session_id")
    return spark.table(name)


def text_exchange(spark: SparkSession, tables: dict[str, DataFrame],
                  folder: str) -> dict[str, DataFrame]:
    """Write tables as comma-delimited text under ``folder`` and load them with the types they had."""
    loaded = {}
    for name, df in tables.items():
        write_delimited(df, f"{folder}/{name}")
        schema = ", ".join(f"`{column}` {kind}" for column, kind in df.dtypes)
        loaded[name] = load_delimited(spark, f"{folder}/{name}", schema).select(df.columns)
    return loaded


def order_versions(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Orders numbered 1.. by (calendar date, order number); undated orders last."""
    calendar = days.select("dateid", F.make_date("theyear", "month", "day").alias("_day"))
    ordered = materialize(orders.join(calendar, "dateid", "left")
                                .orderBy(F.col("_day").asc_nulls_last(), F.col("ordernumber")))
    return with_row_index(ordered, "version").drop("_day")


def order_cells(orders: DataFrame, days: DataFrame) -> DataFrame:
    """Each order as cells under its location: order id and date id, versioned by date order."""
    return put_cells(order_versions(orders, days), "locationid", ORDER_FAMILY,
                     ORDER_QUALIFIERS, "version")


def run_actions_to_date_folders(spark: SparkSession, root: str) -> DataFrame:
    return actions_to_date_folders(spark, load(spark, root, "visit_actions"),
                                   run_dir(spark, "actions_by_date"))


STOCK_TABLES = ["stock_orders", "stock_order_lines", "calendar_days"]


def run_stock_text_exchange(spark: SparkSession, root: str) -> DataFrame:
    """Exchange the store's tables as text and return the order lines that came back."""
    tables = {name: load(spark, root, name) for name in STOCK_TABLES}
    return text_exchange(spark, tables, run_dir(spark, "stock_text"))["stock_order_lines"]


def run_shop_tables_load(spark: SparkSession, root: str) -> DataFrame:
    return shop_tables_load(spark, load(spark, root, "visit_actions"),
                            load(spark, root, "shop_users"), run_dir(spark, "shop_tables"))


def run_order_cells_write(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the order cells to a cell table and return the cells as stored."""
    location = path or run_dir(spark, "order_cells")
    write_cells(order_cells(load(spark, root, "stock_orders"), load(spark, root, "calendar_days")),
                location)
    return read_cells(spark, location)


def run_order_cells_scan(spark: SparkSession, root: str) -> DataFrame:
    cells = run_order_cells_write(spark, root)
    return scan_cells(cells, ORDER_FAMILY, list(ORDER_QUALIFIERS))


def run_session_report_reload(spark: SparkSession, root: str) -> DataFrame:
    """Run the session report into a new statistics table and read every stored row back."""
    location = run_dir(spark, "session_aggr_stat")
    run_session_report(spark, root, table=location)
    return spark.read.parquet(location)


# ---------------------------------------------------------------- oracles (DuckDB SQL)

ACTIONS_TO_DATE_FOLDERS_SQL = "SELECT * FROM visit_actions"

STOCK_TEXT_EXCHANGE_SQL = "SELECT * FROM stock_order_lines"

SHOP_TABLES_LOAD_SQL = """
SELECT 'user_visit_action' AS table_name, count(*) AS row_count FROM visit_actions
UNION ALL SELECT 'user_info', count(*) FROM shop_users
"""

ORDER_VERSIONS_SQL = """
WITH v AS (SELECT o.*, row_number() OVER (ORDER BY make_date(c.theyear, c.month, c.day) NULLS LAST,
                                                   o.ordernumber) AS version
           FROM stock_orders o LEFT JOIN calendar_days c ON c.dateid = o.dateid)
"""

ORDER_CELLS_WRITE_SQL = ORDER_VERSIONS_SQL + """
SELECT locationid AS row_key, 'id' AS family, 'order_id' AS qualifier, ordernumber AS value, version
FROM v
UNION ALL
SELECT locationid, 'id', 'dateid', dateid, version FROM v WHERE dateid IS NOT NULL
"""

ORDER_CELLS_SCAN_SQL = f"""
WITH cells AS ({ORDER_CELLS_WRITE_SQL})
SELECT row_key, max_by(value, version) FILTER (WHERE qualifier = 'order_id') AS order_id,
       max_by(value, version) FILTER (WHERE qualifier = 'dateid') AS dateid
FROM cells WHERE family = 'id' GROUP BY row_key
"""
