"""Store sales: yearly totals, largest orders, best items, and order/line views.

Lines join orders on the order number (a shuffle join of two growing tables)
and orders join the fixed calendar on the date id (a broadcast after a size
check).  Money is summed as DECIMAL(18,2) so totals are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import materialize
from shoplens.operators.joins import cogroup, join_nested, join_pairs
from shoplens.operators.ranking import max_per_group
from shoplens.sources.tables import load

MONEY = "decimal(18,2)"
LINE_FIELDS = ["rownum", "itemid", "number", "price", "amount"]


def money(col) -> F.Column:
    return F.col(col).cast(MONEY) if isinstance(col, str) else col.cast(MONEY)


def money_sum(col: str) -> F.Column:
    """Exact sum of a money column; null when every value is null."""
    return F.sum(money(col)).cast(MONEY)


def dated_lines(orders: DataFrame, lines: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct lines joined to their order and the order's calendar day."""
    calendar = days.select("dateid", "theyear")
    return (lines.dropDuplicates()
                 .join(orders.select("ordernumber", "dateid"), "ordernumber")
                 .join(calendar, "dateid"))


def sales_by_year(orders: DataFrame, lines: DataFrame, days: DataFrame) -> DataFrame:
    per_order = (dated_lines(orders, lines, days)
                 .groupBy("theyear", "ordernumber").agg(money_sum("amount").alias("amount")))
    return per_order.groupBy("theyear").agg(F.count(F.lit(1)).alias("order_count"),
                                            money_sum("amount").alias("total_amount"))


def sales_max_order_by_year(orders: DataFrame, lines: DataFrame, days: DataFrame) -> DataFrame:
    per_order = (dated_lines(orders, lines, days)
                 .groupBy("theyear", "ordernumber").agg(money_sum("amount").alias("total")))
    return (per_order.where(F.col("total").isNotNull()).groupBy("theyear")
                     .agg(F.max("total").alias("max_order_amount")))


def sales_best_item_by_year(orders: DataFrame, lines: DataFrame, days: DataFrame) -> DataFrame:
    per_item = (dated_lines(orders, lines, days)
                .groupBy("theyear", "itemid").agg(money_sum("amount").alias("item_amount")))
    return max_per_group(per_item, ["theyear"], "item_amount").select("theyear", "itemid",
                                                                       "item_amount")


def location_sales_totals(orders: DataFrame, lines: DataFrame, min_number: int = 1) -> DataFrame:
    kept = (lines.dropDuplicates().where(F.col("number") >= min_number)
                 .join(orders.select("ordernumber", "locationid"), "ordernumber"))
    return kept.groupBy("locationid").agg(F.count(F.lit(1)).alias("lines"),
                                          money_sum("amount").alias("amount"))


def order_line_totals(lines: DataFrame) -> DataFrame:
    return lines.agg(F.count(F.lit(1)).alias("line_count"),
                     F.count("amount").alias("amount_count"),
                     money_sum("amount").alias("amount_total"))


def order_line_cogroup(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return cogroup(orders, lines, "ordernumber", "headers", "lines",
                   ["locationid", "dateid"], LINE_FIELDS)


def order_with_lines_nested(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return join_nested(orders, lines, "ordernumber", "ord", "line")


def orphan_order_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    return lines.join(orders.select("ordernumber"), "ordernumber", "left_anti")


def _inputs(spark: SparkSession, root: str):
    return (load(spark, root, "stock_orders"), load(spark, root, "stock_order_lines"),
            load(spark, root, "calendar_days"))


def items_bought_together(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Ordered pairs of items that share ``min_orders`` orders or more, with confidence and lift."""
    baskets = materialize(lines.select("ordernumber", "itemid").distinct())
    orders = baskets.select("ordernumber").distinct().count()
    held = baskets.groupBy("itemid").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (join_pairs(baskets, "ordernumber", "itemid")
             .groupBy(F.col("l_itemid").alias("a"), F.col("r_itemid").alias("b"))
             .agg(F.count(F.lit(1)).alias("orders_together"))
             .where(F.col("orders_together") >= min_orders))
    both = pairs.select("orders_together", F.inline(F.array(
        F.struct(F.col("a").alias("itemid"), F.col("b").alias("other_itemid")),
        F.struct(F.col("b").alias("itemid"), F.col("a").alias("other_itemid")))))
    other = held.select(F.col("itemid").alias("other_itemid"), F.col("orders").alias("other_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return both.join(held, "itemid").join(other, "other_itemid").select(
        "itemid", "other_itemid", "orders_together", confidence.alias("confidence"),
        (F.col("orders_together") * F.lit(float(orders)) / (F.col("orders") * F.col("other_orders")))
        .alias("lift"))


def run_items_bought_together(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    return items_bought_together(load(spark, root, "stock_order_lines"), min_orders)


def run_sales_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_by_year(*_inputs(spark, root))


def run_sales_max_order_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_max_order_by_year(*_inputs(spark, root))


def run_sales_best_item_by_year(spark: SparkSession, root: str) -> DataFrame:
    return sales_best_item_by_year(*_inputs(spark, root))


def run_location_sales_totals(spark: SparkSession, root: str) -> DataFrame:
    return location_sales_totals(load(spark, root, "stock_orders"),
                                 load(spark, root, "stock_order_lines"))


def run_order_line_totals(spark: SparkSession, root: str) -> DataFrame:
    return order_line_totals(load(spark, root, "stock_order_lines"))


def run_order_line_cogroup(spark: SparkSession, root: str) -> DataFrame:
    return order_line_cogroup(load(spark, root, "stock_orders"),
                              load(spark, root, "stock_order_lines"))


def run_order_with_lines_nested(spark: SparkSession, root: str) -> DataFrame:
    return order_with_lines_nested(load(spark, root, "stock_orders"),
                                   load(spark, root, "stock_order_lines"))


def run_orphan_order_lines(spark: SparkSession, root: str) -> DataFrame:
    return orphan_order_lines(load(spark, root, "stock_orders"),
                              load(spark, root, "stock_order_lines"))


# ---------------------------------------------------------------- oracles (DuckDB SQL)

DATED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM stock_order_lines),
m AS (SELECT l.*, c.theyear FROM l JOIN stock_orders o USING (ordernumber)
      JOIN calendar_days c ON c.dateid = o.dateid)
"""

SALES_BY_YEAR_SQL = DATED_LINES_SQL + """
SELECT theyear, count(DISTINCT ordernumber) AS order_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_amount
FROM m GROUP BY theyear
"""

SALES_MAX_ORDER_BY_YEAR_SQL = DATED_LINES_SQL + """
, o AS (SELECT theyear, ordernumber, sum(CAST(amount AS DECIMAL(18,2))) AS total FROM m GROUP BY ALL)
SELECT theyear, CAST(max(total) AS DECIMAL(18,2)) AS max_order_amount
FROM o WHERE total IS NOT NULL GROUP BY theyear
"""

SALES_BEST_ITEM_BY_YEAR_SQL = DATED_LINES_SQL + """
, i AS (SELECT theyear, itemid, CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS item_amount
        FROM m GROUP BY ALL HAVING item_amount IS NOT NULL)
SELECT theyear, itemid, item_amount FROM i
WHERE item_amount = (SELECT max(item_amount) FROM i i2 WHERE i2.theyear = i.theyear)
"""

LOCATION_SALES_TOTALS_SQL = """
SELECT o.locationid, count(*) AS lines,
       CAST(sum(CAST(l.amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount
FROM (SELECT DISTINCT * FROM stock_order_lines) l JOIN stock_orders o USING (ordernumber)
WHERE l.number >= 1 GROUP BY o.locationid
"""

ORDER_LINE_TOTALS_SQL = """
SELECT count(*) AS line_count, count(amount) AS amount_count,
       CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS amount_total
FROM stock_order_lines
"""

ORDER_LINE_COGROUP_SQL = """
WITH h AS (SELECT ordernumber,
                  list({'locationid': locationid, 'dateid': dateid}
                       ORDER BY locationid NULLS FIRST, dateid NULLS FIRST) AS headers
           FROM stock_orders GROUP BY ordernumber),
l AS (SELECT ordernumber,
             list({'rownum': rownum, 'itemid': itemid, 'number': number, 'price': price,
                   'amount': amount}
                  ORDER BY rownum NULLS FIRST, itemid NULLS FIRST, number NULLS FIRST,
                           price NULLS FIRST, amount NULLS FIRST) AS lines
      FROM stock_order_lines GROUP BY ordernumber)
SELECT coalesce(h.ordernumber, l.ordernumber) AS ordernumber, coalesce(h.headers, []) AS headers,
       coalesce(l.lines, []) AS lines
FROM h FULL JOIN l ON h.ordernumber = l.ordernumber
"""

ORDER_WITH_LINES_NESTED_SQL = """
SELECT {'ordernumber': o.ordernumber, 'locationid': o.locationid, 'dateid': o.dateid} AS ord,
       {'ordernumber': l.ordernumber, 'rownum': l.rownum, 'itemid': l.itemid, 'number': l.number,
        'price': l.price, 'amount': l.amount} AS line
FROM stock_orders o JOIN stock_order_lines l ON o.ordernumber = l.ordernumber
"""

ORPHAN_ORDER_LINES_SQL = """
SELECT * FROM stock_order_lines l
WHERE NOT EXISTS (SELECT 1 FROM stock_orders o WHERE o.ordernumber = l.ordernumber)
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT ordernumber, itemid FROM stock_order_lines),
n AS (SELECT itemid, count(*) AS n FROM b GROUP BY itemid),
p AS (SELECT x.itemid AS a, y.itemid AS b, count(*) AS n FROM b x JOIN b y USING (ordernumber)
      WHERE x.itemid <> y.itemid GROUP BY ALL HAVING count(*) >= 2)
SELECT a AS itemid, b AS other_itemid, p.n AS orders_together, p.n / x.n AS confidence,
       (p.n / x.n) / (y.n / (SELECT count(DISTINCT ordernumber) FROM b)) AS lift
FROM p JOIN n x ON x.itemid = a JOIN n y ON y.itemid = b
"""
