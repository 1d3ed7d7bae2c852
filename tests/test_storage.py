"""Round trips through files, catalog tables and cell tables, each in a new folder."""

import os

import pytest
from pyspark.sql import functions as F

from shoplens.config import run_dir
from shoplens.plans import storage as ST
from shoplens.plans.users import users_from_json
from shoplens.sources import catalog, cells
from shoplens.sources.tables import ACTION_COLUMNS, load
from tests.helpers import spark_rows


def test_date_folders_round_trip_twice(spark, odd_dir):
    actions = load(spark, odd_dir, "visit_actions")
    path = run_dir(spark, "test_date_folders")
    first = ST.actions_to_date_folders(spark, actions, path)
    assert first.columns == ACTION_COLUMNS
    assert spark_rows(first) == spark_rows(actions)
    again = ST.actions_to_date_folders(spark, actions, path)
    assert spark_rows(again) == spark_rows(actions)
    assert first.schema["date"].dataType.simpleString() == "string"


def test_catalog_replace_is_not_additive(spark, odd_dir):
    actions = load(spark, odd_dir, "visit_actions")
    users = load(spark, odd_dir, "shop_users")
    for _ in range(2):
        got = {r.table_name: r.row_count for r in ST.shop_tables_load(
            spark, actions, users, run_dir(spark, "test_tables")).collect()}
    assert got == {"user_visit_action": actions.count(), "user_info": users.count()}
    assert spark_rows(catalog.read_table(spark, "user_info")) == spark_rows(users)


def test_repeated_run_replaces_only_its_own_rows(spark, tmp_path):
    def load_run(run, *numbers):
        df = spark.createDataFrame([(n,) for n in numbers], "x int")
        catalog.create_and_insert(spark, "loaded_numbers", df, str(tmp_path / "t"), run)
        return sorted((r.x, r.run) for r in spark.table("loaded_numbers").collect())

    assert load_run("monday", 1, 2) == [(1, "monday"), (2, "monday")]
    assert load_run("tuesday", 2) == load_run("tuesday", 2) == [(1, "monday"), (2, "monday"), (2, "tuesday")]
    assert load_run("monday") == [(2, "tuesday")]
    with pytest.raises(ValueError):
        load_run("o'clock", 1)


def broken(spark):
    """Rows whose computation fails while they are written."""
    return spark.range(5).select(F.expr("IF(id = 3, raise_error('lost'), id)").cast("long").alias("x"))


def test_failed_write_leaves_the_table(spark, tmp_path):
    good = spark.range(3).toDF("x")
    catalog.replace_table(spark, "kept_numbers", good, str(tmp_path / "a"))
    catalog.create_and_insert(spark, "kept_runs", good, str(tmp_path / "r"), "day")
    with pytest.raises(Exception, match="lost"):
        catalog.replace_table(spark, "kept_numbers", broken(spark), str(tmp_path / "b"))
    with pytest.raises(Exception, match="lost"):
        catalog.create_and_insert(spark, "kept_runs", broken(spark), str(tmp_path / "r"), "day")
    assert spark.table("kept_numbers").count() == spark.table("kept_runs").count() == 3
    catalog.replace_table(spark, "kept_numbers", good.limit(1), str(tmp_path / "c"))
    assert spark.table("kept_numbers").count() == 1


def test_replaced_rows_are_those_covered(spark, tmp_path):
    def put(rows, covered):
        catalog.replace_rows(spark, "day_counts", spark.createDataFrame(rows, "day string, n int"),
                             F.col("day").isin(covered), str(tmp_path))
        return sorted(tuple(r) for r in spark.table("day_counts").collect())

    assert put([("mon", 1), ("tue", 2)], ["mon", "tue"]) == [("mon", 1), ("tue", 2)]
    assert put([("wed", 3)], ["tue", "wed"]) == [("mon", 1), ("wed", 3)]


def test_sql_takes_values_and_tables_as_parameters(spark):
    scores = spark.createDataFrame([("a", 11, 50), ("a", 11, 60), ("it's", 9, 70)],
                                   "name string, age int, score int")
    sql = "SELECT name, sum(score + :bonus) AS s FROM IDENTIFIER(:scores) WHERE {} GROUP BY name"
    by_age = catalog.sql_over_views(spark, sql.format("age >= :age"), {"scores": scores},
                                    {"bonus": 110, "age": 11})
    assert [(r.name, r.s) for r in by_age.collect()] == [("a", 330)]
    for name, want in (("it's", [("it's", 71)]), ("x' OR 'a' = 'a", [])):
        found = catalog.sql_over_views(spark, sql.format("name = :name"), {"scores": scores},
                                       {"bonus": 1, "name": name})
        assert [(r.name, r.s) for r in found.collect()] == want
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("scores")]


def test_text_exchange_keeps_every_value(spark, tmp_path):
    rows = [("a,b", 1, 0.1), ("", 2, None), (None, None, -0.0), ("\\N", 3, 1e-300), (" x\\\r\n\"'\\s ", 4, 1 / 3),
            ("\\\\n", 5, float("inf")), ("\u2028漢字\x00", 6, 2.5), ("a,b", 1, 0.1)]
    df = spark.createDataFrame(rows, "s string, n int, d double")
    for sep in (",", "|", "\t"):
        back = ST.text_exchange(spark, {"t": df}, str(tmp_path / f"sep{ord(sep)}"))["t"]
        assert spark_rows(back) == spark_rows(df) and back.dtypes == df.dtypes


def test_users_from_damaged_json_leave_the_earlier_copy(spark, tmp_path):
    """Users made up for this test."""
    (tmp_path / "good").write_text('{"user_id": 9007199254740993, "name": "7", "city": " \\"A\\"\\n "}\n')
    (tmp_path / "bad").write_text('{"user_id": 1}\n{"user_id": \n')
    stored = users_from_json(spark, str(tmp_path / "good"), str(tmp_path / "s1")).first()
    assert (stored.user_id, stored.name, stored.city, stored.sex) == (9007199254740993, "7", ' "A"\n ', None)
    with pytest.raises(Exception):
        users_from_json(spark, str(tmp_path / "bad"), str(tmp_path / "s2"))
    assert spark.table("registered_users").count() == 1


def test_cells_last_write_wins(spark, tmp_path):
    path = str(tmp_path / "cells")
    first = spark.createDataFrame([("L1", "O1", "d1", 1), ("L1", "O2", None, 2),
                                   ("L2", "O3", "d3", 3)], "loc string, o string, d string, v long")
    cells.write_cells(cells.put_cells(first, "loc", "id", {"order_id": "o", "dateid": "d"}, "v"),
                      path)
    got = {r.row_key: (r.order_id, r.dateid) for r in cells.scan_cells(
        spark.read.parquet(path), "id", ["order_id", "dateid"]).collect()}
    assert got == {"L1": ("O2", "d1"), "L2": ("O3", "d3")}


def test_order_versions_put_undated_orders_last(spark):
    orders = spark.createDataFrame([("O2", "L", "2019-3-7"), ("O1", "L", "2019-3-8"),
                                    ("O0", "L", "2019-2-30"), ("O3", "L", None)],
                                   "ordernumber string, locationid string, dateid string")
    days = spark.createDataFrame([("2019-3-7", 201903, 2019, 3, 7, 1, 1, 1, 1, 1),
                                  ("2019-3-8", 201903, 2019, 3, 8, 1, 1, 1, 1, 1)],
                                 "dateid string, years int, theyear int, month int, day int, "
                                 "weekday int, week int, quarter int, period int, halfmonth int")
    got = {r.ordernumber: r.version for r in ST.order_versions(orders, days).collect()}
    assert got == {"O2": 1, "O1": 2, "O0": 3, "O3": 4}


def test_run_folders_are_new_each_time(spark):
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and not os.path.exists(a.removeprefix("file:"))


def test_session_rollup_on_bucketed_actions_needs_no_shuffle(spark, sf_dir, capsys):
    from shoplens.plans import sessions as S
    actions = load(spark, sf_dir, "visit_actions")
    stored = ST.store_actions_by_session(spark, actions, "actions_by_session",
                                         run_dir(spark, "actions_by_session"), 8)
    rollup = S.session_rollup(stored, stored_by_session=True)
    assert spark_rows(rollup) == spark_rows(S.session_rollup(actions))
    capsys.readouterr()
    rollup.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan, plan
