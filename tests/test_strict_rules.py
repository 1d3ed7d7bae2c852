"""Values that end in a line break or hold a near miss of the expected shape."""

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F
from shoplens.functions.text import strict_int
from shoplens.functions.times import parse_action_time
from shoplens.plans.messages import APP_TOPIC, app_log_json_fields
from shoplens.plans.sessions import session_rollup
from shoplens.plans.storage import run_order_cells_scan, run_order_cells_write
from shoplens.sources.tables import load
from shoplens.streaming.jobs import clean_message
from tests.helpers import spark_rows


def one(spark, value, column):
    return spark.createDataFrame([(value,)], "v string").select(column).first()[0]


@pytest.mark.parametrize("text, cleaned", [("a>>>b>>>>", "b"), ("a>>>>", ">"), ("a>>>", ""), ("a", "a"),
                                           (">>>b", "b")])
def test_text_after_the_first_marker(spark, text, cleaned):
    assert one(spark, text, clean_message(F.col("v"))) == cleaned


@pytest.mark.parametrize("text, valid", [("2026-03-05 7:03:09", True), ("2026-03-05 007:03:09", False),
                                         ("+12026-03-05 07:03:09", False), ("2026-03-05 07:03:09\n", False)])
def test_action_times_have_a_fixed_shape(spark, text, valid):
    assert (one(spark, text, parse_action_time("v")) is not None) == valid


def test_only_whole_json_objects_give_rows(spark):
    values = ['{"level":"A"}', '{"level":"A"} trailing', '{"a":1}{"b":2}', "{'level':'A'}", '{"a":1},{"b":2}',
              '{"a":1},2', "[1]", "3", ' {"level":"B","x":null} ', '{"level":"C","level":"D"}']
    rows = spark.createDataFrame([(APP_TOPIC, 0, i, v) for i, v in enumerate(values)],
                                 "topic string, partition int, offset long, value string")
    got = {r.offset: r.level for r in app_log_json_fields(rows).collect()}
    assert set(got) == {0, 8, 9} and got[0] == "A" and got[8] == "B" and got[9] in ("C", "D")


def test_rewritten_cells_count_once(spark, sf_dir, tmp_path):
    path = str(tmp_path / "cells")
    once = spark_rows(run_order_cells_write(spark, sf_dir, path))
    assert spark_rows(run_order_cells_write(spark, sf_dir, path)) == once
    assert run_order_cells_scan(spark, sf_dir).count() > 0


def test_session_rollup_shuffles_raw_rows_once(spark, sf_dir, capsys):
    """Only sums, one row for each session and stretch of time, are shuffled after that."""
    session_rollup(load(spark, sf_dir, "visit_actions")).explain()
    plan = capsys.readouterr().out
    merge, raw = [part.splitlines()[0] for part in plan.split("Exchange ")[1:]]
    assert "hashpartitioning(session_id" in merge and "ENSURE_REQUIREMENTS" in merge
    assert "_stretch" in raw and "REPARTITION_BY_COL" in raw
    assert "partial_" in plan.split("Exchange ")[1].splitlines()[1]


SAMPLES = """
import sys
from shoplens.config import build_session
from shoplens.operators.sampling import sample_exact
from shoplens.plans.sessions import run_actions_sample
spark = build_session(f"local[{sys.argv[2]}]", conf={"spark.sql.files.maxPartitionBytes": sys.argv[3]})
rows = run_actions_sample(spark, sys.argv[1])
users = spark.read.parquet(sys.argv[1] + "/shop_users.parquet")
print(sorted(map(str, rows.collect())) == [], hash(tuple(sorted(map(str, rows.collect())))),
      hash(tuple(sorted(map(str, sample_exact(users, 50, replace=True, seed=3).collect())))))
"""


def test_samples_do_not_depend_on_cores(spark, sf_dir, tmp_path):
    root = tmp_path / "shop"
    load(spark, sf_dir, "visit_actions").repartition(5).write.parquet(str(root / "visit_actions.parquet"))
    load(spark, sf_dir, "shop_users").write.parquet(str(root / "shop_users.parquet"))
    home = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=home, PYTHONHASHSEED="0")
    seen = [subprocess.run([sys.executable, "-c", SAMPLES, str(root), cores, size], capture_output=True,
                           text=True, env=env, timeout=300).stdout.split("\n")[-2]
            for cores, size in (("1", "128m"), ("8", "100k"))]
    assert seen[0] == seen[1] and seen[0].startswith("False")
