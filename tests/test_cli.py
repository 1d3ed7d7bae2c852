"""The command-line runner."""

import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run_cli(*args, timeout=600):
    env = dict(os.environ, PYTHONPATH=REPO,
               PYSPARK_SUBMIT_ARGS="--master local[2] --conf spark.ui.enabled=false pyspark-shell")
    return subprocess.run([sys.executable, "-m", "shoplens", *args], capture_output=True,
                          text=True, env=env, timeout=timeout)


def test_list_names_every_job():
    out = run_cli("list")
    assert out.returncode == 0
    names = out.stdout.split()
    assert {"session_report", "sales_by_year", "stream_running_word_count"} <= set(names)


def test_run_writes_the_result(spark, sf_dir, tmp_path):
    target = str(tmp_path / "sales")
    out = run_cli("run", "sales_by_year", "--input", sf_dir, "--output", target)
    assert out.returncode == 0, out.stderr[-2000:]
    from shoplens.plans.sales import run_sales_by_year
    from tests.helpers import spark_rows
    assert spark_rows(spark.read.parquet(target)) == spark_rows(run_sales_by_year(spark, sf_dir))


def test_unknown_job_is_an_error():
    assert run_cli("run", "no_such_job", "--input", "x", "--output", "y").returncode != 0
