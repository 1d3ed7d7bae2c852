"""Side counters and results survive task retries.

A separate Spark process (local mode with retries allowed) reads input through
a step that fails on every task's first attempt, standing in for lost
executors; the retried run must give the same rollup and the same counters.
"""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import json, sys
    from pyspark import TaskContext
    from shoplens.config import build_session
    from shoplens.plans import sessions as S
    from shoplens.sources.tables import load

    spark = build_session("local[2,4]", shuffle_partitions=4,
                          conf={"spark.checkpoint.dir": sys.argv[2]})
    spark.sparkContext.setLogLevel("OFF")
    actions = load(spark, sys.argv[1], "visit_actions").repartition(4)

    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("simulated executor loss")
        yield from batches

    flaky = actions.mapInPandas(fail_first_attempt, actions.schema)
    results = {}
    for name, df in (("clean", actions), ("flaky", flaky)):
        sums = {c: "sum" for c in ["step_count", *S.KIND_COUNTS]}
        total = S.session_summaries(df).agg(sums).first().asDict()
        results[name] = {k: int(v) for k, v in total.items()}
    print(json.dumps(results))
""")


def test_counters_do_not_change_when_tasks_are_retried(sf_dir, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo)
    out = subprocess.run([sys.executable, "-c", SCRIPT, sf_dir, str(tmp_path)],
                         capture_output=True, text=True, env=env, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    results = json.loads(out.stdout.strip().splitlines()[-1])
    assert results["flaky"] == results["clean"]
    assert results["clean"]["sum(actions)"] > 0
