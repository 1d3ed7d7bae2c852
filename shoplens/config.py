"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job assumes: UTC wall-clock, adaptive execution (runtime
# broadcast of small sides, skew-join splitting, partition coalescing).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


MB = 1 << 20


def scale_conf(input_bytes: int, cores: int) -> dict:
    """Partition sizing for a run over ``input_bytes`` of Parquet on ``cores`` cores.

    * Scan splits of 256 MB: Parquet reads only the projected columns, so a
      split decodes to well under a task's memory, and there are few tasks.
    * Initial shuffle partitions: one per GB of input (shuffled data is
      usually far smaller after projection and map-side combining), at least
      three waves of tasks; adaptive execution then merges small partitions
      towards 256 MB (by size, not by maximum parallelism, which suits a busy
      shared cluster) and splits skewed join partitions above 1 GB.
    """
    partitions = max(3 * cores, -(-input_bytes // (1024 * MB)))
    return {
        "spark.sql.files.maxPartitionBytes": str(256 * MB),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MB),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(1024 * MB),
    }


def build_session(master: str = "local[*]", app_name: str = "shoplens",
                  shuffle_partitions: int = 8, conf: dict | None = None,
                  input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    With ``input_bytes`` (and the cluster's total ``cores``) the partition
    sizing of ``scale_conf`` replaces the fixed ``shuffle_partitions``.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if input_bytes is not None:
        settings.update(scale_conf(input_bytes, cores or 8))
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone: every time column in the data is UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage that
    every executor sees; a cluster session without it is an error.  Only a
    local-mode session without it (local runs and tests) gets a new local
    folder, installed as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = sc.getCheckpointDir()
    if current:
        return posixpath.dirname(current.rstrip("/"))
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(local)
    return local


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Recomputing a checkpointed DataFrame reads the saved partitions, so two
    passes over it (or a retried task) see identical rows in identical order.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, not yet existing folder under the work folder for one job run."""
    return posixpath.join(work_dir(spark), "shoplens", job, f"run-{uuid.uuid4().hex}")


def table_path(spark: SparkSession, name: str) -> str:
    """Stable location of a named result table under the work folder."""
    return posixpath.join(work_dir(spark), "shoplens", "tables", name)
