"""Session settings and the shared folders that jobs write to.

Jobs that store tables or exports need a folder every executor can
reach. They use, in this order, the ``spark.skyledger.output.dir`` setting or a
``skyledger`` folder under ``spark.checkpoint.dir``. Only a local-mode session
without either falls back to a fresh folder under the system temporary folder.
Each run writes into its own new subfolder, so no run overwrites what another
run (or the plan being written) still reads.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.skyledger.output.dir"
CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "skyledger", **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions. The Spark UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(key, None)
    return value or None


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The folder under which jobs write their outputs."""
    out = _conf(spark, OUTPUT_DIR_CONF)
    if out:
        return out.rstrip("/")
    ckpt = _conf(spark, CHECKPOINT_DIR_CONF)
    if ckpt:
        return ckpt.rstrip("/") + "/skyledger"
    if is_local(spark):
        return tempfile.mkdtemp(prefix="skyledger-")
    raise RuntimeError(
        f"set {OUTPUT_DIR_CONF} or {CHECKPOINT_DIR_CONF} to a folder shared by all executors"
    )


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its Hadoop file system (local, HDFS, object stores)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
