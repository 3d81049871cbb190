"""Session helpers.

Library code never creates a session on its own: jobs take the caller's
``SparkSession``.  ``local_session`` exists for tests, benchmarks and
notebooks; ``checkpoint_dir`` reads the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and only falls back to a fresh local folder when the
setting is absent, which is the case in local test sessions.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  driver_memory: str = "8g", app_name: str = "skyfold") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", driver_memory))
    for key, value in _SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    ``spark.checkpoint.dir`` names a folder every executor can reach.  A local
    session without the setting gets a fresh temporary folder; on a cluster,
    where executors cannot see the driver's disk, the setting must be present.
    """
    sc = spark.sparkContext
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if conf_dir or current:
        if current is None:
            sc.setCheckpointDir(conf_dir)
        return conf_dir or current
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="skyfold-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path under the shared checkpoint folder for intermediate tables."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """The caller's folder for result tables, or a new one in the session's shared folder."""
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def cut_lineage(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it once.

    A reliable checkpoint on its own evaluates the plan twice (once for the
    action, once to write the files); persisting first lets the write reuse the
    computed partitions.  The cache is released once the files are written.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def stored(df, name: str = "table"):
    """``df`` written once as Parquet to the shared folder and read back from there.

    Like ``cut_lineage``, but compressed and with column pruning on later reads,
    which suits tables that grow with the input.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
