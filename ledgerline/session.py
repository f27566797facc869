"""Session settings and lineage cuts.

``build_session`` is for command-line runs; operators never create a session.  The
settings favour adaptive execution: partition coalescing, runtime broadcast conversion and
skew-join splitting all come from it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ui.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app: str = "ledgerline", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    value = spark.conf.get("spark.checkpoint.dir", None)
    return value or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; when a local session names none, one under its warehouse folder.

    On a cluster every executor must reach the folder, which only the user can tell, so there it has to be named.
    """
    found = checkpoint_dir(spark)
    if found:
        return found
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    folder = f"{warehouse.rstrip('/')}/_ledgerline_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's checkpoint folder.

    Used where a result must read the same on every evaluation (for example the sampled
    bounds of a range partitioning) and must survive the loss of the executors that
    computed it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str, root: str) -> str:
    """The lasting folder for what the job ``name`` writes from the tables under ``root``.

    It lies in the folder that the setting ``spark.ledgerline.output.dir`` names, else with the
    session's own tables in ``spark.sql.warehouse.dir``.  Every session finds the same folder, so a
    rerun replaces earlier output and a stream resumes; two inputs never share one.
    """
    base = spark.conf.get("spark.ledgerline.output.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/ledgerline/{name}/{hashlib.sha1(root.rstrip('/').encode()).hexdigest()[:12]}"
