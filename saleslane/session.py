"""Session settings and the shared work folder.

Jobs that write (sinks, checkpoints, models, compacted tables) place their
output under the folder the cluster names in ``spark.checkpoint.dir``; that
folder must be on storage every executor and the Spark driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a production session should carry: adaptive execution (coalescing,
# skew-join splitting, broadcast at runtime) and UTC as the session zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}


def build_session(app_name: str = "saleslane", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session.

    Raises when neither ``spark.checkpoint.dir`` nor a context checkpoint
    folder is set: a machine-local default would break on a cluster.
    """
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_folder(spark)}/saleslane/{job}/{uuid.uuid4().hex}"
