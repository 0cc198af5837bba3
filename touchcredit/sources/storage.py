"""Where jobs store their tables, and publishing models by name."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the session's ``spark.checkpoint.dir``.

    On a cluster this names storage every executor and the driver can reach.
    The setting is read, never invented; a session without it raises.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Spark adds a folder of its own per session to the one that setCheckpointDir was given.
        session_folder = spark.sparkContext.getCheckpointDir()
        configured = session_folder and os.path.dirname(session_folder.rstrip("/"))
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return configured.rstrip("/")


def workspace(spark: SparkSession, job: str, inputs: str) -> str:
    """Stable folder for one job over one input location.

    The same job over the same inputs always maps to the same folder, which is
    what makes a rerun or a restart after a stop land on the same tables.
    """
    # A URI (s3a://, hdfs://, abfss://) names the same place from every host;
    # only a bare local path is made absolute.
    canonical = inputs.rstrip("/") if "://" in inputs else os.path.abspath(inputs)
    tag = hashlib.sha1(canonical.encode("utf-8")).hexdigest()[:12]
    return f"{storage_root(spark)}/touchcredit/{job}-{tag}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` under ``name`` without storing it and return the named relation."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and return it.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a cache, and shortens the plan later stages recompute on failure.
    """
    return df.checkpoint(eager=True)
