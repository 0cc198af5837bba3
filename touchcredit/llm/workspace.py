"""The shared folder for intermediate results."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names; a session without one gets a temporary folder, which suits local runs only."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        context = spark.sparkContext
        if not context.getCheckpointDir():
            context.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        folder = context.getCheckpointDir()
    return folder


def new_folder(spark: SparkSession) -> str:
    """A folder of its own in the shared folder, for one run."""
    return f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
