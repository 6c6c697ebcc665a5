"""Where jobs keep intermediate and output data.

Jobs write to the shared folder named by ``spark.checkpoint.dir`` (on a cluster this must be a
path every executor can reach, e.g. HDFS or object storage). Only when the session names none,
as in a local test session, a private temporary folder is created and set as checkpoint dir; on a
cluster that is an error, since each machine would write to a folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

from larder.errors import InvalidInput


def work_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when none is named."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not named and not sc.master.split("[")[0] == "local":
        raise InvalidInput("set spark.checkpoint.dir to a folder that all executors share")
    if not named:
        named = tempfile.mkdtemp(prefix="larder-")
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the work folder, for one run of one job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
