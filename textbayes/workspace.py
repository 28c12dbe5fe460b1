"""Where jobs write their intermediate and output tables.

Jobs write to the shared folder the cluster names in ``spark.checkpoint.dir``. That
folder must be reachable from every executor (HDFS, object storage or a shared mount),
so a written table survives the loss of an executor and cuts long lineages. Only a
local-mode session without the setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder, taken from ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        current = sc.getCheckpointDir()
        if current:
            base = current.rsplit("/", 1)[0]
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        base = tempfile.mkdtemp(prefix="textbayes-")
        spark.conf.set("spark.checkpoint.dir", base)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base.rstrip("/") + "/rdd-checkpoints")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared work folder for one run of a job."""
    return f"{shared_dir(spark)}/textbayes/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store Spark reads it from. Nothing of it is read."""
    try:
        spark.read.text(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True
