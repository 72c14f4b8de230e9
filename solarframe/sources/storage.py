"""Where jobs keep the tables they write for later stages.

On a cluster every executor must see the same folder, so intermediate tables go under the shared folder
the session names in ``spark.checkpoint.dir``. Only a local session without that setting gets a fresh
folder of its own, which is also registered as its checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="solarframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder, for one job's output."""
    return f"{checkpoint_root(spark)}/solarframe/{name}/{uuid.uuid4().hex}"

