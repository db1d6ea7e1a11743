"""Session helpers: a shared work folder and sensible defaults.

Jobs that write intermediate tables, stream checkpoints or outputs put them
under the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster
that folder must be shared storage (HDFS, S3, ...); the library never picks a
machine-local folder there.  Only in local mode, when nothing is configured,
does it make a fresh temporary folder so that tests and laptops work.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Set from the session when unset and the master is local; raises on a
    cluster without the setting.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage for work tables"
        )
    root = tempfile.mkdtemp(prefix="ordertide-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(base, f"{name}.parquet")


def table_glob(base: str, name: str) -> str:
    """Files of table ``name``: ``<name>.parquet`` plus any landed parts
    ``<name>-<n>.parquet`` (a Hadoop glob, so it works on any file system)."""
    return f"{base.rstrip('/')}/{name}{{.parquet,-*.parquet}}"
