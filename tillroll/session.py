"""Session helpers: the shared working folder and common settings.

Jobs that write intermediate or result tables need a folder every executor
can reach. On a cluster that is the folder named by ``spark.checkpoint.dir``
(or ``tillroll.workspace`` when set). Only in local mode, where the driver is
the whole cluster, is a private temporary folder created when neither is set.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

WORKSPACE_CONF = "tillroll.workspace"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def workspace(spark: SparkSession) -> str:
    """Root folder for tables and models written by jobs of this session."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if root:
        return root.rstrip("/")
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir (or tillroll.workspace) to a folder shared by all executors"
            )
        ckpt = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(ckpt)
    root = f"{ckpt.rstrip('/')}/tillroll"
    spark.conf.set(WORKSPACE_CONF, root)
    return root


def _code_version() -> str:
    """Hash of this package's source, so results of other code are never reused."""
    digest = hashlib.sha1()
    package = os.path.dirname(os.path.abspath(__file__))
    for folder, _, files in sorted(os.walk(package)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(fh.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def dataset_folder(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """Folder for everything derived from the tables in ``data_dir``.

    Results derived from one input location by this version of the code share
    a folder, so a warehouse loaded or a model fitted by one job is reused by
    the next one in the same workspace.
    """
    tag = hashlib.sha1(f"{os.path.abspath(data_dir)}|{CODE_VERSION}".encode()).hexdigest()[:12]
    return f"{workspace(spark)}/{purpose}/{tag}"


def new_run_id() -> str:
    """Sortable, unique id for one run of a job."""
    now = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"
