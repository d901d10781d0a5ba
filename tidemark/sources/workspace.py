"""Run folders for gold, staging and checkpoint data.

Jobs write their tables under the shared folder the cluster names in
``spark.checkpoint.dir``; each run takes a fresh, uniquely named sub-folder so
that reruns never collide and nothing has to be cleared.  Only when the
session is local and names no checkpoint folder, as in tests, is a fresh local
folder created and registered; on a cluster a missing setting is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        sc = spark.sparkContext
    except Exception:
        return None
    value = sc.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return sc.getCheckpointDir()


def _register_checkpoint_dir(spark: SparkSession, root: str) -> None:
    try:
        sc = spark.sparkContext
    except Exception:
        return
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for job output; created locally only when unset.

    The folder is also registered as the SparkContext's checkpoint folder, so
    ``DataFrame.checkpoint`` writes there.
    """
    root = _configured_checkpoint_dir(spark)
    if not root:
        master = spark.conf.get("spark.master", "")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidemark-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            # Sessions that refuse core settings at run time still get the
            # folder as the SparkContext's checkpoint folder below.
            pass
    root = root.rstrip("/")
    _register_checkpoint_dir(spark, root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path for one run of one job (not yet created)."""
    return f"{scratch_root(spark)}/tidemark-runs/{label}-{uuid.uuid4().hex[:12]}"
