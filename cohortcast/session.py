"""Where jobs write: the shared folder the cluster names in ``spark.checkpoint.dir``.

Jobs that publish outputs or cut lineage write under that folder, so that a lost executor or a
restarted application finds the same files.  A local temporary folder is chosen only when the
session names none, as in a test on one machine.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared base folder of this session: ``spark.checkpoint.dir``.

    When the session names none and has no checkpoint directory yet, a fresh local folder is
    made the checkpoint directory (a single-machine session, such as a test).
    """
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    sc = spark.sparkContext
    if base:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
        return base.rstrip("/")
    if not sc.getCheckpointDir():
        if not sc.master.split("[")[0] == "local":
            raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortcast-"))
    # setCheckpointDir adds a per-application folder; its parent is the base.
    return sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def output_dir(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Stable folder for the outputs of job ``name`` over the inputs in ``data_dir``.

    A rerun over the same inputs finds (and replaces or resumes) the same folder; runs over
    other inputs never share it.
    """
    base = f"{shared_root(spark)}/cohortcast-output/{name}"
    if data_dir is None:
        return base
    tag = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{base}/{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: it writes under the shared root."""
    shared_root(spark)
