"""Where jobs keep intermediate and landed data.

Lineage is cut with reliable checkpoints or with tables written under the
shared folder named by ``spark.checkpoint.dir``, so a lost executor never
loses work that later stages need. The library only reads that setting; the
deployment sets it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class CheckpointDirMissing(RuntimeError):
    pass


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    The SparkContext picks ``spark.checkpoint.dir`` up at start; a session that
    set it later still has it in its SQL conf, and it is applied here.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getConf().get(CHECKPOINT_DIR_KEY, None)
    if not configured:
        raise CheckpointDirMissing(
            f"Set {CHECKPOINT_DIR_KEY} to a folder all executors share; streams, landed tables "
            "and corpus tools keep their state there."
        )
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/trailsync/{name}-{uuid.uuid4().hex}"
