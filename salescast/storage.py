"""Where jobs keep what they write: stored tables, stream progress and models.

Jobs that store tables take a root folder as an argument. Query helpers that need one derive it
from the session: the shared folder named by ``spark.checkpoint.dir`` (the folder the cluster
gives for reliable checkpoints). Each run gets a fresh sub-folder, so a run never reads or removes
another run's files.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this session's stored tables and checkpoints.

    That is the folder named by ``spark.checkpoint.dir``. A session on one machine may leave it
    out and uses a folder under its SQL warehouse; on a cluster that could be a folder that other
    machines don't see, so the setting is required there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not runs_on_one_machine(spark):
            raise ValueError(
                f"{CHECKPOINT_CONF} is not set: name a folder that the driver and all executors "
                "share when the session is started")
        root = join_path(spark.conf.get("spark.sql.warehouse.dir"), "salescast-checkpoints")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def runs_on_one_machine(spark: SparkSession) -> bool:
    """Whether tasks run inside the driver's own process (a ``local`` master)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder under the shared root for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return join_path(shared_root(spark), "runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the shared checkpoint folder.

    A later stage that loses an executor re-reads the checkpoint instead of recomputing the
    whole plan.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_path(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
