"""Session and work-folder helpers.

Jobs that keep state (stream checkpoints, stored tables) need a folder that
every executor can reach.  On a cluster that is the shared folder named by
``spark.checkpoint.dir``; it is read from the session and only filled in when
it is unset, as on a laptop or in tests.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app: str = "surgecast", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A session for command-line runs and tests (UI off, adaptive execution on).

    When the launcher already names a master (``spark-submit --master``), that
    master and its settings are kept; otherwise Spark runs locally on ``cores``.
    """
    from pyspark import SparkConf

    builder = SparkSession.builder.appName(app)
    if not SparkConf().contains("spark.master"):
        # Local mode runs everything in the driver JVM; whole documents need room in its heap.
        builder = (builder.master(f"local[{cores}]")
                   .config("spark.driver.memory", "4g")
                   .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    builder = (
        builder
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; in local mode a fresh local folder if it is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("on a cluster, spark.checkpoint.dir must name a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="surgecast-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, empty sub-folder of the checkpoint root for one run of a stateful job."""
    root = checkpoint_root(spark)
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path
