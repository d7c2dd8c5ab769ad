"""Spark session settings and the shared work folder for written tables and checkpoints."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalescing, skew-join splitting and
# runtime broadcast choice), UTC for timestamps and the corrected datetime parser.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "healthstar", driver_memory: str = "8g", conf: dict | None = None
) -> SparkSession:
    """A session with ``RECOMMENDED_CONF``; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), "spark.driver.memory": driver_memory}
    for k, v in {**settings, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh local folder is made and
    recorded in the session; on a cluster the setting is required, because a machine-local
    folder is not visible to every executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="healthstar-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one job's written tables."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(spark: SparkSession, df, purpose: str):
    """Write ``df`` as a Parquet table in a new folder under the checkpoint root and read it back.

    Later steps that read the result several times then scan files instead of recomputing
    its plan, and the lineage is cut there, so a lost executor costs a re-read, not a rerun.
    """
    path = f"{new_work_dir(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that Python steps need no installation there."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="healthstar-code-")), "healthstar")
        shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package))
        context.addPyFile(f"{archive}.zip")
        _shipped.add(context.applicationId)
