"""Session settings and the shared folder the jobs write to."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

# Settings every entry point relies on: UTC display of timestamps and
# adaptive execution, which coalesces small shuffles and splits skewed
# join partitions at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "journey-attribution",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and reliable checkpoints below it.  When the
    setting is absent and Spark runs in local mode, a fresh temporary folder
    is taken and registered as the checkpoint folder; on a cluster the
    setting is required, because a machine-local folder would not be seen by
    the executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # setCheckpointDir adds a per-context subfolder; its parent is the
        # folder the user named.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="journey-attribution-")
    sc.setCheckpointDir(folder)
    return folder


_sent: set[str] = set()


def send_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of all executors.

    Jobs with Python functions call it first; it does nothing from the second
    call in an application on.
    """
    context = spark.sparkContext
    if context.applicationId not in _sent:
        package = os.path.dirname(os.path.abspath(__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="package-"), os.path.basename(package))
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _sent.add(context.applicationId)
