"""Session settings and the shared storage folder used by stateful jobs.

Jobs that persist state (snapshot history, merged tables, stream
checkpoints) write under the cluster's shared checkpoint folder, read from
``spark.checkpoint.dir``. A local session without that setting (a test or a
laptop run) gets a fresh folder of its own; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

# Settings suited to this workload at any scale: AQE re-plans shuffles from
# runtime sizes (coalescing small partitions, splitting skewed ones), the
# session clock is UTC, and Arrow moves batches to Python workers.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "marketheat", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for persisted state: the session's checkpoint folder.

    Only a local-mode session may fall back to a folder it creates itself.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.removeprefix("file:")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")
    root = tempfile.mkdtemp(prefix="marketheat-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().removeprefix("file:")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job under the shared storage root."""
    path = os.path.join(storage_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared storage folder and read it back.

    Used for small results read by several later aggregates (a cross-section
    of one row per market, a tagged batch). The written table cuts the
    lineage, survives lost executors (unlike a cache or a local checkpoint)
    and costs one job, where an eager checkpoint costs two.
    """
    spark = df.sparkSession
    path = os.path.join(storage_root(spark), "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that run its functions.

    When the package is not installed where workers can import it, a zip of
    it is built once per application and added with ``addPyFile``, which
    distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    if "site-packages" not in root:
        # The archive is code, not data: it is built on the driver and
        # ``addPyFile`` copies it to every executor, whatever the storage.
        target = tempfile.mkdtemp(prefix="marketheat-pyfiles-")
        archive = os.path.join(target, "marketheat.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py"):
                        full = os.path.join(folder, f)
                        zf.write(full, os.path.relpath(full, root))
        sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)
