"""Spark session helpers.

Jobs never create their own session; they take the caller's.  The helpers here
build a session with sensible defaults for local runs and find the shared
folder used for checkpoints and written intermediate tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "payhist-work"


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "payhist") -> SparkSession:
    """Build (or get) a session with AQE on and the UI off.

    On a cluster, pass the cluster's master and leave ``spark.checkpoint.dir``
    to the cluster configuration.  The number of shuffle partitions stays as
    configured unless it is given.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: written intermediate tables and lineage
    cuts must go to storage every executor can reach, never to a local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's output."""
    return f"{checkpoint_dir(spark)}/{WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``payhist`` importable by the Python workers of this Spark context.

    Jobs that run Python on executors (Arrow batch functions) refer to this
    package's functions, which workers import by name.  The package is zipped
    in memory once per context, written under the shared checkpoint folder
    through Hadoop's file system (local, HDFS or object store alike), and
    added with ``addPyFile``; Spark copies it to every executor and puts it
    on the workers' path.  A cluster where the package is already installed
    loses nothing but one small upload.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(pkg):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    target = f"{work_path(spark, 'package')}/payhist.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(str(path.getFileSystem(sc._jsc.hadoopConfiguration()).makeQualified(path).toString()))
    _SHIPPED.add(key)
