"""Session settings and the shared work folder.

Every job in the package is a lazy DataFrame plan; this module only holds the
few session-level settings the plans rely on and the place where jobs that must
persist intermediate results write them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings the package expects. AQE re-plans joins at run time (broadcasting a
# shuffle side that turned out small, splitting skewed partitions such as the
# placeholder-title key) and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Windows-1252 decoding of the delivered series file needs the JVM charsets.
    "spark.sql.legacy.javaCharsets": "true",
}


def build_session(master: str | None = None, app_name: str = "ludex",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_settings(spark: SparkSession) -> None:
    """Set the run-time settings a job needs on an existing session."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, the same in every session.

    It is the folder the cluster names in ``spark.checkpoint.dir``. A local
    session that names none uses a folder under the SQL warehouse. On a
    cluster a missing setting is an error, because executors would otherwise
    write to disks that the others cannot read.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_ludex_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A stable path inside the shared folder, for outputs that reruns replace."""
    return "/".join([checkpoint_root(spark), "ludex", *parts])


def output_dir(spark: SparkSession, job: str, source_dir: str, resumed_tables: Sequence[str] = ()) -> str:
    """A stable output folder for ``job`` over ``source_dir`` in the shared work folder.

    Reruns on the same input replace (or resume) the same output. A job that
    resumes names the paths of the tables it reads: when one is replaced, the job gets a
    new folder and starts afresh. A table is the same while its oldest file is,
    so files may be added to it.
    """
    parts = [source_dir.rstrip("/")]
    for path in resumed_tables:
        files = spark.read.format("binaryFile").load(path).select(
            F.unix_micros("modificationTime").alias("modified"), "path", "length")
        parts.append(str(files.orderBy("modified", "path").first()))
    tag = hashlib.sha1("\n".join(parts).encode("utf-8")).hexdigest()[:16]
    return work_path(spark, job, tag)
