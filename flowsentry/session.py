"""Session and shared-folder helpers.

Jobs that cut lineage or write side outputs (label dictionaries, model
bundles, exports, stream checkpoints) place them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  A local session without that
setting gets a fresh temporary folder; a cluster session without it is an
error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

OUTPUT_CONF = "spark.flowsentry.outputDir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_freeing = threading.RLock()


def build_session(master: str = "local[*]", app_name: str = "flowsentry",
                  shuffle_partitions: int = 8, driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    The configured ``spark.checkpoint.dir`` is preferred over the per-context
    subfolder Spark creates in it, so that outputs meant to outlive one
    session (model bundles, stream checkpoints) are found again.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(base)
        return base.rstrip("/")
    base = spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder "
                "visible to every executor")
        base = tempfile.mkdtemp(prefix="flowsentry-")
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Inside it shuffle files are deleted when their job ends, so a series of large jobs needs the disk of one.

    Only for frames that are computed once and checkpointed or written.  One thread at a time.
    """
    with _freeing:
        before = spark.conf.get(FREE_SHUFFLES_CONF, None)
        spark.conf.set(FREE_SHUFFLES_CONF, "true")
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(FREE_SHUFFLES_CONF)
            else:
                spark.conf.set(FREE_SHUFFLES_CONF, before)


def output_root(spark: SparkSession) -> str:
    """Folder for side outputs: the configured one, else under the checkpoint folder."""
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured.rstrip("/")
    return shared_root(spark) + "/flowsentry-output"


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A folder for one job's side outputs."""
    return (out_dir.rstrip("/") if out_dir else output_root(spark) + "/" + job)


def data_tag(data_dir: str) -> str:
    """A short stable tag of an input folder, to keep outputs of different inputs apart."""
    import hashlib
    return hashlib.md5(data_dir.rstrip("/").encode()).hexdigest()[:12]


def fresh_run_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """A new, unused folder for one run of a job (runs never overwrite each other)."""
    return f"{output_dir(spark, job, out_dir)}/run-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Path without a ``file:`` scheme, for the few helpers that list folders."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names directly inside a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or summary) through Hadoop."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    out = p.getFileSystem(conf).create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by :func:`write_text_file`."""
    return "\n".join(r.value for r in spark.read.text(path).collect())


