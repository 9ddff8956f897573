"""Session helpers: a tuned SparkSession and the shared folder for durable state."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC timestamps, ANSI casts (strict integer casts fail
# the job instead of silently losing rows) and adaptive execution for skewed keys.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "geomart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and published tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint folder), so
    every executor sees the same durable storage. Jobs never fall back to a
    machine-local folder: an unset setting is an error.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, setting ``fallback`` only when none is set."""
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(fallback)
    return shared_dir(spark)


def concurrently(fn: Callable, items: Iterable, max_workers: int = 8) -> list:
    """Run ``fn`` over independent items from driver threads, results in item order.

    Each call submits its own Spark jobs; running them side by side keeps the
    executors busy while one item's small jobs wait on another's.
    """
    items = list(items)
    if len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(items))) as pool:
        return list(pool.map(fn, items))


def durable(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared checkpoint folder, computing the plan once.

    The result reads from reliable storage, so its lineage is cut and a lost
    executor never forces the plan to run again. Writing a checkpoint runs the
    plan a second time unless it is cached, so it is persisted during the write.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = df.checkpoint(eager=True)
    df.unpersist()
    return out
