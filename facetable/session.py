"""Session helpers: a tuned local session for tests and tools, shipping the
package to Python workers, and a shared work folder for checkpoints and outputs."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

_SHIPPED_KEY = "facetable.shipped"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "facetable") -> SparkSession:
    """A session with AQE (coalescing and skew-join splitting) and UTC time."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Image rows are wide: a batch is bounded by its bytes, not only by its rows.
        .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make `facetable` importable on Python workers (once per session).

    Arrow UDFs defined in this package are pickled by reference, so the workers
    import the package. The zip is built from the installed sources and handed to
    Spark, which distributes it with the job.
    """
    sc = spark.sparkContext
    if sc.getLocalProperty(_SHIPPED_KEY) == "1" or getattr(sc, "_facetable_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="facetable-pkg-"), "facetable.zip")
    with zipfile.ZipFile(out, "w") as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    sc._facetable_shipped = True


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. On a cluster `spark.checkpoint.dir` must
    name shared storage; a local session without it gets a fresh temporary folder."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        base = tempfile.mkdtemp(prefix="facetable-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return sc.getCheckpointDir() or base


def materialize(df: DataFrame) -> DataFrame:
    """Write a table that later stages read more than once to the checkpoint folder
    and continue from the stored copy: its plan runs once, lineage is cut, and a
    lost executor costs a re-read rather than a recomputation."""
    checkpoint_root(df.sparkSession)
    # Kept in memory while the checkpoint is written, so the plan runs once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


def spread(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Spread rows over the cluster before per-row heavy work (pixels, model
    calls) when the input has fewer partitions than cores, as when it is one
    file; inputs that are already split are left alone."""
    want = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() >= want:
        return df
    return df.repartition(want)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs under the session's checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
