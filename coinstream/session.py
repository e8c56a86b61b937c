"""Session helpers: UTC time zone, adaptive execution and a shared checkpoint root."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = str(4 << 20)
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # folders made by materialize


def build_session(master: str = "local[*]", app: str = "coinstream", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way every job here expects."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All times in the price tables are UTC; day and hour buckets are UTC buckets."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def bound_batches(spark: SparkSession) -> None:
    """Rows go to Python in batches of a few megabytes, however long their texts are.

    A batch of 10,000 texts takes tens of megabytes several times over, in the executor and
    in each of its Python workers, which keep that memory for the steps that follow.
    """
    if spark.conf.get(BATCH_CONF, None) != BATCH_BYTES:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting (tests, notebooks) gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running coinstream jobs")
        configured = tempfile.mkdtemp(prefix="coinstream-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever store the path names."""
    store, place = _file_system(spark, path)
    return store.exists(place)


def is_single_file(spark: SparkSession, path: str) -> bool:
    store, place = _file_system(spark, path)
    return store.exists(place) and store.getFileStatus(place).isFile()


def materialize(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage: later steps read the same rows however often they use
    them, and a lost executor re-reads the files instead of recomputing
    (for example, re-drawing a sampled range partitioning).
    """
    bound_batches(df.sparkSession)
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    out = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``materialize`` returned, once nothing reads them any more."""
    for table in tables:
        path = _written.pop(table, None)
        if path:
            store, place = _file_system(table.sparkSession, path)
            store.delete(place, True)
