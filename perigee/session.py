"""Spark session setup, the shared scratch directory, and job execution helpers."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from perigee.sources.files import FileSystem

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    # One asteroid can account for a third of the fact rows, so this skew justifies a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs more distinct plans than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults; `conf` overrides them."""
    builder = SparkSession.builder.appName("perigee").config(map=SESSION_DEFAULTS)
    builder = builder.config(map=dict(conf or {}))
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="perigee-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to the scratch directory and read it back, so later plans do not recompute it."""
    return _write_and_read_back(df, scratch_folder(df.sparkSession, prefix))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Like `materialise`, but use a dedicated staging directory that is deleted on exit.

    Unlike a cache, the rows cannot change through recomputation after an executor is lost.
    """
    root = scratch_root(df.sparkSession)
    staging = FileSystem(df.sparkSession, root).new_draft_folder(root)
    try:
        yield _write_and_read_back(df, f"{staging.path}/rows")
    finally:
        staging.discard()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All jobs finish before the first failure is raised, so none is still writing during a retry.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` within a `with` block. Lineage is preserved, so executor loss is recoverable."""
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    A row group is read by a single task, however much compressed text it holds. A scan with more
    partitions than cores already has enough parallelism, so large inputs are never shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of known size from local rows, without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def register_pickle_by_value(*module_names: str) -> None:
    """Serialise these modules with each task, so executors do not need the package installed."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
