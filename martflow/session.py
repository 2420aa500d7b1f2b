"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar
from weakref import WeakSet

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martflow.files import Folder

T = TypeVar("T")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # File open overhead dominates small batches that span many days, so spread it across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # By default, Spark launches one listing task per partition directory beyond 32 directories.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Streams and refreshes repeatedly reuse the same few hundred generated classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Only borough labels are upper-cased, and loading ICU for that takes seconds per JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_JOBS = 8

_contexts_with_package: WeakSet = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    builder = SparkSession.builder.appName("martflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="martflow-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_workspace(spark: SparkSession) -> Folder:
    """Return a unique working directory for one run, under the shared folder."""
    return Folder(spark, get_shared_folder(spark)) / f"martflow-{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be preinstalled."""
    context = spark.sparkContext
    package_dir = Path(__file__).parent
    if context in _contexts_with_package or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    folder = create_workspace(spark)
    zip_name = f"martflow-{uuid.uuid4().hex}.zip"
    folder.write_file(zip_name, buffer.getvalue())
    context.addPyFile((folder / zip_name).path)
    _contexts_with_package.add(context)


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def staged(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize ``df`` as Parquet in the shared folder for the duration of a ``with`` block.

    Prefer this to a checkpoint for wide rows, since column pruning lets key-only reads skip the
    payloads. The result is bound to ``spark``, even if ``df`` is a streaming micro-batch.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_child() as folder:
        path = (folder / "rows").path
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)


def concurrently(spark: SparkSession, actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, waiting for all before raising any error."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
