"""Materialize DataFrames in the shared folder to truncate lineage and survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from martflow.files import Folder
from martflow.session import create_workspace, get_shared_folder

Materializer = Callable[[DataFrame], DataFrame]

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet, retaining the files because a result will read from them."""
    return _written(df, create_workspace(df.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``stored`` whose tables are deleted when the context exits."""
    with Folder(spark, get_shared_folder(spark)).temporary_child() as folder:
        yield lambda df: _written(df, folder / uuid.uuid4().hex)


def _written(df: DataFrame, folder: Folder) -> DataFrame:
    spark = df.sparkSession
    # The shuffle files are not needed after the write, so let Spark clean them up immediately.
    previous_setting = spark.conf.get(_RELEASE_SHUFFLES)
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.parquet(folder.path)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, previous_setting)
    return spark.read.schema(df.schema).parquet(folder.path)
