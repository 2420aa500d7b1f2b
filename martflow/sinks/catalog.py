"""Register stored tables in the Spark catalog so that they can be queried by name."""

from __future__ import annotations

import re
from threading import RLock

from pyspark.sql import SparkSession

from martflow.files import safe_name
from martflow.sinks.landing import LandingTable
from martflow.sinks.partitions import NULL_PARTITION
from martflow.sinks.table import DatePartitionedTable

_COMMENT_PREFIX = "martflow table"
# Publishing runs several DDL statements, which must not interleave across threads.
_publish_lock = RLock()


def to_catalog_identifier(name: str) -> str:
    """Return a valid catalog identifier: plain names are lowercased, others get a unique hash."""
    is_plain = re.fullmatch(r"\w+", name, re.ASCII)
    return name.lower() if is_plain else safe_name(name).replace("-", "_")


def publish_table(table: DatePartitionedTable, name: str) -> None:
    """Register the table as ``name`` and sync the catalog with its non-empty partitions.

    Raises:
        FileExistsError: If the name belongs to a catalog entry not managed by martflow.
    """
    spark = table.spark
    partition_column = table.partition_column
    table.create()
    comment = _build_table_comment(table)

    def alter_partitions(action: str, values: set[str], separator: str) -> None:
        literals = [
            "null" if value == NULL_PARTITION else f"'{value}'" for value in values
        ]
        partition_specs = separator.join(
            f"PARTITION ({partition_column} = {literal})" for literal in literals
        )
        if partition_specs:
            spark.sql(f"ALTER TABLE {name} {action} {partition_specs}")

    with _publish_lock:
        if _get_managed_comment(spark, name) != comment:
            # The table is external, so dropping it does not delete the data files.
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.sql(
                f"CREATE TABLE {name} ({table.stored_schema}) USING parquet "
                f"PARTITIONED BY ({partition_column}) COMMENT '{comment}' LOCATION :path",
                {"path": table.folder.path},
            )
        partition_rows = spark.sql(f"SHOW PARTITIONS {name}").collect()
        catalog_partitions = {row[0].partition("=")[2] for row in partition_rows}
        stored_partitions = table.partition_values()
        alter_partitions("ADD", stored_partitions - catalog_partitions, " ")
        alter_partitions("DROP", catalog_partitions - stored_partitions, ", ")
        spark.catalog.refreshTable(name)


def publish_landing(landing: LandingTable, name: str) -> None:
    """Publish the current records as the view ``name``, backed by ``<name>_compacted``."""
    with _publish_lock:
        _get_managed_comment(landing.spark, name)
        publish_table(landing.compacted, f"{name}_compacted")
        query = landing.records_sql(f"{name}_compacted")
        landing.spark.sql(
            f"CREATE OR REPLACE VIEW {name} COMMENT '{_COMMENT_PREFIX}' AS {query}"
        )


def is_published_as(name: str, landing: LandingTable) -> bool:
    """Return whether ``name`` refers to this landing table in the catalog."""
    return _get_managed_comment(
        landing.spark, f"{name}_compacted"
    ) == _build_table_comment(landing.compacted)


def _build_table_comment(table: DatePartitionedTable) -> str:
    return f"{_COMMENT_PREFIX} {table.identity()}"


def _get_managed_comment(spark: SparkSession, name: str) -> str | None:
    if not spark.catalog.tableExists(name):
        return None
    comment = spark.catalog.getTable(name).description or ""
    if not comment.startswith(_COMMENT_PREFIX):
        raise FileExistsError(
            f"{name} is already in the catalog and is not a martflow table"
        )
    return comment
