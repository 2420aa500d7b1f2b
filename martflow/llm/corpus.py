"""Corpus table schemas, and helpers to read, deduplicate, join and sample their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null key and deduplicate, keeping the row whose content sorts last.

    Keys are checked first, so the content is only shuffled if there are duplicates.
    """
    keyed = df.where(F.col(key).isNotNull()).withColumn(key, F.col(key).cast("bigint"))
    if keyed.groupBy(key).count().where("count > 1").count() == 0:
        return keyed
    row = F.struct("*")
    last_row = F.max_by(row, F.struct(content_col, F.xxhash64(F.to_json(row))))
    return keyed.groupBy(key).agg(last_row.alias("row")).select("row.*")


def join_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` on ``doc_id``. Its columns are null for unmatched documents."""
    finding_columns = [name for name in findings.columns if name != "doc_id"]
    return docs.drop(*finding_columns).join(findings, "doc_id", "left")


def get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return ``doc_id`` and its 0/1 ``label``, dropping null, invalid and conflicting labels."""
    label = F.col(column).cast("int")
    return (
        labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.when(F.min(label) == F.max(label), F.min(label)).alias("label"))
        .dropna()
    )


def hash_sample(df: DataFrame, size: int) -> DataFrame:
    """Return a deterministic sample of at most ``size`` rows, selected by a hash of ``doc_id``."""
    uniform_hash = F.xxhash64("doc_id") / 2.0**64 + 0.5
    # Without this prefilter, every task would send its top ``size`` rows to the single final task.
    candidates = df.where(uniform_hash <= (2 * size + 100) / max(df.count(), 1))
    return candidates.orderBy(uniform_hash, "doc_id").limit(size)
