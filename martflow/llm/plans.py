"""Entry points that run each operator with production settings on a directory of corpus tables."""

from __future__ import annotations

import logging
import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm import warc
from martflow.llm.corpus import read_table
from martflow.llm.credentials import BASE_KINDS, scan_credentials
from martflow.llm.decontamination import find_contamination
from martflow.llm.fuzzy_lines import LineSimilarity, dedup_lines
from martflow.llm.near_duplicates import JaccardSimilarity, group_near_duplicates
from martflow.llm.packing import tokenize_and_chunk, pack_chunks
from martflow.llm.pseudonyms import pseudonymize
from martflow.llm.quality import score_quality
from martflow.llm.repeated_spans import remove_repeated_spans
from martflow.llm.spans import covered
from martflow.llm.toxicity import train_toxicity
from martflow.session import create_workspace

KEY_VARIABLE = "MARTFLOW_PSEUDONYM_KEY"
LINES_VARIABLE = "MARTFLOW_CORPUS_LINES"
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
TOXIC_SCORE = 0.7

_log = logging.getLogger(__name__)


def get_tokenizer_file(folder: str | None = None) -> str:
    """Return the path of the production tokenizer in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def get_line_similarity() -> LineSimilarity:
    """Return the production line similarity config, with keys sized for ``MARTFLOW_CORPUS_LINES``."""
    return LineSimilarity().sized_for(int(os.environ.get(LINES_VARIABLE, 0)))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule statistics and whether it passes the quality filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_quality(docs, labels).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "anomaly_score", "threshold"),
    )


def warc_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Round-trip pages through WARC and return each one's payload size, digest and record type."""
    folder = folder or create_workspace(spark).path
    warc.archive_pages(read_table(spark, data_dir, "pages"), folder)
    size = F.length("payload").cast("bigint")
    digest = warc.base32_sha1(F.col("payload"))
    pages = warc.read_archived_pages(
        spark, folder, payload_bytes=size, payload_digest=digest
    )
    return pages.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def pii_pseudonyms(
    spark: SparkSession, data_dir: str, passphrase: str | None = None
) -> DataFrame:
    """Pseudonymize PII in each document, keyed by ``passphrase`` or ``MARTFLOW_PSEUDONYM_KEY``."""
    passphrase = passphrase or os.environ.get(KEY_VARIABLE, "")
    if not passphrase:
        _log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", KEY_VARIABLE
        )
    key = sha256(passphrase.encode()).digest()
    docs = pseudonymize(read_table(spark, data_dir, "documents"), key)
    n_replaced = F.size("pseudonyms").cast("bigint")
    spans = _format_spans(F.col("pseudonyms"))
    return docs.select(
        "doc_id", "text", n_replaced.alias("n_replaced"), spans.alias("spans")
    )


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the cluster's representative."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(percent)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line."""
    docs = dedup_lines(read_table(spark, data_dir, "documents"), get_line_similarity())
    n_removed = F.size("removed_lines").cast("bigint")
    return docs.select("doc_id", "text", "n_lines", n_removed.alias("n_removed"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, using ``source`` as the owner and ``doc_id`` as the repository."""
    scanned = scan_credentials(
        read_table(spark, data_dir, "documents"), "source", "doc_id"
    )

    def filter_findings(field: str, *values: object) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def count_findings(field: str, value: str) -> Column:
        return F.size(filter_findings(field, value)).cast("bigint").alias(f"n_{value}")

    return scanned.select(
        "doc_id",
        *(count_findings("kind", kind) for kind in BASE_KINDS),
        F.sha2(_format_spans(filter_findings("kind", *BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(filter_findings("reported", True)).alias("spans"),
        *(count_findings("verdict", verdict) for verdict in ("live", "example")),
        _format_spans(filter_findings("verdict", "live")).alias("live_spans"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a third of the labels held out."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_toxicity(docs, labels.where(~is_held_out))
    score = model.score(F.col("text"))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate span statistics and a digest of the deduplicated text."""
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        covered(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_chunk(docs, get_tokenizer_file(tokenizers), END_OF_DOCUMENT)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")
