"""Detect credentials and distinguish live secrets from widely copied examples."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import deduplicate_by_key
from martflow.llm.storage import stored
from martflow.llm.texts import TextBatch, make_text_udf


@dataclass(frozen=True)
class Detector:
    """A regex, valid in both Python and RE2, whose only capture group is the secret.

    A finding spans the secret, or the entire match if ``spans_match`` is set.
    """

    kind: str
    pattern: str
    min_length: int = 1
    spans_match: bool = False


# Matches of these detectors are always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        spans_match=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})"),
    Detector("hex", r"([0-9a-f]{24,})"),
)
# These detectors increase recall. Their matches are reported only if classified as live.
WIDE_DETECTORS = (
    Detector(
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,})",
    ),
    Detector("jwt", r"\b(eyJ[\w-]{8,512}\.[\w-]{8,}\.[\w-]{8,})"),
    Detector("url", r"://[^\s:/@]+:([^\s:/@]{6,})@"),
    Detector("bearer", r"\b[Bb]earer +([\w+/.=-]{16,})"),
    Detector("random", r"([\w+-]{32,}=*)"),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Common placeholders for real credentials.
PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|change_?me|your|x{4}|0{6}|123456", re.IGNORECASE
)
MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATES_SCHEMA = """
    array<struct<start: bigint, rank: int, kind: string, end: bigint, secret_sha256: string,
        looks_live: boolean>>
"""


def scan_credentials(
    docs: DataFrame,
    owner_col: str,
    repository_col: str,
    *,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Return each document's ``doc_id`` and ``findings``, sorted by start offset, then detector.

    A finding has ``kind``, ``start`` and exclusive ``end`` offsets in code points,
    ``secret_sha256``, corpus-wide ``n_owners`` and ``n_repositories`` counts for the secret, and a
    ``verdict``. The verdict is ``example`` if the secret appears under at least ``example_owners``
    owners, or under multiple owners in at least ``example_repositories`` repositories. Otherwise it
    is ``live`` if the secret looks random, and ``placeholder`` if not. ``reported`` is true for
    base detector findings and live findings. An assignment's span includes the variable name, but
    only its value is the secret. Secrets are hashed before they leave the scanning task.

    Nulls in ``owner_col`` or ``repository_col`` count as a single unknown owner or repository. Null
    and empty texts have no findings. Rows with a null id are dropped, duplicate ids count once, and
    other columns are ignored.
    """
    input_df = docs.select("doc_id", "text", owner_col, repository_col).toDF(
        "doc_id", "text", "owner", "repo"
    )
    candidates_expr = make_text_udf(_find_candidates, _CANDIDATES_SCHEMA)("text")
    scanned = stored(
        deduplicate_by_key(input_df)
        .withColumn("candidates", candidates_expr)
        .drop("text")
    )
    candidates = scanned.select("doc_id", "owner", "repo", F.inline("candidates"))

    # Each step partially aggregates before its shuffle, so a very common secret causes no skew.
    ownership = (
        candidates.groupBy("secret_sha256", "owner")
        .agg(F.count_distinct(F.struct("repo")).alias("repositories"))
        .groupBy("secret_sha256")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    n_owners = F.col("n_owners")
    n_repos = F.col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repos >= example_repositories)
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    finding = F.struct(
        *("kind", "start", "end", "secret_sha256", "n_owners", "n_repositories"),
        verdict.alias("verdict"),
        (F.col("kind").isin(*BASE_KINDS) | (verdict == "live")).alias("reported"),
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("start", "rank", finding.alias("finding")))
    )
    findings = (
        candidates.join(ownership.hint("rebalance"), "secret_sha256")
        .groupBy("doc_id")
        .agg(sorted_findings["finding"].alias("findings"))
    )
    return scanned.join(findings, "doc_id", "left").select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def looks_live(secret: str) -> bool:
    """Return whether a secret has high entropy, both letters and digits, and no placeholder text."""
    probabilities = [count / len(secret) for count in Counter(secret).values()]
    return (
        -sum(p * math.log2(p) for p in probabilities) >= MIN_ENTROPY_BITS_PER_CHAR
        and any(map(str.isdigit, secret))
        and any(map(str.isalpha, secret))
        and not PLACEHOLDER_PATTERN.search(secret)
    )


def _find_candidates(texts: TextBatch) -> list[list[tuple]]:
    """Return each detector's leftmost non-overlapping matches for every text.

    A match from ``WIDE_DETECTORS`` is skipped if earlier matches fully cover it.
    """
    detectors = BASE_DETECTORS + WIDE_DETECTORS
    match_matrix = np.column_stack(
        [texts.matching(detector.pattern) for detector in detectors]
    )
    candidates = [[] for _ in range(len(texts))]
    for content, has_match, doc_candidates in zip(
        texts, match_matrix, candidates, strict=True
    ):
        if not has_match.any():
            continue
        text = content.decode(errors="replace")
        covered = np.zeros(len(text), bool)
        for rank in np.flatnonzero(has_match).tolist():
            detector = detectors[rank]
            for match in re.finditer(detector.pattern, text, re.ASCII):
                start, end = match.span(1)
                is_redundant = detector in WIDE_DETECTORS and covered[start:end].all()
                if end - start >= detector.min_length and not is_redundant:
                    covered[start:end] = True
                    digest = sha256(match[1].encode()).hexdigest()
                    span_start = match.start() if detector.spans_match else start
                    doc_candidates.append(
                        (
                            span_start,
                            rank,
                            detector.kind,
                            end,
                            digest,
                            looks_live(match[1]),
                        )
                    )
    return candidates
