"""Rule-based quality filtering with per-host boilerplate line removal.

Menus, cookie notices and footers are hard to detect in a single document, so they are identified by
document frequency. Texts are scanned once into line hashes; counting and evaluation use only those.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from flagfall.llm.decisions import join_decisions, unique_column_name
from flagfall.llm.statistics import SYMBOLS, TextCounts
from flagfall.llm.texts import (
    apply_to_text,
    as_list,
    sizes_to_offsets,
    materialize_in_chunks,
)
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import materialize_as_parquet

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IGNORED_IN_LINES = (string.whitespace + string.punctuation).encode()
_LINES_SCHEMA = "lines array<struct<number: int, hash: long, words: long>>"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    A document fails the base checks if it has fewer than `min_words` words, or if more than
    `max_repeat_percent` of them are in repeated n-grams. A line is boilerplate if it appears in
    more than `max_line_share` of its host's documents. A line in at most `always_allowed` documents
    is never boilerplate, and one in more than `never_allowed` always is. A document is also
    rejected if more than `max_removed_percent` of its words are boilerplate.
    """

    host_column: str = "source"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_share: float = 0.01
    always_allowed: int = 5
    never_allowed: int = 100
    max_removed_percent: int = 50

    def host(self) -> Column:
        """Return a hash of the host. Null hosts are grouped as one additional host."""
        return F.xxhash64(self.host_column)

    def digest(self) -> Column:
        """Return a hash of the host and text, which together determine a row's verdict."""
        return F.xxhash64(self.host(), "text")

    def line_limit(self, host_documents: Column) -> Column:
        """Return the maximum document frequency allowed for a line within a host."""
        share_limit = F.greatest(
            host_documents * self.max_line_share, F.lit(self.always_allowed)
        )
        return F.least(share_limit, F.lit(self.never_allowed))


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a quality verdict for each row, without the text.

    The columns are `doc_id`, `digest`, the `BASE_COUNTS` of the original text, `base_failed`,
    `removed_lines` (zero-based line numbers), `n_removed_words` and `kept`.

    Lines are compared ignoring case, whitespace and ASCII punctuation; a line that is empty after
    normalization is never removed. Documents with identical text are counted once, so duplicates do
    not turn a text into boilerplate, and they all get the same verdict. Null or empty texts have no
    words and fail.
    """
    schema = ", ".join([*(f"{name} long" for name in BASE_COUNTS), _LINES_SCHEMA])
    metrics = materialize_in_chunks(
        docs.select(
            "doc_id",
            rules.digest().alias("digest"),
            rules.host().alias("host"),
            apply_to_text(_compute_text_metrics, "text", schema).alias("counts"),
        ).select("doc_id", "digest", "host", "counts.*"),
        "line-hashes",
    )
    lines = metrics.select("doc_id", "digest", "host", F.inline("lines"))
    doc_key = F.struct("doc_id", "digest").alias("document")
    removed_lines = (
        lookup_join(
            lines,
            _find_boilerplate_lines(metrics, rules),
            ["host", "hash"],
            "doc_id",
            "inner",
        )
        .groupBy(doc_key)
        .agg(F.sort_array(F.collect_set(F.struct("number", "words"))).alias("removed"))
    )

    n_words = F.col("n_words")
    n_removed = F.coalesce(
        F.aggregate("removed.words", n_words * 0, lambda acc, x: acc + x), F.lit(0)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    boilerplate_failed = 100 * n_removed > rules.max_removed_percent * n_words
    return (
        metrics.select(doc_key, *BASE_COUNTS)
        .join(removed_lines, "document", "left")
        .select(
            "document.*",
            *BASE_COUNTS,
            base_failed.alias("base_failed"),
            F.coalesce("removed.number", F.array().cast("array<int>")).alias(
                "removed_lines"
            ),
            n_removed.alias("n_removed_words"),
            (~base_failed & ~boilerplate_failed).alias("kept"),
        )
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Drop rejected documents and remove boilerplate lines from the rest, preserving all columns.

    If an `n_chars` column exists, it is recomputed for modified texts.
    """
    changes = evaluate_documents(docs, rules).filter(
        ~F.col("kept") | (F.col("n_removed_words") > 0)
    )
    changes = changes.select("doc_id", "digest", "kept", "removed_lines").distinct()
    verdict_col = unique_column_name(docs, "verdict")
    is_kept = F.col(verdict_col)["kept"]
    removed_lines = F.col(verdict_col)["removed_lines"]

    def remove_boilerplate(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed_lines)
        return F.array_join(F.transform(indices, lambda index: lines[index]), "\n")

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), remove_boilerplate)[0]
    result = (
        join_decisions(
            docs,
            materialize_as_parquet(changes, "verdicts"),
            rules.digest(),
            verdict_col,
            "left",
        )
        .filter(F.coalesce(is_kept, F.lit(True)))
        .withColumn("text", F.when(is_kept, cleaned_text).otherwise(F.col("text")))
    )
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", F.when(is_kept, n_chars).otherwise(F.col("n_chars"))
        )
    return result.drop(verdict_col)


def _find_boilerplate_lines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the `host` and `hash` of lines that exceed the document frequency limit.

    Each document also emits a null sentinel hash, so the same aggregation yields per-host document
    counts. The distinct keys include the document digest and counts are then partially aggregated
    per task, which avoids hot keys.
    """
    hashes = F.explode(F.array_append("lines.hash", F.lit(None).cast("long"))).alias(
        "hash"
    )
    counts = (
        metrics.select("host", "digest", hashes)
        .distinct()
        .groupBy("host", "hash")
        .count()
    )
    candidates = materialize_as_parquet(
        counts.filter(F.col("count") > rules.line_limit(F.lit(0))), "line-counts"
    )
    host_sizes = candidates.filter(F.isnull("hash")).select(
        "host", F.col("count").alias("host_documents")
    )
    lines = lookup_join(
        candidates.filter(F.isnotnull("hash")), host_sizes, ["host"], "hash"
    )
    boilerplate = lines.filter(
        F.col("count") > rules.line_limit(F.col("host_documents"))
    )
    return materialize_as_parquet(boilerplate.select("host", "hash"), "boilerplate")


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    counts = TextCounts(texts)
    lowercased = as_list(pc.utf8_lower(counts.lines).cast(pa.large_binary()))
    normalized = [line.translate(None, _IGNORED_IN_LINES) for line in lowercased]
    non_empty = np.flatnonzero(list(map(len, normalized)))
    line_offsets = sizes_to_offsets(np.bincount(counts.line_owner))
    lines = pa.record_batch(
        {
            "number": (non_empty - line_offsets[counts.line_owner[non_empty]]).astype(
                np.int32
            ),
            "hash": np.fromiter(map(xxh3_64_intdigest, normalized), np.uint64).view(
                np.int64
            )[non_empty],
            "words": counts.line_words[non_empty],
        }
    )
    offsets = np.searchsorted(non_empty, line_offsets).astype(np.int32)
    return pa.record_batch(
        {
            "n_words": counts.n_words(),
            "word_chars": counts.word_chars(),
            "n_symbols": counts.n_characters(SYMBOLS),
            "n_dup_lines": counts.n_dup_lines(),
            "n_repeat_words": counts.n_repeat_words(),
            "lines": pa.ListArray.from_arrays(offsets, lines.to_struct_array()),
        }
    ).to_struct_array()
