"""Queries that run each operator on a full table in a data directory and return a verifiable summary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    segment_index,
)
from flagfall.llm.decontamination import find_contamination
from flagfall.llm.licenses import scan_licenses
from flagfall.llm.packing import pack_documents
from flagfall.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    is_held_out,
    score_documents,
)
from flagfall.llm.quality_rules import BASE_COUNTS, evaluate_documents
from flagfall.llm.sharding import assign_shards
from flagfall.llm.simhash import find_near_duplicate_groups
from flagfall.llm.splitters import constant_array
from flagfall.llm.tables import load_table
from flagfall.llm.token_files import read_token_files, write_token_files
from flagfall.llm.tokenizing import Vocabulary
from flagfall.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from flagfall.operators.skew import lookup_join
from flagfall.sources.scratch import scratch_folder, materialize_as_parquet

EOS_TOKEN_ID = 1
FILE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
SHARDS = 8
URL_RULES = (
    {"verdict": BLOCK, "host": "net", "path": "/"},
    {"verdict": ALLOW, "host": "example.net", "path": "/en/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/de/"},
    {"verdict": ALLOW, "host": "org", "path": "/fr/"},
)


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and return each document's position and checksum."""
    output_dir = scratch_folder(spark, "token-files")
    docs = load_table(spark, data_dir, "documents")
    write_token_files(docs, output_dir, Vocabulary.named(FILE_TOKENIZER, EOS_TOKEN_ID))
    tokenized = read_token_files(spark, output_dir)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each match between a document and a benchmark item it contains."""
    docs, benchmark = (
        load_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).drop("digest")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` and return the verdict for each page."""
    rules = constant_array(
        URL_RULES, "struct<verdict: string, host: string, path: string>"
    )
    pages = load_table(spark, data_dir, "pages")
    return apply_url_rules(pages, spark.range(1).select(F.inline(rules))).drop("url")


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(load_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def run_license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def run_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across `SHARDS` shards of nearly equal byte size."""
    return assign_shards(load_table(spark, data_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and hash each one's turns and loss text.

    Unlike formatting, hashing needs the whole conversation in a single row. Only conversations that
    extend beyond their first segment are shuffled a second time for this.
    """
    keyed_turns = turns.select(
        "conv_id", "turn", "role", "text", F.xxhash64("conv_id").alias("key")
    )
    overflow_turns = keyed_turns.filter(~segment_index(F.col("turn")).eqNullSafe(0))
    long_conv_keys = materialize_as_parquet(
        overflow_turns.select("key").distinct(), "long-conversations"
    )
    single_segment, multi_segment = (
        _parse_segments(
            format_conversations(
                lookup_join(keyed_turns, long_conv_keys, ["key"], "turn", how)
            )
        )
        for how in ("left_anti", "left_semi")
    )
    sorted_segments = F.sort_array(
        F.collect_list(F.struct("segment", "lines", "trained"))
    )
    merged = multi_segment.groupBy("conv_id").agg(
        F.flatten(sorted_segments["lines"]).alias("lines"),
        F.array_join(sorted_segments["trained"], "").alias("trained"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return merged.unionByName(single_segment.drop("segment")).select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_segments(formatted: DataFrame) -> DataFrame:
    """Parse formatted segments into `lines` (each turn's role and text) and `trained` (loss text)."""
    text = F.col("text")
    lines = F.transform(
        parse_turns(text),
        lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit("")),
    )
    return formatted.select(
        "conv_id",
        "segment",
        lines.alias("lines"),
        extract_loss_text(text, F.col("loss_spans")).alias("trained"),
        F.length(text).cast("long").alias("formatted_chars"),
    )


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the held-out set."""
    return load_table(spark, data_dir, "labels").filter(~is_held_out(F.col("doc_id")))


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality classifier trained without the held-out labels."""
    docs = load_table(spark, data_dir, "documents")
    _, scores = score_documents(docs, load_training_labels(spark, data_dir))
    return scores.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, verdict, and boilerplate line and word counts."""
    return evaluate_documents(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *BASE_COUNTS,
        "base_failed",
        "kept",
        F.size("removed_lines").cast("long").alias("n_removed_lines"),
        "n_removed_words",
    )


def build_packed_sequences(docs: DataFrame) -> DataFrame:
    """Tokenize with `PACKING_TOKENIZER` and pack into training sequences of `SEQUENCE_LENGTH` tokens."""
    return pack_documents(
        docs, Vocabulary.named(PACKING_TOKENIZER, EOS_TOKEN_ID), SEQUENCE_LENGTH
    )


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack documents and return one row per piece with a checksum of its packed token IDs."""
    sequences = build_packed_sequences(docs)
    byte_offset, n_bytes = (
        4 * F.col(name).cast("int") for name in ("offset", "length")
    )
    return sequences.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(F.col("ids").substr(byte_offset + 1, n_bytes)).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def run_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of `SEQUENCE_LENGTH` tokens and return their pieces."""
    return build_packed_pieces(load_table(spark, data_dir, "documents"))
