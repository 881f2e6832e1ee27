"""Join decisions computed on narrow tables back to the full documents.

The join key is `doc_id` plus a content `digest`, so decisions match the correct rows even when IDs
are null or shared by different texts. Decisions are broadcast when their measured size is small,
which avoids shuffling document text. Larger tables fall back to a shuffle join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.operators.frames import broadcast_if_small


def text_digest() -> Column:
    """Return the `digest` column for decisions that depend only on `text`."""
    return F.xxhash64("text").alias("digest")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def join_decisions(
    docs: DataFrame, decisions: DataFrame, digest: Column, name: str, how: str
) -> DataFrame:
    """Join materialized decisions to their documents as a struct column called `name`."""
    decision = F.col(name)
    condition = F.col("doc_id").eqNullSafe(decision["doc_id"]) & (
        digest == decision["digest"]
    )
    return docs.join(
        broadcast_if_small(decisions).select(F.struct("*").alias(name)), condition, how
    )


def exclude_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop documents that match a row in `decisions` on `doc_id` and `text_digest`."""
    return _filter_by_keys(docs, decisions, "left_anti")


def only(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Keep only documents that match a row in `decisions` on `doc_id` and `text_digest`."""
    return _filter_by_keys(docs, decisions, "left_semi")


def _filter_by_keys(docs: DataFrame, decisions: DataFrame, how: str) -> DataFrame:
    keys = decisions.select("doc_id", "digest")
    return join_decisions(
        docs, keys, text_digest(), unique_column_name(docs, "decision"), how
    )
