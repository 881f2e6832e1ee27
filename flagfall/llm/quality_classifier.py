"""Train a quality classifier on labeled documents and use it to filter training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.decisions import text_digest
from flagfall.llm.rule_ensemble import (
    MAX_EXAMPLES,
    RuleEnsemble,
    sample_examples,
    fit_rule_ensemble,
)
from flagfall.llm.statistics import STATISTICS, text_statistics
from flagfall.llm.texts import filter_by_text, materialize_in_chunks
from flagfall.sources.scratch import materialize_as_parquet

QUALITY_THRESHOLD = 0.5


def is_held_out(doc_id: Column) -> Column:
    """Return whether `doc_id` is in the evaluation holdout, a deterministic third of all IDs."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> RuleEnsemble:
    """Fit a rule ensemble on the `text_statistics` of at most `max_examples` labeled documents.

    `labels` maps a subset of `doc_id`s to a `quality` of 0 or 1. Other values and labels with no
    matching document are ignored. Labels are deduplicated, but conflicting ones are both kept. They
    are sampled first and then broadcast to the documents, so only IDs and labels are shuffled.
    """
    quality = F.col("quality")
    valid_labels = (
        labels.filter(quality.isin(0, 1))
        .select("doc_id", quality.alias("label"))
        .distinct()
    )
    valid_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = sample_examples(
        materialize_as_parquet(valid_labels, "labels"), max_examples
    )
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            text_digest(),
            text_statistics("text").alias("statistics"),
            "label",
        )
        .select("doc_id", "digest", "statistics.*", "label")
    )
    examples = materialize_in_chunks(examples, "examples")
    return fit_rule_ensemble(examples, STATISTICS, max_examples=max_examples)


def score_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> tuple[RuleEnsemble, DataFrame]:
    """Fit a quality model and return it along with `doc_id`, `digest` and `score` for every row.

    The score is the predicted probability that `quality` is 1. It depends only on the text, so
    identical texts get identical scores. Null text is scored as an empty string.
    """
    model = fit_quality_model(docs, labels, max_examples)
    features = docs.select(
        "doc_id", text_digest(), F.inline(F.array(text_statistics("text")))
    )
    scores = features.select("doc_id", "digest", model.score().alias("score"))
    return model, materialize_in_chunks(scores, "scores")


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep documents that score at least `threshold`, preserving all columns.

    No shuffle or materialization is needed, so a model trained on one corpus can filter another
    corpus or a streaming DataFrame.
    """
    statistics = text_statistics("text")
    return filter_by_text(
        docs, statistics, lambda col_name: model.score(col_name) >= threshold
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Fit a model on the labeled subset of `docs` and apply it with `filter_by_quality`."""
    return filter_by_quality(docs, fit_quality_model(docs, labels), threshold)
