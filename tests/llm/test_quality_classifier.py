"""Tests for the rule ensemble and the quality classifier built on it."""

import math
import random
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from flagfall.llm.quality_classifier import (
    filter_by_quality,
    fit_quality_model,
    score_documents,
)
from flagfall.llm.queries import run_quality_classifier, load_training_labels
from flagfall.llm.rule_ensemble import (
    fit_lasso,
    fit_rule_ensemble,
    rule_sql,
    parse_tree_paths,
)
from flagfall.llm.statistics import text_statistics
from flagfall.session import overridden
from tests.llm.support import (
    documents,
    is_single_pass,
    edge_case_documents,
    generate_text,
    read_table,
    table,
)
from tests.support.running import NO_BROADCAST_SETTINGS

LABELS_SCHEMA = "doc_id long, quality int"


def test_each_tree_node_yields_a_rule_without_redundant_conditions():
    debug_string = """A tree
  If (feature 1 <= 0.5)
   If (feature 1 <= 2.5E-4)
    Predict: 0.0
   Else (feature 1 > 2.5E-4)
    Predict: 1.0
  Else (feature 1 > 0.5)
   If (feature 0 <= -3.0)
    Predict: 1.0
   Else (feature 0 > -3.0)
    Predict: 0.0
"""
    assert list(map(rule_sql, parse_tree_paths(debug_string, ["a", "b"]))) == [
        "`b` <= 0.5D",
        "`b` <= 0.00025D",
        "`b` <= 0.5D AND `b` > 0.00025D",
        "`b` > 0.5D",
        "`a` <= -3.0D AND `b` > 0.5D",
        "`a` > -3.0D AND `b` > 0.5D",
    ]


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((400, 30)) < 0.4
    counts = rng.integers(1, 9, 400)
    labels = (features[:, 0] | features[:, 1] & features[:, 2]).astype(int)
    intercept, *weights = fit_lasso(features, labels, counts, 0.01)
    residuals = (
        (1 / (1 + np.exp(-intercept - features @ weights)) - labels)
        * counts
        / counts.sum()
    )
    gradient = residuals @ features
    signs = np.sign(weights)
    assert residuals.sum() == pytest.approx(0, abs=1e-5) and 3 <= abs(signs).sum() < 10
    assert gradient[signs != 0] == pytest.approx(-0.01 * signs[signs != 0], abs=1e-5)
    assert (abs(gradient[signs == 0]) <= 0.01).all()


def test_sparse_ensemble_learns_conjunction_from_noisy_labels(spark):
    rng = random.Random(6)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(3000)]
    true_labels = [a > 0.3 and b <= 0.6 for a, b, _ in points]
    rows = [
        (*point, int(label != (rng.random() < 0.05)))
        for point, label in zip(points, true_labels)
    ]
    schema = "a double, b double, c double, label int"
    train_df = table(spark, rows[:2000], schema)
    model = fit_rule_ensemble(train_df, "abc", penalty=0.01, max_examples=1500)
    assert fit_rule_ensemble(train_df.repartition(3), "abc", 20, 3, 0.01, 1500) == model
    assert 0 < len(model.weights) < 15
    top_rule = max(model.weights, key=lambda rule: abs(model.weights[rule]))
    assert {condition.statistic for condition in top_rule} == {"a", "b"}
    scores = table(spark, rows[2000:], schema).select(model.score()).collect()
    assert (
        sum(
            (score >= 0.5) == label
            for (score,), label in zip(scores, true_labels[2000:])
        )
        > 970
    )


def test_text_statistics(spark):
    docs = documents(
        spark, [(1, "NO no no 42#\nNO no no 42#\n\nlonger, words"), (2, None)]
    )
    stats, null_text_stats = (
        row[0] for row in docs.select(text_statistics("text")).collect()
    )
    assert tuple(stats) == pytest.approx(
        (
            10,
            3.0,
            10 / 3,
            0.8,
            math.log(6, 11),
            0.4,
            0.8,
            0.2,
            1 / 3,
            2 / 30,
            4 / 30,
            3 / 30,
        )
    )
    assert set(null_text_stats) == {0}


@pytest.mark.parametrize(
    "labels, score",
    [
        ([], 1 / 2),
        (
            [(-2, 1), (-2, 1), (-1, 1), (-4, None), (-3, 7), (None, 0), (12345, 0)],
            3 / 4,
        ),
        ([(-5, 0), (-4, 1), (-3, 1)], 3 / 5),
    ],
    ids=["no labels", "one class", "nothing to tell apart"],
)
def test_degenerate_training_data_gives_constant_score(spark, labels, score):
    _, scores_df = score_documents(
        documents(spark, edge_case_documents()), table(spark, labels, LABELS_SCHEMA)
    )
    rows = scores_df.collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        n for n, _ in edge_case_documents()
    )
    assert [row.score for row in rows] == pytest.approx([score] * len(rows))


def test_score_depends_only_on_text(spark):
    texts = [
        generate_text(n) if n % 4 else generate_text(n).replace(" ", "### ")
        for n in range(80)
    ]
    rows = [*enumerate(texts), *enumerate(texts, 1000), (2000, None), (2001, "")]
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(40)], LABELS_SCHEMA)
    _, scores_df = score_documents(documents(spark, rows), labels)
    scores = {row.doc_id: row.score for row in scores_df.collect()}
    assert (
        all(scores[n] == scores[1000 + n] for n in range(80))
        and scores[2000] == scores[2001]
    )
    assert [scores[n] >= 0.5 for n in range(80)] == [n % 4 > 0 for n in range(80)]


def test_filter_matches_scores_without_shuffling_text(spark):
    rows = [
        (n, generate_text(n) if n % 4 else generate_text(n).replace(" ", "### "))
        for n in range(200)
    ]
    docs = documents(spark, rows + edge_case_documents())
    # Labels with no matching document must not count toward `max_examples`.
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(5000)], LABELS_SCHEMA)
    with overridden(spark, NO_BROADCAST_SETTINGS):
        model, scores_df = score_documents(docs, labels, max_examples=60)
        filtered_df = filter_by_quality(docs, model)
        assert filtered_df.dtypes == docs.dtypes and is_single_pass(filtered_df)
    id_counts = Counter(row.doc_id for row in filtered_df.collect())
    assert id_counts == Counter(
        row.doc_id for row in scores_df.collect() if row.score >= 0.5
    )
    assert [id_counts[n] for n in range(200)] == [n % 4 > 0 for n in range(200)]


def test_fitted_model_filters_a_stream(spark, tmp_path):
    rows = [
        (n, generate_text(n) if n % 4 else generate_text(n).replace(" ", "### "))
        for n in range(80)
    ]
    labels = table(spark, [(n, int(n % 4 > 0)) for n in range(40)], LABELS_SCHEMA)
    model = fit_quality_model(documents(spark, rows[:40]), labels)
    input_df = table(spark, rows[40:], "doc_id long, text string")
    input_dir, output_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "kept", "progress")
    )
    input_df.write.parquet(input_dir)
    stream = filter_by_quality(
        spark.readStream.schema(input_df.schema).parquet(input_dir), model
    )
    writer = stream.writeStream.trigger(availableNow=True)
    writer.start(
        output_dir, "parquet", checkpointLocation=checkpoint_dir
    ).awaitTermination()
    output_ids = sorted(row.doc_id for row in spark.read.parquet(output_dir).collect())
    assert output_ids == [n for n in range(40, 80) if n % 4]


def test_query_is_accurate_on_held_out_labels(spark, large_dir):
    labels = dict(read_table(large_dir, "labels", "doc_id", "quality"))
    rows = run_quality_classifier(spark, large_dir).collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    held_out = {row.doc_id: row.predicted for row in rows if row.held_out}
    assert not any(
        row.doc_id in held_out
        for row in load_training_labels(spark, large_dir).collect()
    )
    for quality in (0, 1):
        predictions = [
            held_out[n]
            for n, label in labels.items()
            if label == quality and n in held_out
        ]
        assert predictions.count(quality) > 0.95 * len(predictions)
