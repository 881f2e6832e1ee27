"""An interpretable classifier built from a few weighted rules (RuleFit; Friedman and Popescu, 2008).

A random forest of shallow trees generates candidate rules, one per root-to-node path. Logistic
regression with an L1 (lasso) penalty then fits their weights and shrinks most to zero. The result
compiles to a native column expression, so scoring needs neither a Python UDF nor a saved model.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.sources.scratch import materialize

MAX_EXAMPLES = 100_000
DECIMALS = 2
LOSS_TOLERANCE = 1e-9
SWEEPS_PER_STEP = 30

_BRANCH_PATTERN = re.compile(r"(?m)^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


class Condition(NamedTuple):
    """A comparison of one feature with a threshold."""

    statistic: str
    operator: str
    threshold: float


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule, struct: str | None = None) -> str:
    """Render a rule as a Spark SQL conjunction over columns or the fields of `struct`."""
    prefix = f"`{struct}`." if struct else ""
    return " AND ".join(
        f"{prefix}`{name}` {operator} {value!r}D" for name, operator, value in rule
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model of the log odds of label 1 as `intercept` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def sql(self, struct: str | None = None) -> str:
        """Return the probability of label 1 as Spark SQL over columns or the fields of `struct`."""
        terms = [
            f"IF({rule_sql(rule, struct)}, {w!r}D, 0D)"
            for rule, w in self.weights.items()
        ]
        return "1 / (1 + exp(-({})))".format(
            "\n  + ".join([f"{self.intercept!r}D", *terms])
        )

    def score(self, struct: str | None = None) -> Column:
        """Return the probability of label 1 as a column expression."""
        return F.expr(self.sql(struct))


def sample_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Sample close to, but never more than, `max_rows` rows using a hash of all columns.

    Inputs within the limit are returned in full. The sample and its order depend only on the row
    contents, not on partitioning.
    """
    bucket = F.pmod(F.xxhash64(*examples.columns), F.lit(max(examples.count(), 1)))
    return materialize(
        examples.filter(bucket < max_rows)
        .orderBy(bucket, *examples.columns)
        .limit(max_rows)
    )


def fit_rule_ensemble(
    examples: DataFrame,
    feature_cols: Sequence[str],
    n_trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.001,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on `examples`, which need non-null `feature_cols` and a 0/1 `label`.

    At most `max_examples` rows are used, selected by `sample_examples`. A higher `penalty` yields
    fewer rules. Unless both classes are present, the model is constant and predicts the smoothed
    fraction of label 1, which is 0.5 for empty input.
    """
    sample = sample_examples(examples, max_examples)
    n_rows, n_positives = sample.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    constant_model = RuleEnsemble(
        math.log((n_positives + 1) / (n_rows - n_positives + 1)), {}
    )
    if n_positives in (0, n_rows):
        return constant_model

    # With few distinct values, the forest tries a split at every midpoint between adjacent values.
    rounded = F.array(*(F.round(name, DECIMALS) for name in feature_cols))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=256, seed=seed
    ).fit(sample.select(array_to_vector(rounded).alias("features"), "label"))
    paths = {
        path
        for tree in forest.trees
        for path in parse_tree_paths(tree.toDebugString, feature_cols)
    }
    if not paths:
        return constant_model

    rules = sorted(paths, key=lambda rule: (len(rule), rule))
    indicators_sql = ", ".join(f"IF({rule_sql(rule)}, '1', '0')" for rule in rules)
    patterns = (
        sample.groupBy(F.expr(f"concat({indicators_sql}) AS holds"), "label")
        .count()
        .collect()
    )
    bitstrings, labels, counts = zip(*sorted(patterns))
    matches = (
        np.frombuffer("".join(bitstrings).encode(), "S1").reshape(len(patterns), -1)
        == b"1"
    )
    # Deduplicate rules that split the examples identically, keeping the shortest for the lasso.
    unique_indices = np.sort(
        np.unique(matches ^ matches[0], axis=1, return_index=True)[1]
    )
    intercept, *weights = fit_lasso(
        matches[:, unique_indices], np.array(labels), np.array(counts), penalty
    )
    return RuleEnsemble(
        intercept, {rules[i]: w for i, w in zip(unique_indices, weights) if w}
    )


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, penalty: float
) -> list[float]:
    """Return the intercept and weights minimizing mean log loss plus an L1 `penalty` on the weights.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    sample_weights = counts / counts.sum()
    means = sample_weights @ features
    design = np.column_stack([np.ones(len(labels)), features - means])
    penalties = np.append(0.0, np.full(len(means), penalty))

    def loss(weights: np.ndarray) -> float:
        logits = design @ weights
        return sample_weights @ (
            np.logaddexp(0, logits) - labels * logits
        ) + penalties @ abs(weights)

    weights, improvement = np.zeros(len(penalties)), np.inf
    while improvement > LOSS_TOLERANCE:
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        gradient = design.T @ (sample_weights * (probs - labels))
        hessian = (
            design.T * (sample_weights * np.maximum(probs * (1 - probs), 1e-6))
        ) @ design
        new_weights = weights.copy()
        for _ in range(SWEEPS_PER_STEP):
            for j in np.flatnonzero((new_weights != 0) | (abs(gradient) > penalties)):
                rho = hessian[j, j] * new_weights[j] - gradient[j]
                updated = (
                    math.copysign(max(abs(rho) - penalties[j], 0), rho) / hessian[j, j]
                )
                gradient += hessian[j] * (updated - new_weights[j])
                new_weights[j] = updated
        while (improvement := loss(weights) - loss(new_weights)) < -LOSS_TOLERANCE:
            new_weights = (weights + new_weights) / 2
        weights = new_weights
    return [float(weights[0] - means @ weights[1:]), *weights[1:].tolist()]


def parse_tree_paths(debug_string: str, feature_cols: Sequence[str]) -> Iterator[Rule]:
    """Parse a Spark tree's debug string and yield the tightest conditions on each node's path."""
    path: dict[int, Condition] = {}
    for indent, index, operator, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            level: condition for level, condition in path.items() if level < len(indent)
        }
        path[len(indent)] = Condition(
            feature_cols[int(index)], operator, float(threshold)
        )
        tightest = {condition[:2]: condition for condition in path.values()}
        yield tuple(sorted(tightest.values()))
