"""An interpretable quality classifier: a small set of weighted rules over text features.

A shallow random forest generates candidate rules, one per node's decision path. L1-regularized
logistic regression selects a sparse subset (Friedman and Popescu, "Predictive learning via rule
ensembles", 2008). The rules compile to a single column expression, so scoring is a plain scan.
"""

import json
import math
import operator
import re
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    count,
    count_if,
    exp,
    get,
    length,
    lit,
    shiftrightunsigned,
    size,
    split,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from wardlens.llm import text_statistics
from wardlens.llm.columns import (
    array_sum,
    let,
    sanitized_text,
    with_struct_fields,
    split_into_words,
)
from wardlens.llm.language_references import DEFAULT_LANGUAGE_PROFILES
from wardlens.sources.scratch import materialize

MAX_TRAINING_ROWS = 50_000

_TREE_SPLIT_PATTERN = re.compile(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)")


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float


class Rule(NamedTuple):
    """A rule that adds its weight to a text's log-odds when all of its conditions hold."""

    conditions: tuple[Condition, ...]
    weight: float

    def __str__(self) -> str:
        clauses = [
            f"{name} {'>' if above else '<='} {threshold:.4g}"
            for name, above, threshold in self.conditions
        ]
        return f"{self.weight:+.2f} if {' and '.join(clauses)}"


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...] = ()

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1, given the struct from ``extract_text_features``."""
        terms = [
            _rule_indicator(rule.conditions, features) * rule.weight
            for rule in self.rules
        ]
        return 1 / (1 + exp(-array_sum(array(lit(self.intercept), *terms))))

    def to_json(self) -> str:
        return json.dumps(self)

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        intercept, rules = json.loads(text)
        return cls(
            intercept, tuple(Rule(tuple(map(Condition._make, c)), w) for c, w in rules)
        )


def extract_text_features(text: Column) -> Column:
    """Return a struct of numeric features for the rules. Ratios with a zero denominator are 0."""
    common_words = sorted(
        {word for profile in DEFAULT_LANGUAGE_PROFILES for word in profile.words}
    )

    def build_counts_struct(content: Column, words: Column, residual: Column) -> Column:
        return struct(
            size(words).alias("words"),
            length(content).alias("length"),
            size(split(content, "\n")).alias("lines"),
            size(array_distinct(words)).alias("distinct"),
            size(F.filter(words, lambda word: word.isin(common_words))).alias("common"),
            size(F.filter(words, lambda word, i: word == get(words, i - 1))).alias(
                "echoes"
            ),
            text_statistics.count_duplicate_lines(content).alias("duplicates"),
            let(
                text_statistics.count_word_characters(words),
                lambda n: text_statistics.character_histogram(content, residual, n),
            ).alias("classes"),
        )

    def compute_counts(content: Column) -> Column:
        residual = text_statistics.remove_lowercase_and_whitespace(content)
        return let(
            split_into_words(content),
            lambda words: let(
                residual, lambda r: build_counts_struct(content, words, r)
            ),
        )

    def compute_features(counts: Column) -> Column:
        ratios = {
            "characters_per_word": (counts.length, counts.words),
            "words_per_line": (counts.words, counts.lines),
            "distinct_word_share": (counts.distinct, counts.words),
            "common_word_share": (counts.common, counts.words),
            "echoed_word_share": (counts.echoes, counts.words),
            "duplicate_line_share": (counts.duplicates, counts.lines),
        }
        for k, name in enumerate(text_statistics.CHARACTER_CLASSES):
            ratios[f"{name}_share"] = (counts.classes[k], counts.length)
        return struct(
            counts.words.cast("double").alias("words"),
            *[
                zeroifnull(try_divide(*pair)).alias(name)
                for name, pair in ratios.items()
            ],
        )

    return let(let(text, compute_counts), compute_features)


def fit_rule_ensemble(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    most_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 16,
    max_depth: int = 3,
    l1_penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Train on the documents with a ``label`` of 0 or 1 in ``labels_df``, joined on ``doc_id``.

    At most ``most_rows`` rows are sampled, by a hash of the id. Null ids and other labels are
    ignored, duplicate rows count once, and an id with both labels counts once per label. Unless
    the sample contains both classes, the model has no rules and predicts the smoothed label mean.
    """
    train_df = _sample_training_data(docs, labels_df, most_rows, seed)
    num_rows, num_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    prior_model = RuleEnsemble(
        math.log((num_positives + 1) / (num_rows - num_positives + 1))
    )
    if num_positives in (0, num_rows):
        return prior_model

    def assemble_features(feature_cols: list[Column]) -> DataFrame:
        return train_df.select(
            "label", array_to_vector(array(*feature_cols)).alias("features")
        )

    feature_names = train_df.schema["statistics"].dataType.names
    features = col("statistics")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=seed
    )
    forest = forest.fit(assemble_features([features[name] for name in feature_names]))
    paths = sorted(set(_parse_decision_paths(forest.toDebugString, feature_names)))
    if not paths:
        return prior_model
    lasso = LogisticRegression(
        elasticNetParam=1.0, regParam=l1_penalty, maxIter=100, tol=1e-5
    )
    lasso = lasso.fit(
        assemble_features([_rule_indicator(path, features) for path in paths])
    )
    rules = [
        Rule(path, float(w))
        for path, w in zip(paths, lasso.coefficients.toArray())
        if w
    ]
    return RuleEnsemble(
        lasso.intercept, tuple(sorted(rules, key=lambda rule: -abs(rule.weight)))
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from the full text.

    Null text is scored as an empty string. Scoring needs no shuffle and no Python UDFs.
    """
    score = let(extract_text_features(sanitized_text()), model.probability)
    return with_struct_fields(docs, struct(score.alias("score")))


def _sample_training_data(
    docs: DataFrame, labels_df: DataFrame, most_rows: int, seed: int
) -> DataFrame:
    """Sample rows with ``label`` and ``statistics``, ordered independently of input partitioning."""
    is_valid = col("doc_id").isNotNull() & col("label").isin(0, 1)
    valid_labels_df = (
        labels_df.filter(is_valid)
        .select("doc_id", col("label").cast("double"))
        .distinct()
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id", lit(seed)), 11) / 2.0**53
    # Downsample first so the top-k below does not collect ``most_rows`` rows from every partition.
    candidates_df = valid_labels_df.filter(
        sample_key * valid_labels_df.count() < 2 * most_rows + 100
    )
    sampled_labels_df = broadcast(
        candidates_df.orderBy(sample_key, "doc_id", "label").limit(most_rows)
    )

    labeled_df = docs.select("doc_id", sanitized_text().alias("text")).join(
        sampled_labels_df, "doc_id"
    )
    features_df = labeled_df.select(
        "doc_id", "label", extract_text_features(col("text")).alias("statistics")
    )
    features_df = materialize(features_df, "statistics").distinct()
    return materialize(
        features_df.orderBy(sample_key, *features_df.columns).limit(most_rows), "sample"
    )


def _parse_decision_paths(
    debug_string: str, feature_names: list[str]
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions on the path to each node, parsed from a forest's ``toDebugString``."""
    stack: list[tuple[int, Condition]] = []
    for indent, feature_index, comparison, threshold in _TREE_SPLIT_PATTERN.findall(
        debug_string
    ):
        stack = [entry for entry in stack if entry[0] < len(indent)]
        condition = Condition(
            feature_names[int(feature_index)], comparison == ">", float(threshold)
        )
        stack.append((len(indent), condition))
        # Keep only the deepest bound per feature and direction, since it is the tightest.
        yield tuple(sorted({bound[:2]: bound for _, bound in stack}.values()))


def _rule_indicator(conditions: tuple[Condition, ...], features: Column) -> Column:
    """Return 1.0 if all conditions hold, otherwise 0.0."""
    predicates = [
        (features[name] > threshold) == above for name, above, threshold in conditions
    ]
    return reduce(operator.and_, predicates).cast("double")
