"""Scalable logistic regression for binary purchase outcomes.

Producer and product ids have too high a cardinality for one coefficient each, so they use
leave-one-out target encoding: the positive rate of their other training purchases, smoothed towards
the rate of the parent level. All features are coarsely discretised, so Spark can count the training
purchases per feature combination in one pass. The model is fitted with those exact counts as weights,
so its training set doesn't grow with the data and the result is independent of input partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.operators.skew import HotKeys, salted_join
from asknown.session import run_concurrently
from asknown.sources.tables import materialize

# Target-encoded id columns, from coarsest to finest.
_ENCODING_LEVELS = ("producer_id", "product_id")

# Smoothing strength: at this many purchases, an id's own rate has the same weight as the parent level's.
PRIOR_PURCHASES = 20

REGULARISATION = 1e-4
WEIGHT_DIGITS = 5


def score_unlabelled(
    examples: DataFrame, feature_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Train on examples whose `label` is 0 or 1, and return the unlabelled ones with their positive-class probability.

    Examples must have `producer_id` and `product_id` columns. The `feature_cols` must be non-null, numeric
    and low-cardinality. Examples with a null label have no influence on the model.
    """
    examples = materialize(examples)
    labelled = examples.where("label IS NOT NULL")
    unlabelled = examples.where("label IS NULL")
    (labelled_count, positive_count), *hot_keys_per_level = run_concurrently(
        examples.sparkSession,
        labelled.selectExpr("count(*)", "count_if(label = 1)").first,
        *(partial(HotKeys.of, examples, level) for level in _ENCODING_LEVELS),
    )
    base_rate = (positive_count + 1) / (labelled_count + 2)
    if positive_count in (0, labelled_count):
        return unlabelled.withColumn(output_col, F.lit(base_rate))

    def encode(df: DataFrame) -> DataFrame:
        df = df.withColumn("rate", F.lit(base_rate))
        for level, hot_keys in zip(_ENCODING_LEVELS, hot_keys_per_level):
            df = _add_target_encoding(df, labelled, level, hot_keys)
        return df

    probability = _fit_model_expression(
        encode(labelled),
        [*feature_cols, *(f"{level}_odds" for level in _ENCODING_LEVELS)],
    )
    return encode(unlabelled).select(*examples.columns, probability.alias(output_col))


def _add_target_encoding(
    df: DataFrame, labelled: DataFrame, level: str, hot_keys: HotKeys
) -> DataFrame:
    """Update `rate` with the smoothed leave-one-out target encoding of `level`, and add it as log odds."""
    label_counts = labelled.groupBy(level).agg(
        F.expr("count(*) AS seen"), F.expr("count_if(label = 1) AS positives")
    )
    other_count = "nvl(seen - IF(label IS NULL, 0, 1), 0)"
    other_positive_count = "nvl(positives - nvl(label, 0), 0)"
    smoothed_rate = f"({other_positive_count} + {PRIOR_PURCHASES} * rate) / ({other_count} + {PRIOR_PURCHASES})"
    return (
        salted_join(df, label_counts, hot_keys, "left")
        .withColumn("rate", F.expr(smoothed_rate))
        .withColumn(
            f"{level}_odds",
            F.expr("round(greatest(-6, least(6, ln(rate) - ln(1 - rate))), 1)"),
        )
        .drop("seen", "positives")
    )


def _fit_model_expression(training: DataFrame, feature_cols: Sequence[str]) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression over the features."""
    counts = materialize(training.groupBy("label", *feature_cols).count())
    repartitioned = counts.repartition(
        counts.sparkSession.sparkContext.defaultParallelism, *feature_cols
    )
    features = array_to_vector(F.array(*feature_cols).cast("array<double>"))
    weighted = repartitioned.sortWithinPartitions("label", *feature_cols).withColumn(
        "features", features
    )
    model = LogisticRegression(weightCol="count", regParam=REGULARISATION).fit(weighted)
    # Partial sums are merged in nondeterministic order. Round to remove the resulting floating-point noise.
    intercept, *weights = (
        round(float(weight), WEIGHT_DIGITS)
        for weight in (model.intercept, *model.coefficients)
    )
    terms = " + ".join(
        f"double({weight!r}) * {column}"
        for weight, column in zip(weights, feature_cols)
    )
    return F.expr(f"1 / (1 + exp(-(double({intercept!r}) + {terms})))")
