"""Toxicity scoring with weak supervision.

1. If labelled documents are available, extend the built-in lexicons with words and stems that indicate toxicity.
2. Apply the labeling functions (lexicons and regex patterns) to every document.
3. Fit a generative label model on their votes to estimate their accuracies and correlations.
4. Train a logistic regression on the posterior labels. This classifier scores documents from their text alone.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asknown.llm.arrays import RaggedArray
from asknown.llm.label_model import LabelModel, fit_logistic, sigmoid
from asknown.llm.voters import LabelingFunctions, lower_case_words
from asknown.llm.workers import apply_arrow_udf
from asknown.sources.tables import materialize

# A learned term is either a whole word or a prefix with one of these lengths.
STEM_LENGTHS = range(3, 13)

# Term selection thresholds. The log-likelihood ratio must be high enough to rule out chance across millions of
# candidates. The odds ratio compares a term's odds of appearing in a toxic text with the baseline for all words.
MIN_LOG_LIKELIHOOD = 14.0
MIN_ODDS_RATIO = 5.0

# Maximum number of top terms to collect, and to keep after dropping those that overlap a higher-ranked term.
CANDIDATE_TERMS, LEARNED_TERMS = 5_000, 127


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity scorer made up of labeling functions, a fitted label model and classifier weights."""

    voters: LabelingFunctions
    label_model: LabelModel
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        lfs: LabelingFunctions = LabelingFunctions(),
        max_labelled: int = 30_000,
        max_examples: int = 50_000,
    ) -> ToxicityModel:
        """Fit on the `text` of all documents and optional `labels` with columns `doc_id` and `toxic` (0 or 1).

        The label model uses the votes on every document. At most `max_labelled` labels are used, and the classifier
        is trained on at most `max_examples` documents. Both are sampled by hash, so the fit is reproducible.

        Null labels and labels with no matching document are ignored. Conflicting labels resolve to toxic. Null texts
        are treated as empty. With no training documents, the classifier falls back to an unweighted vote count.
        """
        spark = docs.sparkSession
        texts = docs.select(
            "doc_id",
            _valid_text().alias("text"),
            F.xxhash64("doc_id", "text").alias("lot"),
        )
        if labels is None:
            texts = texts.withColumn("toxic", F.lit(None).cast("double"))
        else:
            sampled_labels = _sample(_prepare_labels(labels, docs), max_labelled).drop(
                "lot"
            )
            texts = texts.join(F.broadcast(sampled_labels), "doc_id", "left")
            lfs = replace(lfs, learned=_learn_terms(texts.where("toxic IS NOT NULL")))

        evidence = apply_arrow_udf(
            spark,
            lambda batch: _to_lists(lfs.evidence(batch)),
            F.col("text"),
            "array<int>",
        )
        examples = materialize(texts.select("lot", "toxic", evidence.alias("evidence")))
        label_model = _fit_label_model(examples, lfs)
        return cls(
            lfs, label_model, _fit_classifier(examples, lfs, label_model, max_examples)
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace `score`, the probability that the full, untruncated `text` is toxic.

        Null texts are scored as empty. Rows are scored independently, so identical texts get identical scores.
        """
        return docs.withColumn("score", self._score(docs))

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below the threshold, leaving their columns unchanged."""
        return docs.where(self._score(docs) < threshold)

    def voter_accuracies(self) -> dict[str, float]:
        return dict(zip(self.voters.polarities(), self.label_model.accuracy.tolist()))

    def _score(self, docs: DataFrame) -> Column:
        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    (
                        self.voters.features(self.voters.evidence(texts)) * self.weights
                    ).sum(axis=1)
                )
            )

        return apply_arrow_udf(
            docs.sparkSession, predict_proba, _valid_text(), "double"
        )


def _valid_text() -> Column:
    return F.make_valid_utf8("text")


def _prepare_labels(labels: DataFrame, docs: DataFrame) -> DataFrame:
    valid = (
        labels.select("doc_id", "toxic")
        .where("toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    deduplicated = valid.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("double")).alias("toxic")
    )
    return materialize(deduplicated.withColumn("lot", F.xxhash64("doc_id")))


def _sample(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest `lot` hash, pre-filtering so only about twice that many are sorted."""
    fraction = min((2 * size + 100) / max(df.count(), 1), 1)
    return materialize(
        df.where(F.col("lot") / 2.0**64 + 0.5 <= fraction).orderBy("lot").limit(size)
    )


def _learn_terms(labelled: DataFrame) -> tuple[str, ...]:
    """Return the words and stems that are strongly overrepresented in toxic texts, most significant first."""
    words = apply_arrow_udf(
        labelled.sparkSession, lower_case_words, F.col("text"), "array<string>"
    )
    # Deduplicate by MinHash; otherwise every word in a heavily duplicated toxic text would look toxic.
    min_hash = F.expr(
        "array_min(transform(words, (word, at) -> xxhash64(slice(words, at + 1, 5))))"
    )
    clusters = labelled.select("toxic", words.alias("words")).groupBy("toxic", min_hash)
    occurrences = clusters.agg(
        F.max(F.array_distinct("words")).alias("words")
    ).selectExpr("toxic", "explode(words) AS word")
    counts = materialize(
        occurrences.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("uses")
        )
    )
    base_rate = counts.selectExpr("sum(toxic) / sum(uses)").first()[0]
    if base_rate in (None, 0, 1):
        return ()

    stems = (
        F.expr(f"IF(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    terms = counts.withColumn("term", F.explode(F.array("word", *stems))).where(
        "term IS NOT NULL"
    )
    totals = terms.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.expr("sum(uses - toxic) AS clean")
    )
    toxic, clean = F.col("toxic"), F.col("clean")

    def partial_llr(observed: Column, expected_rate: float) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / ((toxic + clean) * expected_rate))
        ).otherwise(0)

    candidates = totals.where(
        toxic * (1 - base_rate) >= MIN_ODDS_RATIO * base_rate * clean
    )
    scored = candidates.select(
        "term",
        (partial_llr(toxic, base_rate) + partial_llr(clean, 1 - base_rate)).alias(
            "strength"
        ),
    )
    significant = scored.where(F.col("strength") >= MIN_LOG_LIKELIHOOD)
    # Among terms that match the same words, prefer the most specific.
    order = (
        F.desc("strength"),
        F.col("term").endswith("*"),
        F.desc(F.length("term")),
        "term",
    )
    selected: list[str] = []
    for term, _ in significant.orderBy(*order).limit(CANDIDATE_TERMS).collect():
        if len(selected) < LEARNED_TERMS and not any(
            _stem_matches(term, other) or _stem_matches(other, term)
            for other in selected
        ):
            selected.append(term)
    return tuple(selected)


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _fit_label_model(examples: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    """Fit the label model. Only the counts of distinct vote combinations are collected, regardless of corpus size."""
    polarity = np.array(list(lfs.polarities().values()))

    def compute_votes(evidence: pa.Array) -> pa.Array:
        return _to_lists(lfs.vote_matrix(_to_matrix(evidence, lfs.width)).view(np.int8))

    votes = apply_arrow_udf(
        examples.sparkSession, compute_votes, F.col("evidence"), "array<tinyint>"
    )
    return LabelModel.fit(
        *_count_distinct_examples(examples, votes, len(polarity)), polarity
    )


def _fit_classifier(
    examples: DataFrame,
    lfs: LabelingFunctions,
    label_model: LabelModel,
    max_examples: int,
) -> np.ndarray:
    evidence, counts, labels = _count_distinct_examples(
        _sample(examples, max_examples), F.col("evidence"), lfs.width
    )
    targets = np.where(
        np.isnan(labels), label_model.posterior(lfs.vote_matrix(evidence)), labels
    )
    vote_count_weights = np.concatenate(
        [[-0.5], 2 * label_model.polarity - 1, np.zeros(lfs.width)]
    )
    return fit_logistic(
        lfs.features(evidence), counts, targets, start=vote_count_weights
    )


def _count_distinct_examples(
    examples: DataFrame, values: Column, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count distinct (array, label) pairs and return the arrays, counts and labels in a deterministic order."""
    counts = (
        examples.select(values.alias("values"), "toxic")
        .groupBy("values", "toxic")
        .count()
        .toArrow()
    )
    matrix = _to_matrix(counts["values"], width)
    labels = counts["toxic"].to_numpy()
    order = np.lexsort((*matrix.T, labels))
    return matrix[order], counts["count"].to_numpy()[order], labels[order]


def _to_lists(matrix: np.ndarray) -> pa.Array:
    return RaggedArray(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_lists()


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return RaggedArray.of_lists(lists).values.reshape(-1, width)
