"""Tests for toxicity scoring on held-out labels and the label model on simulated voters. Insults are synthetic."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from asknown.llm import jobs
from asknown.llm.label_model import LabelModel
from asknown.llm.tables import is_held_out, read_training_labels
from asknown.llm.toxicity import ToxicityModel
from tests.llm.corpora import make_documents, make_random_text


def test_learns_accuracies_and_correlated_voters_without_labels():
    rng = np.random.default_rng(0)
    labels = rng.random(200_000) < 0.2
    toxic_rates = np.array([0.7, 0.6, 0.5, 0.8, 0.5, 0.05])
    clean_rates = np.array([0.01, 0.05, 0.02, 0.03, 0.2, 0.7])
    votes = rng.random((len(labels), 6)) < np.where(
        labels[:, None], toxic_rates, clean_rates
    )
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(labels)) < 0.02)])
    polarity = np.array([1, 1, 1, 1, 1, 0, 1])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)

    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), polarity
    )
    accuracy = [
        (labels[has_vote] == voted_label).mean()
        for has_vote, voted_label in zip(votes.T, polarity)
    ]
    assert model.accuracy == pytest.approx(accuracy, abs=0.02)
    assert model.prior == pytest.approx(0.2, abs=0.01)
    assert model.correlation[4, 6] > 0.9 and abs(model.correlation[0, 1]) < 0.05
    assert [
        {voter, parent} for voter, parent in enumerate(model.parent) if parent >= 0
    ] == [{4, 6}]


def test_learns_unknown_slurs_from_labels_despite_dirty_data(spark):
    rng = random.Random(0)

    def make_text(is_toxic):
        return " ".join(
            [
                make_random_text(rng, 40),
                *(f"Grz{make_random_text(rng, 1)}," for _ in range(3 * is_toxic)),
            ]
        )

    rows = [(doc_id, make_text(doc_id % 8 == 0)) for doc_id in range(400)]
    rows += [
        rows[0],
        rows[1],
        (None, make_text(True)),
        (401, None),
        (402, ""),
        (403, make_random_text(rng, 100_000)),
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)] + [
        (0, 0),
        (201, None),
        (None, 1),
        (999, 1),
    ]
    docs = make_documents(spark, rows, toxic="mine", score="old", evidence=1)
    model = ToxicityModel.fit(
        docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )

    assert (
        model.voters.learned == ("grz*",)
        and model.voter_accuracies()["learned 1"] > 0.95
    )
    scored = model.score(docs).collect()
    assert len(scored) == len(rows) and all(
        0 <= row.score <= 1 and row.toxic == "mine" for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        None,
        *range(0, 400, 8),
    }
    clean_docs = model.keep_clean(docs)
    assert clean_docs.columns == docs.columns and clean_docs.count() == len(rows) - 52


@pytest.mark.parametrize("corpus_size", [0, 200])
def test_built_in_voters_work_without_labels(spark, corpus_size):
    rng = random.Random(1)
    corpus = [
        (n, make_random_text(rng, 30) + " you stupid, worthless scum" * (n % 10 == 0))
        for n in range(corpus_size)
    ]
    model = ToxicityModel.fit(make_documents(spark, corpus))
    docs = make_documents(
        spark,
        [
            (1, "You are an IDIOT and a “loser”."),
            (2, "Thanks for the recipe."),
            (3, None),
        ],
    )
    assert sorted(row.doc_id for row in model.keep_clean(docs).collect()) == [2, 3]
    assert model.score(make_documents(spark, [])).collect() == []


def test_precision_and_recall_on_held_out_documents(spark, large_sample_dir):
    assert read_training_labels(spark, large_sample_dir).where(is_held_out()).isEmpty()
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet")
    scored = (
        jobs.toxicity_scores(spark, large_sample_dir)
        .toArrow()
        .join(labels, "doc_id", join_type="inner")
    )
    held_out = scored.filter(scored["held_out"])
    toxic, predicted = (
        held_out[name].to_numpy() == 1 for name in ("toxic", "predicted")
    )
    assert toxic[predicted].mean() > 0.95
    # Low-quality texts keep their label even if the toxic words were overwritten, which makes them undetectable.
    is_intact = held_out["quality"].to_numpy() == 1
    assert predicted[toxic & is_intact].mean() > 0.95 and predicted[toxic].mean() > 0.9
