import numpy as np
import pytest

from boardtape.llm import queries
from boardtape.llm.fitting import minimise_lbfgs
from boardtape.llm.quality import (
    drop_low_quality,
    estimate_accuracies,
    fit_quality_model,
    compute_posteriors,
    score_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_documents_df,
    prose,
)
from tests.support import read_input, values


def make_low_quality_text(seed):
    """Generate deliberately corrupted text, in one of four ways chosen by ``seed``."""
    words = prose(seed).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def test_estimates_accuracies_from_vote_agreement_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.99, 0.7, 0.6, 0.6], [0.9, 0.4, 0.8, 0.6, 0.5]])
    labels = np.where(rng.random(50_000) < 0.7, 1, -1)
    is_correct = rng.random((50_000, 5)) < accuracies[(1 - labels) // 2]
    votes = (
        labels[:, None] * np.where(is_correct, 1, -1) * (rng.random((50_000, 5)) < 0.8)
    )
    estimates, class_prior = estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert [*estimates.flat, class_prior] == pytest.approx(
        [*accuracies.flat, 0.7], abs=0.015
    )
    weighted_vote = compute_posteriors(votes, estimates, class_prior) >= 0.5
    majority_vote = votes.sum(axis=1) >= 0
    assert (weighted_vote == (labels > 0)).mean() > (
        majority_vote == (labels > 0)
    ).mean() + 0.03


def test_lbfgs_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return 1 + (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * x - 2 - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimise_lbfgs(rosenbrock, np.zeros(2), 1e-12) == pytest.approx(
        [1, 1], abs=1e-4
    )


def test_drops_unseen_low_quality_documents_despite_edge_cases_and_duplicates(spark):
    train_rows = [
        make_document(n, make_low_quality_text(n) if n % 5 == 0 else prose(n))
        for n in range(200)
    ]
    train_rows += EDGE_CASE_DOCUMENTS + [
        make_document(n, make_low_quality_text(0)) for n in range(200, 500)
    ]
    model = fit_quality_model(
        make_documents_df(spark, train_rows, clashing=True), sample_per_class=100
    )
    test_rows = [
        make_document(
            n, make_low_quality_text(n) if n < 1_020 else prose(n, 3 * (n - 1_019))
        )
        for n in range(1_000, 1_060)
    ]
    documents = make_documents_df(spark, test_rows + EDGE_CASE_DOCUMENTS, clashing=True)
    filtered = drop_low_quality(documents, model)
    retained_ids = {doc_id for doc_id, in values(filtered, "doc_id")}
    assert filtered.columns == documents.columns
    assert retained_ids - {7, 8} == {
        None,
        -(2**63),
        4,
        5,
        6,
        9,
        10,
        *range(1_020, 1_060),
    }
    scores = dict(values(score_quality(documents, model), "doc_id", "quality_score"))
    assert scores[1] == scores[2] == scores[3] == 0 and scores[9] == scores[10]


@pytest.mark.parametrize("count", [0, 60])
def test_keeps_all_documents_in_clean_corpus(spark, count):
    documents = make_documents_df(
        spark, [make_document(n, prose(n, 1 + 5 * n)) for n in range(count)]
    )
    assert drop_low_quality(documents, fit_quality_model(documents)).count() == count


def test_quality_scores_match_held_out_labels(spark, sample):
    keep_by_id = dict(values(queries.quality_scores(spark, sample), "doc_id", "keep"))
    labels = read_input(sample, "labels")
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        >= 0.99
    )
    assert (
        np.mean([keep_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        <= 0.05
    )
