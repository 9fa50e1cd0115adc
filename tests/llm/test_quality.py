"""Quality classifier tests. The low-quality texts are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursepulse.llm import quality, queries
from coursepulse.llm.pu_learning import (
    estimate_prior,
    fit_non_negative_pu,
    fit_pu_classifier,
)
from coursepulse.llm.tables import read_trusted_ids
from tests import brute_force
from tests.building import make_df
from tests.comparing import collect_rows, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    document,
    make_documents_df,
    generate_text,
    write_corpus,
)


def test_predicts_quality_of_held_out_documents(spark, sample_dir):
    predictions = queries.score_quality(spark, sample_dir).toPandas()
    assert (
        predictions.score.between(0, 1).all()
        and (predictions.predicted == (predictions.score >= 0.7)).all()
    )
    held_out = predictions[predictions.held_out].merge(
        brute_force.table(sample_dir, "labels")
    )
    positive_rates = held_out.groupby("quality").predicted.mean()
    assert positive_rates[1] >= 0.97 and positive_rates[0] <= 0.1


@pytest.mark.parametrize("prior", [0.3, 0.6, 0.9])
def test_recovers_prior_and_classes_without_negative_labels(prior):
    rng = np.random.default_rng(10)

    def sample_features(is_positive):
        points = (
            rng.normal(size=(len(is_positive), 2))
            + np.where(is_positive, 2, -2)[:, None]
        )
        return np.column_stack([np.ones(len(points)), points])

    true_labels = rng.random(8000) < prior
    positives = sample_features(np.ones(4000, bool))
    unlabelled = sample_features(true_labels)
    initial_weights = fit_pu_classifier(positives, unlabelled)
    histograms = (
        np.histogram(-features @ initial_weights, 400, (-40, 40))[0]
        for features in (positives, unlabelled)
    )
    estimated_prior = estimate_prior(*histograms)
    assert estimated_prior == pytest.approx(prior, abs=0.03)
    weights = fit_non_negative_pu(
        positives, unlabelled, estimated_prior, initial_weights
    )
    assert ((sample_features(true_labels) @ weights > 0) == true_labels).mean() > 0.97


def test_scores_edge_cases_and_rejects_low_quality_documents(spark):
    clean_docs = [document(n, generate_text(n)) for n in range(150)]
    low_quality_docs = [
        document(n, generate_text(n).replace(" ", "### ")) for n in range(150, 175)
    ]
    low_quality_docs += [document(n, "buy " * n) for n in range(175, 200)]
    stats_df = quality.compute_document_statistics(
        make_documents_df(spark, clean_docs + low_quality_docs + EDGE_CASE_DOCUMENTS)
    )
    trusted_df = make_df(spark, zip([*range(80), 0, 0, None, -1, 999]), "doc_id long")
    model = quality.train_quality_model(stats_df, trusted_df, sample_rows=120)
    assert model.prior == pytest.approx(0.75, abs=0.08)

    scores = collect_rows(quality.score_quality(stats_df, model))
    accepted_ids = {doc_id for doc_id, score in scores if score >= quality.MIN_SCORE}
    assert len(scores) == 200 + len(EDGE_CASE_DOCUMENTS)
    assert len(accepted_ids & set(range(150))) >= 145 and not accepted_ids & set(
        range(150, 200)
    )
    assert [dict(scores)[doc_id] for doc_id in (-1, -2, -3)] == [0, 0, 0]

    untrained_model = quality.train_quality_model(stats_df, trusted_df.limit(0))
    rejected_df = quality.score_quality(stats_df, untrained_model).where(
        F.col("score") < 1
    )
    assert collect_sorted_rows(rejected_df) == [(-3, 0), (-2, 0), (-1, 0), (None, 0)]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = make_documents_df(
        spark, (document(n, generate_text(n, 5 + n)) for n in range(300))
    )
    model = quality.train_quality_model(
        quality.compute_document_statistics(docs_df), docs_df.where("doc_id % 3 = 0")
    )
    assert quality.drop_low_quality(docs_df, model).count() == 300


def test_trusted_ids_include_only_positive_training_labels(spark, tmp_path):
    held_out_id = 5
    labels = [(0, 1), (1, 0), (2, None)]
    data_dir = write_corpus(tmp_path, labels=[*labels, (held_out_id, 1)])
    assert collect_sorted_rows(read_trusted_ids(spark, data_dir)) == [(0,)]
