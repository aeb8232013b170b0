"""Test the quality classifier's held-out accuracy and check its risk gradient numerically."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from marginscope.llm.quality import fit_quality_model, risk_gradient
from marginscope.llm.queries import held_out, train_quality_model, quality_scores
from marginscope.llm.text_features import FEATURES, text_features
from marginscope.sources.files import read_table, table_path
from tests.comparison import assert_rows
from tests.llm.corpora import TEXT_SCHEMA, generate_text, with_conflicting_columns


def make_synthetic_corpus(seed, num_clean, num_corrupted):
    """Return synthetic (doc_id, text) rows: clean documents first, then corrupted ones."""
    rng = random.Random(seed)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " ## "),
        lambda text: text[:30] * 40,
    )
    texts = [
        generate_text(rng, rng.randrange(30, 300))
        for _ in range(num_clean + num_corrupted)
    ]
    return list(
        enumerate(
            texts[:num_clean]
            + [rng.choice(corruptions)(text) for text in texts[num_clean:]]
        )
    )


@pytest.mark.parametrize("good", [300, 800])
def test_estimates_class_prior_and_detects_unseen_negatives(frame, good):
    docs = frame(TEXT_SCHEMA, make_synthetic_corpus(1, good, 1000 - good))
    model = fit_quality_model(docs, docs.where("doc_id < 150"), sample_rows=600)
    assert model.prior == pytest.approx(good / 1000, abs=0.05)
    test_docs = frame(TEXT_SCHEMA, make_synthetic_corpus(2, 100, 100))
    is_correct = (model.score(col("text")) >= 0.5) == (col("doc_id") < 100)
    assert test_docs.where(is_correct).count() >= 196


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    scores = quality_scores(spark, sample_dir)
    assert scores.schema.simpleString() == (
        "struct<doc_id:bigint,held_out:boolean,score:double,predicted:int>"
    )
    eval_df = scores.where("held_out").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recalls = (
        eval_df.groupBy("quality").agg(expr("avg(int(predicted = quality))")).collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.95 for _, recall in recalls)


def test_held_out_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    flipped = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels = read_table(spark, tiny_dir, "labels").withColumn("quality", flipped)
    labels.write.parquet(table_path(tmp_path, "labels"))
    docs = read_table(spark, tiny_dir, "documents")
    flipped_label_model = train_quality_model(spark, docs.repartition(3), tmp_path)
    assert flipped_label_model == train_quality_model(spark, docs, tiny_dir)


@pytest.mark.parametrize("prior", [0.2, 0.95])
def test_non_negative_risk_gradient_matches_finite_differences(prior):
    rng = np.random.default_rng(0)
    positives = rng.normal(1, 1, (50, 3))
    unlabelled = rng.normal(size=(80, 3))
    weights = np.ones(3)

    def risk(coefficients):
        scores = (
            1 / (1 + np.exp(-rows @ coefficients)) for rows in (positives, unlabelled)
        )
        positive_mean, unlabelled_mean = map(np.mean, scores)
        return prior * (1 - positive_mean) + max(
            0, unlabelled_mean - prior * positive_mean
        )

    expected = [
        (risk(weights + step) - risk(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert risk_gradient(weights, positives, unlabelled, prior) == pytest.approx(
        expected, abs=1e-6
    )


def test_text_features_match_known_values():
    features = dict(
        zip(FEATURES, text_features(pa.array([None, "Go go go 42# now."]))[1])
    )
    assert features["words"] == pytest.approx(np.log(6))
    assert [features[name] * 13 for name in ("capitals", "digits", "symbols")] == [
        1,
        2,
        1,
    ]
    assert features["commonest_word"] == features["words_ending_in_symbol"] == 0.2


def test_handles_edge_cases(frame):
    rows = make_synthetic_corpus(3, 80, 30)
    clean = rows[0][1]
    edge_cases = [
        (200, None),
        (201, ""),
        (202, "\n"),
        (None, clean),
        (203, clean + " ##" * 400_000),
    ]
    docs = with_conflicting_columns(
        frame(TEXT_SCHEMA, rows + edge_cases * 2)
    ).withColumn("words", lit(0))
    trusted = frame("doc_id long", [(n,) for n in [*range(40), 1, None, 200]])
    model = fit_quality_model(docs, trusted)
    scores = frame(TEXT_SCHEMA, edge_cases).select(
        "doc_id", F.round(model.score(col("text")))
    )
    assert_rows(scores, [(200, 0.0), (201, 0.0), (202, 0.0), (None, 1.0), (203, 0.0)])


def test_returns_neutral_score_without_trusted_documents(frame):
    model = fit_quality_model(frame(TEXT_SCHEMA, []), frame(TEXT_SCHEMA, []))
    assert_rows(
        frame(TEXT_SCHEMA, [(1, "any text")]).select(model.score(col("text"))), [(0.5,)]
    )
