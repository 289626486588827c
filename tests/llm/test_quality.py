"""Tests for the quality classifier."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from routeloom.llm import quality
from routeloom.llm.jobs import quality_scores
from routeloom.llm.quality import (
    HashedNGramFeatures,
    FtrlParams,
    score_quality,
    train_quality_model,
)
from tests.llm.corpora import documents, random_text, with_edge_case_rows
from tests.support import make_df

LABEL_SCHEMA = "doc_id long, quality int"


def labels(spark, rows):
    return make_df(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in rows),
        LABEL_SCHEMA,
    )


def test_ftrl_updates_match_hand_computed_values():
    ftrl = FtrlParams(alpha=1, beta=1, l1=0.2, l2=0)
    state = np.zeros((2, 3))
    ftrl.learn(state, np.array([0, 2]), np.array([1.0, 0.2]), 1)
    assert state.tolist() == [[-0.5, 0, -0.1], [0.25, 0, pytest.approx(0.01)]]
    assert ftrl.weights(state) == pytest.approx([0.2, 0, 0])
    ftrl.learn(state, np.array([0]), np.array([1.0]), 0)
    assert state[:, 0] == pytest.approx([0.001198, 0.552317], abs=1e-6)


def test_features_are_independent_of_other_texts_in_batch():
    offsets, indices, values = HashedNGramFeatures().of(
        pa.array(["x a", "a b a b", "", "b"])
    )
    _, expected_indices, expected_values = HashedNGramFeatures().of(
        pa.array(["a b a b"])
    )
    assert indices[offsets[1] : offsets[2]].tolist() == expected_indices.tolist()
    assert values[offsets[1] : offsets[2]].tolist() == expected_values.tolist()
    assert indices[offsets[2] : offsets[3]].tolist() == [0]


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality, "_ROWS_PER_SHARD", 60)
    rng = Random(0)
    suffixes = ["cold hot wet", "wet hot cold"]
    rows = with_edge_case_rows(
        [f"{random_text(rng, 5)} {suffixes[doc_id % 2]}" for doc_id in range(260)]
    )
    labels_df = labels(
        spark,
        [*((doc_id, doc_id % 2) for doc_id in range(200)), (3, 1), (4, None), (999, 0)],
    )
    model = train_quality_model(documents(spark, rows), labels_df, max_examples=180)
    retrained_model = train_quality_model(
        documents(spark, rows[::-1], parts=1), labels_df, max_examples=180
    )
    assert np.array_equal(model.weights, retrained_model.weights)

    scores = score_quality(documents(spark, rows), model).collect()
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert all(
        (score > 0.5) == doc_id % 2
        for doc_id, score in scores
        if doc_id in range(200, 260)
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, None), (2, "word " * 500_000)])
    model = train_quality_model(docs_df, labels(spark, []))
    assert sorted(score_quality(docs_df, model).collect()) == [(1, 0.5), (2, 0.5)]
    assert score_quality(documents(spark, []), model).isEmpty()


def test_held_out_recall_meets_thresholds(spark, sample_dir):
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = (
        quality_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    fraction_correct = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    recall = dict(held_out_df.groupBy("quality").agg(fraction_correct).collect())
    assert recall[0] >= 0.85 and recall[1] >= 0.97
