"""Tests that corpus operators return the same results after executor loss."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from routeloom.llm import jobs
from tests.llm.corpora import documents, random_text, vectors
from tests.support import to_multiset


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    """Return a directory with near-duplicate documents and embeddings, plus document labels."""
    data_dir = tmp_path_factory.mktemp("corpus")
    text_rng = Random(0)
    vector_rng = np.random.default_rng(0)
    base_texts = [random_text(text_rng, 80) for _ in range(30)]
    centroids = vector_rng.normal(size=(30, 16))
    doc_rows = [
        (doc_id, f"{base_texts[doc_id % 30]} {doc_id % 4}") for doc_id in range(90)
    ]
    embeddings = centroids[np.arange(90) % 30] + 0.15 * vector_rng.normal(size=(90, 16))
    tables = {
        "documents": documents(spark, doc_rows),
        "embeddings": vectors(
            spark,
            [(vec_id, vector, 0) for vec_id, vector in enumerate(embeddings.tolist())],
        ),
        "labels": spark.range(90).selectExpr("id AS doc_id", "id % 2 AS quality"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job",
    [
        jobs.language_model_scores,
        jobs.embedding_duplicates,
        jobs.quality_scores,
        jobs.text_duplicates,
    ],
)
def test_results_are_unchanged_after_losing_shuffle_output_and_caches(
    spark, corpus_dir, monkeypatch, job
):
    expected = to_multiset(job(spark, corpus_dir))
    injected_failures = []
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    block_manager = spark_env.blockManager()

    def simulate_executor_loss_after(method):
        def wrapper(*args, **kwargs):
            result = method(*args, **kwargs)
            spark_env.mapOutputTracker().removeOutputsOnHost(
                block_manager.blockManagerId().host()
            )
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, True)
            injected_failures.append(method)
            return result

        return wrapper

    df_class = type(spark.range(0))
    patch_targets = (
        (df_class, "checkpoint"),
        (df_class, "collect"),
        (DataFrameWriter, "parquet"),
    )
    for cls, method_name in patch_targets:
        monkeypatch.setattr(
            cls, method_name, simulate_executor_loss_after(getattr(cls, method_name))
        )
    assert to_multiset(job(spark, corpus_dir)) == expected
    assert len(injected_failures) >= 3
