"""End-to-end tests for the corpus pipeline. The email address is synthetic."""

from pathlib import Path
from random import Random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import documents, random_text, tokenizer_file
from tests.support import collect_rows


def test_pipeline_applies_all_stages_and_cleans_up_intermediate_files(spark, tmp_path):
    rng = Random(0)
    clean_texts = {doc_id: random_text(rng, 60) for doc_id in range(1000)} | {
        1000: random_text(rng, 30_000)
    }
    rows = [
        (doc_id, text, "en", "hot" if doc_id < 800 else None)
        for doc_id, text in clean_texts.items()
    ]
    pii_text = f"{random_text(rng, 40)} kim@mail.example"
    edge_cases = [
        None,
        "",
        "12345",
        clean_texts[299],
        f"{clean_texts[299]} and so on",
        pii_text,
    ]
    rows += [
        rows[-2],
        *((doc_id, text, None, None) for doc_id, text in enumerate(edge_cases, 2000)),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    tokens_by_doc = {}
    for segment in collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "start"
    ):
        tokens_by_doc.setdefault(segment["doc_id"], []).extend(
            np.frombuffer(segment["token_ids"], "<u4")
        )
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    decoded_texts = {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    }

    assert decoded_texts.pop(2005) == pii_text.replace("kim@mail.example", "<EMAIL>")
    assert decoded_texts.items() <= clean_texts.items()
    assert decoded_texts.keys() >= set(range(800, 1001))
    assert 0.8 * len(clean_texts) <= len(decoded_texts) < len(clean_texts)
    assert not list(checkpoint_dir.glob("routeloom-*/0"))


def test_stages_handle_empty_input_and_preserve_schema(spark):
    docs_df = documents(spark, [])
    results = [stage(spark, docs_df, "unused") for _, stage in corpus_pipeline.STAGES]
    assert all(result.isEmpty() for result in results)
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
