"""Tests for trie-based token counts against a reference Viterbi search over the full text."""

from functools import cache
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from routeloom.llm.jobs import unigram_token_counts
from routeloom.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    load_sentencepiece_scores,
)
from tests.llm.corpora import (
    documents,
    random_text,
    tokenizer_file,
    with_edge_case_rows,
)
from tests.support import read_table_rows

MODEL = "piece_bpe_32k.model"
TINY_VOCAB = {
    "a": -2.0,
    "b": -2.0,
    "ab": -4.0,
    "aba": -5.0,
    " ": -1.0,
    "a b": -1.5,
    "  ": -1.0,
}


def best_segmentation(text, piece_scores):
    text_bytes = f" {text}".replace("▁", " ").encode() if text else b""
    best = [(0, 0.0)]
    for end in range(1, len(text_bytes) + 1):
        candidates = [
            (best[start][0] + 1, best[start][1] + piece_scores[text_bytes[start:end]])
            for start in range(end - 1, max(end - 50, -1), -1)
            if text_bytes[start:end] in piece_scores
        ]
        best.append(max(candidates, key=lambda candidate: candidate[1]))
    return best[-1]


@cache
def public_scores():
    return load_sentencepiece_scores(tokenizer_file(MODEL))


@pytest.mark.parametrize("scores_of", [public_scores, TINY_VOCAB.copy])
def test_counts_match_reference_segmentation(spark, scores_of):
    rng, scores = Random(3), scores_of()
    texts = [
        "".join(rng.choices([*"aab  .\n1é", "tion", "ing"], k=60)) for _ in range(200)
    ]
    rows = with_edge_case_rows([*texts, random_text(rng, 3000), "ab" * 2000, " " * 100])
    piece_scores = {bytes([byte]): min(scores.values()) - 10 for byte in range(256)}
    piece_scores |= {piece.encode(): score for piece, score in scores.items()}
    counts_df = count_tokens(
        documents(spark, rows), UnigramVocabulary.of(scores), block_bytes=5000
    )
    expected = sorted(
        (-1 if doc_id is None else doc_id, *best_segmentation(text, piece_scores))
        for doc_id, text in rows
    )
    actual = sorted(
        (-1 if doc_id is None else doc_id, *rest)
        for doc_id, *rest in counts_df.collect()
    )
    assert actual == [pytest.approx(row, rel=1e-6) for row in expected]


def test_very_long_word_is_counted_without_truncation(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "aba" * 333_333)]), UnigramVocabulary.of(TINY_VOCAB)
    )
    assert counts_df.collect() == [(1, 333_334, -1 - 5 * 333_333)]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_null_or_empty_input_has_zero_tokens(spark, rows):
    counts_df = count_tokens(documents(spark, rows), UnigramVocabulary.of(TINY_VOCAB))
    assert sorted(counts_df.collect()) == [(doc_id, 0, 0) for doc_id, _ in rows]


def test_total_count_approximates_sentencepiece_bpe(spark, sample_dir):
    texts = [row["text"] or "" for row in read_table_rows(sample_dir, "documents")]
    bpe_token_ids = SentencePieceProcessor(model_file=tokenizer_file(MODEL)).encode(
        texts
    )
    total = unigram_token_counts(spark, sample_dir).groupBy().sum("n_tokens").first()[0]
    assert total == pytest.approx(sum(map(len, bpe_token_ids)), rel=0.03)
