"""Tests for the n-gram backoff automaton against a recursive reference implementation."""

from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from routeloom.llm.jobs import language_model_scores
from routeloom.llm.language_model import Smoothing, score_texts
from routeloom.llm.tally import BlockConfig
from tests.llm.corpora import documents, random_text, with_edge_case_rows, split_words

END_TOKEN = "\n"


class ReferenceModel:
    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, token in self.steps(text):
                for start in range(len(context) + 1):
                    self.counts[context[start:], token] += 1
                    self.contexts[context[start:]] += 1
        self.vocabulary = [token for context, token in self.counts if not context]

    def steps(self, text):
        tokens = (END_TOKEN, *split_words(text), END_TOKEN)
        order = self.smoothing.order
        return [
            (tokens[max(i - order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        count = self.counts[context, token]
        total = self.contexts[context]
        if not context:
            return (count + 1) / (total + len(self.vocabulary) + 1)
        weight = self.smoothing.max_trust * total / (total + self.smoothing.prior)
        return weight * count / max(total, 1) + (1 - weight) * self.probability(
            context[1:], token
        )

    def row(self, text):
        ngrams = self.steps(text)
        return (
            len(ngrams),
            sum(self.counts[(), token] > 0 for _, token in ngrams),
            self.contexts[()],
            sum(log10(self.probability((), token)) for _, token in ngrams),
            sum(log10(self.probability(*ngram)) for ngram in ngrams),
        )


@pytest.mark.parametrize(
    ("order", "blocking"),
    [
        (1, BlockConfig()),
        (3, BlockConfig(block_bytes=2000, fan_out=3)),
        (5, BlockConfig(block_bytes=9000)),
    ],
)
def test_scores_match_reference_model_across_block_configs(spark, order, blocking):
    rng = Random(order)
    smoothing = Smoothing(order, prior=2.0)
    texts = [random_text(rng, rng.randrange(80), "a b") for _ in range(120)]
    rows = with_edge_case_rows([*texts, random_text(rng, 30_000)])
    model = ReferenceModel(
        (text for doc_id, text in rows if doc_id is not None and doc_id % 3), smoothing
    )
    scores = score_texts(
        documents(spark, rows), F.col("doc_id") % 3 != 0, smoothing, blocking
    )
    expected = sorted(
        (-1 if doc_id is None else doc_id, *model.row(text)) for doc_id, text in rows
    )
    actual = sorted(
        (-1 if doc_id is None else doc_id, *rest) for doc_id, *rest in scores.collect()
    )
    assert actual == [pytest.approx(row, rel=1e-9) for row in expected]


def test_conditional_probabilities_sum_to_one():
    model = ReferenceModel([random_text(Random(1), 300, "a b")], Smoothing(prior=2.0))
    for context in [(), (END_TOKEN,), ("a", "b"), ("never", "a"), ("a", "never")]:
        outcomes = [*model.vocabulary, "unknown"]
        assert sum(
            model.probability(context, token) for token in outcomes
        ) == pytest.approx(1)


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(documents(spark, [(1, "a b")]), F.lit(False))
    assert untrained_scores.collect() == [(1, 3, 0, 0, 0, 0)]
    assert score_texts(documents(spark, []), F.lit(True)).isEmpty()


def test_context_improves_held_out_log_likelihood(spark, sample_dir):
    held_out = language_model_scores(spark, sample_dir).where("held_out")
    unigram_score, ngram_score = held_out.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert 0.95 * unigram_score < ngram_score < 0
