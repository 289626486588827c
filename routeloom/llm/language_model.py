"""Text scoring with an n-gram language model, represented as a weighted backoff automaton.

Each training n-gram is an arc from its context state, weighted by its smoothed log-probability.
Each state has a failure (backoff) arc to the context without its oldest word, weighted by the
probability mass reserved for unseen words. A text is scored in a single stateful pass from left
to right. See Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical
Language Models" (2003).

The model keeps all n-grams of the corpus, so it is never collected on one machine. Each block of
texts fetches the counts of its own n-grams and builds only the reachable part of the automaton.
N-grams are identified by 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    lengths_to_offsets,
    factorize_hashes,
    extend_hashes,
    positions_in_segments,
)
from routeloom.llm.scratch import ScratchDirectory, stored
from routeloom.llm.tally import BlockConfig, Counts, DistributedCounter
from routeloom.llm.texts import EncodedWords, select_id_and_text

# End-of-text token, also used as the first word's context. Words never contain a newline.
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_UNIGRAM_FAMILY = 0
_LANE_TOKENS = 128
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Smoothing:
    """Jelinek-Mercer interpolation that gives more weight to more frequent contexts.

    ``P(w | h) = t c(hw) / c(h) + (1 - t) P(w | shorter h)``, where the interpolation weight ``t``
    is ``max_trust c(h) / (c(h) + prior)``. Unigrams use add-one smoothing, with one extra outcome
    shared by all out-of-vocabulary words.
    """

    order: int = 3
    prior: float = 500.0
    max_trust: float = 0.75

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0 or not 0 <= self.max_trust < 1:
            raise ValueError(
                f"needs order >= 1, prior > 0 and 0 <= max_trust < 1: {self}"
            )


def score_texts(
    docs: DataFrame,
    is_training: Column,
    smoothing: Smoothing = Smoothing(),
    blocking: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Train a model on the rows where ``is_training`` is true, and score every row with it.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. To
    train on one corpus and score another, pass their union.

    Returns:
        One row per input row, with ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in
        training), ``train_tokens`` (training corpus size), ``base_score`` (unigram log10
        probability of the text) and ``score`` (log10 probability under the full model).

    A null or empty text consists of the end token only. Duplicate rows are counted and scored each
    time. A null ``is_training`` is treated as false. With no training rows, every token is out of
    vocabulary and scores are 0. Null ids are preserved, and other columns are ignored.
    """
    texts = select_id_and_text(
        docs, F.coalesce(is_training, F.lit(False)).alias("is_training")
    )

    def count_ngrams(block: pa.RecordBatch) -> list[Counts]:
        ngrams = _NGrams.of(block["text"], smoothing.order)
        counts = ngrams.counts(block["is_training"].to_numpy(zero_copy_only=False))
        return [
            (ngrams.keys[order_slice], counts[order_slice])
            for order_slice in ngrams.families()
        ]

    with ScratchDirectory(docs.sparkSession) as scratch:
        counter = DistributedCounter.take(texts, count_ngrams, scratch, blocking)
        vocab_size, train_tokens = counter.size_of(_UNIGRAM_FAMILY)

        def score_block(block: pa.RecordBatch, counts: np.ndarray) -> pa.Table:
            ngrams = _NGrams.of(block["text"], smoothing.order)
            automaton = _NGramAutomaton.of(
                ngrams, counts, train_tokens + vocab_size + 1, smoothing
            )
            tokens = ngrams.ending[0][1:]
            starts = lengths_to_offsets(ngrams.lengths)[:-1]
            return pa.table(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": ngrams.lengths,
                    "n_known": np.add.reduceat(
                        counts[tokens] > 0, starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(block), train_tokens),
                    "base_score": np.add.reduceat(automaton.weight[tokens], starts),
                    "score": np.add.reduceat(
                        automaton.read(ngrams.ending[0])[1:], starts
                    ),
                }
            )

        return stored(counter.map_blocks(score_block, _SCORES_SCHEMA))


@dataclass(frozen=True)
class _NGrams:
    """The distinct n-grams of a batch of texts, concatenated after a leading boundary token.

    Attributes:
        keys: The n-gram hashes: sorted unigrams, then sorted bigrams, and so on.
        bounds: The offsets in ``keys`` that delimit each n-gram order.
        ending: Per order, the id of the n-gram ending at each token; -1 if it would span two texts.
        lengths: The number of tokens in each text.
    """

    keys: np.ndarray
    bounds: list[int]
    ending: list[np.ndarray]
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> Self:
        words = EncodedWords.between_spaces(pc.ascii_lower(texts))
        tokens = np.insert(
            words.hashes(), lengths_to_offsets(words.lengths), _BOUNDARY_HASH
        )
        context_sizes = np.append(0, positions_in_segments(words.lengths + 1) + 1)
        keys = []
        offsets = [0]
        ids_by_order = []
        hashes = tokens
        for context_size in range(order):
            if context_size:
                hashes = extend_hashes(np.roll(hashes, 1), tokens)
            has_context = context_sizes >= context_size
            distinct_hashes, indices = factorize_hashes(hashes[has_context])
            ids_by_order.append(np.full(len(tokens), -1, np.int32))
            ids_by_order[-1][has_context] = offsets[-1] + indices
            keys.append(distinct_hashes)
            offsets.append(offsets[-1] + len(distinct_hashes))
        return cls(np.concatenate(keys), offsets, ids_by_order, words.lengths + 1)

    def families(self) -> list[slice]:
        """Return the slice of ``keys`` for each n-gram order."""
        return [slice(*bounds) for bounds in pairwise(self.bounds)]

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram in the texts selected by ``text_mask``."""
        token_mask = np.append(False, np.repeat(text_mask, self.lengths))
        occurrences = np.concatenate(
            [ngram_ids[token_mask & (ngram_ids >= 0)] for ngram_ids in self.ending]
        )
        return np.bincount(occurrences, minlength=len(self.keys))


@dataclass(frozen=True)
class _NGramAutomaton:
    """Backoff automaton with arcs and states indexed by n-gram id; state -1 is the empty context.

    Attributes:
        grams: The n-grams, whose hashes are used to look up the arc for a state and a word.
        is_seen: Whether each n-gram occurs in the training data, and therefore has an arc.
        weight: The log10 probability of each arc.
        target: The destination state of each arc.
        failure_weight: The log10 backoff weight of each state.
        failure: The destination of each state's failure arc.
    """

    grams: _NGrams
    is_seen: np.ndarray
    weight: np.ndarray
    target: np.ndarray
    failure_weight: np.ndarray
    failure: np.ndarray

    @classmethod
    def of(
        cls,
        ngrams: _NGrams,
        counts: np.ndarray,
        unigram_denominator: int,
        smoothing: Smoothing,
    ) -> Self:
        context_counts = counts[: ngrams.bounds[-2]]
        count_weight = smoothing.max_trust / (context_counts + smoothing.prior)
        backoff_weight = 1 - count_weight * context_counts
        probability = (counts + 1) / unigram_denominator
        context, failure = np.full((2, len(counts)), -1, np.int32)
        for order_slice, (lower_order, higher_order) in zip(
            ngrams.families()[1:], pairwise(ngrams.ending)
        ):
            ends = np.flatnonzero(higher_order >= 0)
            context[higher_order[ends]], failure[higher_order[ends]] = (
                lower_order[ends - 1],
                lower_order[ends],
            )
            probability[order_slice] = (
                count_weight[context[order_slice]] * counts[order_slice]
            )
            probability[order_slice] += (
                backoff_weight[context[order_slice]] * probability[failure[order_slice]]
            )

        # Highest-order n-grams are never contexts, and a boundary token resets the context.
        target = np.append(
            np.arange(len(context_counts), dtype=np.int32),
            failure[len(context_counts) :],
        )
        text_ends = lengths_to_offsets(ngrams.lengths)[1:]
        boundary_state = ngrams.ending[0][0]
        for ngram_ids in ngrams.ending[1:]:
            final_ngrams = ngram_ids[text_ends]
            target[final_ngrams[final_ngrams >= 0]] = boundary_state
        weight = np.log10(probability, out=probability)
        return cls(
            ngrams, counts > 0, weight, target, np.log10(backoff_weight), failure
        )

    def read(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a stream, given the preceding tokens.

        The stream is split into lanes for vectorized scoring. The state depends only on the last
        ``order - 1`` tokens, so each lane recovers its initial state by starting that much earlier.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), -1, np.int32)
        scores = np.empty(len(tokens))
        for step in range(1 - len(self.grams.ending), _LANE_TOKENS):
            active_lanes = np.flatnonzero(
                (lane_starts + step >= 0) & (lane_starts + step < len(tokens))
            )
            positions = lane_starts[active_lanes] + step
            states[active_lanes], log_probs = self._step(
                states[active_lanes], tokens[positions]
            )
            if step >= 0:
                scores[positions] = log_probs
        return scores

    def _step(
        self, states: np.ndarray, words: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by one word, returning the next states and log10 probabilities.

        Backs off until a state has an arc for the word. The empty context has one for every word.
        """
        keys = self.grams.keys
        arcs = words.copy()
        log_probs = np.zeros(len(words))
        for order_slice, context_slice in pairwise(reversed(self.grams.families())):
            lanes = np.flatnonzero(
                (states >= context_slice.start) & (states < context_slice.stop)
            )
            lookup_keys = extend_hashes(keys[states[lanes]], keys[words[lanes]])
            indices = np.minimum(
                order_slice.start + np.searchsorted(keys[order_slice], lookup_keys),
                len(keys) - 1,
            )
            has_arc = (keys[indices] == lookup_keys) & self.is_seen[indices]
            arcs[lanes[has_arc]] = indices[has_arc]
            backoff_lanes = lanes[~has_arc]
            log_probs[backoff_lanes] += self.failure_weight[states[backoff_lanes]]
            states[backoff_lanes] = self.failure[states[backoff_lanes]]
        return self.target[arcs], log_probs + self.weight[arcs]
