"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

See McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013). In each epoch, every
shard of the labelled rows runs follow-the-regularized-leader updates from the same initial state,
and the resulting states are averaged. Scoring is a sparse dot product with a fixed-size broadcast
weight vector, so it needs no shuffle.

N-grams are built from both raw words and word shapes. A shape encodes how a word starts and ends,
or that it repeats the previous word, which generalizes to out-of-vocabulary words.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import (
    extend_hashes,
    lengths_to_segment_ids,
    positions_in_segments,
    is_run_start,
)
from routeloom.llm.shipping import broadcast
from routeloom.llm.texts import (
    EncodedWords,
    select_id_and_text,
    rebatch_by_bytes,
    to_utf8_buffers,
)
from routeloom.runtime import cached

_BLOCK_BYTES = 2**20
_ROWS_PER_SHARD = 4096
_MAX_SHARDS = 32


@dataclass(frozen=True)
class HashedNGramFeatures:
    """Word n-grams of up to ``order`` words, hashed into ``2 ** bits`` buckets."""

    order: int = 2
    bits: int = 18

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in CSR format: row offsets, feature indices and values.

        Each value is the square root of the n-gram count over the word count, which normalizes
        for text length. Index 0 is the intercept and has the value 1 for every text.
        """
        words = EncodedWords.between_spaces(texts)
        positions = positions_in_segments(words.lengths)
        row_keys = lengths_to_segment_ids(words.lengths).astype(np.uint64) << self.bits
        packed_keys = [np.arange(len(texts), dtype=np.uint64) << self.bits]
        for tokens in (words.hashes(), _word_shapes(words, positions)):
            ngram_hashes = np.zeros_like(tokens)
            for context_size in range(self.order):
                ngram_hashes = extend_hashes(np.roll(ngram_hashes, 1), tokens)
                indices = np.maximum(ngram_hashes >> (64 - self.bits), 1)
                packed_keys.append((row_keys | indices)[positions >= context_size])
        packed_keys, counts = np.unique(
            np.concatenate(packed_keys).view(np.int64), return_counts=True
        )
        row_ids = packed_keys >> self.bits
        indices = packed_keys & (2**self.bits - 1)
        values = np.sqrt(counts / np.where(indices > 0, words.lengths[row_ids], 1))
        return np.searchsorted(row_ids, np.arange(len(texts) + 1)), indices, values


@dataclass(frozen=True)
class FtrlParams:
    """FTRL settings: learning rate ``alpha / (beta + sqrt(n))``, L1/L2 penalties and epochs."""

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.001
    l2: float = 0.01
    passes: int = 3

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the sums of adjusted gradients ``z`` and squared gradients ``n``."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, indices: np.ndarray, values: np.ndarray, label: float
    ) -> None:
        """Update ``state`` in place with one training example."""
        z, n = active_state = state[:, indices]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_n = n + gradient**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[:, indices] = z + gradient - sigma * weights, new_n


@dataclass(frozen=True)
class QualityModel:
    """A feature hasher and one trained weight per feature index."""

    features: HashedNGramFeatures
    weights: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    features: HashedNGramFeatures = HashedNGramFeatures(),
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a model to predict ``quality`` (0 or 1) from the full text only.

    ``labels`` is joined on ``doc_id``. At most ``max_examples`` documents are used, sampled by a
    hash of their id. This limit also keeps their labels small enough to broadcast.

    Null labels and labels with no matching document are skipped. Multiple labels for one id are
    averaged, and duplicate rows each count as an example. With no labels, all weights are 0.
    """
    texts = select_id_and_text(docs)
    sample_key = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    state = np.zeros((2, 2**features.bits))
    with cached(sampled_labels):
        num_shards = min(ceil(sampled_labels.count() / _ROWS_PER_SHARD), _MAX_SHARDS)
        examples = (
            texts.join(F.broadcast(sampled_labels), "doc_id")
            .repartitionById(max(num_shards, 1), F.hash("doc_id"))
            .sortWithinPartitions(sample_key, "doc_id", "text")
        )
        with cached(examples):
            for _ in range(ftrl.passes if num_shards else 0):
                state = _train_epoch(examples, state, features, ftrl)
    return QualityModel(features, ftrl.weights(state))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the probability that its full text has label 1.

    Null or empty text is scored on the intercept alone, and an untrained model returns 0.5.
    Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    fetch_model = broadcast(docs.sparkSession, model)

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = fetch_model()
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            offsets, indices, values = local_model.features.of(block["text"])
            margins = np.add.reduceat(
                local_model.weights[indices] * values, offsets[:-1]
            )
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "score": _sigmoid(margins)}
            )

    return select_id_and_text(docs).mapInArrow(
        score_partition, "doc_id long, score double"
    )


def _train_epoch(
    examples: DataFrame,
    state: np.ndarray,
    features: HashedNGramFeatures,
    ftrl: FtrlParams,
) -> np.ndarray:
    """Train each shard independently from ``state`` and return the mean of the shard states."""
    fetch_state = broadcast(examples.sparkSession, state)

    def train_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = fetch_state().copy()
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES):
            offsets, indices, values = features.of(block["text"])
            for (start, stop), label in zip(
                pairwise(offsets), block["label"].to_pylist()
            ):
                ftrl.learn(local_state, indices[start:stop], values[start:stop], label)
        yield pa.record_batch({"state": [local_state.astype("<f4").tobytes()]})

    shard_states = examples.mapInArrow(train_shard, "state binary").collect()
    total = sum(np.frombuffer(row.state, "<f4").astype(float) for row in shard_states)
    return total.reshape(state.shape) / len(shard_states)


def _word_shapes(words: EncodedWords, positions: np.ndarray) -> np.ndarray:
    """Encode each word by its first and last byte class, or a sentinel for a consecutive repeat."""
    byte_classes = np.arange(256, dtype=np.uint64)
    for chars in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(chars.encode())] = ord(chars[0])
    byte_classes[128:] = ord("a")
    data, offsets = to_utf8_buffers(words.distinct)
    shapes = byte_classes[data[offsets[:-1]]] << 8 | byte_classes[data[offsets[1:] - 1]]
    is_repeat = ~is_run_start(words.indices) & (positions > 0)
    return np.where(is_repeat, np.uint64(2**16), shapes[words.indices])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
