"""Token counting under a unigram model, using dynamic programming over a trie.

A unigram tokenizer segments a text into the pieces with the highest total log-probability. The
best segmentation of a prefix does not depend on what follows it. So the distinct pre-tokens of a
batch of texts are inserted in a trie, the forward score of each node is computed once for all
pre-tokens sharing that prefix, and the token count is stored at each pre-token's terminal node.

Texts are split into pre-tokens only at boundaries that no piece can span, so the counts match
tokenizing the whole text. There is no shuffle; only the vocabulary is broadcast.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from routeloom.llm.arrays import lengths_to_segment_ids, is_run_start
from routeloom.llm.shipping import broadcast
from routeloom.llm.texts import (
    EncodedWords,
    select_id_and_text,
    rebatch_by_bytes,
    to_utf8_buffers,
)

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_FALLBACK_PENALTY = 10.0
# Scores are quantized to multiples of this, so sums are exact and equally likely segmentations tie.
_SCORE_UNIT = 2.0**-20
# Lowest UTF-8 lead byte of a three- or four-byte character.
_LONG_WORD_CHARACTERS = 0xE0
_DEAD, _ROOT = 0, 1
_WORDS_PER_TRIE = 20_000
# With this few words remaining, vectorization costs more than it saves.
_SMALL_BATCH_WORDS = 16


@dataclass(frozen=True)
class UnigramVocabulary:
    """A byte-level trie of tokenizer pieces and their log-probabilities.

    Attributes:
        edges: Sorted ``state * 256 + byte`` keys; the edge at index ``i`` leads to state ``i + 2``.
        steps: The same transitions as a dictionary from edge key to next state.
        scores: The score of the piece that ends in each state, or negative infinity if none does.
        longest: The length of the longest piece in bytes.
        may_cut: For each byte pair, whether the second byte starts a new pre-token.
    """

    edges: np.ndarray
    steps: dict[int, int]
    scores: np.ndarray
    longest: int
    may_cut: np.ndarray

    @classmethod
    def of(cls, log_probabilities: Mapping[str, float]) -> Self:
        """Build a vocabulary with byte fallback: out-of-vocabulary text is one token per byte."""
        fallback = min(log_probabilities.values(), default=0.0) - _FALLBACK_PENALTY
        pieces = {bytes([byte]): fallback for byte in range(256)}
        pieces |= {piece.encode(): score for piece, score in log_probabilities.items()}
        prefixes = {piece[: end + 1] for piece in pieces for end in range(len(piece))}
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        states = {prefix: state for state, prefix in enumerate([b"", *prefixes], _ROOT)}
        transitions = {
            states[prefix[:-1]] * 256 + prefix[-1]: states[prefix]
            for prefix in prefixes
        }
        scores = np.array(
            [pieces.get(prefix, -np.inf) for prefix in [b"", b"", *prefixes]]
        )

        # A pre-token starts at each ASCII non-letter and each character of scripts without spaces.
        may_cut = np.zeros((256, 256), bool)
        may_cut[:, _LONG_WORD_CHARACTERS:] = True
        may_cut[:, [byte for byte in range(128) if not chr(byte).isalpha()]] = True
        for pair in {prefix[-2:] for prefix in prefixes if len(prefix) > 1}:
            may_cut[pair[0], pair[1]] = False
        scores = np.round(scores / _SCORE_UNIT) * _SCORE_UNIT
        return cls(
            np.array(list(transitions)), transitions, scores, len(prefixes[-1]), may_cut
        )

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance every state in each row by that row's byte in ``next_bytes``."""
        rows, columns = states.nonzero()
        edge_keys = states[rows, columns] * 256 + next_bytes[rows]
        idx = self.edges.searchsorted(edge_keys)
        next_states = np.full(states.shape, _DEAD)
        next_states[rows, columns] = (
            self.edges.take(idx, mode="clip") == edge_keys
        ) * (idx + 2)
        return next_states

    def finish(
        self, candidates: list[tuple[int, float, int]], suffix: bytes
    ) -> tuple[int, float]:
        """Segment the remaining ``suffix`` of a word and return the word's token count and score.

        ``candidates`` holds the partially matched pieces, shortest first. Each is a trie state
        with the score and token count of the text before that piece.
        """
        transitions = self.steps
        score_of = self.scores.item
        for byte in suffix:
            candidates = [
                (next_state, score, count)
                for state, score, count in candidates
                if (next_state := transitions.get(state * 256 + byte))
            ]
            state, score, count = max(
                candidates, key=lambda piece: piece[1] + score_of(piece[0])
            )
            candidates.insert(0, (_ROOT, score + score_of(state), count + 1))
        _, score, count = candidates[0]
        return count, score


def load_sentencepiece_scores(model_path: str) -> dict[str, float]:
    """Load the log-probability of each non-special SentencePiece piece, decoding U+2581 to spaces.

    A BPE model stores ranks instead. These are converted to probabilities using Zipf's law, so
    counts are those of a unigram tokenizer with the same vocabulary.
    """
    model = SentencePieceProcessor(model_file=model_path)
    special_checks = (
        model.is_unknown,
        model.is_control,
        model.is_byte,
        model.is_unused,
    )
    ids = [
        i for i in range(len(model)) if not any(check(i) for check in special_checks)
    ]
    scores = np.array(model.get_score(ids))
    if (scores == scores.round()).all():
        frequencies = 1 / np.arange(1, len(ids) + 1)
        scores = np.log(frequencies / frequencies.sum())
    pieces = (piece.replace(_SPACE_MARK, " ") for piece in model.id_to_piece(ids))
    return dict(zip(pieces, scores.tolist(), strict=True))


def count_tokens(
    docs: DataFrame, vocabulary: UnigramVocabulary, block_bytes: int = 12 * 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``log_probability`` for each text's best segmentation.

    As in SentencePiece, a text gets a leading space, and U+2581 counts as a space. Ties between
    segmentations are broken by the shortest last piece.

    A null or empty text has no tokens and a log-probability of 0. Texts and words may have any
    length. Duplicate rows and null ids are preserved, and other columns are ignored.
    """
    fetch_vocabulary = broadcast(docs.sparkSession, vocabulary)

    def count_partition_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab = fetch_vocabulary()
        for batch in rebatch_by_bytes(batches, block_bytes):
            words = EncodedWords.between_cuts(batch["text"], vocab.may_cut)
            word_stats = np.empty((2, len(words.distinct)))
            order = pc.sort_indices(words.distinct).to_numpy()
            for start in range(0, len(order), _WORDS_PER_TRIE):
                word_ids = order[start : start + _WORDS_PER_TRIE]
                word_stats[:, word_ids] = _viterbi_segment(
                    words.distinct.take(word_ids), vocab
                )
            row_ids = lengths_to_segment_ids(words.lengths)
            counts, scores = (
                np.bincount(row_ids, stat[words.indices], len(batch))
                for stat in word_stats
            )
            columns = [
                batch["doc_id"],
                counts.astype(np.int64),
                scores.astype(np.float64),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "log_probability"])

    normalized_text = F.concat(
        F.lit(" "), F.replace("text", F.lit(_SPACE_MARK), F.lit(" "))
    )
    return (
        select_id_and_text(docs)
        .withColumn("text", F.when(F.col("text") != "", normalized_text).otherwise(""))
        .mapInArrow(
            count_partition_tokens, "doc_id long, n_tokens long, log_probability double"
        )
    )


def _viterbi_segment(
    words: pa.BinaryArray, vocabulary: UnigramVocabulary
) -> np.ndarray:
    """Compute token counts and scores for sorted words, building their trie level by level.

    Each node has one column per ancestor, starting with itself. A column holds that ancestor's
    forward score and token count, and the vocabulary state reached by the bytes after it.
    """
    data, offsets = to_utf8_buffers(words)
    word_stats = np.empty((2, len(words)))
    active = np.arange(len(words))
    positions = offsets[:-1]
    nodes = np.zeros(len(words), np.int64)
    scores, counts, states = (
        np.zeros((1, 1)),
        np.zeros((1, 1), np.int64),
        np.full((1, 1), _ROOT),
    )
    while len(active) > _SMALL_BATCH_WORDS:
        edges = nodes * 256 + data[positions]
        is_new = is_run_start(edges)
        nodes, (parents, last_bytes) = is_new.cumsum() - 1, np.divmod(
            edges[is_new], 256
        )

        parent_idx = parents, slice(vocabulary.longest)
        scores, counts = scores[parent_idx], counts[parent_idx]
        states = vocabulary.advance(states[parent_idx], last_bytes)
        candidate_scores = scores + vocabulary.scores[states]
        best_idx = np.arange(len(parents))[:, None], candidate_scores.argmax(
            axis=1, keepdims=True
        )
        scores = np.concatenate([candidate_scores[best_idx], scores], axis=1)
        counts = np.concatenate([counts[best_idx] + 1, counts], axis=1)
        states = np.concatenate([np.full((len(parents), 1), _ROOT), states], axis=1)

        positions = positions + 1
        done = positions == offsets[active + 1]
        if done.any():
            word_stats[:, active[done]] = counts[nodes[done], 0], scores[nodes[done], 0]
            active = active[~done]
            positions = positions[~done]
            nodes = nodes[~done]

    for word_id, position, node in zip(active, positions, nodes, strict=True):
        candidates = zip(
            *(matrix[node].tolist() for matrix in (states, scores, counts))
        )
        suffix = data[position : offsets[word_id + 1]].tobytes()
        word_stats[:, word_id] = vocabulary.finish(list(candidates), suffix)
    return word_stats
