"""Byte-level BPE tokenization that encodes each distinct word only once per block."""

import json
import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from routeloom.llm.arrays import lengths_to_offsets
from routeloom.llm.memory import release_freed_memory
from routeloom.llm.texts import (
    EncodedWords,
    split_text_batches,
    to_binary_array,
    to_utf8_buffers,
)

# Code points of all non-ASCII whitespace characters.
_NON_ASCII_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_WORDS_PER_RUN = 256
_RUNS_PER_CALL = 16


@dataclass(frozen=True)
class ByteBpe:
    """A BPE tokenizer that pre-tokenizes with the standard byte-level regex.

    Attributes:
        tokenizer: The underlying tokenizer, which treats special token strings as ordinary text.
        token_bytes: The byte length of each token, indexed by token id.
    """

    tokenizer: Tokenizer
    token_bytes: np.ndarray

    @classmethod
    def of(cls, tokenizer_json: str) -> Self:
        """Build a tokenizer from the contents of a ``tokenizers`` JSON file."""
        token_bytes = _get_token_byte_lengths(tokenizer_json)
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, token_bytes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        safe_splits = _build_safe_split_table()
        batches = [
            EncodedWords.between_cuts(batch, safe_splits)
            for batch in split_text_batches(texts)
        ]
        release_freed_memory()
        distinct_words = pa.concat_arrays(
            [words.distinct for words in batches]
        ).dictionary_encode()
        release_freed_memory()
        word_tokens = self._encode_words(distinct_words.dictionary, safe_splits)
        release_freed_memory()

        split_points = lengths_to_offsets([len(words.distinct) for words in batches])[
            1:-1
        ]
        indexed_batches = list(
            zip(
                batches,
                np.split(distinct_words.indices.to_numpy(), split_points),
                strict=True,
            )
        )
        token_counts = np.diff(word_tokens.offsets.to_numpy())
        batch_offsets = lengths_to_offsets(
            [
                token_counts[word_ids][words.indices].sum()
                for words, word_ids in indexed_batches
            ]
        )
        token_ids = np.empty(batch_offsets[-1], "<u4")
        text_offsets = [batch_offsets[:1]]
        for start, (words, word_ids) in zip(
            batch_offsets[:-1], indexed_batches, strict=True
        ):
            batch_tokens = word_tokens.take(word_ids[words.indices])
            token_ids[start : start + len(batch_tokens.values)] = (
                batch_tokens.values.to_numpy()
            )
            text_offsets.append(
                start
                + batch_tokens.offsets.to_numpy()[lengths_to_offsets(words.lengths)[1:]]
            )
        return token_ids, np.concatenate(text_offsets)

    def _encode_words(
        self, words: pa.BinaryArray, safe_splits: np.ndarray
    ) -> pa.ListArray:
        """Encode words, concatenating them at safe split points to reduce per-call overhead."""
        data, byte_offsets = to_utf8_buffers(words)
        is_run_boundary = np.ones(len(byte_offsets), bool)
        is_run_boundary[1:-1] = ~safe_splits[
            data[byte_offsets[1:-1] - 1], data[byte_offsets[1:-1]]
        ]
        is_run_boundary[::_WORDS_PER_RUN] = True
        runs = (
            to_binary_array(data, byte_offsets[is_run_boundary])
            .cast(pa.string())
            .to_pylist()
        )
        id_arrays = [np.zeros(0, "<u4")]
        for start in range(0, len(runs), _RUNS_PER_CALL):
            batch = [runs[start : start + _RUNS_PER_CALL]]
            (encoded,) = self.tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            id_arrays.append(np.array(encoded.ids, "<u4"))
        token_ids = np.concatenate(id_arrays)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.token_bytes[token_ids]), byte_offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), token_ids)


def _get_token_byte_lengths(tokenizer_json: str) -> np.ndarray:
    """Return each token's byte length, which is fixed only for a plain byte-level tokenizer."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or not all(token["special"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "needs a plain byte-level tokenizer that leaves its input as it is"
        )
    vocabulary = config["model"]["vocab"]
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return token_bytes


def _build_safe_split_table() -> np.ndarray:
    """Build a lookup table of byte pairs that the pre-tokenizer splits regardless of context.

    It always splits where whitespace begins, and after an ASCII letter followed by an ASCII
    non-letter.
    """
    spaces = list(string.whitespace.encode())
    letters = list(string.ascii_letters.encode())
    space_end_bytes = {
        chr(code_point).encode()[-1] for code_point in _NON_ASCII_WHITESPACE
    }
    non_space_bytes = [
        byte for byte in range(0x21, 0xC0) if byte not in space_end_bytes
    ]
    safe_splits = np.zeros((256, 256), bool)
    safe_splits[np.ix_(non_space_bytes, spaces)] = True
    safe_splits[
        np.ix_(letters, [byte for byte in range(128) if byte not in letters])
    ] = True
    return safe_splits
