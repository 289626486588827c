"""Tests that sequence packing preserves every example and respects all limits."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from routeloom.llm.byte_bpe import ByteBpe
from routeloom.llm.jobs import packed_documents
from routeloom.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from tests.llm.corpora import (
    documents,
    random_text,
    tokenizer_file,
    with_edge_case_rows,
)
from tests.support import collect_rows, read_table_rows

TOKENIZER = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_per_word_encoding_matches_reference_tokenizer(encode):
    rng = Random(0)
    fragments = [
        *"  \n\t\r\x0b\x1c\x00'.!1aZéßà中🛩\u00a0\u0085\u2003\u3000\u180e",
        "'s",
        "'ll",
        "the",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    tokenizer = ByteBpe.of(Path(tokenizer_file(TOKENIZER)).read_text("utf-8"))
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.of(Path(tokenizer_file("word_bpe_49k.json")).read_text("utf-8"))


def test_dot_product_heuristic_pairs_complementary_examples():
    lengths = np.array([5, 5, 5, 5])
    prompt_lengths = np.array([4, 4, 0, 0])
    sequences = fill_sequences(
        lengths, prompt_lengths, SequenceLimits(tokens=10, loss_tokens=6)
    )
    assert list(sequences) == [[(2, 0, 5), (0, 0, 5)], [(3, 0, 5), (1, 0, 5)]]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    examples=st.lists(
        st.tuples(st.integers(0, 30), st.integers(1, 30)), min_size=1, max_size=30
    ),
    limits=st.builds(
        SequenceLimits, *[st.integers(1, 24)] * 3, st.none() | st.integers(0, 3)
    ),
)
def test_every_token_is_packed_exactly_once_within_limits(examples, limits):
    prompt_lengths, response_lengths = np.array(examples).T
    token_counts = Counter()
    segment_counts = Counter()
    for segments in fill_sequences(
        prompt_lengths + response_lengths, prompt_lengths, limits
    ):
        tokens = [
            (index, pos)
            for index, start, size in segments
            for pos in range(start, start + size)
        ]
        assert len(tokens) <= limits.tokens and len(segments) <= limits.segments
        assert (
            sum(pos >= prompt_lengths[index] for index, pos in tokens)
            <= limits.loss_tokens
        )
        token_counts.update(tokens)
        segment_counts.update(index for index, _, _ in segments)
    assert token_counts == {
        (index, pos): 1
        for index, lengths in enumerate(examples)
        for pos in range(sum(lengths))
    }
    if limits.padding is None:
        fits = (prompt_lengths + response_lengths <= limits.tokens) & (
            response_lengths <= limits.loss_tokens
        )
        assert all(segment_counts[index] == 1 for index in np.flatnonzero(fits))


def test_instruction_examples_round_trip_through_packing(spark, encode):
    rng = Random(1)
    limits = SequenceLimits(tokens=48, segments=4, loss_tokens=32)
    texts = [
        *(random_text(rng, rng.randrange(20)) for _ in range(80)),
        random_text(rng, 5000),
    ]
    # Reuse the lang column to hold this test's synthetic prompts.
    rows = [
        (doc_id, text, rng.choice([None, "Say: "]))
        for doc_id, text in with_edge_case_rows(texts)
    ]
    examples_df = documents(spark, rows)
    tokenizer_path = tokenizer_file(TOKENIZER)
    packed_df = pack_examples(
        examples_df, tokenizer_path, 7, limits, prompt_column="lang", block_bytes=9000
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, 48, 9))
    }

    actual = Counter()
    for segment in collect_rows(packed_df):
        ids = np.frombuffer(sequences[segment["sequence_id"]]["token_ids"], "<u4")[
            segment["offset"] :
        ]
        for pos in range(segment["length"]):
            has_loss = pos >= segment["length"] - segment["loss_tokens"]
            actual[
                segment["doc_id"],
                segment["doc_tokens"],
                segment["start"] + pos,
                ids[pos],
                has_loss,
            ] += 1
    expected = Counter()
    for doc_id, text, prompt in rows:
        ids, prompt_length = [*encode(prompt), *encode(text), 7], len(encode(prompt))
        expected.update(
            (doc_id, len(ids), pos, token, pos >= prompt_length)
            for pos, token in enumerate(ids)
        )
    assert actual == expected
    for sequence in sequences.values():
        num_tokens = sum(sequence["lengths"])
        padding = np.frombuffer(sequence["token_ids"], "<u4")[num_tokens:].tolist()
        assert padding == [9] * (0 if num_tokens.bit_count() == 1 else 48 - num_tokens)


def test_empty_input_returns_empty_output(spark):
    assert pack_examples(documents(spark, []), tokenizer_file(TOKENIZER), 0).isEmpty()


def test_documents_are_packed_with_minimal_padding(spark, sample_dir, encode):
    tokens_by_doc = {
        row["doc_id"]: [*encode(row["text"]), 0]
        for row in read_table_rows(sample_dir, "documents")
    }
    sequence_lengths = defaultdict(int)
    for segment in collect_rows(
        packed_documents(spark, sample_dir), "sequence_id", "offset"
    ):
        expected_ids = tokens_by_doc[segment["doc_id"]][
            segment["start"] : segment["start"] + segment["length"]
        ]
        assert segment["ids_crc32"] == zlib.crc32(np.array(expected_ids, "<u4"))
        assert segment["offset"] == sequence_lengths[segment["sequence_id"]]
        sequence_lengths[segment["sequence_id"]] += segment["length"]
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, tokens_by_doc.values()))
        > 0.995 * 1024 * len(sequence_lengths)
    )
    assert max(sequence_lengths.values()) == 1024
