"""Tests that peak memory is a small multiple of text block size and that workers release it."""

import re
import tracemalloc
from collections.abc import Callable
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from routeloom.llm.byte_bpe import ByteBpe
from routeloom.llm.jaccard import _build_shingle_sets
from routeloom.llm.memory import release_freed_memory, with_memory_release
from routeloom.llm.texts import rebatch_by_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, random_text, tokenizer_file, split_words


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Generate about 8 MB of text with edge cases at both ends and widely spaced duplicates."""
    rng = Random(0)
    edge_cases = [text or "" for text in EDGE_CASE_TEXTS]
    samples = [random_text(rng, 400) for _ in range(500)]
    return [
        *edge_cases,
        *samples * 4,
        random_text(rng, 110_000),
        *samples * 4,
        *edge_cases,
        "",
    ]


def measure_peak_bytes(func: Callable[[], tuple]) -> tuple[tuple, int]:
    """Call ``func`` and return its result and peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def resident_bytes() -> int:
    return 1024 * int(
        re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
    )


def test_shingling_large_block_is_complete_and_within_memory_limit(texts):
    block = pa.array(texts)
    (shingles, members, sizes), peak = measure_peak_bytes(
        lambda: _build_shingle_sets(block, 5)
    )
    expected = {}
    for text in set(texts):
        words = split_words(text)
        expected[text] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    assert sizes.tolist() == [len(expected[text]) for text in texts]
    assert len(shingles) == len(set().union(*expected.values()))
    actual = (
        shingle_ids.tobytes() for shingle_ids in np.split(members, sizes.cumsum()[:-1])
    )
    assert len(set(zip(texts, actual, strict=True))) == len(expected)
    assert peak < 9 * block.nbytes


def test_tokenizing_large_block_is_complete_and_within_memory_limit(texts):
    bpe = ByteBpe.of(Path(tokenizer_file("byte_bpe_50k.json")).read_text("utf-8"))
    block = pa.array(texts)
    (token_ids, offsets), peak = measure_peak_bytes(lambda: bpe.encode(block))
    expected = {
        text: bpe.tokenizer.encode(text, add_special_tokens=False).ids
        for text in set(texts)
    }
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        expected[text] for text in texts
    ]
    assert peak < 2.5 * block.nbytes


def test_rebatching_does_not_retain_input_batches():
    batches = (pa.record_batch({"text": ["x" * 2**20]}) for _ in range(8))
    baseline_bytes = pa.total_allocated_bytes()
    blocks = rebatch_by_bytes(batches, 8 * 2**20)
    block = next(blocks)
    assert len(block) == 8
    assert pa.total_allocated_bytes() - baseline_bytes < 1.5 * block.nbytes


def test_task_releases_memory_on_completion():
    def run_task(batches):
        buffers = [pa.repeat(1, 2**17) for _ in range(64)]
        yield from batches
        buffers.clear()

    batch = pa.record_batch({"text": ["made up"]})
    release_freed_memory()
    baseline_bytes = resident_bytes()
    assert list(with_memory_release(run_task)([batch])) == [batch]
    assert resident_bytes() - baseline_bytes < 16 * 2**20
