"""Tests for the signature-based Jaccard similarity join against a brute-force reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import duckdb
import numpy as np
import pytest

from routeloom.llm.jaccard import drop_similar_texts, group_similar_texts
from routeloom.llm.jobs import TEXT_DUPLICATES_SQL, text_duplicates
from routeloom.llm.partenum import PartEnum
from routeloom.llm.tally import BlockConfig
from tests.llm.corpora import (
    reference_components,
    documents,
    random_text,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_results_equal, to_multiset


def shingles(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows):
    sets = [shingles(text) for _, text in rows]
    adjacency = np.array(
        [[0 < 3 * len(a | b) <= 4 * len(a & b) for a in sets] for b in sets]
    )
    ids = [
        [rows[i][0] for i in group if rows[i][0] is not None]
        for group in reference_components(adjacency)
    ]
    component_ids = (min(group, default=None) for group in ids)
    return Counter(zip((doc_id for doc_id, _ in rows), map(len, sets), component_ids))


def compute_signatures(scheme, sets):
    frequencies = Counter(feature for features in sets for feature in features)
    for features in sets:
        shared = [feature for feature in features if frequencies[feature] > 1]
        counts = np.array([frequencies[feature] for feature in shared], np.int64)
        yield set(
            scheme.signatures(
                np.array(shared, np.uint64), counts, len(features)
            ).tolist()
        )


@pytest.mark.parametrize("threshold", ["1/2", "3/4", "9/10", "1"])
@pytest.mark.parametrize("parts", [2, 3, 5])
def test_similar_sets_always_share_a_signature(threshold, parts):
    rng = Random(parts)
    scheme = PartEnum(Fraction(threshold), parts)
    num_similar_pairs = 0
    for size in [1, 2, 3, 4, 5, 8, 20, 66, 75, 85, 140, 170] * 2:
        # Small hash values put features in the same partition more often than real hashes do.
        domain = [rng.getrandbits(rng.choice([9, 64])) for _ in range(size)]
        sets = [
            set(rng.sample(domain, rng.randint(size // 2 + 1, size))) for _ in range(9)
        ]
        for (a, sigs_a), (b, sigs_b) in combinations(
            zip(sets, compute_signatures(scheme, sets)), 2
        ):
            if len(a & b) >= scheme.threshold * len(a | b):
                num_similar_pairs += 1
                assert sigs_a & sigs_b
    assert num_similar_pairs > 50


def test_shared_boilerplate_does_not_generate_candidate_pairs():
    rng = Random(0)
    boilerplate, *bodies = (
        {rng.getrandbits(64) for _ in range(100)} for _ in range(41)
    )
    near_duplicates = [
        boilerplate | body | {rng.getrandbits(64)} for body in bodies * 2
    ]
    signatures = list(compute_signatures(PartEnum(Fraction(3, 4)), near_duplicates))
    assert sum(bool(a & b) for a, b in combinations(signatures, 2)) == len(bodies)


@pytest.mark.usefixtures("as_if_huge")
def test_groups_match_brute_force_across_many_tiles(spark):
    rng = Random(1)

    def replace_words(text, num_edits):
        words = text.split()
        for _ in range(num_edits):
            words[rng.randrange(len(words))] = rng.choice("xy")
        return " ".join(words)

    original = random_text(rng, 70)
    long_text = random_text(rng, 3000)
    passage = random_text(rng, 60)
    numbers = list(map(str, range(400)))
    texts = [
        *(replace_words(original, rng.randrange(6)) for _ in range(150)),
        *(" ".join(numbers[start : start + 74]) for start in range(0, 200, 10)),
        *(" ".join(numbers[300:stop]) for stop in (304, 305, 307, 308, 364, 384)),
        *(f"{passage} {random_text(rng, rng.randrange(30))}" for _ in range(40)),
        *(
            original.upper(),
            f" {original}\n",
            long_text,
            replace_words(long_text, 60),
            "one",
            None,
            "",
        ),
    ]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    task_limits = {"blocking": BlockConfig(block_bytes=9000), "chunk_shingles": 2500}
    assert to_multiset(
        group_similar_texts(documents(spark, rows), **task_limits)
    ) == brute_force_groups(rows)


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    text = random_text(Random(2), 100)
    duplicates = [(9, text), (8, f"{text} more"), (3, text), (None, text), (5, None)]
    expected = [
        (3, text),
        (3, "the same id"),
        (4, ""),
        (5, None),
        (6, None),
        (None, "no id"),
    ]
    assert to_multiset(
        drop_similar_texts(documents(spark, duplicates + expected))
    ) == to_multiset(documents(spark, expected))


def test_sample_corpus_groups_match_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").to_view("documents")
        expected = conn.sql(TEXT_DUPLICATES_SQL).to_arrow_table()
    assert_results_equal(text_duplicates(spark, sample_dir), expected)
