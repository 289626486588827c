"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1 values. A trigram vector is the element-wise
product (binding) of its letter vectors, each rotated by its distance from the end. A text vector
is the sum (bundling) of its trigram vectors, and a language prototype is the sum of its text
vectors. A text is assigned to the prototype with the highest cosine similarity. See Joshi, Halseth
and Kanerva, "Language Geometry Using Random Indexing" (2016).

Letter vectors are derived from a hash of the code point, so any script is supported. All sums are
integers, so results do not depend on partitioning. Texts are never shuffled.
"""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.llm.arrays import lengths_to_segment_ids, is_run_start
from routeloom.llm.memory import with_memory_release
from routeloom.llm.shipping import broadcast
from routeloom.llm.texts import select_id_and_text, rebatch_by_bytes, text_or_empty

UNDETERMINED = "und"

_NGRAM_SIZE = 3
_BLOCK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 1024
_NGRAM_BATCH_SIZE = 512
_FULL_TEXT_BYTES = 1000
# Limits the broadcast prototypes to 64 MB.
_MAX_COMPONENTS = 2**23


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained per-language profiles.

    Attributes:
        languages: Language names, in alphabetical order.
        prototypes: Prototype vectors, one row per language.
        usual_scores: Approximate mean cosine similarity between each language's training texts
            and its prototype.
    """

    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual_scores: np.ndarray

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        labels = np.array([*self.languages, UNDETERMINED], object)
        if not self.languages:
            return labels.repeat(len(texts)), np.zeros(len(texts))
        vectors, _ = _sum_text_vectors(
            texts, np.arange(len(texts)), self.prototypes.shape[1]
        )
        norms = np.outer(
            np.linalg.norm(vectors, axis=1), np.linalg.norm(self.prototypes, axis=1)
        )
        cosines = vectors @ self.prototypes.T / np.maximum(norms, 1)
        nearest = np.where(vectors.any(axis=1), cosines.argmax(axis=1), -1)
        return labels[nearest], cosines.max(axis=1).clip(0, 1)


def train_language_profiles(
    docs: DataFrame, dimensions: int = 2048
) -> LanguageProfiles:
    """Train one prototype per ``lang`` by summing the vectors of its untruncated ``text`` values.

    Rows with a null language or no letters are ignored. Duplicate rows are counted each time.

    Raises:
        ValueError: If there are too many languages to broadcast their prototypes.
    """

    def sum_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES, _ROW_OVERHEAD_BYTES):
            langs = block["lang"].dictionary_encode()
            # Append the sum of the text vector norms as an extra component.
            block_sums = np.column_stack(
                _sum_text_vectors(block["text"], langs.indices.to_numpy(), dimensions)
            )
            for lang, vector in zip(
                langs.dictionary.to_pylist(), block_sums, strict=True
            ):
                sums[lang] = sums.get(lang, 0) + vector.astype(np.int64)
        for lang, vector in sums.items():
            if vector.any():
                yield pa.record_batch({"lang": [lang], "vector": [vector]})

    labelled_docs = docs.select(text_or_empty(), F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    if labelled_docs.select("lang").distinct().count() * dimensions > _MAX_COMPONENTS:
        raise ValueError(
            f"lang has more than {_MAX_COMPONENTS // dimensions} distinct values"
        )
    components = (
        labelled_docs.mapInArrow(
            with_memory_release(sum_by_language), "lang string, vector array<long>"
        )
        .select("lang", F.posexplode("vector").alias("dimension", "part"))
        .groupBy("lang", "dimension")
        .agg(F.sum("part").alias("component"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    sums = components["component"].to_numpy().reshape(-1, dimensions + 1).astype(float)
    languages = tuple(components["lang"].unique().to_pylist())
    prototypes = sums[:, :-1].copy()
    return LanguageProfiles(
        languages, prototypes, np.linalg.norm(prototypes, axis=1) / sums[:, -1]
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Classify each row's full text, returning ``doc_id``, ``lang_pred`` and a ``score`` in [0, 1].

    Texts that are null or have no letters get ``und`` and 0, as do all texts if ``profiles`` is
    empty. Ties go to the language that sorts first. Duplicate rows and null ids are preserved, and
    other columns are ignored.
    """
    fetch_profiles = broadcast(docs.sparkSession, profiles)

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_profiles = fetch_profiles()
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES, _ROW_OVERHEAD_BYTES):
            langs, scores = local_profiles.identify(block["text"])
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "lang_pred": langs, "score": scores}
            )

    return select_id_and_text(docs).mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score_ratio: float = 0.5,
) -> DataFrame:
    """Keep the rows whose text is identified as one of ``languages``, preserving all columns.

    All trained languages are allowed by default. A text is dropped if it is null, has no letters,
    or scores below ``min_score_ratio`` times its language's typical score, as unknown scripts and
    highly repetitive texts do. Short texts score lower, so below 1,000 bytes the threshold scales
    with the square root of the length. Duplicate rows are either all kept or all dropped.
    """
    fetch_profiles = broadcast(docs.sparkSession, profiles)
    thresholds = dict(
        zip(profiles.languages, min_score_ratio * profiles.usual_scores, strict=True)
    )
    thresholds = {
        lang: threshold
        for lang, threshold in thresholds.items()
        if languages is None or lang in languages
    }

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_profiles = fetch_profiles()
        for block in rebatch_by_bytes(batches, _BLOCK_BYTES, _ROW_OVERHEAD_BYTES):
            texts = block["text"].fill_null("")
            langs, scores = local_profiles.identify(texts)
            length_ratios = (
                pc.binary_length(texts).to_numpy().clip(1, _FULL_TEXT_BYTES)
                / _FULL_TEXT_BYTES
            )
            min_scores = np.sqrt(length_ratios) * [
                thresholds.get(lang, inf) for lang in langs
            ]
            yield block.filter(scores >= min_scores)

    # Temporarily rename the other columns, since ``mapInArrow`` does not support all column names.
    renamed_docs = docs.toDF(
        *(name if name == "text" else f"_{i}" for i, name in enumerate(docs.columns))
    )
    return renamed_docs.mapInArrow(
        with_memory_release(filter_batches), renamed_docs.schema
    ).toDF(*docs.columns)


def _sum_text_vectors(
    texts: pa.Array, group_ids: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of the text vectors in each group, and the approximate sum of their norms.

    Each trigram is weighted by the square root of its count in a text, so that repeated trigrams
    do not dominate. Signs are stored as bits, which turns multiplication into XOR.
    """
    alphabet, letters, text_ids = _encode_letters(texts)
    radix = len(alphabet)
    codes = ((letters[:-2] * radix + letters[1:-1]) * radix + letters[2:]) * len(
        texts
    ) + text_ids[2:]
    codes, occurrences = np.unique(
        codes[text_ids[:-2] == text_ids[2:]], return_counts=True
    )
    codes, ngram_text_ids = np.divmod(codes, len(texts))
    is_new_ngram = is_run_start(codes)
    ngram_letters = np.unravel_index(codes[is_new_ngram], (radix,) * _NGRAM_SIZE)
    ngram_ids = is_new_ngram.cumsum() - 1
    ngram_group_ids = group_ids[ngram_text_ids]
    weights = np.sqrt(occurrences).round()

    letter_vectors = np.array(
        [_letter_vector(letter, dimensions) for letter in alphabet.tolist()]
    )
    rotated = [
        np.packbits(np.roll(letter_vectors, shift, 1), 1)
        for shift in range(_NGRAM_SIZE)
    ][::-1]
    negative_counts = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(ngram_letters[0]), _NGRAM_BATCH_SIZE):
        batch = slice(start, start + _NGRAM_BATCH_SIZE)
        ngram_bits = np.bitwise_xor.reduce(
            [
                bits[letter_ids[batch]]
                for bits, letter_ids in zip(rotated, ngram_letters)
            ]
        )
        entries = slice(*np.searchsorted(ngram_ids, [batch.start, batch.stop]))
        flat_indices = (
            ngram_group_ids[entries] * len(ngram_bits) + ngram_ids[entries] - start
        )
        counts = np.bincount(
            flat_indices, weights[entries], len(negative_counts) * len(ngram_bits)
        )
        signs = np.unpackbits(ngram_bits, 1, dimensions).astype(np.float32)
        negative_counts += (
            counts.reshape(-1, len(ngram_bits)).astype(np.float32) @ signs
        )
    sums = (
        np.bincount(ngram_group_ids, weights, len(negative_counts))[:, None]
        - 2 * negative_counts
    )
    # This approximation holds because the vectors of different trigrams are nearly orthogonal.
    norms = np.sqrt(
        dimensions * np.bincount(ngram_text_ids, weights**2, len(texts))
    ).round()
    return sums, np.bincount(group_ids, norms)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet, each character's index into it, and each character's text index.

    Texts are lowercased and padded with spaces. Each run of non-letters collapses to one space.
    """
    raw_texts = texts.cast(pa.binary()).to_pylist()
    padded_texts = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer(
        "".join(padded_texts).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    distinct_points = np.flatnonzero(np.bincount(code_points)).tolist()
    alphabet = np.array(
        [ord(" "), *(point for point in distinct_points if chr(point).isalpha())]
    )
    alphabet_index = np.zeros(distinct_points[-1] + 1, np.int64)
    alphabet_index[alphabet] = np.arange(len(alphabet))
    letters = alphabet_index[code_points]
    text_ids = lengths_to_segment_ids([len(text) for text in padded_texts])
    keep_mask = (letters > 0) | is_run_start(letters) | is_run_start(text_ids)
    return alphabet, letters[keep_mask], text_ids[keep_mask]


def _letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    digest = hashlib.shake_128(code_point.to_bytes(4, "little")).digest(
        dimensions // 8 + 1
    )
    return np.unpackbits(np.frombuffer(digest, np.uint8), count=dimensions)
