"""Predefined jobs that run the corpus operators on the tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.llm.embedding_dedup import find_near_duplicate_vectors
from routeloom.llm.jaccard import group_similar_texts
from routeloom.llm.language_id import identify_languages, train_language_profiles
from routeloom.llm.language_model import score_texts
from routeloom.llm.mixing import compute_unimax_mix, schedule_sources
from routeloom.llm.neighbours import find_nearest_neighbours
from routeloom.llm.packing import SequenceLimits, pack_examples
from routeloom.llm.pii import CORE_RECOGNIZERS, find_personal_data
from routeloom.llm.quality import score_quality, train_quality_model
from routeloom.llm.tables import in_fold, read_documents
from routeloom.llm.token_counts import (
    UnigramVocabulary,
    count_tokens,
    load_sentencepiece_scores,
)
from routeloom.sources.tables import read_with_inferred_schema

PRETRAINING_LIMITS = SequenceLimits(tokens=1024, padding=8)
# All-pairs reference implementation of :func:`text_duplicates` in DuckDB SQL.
TEXT_DUPLICATES_SQL = Path(__file__).with_name("text_duplicates.sql").read_text("utf-8")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of the core recognizers' spans."""

    def filter_spans(*recognizer_names: str) -> Column:
        return F.filter(
            "spans", lambda span: span["recognizer"].isin(*recognizer_names)
        )

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    core_names = [recognizer.name for recognizer in CORE_RECOGNIZERS]
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("long").alias(f"n_{name}")
            for name in core_names
        ),
        F.sha2(serialize_spans(filter_spans(*core_names)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    held_out = in_fold(2, 7)
    scores = score_texts(read_documents(spark, data_dir), is_training=~held_out)
    return _with_held_out(scores, held_out)


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the tokens in each document using the vocabulary of a SentencePiece model."""
    scores = load_sentencepiece_scores(
        model_path or _get_tokenizer_path("piece_bpe_32k.model")
    )
    return count_tokens(read_documents(spark, data_dir), UnigramVocabulary.of(scores))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label and mark one per group to keep."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(embeddings, min_cosine, label_column="label")


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the ``k`` nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings.where(F.col("vec_id") % 20 == 0), embeddings, k
    )


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document with a quality model trained on four fifths of the labels."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(0, 5)
    model = train_quality_model(
        docs, read_with_inferred_schema(spark, data_dir, "labels").where(~held_out)
    )
    scores = _with_held_out(score_quality(docs, model), held_out)
    return scores.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack the corpus into training sequences and return each piece's position and checksum."""
    pieces = pack_for_pretraining(read_documents(spark, data_dir), tokenizer_path)
    return pieces.select(
        *("doc_id", "start", "length"),
        F.crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset"),
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a stream position, balancing sources as evenly as their sizes allow."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "source"
    )
    return (
        schedule_sources(docs, compute_unimax_mix(docs))
        .select("doc.*", "*")
        .drop("doc")
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return group_similar_texts(read_with_inferred_schema(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with profiles trained on three quarters of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(2, 4)
    profiles = train_language_profiles(docs.where(~held_out))
    return _with_held_out(identify_languages(docs, profiles), held_out)


def pack_for_pretraining(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack ``docs`` into nearly full 1024-token sequences, with end-of-document token id 0."""
    path = tokenizer_path or _get_tokenizer_path("byte_bpe_50k.json")
    return pack_examples(docs, path, end_id=0, limits=PRETRAINING_LIMITS)


def _get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_held_out(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select(
        "doc_id", held_out.alias("held_out"), *results.drop("doc_id").columns
    )
