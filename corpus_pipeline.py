"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Stage outputs are written as Parquet to
the shared directory and read back, so losing an executor recomputes at most part of one stage.

The first stage drops texts that are null, empty or contain no letters, and the second drops
duplicate rows. Each stage also handles such input when run standalone, as documented by its
operator. All stages but the last preserve their input columns, regardless of name, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from routeloom.llm.jaccard import drop_similar_texts
from routeloom.llm.jobs import pack_for_pretraining
from routeloom.llm.language_id import filter_by_language, train_language_profiles
from routeloom.llm.mixing import (
    compute_unimax_mix,
    select_mixed_documents,
    schedule_sources,
)
from routeloom.llm.pii import redact_personal_data
from routeloom.llm.scratch import ScratchDirectory, stored
from routeloom.llm.tables import read_documents


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    return filter_by_language(docs, train_language_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_similar_texts(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and update ``n_chars`` for modified texts."""
    return redact_personal_data(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources as evenly as their sizes allow, until one is exhausted."""
    return select_mixed_documents(schedule_sources(docs, compute_unimax_mix(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their segments, with their ids, into training sequences."""
    return pack_for_pretraining(docs)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir`` and return one row per packed segment."""
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    with ScratchDirectory(spark) as scratch:
        for _, stage in upstream_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
