"""Small test corpora. All texts and vectors are synthetic."""

import os
import re
from collections.abc import Iterable, Sequence
from random import Random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "ONE two",
    "É é\u00a0e\u2003f\x1cg\x85h",
    "\ufeff🛩 中文 \x00 ß İ",
    "123 !!! 4.5",
    "it's  we'll\n\n  they'D\u00a0 \u3000 x ",
    "<|endoftext|> ▁a",
]
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "block chunk component_id copies count doc draw fingerprint first_id group is_training key keys"
    " lang_pred leads length n_links n_shingles n_tokens name node offset partition position"
    " query_id rank redacted rows score shard size slot spans start stays stream weight with.dot"
).split()


def documents(spark: SparkSession, rows: Iterable[tuple], parts: int = 2) -> DataFrame:
    """Build a DataFrame from ``(id, text[, lang[, source]])`` tuples, plus conflicting columns."""
    records = (dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows)
    return _with_conflicting_columns(
        make_df(spark, records, DOCUMENT_SCHEMA).coalesce(parts)
    )


def vectors(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(id, embedding[, label])`` tuples, plus conflicting columns."""
    records = (dict(zip(("vec_id", "embedding", "label"), row)) for row in rows)
    return _with_conflicting_columns(make_df(spark, records, VECTOR_SCHEMA).coalesce(2))


def with_edge_case_rows(texts: Sequence[str]) -> list[tuple]:
    """Enumerate ``texts`` and edge cases, then add a duplicate row, duplicate id and null id."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "the same id with another text"),
        (None, "a text without an id"),
    ]


def random_text(
    rng: Random, num_words: int, syllables: str = "th er an in on re ed nd"
) -> str:
    """Generate ``num_words`` random words of one to three ``syllables`` each."""
    choices = syllables.split()
    return " ".join(
        "".join(rng.choices(choices, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def reference_components(adjacency: np.ndarray) -> list[list[int]]:
    """Return the connected component of each node in a symmetric adjacency matrix."""
    reachable = adjacency | np.eye(len(adjacency), dtype=bool)
    while (
        (expanded := reachable.astype(np.float32) @ reachable > 0) != reachable
    ).any():
        reachable = expanded
    return [np.flatnonzero(row).tolist() for row in reachable]


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))
