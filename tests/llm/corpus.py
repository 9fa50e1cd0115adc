"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tests.building import make_df, write_parquet

# Column names that the operators use internally, included to test for name collisions.
COLLIDING_COLUMNS = (
    *(
        "row",
        "key",
        "digest",
        "node",
        "first",
        "score",
        "shard",
        "size",
        "line",
        "removed",
    ),
    *("blob_id", "findings", "statistics", "slice", "offset", "held_out", "odd.name"),
)
_EXTRA_COLUMNS_DDL = ", ".join(f"`{name}` string" for name in COLLIDING_COLUMNS)
DOCUMENT_SCHEMA = f"doc_id long, text string, lang string, source string, n_chars long, {_EXTRA_COLUMNS_DDL}"
EMBEDDING_SCHEMA = f"vec_id long, embedding array<float>, {_EXTRA_COLUMNS_DDL}"
BENCHMARK_SCHEMA = "item_id long, text string"
LABEL_SCHEMA = "doc_id long, quality int"

_SYLLABLES = (
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vo",
    "shi",
    "pel",
    "dor",
    "an",
    "ques",
    "bri",
)


def generate_text(
    seed: int, num_words: int = 60, syllables: tuple[str, ...] = _SYLLABLES
) -> str:
    """Generate a single line of pseudo-random words determined by ``seed``."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def document(doc_id, text, source="site", lang="xx") -> dict:
    n_chars = None if text is None else len(text)
    fields = {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }
    return fields | dict.fromkeys(COLLIDING_COLUMNS, "extra")


EDGE_CASE_DOCUMENTS = [
    document(-1, None, None, None),
    document(-2, ""),
    document(-3, " \n\t\r\n"),
    document(-4, "1234 ?!"),
    document(-5, "İx 😀 Straße Ünï\x00code\x0b語"),
    document(-6, generate_text(-6, 70_000)),
    document(None, generate_text(-7), None),
    document(None, None),
    document(-8, generate_text(-8)),
    document(-8, generate_text(-8)),
    document(-8, generate_text(-9), lang=None),
    document(2**62, generate_text(-10)),
]


def make_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def write_corpus(
    data_dir: Path, docs=(), benchmark=(), labels=(), embeddings=()
) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    tables = {
        "documents": (docs, DOCUMENT_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_SCHEMA),
        "labels": (labels, LABEL_SCHEMA),
        "embeddings": (embeddings, EMBEDDING_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet(data_dir / f"{name}.parquet", rows, StructType.fromDDL(schema))
    return str(data_dir)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def compute_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null ID in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for row in merged:
                components[row] = merged
    return [
        min({ids[row] for row in component} - {None}, default=None)
        for component in components
    ]
