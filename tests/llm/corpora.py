"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_id row_hash node key lot group size score spans blob path start bytes count kept place".split()

_SYLLABLES = {
    "xa": "ka ti mo ru sen pa lo vi nu ge".split(),
    "xb": "sch ür wö tz berg ach ein pf ung dä".split(),
    "xc": "жа ко ми ну ле ба ст ор ик да".split(),
}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def random_words(rng: random.Random, n_words: int, language: str = "xa") -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]


def random_prose(rng: random.Random, n_words: int, language: str = "xa") -> str:
    """Generate random text with punctuation and line breaks, ending in a full stop."""
    separators = rng.choices([" ", ", ", ". ", ".\n"], [20, 1, 2, 1], k=n_words)
    return (
        "".join(
            word + sep
            for word, sep in zip(random_words(rng, n_words, language), separators)
        ).rstrip(" ,.\n")
        + "."
    )


def edited(rng: random.Random, text: str, edit_rate: float) -> str:
    """Replace each word with a random word with probability ``edit_rate``."""
    return " ".join(
        random_words(rng, 1)[0] if rng.random() < edit_rate else word
        for word in words(text)
    )


def make_edge_case_rows(first_id: int = 900) -> list[tuple]:
    """Return rows with null, empty, blank, short, non-ASCII and very long texts, a duplicate row and a null ID."""
    rng = random.Random(first_id)
    duplicate_text = random_prose(rng, 70)
    texts = [
        None,
        "",
        " \t\r\n\v\f",
        "x",
        "ÄÖ İ 😀\0  ſ",
        "12 34 !?",
        random_prose(rng, 200_000),
        duplicate_text,
    ]
    return [
        *enumerate(texts, first_id),
        (first_id + len(texts) - 1, duplicate_text),
        (None, random_prose(rng, 60)),
    ]


def documents(spark, rows: list[tuple]):
    """Build a multi-partition DataFrame from ``(doc_id, text, ...)`` rows, adding columns to test name collisions."""
    return (
        make_df(spark, DOCUMENTS_SCHEMA, rows)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))
        .repartition(3)
    )


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_corpus_tables(
    output_dir,
    document_rows: list[tuple],
    benchmark_rows: list[tuple] = (),
    label_rows: list[tuple] = (),
) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, document_rows),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        make_arrow_table("item_id bigint, text string", benchmark_rows),
        output_dir / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table("doc_id bigint, quality int, toxic int", label_rows),
        output_dir / "labels.parquet",
    )
    embeddings_schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    )
    pq.write_table(embeddings_schema.empty_table(), output_dir / "embeddings.parquet")
    return str(output_dir)
