"""Helpers for building small test corpora. All text is synthetic."""

import hashlib
import random

import duckdb
import pyarrow.parquet as pq

from spokewise.sources.tables import records_to_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "doc",
    "row",
    "salt",
    "words",
    "kept",
    "verdict",
    "spans",
    "count",
    "score",
    "cell",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ré",
        "su",
        "tan",
        "vor",
        "zü",
        "pe",
        "dri",
        "no",
        "sha",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def edited(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{seed}x{i}"], [words[pos], f"more{seed}x{i}"], []]
        )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, a very long text, duplicate rows and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, generate_text(4, 60_000)),
        (5, generate_text(5, 80)),
        (5, generate_text(5, 80)),
        (6, generate_text(6, 80)),
        (6, generate_text(7, 80)),
        (None, generate_text(8, 80)),
        (None, generate_text(9, 80)),
        (None, None),
        (-7, "漢字 😀 \x00 ß"),
    ]


def documents(spark, rows, n_partitions: int = 3):
    """Build a DataFrame of (doc_id, text) rows, with extra null columns to test name collisions."""
    schema = {"doc_id": "bigint", "text": "string", "source": "string"}
    records = [dict(zip(schema, row, strict=False)) for row in rows]
    df = records_to_df(
        spark, records, schema | dict.fromkeys(CONFLICTING_COLUMNS, "string")
    )
    return df.repartition(n_partitions)


def given(data_dir: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_sql(statement: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    for table in ("documents", "benchmark", "pages"):
        duckdb.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return duckdb.sql(statement)


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples in a deterministic order that depends only on their values."""
    return sorted(map(tuple, rows), key=repr)


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()
