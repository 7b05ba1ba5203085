"""Synthetic texts and tables for the tests, in artificial languages."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from forecourt.statements import build_statement

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
    },
    "benchmark": {"item_id": "int64", "text": "string"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "int64",
        "turn": "int64",
        "role": "string",
        "text": "string",
    },
}

# Maps each language to its stop words and the syllables used to generate all other words.
LANGUAGES = {
    "aa": ("the of and to in is", "th er on an re ing st ble nd wh ea ly"),
    "bb": ("le la de et un où", "eau ier é que ou ai ment elle ç eux vi tre"),
    "cc": ("и в не на что он", "ка ро ст ов ни ль пр же ду ми ся го"),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "word",
    "12 345 !? 6",
    "a\0b \0 a\0b\0",
    "no break em line\x85next\x1cfile",
    "İstanbul ẞ K ǅ Straße 漢字 かな 🙂👍🏽 é",
    "x" * 100_000,
    "same line\n" * 3 + "same line\r\n\n \n \nsame line",
]

# Names that could collide with an operator's temporary columns, plus one that needs quoting.
COLLIDING_COLUMNS = "result key salt quota cell first page leak copy count a.b".split()


def words(seed: object, num_words: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang} {seed}")
    stop_words, syllables = (part.split() for part in LANGUAGES[lang])
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int = 120, lang: str = "aa") -> str:
    """Generate deterministic text made of twelve-word sentences."""
    tokens = words(seed, num_words, lang)
    return " ".join(
        f"{' '.join(tokens[i : i + 12]).capitalize()}." for i in range(0, num_words, 12)
    )


def corpus(docs_per_language: int, num_words: int = 120) -> list[tuple]:
    """Generate clean, labelled documents from four sources."""
    langs = list(LANGUAGES) * docs_per_language
    return [
        (i, generate_text(i, num_words, lang), lang, f"s{i % 4}")
        for i, lang in enumerate(langs)
    ]


def to_arrow(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert tuples to an Arrow table for input `name`. Omitted trailing fields are null."""
    schema = pa.schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow(name, rows))


def documents(spark, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of unlabelled documents with IDs starting at 0."""
    return table(spark, "documents", enumerate(texts))


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in [*COLLIDING_COLUMNS, *names]})


def extra_columns_preserved(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == "extra" for row in rows for name in COLLIDING_COLUMNS
    )


def write_data_folder(folder: Path, **tables: Iterable[Sequence]) -> str:
    for name, rows in tables.items():
        pq.write_table(to_arrow(name, rows), folder / f"{name}.parquet")
    return str(folder)


def sample_rows(data_dir: Path | str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(
    data_dir: Path | str, table_name: str, statement_name: str
) -> pa.Table:
    with duckdb.connect() as connection:
        connection.register(
            table_name, pq.read_table(f"{data_dir}/{table_name}.parquet")
        )
        return connection.sql(build_statement(statement_name)).to_arrow_table()
