"""Test data and helpers for the corpus operators. All texts here are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from airtally.llm.bpe import resolve_tokenizer_path
from airtally.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER

TOKENIZERS = (WORD_TOKENIZER, BYTE_TOKENIZER)

# Fragments that exercise edge cases at token boundaries.
EDGE_CASE_FRAGMENTS = (
    *(
        " ",
        "  ",
        "\n",
        "\t",
        "\r\n",
        "\x00",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u2028",
        "\u3000",
    ),
    *(
        "a",
        "B",
        "the",
        "é",
        "É",
        "e\u0301",
        "ß",
        "İ",
        "Σ",
        "ΟΔΟΣ",
        "слово",
        "中文",
        "😀",
        "×",
        "²",
    ),
    *(
        "'",
        "'s",
        "'S",
        "'ll",
        ".",
        ",",
        "!",
        "|",
        "<",
        "\u0338",
        "1",
        "2024",
        "ab" * 40,
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|", "</w>"),
)


def generate_edge_case_texts(count: int, seed: int = 0) -> list[str | None]:
    """Return null, empty, duplicate and long texts, followed by ``count`` random fragment strings."""
    rng = random.Random(seed)
    random_texts = [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]
    long_word = "".join(rng.choices("etaoinshr", k=30_000))
    return [
        None,
        "",
        "Twice.",
        "Twice.",
        long_word,
        generate_prose(rng, 40_000),
        *random_texts,
    ]


def generate_prose(
    rng: random.Random, num_words: int, syllables: str = "ta re mo in ul pe sa ko vi"
) -> str:
    """Generate random words, each made of one to four of the given syllables."""
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession, texts: list[str | None], **extra_columns: list
) -> DataFrame:
    """Create a documents DataFrame. ``doc_id`` counts from 0 unless given in ``extra_columns``."""
    ids = pa.array(extra_columns.pop("doc_id", range(len(texts))), pa.int64())
    table = pa.table(
        {"doc_id": ids, "text": pa.array(texts, pa.string()), **extra_columns}
    )
    return spark.createDataFrame(table).repartition(3)


def collect_column(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect the values of one column, sorted by ``key``."""
    return df.toArrow().sort_by(key)[column].to_pylist()


def read_sample_table(data_dir: str, name: str) -> dict[str, list]:
    """Read a sample table as a dict of columns, sorted by the first column."""
    table = pq.read_table(f"{data_dir}/{name}.parquet")
    return table.sort_by(table.column_names[0]).to_pydict()


def query_sample_corpus(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query on the sample documents and benchmark, and return the sorted rows."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(connection.execute(sql).fetchall())


def encode_with_reference_tokenizer(
    name: str, texts: list[str | None]
) -> list[list[int]]:
    """Encode whole texts with the ``tokenizers`` library to get the expected token ids."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]
