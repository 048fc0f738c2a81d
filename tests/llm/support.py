"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from eventloom.sources.inputs import table_path
from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two  WORDS\n",
    "ÉCOLE école İstanbul ΟΔΟΣ é ́x",
    "no break em\u0085next\x1funit\x00nul",
    "日本語のテキスト 😀😀 <|endoftext|> it's 1234",
]
# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    """row rest host lines kept frequent strides shard place names edits secrets group
    token item score count id listed_key held_out sequence_id offset lines_dropped replaced _salt
    n_shingles component_id""".split()
)


def random_text(seed: int, num_words: int, vocab_size: int = 50_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with new random words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def lowered_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall((text or "").encode().lower().decode())


def make_corpus_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of the texts with sequential `doc_id` values starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(table_path(data_dir, name)).create_view(name)
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
