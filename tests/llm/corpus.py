"""Small corpora for tests. All words and texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airloom.llm.tables import SCHEMAS
from tests.builders import make_df

TEXT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "İstanbul ΣΊΣΥΦΟΣ straße e\u0301 \u0301x 😀😀 中文，测试",
    "a  b \u00a0c\u2003 d \u3000\n\n e\x1c \x85f \x00 g \n",
    "it's 12345, we'll see.They'VE <|endoftext|> gone ...x,y",
    "\ufeffmarked \0a,\1 text",
]


def generate_words(seed: int, n_words: int, vocab_size: int = 5000) -> list[str]:
    rng = random.Random(seed)
    syllables = ["an", "er", "th", "on", "ing", "re", "st", "ou", "ly", "ed"]
    return [
        "".join(syllables[int(digit)] for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    ]


def generate_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    return " ".join(generate_words(seed, n_words, vocab_size))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_df(spark, TEXT_SCHEMA, list(enumerate(texts))).repartition(3)


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal or output columns."""
    return df.withColumns(dict.fromkeys(column_names, lit("other")))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir, f"{table}.parquet"))
            ).create_view(table)
        return connection.sql(statement).to_arrow_table()
