"""Sample texts and brute-force helpers shared by the corpus tests. All texts here are synthetic."""

import random
import re
from functools import cache

import duckdb
import pyarrow.parquet as pq
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epochlab.llm.corpus import SCHEMAS
from epochlab.llm.vocabulary import SPLIT_PATTERN, read_ranks
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "word",
    "It's  two\n\n spaces, they'll say   ",
    "naïve  café \n 日本語 \U0001f440 \u0085 x\x1f y\x00",
    "<|endoftext|> 1234567 !!!???",
    "a" * 3001 + " " * 700 + "ab" * 900,
]

# Column names that collide with the operators' intermediate or output columns.
COLLIDING_COLUMNS = "row digest hashed word bits size copies identity origin kept node blob weight".split()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo be du fe gi".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "to", "in", "is"])
        return "".join(rng.choices(syllables, k=rng.randint(2, 4)))

    return "".join(
        generate_word() + rng.choice([" "] * 14 + [", ", ".\n"]) for _ in range(n_words)
    )


def documents(*texts: str | None) -> DataFrame:
    """Build a documents DataFrame, using each text's index as its ID."""
    return make_df(SCHEMAS["documents"], list(enumerate(texts)))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def read_stored_rows(data_dir: str, table: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{data_dir}/documents.parquet'"
    )
    return connection


@cache
def library_encoding(ranks_file: str) -> tiktoken.Encoding:
    ranks = read_ranks(ranks_file)
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
