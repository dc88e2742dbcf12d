"""Corpus table schemas and the text and word helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epochlab.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(column, F.lit(""))


def text_bytes(column: str = "text") -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def count_matches(text: Column | str, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def pack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with ``extra_cols``."""
    aliased_cols = (value.alias(name) for name, value in extra_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(packed_df: DataFrame) -> DataFrame:
    return packed_df.select("row.*")
