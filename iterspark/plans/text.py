"""Named word-count queries over ``text_lines``.

Functions of ``(spark, base_dir)`` returning DataFrames; SQL constants (DuckDB
dialect) state the same results for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from iterspark.operators import wordcount as WC
from iterspark.plans.jobs import word_count_job
from iterspark.session import scratch_path
from iterspark.sources.tables import table

# Tokens: maximal runs of characters other than space, TAB, LF, CR, form feed.
TOKENS_SQL = """
SELECT file, unnest(regexp_extract_all(line, '[^ \\t\\n\\r\\f]+')) AS word FROM text_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY word"

WORD_COUNT_PER_FILE_SQL = f"SELECT file, word, count(*) AS cnt FROM ({TOKENS_SQL}) GROUP BY file, word"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS pos, word, cnt
FROM ({WORD_COUNT_SQL}) ORDER BY cnt DESC, word LIMIT 20
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "text_lines")


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole word count job: occurrences of every whitespace-separated token.

    Also writes ``word<TAB>count`` lines in a fresh folder below the
    checkpoint folder.
    """
    return word_count_job(_lines(spark, base_dir), scratch_path(spark, "word-count"))


def word_count_per_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every token per text file."""
    return WC.word_count_per_file(_lines(spark, base_dir))


def top_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 most frequent tokens."""
    return WC.top_words(_lines(spark, base_dir), 20)


def approx_word_count_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens above 0.1% of all tokens, counted in bounded memory (upper-bound counts)."""
    return WC.approx_top_words(_lines(spark, base_dir), 0.001, 10_000)
