"""Batch word jobs over the ``words`` channel of collected text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import words as ops
from loglens.session import scratch_path
from loglens.sources.tables import read_table, stored
from loglens.sources.text import write_delimited


def word_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines of the ``words`` channel."""
    lines = read_table(spark, base, "text_lines")
    return lines.filter(F.col("channel") == "words").select("line_id", "arrived", "line")


def explode_words(spark: SparkSession, base: str) -> DataFrame:
    """Every token with its line and position."""
    return ops.explode_words(word_lines(spark, base))


def word_count(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Counts per word; written as ``word<TAB>n`` lines ordered by word."""
    counts = stored(ops.word_count(word_lines(spark, base)), "word-counts")
    output = output or scratch_path(spark, "word-count")
    write_delimited(counts, output, "\t", sort_by=["word"], mode="overwrite", cols=["word", "n"])
    return counts


def words_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Word counts numbered by count descending, then word."""
    return ops.words_by_frequency(word_lines(spark, base))


def approx_top_words(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all tokens."""
    return ops.frequent_words(word_lines(spark, base), share=share)


# Tokens of the 'words' lines: trailing spaces removed, split at single spaces.
WORD_TOKENS_SQL = """
WITH tokens AS (
  SELECT line_id, arrived,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS t
  FROM text_lines WHERE channel = 'words'
), words AS (
  SELECT line_id, arrived, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM tokens
)
"""

EXPLODE_WORDS_SQL = WORD_TOKENS_SQL + "SELECT line_id, pos, word FROM words"

WORD_COUNT_SQL = WORD_TOKENS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"

WORDS_BY_FREQUENCY_SQL = WORD_TOKENS_SQL + """
, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT row_number() OVER (ORDER BY n DESC, word) AS pos, word, n FROM c
"""

APPROX_TOP_WORDS_SQL = WORD_TOKENS_SQL + """
, c AS (SELECT word, count(*) AS n FROM words GROUP BY word)
SELECT word, n AS n_est FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""

SLIDING_WORD_COUNT_SQL = WORD_TOKENS_SQL + """
, t AS (SELECT word, (CAST(floor(epoch(arrived)) AS BIGINT) // 10) * 10 AS b FROM words),
w AS (SELECT word, b AS s FROM t UNION ALL SELECT word, b - 10 FROM t UNION ALL SELECT word, b - 20 FROM t)
SELECT make_timestamp(CAST(s AS BIGINT) * 1000000) AS window_start, make_timestamp(CAST(s + 30 AS BIGINT) * 1000000) AS window_end, word, count(*) AS n FROM w GROUP BY s, word
"""

MICRO_BATCH_WORD_COUNT_SQL = WORD_TOKENS_SQL + """
SELECT make_timestamp(((CAST(floor(epoch(arrived)) AS BIGINT) // 3) * 3) * 1000000) AS window_start, word, count(*) AS n
FROM words GROUP BY 1, word
"""
