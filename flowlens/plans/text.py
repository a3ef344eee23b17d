"""Jobs over text lines: word counts, a SQL word count, sliding word windows, a row counter."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowlens.config import run_dir
from flowlens.functions.text import ASCII_SPACE, NON_WORD_RUN, java_split, lower_words
from flowlens.operators.windows import expand_panes, pane_start_us
from flowlens.sources.tables import read_table, spread, stored_table

WORD_WINDOW = "5 seconds"
WORD_SLIDE = "1 second"
WINDOW_US = 5_000_000
SLIDE_US = 1_000_000
# Counts per word and second whose windows one task adds up.
PANES_PER_TASK = 200_000


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "text_lines"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Lower-cased words (runs of ASCII letters, digits and underscore) and their counts."""
    words = lines.select(F.explode(lower_words(F.col(line))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each lower-cased word over all text lines."""
    return count_words(text_lines(spark, data_dir))


WORD_FREQUENCY_QUERY = "SELECT word, sum(frequency) AS frequency FROM word_rows GROUP BY word"


def word_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies summed in SQL over a view of (word, frequency) rows, case kept."""
    rows = text_lines(spark, data_dir).select(
        F.explode(java_split(F.col("line"), NON_WORD_RUN)).alias("word"),
        F.lit(1).cast("long").alias("frequency"),
    )
    rows.createOrReplaceTempView("word_rows")
    return spark.sql(WORD_FREQUENCY_QUERY)


def sliding_words(lines: DataFrame, time: str, line: str = "line") -> DataFrame:
    """Words split at single ASCII whitespace, counted per 5 s window sliding every 1 s.

    On a table, words are first counted per word and 1 s pane, and only those counts
    fan out to the five windows of each pane.  On a stream (add a watermark on ``time``
    for append mode) the single windowed aggregation Spark supports is used.
    """
    if lines.isStreaming:
        words = split_words(lines, time, line)
        counted = words.groupBy(F.window(time, WORD_WINDOW, WORD_SLIDE).alias("w"), "word").agg(
            F.count(F.lit(1)).alias("count")
        )
        return counted.select(
            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "count"
        )
    return words_per_window(words_per_pane(lines, time, line))


def split_words(lines: DataFrame, time: str, line: str = "line") -> DataFrame:
    return lines.select(F.col(time), F.explode(java_split(F.col(line), ASCII_SPACE)).alias("word"))


def words_per_pane(lines: DataFrame, time: str, line: str = "line") -> DataFrame:
    """How often each word came in each second; parts of the input add up."""
    words = split_words(lines, time, line)
    return words.groupBy("word", pane_start_us(F.col(time), SLIDE_US).alias("pane")).agg(F.count(F.lit(1)).alias("count"))


def words_per_window(panes: DataFrame) -> DataFrame:
    """Counts per sliding window, from one or more rows a word and pane.

    The panes are small when stored but not as windows, so their number decides how many tasks share them.
    """
    panes = stored_table(panes.groupBy("word", "pane").agg(F.sum("count").alias("count")), "word_panes")
    tasks = max(panes.sparkSession.sparkContext.defaultParallelism, panes.count() // PANES_PER_TASK + 1)
    windows = expand_panes(panes, "pane", WINDOW_US, SLIDE_US).repartition(tasks, "window_start", "word")
    return windows.groupBy("window_start", "window_end", "word").agg(F.sum("count").cast("long").alias("count"))


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts over 5 s windows sliding every second of arrival time (``received_at``)."""
    return sliding_words(text_lines(spark, data_dir), "received_at")


def observe_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count with a row counter on its input and report the counter.

    The counter is an ``Observation`` on the lines, filled in when the word-count result
    is written; it adds no extra pass over the data.
    """
    observed = Observation("lines")
    lines = text_lines(spark, data_dir).observe(observed, F.count(F.lit(1)).alias("lines"))
    count_words(lines).write.parquet(run_dir(spark, "observe_row_count") + "/word_count")
    total = observed.get["lines"]
    return spark.createDataFrame([("lines", int(total))], "metric string, value bigint")


# --- DuckDB reference SQL -------------------------------------------------------------

WORD_COUNT_SQL = """
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(lower(line), '[a-z0-9_]+')) AS word FROM text_lines)
GROUP BY word
"""

OBSERVE_ROW_COUNT_SQL = "SELECT 'lines' AS metric, count(*) AS value FROM text_lines"

_SPLIT_CASES = """
CASE WHEN line = '' THEN ['']
     WHEN regexp_replace(line, '({sep})+$', '') = '' THEN []::VARCHAR[]
     ELSE string_split_regex(regexp_replace(line, '({sep})+$', ''), '{sep}') END
"""

WORD_COUNT_SQL_SQL = (
    "SELECT word, count(*) AS frequency FROM (SELECT unnest("
    + _SPLIT_CASES.format(sep="[^A-Za-z0-9_]+")
    + ") AS word FROM text_lines) GROUP BY word"
)

SLIDING_WORD_COUNT_SQL = (
    "WITH w AS (SELECT epoch_us(received_at) // 1000000 * 1000000 - k * 1000000 AS ws, unnest("
    + _SPLIT_CASES.format(sep="[ \\t\\n\\x0B\\f\\r]")
    + """) AS word FROM text_lines CROSS JOIN range(0, 5) AS k(k))
SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end, word, count(*) AS count
FROM w GROUP BY ws, word
"""
)
