"""Text topic reports: record counts per key, top words and vocabulary growth."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_add, desc

from millrace.functions.text import utf8
from millrace.functions.times import utc_day
from millrace.operators.keyed import top_per_key
from millrace.operators.words import count_words
from millrace.sources.scratch import materialize


def count_by_key(records: DataFrame) -> DataFrame:
    """Count records per key, excluding null keys and values. Supports streaming DataFrames."""
    non_null = records.dropna(subset=["msg_key", "msg_value"])
    return non_null.groupBy(utf8("msg_key").alias("key_text")).agg(
        count("*").alias("cnt")
    )


def top_words_daily(lines: DataFrame, n: int = 20) -> DataFrame:
    """Return the ``n`` most frequent words per UTC day, with their previous-day counts."""
    daily_counts = materialize(count_words(lines, day=utc_day("ts")))
    top_words = top_per_key(daily_counts, ["day"], [desc("cnt"), "word"], n)
    previous_counts = daily_counts.select(
        date_add("day", 1).alias("day"), "word", col("cnt").alias("previous_cnt")
    )
    joined = top_words.join(previous_counts, ["day", "word"], "left").fillna(
        {"previous_cnt": 0}
    )
    return joined.select("day", "place", "word", "cnt", "previous_cnt")


def vocabulary_growth(lines: DataFrame) -> DataFrame:
    """Count total, distinct and new words per UTC day, with the cumulative vocabulary size.

    In both windows, each partition holds at most one row per day.
    """
    daily_counts = count_words(lines, day=utc_day("ts"))
    is_new = col("day") == F.min("day").over(Window.partitionBy("word"))
    daily_stats = (
        daily_counts.withColumn("is_new", is_new)
        .groupBy("day")
        .agg(
            F.sum("cnt").alias("n_words"),
            count("*").alias("n_distinct"),
            count_if("is_new").alias("n_new"),
        )
    )
    return daily_stats.withColumn(
        "n_stored", F.sum("n_new").over(Window.orderBy("day"))
    )
