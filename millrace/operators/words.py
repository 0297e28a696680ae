"""Tokenization and word count operators. All except the changelog support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, posexplode

from millrace.functions.text import tokens, utf8, words
from millrace.operators.running import Running, with_running_aggregates
from millrace.schemas import SENT_ORDER


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per token in a text topic; ``word_no`` is its 1-based position in the line."""
    exploded = lines.select(
        *SENT_ORDER, posexplode(tokens(utf8("msg_value"))).alias("at", "word")
    )
    return exploded.select(*SENT_ORDER, (col("at") + 1).alias("word_no"), "word")


def count_tokens(df: DataFrame, text: Column | None = None) -> DataFrame:
    """Return ``word`` and ``cnt`` for each token in ``text`` (default: decoded ``msg_value``)."""
    line = utf8("msg_value") if text is None else text
    occurrences = df.select(explode(tokens(line)).alias("word"))
    return occurrences.groupBy("word").agg(count("*").alias("cnt"))


def explode_words(lines: DataFrame, **dimensions: Column) -> DataFrame:
    """Return one row per non-empty word in a text topic, with ``dimensions`` from its record."""
    projected = lines.select(
        *(expr.alias(name) for name, expr in dimensions.items()), "msg_value"
    )
    return projected.select(
        *dimensions, explode(words(utf8("msg_value"))).alias("word")
    )


def count_words(lines: DataFrame, **dimensions: Column) -> DataFrame:
    """Count non-empty words in a text topic, grouped by ``word`` and ``dimensions`` such as day."""
    return (
        explode_words(lines, **dimensions)
        .groupBy(*dimensions, "word")
        .agg(count("*").alias("cnt"))
    )


def build_token_changelog(lines: DataFrame) -> DataFrame:
    """Return each token occurrence with ``cnt``, its inclusive running count in send order."""

    def sample_tokens(fraction: float) -> DataFrame:
        return tokenize(lines.select(*SENT_ORDER, "msg_value").sample(fraction, seed=0))

    return with_running_aggregates(
        tokenize(lines),
        ["word"],
        [*SENT_ORDER, "word_no"],
        sample_tokens,
        cnt=Running.count(),
    )
