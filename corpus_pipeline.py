"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the directory containing ``documents.parquet`` and ``labels.parquet``. Every stage
except the last preserves its input columns, including any extra ones.

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from millrace.llm.cluster import checkpoint
from millrace.llm.jaccard_join import drop_near_duplicates
from millrace.llm.language import filter_languages, train_language_model
from millrace.llm.packing import pack_documents
from millrace.llm.passages import drop_repeated_passages
from millrace.llm.quality import filter_high_quality, train_quality_model
from millrace.llm.queries import (
    PACKED_END_ID,
    byte_pair_encoder,
    quality_examples,
    read_table,
)
from millrace.operators.skew import ensure_min_partitions
from millrace.session import get_or_create_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The language model is trained on the ``lang`` labels of the input documents.
    """
    docs = ensure_min_partitions(docs)
    return filter_languages(docs, train_language_model(docs))


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. If no document is labelled, none are dropped."""
    examples = quality_examples(docs, read_table(spark, sf_dir, "labels"))
    return filter_high_quality(docs, train_quality_model(examples))


def keep_one_of_each_cluster(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents left empty."""
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with token ids and position in a 2,048-token sequence."""
    return pack_documents(docs, byte_pair_encoder(PACKED_END_ID))


STAGES = [
    ("language_id", filter_by_language),
    ("quality_classifier", filter_by_quality),
    ("ngram_jaccard_join", keep_one_of_each_cluster),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint directory."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(get_or_create_session("corpus-pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
