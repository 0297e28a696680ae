"""Predefined queries that run the training-data operators on a directory of tables.

Each query takes ``(spark, data_dir)``. The directory contains ``documents.parquet`` and, for
quality scoring, ``labels.parquet``. Vocabulary files are loaded from ``tokenizer_dir``, which
defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from millrace.llm.jaccard_join import near_duplicate_components
from millrace.llm.kneser_ney import score_documents, train_ngram_model
from millrace.llm.language import identify_languages, train_language_model
from millrace.llm.packing import pack_documents
from millrace.llm.passages import remove_repeated_passages
from millrace.llm.piece_lattice import PieceVocabulary
from millrace.llm.quality import score_quality, train_quality_model
from millrace.llm.search import build_index, search
from millrace.llm.segmentation import sample_segmentations
from millrace.llm.token_files import read_documents, write_token_files
from millrace.llm.token_ids import DocumentEncoder
from millrace.operators.joins import SideTable
from millrace.operators.skew import ensure_min_partitions
from millrace.sources.scratch import scratch_path

_BYTE_BPE_FILE = "byte_bpe_50k.json"
_SENTENCEPIECE_FILE = "piece_bpe_32k.model"
# End-of-document token ids for packed sequences and token files, respectively.
PACKED_END_ID = 1
STORED_END_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate for membership in ``fold``, using the CRC-32 of ``doc_id`` as a string."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == fold


def quality_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each labelled document's ``text`` to its ``label``, using the lowest if it has several."""
    min_labels = labels.groupBy("doc_id").agg(F.min("quality").alias("label")).dropna()
    return SideTable.of(min_labels, ["doc_id"]).join(
        docs.select("doc_id", "text"), ["text"], "inner"
    )


def byte_pair_encoder(end_id: int, tokenizer_dir: str | None = None) -> DocumentEncoder:
    """Load the byte-level BPE encoder with a vocabulary of 50,257 tokens."""
    return DocumentEncoder.from_file(
        _vocabulary_path(_BYTE_BPE_FILE, tokenizer_dir), end_id
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(1, 3)
    model = train_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` third from training."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_quality(docs, train_quality_model(quality_examples(docs, labels)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicate_components(read_table(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    return remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text")
    )


def sampled_segmentations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample three distinct segmentations per text, verifying each by decoding it."""
    vocabulary = PieceVocabulary.from_file(
        _vocabulary_path(_SENTENCEPIECE_FILE, tokenizer_dir)
    )
    docs = ensure_min_partitions(read_table(spark, data_dir).select("doc_id", "text"))
    return sample_segmentations(docs, vocabulary)


def most_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches for every twentieth document, using its full text as the query."""
    docs = read_table(spark, data_dir)
    query_docs = docs.filter(col("doc_id") % 20 == 0)
    return search(
        build_index(docs), query_docs.select(col("doc_id").alias("query_id"), "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text with a trigram model, excluding the ``held_out`` seventh from training."""
    docs = read_table(spark, data_dir).select("doc_id", "text")
    held_out = in_fold(2, 7)
    model = train_ngram_model(docs.filter(~held_out), str(scratch_path(spark)))
    return score_documents(ensure_min_partitions(docs), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's position and checksum."""
    out_dir = str(scratch_path(spark))
    encoder = byte_pair_encoder(STORED_END_ID, tokenizer_dir)
    write_token_files(read_table(spark, data_dir), out_dir, encoder)
    return read_documents(spark, out_dir).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into 2,048-token sequences and list each document chunk with its checksum."""
    encoder = byte_pair_encoder(PACKED_END_ID, tokenizer_dir)
    return pack_documents(read_table(spark, data_dir), encoder).select(
        "doc_id",
        "start",
        "length",
        _ids_crc32(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def _ids_crc32() -> Column:
    return crc32("token_ids").alias("ids_crc32")


def _vocabulary_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
