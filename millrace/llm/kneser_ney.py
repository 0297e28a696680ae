"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998), for perplexity.

    p(w | context) = (count - discount(count) + backoff_mass * p(w | shorter context)) / total

``total`` sums the counts of the n-grams that extend the context, and ``backoff_mass`` sums their
discounts. Unigrams are interpolated with a uniform distribution over the vocabulary plus one unknown
word. Each document is one sequence: start tokens, its words, and an end token that is predicted like
a word. No n-grams are pruned.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.llm.arrays import distinct, hash_rows, run_sums
from millrace.llm.corpus import Corpus, apply_text_udf, with_struct_fields
from millrace.llm.hash_tables import HashTable
from millrace.llm.ngram_counts import (
    BATCH_BYTES,
    STATISTICS,
    Tokens,
    count_ngrams,
    write_ngram_table,
    write_vocabulary,
)
from millrace.operators.skew import ensure_min_partitions
from millrace.sources.files import SharedPath
from millrace.sources.scratch import scratch_scope
from millrace.sources.shipping import ship_package

_METADATA_FILE = "model.json"
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or atypical to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_score double, score double, perplexity double"
)


@dataclass(frozen=True)
class NgramModel:
    """Lightweight model metadata. The tables, one per order starting at unigrams, stay in files."""

    vocabulary: HashTable
    tables: list[HashTable]
    discounts: list[tuple[float, float, float]]
    n_tokens: int
    n_words: int
    unigram_total: int
    unigram_freed: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        """Load the model that :func:`train_ngram_model` wrote to ``folder``."""
        metadata = json.loads((SharedPath(spark, folder) / _METADATA_FILE).read_bytes())
        tables = [HashTable(**table) for table in metadata["tables"]]
        return cls(
            **metadata
            | {"vocabulary": HashTable(**metadata["vocabulary"]), "tables": tables}
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Compute the metrics described in :func:`score_documents` for each text."""
        tokens = Tokens.of(texts, self.vocabulary, len(self.tables))
        n_tokens = np.diff(tokens.offsets)
        unigram_probs = (tokens.frequencies + 1) / (self.n_tokens + self.n_words + 1)
        score = run_sums(
            np.log10(self.probabilities(tokens.ids)[tokens.places]), tokens.offsets
        )
        metrics = {
            "n_tokens": n_tokens,
            "n_known": run_sums(np.minimum(tokens.frequencies, 1), tokens.offsets),
            "unigram_score": run_sums(np.log10(unigram_probs), tokens.offsets),
            "score": score,
            "perplexity": 10 ** (-score / n_tokens),
        }
        return pa.record_batch(metrics).to_struct_array()

    def probabilities(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's probability given its context, interpolating one order at a time."""
        probs = np.full(len(ids), 1 / (self.n_words + 1))
        total, backoff_mass = (
            (self.unigram_total, self.unigram_freed) if self.n_words else (1, 1)
        )
        for context_len, (statistics, inverse) in enumerate(self._lookups(ids)):
            counts = statistics[0]
            discounted = counts - np.take(
                (0, *self.discounts[context_len]), counts, mode="clip"
            )
            probs[context_len:] = (
                discounted[inverse] + backoff_mass * probs[context_len:]
            ) / total
            if context_len + 1 < len(self.tables):
                # Each n-gram is the next token's context. If unseen, keep the lower-order probability.
                unseen = statistics[1] == 0
                total = (statistics[1] + unseen)[inverse[:-1]]
                backoff_mass = (
                    np.dot(self.discounts[context_len + 1], statistics[2:]) + unseen
                )[inverse[:-1]]
        return probs

    def _lookups(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for context_len, table in enumerate(self.tables):
            words = [
                ids[shift : len(ids) - context_len + shift]
                for shift in range(context_len + 1)
            ]
            keys, inverse = distinct(hash_rows(words))
            yield table.get(keys), inverse


def train_ngram_model(docs: DataFrame, folder: str, order: int = 3) -> NgramModel:
    """Count all n-grams and write the model to ``folder``, which must not already contain one.

    The folder must be accessible from every executor. A null or empty text counts as one end token.
    Rows with a null id are dropped, and rows that share an id are counted once. A model trained on
    an empty corpus assigns every token a probability of one.
    """
    spark = docs.sparkSession
    output_path = SharedPath(docs.sparkSession, folder)
    if order < 1:
        raise ValueError("order must be at least 1")
    if (output_path / _METADATA_FILE).exists():
        raise FileExistsError(f"{folder} already holds a model")
    ship_package(spark)
    output_path.make_folder()
    corpus = Corpus.of(docs)
    uri = output_path.qualified()
    texts = ensure_min_partitions(corpus.texts)
    shard_bits = (corpus.n_buckets() - 1).bit_length()

    with scratch_scope():
        vocabulary = write_vocabulary(texts, uri, shard_bits)
        shards_by_order = count_ngrams(texts, vocabulary, order, shard_bits)
        tables = [
            write_ngram_table(
                shards, uri, shard_bits, STATISTICS[: 1 if n == order else None]
            )
            for n, shards in enumerate(shards_by_order, 1)
        ]
        totals, spectra = zip(*map(_mass_and_spectrum, shards_by_order), strict=True)

    discounts = [estimate_discounts(*spectrum[:4]) for spectrum in spectra]
    n1, n2, *higher_bins = spectra[0]
    backoff_mass = float(np.dot(discounts[0], (n1, n2, sum(higher_bins))))
    model = NgramModel(
        vocabulary,
        tables,
        discounts,
        totals[-1],
        sum(spectra[0]),
        totals[0],
        backoff_mass,
    )
    (output_path / _METADATA_FILE).write_bytes(json.dumps(asdict(model)).encode())
    return model


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate discounts for counts of 1, 2 and 3+ from the numbers of n-grams with counts 1 to 4."""
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else _FALLBACK_DISCOUNTS


def score_documents(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Add language model metrics for each row's ``text``, without a shuffle.

    ``n_tokens`` counts the words plus one end token, so it is 1 for a null or empty text.
    ``n_known`` counts the tokens seen in training. ``score`` is the text's log10 probability, and
    ``perplexity`` is derived from it. ``unigram_score`` is the log10 probability under a unigram
    model with add-one smoothing, a baseline for measuring the contribution of word order.
    """
    return with_struct_fields(
        docs, apply_text_udf(docs, model.score, _SCORES_SCHEMA, BATCH_BYTES)
    )


def _mass_and_spectrum(shards: DataFrame) -> tuple[int, list[int]]:
    sums = shards.agg(
        F.sum("mass"), *(F.sum(col("spectrum")[i]) for i in range(5))
    ).first()
    mass, *spectrum = (value or 0 for value in sums)
    return mass, spectrum
