"""Quality scoring with NBSVM, an SVM with naive Bayes features (Wang and Manning 2012).

Each n-gram present in a text is weighted by its log-count ratio between high-quality and
low-quality texts. A linear model with hinge loss is fitted on those features by dual coordinate
descent (Hsieh et al. 2008).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.llm.arrays import to_byte_buffer, chain, mix64, run_ids, sliding_reduce
from millrace.llm.corpus import apply_text_udf, temp_column_name, valid_text
from millrace.llm.training import (
    Example,
    SampleLimit,
    SparseRows,
    balanced_sample,
    document_frequencies,
    fit_on_executor,
    fit_temperature,
    split_examples,
)
from millrace.llm.words import Words

# Word shape classes: lowercase and non-ASCII bytes map to "a", uppercase to "A" and digits to "0".
_BYTE_SHAPES = np.arange(256, dtype=np.uint64)
_BYTE_SHAPES[ord("a") : ord("z") + 1] = _BYTE_SHAPES[0x80:] = ord("a")
_BYTE_SHAPES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_SHAPES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class WordNgrams:
    """Word and word-shape n-grams, hashed to ``2^bits`` features.

    A shape encodes the classes of a word's first and last bytes and whether it repeats the previous
    word. Shapes capture all-caps text, markup and repetition even for words unseen in training.
    """

    word_order: int = 2
    shape_order: int = 3
    bits: int = 20

    def count(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each feature in each text."""
        words = Words.of(texts)
        rows = run_ids(words.counts).astype(np.uint32) << self.bits
        data, _ = to_byte_buffer(texts)
        shapes = _BYTE_SHAPES[data[words.byte_starts]] << 9
        shapes |= _BYTE_SHAPES[data[words.byte_ends - 1]] << 1
        shapes[1:] |= (words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1])

        keys = []
        for tokens, max_order in (words.hashes, self.word_order), (
            mix64(shapes),
            self.shape_order,
        ):
            for order in range(1, max_order + 1):
                features = (
                    sliding_reduce(tokens, order, chain) >> (64 - self.bits)
                ).astype(np.uint32)
                end_rows = rows[order - 1 :]
                keys.append((end_rows | features)[end_rows == rows[: len(end_rows)]])
        return SparseRows.counting(np.concatenate(keys), len(texts), self.bits)

    def scaled(self, texts: pa.Array, ratios: np.ndarray) -> SparseRows:
        """Return binary features scaled by log-count ratio, with rows normalised to unit length."""
        counts = self.count(texts)
        return counts.with_unit_rows(ratios[counts.features].astype(np.float64))


@dataclass(frozen=True)
class DualCoordinateDescent:
    """Minimises ``|w|^2 / 2 + penalty * hinge loss`` by updating one dual variable at a time."""

    penalty: float = 1.0
    tolerance: float = 0.05
    max_epochs: int = 30

    def fit(self, examples: list[Example], n_features: int) -> tuple[np.ndarray, float]:
        """Fit the weights and bias, treating the bias as the weight of a constant feature of 1."""
        weights = np.zeros(n_features)
        bias = 0.0
        duals = [0.0] * len(examples)
        hessian_diag = [float(values @ values) + 1 for _, values, _ in examples]
        rng = np.random.default_rng(0)
        for _ in range(self.max_epochs):
            max_gradient = 0.0
            for i in rng.permutation(len(examples)).tolist():
                features, values, label = examples[i]
                sign, old_dual = 2 * label - 1, duals[i]
                gradient = sign * (float(weights.take(features) @ values) + bias) - 1
                new_dual = min(
                    max(old_dual - gradient / hessian_diag[i], 0.0), self.penalty
                )
                if new_dual != old_dual:
                    duals[i], max_gradient = new_dual, max(max_gradient, abs(gradient))
                    weights[features] += sign * (new_dual - old_dual) * values
                    bias += sign * (new_dual - old_dual)
            if max_gradient < self.tolerance:
                break
        return weights, bias


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size depends only on the number of features."""

    ngrams: WordNgrams
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    temperature: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality (0.5 on the decision boundary)."""
        margins = self.ngrams.scaled(texts, self.ratios).dot(self.weights) + self.bias
        return pa.array(0.5 + 0.5 * np.tanh(margins / self.temperature / 2))


def train_quality_model(
    examples: DataFrame,
    ngrams: WordNgrams = WordNgrams(),
    optimiser: DualCoordinateDescent = DualCoordinateDescent(),
    sample_limit: SampleLimit = SampleLimit(),
) -> QualityModel:
    """Train on ``text`` and ``label`` (1 for high quality, 0 for low), ignoring other labels.

    Log-count ratios are computed over all rows. The weights and the calibration temperature are
    fitted on separate splits of a sample that is capped by ``sample_limit`` and class-balanced
    where possible. With no training examples, the model scores every text 0.5.
    """
    examples = examples.select(valid_text().alias("text"), col("label").try_cast("int"))
    examples = examples.filter(col("label").isin(0, 1))
    ratios = log_count_ratios(
        document_frequencies(examples, ngrams.count, ngrams.bits, 2)
    )

    def fit(sample: pa.Table) -> QualityModel:
        training, calibration = split_examples(
            sample, lambda texts: ngrams.scaled(texts, ratios)
        )
        weights, bias = optimiser.fit(training, len(ratios))
        logits = np.array(
            [(0, values @ weights[idx] + bias) for idx, values, _ in calibration]
        )
        temperature = fit_temperature(logits, [label for _, _, label in calibration])
        return QualityModel(
            ngrams, ratios, weights.astype(np.float32), bias, temperature
        )

    return fit_on_executor(balanced_sample(examples, sample_limit), fit)


def log_count_ratios(frequencies: np.ndarray) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio with add-one smoothing."""
    negative, positive = frequencies + 1.0
    return np.log((positive / positive.sum()) / (negative / negative.sum())).astype(
        np.float32
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] and a ``predicted`` label that is 1 when ``score >= 0.5``.

    Only ``text`` is used. Texts that are null or have no words are scored from the bias alone.
    """
    scored = docs.withColumn("score", apply_text_udf(docs, model.score, "double"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_high_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`score_quality` score is at least ``min_score``, unchanged."""
    score_col = temp_column_name()
    scored = docs.withColumn(score_col, apply_text_udf(docs, model.score, "double"))
    return scored.filter(col(score_col) >= min_score).drop(score_col)
