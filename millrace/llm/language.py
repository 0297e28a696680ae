"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams of the whole text, weighted by TF-IDF. The weights are fitted
by FTRL-Proximal with elastic-net penalties (McMahan et al. 2013), and the probabilities are then
calibrated by temperature scaling.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit

from millrace.llm.corpus import (
    apply_text_udf,
    temp_column_name,
    valid_text,
    with_struct_fields,
)
from millrace.llm.training import (
    Example,
    SampleLimit,
    SparseRows,
    balanced_sample,
    document_frequencies,
    fit_on_executor,
    fit_temperature,
    log_softmax,
    split_examples,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_LETTER = r"\p{L}"
_SPACE = 0x20
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class CharacterNgrams:
    """N-grams of one to ``max_order`` characters, hashed to ``2^bits`` features.

    Texts are lower-cased, and each run of non-letter ASCII characters is collapsed to one space.
    """

    max_order: int = 3
    bits: int = 18

    def count(self, texts: pa.Array) -> SparseRows:
        """Count the occurrences of each feature in each text."""
        padded = [f" {text.lower()} " for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").copy()
        row_keys = np.arange(len(padded), dtype=np.uint32) << self.bits
        row_keys = np.repeat(row_keys, [len(text) for text in padded])
        is_separator = (code_points < ord("a")) | (
            (code_points > ord("z")) & (code_points < 0x80)
        )
        code_points[is_separator] = _SPACE
        keep_mask = np.append(
            True,
            ~(is_separator[1:] & is_separator[:-1]) | (row_keys[1:] != row_keys[:-1]),
        )
        code_points = code_points[keep_mask]
        row_keys = row_keys[keep_mask]

        cell_keys = []
        hashes = np.ones(len(code_points) + 1, np.uint32)
        for offset in range(self.max_order):
            hashes = (
                (hashes ^ (hashes >> 15))[:-1] + code_points[offset:]
            ) * _MULTIPLIER
            end_keys = row_keys[offset:]
            cell_keys.append(
                (end_keys | hashes >> (32 - self.bits))[
                    end_keys == row_keys[: len(end_keys)]
                ]
            )
        return SparseRows.counting(np.concatenate(cell_keys), len(texts), self.bits)

    def tf_idf(self, texts: pa.Array, idf: np.ndarray) -> SparseRows:
        """Return unit-length TF-IDF vectors, using logarithmic term frequency."""
        counts = self.count(texts)
        return counts.with_unit_rows((1 + np.log(counts.values)) * idf[counts.features])


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader optimiser with per-coordinate learning rates."""

    rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 3

    def fit(
        self, examples: list[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Fit weights per feature and class to minimise log loss; the L1 penalty makes them sparse."""
        z, sq_grads = np.zeros((2, n_features, n_classes), np.float32)
        for features, values, label in examples * self.epochs:
            active_z = z.take(features, axis=0)
            active_sq_grads = sq_grads.take(features, axis=0)
            grad_norms = np.sqrt(active_sq_grads)
            weights = self._leader(active_z, grad_norms)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradients = np.outer(values, errors)
            active_sq_grads += gradients * gradients
            sigma = (np.sqrt(active_sq_grads) - grad_norms) / self.rate
            z[features] = active_z + gradients - sigma * weights
            sq_grads[features] = active_sq_grads
        return self._leader(z, np.sqrt(sq_grads))

    def _leader(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.smoothing + grad_norms) / self.rate + self.l2)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, whose size is bounded by the number of features and languages.

    ``weights`` has a row per language and a column per feature with a nonzero weight. ``columns``
    maps each feature to its column. Column 0 is all zeros and is shared by the remaining features.
    """

    ngrams: CharacterNgrams
    languages: tuple[str, ...]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language of each text and its probability."""
        labels = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = self.ngrams.tf_idf(texts, self.idf)
            vectors = replace(vectors, features=self.columns[vectors.features])
            logits = np.column_stack([vectors.dot(weights) for weights in self.weights])
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(False)
            probs = np.exp(log_softmax(logits[has_letter] / self.temperature))
            labels[has_letter], scores[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        predicted_langs = pa.array([*self.languages, UNDETERMINED]).take(labels)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(scores)], ["lang_pred", "score"]
        )


def train_language_model(
    docs: DataFrame,
    ngrams: CharacterNgrams = CharacterNgrams(),
    optimiser: Ftrl = Ftrl(),
    sample_limit: SampleLimit = SampleLimit(),
) -> LanguageModel:
    """Train a classifier on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Document frequencies are counted over all remaining rows. Weights and temperature are fitted on
    separate splits of a sample capped by ``sample_limit`` and balanced by language where possible.
    """
    labelled = docs.select(valid_text().alias("text"), col("lang").cast("string"))
    labelled = labelled.filter(col("lang").isNotNull() & col("text").rlike(_LETTER))
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    if not languages:
        return LanguageModel(ngrams, (), np.zeros(0), np.zeros(0), np.zeros(0), 1.0)

    single_class = labelled.withColumn("label", lit(0))
    (frequencies,) = document_frequencies(single_class, ngrams.count, ngrams.bits, 1)
    # Every text is padded with a space, so the maximum document frequency is the document count.
    idf = (1 + np.log((1 + frequencies.max()) / (1 + frequencies))).astype(np.float32)

    def fit(sample: pa.Table) -> LanguageModel:
        train_set, calibration_set = split_examples(
            sample, lambda texts: ngrams.tf_idf(texts, idf)
        )
        weights = optimiser.fit(train_set, len(idf), len(languages))
        logits = np.array(
            [values @ weights[features] for features, values, _ in calibration_set]
        )
        temperature = fit_temperature(
            logits, [label for _, _, label in calibration_set]
        )
        nonzero = weights.any(axis=1)
        pruned_weights = np.vstack(
            [np.zeros(len(languages)), weights[nonzero]]
        ).T.copy()
        return LanguageModel(
            ngrams,
            tuple(languages),
            idf,
            nonzero.cumsum() * nonzero,
            pruned_weights,
            temperature,
        )

    label = array_position(lit(languages), col("lang")) - 1
    return fit_on_executor(
        balanced_sample(labelled.withColumn("label", label), sample_limit), fit
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score`` to every row, based only on ``text``.

    A text that is null or has no letters gets ``und`` and 0, as does every text if the model had
    no training data. Ties between languages are broken alphabetically.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows predicted to be in one of ``languages`` with at least ``min_score``, unchanged.

    ``languages`` defaults to all languages seen in training. Texts that are null or have no letters
    are always dropped. If the model had no training data, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(valid_text().rlike(_LETTER))
    temp_col = temp_column_name()
    is_allowed = col(temp_col)["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    scored = docs.withColumn(temp_col, _prediction_column(docs, model))
    return scored.filter(is_allowed & (col(temp_col)["score"] >= min_score)).drop(
        temp_col
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(docs, model.predict, "lang_pred string, score double")
