"""Shared text classifier utilities: hashed features, corpus counts, sampling and calibration."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from millrace.llm.arrays import lengths_to_offsets, run_sums, find_runs
from millrace.llm.cluster import checkpoint
from millrace.llm.corpus import BATCH_ROWS, text_batches, text_slices
from millrace.llm.exchange import pack_varints, unpack_varints
from millrace.llm.worker_memory import Step
from millrace.operators.joins import SideTable
from millrace.sources.shipping import ship_package

# A batch row index and a feature index are packed into one 32-bit sort key.
MAX_FEATURE_BITS = 32 - (BATCH_ROWS - 1).bit_length()
_COUNTS_PER_SLICE = 1 << 12
# Every Nth sampled example is held out from training for score calibration.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format: offsets delimit each row's feature indices and values."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, cells: np.ndarray, n_rows: int, bits: int) -> "SparseRows":
        """Build a count matrix from occurrences packed as 32-bit ``row << bits | feature``."""
        cells = np.sort(cells)
        run_starts, counts = find_runs(cells)
        cells = cells[run_starts]
        offsets = np.searchsorted(cells >> bits, np.arange(n_rows + 1, dtype=np.uint32))
        return cls(offsets, (cells & ((1 << bits) - 1)).astype(np.intp), counts)

    def with_unit_rows(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given values, L2-normalized per row. Zero rows stay zero."""
        norms = np.sqrt(run_sums(values * values, self.offsets))
        norms[norms == 0] = 1
        return replace(self, values=values / np.repeat(norms, np.diff(self.offsets)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector of feature weights."""
        return run_sums(weights[self.features] * self.values, self.offsets)

    def __iter__(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        boundaries = self.offsets[1:-1]
        features = self.features.astype(np.int32)
        values = self.values.astype(np.float32)
        return zip(
            np.split(features, boundaries), np.split(values, boundaries), strict=True
        )


Featuriser = Callable[[pa.Array], SparseRows]
# The feature indices, feature values and class label of one text.
Example = tuple[np.ndarray, np.ndarray, int]


@dataclass(frozen=True)
class SampleLimit:
    """The maximum row count and total text size of a classifier's training sample."""

    max_rows: int = 10_000
    max_bytes: int = 32 << 20


def document_frequencies(
    examples: DataFrame, featurise: Featuriser, bits: int, n_classes: int
) -> np.ndarray:
    """Count the ``(text, label)`` rows that contain each feature, per class.

    Each task computes partial counts, which are summed slice by slice across the cluster. Only
    the final totals are collected to the driver.
    """
    if not 1 <= bits <= MAX_FEATURE_BITS:
        raise ValueError(f"feature bits must be between 1 and {MAX_FEATURE_BITS}")
    ship_package(examples.sparkSession)
    size, step = n_classes << bits, Step()
    offsets = np.append(np.arange(0, size, _COUNTS_PER_SLICE), size)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step.begin()
        counts = np.zeros(size, np.int64)
        for batch in text_batches(batches):
            rows = featurise(batch["text"])
            labels = np.repeat(
                batch["label"].to_numpy().astype(np.int64), np.diff(rows.offsets)
            )
            np.add.at(counts, labels << bits | rows.features, 1)
        yield pa.record_batch(
            {"first": offsets[:-1], "counts": pack_varints(counts, offsets)}
        )

    def merge_counts(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch["counts"][rows]
            for batch in batches
            for rows in text_slices(batch["counts"])
        )
        total = sum(
            unpack_varints(chunk).reshape(len(chunk), -1).sum(axis=0)
            for chunk in chunks
        )
        packed = pack_varints(total, lengths_to_offsets([len(total)]))
        yield pa.record_batch({"first": [key[0].as_py()], "counts": packed})

    schema = "first long, counts binary"
    slices = (
        examples.select("text", "label")
        .mapInArrow(count_features, schema)
        .groupBy("first")
    )
    totals = unpack_varints(
        slices.applyInArrow(merge_counts, schema).toArrow().sort_by("first")["counts"]
    )
    return (totals if len(totals) else np.zeros(size, np.int64)).reshape(n_classes, -1)


def balanced_sample(examples: DataFrame, limit: SampleLimit) -> DataFrame:
    """Sample distinct ``(text, label)`` rows, as evenly across classes as the limit allows.

    Rows are selected by their hash, stored in ``draw``, so the sample is independent of
    partitioning and duplicates count only once.
    """
    hashed = examples.select("text", "label", xxhash64("text", "label").alias("draw"))
    sizes = hashed.select("draw", "label", octet_length("text").alias("size"))
    sizes = checkpoint(sizes.filter(col("size") <= limit.max_bytes).distinct())
    class_counts = SideTable.of(sizes.groupBy("label").count(), ["label"])
    # A uniform draw times the class size approximates the row's rank within its class.
    rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    ranked = class_counts.join(sizes, ["draw"]).select(
        "draw", "size", rank.alias("rank")
    )
    candidates = ranked.filter(col("rank") <= 2 * limit.max_rows)
    top_rows = candidates.orderBy("rank", "draw").limit(limit.max_rows)
    top_rows = top_rows.withColumn(
        "so_far", F.sum("size").over(Window.orderBy("rank", "draw"))
    )
    selected = top_rows.filter(col("so_far") <= limit.max_bytes).select("draw")
    return hashed.join(broadcast(selected), "draw", "semi").distinct()


def fit_on_executor[Model](
    sample: DataFrame, fit: Callable[[pa.Table], Model]
) -> Model:
    """Run a sequential optimiser over a :func:`balanced_sample` and collect only the model.

    Rows are sorted by ``draw``, so a retried task fits the same model.
    """
    ship_package(sample.sparkSession)
    step = Step()

    def fit_model(table: pa.Table) -> pa.Table:
        step.begin()
        return pa.table({"model": [pickle.dumps(fit(table.sort_by("draw")))]})

    fitted = sample.groupBy().applyInArrow(fit_model, "model binary").collect()
    return pickle.loads(fitted[0].model) if fitted else fit(sample.limit(0).toArrow())


def split_examples(
    sample: pa.Table, featurise: Featuriser
) -> tuple[list[Example], list[Example]]:
    """Featurise a sample and split it into training and calibration sets, stratified by class."""
    texts = sample["text"]
    labels = sample["label"].to_pylist()
    rows = (
        row
        for span in text_slices(texts)
        for row in featurise(texts[span].combine_chunks())
    )
    training = []
    calibration = []
    class_counts = dict.fromkeys(labels, 0)
    for (features, values), label in zip(rows, labels, strict=True):
        class_counts[label] += 1
        subset = (
            training if class_counts[label] % _CALIBRATION_INTERVAL else calibration
        )
        subset.append((features, values, label))
    return training, calibration


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Compute log probabilities along the last axis."""
    return logits - np.logaddexp.reduce(logits, axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: list[int]) -> float:
    """Find the softmax temperature that minimizes held-out log loss (Guo et al. 2017).

    Targets are smoothed with a pseudocount of one error, as in Platt scaling. Otherwise a model
    that classifies all these examples correctly would become overconfident.
    """
    if not labels:
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    # The loss is convex in the inverse temperature, so bisect for the gradient's single root.
    low, high = 1e-3, 1e3
    for _ in range(40):
        mid = (low * high) ** 0.5
        gradient = ((np.exp(log_softmax(logits / mid)) - targets) * logits).sum()
        low, high = (mid, high) if gradient > 0 else (low, mid)
    return high
