"""Helpers for building small test corpora. All texts are synthetic, including the garbled ones."""

import random
import re
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\t\r\n\x0b\x0c",
        "12 34",
        "!!!",
        "a",
        "A",
        "a b c",
        "a b b c",
        "x\x00y",
    ],
    *["日本語のテキスト", "É é İ ß 😀   z", "  two  spaces \n\n and it's\u0085 over  "],
    *["ab" * 300, "same " * 120, "<|endoftext|> <s> ▁marked"],
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    "score",
    "label",
    "bucket",
    "size",
    "group",
    "component_id",
    "count",
    "a.b",
]


class TextGenerator:
    """Generates random texts from a seed, with Zipf-distributed word frequencies."""

    def __init__(self, seed: int = 0, syllables: str = "ta ri mo ke lu sa no pi"):
        self.random = random.Random(seed)
        parts = syllables.split()
        self.words = [
            "".join(self.random.choices(parts, k=1 + n % 4)) for n in range(600)
        ]

    def text(self, n_words: int) -> str:
        weights = [1 / rank for rank in range(1, len(self.words) + 1)]
        return " ".join(self.random.choices(self.words, weights, k=n_words))

    def edited(self, text: str, n_edits: int) -> str:
        """Return the text with ``n_edits`` random word substitutions, deletions or insertions."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            new_word = f"new{self.random.randrange(10**9)}"
            words[pos : pos + 1] = self.random.choice(
                [[new_word], [], [words[pos], new_word]]
            )
        return " ".join(words)

    def families(self, n_clusters: int) -> list[str]:
        """Return shuffled texts from near-duplicate clusters, each grown by editing its earlier texts."""
        texts = []
        for _ in range(n_clusters):
            cluster = [self.text(self.random.randint(40, 120))]
            for _ in range(self.random.randrange(12)):
                n_edits = self.random.choice([0, 1, 1, 2, 3, 6])
                cluster.append(self.edited(self.random.choice(cluster), n_edits))
            texts += cluster
        self.random.shuffle(texts)
        return texts


def unique_words(prefix: str, count: int) -> str:
    """Return a text of distinct words, prefixed to avoid overlap with other texts."""
    return " ".join(f"{prefix}{i}" for i in range(count))


def assign_ids(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Key the texts by ascending, non-contiguous ids that include negative and very large values."""
    return {(i - 5) * 2**33 + i: text for i, text in enumerate(texts)}


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    pairs = list(texts.items() if isinstance(texts, Mapping) else texts)
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": text} for doc_id, text in pairs], schema
    )
    return spark.createDataFrame(table).repartition(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("theirs")))


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def word_ngrams(words: list, n: int) -> list[tuple]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def brute_force_jaccard_pairs(
    sets: Mapping[int, set], threshold_pct: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in sets
        for b in sets
        if a < b
        and sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(sets[a] | sets[b])
    }


def reference_connected_components(
    ids: Iterable[int], edges: set[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in ids}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
