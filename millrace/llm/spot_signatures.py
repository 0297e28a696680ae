"""SpotSigs fingerprints (Theobald et al. 2008), using only built-in DataFrame functions.

A spot signature is a stop word (the anchor) followed by a short chain of content words. Anchors
are frequent in prose but rare in menus, tables and captions, so the signatures capture a page's
main content rather than its boilerplate.

A word is a lower-cased run of letters, marks and digits. In a long run of non-anchor words, or in a
text with no anchors, every word starts a chain, so a table keeps its signatures even if it contains
an occasional anchor. A text with no words gets a single signature, the hash of the full text.
Signature sets are therefore never empty, and null text is treated as an empty string.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    floor,
    get,
    isnotnull,
    least,
    lit,
    log,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.functions.arrays import let
from millrace.llm.cluster import checkpoint
from millrace.llm.corpus import Corpus, valid_text
from millrace.llm.set_links import (
    PrefixIndex,
    JaccardThreshold,
    prefix_postings,
    collapse_equivalent_sets,
)
from millrace.operators.joins import lookup_join
from millrace.operators.skew import plan_hot_key_splits

# The most common articles, conjunctions, prepositions and auxiliary verbs in four languages.
_FUNCTION_WORDS = {
    "English": "a an and are as be by for has have in is it of on that the this to was were with",
    "French": "au dans de des du en est et la le les pour que qui sont sur un une",
    "German": "das dem den der die ein eine für hat ist mit sich sind und von war zu",
    "Spanish": "con de del el en es la las los para por que se son un una y",
}
COMMON_WORDS = tuple(
    sorted({w for words in _FUNCTION_WORDS.values() for w in words.split()})
)

_WORD_SEPARATOR = r"[^\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpotSigs:
    """Chains every ``distance``-th content word after each anchor, up to ``chain_length`` words.

    In a run of ``long_run`` or more consecutive non-anchor words, every word also starts a chain.
    """

    anchors: tuple[str, ...] = COMMON_WORDS
    distance: int = 1
    chain_length: int = 2
    long_run: int = 20

    def __post_init__(self):
        if self.long_run < 1:
            raise ValueError("a long run must hold at least one word")

    def signatures(self, text: Column | str) -> Column:
        """Return the distinct signatures of a text as 64-bit hashes in ascending order."""
        hashes = let(
            _words(text), lambda words: when(F.size(words) > 0, self._spots(words))
        )
        fallback = array(xxhash64(valid_text(text)))
        return sort_array(array_distinct(coalesce(hashes, fallback)))

    def _spots(self, words: Column) -> Column:
        anchor_positions = transform(
            words, lambda word, pos: when(word.isin(*self.anchors), pos)
        )
        content_words = F.filter(words, lambda word: ~word.isin(*self.anchors))
        parsed_text = struct(
            array_compact(anchor_positions).alias("places"),
            content_words.alias("content"),
        )

        def build_chains(parsed: Column) -> Column:
            def hash_chain(first_word: Column, content_offset: Column) -> Column:
                steps = (n * self.distance - 1 for n in range(1, self.chain_length + 1))
                return xxhash64(
                    first_word,
                    *(get(parsed["content"], content_offset + step) for step in steps)
                )

            # Anchor i is preceded by i other anchors, and therefore by pos - i content words.
            anchored = transform(
                parsed["places"], lambda pos, i: hash_chain(words[pos], pos - i)
            )

            def hash_unanchored_run(stop: Column, i: Column) -> Column:
                start = coalesce(get(parsed["places"], i - 1) + 1, lit(0))
                is_long = stop - start >= least(lit(self.long_run), F.size(words))
                positions = sequence(start, stop - 1)
                return when(
                    is_long,
                    transform(
                        positions, lambda pos: hash_chain(words[pos], pos + 1 - i)
                    ),
                )

            hashes_by_run = transform(
                array_append(parsed["places"], F.size(words)), hash_unanchored_run
            )
            return concat(anchored, flatten(array_compact(hashes_by_run)))

        return let(parsed_text, build_chains)


def fingerprint(signatures: Column | str) -> Column:
    """Format a signature set as a space-separated string of hexadecimal values."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def jaccard_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two signature sets."""
    total_size = F.size(left) + F.size(right)
    return let(
        F.size(array_intersect(left, right)),
        lambda overlap: overlap / (total_size - overlap),
    )


def most_common_words(docs: DataFrame, count: int = 64) -> tuple[str, ...]:
    """Return the words with the highest document frequency, to use as anchors in other languages."""
    words = docs.select(explode(array_distinct(_words("text"))).alias("word"))
    ranked = words.groupBy("word").count().orderBy(desc("count"), "word")
    return tuple(row.word for row in ranked.take(count))


def compute_signatures(docs: DataFrame, extractor: SpotSigs = SpotSigs()) -> DataFrame:
    """Compute ``signatures`` per ``doc_id``, dropping null ids and merging rows with the same id."""
    texts = Corpus.of(docs).texts
    return checkpoint(
        texts.select("doc_id", extractor.signatures("text").alias("signatures"))
    )


def cluster_by_signatures(
    doc_signatures: DataFrame, threshold: float = 0.75
) -> DataFrame:
    """Add ``cluster_id``: the smallest id reachable through pairs with similarity >= ``threshold``.

    ``doc_signatures`` has one row per ``doc_id`` with its ``signatures``. It is read several times,
    so it should be persisted. Matching is exact. Sets are partitioned by length, and each is
    compared only with sets in the same or next partition that share one of its rarest signatures
    and have enough remaining signatures to reach the threshold.
    """
    min_similarity = JaccardThreshold(threshold)
    sets, duplicate_links = collapse_equivalent_sets(
        _build_ranked_sets(doc_signatures, min_similarity), min_similarity
    )
    members = sets.select("doc_id", col("doc_id").alias("group"))
    postings = checkpoint(
        _partition_by_length(prefix_postings(sets, min_similarity), threshold)
    )
    components = PrefixIndex(sets, members, postings, min_similarity).components(
        duplicate_links
    )
    return components.label(doc_signatures.drop("cluster_id"), into="cluster_id")


def _build_ranked_sets(
    doc_signatures: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Sort each set's shared signatures rarest first, dropping sets that share too few to match."""
    size = F.size("signatures").cast("long").alias("size")
    df = doc_signatures.select("doc_id", size, "signatures")
    df = df.select("doc_id", "size", explode("signatures").alias("signature"))
    shared_signatures = _with_signature_counts(
        df.filter(isnotnull("signature"))
    ).filter(col("count") > 1)
    by_frequency = sort_array(collect_list(struct("count", "signature")))["signature"]
    sets = shared_signatures.groupBy("doc_id", "size").agg(by_frequency.alias("shared"))
    return checkpoint(
        sets.filter(threshold.reachable(F.size("shared").cast("long"), col("size")))
    )


def _with_signature_counts(df: DataFrame) -> DataFrame:
    """Add the ``count`` of rows with the same signature, shuffling each row only once.

    A window would send all rows of a hot signature to one task, so those are counted separately.
    """
    split_plan = plan_hot_key_splits(df, ["signature"])
    hot_hashes = (
        split_plan["_key_hash"].unique().to_pylist() if split_plan.num_rows else []
    )
    is_hot = xxhash64("signature").isin(hot_hashes)
    hot_rows = df.filter(is_hot)
    cold_rows = df.filter(~is_hot)
    hot_counts = checkpoint(hot_rows.groupBy("signature").count())
    cold_with_counts = cold_rows.withColumn(
        "count", F.count("*").over(Window.partitionBy("signature"))
    )
    return cold_with_counts.unionByName(
        lookup_join(hot_rows, hot_counts, ["signature"], ["doc_id"], "inner")
    )


def _partition_by_length(postings: DataFrame, threshold: float) -> DataFrame:
    """Re-key postings so that each length partition has its own inverted lists.

    Partition bounds grow by a factor slightly above ``1 / threshold``, so any shorter match for a
    set is in the same or previous partition. Each set is indexed in its own and probes both.
    """
    partition = floor(log("size") / (1e-6 - math.log(threshold)))
    replicated = postings.withColumn("back", explode(array(lit(0), lit(1))))
    new_columns = {
        "key": xxhash64(partition - col("back"), "key"),
        "indexed": col("indexed") & (col("back") == 0),
    }
    return replicated.withColumns(new_columns).drop("back")


def _words(text: Column | str) -> Column:
    return array_remove(split(lower(valid_text(text)), _WORD_SEPARATOR), "")
