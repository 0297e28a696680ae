"""Exact Jaccard similarity join using prefix filtering (Xiao et al. 2008), without Python UDFs.

A *ranked set* is a row of ``doc_id``, ``size`` and ``shared``: the elements that also occur in
another set, in ascending order of corpus frequency. Elements unique to one set would sort first
and can never match, so they only count towards ``size``.

Sets with the same prefix and size may form a *group*, identified by one member's id. A *posting* is
a row of ``key`` (a prefix element), the ``previous`` element, ``group``, ``size``, ``rest`` (the
number of elements from the key onwards) and ``indexed``. Two similar sets always have matching
postings: the keys are equal, the smaller set's posting is indexed, and both have enough remaining
elements to reach the threshold.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    posexplode_outer,
    struct,
    xxhash64,
)

from millrace.llm.cluster import checkpoint
from millrace.llm.components import Components
from millrace.operators.joins import SideTable, lookup_join
from millrace.operators.keyed import first_per_key

# A key is hot if a single component has more than this many postings for it.
_CROWD = 32
# Comparing two sets costs about as much as joining this many ordinary rows.
_PAIR_WEIGHT = 100


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity. Checks use only integer arithmetic, on columns or arrays."""

    value: float

    def __post_init__(self):
        if not 0 < self.value <= 1:
            raise ValueError("a similarity threshold must be above 0 and at most 1")

    def met(self, overlap, size, other_size):
        """Return whether sets with the given sizes and overlap meet the threshold."""
        ratio = Fraction(self.value).limit_denominator(10**6)
        return (
            overlap * ratio.denominator
            >= (size + other_size - overlap) * ratio.numerator
        )

    def reachable(self, overlap, size):
        """Return whether a set with at most this overlap could meet the threshold with any set."""
        return self.met(overlap, size, overlap)


def group_by_elements(sets: DataFrame, elements: Column) -> DataFrame:
    """Assign each ``doc_id`` a ``group``: the smallest id with the same size and ``elements``."""
    digest = struct(xxhash64("size", elements), xxhash64(elements, "size"))
    digests = checkpoint(sets.select("doc_id", digest.alias("digest")))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("group"), F.count("*").alias("n")
    )
    assignments = SideTable.of(groups.filter("n > 1").drop("n"), ["digest"]).join(
        digests, ["doc_id"]
    )
    return checkpoint(
        assignments.select("doc_id", coalesce("group", "doc_id").alias("group"))
    )


def collapse_equivalent_sets(
    sets: DataFrame, threshold: JaccardThreshold
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate similar, equal-sized sets that differ only in their unique elements.

    Such sets, including exact duplicates, match exactly the same other sets. Returns the
    deduplicated sets and the links from each representative to its removed duplicates.
    """
    eligible = sets.filter(
        threshold.met(F.size("shared").cast("long"), col("size"), col("size"))
    )
    links = _links_to_heads(group_by_elements(eligible, col("shared")))
    duplicates = SideTable.of(links.select(col("right_id").alias("doc_id")), ["doc_id"])
    return duplicates.join(sets, ["size"], "anti"), links


def prefix(threshold: JaccardThreshold) -> Column:
    """Return the leading shared elements, of which any similar set must contain at least one."""
    n_shared = F.size("shared").cast("long")
    return F.filter(
        "shared", lambda _, i: threshold.reachable(n_shared - i, col("size"))
    )


def prefix_postings(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Build prefix postings, marking as ``indexed`` those that can match an equal or larger set."""
    n_shared = F.size("shared").cast("long").alias("total")
    prefixes = sets.select(
        "doc_id", "size", n_shared, prefix(threshold).alias("prefix")
    )
    n_remaining = col("total") - col("place")
    return prefixes.select(
        "*", posexplode_outer("prefix").alias("place", "key")
    ).select(
        "key",
        get("prefix", col("place") - 1).alias("previous"),
        col("doc_id").alias("group"),
        "size",
        n_remaining.alias("rest"),
        threshold.met(n_remaining, col("size"), col("size")).alias("indexed"),
    )


@dataclass(frozen=True)
class PrefixIndex:
    """An inverted index: ranked sets, the ``group`` of each ``doc_id``, and the groups' postings."""

    sets: DataFrame
    members: DataFrame
    postings: DataFrame
    threshold: JaccardThreshold

    def pairs(self) -> DataFrame:
        """Return all similar pairs with their ``similarity``, where ``left_id < right_id``."""
        group_pairs = self._all_meetings(self.postings, self.postings, ["key"])
        self_pairs = self.members.select(
            "group", col("group").alias("other")
        ).distinct()
        return self._verified(
            self._expanded(group_pairs.union(self_pairs), self.members)
        )

    def components(self, known_links: DataFrame) -> Components:
        """Find connected components over :meth:`pairs` and known links, without listing all pairs.

        First, each set is compared with its group's representative, and each representative with
        one pivot per key. This connects a cluster of near-duplicates in linear time. Sets outside a
        hot key's largest component are retried against new pivots as long as each round at least
        halves their number. Finally, all remaining cross-component candidates are compared.
        """
        candidates = self._pivot_pairs().union(_links_to_heads(self.members))
        links = self._verified(candidates).drop("similarity").union(known_links)
        components = Components.unlinked(self.sets.sparkSession).merged(links)
        n_unmatched = math.inf
        postings = self._parted_postings(components)
        for attempt in count():
            unresolved = _contested(postings)
            unmatched = unresolved.filter(~col("largest") & (col("crowd") > _CROWD))
            prev_n_unmatched = n_unmatched
            n_unmatched = unmatched.count()
            if not 0 < n_unmatched <= prev_n_unmatched / 2:
                break
            pivots = _select_pivots(
                unresolved.filter("largest"), xxhash64("key", "group", lit(attempt))
            )
            matches = self._meetings(unmatched, pivots, ["key"])
            pairs = matches.select("member", "other.member").toDF("left_id", "right_id")
            components = components.merged(self._verified(pairs))
            # Components only grow, so a key confined to one component never needs rechecking.
            remaining = unresolved.withColumn("group", col("group.group")).select(
                postings.columns
            )
            postings = components.label(remaining.drop("component_id"), of="member")
        return components.merged(
            self._verified(self._pairs_across(unresolved, components))
        )

    def _pivot_pairs(self) -> DataFrame:
        # The set with the fewest rarer elements tends to be the original that the others derive from.
        pivots = _select_pivots(self.postings, col("size") - col("rest"))
        matches = self._meetings(self.postings, pivots, ["key"])
        return matches.select("group", "other.group").toDF("left_id", "right_id")

    def _parted_postings(self, components: Components) -> DataFrame:
        """Replicate postings per ``component_id`` in their group, with a representative ``member``."""
        subgroups = components.label(self.members).groupBy("group", "component_id")
        subgroups = SideTable.of(
            subgroups.agg(F.min("doc_id").alias("member")), ["group"]
        )
        return subgroups.join(self.postings, ["key"], "inner")

    def _pairs_across(self, unresolved: DataFrame, components: Components) -> DataFrame:
        """Return all candidate pairs whose sets are in different components."""
        # Joining on "largest" avoids ever generating pairs within a key's largest component.
        probe_flags = explode(array_distinct(array(lit(False), ~col("largest"))))
        probes = unresolved.withColumn("largest", probe_flags)
        group_pairs = self._all_meetings(probes, unresolved, ["key", "largest"])
        cross_pairs = group_pairs.filter(
            col("group.component_id") != col("other.component_id")
        )
        members = components.label(self.members)
        return self._expanded(
            cross_pairs, members.withColumn("group", struct("group", "component_id"))
        )

    def _all_meetings(
        self, probes: DataFrame, targets: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Return distinct pairs of a ``group`` and a smaller ``other`` group with matching postings."""
        matches = self._meetings(probes, targets.filter("indexed"), keys)
        is_larger = struct("size", "group") > struct("other.size", "other.group")
        # Postings with the same previous element have already matched on that element.
        already_matched = coalesce(col("previous") == col("other.previous"), lit(False))
        new_matches = matches.filter(is_larger & ~already_matched)
        return new_matches.select("group", col("other.group").alias("other")).distinct()

    def _meetings(
        self, probes: DataFrame, targets: DataFrame, keys: list[str]
    ) -> DataFrame:
        """Join each probe to every ``other`` posting that passes the length and positional filters."""
        targets = targets.select(
            *keys, struct(*targets.drop(*keys).columns).alias("other")
        )
        joined = lookup_join(probes, targets, keys, ["group"], "inner")
        max_overlap = least("rest", "other.rest")
        return joined.filter(
            self.threshold.met(max_overlap, col("size"), col("other.size"))
        )

    def _expanded(self, groups: DataFrame, members: DataFrame) -> DataFrame:
        members = members.select("doc_id", "group")
        pairs = lookup_join(
            checkpoint(groups), members.toDF("left_id", "group"), ["group"], ["other"]
        )
        pairs = lookup_join(
            pairs, members.toDF("right_id", "other"), ["other"], ["left_id"]
        )
        return pairs.select("left_id", "right_id")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        ordered_ids = least("left_id", "right_id"), greatest("left_id", "right_id")
        pairs = (
            candidates.select(*ordered_ids)
            .toDF("left_id", "right_id")
            .filter("left_id < right_id")
        )
        pairs = checkpoint(pairs.distinct())
        candidate_ids = pairs.select(
            explode(array("left_id", "right_id")).alias("doc_id")
        ).distinct()
        sets = SideTable.of(candidate_ids, ["doc_id"]).join(self.sets, ["size"], "semi")
        sets = sets.select("doc_id", struct("size", "shared"))
        for side in ("left", "right"):
            join_key = f"{side}_id"
            salt_columns = ["left_id", "right_id"]
            pairs = lookup_join(
                pairs,
                sets.toDF(join_key, side),
                [join_key],
                salt_columns,
                row_weight=_PAIR_WEIGHT,
            )

        overlap = F.size(array_intersect("left.shared", "right.shared")).cast("long")
        size = col("left.size")
        other_size = col("right.size")
        return pairs.filter(self.threshold.met(overlap, size, other_size)).select(
            "left_id",
            "right_id",
            (overlap / (size + other_size - overlap)).alias("similarity"),
        )


def _contested(postings: DataFrame) -> DataFrame:
    """Return postings whose key spans multiple components, adding the component id to ``group``.

    ``largest`` flags postings in the key's largest component, and ``crowd`` is that component's
    posting count for the key.
    """
    posting_counts = postings.groupBy("key", "component_id").count()
    largest_component = F.max(struct("count", "component_id")).alias("top")
    key_stats = posting_counts.groupBy("key").agg(
        largest_component, F.count("*").alias("n")
    )
    key_stats = SideTable.of(key_stats.filter("n > 1").drop("n"), ["key"])
    new_columns = {
        "group": struct("group", "component_id"),
        "largest": col("component_id") == col("top.component_id"),
        "crowd": col("top.count"),
    }
    return checkpoint(
        key_stats.join(postings, ["group"], "inner")
        .withColumns(new_columns)
        .drop("top")
    )


def _select_pivots(postings: DataFrame, sort_key: Column) -> DataFrame:
    """Return the indexed posting with the lowest ``sort_key`` for each key."""
    eligible = postings.filter("indexed").withColumn("preference", sort_key)
    return first_per_key(eligible, ["key"], ["preference", "group"])


def _links_to_heads(members: DataFrame) -> DataFrame:
    other_members = members.filter(col("doc_id") != col("group"))
    return other_members.select(
        col("group").alias("left_id"), col("doc_id").alias("right_id")
    )
