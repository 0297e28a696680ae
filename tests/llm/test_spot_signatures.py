"""Tests for SpotSigs against a reference implementation, and its matcher against brute force."""

import re
from itertools import groupby

import pytest
import regex
from pyspark.sql.functions import size

from millrace.llm.set_links import JaccardThreshold
from millrace.llm.spot_signatures import (
    SpotSigs,
    _build_ranked_sets,
    most_common_words,
    fingerprint,
    jaccard_similarity,
    cluster_by_signatures,
    compute_signatures,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assign_ids,
    documents,
    brute_force_jaccard_pairs,
    reference_connected_components,
    unique_words,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, rows

ANCHORS = tuple(TextGenerator().words[:4])
SIGNATURES_SCHEMA = "doc_id long, signatures array<long>"


def reference_signatures(text, spots):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    chain_starts = []
    for is_anchor, run in groupby(
        range(len(words)), lambda pos: words[pos] in spots.anchors
    ):
        run = list(run)
        if is_anchor or len(run) >= spots.long_run or len(run) == len(words):
            chain_starts += run

    def build_chain(pos):
        content_words = [word for word in words[pos + 1 :] if word not in spots.anchors]
        return (
            words[pos],
            *content_words[spots.distance - 1 :: spots.distance][: spots.chain_length],
        )

    return set(map(build_chain, chain_starts)) or {text or ""}


@pytest.mark.parametrize("spots", [SpotSigs(ANCHORS), SpotSigs(ANCHORS, 2, 3)])
def test_jaccard_similarity_matches_reference_signatures(spark, spots):
    generator = TextGenerator()
    pairs = [
        (text, generator.edited(text, n % 9))
        for n, text in enumerate(generator.families(5))
    ]
    pairs += zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:], strict=False)
    df = frame(
        spark, "n int, a string, b string", *((n, *p) for n, p in enumerate(pairs))
    )
    signatures_a = spots.signatures("a")
    signatures_b = spots.signatures("b")
    reference_sets = [
        (reference_signatures(a, spots), reference_signatures(b, spots))
        for a, b in pairs
    ]
    assert rows(
        df.select(
            "n", size(signatures_a), jaccard_similarity(signatures_a, signatures_b)
        )
    ) == [
        (n, len(a), len(a & b) / len(a | b)) for n, (a, b) in enumerate(reference_sets)
    ]


def test_fingerprint_ignores_case_punctuation_and_boilerplate_without_anchors(spark):
    article = "The miller opened the sluice gate, and a heron left its post"
    texts = [
        article,
        f"Home | News | Login {article.upper()} | Contact",
        article.replace("heron", "cat"),
    ]
    docs = documents(spark, assign_ids(texts))
    fingerprints = docs.select("doc_id", fingerprint(SpotSigs().signatures("text")))
    original, with_boilerplate, edited = (value for _, value in rows(fingerprints))
    assert original == with_boilerplate != edited


def test_single_anchor_does_not_collapse_tabular_text_to_one_signature(spark):
    table_text = unique_words("cell", 100)
    other_text = unique_words("entry", 100)
    pairs = [
        (0, f"{table_text} the grand total", table_text),
        (1, f"{table_text} the end", f"{other_text} the end"),
    ]
    a, b = map(SpotSigs().signatures, "ab")
    df = frame(spark, "n int, a string, b string", *pairs)
    assert rows(df.select("n", size(a), jaccard_similarity(a, b))) == [
        (0, 101, 98 / 103),
        (1, 101, 1 / 201),
    ]


def test_clusters_match_brute_force_without_python_udfs(either_plan, written_plans):
    texts = assign_ids([*TextGenerator().families(25), *EDGE_CASE_TEXTS * 2])
    spots = SpotSigs(ANCHORS)
    docs = documents(either_plan, [*texts.items(), *texts.items(), (None, "no id")])
    clusters = cluster_by_signatures(
        with_conflicting_columns(compute_signatures(docs, spots))
    )
    reference_sets = {
        doc_id: reference_signatures(text, spots) for doc_id, text in texts.items()
    }
    expected = reference_connected_components(
        reference_sets, brute_force_jaccard_pairs(reference_sets, 75)
    )
    assert rows(clusters, "doc_id", "cluster_id") == list(expected.items())
    plans = "".join([*written_plans, physical_plan(clusters)])
    assert re.findall("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plans) == []


def test_ranking_shuffles_by_signature_only_once(spark, written_plans):
    _build_ranked_sets(
        frame(spark, SIGNATURES_SCHEMA, (1, [5, 6]), (2, [5, 6])),
        JaccardThreshold(0.75),
    )
    plans = "".join(written_plans)
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plans) == [
        "doc_id",
        "signature",
    ]
    assert "Join" not in plans


def test_ranking_orders_hot_and_rare_signatures_consistently_and_skips_nulls(
    either_plan,
):
    skewed_rows = [(n, [0, 100 + n // 4, 200 + n // 2, 300 + n]) for n in range(40)]
    edge_case_rows = [
        (50, None),
        (51, []),
        (52, [None]),
        (53, [None]),
        (54, [7]),
        (54, [7]),
        (55, [0, 8]),
    ]
    ranked = _build_ranked_sets(
        frame(either_plan, SIGNATURES_SCHEMA, *skewed_rows, *edge_case_rows),
        JaccardThreshold(0.75),
    )
    expected = [(n, 4, [200 + n // 2, 100 + n // 4, 0]) for n in range(40)]
    assert sorted(map(tuple, ranked.collect())) == [*expected, (54, 1, [7, 7])]


def test_anchors_can_be_learned_from_a_corpus(spark):
    docs = documents(spark, assign_ids(["ja ja ja ja on", "on se", "Se, on!", None]))
    assert most_common_words(docs, 2) == ("on", "se")
