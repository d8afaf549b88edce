"""Tests for connected components, and for near-duplicate detection against brute force."""

from itertools import combinations
from random import Random

import pytest

from tests.rows import collect_sorted, make_merchant_record
from tillstar.operators.graph import connected_components
from tillstar.operators.similarity import find_similar_pairs
from tillstar.queries.merchants import merchant_near_duplicates
from tillstar.sources.scratch import create_small_df, stage


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def find_close_pairs(texts, max_distance=2):
    pairs = combinations(sorted(texts), 2)
    scored_pairs = ((a, b, edit_distance(texts[a], texts[b])) for a, b in pairs)
    return [pair for pair in scored_pairs if pair[2] <= max_distance]


def add_typos(rng, text, alphabet):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize(
    "threshold", ["-1", "10m"], ids=["by shuffles", "by broadcasts"]
)
def test_connected_components_handles_long_chains_and_stars(
    spark, as_if_large, configure, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    chain = [(node_id, node_id + 1) for node_id in range(300)]
    star = [(1000, node_id) for node_id in range(1001, 1200)]
    edges_df = create_small_df(
        spark, [*chain, *star, (2000, 2001), (2001, 2000)], "a int, b int"
    )
    nodes_by_component = {}
    for node, component in collect_sorted(
        connected_components(edges_df), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        [*range(301)],
        [*range(1000, 1200)],
        [2000, 2001],
    ]


@pytest.mark.parametrize(("edits", "small_side"), [(2, 1000), (2, 3), (1, 3)])
def test_find_similar_pairs_matches_brute_force_regardless_of_bucket_splits(
    spark, monkeypatch, edits, small_side
):
    monkeypatch.setattr("tillstar.operators.similarity.PIECE_TEXTS", 8)
    rng = Random(edits)
    base_texts = ["", "ab", "abababab", "aaaaaaaaaaaa", "shop on main"]
    texts = {
        add_typos(rng, base_text, "ab\U0001f33f")
        for base_text in base_texts
        for _ in range(50)
    }
    texts = dict(enumerate(sorted(texts)))
    pairs_df = find_similar_pairs(
        stage(create_small_df(spark, texts.items(), "id int, text string")),
        edits,
        small_side,
    )
    assert collect_sorted(pairs_df, "id_a", "id_b", "distance") == find_close_pairs(
        texts, edits
    )


def test_near_duplicates_use_latest_label_per_merchant(spark, export_of):
    rng = Random(9)
    address = "12 Harbour Street, Port"
    names = {f"m{n}": add_typos(rng, "Corner Café", "xyÉ") for n in range(60)}
    records = [
        make_merchant_record(merchant, 5, name, address)
        for merchant, name in names.items()
    ]
    ignored_records = [
        make_merchant_record("m1", 4, "An Older Name", address),
        make_merchant_record("m2", 6, None, address),
        make_merchant_record("m3", None, "Undated", address),
        make_merchant_record(None, 5, "Corner Café", address),
        *(make_merchant_record(f"short{n}", 5, "A", "1 Road") for n in range(2)),
    ]
    uppercase_record = make_merchant_record("loud", 5, "CORNER CAFé", address.upper())
    export = export_of(
        merchants=[*records, *records[:5], *ignored_records, uppercase_record]
    )
    labels = {merchant: name.replace("C", "c") for merchant, name in names.items()}
    labels["loud"] = "corner café"
    expected = find_close_pairs(
        {merchant: f"{name}|{address}" for merchant, name in labels.items()}
    )
    pairs_df = merchant_near_duplicates(spark, export.folder)
    assert collect_sorted(pairs_df, "merchant_a", "merchant_b", "distance") == expected
