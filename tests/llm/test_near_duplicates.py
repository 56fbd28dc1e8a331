"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from flightlens.llm import near_duplicates as module
from flightlens.llm.components import connected_components
from flightlens.llm.near_duplicates import near_duplicates

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows: list[tuple], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {row[0]: shingles(row[1], size) for row in rows}
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def invented_rows() -> list[tuple]:
    draw = random.Random(4)
    words = [f"W{i}é" for i in range(400)]
    rows = [(i, t, "x") for i, t in enumerate([None, "", " \n\t", "one", "ONE", "one two", "one\x0btwo", "a b c", "a b c"])]
    for base in range(12):
        text = [draw.choice(words) for _ in range(60 + 40 * base)]
        for copy in range(9):
            own = list(text)
            for _ in range(copy * (base + 1) // 2):
                own[draw.randrange(len(own))] = draw.choice(words)
            rows.append((100 + base * 20 + copy, " ".join(own), None))
    return rows


@pytest.mark.parametrize("size, percent, limits", [(3, 85, None), (5, 80, None), (3, 85, (3, 500))])
def test_same_groups_as_all_pairs(spark, monkeypatch, size, percent, limits):
    if limits:  # small limits cut lists and families into blocks
        monkeypatch.setattr(module, "LIST_LIMIT", limits[0])
        monkeypatch.setattr(module, "FAMILY_LIMIT", limits[1])
    rows = invented_rows()
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(rows, size, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_empty_table_repeated_rows_and_missing_ids(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).isEmpty()
    rows = [(7, "a b c d e f", None), (7, "a b c d e f", None), (7, "other words", None), (None, "a b", None),
            (9, "other words", None)]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(7, 7)] * 3 + [(9, 7)]


def test_components_of_long_chains(spark):
    order = np.random.default_rng(1).permutation(200).tolist()
    links = [(a, b) for a, b in zip(order[:-1], order[1:])] + [(500, 501), (501, None), (3, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 0 for i in order}, 500: 500, 501: 500}
