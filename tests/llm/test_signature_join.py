"""The signature join against all pairs; all texts are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from scorewright.llm import signature_join
from scorewright.llm.signature_join import SignatureIndex, linked_documents

DOCS = "doc_id long, text string, component_id string, n int"


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def components(rows):
    """Smallest reachable doc_id of each row, by comparing all pairs."""
    sets, found = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b):
                found = [found[j] if f == found[i] else f for f in found]
    ids = {}
    for f, (doc_id, _) in zip(found, rows):
        ids[f] = min((x for x in (ids.get(f), doc_id) if x is not None), default=None)
    return [ids[f] for f in found]


@pytest.mark.parametrize("block", [5, 512])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(signature_join, "BLOCK_SETS", block)
    draw = np.random.default_rng(1)
    rows = []
    for family in range(12):
        base = [f"w{k}" for k in draw.integers(0, 900, 120)]
        for copy in range(2 + 3 * family):
            changed = list(base)
            for at in draw.integers(0, 120, draw.integers(0, 6)):
                changed[at] = f"x{copy}"
            rows.append((1000 - len(rows), " ".join(changed)))
    rows += [(2000, "two words"), (2001, "Two  WORDS\n"), (2002, "two"), (2003, "É a b c"), (2004, "é a b c"), (2005, None), (2006, ""), (2007, " \n"),
             (None, "two words"), (None, "no id"), (None, "no id"), (2008, " ".join(f"v{k}" for k in range(50_000))), (2008, rows[0][1]), rows[3], rows[3]]
    found = linked_documents(spark.createDataFrame([(*r, "own", 1) for r in rows], DOCS).repartition(3)).collect()
    expected = [(str(i), len(shingles(t)), str(c), i == c) for (i, t), c in zip(rows, components(rows))]
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"]), r["kept"]) for r in found) == sorted(expected)


def test_signatures_within_the_distance_share_a_key():
    index, draw = SignatureIndex(0.85, 0.999), np.random.default_rng(3)
    for _ in range(300):
        one = draw.integers(0, 2**16, 64)
        other = one.copy()
        other[draw.choice(64, index.distance, replace=False)] += 1
        keys = index.keys(np.array([one, other % 2**16]))
        assert (keys[0] == keys[1]).any()


def test_an_empty_table_gives_no_rows(spark):
    assert linked_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_that_meet_often_are_connected_once(spark):
    index, draw = SignatureIndex(0.85, 0.999), np.random.default_rng(4)
    copies = np.tile(draw.integers(0, 2**16, 64), (400, 1))
    copies[np.arange(400), draw.integers(0, 64, 400)] = draw.integers(0, 2**16, 400)
    classes = spark.createDataFrame([(i, bytearray(c.astype("<u2").tobytes())) for i, c in enumerate(copies)], "node long, signature binary")
    edges = signature_join._near_signatures(classes, index)
    assert {r.component for r in signature_join.connected_components(edges).collect()} == {0}
    assert edges.count() < 2 * 400
