"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from quarry.llm.components import connected_components
from quarry.llm.simhash import fingerprint, near_duplicates, near_groups


def plain_fingerprint(text, k=4):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    runs = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(points, max_bits):
    least = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= max_bits and least[b] < least[a]:
                    least[a] = least[b]
                    changed = True
    return least


def test_fingerprint_matches_plain_version():
    rng = random.Random(1)
    texts = [None, "", " \n\t", "One", "one TWO\x0bthree", "Ä b c d É", "a\x1cb c"] + [
        " ".join(rng.choice(["the", "Of", "x\ny", "ß", "Q"]) for _ in range(rng.randint(1, 60))) for _ in range(40)]
    for t in texts:
        assert fingerprint(None if t is None else t.encode()) == plain_fingerprint(t)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 5])
def test_groups_match_comparison_of_all_pairs(spark, max_bits):
    rng = random.Random(max_bits)
    points = set()
    for _ in range(12):
        p = rng.getrandbits(64)
        points.add(p)
        for _ in range(12):  # a chain of neighbours at the limit or just beyond it
            p ^= sum(1 << b for b in rng.sample(range(64), rng.randint(max(1, max_bits - 1), max_bits + 2)))
            points.add(p)
    signed = {p - (1 << 64) if p >> 63 else p for p in points}
    rows = near_groups(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), max_bits).collect()
    want = groups_by_hand([p % (1 << 64) for p in signed], max_bits)
    assert len(rows) == len(signed)
    pairs = {(r.label, want[r.fingerprint % (1 << 64)]) for r in rows}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs})


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(5, text, 0), (3, text + " end", 1), (None, text, 2), (3, text + " end", 1), (9, None, 3), (8, " ", 4),
            (7, "alone in the world", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = sorted(((r.doc_id, r.component_id) for r in near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (None, 3), (3, 3), (9, 8), (8, 8), (7, 7)], key=str)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(None, 3), (5, 5)]
    got = {r.node: r.label for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]}
