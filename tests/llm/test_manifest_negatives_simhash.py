"""Merkle manifest, hard negatives and SimHash groups against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlens.llm import hard_negatives, merkle_manifest, simhash
from tests.llm.test_corpus import tokens, words


# --- SimHash -------------------------------------------------------------------------------

def fingerprint(text):
    found = tokens(text)
    shingles = [" ".join(found[i:i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_by_links(values, near):
    group = {i: i for i in values}
    while True:
        before = dict(group)
        for a in values:
            for b in values:
                if near(values[a], values[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_simhash_groups_match_all_pairs(spark):
    base = words(1, 400)
    texts = [None, "", " \n", "one", "One\t", "one two", "é漢字 🙂 x Z", " ".join(base), " ".join(base).upper(), " ".join(base[:-1]),
             " ".join(base + ["more"]), " ".join(words(2, 90_000)), "x" * 300_000, *(" ".join(words(s, 30)) for s in range(3, 20))]
    docs = spark.createDataFrame([(i * 3, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i * 3: fingerprint(t) for i, t in enumerate(texts)}
    groups = groups_by_links(prints, lambda a, b: (a ^ b).bit_count() <= 2)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert found == {i: (f"{prints[i]:016x}", groups[i]) for i in prints}
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_simhash_of_repeated_rows_and_rows_without_id(spark):
    rows = [(5, "a b c d"), (5, "a b c d"), (None, "a b c d"), (None, "quite another text"), (None, None), (2, "")]
    found = simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 2), (0, 5), (2, 2), (5, 5), (5, 5)]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_comparison_finds_all_close_pairs(radius):
    draw = random.Random(radius)
    centre = draw.getrandbits(64)
    values = np.array(sorted({centre ^ sum(1 << draw.randrange(64) for _ in range(draw.randrange(6))) & (1 << 64) - 1 for _ in range(300)}), dtype=np.uint64)
    found = {(i, j) for a, b in simhash.close_pairs(values, radius, tile=64) for i, j in zip(a.tolist(), b.tolist())}
    assert found == {(i, j) for j in range(len(values)) for i in range(j) if int(values[i] ^ values[j]).bit_count() <= radius}


def test_large_groups_are_divided_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "GROUP", 20)
    draw = random.Random(4)
    values = {draw.getrandbits(30) & 0x3F0F00FF | 1 << 63 for _ in range(900)}
    distinct = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.near_fingerprints(distinct).collect()]
    assert all((a in values) and (b in values) for a, b in links)
    group = {v: v for v in values}

    def root(v):
        while group[v] != v:
            v = group[v]
        return v
    for a, b in links:
        group[root(a)] = root(b)
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 2]
    assert near and all(root(a) == root(b) for a, b in near)


# --- Merkle manifest ------------------------------------------------------------------------

def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """Root of the nodes and each one's siblings, level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            begin = place - place % 3
            proofs[i] += [n for k, n in enumerate(nodes[begin:begin + 3], begin) if k != place]
            at[i] = place // 3
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], proofs


@pytest.mark.parametrize("depth", [1, 2, 8])
def test_manifest_matches_a_plain_merkle_tree(spark, depth):
    sizes = {None: 1, "": 2, "a": 100, "B": 31, "é": 3, "z": 28, "y1": 1, "y2": 9, "y3": 10, "y4": 4, "y5": 5}
    rows = [(n * 1000 + i * 7, source, None if i % 5 == 0 else "é\n" * i, "clash") for n, (source, size) in enumerate(sizes.items()) for i in range(size)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string")
    leaf = merkle_manifest.leaf_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = merkle_manifest.merkle_manifest(docs, leaf, "source", "doc_id", ["doc_id", "tree"], depth)
    found = found.withColumn("again", merkle_manifest.root_from_proof(F.col("leaf"), F.col("proof")))
    found = {r.doc_id: r for r in found.withColumn("digest", merkle_manifest.proof_digest(F.col("proof"))).collect()}

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    parts = {}
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        leaves = {r[0]: digest(*map(field, r[:3])) for r in sorted(rows) if r[1] == source} if source is not None else \
            {r[0]: digest(*map(field, r[:3])) for r in rows if r[1] is None}
        parts[source] = (leaves, *climb(list(leaves.values())))
    root, upper = climb([subroot for _, subroot, _ in parts.values()])
    for (leaves, subroot, proofs), above in zip(parts.values(), upper):
        for (doc_id, own), proof in zip(leaves.items(), proofs):
            row = found.pop(doc_id)
            assert (row.leaf, row.subroot, row.root, row.again, row.tree) == (own, subroot, root, root, "clash")
            assert row.digest == digest(*proof, *above)
    assert not found


def test_manifest_of_repeated_rows_one_row_and_none(spark):
    make = lambda rows: merkle_manifest.merkle_manifest(
        spark.createDataFrame(rows, "doc_id long, source string"), merkle_manifest.leaf_digest(F.col("doc_id")), "source", "doc_id", ["doc_id"])
    assert make([]).count() == 0
    one = make([(7, None)]).first()
    assert one.leaf == one.subroot == one.root == digest("1:7") and one.proof == []
    repeated = make([(7, "s"), (7, "s"), (None, "s")]).collect()
    assert {r.root for r in repeated} == {digest(digest("-"), digest("1:7"), digest("1:7"))}


# --- hard negatives --------------------------------------------------------------------------

def clustered(seed, count, width=64, clusters=12):
    draw = np.random.Generator(np.random.PCG64(seed))
    centres = draw.normal(size=(clusters, width))
    rows = centres[draw.integers(0, clusters, count)] + 0.4 * draw.normal(size=(count, width))
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def expected_negatives(rows, anchors):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    whole = np.floor(256 * np.array([r[2] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(np.isin(ids, anchors)):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            fits = [i for i in order if labels[i] != labels[a] and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]][:3]
            out |= {(int(ids[a]), int(ids[p]), k, int(ids[i]), int(scores[p]), int(scores[i])) for k, i in enumerate(fits, 1)}
    return out


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "FEWEST_ROWS", 200)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 16)
    vectors = clustered(1, 900)
    vectors[100:130] = vectors[100]  # ties
    rows = [(i * 2, i % 4 if i % 3 else 1, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(None, 1, [0.1] * 64), (5001, None, [0.1] * 64), (5002, 1, None), (5003, 1, [None] * 64), (5004, 1, [float("nan")] * 64), (5005, 1, []), (5050, 1, [0.5, 0.5]), rows[7]]
    df = spark.createDataFrame([(*r, "clash") for r in rows + odd], "vec_id long, label int, embedding array<double>, width string")
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == expected_negatives(rows, range(0, 2000, 50)) and len(found) > 100
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 50 == 0).count() == 0


@pytest.mark.parametrize("width", [3, 64, 100])
def test_intervals_hold_and_let_most_rows_go(width):
    whole = np.floor(256 * clustered(2, 3000, width)).astype(np.int64)
    block = hard_negatives.CodedRows(np.arange(len(whole)), whole, *hard_negatives.sign_codes(whole.astype(float)))
    scores = whole @ whole[0]

    def holds(low, high):
        assert ((low <= scores) & (scores <= high)).all()
        return np.ones(len(low), dtype=bool)

    block.surviving(whole[0], np.arange(len(whole)), holds)
    tenth = np.sort(scores)[-10]
    left = block.surviving(whole[0], np.arange(len(whole)), lambda low, high: high >= np.sort(low)[-10])
    assert set(np.flatnonzero(scores >= tenth)) <= set(left.tolist()) and len(left) < len(whole) / 5
