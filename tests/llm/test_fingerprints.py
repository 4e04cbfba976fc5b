"""Fingerprints by their definition, and groups against comparing every pair."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from churnstar.llm import fingerprints
from churnstar.llm.components import connected_components


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, near):
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a in values:
        for b in values:
            if a < b and near(a, b):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {v: root(v) for v in values}


def test_groups_match_all_pairs(spark):
    rng = random.Random(2)
    words = ["alpha", "Beta", "gämma", "delta", "EPS", "zeta", "eta", "theta"] + [f"w{i}" for i in range(200)]
    docs = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "one\ttwo  "), (8, "a a a a a")]
    for base in range(12):
        text = rng.choices(words, k=400)
        for copy in range(10):
            text = list(text)
            text[rng.randrange(400)] = rng.choice(words)
            docs.append((100 + base * 20 + copy, " ".join(text)))
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "0 AS fingerprint")
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in fingerprints.group_near_duplicates(df).collect()}
    prints = {d: fingerprint(t) for d, t in docs}
    assert {d: f % 2**64 for d, (f, _) in got.items()} == prints
    want = components(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {d: c for d, (_, c) in got.items()} == want
    assert len(set(want.values())) < len(want)
    assert fingerprints.group_near_duplicates(df.limit(0)).count() == 0


def test_large_groups_keep_every_connection(spark):
    rng = np.random.default_rng(4)
    centre = rng.integers(-2**62, 2**62)
    flips = [sum(1 << int(b) for b in rng.choice(62, rng.integers(1, 6), replace=False)) for _ in range(300)]
    values = sorted({int(centre) ^ f for f in flips})
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"]
             for r in connected_components(fingerprints.link_fingerprints(df)).collect()}
    want = components(values, lambda a, b: ((a ^ b) % 2**64).bit_count() <= 3)
    assert {v: found.get(v, v) for v in values} == want


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 199)]
    df = spark.createDataFrame(links, "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert found == ({i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 150)} | {199: 199, 200: 199})
    assert connected_components(df.limit(0)).count() == 0
