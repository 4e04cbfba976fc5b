"""Manifests and proofs against trees built in plain Python."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest

from churnstar.llm import manifest


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's siblings level by level as (before, after)."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append((nodes[run.start:i], nodes[i + 1:run.stop]))
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """For each row number: leaf, subroot, root, proof and the root that the presented text folds to."""
    def leaf(key, lang, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, lang, text)))
    groups = {}
    for n, (key, lang, text, _) in enumerate(rows):
        groups.setdefault(lang, []).append((key is not None, key, leaf(key, lang, text), n))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree([v[2] for v in sorted(groups[g])]) for g in order}
    root, tops = tree([trees[g][0] for g in order])
    out = {}
    for g, top in zip(order, tops):
        for (_, key, own, n), path in zip(sorted(groups[g]), trees[g][1]):
            folded = leaf(key, g, rows[n][3])
            for before, after in path + top:
                folded = digest("".join([*before, folded, *after]))
            proof = "".join(d for before, after in path + top for d in before + after)
            out[n] = (own, trees[g][0], root, proof, folded)
    return out


@pytest.mark.parametrize("langs", [{"en": 1}, {None: 3, "": 1, "de": 9, "en": 700, "é": 64, "zz": 65}, {f"l{i}": 2 for i in range(80)}])
def test_proofs_match_plain_trees(spark, monkeypatch, langs):
    monkeypatch.setattr(manifest, "PART_LEVELS", 2)
    monkeypatch.setattr(manifest, "PART", 64)
    rng = random.Random(4)
    rows = [(rng.randrange(10**6), lang, rng.choice(["", "Text ü", "x" * 2000, None]), "other")
            for lang, count in langs.items() for _ in range(count)]
    rows = [(*r[:3], r[3] if rng.random() < 0.3 else r[2]) for r in rows]
    if len(rows) > 700:
        rows += [(None, "en", "no key", "no key"), rows[5], rows[5]]
    df = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], "row int, tree long, lang string, text string, copy string")
    leaves = df.repartition(5).select("row", "tree", "lang", manifest.row_digest("tree", "lang", "text").alias("leaf"),
                                      manifest.row_digest("tree", "lang", "copy").alias("presented"))
    proved = manifest.prove(manifest.build_manifest(leaves, "lang", ["tree"], presented="presented"))
    got = {r["row"]["row"]: tuple(r)[1:] for r in proved.collect()}
    want = expected(rows)
    assert sorted(got.values()) == sorted(want.values())
    for n, (key, lang, text, copy) in enumerate(rows):
        assert (got[n][4] == got[n][2]) == (text == copy)
        assert rows.count(rows[n]) > 1 or got[n] == want[n]


def test_empty_table_and_missing_nodes(spark):
    none = spark.createDataFrame([], "id long, lang string, leaf string")
    assert manifest.prove(manifest.build_manifest(none, "lang", ["id"])).count() == 0
    assert list(manifest.missing_nodes(np.array([0, 1, 9]), 11)) == [(0, i) for i in (2, 3, 4, 5, 6, 7, 8, 10)]
    assert list(manifest.missing_nodes(np.arange(8), 70)) == [(1, i) for i in range(1, 8)] + [(2, 1)]
