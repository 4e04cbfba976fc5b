"""Linked vectors against comparing every pair."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from churnstar.llm import vectors


def expected(rows, least=0.93):
    good = [(i, l, np.array(v, float) / max(map(abs, v))) for i, v, l in rows
            if v and l is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, a, x in good:
        for j, b, y in good:
            if i != j and a == b and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= least:
                links[i].add(j)
    out = {}
    for i in links:
        seen, waiting = {i}, [i]
        while waiting:
            new = links[waiting.pop()] - seen
            seen |= new
            waiting += new
        out[i] = (len(links[i]), min(seen), min(seen) == i)
    return out


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 16)
    monkeypatch.setattr(vectors, "CHUNK", 64)
    rng = np.random.default_rng(1)
    rows, n = [], 0
    for size in [1] * 100 + [2] * 20 + [5] * 5 + [60]:
        centre, label = rng.standard_normal(16), int(rng.integers(3))
        for _ in range(size):
            rows.append((n, (centre + rng.standard_normal(16) * 0.12).tolist(), label))
            n += 1
    one = [1.0] + [0.0] * 15
    rows += [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [float("nan")] * 16, 1), (1003, [None] + one[1:], 1), (1004, one, None),
             (1005, one, 1), (1006, one, 1), (1007, [2.0] + one[1:], 2), (1008, [], 1), (1009, [1e300] + one[1:], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.link_vectors(df).collect()}
    assert got == expected(rows)
    assert vectors.link_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("shared", [0.0, 0.7])
def test_few_pairs_are_missed_in_a_large_label(spark, tmp_path, shared):
    """Pairs planted just above the least cosine, among vectors whose mean cosine is ``shared``."""
    rng, n, planted, cosine = np.random.default_rng(5), 100_000, 2000, 0.932
    free = rng.standard_normal((n, 64))
    free[:, 0] = 0
    free /= np.linalg.norm(free, axis=1, keepdims=True)
    first, second = free[:planted], free[-planted:]
    second -= (first * second).sum(1, keepdims=True) * first
    second /= np.linalg.norm(second, axis=1, keepdims=True)
    own = (cosine - shared) / (1 - shared)
    second[:] = own * first + np.sqrt(1 - own**2) * second
    unit = np.sqrt(1 - shared) * free
    unit[:, 0] = np.sqrt(shared)
    table = pa.table({"vec_id": np.arange(n), "label": np.zeros(n, np.int32),
                      "embedding": pa.FixedSizeListArray.from_arrays(unit.astype(np.float32).ravel(), 64).cast(pa.list_(pa.float32()))})
    pq.write_table(table, tmp_path / "vectors.parquet", row_group_size=n // 8)
    found = vectors.link_vectors(spark.read.parquet(str(tmp_path / "vectors.parquet"))).where("n_links > 0 AND NOT kept")
    pairs = {(r["component_id"], r["vec_id"]) for r in found.collect()}
    assert len(pairs & {(i, n - planted + i) for i in range(planted)}) >= 0.99 * planted


def test_rows_with_one_key_are_one_vector(spark):
    near, far = [1.0, 0.0], [0.0, 1.0]
    df = spark.createDataFrame([(1, near, 0), (2, near, 0), (2, near, 0), (3, far, 0), (3, near, 0)], "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, vectors.link_vectors(df).collect()))
    assert got == [(1, 1, 1, True), (2, 1, 1, False), (2, 1, 1, False), (3, 0, 3, True), (3, 0, 3, True)]
