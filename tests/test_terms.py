import numpy as np
import pytest

from quarry.operators import linalg as L


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Reference MurmurHash3 x86_32, signed result."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def bucket(term: str, n: int = 20) -> int:
    return murmur3_32(term.encode("utf-8")) % n


def test_small_gramian_and_svd(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0, 0.0]), (2, [2.0, 1.0, 0.0]), (3, [3.0, 3.0, 0.0])],
                                 "row_key long, values array<double>")
    g = L.dense_gramian(rows, 3)
    assert np.allclose(g, [[14, 13, 0], [13, 14, 0], [0, 0, 0]])
    cells = {(r.i, r.j): r.value for r in L.gramian(rows.repartition(3), 3).collect()}
    assert cells == {(0, 0): 14, (0, 1): 13, (1, 0): 13, (1, 1): 14}
    s, v, u = L.svd(rows, 3, k=3)
    assert np.allclose(s, [5.196152, 1.0], atol=1e-6)


def test_svd_of_rank_deficient_matrices(spark):
    rng = np.random.default_rng(5)
    for _ in range(3):
        a = rng.normal(size=(200, 19)) @ rng.normal(size=(19, 20))
        rows = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(a)], "row_key long, values array<double>")
        s, v = L.svd_from_factor(L.triangular_factor(rows, 20), 20)
        assert len(s) == 19 and np.allclose(s, np.linalg.svd(a, compute_uv=False)[:19])
        assert np.allclose(np.linalg.norm(a @ v, axis=0), s)
    assert L.triangular_factor(rows.limit(0), 20).shape == (0, 20)


def test_cur_reconstructs_low_rank(spark):
    base = np.outer(np.arange(1, 31), [1.0, 2.0, 0.5, 3.0])
    rows = spark.createDataFrame([(i, [float(x) for x in base[i]]) for i in range(30)],
                                 "row_key long, values array<double>")
    res = L.cur(spark, rows, 4, n_pick_cols=2, n_pick_rows=5, seed=3)
    c = np.array([r["values"] for r in res["C"].orderBy("row_key").collect()])
    approx = c @ res["U"] @ res["R"]
    assert np.allclose(approx, base, atol=1e-6)
