"""Distributed linear algebra on coordinate and dense-row DataFrames.

A matrix with many rows and few columns is either coordinates (row, col, value)
or dense rows (row_key, values array<double>). Products and Gramians are
aggregations with map-side combining. Dense rows are reduced by QR inside the
tasks to a triangle R with AᵀA = RᵀR; only results whose size is bounded by the
column count reach the Spark driver. Left singular vectors stay distributed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def dense_rows(coords: DataFrame, row_col: str, col_col: str, value_col: str, n_cols: int,
               all_rows: DataFrame | None = None) -> DataFrame:
    """Coordinates to dense rows (row_key, values) of length ``n_cols``; absent cells are 0.

    With ``all_rows`` (a one-column table of row keys), rows without entries
    become zero rows.
    """
    grouped = coords.groupBy(row_col).agg(F.map_from_entries(F.collect_list(
        F.struct(F.col(col_col).cast("int"), F.col(value_col).cast("double")))).alias("__m"))
    if all_rows is not None:
        grouped = all_rows.select(row_col).join(grouped, row_col, "left")
    values = F.transform(F.sequence(F.lit(0), F.lit(n_cols - 1)),
                         lambda j: F.coalesce(F.try_element_at(F.col("__m"), j), F.lit(0.0)))
    return grouped.select(F.col(row_col).alias("row_key"),
                          F.when(F.lit(n_cols) > 0, values).otherwise(F.array().cast("array<double>"))
                          .alias("values"))


def gramian(rows: DataFrame, n_cols: int, values: str = "values") -> DataFrame:
    """AᵀA of dense rows as coordinates (i, j, value), zero cells left out.

    Every task adds up the products of its own rows, so at most n_cols² sums per task
    are shuffled, however many rows there are. NULL cells count as 0.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_cols, n_cols))
        for batch in batches:
            cells = batch.column(0).flatten().fill_null(0.0).to_numpy(zero_copy_only=False).reshape(-1, n_cols)
            total += cells.T @ cells
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
                                         names=["i", "j", "value"])

    if n_cols == 0:
        return rows.sparkSession.createDataFrame([], "i int, j int, value double")
    sums = rows.select(F.col(values).cast("array<double>")).mapInArrow(add, "i int, j int, value double")
    return sums.groupBy("i", "j").agg(F.sum("value").alias("value"))


def triangular_factor(rows: DataFrame, n_cols: int, values: str = "values", tasks: int = 16) -> np.ndarray:
    """R of the QR factorisation of dense rows: at most n_cols rows with RᵀR = AᵀA.

    Every partition reduces its rows to such a triangle batch by batch, ``tasks``
    tasks reduce the triangles of all partitions, and the last few are joined
    here. Unlike AᵀA, R keeps small singular values exact. NULL cells count as 0.
    """
    if n_cols == 0:
        return np.zeros((0, 0))

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        r = np.zeros((0, n_cols))
        for batch in batches:
            cells = batch.column(0).flatten().fill_null(0.0).to_numpy(zero_copy_only=False)
            r = np.linalg.qr(np.vstack([r, cells.reshape(-1, n_cols)]), mode="r")
        yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["r"])

    parts = rows.select(F.col(values).cast("array<double>")).mapInArrow(reduce, "r array<double>")
    found = parts.repartition(tasks).mapInArrow(reduce, "r array<double>").collect()
    return np.linalg.qr(np.array([x.r for x in found]).reshape(-1, n_cols), mode="r")


def dense_gramian(rows: DataFrame, n_cols: int, values: str = "values") -> np.ndarray:
    """AᵀA of dense rows as a NumPy array."""
    r = triangular_factor(rows, n_cols, values)
    return r.T @ r


def matrix_multiply(a: DataFrame, b: DataFrame, a_cols=("i", "k", "value"), b_cols=("k", "j", "value")) -> DataFrame:
    """(M x N) times (N x R) on coordinates: join on the inner index, sum per cell.

    Cells absent from both inputs are zero and are not produced.
    """
    ai, ak, av = a_cols
    bk, bj, bv = b_cols
    left = a.select(F.col(ai).alias("i"), F.col(ak).alias("k"), F.col(av).alias("av"))
    right = b.select(F.col(bk).alias("k"), F.col(bj).alias("j"), F.col(bv).alias("bv"))
    return left.join(right, "k").groupBy("i", "j").agg(F.sum(F.col("av") * F.col("bv")).alias("value"))


def _sign_fix(v: np.ndarray) -> np.ndarray:
    """Makes each column's largest-magnitude entry (lowest index on ties) positive."""
    v = v.copy()
    for c in range(v.shape[1]):
        idx = int(np.argmax(np.abs(v[:, c])))
        if v[idx, c] < 0:
            v[:, c] = -v[:, c]
    return v


def svd_from_factor(r: np.ndarray, k: int, rel_tol: float = 1e-9) -> tuple[np.ndarray, np.ndarray]:
    """Singular values (descending, at most k, above rel_tol x largest) and V of A from its triangular factor."""
    if r.size == 0:
        return np.zeros(0), np.zeros((r.shape[1], 0))
    _, s, vt = np.linalg.svd(r, full_matrices=False)
    keep = np.flatnonzero(s > rel_tol * s[0])[:k]
    return s[keep], _sign_fix(vt[keep].T)


def svd(rows: DataFrame, n_cols: int, k: int = 20, values: str = "values") -> tuple[np.ndarray, np.ndarray, DataFrame]:
    """Thin SVD of a tall matrix of dense rows: (s, V, U).

    The SVD of the triangular factor (n_cols x n_cols at most) gives V and s on
    the Spark driver. U = A V S⁻¹ is computed row by row
    with V and s as literals, so it stays distributed and keeps the row keys.
    """
    s, v = svd_from_factor(triangular_factor(rows, n_cols, values), k)
    if s.size == 0:
        empty = rows.sparkSession.createDataFrame([], "row_key long, u array<double>")
        return s, v, empty
    vs = v / s  # column c divided by s_c
    cols = F.array(*[F.array(*[F.lit(float(vs[r, c])) for r in range(n_cols)]) for c in range(s.size)])
    u = rows.select("row_key", F.transform(cols, lambda col: F.aggregate(
        F.zip_with(F.col(values), col, lambda x, y: x * y), F.lit(0.0), lambda acc, z: acc + z)).alias("u"))
    return s, v, u


def project_rows(rows: DataFrame, basis: np.ndarray, values: str = "features", out: str = "proj") -> DataFrame:
    """Dot products of each row with the columns of a small basis (no centring)."""
    cols = F.array(*[F.array(*[F.lit(float(basis[r, c])) for r in range(basis.shape[0])])
                     for c in range(basis.shape[1])])
    return rows.withColumn(out, F.transform(cols, lambda col: F.aggregate(
        F.zip_with(F.col(values), col, lambda x, y: x * y), F.lit(0.0), lambda acc, z: acc + z)))


def leading_components(rows: DataFrame, n_cols: int, k: int = 2, values: str = "features") -> np.ndarray:
    """The k leading eigenvectors of the covariance matrix of dense rows, sign-fixed.

    The covariance comes from the Gramian and the column sums of one aggregate
    pass: C = (AᵀA - n·m·mᵀ) / (n - 1).
    """
    g = dense_gramian(rows, n_cols, values)
    sums = rows.agg(F.count(values), *[F.sum(F.get(values, F.lit(i))) for i in range(n_cols)]).first()
    n = sums[0]
    m = np.array([x or 0.0 for x in sums[1:]]) / max(n, 1)
    cov = (g - n * np.outer(m, m)) / max(n - 1, 1)
    evals, evecs = np.linalg.eigh((cov + cov.T) / 2.0)
    order = np.argsort(evals)[::-1][:k]
    return _sign_fix(evecs[:, order])


def cur(spark: SparkSession, rows: DataFrame, n_cols: int, n_pick_cols: int = 2, n_pick_rows: int = 20,
        seed: int = 7, values: str = "values") -> dict[str, DataFrame | np.ndarray]:
    """CUR approximation A ≈ C·U·R from actual columns and rows.

    Columns and rows are drawn without replacement with probability proportional
    to their squared norms (Drineas, Kannan and Mahoney), using weighted keys
    -ln(u)/w with u from a seeded hash, so the choice is repeatable and the row
    draw is a distributed top-k. C (all rows x picked columns) stays distributed;
    R (picked rows) and U = (CᵀC)⁺ (CᵀA) R⁺ are small.
    """
    g = dense_gramian(rows, n_cols, values)
    col_w = np.diag(g).copy()
    rng = np.random.default_rng(seed)
    col_keys = np.where(col_w > 0, -np.log(rng.uniform(size=n_cols)) / np.where(col_w > 0, col_w, 1), np.inf)
    picked_cols = [int(c) for c in np.argsort(col_keys, kind="stable")[:n_pick_cols] if np.isfinite(col_keys[c])]
    norm2 = F.aggregate(F.col(values), F.lit(0.0), lambda acc, x: acc + x * x)
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("row_key")), F.lit(1 << 52)) + 1) / float((1 << 52) + 1)
    keyed = rows.select("row_key", values, norm2.alias("w")).where(F.col("w") > 0) \
        .withColumn("draw", -F.log(u) / F.col("w"))
    r_rows = keyed.orderBy("draw", "row_key").limit(n_pick_rows).select("row_key", values).collect()
    r = np.array([list(x[values]) for x in r_rows]) if r_rows else np.zeros((0, n_cols))
    c_df = rows.select("row_key", F.array(*[F.col(values)[c] for c in picked_cols]).alias("values"))
    ctc = dense_gramian(c_df, len(picked_cols))
    def times_column(c: int):
        return lambda x: x * F.col(values)[c]

    cta_cells = rows.select(F.posexplode(F.flatten(F.array(*[F.transform(
        F.col(values), times_column(c)) for c in picked_cols]))).alias("pos", "p")) \
        .groupBy("pos").agg(F.sum("p").alias("s")).collect()
    cta = np.zeros(len(picked_cols) * n_cols)
    for cell in cta_cells:
        cta[cell.pos] = cell.s
    cta = cta.reshape(len(picked_cols), n_cols)
    u_mat = np.linalg.pinv(ctc, rcond=1e-12, hermitian=True) @ cta @ np.linalg.pinv(r) if r.size else np.zeros((len(picked_cols), 0))
    return {"columns": picked_cols, "row_keys": [int(x.row_key) for x in r_rows], "C": c_df, "U": u_mat, "R": r}


def coords_of(matrix: np.ndarray, spark: SparkSession, row_keys: Sequence[int] | None = None) -> DataFrame:
    """A small NumPy matrix as coordinates (row_key, col_key, value)."""
    keys = list(row_keys) if row_keys is not None else list(range(matrix.shape[0]))
    data = [(int(keys[i]), int(j), float(matrix[i, j])) for i in range(matrix.shape[0]) for j in range(matrix.shape[1])]
    return spark.createDataFrame(data, "row_key long, col_key long, value double")
