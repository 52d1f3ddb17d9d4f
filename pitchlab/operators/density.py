"""Two-dimensional Gaussian kernel density of pitch locations on a 100 x 100 grid.

Definition: points (u, v) = (-PlateLocSide, PlateLocHeight) kept inside
[-3, 3] x [0, 5]; grid gu_i = -3 + 6i/99, gv_j = 5j/99 (i, j = 0..99); bandwidth
sigma = 0.2; density(i, j) = sum_p phi((gu_i - u_p)/sigma) * phi((gv_j - v_p)/sigma) / (N sigma^2).

The kernel is separable, so a set of points contributes ``Gu^T @ Gv`` (100 x 100)
where ``Gu`` and ``Gv`` are the per-point kernel rows. Neither version gathers a
group's points in one place:

* :func:`location_density` (exact) shuffles the points by (group, salt), where a
  group with many points gets several salt buckets so no task holds more than
  ``rows_per_task`` of them; each task accumulates one 100 x 100 grid per key over
  its Arrow batches; Spark then sums the partial grids per cell.
* :func:`approx_location_density` spreads every point over the four nearest nodes
  of a 4x finer grid (linear binning) with plain Spark aggregation, so the hot path
  stays in the JVM and pre-aggregates before the shuffle; each group's binned grid,
  at most 397 x 397 cells whatever the number of points, is then smoothed with the
  same separable kernel. Its error is far below 1% of a group's peak density.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlab.operators.dimension import sized_for_broadcast
from pitchlab.session import storage_dir

C = F.col

GRID = 100
U_RANGE = (-3.0, 3.0)
V_RANGE = (0.0, 5.0)
SIGMA = 0.2
FINE = 4  # fine-grid cells per output-grid cell, for the binned approximation
ROWS_PER_TASK = 2_000_000

_SQRT_2PI = math.sqrt(2.0 * math.pi)


def grid_nodes(lo: float, hi: float, n: int = GRID) -> np.ndarray:
    return lo + (hi - lo) * np.arange(n, dtype="float64") / (n - 1)


def kernel_rows(points: np.ndarray, nodes: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """phi((node - point) / sigma) for every point (rows) and node (columns)."""
    t = (nodes[None, :] - points[:, None]) / sigma
    return np.exp(-0.5 * t * t) / _SQRT_2PI


def density_points(df: DataFrame, group: list[str]) -> DataFrame:
    """The kept points: mirrored location inside the grid's window."""
    pts = df.select(*group, "PitchUID", (-C("PlateLocSide")).alias("u"), C("PlateLocHeight").alias("v"))
    return pts.filter(C("u").between(*U_RANGE) & C("v").between(*V_RANGE))


def _grid_columns(df: DataFrame) -> DataFrame:
    (u0, u1), (v0, v1) = U_RANGE, V_RANGE
    return df.withColumn("gu", F.lit(u0) + F.lit(u1 - u0) * C("i") / F.lit(GRID - 1)).withColumn(
        "gv", F.lit(v0) + F.lit(v1 - v0) * C("j") / F.lit(GRID - 1)
    )


def _group_key_columns(group: list[str]) -> list:
    """Group keys as (present?, value) pairs so that NULL keys survive the pandas step."""
    cols = []
    for k in group:
        cols += [C(k).isNull().alias(f"_null_{k}"), F.coalesce(C(k).cast("string"), F.lit("")).alias(f"_key_{k}")]
    return cols


def _restore_keys(df: DataFrame, source: DataFrame, group: list[str]) -> DataFrame:
    out = df
    for k in group:
        dtype = source.schema[k].dataType
        out = out.withColumn(k, F.when(~C(f"_null_{k}"), C(f"_key_{k}").cast(dtype)))
    return out


_PARTIAL_SCHEMA_TAIL = [
    T.StructField("i", T.IntegerType()),
    T.StructField("j", T.IntegerType()),
    T.StructField("s", T.DoubleType()),
    T.StructField("n", T.LongType()),
]


def _key_fields(group: list[str]) -> list[T.StructField]:
    fields = []
    for k in group:
        fields += [T.StructField(f"_null_{k}", T.BooleanType()), T.StructField(f"_key_{k}", T.StringType())]
    return fields


def _cells(n: int = GRID) -> tuple[np.ndarray, np.ndarray]:
    ii, jj = np.meshgrid(np.arange(n, dtype="int32"), np.arange(n, dtype="int32"), indexing="ij")
    return ii.ravel(), jj.ravel()


def location_density(df: DataFrame, group: list[str] = ("Batter",), rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Exact kernel density per ``group``: one row per (group, i, j) for groups with points."""
    group = list(group)
    storage_dir(df.sparkSession)  # the group counts are checkpointed to shared storage
    pts = density_points(df, group)
    keys = [f"{p}_{k}" for k in group for p in ("_null", "_key")]
    # The narrow point set is written once: the group counts and the grids both read it,
    # so the pitch log is deduplicated once per run.
    keyed = pts.select(*_group_key_columns(group), "PitchUID", "u", "v").checkpoint()

    # Salt buckets per group from its point count: a hot group is split across tasks.
    # The salt hashes the pitch id, so a retried task rebuilds exactly the same buckets.
    # One row per group, written once (the count check and the join then reuse it).
    counts = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select(
        *keys, F.greatest(F.lit(1), F.ceil(C("_n") / F.lit(rows_per_task))).cast("long").alias("_b")
    ).checkpoint()
    salted = keyed.join(sized_for_broadcast(buckets), keys, "inner").withColumn(
        "_salt", F.pmod(F.xxhash64("PitchUID"), C("_b"))
    )
    shuffled = salted.repartition(*[C(k) for k in keys], C("_salt")).select(*keys, "_salt", "u", "v")

    gu, gv = grid_nodes(*U_RANGE), grid_nodes(*V_RANGE)
    ci, cj = _cells()
    schema = T.StructType(_key_fields(group) + [T.StructField("_salt", T.LongType())] + _PARTIAL_SCHEMA_TAIL)

    def partial_grids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc: dict[tuple, list] = {}
        for pdf in batches:
            for key, part in pdf.groupby(keys + ["_salt"], sort=False):
                ku = kernel_rows(part["u"].to_numpy("float64"), gu)
                kv = kernel_rows(part["v"].to_numpy("float64"), gv)
                slot = acc.setdefault(key, [np.zeros((GRID, GRID)), 0])
                slot[0] += ku.T @ kv
                slot[1] += len(part)
        for key, (grid, n) in acc.items():
            out = {name: [value] * len(ci) for name, value in zip(keys + ["_salt"], key)}
            out.update(i=ci, j=cj, s=grid.ravel(), n=np.full(len(ci), n, dtype="int64"))
            yield pd.DataFrame(out)

    partial = shuffled.mapInPandas(partial_grids, schema)
    total = partial.groupBy(*keys, "i", "j").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    dens = total.withColumn("density", C("s") / (C("n") * F.lit(SIGMA * SIGMA)))
    dens = _grid_columns(_restore_keys(dens, df, group))
    return dens.select(*group, "i", "j", "gu", "gv", "density")


def approx_location_density(df: DataFrame, group: list[str] = ("Batter",), fine: int = FINE) -> DataFrame:
    """Kernel density per ``group`` from linearly binned points (see module notes)."""
    group = list(group)
    keys = [f"{p}_{k}" for k in group for p in ("_null", "_key")]
    pts = density_points(df, group).select(*_group_key_columns(group), "u", "v")
    (u0, u1), (v0, v1) = U_RANGE, V_RANGE
    cells = (GRID - 1) * fine  # fine-grid intervals per axis
    hu, hv = (u1 - u0) / cells, (v1 - v0) / cells

    def split(x, lo, h):
        pos = (x - F.lit(lo)) / F.lit(h)
        k = F.least(F.floor(pos), F.lit(cells - 1)).cast("int")
        return k, pos - k

    ku, tu = split(C("u"), u0, hu)
    kv, tv = split(C("v"), v0, hv)
    # Each point spreads its unit weight over four fine nodes; one corner also carries the
    # point itself (n = 1), so the group's point count travels with the bins.
    corners = F.array(
        F.struct(ku.alias("a"), kv.alias("b"), ((1 - tu) * (1 - tv)).alias("w"), F.lit(1).alias("n")),
        F.struct((ku + 1).alias("a"), kv.alias("b"), (tu * (1 - tv)).alias("w"), F.lit(0).alias("n")),
        F.struct(ku.alias("a"), (kv + 1).alias("b"), ((1 - tu) * tv).alias("w"), F.lit(0).alias("n")),
        F.struct((ku + 1).alias("a"), (kv + 1).alias("b"), (tu * tv).alias("w"), F.lit(0).alias("n")),
    )
    binned = (
        pts.select(*keys, F.explode(corners).alias("c"))
        .groupBy(*keys, C("c.a").alias("a"), C("c.b").alias("b"))
        .agg(F.sum("c.w").alias("w"), F.sum("c.n").alias("n"))
    )

    gu, gv = grid_nodes(*U_RANGE), grid_nodes(*V_RANGE)
    fu = u0 + hu * np.arange(cells + 1, dtype="float64")
    fv = v0 + hv * np.arange(cells + 1, dtype="float64")
    # Kernel between every output node and every fine node (fixed sizes, built once).
    kernel_u = kernel_rows(fu, gu)  # (cells+1) x 100
    kernel_v = kernel_rows(fv, gv)
    ci, cj = _cells()
    out_schema = T.StructType(_key_fields(group) + [T.StructField("i", T.IntegerType()), T.StructField("j", T.IntegerType()), T.StructField("density", T.DoubleType())])

    def smooth(pdf: pd.DataFrame) -> pd.DataFrame:
        w = np.zeros((cells + 1, cells + 1))
        np.add.at(w, (pdf["a"].to_numpy(), pdf["b"].to_numpy()), pdf["w"].to_numpy("float64"))
        n = float(pdf["n"].sum())
        grid = kernel_u.T @ w @ kernel_v / (n * SIGMA * SIGMA)
        out = {k: [pdf[k].iloc[0]] * len(ci) for k in keys}
        out.update(i=ci, j=cj, density=grid.ravel())
        return pd.DataFrame(out)

    dens = binned.groupBy(*keys).applyInPandas(smooth, out_schema)
    dens = _grid_columns(_restore_keys(dens, df, group))
    return dens.select(*group, "i", "j", "gu", "gv", "density")
