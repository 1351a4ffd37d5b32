"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors of cosine c lie sqrt(2 - 2c) apart. Vectors are sorted by the cells of
a grid of that width over their leading principal dimensions and cut into
intervals of the sequence. Two intervals are joined only if their bounding boxes
come within that distance; a task halves them again and again, skips the parts
that are provably too far apart, and compares the rest exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintet.llm.components import connected_components
from quintet.llm.stored import stored

#: Least vectors of an interval, intervals to aim for, and most bytes of one. Every interval
#: is sent to a task for each partner, so with more rows the intervals grow first, not their number.
INTERVAL, INTERVALS, INTERVAL_BYTES = 8192, 64, 32 << 20
#: Vectors compared at once.
TILE = 1024
#: Principal dimensions in the sort order, and in bounding boxes.
SORTED, BOXED = 4, 16
BASIS_SAMPLE = 10_000


def _vectors(column: pd.Series, dim: int) -> np.ndarray:
    """Unit vectors in double precision from their stored bytes."""
    rows = np.frombuffer(b"".join(column), "<f8").reshape(-1, dim)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _interval_size(vectors: int, dim: int) -> int:
    return min(max(INTERVAL, vectors // INTERVALS), max(TILE, INTERVAL_BYTES // (8 * dim)))


def _valid_bytes(v: np.ndarray | None) -> bytes | None:
    if v is None:
        return None
    x = np.asarray(v, np.float64) + 0.0  # no negative zeros: equal vectors have equal bytes
    scale = np.abs(x).max(initial=0.0)
    return x.tobytes() if np.isfinite(scale) and scale > 0 else None


def _principal_basis(vectors: DataFrame, dim: int) -> np.ndarray:
    """Principal axes of a bounded sample. Any axes give right results; these prune best."""
    sample = vectors.orderBy(F.xxhash64("v")).limit(BASIS_SAMPLE).select("v").toPandas()["v"]
    x = _vectors(sample, dim)
    return np.linalg.eigh(x.T @ x - len(x) * np.outer(x.mean(0), x.mean(0)))[1][:, ::-1][:, :BOXED].copy()


def _gap(a: np.ndarray, b: np.ndarray) -> float:
    """Least distance between the bounding boxes of two sets of points."""
    apart = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(np.sqrt((apart**2).sum()))


def _joined(a: np.ndarray, b: np.ndarray, pa: np.ndarray, pb: np.ndarray, same: bool, least: float, reach: float):
    """Yields (indices in a, indices in b) of linked vectors, tile by tile; ``same``: a
    and b are one interval, of which each pair is given once."""
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, j, k, n = todo.pop()
        if (same and k >= j and i < k) or i == j or k == n or _gap(pa[i:j], pb[k:n]) > reach:
            continue
        if max(j - i, n - k) > TILE:
            if j - i >= n - k:
                m = (i + j) // 2
                todo += [(i, m, k, n), (m, j, k, n)]
            else:
                m = (k + n) // 2
                todo += [(i, j, k, m), (i, j, m, n)]
            continue
        cosines = a[i:j] @ b[k:n].T
        if cosines.max() >= least:
            x, y = np.nonzero(cosines >= least)
            x, y = x + i, y + k
            keep = x > y if same else slice(None)
            yield x[keep], y[keep]


def _roots(x: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
    """The smallest index reachable from each of ``size`` points by links x - y."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = 0.95
) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors of at least ``min_cosine``),
    component_id (the smallest id reachable by links) and kept (whether that is its own).

    Equal vectors are compared once and counted in full. Vectors that are null,
    zero, or hold null or non-finite components link with nothing. All others must
    have one length; ids are integers and unique.
    """

    @F.pandas_udf("binary")
    def valid(column: pd.Series) -> pd.Series:
        return column.map(_valid_bytes)

    rows = stored(vectors.select(F.col(id_col).alias("vec_id"), valid(F.col(vector_col)).alias("v")), "vectors")
    distinct = stored(
        rows.where("v is not null").groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct_vectors",
    )
    first = distinct.agg(F.count("*").alias("n"), F.max(F.octet_length("v")).alias("bytes")).first()
    alone = F.col("vec_id").alias("component_id")
    if not first.n:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), alone, F.lit(True).alias("kept"))
    dim, reach = first.bytes // 8, float(np.sqrt(2 - 2 * min_cosine)) + 1e-9
    basis, size = _principal_basis(distinct, dim), _interval_size(first.n, dim)

    @F.pandas_udf("array<int>")
    def cells(column: pd.Series) -> pd.Series:
        return pd.Series(list(np.floor(_vectors(column, dim) @ basis[:, :SORTED] / reach).astype(np.int32)))

    def intervals(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for frame in frames:
            held = pd.concat([held, frame], ignore_index=True)
            while len(held) >= size:
                yield interval(held[:size])
                held = held[size:].reset_index(drop=True)
        if len(held):
            yield interval(held)

    def interval(part: pd.DataFrame) -> pd.DataFrame:
        points = _vectors(part["v"], dim) @ basis
        return pd.DataFrame(
            {
                "first": [int(part["node"].iloc[0])], "low": [points.min(0).tolist()], "high": [points.max(0).tolist()],
                "nodes": [part["node"].to_numpy(np.int64).tobytes()], "copies": [part["copies"].to_numpy(np.int64).tobytes()],
                "data": [b"".join(part["v"])],
            }
        )

    order = distinct.withColumn("cell", cells("v")).repartitionByRange(-(-first.n // size), "cell", "node")
    blocks = stored(
        order.sortWithinPartitions("cell", "node").select("v", "node", "copies").mapInPandas(
            intervals,
            "first long, low array<double>, high array<double>, nodes binary, copies binary, data binary",
        ),
        "intervals",
    )
    pairs = _near_intervals(blocks.select("first", "low", "high"), reach)
    a = blocks.select(F.col("first").alias("a"), *[F.col(c).alias(f"{c}_a") for c in ("nodes", "copies", "data")])
    b = blocks.select(F.col("first").alias("b"), *[F.col(c).alias(f"{c}_b") for c in ("nodes", "copies", "data")])

    def join(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for r in frame.itertuples(index=False):
                same = r.a == r.b
                va, vb = _vectors([r.data_a], dim), _vectors([r.data_b], dim)
                nodes = np.concatenate([np.frombuffer(r.nodes_a, np.int64), np.frombuffer(r.nodes_b, np.int64)[: 0 if same else None]])
                copies = np.concatenate([np.frombuffer(r.copies_a, np.int64), np.frombuffer(r.copies_b, np.int64)[: 0 if same else None]])
                links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
                for x, y in _joined(va, vb, va @ basis, vb @ basis, same, min_cosine, reach):
                    y = y if same else y + len(va)
                    np.add.at(links, x, copies[y])
                    np.add.at(links, y, copies[x])
                    root = _roots(np.concatenate([np.arange(len(nodes)), x]), np.concatenate([root, y]), len(nodes))
                at = np.flatnonzero(links)
                yield pd.DataFrame({"node": nodes[at], "links": links[at], "other": nodes[root[at]]})

    linked = stored(
        pairs.join(a, "a").join(b, "b").repartition("a", "b").mapInPandas(join, "node long, links long, other long"), "vector_links"
    )
    roots = connected_components(linked.select("node", "other"))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    of_vector = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "node").alias("root")
    )
    return rows.join(of_vector, "v", "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"), (F.coalesce("root", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def _near_intervals(boxes: DataFrame, reach: float) -> DataFrame:
    """Pairs (a, b) of intervals whose boxes come within ``reach``; they meet through
    the grid cells of the first dimension, one cell to either side."""

    def cell(edge: str) -> Column:
        return F.floor(F.col(edge)[0] / reach)

    left = boxes.withColumn("cell", F.explode(F.sequence(cell("low"), cell("high"))))
    right = boxes.select(
        F.col("first").alias("b"), F.col("low").alias("low_b"), F.col("high").alias("high_b"),
        F.explode(F.sequence(cell("low") - 1, cell("high") + 1)).alias("cell"),
    )
    apart = F.zip_with(
        F.zip_with("low", "high_b", lambda x, y: x - y), F.zip_with("low_b", "high", lambda x, y: x - y),
        lambda x, y: F.pow(F.greatest(x, y, F.lit(0.0)), 2),
    )
    near = F.aggregate(apart, F.lit(0.0), lambda total, x: total + x) <= reach**2
    return left.join(right, "cell").where((F.col("first") <= F.col("b")) & near).select(F.col("first").alias("a"), "b").distinct()
