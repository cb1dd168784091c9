"""Exact top-k search by inner product as a nearest-neighbour join over Voronoi cells.

Adding a coordinate that lifts all data vectors to the same length turns the
largest inner product into the smallest distance.  Queries and data then fall
into the cells of a few pivots.  Summaries of the cells (row count, radius and
the closest members) bound how far the k-th neighbour of any query of a cell
can be; a data vector is sent only to the query cells that it could serve, and
each cell is solved on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.tables import stored

K = 20
PIVOTS = 12
SAMPLE = 4096
QUERY_BLOCK = 20_000
DATA_SLICE = 10_000
CHUNK = 500
# Distances are doubles; bounds give way by this much so that rounding never drops a neighbour.
SLACK = 1e-6
_EXACT = 2.0**53


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.array(vectors.tolist(), dtype=np.int64).reshape(len(vectors), -1)


def _lifted(vectors: np.ndarray, top: float, query: bool) -> np.ndarray:
    """Vectors with the extra coordinate; queries get 0 there."""
    norms = np.einsum("ij,ij->i", vectors.astype(float), vectors.astype(float))
    extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(top - norms, 0))
    return np.column_stack([vectors.astype(float), extra])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(squares, 0))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products, in floating point where that is exact."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < _EXACT:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > k:
        keep = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        keep = np.arange(len(scores))
    return keep[np.lexsort((ids[keep], -scores[keep]))[:k]]


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 64) -> DataFrame:
    """Integer vectors ``floor(scale * x)`` as (id, vector).

    Rows whose vector is null, empty, or has a null or non-finite component
    are left out.
    """
    x = F.col(vector_col)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(x.isNotNull() & (F.size(x) > 0) & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("vector"),
    )


def top_k(queries: DataFrame, data: DataFrame, k: int = K) -> DataFrame:
    """The k data vectors with the highest inner product for each query.

    Both tables hold (id, vector) with integer vectors of one length per
    search; vectors of different lengths never meet.  A query does not find the
    row with its own id.  Returns query_id, rank (from 1), vec_id and score;
    ties go to the smaller id, and fewer rows come back where data are few.
    """
    data = stored(data.withColumn("size", F.size("vector")), "vectors")
    queries = stored(queries.withColumn("size", F.size("vector")), "queries")
    squares = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v)
    tops = {r["size"]: r["top"] for r in data.groupBy("size").agg(F.max(squares).alias("top")).collect()}
    # Pivots come from a bounded sample; any choice gives exact results.
    sample = data.orderBy(F.xxhash64("id")).limit(SAMPLE).toPandas()
    pivots = {
        size: _lifted(_matrix(rows["vector"].iloc[:PIVOTS]), tops[size], False)
        for size, rows in sample.groupby("size")
    }
    for size, top in tops.items():
        pivots.setdefault(size, np.zeros((1, size + 1)))

    def cells(query: bool):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for size, rows in batch.groupby("size"):
                    if size not in pivots:
                        continue
                    far = _distances(_lifted(_matrix(rows["vector"]), tops[size], query), pivots[size])
                    yield rows.assign(cell=far.argmin(1), far=far.min(1))

        return run

    schema = "id long, vector array<long>, size int, cell int, far double"
    data = data.mapInPandas(cells(False), schema)
    queries = queries.mapInPandas(cells(True), schema)

    def closest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for key, rows in batch.groupby(["size", "cell"]):
                far = np.concatenate([held.get(key, np.empty(0)), rows["far"].to_numpy()])
                held[key] = np.sort(far)[: k + 1]
        yield pd.DataFrame([(*key, list(far)) for key, far in held.items()], columns=["size", "cell", "far"])

    near = data.select("size", "cell", "far").mapInPandas(closest, "size int, cell int, far array<double>")
    near = near.groupBy("size", "cell").agg(
        F.slice(F.sort_array(F.flatten(F.collect_list("far"))), 1, k + 1).alias("far")
    )
    reach = queries.groupBy("size", "cell").agg(F.max("far").alias("radius")).collect()
    members = near.collect()
    bounds: dict[int, list[tuple[int, float, float]]] = {}
    for size, cell, radius in reach:
        between = _distances(pivots[size][cell : cell + 1], pivots[size])[0]
        # One more than k, as the query itself may be among the data.
        most = np.sort(np.concatenate([[], *(radius + between[m["cell"]] + np.array(m["far"]) for m in members if m["size"] == size)]))
        limit = most[k] if len(most) > k else np.inf
        bounds.setdefault(size, []).append((cell, radius, limit))

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                lifted = _lifted(_matrix(rows["vector"]), tops[size], False)
                for cell, radius, limit in bounds.get(size, []):
                    away = _distances(lifted, pivots[size][cell : cell + 1])[:, 0]
                    yield rows[away - radius <= limit * (1 + SLACK) + SLACK].assign(cell=cell)

    def solve(key: tuple, asked: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(given):
            ids, vectors = given["id"].to_numpy(), _matrix(given["vector"])
            asked_ids, asked_vectors = asked["id"].to_numpy(), _matrix(asked["vector"])
            for at in range(0, len(asked), CHUNK):
                scores = _products(asked_vectors[at : at + CHUNK], vectors)
                for query, row in zip(asked_ids[at : at + CHUNK], scores):
                    others = ids != query
                    own_ids, own = ids[others], row[others]
                    top = best(own_ids, own, k)
                    found.append(pd.DataFrame({"query_id": query, "vec_id": own_ids[top], "score": own[top]}))
        empty = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        return pd.concat([empty, *found])

    # Blocks of bounded size, however full a cell is: each query block meets each slice of its cell's data.
    blocks, slices = -(-queries.count() // QUERY_BLOCK), -(-data.count() // DATA_SLICE)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(max(1, n))).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(1, n) - 1)))
    asked = queries.withColumn("block", part(blocks)).withColumn("slice", each(slices))
    given = data.mapInPandas(send, schema).withColumn("slice", part(slices)).withColumn("block", each(blocks))
    keys = ["size", "cell", "block", "slice"]
    found = asked.groupBy(keys).cogroup(given.groupBy(keys)).applyInPandas(
        solve, "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
