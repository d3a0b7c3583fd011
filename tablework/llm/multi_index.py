"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into halves, each with its own centroids; a pair
of centroids is a cell. A query visits cells in the order of the summed distances of its
halves to the two centroids, taken from a heap, until the cells hold enough vectors. All
of those are then ranked by their exact cosine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one cell that one task compares at a time; larger cells are split.
CHUNK = 20_000
#: Fewest centroids of each half. With coarser cells a query would miss more near vectors.
LEAST = 16


@dataclass
class MultiIndex:
    first: np.ndarray
    second: np.ndarray

    def distances(self, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of unit vectors to their centroids."""
        half = self.first.shape[1]
        return _squares(unit[:, :half], self.first), _squares(unit[:, half:], self.second)

    def cells(self, unit: np.ndarray) -> np.ndarray:
        a, b = self.distances(unit)
        return a.argmin(axis=1) * len(self.second) + b.argmin(axis=1)

    def visits(self, a: np.ndarray, b: np.ndarray, counts: np.ndarray, enough: int) -> list[int]:
        """Cells by summed distance until they hold ``enough`` vectors, or all cells."""
        left, right = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        heap, seen, held, out = [(a[left[0]] + b[right[0]], 0, 0)], {(0, 0)}, 0, []
        while heap and held < enough:
            _, i, j = heapq.heappop(heap)
            cell = int(left[i]) * len(right) + int(right[j])
            if counts[cell]:
                out.append(cell)
                held += counts[cell]
            for x, y in ((i + 1, j), (i, j + 1)):
                if x < len(left) and y < len(right) and (x, y) not in seen:
                    seen.add((x, y))
                    heapq.heappush(heap, (a[left[x]] + b[right[y]], x, y))
        return out


def _squares(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x * x).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres * centres).sum(axis=1)


def _centroids(x: np.ndarray, k: int, rng: np.random.Generator, passes: int = 12) -> np.ndarray:
    centres = x[rng.choice(len(x), k, replace=False)].copy()
    for _ in range(passes):
        nearest = _squares(x, centres).argmin(axis=1)
        sums, sizes = np.zeros_like(centres), np.bincount(nearest, minlength=k)
        np.add.at(sums, nearest, x)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt(np.einsum("ij,ij->i", x, x))[:, None]


def usable(vector: str) -> F.Column:
    """Whether a vector takes part: not NULL, not zero, all components finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding",
            k: int = 5, sample: int = 20_000, cell_rows: int = 200, share: float = 0.65) -> DataFrame:
    """The ``k`` nearest of ``vectors`` to each of ``queries``: (query_id, rank, key, score).

    Both hold ``key`` and ``vector``; a query doesn't find its own key. ``score`` is the
    cosine in double precision; ties go to the smaller key. Centroids come from at most
    ``sample`` vectors; every vector is indexed, in cells of ``cell_rows`` on average or
    fewer. Up to five times ``cell_rows`` vectors are one cell, so each query sees them all.
    Otherwise it sees cells with at least this ``share`` of all vectors: recall follows it, and
    vectors without clear clusters need over half of all for nine in ten neighbours. Of equal
    vectors only the first ``k + 1`` keys can be in a result, so the others are left out beforehand.
    Vectors that aren't ``usable``, or differ in length from most, take no part.
    """
    spark = vectors.sparkSession
    length = vectors.where(usable(vector)).groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    fits = usable(vector) & (F.size(vector) == (length["n"] if length else 0))
    equal = Window.partitionBy(vector).orderBy(key)
    rows = (vectors.select(key, vector).where(fits).withColumn("__n", F.row_number().over(equal))
            .where(F.col("__n") <= k + 1).drop("__n"))
    total = length["count"] if length else 0
    enough = int(np.ceil(share * total))
    learned = _matrix(vectors.where(fits).select(vector, F.xxhash64(key).alias("__h")).orderBy("__h").limit(sample)
                      .select(vector).toArrow().column(0)) if total else np.ones((1, 2))
    learned, half = _unit(learned), learned.shape[1] // 2
    per_half = int(min(max(np.sqrt(total / cell_rows), LEAST), 1024, len(learned))) if total > 5 * cell_rows else 1
    rng = np.random.default_rng(3)
    index = MultiIndex(_centroids(learned[:, :half], per_half, rng), _centroids(learned[:, half:], per_half, rng))
    shared = spark.sparkContext.broadcast(index)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                cells = shared.value.cells(_unit(_matrix(b.column(1))))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cells)], names=[*b.schema.names, "__cell"])

    placed = rows.mapInArrow(place, rows.select("*").schema.add("__cell", "long"))
    counts = np.zeros(per_half * per_half, np.int64)
    for r in placed.groupBy("__cell").count().collect():
        counts[r["__cell"]] = r["count"]
    chunks = np.maximum(-(-counts // CHUNK), 1)
    held = spark.sparkContext.broadcast((counts, chunks))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, chunks = held.value
        for b in batches:
            if not len(b):
                continue
            first, second = shared.value.distances(_unit(_matrix(b.column(1))))
            for start in range(0, len(b), 200):
                found = [(i, cell, chunk) for i in range(start, min(start + 200, len(b)))
                         for cell in shared.value.visits(first[i], second[i], counts, enough)
                         for chunk in range(chunks[cell])]
                if found:
                    row, cell, chunk = np.array(found, np.int64).T
                    part = b.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(cell), pa.array(chunk)],
                                                     names=["query_id", "query", "__cell", "__chunk"])

    def best(asked: pa.Table, there: pa.Table) -> pa.Table:
        ids, keys, out = asked["query_id"].to_numpy(), there[key].to_numpy(), []
        if len(ids) and len(keys):
            q, x = _matrix(asked["query"]), _matrix(there[vector])
            x_norm = np.sqrt(np.einsum("ij,ij->i", x, x))
            for a in range(0, len(q), 256):
                near = (_unit(q[a:a + 256]) @ (x / x_norm[:, None]).T)
                near[ids[a:a + 256, None] == keys] = -np.inf
                least = np.partition(near, -min(k, len(keys)), axis=1)[:, -min(k, len(keys))]
                i, j = np.nonzero((near >= least[:, None] - 1e-12) & (near > -np.inf))
                i += a
                score = np.einsum("ij,ij->i", q[i], x[j]) / (np.sqrt(np.einsum("ij,ij->i", q[i], q[i])) * x_norm[j])
                order = np.lexsort((keys[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                nth = np.arange(len(i)) - np.searchsorted(i, i)
                out.append((ids[i[nth < k]], keys[j[nth < k]], score[nth < k]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", key, "score"), (columns[0].astype(np.int64), columns[1].astype(np.int64), columns[2]), strict=True)))

    asked = queries.select(F.col(key).cast("long").alias("query_id"), F.col(vector).alias("query")).where(
        F.col("query_id").isNotNull() & usable("query") & (F.size("query") == (length["n"] if length else 0)))
    asked = asked.mapInArrow(visit, asked.select("*").schema.add("__cell", "long").add("__chunk", "long"))
    sizes = spark.createDataFrame([(int(c), int(chunks[c])) for c in np.flatnonzero(chunks > 1)], "__cell long, __chunks long")
    placed = (placed.withColumn(key, F.col(key).cast("long")).join(F.broadcast(sizes), "__cell", "left")
              .withColumn("__chunk", F.pmod(F.xxhash64(key), F.coalesce("__chunks", F.lit(1))).cast("long")))
    found = (asked.groupBy("__cell", "__chunk").cogroup(placed.groupBy("__cell", "__chunk"))
             .applyInArrow(best, f"query_id long, `{key}` long, score double"))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), key)
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", key, "score"))
