"""Exact top-k search by inner product, as a Voronoi kNN join.

Queries and data are grouped by their nearest pivot. The groups' sizes and radii bound
every score between two groups from below and above, so each group of queries knows a
score that its k-th best reaches at least, and which groups of data cannot reach it.
Only the others are copied to it, in blocks of bounded size; each block is solved locally
with a matrix product, and the best of all blocks are ranked.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Queries of a group and data rows of a block that meet in one task, on average.
QUERY_BLOCK = 1000
DATA_BLOCK = 16_384
LEAST_PIVOTS, MOST_PIVOTS = 8, 1000
_EXACT = 2.0**53

NEIGHBOURS = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
        if isinstance(vectors, pa.ChunkedArray):
            vectors = pa.concat_arrays(vectors.chunks)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _in_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add the nearest pivot (cell) and the distance to it."""
    norms = (pivots**2).sum(axis=1)

    @F.arrow_udf("struct<cell int, distance double>")
    def nearest(vector: pa.Array) -> pa.Array:
        rows = _matrix(vector).astype(np.float64)
        squares = (rows**2).sum(axis=1)[:, None] + norms - 2 * rows @ pivots.T
        cell = squares.argmin(axis=1)
        distance = np.linalg.norm(rows - pivots[cell], axis=1)
        return pa.StructArray.from_arrays([pa.array(cell, pa.int32()), pa.array(distance)], ["cell", "distance"])

    return vectors.withColumn("near", nearest("vector")).select("vec_id", "vector", "near.cell", "near.distance")


def _needed(pivots: np.ndarray, data: dict[int, tuple[int, float]], queries: dict[int, float], k: int) -> dict[int, list[int]]:
    """For every cell of data, the cells of queries that may find one of their k best in it."""
    cells = np.array(sorted(data))
    count, radius = np.array([data[c][0] for c in cells]), np.array([data[c][1] for c in cells])
    needed: dict[int, list[int]] = {int(c): [] for c in cells}
    for own, reach in queries.items():
        centre = pivots[cells] @ pivots[own]
        slack = np.linalg.norm(pivots[own]) * radius + reach * (np.linalg.norm(pivots[cells], axis=1) + radius)
        slack += 1e-9 * (np.abs(centre) + slack + 1)
        order = np.argsort(slack - centre)
        enough = np.flatnonzero(np.cumsum(count[order]) > k)
        least = (centre - slack)[order[enough[0]]] if len(enough) else -np.inf
        for cell in cells[centre + slack >= least]:
            needed[int(cell)].append(own)
    return needed


def _solve(k: int, left: pa.Table, right: pa.Table) -> pa.Table:
    """The k best data rows of one block for every query of one group."""
    found: list[list[np.ndarray]] = [[], [], []]
    if left.num_rows and right.num_rows:
        ids, own = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        queries, rows = _matrix(left["vector"]), _matrix(right["vector"])
        largest = float(np.abs(queries.astype(np.float64)).max()) * float(np.abs(rows.astype(np.float64)).max()) * rows.shape[1]
        if largest < _EXACT:
            rows = rows.astype(np.float64)
        for at in range(0, len(own), 128):
            scores = (queries[at: at + 128].astype(rows.dtype) @ rows.T).astype(np.int64)
            for query, score in zip(own[at: at + 128], scores, strict=True):
                allowed = np.flatnonzero(ids != query)
                if len(allowed) > k:
                    reached = score[allowed]
                    allowed = allowed[reached >= np.partition(reached, len(reached) - k)[len(reached) - k]]
                best = allowed[np.lexsort((ids[allowed], -score[allowed]))][:k]
                for column, values in zip(found, (np.full(len(best), query), ids[best], score[best]), strict=True):
                    column.append(values)
    columns = [np.concatenate(c) if c else np.zeros(0, dtype=np.int64) for c in found]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score of the k highest inner products of every query.

    Both tables have vec_id (long) and vector (array of long). A query is compared with
    every row but those of its own vec_id; equal scores go to the smaller vec_id. Queries
    that share a vec_id are answered once. Rows with a NULL id or vector, and vectors that
    differ in length from most others, take no part. Scores must fit 63 bits. Fewer than k
    other rows give fewer results; an empty table gives none.
    """
    lengths = vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)).groupBy(F.size("vector").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), "length").first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usable = F.col("vec_id").isNotNull() & (F.size("vector") == common["length"])
    data = vectors.where(usable).select("vec_id", "vector")
    asked = queries.where(usable).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked_count = asked.count()
    pivot_count = min(MOST_PIVOTS, max(LEAST_PIVOTS, math.ceil(asked_count / QUERY_BLOCK)))
    drawn = data.orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(pivot_count).toArrow()
    pivots = np.unique(_matrix(drawn["vector"]).astype(np.float64), axis=0)

    data, asked = _in_cells(data, pivots), _in_cells(asked, pivots)
    summary = {r["cell"]: (r["n"], r["radius"]) for r in data.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    reach = {r["cell"]: (r["n"], r["radius"]) for r in asked.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    if not reach:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    needed = _needed(pivots, summary, {cell: radius for cell, (_, radius) in reach.items()}, k)
    blocks = math.ceil(sum(n for n, _ in summary.values()) / DATA_BLOCK)
    pieces = {cell: math.ceil(n / QUERY_BLOCK) for cell, (n, _) in reach.items()}

    def lookup(values: dict[int, Column]) -> Column:
        return F.create_map(*[x for cell, value in values.items() for x in (F.lit(cell), value)])[F.col("cell")]

    groups = {cell: F.array(*[F.struct(F.lit(own).alias("cell"), F.lit(piece).alias("piece")) for own in owns for piece in range(pieces[own])])
              for cell, owns in needed.items() if owns}
    copied = data.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)).alias("block"),
                         F.explode(lookup(groups)).alias("to")).select("to.cell", "to.piece", "block", "vec_id", "vector")
    piece = F.pmod(F.xxhash64("vec_id"), lookup({cell: F.lit(n) for cell, n in pieces.items()})).cast("int")
    spread = asked.select("cell", piece.alias("piece"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"),
                          "vec_id", "vector")
    task = ["cell", "piece", "block"]
    found = spread.groupBy(*task).cogroup(copied.groupBy(*task)).applyInArrow(lambda a, b: _solve(k, a, b), NEIGHBOURS)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product of components in 64ths."""
    embeddings = spark.read.parquet(f"{location}/embeddings.parquet").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = embeddings.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x * 64)).alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
