"""K-means clusters of integer vectors, with exact arithmetic and few distances.

After a round, each vector knows its distance to its own centroid and a lower bound for all others.
When centroids move, the bound is loosened by what the moves can take from it, and only vectors whose
own distance no longer lies below it are compared with every centroid. A centroid c that moves to c'
comes closer to a vector x by at most |c' - c| times the cosine of the angle at c between x and the move.
All vectors of a cluster lie in a sphere around its centroid, and in the plane through that centre
and the move, the sphere's tangent from c gives the smallest such angle. A move sideways or away thus
loosens the bound by less than its length, or even tightens it.

Vectors are stored in blocks: one row holds thousands of vectors, their state and their sums per
cluster. A round reads the last table of blocks and writes the next one; new centroids come from the
sums alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import fresh_path

#: Rounding in bounds is far below this share of a distance.
MARGIN = 1e-9
#: Squared distances between vectors up to this size are exact in double precision (times dimensions up to 256).
EXACT = 1 << 21
HELD = 1 << 26


@dataclass
class Centroids:
    """Integer centroids, and what loosens the bound of each cluster's vectors since the round before."""

    at: np.ndarray
    loosened: np.ndarray

    def moved(self, new: np.ndarray, radius: np.ndarray) -> Centroids:
        """`radius`: greatest distance of a cluster's vectors to its centroid, before the move."""
        old, k = self.at.astype(float), len(self.at)
        step = new.astype(float) - old
        length = np.linalg.norm(step, axis=1)
        away = old[:, None] - old[None]  # from centroid j (second axis) to the sphere's centre (first)
        far = np.linalg.norm(away, axis=2)
        with np.errstate(divide="ignore", invalid="ignore"):
            angle = np.arccos(np.clip(np.einsum("ajd,jd->aj", away, step) / (far * length), -1, 1))
            tangent = np.arcsin(np.clip(radius[:, None] / far, 0, 1))
            closer = np.cos(np.maximum(angle - tangent, 0)) * length
        closer = np.where(far > radius[:, None], closer, length)
        closer = np.where(length > 0, closer, 0.0)
        closer[np.arange(k), np.arange(k)] = -np.inf
        loosened = closer.max(axis=1) if k > 1 else np.zeros(k)
        return Centroids(new, loosened + MARGIN * (length.max(initial=0) + far.max(initial=0)))


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of each vector to each centroid, as integers."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) <= EXACT and vectors.shape[1] <= 256:
        v, c = vectors.astype(float), centroids.astype(float)
        return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign(vectors: np.ndarray, centroids: Centroids, cluster: np.ndarray | None, bound: np.ndarray | None
           ) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest centroid of each vector (ties: the smaller number), squared distance, bound, and vectors scanned."""
    at = centroids.at
    if cluster is None:
        cluster, bound = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        own, unsure = np.zeros(len(vectors), np.int64), np.arange(len(vectors))
    else:
        cluster = cluster.copy()
        bound = bound - centroids.loosened[cluster]
        own = np.zeros(len(vectors), np.int64)
        for k in np.unique(cluster):
            mine = cluster == k
            own[mine] = squared_distances(vectors[mine], at[k:k + 1])[:, 0]
        unsure = np.flatnonzero(np.sqrt(own) >= bound * (1 - MARGIN)) if len(at) > 1 else np.empty(0, int)
    if len(unsure):
        every = squared_distances(vectors[unsure], at)
        nearest = every.argmin(axis=1)
        cluster[unsure], own[unsure] = nearest, every[np.arange(len(unsure)), nearest]
        every[np.arange(len(unsure)), nearest] = np.iinfo(np.int64).max
        bound[unsure] = np.sqrt(every.min(axis=1))
    return cluster, own, bound, len(unsure)


def block_schema(id_type: str) -> str:
    return (f"ids array<{id_type}>, vectors binary, clusters binary, bounds binary, distances binary, "
            "scanned long, counts array<long>, inertia array<long>, furthest array<long>, sums array<long>")


def blocks_of(ids: pa.Array, vectors: np.ndarray, centroids: Centroids, cluster: np.ndarray | None = None,
              bound: np.ndarray | None = None) -> pa.RecordBatch:
    """One block: the vectors with their state under these centroids, and sums per cluster."""
    cluster, own, bound, scanned = assign(vectors, centroids, cluster, bound)
    k, width = centroids.at.shape
    counts, inertia, furthest, sums = (np.zeros(s, np.int64) for s in (k, k, k, (k, width)))
    for c in np.unique(cluster):
        mine = cluster == c
        counts[c], inertia[c], furthest[c], sums[c] = mine.sum(), own[mine].sum(), own[mine].max(), vectors[mine].sum(axis=0)
    columns = {
        "ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        **{name: pa.array([x.tobytes()], pa.binary()) for name, x in (
            ("vectors", vectors.astype("<i8" if np.abs(vectors).max(initial=0) >> 31 else "<i4")),
            ("clusters", cluster.astype("<i4")), ("bounds", bound.astype("<f8")), ("distances", own.astype("<i8")))},
        "scanned": pa.array([scanned], pa.int64()),
        **{name: pa.array([x.ravel().tolist()], pa.list_(pa.int64())) for name, x in (
            ("counts", counts), ("inertia", inertia), ("furthest", furthest), ("sums", sums))}}
    return pa.RecordBatch.from_pydict(columns)


def first_blocks(vectors: DataFrame, width: int, centroids: Centroids) -> DataFrame:
    """Blocks of a table (id, vector array<long>), every vector compared with every centroid."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield blocks_of(batch["id"], batch["vector"].flatten().to_numpy().reshape(-1, width), centroids)

    return vectors.mapInArrow(make, block_schema(dict(vectors.dtypes)["id"]))


def next_blocks(blocks: DataFrame, width: int, centroids: Centroids) -> DataFrame:
    """The same vectors under moved centroids."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                ids = batch["ids"].slice(k, 1).flatten()
                raw = batch["vectors"][k].as_buffer()
                vectors = np.frombuffer(raw, f"<i{raw.size // (len(ids) * width)}").reshape(-1, width).astype(np.int64)
                yield blocks_of(ids, vectors, centroids, np.frombuffer(batch["clusters"][k].as_buffer(), "<i4"),
                                np.frombuffer(batch["bounds"][k].as_buffer(), "<f8"))

    return blocks.select("ids", "vectors", "clusters", "bounds").mapInArrow(move, blocks.schema)


def totals(blocks: DataFrame, name: str, pick: str = "sum") -> np.ndarray:
    """One of the blocks' per-cluster columns, put together over all blocks. Its length doesn't depend on the data."""
    values = blocks.select(F.posexplode(name).alias("place", "value"))
    value = F.sum(F.col("value").cast("decimal(38,0)")) if pick == "sum" else F.max("value")
    rows = values.groupBy("place").agg(value.alias("value")).collect()
    return np.array([int(r["value"]) for r in sorted(rows, key=lambda r: r["place"])], dtype=object)


def remove(spark: SparkSession, path: str) -> None:
    """Remove the table of a round that is over; `path` was made by this run."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(where, True)


def integer_vectors(vectors: DataFrame, width: int, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(vec_id, vector): each component times `scale`, rounded down. Vectors of another length, or with
    a component that is null or not finite, are left out, as are null vectors."""
    usable = (F.size(vector_col) == width) & F.forall(vector_col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.where(usable).select(F.col(id_col).alias("vec_id"), F.transform(
        vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 8, rounds: int = 10, id_col: str = "vec_id",
                    vector_col: str = "vector") -> DataFrame:
    """Cluster integer vectors by k-means: vec_id, cluster, distance, cluster_inertia, inertia, centroid.

    `vector_col` holds arrays of integers, of one length and without nulls; components are held within
    2^26 of zero, so that no distance overflows. The vectors with the smallest values of `first` become
    the centroids, in that order. Each round assigns every vector to the nearest centroid (ties go to
    the smaller number) and replaces each centroid that has vectors by their mean, rounded down; at the
    end vectors are assigned once more. `distance` is squared, and an inertia its sum over a cluster or
    over all vectors. With fewer vectors than `clusters`, each is a centroid. Every row gives a row,
    repeated rows and null ids too. Other columns are ignored.
    """
    spark = vectors.sparkSession
    held = F.transform(vector_col, lambda x: F.greatest(F.least(x, F.lit(HELD)), F.lit(-HELD)).cast("long"))
    rows = vectors.select(F.col(id_col).alias("id"), held.alias("vector"), first.alias("place"))
    start = [r["vector"] for r in rows.orderBy("place", "vector").limit(clusters).collect()]
    output = f"vec_id {dict(rows.dtypes)['id']}, cluster int, distance long"
    if not start:
        return spark.createDataFrame([], f"{output}, cluster_inertia long, inertia long, centroid array<long>")
    k, width = len(start), len(start[0])
    centroids, stored = Centroids(np.array(start, np.int64), np.zeros(k)), None
    blocks = first_blocks(rows.select("id", "vector"), width, centroids)
    for assigned in range(rounds + 1):
        path = fresh_path(spark, "clusters")
        blocks.write.parquet(path)
        blocks = spark.read.parquet(path)
        if stored:
            remove(spark, stored)
        stored = path
        if assigned < rounds:
            counts, sums = totals(blocks, "counts"), totals(blocks, "sums").reshape(k, width)
            means = [s // n if n else c for n, s, c in zip(counts, sums, centroids.at)]
            centroids = centroids.moved(np.array(means, np.int64), np.sqrt(totals(blocks, "furthest", "max").astype(float)))
            blocks = next_blocks(blocks, width, centroids)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, cluster, distance in zip(*(batch[name] for name in ("ids", "clusters", "distances"))):
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(np.frombuffer(cluster.as_buffer(), "<i4")),
                                                  pa.array(np.frombuffer(distance.as_buffer(), "<i8"))], ["vec_id", "cluster", "distance"])

    inertia = [int(x) for x in totals(blocks, "inertia")]
    found = spark.createDataFrame([(c, inertia[c], sum(inertia), centroids.at[c].tolist()) for c in range(k)],
                                  "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    vectors = blocks.select("ids", "clusters", "distances").mapInArrow(unpack, output)
    return vectors.join(F.broadcast(found), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")
