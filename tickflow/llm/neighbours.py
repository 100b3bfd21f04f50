"""Approximate nearest neighbours over a table of vectors, one graph per shard."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow.llm.graph_index import build_graph, level_vectors, search_graph

INDEX_SCHEMA = "shard int, node int, ids array<long>, vector array<double>, layers array<array<int>>"


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` of the rows whose vector is neither null, empty nor zero and has finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return rows.select(F.col(id_col).alias("id"), vector.alias("vector")).where(
        sound.eqNullSafe(True) & F.exists("vector", lambda x: x != 0)
    )


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of arrays of one length as a two-dimensional array."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def build_index(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = 100_000, least_shards: int = 16
) -> DataFrame:
    """The graph index: a row per distinct vector of a shard, with the ids that have it.

    ``layers`` holds the node's neighbours in each layer it belongs to, the
    bottom layer first. Rows go to shards by a hash of their id, so a vector
    that many rows share is spread over all of them. ``shard_rows`` bounds what a
    worker holds. All vectors must have one length; null, zero and non-finite ones
    take no part.
    """
    vectors = usable_vectors(rows, id_col, vector_col)
    shards = max(least_shards, math.ceil(vectors.count() / shard_rows))

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        values, ids = matrix(table["vector"]), table["id"].to_numpy()
        _, first, owner = np.unique(values, axis=0, return_index=True, return_inverse=True)
        nodes = np.random.default_rng(0).permutation(len(first))
        members = np.split(ids[np.argsort(owner, kind="stable")], np.cumsum(np.bincount(owner))[:-1])
        values = values[first[nodes]]
        layers = build_graph(level_vectors(values))
        return pa.table({
            "shard": pa.array([key[0].as_py()] * len(nodes), pa.int32()),
            "node": pa.array(range(len(nodes)), pa.int32()),
            "ids": pa.array([members[node] for node in nodes], pa.list_(pa.int64())),
            "vector": pa.array(list(values), pa.list_(pa.float64())),
            "layers": pa.array(
                [[layer[node] for layer in reversed(layers) if node < len(layer)] for node in range(len(nodes))],
                pa.list_(pa.list_(pa.int32())),
            ),
        })

    sharded = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    return sharded.repartition(4 * shards, "shard").groupBy("shard").applyInArrow(build, INDEX_SCHEMA)


def flat_layers(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The neighbour array of each layer, topmost first, of nodes in order."""
    nodes = column.combine_chunks()
    depth = nodes.value_lengths().to_numpy()
    rows = matrix(pa.chunked_array([nodes.flatten()]))
    begins = np.cumsum(depth) - depth
    return [rows[begins[depth > layer] + layer] for layer in reversed(range(depth.max()))]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 20,
    block_rows: int = 50_000,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest rows of the index.

    Nearest means the largest inner product in double precision; ties go to
    the smaller id, and a row is never its own neighbour. Every shard is
    searched and the results merged. Queries go to the shards in blocks of
    about ``block_rows``. A query without a usable vector has no rows; if
    fewer neighbours exist, all are given.
    """
    asked = usable_vectors(queries, id_col, vector_col)
    blocks = max(1, math.ceil(asked.count() / block_rows))
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    tasks = 4 * (last_shard + 1) * blocks

    def search(table: pa.Table, asked: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(table) and len(asked):
            table = table.sort_by("node")
            values, ids, members = matrix(table["vector"]), asked["id"].to_numpy(), table["ids"].to_pylist()
            wanted = matrix(asked["vector"])
            points = level_vectors(values)
            levelled = np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32)
            near = search_graph(points, flat_layers(table["layers"]), levelled)
            for query, vector, nodes in zip(ids.tolist(), wanted, near):
                nodes = nodes[nodes >= 0]
                scores = (values[nodes] * vector).sum(axis=1)
                hits = sorted(
                    (-score, other) for score, node in zip(scores.tolist(), nodes.tolist())
                    for other in members[node][: neighbours + 1] if other != query
                )[:neighbours]
                found["query_id"] += [query] * len(hits)
                found["vec_id"] += [other for _, other in hits]
                found["score"] += [-score for score, _ in hits]
        return pa.table(found, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")
    tables = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    spread = asked.withColumn("block", block).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(last_shard))))
    found = (
        tables.repartition(tasks, "shard", "block").groupBy("shard", "block")
        .cogroup(spread.repartition(tasks, "shard", "block").groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("away"), "vec_id")))
    ranked = found.groupBy("query_id").agg(F.slice(best, 1, neighbours).alias("best"))
    return ranked.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("hit.vec_id").alias("vec_id"),
        (-F.col("hit.away")).alias("score"),
    )
