"""Whitening of embeddings: centred, turned to their principal directions and scaled to unit variance."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.spectrum import leading_eigenpairs
from tickflow.session import new_work_dir

STEPS = 256
LONG_MAX = 2**63 - 1


def grid_points(vector: Column) -> Column:
    """A vector's components in whole steps of 1/256, rounded down; null if one of them is null or not finite, or none is there."""
    parts = vector.cast("array<double>")
    sound = F.forall(parts, lambda part: part.isNotNull() & ~F.isnan(part) & (F.abs(part) < F.lit(float("inf"))))
    return F.when(sound & (F.size(parts) > 0), F.transform(parts, lambda part: F.floor(part * STEPS).cast("long")))


def point_matrix(column: pa.Array) -> np.ndarray:
    """A column of arrays of one length, as rows."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def centred(points: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """``count`` times each point, less the sums: whole numbers, of Python's kind where 64 bits could overflow."""
    largest = max(int(np.abs(points).max(initial=0)), 1) * count + max(map(abs, sums))
    kind = np.int64 if largest < LONG_MAX else object
    return points.astype(kind) * count - np.array(sums, kind)


def added_matrices(points: DataFrame, size: int, block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``block(points)``, a matrix of ``size`` rows, over all points."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            total += block(point_matrix(batch["point"]))
        rows = pa.array(list(total), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), rows], ["line", "cells"])

    cells = points.select("point").mapInArrow(add, "line int, cells array<double>").select("line", F.posexplode("cells"))
    found = np.zeros((size, size))
    for line, place, value in cells.groupBy("line", "pos").agg(F.sum("col")).collect():
        found[line, place] = value
    return found


def whiten(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """Each vector's leading whitened components, one row for each: the id column and

    ``component``: its number, by falling variance; ``n``: the distinct vectors
    that the statistics come from; ``deviation``: the squared distance from
    their mean, times the square of ``n``, in whole steps (null beyond 64
    bits); ``whitened``: the coordinate; ``explained``: the component's share
    of the variance; ``identity_error``: how far the covariance of the
    whitened vectors is from the identity.

    Components are rounded down to steps of 1/256, and copies of a vector
    count once in the statistics. Rows whose vector is null, empty or holds
    null or non-finite entries are left out; repeated rows and null ids are
    rows like any other, and other columns do not matter. All vectors must
    have one length. Directions without variance have no component, so vectors
    that are all equal, and empty tables, give no rows. The driver holds
    matrices of the vectors' length, never vectors.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col(id_col).alias("id"), grid_points(F.col(vector_col)).alias("point")).where("point is not null")
    folder = new_work_dir(spark, "distinct-vectors")
    usable.select("point").distinct().write.option("compression", "zstd").parquet(folder)
    points = spark.read.parquet(folder)
    schema = (
        f"{id_col} {rows.schema[id_col].dataType.simpleString()}, component int, n long, deviation long,"
        " whitened double, explained double, identity_error double"
    )

    def part_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = point_matrix(batch["point"])
            # Halves of 32 bits, whose sums stay within 64.
            high, low = (values >> 32).sum(axis=0), (values & 0xFFFFFFFF).sum(axis=0)
            places = pa.array(range(len(high)), pa.int32())
            rows_here = pa.array([len(values)] * len(high), pa.int64())
            yield pa.RecordBatch.from_arrays([places, rows_here, pa.array(high), pa.array(low)], ["place", "n", "high", "low"])

    parts = points.mapInArrow(part_sums, "place int, n long, high long, low long").groupBy("place")
    totals = parts.agg(F.sum("n"), *[F.sum(F.col(half).cast("decimal(38,0)")) for half in ("high", "low")]).orderBy("place").collect()
    if not totals:
        return spark.createDataFrame([], schema)
    count, sums = totals[0][1], [(int(high) << 32) + int(low) for _, _, high, low in totals]

    def products(values: np.ndarray) -> np.ndarray:
        apart = centred(values, count, sums).astype(float) / count
        return apart.T @ apart

    covariance = added_matrices(points, len(sums), products) / count
    values, directions = leading_eigenpairs((covariance + covariance.T) / 2, components)
    explained = (values / np.trace(covariance)).tolist()
    scaled = directions / np.sqrt(values)
    if not explained:
        return spark.createDataFrame([], schema)

    def whitened(values: np.ndarray) -> np.ndarray:
        return (centred(values, count, sums).astype(float) / count) @ scaled

    def whitened_products(values: np.ndarray) -> np.ndarray:
        found = whitened(values)
        return found.T @ found

    spread = added_matrices(points, len(explained), whitened_products) / count
    error = float(np.abs(spread - np.eye(len(explained))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, times = point_matrix(batch["point"]), len(explained)
            apart = centred(values, count, sums)
            if len(values) and int(np.abs(apart).max()) ** 2 * len(sums) > LONG_MAX:
                apart = apart.astype(object)
            squares = [total if total <= LONG_MAX else None for total in (apart * apart).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(np.repeat(np.arange(len(values)), times))),
                    pa.array(np.tile(np.arange(1, times + 1, dtype=np.int32), len(values))),
                    pa.array(np.full(len(values) * times, count)),
                    pa.array([total for total in squares for _ in range(times)], pa.int64()),
                    pa.array(whitened(values).ravel()),
                    pa.array(np.tile(explained, len(values))),
                    pa.array(np.full(len(values) * times, error)),
                ],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return usable.mapInArrow(project, schema)
