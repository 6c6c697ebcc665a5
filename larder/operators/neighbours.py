"""The exact nearest neighbours of every row, without comparing all pairs.

Rows are dealt into cells around pivots, a sample of the rows. Each row first looks around in its own
cell. The distance to the last neighbour found is a bound: by the triangle inequality a cell whose
nearest possible row lies farther away cannot improve the result, and most cells are ruled out so. The
row then visits the few that remain. Rows with equal vectors are searched once, as one point with at most
as many ids as can matter, so frequent values make no cell larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.session import fresh_dir

#: Points of one cell, on average, and most cells (their pivots are sent to every task).
CELL_POINTS = 1_000
MAX_CELLS = 20_000
#: Numbers in one matrix of coordinate differences (32 MB).
MATRIX_NUMBERS = 4_000_000
#: Room for rounding in comparisons of distances.
SLACK = 1 + 1e-9

NEAR = "array<struct<distance: double, id: long>>"


def _vectors(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = column.to_pylist()
    return np.array(rows, float).reshape(len(rows), -1)


def _distances(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Distances of the rows of ``a`` to all of ``b``, some rows at a time."""
    step = max(1, MATRIX_NUMBERS // max(1, b.size))
    for i in range(0, len(a), step):
        yield slice(i, i + step), np.sqrt(((a[i : i + step, None] - b) ** 2).sum(2))


def _nearest_ids(points: np.ndarray, cell: np.ndarray, ids: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For each point the ``n`` nearest rows of a cell: distances and ids, infinite and -1 where it has
    fewer. ``ids`` lists the rows of each of the cell's points, -1 for none."""
    near, found = np.full((len(points), n), np.inf), np.full((len(points), n), -1)
    for s, distance in _distances(points, cell):
        best = np.argpartition(distance, n - 1, 1)[:, :n] if distance.shape[1] > n else np.tile(np.arange(distance.shape[1]), (len(distance), 1))
        rows = ids[best].reshape(len(distance), -1)
        far = np.repeat(np.take_along_axis(distance, best, 1), ids.shape[1], 1)
        far[rows < 0] = np.inf
        order = np.argsort(far, 1, kind="stable")[:, :n]
        near[s, : order.shape[1]] = np.take_along_axis(far, order, 1)
        found[s, : order.shape[1]] = np.take_along_axis(rows, order, 1)
    return near, found


def _near_column(near: np.ndarray, found: np.ndarray, within: np.ndarray) -> pa.Array:
    """Neighbours as lists, without those beyond each row's bound."""
    keep = (found >= 0) & (near <= within[:, None])
    offsets = np.append(0, np.cumsum(keep.sum(1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays([pa.array(near[keep]), pa.array(found[keep])], ["distance", "id"]))


def _padded(ids: pa.ChunkedArray, n: int) -> np.ndarray:
    out = np.full((len(ids), n), -1)
    for i, listed in enumerate(ids.to_pylist()):
        out[i, : len(listed)] = listed
    return out


def _place_rows(pivots: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell, away = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
            for s, distance in _distances(_vectors(batch["v"]), pivots):
                cell[s], away[s] = distance.argmin(1), distance.min(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell), pa.array(away)], ["point", "ids", "v", "cell", "away"])

    return rows


def _own_cell(n: int):
    def search(table: pa.Table) -> pa.Table:
        v = _vectors(table["v"])
        near, found = _nearest_ids(v, v, _padded(table["ids"], n), n)
        return pa.table({"point": table["point"], "v": table["v"], "cell": table["cell"], "near": _near_column(near, found, near[:, -1]), "bound": near[:, -1]})

    return search


def _visit_rows(pivots: np.ndarray, radius: np.ndarray, size: np.ndarray, n: int):
    """Which other cells each point has to visit."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            v, own, bound = _vectors(batch["v"]), batch["cell"].to_numpy(), batch["bound"].to_numpy().copy()
            for s, distance in _distances(v, pivots):
                for i in np.flatnonzero(np.isinf(bound[s])):  # too few rows in its cell: take whole cells until there are enough
                    order = np.argsort(distance[i] + radius)
                    enough = np.searchsorted(np.cumsum(size[order]), n)
                    if enough < len(order):
                        bound[s.start + i] = (distance[i] + radius)[order[enough]]
                open_cells = distance - radius <= bound[s, None] * SLACK
                open_cells &= size > 0
                open_cells[np.arange(len(distance)), own[s]] = False
                row, cell = np.nonzero(open_cells)
                # a row of another cell is nearer to that cell's pivot, so it lies beyond the plane half-way
                home = distance[row, own[s][row]]
                between = np.sqrt(((pivots[cell] - pivots[own[s][row]]) ** 2).sum(1))
                plane = (distance[row, cell] ** 2 - home**2) / np.maximum(2 * between, 1e-300)
                reached = plane <= bound[s][row] * SLACK + 1e-9
                row, cell = row[reached], cell[reached]
                at = pa.array(row + s.start)
                yield pa.RecordBatch.from_arrays(
                    [batch["point"].take(at), batch["v"].take(at), pa.array(bound[s][row]), pa.array(cell.astype(np.int32))], ["point", "v", "bound", "cell"]
                )

    return rows


def _visited_cell(n: int):
    def search(visitors: pa.Table, cell: pa.Table) -> pa.Table:
        if not len(visitors) or not len(cell):
            return pa.table({"point": pa.array([], pa.int64()), "near": pa.array([], pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())])))})
        near, found = _nearest_ids(_vectors(visitors["v"]), _vectors(cell["v"]), _padded(cell["ids"], n), n)
        return pa.table({"point": visitors["point"], "near": _near_column(near, found, visitors["bound"].to_numpy() * SLACK)})

    return search


def nearest_rows(rows: DataFrame, k: int, key: str = "product_id", vec: str = "scaled") -> DataFrame:
    """The ``k`` other rows at the least Euclidean distance from each row, or all others if fewer.

    ``key`` is unique and a long, ``vec`` an array of numbers without nulls, of one length. Returns ``key``,
    ``position`` (from 1, nearest first), ``neighbour_id`` and ``distance``. Of equally distant rows any may be
    listed.
    """
    spark, n = rows.sparkSession, k + 1  # a row is the first of its own neighbours
    rows = rows.select(F.col(key).alias("id"), F.col(vec).cast("array<double>").alias("v"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    first_ids = rows.withColumn("n", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("n") <= n)
    points = stored(first_ids.groupBy("v").agg(F.min("id").alias("point"), F.collect_list("id").alias("ids")).select("point", "ids", "v"), "points")
    cells = min(MAX_CELLS, points.count() // CELL_POINTS + 1)
    pivots = np.array([r["v"] for r in points.orderBy(F.xxhash64("point")).limit(cells).select("v").collect()], float)
    if not len(pivots):
        return spark.createDataFrame([], f"{key} long, position int, neighbour_id long, distance double")
    placed = stored(points.mapInArrow(_place_rows(pivots), "point long, ids array<long>, v array<double>, cell int, away double"), "cells")
    radius, size = np.zeros(len(pivots)), np.zeros(len(pivots))
    for cell, away, rows_in in placed.groupBy("cell").agg(F.max("away"), F.sum(F.size("ids"))).collect():  # one row per pivot
        radius[cell], size[cell] = away, rows_in
    first = stored(placed.groupBy("cell").applyInArrow(_own_cell(n), f"point long, v array<double>, cell int, near {NEAR}, bound double"), "own_cells")
    visits = first.select("point", "v", "cell", "bound").mapInArrow(_visit_rows(pivots, radius, size, n), "point long, v array<double>, bound double, cell int")
    second = visits.groupBy("cell").cogroup(placed.select("cell", "ids", "v").groupBy("cell")).applyInArrow(_visited_cell(n), f"point long, near {NEAR}")
    merged = first.select("point", "near").union(second).groupBy("point").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, n).alias("near"))
    found = merged.join(points.select("point", "v"), "point").select("v", "near")
    others = F.slice(F.filter("near", lambda other: other["id"] != F.col("id")), 1, k)
    listed = rows.join(found, "v").select("id", F.posexplode(others).alias("place", "other"))
    return listed.select(F.col("id").alias(key), (F.col("place") + 1).cast("int").alias("position"), F.col("other.id").alias("neighbour_id"), "other.distance")
