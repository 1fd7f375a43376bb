"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut in two halves, and each half is coded by the nearest of a few
centres; a pair of codes is a cell.  What a half can add to an inner product is
bounded by its centre and the radius around it.  An anchor visits cells in falling
order of the summed bounds of both halves (a heap over two sorted lists) and stops
when no unvisited cell can change its answer, so answers are exact.

Cells are dealt to tasks in ranges, large cells over several tasks, and every
anchor is sent to all of them: a stated set of queries against all rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.llm.stored import stored
from lodgewise.llm.topk import usable

SCALE = 256               # steps per unit that components are rounded down to
SAMPLE = 4096             # vectors that the centres are fitted on; every vector is indexed
CELL_ROWS = 500           # vectors in a cell on average, as far as MAX_CODES allows
MAX_CODES = 64            # centres per half
TASK_ROWS = (2_000, 200_000)  # fewest and most vectors of one task on average
SLACK = 1e-9              # relative allowance for rounding in the bounds


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((centers ** 2).sum(1) - 2 * points @ centers.T).argmin(1)


def fit_centers(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` groups of points, by repeated averaging."""
    centers = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        code = nearest_center(points, centers)
        for c in np.unique(code):
            centers[c] = points[code == c].mean(0)
    return centers


class Cells:
    """The vectors of one task, sorted by cell, with the radius around each centre."""

    def __init__(self, cells: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                 centers: tuple[np.ndarray, np.ndarray]):
        order = np.argsort(cells, kind="stable")
        cells, self.ids, self.labels, self.vectors = cells[order], ids[order], labels[order], vectors[order]
        self.centers, self.half = centers, centers[0].shape[1]
        codes = np.divmod(cells, len(centers[1]))
        self.radii = []
        for points, code, middle in zip(self._halves(self.vectors), codes, centers, strict=True):
            radius = np.full(len(middle), -np.inf)  # a code that no vector here has stays out of reach
            np.maximum.at(radius, code, np.sqrt(((points - middle[code]) ** 2).sum(1)))
            self.radii.append(radius)
        found, first = np.unique(cells, return_index=True)
        self.rows = {divmod(int(c), len(centers[1])): slice(lo, hi)
                     for c, lo, hi in zip(found, first, [*first[1:], len(cells)], strict=True)}

    def _halves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return vectors[:, :self.half], vectors[:, self.half:]

    def bounds(self, queries: np.ndarray) -> list[np.ndarray]:
        """Per half, the most that a vector of each code can add to each query's inner product."""
        out = []
        for part, middle, radius in zip(self._halves(queries), self.centers, self.radii, strict=True):
            length = np.sqrt((part ** 2).sum(1))[:, None]
            reach = np.where(np.isfinite(radius), radius * (1 + SLACK) + SLACK * np.sqrt((middle ** 2).sum(1)), 0)
            out.append(np.where(np.isfinite(radius), part @ middle.T + length * reach, -np.inf))
        return out

    def visit(self, first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells that hold vectors, with their bounds, in falling order of the bounds."""
        one, two = np.argsort(-first), np.argsort(-second)
        ones, twos = first[one].tolist(), second[two].tolist()
        heap, pushed = [(-ones[0] - twos[0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            if bound == math.inf:
                return
            rows = self.rows.get((int(one[i]), int(two[j])))
            if rows is not None:
                yield -bound, rows
            for step in ((i + 1, j), (i, j + 1)):
                if step not in pushed and step[0] < len(ones) and step[1] < len(twos):
                    pushed.add(step)
                    heapq.heappush(heap, (-ones[step[0]] - twos[step[1]], *step))


def best_alike(cells: Cells, bounds: tuple[np.ndarray, np.ndarray], query: np.ndarray, own: int, label: int,
               k: int) -> list[tuple[float, int]]:
    """(-score, id) of the ``k`` best vectors of the query's label other than itself, best first."""
    best: list[tuple[float, int]] = []
    for bound, rows in cells.visit(*bounds):
        worst = -best[-1][0] if len(best) == k else -math.inf
        if bound < worst:
            break
        scores, ids = cells.vectors[rows] @ query, cells.ids[rows]
        fits = (cells.labels[rows] == label) & (scores >= worst) & (ids != own)
        if fits.any():
            best = heapq.nsmallest(k, [*best, *zip((-scores[fits]).tolist(), ids[fits].tolist(), strict=True)])
    return best


def best_in_windows(cells: Cells, bounds: tuple[np.ndarray, np.ndarray], query: np.ndarray, label: int,
                    windows: list[tuple[float, float]], k: int) -> list[list[tuple[float, int]]]:
    """Per window (lowest, highest score) the (-score, id) of its ``k`` best vectors of other labels."""
    best: list[list[tuple[float, int]]] = [[] for _ in windows]
    for bound, rows in cells.visit(*bounds):
        # a window is settled where no score to come can enter it or beat its last place
        bars = [-found[-1][0] if len(found) == k else low for found, (low, _) in zip(best, windows, strict=True)]
        if bound < min(bars):
            break
        scores = cells.vectors[rows] @ query
        other = cells.labels[rows] != label
        for w, (bar, (_, high)) in enumerate(zip(bars, windows, strict=True)):
            fits = other & (scores >= bar) & (scores <= high)
            if fits.any():
                best[w] = heapq.nsmallest(k, [*best[w], *zip((-scores[fits]).tolist(), cells.ids[rows][fits].tolist(), strict=True)])
    return best


def _matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class MultiIndex:
    """All vectors (id, label, v) with their cells, stored and dealt to tasks."""

    def __init__(self, rows: DataFrame):
        n = rows.count()
        sample = np.array([r["v"] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()], float)
        half = sample.shape[1] // 2
        codes = min(MAX_CODES, len(sample), math.ceil(math.sqrt(n / CELL_ROWS)))
        self.centers = fit_centers(sample[:, :half], codes), fit_centers(sample[:, half:], codes)
        centers = self.centers

        @F.pandas_udf("int")
        def cell(v: pd.Series) -> pd.Series:
            points = np.stack(v.to_list())
            return pd.Series(nearest_center(points[:, :half], centers[0]) * codes + nearest_center(points[:, half:], centers[1]))

        spark = rows.sparkSession
        fewest, most = TASK_ROWS
        self.tasks = max(1, math.ceil(n / most), min(int(spark.conf.get("spark.sql.shuffle.partitions")), n // fewest))
        self.rows = stored(rows.withColumn("cell", cell("v")), "vector-cells")
        # a cell's vectors take up a stretch of the tasks as long as their share of all vectors
        sizes = np.zeros(codes * codes)
        for row in self.rows.groupBy("cell").count().collect():
            sizes[row["cell"]] = row["count"]
        self.starts, self.shares = ((x * self.tasks / n).tolist() for x in (np.cumsum(sizes) - sizes, sizes))

    def _task(self) -> Column:
        at = F.col("cell") + 1
        along = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / float(1 << 20)
        place = F.element_at(F.lit(self.starts), at) + along * F.element_at(F.lit(self.shares), at)
        return F.least(F.floor(place), F.lit(self.tasks - 1)).cast("int")

    def search(self, anchors: DataFrame, find: Callable, schema: str) -> DataFrame:
        """Ask every task for every anchor (id, label, v, positives): ``find(cells, bounds, id, label, v, positives)``."""
        centers = self.centers
        held = self.rows.select(self._task().alias("task"), "cell", "id", "label", "v", F.lit(None).cast("array<long>").alias("positives"))
        asked = anchors.select(F.explode(F.sequence(F.lit(0), F.lit(self.tasks - 1))).alias("task"), F.lit(None).cast("int").alias("cell"),
                               "id", "label", "v", "positives")
        names = [c.split()[0] for c in schema.split(", ")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts, cells = [], None
            for batch in batches:
                columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in (2, 3)]
                vectors, indexed = _matrix(batch.column(4)), len(batch) - batch.column(1).null_count
                if indexed:  # these come first
                    parts.append((batch.column(1)[:indexed].to_numpy(), *(c[:indexed] for c in columns), vectors[:indexed]))
                if indexed == len(batch) or not parts:
                    continue
                cells = cells or Cells(*(np.concatenate(x) for x in zip(*parts, strict=True)), centers)
                ids, labels, queries = (c[indexed:] for c in (*columns, vectors))
                positives = batch.column(5)[indexed:].to_pylist()
                found = [row for i, (one, two) in enumerate(zip(*cells.bounds(queries), strict=True))
                         for row in find(cells, (one, two), int(ids[i]), labels[i], queries[i], positives[i])]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names)

        return (held.unionByName(asked).repartitionById(self.tasks, F.col("task"))
                .sortWithinPartitions(F.col("cell").asc_nulls_last()).mapInArrow(run, schema))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                        positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = SCALE) -> DataFrame:
    """Rows of other labels that score nearly as well as an anchor's best rows of its own label.

    Components are rounded down to 1/``scale`` steps and scores are inner
    products of those whole numbers, which must stay below 2^53.  Each anchor's
    ``positives`` best other rows of its label are its positives; for each of
    them the ``negatives`` best rows of other labels are returned that score
    ``low`` to ``high`` percent of it.  Equal scores go to the smaller key.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Keys and labels must be whole numbers.  Rows without a
    key, label or vector, or with a component that is missing or infinite, take
    no part; shorter vectors count as filled up with zeros; rows that share an
    anchor's key are never its positives; other columns are ignored.
    """
    rows = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & usable(F.col(vector))).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), is_anchor.alias("anchor"),
        F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"))
    width = rows.agg(F.max(F.size("v"))).first()[0]
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if width is None:
        return vectors.sparkSession.createDataFrame([], result)
    width += width % 2
    index = MultiIndex(rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v")))))
    anchors = index.rows.where("anchor").select("id", "label", "v")

    def alike(cells, bounds, own, its_label, query, _):
        return ((own, i, -score) for score, i in best_alike(cells, bounds, query, own, its_label, positives))

    def best(by: list[str], count: int, other: str, score: str) -> Column:
        return F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other)) <= count

    near = index.search(anchors.withColumn("positives", F.array().cast("array<long>")), alike,
                        "anchor_id long, positive_id long, positive_score long")
    near = stored(near.withColumn("best", best(["anchor_id"], positives, "positive_id", "positive_score")).where("best").drop("best"),
                  "positives")

    def hard(cells, bounds, own, its_label, query, scores):
        windows = [(low * s / 100, high * s / 100) for s in scores]
        for score, found in zip(scores, best_in_windows(cells, bounds, query, its_label, windows, negatives), strict=True):
            yield from ((own, score, i, -s) for s, i in found)

    wanted = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("positives"))
    found = index.search(anchors.join(wanted, "id"), hard, "anchor_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return near.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
