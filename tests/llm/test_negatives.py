"""Hard-negative mining against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewise.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, cell string, v int"


def _mine(rows, scale, k=5, n=3):
    """Every anchor's hard negatives by scoring all rows."""
    good = [(i, np.floor(scale * np.array(v)), label) for i, v, label, *_ in rows
            if label is not None and v and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for anchor, q, label in good:
        if anchor % 20:
            continue
        ranked = sorted((-int(q @ v), i, other) for i, v, other in good if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:k]:
            hard = [r for r in ranked if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:n]
            out += [(anchor, positive, rank + 1, i, -s, -t) for rank, (t, i, _) in enumerate(hard)]
    return sorted(out)


@pytest.mark.parametrize("scale", [256, 2])  # coarse steps make many scores tie
def test_negatives_equal_brute_force(spark, monkeypatch, scale):
    monkeypatch.setattr(negatives, "CELL_ROWS", 10)
    monkeypatch.setattr(negatives, "TASK_ROWS", (100, 150))
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((8, 11))
    matrix = centres[rng.integers(0, 8, 500)] + 0.4 * rng.standard_normal((500, 11))
    matrix[100:260] = matrix[100]  # a third of all rows are copies of one vector
    rows = [(i, v.tolist(), int(i * 7 % 5), "x", 1) for i, v in enumerate(matrix)]
    odd = [None, [], [float("nan")] * 11, [None] * 11, [float("inf")] * 11]
    rows += [(1000 + 20 * i, v, 1, None, None) for i, v in enumerate(odd)] + [(2000, matrix[0].tolist(), None, None, None)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = negatives.mine_hard_negatives(table, F.col("vec_id") % 20 == 0, scale=scale)
    assert sorted(map(tuple, got.collect())) == _mine(rows, scale)


def test_cells_are_visited_in_falling_order_of_their_bounds_and_not_all():
    rng = np.random.default_rng(4)
    middles = 5 * rng.standard_normal((6, 8))
    points = middles[rng.integers(0, 6, 2000)] + 0.1 * rng.standard_normal((2000, 8))
    centers = negatives.fit_centers(points[:, :4], 6), negatives.fit_centers(points[:, 4:], 6)
    code = negatives.nearest_center(points[:, :4], centers[0]) * 6 + negatives.nearest_center(points[:, 4:], centers[1])
    cells = negatives.Cells(code, np.arange(2000), np.zeros(2000, int), points, centers)
    bounds = [b[0] for b in cells.bounds(points[:1])]
    visited = list(cells.visit(*bounds))
    assert [b for b, _ in visited] == sorted((b for b, _ in visited), reverse=True)
    assert sum(rows.stop - rows.start for _, rows in visited) == 2000
    assert all((cells.vectors[rows] @ points[0]).max() <= bound for bound, rows in visited)
    read = []
    cells.visit = lambda *b: (read.append(1) or v for v in visited)
    assert len(negatives.best_alike(cells, bounds, points[0], 0, 0, 5)) == 5 and len(read) < len(visited)


def test_no_vectors(spark):
    table = spark.createDataFrame([(1, None, 1, None, None)], SCHEMA)
    assert negatives.mine_hard_negatives(table, F.lit(True)).isEmpty()
