"""Vector and archive operators against brute force."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewise.llm import topk, vectors, warc
from lodgewise.session import new_work_dir


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: noisy groups, copies, and rows that take no part."""
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((20, 16))
    matrix = centres[rng.integers(0, 20, 300)] + 0.12 * rng.standard_normal((300, 16))
    matrix[50:70] = matrix[50]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    return [(i, v.tolist()) for i, v in enumerate(matrix)] + [(1000 + i, v) for i, v in enumerate(odd)]


def test_near_duplicates(spark, rows):
    got = {r.vec_id: r for r in vectors.find_near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    matrix = np.array([v for i, v in rows if i < 1000])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    links = matrix @ matrix.T >= 0.9
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(300)])
    assert len(got) == len(rows) and (found <= links.sum(1)).all() and found.sum() >= 0.9 * links.sum()
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(1000, 1006))
    assert got[60].component_id == got[50].component_id


def test_top_k(spark, rows):
    whole = [(i, None if v is None else [None if x is None else float(np.floor(8 * x)) if np.isfinite(x) else x for x in v]) for i, v in rows]
    table = spark.createDataFrame(whole, "vec_id long, embedding array<double>")
    got = topk.top_k(table.where(F.col("vec_id") % 50 == 0), table, 7).collect()
    usable = {i: np.array(v) for i, v in whole if i < 1000 or i == 1002}
    want = []
    for q in (i for i in usable if i % 50 == 0):
        ranked = sorted((-usable[q] @ v, i) for i, v in usable.items() if i != q)[:7]
        want += [(q, n + 1, i, int(-s)) for n, (s, i) in enumerate(ranked)]
    assert sorted(map(tuple, got)) == sorted(want)


def test_bounds_leave_few_vectors_to_score():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((2000, 64)) * 128)
    own = np.arange(0, 2000, 50)[:, None] == np.arange(2000)[None, :]
    possible = topk.possible_pairs(vectors[::50], vectors, own, 10)
    scores = np.where(own, -np.inf, vectors[::50] @ vectors.T)
    best = scores >= np.sort(scores, axis=1)[:, -10:-9]
    assert possible[best].all() and possible.sum() < 2 * best.sum()


def test_archive_audit_finds_each_damaged_record(spark):
    pages = [(i, f"http://site.example/{i}", "<p>é\r\n\r\n" + "x" * (i * 997 % 9000)) for i in range(120)] + [(500, None, None)]
    paths = [new_work_dir(spark, "archive-test") for _ in range(3)]
    # made-up damage: page 7 changes one character, 20 grows, 33 shrinks, 46 is lost and 600 is new
    edit = {7: lambda t: t.replace("<p>", "<q>"), 20: lambda t: t + "more", 33: lambda t: t[:-9]}
    damaged = [(i, u, edit.get(i, str)(t) if t else t) for i, u, t in pages if i != 46] + [(600, "http://site.example/600", "new")]
    for path, content in zip(paths, (pages, pages, damaged), strict=True):
        warc.write_warc(spark.createDataFrame(content, "page_id long, url string, html string").repartition(3), path, pages_per_file=50,
                        date=dt.datetime(2024, 1, 1))
    records = warc.hash_records(spark, paths[0])
    assert records.count() == 121 and {r.record_id for r in records.collect()} == {f"urn:page:{i}" for i, *_ in pages}
    assert warc.audit_replicas(spark, paths[0], paths[1]).isEmpty()
    found = sorted((int(r.record_id.split(":")[2]), r.finding) for r in warc.audit_replicas(spark, paths[0], paths[2]).collect())
    assert found == [(7, "changed"), (20, "changed"), (33, "changed"), (46, "missing"), (600, "added")]
