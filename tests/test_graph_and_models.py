"""Graph algorithms and models against brute-force versions computed in the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from edittally.operators import components
from edittally.operators.components import connected_components
from edittally.operators.graph import _laid_out, hits, pagerank
from edittally.plans import edit_log_queries, graph_queries, model_queries


@pytest.fixture(scope="module")
def pair_counts(spark, data_root):
    rows = edit_log_queries.user_article_counts(spark, f"{data_root}/odd").collect()
    return [(r.user_id, r.article_id, r.cnt) for r in rows]


def test_components_match_union_find(spark, data_root, pair_counts):
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, a, _ in pair_counts:
        ru, ra = find("u:" + u), find("a:" + a)
        if ru != ra:
            parent[max(ru, ra, key=str.encode)] = min(ru, ra, key=str.encode)
    groups: dict[str, list[str]] = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: min(members, key=str.encode) for members in groups.values() for v in members}
    got = {r.vertex: r.component for r in graph_queries.editor_article_components(spark, f"{data_root}/odd").collect()}
    assert got == want


def test_components_of_a_chain(spark):
    # A path a-b-c-...: labels must travel the whole length.
    names = [f"v{i:03d}" for i in range(40)]
    edges = spark.createDataFrame(list(zip(names[1:], names[:-1])) + [("x", "y")], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**{n: "v000" for n in names}, "x": "x", "y": "x"}


def _matrix(pair_counts):
    users = sorted({u for u, _, _ in pair_counts})
    arts = sorted({a for _, a, _ in pair_counts})
    ui = {u: i for i, u in enumerate(users)}
    ai = {a: i for i, a in enumerate(arts)}
    w = np.zeros((len(users), len(arts)))
    for u, a, c in pair_counts:
        w[ui[u], ai[a]] = c
    return users, arts, w


def test_hits_matches_singular_vectors(spark, data_root, pair_counts):
    users, arts, w = _matrix(pair_counts)
    u, s, vt = np.linalg.svd(w, full_matrices=False)
    hub, auth = np.abs(u[:, 0]), np.abs(vt[0])
    got = {(r.kind, r.id): r.score for r in graph_queries.editor_hits_scores(spark, f"{data_root}/odd").collect()}
    want = {**{("user", x): hub[i] for i, x in enumerate(users)}, **{("article", x): auth[i] for i, x in enumerate(arts)}}
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-3, abs=1e-6)


def test_pagerank_matches_power_iteration(spark, data_root, pair_counts):
    users = sorted({u for u, _, _ in pair_counts})
    arts = sorted({a for _, a, _ in pair_counts})
    index = {("user", x): i for i, x in enumerate(users)}
    index.update({("article", x): len(users) + i for i, x in enumerate(arts)})
    n = len(index)
    src = np.array([index[("user", u)] for u, _, _ in pair_counts] + [index[("article", a)] for _, a, _ in pair_counts])
    dst = np.array([index[("article", a)] for _, a, _ in pair_counts] + [index[("user", u)] for u, _, _ in pair_counts])
    w = np.array([c for _, _, c in pair_counts] * 2, dtype=float)
    p = w / np.bincount(src, weights=w, minlength=n)[src]
    r = np.full(n, 1.0 / n)
    for _ in range(3000):
        r = 0.15 / n + 0.85 * np.bincount(dst, weights=p * r[src], minlength=n)
    got = {(x.kind, x.id): x.score for x in graph_queries.edit_graph_pagerank(spark, f"{data_root}/odd").collect()}
    assert got.keys() == index.keys()
    for key, i in index.items():
        assert got[key] == pytest.approx(r[i], rel=1e-4, abs=1e-9)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)


def test_forecast_matches_least_squares(spark, data_root):
    tables = f"{data_root}/sf0.001"
    series = model_queries.daily_series(edit_log_queries.edits(spark, tables)).orderBy("day").collect()
    days = np.array([r.day for r in series], dtype=float)
    y = np.array([r.cnt for r in series])
    dow = (days.astype(int) + 4) % 7

    def design(d, w):
        return np.column_stack([np.ones_like(d), d] + [(w == k).astype(float) for k in range(1, 7)])

    coef, *_ = np.linalg.lstsq(design(days, dow), y, rcond=None)
    future = np.arange(days.max() + 1, days.max() + 29)
    want = np.maximum(design(future, (future.astype(int) + 4) % 7) @ coef, 0)
    got = model_queries.daily_edit_forecast(spark, tables).orderBy("forecast_date").collect()
    assert len(got) == 28
    assert [r.predicted_edits for r in got] == pytest.approx(list(want), rel=1e-6, abs=1e-6)
    assert got[0].forecast_date.toordinal() - 719163 == int(days.max()) + 1


def test_clusters_cover_every_timestamped_user(spark, data_root):
    tables = f"{data_root}/odd"
    got = model_queries.editor_activity_clusters(spark, tables, k=3)
    users = edit_log_queries.user_activity_span(spark, tables).select("user_id", "edits")
    assert got.select("user_id", "edits").exceptAll(users).count() == 0
    assert users.exceptAll(got.select("user_id", "edits")).count() == 0
    assert {r.cluster for r in got.select("cluster").distinct().collect()} <= {0, 1, 2}
    assert got.where((F.col("peak_hour") < 0) | (F.col("peak_hour") > 23)).count() == 0


def test_profiles_are_built_from_used_hours_only(spark):
    # Thursday 00:00 twice and Friday 01:00 once, UTC.
    rows = [("u", "a", 0, 4), ("u", "b", 60, 4), ("u", "a", 90_000, 4), ("v", "a", 0, 3)]
    profiles = model_queries.activity_profiles(spark.createDataFrame(rows, "user_id string, article_id string, epoch_s long, n_fields int"))
    assert "pivotfirst" not in profiles._jdf.queryExecution().executedPlan().toString()
    (row,) = profiles.collect()
    assert (row.user_id, row.edits, len(row.profile)) == ("u", 3, 168)
    assert {i: x for i, x in enumerate(row.profile) if x} == {4 * 24: 2 / 3, 5 * 24 + 1: 1 / 3}


def test_components_of_a_long_path(spark):
    edges = spark.range(999).selectExpr("(id * 7919) % 1000 AS a", "((id + 1) * 7919) % 1000 AS b").selectExpr("a AS src", "b AS dst")
    rows = connected_components(edges).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {0}
    assert connected_components(edges.limit(0)).count() == 0


def test_scores_that_do_not_settle_raise(spark):
    weights = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 1.0), ("b", "y", 2.0)], "u string, a string, w double")
    with pytest.raises(RuntimeError, match="still change"):
        hits(weights, max_iterations=1)


def test_pagerank_of_nothing(spark):
    assert pagerank(spark.createDataFrame([], "src string, dst string, w double")).count() == 0


def test_links_stay_where_they_lie(spark, monkeypatch):
    monkeypatch.setattr("edittally.operators.graph.LINKS_PER_TASK", 5)
    links = spark.range(50).selectExpr("id % 7 AS u_n", "id AS a_n", "1.0D AS w")
    with _laid_out(links, "u_n", "a_n") as layouts:
        for layout, end in zip(layouts, ("u_n", "a_n")):
            scores = spark.range(50).selectExpr(f"id AS {end}", "id * 1.0D AS score").hint("merge")
            assert layout.count() == 50
            plan = layout.join(scores, end)._jdf.queryExecution().executedPlan().toString()
            assert plan.count("ENSURE_REQUIREMENTS") <= 1, plan


def test_pagerank_of_a_chain_settles_in_few_steps(spark):
    # Users and articles in turn along one path: scores have far to go.
    edges = spark.range(60).selectExpr("concat('u', (id + 1) div 2) AS src", "concat('a', id div 2) AS dst", "1.0D + id % 3 AS w")
    assert pagerank(edges, max_iterations=21).agg(F.sum("score")).first()[0] == pytest.approx(1.0, abs=1e-9)


def test_components_of_names_are_found_by_number(spark, monkeypatch):
    kinds = []
    settled = components._settled

    def seen(scratch, links):
        kinds.append({f.dataType.simpleString() for f in links.schema})
        return settled(scratch, links)

    monkeypatch.setattr(components, "_settled", seen)
    edges = spark.createDataFrame([("z", "é"), ("10", "9"), ("9", "B"), ("b", "b"), (None, "c"), ("é", "z")], "src string, dst string")
    got = {(r.vertex, r.component) for r in connected_components(edges).collect()}
    assert got == {("z", "z"), ("é", "z"), ("10", "10"), ("9", "10"), ("B", "10"), ("b", "b")}
    assert kinds and all(kind == {"bigint"} for kind in kinds)
