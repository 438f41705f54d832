"""Approximate results within their stated tolerances, and collaboration networks against union-find."""

import math

import pytest

from ludex.jobs import analytics, profiling, relational


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_approx_distinct_within_three_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = {r["source"]: r for r in profiling.distinct_title_keys(spark, folder).collect()}
    for r in analytics.approx_distinct_title_keys(spark, folder).collect():
        for col in ("distinct_raw", "distinct_keys"):
            e = exact[r["source"]][col]
            assert (r[col] == 0) if e == 0 else abs(r[col] - e) <= 0.03 * e


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_top_tags_rule(spark, request, which):
    folder = request.getfixturevalue(which)
    bridges = relational.list_bridges(spark, folder).where("kind = 'tag'")
    exact = {r["name"]: r["n"] for r in bridges.groupBy("name").count().withColumnRenamed("count", "n").collect()}
    got = {r["tag"]: r["n"] for r in analytics.approx_top_tags(spark, folder).collect()}
    assert len(got) == min(20, len(exact))
    twentieth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    for tag, n in got.items():
        assert abs(n - exact[tag]) <= 0.01 * exact[tag]
        assert exact[tag] >= 0.99 * twentieth
    for tag, n in exact.items():
        if tag not in got:
            assert n <= twentieth * 1.01


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_playtime_quantile_ranks(spark, request, which):
    folder = request.getfixturevalue(which)
    hub = relational.game_hub(spark, folder).select("app_id", "avg_playtime_forever_min")
    bridges = relational.list_bridges(spark, folder).where("kind = 'genre'")
    values = {}
    for r in bridges.join(hub, "app_id").collect():
        if r["avg_playtime_forever_min"] is not None:
            values.setdefault(r["name"], []).append(r["avg_playtime_forever_min"])
    got = {r["genre"]: r for r in analytics.approx_playtime_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for genre, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[genre]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[genre][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_collaboration_components_match_union_find(spark, medium_dir):
    devs = [r["name"] for r in relational.list_dimensions(spark, medium_dir).where("kind = 'developer'").collect()]
    links = relational.list_bridges(spark, medium_dir).where("kind = 'developer'").collect()
    parent = {d: d for d in devs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_game = {}
    for r in links:
        by_game.setdefault(r["app_id"], []).append(r["name"])
    for names in by_game.values():
        for other in names[1:]:
            a, b = find(names[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for d in devs:
        groups.setdefault(find(d), []).append(d)
    want = {d: (min(g), len(g)) for g in groups.values() for d in g}
    got = {r["developer"]: (r["component"], r["size"])
           for r in analytics.developer_collaboration_components(spark, medium_dir).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())
