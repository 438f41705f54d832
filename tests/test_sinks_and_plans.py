"""Upsert semantics of the versioned tables, and properties of the physical plans."""

import contextlib
import io
import os
import tempfile

import pytest

from ludex.jobs import analytics, documents, relational
from ludex.operators.relational import build_hub
from ludex.sources.staged import Sources
from ludex.sources.tables import VersionedTable, merge_replace


def test_merge_replace_keeps_replaces_inserts(spark):
    target = spark.createDataFrame([(1, "a", "x"), (2, "b", "y")], "k int, v string, w string")
    source = spark.createDataFrame([(2, "B", None), (3, "C", "z")], "k int, v string, w string")
    got = sorted(tuple(r) for r in merge_replace(target, source, ["k"]).collect())
    assert got == [(1, "a", "x"), (2, "B", None), (3, "C", "z")]


def test_versioned_table_switches_and_reruns(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ludex-vt-"), "t")
    table = VersionedTable(spark, root)
    assert table.latest_version() is None and table.current() is None
    table.commit(spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string"))
    batch = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    assert table.upsert(batch, ["k"]) == 2
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a"), (2, "B"), (3, "C")]
    table.upsert(batch, ["k"])
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, "a"), (2, "B"), (3, "C")]
    assert sorted(tuple(r) for r in table.current(below=2).collect()) == [(1, "a"), (2, "b")]


def test_upsert_first_is_order_independent(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="ludex-vt-"), "t")
    table = VersionedTable(spark, root)
    table.upsert_first(spark.createDataFrame([(1, 5, "late"), (2, 1, "b")], "k int, o int, v string"),
                       ["k"], ["o"], version=1)
    table.upsert_first(spark.createDataFrame([(1, 3, "early"), (2, 9, "x")], "k int, o int, v string"),
                       ["k"], ["o"], version=2)
    assert sorted(tuple(r) for r in table.current().collect()) == [(1, 3, "early"), (2, 1, "b")]


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    analytics.monthly_share_of_hours, analytics.genre_monthly_hours, analytics.developer_portfolio,
    relational.series_fact, relational.review_fact, relational.list_bridges, documents.games_documents,
])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, medium_dir, job):
    text = plan_text(job(spark, medium_dir))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in text, banned


def hub_plan(spark, folder):
    return build_hub(Sources(spark, folder).catalog_rows)


def test_dedupe_inserts_a_partial_group_limit(spark, medium_dir):
    assert "WindowGroupLimit" in plan_text(hub_plan(spark, medium_dir))


def test_scan_reads_only_needed_columns(spark, medium_dir):
    text = plan_text(relational.game_platforms(spark, medium_dir))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("windows" in line and "about_the_game" not in line for line in schemas)


def test_filters_reach_the_scan(spark, medium_dir):
    text = plan_text(documents.review_resolution_pc(spark, medium_dir))
    assert any("PushedFilters" in line and "StringContains(platform,PC)" in line for line in text.splitlines())
    text = plan_text(hub_plan(spark, medium_dir))
    assert any("PushedFilters" in line and "IsNotNull(app_id)" in line for line in text.splitlines())


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_hot_key_split_gives_the_same_facts(spark, request, which):
    from ludex.operators import relational as rel
    from ludex.operators.common import hot_keys
    from tests.support import assert_same_rows, rows_of_spark
    folder = request.getfixturevalue(which)
    src = Sources(spark, folder)
    hub = rel.build_hub(src.catalog_rows)
    totals = rel.build_period_totals(src.stream_totals)
    hot = hot_keys(rel.hub_title_keys(hub), "title_key")
    assert hot  # the placeholder title is shared by many games
    assert_same_rows(rows_of_spark(rel.build_series_fact(src.stream_months, hub, totals, hot)),
                     rows_of_spark(rel.build_series_fact(src.stream_months, hub, totals)), "series fact")
    assert_same_rows(rows_of_spark(rel.build_review_fact(src.critic_reviews, hub, hot)),
                     rows_of_spark(rel.build_review_fact(src.critic_reviews, hub)), "review fact")
    assert "BroadcastHashJoin" in plan_text(rel.build_series_fact(src.stream_months, hub, totals, hot))


def test_hot_key_split_gives_the_same_documents(spark, medium_dir):
    from ludex.operators import documents as doc
    from ludex.operators.common import hot_keys
    from tests.support import assert_same_rows, rows_of_spark
    src = Sources(spark, medium_dir)
    games = doc.games_one_per_id(doc.keyed_games(src.catalog_objects))
    hot = hot_keys(games.where("name_normalized <> ''"), "name_normalized")
    series, reviews = doc.clean_series_rows(src.stream_months), doc.clean_review_rows(src.critic_reviews)
    split = doc.build_games_documents(games, series, reviews, hot)
    plain = doc.build_games_documents(games, series, reviews)
    assert_same_rows(rows_of_spark(split), rows_of_spark(plain), "games documents")
