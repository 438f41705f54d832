"""Dimensions and bridges against DuckDB with accent folding and lower-casing as the name key."""

import pytest

from ludex.jobs import relational as jobs
from tests.support import assert_same_rows, duck, rows_of_duck

LIST_DIMENSIONS_NAMES_SQL = f"WITH {jobs.LIST_ITEMS_CTE} SELECT kind, name FROM dims"
LANGUAGE_NAMES_SQL = f"WITH {jobs.LANGUAGE_ITEMS_CTE} SELECT name FROM ldim"
LIST_BRIDGES_SQL = jobs.LIST_BRIDGES_SQL
GAME_LANGUAGE_ROLES_SQL = jobs.GAME_LANGUAGE_ROLES_SQL


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_list_dimensions(spark, request, which):
    folder = request.getfixturevalue(which)
    dims = jobs.list_dimensions(spark, folder)
    got = [(r["kind"], r["name"]) for r in dims.collect()]
    assert_same_rows(got, rows_of_duck(duck(folder), LIST_DIMENSIONS_NAMES_SQL), "list_dimensions")
    ids = [r["id"] for r in dims.collect()]
    assert all(i > 0 for i in ids) and len(set(ids)) == len(ids)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_list_bridges(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [tuple(r) for r in jobs.list_bridges(spark, folder).collect()]
    assert_same_rows(got, rows_of_duck(duck(folder), LIST_BRIDGES_SQL), "list_bridges")


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_language_dimension_and_roles(spark, request, which):
    folder = request.getfixturevalue(which)
    got = [(r["name"],) for r in jobs.language_dimension(spark, folder).collect()]
    assert_same_rows(got, rows_of_duck(duck(folder), LANGUAGE_NAMES_SQL), "language_dimension")
    got = [tuple(r) for r in jobs.game_language_roles(spark, folder).collect()]
    assert_same_rows(got, rows_of_duck(duck(folder), GAME_LANGUAGE_ROLES_SQL), "game_language_roles")
