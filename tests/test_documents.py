import pytest

from ludex.jobs import documents as jobs
from ludex.operators import documents as doc
from tests.support import assert_same_rows, duck, rows_of_duck, rows_of_spark

CASES = [
    ("series_rows_clean", jobs.series_rows_clean, jobs.SERIES_ROWS_CLEAN_SQL),
    ("review_rows_clean", jobs.review_rows_clean, jobs.REVIEW_ROWS_CLEAN_SQL),
    ("period_documents", jobs.period_documents, jobs.PERIOD_DOCUMENTS_SQL),
    ("first_n_periods", jobs.first_n_periods, jobs.FIRST_N_PERIODS_SQL),
    ("review_resolution_pc", jobs.review_resolution_pc, jobs.REVIEW_RESOLUTION_PC_SQL),
    ("review_resolution_best", jobs.review_resolution_best, jobs.REVIEW_RESOLUTION_BEST_SQL),
    ("keyed_json_games", jobs.keyed_json_games, jobs.KEYED_JSON_GAMES_SQL),
    ("platform_flags_from_json", jobs.platform_flags_from_json, jobs.PLATFORM_FLAGS_FROM_JSON_SQL),
    ("tag_shape_resolution", jobs.tag_shape_resolution, jobs.TAG_SHAPE_RESOLUTION_SQL),
    ("games_with_language_role", jobs.games_with_language_role, jobs.GAMES_WITH_LANGUAGE_ROLE_SQL),
    ("document_scalar_fields", jobs.document_scalar_fields, jobs.DOCUMENT_SCALAR_FIELDS_SQL),
    ("document_list_fields", jobs.document_list_fields, jobs.DOCUMENT_LIST_FIELDS_SQL),
    ("document_array_sizes", jobs.document_array_sizes, jobs.DOCUMENT_ARRAY_SIZES_SQL),
    ("embed_coverage", jobs.embed_coverage, jobs.EMBED_COVERAGE_SQL),
    ("element_aggregates", jobs.element_aggregates, jobs.ELEMENT_AGGREGATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, job, sql):
    folder = request.getfixturevalue(which)
    got = rows_of_spark(job(spark, folder))
    want = rows_of_duck(duck(folder), sql)
    assert_same_rows(got, want, name)


def test_games_documents_hold_every_element_and_field(spark, medium_dir):
    def rows(job):
        return [row.asDict(True) for row in job(spark, medium_dir).collect()]

    def by_title(job, fields, order):
        """The rows of each title key as lists of elements, in the order of ``order`` with nulls first."""
        found = {}
        for row in sorted(rows(job), key=lambda row: [(row[name] is not None, row[name] or 0) for name in order]):
            found.setdefault(row["name_normalized"], []).append({name: row[name] for name in fields})
        return found | {"": []}

    months = by_title(jobs.series_rows_clean, doc.TIMELINE_FIELDS, ["year", "month", "row_no"])
    reviews = by_title(jobs.review_rows_clean, doc.REVIEW_ELEMENT_FIELDS, ["row_no"])
    first = {}
    for job in (jobs.keyed_json_games, jobs.document_scalar_fields, jobs.document_list_fields, jobs.platform_flags_from_json):
        for row in sorted(rows(job), key=lambda row: -row["chunk_id"]):
            first.setdefault(row["_id"], {}).update(row)
    documents = rows(jobs.games_documents)
    assert len(documents) == len(first)
    for document in documents:
        game = first[document["_id"]]
        assert document["twitch_timeline"] == months.get(game["name_normalized"], [])
        assert document["metacritic"] == reviews.get(game["name_normalized"], [])
        flat = {**document, **document["platforms"], **document["steam_scores"], **document["playtime_min"], **document["languages"]}
        compared = set(flat) & set(game)
        assert {name: flat[name] for name in compared} == {name: game[name] for name in compared}
        assert set(flat) - compared == {"release_date", "owners", "platforms", "steam_scores", "playtime_min", "languages",
                                        "metacritic", "twitch_timeline"}
    assert sum(len(document["twitch_timeline"]) > 1 for document in documents) > 3
