"""The history of catalogue records against a plain loop, delivered at once and in parts."""

import pytest
from pyspark.sql import functions as F

from ludex.jobs import catalog
from ludex.operators import relational as rel
from ludex.operators.history import STATE, extend_history
from ludex.sources.staged import Sources


def loop(records):
    """``(app_id, version, from_row_no, to_row_no, changed)`` of typed records, one after the other."""
    versions = {}
    for row in sorted(records, key=lambda row: row["row_no"]):
        states = versions.setdefault(row["app_id"], [])
        changed = [] if not states else sorted(name for name in STATE if states[-1][0][name] != row[name])
        if changed or not states:
            states.append((row, changed))
    return sorted((game, i + 1, row["row_no"], states[i + 1][0]["row_no"] if i + 1 < len(states) else None, changed)
                  for game, states in versions.items() for i, (row, changed) in enumerate(states))


def digest(history):
    return sorted((r["app_id"], r["version"], r["from_row_no"], r["to_row_no"], r["changed"]) for r in history.collect())


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_history_matches_a_loop(spark, request, which):
    folder = request.getfixturevalue(which)
    want = loop(rel.type_hub_columns(rel.numeric_catalog(Sources(spark, folder).catalog_rows)).collect())
    assert digest(catalog.game_change_history(spark, folder)) == want
    assert digest(catalog.game_change_history(spark, folder)) == want  # nothing new has arrived


def test_deliveries_extend_the_history(spark, small_dir, tmp_path):
    first = Sources(spark, small_dir).catalog_rows.where("app_id RLIKE '^[0-9]+$'").orderBy("row_no").limit(4)
    prices = ["1.00", "1.00", "2.00", "1.00", "3.00"]
    exports = [first.withColumn("row_no", F.col("row_no") + 100_000 * i).withColumn("price", F.lit(price))
               for i, price in enumerate(prices)]
    history = None
    for i, export in enumerate(exports):
        extend_history(history, export).write.parquet(str(tmp_path / str(i)))
        before, history = history, spark.read.parquet(str(tmp_path / str(i)))
        if before is not None:
            closed = {str(row) for row in before.where("to_row_no IS NOT NULL").collect()}
            assert closed <= {str(row) for row in history.collect()}
    everything = exports[0]
    for export in exports[1:]:
        everything = everything.unionByName(export)
    want = digest(extend_history(None, everything))
    assert digest(history) == want and max(row[1] for row in want) == 4
    assert digest(extend_history(history, exports[-1])) == want
