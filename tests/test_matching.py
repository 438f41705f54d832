import random

from ludex.operators.matching import suggest_titles


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def plain_suggestions(titles, games):
    """Every title compared with every catalogue key."""
    rows = set()
    for source, title in set(titles):
        if not title or title in games:
            continue
        digits = [c for c in title if c.isdigit()]
        found = {key: distance(title, key) for key in set(games) - {"", None} if [c for c in key if c.isdigit()] == digits}
        found = {key: d for key, d in found.items() if d <= 2 and d < len(title) / 4}
        rows |= {(source, title, key, d, games.count(key)) for key, d in found.items() if d == min(found.values())}
    return rows


def test_suggestions_match_comparing_all_pairs(spark):
    chance = random.Random(11)
    games = ["".join(chance.choices(["ab", "a", "b ", "c", "2"], k=chance.randrange(1, 9))).strip() for _ in range(250)]
    games += ["half life 2", "half life 3", "portal", "portal", "", None]

    def misspell(key):
        for _ in range(chance.randrange(4)):
            i = chance.randrange(len(key) + 1)
            key = key[:i] + chance.choice(["", "b", "3"]) + key[i + chance.randrange(2):]
        return key

    titles = [(chance.choice(["series", "reviews"]), misspell(key)) for key in games if key]
    titles += [("series", "half lif 2"), ("series", None), ("series", ""), ("reviews", "portl"), ("reviews", "portl")]
    got = suggest_titles(spark.createDataFrame(titles, "source string, title_key string"),
                         spark.createDataFrame([(key,) for key in games], "title_key string")).collect()
    want = plain_suggestions(titles, games)
    assert len(got) == len(want) and {tuple(row) for row in got} == want
    assert ("series", "half lif 2", "half life 2", 1, 1) in want and ("reviews", "portl", "portal", 1, 2) in want


def test_shortened_forms_meet_by_shuffle(spark, capsys):
    # Spark knows how small a range is, so it would broadcast these.
    titles = spark.range(9).selectExpr("'series' AS source", "concat('half lif ', id) AS title_key")
    suggest_titles(titles, spark.range(9).selectExpr("concat('half life ', id) AS title_key")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin [form#" in plan and "BroadcastHashJoin [form#" not in plan
