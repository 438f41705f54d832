"""File readers against the staging of the same bytes held as raw lines (a round trip)."""

import json
import os
import tempfile

import duckdb
import pytest

from ludex.jobs import documents
from ludex.sources import files


def write_files(folder):
    """Write each delivered file back out from its raw lines; return {file_name: local path}."""
    out = tempfile.mkdtemp(prefix="ludex-files-")
    rows = duckdb.connect().execute(
        f"SELECT file_name, line FROM read_parquet('{folder}/raw_lines.parquet') ORDER BY file_name, line_no").fetchall()
    data = {}
    for name, line in rows:
        data.setdefault(name, []).append(bytes(line))
    paths = {}
    for name, lines in data.items():
        path = os.path.join(out, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as fh:
            fh.write(b"".join(x + b"\n" for x in lines))
        paths[name] = path
    return paths


def test_file_stats_and_encodings(spark, medium_dir):
    paths = write_files(medium_dir)
    for name, path in paths.items():
        row = files.file_stats(spark, path).first()
        assert row["bytes"] == os.path.getsize(path)
        with open(path, "rb") as fh:
            assert row["data_lines"] == fh.read().count(b"\n") - 1
        enc = files.detect_encoding(spark, path).first()["encoding"]
        with open(path, "rb") as fh:
            raw = fh.read()
        expected = None
        for candidate in ("utf-8", "utf-8-sig", "cp1252", "latin-1"):
            try:
                raw.decode(candidate)
                expected = candidate
                break
            except UnicodeDecodeError:
                continue
        assert enc == expected, name


def test_keyed_json_files(spark, medium_dir):
    out = tempfile.mkdtemp(prefix="ludex-json-")
    bodies = duckdb.connect().execute(
        f"SELECT chunk_id, body FROM read_parquet('{medium_dir}/catalog_objects.parquet')").fetchall()
    for chunk_id, body in bodies:
        with open(os.path.join(out, f"games-{chunk_id:05d}.json"), "w", encoding="utf-8") as fh:
            fh.write(body)
    got = sorted(r["_id"] for r in files.read_keyed_json(spark, out).collect())
    want = sorted(r["_id"] for r in documents.keyed_json_games(spark, medium_dir).collect())
    assert got == want


def test_one_large_keyed_json_file_is_read_in_parallel(spark, tmp_path):
    games = {str(i): {"name": f"G{i} }} {{ \" \\", "tags": {"a}": i, "b": {}}, "list": [{"x": "}"}, "é\n"]} for i in range(400)}
    games |= {"abc": {"name": "no number"}, "500": 7, "501": "te}xt", "502": {}, "503": None}
    paths = {"compact.json": json.dumps(games), "indented.json": "\ufeff" + json.dumps(games, indent=2, ensure_ascii=False) + "\n",
             "empty.json": "{}", "last.json": '{"7": {"a": 1}, "8": 5}'}
    for name, text in paths.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        assert spark.read.option("lineSep", "}").text(str(tmp_path / "compact.json")).rdd.getNumPartitions() > 5
        for name, text in paths.items():
            got = files.read_keyed_json(spark, str(tmp_path / name)).collect()
            want = {int(key): game for key, game in json.loads(text.lstrip("\ufeff")).items() if key.isdigit()}
            assert len(got) == len(want), name
            for row in got:
                game = want[row["_id"]]
                assert row["game"] == game if isinstance(game, str) or game is None else json.loads(row["game"]) == game
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_inferred_csv_reader(spark, medium_dir):
    paths = write_files(medium_dir)
    totals = [p for n, p in paths.items() if n.endswith("Twitch_global_data.csv")][0]
    df = files.read_csv_inferred(spark, totals)
    assert df.columns[:2] == ["year", "Month"]
    assert all(c == c.strip() for c in df.columns)
    assert df.count() == sum(1 for _ in open(totals, "rb")) - 1
