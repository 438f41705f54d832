"""Staging from raw lines against Python's csv module over the rebuilt files."""

import csv
import io
import os
import random

import duckdb
import pytest

from ludex.jobs import profiling

ENCODINGS = ("utf-8", "utf-8-sig", "cp1252", "latin-1")


def rebuilt_files(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT file_name, line_no, line FROM read_parquet('{folder}/raw_lines.parquet') "
                       "ORDER BY file_name, line_no").fetchall()
    files = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(bytes(line))
    return {name: b"".join(x + b"\n" for x in lines) for name, lines in files.items()}


def python_records(name, data):
    encoding = "cp1252" if name.endswith("Twitch_game_data.csv") else "utf-8"
    text = data.decode(encoding)
    if text.startswith("﻿"):
        text = text[1:]
    text = text.replace("\r\n", "\n")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    return [r for r in rows[1:] if r]


def test_encoding_detection_matches_python(spark, medium_dir):
    def first_decoding(data):
        for enc in ENCODINGS:
            try:
                data.decode(enc)
                return enc
            except UnicodeDecodeError:
                continue

    want = {name: first_decoding(data) for name, data in rebuilt_files(medium_dir).items()}
    got = {r["file_name"]: r["encoding"] for r in profiling.encoding_detection(spark, medium_dir).collect()}
    assert got == want
