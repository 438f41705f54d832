import os
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from ludex.llm import jobs, packing
from tests.llm.corpus_rows import documents

TEXTS = ["The cat, the CAT and the hat's brim.", None, "", "  \n\t ", "straße №5 naïve ﬁne é", "it's don't x'll _a_ a_b",
         "<|endoftext|> within, a.<|startoftext|>b", "x" * 5000, "word " * 9000, "a b ab!!! !!ab ὈΔΟΣ İx 漢字 ²3"]


def test_pieces_join_to_the_tokenizers_own_ids(spark):
    path = jobs.word_tokenizer()
    rows = packing.pack_documents(documents(spark, [*TEXTS, TEXTS[0]], token_ids="x", length="x"), path).collect()
    pieces = defaultdict(list)
    for row in rows:
        pieces[row["doc_id"]].append(row)
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in enumerate([*TEXTS, TEXTS[0]]):
        own = sorted(pieces[doc_id], key=lambda row: row["start"])
        ids = np.frombuffer(b"".join(row["token_ids"] for row in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_OF_DOCUMENT]
        assert [row["start"] for row in own] == [sum(r["length"] for r in own[:i]) for i in range(len(own))]
        assert all(row["doc_tokens"] == len(ids) and len(row["token_ids"]) == 4 * row["length"] for row in own)
    assert all(row["length"] <= 4096 and row["length"] & (row["length"] - 1) == 0 for row in rows)
    assert len({row["sequence_id"] for row in rows}) == len(rows)


def test_lengths_are_powers_of_two_that_add_up():
    for n in (1, 2, 3, 4095, 4096, 4097, 12345):
        lengths = packing.piece_lengths(n)
        assert sum(lengths) == n and lengths == sorted(lengths, reverse=True)
        assert len([x for x in lengths if x < 4096]) == len({x for x in lengths if x < 4096})


def test_buckets_and_empty_table(spark, tmp_path):
    sequences = packing.pack_documents(documents(spark, TEXTS[:3]), jobs.word_tokenizer())
    packing.write_buckets(sequences, str(tmp_path / "buckets"))
    folders = {name for name in os.listdir(tmp_path / "buckets") if name.startswith("length=")}
    assert folders == {f"length={row['length']}" for row in sequences.collect()}
    assert packing.pack_documents(documents(spark, []), jobs.word_tokenizer()).collect() == []
