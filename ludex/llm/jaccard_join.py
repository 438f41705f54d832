"""Link documents whose sets of word shingles have a Jaccard similarity of at least 0.8.

Documents that can be similar meet in tiles: they share one of many min-hash
keys, and are dealt into blocks, so that a group of any size becomes pairs of
bounded blocks. A tile is sorted by set size, and only the band of sizes within
the threshold is compared, first by hashed bitmaps: the number of bits in which two bitmaps
differ bounds the sets' overlap from above. What passes forms small clusters,
whose sorted shingle arrays are then intersected exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludex.llm.shingles import mixed, shingle_set
from ludex.operators.components import connected_components
from ludex.sources.scratch import write_and_reread

# Similarity as a whole percentage, so that the exact test needs no rounding.
PERCENT = 80
# Keys per set and min-hashes per key. Two sets of similarity s share no key with a chance of (1 - s^6)^50:
# one in four million at 0.8, and far less above.
KEYS, HASHES = 50, 6
# Sets in a block, and their shingles, on average; a tile compares one or two blocks.
BLOCK = 2048
BLOCK_SHINGLES = 1 << 22

LINKS = "left_id long, right_id long"

_random = np.random.default_rng(8)
_FLIPS = _random.integers(0, 1 << 32, KEYS * HASHES, dtype=np.uint32)
_FACTORS = _random.integers(0, 1 << 32, KEYS * HASHES, dtype=np.uint32) | np.uint32(1)
_PLACES = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def tile_keys(shingles: np.ndarray) -> np.ndarray:
    """The set's min-hash keys."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
    lowest = np.full(KEYS * HASHES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        lowest = np.minimum(lowest, ((short[start:start + 1024] ^ _FLIPS) * _FACTORS).min(axis=0))
    sums = (lowest.reshape(KEYS, HASHES).astype(np.uint64) * _PLACES).sum(axis=1, dtype=np.uint64)
    return mixed(sums + np.arange(KEYS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """The parity of the shingles that hash to each bit, as 64-bit words; at least two bits for each shingle."""
    width = max(64, 1 << (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


def similar(overlap, sizes):
    """Whether an overlap (or a bound on it) reaches the threshold, given the sum of both sizes."""
    return 100 * overlap >= PERCENT * (sizes - overlap)


def close_pairs(sizes: np.ndarray, bitmaps: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that sizes and bitmaps allow to be similar; sets come sorted by size."""
    widths = np.array([len(own) for own in bitmaps])
    first = np.flatnonzero(np.diff(widths, prepend=0))
    groups = [(a, b, np.stack(bitmaps[a:b])) for a, b in zip(first, [*first[1:], len(widths)])]
    folded = [rows[:, :rows.shape[1] // 2] ^ rows[:, rows.shape[1] // 2:] if rows.shape[1] > 1 else rows
              for _, _, rows in groups]
    reach = np.searchsorted(sizes, sizes * 100 // PERCENT, side="right")
    for i in range(len(sizes) - 1):
        found = []
        for (a, b, rows), halves in zip(groups, folded):
            low, high = max(i + 1, a), min(reach[i], b)
            if low < high:
                # Sizes within reach differ by less than half, so bitmaps are equally wide or one fold apart.
                near = (rows if rows.shape[1] == widths[i] else halves)[low - a:high - a]
                both = sizes[low:high] + sizes[i]
                overlap = (both - np.bitwise_count(near ^ bitmaps[i]).sum(axis=1, dtype=np.int64)) // 2
                found.append(low + np.flatnonzero(similar(overlap, both)))
        if found:
            yield i, np.concatenate(found)


def _links(run: pa.Table, bitmaps: list[np.ndarray],
           confirm: Callable[[int, int], bool] | None = None) -> list[tuple[int, int]]:
    """Links that connect a tile's similar sets, leaving out those between sets already connected."""
    ids, tied, blocks = (run[name].to_numpy() for name in ("set_id", "tied", "block"))
    root = np.unique(tied, return_index=True, return_inverse=True)
    root = root[1][root[2]].tolist()

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    two_blocks = blocks.min() != blocks.max()
    for i, partners in close_pairs(run["n"].to_numpy(), bitmaps):
        for j in partners.tolist():
            if two_blocks and blocks[i] == blocks[j]:
                continue  # compared in the block's own tile
            a, b = find(i), find(j)
            if a != b and (confirm is None or confirm(i, j)):
                root[b] = a
                links.append((int(ids[i]), int(ids[j])))
    return links


def _blocks(members: Column, shingles: Column) -> Column:
    """Into how many blocks so many sets with so many shingles are dealt."""
    return F.greatest(F.ceil(members / BLOCK), F.ceil(shingles / BLOCK_SHINGLES))


def _compare(tiles: DataFrame, group: str, contents: DataFrame, compare: Callable) -> DataFrame:
    """Send each tile's sets, with their ``contents``, to one call of ``compare``."""
    keys = [group, "low", "high"]
    return write_and_reread(
        tiles.join(contents, "set_id").select(*keys, "block", "set_id", "tied", "n", contents.columns[1])
        .repartition(*keys).sortWithinPartitions(*keys, "n").mapInArrow(compare, LINKS))


def _connect(rows: DataFrame, group: str, contents: DataFrame, compare: Callable) -> DataFrame:
    """Links that connect the similar sets of each group, however large.

    ``rows`` has ``group``, ``set_id`` and ``n``. Groups are dealt at random
    into blocks, and each block is compared within itself, which connects most
    of a large group of near copies. Sets of different blocks are then compared
    unless both belong to the group's largest component, so the work on such a
    group grows with its size times the few sets outside, not with its square.
    """
    totals = write_and_reread(rows.groupBy(group).agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"))
                              .where("members > 1")
                              .select(group, _blocks(F.col("members"), F.col("shingles")).alias("blocks")))
    own = F.pmod(F.xxhash64("set_id", group), F.col("blocks"))
    dealt = rows.join(totals, group).select(group, "set_id", "n", own.alias("block"))
    near = _compare(dealt.select("*", F.col("block").alias("low"), F.col("block").alias("high"),
                                 F.col("set_id").alias("tied")), group, contents, compare)
    large = totals.where("blocks > 1")
    if large.isEmpty():
        return near

    placed = write_and_reread(
        rows.join(large.select(group), group)
        .join(connected_components(near, "left_id", "right_id"), F.col("set_id") == F.col("node"), "left")
        .select(group, "set_id", "n", F.coalesce("component", "set_id").alias("tied")))
    parts = placed.groupBy(group, "tied").agg(F.count(F.lit(1)).alias("members"), F.sum("n").alias("shingles"))
    largest = F.max(F.struct("members", "shingles", "tied"))
    split = write_and_reread(
        parts.groupBy(group).agg(largest.alias("main"), F.sum("members").alias("members"),
                                 F.sum("shingles").alias("shingles"))
        .where(F.col("members") > F.col("main.members"))
        .select(group, F.col("main.tied").alias("main"),
                _blocks(F.col("main.members"), F.col("main.shingles")).alias("inside"),
                _blocks(F.col("members") - F.col("main.members"),
                        F.col("shingles") - F.col("main.shingles")).alias("outside")))
    # Blocks outside the largest component come first. They meet all blocks; those inside meet only them.
    is_inside = F.col("tied") == F.col("main")
    number = F.xxhash64("set_id", group)
    block = F.when(is_inside, F.col("outside") + F.pmod(number, F.col("inside"))).otherwise(
        F.pmod(number, F.col("outside")))
    others = F.sequence(F.lit(0).cast("long"), F.col("outside") + F.when(is_inside, 0).otherwise(F.col("inside")) - 1)
    tiles = (placed.join(split, group)
             .select(group, "set_id", "n", "tied", block.alias("block"), F.explode(others).alias("other"))
             .select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    return near.union(_compare(tiles, group, contents, compare))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each tile, from rows sorted by the first three columns."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
        starts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:]):
            key = tuple(keys[a])
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    left, right = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())],
                                      names=["left_id", "right_id"])


def _compare_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links: list[tuple[int, int]] = []
    for run in _runs(batches):
        maps = [np.frombuffer(own.as_buffer(), np.uint64) for own in run["bitmap"]]
        links += _links(run, maps)
        if len(links) > 50_000:
            yield _link_batch(links)
            links = []
    yield _link_batch(links)


def _compare_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for run in _runs(batches):
        sets = [shingle_set(text.as_py()) for text in run["text"]]

        def confirm(i: int, j: int) -> bool:
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            return similar(overlap, len(sets[i]) + len(sets[j]))

        yield _link_batch(_links(run, [bitmap(own) for own in sets], confirm))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            own = shingle_set(text.as_py())
            if len(own):
                prints = [int((mixed(own + np.uint64(seed)).sum(dtype=np.uint64)).view(np.int64)) for seed in (1, 2)]
                rows.append((len(own), *prints, bitmap(own).tobytes(), tile_keys(own)))
            else:
                rows.append((0, 0, 0, b"", np.zeros(0, np.int64)))
        if rows:
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(column, kind) for column, kind in zip(zip(*rows), kinds))],
                names=["doc_id", "n", "print_a", "print_b", "bitmap", "keys"])


def similar_components(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are
    ignored. A document's set holds its distinct runs of five words, with A-Z
    as a-z; shorter texts have one run, and texts without words an empty set
    that is linked with nothing. ``component_id`` is the smallest ``doc_id``
    reachable by links, the document itself included.

    Equal sets are compared once, however many documents share them.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    described = write_and_reread(texts.mapInArrow(
        _describe, "doc_id long, n long, print_a long, print_b long, bitmap binary, keys array<long>"))
    prints = ["n", "print_a", "print_b"]
    sets = write_and_reread(described.where("n > 0").groupBy(*prints).agg(F.min("doc_id").alias("set_id")))
    distinct = described.join(sets.select("set_id"), F.col("doc_id") == F.col("set_id"))

    keyed = distinct.select(F.explode("keys").alias("key"), "set_id", "n")
    close = _connect(keyed, "key", described.select(F.col("doc_id").alias("set_id"), "bitmap"), _compare_bitmaps)
    clusters = connected_components(close, "left_id", "right_id")
    members = clusters.select(F.col("component").alias("cluster"), F.col("node").alias("set_id")).union(
        clusters.select("component", "component").distinct())

    exact = _connect(members.join(sets.select("set_id", "n"), "set_id"), "cluster",
                     texts.withColumnRenamed("doc_id", "set_id"), _compare_sets)
    components = connected_components(exact, "left_id", "right_id")

    placed = write_and_reread(sets.join(components, F.col("set_id") == F.col("node"), "left")
                              .select(*prints, F.coalesce("component", "set_id").alias("component_id")))
    return (described.select("doc_id", *prints).join(placed, prints, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """The documents with only the smallest ``doc_id`` of each component left; columns stay as they are."""
    gone = write_and_reread(similar_components(docs).where("component_id <> doc_id")
                            .select(F.col("doc_id").alias("_gone_id")))
    return docs.join(gone.hint("merge"), docs["doc_id"] == gone["_gone_id"], "left_anti")
