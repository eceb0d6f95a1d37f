"""Remove every stretch of bytes that also stands elsewhere, by distributed prefix doubling.

A byte goes if it is covered by a string of ``length`` bytes that starts at two or more
places, in one text or in several.  Sorting all suffixes of a corpus would need a row per
byte, so only chosen positions take part: of every ``SPAN`` neighbouring positions the one
whose next eight bytes hash lowest.  The choice depends on the text around it alone, so two
equal strings hold the same positions, and every string can be filed under the first one that
its own bytes choose.

1. Each chosen position is ranked by the bytes up to the next one.
2. Prefix doubling: pairs of a position's rank and the rank at a growing offset are sorted,
   and their place in that order is the new rank, now of twice as many bytes.  Positions
   with a unique rank are dropped, since no string filed there can repeat.  It ends when
   the ranked bytes reach past what every string of ``length`` bytes is sure to hold.
3. All strings filed under one position make up a block.  A block that occurs twice is
   repeated as a whole, which settles the inside of every long repeat.  Only where blocks
   share the bytes that all their strings hold but differ around them, at the ends of
   repeats, are single strings compared, once per distinct block.

Positions are joined and counted in Spark, so a passage that very many documents share is
counted before it is shuffled, and joins on it can be split.  Strings are compared by 64-bit
hashes.  ``docs`` is read several times and has to return the same rows in the same order,
as a stored table does.

Null texts count as empty; texts shorter than ``length`` keep all; repeated rows and ids are
texts of their own, so they repeat each other; a null ``doc_id`` stays null; an empty table
gives no rows; further columns are ignored.  A task's memory grows with its longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, mixed, release_finished, slices, text_bytes
from stormwatch.session import new_work_dir

SPAN = 64   # one position is chosen of every so many neighbours; a power of two
GRAM = 8    # bytes that decide which
_PLACE = np.uint64((1 << 32) - 1)


@dataclass
class Positions:
    """Chosen positions of texts that lie end to end, and the strings filed under each."""

    at: np.ndarray      # the position
    text: np.ndarray    # the text that it belongs to
    begin: np.ndarray   # start of the first string filed here
    size: np.ndarray    # number of strings, one per start from ``begin``
    first: np.ndarray   # for each text, the number of its first position


def choose_positions(data: np.ndarray, starts: np.ndarray, length: int) -> Positions:
    """The chosen positions of every text of at least ``length`` bytes."""
    count = len(data)
    grams = np.ndarray(count, dtype="<u8", buffer=np.append(data, np.zeros(GRAM, dtype=np.uint8)), strides=(1,))
    lowest = (mixed(grams) & ~_PLACE) | np.arange(count, dtype=np.uint64)
    step = 1
    while step < SPAN:
        np.minimum(lowest[:-step], lowest[step:], out=lowest[:-step])
        step *= 2
    sizes = np.diff(starts)
    ends = np.repeat(np.where(sizes >= length, starts[1:], 0), sizes)
    whole = np.flatnonzero(np.arange(count) + SPAN + GRAM - 1 <= ends)
    chosen = (lowest[whole] & _PLACE).astype(np.int64)
    fresh = np.flatnonzero(np.diff(chosen, prepend=-1))
    at, begin = chosen[fresh], whole[fresh]
    last = whole[np.append(fresh[1:], len(whole))[: len(fresh)] - 1]
    text = np.searchsorted(starts, at, side="right") - 1
    size = np.maximum(np.minimum(last, starts[text + 1] - length) - begin + 1, 0)
    return Positions(at, text, begin, size, np.searchsorted(text, np.arange(len(starts) - 1)))


def _hashes(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each ``data[begin:end]``."""
    from xxhash import xxh3_64_intdigest

    parts = map(data.tobytes().__getitem__, map(slice, begins.tolist(), ends.tolist()))
    return np.fromiter(map(xxh3_64_intdigest, parts), dtype=np.uint64, count=len(begins)).view(np.int64)


def _found(batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
    """The structs listed in ``found``: the number of the text of each, and their fields."""
    lists = batch.column("found")
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    items = lists.flatten()
    return np.repeat(np.arange(batch.num_rows), sizes), [items.field(k).to_numpy(zero_copy_only=False) for k in range(items.type.num_fields)]


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` after writing them to the shared work folder, with the disk that making them took free again."""
    rows.write.parquet(folder := new_work_dir(rows.sparkSession, name))
    release_finished(rows.sparkSession)
    return rows.sparkSession.read.parquet(folder)


def _reranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """row, place and rank of the positions whose ``keys`` occur again, ranked by them."""
    repeated = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    ranks = _stored(repeated.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("new_rank")), "ranks")
    return _stored(rows.join(ranks, keys).select("row", "place", F.col("new_rank").alias("rank")), "ranked-positions")


def repeated_positions(texts: DataFrame, length: int) -> DataFrame:
    """row, place and rank of the positions under which a repeated string can be filed."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data, starts = text_bytes(batch.column("data"))
            chosen = choose_positions(data, starts, length)
            here = np.flatnonzero(chosen.text[:-1] == chosen.text[1:])
            names = _hashes(data, chosen.at[here], chosen.at[here + 1])
            text = chosen.text[here]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text)), pa.array((here - chosen.first[text]).astype(np.int32)), pa.array(names)], names=["row", "place", "name"]
            )

    ranked = _reranked(_stored(map_batches(texts, name, "row long, place int, name long"), "positions"), ["name"])
    # Every string holds a stretch of so many bytes from the position that it is filed under.
    sure = (length - 2 * SPAN - GRAM + 1) // SPAN + 1
    offset = 1
    while 2 * offset <= sure:
        there = Window.partitionBy("row").orderBy("place").rangeBetween(offset, offset)
        pairs = ranked.withColumn("rank_there", F.max("rank").over(there)).where("rank_there IS NOT NULL")
        ranked = _reranked(pairs, ["rank", "rank_there"])
        offset *= 2
    return ranked


def remove_long_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the remaining bytes) of every row."""
    if length < 2 * SPAN + GRAM:
        raise ValueError(f"length must be at least {2 * SPAN + GRAM}")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
    ranked = repeated_positions(texts, length)

    def with_lists(items: DataFrame, how: str, *fields: str) -> DataFrame:
        """The texts with their items in ``found``."""
        return texts.join(items.groupBy("row").agg(F.collect_list(F.struct(*fields)).alias("found")), "row", how)

    def name_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data, starts = text_bytes(batch.column("data"))
            chosen = choose_positions(data, starts, length)
            text, (place,) = _found(batch)
            position = chosen.first[text] + place
            filed = chosen.size[position] > 0
            text, position = text[filed], position[filed]
            begin, size, at = chosen.begin[position], chosen.size[position], chosen.at[position]
            yield pa.RecordBatch.from_arrays([
                pa.array(_hashes(data, at, at + length - SPAN + 1)), pa.array(_hashes(data, begin, begin + size + length - 1)), batch.column("row").take(pa.array(text)),
                pa.array((begin - starts[text]).astype(np.int32)), pa.array(size.astype(np.int32)),
            ], names=["core", "block", "row", "begin", "size"])

    def name_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data, starts = text_bytes(batch.column("data"))
            text, (begin, size, settled) = _found(batch)
            each = np.repeat(np.arange(len(text)), size)
            at = np.arange(len(each)) - np.repeat(np.cumsum(size) - size, size) + begin[each]
            text = text[each]
            yield pa.RecordBatch.from_arrays([
                pa.array(_hashes(data, starts[text] + at, starts[text] + at + length)), batch.column("row").take(pa.array(text)),
                pa.array(at.astype(np.int32)), pa.array(settled[each].astype(bool)),
            ], names=["string", "row", "begin", "settled"])

    blocks = _stored(map_batches(with_lists(ranked, "inner", "place"), name_blocks, "core long, block long, row long, begin int, size int"), "blocks")
    distinct = blocks.groupBy("core", "block").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("row", "begin", "size")).alias("first"))
    whole = blocks.join(distinct.where("times > 1").select("core", "block"), ["core", "block"]).select("row", "begin", "size")
    differing = distinct.groupBy("core").agg(F.count(F.lit(1)).alias("blocks")).where("blocks > 1")
    compared = distinct.join(differing, "core").select("first.*", (F.col("times") > 1).alias("settled"))
    compared = with_lists(compared, "inner", "begin", "size", "settled")
    strings = _stored(map_batches(compared, name_strings, "string long, row long, begin int, settled boolean"), "strings")
    again = strings.groupBy("string").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("string")
    single = strings.where("NOT settled").join(again, "string").select("row", "begin", F.lit(1).alias("size"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data, starts = text_bytes(batch.column("data"))
            text, (begin, size) = _found(batch)
            depth = np.zeros(len(data) + 1, dtype=np.int64)
            np.add.at(depth, starts[text] + begin, 1)
            np.add.at(depth, starts[text] + begin + size + length - 1, -1)
            gone = np.cumsum(depth[:-1]) > 0
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[starts] = True
            opens = gone & (np.concatenate(([True], ~gone[:-1])) | edge[:-1])[: len(gone)]
            removed, spans = (np.diff(np.concatenate(([0], np.cumsum(flags)))[starts]) for flags in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(starts[:-1].tolist(), starts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(removed), pa.array(spans),
                pa.array([hashlib.sha256(rest).hexdigest() for rest in kept]), pa.array(kept, pa.binary()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    repeated = _stored(whole.unionByName(single), "repeated-strings")
    return map_batches(with_lists(repeated, "left", "begin", "size"), clean, schema)
