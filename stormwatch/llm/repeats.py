"""Remove passages that an earlier document already holds, by recompression.

A window of ``length`` words is a repeat if the same words also stand in a document
with a smaller ``doc_id``; every word that a repeated window covers is removed.  To find
such windows without comparing all of them, texts are recompressed: in each round, runs
of one symbol and then pairs of neighbouring symbols get new symbols.  Symbols are named
by what they stand for, and which pairs are merged follows from the names alone, so equal
passages get equal symbols in all documents, except near their ends.  A symbol together
with the neighbours that decided about it is its context.

1. Each window is filed under the highest symbol whose context lies within it.  Only
   symbols that two documents share can belong to a repeated window.
2. Windows under shared symbols are compared by a hash of their words.
3. Each document drops the words of the windows that an earlier document has, too.

Both comparisons are the same small job on (name, document) rows: one shuffle by name,
the smallest document of each name, and a join that reuses the shuffle.  Texts are
shuffled once.  Names are 64-bit hashes.

Words are runs without ASCII white space, unchanged.  Null and empty texts have no words;
texts shorter than a window keep all; a null ``doc_id`` counts as larger than any other;
repeated ids do not make each other's words repeats; an empty table gives no rows; further
columns are ignored.  A task's memory grows with its longest text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, mixed, slices, span_hashes, text_bytes, with_bytes, word_hashes

ROUNDS = 2
LAST_ID = (1 << 63) - 1
_UNNAMED = np.uint64((1 << 64) - 1)


def _round(names: np.ndarray, spans: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """One round of merging: runs of a symbol, then pairs.

    ``spans`` has the context of each symbol: its first word and the word behind it.
    Between documents lies a symbol named zero that never merges.
    """
    for step in ("runs", "pairs"):
        wall = names == 0
        if step == "runs":
            joined = (names[1:] == names[:-1]) & ~wall[1:]
        else:
            left = (mixed(names + np.uint64(number)) & np.uint64(1)).astype(bool)
            joined = left[:-1] & ~left[1:] & ~wall[:-1] & ~wall[1:]
        first = np.flatnonzero(np.concatenate(([True], ~joined)))
        last = np.append(first[1:], len(names)) - 1
        # Next to what is merged stand the symbols that decided where it ends.
        before, behind = np.maximum(first - 1, 0), np.minimum(last + 1, len(names) - 1)
        if step == "pairs":
            # A merged pair depends on nothing else; a single symbol only on the side it could merge with.
            pair = last > first
            before, behind = np.where(pair | left[first], first, before), np.where(pair | ~left[last], last, behind)
        context = np.stack((spans[before, 0], spans[behind, 1]), axis=1)
        context[wall[first]] = spans[first[wall[first]]]
        merged = mixed(names[first] * np.uint64(3) + names[last] + (last - first).astype(np.uint64))
        names, spans = np.where(last > first, merged | np.uint64(1), names[first]), context
    return names, spans


def window_symbols(words: np.ndarray, starts: np.ndarray, length: int, rounds: int = ROUNDS) -> np.ndarray:
    """For each word, the name of the symbol that files the window starting there.

    ``words`` are the word hashes of texts end to end, ``starts`` where each begins.
    Windows that run past the end of their text get the highest number.
    """
    count, texts = len(words), len(starts) - 1
    best = np.full(count + length, _UNNAMED)
    if not count:
        return best[:0]
    # A wall before each text and behind the last one; its context is too wide for any window.
    names = np.insert(words | np.uint64(1), starts, np.uint64(0))
    place = np.insert(np.arange(count), starts, -1)
    wall = place < 0
    spans = np.stack((place, place + 1), axis=1)
    spans[wall] = (-count - length, 2 * count + length)
    by_size = [np.full(count + length, _UNNAMED) for _ in range(length + 1)]
    for number in range(rounds + 1):
        if number:
            names, spans = _round(names, spans, number)
        size = spans[:, 1] - spans[:, 0]
        fits = size <= length
        begin, end, size = spans[fits, 0], spans[fits, 1], size[fits]
        # Higher symbols come first, then the smaller hash of the words they depend on.
        name = (span_hashes(words, begin, end) >> np.uint64(3)) | (np.uint64(7 - number) << np.uint64(61))
        for n in range(1, length + 1):
            chosen = size == n
            if chosen.any():
                np.minimum.at(by_size[n], begin[chosen], name[chosen])
    for n in range(1, length + 1):
        np.minimum(by_size[n], by_size[n - 1], out=by_size[n])
        np.minimum(best[:count], by_size[n][length - n : length - n + count], out=best[:count])
    best = best[:count]
    ends = np.repeat(starts[1:], np.diff(starts))
    best[np.arange(count) + length > ends] = _UNNAMED
    return best


def _window_names(words: np.ndarray, symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash of the words of each window; the highest number where there is none."""
    whole = np.flatnonzero(symbols != _UNNAMED)
    names = np.full(len(words), _UNNAMED)
    names[whole] = span_hashes(words, whole, whole + length) >> np.uint64(1)
    return names


def _among(names: np.ndarray, owner: np.ndarray, found: pa.ListArray) -> np.ndarray:
    """Whether each name is in the list of the text that it belongs to."""
    sizes = np.diff(np.asarray(found.offsets)) if len(found) else np.zeros(0, dtype=int)
    listed = found.flatten().to_numpy().view(np.uint64)
    salt = mixed(np.arange(len(found), dtype=np.uint64) + np.uint64(1))
    return np.isin(names ^ salt[owner], listed ^ np.repeat(salt, sizes)) & (names != _UNNAMED)


def _naming(length: int, windows: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows (name, doc): the symbols of all texts, or the windows under the symbols in ``found``."""

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            words, _, _, starts = word_hashes(*text_bytes(batch.column("data")))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            names = window_symbols(words, starts, length)
            if windows:
                wanted = _among(names, owner, _lists(batch.column("found")))
                names = np.where(wanted, _window_names(words, names, length), _UNNAMED)
            # A text names each symbol once, however often it repeats it.
            salt = mixed(np.arange(batch.num_rows, dtype=np.uint64) + np.uint64(1))
            named = np.flatnonzero(names != _UNNAMED)
            fresh = named[np.unique(names[named] ^ salt[owner[named]], return_index=True)[1]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[fresh].view(np.int64)), batch.column("doc").take(pa.array(owner[fresh]))], names=["name", "doc"]
            )

    return name


def _lists(column: pa.ListArray) -> pa.ListArray:
    """The same lists, empty for null and starting at offset zero."""
    return pa.array(column.to_numpy(zero_copy_only=False), type=pa.list_(pa.int64())).fill_null([]) if column.null_count or column.offset else column


def _shared(rows: DataFrame, condition: str) -> DataFrame:
    """doc and the list ``found`` of its names whose smallest and largest document meet ``condition``."""
    # The same conditions in both branches let Spark shuffle the rows once for both.
    dealt = rows.where("name IS NOT NULL AND doc IS NOT NULL").repartition("name")
    span = dealt.groupBy("name").agg(F.min("doc").alias("least"), F.max("doc").alias("most")).where("least < most")
    return dealt.join(span, "name").where(condition).groupBy("doc").agg(F.collect_set("name").alias("found"))


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """doc_id, n_words, n_removed, kept_sha256 and kept (the remaining text) of every row."""
    texts = with_bytes(docs.withColumn("doc", F.coalesce("doc_id", F.lit(LAST_ID))), "doc_id", "doc")
    symbols = map_batches(texts.select("doc", "data"), _naming(length, windows=False), "name long, doc long")
    candidates = texts.join(_shared(symbols, "true"), "doc", "left")
    windows = map_batches(candidates, _naming(length, windows=True), "name long, doc long")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data"):
            data = batch.column("data")
            words, _, _, starts = word_hashes(*text_bytes(data))
            owner = np.repeat(np.arange(batch.num_rows), np.diff(starts))
            whole = np.where(np.arange(len(words)) + length > starts[1:][owner], _UNNAMED, np.uint64(0))
            repeated = np.flatnonzero(_among(_window_names(words, whole, length), owner, _lists(batch.column("found"))))
            depth = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(depth, repeated, 1)
            np.add.at(depth, repeated + length, -1)
            stays = np.cumsum(depth[:-1]) == 0
            kept = [b" ".join(compress(text.split(), stays[a:b].tolist())) for text, a, b in zip(data.to_pylist(), starts[:-1], starts[1:])]
            removed = np.diff(np.concatenate(([0], np.cumsum(~stays)))[starts])
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(removed),
                pa.array([hashlib.sha256(text).hexdigest() for text in kept]), pa.array(kept, type=pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])

    marked = texts.join(_shared(windows, "least < doc"), "doc", "left")
    return map_batches(marked, clean, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")
