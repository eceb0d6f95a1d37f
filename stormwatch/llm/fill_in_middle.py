"""Rearrange documents for fill-in-the-middle training, piece by piece.

A text is cut at two places drawn from its id into prefix, middle and suffix, which are
put out in another order behind the marks ``<P>``, ``<S>`` and ``<M>``:

* ``psm``: ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
* ``spm``: ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
* ``plain``: the text as it is

No task needs a whole output.  Texts are cut into pieces of bounded length, keyed by row
and place in the output; a repartition by row with a sort inside each partition lets the
pieces stream past in output order, where they feed a running digest.  The marks among them
tell where each piece stood in the text, so a second sort of the same partitions (without
another shuffle) streams the original back and proves that nothing was lost.

Null and empty texts, and texts that hold one of the marks, stay plain.  A null ``doc_id``
draws its places like an empty id.  Repeated rows are treated one by one, an empty table
gives no rows, and further columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# Where the part behind each mark stands in the text.
PARTS = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}

ABOUT = "row long, doc_id long, n long, form string, prefix_chars long, middle_chars long"
ABOUT_NAMES = [field.split()[0] for field in ABOUT.split(", ")]


def arrangement(doc_id: int | None, text: str, seed: int, rearranged: int, suffix_first: int) -> tuple[str, int, int]:
    """The form of a document and the two places, in characters, where it is cut."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    one, other, form, order = (int.from_bytes(drawn[k : k + 4], "big") for k in (0, 4, 8, 12))
    if not text or form % 100 >= rearranged or any(mark.decode() in text for mark in PARTS):
        return "plain", 0, len(text)
    begin, end = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    return "spm" if order % 100 < suffix_first else "psm", begin, end


def output_pieces(docs: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20, chars: int = 1 << 15) -> DataFrame:
    """Every document's output as pieces of at most ``chars`` characters, each partition in output order.

    ``rearranged`` is the share in percent of documents that are rearranged, and
    ``suffix_first`` the share of ``spm`` among them.  Each mark is a piece of its own.
    Returns row (a number per input row), doc_id, n (characters of the text), form,
    prefix_chars, middle_chars (null if plain), place and piece (UTF-8).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            about, places, pieces = [], [], []
            for row, doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                form, begin, end = arrangement(doc_id, text, seed, rearranged, suffix_first)
                prefix, middle, suffix = (PREFIX, 0, begin), (MIDDLE, begin, end), (SUFFIX, end, len(text))
                parts = {"plain": [(b"", 0, len(text))], "psm": [prefix, suffix, middle], "spm": [suffix, prefix, middle]}[form]
                found = []
                for mark, first, last in parts:
                    if mark or not text:
                        found.append(mark)
                    found += [text[k : min(k + chars, last)].encode() for k in range(first, last, chars)]
                counts = (None, None) if form == "plain" else (begin, end - begin)
                about += [(row, doc_id, len(text), form, *counts)] * len(found)
                places += range(len(found))
                pieces += found
            columns = [pa.array(values, kind) for values, kind in zip(zip(*about), [pa.int64()] * 3 + [pa.string()] + [pa.int64()] * 2)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(places, pa.int32()), pa.array(pieces, pa.binary())], names=[*ABOUT_NAMES, "place", "piece"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, cut, f"{ABOUT}, place int, piece binary").repartition("row").sortWithinPartitions("row", "place")


def _digest_output(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces by their place in the text; behind each document's last one comes its output's digest."""
    row = digest = about = None
    part = 0

    def closing() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*about, pa.array([len(PARTS)], pa.int32()), pa.array([0], pa.int32()), pa.array([digest.digest()], pa.binary())],
                                          names=[*ABOUT_NAMES, "part", "place", "piece"])

    for batch in batches:
        parts, pieces = [], []
        for k, (now, piece) in enumerate(zip(batch.column("row").to_pylist(), batch.column("piece").to_pylist())):
            if now != row:
                if row is not None:
                    yield closing()
                row, digest, part = now, hashlib.sha256(), 0
                about = [batch.column(name).slice(k, 1) for name in ABOUT_NAMES]
            digest.update(piece)
            mark = about[3][0].as_py() != "plain" and piece in PARTS
            part = PARTS[piece] if mark else part
            parts.append(part)
            pieces.append(b"" if mark else piece)
        columns = [batch.column(name) for name in ABOUT_NAMES]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(parts, pa.int32()), batch.column("place"), pa.array(pieces, pa.binary())],
                                         names=[*ABOUT_NAMES, "part", "place", "piece"])
    if row is not None:
        yield closing()


def _digest_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its description and the digests of its output and of its restored text."""
    digest = hashlib.sha256()
    for batch in batches:
        ends, outputs, texts = [], [], []
        for k, (part, piece) in enumerate(zip(batch.column("part").to_pylist(), batch.column("piece").to_pylist())):
            if part < len(PARTS):
                digest.update(piece)
                continue
            ends.append(k)
            outputs.append(piece.hex())
            texts.append(digest.hexdigest())
            digest = hashlib.sha256()
        columns = [batch.column(name).take(pa.array(ends, pa.int64())) for name in ABOUT_NAMES]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(outputs, pa.string()), pa.array(texts, pa.string())],
                                         names=[*ABOUT_NAMES, "output_sha256", "restored_sha256"])


def check_pieces(pieces: DataFrame) -> DataFrame:
    """Digests of every output and of the text restored from it, from the sorted ``output_pieces``.

    Returns doc_id, n, form, prefix_chars, middle_chars, output_sha256 and restored_sha256.
    """
    in_text_order = map_batches(pieces, _digest_output, f"{ABOUT}, part int, place int, piece binary").sortWithinPartitions("row", "part", "place")
    return map_batches(in_text_order, _digest_text, f"{ABOUT}, output_sha256 string, restored_sha256 string").drop("row")
