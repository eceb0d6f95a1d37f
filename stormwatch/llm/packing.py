"""Pack documents into training sequences by order-preserving dynamic programming.

The documents of a partition, in the order in which they lie there, form one
run of token ids.  Windows of at most ``length`` ids are cut from it.  A cut
costs nothing at the end of a document, a little at the end of a sentence and
more elsewhere; a window also costs the padding it needs (none when its length
is a power of two).  With cost ``best[j]`` of the cheapest way to cut the run up
to place ``j``,

    best[j] = cut cost(j) + min over i of (best[i] + padding(i, j)),

where the padding is linear in the positions, so the minimum over the places at
most ``length`` ids back comes from a queue kept in rising order (each place
enters and leaves once).

Nothing is shuffled: every partition is cut by itself, in blocks, and only the
ids of one block are in memory.  Null texts count as empty (only the end id);
null or repeated ``doc_id`` values are carried as they are, each row being its
own document; an empty table gives no pieces; further columns are ignored.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stormwatch.llm.batches import map_batches, slices
from stormwatch.llm.tokens import text_encoder

SEQUENCE_COST = 8.0    # a further sequence, in tokens of padding
SENTENCE_COST = 2.0    # a cut between two sentences of a document
INNER_COST = 12.0      # a cut inside a sentence
INNER_STEP = 64        # where a sentence may be cut: every so many ids
BLOCK_TOKENS = 1 << 20  # ids cut at once

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def choose_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """Indexes into ``places`` of the cheapest cuts, the first and last included.

    ``places`` rise from 0 with steps of at most ``length``.
    """
    exact: list[tuple[int, ...]] = [()] * len(places)
    for power in (length >> k for k in range(1, 4)):
        if power & (power - 1):
            continue
        back = np.searchsorted(places, places - power)
        for j in np.flatnonzero(places[back] == places - power).tolist():
            exact[j] += (int(back[j]),)
    at, cost = places.tolist(), costs.tolist()
    full = 0 if length & (length - 1) == 0 else length
    best, came = [0.0] * len(at), [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(0.0, 0)])
    for j in range(1, len(at)):
        here = at[j]
        while at[queue[0][1]] < here - length:
            queue.popleft()
        value, origin = queue[0]
        value += length - here
        for i in exact[j]:
            if best[i] < value:
                value, origin = best[i], i
        value += cost[j] + SEQUENCE_COST
        best[j], came[j] = value, origin
        value += here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


class _Packer:
    """Holds the ids that are not yet cut, and the documents they belong to."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # doc_id, ids cut before, ids in all
        self.held = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.ids.append(ids)
        self.docs.append((doc_id, 0, len(ids)))
        self.held += len(ids)

    def cut(self, last: bool) -> pa.RecordBatch:
        """Pieces of the block; unless ``last``, its final windows stay for the next block."""
        ids = np.concatenate(self.ids)
        ends = np.cumsum([total - before for _, before, total in self.docs])
        cost = np.full(len(ids) + 1, np.inf)
        cost[::INNER_STEP] = INNER_COST
        cost[1:][self.ends_sentence[ids]] = SENTENCE_COST
        cost[ends] = 0.0
        cost[0] = 0.0
        places = np.flatnonzero(np.isfinite(cost))
        cuts = places[choose_cuts(places, cost[places], self.length)]
        if not last and len(cuts) > 3:
            cuts = cuts[:-2]
        stop = int(cuts[-1])
        begins = np.unique(np.concatenate((cuts[:-1], ends[ends < stop])))
        sizes = np.diff(np.append(begins, stop))
        doc = np.searchsorted(ends, begins, side="right")
        window = np.searchsorted(cuts, begins, side="right") - 1
        doc_ids, before, total = zip(*self.docs)
        starts = np.concatenate(([0], ends[:-1]))
        raw = memoryview(ids.astype("<u4").tobytes())
        crcs = [zlib.crc32(raw[4 * a : 4 * (a + n)]) for a, n in zip(begins.tolist(), sizes.tolist())]
        out = pa.RecordBatch.from_arrays([
            pa.array(doc_ids, type=pa.int64()).take(pa.array(doc)),
            pa.array(np.array(before, dtype=np.int64)[doc] + begins - starts[doc]),
            pa.array(sizes.astype(np.int64)),
            pa.array(crcs, type=pa.int64()),
            pa.array(np.array(total, dtype=np.int64)[doc]),
            pa.array(self.sequence + window.astype(np.int64)),
            pa.array((begins - cuts[window]).astype(np.int64)),
        ], names=[field.split()[0] for field in PIECES.split(", ")])
        self.sequence += len(cuts) - 1
        left = int(np.searchsorted(ends, stop, side="right"))
        rest = self.docs[left:]
        if rest and starts[left] < stop:
            doc_id, done, size = rest[0]
            rest[0] = (doc_id, done + stop - int(starts[left]), size)
        self.docs, self.ids, self.held = rest, [ids[stop:]], len(ids) - stop
        return out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, length: int = 2048) -> DataFrame:
    """One row per piece of a document: where it lies in it and in its sequence.

    ``sequence_id`` is unique in the table and rises with the order of the
    documents within a partition; ``offset`` is the place in the sequence.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], dtype="<u4")
        packer = _Packer(length, encoder.ends_sentence, TaskContext.get().partitionId() << 33)
        for batch in slices(batches, "text"):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                packer.add(doc_id, np.concatenate((ids, end)))
            if packer.held >= BLOCK_TOKENS:
                yield packer.cut(last=False)
        if packer.held:
            yield packer.cut(last=True)

    return map_batches(docs.select("doc_id", "text"), pack, PIECES)
