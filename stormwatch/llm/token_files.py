"""Token ids of a corpus as Arrow files of equal-length sequences.

The texts, in ascending ``doc_id`` order and each closed by an end id, form one
long run of ids that is cut into sequences of a fixed length.  Every file holds
record batches with these columns, one row per sequence:

* ``tokens``   - fixed-size list of ids (16 bits when the vocabulary allows it);
* ``mask``     - fixed-size list of booleans, false on the padding that only the
  last sequence of a file can have;
* ``doc_ids``, ``doc_ends`` - the documents that end in this sequence, and the
  offset behind their last id.

A file opened through a memory map gives any sequence or mask as a view,
without a copy and without reading the rest (`TokenFile`).

Null texts count as empty (only the end id); rows with a null ``doc_id`` come
first; repeated ids stay separate documents, ordered by text; an empty table
gives no files; further columns are ignored.  Files are written under a
temporary name and renamed, so a task that runs twice leaves the same file.
"""

from __future__ import annotations

import itertools
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stormwatch.llm.batches import map_batches, slices
from stormwatch.llm.tokens import text_encoder

SEQUENCES_PER_BATCH = 256


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    if "://" not in uri and not uri.startswith("file:"):
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


class _SequenceWriter:
    """Cuts a run of ids into rows and writes them batch by batch."""

    def __init__(self, folder: str, name: str, length: int, dtype: np.dtype):
        self.fs, path = open_folder(folder)
        self.fs.create_dir(path, recursive=True)
        self.length, self.dtype = length, dtype
        self.path, self.temporary = f"{path}/{name}", f"{path}/_{name}.{uuid.uuid4().hex}"
        self.schema = pa.schema([
            ("tokens", pa.list_(pa.from_numpy_dtype(dtype), length)),
            ("mask", pa.list_(pa.bool_(), length)),
            ("doc_ids", pa.list_(pa.int64())),
            ("doc_ends", pa.list_(pa.int32())),
        ])
        self.sink = self.fs.open_output_stream(self.temporary)
        self.file = pa.ipc.new_file(self.sink, self.schema)
        self.rest: list[np.ndarray] = []
        self.held = 0
        self.docs: list[int | None] = []
        self.ends: list[int] = []
        self.total = self.count = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.rest.append(ids.astype(self.dtype))
        self.held += len(ids)
        self.total += len(ids)
        self.count += 1
        self.docs.append(doc_id)
        self.ends.append(self.held)
        if self.held >= SEQUENCES_PER_BATCH * self.length:
            self._write(self.held // self.length)

    def _write(self, rows: int, last: bool = False) -> None:
        ids = np.concatenate(self.rest)
        size = rows * self.length
        full = np.zeros(size, dtype=self.dtype)
        full[: min(size, len(ids))] = ids[:size]
        mask = np.arange(size) < len(ids)
        ends = np.array(self.ends, dtype=np.int64)
        done = int(np.searchsorted(ends, size, side="right"))
        row = (ends[:done] - 1) // self.length
        offsets = pa.array(np.searchsorted(row, np.arange(rows + 1)), type=pa.int32())
        for k in range(0, rows, SEQUENCES_PER_BATCH):
            n = min(SEQUENCES_PER_BATCH, rows - k)
            part = slice(k * self.length, (k + n) * self.length)
            a, b = offsets[k].as_py(), offsets[k + n].as_py()
            bounds = pa.array(np.array(offsets[k : k + n + 1]) - a, type=pa.int32())
            self.file.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(full[part]), self.length),
                pa.FixedSizeListArray.from_arrays(pa.array(mask[part]), self.length),
                pa.ListArray.from_arrays(bounds, pa.array(self.docs[a:b], type=pa.int64())),
                pa.ListArray.from_arrays(bounds, pa.array((ends[a:b] - row[a:b] * self.length).astype(np.int32))),
            ], schema=self.schema))
        self.rest = [] if last else [ids[size:]]
        self.held = max(0, len(ids) - size)
        self.docs, self.ends = self.docs[done:], (ends[done:] - size).tolist()

    def close(self) -> None:
        if self.held:
            self._write(-(-self.held // self.length), last=True)
        self.file.close()
        self.sink.close()
        self.fs.move(self.temporary, self.path)


class TokenFile:
    """Random access to the sequences of one file; local files are memory-mapped."""

    def __init__(self, path: str):
        fs, inner = open_folder(path)
        source = pa.memory_map(inner) if isinstance(fs, pafs.LocalFileSystem) else fs.open_input_file(inner)
        self.reader = pa.ipc.open_file(source)
        self.length = self.reader.schema.field("tokens").type.list_size

    def sequence(self, number: int) -> tuple[np.ndarray, pa.Array]:
        """Ids (a view on the file) and mask of sequence ``number``."""
        batch = self.reader.get_batch(number // SEQUENCES_PER_BATCH)
        row = number % SEQUENCES_PER_BATCH
        ids = batch.column("tokens").slice(row, 1).flatten().to_numpy(zero_copy_only=True)
        return ids, batch.column("mask").slice(row, 1).flatten()

    def documents(self) -> Iterator[tuple[int | None, int, int, int]]:
        """(doc_id, ids before it in this file, its ids, their CRC-32), in order."""
        begin = size = crc = 0
        for k in range(self.reader.num_record_batches):
            batch = self.reader.get_batch(k)
            ids = batch.column("tokens").flatten().to_numpy(zero_copy_only=True).astype("<u4")
            ids = ids[: batch.column("mask").flatten().true_count]
            rows = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(batch.column("doc_ends").offsets)))
            at = 0
            ends = batch.column("doc_ends").flatten().to_numpy() + rows * self.length
            for doc_id, end in zip(batch.column("doc_ids").flatten().to_pylist(), ends.tolist()):
                crc, size = zlib.crc32(ids[at:end], crc), size + end - at
                yield doc_id, begin, size, crc
                begin, at, size, crc = begin + size, end, 0, 0
            crc, size = zlib.crc32(ids[at:], crc), size + len(ids) - at


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, length: int = 2048) -> DataFrame:
    """Write ``docs`` (doc_id, text) below ``folder``, a location all executors share.

    Returns one row per file in corpus order: ``path``, ``start`` (ids in the
    files before it), ``tokens`` and ``documents``.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = slices(batches, "text")
        first = next(batches, None)
        if first is None:
            return
        encoder, number = text_encoder(tokenizer), TaskContext.get().partitionId()
        small = encoder.tokenizer.get_vocab_size() <= 1 << 16
        out = _SequenceWriter(folder, f"tokens-{number:06d}.arrow", length, np.dtype("<u2" if small else "<u4"))
        end = np.array([end_id], dtype="<u4")
        for batch in itertools.chain([first], batches):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text").to_pylist())):
                out.add(doc_id, np.concatenate((ids, end)))
        out.close()
        yield pa.RecordBatch.from_pydict({"number": [number], "name": [f"tokens-{number:06d}.arrow"], "tokens": [out.total], "documents": [out.count]})

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = sorted(map_batches(ordered, write, "number long, name string, tokens long, documents long").collect())
    starts = [0, *itertools.accumulate(f.tokens for f in files)]
    rows = [(f"{folder}/{f.name}", start, f.tokens, f.documents) for f, start in zip(files, starts)]
    return spark.createDataFrame(rows, "path string, start long, tokens long, documents long")


def read_token_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start, n_tokens and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                found = TokenFile(path).documents()
                while part := list(itertools.islice(found, 10_000)):
                    doc_ids, begins, sizes, crcs = zip(*part)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(doc_ids, type=pa.int64()), pa.array([start + b for b in begins], type=pa.int64()),
                        pa.array(sizes, type=pa.int64()), pa.array(crcs, type=pa.int64()),
                    ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, spark.sparkContext.defaultParallelism))
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")
