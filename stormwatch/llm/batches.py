"""Arrow batches of texts: bounded slices, word positions and word hashes."""

from __future__ import annotations

import gc
import tempfile
import time
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stormwatch.llm.tokens import text_encoder

# Bytes of text a task works on at once; a longer text is taken alone.
SLICE_BYTES = 2 << 20

# The white space of the word rule: space, tab, line feed, vertical tab, form feed, return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

# For loose matching: only letters, digits and non-ASCII bytes form words, in any case.
NO_LETTER = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
# For runs of punctuation, which tell tables, shouting and broken text from prose.
NO_PUNCTUATION = np.array([chr(b).isalnum() or b > 127 or b <= 32 for b in range(256)])

_RANDOM = np.random.RandomState(20240229)
_BYTE_CODES = _RANDOM.randint(1, 1 << 62, size=256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
ANY_CASE_CODES = _BYTE_CODES.copy()
ANY_CASE_CODES[ord("A") : ord("Z") + 1] = _BYTE_CODES[ord("a") : ord("z") + 1]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


_shipped: set[str] = set()
_last_step = ""


def _begin_step(step: str) -> None:
    """Forget the words that this worker process remembers from another step."""
    global _last_step
    if step != _last_step:
        text_encoder.cache_clear()
        _last_step = step


def map_batches(rows: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow(function, schema)`` after sending this package to the executors once.

    Spark keeps worker processes for later steps, so each task gives back the memory that it no
    longer needs.
    """
    context = rows.sparkSession.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).parents[1]
        archive = Path(tempfile.mkdtemp(prefix="stormwatch-package-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as out:
            for source in sorted(package.rglob("*.py")):
                out.write(source, source.relative_to(package.parent))
        context.addPyFile(str(archive))
        _shipped.add(context.applicationId)
    step = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _begin_step(step)
        try:
            yield from function(batches)
        finally:
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema)


def release_finished(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and broadcasts of finished steps.

    It deletes them once the driver's JVM has collected the plans that made them, which on
    a driver with free memory may be long after the disks of the executors are full.
    """
    gc.collect()
    for _ in range(2):  # what the first collection frees still holds the last step's plan
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.3)


def text_key(column: str = "text") -> Column:
    """A 64-bit key that tells rows with one doc_id but different texts apart."""
    return F.xxhash64(F.col(column))


def slices(batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``most`` bytes, or a single row."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        ends = text_offsets(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(ends, ends[begin] + most, side="right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def text_offsets(array: pa.Array) -> np.ndarray:
    """Byte offsets of the values of a string or binary array in its data buffer."""
    wide = pa.types.is_large_string(array.type) or pa.types.is_large_binary(array.type)
    raw = np.frombuffer(array.buffers()[1], dtype=np.int64 if wide else np.int32)
    return raw[array.offset : array.offset + len(array) + 1].astype(np.int64)


def text_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the values end to end, and where each value starts in them."""
    offsets = text_offsets(array)
    buffer = array.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Powers:
    """Powers of an odd base and of its inverse, modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > len(self.up):
            size = max(count, 2 * len(self.up))
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        return self.up, self.down


_powers_cache = Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(codes: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run ``codes[begin:end]``; equal runs have equal hashes."""
    up, down = _powers_cache.upto(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return mixed((sums[ends] - sums[begins]) * down[begins] + (ends - begins).astype(np.uint64))


def word_hashes(
    data: np.ndarray, starts: np.ndarray, gaps: np.ndarray = _SPACE, codes: np.ndarray = _BYTE_CODES
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words (runs without a byte of ``gaps``: ASCII white space) of texts that lie end to end.

    ``starts`` has one offset per text and the end.  Returns a hash per word,
    its first byte, its end, and the number of words before each text.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(starts), dtype=np.int64)
    space = gaps[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[starts] = True
    before = np.concatenate(([True], space[:-1])) | edge[:-1]
    after = np.concatenate((space[1:], [True])) | edge[1:]
    begins = np.flatnonzero(~space & before)
    ends = np.flatnonzero(~space & after) + 1
    return span_hashes(codes[data], begins, ends), begins, ends, np.searchsorted(begins, starts)


def with_bytes(docs: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and the text as UTF-8 bytes, empty for null."""
    return docs.select(*columns, F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("data"))
