"""Linear models over the hashed words and punctuation of a text, fitted on a bounded labelled sample."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import (
    ANY_CASE_CODES, NO_LETTER, NO_PUNCTUATION, map_batches, mixed, slices, span_hashes, text_bytes, with_bytes, word_hashes,
)

BUCKETS = 1 << 20
TEXT_AT_ONCE = 1 << 19   # bytes of text worked on at once; their words take many times as much memory
TEXTS_AT_ONCE = 1000     # texts of the sample screened together
LEAST_DOCUMENTS = 5      # a word counts if it occurs in so many texts of the sample
LEAST_EVIDENCE = 36.0    # and if the squared score-test statistic of its weight reaches this


def distinct_words(
    data: pa.Array, stems: Sequence[int] = (), wanted: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed distinct words and punctuation runs, the text of each, and the words of each text.

    ``stems`` adds the beginnings of words, of so many bytes each, for languages that
    inflect and compound.  With ``wanted``, a flag per bucket, all others are left out.
    """
    raw, starts = text_bytes(data)
    words, begins, ends, before = word_hashes(raw, starts, NO_LETTER, ANY_CASE_CODES)
    marks, _, _, marks_before = word_hashes(raw, starts, NO_PUNCTUATION)
    owner = [np.repeat(np.arange(len(data)), np.diff(b)) for b in (before, marks_before)]
    hashes = [words, marks]
    if stems and len(words):
        codes = ANY_CASE_CODES[raw]
        for size in stems:
            long = np.flatnonzero(ends - begins > size)
            hashes.append(span_hashes(codes, begins[long], begins[long] + size))
            owner.append(owner[0][long])
    buckets = (np.concatenate(hashes) >> np.uint64(44)).astype(np.int64)
    both = np.concatenate(owner) * BUCKETS + buckets
    both = np.unique(both if wanted is None else both[wanted[buckets]])
    return both % BUCKETS, both // BUCKETS, np.diff(before)


def _signature(words: np.ndarray) -> tuple[int, ...]:
    """Four min-hashes of a text's words."""
    return tuple(int(mixed(words.astype(np.uint64) + np.uint64(k << 32)).min()) for k in range(1, 5))


def sample(docs: DataFrame, labels: DataFrame, rows: int, stems: Sequence[int] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Word features and labels of at most ``rows`` labelled documents, chosen by a hash of the id.

    ``labels`` has doc_id and label (a whole number from 0); nulls are skipped, and of
    several labels of one document the largest counts.
    """
    chosen = (
        labels.dropna(subset=["doc_id", "label"]).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", TEXT_AT_ONCE):
            buckets, owner, _ = distinct_words(batch.column("data"), stems)
            bounds = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.ListArray.from_arrays(pa.array(bounds), pa.array(buckets.astype(np.int32)))],
                names=["label", "words"],
            )

    # The sample has at most ``rows`` ids, so sending it to every task is safe.
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = map_batches(with_bytes(labelled, "label"), words, "label int, words array<int>").toArrow()
    # Near copies would count one text many times; of those with the same signature one stays.
    texts = {}
    for label, value in zip(found["label"].to_pylist(), found["words"]):
        features = value.values.to_numpy()
        if len(features):
            texts.setdefault((_signature(features), label), features)
    return list(texts.values()), np.array([label for _, label in texts], dtype=np.int64)


def fit(features: list[np.ndarray], outputs: int, slope: Callable[[np.ndarray], np.ndarray], steps: int = 150) -> np.ndarray:
    """Weights (outputs x BUCKETS) that climb a log-likelihood with gradient ``slope(scores)``.

    Only words whose first slope stands out from chance get a weight.  Steps are scaled
    per weight (Adam) and shrunk towards zero.
    """
    weights = np.zeros((outputs, BUCKETS))
    if not len(features):
        return weights
    first = slope(np.zeros((outputs, len(features))))
    texts, sums = np.zeros(BUCKETS), np.zeros((outputs, BUCKETS))
    for k in range(0, len(features), TEXTS_AT_ONCE):
        part = features[k : k + TEXTS_AT_ONCE]
        words, sizes = np.concatenate(part), [len(f) for f in part]
        texts += np.bincount(words, minlength=BUCKETS)
        for total, slopes in zip(sums, first[:, k : k + TEXTS_AT_ONCE]):
            total += np.bincount(words, np.repeat(slopes, sizes), BUCKETS)
    evidence = (sums**2 / np.maximum((first**2).mean(axis=1), 1e-12)[:, None]).max(axis=0)
    telling = (texts >= LEAST_DOCUMENTS) & (evidence >= LEAST_EVIDENCE * np.maximum(texts, 1))
    features = [f[telling[f]] for f in features]
    owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
    columns, words = np.unique(np.concatenate(features), return_inverse=True)
    small, first, second = (np.zeros((outputs, len(columns))) for _ in range(3))
    for step in range(1, steps + 1):
        scores = np.stack([np.bincount(owner, row[words], len(features)) for row in small])
        slopes = slope(scores)
        up = np.stack([np.bincount(words, s[owner], len(columns)) for s in slopes]) - 0.2 * small
        first, second = 0.9 * first + 0.1 * up, 0.9 * second + 0.1 * up * up
        small += 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.9**step)) + 1e-8)
    weights[:, columns] = small
    return weights


def scores(weights: np.ndarray, data: pa.Array, stems: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
    """outputs x texts scores, and the number of words of each text."""
    buckets, owner, sizes = distinct_words(data, stems, weights.any(axis=0))
    return np.stack([np.bincount(owner, row[buckets], len(data)) for row in weights]), sizes
