"""Language identification: multinomial naive Bayes over hashed character n-grams.

Counts of hashed n-grams per language are summed by Spark; the matrix of their log
probabilities has a fixed number of rows and one column per language, so it is small
and is sent to every task, where a batch of texts is scored at once.

Texts are lower-cased and every run of other characters than letters separates
words.  A null text, or one without a letter, is ``und`` with score 0; when no
labelled text is given, every text is.  Ties go to the first language in code-point
order.  Repeated rows are scored alike; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, slices

BUCKETS = 1 << 15
PIECE = 1 << 20       # characters of one text worked on at once
TEXT_AT_ONCE = 1 << 19  # bytes of several texts; their n-grams take many times as much memory
UNKNOWN = "und"

_MULTIPLIERS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint32(0xC2B2AE3D))


class NGrams:
    """Hashed bigrams and trigrams of words, with the text that each comes from."""

    def __init__(self) -> None:
        self.letter = np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        pieces, owner = [], []
        for k, text in enumerate(texts):
            for begin in range(0, len(text or ""), PIECE):
                pieces.append(text[begin : begin + PIECE].lower())
                owner.append(k)
        raw = "  ".join(["", *pieces, ""]).encode("utf-32-le", "replace")
        codes = np.frombuffer(raw, dtype="<u4")
        letter = self.letter[codes]
        codes = codes * letter
        sizes = np.array([len(p) + 2 for p in pieces], dtype=np.int64)
        source = np.concatenate(([0, 0], np.repeat(np.array(owner, dtype=np.int64), sizes)))
        pair = codes[1:] * _MULTIPLIERS[0] + codes[:-1] * _MULTIPLIERS[1]
        triple = pair[1:] + codes[:-2] * _MULTIPLIERS[2] + np.uint32(1)
        pairs, triples = letter[1:] | letter[:-1], letter[1:-1] & (letter[2:] | letter[:-2])
        hashes = np.concatenate((pair[pairs], triple[triples]))
        hashes = ((hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)
        # A pair at the start of a text begins with the gap behind the text before it.
        pair_source = np.where(letter[1:], source[1:], source[:-1])
        return hashes.astype(np.int64), np.concatenate((pair_source[pairs], source[1:-1][triples]))


@dataclass
class LanguageModel:
    """Languages in code-point order, their log priors and the log-probability matrix."""

    languages: list[str]
    priors: np.ndarray
    logs: np.ndarray  # languages x BUCKETS

    def predict(self, texts: list[str | None], grams: NGrams) -> tuple[list[str], np.ndarray]:
        hashes, source = grams.of(texts)
        known = np.bincount(source, minlength=len(texts)) > 0
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        scores = np.stack([np.bincount(source, row[hashes], len(texts)) for row in self.logs]) + self.priors[:, None]
        best = scores.argmax(axis=0)
        share = 1 / np.exp(scores - scores.max(axis=0)).sum(axis=0)
        return [self.languages[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, share, 0.0)


def fit(labelled: DataFrame, training_rows: int = 1_000_000) -> LanguageModel:
    """Learn from ``labelled`` (text, lang); rows with a null in either are skipped.

    Beyond ``training_rows`` rows, a sample of about that many is used, drawn by a
    hash of the text.
    """
    labelled = labelled.select("text", "lang").dropna()
    per_language = {r.lang: r.rows for r in labelled.groupBy("lang").agg(F.count("*").alias("rows")).collect()}
    rows = sum(per_language.values())
    if rows > training_rows:
        labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int((1 << 20) * training_rows / rows))
    languages = sorted(per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts = NGrams(), np.zeros((len(languages), BUCKETS), dtype=np.int64)
        number = {name: k for k, name in enumerate(languages)}
        for batch in slices(batches, "text", TEXT_AT_ONCE):
            hashes, source = grams.of(batch.column("text").to_pylist())
            owner = np.array([number[x] for x in batch.column("lang").to_pylist()])
            counts += np.bincount(owner[source] * BUCKETS + hashes, minlength=counts.size).reshape(counts.shape)
        language, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(language), pa.array(bucket), pa.array(counts[language, bucket])], names=["language", "bucket", "n"]
        )

    total = np.ones((len(languages), BUCKETS))
    sums = map_batches(labelled, count, "language long, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n"))
    found = sums.toPandas()  # at most one row per language and bucket
    total[found["language"], found["bucket"]] += found["n"]
    priors = np.log(np.array([per_language[x] for x in languages]) / max(rows, 1))
    return LanguageModel(languages, priors, np.log(total / total.sum(axis=1, keepdims=True)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the columns lang_pred and score (the posterior) added, or replaced."""
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = NGrams()
        for batch in slices(batches, "text", TEXT_AT_ONCE):
            languages, scores = sent.value.predict(batch.column("text").to_pylist(), grams)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, type=pa.string()), pa.array(scores)], names=[*names, "lang_pred", "score"]
            )

    return map_batches(docs, predict, f"{schema}, lang_pred string, score double")
