"""Toxicity as a severity grade, by cumulative-link ordinal regression.

The chance that a text reaches grade k or a higher one is

    P(grade >= k) = 1 / (1 + exp(threshold_k - weights . words)),

with one weight per hashed word or beginning of a word, shared by all grades, and rising
thresholds.  Beginnings catch inflected and compound insults, each form of which is rare.  The
expected severity is the sum of these chances; a text is toxic if it reaches grade 1
more likely than not.

Null, empty and wordless texts have severity 0 and are not toxic.  Repeated rows are
scored alike; without labels nothing is toxic; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stormwatch.llm import sparse_linear
from stormwatch.llm.batches import map_batches, slices, with_bytes

STEMS = (4, 5, 6, 7)  # bytes of a word's beginning that count like a word


def _chance(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SeverityModel:
    weights: np.ndarray     # 1 x buckets
    thresholds: np.ndarray  # one per grade above 0, rising


def fit(docs: DataFrame, labels: DataFrame, grades: int = 3, training_rows: int = 20_000) -> SeverityModel:
    """Learn from at most ``training_rows`` of ``labels`` (doc_id, label: grade from 0 to grades - 1).

    Labels that only tell toxic (1) from harmless (0) texts are refined first: the toxic
    texts are ranked by a model of two grades and split evenly into the grades above 0.
    """
    features, grade = sparse_linear.sample(docs, labels, training_rows, STEMS)
    if not len(features) or not grade.any():
        return SeverityModel(np.zeros((1, sparse_linear.BUCKETS)), np.full(grades - 1, 40.0))
    if grades > 2 and grade.max() == 1:
        weights = _fit_grades(features, grade, 2).weights[0]
        toxic = np.flatnonzero(grade)
        evidence = np.array([weights[features[k]].sum() for k in toxic])
        grade[toxic] = 1 + evidence.argsort(kind="stable").argsort() * (grades - 1) // len(toxic)
    return _fit_grades(features, np.clip(grade, 0, grades - 1), grades)


def _fit_grades(features: list[np.ndarray], grade: np.ndarray, grades: int) -> SeverityModel:
    reached = np.clip([(grade >= k).mean() for k in range(1, grades)], 1e-4, 1 - 1e-4)
    thresholds = np.maximum.accumulate(np.log(1 / reached - 1) + 1e-3 * np.arange(grades - 1))
    lower, upper = grade >= 1, grade < grades - 1

    def slope(scores: np.ndarray) -> np.ndarray:
        """Gradient of the log-likelihood by score; also moves the thresholds a step."""
        at = np.where(lower, _chance(scores[0] - thresholds[np.maximum(grade - 1, 0)]), 1.0)
        above = np.where(upper, _chance(scores[0] - thresholds[np.minimum(grade, grades - 2)]), 0.0)
        width = np.maximum(at - above, 1e-9)
        up = np.bincount(np.minimum(grade, grades - 2), upper * above * (1 - above) / width, grades - 1)
        down = np.bincount(np.maximum(grade - 1, 0), lower * at * (1 - at) / width, grades - 1)
        thresholds[:] = np.maximum.accumulate(thresholds + 2.0 * (up - down) / len(grade))
        return (1 - at - above)[None]

    return SeverityModel(sparse_linear.fit(features, 1, slope), thresholds)


def grade_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, severity (expected grade), toxic_chance and toxic of every row."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in slices(batches, "data", sparse_linear.TEXT_AT_ONCE):
            scores, sizes = sparse_linear.scores(model.weights, batch.column("data"), STEMS)
            reached = _chance(scores - model.thresholds[:, None]) * (sizes > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(reached.sum(axis=0)), pa.array(reached[0]), pa.array(reached[0] > 0.5)],
                names=["doc_id", "severity", "toxic_chance", "toxic"],
            )

    return map_batches(with_bytes(docs, "doc_id"), predict, "doc_id long, severity double, toxic_chance double, toxic boolean")
