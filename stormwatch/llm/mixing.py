"""Mix a corpus to target domain weights with soft domain membership.

A classifier learned from a table of labelled documents gives every document a
probability for each domain.  Nonnegative rates (how often a document is used) are
then fitted so that the expected tokens of each domain match the targets:

    minimise  sum over domains d of (sum_i rate_i * tokens_i * p_i(d) - target_d)**2

Of all rates that do, those closest to 1 are taken.  They have the form

    rate_i = max(least rate, 1 + sum over domains d of pull_d * p_i(d)),

so only one number per domain, its pull, is looked for, by Newton steps.  Every step is
one aggregation over the table; only sums per domain and pair of domains reach the driver.
Where the least rate keeps the targets out of reach, the totals end as close to them as
they can, and the remaining miss is logged.

Tokens are the words of a text.  Null, empty and wordless texts have no tokens and
keep rate 1 moved only by the domain shares.  Repeated rows and ids are documents of
their own; an empty table stays empty; columns named like a result are replaced.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stormwatch.llm import sparse_linear
from stormwatch.llm.batches import map_batches, slices, text_key, with_bytes
from stormwatch.session import new_work_dir

MOST_STEPS = 60
CLOSE_ENOUGH = 1e-3  # of the token budget
# Weight of staying close to rate 1 against meeting the targets.
STAY = 1e-5

_log = logging.getLogger(__name__)


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: int, training_rows: int = 20_000) -> DataFrame:
    """doc_id, text_key, tokens and posterior (one probability per domain) of every row.

    ``labels`` has doc_id and label, the number of the document's domain; at most
    ``training_rows`` of them are used.
    """
    features, domain = sparse_linear.sample(docs, labels, training_rows)
    truth = np.eye(domains)[domain].T if len(domain) else np.zeros((domains, 0))
    priors = np.log((truth.sum(axis=1) + 1) / (truth.shape[1] + domains))

    def shares(scores: np.ndarray) -> np.ndarray:
        scores = scores + priors[:, None]
        raised = np.exp(scores - scores.max(axis=0))
        return raised / raised.sum(axis=0)

    weights = sparse_linear.fit(features, domains, lambda scores: truth - shares(scores))
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "data", sparse_linear.TEXT_AT_ONCE):
            scores, sizes = sparse_linear.scores(sent.value, batch.column("data"))
            flat = pa.array(shares(scores).T.ravel())
            bounds = pa.array(np.arange(0, len(flat) + 1, domains, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes.astype(np.int64)), pa.ListArray.from_arrays(bounds, flat)],
                names=["doc_id", "text_key", "tokens", "posterior"],
            )

    keyed = with_bytes(docs.withColumn("text_key", text_key()), "doc_id", "text_key")
    return map_batches(keyed, predict, "doc_id long, text_key long, tokens long, posterior array<double>")


def fit_rates(
    members: DataFrame, weights: list[float], token_budget: float | None = None, least_rate: float = 0.0
) -> DataFrame:
    """``members`` (tokens, posterior) with ``rate``, so that domain totals follow ``weights``.

    Without a budget, the smallest is taken at which no domain has to shrink, so that
    documents are repeated rather than dropped.  No rate falls below ``least_rate``.
    """
    count = len(weights)
    share = np.array(weights, dtype=float) / sum(weights)
    p = [F.col("posterior")[d] for d in range(count)]
    overlap = members.agg(*[F.coalesce(F.sum(F.col("tokens") * a * b), F.lit(0.0)) for a in p for b in p]).first()
    overlap = np.array(overlap, dtype=float).reshape(count, count)
    totals = overlap.sum(axis=1)
    budget = token_budget if token_budget is not None else float(np.max(totals / np.maximum(share, 1e-12), where=share > 0, initial=0.0))
    least = F.lit(float(least_rate))
    if not totals.any():
        return members.withColumn("rate", F.greatest(least, F.lit(1.0)))
    target, stay = share * budget, STAY * np.linalg.norm(overlap, 2)

    def at(pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Domain totals, and the slope, curvature and value of the convex function that the right pull minimises."""
        free = F.lit(1.0) + _dot(p, pull)
        rate = F.greatest(least, free)
        moving = [F.when(free >= least, a * b).otherwise(0.0) for a in p for b in p]
        sums = members.agg(*[F.sum(F.col("tokens") * x) for x in [*(rate * x for x in p), *moving, rate * (free - rate / 2)]]).first()
        totals, curvature = np.array(sums[:count]), np.array(sums[count:-1]).reshape(count, count)
        value = sums[-1] + stay / 2 * pull @ pull - target @ pull
        return totals, totals + stay * pull - target, curvature + stay * np.eye(count), value

    pull = np.zeros(count)
    totals, slope, curvature, value = at(pull)
    step = -np.linalg.solve(curvature, slope)
    for _ in range(MOST_STEPS):
        if np.abs(slope).max() <= CLOSE_ENOUGH / 2 * budget:
            break
        tried = at(pull + step)
        if tried[-1] <= value + 1e-4 * slope @ step:
            pull = pull + step
            totals, slope, curvature, value = tried
            step = -np.linalg.solve(curvature, slope)
        else:
            step = step / 4
    miss = np.abs(target - totals).max() / budget if budget else 0.0
    if miss > CLOSE_ENOUGH:
        _log.warning("Domain totals miss their targets by up to %.2g of the token budget", miss)
    return members.withColumn("rate", F.greatest(least, F.lit(1.0) + _dot(p, pull)))


def _dot(columns: list[Column], factors: np.ndarray) -> Column:
    total = F.lit(0.0)
    for column, factor in zip(columns, factors):
        total = total + column * F.lit(float(factor))
    return total


def mixture(
    docs: DataFrame, labels: DataFrame, weights: list[float], token_budget: float | None = None, least_rate: float = 0.0
) -> DataFrame:
    """doc_id, text_key, tokens, posterior, rate and copies of every row.

    ``copies`` is the rate rounded up or down by a hash of the row, so that it equals
    the rate on average and is the same in every run.
    """
    spark = docs.sparkSession
    domain_posteriors(docs, labels, len(weights)).write.parquet(folder := new_work_dir(spark, "posteriors"))
    rated = fit_rates(spark.read.parquet(folder), weights, token_budget, least_rate)
    draw = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("mixing")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
