"""Removal of long repeats against a plain version, on small rows made up for the tests."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from stormwatch.llm import long_repeats
from tests.llm.test_operators import SCHEMA, TEXTS, _text


def _plainly(texts, length):
    data = [(i, (t or "").encode()) for i, t in texts]
    seen = Counter(t[k : k + length] for _, t in data for k in range(len(t) - length + 1))
    for doc_id, text in data:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield doc_id, len(text), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest()


def _check(spark, texts, length=200):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA).repartition(3)
    docs.write.parquet(folder := long_repeats.new_work_dir(spark, "texts"))
    rows = long_repeats.remove_long_repeats(spark.read.parquet(folder), length).drop("kept").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(_plainly(texts, length), key=repr)
    return rows


def test_odd_texts(spark):
    # "word word word ..." and a run of one letter repeat themselves.
    rows = _check(spark, [(i, t) for i, t in TEXTS if len(t or "") < 10_000] + [(40, "x" * 900), (41, "é" * 150 + "ab" * 300)])
    assert any(r.n_removed for r in rows) and any(r.n_bytes and not r.n_removed for r in rows)


def test_passages_of_every_length_and_place(spark):
    random = np.random.default_rng(6)
    source = _text(50, 400)
    texts = []
    for k in range(120):
        begin, size = int(random.integers(0, 1500)), int(random.integers(150, 700))
        own = [_text(1000 + 2 * k, int(random.integers(0, 60))), _text(1001 + 2 * k, int(random.integers(0, 60)))]
        texts.append((k, own[0] + source[begin : begin + size] + own[1]))
    texts += [(200, source), (201, source[:900] + "!" + source[900:]), (202, source[300:499]), (203, source[300:500])]
    rows = _check(spark, texts)
    assert max(r.n_spans for r in rows) >= 1


def test_a_text_repeated_by_very_many(spark):
    common = _text(7, 50)
    _check(spark, [(k, common if k % 3 else _text(300 + k, 20) + common[5 * (k % 9) :]) for k in range(300)])


@pytest.mark.parametrize("length", [136, 330])
def test_other_lengths(spark, length):
    source = _text(9, 300)
    _check(spark, [(k, _text(400 + k, 10) + source[31 * k : 31 * k + 120 + 12 * k] + _text(500 + k, 10)) for k in range(30)] + [(99, source)], length)


def test_an_empty_table_gives_no_rows(spark):
    assert long_repeats.remove_long_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
