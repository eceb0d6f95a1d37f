"""Fill-in-the-middle outputs against a plain version, on small rows made up for the tests."""

import hashlib

from stormwatch.llm import fill_in_middle
from tests.llm.test_operators import SCHEMA, TEXTS


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _plainly(doc_id, text):
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[k : k + 8], 16) for k in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, _sha(text), _sha(text)
    if h[3] % 100 < 20:
        output, form = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", "spm"
    else:
        output, form = f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "psm"
    return doc_id, len(text), form, a, b - a, _sha(output), _sha(text)


def test_outputs_and_restored_texts(spark):
    marks = [(30, "ends with <P"), (31, "holds <M> itself"), (32, "<P>"), (33, "é𝄞\u0000x" * 50), (34, "P>" * 40)]
    texts = TEXTS + marks + [(k, f"text number {k} " * (k % 7)) for k in range(100, 180)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], SCHEMA).repartition(3)
    # Pieces of seven characters, so that every part of a text spans several.
    rows = fill_in_middle.check_pieces(fill_in_middle.output_pieces(docs, chars=7)).collect()
    assert {r.form for r in rows} == {"plain", "psm", "spm"}
    assert sorted(map(tuple, rows), key=repr) == sorted((_plainly(i, t) for i, t in texts), key=repr)


def test_pieces_join_to_the_output_and_stay_short(spark):
    text = "one two three " * 30
    docs = spark.createDataFrame([(k, text) for k in range(20)], "doc_id long, text string")
    outputs = {}
    for r in fill_in_middle.output_pieces(docs, chars=50).orderBy("row", "place").collect():
        assert len(r.piece) <= 50
        outputs[r.doc_id] = outputs.get(r.doc_id, b"") + r.piece
    assert all(_sha(outputs[k].decode()) == _plainly(k, text)[5] for k in range(20))


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle.check_pieces(fill_in_middle.output_pieces(docs)).count() == 0
