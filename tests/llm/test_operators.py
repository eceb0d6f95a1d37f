"""Each corpus operator against a plain version, on small rows made up for the tests."""

import hashlib
import re
import string
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stormwatch.llm import exact_dedup, language, main_text, mixing, neighbours, packing, repeats, simhash, token_files, toxicity
from stormwatch.llm.batches import map_batches
from stormwatch.llm.components import connected_components
from stormwatch.llm.tokens import TextEncoder, text_encoder, tokenizer_file
from stormwatch.session import new_work_dir

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
WORDS = "the river rose over night and the old bridge held while people slept in their quiet houses by the water".split()
SCHEMA = "doc_id long, text string, data string, found int"  # the last two clash with names used inside the operators


def _text(seed, size=60):
    random = np.random.default_rng(seed)
    return " ".join(f"{w}{random.integers(40)}" for w in random.choice(WORDS, size))


TEXTS = [
    (1, None), (2, ""), (3, " \t\n "), (4, "One."), (5, "one."), (6, "ÉTÉ Hot"), (7, "Été hot"), (7, "Été hot"), (8, "a  b   c \n\n d\t e \n"),
    (9, _text(1)), (10, _text(1)), (11, _text(1) + " extra"), (12, _text(2, 4000)), (13, "word " * 500), (14, _text(3) + " " + _text(1)),
    (15, "don't <|endoftext|> 's  x"), (None, _text(5)), (16, _text(4) + ". " + _text(3)), (17, "x" * 30000), (18, "word " * 40),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in TEXTS], SCHEMA).repartition(3)


def _ids(text, end):
    found = text_encoder(tokenizer_file()).tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], dtype="<u4")


def test_token_files_hold_every_text(spark, docs, work_dir):
    files = token_files.write_token_files(docs, work_dir, tokenizer_file(), length=64)
    rows = token_files.read_token_documents(spark, files).orderBy("start").collect()
    start, expected = 0, []
    for doc_id, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = _ids(text, 2)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert [tuple(r) for r in rows] == expected
    first = token_files.TokenFile(files.orderBy("start").first().path)
    ids, mask = first.sequence(0)
    assert len(ids) == len(mask) == 64 and not ids.flags.owndata


def test_workers_forget_the_words_of_finished_steps(spark, docs):
    def remembered(batches):
        for _ in batches:
            yield pa.RecordBatch.from_arrays([pa.array([text_encoder.cache_info().currsize])], names=["encoders"])

    packing.pack_documents(docs, tokenizer_file()).collect()
    assert {r.encoders for r in map_batches(docs.select("doc_id"), remembered, "encoders long").collect()} == {0}


def test_ids_do_not_depend_on_earlier_texts():
    encoder = TextEncoder(tokenizer_file())
    for text in ("x foo) \"word\" 5% it's a", "x foo). \"word\", 5%. it's! a... foo, foo"):
        assert encoder.encode([text])[0].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_at_line_ends_are_encoded_once():
    encoder = TextEncoder(tokenizer_file())
    encoder.encode(["x one two\nthree four$$$"])
    whole, asked = encoder.tokenizer, []

    class Recorder:
        model = whole.model

        def encode_batch_fast(self, pieces, **options):
            asked.extend(pieces)
            return whole.encode_batch_fast(pieces, **options)

    encoder.tokenizer = Recorder()
    text = "x two one\nthree four$$$ two$$$\nthree"
    assert encoder.encode([text])[0].tolist() == whole.encode(text, add_special_tokens=False).ids
    assert asked == ["x"]


def test_ids_are_those_of_the_tokenizer_for_any_mix_of_signs_and_spaces():
    random = np.random.default_rng(5)
    signs = ["a", "B", "é", "漢", "'s", "'", "1", ".", ")", "_", "\u0301", " ", " ", " ", "\n", "\n", "\t", "\u00a0", "\x1c"]
    texts = ["".join(random.choice(signs, size)) for size in random.integers(0, 30, 3000)] + [None]
    encoder = TextEncoder(tokenizer_file())
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids


def test_exact_duplicates_across_batches(spark, docs):
    index = exact_dedup.DigestIndex(spark, f"digests_{uuid.uuid4().hex}", new_work_dir(spark, "index"), buckets=4)
    rows = exact_dedup.deduplicate(docs, index).collect()
    groups = {}
    for doc_id, text in TEXTS:
        groups.setdefault(hashlib.sha256((text or "").translate(LOWER).encode()).hexdigest(), []).append(doc_id)
    assert len(rows) == len(TEXTS) and sum(r.kept for r in rows) == len(groups)
    for row in rows:
        ids = groups[row.text_sha256]
        assert row.group_size == len(ids) and row.keep_id == max((i for i in ids if i is not None), default=None)
    again = exact_dedup.deduplicate(spark.createDataFrame([(99, "ONE."), (98, "new")], "doc_id long, text string"), index)
    assert {(r.doc_id, r.keep_id, r.kept) for r in again.collect()} == {(99, 5, False), (98, 98, True)}


def test_packing_cuts_each_id_once(docs):
    rows = packing.pack_documents(docs.where("doc_id IS NOT NULL AND doc_id <> 7"), tokenizer_file(), length=256).toPandas()
    for doc_id, text in TEXTS:
        if doc_id not in (None, 7):
            ids, at = _ids(text, 1), 0
            for piece in rows[rows.doc_id == doc_id].sort_values("start").itertuples():
                assert (piece.start, piece.doc_tokens) == (at, len(ids))
                assert piece.ids_crc32 == zlib.crc32(ids[at : at + piece.length])
                at += piece.length
            assert at == len(ids)
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 256
        assert list(sequence.offset) == [0, *sequence.length.cumsum()[:-1]]


def test_cuts_cost_the_least():
    random = np.random.default_rng(3)
    for _ in range(30):
        places = np.concatenate(([0], np.cumsum(random.integers(1, 7, 25))))
        costs = random.integers(0, 4, len(places)).astype(float)

        def cost(i, j):
            size = places[j] - places[i]
            exact = size in (2, 4, 8, 16)
            return costs[j] + packing.SEQUENCE_COST + (0 if exact else 16 - size)

        best = [0.0]
        for j in range(1, len(places)):
            best.append(min(best[i] + cost(i, j) for i in range(j) if places[j] - places[i] <= 16))
        cuts = packing.choose_cuts(places, costs, 16)
        assert sum(cost(i, j) for i, j in zip(cuts, cuts[1:])) == pytest.approx(best[-1])


def test_close_fingerprints_are_linked(spark):
    random = np.random.default_rng(5)
    centres = random.integers(-(2**63), 2**63 - 1, 12)
    near = [int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in centres[:3] for a, b in random.integers(0, 63, (60, 2))]
    prints = sorted({*map(int, centres), *near})
    links = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    root = {p: p for p in prints}

    def top(p):
        return p if root[p] == p else top(root[p])

    for i, a in enumerate(prints):
        for b in prints[i + 1 :]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2:
                low, high = sorted((top(a), top(b)))
                root[high] = low
    assert {p: found.get(p, p) for p in prints} == {p: top(p) for p in prints}


def test_variants_of_fingerprints_are_not_sent_through_the_driver(spark):
    prints = spark.range(50).selectExpr("xxhash64(id) AS fingerprint")
    joined = simhash.shared_variants(prints.unionByName(prints.selectExpr("fingerprint ^ 1 AS fingerprint")))
    assert {r.size for r in joined.collect()} == {2}
    pairs = simhash.close_pairs(joined)
    assert pairs.distinct().count() == 50
    for frame in (joined, pairs):
        assert "Broadcast" not in frame._jdf.queryExecution().toString()


def test_near_duplicates_of_odd_rows(docs):
    rows = {(r.doc_id, r.fingerprint): r.component_id for r in simhash.near_duplicates(docs).collect()}
    assert rows[(1, "0" * 16)] == rows[(2, "0" * 16)] == rows[(3, "0" * 16)] == 1
    ids = {i: c for (i, _), c in rows.items()}
    assert ids[5] == 4 and ids[10] == 9 and ids[12] == 12 and ids[18] == 13


def test_repeated_passages(docs):
    rows = repeats.remove_repeats(docs).collect()
    texts = [(i, (t or "").encode().split()) for i, t in TEXTS]
    order = lambda i: repeats.LAST_ID if i is None else i
    first = {}
    for i, words in texts:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(order(i), first.get(window, order(i)))
    expected = []
    for i, words in texts:
        stays = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < order(i):
                stays[k : k + 13] = [False] * 13
        kept = b" ".join(w for w, s in zip(words, stays) if s)
        expected.append((i, len(words), stays.count(False), hashlib.sha256(kept).hexdigest()))
    key = lambda r: (order(r[0]), *r[1:])
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in rows), key=key) == sorted(expected, key=key)


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>No</title><script>var a='</p>';</script></head><body class='has-sidebar'><header>Top</header><nav><ul><li>Menu</ul></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><header><h1>The &amp; title</h1></header><p>First <b>bold</b>\n part<br>next<p>Second &eacute;"
        "<form><p>Name</p></form><aside>Also</aside><div class='ad'>Buy</div><section id='comments'><p>Nice!</p></section></article><footer>End"
    )
    plain = "".join(f"<div class='lead'>Welcome to our site</div><div class='story'>Story {k} {_text(k, 20)}</div>" for k in [0])
    rows = [(1, "http://a.example/1", page), (2, None, None), (3, "x", ""), (4, "http://a.example/4", "<p title=\"open>broken <p>text")]
    rows += [(10 + k, f"http://b.example/{k}", plain.replace("Story 0", f"Story {k} {_text(k, 5)}")) for k in range(12)]
    found = {r.page_id: r for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1].text == "The & title\nFirst bold part next\nSecond é"
    assert found[2].text == found[3].text == "" and found[2].n_chars == 0 and 4 in found
    assert all(found[10 + k].text.startswith("Story") for k in range(12))  # the repeated welcome is gone


def test_copies_of_a_page_are_no_template(spark):
    page = "<div class='lead'>Welcome</div><div class='story'>{}</div>"
    rows = [(k, f"http://one.example/{k}", page.format("Only story")) for k in range(12)]
    rows += [(100 + k, f"http://many.example/{k}", page.format(f"Story {max(k - 80, 0)}")) for k in range(100)]
    found = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[k].endswith("Only story") for k in range(12))
    assert all(found[100 + k] == f"Story {max(k - 80, 0)}" for k in range(100))


def test_nearest_vectors(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(400, 6)) * random.uniform(0.5, 2, (400, 1))
    vectors[100:220] = vectors[100]  # one common vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1020, [0.0] * 6), (1040, [float("nan")] * 6), (1060, [None] * 6), (1080, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, "vec_id % 20 = 0", k=5, leaf_size=32, search_leaves=40).toPandas()
    assert set(found.query_id) == set(range(0, 400, 20))
    hits = 0
    for query, answer in found.groupby("query_id"):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(400), -scores.round(12))) if i != query][:5]
        answer = answer.sort_values("rank")
        assert list(answer["rank"]) == [1, 2, 3, 4, 5] and np.allclose(answer.score, scores[answer.vec_id])
        hits += len(set(order) & set(answer.vec_id))
    assert hits >= 0.9 * 5 * 20


def test_queries_of_a_crowded_leaf_come_in_blocks(spark):
    visits = spark.createDataFrame([([1, 2] if q < 10 else [1], q, [1.0]) for q in range(400)], "leaves array<long>, number long, vector array<double>")
    filed = spark.createDataFrame([(leaf, v, [1.0]) for leaf in (1, 2, 3) for v in range(6)], "leaf long, number long, vector array<double>")
    asked, stored = neighbours.meetings(visits, filed, parts=2, most=50)
    assert asked.groupBy("leaf", "part", "block").count().agg(F.max("count")).first()[0] < 100
    met = asked.withColumnRenamed("number", "asking").join(stored, ["leaf", "part", "block"]).select("leaf", "asking", "number").collect()
    assert sorted(map(tuple, met)) == sorted((leaf, q, v) for leaf, count in ((1, 400), (2, 10)) for q in range(count) for v in range(6))


def test_languages_of_unseen_texts(spark):
    words = {"aa": "ka ko ki kaka koki".split(), "bb": "zul zel zil zulzel zilzul".split()}
    random = np.random.default_rng(1)
    rows = [(k, " ".join(random.choice(words[lang], 8)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "12 !", None)], "doc_id long, text string, lang string")
    found = language.identify(docs, language.fit(docs.where("doc_id < 40"))).collect()
    assert all(r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1 for r in found) and len(found) == 82
    assert {r.lang_pred for r in language.identify(docs, language.fit(docs.limit(0))).collect()} == {"und"}


def test_severity_follows_the_evidence(spark):
    random = np.random.default_rng(8)
    harsh = ["vileword", "cruelword", "meanword"]  # made-up insults

    def row(k):
        toxic = k % 4 == 0
        extra = list(random.choice(harsh, 2 + k % 5)) if toxic else []
        return k, " ".join(random.permutation([*_text(k, 30).split(), *extra])), int(toxic)

    rows = [row(k) for k in range(800)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows] + [(9000, None), (9001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 400] + [(None, 1), (5, None)], "doc_id long, label int")
    found = {r.doc_id: r for r in toxicity.grade_severity(docs, toxicity.fit(docs, labels)).collect()}
    unseen = [(found[k].toxic, bool(y)) for k, _, y in rows if k >= 400]
    assert np.mean([a == b for a, b in unseen]) > 0.97
    assert found[9000].severity == found[9001].severity == 0 and not found[9000].toxic
    assert not any(r.toxic for r in toxicity.grade_severity(docs, toxicity.fit(docs, labels.limit(0))).collect())


def test_rates_reach_the_targets(spark):
    random = np.random.default_rng(4)
    share = random.beta(0.4, 0.4, 500)
    members = spark.createDataFrame([(int(n), [float(p), float(1 - p)]) for n, p in zip(random.integers(0, 300, 500), share)], "tokens long, posterior array<double>")
    for weights, budget in (([0.8, 0.2], None), ([0.3, 0.7], 50_000.0)):
        found = mixing.fit_rates(members, weights, budget)
        totals = found.agg(*[F.sum(F.col("rate") * F.col("tokens") * F.col("posterior")[d]) for d in (0, 1)]).first()
        assert found.agg(F.min("rate")).first()[0] >= 0
        assert totals[0] / sum(totals) == pytest.approx(weights[0], abs=0.01)
        assert budget is None or sum(totals) == pytest.approx(budget, rel=0.01)


def test_rates_come_closest_to_targets_out_of_reach(spark, caplog):
    members = spark.createDataFrame([(1000, [1.0, 0.0]), (1000, [0.2, 0.8])], "tokens long, posterior array<double>")
    found = [r.rate for r in mixing.fit_rates(members, [0.1, 0.9], least_rate=1.0).orderBy(F.col("posterior")[1]).collect()]
    # The second rate minimises (1 + 0.2 r - 1.2)**2 + (0.8 r - 10.8)**2, as the budget is 12,000.
    assert found == pytest.approx([1.0, (0.2 * 0.2 + 0.8 * 10.8) / 0.68], abs=0.01)
    assert "miss their targets" in caplog.text


def test_page_blocks_match_a_plain_reading():
    page = "<article>" + "".join(f"<p>{_text(k, 10)}</p>" for k in range(5)) + "</article>"
    assert main_text.main_text(page).split("\n") == re.findall(r"<p>(.*?)</p>", page)


def test_severity_of_unseen_compounds(spark):
    """Made-up insults that always take another ending are known by their beginning."""
    def row(k):
        random = np.random.default_rng(k)
        extra = [f"zorgat{random.integers(10**6)}" for _ in range(3)] if k % 4 == 0 else []
        return k, " ".join(random.permutation([*_text(k, 30).split(), *extra])), int(k % 4 == 0)

    rows = [row(k) for k in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, y) for k, _, y in rows if k < 400], "doc_id long, label int")
    found = {r.doc_id: r.toxic for r in toxicity.grade_severity(docs, toxicity.fit(docs, labels)).collect()}
    assert [found[k] for k, _, _ in rows[400:]] == [bool(y) for _, _, y in rows[400:]]
