"""Corpus operators on small made-up rows, against brute force or worked-out values."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from barwise.llm import decontamination, exact_dedup, repeated_spans, revisits, sharding, token_counts
from barwise.llm import toxicity, url_filter
from barwise.llm.pieces import default_model, load_pieces
from barwise.llm.sentencepiece_fst import PieceTransducer, normalise

SCHEMA = "doc_id long, text string, keep_id string"  # the last column clashes with a result column


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def prose(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


ODD = [(1, None), (2, ""), (3, "One"), (3, "One"), (None, "one"), (4, "É a"), (5, "é a"), (6, " \n "), (7, "x" * 70_000)]


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = {(r.doc_id, r.kept): r for r in exact_dedup.exact_duplicates(docs_of(spark, ODD)).collect()}
    assert rows[3, True].group_size == 3 and rows[3, False].keep_id == 3 and rows[None, False].keep_id == 3
    assert rows[2, True].group_size == 2 and rows[4, True].group_size == 1
    assert rows[4, True].text_sha256 == hashlib.sha256("É a".encode()).hexdigest()


def test_cuckoo_index_inserts_deletes_and_grows():
    index, rng = exact_dedup.CuckooIndex(buckets=4), random.Random(5)
    digests = [rng.randbytes(32) for _ in range(3000)]
    for n, digest in enumerate(digests):
        index.add_copies(digest, (n,), 1)
    for digest in digests[::2]:
        assert index.delete(digest).digest == digest
    assert len(index) == 1500 and index.delete(digests[0]) is None
    assert all((index.get(d) is not None) == (n % 2 == 1) for n, d in enumerate(digests))


def test_shards_move_only_to_the_new_one_and_have_gapless_slots(spark):
    rows = sharding.shard_documents(docs_of(spark, [(i, "a" * (i % 7)) for i in range(3000)])).toPandas()
    moved = rows[rows.shard != rows.grown_shard]
    assert set(moved.grown_shard) == {24} and 60 < len(moved) < 200
    for _, part in rows.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part))) and 60 < len(part) < 200
    assert (rows["size"] == rows.doc_id % 7 + 8).all()
    assert (rows.text_crc32 == [zlib.crc32(b"a" * (i % 7)) for i in rows.doc_id]).all()


@pytest.mark.parametrize("max_hash_set", [10_000, 0])
def test_contamination_finds_windows_and_short_items(spark, max_hash_set):
    item = "a1 b1 c1 d1 e1 f1 g1 h1 i1 j1 k1 l1"
    benchmark = spark.createDataFrame([(7, item), (10, "Zig, ZAG"), (11, "")], "item_id long, text string")
    docs = docs_of(spark, [(1, f"see {item.upper()} there"), (2, "x zig zag y zig"), (3, item[:20]), (4, None)])
    found = decontamination.contamination(docs, benchmark, max_hash_set=max_hash_set)
    rows = {r.doc_id: r for r in found.collect()}
    assert (rows[1].n_words, rows[1].n_hit, rows[1].n_items) == (14, 12, 1)
    assert (rows[2].n_hit, rows[2].items_sha256) == (2, hashlib.sha256(b"10").hexdigest())
    assert not rows[3].contaminated and rows[4].n_words == 0


@pytest.mark.parametrize("group_contexts", [100_000, 2])
def test_repeated_spans_match_brute_force(spark, group_contexts):
    rng = random.Random(9)
    shared = [prose(rng, 160) for _ in range(4)]
    texts = [prose(rng, 40) + rng.choice(shared)[rng.randrange(90) :] + prose(rng, 40) for _ in range(30)]
    texts += ["a" * 900, "é" * 300, "short", "q" * 400, "ab" * 350]
    seen: dict[bytes, int] = {}
    raw = [t.encode() for t in texts]
    for text in raw:
        for i in range(len(text) - 399):
            seen[text[i : i + 400]] = seen.get(text[i : i + 400], 0) + 1
    found = repeated_spans.repeated_spans(docs_of(spark, list(enumerate(texts))), group_contexts=group_contexts)
    for row in found.collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 399):
            if seen[text[i : i + 400]] > 1:
                gone[i + 1 : i + 401] = True
        left = bytes(b for b, g in zip(text, gone[1:-1], strict=True) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum())
        assert (row.n_removed, row.n_spans) == (int(gone.sum()), spans)
        assert row.kept_sha256 == hashlib.sha256(left).hexdigest()


def test_longest_match_counts_match_greedy_cutting():
    rng = random.Random(2)
    pieces = ["a", "b", "ab", "aba", "bb", "abab", "bab"]
    counter = token_counts.LongestMatchCounter(["a", "ab", "abb", "b"], pieces)

    def greedy(word):
        count, vocabulary = 0, ["a", "ab", "abb", "b"]
        while word:
            fits = [p for p in vocabulary if word.startswith(p)]
            if not fits:
                return 0
            word, count, vocabulary = word[len(max(fits, key=len)) :], count + 1, pieces
        return count

    for _ in range(3000):
        word = "".join(rng.choice("aabbc" if rng.random() < 0.1 else "ab") for _ in range(rng.randrange(1, 12)))
        assert counter.count(word) == greedy(word)


def test_encoding_equals_the_model_library_and_decodes(spark):
    from sentencepiece import SentencePieceProcessor

    library, machine = SentencePieceProcessor(model_file=default_model()), PieceTransducer(load_pieces(default_model()))
    rng = random.Random(4)
    texts = ["", "  two  spaces ", "ñandú, 中文🙂\n\tend.", "e.g. m²." * 3]
    texts += ["".join(rng.choice("aeinrst  .,$'(²É中\n9") for _ in range(rng.randrange(40))) for _ in range(3000)]
    for text in texts:
        ids = [i for unit in machine.units(normalise(text)) for i in machine.encode_unit(unit)]
        assert ids == library.encode(text) and machine.decode(ids) == text


def test_toxicity_learns_from_labels_outside_the_held_out_fold(spark):
    from pyspark.sql import functions as F

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scores = toxicity.toxicity_scores(spark.read.parquet(os.path.join(folder, "documents.parquet")), labels)
    tested = scores.filter("held_out").join(labels, "doc_id")
    right = tested.groupBy("toxic").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).collect()
    assert all(share > 0.8 for _, share in right)


def test_toxicity_compares_whole_texts(spark):
    # Invented texts: the words of each toxic one occur in no other example.
    rng = random.Random(5)
    texts = [" ".join(f"w{i}x{rng.randrange(900)}" for _ in range(40)) for i in range(60)]
    rows = [(i, t + (" trash" if i % 3 == 0 else "")) for i, t in enumerate(texts)]
    copy, long = 1000, 1001
    rows += [(copy, texts[1]), (long, " ".join(f"calm{i}" for i in range(3000)) + " trash")]
    labels = spark.createDataFrame([(i, int(i % 3 == 0 or i == 1)) for i in range(60)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs_of(spark, rows), labels).collect()}
    assert zlib.crc32(b"1") % toxicity.HELD_OUT_FOLDS, "the copied example must be learned from"
    assert found[copy].evidence[0].doc_id == 1 and found[copy].evidence[0].cosine > 0.999
    assert found[copy].predicted == 1
    assert all(e.doc_id != i for i, row in found.items() for e in row.evidence), "no document speaks for itself"
    assert all(e.cosine < 0.1 for e in found[long].evidence)


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(1)
    vectors = [dict(zip(rng.choice(30, 4, replace=False).tolist(), rng.random(4), strict=True)) for _ in range(700)]
    index = toxicity.BlockMaxIndex.build(range(700), [0] * 700, vectors, 30)
    for vector in vectors[:50]:
        every = np.array([sum(w * v.get(t, 0.0) for t, w in vector.items()) for v in vectors])
        assert np.allclose(index.nearest(vector, 10)[1], np.sort(every)[::-1][:10])


def test_url_rules_and_templates(spark):
    urls = ["http://A.example.org/es/1", "https://example.org/en/12?x", "http://b.com/de/5#t", "http://org", "x", None]
    urls += [f"http://spam.net/ads/{i}" for i in range(20)] + [f"http://spam.net/blog/{i}" for i in range(20)]
    rules = (*url_filter.DEFAULT_RULES, url_filter.UrlRule("block", "spam.net", "/ads/1"))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.url_verdicts(pages, rules).collect()}
    assert [rows[i].rule for i in range(6)] == ["example.org/es/", "example.org/en/1", "com/de/", None, None, None]
    assert (rows[0].host, rows[1].path, rows[3].path, rows[5].host) == ("a.example.org", "/en/12", "", "")
    assert rows[6].rule is None and rows[6].verdict == "block" and rows[30].verdict == "allow"


def url_verdicts_of(spark, urls, *blocked):
    rules = [url_filter.UrlRule("block", "spam.net", path) for path in blocked]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {urls[r.page_id]: r.verdict for r in url_filter.url_verdicts(pages, rules).collect()}


def test_url_sections_stay_apart_on_large_hosts(spark):
    urls = [f"http://spam.net/{s}/{i}" for s in ("mp3", "blog") for i in range(20)]
    urls += [f"http://spam.net/news/{i}" for i in range(2000)]
    found = url_verdicts_of(spark, urls, "/mp3/1")
    assert found["http://spam.net/mp3/2"] == "block"
    assert found["http://spam.net/blog/2"] == found["http://spam.net/news/2"] == "allow"


def test_url_templates_cover_whole_paths(spark):
    urls = [f"http://spam.net/shop/us/en/x/{s}/{i}" for s in ("ads", "blog") for i in range(20)]
    deep = "http://spam.net" + "/a" * 300
    found = url_verdicts_of(spark, [*urls, deep], "/shop/us/en/x/ads/1")
    assert found["http://spam.net/shop/us/en/x/ads/2"] == "block"
    assert found["http://spam.net/shop/us/en/x/blog/2"] == found[deep] == "allow"


def test_revisits_take_the_latest_earlier_full_response(spark):
    def at(seconds):
        return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)

    rows = [
        (1, "http://a.b", at(0), 200, {"ETag": "1", "Content-Length": "3"}, "old"),
        (2, "http://A.b:80/#x", at(5000), 200, {"ETag": "2", "Content-Length": "4"}, "new"),
        (3, "http://a.b/", at(4000), 304, {"etag": 'W/1', "Content-Length": "0", "Date": "d"}, None),
        (4, "http://a.b/", at(90_000), 304, {"ETag": "1"}, None),
        (5, "http://c.d/", at(1), 304, None, None),
    ]
    schema = "record_id long, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()}
    assert (found[3].source_id, found[3].body) == (1, "old")
    assert found[3].headers == {"etag": "W/1", "content-length": "3", "date": "d"}
    assert (found[4].outcome, found[5].outcome) == ("changed", "missing")


def test_repeated_archive_records_are_resolved_each(spark):
    schema = "record_id bigint, url string, captured_at timestamp, status int, headers map<string,string>, body string"
    at = [dt.datetime(2024, 1, 1, h) for h in range(3)]
    full, revisit, lost = (1, "http://a.b/", at[1], 200, {}, "text"), (2, "http://a.b/", at[2], 304, {}, None), (3, "http://a.b/", at[0], 304, {}, None)
    rows = [full, full, revisit, revisit, lost]
    found = revisits.resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.record_id, r.outcome, r.body) for r in found) == [(2, "resolved", "text")] * 2 + [(3, "missing", None)]
