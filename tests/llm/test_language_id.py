"""Language identification on made-up texts and on held-out documents."""

from __future__ import annotations

import os

import numpy as np

from barwise.llm.characters import CharacterTable, pieces
from barwise.llm.language_id import best_labels, held_out, identify_languages, learn, words_of

ENGLISH = "the thing is that this and the other are with them in the house "
GERMAN = "und der ist nicht eine oder das wird auch nur schon wieder "
GREEK = "και αυτο ειναι το σπιτι "


def model_of(spark):
    rows = [(ENGLISH * 9, "en"), (GERMAN * 9, "de"), (GREEK * 3, "el"), (None, "fr"), ("", "en")]
    return learn(spark.createDataFrame(rows, "text string, lang string"))


def test_mixed_text_is_cut_into_spans(spark):
    text = "The thing is that. Und der ist nicht eine, das wird auch nur. And this are the other in the house"
    docs = spark.createDataFrame([(1, text, "x")], "doc_id long, text string, score string")
    row = identify_languages(docs, model_of(spark), penalty=4.0).first()
    assert [s.lang for s in row.spans] == ["en", "de", "en"] and row.lang_pred == "en"
    assert text[row.spans[1].start : row.spans[1].end] == "Und der ist nicht eine, das wird auch nur"
    assert 0.4 < row.score < 0.7


def test_odd_texts_have_defined_results(spark):
    rows = [(1, None), (2, ""), (3, "123 ²!"), (4, "σπίτι"), (None, "thing"), (5, "θ"), (6, "Привет"), (7, "a" * 90_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model_of(spark)).collect()}
    assert [found[i][0] for i in range(1, 6)] == ["und", "und", "und", "el", "el"]
    assert found[None][0] == "en" and found[6][0] in ("en", "de", "el") and 0 <= found[7][1] <= 1
    assert identify_languages(docs.limit(0), model_of(spark)).count() == 0
    nothing = learn(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_long_texts_are_cut_between_words():
    text = "one two  three " * 50 + "x" * 100
    parts = list(pieces(text, 37))
    assert "".join(p for _, p in parts) == text and all(text[o : o + len(p)] == p for o, p in parts)
    table = CharacterTable.of_unicode().expanded()
    whole = words_of([text[:-100]], table)
    cut = words_of([p for _, p in pieces(text[:-100], 37)], table)
    assert np.array_equal(whole.buckets, cut.buckets)


def test_labels_equal_the_best_of_all_sequences():
    rng = np.random.default_rng(3)
    for _ in range(60):
        counts, penalty = rng.integers(0, 6, 4), float(rng.choice([0.5, 2, 6]))
        scores = (rng.normal(size=(counts.sum(), 3)) * 2).astype(np.float32)
        labels, start = best_labels(scores, counts, penalty), 0
        for count in counts:
            own, part = scores[start : start + count], labels[start : start + count]

            def value(path, own=own):
                return sum(own[i, p] for i, p in enumerate(path)) - penalty * sum(np.diff(path) != 0)

            every = [value(path) for path in np.ndindex(*[3] * count)] if count else [0.0]
            assert value(part) > max(every) - 1e-2 if count else True
            start += count


def test_held_out_documents_are_recognised(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    docs = docs.withColumn("held", held_out("doc_id"))
    found = identify_languages(docs, learn(docs.filter("NOT held AND lang IS NOT NULL").select("text", "lang")))
    rows = found.join(docs.filter("held AND lang IS NOT NULL AND length(text) > 40"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows) > 0
