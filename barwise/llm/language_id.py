"""Language identification of texts that may mix languages.

A text is cut into words: runs of letters of one script. The script narrows down which
languages a word can belong to; its letter trigrams then say how well it fits each of
them. A Viterbi search labels the words of a text so that the sum of their scores, less a
penalty for every change of language, is greatest. Runs of one label are the text's spans.

Letter trigrams are counted over all labelled texts, in ``BUCKETS`` hashed buckets, so a
model holds one row of fixed length for each language, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.characters import LETTER, SCRIPT_STARTS, CharacterTable, code_points, in_pieces
from barwise.llm.common import read_corpus, slices

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0  # log odds that a change of language costs
SCRIPT_SHARE = 0.01  # a language uses the scripts that hold this share of its letters
UNKNOWN = "und"
FOLDS, HELD_OUT_FOLD = 4, 2

@dataclass
class Words:
    """Words of several texts in order: their text, place, letters, script, and the
    trigram buckets of their characters one after another."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    letters: np.ndarray
    script: np.ndarray
    buckets: np.ndarray
    first: np.ndarray  # of each word among the buckets


def words_of(texts: Sequence[str], table: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Words:
    scripts, kinds, lower = table
    codes, first_of_text = code_points(texts)
    script = scripts[codes]
    new = np.ones(len(codes) + 1, bool)
    np.not_equal(script[1:], script[:-1], out=new[1:-1])
    edges = np.flatnonzero(new)
    held = np.add.reduceat(kinds[codes] == LETTER, edges[:-1], dtype=np.int32)
    word = (script[edges[:-1]] > 0) & (held > 0)
    start, end, held = edges[:-1][word], edges[1:][word], held[word]
    code = lower[codes]
    before, after = np.roll(code, 1), np.roll(code, -1)
    before[new[:-1]] = 0
    after[new[1:]] = 0
    mixed = before * np.uint32(0x9E3779B1) + code * np.uint32(0x85EBCA77) + after * np.uint32(0xC2B2AE3D)
    mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    size = end - start
    text = np.searchsorted(first_of_text, start, side="right") - 1
    place = start - first_of_text[text]
    buckets = mixed[np.repeat(word, np.diff(edges))]
    return Words(text, place, place + size, held, script[start], buckets, np.cumsum(size) - size)


def best_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word by Viterbi search. ``scores`` holds the words of
    several texts one after another, ``counts`` how many each text has.

    Most texts have one language. Where no stretch of words speaks against the best single
    label by more than the penalty, no change can pay and that label is the answer. Only
    the other texts are searched.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    total = np.stack([np.bincount(text, s, len(counts)) for s in scores.T], axis=1)
    label = total.argmax(axis=1).astype(np.int32)
    labels = label[text]
    if not len(text) or scores.shape[1] == 1:
        return labels
    own = scores[np.arange(len(text)), labels]
    others = scores.copy()
    others[np.arange(len(text)), labels] = -np.inf
    # Each text starts below all values of the text before, so the running minimum is its own.
    against = np.clip(others.max(axis=1) - own, -2000.0, 2000.0).astype(float)
    reach = np.bincount(text, np.abs(against), len(counts)) + 1
    floor = -np.cumsum(2 * (reach + np.append(0, reach[:-1])))
    so_far = np.cumsum(against)
    first = np.cumsum(counts) - counts
    base = np.append(0.0, so_far)[first]
    so_far += (floor - base)[text]
    lowest = np.minimum.accumulate(np.minimum(so_far - against, floor[text]))
    mixed = np.bincount(text[so_far - lowest > penalty - 1e-3], minlength=len(counts)) > 0
    if mixed.any():
        labels[mixed[text]] = _searched_labels(scores[mixed[text]], counts[mixed], penalty)
    return labels


def _searched_labels(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """The search itself. The texts advance together, one word a step."""
    labels = np.zeros(len(scores), np.int32)
    order = np.argsort(-counts, kind="stable")
    first = (np.cumsum(counts) - counts)[order]
    running = np.searchsorted(-counts[order], -np.arange(counts.max(initial=0)), side="left")
    state = np.zeros((len(counts), scores.shape[1]))
    stays, best = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    rows = np.arange(len(counts))
    for step, n in enumerate(running):
        at, now = first[:n] + step, state[:n]
        best[at] = top = now.argmax(axis=1)
        moved = (now[rows[:n], top] - penalty)[:, None]
        stays[at] = now >= moved
        state[:n] = np.maximum(now, moved) + scores[at]
    label = state.argmax(axis=1)
    for step in range(len(running) - 1, -1, -1):
        at = first[: running[step]] + step
        now = label[: len(at)]
        labels[at] = now
        label[: len(at)] = np.where(stays[at, now], now, best[at])
    return labels


@dataclass
class LanguageModel:
    """Languages, the commonest first, with a score for each trigram bucket and the
    scripts they use."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray

    @classmethod
    def of_counts(cls, languages: Sequence[str], counts: np.ndarray) -> LanguageModel:
        """``counts`` has the trigram buckets and then the scripts of each language."""
        order = sorted(range(len(languages)), key=lambda i: (-counts[i].sum(), languages[i]))
        counts = counts[order].astype(float)
        trigrams, scripts = counts[:, :BUCKETS], counts[:, BUCKETS:]
        total = np.maximum(trigrams.sum(axis=1, keepdims=True), 1)
        common = (trigrams / total).mean(axis=0) if len(order) else np.zeros(BUCKETS)
        with np.errstate(divide="ignore", invalid="ignore"):
            scores = np.log((trigrams + 100 * common) / (total + 100) / common)
        # Trigrams overlap, so each counts for a third.
        scores = np.where(common > 0, np.clip(scores, -6, 6), 0.0) / 3
        share = scripts / np.maximum(scripts.sum(axis=1, keepdims=True), 1)
        return cls([languages[i] for i in order], scores.astype(np.float32), share >= SCRIPT_SHARE)

    def word_scores(self, words: Words) -> np.ndarray:
        """How well each word fits each language; a language that does not use the word's
        script is out unless none does."""
        found = np.zeros((len(words.text), len(self.languages)), np.float32)
        if len(found):
            for i, scores in enumerate(self.scores):
                found[:, i] = np.add.reduceat(scores[words.buckets], words.first)
            fits = self.uses[:, words.script].T
            found[~fits & fits.any(axis=1, keepdims=True)] = -1000
        return found


def held_out(doc_id: str | Column) -> Column:
    """Whether a document is kept out of learning, by the checksum of its id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def learn(labelled: DataFrame) -> LanguageModel:
    """The model of ``text, lang`` rows, all of them counted."""
    characters, width = CharacterTable.of_unicode(), BUCKETS + len(SCRIPT_STARTS) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, counts = characters.expanded(), {}
        for batch in slices(batches):
            texts, languages = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), object)
            for owners, _, parts in in_pieces(texts):
                words = words_of(parts, table)
                language = languages[np.array(owners)[words.text]]
                of_character = np.repeat(np.arange(len(language)), np.diff(words.first, append=len(words.buckets)))
                for name in set(language.tolist()):
                    own = language == name
                    total = counts.setdefault(name, np.zeros(width, np.int64))
                    total[:BUCKETS] += np.bincount(words.buckets[own[of_character]], minlength=BUCKETS)
                    letters = np.bincount(words.script[own], words.letters[own], width - BUCKETS)
                    total[BUCKETS:] += letters.astype(np.int64)
        for name, total in counts.items():
            at = np.flatnonzero(total)
            columns = pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at])
            yield pa.RecordBatch.from_arrays(list(columns), ["lang", "feature", "n"])

    counted = labelled.select("text", "lang").mapInArrow(count, "lang string, feature int, n bigint")
    found = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(found["lang"].to_pylist()))
    counts = np.zeros((len(languages), width), np.int64)
    row = np.searchsorted(np.array(languages, object), np.array(found["lang"].to_pylist(), object))
    counts[row.astype(np.int64), found["feature"].to_numpy()] = found["n"].to_numpy()
    return LanguageModel.of_counts(languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``doc_id, lang_pred, score, spans`` of every row.

    ``spans`` lists ``start, end, lang`` of each stretch of one language, in characters.
    ``lang_pred`` has the most letters; of equals, the language commoner in learning.
    ``score`` is the share of the text's letters that it holds, each stretch weighted by
    how sure its label is. A text that is ``NULL`` or has no letter is ``und`` with score 0
    and no spans, as is any text when the model has no language.
    """
    characters = CharacterTable.of_unicode()
    shared = docs.sparkSession.sparkContext.broadcast((model.languages, model.scores, model.uses))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = characters.expanded(), LanguageModel(*shared.value)
        k = len(known.languages)
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in slices(batches, max(1_000_000, 64_000_000 // max(k, 4))):
            rows, found = batch.num_rows, []
            for owners, offsets, parts in in_pieces(batch.column(1).to_pylist() if k else []):
                words, offset = words_of(parts, table), np.array(offsets)
                at = offset[words.text]
                text = np.array(owners)[words.text]
                found.append((text, words.start + at, words.end + at, words.letters, known.word_scores(words)))
            if not found:
                found = [(*[np.zeros(0, np.int64)] * 4, np.zeros((0, max(k, 1)), np.float32))]
            text, start, end, letters, scores = map(np.concatenate, zip(*found, strict=True))
            labels = best_labels(scores, np.bincount(text, minlength=rows), penalty)
            new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(labels, prepend=-1) != 0))
            last = np.append(new, len(text))[1:] - 1
            owner, lang = text[new], labels[new]
            sums = np.add.reduceat(scores.astype(float), new) if len(new) else np.zeros((0, max(k, 1)))
            sure = 1 / np.exp(np.minimum(sums - sums[np.arange(len(new)), lang][:, None], 50)).sum(axis=1)
            size = np.add.reduceat(letters, new) if len(new) else letters
            cell = owner * max(k, 1) + lang
            held = np.bincount(cell, size, rows * max(k, 1)).reshape(rows, -1)
            best, total = held.argmax(axis=1), held.sum(axis=1)
            sure = np.bincount(cell, size * sure, rows * max(k, 1)).reshape(rows, -1)[np.arange(rows), best]
            ends = np.searchsorted(owner, np.arange(rows + 1))
            places = [pa.array(x.astype(np.int32)) for x in (start[new], end[last])]
            stretches = pa.StructArray.from_arrays([*places, pa.array(names[lang], pa.string())], fields=list(span))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.where(total > 0, names[best], UNKNOWN), pa.string()),
                    pa.array(sure / np.maximum(total, 1)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), stretches),
                ],
                ["doc_id", "lang_pred", "score", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        label,
        f"doc_id {id_type}, lang_pred string, score double, spans array<struct<start:int,end:int,lang:string>>",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the ``lang`` of the others' folds."""
    docs = read_corpus(spark, tables_dir, "documents")
    model = learn(docs.filter(F.col("lang").isNotNull() & ~held_out("doc_id")))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
