"""The corpus pipeline: from raw documents to encoded training text.

Each stage takes the documents that the one before kept. All but the last return the
columns of ``documents``; the last returns the piece ids of every remaining text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import read_corpus, stored
from barwise.llm.decontamination import contamination
from barwise.llm.exact_dedup import exact_duplicates
from barwise.llm.jaccard_join import similar_groups
from barwise.llm.pieces import default_model, load_pieces
from barwise.llm.sentencepiece_fst import encode_documents
from barwise.llm.toxicity import toxicity_scores


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id is not among ``rejected``; a ``NULL`` id is never rejected."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that the nearest labelled examples mark as toxic."""
    scores = toxicity_scores(docs, read_corpus(spark, tables_dir, "labels"))
    return _without(docs, scores.filter("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text. Rows that repeat an id and a text count as one."""
    judged = exact_duplicates(docs)
    repeated = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    left = _without(docs, judged.groupBy("doc_id").agg(F.max("kept").alias("kept")).filter("NOT kept"))
    if repeated.isEmpty():
        return left
    again = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(left, repeated).unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar texts."""
    return _without(docs, similar_groups(docs).filter("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that quote a benchmark item."""
    found = contamination(docs, read_corpus(spark, tables_dir, "benchmark"))
    return _without(docs, found.filter("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every remaining text into piece ids."""
    return encode_documents(docs, load_pieces(default_model()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is stored."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
