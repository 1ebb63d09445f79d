"""Landed CSV bar files, held as lines: ``(file_name, line_no, line)``.

Each file's first line is its header and names its columns, so files with
different column orders or without ``adj_close`` parse side by side. A line
parses when it has as many fields as its header and every field reads under
the declared schema; anything else is quarantined with its file and line
number. Parsing is row-local after one join of each line with its file's
header (one row per file, which adaptive execution broadcasts).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.exprs import PRICE_COLUMNS
from barwise.operators.sequence import with_positions

# The declared schema of a CSV bar line: column name and type.
CSV_BAR_SCHEMA = (
    ("timestamp", "timestamp_ntz"),
    ("ticker", "string"),
    ("open", "double"),
    ("high", "double"),
    ("low", "double"),
    ("close", "double"),
    ("adj_close", "double"),
    ("volume", "bigint"),
)
SCANNED_COLUMNS = ("file_name", "line_no", "ticker", "timestamp", *PRICE_COLUMNS, "volume")

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$"
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INTEGER = r"^[+-]?[0-9]+$"


BAR, MALFORMED, SKIPPED, HEADER = "bar", "malformed", "skipped", "header"


@dataclass
class CsvScan:
    """Typed rows of the good lines and the quarantined malformed lines."""

    bars: DataFrame
    malformed: DataFrame

    @classmethod
    def of_classified(cls, lines: DataFrame) -> CsvScan:
        """Split the lines of :func:`classify_csv_lines`. Store them first where both sides are
        used, so that every line is parsed once."""
        good = lines.filter(F.col("outcome") == BAR)
        bad = lines.filter(F.col("outcome") == MALFORMED)
        return cls(good.select(*SCANNED_COLUMNS, "has_adj_close"), bad.select("file_name", "line_no", "line"))


def read_csv_lines(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """``file_name, line_no, line`` of the text files under ``path`` (files, a folder or a
    pattern). Lines are numbered from 1 per file; a large file is read and numbered by blocks."""
    rows = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    numbered = with_positions(rows, ["file_name"], order_col="_row", bucket=F.col("_block"), pos_col="_at")
    return numbered.select("file_name", (F.col("_at") + 1).alias("line_no"), "line")


def _is_null_text(text: Column) -> Column:
    return (text == "") | (F.lower(text) == "nan")


def _parse(text: Column, kind: str) -> tuple[Column, Column]:
    """(value, ok) of one field: empty and ``nan`` are ``NULL`` and fine."""
    missing = text.isNull() | _is_null_text(text)
    if kind == "timestamp_ntz":
        day = F.substring(text, 1, 10)
        value = F.to_timestamp_ntz(F.date_format(F.try_to_timestamp(day, F.lit("yyyy-MM-dd")), "yyyy-MM-dd"))
        value = F.when(text.rlike(_DATE), value)
    elif kind == "double":
        value = F.when(text.rlike(_DECIMAL), text.try_cast("double"))
    elif kind == "bigint":
        value = F.when(text.rlike(_INTEGER), text.try_cast("bigint"))
    else:
        value = text
    return F.when(~missing, value), missing | value.isNotNull()


def classify_csv_lines(lines: DataFrame) -> DataFrame:
    """Every line with its ``outcome`` and, where that is ``bar``, its values.

    A file's first stored line is its ``header``. Trailing carriage returns are removed;
    empty lines and repeated header lines are ``skipped``. A line is ``malformed`` unless it
    has as many fields as its header and every field reads under :data:`CSV_BAR_SCHEMA`;
    only such lines keep their text. ``has_adj_close`` tells whether the file has that
    column.
    """
    text = F.regexp_replace(F.col("line"), "\r$", "")
    rows = lines.select("file_name", "line_no", "line", text.alias("_text"))
    headers = rows.groupBy("file_name").agg(F.min_by("_text", "line_no").alias("_header"), F.min("line_no").alias("_first"))
    body = rows.join(headers, on="file_name", how="inner")
    names = F.split(F.col("_header"), ",", -1)
    fields = F.split(F.col("_text"), ",", -1)
    body = body.withColumns({"_names": names, "_fields": fields})

    values, oks = {}, []
    for name, kind in CSV_BAR_SCHEMA:
        idx = F.array_position(F.col("_names"), name)
        raw = F.when(idx > 0, F.try_element_at(F.col("_fields"), idx.cast("int")))
        value, ok = _parse(raw, kind)
        values[name] = value
        oks.append(ok)
    good = F.size("_fields") == F.size("_names")
    for name in ("timestamp", "ticker", "open", "high", "low", "close", "volume"):
        good = good & (F.array_position(F.col("_names"), name) > 0)
    for ok in oks:
        good = good & ok
    outcome = (
        F.when(F.col("line_no") == F.col("_first"), HEADER)
        .when((F.col("_text") == "") | (F.col("_text") == F.col("_header")), SKIPPED)
        .when(good, BAR)
        .otherwise(MALFORMED)
    )
    parsed = body.withColumn("outcome", outcome)
    return parsed.select(
        "file_name",
        "line_no",
        "outcome",
        F.when(F.col("outcome") == MALFORMED, F.col("line")).alias("line"),
        *[F.when(F.col("outcome") == BAR, values[c]).alias(c) for c in SCANNED_COLUMNS[2:]],
        F.array_contains(F.col("_names"), "adj_close").alias("has_adj_close"),
    )


def scan_csv_lines(lines: DataFrame) -> CsvScan:
    """The typed raw bars of landed CSV lines, with ``file_name`` and ``line_no`` as arrival
    order, and the malformed lines (see :func:`classify_csv_lines`)."""
    return CsvScan.of_classified(classify_csv_lines(lines))
