"""Exact deduplication that moves only rows whose hash may repeat.

A first pass counts how often each position of a Bloom filter is hit by the
documents' hashes; a second pass finds the documents all of whose positions were
hit more than once. Only those can have copies, so only they are shuffled for
the exact comparison. Texts never travel: the passes work on hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinstream.llm.bloom import bitmap, bits_for, filter_of, possible, slots, split_possible
from coinstream.session import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    """The text without blanks and control white space; NULL reads as an empty text."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def resolve_copies(documents: DataFrame, bits: int | None = None) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents (doc_id, text, ...)``.

    Texts are equal when they are the same without white space; NULL counts as
    empty. Of equal texts the longest original stays, then the smallest
    ``doc_id`` (a row without one only if no copy has one). Rows repeating both
    ``doc_id`` and text share one decision. Other columns are ignored. The filter has ``bits`` positions,
    by default as many as the number of rows needs.
    """
    text = F.col("text").cast("string")
    hashed = materialize(documents.select(
        "doc_id", F.coalesce(F.char_length(text), F.lit(0)).alias("length"),
        F.sha2(without_spaces(text), 256).alias("text_sha256")), "text-hashes")
    bits = bits or bits_for(hashed.count())

    hits = hashed.select(F.explode(F.array(*slots(F.col("text_sha256"), bits))).alias("slot"))
    repeated = bitmap(hits.groupBy("slot").count().where("count > 1"), bits)
    flagged = hashed.join(F.broadcast(repeated)).select(
        *hashed.columns, possible(F.col("text_sha256"), bits).alias("possible"))

    doubtful = flagged.where("possible")
    # written apart from the rows, so that the join below may split the rows of a very large group
    groups = materialize(doubtful.groupBy("text_sha256").agg(
        F.max(F.struct("length", F.col("doc_id").isNotNull().alias("named"), (-F.col("doc_id")).alias("order"))).alias("best"),
        F.count(F.lit(1)).alias("group_size")), "copy-groups")
    grouped = doubtful.join(groups, "text_sha256").select("doc_id", (-F.col("best.order")).alias("keep_id"),
                                                          "group_size", "text_sha256")
    single = flagged.where("not possible").select("doc_id", F.col("doc_id").alias("keep_id"),
                                                  F.lit(1).cast("long").alias("group_size"), "text_sha256")
    return single.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns kept.

    The row that stays is the one ``resolve_copies`` names. Rows are told apart by ``doc_id`` and text together,
    so texts that share a ``doc_id`` are judged one by one. Of rows that repeat both, or have no ``doc_id``, the longest text stays.
    """
    names = documents.columns
    rows = documents.toDF(*[f"_{i}" for i in range(len(names))])  # no name of a column can clash
    doc_id, text = (F.col(f"_{names.index(c)}") for c in ("doc_id", "text"))
    copies = resolve_copies(documents).where("group_size > 1")
    # of each group and doc_id: gone, or kept by more than one row
    unclear = materialize(copies.groupBy("text_sha256", "doc_id").agg(
        F.first("kept").alias("stays"), F.count(F.lit(1)).alias("rows")).where("not stays or rows > 1"), "copies")
    clear, doubtful = split_possible(rows, F.coalesce(doc_id, F.lit(-1)), filter_of(
        unclear.select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id")), "doc_id"))
    judged = doubtful.withColumn("_text", F.sha2(without_spaces(text.cast("string")), 256)).join(
        unclear, (F.col("_text") == F.col("text_sha256")) & doc_id.eqNullSafe(F.col("doc_id")), "left")
    repeated = judged.where("stays").groupBy("_text").agg(
        F.max_by(F.struct(*rows.columns), F.coalesce(F.char_length(text.cast("string")), F.lit(-1))).alias("row")).select("row.*")
    return clear.union(judged.where("stays is null").select(*rows.columns)).union(repeated).toDF(*names)
