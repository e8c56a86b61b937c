"""Ranked lexical search: the best documents for each query text, by the best position algorithm.

The documents are cut into blocks of some thousands. Each block has an inverted list
per query term, which is sorted by impact (what one occurrence of the term in a query adds
to a document's score, before the term's weight).

A query reads its lists from the top, all to the same depth. Each document it meets is
looked up in all lists at once, which gives its full score and its positions there.
A list's best position is the one up to which every position has been met, by
reading or by looking up. No document still unmet can score more than the impacts at
these positions together, so the search stops once that sum lies strictly below the
last place of the ranking.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinstream.llm.bloom import bitmap
from coinstream.llm.words import U64, hash_words, slices
from coinstream.session import materialize

BLOCK_DOCUMENTS = 1 << 13
QUERY_BLOCK = 256  # queries that a task holds at once
FILTER_BITS = 24
_FIRST_DEPTH = 32
_NO_ID = (1 << 63) - 1

# terms are runs of 0-9, A-Z, a-z and all characters beyond ASCII
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_INDEX = "first long, doc_ids array<long>, sizes array<long>, terms array<long>, uses array<long>, docs binary, counts binary"


def _query_terms(batches):
    for batch in batches:
        for part in slices(batch):
            words = hash_words(part.column("text"), _BETWEEN)
            yield pa.RecordBatch.from_arrays(
                [part.column("query").take(pa.array(words.owner())), pa.array(words.hashes.view(np.int64))], ["query", "term"])


def _index(batches, wanted):
    """Blocks of documents with the lists of all terms that pass the filter ``wanted``."""
    flags = np.unpackbits(wanted.value.view(np.uint8), bitorder="little").view(bool)
    held, size = [], 0

    def block():
        ids, sizes, owners, terms = (np.concatenate(x) for x in zip(*held, strict=True))
        code, distinct = pd.factorize(terms, sort=True)
        keys, counts = np.unique(code * len(ids) + owners, return_counts=True)
        lists, docs = np.divmod(keys, len(ids))
        columns = [[int(ids.min())], [ids], [sizes], [distinct], [np.bincount(lists, minlength=len(distinct))],
                   [docs.astype("<i4").tobytes()], [counts.astype("<i4").tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _INDEX.split(", ")])

    for batch in batches:
        for part in slices(batch):
            words = hash_words(part.column("text"), _BETWEEN)
            take = flags[(words.hashes >> U64(64 - FILTER_BITS)).astype(np.int64)]
            held.append((part.column("doc_id").to_numpy(), np.diff(words.bounds), words.owner()[take] + size,
                         words.hashes[take].view(np.int64)))
            size += part.num_rows
            if size >= BLOCK_DOCUMENTS:
                yield block()
                held, size = [], 0
    if size:
        yield block()


class ImpactLists:
    """The lists of one block of documents, by impact and, for direct access, by document."""

    def __init__(self, row: dict, documents: int, terms: int):
        self.ids, sizes = np.array(row["doc_ids"]), np.array(row["sizes"])
        self.terms, self.lengths = np.array(row["terms"], np.int64), np.array(row["uses"], np.int64)
        docs, counts = (np.frombuffer(row[c], "<i4").astype(np.int64) for c in ("docs", "counts"))
        length = 25 + 75 * sizes * documents // max(terms, 1)
        impact = 1_000_000_000 * counts // (1000 * counts + 8 * length[docs])
        lists = np.repeat(np.arange(len(self.terms)), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        order = np.lexsort((docs, -impact, lists))
        self.docs, self.impacts = docs[order], impact[order]
        self.keys = lists * len(self.ids) + docs  # ascending
        self.places = np.empty(len(order), np.int64)
        self.places[order] = np.arange(len(order))

    def look_up(self, lists: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each document (column) in each list (row), and whether it is there."""
        wanted = lists[:, None] * len(self.ids) + docs
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return self.places[at], self.keys[at] == wanted

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of the ``k`` best for a query, and of others met on the way; scores under ``least`` don't count."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(len(self.terms) - 1, 0))
        here = self.terms[at] == terms if len(self.terms) else np.zeros(len(terms), bool)
        lists, weights = at[here], weights[here]
        starts, lengths = self.starts[lists], self.lengths[lists]
        met, seen = np.zeros(len(self.ids), bool), np.zeros(lengths.sum(), bool)
        offsets, best = np.cumsum(lengths) - lengths, np.zeros(len(lists), np.int64)
        found, scores, depth, read = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], _FIRST_DEPTH, 0
        while len(lists) and read < lengths.max():
            rows = np.concatenate([self.docs[s + min(read, n):s + min(depth, n)] for s, n in zip(starts, lengths, strict=True)])
            new = np.unique(rows[~met[rows]])
            if len(new):
                met[new] = True
                places, there = self.look_up(lists, new)
                found.append(new)
                scores.append((weights[:, None] * np.where(there, self.impacts[places], 0)).sum(0))
                seen[(places - starts[:, None] + offsets[:, None])[there]] = True
            for i, (o, n) in enumerate(zip(offsets.tolist(), lengths.tolist(), strict=True)):
                unseen = ~seen[o + best[i]:o + n]
                best[i] += int(unseen.argmax()) if unseen.any() else len(unseen)
            bound = int((weights * np.where(best < lengths, self.impacts[starts + best - 1], 0)).sum())
            total = np.concatenate(scores)
            last = int(np.partition(total, -k)[-k]) if len(total) >= k else 0
            if bound < max(last, least):
                break
            read, depth = depth, 2 * depth
        return np.concatenate(found), np.concatenate(scores)


def _search(batches, documents: int, terms: int, k: int):
    lists, name, floors = None, None, {}
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1)
            if (own := (row.column("first")[0].as_py(), row.column("doc_ids")[0][-1].as_py())) != name:
                lists, name = ImpactLists(row.drop_columns(["queries"]).to_pylist()[0], documents, terms), own
            queries = pa.Table.from_batches([pa.RecordBatch.from_struct_array(row.column("queries").flatten())]).to_pandas()
            for query, own_terms in queries.groupby("query", sort=False):
                docs, scores = lists.best(own_terms["term"].to_numpy(), own_terms["weight"].to_numpy(), k, floors.get(query, 1))
                ids = lists.ids[docs]
                top = np.lexsort((ids, -scores))[:k]
                top = top[scores[top] >= floors.get(query, 1)]
                if len(top) == k:
                    floors[query] = int(scores[top[-1]])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(top), query)), pa.array(ids[top]), pa.array(scores[top])],
                                                 ["query", "doc_id", "score"])


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best of ``documents (doc_id, text, ...)`` for each row of ``queries (item_id, text, ...)``.

    Terms are runs of digits, letters and characters beyond ASCII; only A-Z loses its case. A score sums, over
    all terms of the query with repeats, the term's weight (rarer is higher) times its impact in the document (more
    occurrences and shorter documents are higher). Only scores above 0 count; equal ones rank by ``doc_id``. NULL and
    empty texts match nothing. Documents without ``doc_id`` rank after others of the same score; rows repeating a ``doc_id`` or
    ``item_id`` are ranked one by one. Other columns are ignored.
    """
    spark = documents.sparkSession
    items = materialize(queries.select("item_id", F.col("text").cast("string").alias("text")).withColumn(
        "query", F.monotonically_increasing_id()), "queries")
    asked = materialize(items.select("query", "text").mapInArrow(_query_terms, "query long, term long").groupBy("query", "term").agg(
        F.count(F.lit(1)).alias("repeats")), "query-terms")
    slots = asked.select(F.shiftrightunsigned("term", 64 - FILTER_BITS).alias("slot")).distinct()
    wanted = spark.sparkContext.broadcast(np.array(bitmap(slots, 1 << FILTER_BITS).first()[0], np.int64))

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    index = materialize(rows.mapInArrow(partial(_index, wanted=wanted), _INDEX), "impact-lists")
    size = index.select(F.explode("sizes").alias("n")).agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = index.select(F.explode(F.arrays_zip("terms", "uses")).alias("t")).groupBy(F.col("t.terms").alias("term")).agg(
        F.sum("t.uses").alias("holders"))
    weight = F.floor(1000 * F.log((2.0 * size[0] + 2) / (2 * F.col("holders") + 1)))
    weighted = asked.join(holders, "term").select("query", "term", (weight * F.col("repeats")).alias("weight")).where("weight > 0")
    blocks = -(-items.count() // QUERY_BLOCK) or 1
    sets = weighted.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("query", "term", "weight")).alias("queries")).select("queries")
    found = index.crossJoin(sets).mapInArrow(  # blocks of documents with blocks of queries
        partial(_search, documents=size[0], terms=size[1], k=k), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return best.join(items.select("query", "item_id"), "query").select(
        "item_id", F.col("rank").cast("int").alias("rank"), F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")
