"""Document fingerprints by consistent weighted sampling.

A text is a weighted set: its shingles with their number of uses. For each of
``SAMPLES`` independent draws every term gets gamma and uniform variables from
its own hash; the term with the least value, together with the level of its
weight, is the sample. Two texts draw the same sample with a probability equal to
their generalised Jaccard similarity (sum of minima over sum of maxima), so the
share of equal samples estimates it.

The variables come from tables of ready gamma and uniform draws, indexed by the
term's hash; terms that meet in a table row are told apart by their hashes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm.words import U64, hash_shingles, hash_words, mix

SAMPLES = 64
SHINGLE = 5
_TABLE_BITS = 16
_BATCH_BYTES = 1 << 20
_TERMS_AT_ONCE = 1 << 13
_MOST_PARTS = 4096


class Sampler:
    """Draws signatures from hashed terms with weights."""

    def __init__(self, samples: int = SAMPLES, seed: int = 11):
        rng = np.random.default_rng(seed)
        size = 1 << _TABLE_BITS
        self.rate = rng.gamma(2.0, size=size).astype(np.float32)
        self.log_gamma = np.log(rng.gamma(2.0, size=size)).astype(np.float32)
        self.level = rng.random(size).astype(np.float32)
        self.single = self.value(np.arange(size), np.zeros(1, np.float32))[0]  # weight 1 needs no further arithmetic
        self.turn = mix(np.arange(1, samples + 1, dtype=U64)) | U64(1)

    def value(self, at: np.ndarray, log_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The log of what the least of is taken, and the level of the weight."""
        step = np.floor(log_weight / self.rate[at] + self.level[at])
        return self.log_gamma[at] - self.rate[at] * (step - self.level[at] + 1), step

    def signature(self, terms: np.ndarray) -> np.ndarray:
        """Samples of one text's terms (with repeats), as 16-bit values; empty without terms."""
        if not len(terms):
            return np.zeros(0, np.uint16)
        terms, uses = np.unique(terms, return_counts=True)
        least = np.full(len(self.turn), np.inf, np.float32)
        drawn = np.zeros(len(self.turn), U64)
        every = np.arange(len(self.turn))
        for start in range(0, len(terms), _TERMS_AT_ONCE):
            own, n = terms[start:start + _TERMS_AT_ONCE], uses[start:start + _TERMS_AT_ONCE]
            at = (own[None, :] * self.turn[:, None] >> U64(64 - _TABLE_BITS)).astype(np.int32)
            value, step = self.single[at], None
            several = np.flatnonzero(n > 1)
            if len(several):
                value[:, several], step = self.value(at[:, several], np.log(n[several]).astype(np.float32))
            best = value.argmin(1)  # of equal values the least hash, as terms are sorted
            sample = own[best]
            if step is not None:
                k = np.minimum(np.searchsorted(several, best), len(several) - 1)
                level = np.where(several[k] == best, step[every, k], 0).astype(np.int64).view(U64)
                sample = sample + level * U64(0x9E3779B97F4A7C15)
            better = value[every, best] < least
            least[better], drawn[better] = value[every, best][better], sample[better]
        return (mix(drawn ^ self.turn) >> U64(48)).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal samples; two texts without terms are alike, one without is like no other."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    return float((a == b).mean())


def _signatures(texts: list[str], sampler: Sampler) -> list[np.ndarray]:
    terms, bounds = hash_shingles(hash_words(pa.array(texts, pa.large_string())), SHINGLE)
    return [sampler.signature(terms[bounds[i]:bounds[i + 1]]) for i in range(len(texts))]


def _fingerprint(batches):
    sampler = Sampler()
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            found = _signatures(part.column("text").fill_null("").to_pylist(), sampler)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.tobytes().hex() for s in found])], ["doc_id", "fingerprint"])


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row of ``documents (doc_id, text, ...)``.

    The fingerprint is the signature in hexadecimal, four digits per sample, and
    empty for NULL texts and texts without words. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_fingerprint, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fingerprint string")


def _compare(batches):
    """Fingerprint each text, its edited form and its follower; rows arrive ordered within their part."""
    sampler = Sampler()

    def emit(rows):
        texts = [t for _, t, _ in rows]
        edited = [t[:len(t) - len(t) // 3] + f[:len(t) // 3] for _, t, f in rows]
        plain, changed = _signatures(texts, sampler), _signatures(edited, sampler)
        after = [None] * len(rows)
        for i, (_, _, follower) in enumerate(rows[:-1]):
            after[i] = plain[i + 1] if follower is rows[i + 1][1] else None
        for i, (_, _, follower) in enumerate(rows):
            if after[i] is None:
                after[i] = _signatures([follower], sampler)[0]
        return pa.RecordBatch.from_pydict({
            "doc_id": pa.array([r[0] for r in rows], pa.int64()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            "edited_sha256": [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in edited],
            "fingerprint": [s.tobytes().hex() for s in plain], "edited_fingerprint": [s.tobytes().hex() for s in changed],
            "near_edited": [likeness(a, b) for a, b in zip(plain, changed, strict=True)],
            "near_next": [likeness(a, b) for a, b in zip(plain, after, strict=True)]})

    waiting, rows, size = None, [], 0
    for batch in batches:
        for part, doc_id, text, closing in zip(*(batch.column(c).to_pylist() for c in ("part", "doc_id", "text", "closing")),
                                               strict=True):
            text = text or ""
            if waiting is not None and waiting[0] == part:
                rows.append((waiting[1], waiting[2], text))
                size += len(text)
            waiting = None if closing else (part, doc_id, text)
            if size > _BATCH_BYTES:
                yield emit(rows)
                rows, size = [], 0
    if rows:
        yield emit(rows)


def compare_with_edits(documents: DataFrame, rows_per_part: int = 2000) -> DataFrame:
    """Fingerprint likeness of every text to an edited form of itself and to the next document.

    The next document follows in descending ``doc_id`` (after the last: the
    first). The edited text has its last third replaced by the next one's
    beginning. Returns ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next`` for every row of ``documents
    (doc_id, text, ...)``; NULL texts count as empty. Rows without ``doc_id``
    come last; rows repeating one follow each other. Other columns are ignored.

    The table is cut into ranges of ``doc_id`` that are sorted apart; each range
    also gets a copy of the row that begins the next one.
    """
    spark = documents.sparkSession
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"),
                            order.alias("order"))
    parts = max(1, min(_MOST_PARTS, rows.count() // rows_per_part))
    cuts = sorted(set(rows.approxQuantile("order", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    part = F.size(F.filter(F.lit(cuts), lambda c: c < F.col("order"))) if cuts else F.lit(0)
    placed = rows.withColumn("part", part)
    tops = sorted(placed.groupBy("part").agg(F.max("order")).collect())
    heads = spark.createDataFrame([(top[1], tops[(i + 1) % len(tops)][0]) for i, top in enumerate(tops)],
                                  "order long, part int")  # one row per part
    closing = rows.join(F.broadcast(heads), "order").select("doc_id", "text", "order", "part", F.lit(True).alias("closing"))
    every = placed.withColumn("closing", F.lit(False)).unionByName(closing)
    return every.repartition(parts, "part").sortWithinPartitions("part", "closing", F.desc("order"), "text").select(
        "part", "doc_id", "text", "closing").mapInArrow(
        _compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                  "near_edited double, near_next double")
