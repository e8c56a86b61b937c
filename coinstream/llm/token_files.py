"""Token files: the ids of a corpus in document order, entropy coded in independent blocks.

A file set is a folder with three Parquet tables, so Spark commits, splits and
re-reads them like any other table:

* ``frequencies (token, frequency)``: one static table for the whole corpus, summing to a power of two;
* ``blocks``: some whole documents each, coded with a range asymmetric numeral system (rANS);
* ``parts (part, before)``: how many ids lie before each range of documents.

A block deals its ids out to ``LANES`` interleaved coder states. At ``SPANS``
checkpoints it keeps all states, the place in the code and a checksum of the ids
that follow, so its spans are decoded side by side, as one wide array operation.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinstream.llm.bpe import WordEncoder, gather
from coinstream.llm.words import hash_words, slices
from coinstream.session import discard, materialize

LANES = 512
SPANS = 4
BLOCK = 1 << 20  # ids after which a block ends with its document
PART = 1 << 23  # ids of one range of documents, about
_LOW = np.uint64(1 << 31)  # states stay at or above this and below its 2 ** 32 fold
_WORD = np.uint64(32)
_KNOWN_WORDS = 2_000_000
_BLOCK_TYPE = ("part int, first long, doc_ids array<long>, sizes array<long>, lanes int, code binary, "
               "states binary, places array<long>, checksums array<long>")


class WordTokens:
    """Token ids of texts, looked up by the hash of each word; only new words are encoded."""

    def __init__(self, encoder: WordEncoder):
        self.encoder = encoder
        self._forget()

    def _forget(self) -> None:
        self.words, self.index = np.zeros(0, np.int64), pd.Index(np.zeros(0, np.int64))
        self.flat, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and the bounds of each text in it."""
        words = hash_words(texts)
        hashes = words.hashes.view(np.int64).copy()
        # special tokens are told apart by case, which the hash ignores
        marks = np.flatnonzero((words.data[:-1] == ord("<")) & (words.data[1:] == ord("|")))
        for w in np.unique(np.searchsorted(words.starts, marks, "right") - 1).tolist():
            exact = hashlib.blake2b(words.data[words.starts[w]:words.ends[w]].tobytes(), digest_size=8)
            hashes[w] = np.frombuffer(exact.digest(), np.int64)[0]
        code, distinct = pd.factorize(hashes)
        if len(self.words) > _KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(self.index.get_indexer(distinct) < 0)
        if len(new):
            first = np.empty(len(distinct), np.int64)
            first[code[::-1]] = np.arange(len(code))[::-1]
            raw = words.data.tobytes()
            ids, ends = self.encoder.encode_texts([
                raw[s:e].decode() for s, e in zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)])
            self.words = np.append(self.words, distinct[new])
            self.offsets = np.append(self.offsets, self.offsets[-1] + ends[1:])
            self.flat = np.append(self.flat, ids)
            self.index = pd.Index(self.words)
        ids, ends = gather(self.flat, self.offsets, self.index.get_indexer(distinct)[code])
        return ids, ends[words.bounds]


@lru_cache(2)
def _word_tokens(content: str) -> WordTokens:
    return WordTokens(WordEncoder("", content))


def _tokenise(batches, vocabulary, end: int, width: str):
    tokens = _word_tokens(vocabulary.value)
    for batch in batches:
        for part in slices(batch, limit=4 << 20):
            ids, bounds = tokens.encode(part.column("text"))
            bounds = bounds + np.arange(len(bounds))
            out = np.full(bounds[-1], end, width)
            inside = np.ones(len(out), bool)
            inside[bounds[1:] - 1] = False
            out[inside] = ids
            places = (bounds * out.itemsize).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(places), pa.py_buffer(out)])],
                ["doc_id", "n_tokens", "ids"])


def _values(column: pa.Array, width: str) -> np.ndarray:
    """The ids of all rows of a binary column."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].view(width)


def _count(batches, width: str):
    total = np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            found = np.bincount(_values(batch.column("ids"), width), minlength=len(total))
            found[:len(total)] += total
            total = found
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(total[seen])], ["token", "uses"])


def scale_frequencies(uses: np.ndarray) -> np.ndarray:
    """Frequencies of at least 1 in proportion to ``uses`` that sum to a power of two, eight times their number or more."""
    total = 1 << max(12, (8 * len(uses) - 1).bit_length())
    share = [int(u) * (total - len(uses)) // int(uses.sum()) + 1 for u in uses.tolist()]
    scaled = np.array(share, np.int64)
    scaled[np.argmax(uses)] += total - scaled.sum()
    return scaled


class StaticCoder:
    """rANS with one frequency table for all blocks."""

    def __init__(self, tokens: np.ndarray, frequencies: np.ndarray):
        self.bits = np.uint64(int(frequencies.sum()).bit_length() - 1)
        self.usual = int(tokens[np.argmax(frequencies)])
        self.frequency, self.start = np.zeros((2, int(tokens.max()) + 1), np.uint64)
        self.frequency[tokens] = frequencies
        self.start[tokens] = np.cumsum(frequencies) - frequencies
        self.token_at = np.repeat(tokens, frequencies).astype(np.uint32)

    def encode(self, ids: np.ndarray) -> dict:
        """One block: its code, and all that is needed to start decoding at any of its spans."""
        lanes = min(LANES, max(1, len(ids) // 64))
        steps = -(-len(ids) // (lanes * SPANS))
        padded = np.full(SPANS * steps * lanes, self.usual, np.int64)
        padded[:len(ids)] = ids
        padded = padded.reshape(SPANS * steps, lanes)
        frequency, start = self.frequency[padded], self.start[padded]
        full = frequency << (np.uint64(63) - self.bits)  # from here on a state has to give up a word first
        state, words, states = np.full(lanes, _LOW), [], []
        for k in range(len(padded) - 1, -1, -1):
            over = state >= full[k]
            words.append(state[over].astype("<u4"))
            state = np.where(over, state >> _WORD, state)
            whole = state // frequency[k]
            state = (whole << self.bits) + state - whole * frequency[k] + start[k]
            if k % steps == 0:
                states.append(state)
        words.reverse()
        places = np.append(0, np.cumsum([len(w) for w in words]))[:-1:steps]
        return {"lanes": lanes, "code": np.concatenate(words).tobytes(), "states": np.concatenate(states[::-1]).astype("<u8").tobytes(),
                "places": places.tolist(), "checksums": [zlib.crc32(s.astype("<u4")) for s in padded.reshape(SPANS, -1)]}

    def decode(self, block: dict, size: int) -> np.ndarray:
        """The first ``size`` ids of a block; all its spans advance together."""
        lanes, low = block["lanes"], np.uint64((1 << int(self.bits)) - 1)
        words = np.append(np.frombuffer(block["code"], "<u4"), 0).astype(np.uint64)
        state = np.frombuffer(block["states"], "<u8").reshape(SPANS, lanes)
        place = np.array(block["places"])[:, None]
        steps = -(-size // (lanes * SPANS))
        out = np.empty((SPANS, steps, lanes), "<u4")
        for k in range(steps):
            slot = state & low
            token = self.token_at[slot]
            out[:, k] = token
            state = self.frequency[token] * (state >> self.bits) + slot - self.start[token]
            short = state < _LOW
            upto = place + np.cumsum(short, 1)
            state = np.where(short, state << _WORD | words[upto - 1], state)
            place = upto[:, -1:]
        # a span ends in the states with which the next one starts, the last in those that coding began with
        after = np.append(np.frombuffer(block["states"], "<u8")[lanes:], np.full(lanes, _LOW))
        if (state.reshape(-1) != after).any() or [zlib.crc32(s) for s in out] != block["checksums"]:
            raise ValueError("token file: a block does not match its checksum")
        return out.reshape(-1)[:size]


@lru_cache(2)
def _coder(content: bytes) -> StaticCoder:
    return StaticCoder(*np.frombuffer(content, np.int64).reshape(2, -1))


def _share_frequencies(spark: SparkSession, frequencies: DataFrame):
    """The table in every task; it has no more rows than the vocabulary."""
    table = frequencies.toPandas().sort_values("token")
    return spark.sparkContext.broadcast(np.stack([table["token"], table["frequency"]]).astype(np.int64).tobytes())


def _encode_part(batches, frequencies, width: str) -> Iterator[pa.RecordBatch]:
    coder, first, held, size = _coder(frequencies.value), 0, [], 0
    schema = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())),
                        ("lanes", pa.int32()), ("code", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
                        ("checksums", pa.list_(pa.int64()))])

    def block():
        sizes = pa.concat_arrays([b.column("n_tokens") for b in held])
        row = {"part": held[0].column("part")[0].as_py(), "first": first, "sizes": sizes.to_pylist(),
               "doc_ids": pa.concat_arrays([b.column("doc_id") for b in held]).to_pylist()}
        ids = np.concatenate([_values(b.column("ids"), width) for b in held])
        return pa.RecordBatch.from_pylist([row | coder.encode(ids)], schema)

    for batch in batches:
        upto = np.cumsum(batch.column("n_tokens").to_numpy())
        at = 0
        while at < batch.num_rows:  # documents up to the one with which the block is full
            done = upto[at - 1] if at else 0
            stop = min(int(np.searchsorted(upto, done + BLOCK - size)) + 1, batch.num_rows)
            held.append(batch.slice(at, stop - at))
            size, at = size + int(upto[stop - 1] - done), stop
            if size >= BLOCK:
                yield block()
                first, held, size = first + size, [], 0
    if held:
        yield block()


def _decode_blocks(batches, frequencies):
    coder = _coder(frequencies.value)
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            sizes = np.array(block["sizes"])
            ends = np.append(0, np.cumsum(sizes))
            ids = coder.decode(block, int(ends[-1]))
            low = 0
            while low < len(sizes):  # some documents at a time, so that byte offsets stay small
                high = max(int(np.searchsorted(ends, ends[low] + BLOCK, "right")) - 1, low + 1)
                places = ((ends[low:high + 1] - ends[low]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(block["doc_ids"][low:high], pa.int64()), pa.array(ends[low:high] + block["first"] + block["before"]),
                     pa.array(sizes[low:high]),
                     pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(places), pa.py_buffer(ids[ends[low]:ends[high]].copy())])],
                    ["doc_id", "start", "n_tokens", "ids"])
                low = high


def write_token_files(documents: DataFrame, path: str, vocabulary: str, end: int) -> None:
    """Write the token ids of ``documents (doc_id, text, ...)`` to the new folder ``path``, by ascending ``doc_id``.

    ``vocabulary`` is a vocabulary file; the id ``end`` follows each document, so
    NULL and empty texts have one id. Rows without ``doc_id`` come first, rows
    repeating one stand side by side. Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(vocabulary, encoding="utf-8") as f:
        content = f.read()
    spec = json.loads(content)
    largest = max(end, *spec["model"]["vocab"].values(), *(t["id"] for t in spec["added_tokens"]))
    width = "<u2" if largest < 1 << 16 else "<u4"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tokens = materialize(rows.mapInArrow(
        partial(_tokenise, vocabulary=spark.sparkContext.broadcast(content), end=end, width=width),
        "doc_id long, n_tokens long, ids binary"), "token-ids", compression="zstd")

    uses = tokens.select("ids").mapInArrow(partial(_count, width=width), "token int, uses long").groupBy("token").agg(
        F.sum("uses").alias("uses")).toPandas().sort_values("token")  # as many rows as the vocabulary at most
    scaled = uses.assign(frequency=scale_frequencies(uses["uses"].to_numpy()) if len(uses) else []).astype("int64")
    spark.createDataFrame([tuple(map(int, r)) for r in scaled[["token", "frequency"]].to_numpy()], "token int, frequency long").coalesce(
        1).write.parquet(f"{path}/frequencies")
    frequencies = spark.read.parquet(f"{path}/frequencies")

    parts = -(-int(uses["uses"].sum()) // PART) or 1
    order = ["doc_id", F.crc32("ids"), "ids"]  # the ids only decide between rows that repeat a doc_id
    blocks = tokens.repartitionByRange(parts, *order[:2]).sortWithinPartitions(*order).withColumn("part", F.spark_partition_id())
    if len(uses):
        blocks = blocks.mapInArrow(partial(_encode_part, frequencies=_share_frequencies(spark, frequencies), width=width), _BLOCK_TYPE)
    else:
        blocks = spark.createDataFrame([], _BLOCK_TYPE)
    blocks.write.option("compression", "none").parquet(f"{path}/blocks")

    discard(tokens)
    inside = F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = spark.read.parquet(f"{path}/blocks").groupBy("part").agg(F.sum(inside).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each PART ids
    sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")).write.parquet(f"{path}/parts")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in the token files at ``path``.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian unsigned 32-bit
    integers. With ``doc_ids``, only blocks that hold one of these documents are decoded.
    A block whose ids don't match its checksums raises an error.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    if doc_ids is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<long>")))
    frequencies = spark.read.parquet(f"{path}/frequencies")
    found = blocks.join(spark.read.parquet(f"{path}/parts"), "part").mapInArrow(
        partial(_decode_blocks, frequencies=_share_frequencies(spark, frequencies)), "doc_id long, start long, n_tokens long, ids binary")
    return found if doc_ids is None else found.where(F.col("doc_id").isin(doc_ids))
