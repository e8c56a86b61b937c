"""Short codes for vectors: each part of a vector is named after its nearest codebook entry.

The vectors are packed once, some ten thousands to a pack. In a pack, every part
position has its own order along a Hilbert curve, cut into flat blocks of
neighbours with the least and greatest value per dimension (a box) and their sum.

A round of codebook training starts with the boxes. An entry that is farther than
another one from every point of a box can't be nearest to anything inside; the others
are the block's shortlist. If it has one entry, the block's sum goes to it as a whole;
otherwise the vectors are held against the shortlist, in exact integers.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.session import discard, materialize

SCALE = 4096
PACK = 1 << 16
BLOCK = 8


def hilbert_places(points: np.ndarray) -> np.ndarray:
    """Place of each point (a row of whole numbers) along a Hilbert curve through their box.

    The curve reads as many leading bits of each dimension as fit into 63 in all.
    """
    points = points[:, :63]
    n, bits = points.shape[1], 63 // points.shape[1]
    low = points.min(0)
    spread = int((points.max(0) - low).max())
    x = ((points - low) >> max(spread.bit_length() - bits, 0)).T.copy()
    for q in range(min(bits, spread.bit_length()) - 1, 0, -1):  # undo the turns of the larger cubes, from the outside in
        inner = (1 << q) - 1
        for i in range(n):
            turned = x[i] >> q & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & inner)
            x[0] = np.where(turned, x[0] ^ inner, x[0] ^ swap)
            x[i] ^= swap if i else 0
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for q in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> q & 1 == 1, (1 << q) - 1, 0)
    x ^= flip
    place = np.zeros(x.shape[1], np.int64)
    for q in range(bits - 1, -1, -1):
        for row in x:
            place = place << 1 | row >> q & 1
    return place


@dataclass
class PartBlocks:
    """One part position of a pack: its values in curve order, and the blocks over them."""

    order: np.ndarray
    values: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PartBlocks:
        order = np.argsort(hilbert_places(values), kind="stable")
        values, starts = values[order], np.arange(0, len(values), BLOCK)
        return cls(order, values, *(f.reduceat(values, starts) for f in (np.minimum, np.maximum, np.add)))

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(np.arange(0, len(self.values), BLOCK), len(self.values)))

    def shortlists(self, entries: np.ndarray) -> np.ndarray:
        """For each block and entry, whether the entry can be nearest to a point of the block's box."""
        middle = (self.low + self.high) // 2
        likely = entries[((middle[:, None] - entries) ** 2).sum(2).argmin(1)]
        # how much nearer an entry can be than the likely one is linear in the point, so the box's corners decide
        away = entries - likely[:, None]
        gain = np.maximum(2 * self.low[:, None] * away, 2 * self.high[:, None] * away).sum(2)
        return gain >= (entries ** 2).sum(1) - (likely ** 2).sum(1)[:, None]

    def assign(self, entries: np.ndarray, blocks: np.ndarray, shortlists: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows of the given blocks, with the nearest of their shortlisted entries and its squared distance."""
        rows = np.flatnonzero(np.repeat(blocks, self.sizes()))
        values, open_to = self.values[rows], np.repeat(shortlists, self.sizes(), 0)[rows]
        best, distance = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
        for k, entry in enumerate(entries):  # in order, so that the first of equally near entries stays
            at = np.flatnonzero(open_to[:, k])
            d = ((values[at] - entry) ** 2).sum(1)
            nearer = d < distance[at]
            best[at[nearer]], distance[at[nearer]] = k, d[nearer]
        return rows, best, distance


_FIELDS = ("order", "values", "low", "high", "sums")


def _whole(column: pa.Array) -> np.ndarray:
    """Vectors as rows of whole numbers."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(len(column), -1)
    if values.size and np.abs(values).max() >= (1 << 30) / np.sqrt(values.shape[1]):
        raise OverflowError(f"vectors hold values beyond {(1 << 30) / SCALE / np.sqrt(values.shape[1]):.0f}: squared distances leave 64 bits")
    return values.astype(np.int64)


def _pack(batches, parts: int, schema: pa.Schema):
    held, size = [], 0

    def pack():
        rows = pa.Table.from_batches(held).combine_chunks()
        vectors = _whole(rows.column("vector").combine_chunks())
        blocks = [PartBlocks.of(v) for v in np.split(vectors, parts, axis=1)]
        row = {f: np.stack([getattr(b, f) for b in blocks]).astype("<i8" if f == "sums" else "<i4").tobytes() for f in _FIELDS}
        return pa.RecordBatch.from_arrays(
            [pa.array([rows.column(c).to_pylist()], schema.field(c).type) for c in ("vec_ids", "labels")]
            + [pa.array([row[f]], pa.binary()) for f in _FIELDS], schema=schema)

    for batch in batches:
        for start in range(0, batch.num_rows, PACK):
            held.append(batch.slice(start, PACK))
            size += held[-1].num_rows
            if size >= PACK:
                yield pack()
                held, size = [], 0
    if size:
        yield pack()


def _unpack(row: dict, parts: int) -> list[PartBlocks]:
    n = len(row["vec_ids"])
    blocks = -(-n // BLOCK)
    shapes = {"order": (parts, n), "values": (parts, n, -1)}
    arrays = [np.frombuffer(row[f], "<i8" if f == "sums" else "<i4").reshape(shapes.get(f, (parts, blocks, -1))).astype(np.int64)
              for f in _FIELDS]
    return [PartBlocks(*(a[i] for a in arrays)) for i in range(parts)]


def _sum_nearest(batches, books: np.ndarray):
    """Per part and entry, the sum of the values nearest to it and, last, their number; cells are numbered."""
    total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for batch in batches:
        for i in range(batch.num_rows):
            for part, entries, own in zip(_unpack(batch.slice(i, 1).to_pylist()[0], len(books)), books, total, strict=True):
                short = part.shortlists(entries)
                clear = short.sum(1) == 1
                np.add.at(own, short[clear].argmax(1), np.append(part.sums[clear], part.sizes()[clear][:, None], 1))
                rows, best, _ = part.assign(entries, ~clear, short)
                np.add.at(own, best, np.append(part.values[rows], np.ones((len(rows), 1), np.int64), 1))
    cells = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total.reshape(-1)[cells])], ["cell", "total"])


def _encode(batches, books: np.ndarray, schema: pa.Schema):
    digits = np.array([f"{k:02x}" for k in range(books.shape[1])])
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            codes, error = np.zeros((len(row["vec_ids"]), len(books)), np.int64), np.zeros(len(row["vec_ids"]), np.int64)
            for p, (part, entries) in enumerate(zip(_unpack(row, len(books)), books, strict=True)):
                short = part.shortlists(entries)
                rows, best, distance = part.assign(entries, np.ones(len(short), bool), short)
                codes[part.order[rows], p] = best
                error[part.order[rows]] += distance
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["vec_ids"], schema.field("vec_id").type), pa.array(row["labels"], schema.field("label").type),
                 pa.array(["".join(c) for c in digits[codes].tolist()], pa.string()), pa.array(error)], schema=schema)


def encode_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors (vec_id, embedding, label, ...)``, and the codebooks as an array (part, entry, dimension).

    The table has ``vec_id, label, code, error, label_error``: two hex digits per part, the squared distance
    to the entries they name, and its sum over all vectors of the same label (NULL is one of them). Components
    count in steps of 1 / ``SCALE``, rounded down. Codebooks start with the vectors of the least ``vec_id`` and move
    ``rounds`` times to the mean of what is nearest to each entry; of equally near entries the first counts.

    Vectors that are NULL, or hold NULL or non-finite values, are dropped. All others need the same length, a
    multiple of ``parts``, and values that leave squared distances in 64 bits; if not, an error says so. Rows repeating
    a ``vec_id`` are encoded one by one. With fewer vectors than ``entries`` the codebooks are smaller. Other columns are ignored.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col("vec_id").alias("vec_ids"), F.col("label").alias("labels"), F.col("embedding").cast(
        "array<double>").alias("vector")).where(F.col("vector").isNotNull() & finite & (F.size("vector") > 0))
    first = rows.orderBy(F.asc_nulls_last("vec_ids"), "vector").limit(entries).select("vector").toPandas()["vector"]
    kinds = {c: vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label")}
    result = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    if not len(first):
        return spark.createDataFrame([], f"{result}, label_error long"), np.zeros((parts, 0, 0), np.int64)
    lengths = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if lengths[0] != lengths[1] or lengths[0] % parts:
        raise ValueError(f"vectors have {lengths[0]} to {lengths[1]} values; they need the same number, a multiple of {parts}")
    books = np.stack(np.split(_whole(pa.array(first.tolist())), parts, axis=1))

    def arrow(fields: str) -> pa.Schema:
        return spark.createDataFrame([], fields).toArrow().schema

    packed = f"vec_ids array<{kinds['vec_id']}>, labels array<{kinds['label']}>, " + ", ".join(f"{f} binary" for f in _FIELDS)
    packs = materialize(rows.mapInArrow(partial(_pack, parts=parts, schema=arrow(packed)), packed), "vector-packs")
    for _ in range(rounds):
        cells = packs.mapInArrow(partial(_sum_nearest, books=books), "cell long, total long").groupBy("cell").agg(
            F.sum("total").alias("total")).toPandas()  # as many rows as the codebooks have numbers
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        total.reshape(-1)[cells["cell"]] = cells["total"]
        uses = total[:, :, -1:]
        books = np.where(uses > 0, total[:, :, :-1] // np.maximum(uses, 1), books)
    codes = materialize(packs.mapInArrow(partial(_encode, books=books, schema=arrow(result)), result), "vector-codes")
    discard(packs)
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("same"))).drop("same"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers of the codebooks, in their order."""
    return hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
