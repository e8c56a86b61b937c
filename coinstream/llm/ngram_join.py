"""Near-duplicate join on word n-grams through parity sketches.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Similar sets differ in few shingles: for sizes ``a`` and ``b`` in at
most ``(1 - t) / (1 + t) * (a + b)``. The join uses that bound twice.

* Each set is cut by shingle hash into more parts than it may have differences,
  and the hashes of a part are XORed into one word. A differing shingle changes
  one word, so two linked sets share at least one word (pigeonhole) and the
  equi-join on words finds every link. The number of parts depends on the set's
  size, so words are compared within size bands, each set being in two.
* A second sketch flips one bit per shingle. Its Hamming distance never exceeds the
  number of differing shingles, so pairs above the bound are dropped before any text
  is compared. It has ``SKETCH_BITS`` bits or about one per shingle, since large sets
  fill a small one. What is left is held against sketches twice to four times as long.

Surviving pairs are verified on their whole texts. Groups are never expanded
into all pairs: each word's sets are first compared with one of them and merged
into components; then only sets that share a word but not a component are
compared with one another.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinstream.llm.bloom import keep_rows
from coinstream.llm.components import connected_components
from coinstream.llm.words import U64, hash_shingles, hash_words, mix, slices
from coinstream.session import materialize

SKETCH_BITS = 512
_LOOK_BACK = 12
_SEEN = 50_000  # shingle sets a task remembers to write the words of copies once


def set_id(shingles: np.ndarray) -> int:
    """One 64-bit name for a whole shingle set."""
    return int(mix(np.array([(mix(shingles ^ U64(0x5851F42D4C957F2D))).sum(dtype=U64) + U64(len(shingles))], U64))
               .view(np.int64)[0])


def _parts(band: int, percent: int) -> tuple[int, int]:
    """Parts for pairs whose smaller set lies in ``band``, and how many of them may be empty."""
    t = percent / 100
    top = t ** -(band + 1)
    differences = int((1 - t) / (1 + t) * (top + top / t) + 1e-6)
    if not differences:
        return 0, 0  # such small sets link only when equal
    mean = (differences + 1) * 0.007
    spare = int(np.ceil(mean + 4 * np.sqrt(mean)))
    return differences + 1 + spare, spare


def sketch_words(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The join keys of one set: a word per part and size band.

    Empty parts would match far too often. There are ``spare`` more parts than
    the bound asks for, so a set with at most that many empty ones can leave them out.
    """
    band = int(np.floor(np.log(len(shingles)) / -np.log(percent / 100) + 1e-9))
    keys = []
    for b in (band, band - 1):
        parts, spare = _parts(b, percent)
        if not parts:
            continue
        part = ((shingles >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)
        words = np.zeros(parts, U64)
        np.bitwise_xor.at(words, part, shingles)
        names = mix(words * U64(3) + mix(np.arange(parts, dtype=U64) + U64((b + 5) * 1_000_003)))
        filled = np.bincount(part, minlength=parts) > 0
        keys.append(names[filled] if parts - filled.sum() <= spare else names)
    return np.concatenate(keys) if keys else np.zeros(0, U64)


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """The set's Hamming sketch as longs: every shingle flips one bit."""
    size = max(SKETCH_BITS, 1 << len(shingles).bit_length() - 1)
    bits = np.bincount((shingles & U64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def _profile(batches, size: int, percent: int):
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = hash_shingles(hash_words(part.column("text")), size)
            counts, names, keys, bits = [], [], [], []
            for i, known in enumerate(part.column("doc_id").is_valid().to_pylist()):
                own = np.unique(shingles[bounds[i]:bounds[i + 1]])
                name = set_id(own) if len(own) and known else None
                counts.append(len(own))
                names.append(name)
                fresh = name is not None and name not in seen
                keys.append(sketch_words(own, percent).view(np.int64) if fresh else None)
                bits.append(parity_bits(own) if fresh else None)
                if fresh:
                    seen.add(name)
            if len(seen) > _SEEN:
                seen.clear()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(names, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "words", "bits"])


def _verify(batches, size: int, percent: int):
    """Keep the pairs whose texts reach the threshold."""
    def sets(column):
        shingles, bounds = hash_shingles(hash_words(column), size)
        return [np.unique(shingles[bounds[i]:bounds[i + 1]]) for i in range(len(column))]

    for batch in batches:
        for part in slices(batch, "text_a", 1 << 19):
            for piece in slices(part, "text_b", 1 << 19):
                linked = []
                for a, b, x, y in zip(piece.column("a").to_pylist(), piece.column("b").to_pylist(),
                                      sets(piece.column("text_a")), sets(piece.column("text_b")), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= percent * (len(x) + len(y) - both) and set_id(x) == a and set_id(y) == b)
                yield piece.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _long_sketches(batches, size: int):
    """Parity sketches with at least two bits per shingle, packed into bytes."""
    for batch in batches:
        for part in slices(batch):
            shingles, bounds = hash_shingles(hash_words(part.column("text")), size)
            sketches = []
            for i in range(part.num_rows):
                own = np.unique(shingles[bounds[i]:bounds[i + 1]])
                bits = max(SKETCH_BITS, 1 << (2 * len(own)).bit_length())
                odd = np.bincount((own & U64(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).tobytes())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sketches, pa.binary())], ["doc_id", "sketch"])


def _within_bound(batches, percent: int):
    """Keep the pairs whose long sketches allow a link; the longer sketch is folded to the other's length."""
    for batch in batches:
        kept = []
        for n, a, b in zip(*(batch.column(c).to_pylist() for c in ("n", "sketch_a", "sketch_b")), strict=True):
            x, y = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            length = min(len(x), len(y))
            x, y = (np.bitwise_xor.reduce(v.reshape(-1, length)) for v in (x, y))
            kept.append((100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * n)
        yield batch.select(["a", "b", "doc_a", "doc_b"]).filter(pa.array(kept, pa.bool_()))


def _close(percent: int) -> Column:
    """Whether the sketches ``bits``/``bits_b`` of sets with ``n``/``n_b`` shingles allow a link."""
    def differ(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda a, b: a + b)

    def folded(x: Column, size: Column) -> Column:
        return F.zip_with(F.slice(x, 1, size), F.slice(x, size + 1, size), lambda a, b: a.bitwiseXOR(b))

    length, length_b, least = F.size("bits"), F.size("bits_b"), SKETCH_BITS // 64
    small = sum(F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits_b", F.lit(i)))) for i in range(least))
    # sets of similar size have sketches of the same length, or one twice as long as the other
    distance = (F.when((length == least) & (length_b == least), small).when(length == length_b, differ(F.col("bits"), F.col("bits_b")))
                .when(length > length_b, differ(folded(F.col("bits"), length_b), F.col("bits_b")))
                .otherwise(differ(folded(F.col("bits_b"), length), F.col("bits"))))
    return (100 * F.least("n", "n_b") >= percent * F.greatest("n", "n_b")) & (
        (100 + percent) * distance <= (100 - percent) * (F.col("n") + F.col("n_b")))


def _links(pairs: DataFrame, sets: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of sets that link, judged on the texts of one document each."""
    pairs = materialize(
        pairs.join(sets.select(F.col("set_id").alias("a"), F.col("first_id").alias("doc_a"), F.col("n").alias("n_a")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("first_id").alias("doc_b"), F.col("n").alias("n_b")), "b"), "pairs")
    needed = pairs.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    few = materialize(keep_rows(texts, needed, "doc_id"), "pair-texts")
    # long sets outgrow the fixed sketch; theirs grows with them and still is a small part of the text
    long = materialize(few.mapInArrow(partial(_long_sketches, size=size), "doc_id long, sketch binary"), "long-sketches")
    pairs = materialize(
        pairs.join(long.toDF("doc_a", "sketch_a"), "doc_a").join(long.toDF("doc_b", "sketch_b"), "doc_b").select(
            "a", "b", "doc_a", "doc_b", (F.col("n_a") + F.col("n_b")).alias("n"), "sketch_a", "sketch_b").mapInArrow(
            partial(_within_bound, percent=percent), "a long, b long, doc_a long, doc_b long"), "near-pairs")
    both = pairs.join(few.select(F.col("doc_id").alias("doc_a"), F.col("text").alias("text_a")), "doc_a").join(
        few.select(F.col("doc_id").alias("doc_b"), F.col("text").alias("text_b")), "doc_b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(
        partial(_verify, size=size, percent=percent), "a long, b long").distinct()


def link_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents (doc_id, text, ...)``.

    Documents link when ``100 * intersection >= percent * union`` holds for their
    sets of ``size``-word shingles (lower-cased A-Z; a shorter text is one shingle).
    ``component_id`` is the smallest ``doc_id`` reachable over links. Texts that are
    NULL, empty or without words have no shingles and stay alone, as does a row
    without ``doc_id`` (its ``component_id`` is NULL). Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    profile = materialize(texts.mapInArrow(
        partial(_profile, size=size, percent=percent),
        "doc_id long, n_shingles long, set_id long, words array<long>, bits array<long>"), "shingle-sets")
    sets = profile.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"))

    per_word = Window.partitionBy("word")
    shared = materialize(
        profile.where("words is not null").select("set_id", F.explode("words").alias("word"))
        .select("word", "set_id", F.min("set_id").over(per_word).alias("head"), F.max("set_id").over(per_word).alias("tail"))
        .where("head != tail").select("word", "set_id", "head").distinct(), "shared-words")
    members = shared.select("set_id").distinct()
    sketches = materialize(
        profile.where("bits is not null").join(members, "set_id", "left_semi").groupBy("set_id").agg(
            F.first("n_shingles").alias("n"), F.first("bits").alias("bits")), "sketches")
    other = sketches.toDF("b", "n_b", "bits_b")

    heads = shared.where("set_id != head").select(F.col("set_id").alias("a"), F.col("head").alias("b")).distinct()
    near = heads.join(sketches.withColumnRenamed("set_id", "a"), "a").join(other, "b").where(_close(percent))
    merged = connected_components(_links(near.select("a", "b"), sets, texts, size, percent))

    labelled = shared.join(merged, F.col("set_id") == F.col("node"), "left").select(
        "word", "set_id", F.coalesce("component", "set_id").alias("label"))
    split = labelled.groupBy("word").agg(F.min("label").alias("low"), F.max("label").alias("high"),
                                         F.mode("label").alias("main")).where("low != high").select("word", "main")
    # two sets share many words; a pair is taken up at its first one, told by the few words before it
    before = Window.partitionBy("set_id").orderBy("word").rowsBetween(-_LOOK_BACK, -1)
    open_rows = materialize(labelled.join(split, "word").withColumn("before", F.collect_list("word").over(before)).join(
        sketches, "set_id"), "open-words")
    right = open_rows.select("word", F.col("set_id").alias("b"), F.col("label").alias("label_b"), F.col("n").alias("n_b"),
                             F.col("bits").alias("bits_b"), F.col("before").alias("before_b"), (F.col("label") != F.col("main")).alias("minor_b"))
    across = open_rows.where("label != main").withColumnRenamed("set_id", "a").join(
        right, (open_rows["word"] == right["word"]) & (F.col("label") != F.col("label_b"))
        & (~F.col("minor_b") | (F.col("a") < F.col("b"))) & _close(percent)
        & ~F.arrays_overlap("before", "before_b"))
    late = _links(across.select("a", "b").distinct(), sets, texts, size, percent)
    joined = late.join(merged.toDF("a", "label_a"), "a", "left").join(merged.toDF("b", "label_b"), "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
    joined = materialize(joined.distinct(), "late-links")
    labels = merged.toDF("set_id", "label")
    if not joined.isEmpty():
        outer = connected_components(joined).toDF("label", "outer")
        labels = labels.join(outer, "label", "full").select(
            F.coalesce("set_id", "label").alias("set_id"), F.coalesce("outer", "label").alias("label"))
    named = sets.join(labels, "set_id").select("set_id", "first_id", "label")
    smallest = named.groupBy("label").agg(F.min("first_id").alias("component_id"))
    component = named.join(smallest, "label").select("set_id", "component_id")
    alone = F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.coalesce("component_id", "first_id"))
    return profile.select("doc_id", "n_shingles", "set_id").join(
        sets.select("set_id", "first_id").join(component, "set_id", "left"), "set_id", "left").select(
        "doc_id", "n_shingles", alone.alias("component_id"))
