"""Language identification with a sparse linear model on character n-grams.

Texts become TF-IDF vectors over hashed n-grams of one to three characters. A
multinomial logistic regression with elastic-net penalties is trained on them by
follow-the-regularised-leader, which leaves most weights exactly zero, and a
temperature fitted on examples set aside makes its probabilities honest.

Document frequencies cover all training rows; only the regression is fitted on a
sample, bounded by ``examples`` texts over all languages together.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from coinstream.llm.words import slices, text_buffer
from coinstream.session import bound_batches

DIMENSIONS = 1 << 14
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights per (n-gram, language), already multiplied by the inverse document frequency."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float


def ngram_counts(texts: pa.Array):
    """For every text its n-gram counts, or None if it has no letter."""
    data, offsets = text_buffer(texts)
    text = data.tobytes().decode("utf-8")
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    upper = ((points >= 65) & (points <= 90)) | ((points >= 0xC0) & (points <= 0xDE))
    folded = points + upper * np.uint32(32)
    ascii_letter = np.append(0, np.cumsum((folded >= 97) & (folded <= 122)))[at]
    codes, shift = [], np.uint32(32 - DIMENSIONS.bit_length() + 1)
    key = np.zeros(len(folded), np.uint32)
    for n in range(3):
        key = key[:len(folded) - n] * np.uint32(0x01000193) + folded[n:] + np.uint32(n + 1) if len(folded) > n else key[:0]
        codes.append((key * np.uint32(0x9E3779B1) >> shift).astype(np.int32))
    for i in range(len(texts)):
        lo, hi = at[i], at[i + 1]
        if ascii_letter[i] == ascii_letter[i + 1] and not any(map(str.isalpha, text[lo:hi])):
            yield None
            continue
        grams = np.concatenate([codes[n][lo:max(hi - n, lo)] for n in range(3)])
        yield np.bincount(grams, minlength=DIMENSIONS)


def _frequencies(batches):
    """Documents per n-gram, summed over the task."""
    total, documents = np.zeros(DIMENSIONS, np.int64), 0
    for batch in batches:
        for part in slices(batch):
            for counts in ngram_counts(part.column("text")):
                if counts is not None:
                    total += counts > 0
                    documents += 1
    yield pa.RecordBatch.from_pydict({"gram": pa.array(range(-1, DIMENSIONS), pa.int32()),
                                      "n": pa.array(np.append(documents, total))})


def _examples(batches):
    for batch in batches:
        for part in slices(batch):
            rows = [(lang, np.flatnonzero(c).astype(np.int32), c[c > 0].astype(np.float32))
                    for lang, c in zip(part.column("lang").to_pylist(), ngram_counts(part.column("text")), strict=True)
                    if c is not None]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.list_(pa.int32())),
                 pa.array([r[2] for r in rows], pa.list_(pa.float32()))], ["lang", "grams", "counts"])


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_ftrl(examples, labels: np.ndarray, classes: int, passes: int = 5, rate: float = 0.5, l1: float = 0.002,
               l2: float = 0.01, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Follow-the-regularised-leader for multinomial logistic regression; returns weights and biases."""
    z, n = np.zeros((DIMENSIONS + 1, classes)), np.zeros((DIMENSIONS + 1, classes))

    def weights(i):
        shrunk = np.sign(z[i]) * l1 - z[i]
        return np.where(np.abs(z[i]) <= l1, 0.0, shrunk / ((1.0 + np.sqrt(n[i])) / rate + l2))

    order = np.random.default_rng(seed)
    for _ in range(passes):
        for e in order.permutation(len(examples)):
            grams, values = examples[e]
            i, x = np.append(grams, DIMENSIONS), np.append(values, 1.0)[:, None]
            w = weights(i)
            error = softmax((x * w).sum(0))
            error[labels[e]] -= 1
            g = x * error
            z[i] += g - (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / rate * w
            n[i] += g * g
    final = weights(slice(None))
    return final[:-1], final[-1]


def train_language_model(documents: DataFrame, examples: int = 2000) -> LanguageModel | None:
    """Learn from ``documents (doc_id, text, lang)``; rows without text or lang are ignored.

    None if no row can be learned from. At most about ``examples`` texts, shared
    evenly among the languages and chosen by a hash of ``doc_id``, reach the driver.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"),
                            F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = {r[0]: r[1] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    frequency = rows.select("text").mapInArrow(_frequencies, "gram int, n long").groupBy("gram").agg(
        F.sum("n").alias("n")).toPandas().sort_values("gram")["n"].to_numpy()
    idf = np.log((1 + frequency[0]) / (1 + frequency[1:])) + 0.1

    part = documents.sparkSession.createDataFrame(
        [(k, min(1.0, examples / len(languages) / n)) for k, n in sizes.items()], "lang string, part double")
    chosen = rows.join(F.broadcast(part), "lang").where(
        F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1_000_003)) < F.col("part") * 1_000_003)
    table = chosen.select("text", "lang").mapInArrow(_examples, "lang string, grams array<int>, counts array<float>").toArrow()
    labels = np.array([languages.index(x) for x in table.column("lang").to_pylist()], np.int64)
    vectors = []
    for grams, counts in zip(table.column("grams"), table.column("counts"), strict=True):
        g = grams.values.to_numpy()
        v = counts.values.to_numpy() * idf[g]
        vectors.append((g, v / np.sqrt((v * v).sum())))
    if not vectors:
        return None
    aside = np.arange(len(vectors)) % 5 == 4
    weights, bias = train_ftrl([v for v, a in zip(vectors, aside, strict=True) if not a], labels[~aside], len(languages))
    temperature = 1.0
    if aside.any():
        logits = np.array([v @ weights[g] + bias for (g, v), a in zip(vectors, aside, strict=True) if a])
        tries = np.geomspace(0.05, 20, 60)
        loss = [-np.log(softmax(logits / t)[np.arange(len(logits)), labels[aside]] + 1e-12).mean() for t in tries]
        temperature = float(tries[int(np.argmin(loss))])
    return LanguageModel(languages, idf.astype(np.float32), (weights * idf[:, None]).astype(np.float32), bias, temperature)


def _predict(batches, model):
    own = model.value if model is not None else None
    for batch in batches:
        for part in slices(batch):
            langs, scores = [], []
            for counts in ngram_counts(part.column("text")):
                if counts is None or own is None:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                counts = counts.astype(np.float32)
                norm = np.sqrt(((counts * own.idf) ** 2).sum())
                p = softmax((counts @ own.weights / norm + own.bias) / own.temperature)
                langs.append(own.languages[int(p.argmax())])
                scores.append(float(p.max()))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             [*part.schema.names, "lang_pred", "score"])


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents (doc_id, text, ...)``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 if the text is
    NULL or has no letter (or nothing was learned). Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model) if model is not None else None
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, lang_pred string, score double"
    return rows.mapInArrow(partial(_predict, model=shared), schema).drop("text")


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``documents (text, lang, ...)`` with the predicted language in ``lang``; rows whose text is in no language go."""
    shared = documents.sparkSession.sparkContext.broadcast(model) if model is not None else None
    names = ["text" if c == "text" else f"_{i}" for i, c in enumerate(documents.columns)]
    rows = documents.withColumn("text", F.col("text").cast("string")).toDF(*names)
    schema = StructType([*rows.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    named = rows.mapInArrow(partial(_predict, model=shared), schema).where(F.col("lang_pred") != UNKNOWN)
    return named.select(*[F.col("lang_pred" if c == "lang" else n).alias(c) for c, n in zip(documents.columns, names, strict=True)])


def fold(doc_id: Column, folds: int) -> Column:
    """The cross-validation fold of a document: its id's CRC-32 modulo ``folds``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))
