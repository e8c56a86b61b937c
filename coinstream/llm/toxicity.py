"""Toxicity scores from two Kneser-Ney character models.

One trigram model is trained on texts labelled toxic, one on ordinary texts.
Characters catch inflected insults that a word model has never seen. Both models
discount what they have counted and hand the rest to the same backoff
distribution, made of continuation counts over both classes, so a rare
expression says little unless one class really prefers it. A text's evidence is
the difference of its two log-likelihoods divided by its length; a logistic curve
fitted on texts set aside turns it into a score. Each distinct word of a text
counts once, so that lines repeated a thousand times do not drown the rest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm.words import slices

ORDER = 3
DISCOUNT = 0.75
SLOT_BITS = 20
_LENGTH_PRIOR = 300  # characters without evidence that every text is taken to have besides its own
_ASIDE = 4  # every fourth example calibrates the curve
_KEYS = ["toxic", "context", "gram", "middle", "suffix"]


@dataclass
class ToxicityModel:
    """Log-likelihood ratio of every hashed trigram, and the score curve."""

    ratio: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def evidence(self, texts: list[str]) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each text, per character."""
        points, bounds = characters(texts)
        sums = np.append(0, np.cumsum(self.ratio[slots(points, ORDER)], dtype=np.float64))[bounds]
        return np.diff(sums) / (np.diff(bounds) + _LENGTH_PRIOR)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -40, 40)))


def characters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case code points of each text's distinct words, set apart by one blank, and the bounds of each text."""
    plain = [f"  {' '.join(dict.fromkeys(t.lower().split()))} " for t in texts]
    points = np.frombuffer("".join(plain).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    return points, np.append(0, np.cumsum([len(t) for t in plain])).astype(np.int64)


def slots(points: np.ndarray, order: int) -> np.ndarray:
    """Hash slot of the ``order`` characters ending at each position; 0 where there are fewer."""
    key = np.zeros(len(points), np.uint64)
    for j in range(order):
        key[order - 1:] = key[order - 1:] * np.uint64(0x100000001B3) + points[j:max(len(points) - order + 1 + j, j)]
    key *= np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count(batches):
    """How often each character follows its context in each class, summed per slice."""
    for batch in batches:
        for part in slices(batch):
            points, bounds = characters(part.column("text").to_pylist())
            inside = np.ones(len(points), bool)
            inside[np.add.outer(bounds[:-1], np.arange(ORDER - 1)).ravel()] = False
            at = np.flatnonzero(inside)
            rows = pd.DataFrame({
                "toxic": np.repeat(part.column("toxic").to_numpy(), np.diff(bounds))[at].astype(np.int32),
                "context": slots(points, ORDER - 1)[at - 1], "gram": slots(points, ORDER)[at],
                "middle": slots(points, ORDER - 2)[at - 1], "suffix": slots(points, ORDER - 1)[at]})
            yield pa.RecordBatch.from_pandas(rows.groupby(_KEYS, sort=False).size().rename("n").reset_index(), preserve_index=False)


def build_model(counts: pd.DataFrame) -> ToxicityModel:
    """Kneser-Ney estimates of both classes from the summed counts."""
    size = 1 << SLOT_BITS
    kinds = counts.drop_duplicates(["context", "gram"])
    continued = np.bincount(kinds["suffix"], minlength=size)  # in how many contexts a character follows the middle
    shared = continued[kinds["suffix"]] / np.bincount(kinds["middle"], minlength=size)[kinds["middle"]]
    gram, context = kinds["gram"].to_numpy(), kinds["context"].to_numpy()
    likelihood = []
    for toxic in (0, 1):
        own = counts[counts["toxic"] == toxic]
        seen = np.bincount(own["gram"], weights=own["n"], minlength=size)[gram]
        total = np.bincount(own["context"], weights=own["n"], minlength=size)[context]
        follows = np.bincount(own["context"], minlength=size)[context]
        left = np.where(total > 0, DISCOUNT * follows / np.maximum(total, 1), 1.0)
        likelihood.append(np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1) + left * shared)
    ratio = np.zeros(size, np.float32)
    ratio[gram] = np.log(likelihood[1] / likelihood[0])
    return ToxicityModel(ratio)


def fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve for ``y`` over ``x``, both classes weighted equally."""
    scale = x.std() + 1e-12
    z, weight = x / scale, np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    a, b = 1.0, 0.0
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -40, 40)))
        w = weight * p * (1 - p)
        gradient = np.array([(weight * (p - y) * z).sum() + 1e-4 * a, (weight * (p - y)).sum()])
        curvature = np.array([[(w * z * z).sum() + 1e-4, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-9]])
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 4 / (np.abs(step).max() + 1e-12))
        a, b = a - step[0], b - step[1]
    return a / scale, b


def train_toxicity(documents: DataFrame, labels: DataFrame, examples: int = 8000) -> ToxicityModel | None:
    """Learn from ``documents (doc_id, text)`` with ``labels (doc_id, toxic)``; None without both classes.

    About ``examples`` texts are used, half of them toxic where there are enough,
    chosen by a hash of ``doc_id``. Rows without text or label are ignored.
    """
    marked = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r[0]: r[1] for r in marked.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    place = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1_000_003)) / 1_000_003
    part = F.when(F.col("toxic") == 1, F.lit(examples / 2 / sizes[1])).otherwise(F.lit(examples / 2 / sizes[0]))
    chosen = marked.where(place < part)  # about ``examples`` ids, so safe to broadcast
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(
        F.broadcast(chosen), "doc_id").select(
        "text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(_ASIDE)) == 0).alias("aside"))
    counts = texts.where("not aside").select("text", "toxic").mapInArrow(
        _count, "toxic int, context long, gram long, middle long, suffix long, n long").groupBy(*_KEYS).agg(
        F.sum("n").alias("n")).toArrow().to_pandas()
    if counts["toxic"].nunique() < 2:
        return None
    model = build_model(counts)
    aside = texts.where("aside").select("text", "toxic").mapInArrow(
        partial(_weigh, model=documents.sparkSession.sparkContext.broadcast(model)), "toxic int, evidence double").toPandas()
    if aside["toxic"].nunique() == 2:
        model.slope, model.offset = fit_curve(aside["evidence"].to_numpy(), aside["toxic"].to_numpy())
    return model


def _weigh(batches, model):
    for batch in batches:
        for part in slices(batch):
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array(model.value.evidence(part.column("text").to_pylist()))], ["toxic", "evidence"])


def _score(batches, model):
    own = model.value if model is not None else None
    for batch in batches:
        for part in slices(batch):
            texts = part.column("text").fill_null("").to_pylist()
            scores = own.score(own.evidence(texts)) if own else np.zeros(part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores)], ["doc_id", "score"])


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id, score`` for every row of ``documents (doc_id, text, ...)``.

    ``score`` lies between 0 and 1, higher for texts that read like those labelled
    toxic. NULL and empty texts have no evidence and get the curve's value at 0;
    without a model every score is 0. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model) if model is not None else None
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(partial(_score, model=shared), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
