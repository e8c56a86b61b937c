"""Language model, toxicity and language ID: brute force where exact, held-out quality where learned."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from coinstream.llm import interpolated_lm
from coinstream.llm.interpolated_lm import score_documents, train_mixture
from coinstream.llm.language_id import UNKNOWN, predict_language, train_language_model
from coinstream.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.rows import empty_documents, made_up_documents, repeated_rows

# syllables of two invented languages, and invented insults: all made up for these tests
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["schx", "zyr", "quo", "wen", "pfi"]}
INSULTS = ["blorghead", "snivvler", "grubwit"]


def sentence(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def tokens(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*lower.encode().split(), "end of text"]


def test_word_counts_and_base_score_match_brute_force(spark):
    docs, rows = made_up_documents(spark)
    seen = Counter(t for d, text in rows if d % 2 for t in tokens(text))
    total = sum(seen.values())
    model, counts = train_mixture(docs.where("doc_id % 2 = 1"))
    assert {r.n for r in counts.collect()} == set(seen.values())
    got = {r.doc_id: r for r in score_documents(docs, model, counts).collect()}
    assert len(got) == len(rows)
    for d, text in rows:
        own = tokens(text)
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(own), sum(t in seen for t in own), total)
        assert got[d].base_score == pytest.approx(base, rel=1e-9)
        assert -math.inf < got[d].score <= 0


def test_mixture_beats_word_counts_on_unseen_text(spark):
    rng = random.Random(2)
    follow = {f"w{i}": [f"w{rng.randrange(60)}" for _ in range(3)] for i in range(60)}  # each word has three followers

    def text():
        words = ["w0"]
        while len(words) < 80:
            words.append(rng.choice(follow[words[-1]]))
        return " ".join(words)

    docs = spark.createDataFrame([(i, text()) for i in range(400)], "doc_id long, text string")
    scored = score_documents(docs.where("doc_id >= 300"), *train_mixture(docs.where("doc_id < 300")))
    total = scored.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert total[0] / total[2] > -0.65  # log10(3) is 0.48, log10(60) is 1.78
    assert total[1] / total[2] < -1.5


def test_pairs_of_rare_words_have_their_estimate(spark, monkeypatch):
    monkeypatch.setattr(interpolated_lm, "COMMON", 0.0025)  # half of the words and most pairs are looked up in joins
    monkeypatch.setattr(interpolated_lm, "COMMON_PAIR", 0.0025)
    docs, rows = made_up_documents(spark, ["red green " * 500] * 2)
    words, pairs = Counter(), Counter()
    for _, text in (r for r in rows if r[0] % 2):
        words.update(tokens(text))
        pairs.update(zip(["end of text", *tokens(text)], tokens(text)))
    total = sum(words.values())
    model, counts = train_mixture(docs.where("doc_id % 2 = 1"))
    assert sorted(r.uses for r in model.all_pairs.collect()) == sorted(pairs.values())
    assert 0 < len(model.pairs) < len(pairs)
    model.weights = np.tile([0.5, 0.3, 0.2], (interpolated_lm.BUCKETS, 1))
    got = {r.doc_id: r.score for r in score_documents(docs, model, counts).collect()}
    for d, text in rows:
        own = tokens(text)
        want = sum(math.log10(0.5 * pairs[c, w] / max(words[c], 1) + 0.3 * words[w] / total + 0.2 / (len(words) + 1))
                   for c, w in zip(["end of text", *own], own))
        assert got[d] == pytest.approx(want, rel=1e-9)


def test_language_model_of_odd_tables(spark):
    model, counts = train_mixture(empty_documents(spark))
    assert score_documents(empty_documents(spark), model, counts).count() == 0
    assert {r.n_tokens for r in score_documents(repeated_rows(spark), model, counts).collect()} == {8}
    assert score_documents(repeated_rows(spark), *train_mixture(repeated_rows(spark))).count() == 5


def test_languages_are_told_apart_on_unseen_text(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang := ("aa", "bb")[i % 2], rng.randint(5, 40)), lang) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 200"))
    unseen = docs.where("doc_id >= 200").drop("lang")
    got = {r.doc_id: r for r in predict_language(unseen, model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 98
    assert all(0 <= r.score <= 1 for r in got.values())


def test_texts_without_letters_have_no_language(spark):
    docs, rows = made_up_documents(spark)
    got = {r.doc_id: r.lang_pred for r in predict_language(docs, train_language_model(docs)).collect()}
    assert got == {d: got[d] if any(map(str.isalpha, t or "")) else UNKNOWN for d, t in rows}
    assert {v for v in got.values()} <= {"en", "de", UNKNOWN}
    assert train_language_model(empty_documents(spark)) is None
    assert {r.lang_pred for r in predict_language(repeated_rows(spark), None).collect()} == {UNKNOWN}


def test_toxic_text_scores_higher_on_unseen_text(spark):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        words = sentence(rng, "aa", rng.randint(20, 80)).split()
        if i % 4 == 0:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    score = {r.doc_id: r.score for r in score_toxicity(docs.drop("toxic"), model).collect()}
    toxic = [score[i] for i, _, t in rows[300:] if t]
    plain = [score[i] for i, _, t in rows[300:] if not t]
    assert sum(a > b for a in toxic for b in plain) >= 0.98 * len(toxic) * len(plain)
    assert sum(s >= 0.5 for s in toxic) >= 0.9 * len(toxic)
    assert sum(s >= 0.5 for s in plain) <= 0.1 * len(plain)


def test_toxicity_of_odd_tables(spark):
    docs, rows = made_up_documents(spark)
    labels = spark.createDataFrame([(d, i % 2) for i, (d, _) in enumerate(rows)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    scores = score_toxicity(docs, train_toxicity(docs, labels)).collect()
    assert len(scores) == len(rows)
    assert all(0 <= r.score <= 1 for r in scores)
    assert train_toxicity(docs, labels.where("toxic = 1")) is None
    assert {r.score for r in score_toxicity(repeated_rows(spark), None).collect()} == {0.0}
    assert score_toxicity(empty_documents(spark), None).count() == 0
