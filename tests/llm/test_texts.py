"""Fingerprints, shared passages, byte-pair encoding and the corpus pipeline on small made-up rows."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from coinstream.llm.bpe import decode_tokens, encode_documents, round_trip, vocabulary_file
from coinstream.llm.fingerprints import Sampler, compare_with_edits, fingerprint_documents, likeness
from coinstream.llm.words import mix
from coinstream.session import materialize
from tests.llm.rows import empty_documents, made_up_documents, repeated_rows

# made-up texts that a tokenizer may stumble over
ODD_TEXTS = ["It's we're I'LL don't 'tis ''s", "<|startoftext|> a <|endoftext|>b <| endoftext |>", "x1y22z333 ½ ² ४५", "a b c\x1cd\x85e",
             "ΑΣ ΣΑΣ σς İı ẞ ﬁ", "é Å ẛ̣", "日本語のテキスト 中文 한국어", "👩‍👩‍👧 🏳️‍🌈!!! ...???", "aaaaaaaaaaaaaaa hahahahahahahaha",
             "w" * 5000, "\u0000 � ​", "snake_case __init__ a_1 $5.00/m²"]


def test_long_texts_reach_python_in_small_batches(spark):
    long = spark.range(0, 300, numPartitions=1).select("id", F.repeat(F.lit("ka lo mi te "), 10_000).alias("text"))
    texts = materialize(long, "long-texts").coalesce(1)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows], "size": [batch.nbytes]})

    got = texts.mapInArrow(sizes, "rows long, size long").collect()
    assert sum(r.rows for r in got) == 300
    assert max(r.size for r in got) < 5 << 20


def test_fingerprints_estimate_weighted_jaccard():
    rng = np.random.default_rng(1)
    terms = mix(np.arange(1, 400, dtype=np.uint64))
    sampler = Sampler(samples=2000)
    for overlap in (0, 100, 250, 399):
        uses = rng.integers(1, 5, len(terms))
        other = np.where(np.arange(len(terms)) < overlap, uses, rng.integers(0, 5, len(terms)))
        want = np.minimum(uses, other).sum() / np.maximum(uses, other).sum()
        got = likeness(sampler.signature(np.repeat(terms, uses)), sampler.signature(np.repeat(terms, other)))
        assert got == pytest.approx(want, abs=0.06)


@pytest.mark.parametrize("rows_per_part", [2000, 7])
def test_edited_texts_and_neighbours_match_brute_force(spark, rows_per_part):
    docs, rows = made_up_documents(spark)
    order = sorted(((d, t or "") for d, t in rows), reverse=True)
    plain = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    got = {r.doc_id: r for r in compare_with_edits(docs, rows_per_part).collect()}
    assert len(got) == len(rows)
    for i, (d, text) in enumerate(order):
        after_id, after = order[(i + 1) % len(order)]
        edited = text[:len(text) - len(text) // 3] + after[:len(text) // 3]
        a, b = (np.frombuffer(bytes.fromhex(plain[x]), np.uint16) for x in (d, after_id))
        assert (got[d].n_chars, got[d].fingerprint) == (len(text), plain[d])
        assert got[d].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[d].near_next == likeness(a, b)
        assert (got[d].near_edited == 1) or edited != text
    same = {}
    for d, text in order:
        assert same.setdefault(text, plain[d]) == plain[d]


def test_fingerprints_of_odd_tables(spark):
    assert compare_with_edits(empty_documents(spark)).count() == 0
    got = compare_with_edits(repeated_rows(spark)).collect()
    assert Counter(r.near_next for r in got) == {1.0: 5}


def planted(rng, *passages):
    """Documents that hold one of the passages each, between words of their own (all made up for the test)."""
    return [" ".join([f"x{rng.random()}" for _ in range(30)] + p + [f"y{rng.random()}" for _ in range(30)]) for p in passages]


def test_tokens_equal_the_reference_library(spark):
    docs, rows = made_up_documents(spark, ODD_TEXTS)
    path = vocabulary_file()
    library = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in decode_tokens(encode_documents(docs, path), path).collect()}
    assert len(got) == len(rows)
    assert {r.doc_id: r for r in round_trip(docs, path).collect()} == got
    for d, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[d].ids == ids, text
        assert got[d].decoded == library.decode(ids, skip_special_tokens=False)


def test_tokens_of_odd_tables(spark):
    path = vocabulary_file()
    assert encode_documents(empty_documents(spark), path).count() == 0
    assert encode_documents(repeated_rows(spark), path).count() == 5


def test_pipeline_keeps_one_of_each_group(spark, scratch):
    docs, rows = made_up_documents(spark)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES:
        before, kept = kept, materialize(stage(spark, kept, scratch), "stage")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert kept.columns == docs.columns, name
    assert 0 < kept.count() == before.count()
    ids = {r.doc_id for r in kept.collect()}
    texts = ["".join((t or "").split()) for d, t in rows if d in ids]
    assert len(set(texts)) == len(texts)


def test_pipeline_of_an_empty_table(spark, scratch):
    empty_documents(spark).write.parquet(os.path.join(scratch, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch).count() == 0
