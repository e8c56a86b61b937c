"""Token files, vector codes and ranked search against plain versions of the same rules."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from coinstream.llm.bpe import vocabulary_file
from coinstream.llm.ranked_search import search_documents
from coinstream.llm.token_files import StaticCoder, read_token_files, scale_frequencies, write_token_files
from coinstream.llm.vector_codes import PartBlocks, digest, encode_vectors, hilbert_places
from tests.llm.rows import empty_documents, made_up_documents, repeated_rows

# made-up texts: special tokens in both cases, characters that only some tools take for white space
ODD_TEXTS = ["<|endoftext|> a <|ENDOFTEXT|>b <|endoftext|>", "a b c\x1cd\x85e f", "ΑΣ ΣΑΣ ẛ̣ é", "a<", "|b", "x " * 5000]


@pytest.fixture(scope="module")
def token_ids():
    library = Tokenizer.from_file(vocabulary_file())
    library.no_truncation()
    library.no_padding()
    return lambda text: library.encode(text or "", add_special_tokens=False).ids


def test_token_files_give_back_what_the_library_encodes(spark, scratch, token_ids):
    documents, rows = made_up_documents(spark, ODD_TEXTS)
    write_token_files(documents.repartition(3), f"{scratch}/ids", vocabulary_file(), end=2)
    stored = read_token_files(spark, f"{scratch}/ids")
    got, start = {r.doc_id: r for r in stored.collect()}, 0
    assert len(got) == len(rows)
    for doc_id, text in rows:
        ids = [*token_ids(text), 2]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids))
        assert np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    few = read_token_files(spark, f"{scratch}/ids", [rows[5][0], rows[0][0], -1]).collect()
    assert {r.doc_id: r.ids for r in few} == {d: got[d].ids for d in (rows[5][0], rows[0][0])}


def test_token_files_of_odd_tables(spark, scratch, token_ids):
    write_token_files(empty_documents(spark), f"{scratch}/none", vocabulary_file(), end=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    write_token_files(repeated_rows(spark), f"{scratch}/repeated", vocabulary_file(), end=2)
    n = len(token_ids("a b c d e f g")) + 1
    assert sorted((r.doc_id or 0, r.start) for r in read_token_files(spark, f"{scratch}/repeated").collect()) == [
        (0, 0), (0, n), (1, 2 * n), (1, 3 * n), (1, 4 * n)]


def test_blocks_decode_at_any_size_and_notice_damage():
    rng = np.random.default_rng(3)
    ids = np.minimum(rng.geometric(0.02, 300_000), 5000)
    tokens, uses = np.unique(ids, return_counts=True)
    frequencies = scale_frequencies(uses)
    assert frequencies.min() >= 1 and frequencies.sum().bit_count() == 1
    coder = StaticCoder(tokens, frequencies)
    for size in (1, 63, 64, 1000, 300_000):
        assert (coder.decode(coder.encode(ids[:size]), size) == ids[:size]).all()
    block = coder.encode(ids)
    share = uses / uses.sum()
    assert 8 * len(block["code"]) < 1.02 * len(ids) * -(share * np.log2(share)).sum()  # close to the entropy
    code = bytearray(block["code"])
    code[len(code) // 2] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        coder.decode(block | {"code": bytes(code)}, len(ids))
    one = StaticCoder(np.array([7]), scale_frequencies(np.array([5])))
    assert one.decode(one.encode(np.full(5, 7)), 5).tolist() == [7] * 5


def plain_codes(vectors, parts, rounds):
    """All codebook rounds with every distance computed."""
    points = np.floor(np.array(vectors, np.float64) * 4096).astype(np.int64).reshape(len(vectors), parts, -1)
    books = points[:16].transpose(1, 0, 2).copy()

    def nearest():
        distances = ((points[:, :, None] - books) ** 2).sum(3)
        return distances.argmin(2), distances.min(2).sum(1)

    for _ in range(rounds):
        codes, _error = nearest()
        for p, e in np.ndindex(*books.shape[:2]):
            own = points[codes[:, p] == e, p]
            books[p, e] = own.sum(0) // len(own) if len(own) else books[p, e]
    return *nearest(), books


def test_vector_codes_match_full_comparison(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(9, 24))
    vectors = [(centres[i % 9] + rng.normal(size=24) * 0.2).astype(np.float32).tolist() for i in range(500)]
    vectors += [vectors[3]] * 40 + [[0.0] * 24, [-1.5] * 24]  # equal vectors, and ties between entries
    odd = [None, [*vectors[0][:23], None], [*vectors[0][:23], float("nan")], [*vectors[0][:23], float("-inf")]]
    rows = [(i, v, [None, 1, 2, 2][i % 4], "x") for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows[::-1], "vec_id long, embedding array<float>, label int, code string").repartition(3)
    codes, books = encode_vectors(table)
    want_codes, want_error, want_books = plain_codes(vectors, 8, 6)
    assert (books == want_books).all()
    assert digest(books) == hashlib.sha256(",".join(str(x) for x in want_books.reshape(-1)).encode()).hexdigest()
    by_label = Counter()
    for (_, _, label, _), error in zip(rows, want_error.tolist(), strict=False):
        by_label[label] += error
    got = {r.vec_id: r for r in codes.collect()}
    assert len(got) == len(vectors)
    for i in range(len(vectors)):
        assert (got[i].code, got[i].error) == (bytes(want_codes[i].tolist()).hex(), want_error[i])
        assert got[i].label_error == by_label[rows[i][2]]


def test_vector_codes_of_odd_tables(spark):
    kind = "vec_id long, embedding array<double>, label string"
    assert encode_vectors(spark.createDataFrame([], kind))[0].count() == 0
    few = spark.createDataFrame([(1, [0.5] * 8, None), (1, [0.5] * 8, None), (None, [0.25] * 8, "a")], kind)
    assert sorted(r.error for r in encode_vectors(few)[0].collect()) == [0, 0, 0]
    with pytest.raises(ValueError, match="same number"):
        encode_vectors(few.union(spark.createDataFrame([(2, [0.5] * 16, None)], kind)))


def test_blocks_follow_the_curve_and_keep_every_possible_entry():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    walk = grid[np.argsort(hilbert_places(grid))]
    assert (np.abs(np.diff(walk, axis=0)).sum(1) == 1).all()  # the curve moves one step at a time
    rng = np.random.default_rng(5)
    blocks, entries = PartBlocks.of(rng.integers(-300, 300, (3000, 4))), rng.integers(-300, 300, (16, 4))
    nearest = ((blocks.values[:, None] - entries) ** 2).sum(2).argmin(1)
    short = blocks.shortlists(entries)
    assert short.sum() < 0.7 * short.size
    assert np.repeat(short, blocks.sizes(), 0)[np.arange(3000), nearest].all()


def terms_of(text):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))


def plain_search(rows, query, k=10):
    """Every document's score, from its definition."""
    texts = {d: Counter(terms_of(t)) for d, t in rows}
    n, total = sum(bool(t) for t in texts.values()), sum(sum(t.values()) for t in texts.values())
    scores = {}
    for doc_id, uses in texts.items():
        length = 25 + 75 * sum(uses.values()) * n // total
        scores[doc_id] = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in x for x in texts.values()) + 1)))
                             * (1_000_000_000 * uses[t] // (1000 * uses[t] + 8 * length)) for t in terms_of(query) if uses[t])
    ranked = sorted(((-s, d) for d, s in scores.items() if s > 0))
    return [(d, -s) for s, d in ranked[:k]]


@pytest.mark.parametrize("block", [1 << 13, 20])
def test_search_ranks_like_full_scoring(spark, monkeypatch, block):
    monkeypatch.setattr("coinstream.llm.ranked_search.BLOCK_DOCUMENTS", block)
    documents, rows = made_up_documents(spark, ["Çok_güzel-ka  LO!", "ka"])
    queries = [rows[0][1], rows[20][1], "KA lo,te ka KA", "nothing-like-this", "", None, rows[0][1], "ß é 12 7", rows[-3][1]]
    table = spark.createDataFrame([(i, q, 5) for i, q in enumerate(queries)], "item_id long, text string, rank int")
    got = {}
    for r in sorted(search_documents(documents, table).collect(), key=lambda r: (r.item_id, r.rank)):
        got.setdefault(r.item_id, []).append((r.doc_id, r.score))
        assert r.rank == len(got[r.item_id])
    for i, query in enumerate(queries):
        assert got.get(i, []) == plain_search(rows, query), query


def test_search_in_odd_tables(spark):
    queries = spark.createDataFrame([(1, "a b"), (None, "g"), (1, "a b")], "item_id long, text string")
    assert search_documents(empty_documents(spark), queries).count() == 0
    assert search_documents(repeated_rows(spark), queries.limit(0)).count() == 0
    extra = repeated_rows(spark).union(spark.createDataFrame([(7 + i, "z", None, None, None, None, None) for i in range(20)],
                                                             repeated_rows(spark).schema))
    found = search_documents(extra, queries).collect()
    assert Counter(r.item_id for r in found) == {1: 10, None: 5}
    assert [r.doc_id for r in sorted(found, key=lambda r: r.rank) if r.item_id is None] == [1, 1, 1, None, None]
