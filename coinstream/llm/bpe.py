"""Byte-pair encoding by guess and check.

Encoding a word exactly means merging its characters pair by pair. Most words
need no merging at all: longest matches from the vocabulary, read from the
word's end, are already the right tokens. Whether they are can be told from
adjacent tokens alone: a sequence is what merging produces exactly when every
two neighbours, merged on their own, stay apart. So all new words of a slice are
guessed in one automaton pass, all neighbours are checked at once against the
pairs known so far, and only failing words are merged step by step.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cache, partial

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinstream.llm.words import slices

_END = "\n"  # stands for the vocabulary's end-of-word suffix; no byte is written as a line break
_KEPT_WORDS = 150_000
_NO_MERGE = 1 << 40
_SEPARATORS = regex.compile(r"[\x1c-\x1f]")  # white space to str.split, ordinary characters to the vocabulary
_SPACES = regex.compile(r"\s+")


def _byte_letters() -> dict[int, str]:
    """The printable character that the vocabulary uses for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordEncoder:
    """Encodes texts with a word-end BPE vocabulary file (JSON with ``model.vocab`` and ``model.merges``)."""

    def __init__(self, path: str, content: str | None = None):
        spec = json.loads(content if content is not None else open(path, encoding="utf-8").read())
        model, suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = {(n.removesuffix(suffix) + _END if n.endswith(suffix) else n): i for n, i in model["vocab"].items()}
        self.units = {i: n for n, i in self.ids.items()}
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {}
        for rank, (a, b) in enumerate(pairs):
            left, right = self.ids[a], self.ids[b.removesuffix(suffix) + _END if b.endswith(suffix) else b]
            self.ranks[left, right] = (rank, self.ids[a + self.units[right]])
        self.pair_index = pd.Index([a << 32 | b for a, b in self.ranks])
        self.pair_ranks = np.array([r for r, _ in self.ranks.values()])
        self.merged = np.array([i for _, i in self.ranks.values()])
        self.letter_ids, self.last_letter_ids = np.zeros((2, 1 << 10), np.int64)
        for letter in _byte_letters().values():
            self.letter_ids[ord(letter)], self.last_letter_ids[ord(letter)] = self.ids[letter], self.ids[letter + _END]
        self.letters = {ord(chr(b)): c for b, c in _byte_letters().items()}
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        for unit, i in self.ids.items():
            self.automaton.add_word(unit[::-1], i)
        self.automaton.make_automaton()
        self.final = np.zeros(max(self.units) + 1, bool)
        self.final[[i for u, i in self.ids.items() if u.endswith(_END)]] = True
        self.apart: dict[int, bool] = {}
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.flat, self.offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def merge(self, symbols: list[int]) -> list[int]:
        """Merge neighbouring symbols, lowest rank first, until no merge applies."""
        symbols = list(symbols)
        while len(symbols) > 1:
            known = [self.ranks.get(p) for p in zip(symbols, symbols[1:], strict=False)]
            best = min((k for k in known if k), default=None)
            if best is None:
                break
            out, i = [], 0
            while i < len(symbols):
                if i < len(known) and known[i] == best:
                    out.append(best[1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def merge_all(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merge many words at once, each round applying every word's lowest-ranking merge."""
        points = np.frombuffer("".join(spelled).encode("utf-32-le"), np.uint32)
        last = np.flatnonzero(points == ord(_END)) - 1
        symbols = self.letter_ids[points]
        symbols[last] = self.last_letter_ids[points[last]]
        word = np.repeat(np.arange(len(spelled)), np.diff(last + 2, prepend=0))
        keep = points != ord(_END)
        symbols, word = symbols[keep], word[keep]
        done, done_word = [], []
        while len(symbols):
            codes = symbols[:-1] << 32 | symbols[1:]
            at = self.pair_index.get_indexer(codes)
            rank = np.where((at >= 0) & (word[:-1] == word[1:]), self.pair_ranks[at], _NO_MERGE)
            rank = np.append(rank, _NO_MERGE)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.append(starts, len(word))))
            ended = best == _NO_MERGE
            if ended.any():
                done.append(symbols[ended])
                done_word.append(word[ended])
            hit = np.flatnonzero((rank == best) & ~ended)
            if len(hit) > 1:  # in a run of overlapping pairs (a a a) the first, third, ... merge
                run = np.flatnonzero(np.diff(hit, prepend=-2) > 1)
                hit = hit[(np.arange(len(hit)) - np.repeat(run, np.diff(np.append(run, len(hit))))) % 2 == 0]
            symbols = symbols.copy()
            symbols[hit] = self.merged[rank[hit]]
            live = ~ended
            live[hit + 1] = False
            symbols, word = symbols[live], word[live]
        symbols, word = np.concatenate(done), np.concatenate(done_word)
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(spelled))

    def _stays_apart(self, code: int) -> bool:
        left, right = self.units[code >> 32], self.units[code & 0xFFFFFFFF]
        both = left + right
        letters = [self.ids[c] for c in both] if not both.endswith(_END) else [*(self.ids[c] for c in both[:-2]), self.ids[both[-2:]]]
        return self.merge(letters) == [code >> 32, code & 0xFFFFFFFF]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in one array, and the number of tokens of each word."""
        spelled = [w.encode().decode("latin-1").translate(self.letters) + _END for w in words]
        guess = np.array([i for _, i in self.automaton.iter_long("".join(spelled)[::-1])], np.int64)[::-1]
        ends = np.flatnonzero(self.final[guess])
        counts = np.diff(ends, prepend=-1)
        pairs = guess[:-1] << 32 | guess[1:]
        inside = ~self.final[guess[:-1]]
        codes, which = np.unique(pairs[inside], return_inverse=True)
        good = np.empty(len(codes), bool)
        for k, code in enumerate(codes.tolist()):
            known = self.apart.get(code)
            if known is None:
                if len(self.apart) > 2_000_000:
                    self.apart.clear()
                known = self.apart[code] = self._stays_apart(code)
            good[k] = known
        owner = np.repeat(np.arange(len(words)), counts)
        failed = np.unique(owner[:-1][inside][~good[which]])
        if len(failed):
            fixed, fixed_counts = self.merge_all([spelled[i] for i in failed])
            keep = np.ones(len(words), bool)
            keep[failed] = False
            new_counts = counts.copy()
            new_counts[failed] = fixed_counts
            out = np.empty(new_counts.sum(), np.int64)
            kept = np.repeat(keep, new_counts)
            out[kept] = guess[np.repeat(keep, counts)]
            out[~kept] = fixed
            guess, counts = out, new_counts
        return guess.astype(np.int32), counts

    def _chunks(self, text: str) -> list[str]:
        """The text in its normal form, cut at white space; tokens never span it."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        return _SPACES.split(text) if _SEPARATORS.search(text) else text.split()

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks not met before; special tokens are chunks that begin with a blank."""
        words, owner = [], []
        for i, chunk in enumerate(chunks):
            found = [chunk] if chunk[0] == " " else self.split.findall(chunk)
            words += found
            owner += [i] * len(found)
        distinct = {w: i for i, w in enumerate(dict.fromkeys(w for w in words if w[0] != " "))}
        ids, counts = self.encode_words(list(distinct)) if distinct else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        for w in {w for w in words if w[0] == " "}:
            distinct[w] = len(distinct)
            ids, counts = np.append(ids, np.int32(self.special[w[1:]])), np.append(counts, 1)
        at = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
        flat, ends = gather(ids, np.append(0, np.cumsum(counts)), at)
        sizes = np.bincount(np.array(owner, np.int64), weights=np.diff(ends), minlength=len(chunks)).astype(np.int64)
        self.index.update(zip(chunks, range(len(self.index), len(self.index) + len(chunks)), strict=True))
        self.offsets = np.append(self.offsets, self.offsets[-1] + np.cumsum(sizes))
        self.flat = np.append(self.flat, flat)

    def encode_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the bounds of each text in it."""
        chunks, bounds = [], [0]
        for text in texts:
            if self.special_split and "<|" in text:
                for k, piece in enumerate(self.special_split.split(text)):
                    chunks += [" " + piece] if k % 2 else self._chunks(piece)
            else:
                chunks += self._chunks(text)
            bounds.append(len(chunks))
        if len(self.index) > _KEPT_WORDS:
            self._forget()
        new = [c for c in dict.fromkeys(chunks) if c not in self.index]
        if new:
            self._learn(new)
        at = np.fromiter(map(self.index.__getitem__, chunks), np.int64, len(chunks))
        ids, ends = gather(self.flat, self.offsets, at)
        return ids, ends[np.array(bounds)]


def gather(values: np.ndarray, offsets: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the runs ``values[offsets[i]:offsets[i + 1]]`` for all ``i`` in ``at``; also their bounds."""
    lengths = offsets[at + 1] - offsets[at]
    ends = np.append(0, np.cumsum(lengths))
    return values[np.arange(ends[-1]) + np.repeat(offsets[at] - ends[:-1], lengths)], ends


@cache
def _encoder(content: str) -> WordEncoder:
    return WordEncoder("", content)


def _encode(batches, vocabulary):
    encoder = _encoder(vocabulary.value)
    for batch in batches:
        for part in slices(batch):
            ids, bounds = encoder.encode_texts(part.column("text").fill_null("").to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])


@cache
def _spellings(content: str) -> pa.Array:
    """The string of every token id; all that decoding needs of a vocabulary."""
    spec = json.loads(content)
    names = {**spec["model"]["vocab"], **{t["content"]: t["id"] for t in spec["added_tokens"]}}
    strings = [""] * (max(names.values()) + 1)
    for name, i in names.items():
        strings[i] = name
    return pa.array(strings)


def _decode(batches, vocabulary):
    strings = _spellings(vocabulary.value)
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            ids = part.column("ids")
            names = pa.ListArray.from_arrays(
                pa.array(np.append(0, np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())), pa.int32()),
                strings.take(ids.flatten()))
            yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(names, " ")], [*part.schema.names, "decoded"])


def _encode_and_decode(batches, vocabulary):
    return _decode(_encode(batches, vocabulary), vocabulary)


def vocabulary_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Path of a vocabulary file in ``folder``, by default the one named in ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _share(rows: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return rows.sparkSession.sparkContext.broadcast(f.read())


def encode_documents(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids array<int>`` for every row of ``documents (doc_id, text, ...)``.

    NULL and empty texts have no tokens; special tokens are recognised where a
    text spells them and are never added. Other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encode, vocabulary=_share(rows, path)), f"doc_id {kind}, ids array<int>")


def decode_tokens(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded (doc_id, ids)`` with ``decoded string``: the tokens' own spelling, joined by blanks."""
    rows = encoded.select("doc_id", "ids")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_decode, vocabulary=_share(rows, path)), f"doc_id {kind}, ids array<int>, decoded string")


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """``doc_id, ids, decoded``: ``decode_tokens`` of ``encode_documents``, in one Python worker per task."""
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encode_and_decode, vocabulary=_share(rows, path)),
                           f"doc_id {kind}, ids array<int>, decoded string")
