"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding of a piece of text has one last token for every prefix. For
a new prefix, an automaton lists the vocabulary entries that end there; the one
that can follow the last token of the prefix before it is the answer. Following
the last tokens back from the end gives the ids, which are the same as merging
pairs one by one.

Two tokens can stand next to each other when no merge across their border would
have come before the merges that completed them.

Texts are first cut into pieces as the vocabulary file says (special tokens,
then words with their leading space, numbers, signs and white space). Pieces
repeat, so each worker remembers a bounded number of them.

Defined results: a null text is an empty one and has no tokens; ids unknown to
the vocabulary are skipped in decoding; bytes that are no UTF-8 decode to the
replacement character.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
# How byte-level vocabularies cut text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Entries a worker remembers, of pieces and of token pairs.
REMEMBERED = 250_000
# Documents handed back to Spark at a time.
RETURNED_ROWS = 200
# Longer pieces are encoded anew each time.
LONGEST_REMEMBERED = 64

_LAST = 1 << 62


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level files.

    Bytes that are printable in Latin-1 stand for themselves; the others take
    the letters from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class _Remembered(dict):
    """Pieces and their ids; a missing piece is encoded, and kept if short."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self.encode(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = ids
        return ids


class BytePairVocabulary:
    """Tokens, merges and special tokens of one byte-level vocabulary file."""

    def __init__(self, content: str):
        data = json.loads(content)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        vocabulary = {t: i for t, i in data["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        self.bytes_of |= {i: t.encode() for t, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        # When a pair of ids merges, and the parts each merged token came from.
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(pairs):
            pair = vocabulary[a], vocabulary[b]
            self.rank.setdefault(pair, rank)
            parts.setdefault(vocabulary[a + b], (*pair, rank))
        self.parts = parts
        self.automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if i in parts or len(token) == 1:
                own = self.bytes_of[i]
                self.automaton.add_word(own.decode("latin-1"), (len(own), i))
        self.automaton.make_automaton()
        self.edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self.compatible: dict[int, bool] = {}
        self.pieces = _Remembered(self.encode_piece)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of ``token`` while it is being merged, from the
        single byte up, each with the rank of the merge that ends it."""
        if (token, side) not in self.edges:
            found, ends, at = [], _LAST, token
            while True:
                found.append((at, ends))
                if at not in self.parts:
                    break
                ends = self.parts[at][2]
                at = self.parts[at][side]
            self.edges[token, side] = found[::-1]
        return self.edges[token, side]

    def can_follow(self, first: int, second: int) -> bool:
        """Whether merging leaves the border between two tokens alone."""
        left, right = self._edge(first, 1), self._edge(second, 0)
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            across = self.rank.get((a, b), _LAST)
            # Of equal merges the leftmost comes first.
            if across < a_ends and across <= b_ends and across != _LAST:
                return False
            if a_ends == b_ends == _LAST:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode().decode("latin-1")
        tokens, lengths = [0] * len(data), [0] * len(data)
        known = self.compatible
        for end, (length, token) in self.automaton.iter(data):
            if lengths[end]:
                continue
            before = end - length
            if before >= 0:
                pair = tokens[before] << 32 | token
                fits = known.get(pair)
                if fits is None:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    fits = known[pair] = self.can_follow(tokens[before], token)
                if not fits:
                    continue
            tokens[end], lengths[end] = token, length
        ids, end = [], len(data) - 1
        while end >= 0:
            ids.append(tokens[end])
            end -= lengths[end]
        ids.reverse()
        return tuple(ids)

    def _encode_plain(self, text: str) -> Iterator[tuple[int, ...]]:
        return map(self.pieces.__getitem__, PIECES.findall(text))

    def encode(self, text: str) -> list[int]:
        if self.split_special is None or not any(s in text for s in self.special):
            return list(chain.from_iterable(self._encode_plain(text)))
        ids: list[int] = []
        for part in self.split_special.split(text):
            ids += [self.special[part]] if part in self.special else chain.from_iterable(self._encode_plain(part))
        return ids

    def decode(self, ids) -> str:
        return b"".join([self.bytes_of.get(i, b"") for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> BytePairVocabulary:
    return BytePairVocabulary(content)


def read_vocabulary(path: str | None = None) -> str:
    """The content of a vocabulary file; by default the 50k byte-level one in
    the folder that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def encode_documents(documents: DataFrame, content: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and the text ``decoded`` from them, by the
    vocabulary in ``content``."""
    shared = documents.sparkSession.sparkContext.broadcast(content)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(shared.value)
        for batch in batches:
            # Results go back in small parts, as ids take more room than text.
            for at in range(0, len(batch), RETURNED_ROWS):
                part = batch.slice(at, RETURNED_ROWS)
                ids = [vocabulary.encode(t.as_py() or "") for t in part.column("text")]
                decoded = [vocabulary.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())], ["doc_id", "token_ids", "decoded"]
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(work, "doc_id long, token_ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Counts and checksums of encoded documents, to compare runs and vocabularies."""
    ids: Column = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of every document, encoded and decoded."""
    return token_digests(encode_documents(read_table(spark, data_dir, "documents"), read_vocabulary()))
