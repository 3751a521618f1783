"""Token ids of a corpus in compressed files that can be read from any place.

The corpus is cut into shards of neighbouring documents, and a shard into blocks.
A block is compressed by Re-Pair: pairs of neighbouring symbols that occur often are
replaced by a new symbol each, again and again, and the rules are stored beside what is
left. Every rule's expansion length is stored too, so that a document's ids can be
decoded without those before it.

Files are a Parquet table with one row per block:

* ``shard``, ``block``: their order is that of the documents;
* ``first_rule``: symbols from here on stand for rules, smaller ones for token ids;
* ``rules``: pairs of 32-bit symbols; ``lengths``: ids that each rule stands for (32 bit);
* ``symbols``: the compressed ids, with ``symbol_bytes`` bytes each;
* ``doc_ids``, ``starts``: documents of the block, and where each one begins in it;
* ``n_ids``: ids of the block in all.

All numbers are little-endian. ``END_ID`` follows the ids of every document.

Defined results: a null text is an empty one, which has only the end id; documents
stand in ascending order of their id, those without one first, and those that share
one in an order given by their texts.
"""

from __future__ import annotations

import ctypes
import os
import re
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loanlens.llm.bpe import byte_letters
from loanlens.llm.common import read_table
from loanlens.operators.dimensions import materialize_bounded
from loanlens.sources.store import TableStore

VOCABULARY_FILE = "byte_bpe_50k.json"
END_ID = 0
# Text of a shard, ids of a block, and text encoded at a time.
SHARD_BYTES = 64 << 20
BLOCK_IDS = 1 << 20
PIECE_BYTES = 6 << 20
# Blocks in a row group of a file, which readers hold as a whole.
ROW_GROUP_BLOCKS = 4
# A pair becomes a rule if at least one of so many pairs of the block is this one.
PAIRS_PER_RULE = 4096
# Rules are nested this deep at most, which bounds the work for reading a single id.
LEVELS = 8
# Words that a worker remembers, at most about.
KNOWN_WORDS = 300_000

FORMAT = (
    "shard int, block int, first_rule int, n_ids long, rules binary, lengths binary, symbols binary, symbol_bytes int, "
    "doc_ids array<long>, starts array<long>"
)
# New words encoded as one text.
JOINED_WORDS = 10_000
# The letter that stands for a blank in the vocabulary.
BLANK = {byte: letter for letter, byte in byte_letters().items()}[ord(" ")]
WHITE = r"\p{Z}\x09-\x0D\x1C-\x1F\x{85}"


class Encoder:
    """Ids of texts under a byte-level vocabulary of the tokenizers library.

    Such a vocabulary never joins characters across a single blank between two words,
    so each distinct word, with the blank before it, is encoded only once. Texts with
    longer runs of white space or special tokens are encoded as a whole.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = "|".join([f"[{WHITE}] [{WHITE}]", rf"[{WHITE}] \z", *special])
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(BLANK)]] = True
        # Place of every known word, its ids, and how many pieces of text used it lately.
        self.places: dict[str, int] = {}
        self.ids, self.lengths, self.uses = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Drop words not used again, and the least used ones if many are left."""
        most = np.sort(np.argsort(-self.uses, kind="stable")[: KNOWN_WORDS // 2])
        kept = most[self.uses[most] > 1]
        words = list(self.places)
        self.places = {words[i]: place for place, i in enumerate(kept.tolist())}
        self.ids = _gather(self.ids, (np.cumsum(self.lengths) - self.lengths)[kept], self.lengths[kept])
        self.lengths, self.uses = self.lengths[kept], np.ones(len(kept), np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words whose only white space is a blank before them. They are encoded
        many at a time, as a token that begins with a blank begins the next word."""
        ids, _ = self._encode(["".join(words[i : i + JOINED_WORDS]) for i in range(0, len(words), JOINED_WORDS)])
        return ids, np.diff(np.flatnonzero(self.begins_word[ids]), append=len(ids))

    def _places(self, pieces: pa.Array) -> np.ndarray:
        """Where the ids of each piece are; new pieces are encoded and remembered."""
        pieces = pieces.dictionary_encode()
        names = pieces.dictionary.to_pylist()
        places = np.fromiter(map(self.places.get, names, repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(places < 0)
        if len(new):
            texts = pieces.dictionary.take(pa.array(new))
            joined = pc.match_substring_regex(texts, rf"\A [^{WHITE}]+\z").to_numpy(zero_copy_only=False)
            new = np.concatenate([new[joined], new[~joined]])
            n_joined = int(joined.sum())
            ids, lengths = self._encode_words([names[i] for i in new[:n_joined].tolist()])
            other_ids, other_lengths = self._encode([names[i] for i in new[n_joined:].tolist()])
            places[new] = np.arange(len(self.places), len(self.places) + len(new))
            self.places.update(zip([names[i] for i in new.tolist()], places[new].tolist()))
            self.ids, self.lengths = np.concatenate([self.ids, ids, other_ids]), np.concatenate([self.lengths, lengths, other_lengths])
            self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])
        self.uses[places] += 1
        return places[pieces.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts``, and how many each text has."""
        if len(self.places) > KNOWN_WORDS:
            self._forget()
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        parts = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        words = parts.flatten().dictionary_encode()
        first = np.asarray(parts.offsets)[:-1] - parts.offsets[0].as_py()
        # Every distinct word with a blank before it, then the first word of each text.
        distinct = pa.concat_arrays([pc.binary_join_element_wise(" ", words.dictionary, ""), words.take(pa.array(first)).dictionary_decode()])
        letters, signs = map(self._places, _split_signs(distinct))
        both = np.column_stack([letters, signs]).ravel()
        word_ids = _gather(self.ids, (np.cumsum(self.lengths) - self.lengths)[both], self.lengths[both])
        word_lengths = self.lengths[letters] + self.lengths[signs]
        at = words.indices.to_numpy().copy()
        at[first] = len(words.dictionary) + np.arange(len(first))
        lengths = word_lengths[at]
        ids = _gather(word_ids, (np.cumsum(word_lengths) - word_lengths)[at], lengths)
        counts = np.add.reduceat(lengths, first) if len(first) else np.zeros(0, np.int64)
        if whole.any():
            own, n = self._encode(texts.filter(pa.array(whole)).to_pylist())
            counts[whole] = n
            from_own = np.repeat(whole, counts)
            both = np.empty(len(from_own), np.uint32)
            both[from_own], both[~from_own] = own, ids
            ids = both
        return ids, counts


def _split_signs(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Letters and the signs after them, which are encoded one by one; other words stay whole."""
    short = pc.utf8_rtrim(words, string.punctuation)
    letters = pc.if_else(pc.utf8_is_alpha(pc.utf8_ltrim(short, " ")), short, words)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    rest = np.diff(offsets) - pc.binary_length(letters).to_numpy()
    signs = _gather(np.frombuffer(words.buffers()[2] or b"", np.uint8), offsets[1:] - rest, rest)
    ends = np.concatenate([[0], np.cumsum(rest)]).astype(np.int32)
    return letters, pa.StringArray.from_buffers(len(words), pa.py_buffer(ends), pa.py_buffer(signs))


@lru_cache(maxsize=1)
def encoder(file: str) -> Encoder:
    """The encoder of a vocabulary file, kept by a worker from task to task.

    Spark gives every core a task, so the library's own threads would only take memory.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(file)


def _release_memory() -> None:
    """Give back what a block or task no longer uses, as its worker lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def _gather(values: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``values`` with these begins and lengths, one after another."""
    at = np.repeat(begins - np.cumsum(lengths) + lengths, lengths)
    at += np.arange(len(at))
    return values[at]


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols) and the symbols left when they are applied to ``ids``."""
    symbols, rules, known = ids.astype(np.int32), [np.zeros((0, 2), np.int32)], first_rule
    for _ in range(LEVELS):
        least = max(len(symbols) // PAIRS_PER_RULE, 2)
        often = np.bincount(symbols, minlength=known) >= least
        size = int(often.sum())
        if not size:
            break
        # Only symbols that occur often can form a pair that does; the rest is place 0.
        place = np.where(often, np.cumsum(often), 0).astype(np.int32)
        own = place[symbols]
        pairs = own[:-1] * np.int64(size + 1) + own[1:]
        counts = np.bincount(pairs, minlength=(size + 1) ** 2)
        counts[: size + 1] = 0
        counts[:: size + 1] = 0
        chosen = np.flatnonzero(counts >= least)
        if not len(chosen):
            break
        new = np.zeros(len(counts), np.int32)
        new[chosen] = np.arange(known, known + len(chosen))
        found = new[pairs]
        at = np.flatnonzero(found)
        # Where pairs overlap, every other one is replaced, from the left.
        run = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
        at = at[(at - run) % 2 == 0]
        symbols[at] = found[at]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        names = np.flatnonzero(often)
        rules.append(np.column_stack([names[chosen // (size + 1) - 1], names[chosen % (size + 1) - 1]]))
        known += len(chosen)
    return np.concatenate(rules), symbols


@dataclass
class Block:
    """A block of compressed ids, readable from any place."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def read(cls, row: dict) -> Block:
        return cls(
            row["first_rule"],
            np.frombuffer(row["rules"], "<u4").reshape(-1, 2),
            np.frombuffer(row["lengths"], "<u4"),
            np.frombuffer(row["symbols"], f"<u{row['symbol_bytes']}"),
        )

    def __post_init__(self) -> None:
        # What every rule stands for; rules only use earlier ones.
        spelled: list[np.ndarray] = []

        def ids(symbol: int) -> np.ndarray:
            return spelled[symbol - self.first_rule] if symbol >= self.first_rule else np.array([symbol], np.uint32)

        for left, right in self.rules.tolist():
            spelled.append(np.concatenate([ids(left), ids(right)]))
        self.values = np.concatenate([np.arange(self.first_rule, dtype=np.uint32), *spelled])
        self.length_of = np.concatenate([np.ones(self.first_rule, np.int64), self.lengths.astype(np.int64)])
        self.begin_of = np.cumsum(self.length_of) - self.length_of
        self.ends = np.cumsum(self.length_of[self.symbols])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``; only their symbols are decoded."""
        if start >= end:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, end - 1], "right")
        part = self.symbols[first : last + 1]
        skipped = start - (int(self.ends[first - 1]) if first else 0)
        return _gather(self.values, self.begin_of[part], self.length_of[part])[skipped : skipped + end - start]


def _rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(lengths[s - first_rule] if s >= first_rule else 1 for s in pair))
    return np.array(lengths, "<u4")


def write_token_files(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encode ``documents`` (``doc_id``, ``text``) and write them; returns the written table.

    ``vocabulary`` is a file that every executor can read. The texts are shuffled once;
    a task encodes and compresses its shard block by block.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    order = [F.col("doc_id"), F.xxhash64("text")]
    texts = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange(size // SHARD_BYTES + 1, *order).sortWithinPartitions(*order)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary)
        first_rule = words.tokenizer.get_vocab_size(with_added_tokens=True)
        shard = TaskContext.get().partitionId()
        blocks = 0
        held: list[tuple[list, np.ndarray, np.ndarray]] = []

        def block() -> pa.RecordBatch:
            nonlocal blocks, held
            ids = np.concatenate([h[1] for h in held])
            counts = np.concatenate([h[2] for h in held])
            rules, symbols = compress(ids, first_rule)
            width = 2 if first_rule + len(rules) <= 1 << 16 else 4
            row = {
                "shard": shard,
                "block": blocks,
                "first_rule": first_rule,
                "n_ids": len(ids),
                "rules": rules.astype("<u4").tobytes(),
                "lengths": _rule_lengths(rules, first_rule).tobytes(),
                "symbols": symbols.astype(f"<u{width}").tobytes(),
                "symbol_bytes": width,
                "doc_ids": [i for h in held for i in h[0]],
                "starts": np.cumsum(counts) - counts,
            }
            held, blocks = [], blocks + 1
            _release_memory()
            return pa.RecordBatch.from_pylist([row], schema=ARROW_FORMAT)

        for batch in batches:
            for piece in _pieces(batch):
                ids, counts = words.encode(piece.column("text"))
                held.append((piece.column("doc_id").to_pylist(), np.insert(ids, np.cumsum(counts), END_ID), counts + 1))
                if sum(len(h[1]) for h in held) >= BLOCK_IDS:
                    yield block()
        if held:
            yield block()

    path = TableStore(documents.sparkSession).location("token_files")
    texts.mapInArrow(work, FORMAT).write.option("parquet.block.row.count.limit", ROW_GROUP_BLOCKS).parquet(path)
    return documents.sparkSession.read.schema(FORMAT).parquet(path)


ARROW_FORMAT = pa.schema(
    [
        ("shard", pa.int32()),
        ("block", pa.int32()),
        ("first_rule", pa.int32()),
        ("n_ids", pa.int64()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("symbols", pa.binary()),
        ("symbol_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("starts", pa.list_(pa.int64())),
    ]
)


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of ``batch`` with a bounded amount of text, or a single longer one."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(sizes) - sizes) // PIECE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def read_token_files(files: DataFrame) -> DataFrame:
    """Per document of the written table: ``doc_id``, ``start`` (ids of all documents
    before it) and its ``ids`` as little-endian 32-bit numbers."""
    return _from_files(files, "ids binary", [pa.field("ids", pa.binary())], lambda ids: (ids.tobytes(),))


def _from_files(files: DataFrame, columns: str, fields: list[pa.Field], measure) -> DataFrame:
    """``doc_id``, ``start`` and what ``measure`` makes of each document's ids."""
    shards = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    blocks = files.select("shard", "block", "n_ids").withColumn(
        "in_shard", F.coalesce(F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    places = blocks.join(shards, "shard").select("shard", "block", (F.col("before") + F.col("in_shard")).alias("before"))
    # Few rows: the files themselves should not be shuffled.
    places = materialize_bounded(places, "token_file_places")
    schema = pa.schema([pa.field("doc_id", pa.int64()), pa.field("start", pa.int64()), *fields])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Reading needs no words, which would only take up memory.
        encoder.cache_clear()
        _release_memory()
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = Block.read(row).ids(0, row["n_ids"]).astype("<u4")
                starts = row["starts"]
                found = [measure(ids[a:b]) for a, b in zip(starts, [*starts[1:], row["n_ids"]])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(np.array(starts) + row["before"]), *(pa.array(c, f.type) for c, f in zip(zip(*found), fields))], schema=schema
                )

    return files.join(places, ["shard", "block"]).mapInArrow(work, f"doc_id long, start long, {columns}")


def token_file_report(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write all documents as token files, read these back, and tell for each document
    where it starts, how many ids it has and their checksum."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    files = write_token_files(read_table(spark, data_dir, "documents"), vocabulary)
    fields = [pa.field("n_tokens", pa.int64()), pa.field("ids_crc32", pa.int64())]
    return _from_files(files, "n_tokens long, ids_crc32 long", fields, lambda ids: (len(ids), zlib.crc32(ids)))
