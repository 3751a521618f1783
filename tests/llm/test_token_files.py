"""Token files give back the ids that the tokenizers library makes of every text."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanlens.llm import token_files
from loanlens.llm.token_files import END_ID, Block, Encoder, compress, read_token_files, token_file_report, write_token_files

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY_FILE)
# Texts made up to strain the cutting into words.
STRANGE = [
    None, "", " ", "  ", "   ", "a", " a", "  a", "   a", "a ", "a  ", "a   ", "a b", "a  b", "a   b", "a\n b", "a \nb", "a \n b", "a\n  b", "a \n\n b ",
    "\n", "\t \t", "don't  we'll 'tis", "x  y", "x   y", "x\u0085 y", "x\x1c y \x1f z", "<|endoftext|>", "a  <|endoftext|> b", "naïve 𝛼𝛽 \U0001f600 日本 語",
    "word " * 3000, "9" * 5000, "\u0000 ￿",
]


def expected(texts):
    return [e.ids for e in Tokenizer.from_file(VOCABULARY).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("known_words", [10, 400_000])
def test_encoder_matches_the_library(monkeypatch, known_words):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", known_words)
    encoder = Encoder(VOCABULARY)
    for _ in range(4):
        ids, counts = encoder.encode(pa.array(STRANGE, pa.string()))
        assert [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])] == expected(STRANGE)


@pytest.mark.parametrize("ids", [[], [7], [5] * 1001, [1, 2] * 500 + [2, 1, 1] * 300, np.random.default_rng(2).integers(0, 9, 20_000).tolist()])
def test_compression_round_trip_from_any_place(ids):
    rules, symbols = compress(np.array(ids, np.uint32), 10)
    block = Block(10, rules, token_files._rule_lengths(rules, 10), symbols)
    assert block.ids(0, len(ids)).tolist() == ids
    for start, end in np.random.default_rng(4).integers(0, len(ids) + 1, (50, 2)):
        assert block.ids(start, end).tolist() == ids[start:end]
    if len(ids) > 1000:
        assert len(symbols) < len(ids)


def test_files_of_several_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 10_000)
    rows = [(i * 7 % 31 - 3, t) for i, t in enumerate(STRANGE[:31])] + [(None, "no id"), (4, "same id"), (4, "same id")]
    files = write_token_files(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), VOCABULARY)
    assert files.select("shard").distinct().count() > 1
    got = read_token_files(files).orderBy("start").collect()
    ids = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert [r.start for r in got] == np.cumsum([0, *map(len, ids)])[:-1].tolist()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i))
    want = [(i, [*own, END_ID]) for (i, _), own in zip(rows, expected([t for _, t in rows]))]
    assert sorted(map(repr, zip([r.doc_id for r in got], ids))) == sorted(map(repr, want))


def test_no_documents(spark):
    assert read_token_files(write_token_files(spark.createDataFrame([], "doc_id long, text string"), VOCABULARY)).count() == 0


def test_report(spark, odd_dir):
    docs = sorted(spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect())
    start, want = 0, []
    for doc, own in zip(docs, expected([d.text for d in docs])):
        own = np.array([*own, END_ID], "<u4")
        want.append((doc.doc_id, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert sorted(map(tuple, token_file_report(spark, odd_dir).collect())) == want
