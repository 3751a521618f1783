"""Language identification: held-out accuracy and defined results."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from loanlens.llm import language_id

LETTERS = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ijklmnop"}


def made_up(language, seed, n_words=40):
    # Made-up languages with overlapping alphabets.
    r = random.Random(f"{language}{seed}")
    return " ".join("".join(r.choice(LETTERS[language]) for _ in range(r.randint(2, 7))) for _ in range(n_words))


def test_chances_add_up_for_every_context():
    model = language_id.train([(k, made_up(k, i)) for k in LETTERS for i in range(3)])
    n = len(model.alphabet) + 2
    for a in range(2, n):
        codes = np.array([(a << 2 * 20) | (3 << 20) | c for c in range(n)], np.int64)
        assert np.allclose(np.exp2(model._log_chances(codes)).sum(0), 1, atol=1e-4)


def test_odd_texts_are_defined():
    model = language_id.train([(k, made_up(k, i)) for k in LETTERS for i in range(30)])
    assert model.predict(None) == model.predict("") == model.predict("12 $% \n") == ("und", 0.0, None, True)
    assert model.predict("привет как дела сегодня")[3]
    long = model.predict(made_up("bb", 99, 100_000))
    assert long[0] == "bb" and long[1] > 0.99 and not long[3]
    assert language_id.train([]).predict("text") == ("und", 0.0, None, True)


def test_long_texts_are_scored_like_short_ones(monkeypatch):
    model = language_id.train([(k, made_up(k, i)) for k in LETTERS for i in range(30)])
    text = made_up("aa", 7, 500) + " one line" * 300
    whole, n = model.cross_entropy(text)
    monkeypatch.setattr(language_id, "PART", 50)
    in_parts, m = model.cross_entropy(text)
    assert n == m and np.allclose(whole, in_parts)


def test_report_learns_nothing_from_held_out_rows(spark, sf_small_dir):
    labelled = spark.read.parquet(os.path.join(sf_small_dir, "documents.parquet")).select("doc_id", "lang", "text")
    found = language_id.language_report(spark, sf_small_dir).join(labelled, "doc_id")
    held_out = found.where("held_out and lang is not null and text is not null")
    assert held_out.where("lang != lang_pred").count() <= 0.03 * held_out.count()


def test_keep_identified_keeps_columns_and_drops_the_rest(spark):
    rows = [(i, k, made_up(k, i), 1) for i, k in enumerate(list(LETTERS) * 20)] + [(None, "aa", None, 1), (998, None, "漢字仮名漢字仮名", 1), (999, "aa", "...", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score int")
    kept = language_id.keep_identified(docs)
    assert kept.columns == docs.columns and kept.count() == 60
    assert language_id.keep_identified(docs.where(F.lit(False))).count() == 0


def test_long_texts_are_sampled_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(language_id, "PIECE_CHARACTERS", 10)
    text = "".join(chr(ord("a") + i % 26) for i in range(995))
    rows = [(1, "xx", text), (2, "xx", ""), (3, "yy", "0123456789"), (4, "yy", "0123456789!"), (5, None, "none"), (6, "yy", None)]
    documents = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    pieces = [text[i : i + 10] for i in range(0, len(text), 10)]
    everything = sorted([("xx", p) for p in [*pieces, ""]] + [("yy", p) for p in ["0123456789", "0123456789", "!"]])
    assert language_id.training_sample(documents) == everything
    drawn = [p for own, p in language_id.training_sample(documents, 30) if own == "xx"]
    assert 10 < len(drawn) < 60 and set(drawn) <= {*pieces, ""}
