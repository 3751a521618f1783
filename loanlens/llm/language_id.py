"""Language identification by character-level Kneser-Ney models.

Each language gets an interpolated Kneser-Ney trigram model of its letters,
trained on a bounded sample of labelled documents. The models of all languages
share sorted arrays of n-gram codes with one row of probabilities per code, so a
whole text is scored by a few array look-ups. The language with the lowest cross
entropy per character wins.

The prediction is rejected when the text is further from the language than
guessing letters at random, and than any held-back labelled text was. Short texts
count as partly usual, as a few letters say little.

Letters are lower-cased; runs of anything else count as one space.

Defined results: texts that are null or without letters get ``und``, score 0,
and are rejected; repeated rows get the same prediction each; documents without a language are not learned from; without
any labelled document every text gets ``und``.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table

UNDETERMINED = "und"
# Pieces of labelled documents learned from, per language (on average, chosen by
# hash), and their characters at most. Most documents are a single piece.
TRAINING_PIECES = 1_000
PIECE_CHARACTERS = 20_000
# Of these, every so many-th is held back to calibrate rejection.
HELD_BACK = 5
DISCOUNT = 0.75
# Characters beyond the alphabet of the training texts share one code.
UNKNOWN = 1
SPACE = 0
# Usual letters added to every text before it is tested for rejection.
USUAL_LETTERS = 10
# Letters from which on the certainty of a prediction no longer grows.
SURE_LETTERS = 50
CODE_BITS = 20
# Trigrams counted at a time.
PART = 1 << 18


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def letters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased letters, with single spaces (0) between words and around."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_is_letter()[points], points, SPACE)
    points = np.concatenate([[SPACE], points, [SPACE]])
    return points[np.concatenate([[True], (points[1:] != SPACE) | (points[:-1] != SPACE)])]


@dataclass
class LetterModels:
    """Interpolated Kneser-Ney trigrams of several languages in sorted arrays."""

    languages: list[str]
    alphabet: np.ndarray
    codes: list[np.ndarray]
    chances: list[np.ndarray]
    backoffs: list[np.ndarray]
    usual: np.ndarray
    limits: np.ndarray

    def symbols(self, text: str | None) -> np.ndarray:
        """Letters as places in the alphabet (from 2), space as 0, others as 1."""
        points = letters(text)
        place = np.minimum(np.searchsorted(self.alphabet, points), len(self.alphabet) - 1)
        return np.where(points == SPACE, SPACE, np.where(self.alphabet[place] == points, place + 2, UNKNOWN))

    def _row(self, order: int, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        known = self.codes[order]
        at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
        return at, known[at] == codes

    def cross_entropy(self, text: str | None) -> tuple[np.ndarray, int]:
        """Bits per character under each language, and the number of characters.

        A repeated trigram counts with the root of its occurrences, so that a
        line repeated many times does not decide alone.
        """
        s = self.symbols(text).astype(np.int64)
        if len(s) < 3:
            return np.zeros(len(self.languages)), 0
        trigrams = (s[:-2] << 2 * CODE_BITS) | (s[1:-1] << CODE_BITS) | s[2:]
        # Counted and looked up in parts, which bounds the memory of very long texts.
        parts = [np.unique(trigrams[at : at + PART], return_counts=True) for at in range(0, len(trigrams), PART)]
        codes, place = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
        weights = np.sqrt(np.bincount(place, np.concatenate([n for _, n in parts])))
        total = sum(weights[at : at + PART] @ self._log_chances(codes[at : at + PART]) for at in range(0, len(codes), PART))
        return -total / weights.sum(), len(trigrams)

    def _log_chances(self, trigrams: np.ndarray) -> np.ndarray:
        """log2 chance of the last character given the two before; one column per language."""
        mask = (1 << CODE_BITS) - 1
        row, known = self._row(2, trigrams)
        chance = np.where(known[:, None], self.chances[2][row], 0.0)
        weight = np.ones_like(chance)
        context, known = self._row(1, trigrams >> CODE_BITS)
        weight = np.where(known[:, None], self.backoffs[1][context], 1.0)
        row, known = self._row(1, trigrams & ((1 << 2 * CODE_BITS) - 1))
        chance += weight * np.where(known[:, None], self.chances[1][row], 0.0)
        context, known = self._row(0, (trigrams >> CODE_BITS) & mask)
        weight = weight * np.where(known[:, None], self.backoffs[0][context], 1.0)
        row, known = self._row(0, trigrams & mask)
        single = np.where(known[:, None], self.chances[0][row], 0.0) + 1e-6
        return np.log2(chance + weight * single)

    def predict(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, score (0 to 1), bits per character, and whether it is rejected."""
        bits, n = self.cross_entropy(text)
        if not n or not len(self.languages):
            return UNDETERMINED, 0.0, None, True
        best = int(bits.argmin())
        weights = np.exp2((bits[best] - bits) * min(n, SURE_LETTERS))
        return self.languages[best], float(1 / weights.sum()), float(bits[best]), bool(self.tempered(best, bits[best], n) > self.limits[best])

    def tempered(self, language: int, bits: float, n: int) -> float:
        return (bits * n + self.usual[language] * USUAL_LETTERS) / (n + USUAL_LETTERS)


def train(texts: list[tuple[str, str]]) -> LetterModels:
    """Models of the languages in (language, text) pairs."""
    languages = sorted({language for language, _ in texts})
    # Added up text by text, which keeps the letters of all texts out of memory.
    counts = np.zeros(sys.maxunicode + 1, np.int64)
    for _, text in texts:
        points, found = np.unique(letters(text), return_counts=True)
        counts[points] += found
    counts[SPACE] = 0
    alphabet = np.flatnonzero(counts > 1)
    empty = np.zeros((1, len(languages)))
    model = LetterModels(
        languages, alphabet if len(alphabet) else np.array([ord("a")]), [np.array([-1])] * 3, [empty] * 3, [empty + 1] * 3,
        np.zeros(len(languages)), np.zeros(len(languages)),
    )
    learned = [x for k, x in enumerate(texts) if k % HELD_BACK or len(texts) < 10 * HELD_BACK]
    held_back = [x for k, x in enumerate(texts) if k % HELD_BACK == 0]
    per_language = [_kneser_ney([model.symbols(t).astype(np.int64) for own, t in learned if own == language]) for language in languages]
    for order in range(3):
        codes = np.unique(np.concatenate([p[order][0] for p in per_language] or [np.array([-1])]))
        chances, backoffs = np.zeros((len(codes), len(languages))), np.ones((len(codes), len(languages)))
        for k, found in enumerate(per_language):
            at = np.searchsorted(codes, found[order][0])
            chances[at, k], backoffs[at, k] = found[order][1], found[order][2]
        model.codes[order], model.chances[order], model.backoffs[order] = codes, chances, backoffs
    _calibrate(model, held_back)
    return model


def _kneser_ney(texts: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per order: codes, discounted chances, and the weight each leaves to the
    shorter context when it is a context itself."""
    windows = [(s[:-2] << 2 * CODE_BITS) | (s[1:-1] << CODE_BITS) | s[2:] for s in texts if len(s) > 2]
    trigrams, counts = np.unique(np.concatenate(windows or [np.zeros(0, np.int64)]), return_counts=True)
    levels: list = [None] * 3
    codes, amounts = trigrams, counts
    for order in (2, 1, 0):
        context, which = np.unique(codes >> CODE_BITS, return_inverse=True)
        total = np.bincount(which, amounts, len(context))
        discount = DISCOUNT if order else 0.0
        chance = (amounts - discount) / total[which]
        levels[order] = codes, chance
        if order:
            left = discount * np.bincount(which, minlength=len(context)) / total
            levels[order] += (context, left)
            # Shorter n-grams count the different characters seen before them.
            codes, amounts = np.unique(codes & ((1 << order * CODE_BITS) - 1), return_counts=True)
    found = []
    for order in range(3):
        own, chance = levels[order][:2]
        context, left = levels[order + 1][2:] if order < 2 else (own[:0], chance[:0])
        every = np.union1d(own, context)
        chances, backoffs = np.zeros(len(every)), np.ones(len(every))
        chances[np.searchsorted(every, own)] = chance
        backoffs[np.searchsorted(every, context)] = left
        found.append((every, chances, backoffs))
    return found


def _calibrate(model: LetterModels, held_back: list[tuple[str, str]]) -> None:
    for k, language in enumerate(model.languages):
        measured = [(bits[k], n) for bits, n in (model.cross_entropy(text) for own, text in held_back if own == language) if n]
        if measured:
            bits, n = np.array(measured).T
            model.usual[k] = np.average(bits, weights=n)
        model.limits[k] = max([np.log2(len(model.alphabet) + 2), *(model.tempered(k, bits, n) for bits, n in measured)])


def training_sample(labelled: DataFrame, per_language: int = TRAINING_PIECES) -> list[tuple[str, str]]:
    """(language, text) of about ``per_language`` pieces of each language's documents.

    Longer documents are cut into pieces that are drawn one by one, from any place in
    the text, so the sample is bounded however long the documents are.
    """
    known = labelled.where("lang is not null and text is not null").withColumn("__last", F.greatest(F.length("text") - 1, F.lit(0)))
    pieces = F.sum(F.floor(F.col("__last") / PIECE_CHARACTERS) + 1)
    share = known.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(per_language)) / pieces).alias("__share"))

    def drawn(begin: Column) -> Column:
        return F.pmod(F.xxhash64("doc_id", F.length("text") - begin), F.lit(1 << 30)) / (1 << 30) < F.col("__share")

    begins = F.filter(F.sequence(F.lit(0), F.col("__last"), F.lit(PIECE_CHARACTERS)), drawn)
    texts = F.transform(begins, lambda begin: F.substring("text", begin + 1, PIECE_CHARACTERS))
    rows = known.join(F.broadcast(share), "lang").select("lang", F.explode(texts).alias("text")).toLocalIterator()
    return sorted((r["lang"], r["text"]) for r in rows)


def with_language(documents: DataFrame, model: LetterModels) -> Column:
    """Struct of ``lang``, ``score``, ``bits`` and ``rejected`` of the column ``text``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits double, rejected boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([shared.value.predict(t) for t in batch], columns=["lang", "score", "bits", "rejected"])

    return predict(documents["text"])


def keep_identified(documents: DataFrame) -> DataFrame:
    """``documents`` whose language is recognized, by models of their own labels;
    all columns stay."""
    found = with_language(documents, train(training_sample(documents)))
    return documents.where(~found["rejected"])


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents, chosen by
    id, is never learned from, to measure accuracy on."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    found = with_language(documents, train(training_sample(documents.where(~held_out))))
    return documents.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", F.col("found.bits").alias("bits_per_letter"), "found.rejected"
    )
