"""Quality filter: perplexity under a Kneser-Ney model of trusted text.

An interpolated bigram model with modified Kneser-Ney discounts is trained on the
documents that people marked as good, except for those that set the limits. Its counts
grow with them and stay tables. Workers look up frequent words and pairs, whose number
is bounded, in an array; what else a text has in common with trusted ones is joined
with the counts, in parts, so that only one part is on disk at a time. Every document gets its perplexity per word; upper and lower case,
signs and brackets stay part of the words, as these tell clean prose from debris.

What is usual differs by language, so limits are quantiles over the trusted
documents of each language that the model was not trained on. A document beyond
its language's perplexity limit reads unlike trusted text. A word repeated over
and over is as likely as any single word, so the share of words that equal the
one before has a limit of its own.

Defined results: texts without words have no perplexity and are not kept;
documents without language, or in one without trusted documents, are held to the
limits over all languages; without any trusted document everything is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.class_lm import MarkedWords
from loanlens.llm.common import read_table
from loanlens.llm.counting import SortedTable
from loanlens.llm.hashing import CASED, word_hashes
from loanlens.sources.store import TableStore, shuffles_removed

# Trusted documents that are learned from, chosen by hash; the rest set the limits.
LEARNED_SHARE = 0.7
QUANTILE = 0.995
# Repetition that is never held against a text.
HARMLESS_REPETITION = 0.1

START = np.uint64(0x57A27)
# Low bits of a pair's key that come from the second word's high ones.
_TURN = 23
# What workers look up without a join: the most frequent words and pairs, at most.
FREQUENT_FACTS = 1_000_000
# Words whose figures are joined with pairs by broadcast, at most; the others' are shuffled.
FREQUENT_WORDS = 250_000
# Ids of trusted documents that are broadcast, at most; more are joined by a shuffle.
BROADCAST_IDS = 10_000_000
# Rare words and pairs are joined in this many parts, as a power of two, by the high bits of their keys.
PART_BITS = 2
# Tasks that mark keys. Each hands on a whole table of marks, however few keys it has.
MARKING_TASKS = 4
# Documents measured at a time.
MEASURED_ROWS = 200


def words_with_start(text: str | None) -> np.ndarray:
    return np.concatenate([[START], word_hashes(text, CASED)])


def fact_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """What the model knows of each pair: its first word, its second, and both."""
    turned = (second << np.uint64(_TURN)) | (second >> np.uint64(64 - _TURN))
    return np.concatenate([~first, second, first ^ turned])


def _pair_key() -> Column:
    """The key of a pair in a table, as in ``fact_keys``."""
    return F.col("first").bitwiseXOR(F.shiftleft("second", _TURN).bitwiseOR(F.shiftrightunsigned("second", 64 - _TURN)))


class FrequentFacts(SortedTable):
    """Gains by key; a key's high bits, which are evenly spread, tell where to look."""

    def __init__(self, keys: np.ndarray, gains: np.ndarray):
        super().__init__(keys, gains)
        bits = max(len(keys).bit_length(), 1)
        self.shift = np.uint64(64 - bits)
        self.begins = np.searchsorted(self.keys, np.arange(1 << bits, dtype=np.uint64) << self.shift).astype(np.int32)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return super().find(keys)
        last = len(self.keys) - 1
        at = np.minimum(self.begins[(keys >> self.shift).astype(np.int64)], last)
        found = self.keys[at]
        behind = np.flatnonzero((found < keys) & (at < last))
        while len(behind):
            at[behind] += 1
            found[behind] = self.keys[at[behind]]
            behind = behind[(found[behind] < keys[behind]) & (at[behind] < last)]
        return at, found == keys


@dataclass
class BigramModel:
    """The log chance of a word after another is that of an unseen word, plus the
    gains of all that is known about the pair."""

    frequent: FrequentFacts
    others: DataFrame  # ``key``, ``n`` and ``gain`` of all other facts
    other_keys: DataFrame  # ``key`` and ``n`` of these, which take no join
    unseen: float


def discounts(counts: DataFrame, n: str) -> list[float]:
    """Modified Kneser-Ney discounts for counts of one, two, and three or more."""
    row = counts.agg(*[F.count_if(F.col(n) == k) for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (float(x) for x in row)
    if not (n1 and n2 and n3):
        return [0.5, 0.75, 1.0]
    y = n1 / (n1 + 2 * n2)
    return [min(max(d, 0.1), k) for d, k in ((1 - 2 * y * n2 / n1, 1), (2 - 3 * y * n3 / n2, 2), (3 - 4 * y * n4 / n3, 3))]


def _discount(n: Column, values: list[float]) -> Column:
    return F.when(n == 1, values[0]).when(n == 2, values[1]).otherwise(values[2])


def _least_count(counts: DataFrame, n: str, most: int) -> int:
    """The smallest count, from 2 on, that at most ``most`` rows reach."""
    # Steps grow with the count, so that there are few of them.
    step = F.when(F.col(n) < 1024, F.col(n)).otherwise(F.pow(F.lit(2.0), F.floor(F.log2(n))).cast("long"))
    least, kept = 1 << 62, 0
    for value, rows in sorted(counts.where(F.col(n) > 1).groupBy(step.alias("step")).count().collect(), reverse=True):
        kept += rows
        if kept > most:
            break
        least = value
    return least


def _with_figures(pairs: DataFrame, words: DataFrame, column: str) -> DataFrame:
    """``pairs`` joined with the figures of one of their words. Frequent words,
    which would crowd a task, are broadcast; only pairs of the others are shuffled."""
    least = _least_count(words, "n_pairs", FREQUENT_WORDS)
    frequent = F.broadcast(words.where(F.col("n_pairs") >= least).drop("n_pairs", "n_word"))
    others = words.where(F.col("n_pairs") < least).drop("n_pairs", "n_word")
    rest = pairs.join(F.broadcast(frequent.select(column)), column, "left_anti")
    return pairs.join(frequent, column).unionByName(rest.join(others, column))


def train(texts: DataFrame) -> BigramModel:
    """The model of all texts in the column ``text``."""
    store = TableStore(texts.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                words = words_with_start(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words[:-1]), pa.array(words[1:])], ["first", "second"])

    seen = texts.select("text").mapInArrow(work, "first long, second long")
    counts = seen.groupBy("first", "second").agg(F.count("*").alias("n"))
    # In order, a first word takes room only once.
    pairs = texts.sparkSession.read.schema(counts.schema).parquet(store.save(counts, "trusted_pairs", cluster_by=["first"]))
    d = discounts(pairs, "n")
    spare = F.sum(_discount(F.col("n"), d))
    contexts = pairs.groupBy("first").agg(F.count("*").alias("n_pairs"), F.sum("n").alias("n_word"), spare.alias("spare"))
    contexts = store.write(contexts, "trusted_contexts")

    preceded = store.write(pairs.groupBy("second").agg(F.count("*").alias("n_pairs"), F.sum("n").alias("n_word")), "trusted_words")
    e = discounts(preceded, "n_pairs")
    total, left_over, distinct = preceded.agg(F.sum("n_pairs"), F.sum(_discount(F.col("n_pairs"), e)), F.count("*")).first()
    unseen = (left_over / total if total else 1.0) / ((distinct or 0) + 1)
    single = (F.col("n_pairs") - _discount(F.col("n_pairs"), e)) / F.lit(float(total or 1)) + unseen
    preceded = preceded.withColumn("single", single)

    def facts(wanted: Column) -> DataFrame:
        """``key``, ``n`` and ``gain`` of words and pairs with a ``wanted`` count ``n``."""
        chosen = _with_figures(_with_figures(pairs.where(wanted), contexts, "first"), preceded, "second")
        more = F.log1p((F.col("n") - _discount(F.col("n"), d)) / (F.col("spare") * F.col("single")))
        before = contexts.select(F.bitwise_not("first").alias("key"), F.col("n_word").alias("n"), F.log(F.col("spare") / F.col("n_word")).alias("gain"))
        after = preceded.select(F.col("second").alias("key"), F.col("n_word").alias("n"), F.log(F.col("single") / unseen).alias("gain"))
        found = chosen.select(_pair_key().alias("key"), "n", more.alias("gain")).unionByName(before.where(wanted)).unionByName(after.where(wanted))
        return found.withColumn("gain", F.col("gain").cast("float"))

    words = contexts.select(F.bitwise_not("first").alias("key"), F.col("n_word").alias("n")).unionByName(preceded.select(F.col("second").alias("key"), F.col("n_word").alias("n")))
    keys = pairs.select(_pair_key().alias("key"), "n").unionByName(words)
    least = _least_count(keys, "n", FREQUENT_FACTS)
    frequent = facts(F.col("n") >= least).select("key", "gain").toArrow()
    return BigramModel(
        FrequentFacts(frequent.column("key").to_numpy().view(np.uint64), frequent.column("gain").to_numpy()),
        facts(F.col("n") < least),
        keys.where(F.col("n") < least),
        unseen,
    )


def _word_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """A few documents at a time, with the first and second words of all their pairs
    and the place of the document that each pair is from."""
    for batch in batches:
        for start in range(0, len(batch), MEASURED_ROWS):
            part = batch.slice(start, MEASURED_ROWS)
            texts = [words_with_start(t.as_py()) for t in part.column("text")]
            place = np.repeat(np.arange(len(part)), [len(t) - 1 for t in texts])
            yield part, np.concatenate([t[:-1] for t in texts]), np.concatenate([t[1:] for t in texts]), place


def _rare_gains(documents: DataFrame, model: BigramModel, part: int) -> DataFrame:
    """``row`` and ``more``, the gains of a part of the facts that workers do not look up."""

    def in_part(facts: DataFrame) -> DataFrame:
        return facts.where(F.shiftrightunsigned("key", 64 - PART_BITS) == part)

    # Inverted keys mark what occurs more than once.
    marks = F.when(F.col("n") > 1, F.array("key", F.bitwise_not("key"))).otherwise(F.array("key"))
    keys = in_part(model.other_keys).coalesce(MARKING_TASKS).select(F.explode(marks).alias("key"))
    shared = documents.sparkSession.sparkContext.broadcast(MarkedWords(keys))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, first, second, place in _word_pairs(batches):
            keys = fact_keys(first, second)
            wanted = np.flatnonzero(keys >> np.uint64(64 - PART_BITS) == part)
            keys, place = keys[wanted], np.tile(place, 3)[wanted]
            learned = rows.column("learned").to_numpy(zero_copy_only=False)[place]
            held = shared.value.hold(np.where(learned, ~keys, keys))
            row = rows.column("row").to_numpy()[place[held]]
            yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(learned[held]), pa.array(keys[held].view(np.int64))], ["row", "learned", "key"])

    asked = documents.select("row", "learned", "text").mapInArrow(work, "row long, learned boolean, key long")
    known = asked.join(in_part(model.others), "key").where(~F.col("learned") | (F.col("n") > 1))
    gains = TableStore(documents.sparkSession).write(known.groupBy("row").agg(F.sum("gain").alias("more")), "rare_gains")
    shared.destroy()
    return gains


def perplexities(documents: DataFrame, model: BigramModel) -> DataFrame:
    """``doc_id``, ``lang``, ``learned``, ``n_words``, ``perplexity`` per word, and
    ``repetition``, the share of words equal to the one before, of every row.

    ``learned`` tells which rows the model was trained on. What trusted texts have only
    once is new to the one that it comes from.
    """
    # Rows with the same id and text share a number, and so the sum of their gains.
    documents = documents.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "learned", "text").withColumn("row", F.xxhash64("doc_id", "text"))
    shared = documents.sparkSession.sparkContext.broadcast(model.frequent)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = shared.value
        for rows, first, second, place in _word_pairs(batches):
            n, repeated = np.bincount(place, minlength=len(rows)), np.bincount(place[first == second], minlength=len(rows))
            at, known = frequent.find(fact_keys(first, second))
            gain = np.bincount(np.tile(place, 3)[known], frequent.values[0][at[known]], len(rows)).astype(np.float64)
            kept = ["doc_id", "lang", "learned", "row"]
            yield pa.RecordBatch.from_arrays(
                [*[rows.column(c) for c in kept], pa.array(n), pa.array(repeated), pa.array(gain)], [*kept, "n_words", "repeated", "known_gain"]
            )

    measured = documents.mapInArrow(work, "doc_id long, lang string, learned boolean, row long, n_words long, repeated long, known_gain double")
    parts = [_rare_gains(documents, model, part) for part in range(1 << PART_BITS)]
    more = reduce(DataFrame.unionByName, parts).groupBy("row").agg(F.sum("more").alias("more"))
    copies = F.count("*").over(Window.partitionBy("row"))
    gain = (F.col("known_gain") + F.coalesce("more", F.lit(0.0)) / F.col("copies")) / F.col("n_words")
    has_words = F.col("n_words") > 0
    return measured.withColumn("copies", copies).join(more, "row", "left").select(
        "doc_id",
        "lang",
        "learned",
        "n_words",
        F.when(has_words, F.exp(-gain) / model.unseen).alias("perplexity"),
        F.when(has_words, F.col("repeated") / F.col("n_words")).alias("repetition"),
    )


def is_learned() -> Column:
    """Whether a trusted document is learned from, by its ``doc_id``."""
    return (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)) < LEARNED_SHARE


def judge_quality(documents: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``lang``, ``n_words``,
    ``perplexity``, ``repetition``, the limits of both, and ``kept``.

    ``trusted_ids`` (``doc_id``) names the documents marked as good.
    """
    store = TableStore(documents.sparkSession)
    trusted = trusted_ids.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    with shuffles_removed(documents.sparkSession):
        trusted = store.write(trusted.withColumn("learned", is_learned()), "trusted_ids")
        ids = F.broadcast(trusted) if trusted.count() <= BROADCAST_IDS else trusted
        model = train(documents.join(ids.where("learned"), "doc_id", "left_semi"))
        marked = documents.select("doc_id", "lang", "text").join(ids, "doc_id", "left")
        scored = store.write(perplexities(marked.withColumn("learned", F.coalesce("learned", F.lit(False))), model), "perplexities")

    usual = scored.where("perplexity is not null").join(trusted.where("not learned"), "doc_id", "left_semi")
    quantiles = F.struct(*[F.percentile_approx(c, QUANTILE, 100_000).alias(c) for c in ("perplexity", "repetition")])
    limits = store.write(usual.where("lang is not null").groupBy("lang").agg(quantiles.alias("own")), "perplexity_limits")
    everywhere = usual.agg(quantiles.alias("overall"))
    most = {c: F.coalesce(f"own.{c}", f"overall.{c}") for c in ("perplexity", "repetition")}
    return (
        scored.join(limits, "lang", "left")
        .join(F.broadcast(everywhere))
        .select(
            "doc_id",
            "lang",
            "n_words",
            "perplexity",
            "repetition",
            most["perplexity"].alias("perplexity_limit"),
            F.greatest(most["repetition"], F.lit(HARMLESS_REPETITION)).alias("repetition_limit"),
        )
        .withColumn(
            "kept",
            (F.col("n_words") > 0)
            & F.coalesce(F.col("perplexity") <= F.col("perplexity_limit"), F.lit(True))
            & (F.col("perplexity_limit").isNull() | (F.col("repetition") <= F.col("repetition_limit"))),
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document, and whether it reads like trusted text."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    return judge_quality(read_table(spark, data_dir, "documents"), good)
