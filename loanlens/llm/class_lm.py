"""Class-based bigram language model with exchange clustering.

The chance of a word is the chance of its class after the previous word's class,
times the chance of the word within its class. The most frequent words, the core,
are put into classes by the exchange algorithm: each word moves to the class that
makes the training text likeliest, until few moves are left. Every further word
that occurs ``LEAST_COUNT`` times or more then joins the class that makes the
text around it likeliest. Only words rarer than that form one class of their own,
whose members give up some probability to words never seen.

Counts cover the whole training part of the corpus and grow with it. Workers look
up frequent words, whose number is bounded, in an array; the few other words of
each text are joined with the full table of words and their classes. A bit table of
fixed size tells which of these may have joined a class, so that the many words that
occur once or twice take no part in finding classes.

Tokens are the words of a text (A-Z as a-z) and one end mark.

Defined results: a null text is an empty one and has only the end mark; rows
without doc_id are held out; without training documents every word is unseen.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.llm.counting import SortedTable, count_keys
from loanlens.llm.hashing import word_hashes
from loanlens.sources.store import TableStore

END = np.uint64(0x5EED0FE7D)
# Words looked up on the workers, at most.
FREQUENT_WORDS = 500_000
# Core words that exchange clustering assigns, and the classes it fills.
CLUSTERED_WORDS = 1_000
CLASSES = 40
# Occurrences from which on any further word joins one of these classes.
LEAST_COUNT = 5
# Bits, as a power of two, of the table of further words that may join a class.
MARK_BITS = 27
# Low bits of a word's hash that make room for a class beside the word, on either side.
SIDE_BITS = 7
EXCHANGE_ROUNDS = 5
# Weight of the overall class frequencies in a class's followers.
FOLLOWER_WEIGHT = 5.0
ADDED = 0.1


def tokens(text: str | None) -> np.ndarray:
    return np.append(word_hashes(text), END)


def exchange_clusters(pairs: np.ndarray, n_words: int, classes: int, rounds: int = EXCHANGE_ROUNDS) -> np.ndarray:
    """A class for each symbol of a pair count matrix.

    The first ``n_words`` symbols, most frequent first, share ``classes``; each
    further symbol has a class of its own.
    """
    pairs = pairs.astype(np.float64)
    n = len(pairs)
    own = np.concatenate([np.arange(n_words) % classes, classes + np.arange(n - n_words)])
    n_classes = classes + n - n_words
    member = np.zeros((n, n_classes))
    member[np.arange(n), own] = 1
    table = member.T @ pairs @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in range(n_words):
            after, before, twice = pairs[w] @ member, pairs[:, w] @ member, pairs[w, w]
            old = own[w]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            t = table[:classes]
            gain = (f(t + after) - f(t)).sum(1) + (f(table[:, :classes].T + before) - f(table[:, :classes].T)).sum(1)
            k = np.arange(classes)
            same = table[k, k]
            gain += f(same + after[k] + before[k] + twice) - f(same + after[k]) - f(same + before[k]) + f(same)
            # Class totals count what leads to and follows the word, wherever it goes.
            rows, columns = (table.sum(1) + before)[:classes], (table.sum(0) + after)[:classes]
            gain -= f(rows + after.sum() + twice) - f(rows) + f(columns + before.sum() + twice) - f(columns)
            new = int(gain.argmax())
            moved += new != old
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            member[w, old], member[w, new] = 0, 1
            own[w] = new
        if moved <= n_words // 100:
            break
    return own


@dataclass
class ClassModel:
    """What workers need to score frequent words, and the driver for the rest."""

    frequent: SortedTable  # values: count, class, log10 chance within the class
    follows: np.ndarray  # log10 chance of a class after another
    in_class: np.ndarray  # tokens per class
    rare_class: int
    end_class: int
    train_tokens: int
    distinct: int
    discount: float
    rare_tokens: int
    rare_words: int

    @property
    def base_total(self) -> float:
        return self.train_tokens + ADDED * (self.distinct + 1)


class MarkedWords:
    """A set of hashed words that may also seem to hold a few others (a Bloom filter)."""

    def __init__(self, words: DataFrame | None = None):
        self.bits = np.zeros(1 << (MARK_BITS - 6), np.int64)
        if words is not None:
            places = F.array(*[F.shiftright("key", by).bitwiseAND((1 << MARK_BITS) - 1) for by in (0, MARK_BITS)])
            marked = words.select(F.explode(places).alias("at")).groupBy(F.shiftright("at", 6).alias("cell"))
            found = marked.agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("at").bitwiseAND(63).cast("int"))).alias("bits")).toArrow()
            for part in found.to_batches():
                self.bits[part.column("cell").to_numpy()] = part.column("bits").to_numpy()

    def hold(self, keys: np.ndarray) -> np.ndarray:
        held = np.ones(len(keys), bool)
        for by in (0, MARK_BITS):
            at = (keys >> np.uint64(by)).astype(np.int64) & ((1 << MARK_BITS) - 1)
            held &= (self.bits[at >> 6] >> (at & 63)) & 1 == 1
        return held


def _class_vocabulary(keys: np.ndarray, n: np.ndarray) -> SortedTable:
    top = np.lexsort((keys, -n))
    top = top[keys[top] != END][:CLUSTERED_WORDS]
    return SortedTable(keys[top], np.arange(len(top)))


def train(texts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of the column ``text``, and the words outside its array with
    their count and class."""
    spark = texts.sparkSession
    counts = TableStore(spark).write(count_keys(texts, tokens), "word_counts")
    facts = counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).first()
    total, distinct, once, twice = (int(x or 0) for x in facts)

    # The smallest power of two that leaves few enough words at or above it.
    steps = sorted(counts.groupBy(F.floor(F.log2("n")).alias("step")).count().collect(), reverse=True)
    least, kept = 1 << 62, 0
    for step, words in steps:
        kept += words
        if kept > FREQUENT_WORDS:
            break
        least = 1 << step
    is_frequent = (F.col("n") >= least) | (F.col("key") == int(END))
    frequent = counts.where(is_frequent).toArrow()
    keys, n = (frequent.column(c).to_numpy() for c in ("key", "n"))
    keys = keys.view(np.uint64)
    if not len(keys):
        keys, n = np.array([END]), np.zeros(1, np.int64)

    clustered = _class_vocabulary(keys, n)
    n_words = len(clustered.keys)
    rare, end, size = n_words, n_words + 1, n_words + 2

    def symbol_pairs(text: str | None) -> np.ndarray:
        at, known = clustered.find(word_hashes(text))
        symbols = np.concatenate([[end], np.where(known, clustered.values[0][at], rare) if n_words else np.full(len(at), rare), [end]])
        return (symbols[:-1] * size + symbols[1:]).astype(np.uint64)

    pairs = _pair_table(texts, symbol_pairs, size)
    classes = min(CLASSES, max(n_words, 1))
    own = exchange_clusters(pairs, n_words, classes)
    member = np.zeros((size, classes + 2))
    member[np.arange(size), own] = 1
    at, known = clustered.find(keys)
    symbol = np.where(keys == END, end, np.where(known, clustered.values[0][at], rare)) if n_words else np.where(keys == END, end, rare)
    of_word = own[symbol]
    rare_class, end_class = classes, classes + 1

    others = counts.where(~is_frequent).withColumn("class", F.lit(rare_class))
    # Whether words outside the array may have a class of their own.
    classed_others = n_words > 0 and least > LEAST_COUNT
    marked = spark.sparkContext.broadcast(MarkedWords(counts.where(~is_frequent & (F.col("n") >= LEAST_COUNT)) if classed_others else None))
    if n_words:
        table = member.T @ pairs @ member
        placed = _place_words(texts, SortedTable(keys, of_word, (symbol == rare) & (n >= LEAST_COUNT)), table, marked)
        placed = TableStore(spark).write(placed, "word_classes")
        word = F.shiftleft(F.shiftright("key", SIDE_BITS), SIDE_BITS)
        found = counts.where(is_frequent & (F.col("n") >= LEAST_COUNT)).withColumn("word", word).join(placed, "word").select("key", "class").toArrow()
        joined = SortedTable(found.column("key").to_numpy().view(np.uint64), found.column("class").to_numpy())
        at, known = joined.find(keys)
        moves = known & (symbol == rare)
        of_word[moves] = joined.values[0][at[moves]]
        if classed_others:
            own_class = F.when(F.col("n") >= LEAST_COUNT, F.col("class"))
            others = counts.where(~is_frequent).withColumn("word", word).join(placed, "word", "left")
            others = others.select("key", "n", F.coalesce(own_class, F.lit(rare_class)).alias("class"))
            others = TableStore(spark).write(others, "other_words")

    lookup = spark.sparkContext.broadcast(SortedTable(keys, of_word))
    n_classes = classes + 2

    def classes_of(words: np.ndarray) -> np.ndarray:
        at, known = lookup.value.find(words)
        classes = np.full(len(words), rare_class)
        classes[known] = lookup.value.values[0][at[known]]
        unknown = np.flatnonzero(~known)
        classes[unknown[marked.value.hold(words[unknown])]] = -1
        return classes

    def class_pairs(text: str | None) -> np.ndarray:
        path = np.concatenate([[end_class], classes_of(word_hashes(text)), [end_class]])
        settled = (path[:-1] >= 0) & (path[1:] >= 0)
        return (path[:-1] * n_classes + path[1:])[settled].astype(np.uint64)

    table = _pair_table(texts, class_pairs, n_classes).astype(np.float64)
    if classed_others:

        def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = []
                for text in batch.column("text"):
                    words = tokens(text.as_py())
                    found.append(_open_places(words, classes_of(words), end_class))
                yield pa.RecordBatch.from_arrays([_as_lists(found)], ["others"])

        open_rows = texts.select("text").mapInArrow(work, f"others {OPEN_PLACES}").where(F.size("others") > 0)
        open_rows = TableStore(spark).write(open_rows.withColumn("row", F.monotonically_increasing_id()), "open_places")
        steps_taken = F.array(F.struct(F.col("left"), F.col("class").alias("right")), F.struct(F.col("class").alias("left"), F.col("after").alias("right")))
        taken = _settled(open_rows, others.where(F.col("class") != rare_class), rare_class).select(F.explode(steps_taken).alias("s")).where("s.right >= 0")
        for left, right, times in taken.groupBy("s.left", "s.right").count().collect():
            table[left, right] += times
    follows = _follows(table)

    in_class = np.bincount(of_word, n, n_classes)
    in_words = np.bincount(of_word, n > 0, n_classes)
    for class_, tokens_, words in others.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        in_class[class_] += tokens_
        in_words[class_] += words
    rare_tokens, rare_words = int(in_class[rare_class]), int(in_words[rare_class])
    discount = once / (once + 2 * twice) if once and twice else 0.5
    chance = np.where(of_word == rare_class, (n - discount) / (rare_tokens + 1), n / np.maximum(in_class[of_word], 1))
    chance[keys == END] = 1
    model = ClassModel(
        SortedTable(keys, n, of_word, np.log10(chance)), np.log10(follows), in_class, rare_class, end_class, total, distinct, discount, rare_tokens, rare_words
    )
    return model, others


def _pair_table(texts: DataFrame, pairs_of: Callable[[str | None], np.ndarray], size: int) -> np.ndarray:
    """How often a symbol follows another, from keys ``first * size + second``."""
    table = np.zeros(size * size, np.int64)
    found = count_keys(texts, pairs_of).toArrow()
    table[found.column("key").to_numpy()] = found.column("n").to_numpy()
    return table.reshape(size, size)


def _follows(table: np.ndarray) -> np.ndarray:
    """Chance of a class after another, from the counts of class pairs."""
    usual = (table.sum(0) + ADDED) / (table.sum() + ADDED * len(table))
    return (table + FOLLOWER_WEIGHT * usual) / (table.sum(1, keepdims=True) + FOLLOWER_WEIGHT)


def _place_words(texts: DataFrame, known_words: SortedTable, table: np.ndarray, marked: Broadcast[MarkedWords]) -> DataFrame:
    """``word`` (a hash without its low bits) and the ``class`` that makes the
    text around the word likeliest.

    ``known_words`` has a class per word and whether to place the word; words
    that it lacks are placed if they are ``marked``. ``table`` counts class pairs
    of the core, its last two classes being those of other words and the end.
    """
    shared = texts.sparkSession.sparkContext.broadcast(known_words)
    size = len(table)
    classes, end_class = size - 2, size - 1
    follows = np.log(_follows(table))
    # Per class before the word, then per class after it: what each choice adds.
    adds = np.concatenate([follows[:, :classes] - np.log(np.maximum(table.sum(0)[:classes], 1)), follows[:classes].T])

    def neighbours(text: str | None) -> np.ndarray:
        words = word_hashes(text)
        of_word, wanted = shared.value.values
        at, known = shared.value.find(words)
        path = np.concatenate([[end_class], np.where(known, of_word[at], classes), [end_class]])
        chosen = known & wanted[at]
        unknown = np.flatnonzero(~known)
        chosen[unknown] = marked.value.hold(words[unknown])
        word = (words[chosen] >> np.uint64(SIDE_BITS)) << np.uint64(SIDE_BITS)
        return np.concatenate([word | path[:-2][chosen].astype(np.uint64), word | (path[2:][chosen] + size).astype(np.uint64)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = batch.column("sides")
            counts = np.zeros((len(sides), 2 * size))
            row = np.repeat(np.arange(len(sides)), np.diff(sides.offsets.to_numpy()))
            side, n = (x.to_numpy() for x in sides.flatten().flatten())
            counts[row, side] = n
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array((counts @ adds).argmax(1).astype(np.int32))], ["word", "class"])

    word = F.shiftleft(F.shiftright("key", SIDE_BITS), SIDE_BITS)
    side = F.struct(F.col("key").bitwiseAND((1 << SIDE_BITS) - 1).alias("side"), "n")
    by_word = count_keys(texts, neighbours).groupBy(word.alias("word")).agg(F.collect_list(side).alias("sides"))
    return by_word.mapInArrow(work, "word long, class int")


# Words whose class is not known yet, in text order, with the class before and
# after each; -1 where that neighbour is such a word, too.
OPEN_PLACES = "array<struct<key: long, before: int, after: int>>"


def _open_places(words: np.ndarray, classes: np.ndarray, end_class: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    at = np.flatnonzero(classes < 0)
    return words[at].view(np.int64), np.append(end_class, classes[:-1])[at], classes[at + 1]


def _as_lists(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.ListArray:
    offsets = np.cumsum([0, *(len(keys) for keys, _, _ in found)])
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0)] * 3
    types = {"key": pa.int64(), "before": pa.int32(), "after": pa.int32()}
    places = pa.StructArray.from_arrays([pa.array(c.astype(t.to_pandas_dtype())) for c, t in zip(columns, types.values(), strict=True)], list(types))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), places)


def _settled(open_rows: DataFrame, other_words: DataFrame, rare_class: int) -> DataFrame:
    """Every open place of ``open_rows`` (``row``, ``others``) with the word's
    ``n`` and ``class``, the class ``left`` of it, and ``after``."""
    places = open_rows.select("row", F.posexplode("others").alias("at", "place")).select("row", "at", "place.*")
    classed = places.join(other_words, "key", "left").withColumn("class", F.coalesce("class", F.lit(rare_class)))
    previous = F.lag("class").over(Window.partitionBy("row").orderBy("at"))
    return classed.withColumn("left", F.when(F.col("before") >= 0, F.col("before")).otherwise(previous))


def score(documents: DataFrame, model: ClassModel, other_words: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_tokens``, ``n_known``,
    ``base_score`` (single words with added counts) and ``score`` (the class
    model), both the log10 chance of the whole text."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        n, of_word, chance = m.frequent.values
        base = np.log10((n + ADDED) / m.base_total)
        for batch in batches:
            rows, places = [], []
            for text in batch.column("text"):
                own = tokens(text.as_py())
                at, known = m.frequent.find(own)
                hit = at[known]
                classes = np.where(known, of_word[at], -1)
                before = np.append(m.end_class, classes[:-1])
                settled = (before >= 0) & known
                path = m.follows[before[settled], classes[settled]].sum()
                rows.append((len(own), int((n[hit] > 0).sum()), base[hit].sum(), path + chance[hit].sum()))
                places.append(_open_places(own, classes, m.end_class))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True)), _as_lists(places)],
                ["doc_id", "n_tokens", "n_found", "base", "own", "others"],
            )

    scored = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        work, f"doc_id long, n_tokens long, n_found long, base double, own double, others {OPEN_PLACES}"
    )
    scored = TableStore(spark).write(scored.withColumn("row", F.monotonically_increasing_id()), "scored_documents")
    follows, size = F.lit(model.follows.ravel().tolist()), len(model.follows)
    seen = F.coalesce("n", F.lit(0))
    in_rare = F.when(seen > 0, seen - model.discount).otherwise(model.discount * model.rare_words + 1) / (model.rare_tokens + 1)
    in_class = F.when(F.col("class") == model.rare_class, in_rare).otherwise(seen / F.get(F.lit(model.in_class.tolist()), F.col("class")))
    into = F.get(follows, F.col("left") * size + F.col("class"))
    out_of = F.when(F.col("after") >= 0, F.get(follows, F.col("class") * size + F.col("after"))).otherwise(0.0)
    others = (
        _settled(scored, other_words, model.rare_class)
        .groupBy("row")
        .agg(
            F.count_if(seen > 0).alias("more_found"),
            F.sum(F.log10((seen + ADDED) / model.base_total)).alias("more_base"),
            F.sum(F.log10(in_class) + into + out_of).alias("more_own"),
        )
    )
    return scored.drop("others").join(others, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_found") + F.coalesce("more_found", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("own") + F.coalesce("more_own", F.lit(0.0))).alias("score"),
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 chance of every document under a model of nine tenths of them; the
    others, chosen by id, are held out to measure the model."""
    documents = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    model, other_words = train(documents.where(~held_out))
    return score(documents, model, other_words).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
