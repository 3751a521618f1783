"""Ranked lexical search for a set of query items over a whole corpus.

The index is partitioned by term: each owner holds the postings of its terms, those of
rare terms first. Query items travel through the owners one after the other. They
carry sparse accumulators, the scores that documents have reached so far; each owner adds
the contributions of its terms, and after the last one the best documents are chosen.

* An index row holds an owner's postings for a block of neighbouring documents, so
  that items meet a bounded number of documents at a time, however common a term is.
* After every owner, the tenth best score of an item so far is known. Accumulators
  that can't reach it any more, whatever the remaining owners add, are dropped; this
  leaves the result as it is and keeps what travels small.
* Scores are 64-bit whole numbers, so they do not depend on the order of adding.

Words are runs of ASCII letters, digits and any other characters beyond ASCII; A-Z
count as a-z. They are told apart by 64-bit hashes.

Defined results: a null text has no words; an item without any known word has no rows;
rows of items that repeat an id are one item, whose texts count one after another
(equal rows once); documents that repeat an id are ranked one by one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.llm.counting import SortedTable
from loanlens.llm.hashing import UNCASED, word_hashes
from loanlens.sources.store import TableStore

BEST = 10
OWNERS = 4
# Terms of the items that travel together; if there are more, items travel in several groups.
GROUP_TERMS = 200_000
# A block of documents is closed at so many scores of items and documents, or so much text.
BLOCK_SCORES = 2_000_000
BLOCK_CHARS = 16 << 20
# What a term adds to a score is below its weight times this.
FULL_SHARE = 1_000_000
NO_ID = -(1 << 63)

WORD_BYTES = UNCASED.copy()
WORD_BYTES[[b for b in range(128) if chr(b) not in string.ascii_letters + string.digits]] = 0

BLOCKS = "block long, doc_ids binary, lengths binary, n_docs long, n_words long, terms binary, docs binary, times binary"
INDEX = "block long, owner int, terms binary, docs binary, shares binary"
ACCUMULATORS = "block long, items binary, docs binary, scores binary, best_items binary, best_scores binary"


def _binary(values: np.ndarray | list[int], kind: str) -> bytes:
    return np.asarray(values).astype(kind).tobytes()


def item_terms(items: DataFrame) -> DataFrame:
    """(``item_id``, ``term``, ``times``) of every item."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column("item_id"), batch.column("text")):
                terms, times = np.unique(word_hashes(text.as_py(), WORD_BYTES), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(item, len(terms)), pa.array(terms.view(np.int64)), pa.array(times)], ["item_id", "term", "times"]
                )

    kind = items.schema["item_id"].dataType.simpleString()
    found = items.select("item_id", "text").distinct().mapInArrow(work, f"item_id {kind}, term long, times long")
    return found.groupBy("item_id", "term").agg(F.sum("times").alias("times"))


def _record(values: list, schema: str) -> pa.RecordBatch:
    """One row of a table with this schema."""
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")))
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([v], types[k]) for v, k in zip(values, kinds)], list(names))


def _read_documents(documents: DataFrame, terms: np.ndarray, block_docs: int) -> DataFrame:
    """Written blocks of documents with their postings of ``terms`` (sorted hashes)."""
    shared = documents.sparkSession.sparkContext.broadcast(SortedTable(terms, np.arange(len(terms))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, lengths, found, chars = [], [], [], 0

        def block() -> pa.RecordBatch:
            nonlocal number, ids, lengths, found, chars
            docs = np.repeat(np.arange(len(found)), [len(held) for held, _ in found])
            held, times = (np.concatenate(c) for c in zip(*found))
            row = [number, _binary(ids, "<i8"), _binary(lengths, "<i8"), len(ids), sum(lengths), _binary(held, "<u4"), _binary(docs, "<u4"), _binary(times, "<u4")]
            number, ids, lengths, found, chars = number + 1, [], [], [], 0
            return _record(row, BLOCKS)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(text, WORD_BYTES)
                if not len(words):
                    continue
                at, known = shared.value.find(words)
                ids.append(doc_id)
                lengths.append(len(words))
                found.append(np.unique(at[known], return_counts=True))
                chars += len(text)
                if len(ids) >= block_docs or chars >= BLOCK_CHARS:
                    yield block()
        if ids:
            yield block()

    rows = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text")
    return TableStore(documents.sparkSession).write(rows.mapInArrow(work, BLOCKS), "search_blocks")


def _document_counts(blocks: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each term."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                counts += np.bincount(np.frombuffer(terms.as_py(), "<u4"), minlength=n_terms)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["term", "n"])

    counts = np.zeros(n_terms, np.int64)
    found = blocks.select("terms").mapInArrow(work, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return counts


def _write_index(blocks: DataFrame, owner_of: np.ndarray, n_docs: int, n_words: int) -> DataFrame:
    """The postings of every owner, with each term's share in a document's score."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                terms, docs, times = (np.frombuffer(row[c], "<u4") for c in ("terms", "docs", "times"))
                length = 25 + 75 * np.frombuffer(row["lengths"], "<i8") * n_docs // n_words
                times = times.astype(np.int64)
                shares = 1_000_000_000 * times // (1000 * times + 8 * length[docs])
                order = np.lexsort((terms, owner_of[terms]))
                cuts = np.searchsorted(owner_of[terms][order], np.arange(OWNERS + 1))
                for owner in range(OWNERS):
                    own = order[cuts[owner] : cuts[owner + 1]]
                    yield _record([row["block"], owner, *(_binary(c[own], "<u4") for c in (terms, docs, shares))], INDEX)

    return TableStore(blocks.sparkSession).write(blocks.select("block", "lengths", "terms", "docs", "times").mapInArrow(work, INDEX), "search_index", ["owner"])


def _best_of_each(items: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places of the ``BEST`` highest scores of every item; of equal ones, the first."""
    order = np.lexsort((-scores, items))
    starts = np.flatnonzero(np.diff(items[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < BEST]


class Visit:
    """What happens to a block's accumulators at one owner."""

    def __init__(self, terms: np.ndarray, items: np.ndarray, weights: np.ndarray, ahead: np.ndarray, after: np.ndarray, floor: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.terms, self.items, self.weights = terms[order], items[order], weights[order]
        # The most that this and further owners, or further ones alone, can add.
        self.ahead, self.after = ahead, after
        # A score that the tenth best document of the item is known to reach.
        self.floor = floor

    def add(self, items: np.ndarray, docs: np.ndarray, scores: np.ndarray, postings: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        terms, places, shares = postings
        size = max((int(c.max()) + 1 for c in (places, docs) if len(c)), default=0)
        table = np.zeros((len(self.floor), size), np.int64)
        table[items, docs] = scores
        carried = table > 0
        is_open = self.ahead >= self.floor
        if not is_open.any():
            wanted = carried.any(0)[places]
            terms, places, shares = terms[wanted], places[wanted], shares[wanted]
        starts = np.flatnonzero(np.diff(terms.astype(np.int64), prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], len(terms))):
            first, last = np.searchsorted(self.terms, [terms[start], terms[start] + 1])
            table[self.items[first:last, None], places[None, start:end]] += self.weights[first:last, None] * shares[start:end].astype(np.int64)
        table[~is_open] *= carried[~is_open]
        items, docs = np.nonzero(table)
        scores = table[items, docs]
        best = _best_of_each(items, scores)
        # A block's own tenth best score is a floor, too.
        floor = self.floor.copy()
        full = np.bincount(items[best], minlength=len(floor)) == BEST
        lowest = np.full(len(floor), np.iinfo(np.int64).max)
        np.minimum.at(lowest, items[best], scores[best])
        floor[full] = np.maximum(floor[full], lowest[full])
        kept = scores + self.after[items] >= floor[items]
        return items[kept], docs[kept], scores[kept], items[best], scores[best]


def _travel(carried: DataFrame, index: DataFrame, owner: int, visit: Visit) -> DataFrame:
    """Bring the accumulators ``carried`` to an owner, and return them with its share added."""
    shared = carried.sparkSession.sparkContext.broadcast(visit)

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        parts = [np.frombuffer(left.column(c)[0].as_py(), t) if len(left) else np.zeros(0, t) for c, t in (("items", "<u4"), ("docs", "<u4"), ("scores", "<i8"))]
        postings = [np.frombuffer(right.column(c)[0].as_py(), "<u4") if len(right) else np.zeros(0, "<u4") for c in ("terms", "docs", "shares")]
        found = shared.value.add(*parts, postings)
        block = (left if len(left) else right).column("block")[0].as_py()
        return pa.Table.from_batches([_record([block, *map(_binary, found, ["<u4", "<u4", "<i8", "<u4", "<i8"])], ACCUMULATORS)])

    own = index.where(F.col("owner") == owner).drop("owner")
    met = carried.groupBy("block").cogroup(own.groupBy("block")).applyInArrow(meet, ACCUMULATORS)
    return TableStore(carried.sparkSession).write(met, "search_accumulators")


def _tenth_best(carried: DataFrame, n_items: int) -> np.ndarray:
    """The tenth best score of every item so far, 0 where it has fewer."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for items, scores in zip(batch.column("best_items"), batch.column("best_scores")):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(items.as_py(), "<u4").astype(np.int64)), pa.array(np.frombuffer(scores.as_py(), "<i8"))], ["item", "score"])

    found = carried.select("best_items", "best_scores").mapInArrow(work, "item long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))).where(F.col("rank") <= BEST)
    floor = np.zeros(n_items, np.int64)
    for item, score in ranked.where(F.col("rank") == BEST).select("item", "score").collect():
        floor[item] = score
    return floor


def _chosen(carried: DataFrame, blocks: DataFrame, item_ids: DataFrame) -> DataFrame:
    """The best documents of every item, from the scores after the last owner."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                items, docs, scores = (np.frombuffer(row[c], t) for c, t in (("items", "<u4"), ("docs", "<u4"), ("scores", "<i8")))
                ids = np.frombuffer(row["doc_ids"], "<i8")[docs]
                order = np.argsort(ids, kind="stable")
                best = order[_best_of_each(items[order].astype(np.int64), scores[order])]
                yield pa.RecordBatch.from_arrays([pa.array(items[best].astype(np.int64)), pa.array(ids[best]), pa.array(scores[best])], ["item", "doc_id", "score"])

    found = carried.select("block", "items", "docs", "scores").join(blocks.select("block", "doc_ids"), "block").drop("block")
    rows = found.mapInArrow(work, "item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return ranked.join(F.broadcast(item_ids), "item").select("item_id", "rank", doc_id.alias("doc_id"), "score")


def _search_group(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    spark = documents.sparkSession
    numbered = wanted.withColumn("item", F.dense_rank().over(Window.orderBy("item_id")) - 1)
    held = numbered.select("item", F.struct("item_id").alias("item_id"), "term", "times").toArrow()
    items, times = (held.column(c).to_numpy().astype(np.int64) for c in ("item", "times"))
    terms, term_of = np.unique(held.column("term").to_numpy().view(np.uint64), return_inverse=True)
    n_items = int(items.max()) + 1

    blocks = _read_documents(documents, terms, max(BLOCK_SCORES // n_items, 1))
    n_docs, n_words = (int(x or 0) for x in blocks.agg(F.sum("n_docs"), F.sum("n_words")).first())
    held_by = _document_counts(blocks, len(terms))
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)
    # Owners get about equally many postings, the first one those of the rarest terms.
    order = np.argsort(held_by, kind="stable")
    owner_of = np.zeros(len(terms), np.int64)
    owner_of[order] = np.minimum(np.cumsum(held_by[order]) * OWNERS // max(held_by.sum() + 1, 1), OWNERS - 1)
    index = _write_index(blocks, owner_of, n_docs, max(n_words, 1))

    item_weights = weights[term_of] * times
    most = np.zeros((OWNERS + 1, n_items), np.int64)
    np.add.at(most, (owner_of[term_of], items), item_weights * FULL_SHARE)
    left = most[::-1].cumsum(0)[::-1]
    carried, floor = spark.createDataFrame([], ACCUMULATORS), np.zeros(n_items, np.int64)
    for owner in range(OWNERS):
        own = owner_of[term_of] == owner
        carried = _travel(carried, index, owner, Visit(term_of[own], items[own], item_weights[own], left[owner], left[owner + 1], floor))
        if owner < OWNERS - 1:
            floor = _tenth_best(carried, n_items)
    return _chosen(carried, blocks, numbered.select("item", "item_id").distinct())


def search(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` documents (``doc_id``, ``text``) for every item (``item_id``, ``text``):
    ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A word counts more the fewer documents hold it, and more in short documents and
    where it is repeated there. Each group of items reads the documents once.
    """
    terms = TableStore(items.sparkSession).write(item_terms(items), "search_terms")
    groups = terms.count() // GROUP_TERMS + 1
    group = F.pmod(F.xxhash64("item_id"), F.lit(groups))
    parts = [terms.where(group == i) for i in range(groups)]
    found = [_search_group(documents, part) for part in parts if not part.isEmpty()]
    if found:
        return reduce(DataFrame.unionAll, found)
    kind = items.schema["item_id"].dataType.simpleString()
    return items.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most like each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
