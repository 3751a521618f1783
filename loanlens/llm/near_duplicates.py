"""Near-duplicate documents by set sketches, confirmed on full shingle sets.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least 0.8; linked documents form groups.

1. Every text becomes its shingle set, the smallest of the set's hashes under many
   hash functions, a sketch of these and its size. A sketch register holds one of
   the smallest hashes on an exponential scale, cut to one byte. Registers of two
   parts of a set merge by taking the larger value, and those of similar sets tend
   to be equal.
2. Documents with equal sets are one class; only its smallest id goes on.
3. The smallest hashes are cut into bands. Documents similar enough agree in a band
   (a link at exactly 0.8 is missed with a probability below one in a million), and
   those without a common shingle never do, however many there are. The smallest document of each band value is a centre, and every other document
   first meets the centre that it shares most bands with. A group of very many
   copies is dealt over many tasks this way, each with the same centre, and
   becomes one component without comparing its members in pairs.
4. Only bands whose documents are not yet in one component are left. These make
   up families, whose texts meet in blocks that fit into a task. Blocks of the same
   component never meet each other.
5. In a task, sketches give the likeliest similarity of a pair, and pairs that
   may reach the threshold are compared on full sets, walking from document to
   document so that members already linked are not compared again.

Words are runs of characters other than white space; A-Z count as a-z.

Defined results: null and empty texts have no shingles and are linked with
nothing; a text of fewer words than a shingle is one shingle; rows that repeat a
doc_id are one document; rows without doc_id are linked with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.llm.hashing import scramble, word_hashes
from loanlens.operators.components import connected_components
from loanlens.sources.store import TableStore

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

BANDS = 40
BAND_REGISTERS = 5
REGISTERS = BANDS * BAND_REGISTERS
# Ratio between neighbouring register values; 1.2 covers 64-bit hashes in a byte.
BASE = 1.2
# Pairs whose likeliest similarity is this far below the threshold are not
# compared in full: six standard errors of the estimate.
ESTIMATE_MARGIN = 0.18
# Shingles (8 bytes each) that meet a centre in one task, beside its own.
STAR_SHINGLES = 50_000
# Shingles of one block; larger families are cut up. At this size comparing two
# blocks takes about as long as moving and hashing their texts.
MAX_BLOCK_SHINGLES = 100_000
# Rows of 24 bytes up to which a written table of keys is broadcast.
MAX_BROADCAST_KEYS = 1_000_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_WORD_FACTORS = _RANDOM.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_REGISTER_FACTORS = _RANDOM.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_FACTORS = _RANDOM.integers(0, 1 << 63, (BANDS, BAND_REGISTERS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, shingle_words: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = word_hashes(text)
    if not len(words):
        return words
    n = min(shingle_words, len(words))
    last = len(words) - n + 1
    mixed = words[:last] * _WORD_FACTORS[0]
    for k in range(1, n):
        mixed += words[k : last + k] * _WORD_FACTORS[k]
    return np.unique(scramble(mixed + np.uint64(n)))


def smallest_hashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest hash of a shingle set that is not empty, per register."""
    smallest = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        np.minimum(smallest, (hashes[at : at + 512, None] * _REGISTER_FACTORS).min(0), out=smallest)
    return smallest


def band_keys(smallest: np.ndarray) -> np.ndarray:
    """One key per band, equal for sets whose smallest hashes agree there.

    Whole hashes are compared: registers of a byte also agree by chance, which in a
    large corpus would tie most documents together.
    """
    return scramble((scramble(smallest).reshape(BANDS, BAND_REGISTERS) * _BAND_FACTORS).sum(1)).view(np.int64)


def registers_of(smallest: np.ndarray) -> np.ndarray:
    """The registers of a set with these smallest hashes."""
    # Uniform minima become exponential ones, then steps of their logarithm.
    exponential = -np.log1p(-(smallest.astype(np.float64) + 1) / 2.0**64 * (1 - 1e-16))
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 255).astype(np.uint8)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a shingle set that is not empty."""
    return registers_of(smallest_hashes(hashes))


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The registers of the union of two sets."""
    return np.maximum(a, b)


def estimate(size: int, registers: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Likeliest similarity of one set with each of several, from how many
    registers are larger, smaller and equal, given the set sizes."""
    larger = (registers > others).sum(1)[:, None]
    smaller = (registers < others).sum(1)[:, None]
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    similarity = np.linspace(0, 1, 51) * np.minimum(u / v, v / u)

    def chance(part: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.maximum(part, 0) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = chance(u - v * similarity), chance(v - u * similarity)
    tiny = 1e-12
    likelihood = larger * np.log(up + tiny) + smaller * np.log(down + tiny) + (REGISTERS - larger - smaller) * np.log(1 - up - down + tiny)
    return np.take_along_axis(similarity, likelihood.argmax(1)[:, None], 1)[:, 0]


def sketch_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    """One row per document with shingles or without: ``doc_id``, ``n_shingles``,
    ``set_key`` (equal for equal sets), ``registers`` and ``bands`` (keys)."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, registers, bands = [], [], [], []
            for text in batch.column("text"):
                found = shingles(text.as_py(), shingle_words)
                sizes.append(len(found))
                if not len(found):
                    keys.append(None)
                    registers.append(None)
                    bands.append([])
                    continue
                smallest = smallest_hashes(found)
                keys.append(np.array([found.sum(), scramble(found ^ _WORD_FACTORS[0]).sum()]).tobytes())
                registers.append(registers_of(smallest).tobytes())
                bands.append(band_keys(smallest))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(registers, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "registers", "bands"],
            )

    return documents.select("doc_id", "text").mapInArrow(
        work, "doc_id long, n_shingles long, set_key binary, registers binary, bands array<long>"
    )


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a written table, to be broadcast if it is small."""
    table = TableStore(df.sparkSession).write(df, name)
    return F.broadcast(table) if table.count() <= MAX_BROADCAST_KEYS else table


def _band_members(classes: DataFrame) -> DataFrame:
    """``doc_id``, ``key`` and the smallest document there (``first``) for every
    band value that several documents have."""
    banded = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return banded.join(_written(shared.select("key", "first"), "shared_bands"), "key")


def _stars(classes: DataFrame, members: DataFrame) -> DataFrame:
    """Every document beside the one that it shares most bands with, of the
    smallest in each: ``id``, ``registers`` and the ``part`` in which they are
    compared."""
    common = members.where("doc_id != first").groupBy("doc_id", "first").agg(F.count("*").alias("n"))
    centres = common.groupBy("doc_id").agg(F.max_by("first", F.struct("n", -F.col("first"))).alias("centre"))
    around = TableStore(classes.sparkSession).write(classes.select("doc_id", "n_shingles", "registers").join(centres, "doc_id"), "star_members")
    blocks = F.least(F.count("*"), F.ceil(F.sum("n_shingles") / STAR_SHINGLES)).alias("blocks")
    stars = _written(around.groupBy("centre").agg(blocks), "stars")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    outer = around.join(stars, "centre").select(F.col("doc_id").alias("id"), "registers", F.concat_ws(":", "centre", block).alias("part"))
    inner = classes.join(stars, F.col("doc_id") == F.col("centre")).select(
        F.col("doc_id").alias("id"), "registers", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "centre"
    )
    return outer.union(inner.select("id", "registers", F.concat_ws(":", "centre", "block").alias("part")))


def _families(classes: DataFrame, members: DataFrame, linked: DataFrame) -> DataFrame:
    """Documents that may still be similar to one outside their component in
    ``linked``: ``id``, ``registers`` and each ``part`` in which it is compared."""
    component = F.coalesce("component", "doc_id").alias("known")
    placed = members.join(linked, F.col("doc_id") == F.col("id"), "left").select("doc_id", "key", "first", component)
    unsettled = placed.groupBy("key").agg(F.min("known").alias("low"), F.max("known").alias("high")).where("low != high").select("key")
    pairs = members.join(_written(unsettled, "unsettled_bands"), "key").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    families = connected_components(pairs).select(F.col("id").alias("doc_id"), F.col("component").alias("family"))
    open_ = (
        classes.select("doc_id", "n_shingles", "registers")
        .join(families, "doc_id")
        .join(linked, F.col("doc_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", "registers", "family", component)
    )
    open_ = TableStore(classes.sparkSession).write(open_, "family_members")

    # A component that fills a block has blocks of its own; the others share some.
    sizes = open_.groupBy("family", "known").agg(F.sum("n_shingles").alias("size"))
    large = F.when(F.col("size") > MAX_BLOCK_SHINGLES, F.col("known").cast("string")).otherwise("")
    homes = _written(sizes.select("family", "known", "size", large.alias("home")), "family_components")
    blocks = _written(homes.groupBy("family", "home").agg(F.ceil(F.sum("size") / MAX_BLOCK_SHINGLES).alias("blocks")), "family_blocks")
    others = blocks.select("family", F.col("home").alias("other_home"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    own = F.concat_ws(":", "home", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    other = F.concat_ws(":", "other_home", "block")
    return (
        open_.join(homes.drop("size"), ["family", "known"])
        .join(blocks, ["family", "home"])
        .join(F.broadcast(others) if others.count() <= MAX_BROADCAST_KEYS else others, "family")
        .where("home = '' or home != other_home")
        .select(F.col("doc_id").alias("id"), "registers", F.concat_ws("|", "family", F.least(own, other), F.greatest(own, other)).alias("part"))
    )


def spanning_links(sets: list[np.ndarray], registers: np.ndarray, percent: int = MIN_SIMILARITY_PERCENT) -> list[tuple[int, int]]:
    """Links that connect whatever similar sets connect, at most one per set.

    Starts from a set, links every similar one not yet reached, and goes on from
    those; reached sets are never compared with each other.
    """
    sizes = np.array([len(s) for s in sets])
    values, local = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(local, np.cumsum(sizes)[:-1])
    inside = np.zeros(len(values), bool)
    left, links = np.arange(len(sets)), []
    while len(left):
        ahead, left = [int(left[0])], left[1:]
        while ahead and len(left):
            x = ahead.pop()
            near = left[(np.minimum(sizes[left], sizes[x]) * 100 >= np.maximum(sizes[left], sizes[x]) * percent)]
            if not len(near):
                continue
            near = near[estimate(sizes[x], registers[x], sizes[near], registers[near]) >= percent / 100 - ESTIMATE_MARGIN]
            inside[parts[x]] = True
            shared = np.array([np.count_nonzero(inside[parts[y]]) for y in near], np.int64)
            inside[parts[x]] = False
            reached = near[shared * 100 >= (sizes[x] + sizes[near] - shared) * percent]
            links += [(x, int(y)) for y in reached]
            ahead += reached.tolist()
            left = np.setdiff1d(left, reached, assume_unique=True)
    return links


def _confirmed_links(documents: DataFrame, placed: DataFrame, shingle_words: int) -> DataFrame:
    """Written links (``a``, ``b``) between similar documents of the same part."""
    store = TableStore(documents.sparkSession)
    placed = store.write(placed, "compared_documents")
    if placed.count() <= MAX_BROADCAST_KEYS // 10:
        placed = F.broadcast(placed)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("id")
        ids = group["id"].to_numpy()
        registers = np.frombuffer(b"".join(group["registers"]), np.uint8).reshape(len(ids), REGISTERS)
        links = spanning_links([shingles(t, shingle_words) for t in group["text"]], registers)
        return pd.DataFrame({"a": [ids[x] for x, _ in links], "b": [ids[y] for _, y in links]}, dtype="int64")

    texts = documents.select("doc_id", "text").join(placed, F.col("doc_id") == F.col("id")).select("id", "part", "registers", "text")
    return store.write(texts.groupBy("part").applyInPandas(compare, "a long, b long"), "confirmed_links")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id it is linked with, directly or not) and ``kept``."""
    store = TableStore(documents.sparkSession)
    sketched = store.write(sketch_documents(documents, shingle_words), "sketches")
    known = sketched.where("set_key is not null and doc_id is not null")
    first = known.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copied = store.write(first.where("n > 1").select("set_key", "first"), "copied_sets")
    if copied.count() <= MAX_BROADCAST_KEYS:
        copied = F.broadcast(copied)
    # Later copies of a set leave; classes without copies need no look-up.
    classes = known.join(copied, "set_key", "left").where("first is null or first = doc_id").select("doc_id", "n_shingles", "registers", "bands")
    members = _band_members(classes)
    linked = connected_components(_confirmed_links(documents, _stars(classes, members), shingle_words))
    further = _confirmed_links(documents, _families(classes, members, linked), shingle_words)
    groups = connected_components(linked.select(F.col("id").alias("a"), F.col("component").alias("b")).union(further))
    of_class = F.coalesce("first", "doc_id")
    found = (
        sketched.join(copied, "set_key", "left")
        .select("doc_id", "n_shingles", of_class.alias("class_id"))
        .join(groups, F.col("class_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))
    )
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _with_own_ids(documents: DataFrame) -> DataFrame:
    """``documents`` with an id of its own, ``__own``, for every text.

    That is the doc_id wherever it is not repeated. Of rows that repeat both id and
    text, one is left.
    """
    ids = documents.where("doc_id is not null").groupBy(F.col("doc_id").alias("__repeated")).agg(F.count("*").alias("n"))
    repeated = _written(ids.where("n > 1").select("__repeated"), "repeated_ids")
    if repeated.isEmpty():
        return documents.withColumn("__own", F.col("doc_id"))
    marked = documents.join(repeated, F.col("doc_id") == F.col("__repeated"), "left")
    several = marked.where("__repeated is not null").withColumn("__own", F.xxhash64("doc_id", "text")).dropDuplicates(["__own"])
    return marked.where("__repeated is null").withColumn("__own", F.col("doc_id")).unionByName(several).drop("__repeated")


def remove_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``documents`` with one document of each group; all columns stay.

    Different texts that share a doc_id are different documents; rows that repeat
    both are one, of which one row stays. Rows without doc_id all stay.
    """
    own = _with_own_ids(documents)
    groups = near_duplicate_groups(own.select(F.col("__own").cast("long").alias("doc_id"), "text"), shingle_words)
    removed = groups.where("not kept").select(F.col("doc_id").alias("__removed")).distinct()
    return own.join(removed, F.col("__own") == F.col("__removed"), "left_anti").select(*documents.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document by sets of four-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4)
