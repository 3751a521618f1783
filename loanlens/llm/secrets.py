"""Secret scans: find credentials and tell live ones from copied examples.

Three kinds of span are always reported: ``assign`` (a password-like name, a
sign and a value of 12 characters or more), ``access`` (cloud access key ids)
and ``hex`` (runs of 16 or more hexadecimal digits). The fourth kind, ``bare``,
is a long token of mixed upper case, lower case and digits without a name next
to it; only what the corpus knows about its owners makes it a finding.

Ownership frequency decides between live and example: the value of every span
is hashed, and the distinct repositories and owners holding it are counted over
the whole corpus. A value that many repositories share is a widely copied
example; one that stays with a few is treated as a live credential. ``bare``
spans are reported only when they are live.

The texts are scanned once; the small table of spans is written to the shared
folder, and counts and decisions are derived from it. It holds hashes, never a
credential itself.

Defined results: a null or empty text has no spans; a null owner counts as one
unnamed owner; repeated document rows are scanned and reported one by one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_table
from loanlens.sources.store import TableStore

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
BARE = r"[A-Za-z0-9+/_-]{20,}"
MIN_ASSIGNED_CHARS = 12
# In the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "bare")
# A value held by more repositories than this is a widely copied example.
MAX_LIVE_REPOSITORIES = 10
MASK = "[SECRET]"

SPAN = "array<struct<start:int,rank:int,end:int,value_hash:string>>"
# Matches handled at a time. Growing an array copies it, so long lists of matches are
# built from short ones, and the time per match stays the same.
AT_ONCE = 400


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_parts(items: Column) -> Column:
    """``items`` cut into arrays of ``AT_ONCE``."""
    last = F.floor((F.size(items) - 1) / AT_ONCE).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(items, k * AT_ONCE + 1, F.lit(AT_ONCE)))


def _spans(text: Column, pattern: str, kind: str, value_of: Callable = lambda m: m, wanted: Callable = lambda v: F.lit(True)) -> Column:
    """Leftmost non-overlapping matches with code point offsets and the hash of what
    ``value_of`` finds in them; only values that are ``wanted``.

    Splitting by the pattern gives the text between the matches, so running
    lengths of both give every offset.
    """
    none = F.array().cast(SPAN)

    def add(found: Column, piece: Column) -> Column:
        start = found["end"] + F.length(piece["gap"])
        end = start + F.length(piece["match"])
        value = value_of(piece["match"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.sha2(value, 256).alias("value_hash"))
        grown = F.when(piece["match"].isNotNull() & wanted(value), F.concat(found["spans"], F.array(span))).otherwise(found["spans"])
        return F.struct(F.coalesce(end, start).alias("end"), grown.cast(SPAN).alias("spans"))

    def add_part(found: Column, part: Column) -> Column:
        first = F.struct(found["end"].alias("end"), none.alias("spans"))
        return _bound(
            F.aggregate(part, first, add), lambda own: F.struct(own["end"].alias("end"), F.concat(found["parts"], F.array(own["spans"])).alias("parts"))
        )

    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("parts"))

    def located(matches: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("match"))
        all_parts = _bound(pieces, lambda p: F.aggregate(_in_parts(p), start, add_part, lambda found: F.flatten(found["parts"])))
        return F.when(F.size(matches) == 0, none).otherwise(all_parts)

    return _bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)


def candidate_spans(text: Column) -> Column:
    """Every span of ``text`` that may be a secret, by start, then kind."""
    text = F.coalesce(text, F.lit(""))
    assign = _spans(text, ASSIGN, "assign", lambda m: F.regexp_extract(m, ASSIGN, 2), lambda v: F.length(v) >= MIN_ASSIGNED_CHARS)
    bare = _spans(text, BARE, "bare", wanted=lambda v: v.rlike("[A-Z]") & v.rlike("[a-z]") & v.rlike("[0-9]"))
    return F.array_sort(F.concat(assign, _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"), bare))


def scan(documents: DataFrame, repository: str = "source", owner: str | None = None) -> DataFrame:
    """Written table, one row per document row: ``row``, ``doc_id``,
    ``text_hash``, ``repository``, ``owner`` and candidate ``spans``.

    ``owner`` names the column of who owns the repository; without one, each
    repository is its own owner.
    """
    found = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        F.col(repository).cast("string").alias("repository"),
        F.col(owner or repository).cast("string").alias("owner"),
        candidate_spans(F.col("text")).alias("spans"),
    )
    return TableStore(documents.sparkSession).write(found, "secret_candidates")


def ownership(scanned: DataFrame) -> DataFrame:
    """Per hashed value, its distinct repositories and owners in the corpus."""
    held = scanned.select("repository", "owner", F.explode("spans").alias("s")).select(
        "s.value_hash",
        F.coalesce("repository", F.lit("")).alias("repository"),
        F.coalesce("owner", F.lit("")).alias("owner"),
    )
    # Distinct holders first: a value copied into very many documents shrinks
    # to one row per holder on every task before it is shuffled.
    by_holder = held.distinct()
    return by_holder.groupBy("value_hash").agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")
    )


def find_secrets(documents: DataFrame, repository: str = "source", owner: str | None = None) -> DataFrame:
    """One row per document row: ``row``, ``doc_id``, ``text_hash`` and ``spans``
    (structs of start, rank, end, n_repositories, n_owners, live), sorted."""
    scanned = scan(documents, repository, owner)
    located = scanned.select("row", F.explode("spans").alias("s")).select("row", "s.start", "s.rank", "s.end", "s.value_hash")
    live = F.col("n_repositories") <= MAX_LIVE_REPOSITORIES
    decided = (
        located.join(ownership(scanned), "value_hash")
        .where((F.col("rank") != KINDS.index("bare")) | live)
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "n_repositories", "n_owners", live.alias("live")))).alias("found"))
    )
    kind = decided.schema["found"].dataType
    return scanned.select("row", "doc_id", "text_hash").join(decided, "row", "left").select(
        "row", "doc_id", "text_hash", F.coalesce("found", F.array().cast(kind)).alias("spans")
    )


def mask_secrets(documents: DataFrame, repository: str = "source", owner: str | None = None) -> DataFrame:
    """``documents`` with every live secret in ``text`` replaced by a mark.

    Widely copied examples stay as they are. All rows and columns stay.
    """
    masks = (
        find_secrets(documents, repository, owner)
        .select("doc_id", "text_hash", F.filter("spans", lambda s: s["live"]).alias("spans"))
        .where(F.size("spans") > 0)
        .dropDuplicates(["doc_id", "text_hash"])
        .select(F.col("doc_id").alias("__row_id"), F.col("text_hash").alias("__text_hash"), F.col("spans").alias("__spans"))
    )
    text = documents["text"]
    joined = documents.join(masks, documents["doc_id"].eqNullSafe(F.col("__row_id")) & (F.xxhash64(text) == F.col("__text_hash")), "left")
    clean = F.when(F.col("__spans").isNull(), text).otherwise(_masked(text, F.col("__spans")))
    return joined.select(*[clean.alias(c) if c == "text" else documents[c] for c in documents.columns])


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each of ``spans`` (by start) replaced by the mark.

    The text is taken apart as the spans go on, so that no span has to be looked for
    from the beginning.
    """

    def cut_part(done: Column, part: Column) -> Column:
        end = F.greatest(done["end"], F.array_max(F.transform(part, lambda s: s["end"])))
        piece = F.substring(done["rest"], F.lit(1), end - done["end"])

        def cut(own: Column, span: Column) -> Column:
            between = F.substring(own["piece"], own["end"] - done["end"] + 1, span["start"] - own["end"])
            inside = span["start"] < own["end"]
            return F.struct(
                F.greatest(own["end"], span["end"]).alias("end"),
                own["piece"].alias("piece"),
                F.when(inside, own["text"]).otherwise(F.concat(own["text"], between, F.lit(MASK))).alias("text"),
            )

        first = F.struct(done["end"].alias("end"), piece.alias("piece"), F.lit("").alias("text"))
        return _bound(
            F.aggregate(part, first, cut),
            lambda own: F.struct(
                own["end"].alias("end"),
                F.substring(done["rest"], own["end"] - done["end"] + 1, F.length(done["rest"])).alias("rest"),
                F.concat(done["texts"], F.array(own["text"])).alias("texts"),
            ),
        )

    start = F.struct(F.lit(0).alias("end"), text.alias("rest"), F.array().cast("array<string>").alias("texts"))
    return F.aggregate(_in_parts(spans), start, cut_part, lambda done: F.concat(F.array_join(done["texts"], ""), done["rest"]))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind and all spans, with how many
    of them are live by ownership."""
    found = find_secrets(read_table(spark, data_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["rank"] == KINDS.index(kind))).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["rank"] != KINDS.index("bare"))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"),
    )
