"""Names that differ from a more frequent one by typing errors.

Comparing all names in pairs is out of the question. All characters but digits are
dealt into ``CLASSES`` classes. One changed character touches two classes at most,
so two names at most ``MAX_EDITS`` changes apart agree, character for character, in
``KEPT`` whole classes. Each choice of that many classes gives a key: what is left
of the name in each of them. Names are compared if they share a key.
Keys draw letters from all over a name, so few unlike names share one, however
common their words are.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.operators.dimensions import materialize

MAX_EDITS = 2
MIN_CHARS = 10
CLASSES = 7
KEPT = CLASSES - 2 * MAX_EDITS
# English letters from the most to the least frequent, dealt out in turn so that all
# classes hold about as much of a name. Characters not listed join the first class.
LETTERS = " etaoinsrhldcumfpgwybvkxjqz"


def _with_keys(names: DataFrame) -> DataFrame:
    """One row per name and ``key``."""
    classes = [LETTERS[i::CLASSES] for i in range(CLASSES)]
    letters = [F.regexp_replace("name", "[" + "".join(classes[1:]) + "0-9]", "")]
    letters += [F.regexp_replace("name", f"[^{c}]", "") for c in classes[1:]]
    held = names.select("*", *[F.xxhash64(F.lit(i), c).alias(f"class_{i}") for i, c in enumerate(letters)], _digits("name").alias("digits"))
    keys = [F.xxhash64(*[f"class_{i}" for i in chosen], "digits") for chosen in combinations(range(CLASSES), KEPT)]
    return held.select("kind", "id", "loans", F.length("name").alias("chars"), F.explode(F.array(*keys)).alias("key"))


def _digits(name: str) -> Column:
    return F.regexp_replace(name, "[^0-9]", "")


def likely_misspellings(names: DataFrame) -> DataFrame:
    """Per name that is alike to a more frequent one: the most frequent such name.

    ``names`` has distinct ``kind``, ``name`` and its ``loans``. Names are alike
    within a kind if at most two characters differ and all digits agree. Names
    that occur once can't be a suggestion, so only their own side is joined.
    """
    numbered = materialize(
        names.where(F.length("name") >= MIN_CHARS).withColumn("id", F.monotonically_increasing_id()), "names_to_compare"
    )
    # The keys outweigh the names by far, so their making is dealt over many tasks.
    tasks = int(numbered.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = _with_keys(numbered.repartition(tasks, "id"))
    a, b = keyed.alias("a"), keyed.where("loans > 1").alias("b")
    same_key = (F.col("a.kind") == F.col("b.kind")) & (F.col("a.key") == F.col("b.key"))
    near = (F.col("a.loans") < F.col("b.loans")) & (F.abs(F.col("a.chars") - F.col("b.chars")) <= MAX_EDITS)
    pairs = a.join(b, same_key & near).select(F.col("a.id").alias("id"), F.col("b.id").alias("other")).distinct()
    others = numbered.select(F.col("id").alias("other"), F.col("name").alias("suggestion"), F.col("loans").alias("suggestion_loans"))
    alike = (
        pairs.join(numbered, "id")
        .join(others, "other")
        .withColumn("edits", F.levenshtein("name", "suggestion", MAX_EDITS))
        .where((F.col("edits") >= 0) & (_digits("name") == _digits("suggestion")))
    )
    best = F.min(F.struct((-F.col("suggestion_loans")).alias("less"), "suggestion", "edits")).alias("best")
    return alike.groupBy("kind", "name", "loans").agg(best).select(
        "kind", "name", "loans", F.col("best.suggestion").alias("suggestion"), (-F.col("best.less")).alias("suggestion_loans"), F.col("best.edits").alias("edits")
    )
