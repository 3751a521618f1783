"""URL filters: written rules first, then association rules mined from labels.

A written rule names a host, and may name the start of a path; it holds for the
host and all its subdomains, and the longest one that fits decides.

Every other URL is judged by mined rules. A URL becomes a set of tokens (scheme,
parts of the host, words of the path, kind of query). FP-growth finds the token
combinations that enough labelled URLs have; those that point to unwanted pages
with enough confidence, and to clearly more of them than there are at large,
become rules of up to ``MAX_RULE_TOKENS`` tokens. As few URLs agree by chance now
and then, the lower limit of a combination's confidence counts. Tokens that most
URLs share tell nothing and are not mined. A rule is dropped when a part of it is
already a rule. An
inverted index from one token of each rule to the rule finds the few candidates
for a URL, and a candidate fits when the URL has all its tokens.

Defined results: a null URL or one without ``://`` has an empty host and path
and fits no written rule; without labels nothing is mined and whatever no written
rule decides is allowed; rows that repeat a page are judged one by one.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import ascii_lower, read_table
from loanlens.sources.store import TableStore

# Verdict, host, and start of the path.
WRITTEN_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

# Labelled URLs that a combination must occur in; with fewer, even one that only
# unwanted pages have can't reach the least confidence.
MIN_LABELLED = 14
# The same as a share, which matters from about a million labelled URLs on:
# FP-growth holds all frequent tokens on the driver, and this bounds their number.
MIN_SUPPORT = 1e-5
# Share of unwanted pages among those with the combination, and how many times
# the overall share that must be.
MIN_CONFIDENCE = 0.6
MIN_LIFT = 1.5
# Standard errors between the share found and its lower limit.
CERTAINTY = 3.0
MAX_RULE_TOKENS = 3
UNWANTED = "label=unwanted"


def host(url: Column) -> Column:
    return ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def written_rule(host_: Column, path_: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct of ``rule`` and ``verdict`` of the longest written rule that fits, or null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host_ == domain) | host_.endswith("." + domain)) & path_.startswith(start)
        found = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """The distinct tokens of a URL; numbers, which name single pages, are left out."""
    scheme = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1)
    names = F.transform(F.split(host(url), r"\."), lambda part: F.concat(F.lit("host:"), part))
    words = F.transform(
        F.filter(F.split(ascii_lower(path(url)), r"[^\p{L}\p{N}]+"), lambda part: (part != "") & ~part.rlike("^[0-9]+$")),
        lambda part: F.concat(F.lit("path:"), part),
    )
    asked = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda part: F.concat(F.lit("query:"), part))
    return F.array_distinct(F.array_compact(F.concat(F.array(F.concat(F.lit("scheme:"), scheme)), names, words, asked)))


def lower_limit(share: Column, n: Column) -> Column:
    """Lower Wilson limit of a share found among ``n`` URLs."""
    z2 = CERTAINTY**2
    return (share + z2 / (2 * n) - CERTAINTY * F.sqrt(share * (1 - share) / n + z2 / (4 * n * n))) / (1 + z2 / n)


def mine_rules(labelled: DataFrame) -> DataFrame:
    """Rules from ``labelled`` URLs (``url``, ``unwanted``): ``tokens``,
    ``confidence``, ``lift`` and ``support``."""
    spark = labelled.sparkSession
    baskets = labelled.where("url is not null and unwanted is not null").select(
        F.when(F.col("unwanted"), F.array_append(url_tokens(F.col("url")), F.lit(UNWANTED))).otherwise(url_tokens(F.col("url"))).alias("items")
    )
    baskets = TableStore(spark).write(baskets, "labelled_urls")
    n = baskets.count()
    if not n:
        return spark.createDataFrame([], "tokens array<string>, confidence double, lift double, support double")
    # What a larger share of all URLs has can't reach the least lift; a URL's few tokens bound the list.
    tokens = baskets.select(F.explode("items").alias("token")).where(F.col("token") != UNWANTED).groupBy("token").count()
    shared = [r["token"] for r in tokens.where(F.col("count") > n / MIN_LIFT).collect()]
    telling = baskets.select(F.filter("items", lambda token: ~token.isin(shared)).alias("items"))
    # Half a URL less, as the share is rounded.
    model = FPGrowth(itemsCol="items", minSupport=max(MIN_SUPPORT, (MIN_LABELLED - 0.5) / n), minConfidence=MIN_CONFIDENCE).fit(telling)
    urls = F.col("support") * n / F.col("confidence")
    mined = model.associationRules.where(
        (F.get("consequent", F.lit(0)) == UNWANTED)
        & (F.col("lift") >= MIN_LIFT)
        & (F.size("antecedent") <= MAX_RULE_TOKENS)
        & (lower_limit(F.col("confidence"), urls) >= MIN_CONFIDENCE)
    ).select(F.array_sort("antecedent").alias("tokens"), "confidence", "lift", "support")
    mined = TableStore(spark).write(mined, "url_rules")
    # A rule with a shorter rule inside it decides nothing new. Shorter rules
    # are looked up by their tokens, among the few subsets of each rule.
    parts = mined.select("tokens", F.explode(_proper_subsets(F.col("tokens"))).alias("part"))
    implied = parts.join(mined.select(F.col("tokens").alias("part")), "part").select("tokens").distinct()
    return mined.join(implied, "tokens", "left_anti")


def _proper_subsets(tokens: Column) -> Column:
    single = F.transform(tokens, lambda t: F.array(t))
    pairs = F.flatten(F.transform(tokens, lambda a: F.transform(F.filter(tokens, lambda b: b > a), lambda b: F.array(a, b))))
    return F.filter(F.concat(single, pairs), lambda part: F.size(part) < F.size(tokens))


def matched_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(``url``, ``mined_rule``) of each distinct URL that a mined rule fits; the
    most confident rule is named."""
    # The last token in order is a word of the path or query more often than
    # the shared ones of scheme and host, so the index stays selective.
    index = rules.select(F.element_at("tokens", -1).alias("token"), "tokens", "confidence")
    has = urls.select("url").distinct().select("url", url_tokens(F.col("url")).alias("own"))
    return (
        has.select("url", "own", F.explode("own").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("tokens", "own")) == 0)
        .groupBy("url")
        .agg(F.max(F.struct("confidence", F.array_join("tokens", " + ").alias("rule")))["rule"].alias("mined_rule"))
    )


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, written ``rule``, ``verdict`` and
    ``mined_rule`` (where it decided) of every row of ``pages``."""
    judged = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path")).withColumn(
        "written", written_rule(F.col("host"), F.col("path"), WRITTEN_RULES if rules is None else rules)
    )
    mined = matched_rules(judged.where("written is null and url is not null"), mine_rules(labelled))
    return judged.join(mined.withColumnRenamed("url", "mined_url"), F.col("url") == F.col("mined_url"), "left").select(
        "page_id",
        "host",
        "path",
        F.col("written.rule").alias("rule"),
        F.coalesce(F.col("written.verdict"), F.when(F.col("mined_rule").isNotNull(), "block").otherwise("allow")).alias("verdict"),
        F.when(F.col("written").isNull(), F.col("mined_rule")).alias("mined_rule"),
    )


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """URLs with the label of the document that they name by the number at the
    end of their path: unwanted when of low quality or toxic."""
    number = F.try_to_number(F.regexp_extract(path(F.col("url")), r"/([0-9]{1,18})(?:\.[a-z]+)?/?$", 1), F.lit("9" * 18)).cast("long")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return pages.select("url", number.alias("doc_id")).join(labels.select("doc_id", unwanted.alias("unwanted")), "doc_id").select("url", "unwanted")


def url_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, labelled_pages(pages, read_table(spark, data_dir, "labels")))
