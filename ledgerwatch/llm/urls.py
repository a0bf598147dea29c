"""URL filters: a rule list, and token rules mined from labelled addresses for the rest.

``parse`` splits an address into host and path.  ``match_rules`` finds the longest
rule of a list that fits.  ``mine_rules`` looks at the tokens of labelled addresses
and keeps the token combinations that foretell a blocked page, without those that a
shorter combination already covers.  A combination needs ``MIN_PAGES`` blocked
pages, a fixed number: so a host is judged alike however many other addresses are
labelled.  ``match_mined`` finds them through an inverted index: each combination is
filed under its rarest token, so an address meets only combinations that it has a
rare token of.

A null address, or one without ``://``, has an empty host and path; no rule fits
it and it is allowed.  Repeated addresses are judged alike.  Without labels no
combination is mined.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwatch.session import materialize

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Blocked pages that a combination needs, and their least share of all pages that have it.
MIN_PAGES = 5
MIN_CONFIDENCE = 0.8
BLOCKED = "=blocked"


class Rule(NamedTuple):
    """Fits a host with all its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


DEFAULT_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
                 Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def parse(url: Column) -> tuple[Column, Column]:
    """Host (in lower case, with any port) and path (up to query and fragment) of an address."""
    at = F.instr(url, F.lit("://"))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def match_rules(host: Column, path: Column, rules: tuple[Rule, ...] = DEFAULT_RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, or null.  Meant for lists of some hundred rules."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.text)):
        fits = ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def tokens(host: Column, path: Column) -> Column:
    """Distinct parts of an address: host labels, and words of the path other than numbers."""
    labels = F.transform(F.split(host, r"\."), lambda t: F.concat(F.lit("host:"), t))
    words = F.transform(F.filter(F.split(F.lower(path), r"[^\p{L}\p{N}]+"), lambda t: ~t.rlike(r"^\p{N}*$")),
                        lambda t: F.concat(F.lit("path:"), t))
    return F.array_distinct(F.concat(F.filter(labels, lambda t: t != "host:"), words))


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations of blocked addresses: ``antecedent`` (array), ``confidence``, ``pages`` (blocked ones).

    ``labelled`` has ``tokens`` and the boolean ``blocked``.  Single tokens are
    counted first, then pairs of tokens that have enough blocked pages but do not suffice
    alone.  FP-growth combines only pairs that do not suffice either, as no other pair can
    be part of a longer rule; so tokens that many blocked pages share are not combined in
    every way.
    """
    numbered = labelled.withColumn("page", F.monotonically_increasing_id())
    postings = numbered.select("page", "blocked", F.explode("tokens").alias("token"))
    use = postings.groupBy("token").agg(F.count_if("blocked").alias("pages"), F.count(F.lit(1)).alias("_all"))
    use = materialize(use.where(F.col("pages") >= min_pages).withColumn("confidence", F.col("pages") / F.col("_all")), "url-tokens")
    single = use.where(F.col("confidence") >= min_confidence).select(F.array("token").alias("antecedent"), "confidence", "pages")
    unsure = use.where(F.col("confidence") < min_confidence).select("token")
    items = F.collect_list("token")
    baskets = materialize(postings.join(unsure, "token").groupBy("page", "blocked").agg(items.alias("items")), "url-baskets")
    pairs = F.flatten(F.transform("items", lambda x: F.transform(F.filter("items", lambda y: y > x), lambda y: F.array(x, y))))
    paired = baskets.select("page", "blocked", F.explode(pairs).alias("antecedent"))
    pair_use = paired.groupBy("antecedent").agg(F.count_if("blocked").alias("pages"), F.count(F.lit(1)).alias("_all"))
    pair_use = materialize(pair_use.where(F.col("pages") >= min_pages).withColumn("confidence", F.col("pages") / F.col("_all")), "url-pairs")
    short = single.unionByName(pair_use.where(F.col("confidence") >= min_confidence).select("antecedent", "confidence", "pages"))

    open_pairs = pair_use.where(F.col("confidence") < min_confidence).select("antecedent")
    left = paired.join(open_pairs, "antecedent").groupBy("page", "blocked").agg(F.array_distinct(F.flatten(F.collect_list("antecedent"))).alias("items"))
    left = materialize(left.select(F.when(F.col("blocked"), F.array_append("items", F.lit(BLOCKED))).otherwise(F.col("items")).alias("items")), "url-baskets")
    n_baskets = left.count()
    if not n_baskets:
        return short
    # Half a page less, so that rounding the product up gives min_pages again.
    growth = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / n_baskets, minConfidence=min_confidence)
    found = growth.fit(left).associationRules.where((F.col("consequent") == F.array(F.lit(BLOCKED))) & (F.size("antecedent") > 2))
    long = found.select(F.array_sort("antecedent").alias("antecedent"), "confidence", F.round(F.col("support") * n_baskets).cast("long").alias("pages"))
    rules = materialize(short.where(F.size("antecedent") > 1).unionByName(long), "url-rules")
    shorter = rules.select(F.col("antecedent").alias("part"), F.col("antecedent")[0].alias("token"))
    is_part = (F.size("part") < F.size("antecedent")) & (F.size(F.array_except("part", "antecedent")) == 0)
    covered = rules.select("antecedent", F.explode("antecedent").alias("token")).join(shorter, "token").where(is_part)
    return single.unionByName(rules.join(covered.select("antecedent").distinct(), "antecedent", "left_anti"))


def match_mined(urls: DataFrame, key: str, mined: DataFrame) -> DataFrame:
    """Keys of the addresses (column ``tokens``) that have all tokens of a mined combination."""
    listed = mined.select(F.monotonically_increasing_id().alias("rule"), "antecedent")
    token_use = urls.select(F.explode("tokens").alias("token")).groupBy("token").count()
    filed = (listed.select("*", F.explode("antecedent").alias("token")).join(token_use, "token")
             .groupBy("rule", "antecedent").agg(F.min_by("token", F.struct("count", "token")).alias("token")))
    index = filed.groupBy("token").agg(F.collect_list("antecedent").alias("combinations"))
    postings = urls.select(key, "tokens", F.explode("tokens").alias("token")).join(index, "token")
    hit = F.exists("combinations", lambda c: F.size(F.array_except(c, F.col("tokens"))) == 0)
    return postings.where(hit).select(key).distinct()


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits, and the ``verdict``.

    ``labelled`` has ``url`` and the boolean ``blocked``; it teaches the mined rules,
    which decide where no rule of the list fits.
    """
    host, path = parse(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = split.withColumn("listed", match_rules(F.col("host"), F.col("path"), rules))
    open_urls = judged.where(F.col("listed").isNull()).select("page_id", tokens(F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(labelled.select(tokens(*parse(F.col("url"))).alias("tokens"), "blocked"))
    hits = match_mined(open_urls, "page_id", mined).withColumn("mined", F.lit("block"))
    return judged.join(hits, "page_id", "left").select(
        "page_id", "host", "path", F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined", F.lit("allow")).alias("verdict"))
