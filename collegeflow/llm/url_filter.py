"""Allow or block pages by URL: stated rules first, then rules mined from labelled pages.

Mining treats a URL as a set of tokens (host suffixes, path parts). Tokens that occur on exactly the same
labelled pages are one item, so a path that many pages share is one item however deep it is; a page has an item
if it holds any of its tokens. Items that predict a bad page with enough support and confidence are rules
by themselves; among the others FP-growth finds frequent sets that do. A set that contains another rule adds
nothing and is pruned. Matching uses an inverted index: each rule is filed under its rarest item, so a
page meets only rules that can fit.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no rule and is
allowed; without labels no rule is mined; repeated pages are judged alike.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from collegeflow.llm.common import materialise, read_table

#: (verdict, host, start of the path)
STATED_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)
MIN_SUPPORT = 0.002
MIN_PAGES = 20
MIN_CONFIDENCE = 0.7
BAD = "label=bad"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = STATED_RULES) -> Column:
    """The longest rule that fits, as ``struct(verdict, rule)``, or null."""
    fits = []
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        inside = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        fits.append(F.when(inside, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule_host + rule_path).alias("rule"))))
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: its host's suffixes and the parts of its path, numbers as one."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.concat(F.lit("host="), F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )
    parts = F.transform(
        F.array_remove(F.split(path, "[^A-Za-z0-9\x80-\U0010ffff]+"), ""),
        lambda p: F.concat(F.lit("path="), F.when(p.rlike("^[0-9]+$"), "0").otherwise(p)),
    )
    return F.array_distinct(F.concat(suffixes, parts))


def _frequent_items(labelled: DataFrame, least: int) -> DataFrame:
    """``token``, ``item``, ``n`` and ``n_bad`` (labelled pages) of the tokens on at least ``least`` bad pages."""
    page = F.xxhash64("page")
    counts = labelled.select("page", "bad", F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), F.bit_xor(page).alias("x"), F.sum(F.pmod(page, F.lit(1 << 40))).alias("y")
    )
    return counts.where(F.col("n_bad") >= least).select("token", F.hex(F.xxhash64("n", "x", "y")).alias("item"), "n", "n_bad")


def mine_block_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    min_pages: int = MIN_PAGES,
) -> tuple[DataFrame, DataFrame]:
    """What predicts a bad page, from ``tokens`` and ``bad``: rules (``rule_id``, ``items``), and the ``item`` of each ``token``.

    Support is the share of the labelled pages that fit the rule and are bad; at least ``min_pages``
    pages must do so, so that a few labels prove nothing.
    """
    labelled = materialise(labelled.select("tokens", "bad").withColumn("page", F.monotonically_increasing_id()), "labelled-urls")
    least = max(math.ceil(min_support * labelled.count()), min_pages)
    items = materialise(_frequent_items(labelled, least), "url-items")
    alone = F.col("n_bad") >= F.col("n") * min_confidence
    rules = items.where(alone).select(F.array("item").alias("items")).distinct()
    held = labelled.select("page", "bad", F.explode("tokens").alias("token")).join(items.where(~alone), "token")
    held = held.groupBy("page", "bad").agg(F.collect_set("item").alias("items"))
    held = materialise(held.select(F.when(F.col("bad"), F.concat("items", F.array(F.lit(BAD)))).otherwise(F.col("items")).alias("items")), "url-items")
    pages = held.count()
    if pages >= least:
        model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / pages, minConfidence=min_confidence).fit(held)
        mined = model.associationRules.where(F.element_at("consequent", 1) == BAD).select(F.array_sort("antecedent").alias("items"))
        rules = rules.union(mined)
    rules = materialise(rules.withColumn("rule_id", F.xxhash64("items")), "url-rules")
    wider = match_rules(rules.select(F.col("rule_id").alias("page_id"), "items"), rules, proper=True)
    return rules.join(wider, F.col("rule_id") == F.col("page_id"), "left_anti"), items.select("token", "item")


def match_rules(pages: DataFrame, rules: DataFrame, proper: bool = False) -> DataFrame:
    """``page_id`` of the pages whose ``items`` hold all items of a rule (``proper``: and others)."""
    parts = rules.select("rule_id", F.col("items").alias("needs"), F.explode("items").alias("item"))
    frequency = pages.select(F.explode("items").alias("item")).groupBy("item").count()
    index = parts.join(frequency, "item").groupBy("rule_id", "needs").agg(F.min_by("item", F.struct("count", "item")).alias("item"))
    fits = F.size(F.array_except("needs", "items")) == 0
    if proper:
        fits &= F.size("needs") < F.size("items")
    met = pages.select("page_id", "items", F.explode("items").alias("item")).join(index, "item")
    return met.where(fits).select("page_id").distinct()


def judge_urls(pages: DataFrame, labels: DataFrame, **mining: float) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the stated rule that decides, or null) and ``verdict``.

    ``labels`` holds ``page_id``, ``quality`` and ``toxic``; low quality or toxic is bad.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("tokens", F.when(F.col("host") != "", url_tokens(F.col("host"), F.col("path"))).otherwise(F.array().cast("array<string>")))
    parsed = materialise(parsed.withColumn("stated", stated_rule(F.col("host"), F.col("path"))), "parsed-urls")
    bad = F.coalesce((F.col("quality") == 0) | (F.col("toxic") == 1), F.lit(False)).alias("bad")
    labelled = parsed.join(labels.select("page_id", bad), "page_id").select("tokens", "bad")
    rules, items = mine_block_rules(labelled, **mining)
    used = items.join(rules.select(F.explode("items").alias("item")).distinct(), "item", "left_semi")
    open_pages = parsed.where("stated is null").select("page_id", F.explode("tokens").alias("token"))
    held = open_pages.join(used, "token").groupBy("page_id").agg(F.collect_set("item").alias("items"))
    blocked = match_rules(held, rules)
    blocked = blocked.withColumn("mined", F.lit("block"))
    verdict = F.coalesce("stated.verdict", "mined", F.lit("allow")).alias("verdict")
    return parsed.join(blocked, "page_id", "left").select(
        "page_id", "host", "path", F.col("stated.rule").alias("rule"), verdict
    )


def page_labels(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``labels`` by ``page_id``: the number at the end of a page's path is the ``doc_id`` of its document."""
    number = F.regexp_extract(url_parts(F.col("url"))[1], r"/([0-9]+)(?:\.[a-z]+|/)?$", 1)
    return pages.select("page_id", number.try_cast("long").alias("doc_id")).join(labels, "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of all ``pages``, with rules mined from the labels of their documents."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, page_labels(pages, read_table(spark, data_dir, "labels")))
