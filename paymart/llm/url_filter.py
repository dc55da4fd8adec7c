"""URL filtering by host and path rules and by learned token combinations.

Given rules decide first: the longest one that fits wins. Other URLs are judged
by association rules. FP-growth mines combinations of URL tokens that go with
bad pages; rules with enough support and confidence are kept, without those
that a shorter rule already covers. An inverted index finds the rules of a URL:
each rule is filed under one of its tokens, the rarest.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.storage import stored

#: Bad pages that a rule needs, however many are labelled.
MIN_BAD_PAGES = 9
#: Of the lower end of the 95 % interval of a rule's confidence.
MIN_CONFIDENCE = 0.7
_Z2 = 1.96**2
#: Marks a bad page among the tokens; a token never has a space.
BAD = "bad page"
ALLOW, BLOCK = "allow", "block"


def host_of(url: Column) -> Column:
    """What follows ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The verdict and rule, such as ("block", "example.org/es/"), that fits best.

    A rule fits its host and all subdomains if the path starts with the rule's.
    NULL when none fits. ``rules`` is a short policy: each is tested in turn.
    """
    kind = "struct<verdict: string, rule: string>"
    found = F.lit(None).cast(kind)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(url: Column) -> Column:
    """Distinct lower-case parts of a URL between marks, without plain numbers."""
    parts = F.split(F.lower(F.coalesce(url, F.lit(""))), r"[^\p{L}\p{N}_-]+")
    return F.array_distinct(F.filter(parts, lambda t: (t != "") & ~t.rlike(r"^\d+$")))


def mine_rules(
    labelled: DataFrame, min_bad_pages: int = MIN_BAD_PAGES, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Token combinations that mark bad pages: ``tokens``, ``confidence``, ``support``.

    ``labelled`` has ``tokens`` (an array) and ``bad`` (a boolean). ``support`` is
    the share of all labelled URLs that are bad and hold the tokens. A rule's
    confidence is the lower end of its 95 % interval, so a few URLs prove nothing.
    """
    total = labelled.count()
    # With fewer bad URLs than this, no rule reaches the confidence.
    needed = max(min_bad_pages, math.ceil(_Z2 * min_confidence / (1 - min_confidence)))
    min_support = min(1.0, (needed - 0.5) / max(total, 1))
    items = F.when(F.col("bad"), F.concat("tokens", F.array(F.lit(BAD)))).otherwise(F.col("tokens"))
    model = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(labelled.select(items.alias("items")))
    share, n = F.col("confidence"), F.col("support") * total / F.col("confidence")
    spread = F.sqrt(_Z2 * (share * (1 - share) / n + _Z2 / (4 * n * n)))
    found = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BAD))).select(
        F.array_sort("antecedent").alias("tokens"),
        ((share + _Z2 / (2 * n) - spread) / (1 + _Z2 / n)).alias("confidence"),
        "support",
    )
    found = stored(found.filter(F.col("confidence") >= min_confidence), "url-rules")
    # A rule is needless when its tokens include another's of no less confidence. Frequent
    # combinations are few, and each is compared by its subsets' tokens.
    shorter = found.select(F.col("tokens").alias("part"), F.col("confidence").alias("c"), F.col("tokens")[0].alias("token"))
    longer = found.select("tokens", "confidence", F.explode("tokens").alias("token"))
    covered = (
        longer.join(shorter, "token")
        .filter((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0))
        .filter("c >= confidence")
        .select("tokens")
    )
    return found.join(covered, "tokens", "left_anti")


def _index(rules: DataFrame, labelled: DataFrame) -> DataFrame:
    """``token`` and ``filed``: the rules whose rarest token it is."""
    seen = labelled.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    filed = (
        rules.select("tokens", "confidence", F.explode("tokens").alias("token"))
        .join(seen, "token")
        .groupBy("tokens", "confidence")
        .agg(F.min(F.struct("n", "token")).getField("token").alias("token"))
    )
    return filed.groupBy("token").agg(F.collect_list(F.struct("tokens", "confidence")).alias("filed"))


def judge_urls(
    pages: DataFrame,
    labels: DataFrame,
    rules: Sequence[tuple[str, str]] = (),
    id_col: str = "page_id",
    url_col: str = "url",
    label_id_col: str = "doc_id",
    min_bad_pages: int = MIN_BAD_PAGES,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """One row per row of ``pages``: whether its URL is allowed or blocked.

    ``labels`` holds page ids with ``quality`` and ``toxic``; a page is bad when
    quality is 0 or toxic is 1. Columns: the id, ``host``, ``path``, ``rule``
    (the given rule that decides, else NULL), ``verdict`` and ``bad_share`` (the
    highest confidence of a learned rule that fits, else NULL). A NULL URL, or
    one without ``://``, has an empty host and path and is judged by its tokens.
    Without labels nothing is learned and the rest is allowed.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")).withColumn("tokens", url_tokens(F.col("url")))
    bad = (
        labels.groupBy(F.col(label_id_col).alias("id"))
        .agg(F.max((F.coalesce("quality", F.lit(1)) == 0) | (F.coalesce("toxic", F.lit(0)) == 1)).alias("bad"))
        .na.drop()
    )
    labelled = stored(urls.select("id", "tokens").join(bad, "id"), "labelled-urls")
    learned = mine_rules(labelled, min_bad_pages, min_confidence) if labelled.take(1) else None
    if learned is None:
        judged = urls.select("id", "url", F.lit(None).cast("double").alias("bad_share"))
    else:
        index = stored(_index(learned, labelled), "url-rule-index")
        # Equal URLs are judged once.
        fits = lambda rule: F.size(F.array_except(rule["tokens"], F.col("tokens"))) == 0
        best = F.array_max(F.transform(F.filter("filed", fits), lambda rule: rule["confidence"]))
        shares = (
            urls.select("tokens")
            .distinct()
            .select("tokens", F.explode("tokens").alias("token"))
            .join(index, "token")
            .groupBy("tokens")
            .agg(F.max(best).alias("bad_share"))
            .filter("bad_share IS NOT NULL")
        )
        judged = urls.join(stored(shares, "url-shares"), "tokens", "left")
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    found = judged.select("id", host.alias("host"), path.alias("path"), "bad_share").withColumn(
        "given", longest_rule(F.col("host"), F.col("path"), rules)
    )
    verdict = F.when(F.col("bad_share").isNotNull(), F.lit(BLOCK)).otherwise(F.lit(ALLOW))
    return found.select(
        F.col("id").alias(id_col),
        "host",
        "path",
        F.col("given.rule").alias("rule"),
        F.coalesce("given.verdict", verdict).alias("verdict"),
        "bad_share",
    )
