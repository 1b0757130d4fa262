"""Filter URLs by rules, and the rest by the ratio of two character models.

URLs that rules allow or block train one variable-order Markov model each. A
character's probability after the last four characters is smoothed with its
probability after the last three, and so on. A URL is judged by the difference of
its two log-likelihoods for each character, against a threshold calibrated on
labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.workspace import materialise

ORDER = 4  # characters of context
WEIGHT = 2.0  # of the shorter context's estimate, in observations
SYMBOLS = 128  # characters that are equally likely without any context
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`where` is a host and the start of a path, as in `example.com/en/`."""

    verdict: str
    where: str

    def fits(self, host: Column, path: Column) -> Column:
        domain, slash, rest = self.where.partition("/")
        return ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + rest)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first `://`, parted at the path and cut at `?` or `#`; the
    host's A-Z are lower-cased. Both are empty for null or a URL without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(url, parts, 1), UPPER, LOWER), F.regexp_extract(url, parts, 2)


def character_grams(urls: DataFrame) -> DataFrame:
    """A row for every character of `address`, after the ORDER characters before it."""
    padded = F.concat(F.lit("^" * ORDER), "address")
    at = F.explode(F.sequence(F.lit(1), F.length("address")))
    return urls.filter("address != ''").select("*", at.alias("at")).withColumn("gram", F.substr(padded, F.col("at"), F.lit(ORDER + 1))).drop("at", "address")


def gram_ratios(training: DataFrame, judged: DataFrame) -> DataFrame:
    """(gram, ratio): log of the accepted over the rejected model's probability of
    the gram's last character, for every gram of `judged`."""
    counts = materialise(character_grams(training).groupBy("gram").agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("allow"), F.count(F.when(F.col("verdict") == "block", 1)).alias("block")), "grams")
    ratios = character_grams(judged).select("gram").distinct().withColumns({"p_allow": F.lit(1 / SYMBOLS), "p_block": F.lit(1 / SYMBOLS)})
    for order in range(ORDER + 1):
        ending = F.substr("gram", F.lit(ORDER + 1 - order), F.lit(order + 1)).alias("ending")
        context = F.substr("gram", F.lit(ORDER + 1 - order), F.lit(order)).alias("context")
        seen = counts.groupBy(ending).agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
        before = counts.groupBy(context).agg(F.sum("allow").alias("all_allow"), F.sum("block").alias("all_block"))
        ratios = ratios.withColumns({"ending": ending, "context": context}).join(seen, "ending", "left").join(before, "context", "left")
        ratios = ratios.select("gram", *(
            ((F.coalesce(side, F.lit(0)) + WEIGHT * F.col(f"p_{side}")) / (F.coalesce(f"all_{side}", F.lit(0)) + WEIGHT)).alias(f"p_{side}") for side in ("allow", "block")))
    return materialise(ratios.select("gram", F.log(F.col("p_allow") / F.col("p_block")).alias("ratio")), "ratios")


def calibrated_threshold(scored: DataFrame) -> float:
    """The score that parts labelled URLs with the least sum of both error rates."""
    bins = scored.groupBy(F.round("score", 2).alias("bin")).agg(
        F.count(F.when(F.col("verdict") == "allow", 1)).alias("allow"), F.count(F.when(F.col("verdict") == "block", 1)).alias("block")).orderBy("bin").collect()  # bounded by the range of log-ratios
    allow, block = sum(b["allow"] for b in bins), sum(b["block"] for b in bins)
    if not allow or not block:
        return 0.0
    best, threshold, lost, caught = 1.0, 0.0, 0, 0
    for low, high in zip(bins, bins[1:], strict=False):
        lost, caught = lost + low["allow"], caught + low["block"]
        if (errors := lost / allow + 1 - caught / block) < best:
            best, threshold = errors, (low["bin"] + high["bin"]) / 2
    return threshold


def filter_urls(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row per page: page_id, host, path, the longest rule that fits (else
    null), the verdict (allow or block) and the models' score.

    A rule fits its host and all subdomains. Without a rule the models decide; a
    URL that is null or has no `://` gives them nothing to read, scores 0 and is
    judged by the threshold like any other. If rules allow or block no page at all,
    the threshold is 0. A page_id names one page, rows repeated with it are
    returned as often as given, and an empty table gives an empty result.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.where)):  # the longest is asked first
        fits = r.fits(F.col("host"), F.col("path"))
        rule, verdict = F.when(fits, r.where).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = materialise(parts.withColumns({"rule": rule, "verdict": verdict}), "urls")

    addresses = judged.select("page_id", "verdict", F.concat("host", "path").alias("address"))
    unseen = F.pmod(F.xxhash64("address"), F.lit(5)) == 0
    ratios = gram_ratios(addresses.filter(F.col("verdict").isNotNull() & ~unseen).drop("page_id"), addresses.select("address"))
    means = materialise(character_grams(addresses.select("address").distinct().withColumn("id", F.xxhash64("address"))).join(ratios, "gram").groupBy("id").agg(F.avg("ratio").alias("score")), "scores")
    scored = addresses.withColumn("id", F.xxhash64("address")).join(means, "id", "left").select("page_id", "verdict", "address", F.coalesce("score", F.lit(0.0)).alias("score"))
    threshold = calibrated_threshold(scored.filter(F.col("verdict").isNotNull() & unseen))
    by_page = judged.withColumn("id", F.xxhash64(F.concat("host", "path"))).join(means, "id", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    return by_page.select("page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("score") >= threshold, "allow").otherwise("block")).alias("verdict"), "score")
