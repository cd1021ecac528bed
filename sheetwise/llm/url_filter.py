"""Judge web pages by their addresses: listed rules first, learnt path templates for the rest.

The rules' verdicts label a part of the pages. For each host a tree of path templates is grown level
by level: segments that few pages share become a wildcard, and segments whose labelled pages do not
differ significantly from their siblings' are merged into one branch. A template whose smoothed share
of blocked pages is high is rejected with all its unlabelled pages.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sheetwise.sources.tables import read_table

RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"),
         ("net/fr/", "block"))
_ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class TemplateSettings:
    """A segment stands for itself if it holds ``least_share`` of its parent's pages and ``least_pages``."""

    least_share: float = 0.02
    least_pages: int = 5
    deviations: float = 1.96
    prior_pages: float = 10.0
    reject_from: float = 0.8


def with_address(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for null addresses or those without '://'."""
    text = F.coalesce(F.col(url), F.lit(""))
    return (pages.withColumn("host", F.translate(F.regexp_extract(text, _ADDRESS, 1), _UPPER, _UPPER.lower()))
            .withColumn("path", F.regexp_extract(text, _ADDRESS, 2)))


def matching_rule(rules: tuple[tuple[str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, says in sorted(rules, key=lambda r: len(r[0])):
        host, slash, path = name.partition("/")
        fits = ((F.col("host") == host) | F.endswith(F.col("host"), F.lit("." + host))) \
            & F.startswith(F.col("path"), F.lit(slash + path))
        rule, verdict = F.when(fits, F.lit(name)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def path_templates(pages: DataFrame, settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """Give each distinct (host, path) its template; ``pages`` has host, path, and label (1 blocked, 0 allowed, null).

    The tree grows until no branch is left to split. A branch of one path, or of fewer than ``least_pages``
    pages, ends in '/**'. Only counts are grouped, so a host with most of the pages is no burden.
    """
    counted = pages.groupBy("host", "path").agg(
        F.count("*").alias("pages"), F.count("label").alias("labelled"),
        F.coalesce(F.sum("label"), F.lit(0)).alias("blocked"))
    tree = (counted.withColumn("template", F.lit("")).withColumn("parts", F.split(F.btrim("path", F.lit("/")), "/"))
            .withColumn("part", F.col("parts")[0]).checkpoint())
    sums = [F.sum(c).alias(c) for c in ("pages", "labelled", "blocked")]
    level = 0
    # ``part`` is a path's next segment, and null once its template is complete.
    while not tree.filter("part is not null").isEmpty():
        level += 1
        parents = (tree.groupBy("host", "template")
                   .agg(F.count("*").alias("paths"), *[F.sum(c).alias(f"all_{c}") for c in ("pages", "labelled", "blocked")])
                   .filter((F.col("paths") > 1) & (F.col("all_pages") >= settings.least_pages)))
        branches = tree.filter("part is not null").groupBy("host", "template", "part").agg(*sums).join(parents, ["host", "template"])
        stable = (F.col("pages") >= settings.least_pages) & (F.col("pages") >= settings.least_share * F.col("all_pages"))
        rate = F.try_divide("all_blocked", "all_labelled")
        spread = F.sqrt(rate * (1 - rate) / F.greatest("labelled", F.lit(1)))
        similar = (F.col("labelled") > 0) & (F.abs(F.col("blocked") / F.greatest("labelled", F.lit(1)) - rate)
                                             <= settings.deviations * spread)
        named = branches.select("host", "template", "part", F.when(~stable, "*").when(similar, "+").otherwise(F.col("part")).alias("name"))
        longer = F.concat("template", F.lit("/"), F.coalesce("name", F.lit("**")))
        tree = (tree.join(named, ["host", "template", "part"], "left")
                .select("host", "path", "pages", "labelled", "blocked", "parts",
                        F.when(F.col("part").isNull(), F.col("template")).otherwise(longer).alias("template"),
                        F.when(F.col("name").isNotNull(), F.try_element_at("parts", F.lit(level + 1))).alias("part")).checkpoint())
    return tree.select("host", "path", "template", "pages", "labelled", "blocked")


def judge_pages(pages: DataFrame, rules: tuple[tuple[str, str], ...] = RULES,
                settings: TemplateSettings = TemplateSettings()) -> DataFrame:
    """Judge every page (page_id, url) as allow or block.

    Returns page_id, host, path, ``rule`` (null if none fits), ``verdict``, ``template`` and
    ``blocked_share`` (smoothed, of the template). Without labelled pages everything unlisted is allowed.
    Repeated rows each get a verdict; other columns are not read; an empty table gives an empty result.
    """
    rule, verdict = matching_rule(rules)
    listed = with_address(pages.select("page_id", "url")).select("page_id", "host", "path", rule.alias("rule"), verdict.alias("listed"))
    label = F.when(F.col("listed").isNotNull(), (F.col("listed") == "block").cast("int"))
    leaves = path_templates(listed.select("host", "path", label.alias("label")), settings)
    overall = leaves.agg(F.coalesce(F.try_divide(F.sum("blocked"), F.sum("labelled")), F.lit(0.0)).alias("usual"))
    share = (F.col("bad") + settings.prior_pages * F.col("usual")) / (F.col("known") + settings.prior_pages)
    purity = (leaves.groupBy("host", "template").agg(F.sum("blocked").alias("bad"), F.sum("labelled").alias("known"))
              .join(F.broadcast(overall)).select("host", "template", share.alias("blocked_share")))
    judged = leaves.select("host", "path", "template").join(purity, ["host", "template"])
    learnt = F.when(F.col("blocked_share") >= settings.reject_from, "block").otherwise("allow")
    return (listed.join(judged, ["host", "path"])
            .select("page_id", "host", "path", "rule", F.coalesce("listed", learnt).alias("verdict"), "template", "blocked_share"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge all pages of a folder by the standing rules and the templates they teach."""
    return judge_pages(read_table(spark, root, "pages"))
