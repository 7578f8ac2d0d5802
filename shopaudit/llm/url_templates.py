"""Web addresses judged by rules, and by what rules say about similar addresses.

Rules name a host and the start of a path.  Addresses that no rule fits are judged by the
template that they share with others.  Templates form a tree for each host, grown from the host
down, one path segment at a time:

1. Variable segments (numbers, dates, identifiers) are wildcards.
2. The branches below a template are compared.  If there are many and each is rare, or if their
   shares of blocked addresses differ from the template's by no more than chance, they are merged
   into one wildcard branch.  What lies below them is merged with them.
3. A template's purity is its share of blocked addresses.  Addresses without a rule, and a small
   constant, count as much as the purity of the template above, so a few examples can't condemn a
   template, and neither can rules that cover only a small part of it.  Above the hosts stands one
   half.  A branch with all of its template's addresses has the same purity.  Templates of high
   purity are rejected.

Everything is a DataFrame expression.  Addresses are counted before they are shuffled, and a
host with most of the pages only has as many rows as different addresses without their numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.staging import staged

REJECT = 0.9            # purity from which a template is rejected
DOUBT = 2.0             # weight of the template above, in addresses
MANY = 20               # branches that make a place variable, if each is rare
RARE = 5
LEVELS = 8              # segments that are generalised; those after them follow their branch
CHANCE = 2.0            # standard errors within which branches count as alike
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
_VARIABLE = r"\d|^[0-9a-f-]{16,}$|^.{40,}$"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (like ``example.com/en/``) that fits, or null.  A rule fits its host
    and all subdomains where the path starts with the rule's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


COUNTS = ("pages", "judged", "blocked")


def _purity(above: Column) -> Column:
    open_weight = F.col("pages") - F.col("judged") + DOUBT
    return (F.col("blocked") + open_weight * above) / (F.col("judged") + open_weight)


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in COUNTS]


def grow_templates(addresses: DataFrame) -> DataFrame:
    """``(host, places, template, purity)`` for addresses counted by host and path segments."""
    everyone = addresses.agg(*_sums()).where("pages > 0").select(_purity(F.lit(0.5)).alias("above"))
    hosts = addresses.groupBy("host").agg(*_sums()).crossJoin(F.broadcast(everyone)).select(      # one row of totals
        "host", _purity(F.col("above")).alias("purity"), F.col("pages").alias("size"))
    grown = staged(addresses.join(hosts, "host").withColumn("template", F.col("host")), "url-hosts")
    deepest = addresses.agg(F.max(F.size("places"))).first()[0] or 0
    for level in range(min(deepest, LEVELS)):
        grown = grown.withColumn("branch", F.get("places", F.lit(level)))
        branches = grown.where("branch IS NOT NULL").groupBy("template", "branch").agg(
            F.first("purity").alias("above"), F.first("size").alias("size"), *_sums())
        whole = branches.groupBy("template").agg(
            F.count("*").alias("branches"), *[F.sum(c).alias(f"all_{c}") for c in COUNTS])
        share = F.col("all_blocked") / F.greatest("all_judged", F.lit(1))
        spread = F.sqrt(share * (1 - share) / F.greatest("judged", F.lit(1)))
        alike = (F.col("judged") > 0) & (F.abs(F.col("blocked") / F.greatest("judged", F.lit(1)) - share) <= CHANCE * spread)
        many = (F.col("branches") >= MANY) & (F.col("all_pages") < RARE * F.col("branches"))
        name = F.when(alike | many, "*").otherwise(F.col("branch"))
        merged = staged(branches.join(whole, "template").withColumn("next", F.concat_ws("/", "template", name)), "url-branches")
        below = merged.groupBy("next").agg(F.first("above").alias("above"), F.first("size").alias("size"), *_sums()).select(
            "next", F.when(F.col("pages") == F.col("size"), F.col("above")).otherwise(_purity(F.col("above"))).alias("next_purity"),
            F.col("pages").alias("next_size"))
        steps = merged.select("template", "branch", "next").join(below, "next")
        grown = staged(grown.join(steps, ["template", "branch"], "left").select(
            "host", "places", *COUNTS, F.coalesce("next", "template").alias("template"),
            F.coalesce("next_purity", "purity").alias("purity"), F.coalesce("next_size", "size").alias("size")), "url-templates")
    return grown.select("host", "places", "template", "purity")


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``(page_id, host, path, rule, verdict, template, purity)``, one row per page.

    ``rules`` maps each rule to ``allow`` or ``block``.  An address that is null or has no
    ``://`` has an empty host and path.  Repeated rows are all judged, and count as often as
    they occur; an empty table gives no rows.
    """
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, F.lit(says)).otherwise(verdict)
    trimmed = F.regexp_replace("path", r"^/+|/+$", "")
    segments = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "/+"))
    pages = (pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                          path_of(F.col(url_col)).alias("path"))
             .withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
             .withColumn("ruled", verdict)
             .withColumn("places", F.transform(segments, lambda s: F.when(s.rlike(_VARIABLE), "*").otherwise(s))))
    addresses = staged(pages.groupBy("host", "places").agg(
        F.count(F.lit(1)).alias("pages"), F.count("ruled").alias("judged"),
        F.count_if(F.col("ruled") == "block").alias("blocked")), "url-addresses")
    return pages.join(grow_templates(addresses), ["host", "places"]).select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(F.col("purity") >= REJECT, "block").otherwise("allow")).alias("verdict"),
        "template", "purity")
