"""URL filter: address rules first, then trust and distrust that spread over links between hosts.

Rules name a host, with all its subdomains, and the start of a path.  Hosts whose
pages the rules mostly allow are trusted, hosts whose pages they mostly block are
distrusted.  Trust flows along links (a trusted host links to good hosts) and
distrust flows against them (whoever links to bad hosts is suspect), both as
personalised PageRank.  Pages no rule speaks about follow their host's balance.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.tables import join_side_table
from tickertone.session import cut_lineage

FOLLOW = 0.85
# Scores are settled when a round changes them by less than this in total; those of a kind add up to 1 at most.
SETTLED = 1e-6
# A host is blocked if its distrust is more than this many times its trust.
TOLERANCE = 1.0
# Addresses that begin with // take the scheme of their page.
_LINK = r"""(?i)href\s*=\s*["']?\s*((?:https?:)?//[^"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """``address`` is a host and the start of a path, such as ``example.org/news/``."""

    verdict: str
    address: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, start = self.address.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)


def host_of(url: Column) -> Column:
    """Lower-cased host; empty if there is no ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """Links between different hosts (``source``, ``target``, ``links``) in the pages' ``host`` and ``html``."""
    address = F.when(F.col("to").startswith("//"), F.concat(F.lit("http:"), "to")).otherwise(F.col("to"))
    return (pages.where("host <> ''").select("host", F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("to"))
            .groupBy(F.col("host").alias("source"), host_of(address).alias("target"))
            .agg(F.count(F.lit(1)).alias("links")).where("target <> '' and source <> target"))


def spread_trust(links: DataFrame, seeds: DataFrame, follow: float = FOLLOW,
                 rounds: int | None = None) -> DataFrame:
    """Personalised PageRank of trust along the links and of distrust against them.

    ``seeds`` has ``host``, ``kind`` (trust or distrust) and ``weight``.  Returns
    ``host``, ``kind`` and ``score``; weights of a kind add up to 1 at the start.
    Without a number of ``rounds`` it goes on until no new host is reached and the
    scores are settled.
    """
    ways = links.select(F.lit("trust").alias("kind"), F.col("source").alias("host"), F.col("target").alias("next"), "links")
    ways = ways.unionByName(links.select(F.lit("distrust").alias("kind"), F.col("target").alias("host"),
                                         F.col("source").alias("next"), "links"))
    totals = ways.groupBy("kind", "host").agg(F.sum("links").alias("total"))
    ways = cut_lineage(ways.join(totals, ["kind", "host"])
                       .select("kind", "host", "next", (F.col("links") / F.col("total")).alias("share")))
    sums = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    start = cut_lineage(seeds.join(F.broadcast(sums), "kind")  # one row for each kind
                        .select("kind", "host", (F.col("weight") / F.col("total")).alias("score")))
    none = F.lit(0.0)
    scores, done = start, 0
    while rounds is None or done < rounds:
        moved = (scores.join(ways, ["kind", "host"])
                 .select("kind", F.col("next").alias("host"), (follow * F.col("score") * F.col("share")).alias("score"),
                         none.alias("before"), F.lit(False).alias("known")))
        seeded = start.select("kind", "host", ((1 - follow) * F.col("score")).alias("score"), none.alias("before"),
                              F.lit(False).alias("known"))
        earlier = scores.select("kind", "host", none.alias("score"), F.col("score").alias("before"), F.lit(True).alias("known"))
        found = cut_lineage(moved.unionByName(seeded).unionByName(earlier).groupBy("kind", "host").agg(
            F.sum("score").alias("score"), F.sum("before").alias("before"), F.max("known").alias("known")))
        scores, done = found.select("kind", "host", "score"), done + 1
        if rounds is None:
            change, new = found.agg(F.sum(F.abs(F.col("score") - F.col("before"))), F.count_if(~F.col("known"))).first()
            if not new and (change or 0) < SETTLED:
                break
    return scores


def judge_pages(pages: DataFrame, rules: list[Rule], tolerance: float = TOLERANCE) -> DataFrame:
    """Allow or block every page by its address, else by its host's place in the link graph.

    Reads ``page_id``, ``url`` and ``html``.  Returns ``page_id``, ``host``,
    ``path``, ``rule`` (the longest that fits, else null), ``verdict``, and the
    host's ``trust`` and ``distrust``.  Hosts that neither kind reaches are
    allowed.  A null url, or one without ``://``, has an empty host and path and
    is allowed; a null html has no links.
    """
    pages = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    longest_first = sorted(rules, key=lambda r: (-len(r.address), r.address))
    nothing = F.lit(None).cast("string")

    def first_fit(value) -> Column:
        return reduce(lambda rest, r: F.when(r.fits(F.col("host"), F.col("path")), value(r)).otherwise(rest),
                      reversed(longest_first), nothing)

    judged = pages.select("page_id", "host", "path", first_fit(lambda r: F.lit(r.address)).alias("rule"),
                          first_fit(lambda r: F.lit(r.verdict)).alias("ruled"))
    by_host = judged.where("host <> ''").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("ruled") == "allow").alias("allowed"),
        F.count_if(F.col("ruled") == "block").alias("blocked"))
    kind = (F.when(F.col("allowed") > F.col("blocked"), "trust").when(F.col("blocked") * 2 > F.col("n"), "distrust"))
    seeds = by_host.select("host", kind.alias("kind"), F.lit(1.0).alias("weight")).where("kind is not null")
    scores = spread_trust(host_links(pages), cut_lineage(seeds))

    def of(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)

    balance = cut_lineage(scores.groupBy("host").agg(of("trust"), of("distrust")))
    known = {c: F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust")}
    by_links = F.when(F.col("distrust") > tolerance * F.col("trust"), "block").otherwise("allow")
    return (join_side_table(judged, balance, "host").withColumns(known)
            .select("page_id", "host", "path", "rule", F.coalesce("ruled", by_links).alias("verdict"), "trust", "distrust"))
