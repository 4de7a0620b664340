"""URL filter: rules for known sites, and for all others the company they keep.

Rules name a host, with all its subdomains, and the beginning of a path.  Hosts
that no rule covers are judged by the graph of hosts.  A personalised PageRank
carries trust from hosts with allowed pages along their links, and another one
carries distrust from hosts with blocked pages against the direction of links,
to those who link to them.  Both are given as the share of a host's whole
PageRank that comes from such hosts, so they lie between 0 and 1 and keep their
meaning however large the graph is.

A host's links are those of its pages, and one to and from its parent domain,
which the same owner runs.  Everything here is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txfraud.llm.scratch import written

DAMPING = 0.85
STEPS = 10
STEPS_AT_ONCE = 5  # steps in one job, between two written tables
PART_LINKS = 10_000  # links of one host that go to one join key
PAGE_PARTS = 32
LEAST_DISTRUST = 0.4  # a host whose links all lead to blocked hosts comes to 0.46

_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_LINK = r"""(?i)<a\s[^<>]*?\bhref\s*=\s*["']?\s*(?:https?:)?//([^"'\s<>/?#]+)"""


def url_host(url: str | Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z in lower case; empty without."""
    return F.translate(F.regexp_extract(_behind_scheme(url), r"^[^/?#]*", 0), *_LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host, up to a question mark or hash; empty without ``://``."""
    return F.regexp_extract(_behind_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _behind_scheme(url: str | Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def rule_for(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """``rule`` and its ``verdict``: the longest rule that fits, or nulls.

    ``rules`` are written by hand, such as ``{"example.org/ads/": "block"}``.
    A rule fits its host and the subdomains of it where the path begins with
    the rule's.  Of equally long rules, the one with the longer host wins.
    """
    chosen = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    for rule in sorted(rules, key=lambda r: (len(r), r.find("/"))):
        site, slash, rest = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(rules[rule]).alias("verdict"))).otherwise(chosen)
    return chosen


def page_links(pages: DataFrame, host: str = "host", html: str = "html") -> DataFrame:
    """``src, dst, links``: how many links the pages of one host have to another host."""
    found = pages.select(
        F.col(host).alias("src"), F.explode(F.regexp_extract_all(html, F.lit(_LINK), F.lit(1))).alias("dst")
    ).withColumn("dst", F.translate("dst", *_LOWER))
    return found.where("src != dst and src != ''").groupBy("src", "dst").agg(F.count(F.lit(1)).alias("links"))


def domain_links(hosts: DataFrame, host: str = "host") -> DataFrame:
    """``src, dst, links``: one link from every host to its parent domain and one back, up to two labels."""
    labels = F.split(host, r"\.")
    lineage = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
        lambda i: F.struct(
            F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("child"),
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("parent"),
        ),
    )
    named = F.size(labels) > 2, ~F.col(host).rlike(r"(^|\.)[0-9]+(:[0-9]+)?$")
    steps = hosts.where(named[0] & named[1]).select(F.inline(lineage)).where(F.col("parent").contains(".")).distinct()
    pair = lambda a, b: F.struct(F.col(a).alias("src"), F.col(b).alias("dst"), F.lit(1).cast("long").alias("links"))
    return steps.select(F.inline(F.array(pair("child", "parent"), pair("parent", "child"))))


def _graph(links: DataFrame) -> DataFrame:
    """Links both ways, ``along`` true and false, with the share of the source's score that each carries.

    A host with many links has them dealt to ``parts`` of a bounded number, so
    that no join key collects them all.
    """
    both = F.array(
        F.struct(F.lit(True).alias("along"), F.col("src"), F.col("dst"), F.col("links")),
        F.struct(F.lit(False).alias("along"), F.col("dst").alias("src"), F.col("src").alias("dst"), F.col("links")),
    )
    edges = links.groupBy("src", "dst").agg(F.sum("links").alias("links")).select(F.inline(both))
    out = edges.groupBy("along", "src").agg(
        F.sum("links").alias("all"), F.ceil(F.count(F.lit(1)) / PART_LINKS).cast("int").alias("parts")
    )
    return edges.join(out, ["along", "src"]).select(
        "along", "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "parts", "dst",
        (F.col("links") / F.col("all")).alias("share"),
    )


def host_scores(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, steps: int = STEPS) -> DataFrame:
    """``host, trust, distrust`` of every host of the two tables.

    ``seeds`` has one row per ``host`` with ``trusted`` and ``blocked``, the
    shares of its pages that rules allow and block; ``links`` has ``src``,
    ``dst`` and ``links``.  A walk of ``steps`` steps starts on every host.  At
    each step a part ``damping`` of the score goes on over the links.  A host
    without links has its own shares as scores.
    """
    edges = written(_graph(links), "host_links")
    ends = edges.where("along").select(F.inline(F.array(F.struct(F.col("src").alias("host")), F.struct(F.col("dst").alias("host")))))
    given = seeds.select("host", "trusted", "blocked").unionByName(ends.distinct(), allowMissingColumns=True)
    hosts = given.groupBy("host").agg(*[F.coalesce(F.max(c), F.lit(0.0)).alias(c) for c in ("trusted", "blocked")])
    ways = F.array(
        F.struct(F.lit(True).alias("along"), F.col("trusted").alias("seed")),
        F.struct(F.lit(False).alias("along"), F.col("blocked").alias("seed")),
    )
    parts = edges.groupBy("along", F.col("src").alias("host")).agg(F.max("parts").alias("parts"))
    start = hosts.select("host", F.inline(ways)).join(parts, ["along", "host"], "left")
    start = written(start.withColumn("parts", F.coalesce("parts", F.lit(0))), "host_seeds")
    fresh = start.select(
        "along", "host", "parts", F.lit(1 - damping).alias("whole"), ((1 - damping) * F.col("seed")).alias("seeded")
    )
    state = fresh
    for step in range(1, steps + 1):
        sent = state.where("parts > 0").select(
            "along", F.col("host").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "whole", "seeded"
        )
        arriving = sent.join(edges.drop("parts"), ["along", "src", "part"]).select(
            "along", F.col("dst").alias("host"), F.lit(0).alias("parts"),
            *[(damping * F.col("share") * F.col(c)).alias(c) for c in ("whole", "seeded")],
        )
        state = fresh.unionByName(arriving).groupBy("along", "host").agg(
            F.max("parts").alias("parts"), F.sum("whole").alias("whole"), F.sum("seeded").alias("seeded")
        )
        if step % STEPS_AT_ONCE == 0 or step == steps:
            state = written(state, "host_scores")
    share = F.col("seeded") / F.col("whole")
    return state.groupBy("host").agg(
        F.max(F.when(F.col("along"), share)).alias("trust"), F.max(F.when(~F.col("along"), share)).alias("distrust")
    )


def judge_pages(pages: DataFrame, rules: dict[str, str], key: str = "page_id", least_distrust: float = LEAST_DISTRUST) -> DataFrame:
    """``key, host, path, rule, verdict`` for every row of ``pages`` (``key``, ``url``, ``html``).

    ``verdict`` is the rule's, ``allow`` or ``block``.  Without a rule, pages are
    blocked on a host whose distrust is at least ``least_distrust`` and exceeds
    its trust.  A null url, or one without a host, fits no rule and is allowed.
    Repeated rows are judged alike and all returned.
    """
    own = pages.select(key, url_host("url").alias("host"), url_path("url").alias("path"), "html")
    own = own.withColumn("_by", rule_for(F.col("host"), F.col("path"), rules))
    share = lambda verdict: F.avg(F.coalesce((F.col("_by.verdict") == verdict).cast("double"), F.lit(0.0)))
    seeds = own.where("host != ''").groupBy("host").agg(share("allow").alias("trusted"), share("block").alias("blocked"))
    seeds = written(seeds, "host_rules")
    scores = host_scores(seeds, page_links(own).unionByName(domain_links(seeds)))
    blocked = scores.where((F.col("distrust") >= least_distrust) & (F.col("distrust") > F.col("trust")))
    # A host may have a third of all pages: they are dealt to several copies of its row.
    blocked = blocked.select("host", F.explode(F.sequence(F.lit(0), F.lit(PAGE_PARTS - 1))).alias("_part"), F.lit("block").alias("_found"))
    judged = own.withColumn("_part", F.pmod(F.xxhash64(key, "path"), F.lit(PAGE_PARTS)).cast("int")).drop("html")
    return judged.join(blocked, ["host", "_part"], "left").select(
        key, "host", "path", F.col("_by.rule").alias("rule"),
        F.coalesce("_by.verdict", "_found", F.lit("allow")).alias("verdict"),
    )
