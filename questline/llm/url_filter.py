"""Allow or block web pages by url rules and by how their hosts are linked.

A rule names a host and the start of a path. It holds for that host and all its
subdomains; where several hold for a page, the longest wins.

Pages without a rule are judged by their host. Trust starts at the hosts of allowed
pages and follows links forwards: who is linked from trusted hosts is trusted.
Distrust starts at the hosts of blocked pages and follows links backwards: who
links to blocked hosts is distrusted. Both are personalised PageRank over host
edges. Edges are links between hosts found in the pages, and the bond between a
host and its parent domain. A host whose distrust exceeds its trust is blocked.

Defined cases: a NULL url or html has no host and no links; a page without a host
is allowed; hosts that no seed reaches are allowed; rows that repeat a page are
judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from questline.session import checkpoint_root
from questline.sources.tables import read_table

Rule = tuple[str, str, str]

# (verdict, host, start of the path)
RULES: tuple[Rule, ...] = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

RESTART = 0.15
ROUNDS = 12
ROUNDS_PER_CHECKPOINT = 4


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parents(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )


def match_rules(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``pages`` (with ``host`` and ``path``) with ``rule`` and ``rule_verdict``, NULL where none holds.

    Rules meet each distinct host through the domains above it, so a long rule list is
    an ordinary join; a page then looks only at the rules of its own host.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(list(rules), "verdict string, domain string, start string")
    hosts = pages.select("host").filter("host != ''").distinct()
    of_host = (
        hosts.select("host", F.explode(_parents(F.col("host"))).alias("domain"))
        .join(listed, "domain")
        .groupBy("host")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        (F.length("domain") + F.length("start")).alias("size"),
                        F.concat("domain", "start").alias("rule"),
                        "start",
                        "verdict",
                    )
                ),
                asc=False,
            ).alias("rules")
        )
    )
    best = F.get(F.filter("rules", lambda r: F.col("path").startswith(r["start"])), F.lit(0))
    return (
        pages.join(of_host, "host", "left")
        .withColumn("best_", best)
        .select(*pages.columns, F.col("best_.rule").alias("rule"), F.col("best_.verdict").alias("rule_verdict"))
    )


def host_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) edges from ``host`` and ``html``: links between hosts, and host to parent domain and back."""
    links = F.regexp_extract_all(F.col("html"), F.lit(r"""(?i)(?:href|src)\s*=\s*["']?((?:[a-z]+:)?//[^/?#"'\s>]+)"""), F.lit(1))
    linked = pages.select(F.col("host").alias("src"), F.explode(links).alias("url")).select(
        "src", url_host(F.concat(F.lit(":"), F.regexp_extract("url", "//.*", 0))).alias("dst")
    )
    domains = _parents(F.col("host"))
    # the last label alone is a registry, not somebody's domain
    parents = (
        pages.select("host")
        .distinct()
        .select(F.explode(F.arrays_zip(domains.alias("low"), F.slice(domains, 2, F.size(domains)).alias("high"))).alias("e"))
        .select(F.col("e.low").alias("src"), F.col("e.high").alias("dst"))
        .filter(F.col("dst").contains("."))
        .distinct()
    )
    back = parents.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return linked.unionByName(parents).unionByName(back).filter("src != '' and dst != '' and src != dst").distinct()


def personalised_rank(edges: DataFrame, seeds: DataFrame, rounds: int = ROUNDS, restart: float = RESTART) -> DataFrame:
    """(host, rank): where a walk along ``edges`` that restarts at the seeds is found.

    ``seeds`` holds (host, weight). Only hosts that the walk has reached have a row.
    Sums go through partial aggregation, so a host with very many links costs no more
    than its share of the edges.
    """
    total = seeds.agg(F.sum("weight")).first()[0]
    if not total:
        return seeds.select("host", F.lit(0.0).alias("rank"))
    start = seeds.select("host", (F.col("weight") / total).alias("rank"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    steps = edges.join(out, "src").select("src", "dst", (1 / F.col("degree")).alias("share")).checkpoint(eager=True)
    rank = start
    for i in range(1, rounds + 1):
        moved = steps.join(rank.withColumnRenamed("host", "src"), "src").select(
            F.col("dst").alias("host"), ((1 - restart) * F.col("rank") * F.col("share")).alias("rank")
        )
        restarts = start.select("host", (restart * F.col("rank")).alias("rank"))
        rank = moved.unionByName(restarts).groupBy("host").agg(F.sum("rank").alias("rank"))
        if i % ROUNDS_PER_CHECKPOINT == 0:
            rank = rank.checkpoint(eager=True)
    return rank


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and the host's ``trust`` and ``distrust``.

    The html is read for its links only and left out of the result, so that it never moves
    between tasks; join it back by the page's id where it is needed.
    """
    checkpoint_root(pages.sparkSession)
    added = ("host", "path", "rule", "verdict", "trust", "distrust")
    kept = [c for c in pages.columns if c not in (*added, html_col)]
    located = pages.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"),
        F.col(html_col).alias("html"),
        url_host(F.col(url_col)).alias("host"),
        url_path(F.col(url_col)).alias("path"),
    )
    ruled = match_rules(located.drop("html"), rules)
    seeds = match_rules(located.select("host", "path"), rules).filter("rule is not null").groupBy("host").agg(
        F.sum(F.when(F.col("rule_verdict") == "allow", 1.0).otherwise(0.0)).alias("allow"),
        F.sum(F.when(F.col("rule_verdict") == "block", 1.0).otherwise(0.0)).alias("block"),
    ).checkpoint(eager=True)
    edges = host_edges(located).checkpoint(eager=True)
    backwards = edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    trusted = seeds.filter("allow > 0").select("host", F.col("allow").alias("weight"))
    blocked = seeds.filter("block > 0").select("host", F.col("block").alias("weight"))
    trust = personalised_rank(edges, trusted).withColumnRenamed("rank", "trust")
    distrust = personalised_rank(backwards, blocked).withColumnRenamed("rank", "distrust")
    ranks = trust.join(distrust, "host", "full")
    known = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    by_host = F.when(known[1] > known[0], "block").otherwise("allow")
    return ruled.join(ranks, "host", "left").select(
        *[F.col("page")[c].alias(c) for c in kept],
        "host",
        "path",
        "rule",
        F.coalesce("rule_verdict", by_host).alias("verdict"),
        known[0].alias("trust"),
        known[1].alias("distrust"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every web page, by rule or by its host's links."""
    return judge_pages(read_table(spark, tables_dir, "pages")).select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")
