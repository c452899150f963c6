"""Allow or block pages by URL, and propagate each block to the page's aliases.

Redirects and canonical links join addresses into connected components, so a site cannot bypass a
rule by using another URL. Everything here is a DataFrame operation.
"""

from collections.abc import Iterable
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    inline,
    length,
    lit,
    right,
    startswith,
    struct,
)

from stockfeed.llm.urls import (
    parse_address,
    extract_alias_hrefs,
    get_host_suffixes,
    normalize_address,
    resolve_href,
)
from stockfeed.operators.components import connected_components
from stockfeed.operators.evaluation import let
from stockfeed.operators.skew import skew_aware_join, join_summary
from stockfeed.storage.workspace import checkpoint

# The DNS name length limit, so no rule can match a longer host suffix.
_MAX_DOMAIN_LENGTH = 253


class Rule(NamedTuple):
    """Matches the lower-case ``host`` and its subdomains when the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a few rules. Read large rule lists from files instead."""
    rules_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rules_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(typed_rules))


def classify_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``alias_of`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``rules`` has the columns of ``Rule``; and
    ``redirects`` has the ``url`` and ``location`` of HTTP redirects seen by a crawler.

    The longest matching rule applies, and allow wins a tie. An explicitly allowed page stays
    allowed regardless of its aliases. A page with no matching rule is blocked if a rule blocks any
    address in its component, crawled or not; ``alias_of`` is then the lexicographically smallest
    such address. All other pages are allowed.

    A null URL, or one without ``://``, has an empty host and path, no rule and no aliases. Null
    ``html`` declares no aliases. Rules with a null field or an unknown verdict are ignored.
    Duplicate pages and null ids are preserved in the output.
    """
    parsed_pages = checkpoint(
        pages.select(
            "page_id",
            parse_address(col("url")).alias("address"),
            extract_alias_hrefs(col("html")).alias("hrefs"),
        )
    )
    edges = checkpoint(_build_alias_edges(parsed_pages, redirects))
    linked_addresses = edges.select(explode(array("address", "target")))
    rule_matches = checkpoint(
        _match_best_rules(parsed_pages.select("address").union(linked_addresses), rules)
    )
    verdicts = rule_matches.join(
        _find_blocked_components(edges, rule_matches), "address", "full"
    )
    return skew_aware_join(parsed_pages, verdicts, ["address"], "left").selectExpr(
        "page_id",
        "address.host",
        "address.path",
        "rule",
        "coalesce(verdict, if(blocked IS NULL, 'allow', 'block')) AS verdict",
        "if(rule IS NULL, blocked, NULL) AS alias_of",
    )


def _build_alias_edges(
    parsed_pages: DataFrame, redirects: DataFrame | None
) -> DataFrame:
    """Build edges between normalized aliases, and from each page's address to its normalized form."""
    hrefs = parsed_pages.select("address", explode("hrefs").alias("href"))
    edges = hrefs.select(
        "address", resolve_href(col("href"), col("address")).alias("target")
    )
    if redirects is not None:
        parsed_redirects = redirects.select(
            parse_address(col("url")).alias("address"), "location"
        ).dropna()
        edges = edges.union(
            parsed_redirects.select(
                "address", resolve_href(col("location"), col("address"))
            )
        )
    normalized_edges = edges.select(
        *(let(col(name), normalize_address).alias(name) for name in edges.columns)
    )
    raw_to_normalized = parsed_pages.select(
        "address", normalize_address(col("address"))
    )
    edges = normalized_edges.union(raw_to_normalized)
    return edges.where("address.host != '' AND target.host != '' AND address != target")


def _match_best_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-priority ``rule`` and its ``verdict`` for each distinct matched address."""
    valid_rules = (
        rules.select("host", "path", "verdict")
        .where("verdict IN ('allow', 'block')")
        .dropna()
    )
    domains = get_host_suffixes(right("address.host", lit(_MAX_DOMAIN_LENGTH + 1)))
    by_domain = addresses.where("address.host != ''").withColumn(
        "host", explode(domains)
    )
    rule = concat("host", "path")
    priority = struct(
        length(rule), col("verdict") == "allow", rule.alias("rule"), "verdict"
    )
    return (
        join_summary(by_domain, valid_rules, ["host"])
        .where(startswith("address.path", "path"))
        .groupBy("address")
        .agg(F.max(priority).alias("best"))
        .select("address", "best.rule", "best.verdict")
    )


def _find_blocked_components(edges: DataFrame, rule_matches: DataFrame) -> DataFrame:
    """Map all members of components containing a blocked address to the smallest such address."""
    members = checkpoint(connected_components(edges).toDF("address", "component"))
    address_string = concat("address.host", "address.path", "address.query")
    blocked = (
        members.join(rule_matches.where("verdict = 'block'"), "address")
        .groupBy("component")
        .agg(F.min(address_string).alias("blocked"))
    )
    return skew_aware_join(members, blocked, ["component"]).select("address", "blocked")
