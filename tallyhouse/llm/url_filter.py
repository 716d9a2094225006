"""Allow or block web pages using URL rules, falling back to host reputation in the link graph."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    concat,
    explode_outer,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from tallyhouse.llm.link_graph import propagate_trust

ALLOW, BLOCK = "allow", "block"

# Hostname segments that indicate gambling, pornography, spam and tracking sites.
SPAM_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*\bnofollow\b)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        rule_host = _ascii_lower(lit(self.host))
        return (
            (host == rule_host) | host.endswith(concat(lit("."), rule_host))
        ) & path.startswith(self.path)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return `page_id`, `host`, `path`, the longest matching `rule` and its `verdict`. Block rules win ties.

    The host runs from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased. The path runs from
    there to `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    parsed = pages.select(
        "page_id", _ascii_lower(_url_part(1)).alias("host"), _url_part(2).alias("path")
    )
    matches = [
        when(
            rule.fits(col("host"), col("path")),
            array(lit(str(rule)), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(str(rule)), rule.verdict != BLOCK)
        )
    ]
    best_match = coalesce(*matches, lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract the `source` and `target` hosts of absolute links in each page's `html`, excluding `nofollow` links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        _ascii_lower(_url_part(1)).alias("source"),
        explode_outer(targets).alias("target"),
    )
    return links.select("source", _ascii_lower(col("target")).alias("target")).filter(
        "source != '' AND target != ''"
    )


def derive_seed_hosts(
    pages: DataFrame, rules: Sequence[Rule], spam_terms: Sequence[str] = SPAM_TERMS
) -> DataFrame:
    """Derive seed hosts (`host`, `trusted`) for a crawl that has no curated seed lists.

    A host is untrusted if a hostname segment is a spam term, or if the rules block its home page and allow none of
    its pages. Otherwise it is trusted if the rules allow at least one of its pages.
    """
    home_pages = pages.select(
        "page_id", concat(lit("://"), _url_part(1), lit("/")).alias("url")
    )
    allowed = apply_rules(pages, rules).filter(col("verdict") == ALLOW)
    verdicts_by_host = (
        apply_rules(home_pages, rules)
        .union(allowed)
        .filter("host != ''")
        .groupBy("host")
    )
    hosts = verdicts_by_host.agg(bool_or(col("verdict") == ALLOW).alias("allowed"))
    is_spam = col("host").rlike(
        f"(^|[.-])({'|'.join(map(re.escape, spam_terms)) or '(?!)'})([.-]|$)"
    )
    return hosts.select("host", (col("allowed") & ~is_spam).alias("trusted")).dropna()


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_distrust: float = 0.05,
) -> DataFrame:
    """Return the `apply_rules` output for each page (`page_id`, `url`, `html`), plus host `trust` and `distrust`.

    If no rule matches, a page is blocked when its host's distrust reaches both `max_distrust` and the host's trust.
    `seeds` defaults to the output of `derive_seed_hosts`.

    Each input row produces one output row, including duplicates and null ids; other columns are ignored. Pages
    without a host are allowed, and null `html` is treated as having no links. Long pages are not truncated. Empty
    input returns an empty result.
    """
    host_scores = propagate_trust(
        extract_host_links(pages),
        derive_seed_hosts(pages, rules) if seeds is None else seeds,
    )
    scored_pages = (
        apply_rules(pages, rules)
        .join(host_scores, "host", "left")
        .fillna(0.0, ["trust", "distrust"])
    )
    # Round so that floating-point summation order cannot decide a tie.
    excess_distrust = F.round(
        col("distrust") - greatest(col("trust"), lit(max_distrust)), 9
    )
    verdict = coalesce("verdict", when(excess_distrust >= 0, BLOCK).otherwise(ALLOW))
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"
    )


def _url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
