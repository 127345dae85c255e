"""URL filtering with explicit allow/block rules, falling back to host trust scores from the link graph."""

import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    translate,
    when,
)

from tallyfit.frames import with_columns_evaluated_once
from tallyfit.llm.link_graph import propagate_trust
from tallyfit.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# A host scores 0.85 if it is the only one linking to a blocked seed. If eight hosts do, each scores just over 0.1.
DISTRUST_THRESHOLD = 0.1

# Hostname keywords that indicate gambling, pornography, drug spam or ad tracking.
SPAM_WORDS = (
    "adult",
    "ads",
    "bets",
    "betting",
    "casino",
    "cialis",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_LINKED_HOST = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"'<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    distrust_threshold: float = DISTRUST_THRESHOLD,
) -> DataFrame:
    """Classify each row of ``pages`` (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule`` (ties broken by rule order), the
    ``verdict``, and the host's ``trust`` and ``distrust``. If no rule matches, a page is blocked when its host's
    distrust reaches the threshold and exceeds its trust. ``seeds`` is passed to ``propagate_trust`` and defaults
    to the result of ``find_seeds``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with ASCII letters lowercased.
    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed.
    Null HTML contributes no links. Duplicate rows are preserved and get the same verdict.
    """
    rule_matches = match_rules(pages, rules)
    scores = propagate_trust(
        extract_host_links(pages), find_seeds(rule_matches) if seeds is None else seeds
    )
    scored_pages = lookup_join(rule_matches, scores, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    is_distrusted = (col("distrust") >= distrust_threshold) & (
        col("distrust") > col("trust")
    )
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
        "verdict"
    )
    return scored_pages.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )


def match_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none)."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}, not {invalid_verdicts}")
    url_path = regexp_extract(coalesce("url", lit("")), r"://[^/?#]*([^?#]*)", 1)
    parsed_urls = with_columns_evaluated_once(
        pages.select("page_id", "url"), host=_extract_page_host(), path=url_path
    )

    def matches(rule: Rule) -> Column:
        return concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    null_string = lit(None).cast("string")
    rule_name = coalesce(
        *(when(matches(rule), rule.name) for rule in sorted_rules), null_string
    )
    verdict = coalesce(
        *(when(matches(rule), rule.verdict) for rule in sorted_rules), null_string
    )
    return parsed_urls.select(
        "page_id", "host", "path", rule_name.alias("rule"), verdict.alias("verdict")
    )


def find_seeds(
    rule_matches: DataFrame, spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Derive trusted and blocked seed hosts from the output of ``match_rules``.

    A host is blocked if the rules block most of its pages or its name contains a spam word. Otherwise it is trusted
    if the rules allow most of its pages. Requiring a majority stops a narrow rule from labelling an entire site.
    """
    rates = (
        avg(col("verdict").eqNullSafe(verdict).cast("int")).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    )
    hosts = rule_matches.filter(col("host") != "").groupBy("host").agg(*rates)
    spam_pattern = "|".join(map(re.escape, spam_words)) or "(?!)"
    is_blocked = (col(BLOCK) > 0.5) | col("host").rlike(
        f"(?<![a-z])(?:{spam_pattern})(?![a-z])"
    )
    return hosts.filter(is_blocked | (col(ALLOW) > 0.5)).select(
        "host", (~is_blocked).alias("trusted")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return an edge from each page's host (``source``) to every host the page links to (``target``)."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST), 1))
    links = pages.select(
        _extract_page_host().alias("source"), explode(targets).alias("target")
    )
    return links.filter(col("source") != "").withColumn(
        "target", _ascii_lower(col("target"))
    )


def _extract_page_host() -> Column:
    return _ascii_lower(regexp_extract(coalesce("url", lit("")), r"://([^/?#]*)", 1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
