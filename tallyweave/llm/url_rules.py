"""Judge URLs by pattern rules without trying every rule on every URL.

Each rule is a pattern over ``host + path``. The whole words that any matching URL must contain
are its literal tokens, and the rule is filed under the one that fewest URLs of the table hold. A
URL looks up its own tokens, and only the rules found there run their regular expression.
"""

from __future__ import annotations

import json
import re
import zlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATOR = "[^A-Za-z0-9]+"
BUCKETS = 4096


class Rule(NamedTuple):
    """A compiled rule. ``name`` is null for rules that only describe what bad URLs look like."""

    verdict: str
    name: str | None
    regex: str
    tokens: tuple[str, ...]
    length: int


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """A rule for a host with all its subdomains, where the URL's path starts with ``path``."""
    text = host + path
    tokens = re.findall(r"(?<![A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", text)
    return Rule(verdict, text, r"^(?:[^/]*\.)?" + re.escape(text), tuple(tokens), len(text))


def host_pattern(verdict: str, pattern: str) -> Rule:
    """A rule for host names that hold ``pattern``, whose first and last character end a word.

    ``^casino-`` finds the word casino before a hyphen: ``^`` stands for any separator or the start.
    """
    tokens = re.findall(r"(?<=[^A-Za-z0-9])[A-Za-z0-9]+(?=[^A-Za-z0-9])", pattern)
    regex = re.escape(pattern).replace(r"\^", "(?:^|[^A-Za-z0-9/])")
    return Rule(verdict, None, "^[^/]*?" + regex, tuple(tokens), len(pattern))


# Words in host names that mark advertising, gambling, adult and spam sites.
SPAM_HOSTS = [host_pattern("block", p) for p in (
    "^ads-", "^adult-", "-bets.", "^casino-", "-casino.", "-pills.", "^porn-", "^spam-", "^xxx-")]


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _tokens(text: Column) -> Column:
    """Distinct words of a URL; the empty one is always there, for rules without a literal token."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(text, SEPARATOR)))


def _rule_index(rules: list[Rule], found: dict[str, int]) -> Column:
    """The rules as a constant hash table: an array of buckets, looked up by a token's checksum."""
    buckets: list[list[dict]] = [[] for _ in range(BUCKETS)]
    for rule in rules:
        token = min(rule.tokens, key=lambda t: (found.get(t, 0), t), default="")
        buckets[zlib.crc32(token.encode()) % BUCKETS].append({
            "token": token, "regex": rule.regex,
            "hit": {"named": int(rule.name is not None), "length": rule.length, "verdict": rule.verdict,
                    "rule": rule.name}})
    hit = "struct<named:int,length:int,verdict:string,rule:string>"
    return F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<token:string,regex:string,hit:{hit}>>>")


def judge_urls(pages: DataFrame, rules: list[Rule], patterns: list[Rule] = SPAM_HOSTS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages`` (``page_id, url``).

    The longest fitting site rule decides and is named in ``rule``. Where none fits, a spam pattern
    blocks the page, and any other page is allowed, with ``rule`` null. A null URL or one without
    ``://`` has an empty host and path and is allowed. Repeated rows are each judged; an empty table
    gives an empty result. The rules are settings and travel with the plan; the pages are never
    shuffled, except for the count of the rules' own tokens.
    """
    rules = [*rules, *patterns]
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    subject = F.concat("host", "path")
    literal = sorted({t for r in rules for t in r.tokens})
    counts = (parts.select(F.explode(_tokens(subject)).alias("token")).where(F.col("token").isin(literal))
              .groupBy("token").count().collect())  # one row per token of the rules at most
    index = _rule_index(rules, {row["token"]: row["count"] for row in counts})
    candidates = F.flatten(F.transform(_tokens(subject), lambda token: F.filter(
        F.get(index, F.pmod(F.crc32(token.cast("binary")), F.lit(BUCKETS)).cast("int")),
        lambda rule: rule["token"] == token)))
    fitting = F.filter(candidates, lambda rule: F.rlike(subject, rule["regex"]))
    best = F.array_max(F.transform(fitting, lambda rule: rule["hit"]))
    return parts.select("page_id", "host", "path", best.alias("best")).select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
