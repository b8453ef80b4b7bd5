"""Allowing and blocking pages by rules on their URLs.

Every rule is a regular expression with the literal tokens that any URL it fits
must contain.  Rules are indexed by the one of these tokens that is rarest in
the URLs at hand.  A URL's own tokens fetch its candidate rules, and only those
run, so the cost per URL does not grow with the number of rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapwatch.llm.arrow import map_rows

TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``pattern`` is matched from the start of host and path; ``tokens`` must all occur in a URL it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    site: bool = False


def site_rule(verdict: str, site: str) -> Rule:
    """Rule for a host with its subdomains and the paths below a prefix, such as ``example.com/en/``."""
    host, slash, path = site.partition("/")
    # The last word of the path may go on in a URL, so it is no whole token of it.
    whole = TOKEN.findall(host) + [x for x in TOKEN.findall(path.lower())
                                   if re.search(rf"(?<![a-z0-9]){x}(?=[^a-z0-9])", path.lower())]
    return Rule(site, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tuple(whole), True)


SITE_RULES = [
    site_rule("allow", "com/"),
    site_rule("block", "example.com/en/"),
    site_rule("allow", "www.example.com/en/"),
    site_rule("block", "net/es/"),
    site_rule("block", "net/fr/"),
]

#: Pages without running text of their own; they count where no site rule fits.
PAGE_RULES = [
    Rule(f"{word} page", "block", rf"[^/]*/(?:.*/)?{word}(?:[./].*)?", (word,))
    for word in ("login", "signin", "logout", "cart", "checkout", "captcha", "unsubscribe")
] + [
    Rule(f"{word} site", "block", rf"(?:[^/]*\.)?{word}\.[^/]*(?:/.*)?", (word,))
    for word in ("casino", "porn", "adserver", "doubleclick")
]


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(urls: DataFrame, rules: list[Rule]) -> dict[str, int]:
    """How many of (host, path) hold each literal token of the rules; at most one entry per token."""
    wanted = sorted({t for r in rules for t in r.tokens})
    found = urls.select(F.explode(F.array_intersect(
        F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.array(*map(F.lit, wanted)))).alias("token"))
    return {r["token"]: r["count"] for r in found.groupBy("token").count().collect()}


def judge_urls(pages: DataFrame, key: str = "page_id", url: str = "url", rules: list[Rule] | None = None) -> DataFrame:
    """Verdict per page: (key, host, path, rule, reason, verdict).

    The longest fitting site rule decides and is named in ``rule``.  Where none
    fits, a page rule blocks, and anything else is allowed; ``reason`` names what
    decided.  A null URL or one without ``://`` has an empty host and path and is
    allowed.  Repeated rows are judged once each; other columns are ignored.
    """
    rules = SITE_RULES + PAGE_RULES if rules is None else rules
    parts = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    counts = token_counts(parts, rules)

    def make():
        index: dict[str | None, list[tuple[Rule, re.Pattern]]] = {}
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=None)
            index.setdefault(rarest, []).append((rule, re.compile(rule.pattern, re.S)))

        def judge(page, host, path):
            whole = host + path
            best = None
            for token in {None, *TOKEN.findall(whole.lower())}:
                for rule, pattern in index.get(token, ()):
                    fits = pattern.match(whole) if rule.site else pattern.fullmatch(whole)
                    if fits and (best is None or (rule.site, len(rule.name), rule.name) > (
                            best.site, len(best.name), best.name)):
                        best = rule
            yield (page, host, path, best.name if best and best.site else None, best.name if best else None,
                   best.verdict if best else "allow")

        return judge

    kind = pages.schema[key].dataType.simpleString()
    return map_rows(parts, make, f"{key} {kind}, host string, path string, rule string, reason string, verdict string")
