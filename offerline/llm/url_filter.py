"""URL filter: host and path rules first, then a weighted vocabulary.

The vocabulary is searched with an Aho-Corasick automaton, one pass over the
URL whatever the number of terms.  A hit counts only between boundaries (no
ASCII letter or digit next to it), so ``essex`` never matches ``sex``.  One
strict term rejects a URL; soft terms reject it only when several different
ones occur.  Soft terms in tracking parameters do not count, as those say
little about a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_TERMS = (
    "adult-x", "camgirls", "escorts", "hentai", "link-farm", "milf", "porn", "porno", "pornhub",
    "sexcam", "spam-farm", "viagra", "warez", "x-rated", "xnxx", "xvideos", "xxx",
)
SOFT_TERMS = (
    "ads", "adult", "bet", "bets", "bonus", "casino", "cheap", "crack", "dating", "discount", "drugs",
    "erotic", "free", "gambling", "jackpot", "keygen", "loan", "loans", "naked", "nude", "payday",
    "pharmacy", "pills", "poker", "sex", "sexy", "slots", "spam", "track", "tracker", "win", "winner",
)
# Parameters that say where a visitor came from.
TRACKING = re.compile(r"(?<=[?&;])(?:utm_[a-z_]+|ref|referrer|gclid|dclid|fbclid|msclkid|mc_cid|mc_eid)=[^&;#]*")


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` for a host with all its subdomains, below a path prefix."""

    verdict: str
    host: str
    path: str


# The rules of the crawl; the longest that fits decides.
CRAWL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def url_host_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(host, upper, lower), path


def _fits(rule: UrlRule, host: Column, path: Column) -> Column:
    return ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)


@cache
def _automaton(strict: tuple[str, ...], soft: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for term in soft:
        found.add_word(term, (term, False))
    for term in strict:
        found.add_word(term, (term, True))
    if len(found):
        found.make_automaton()
    return found


def _edge(char: str) -> bool:
    return not (char.isascii() and char.isalnum())


def vocabulary_hits(text: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """How many different strict and soft terms stand in ``text`` between boundaries."""
    automaton = _automaton(strict, soft)
    if not len(automaton):
        return 0, 0
    seen = set()
    for last, (term, is_strict) in automaton.iter(text):
        first = last - len(term) + 1
        if (first == 0 or _edge(text[first - 1])) and (last + 1 == len(text) or _edge(text[last + 1])):
            seen.add((term, is_strict))
    n_strict = sum(is_strict for _, is_strict in seen)
    return n_strict, len(seen) - n_strict


def url_hits(url: str, strict: tuple[str, ...], soft: tuple[str, ...]) -> tuple[int, int]:
    """:func:`vocabulary_hits` of a whole URL with its escapes decoded; soft terms outside tracking parameters only."""
    url = url.lower()
    n_strict, n_soft = vocabulary_hits(unquote(url), strict, soft)
    if n_soft and (rest := TRACKING.sub("", url)) != url:
        n_soft = vocabulary_hits(unquote(rest), strict, soft)[1]
    return n_strict, n_soft


def filter_urls(
    pages: DataFrame,
    id_column: str = "page_id",
    url_column: str = "url",
    rules: Iterable[UrlRule] = (),
    strict: Iterable[str] = STRICT_TERMS,
    soft: Iterable[str] = SOFT_TERMS,
    soft_needed: int = 2,
) -> DataFrame:
    """Judge every URL: id, host, path, rule, verdict and the vocabulary's counts.

    Each row is judged by itself, so repeated rows get the same verdict and an
    empty table an empty result.  A null URL, or one without ``://``, has an
    empty host and path and fits no rule; the vocabulary alone judges its text,
    and a null URL is allowed.  Other columns of ``pages`` are not read.  ``rules`` become one expression each and are
    meant to be few; a rule's verdict is final, and of two equally long rules
    the earlier one decides.
    """
    strict, soft = tuple(strict), tuple(soft)
    host, path = url_host_path(F.col(f"`{url_column}`"))
    url = F.coalesce(F.col(f"`{url_column}`"), F.lit(""))
    urls = pages.select(F.col(f"`{id_column}`").alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    by_length = sorted(rules, key=lambda r: -len(r.host + r.path))
    none = F.lit(None).cast("string")
    fits = [(_fits(r, F.col("host"), F.col("path")), r) for r in by_length]
    urls = urls.withColumns({
        "rule": F.coalesce(none, *[F.when(ok, F.lit(r.host + r.path)) for ok, r in fits]),
        "ruled": F.coalesce(none, *[F.when(ok, F.lit(r.verdict)) for ok, r in fits]),
    })

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [url_hits(url, strict, soft) for url in batch.column("url").to_pylist()]
            columns = [batch.column(c) for c in ("id", "host", "path", "rule", "ruled")]
            columns += [pa.array([h[k] for h in hits], pa.int32()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "host", "path", "rule", "ruled", "strict", "soft"])

    kind = urls.schema["id"].dataType.simpleString()
    counted = urls.mapInArrow(
        count_terms, f"id {kind}, host string, path string, rule string, ruled string, strict int, soft int"
    )
    rejected = (F.col("strict") >= 1) | (F.col("soft") >= soft_needed)
    return counted.select(
        F.col("id").alias(id_column), "host", "path", "rule",
        F.coalesce("ruled", F.when(rejected, "block").otherwise("allow")).alias("verdict"),
        F.col("strict").alias("strict_terms"), F.col("soft").alias("soft_terms"),
    )
