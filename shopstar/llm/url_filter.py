"""URL filtering by pattern rules that are looked up through one literal token each.

A rule is a regular expression over ``host + path``. Among the literal tokens
every matching URL must hold, the one that the fewest rules share becomes the
rule's index entry. A URL's own tokens fetch its candidate rules, and only
those run their expressions. The index is a literal inside the plan: no join,
no shuffle and no Python on the rows. A list too long for a plan is a table
instead, which the URLs' tokens are joined with.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: More rules than this are a table joined by token instead of a part of the plan, with the same results.
MAX_RULES = 20_000
#: Rules compare by rank, then by name.
_RULE = "struct<rank:int,name:string,verdict:string,token:string,pattern:string,by_host:boolean>"


@dataclass(frozen=True)
class UrlRule:
    """``tokens``: lower-case alphanumeric runs that every URL matching ``pattern`` holds whole."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int
    by_host: bool = True


def _quoted(text: str) -> str:
    return re.sub(r"([^A-Za-z0-9])", r"\\\1", text)


def _whole_tokens(text: str) -> tuple[str, ...]:
    """Tokens with a separator or an end on both sides; a ``*`` may hide more of a token."""
    return tuple(t.lower() for t in re.findall(r"(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])", text))


def host_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """For ``host`` and its subdomains, where the URL's path starts with ``path``."""
    host = host.translate(str.maketrans(UPPER, LOWER))
    return UrlRule(
        host + path, verdict, rf"^(?:[^/]*\.)?{_quoted(host)}(?=/|$){_quoted(path)}",
        _whole_tokens(host + path + "*"), 1_000_000 + len(host + path),
    )


def path_rule(verdict: str, pattern: str) -> UrlRule:
    """For paths holding ``pattern``, in which ``*`` stands for any characters."""
    return UrlRule(
        pattern, verdict, "(?s)/.*" * (pattern[0] != "/") + "(?s)" + ".*".join(map(_quoted, pattern.split("*"))),
        _whole_tokens(f"*{pattern}*"), len(pattern), False,
    )


#: Pages that hold forms and listings instead of text.
PAGE_RULES = tuple(path_rule("block", p) for p in ("/login/", "/signin/", "/cart/", "/checkout/", "/wp-admin/", "/cgi-bin/"))


def _buckets(rules: Sequence[UrlRule]) -> list[list[dict]]:
    shared = Counter(t for r in rules for t in set(r.tokens))
    out: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for r in rules:
        if not r.tokens:
            raise ValueError(f"rule {r.name!r} has no literal token to index")
        token = min(r.tokens, key=lambda t: (shared[t], -len(t), t))
        entry = {"rank": r.rank, "name": r.name, "verdict": r.verdict, "token": token, "pattern": r.pattern, "by_host": r.by_host}
        out[zlib.crc32(token.encode()) % len(out)].append(entry)
    return out


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _subject() -> Column:
    return F.concat("host", "path")


def _tokens() -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(_subject()), F.lit("([a-z0-9]+)"), F.lit(1)))


def _with_rule_from_plan(pages: DataFrame, buckets: list[list[dict]]) -> DataFrame:
    """``pages`` with ``__best_rule``, from an index that is a literal."""
    index = F.from_json(F.lit(json.dumps(buckets)), f"array<array<{_RULE}>>")

    def fetched(token: Column) -> Column:
        slot = F.pmod(F.crc32(token.cast("binary")), F.lit(len(buckets))).cast("int")
        return F.filter(F.get(index, slot), lambda r: r["token"] == token)

    fits = F.filter(F.flatten(F.transform(_tokens(), fetched)), lambda r: F.regexp_like(_subject(), r["pattern"]))
    return pages.withColumn("__best_rule", F.array_max(fits))


def _with_rule_from_table(pages: DataFrame, buckets: list[list[dict]]) -> DataFrame:
    """``pages`` with ``__best_rule``, from a join of the tokens of each different URL with the rules."""
    entries = pages.sparkSession.createDataFrame([(rule,) for bucket in buckets for rule in bucket], f"rule {_RULE}")
    judged = pages.select("host", "path").distinct().select(_subject().alias("__subject"), F.explode(_tokens()).alias("token"))
    fits = judged.join(entries, F.col("token") == F.col("rule.token")).where(F.regexp_like("__subject", F.col("rule.pattern")))
    best = fits.groupBy("__subject").agg(F.max("rule").alias("__best_rule"))
    return pages.withColumn("__subject", _subject()).join(best, "__subject", "left").drop("__subject")


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], url: str = "url", page_rules: Sequence[UrlRule] = PAGE_RULES, default: str = "allow"
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` and ``page_rule``.

    The longest fitting rule of ``rules`` decides and is named in ``rule``. Where
    none fits, the longest fitting rule of ``page_rules`` decides, else
    ``default``. A null URL, or one without ``://``, has an empty host and path
    and gets ``default``. Columns of ``pages`` with these names are replaced;
    repeated rows are judged one by one.
    """
    every = [*rules, *page_rules]
    with_rule = _with_rule_from_plan if len(every) <= MAX_RULES else _with_rule_from_table
    located = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    found = F.col("__best_rule")
    return (
        with_rule(located, _buckets(every))
        .withColumns({
            "rule": F.when(found["by_host"], found["name"]),
            "verdict": F.coalesce(found["verdict"], F.lit(default)),
            "page_rule": F.when(~found["by_host"], found["name"]),
        })
        .drop("__best_rule")
    )
