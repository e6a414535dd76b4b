"""Blocks pages by the address they come from: host rules first, then a weighted vocabulary."""

from __future__ import annotations

from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words for pornography, gambling, drug sales, pirated software and spam. One of these in an address is
#: enough to block it.
STRICT_TERMS = ("adult", "blackjack", "camgirls", "casino", "cialis", "escort", "escorts", "gambling", "hentai",
                "jackpot", "keygen", "levitra", "milf", "nudes", "porn", "porno", "roulette", "spam", "sportsbook", "viagra",
                "warez", "xxx")
#: Words that ordinary addresses use too, such as ``utm_medium=ads``. Several different ones of these are needed.
SOFT_TERMS = ("ads", "bet", "bets", "betting", "bonus", "buy", "cheap", "coupon", "crack", "dating", "discount", "erotic",
              "free", "hack", "hot", "loan", "loans", "lottery", "nude", "payday", "pharmacy", "pills", "poker", "prize", "sex",
              "sexy", "slots", "torrent", "track", "tracker", "tracking", "win")
#: Verdicts for hosts (with their subdomains) and the start of the path.
HOST_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
              "com/de/": "block"}


@dataclass
class UrlFilter:
    """Judges addresses: rules see host and path (lower-case-insensitive only in the host), the vocabulary sees all."""

    rules: dict[str, str] = field(default_factory=lambda: dict(HOST_RULES))
    strict: tuple[str, ...] = STRICT_TERMS
    soft: tuple[str, ...] = SOFT_TERMS
    soft_limit: int = 2

    def __post_init__(self) -> None:
        self._terms = ahocorasick.Automaton()
        for term, kind in [*((t, False) for t in self.soft), *((t, True) for t in self.strict)]:
            self._terms.add_word(term.lower(), (term.lower(), kind))
        self._terms.make_automaton()
        self._paths: dict[str, list[tuple[str, str, str]]] = {}
        for rule, verdict in self.rules.items():
            host, slash, path = rule.partition("/")
            self._paths.setdefault(host.lower(), []).append((slash + path, rule, verdict))

    def rule_for(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest rule that fits, with its verdict; of equally long ones a block wins."""
        labels, fits = host.split("."), []
        for i in range(len(labels)):
            for start, rule, verdict in self._paths.get(".".join(labels[i:]), ()):
                if path.startswith(start):
                    fits.append((len(rule), verdict == "block", rule, verdict))
        return max(fits)[2:] if fits else None

    def is_unwanted(self, url: str) -> bool:
        """Whether an address holds one strict term or ``soft_limit`` different soft ones, as whole words.

        A term counts only if no letter or digit stands right beside it, once escapes such as ``%20`` are read. Soft
        terms inside a longer term that counts aren't counted again.
        """
        url, found = unquote(url).lower(), []
        if not len(self._terms):
            return False
        for last, (term, strict) in self._terms.iter(url):
            first = last - len(term) + 1
            if not (first and url[first - 1].isalnum()) and not url[last + 1:last + 2].isalnum():
                if strict:
                    return True
                found.append(term)
        return len(set(found)) >= self.soft_limit

    def judge(self, host: str, path: str, url: str | None = None) -> tuple[str | None, str]:
        """Rule (or None) and verdict, ``allow`` or ``block``. ``url`` is the whole address, if there is more of it."""
        return self.rule_for(host, path) or (None, "block" if self.is_unwanted(url or host + path) else "allow")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the query or fragment; null or no ``://`` gives empty texts."""
    at = F.locate("://", url)
    rest = F.regexp_extract(F.when(at > 0, F.substring(url, at + 3, F.length(url))), r"(?s)^([^?#]*)", 1)
    host = F.substring_index(rest, "/", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, url_col: str = "url", url_filter: UrlFilter | None = None) -> DataFrame:
    """``pages`` plus ``host``, ``path``, ``rule`` and ``verdict``; these replace columns of the same names.

    The longest fitting host rule decides; where none fits, the vocabulary does, over the whole address with its
    query and fragment. Addresses without ``://`` have an empty host and path, so only the vocabulary judges them.
    """
    settings = url_filter or UrlFilter()
    options = (settings.rules, settings.strict, settings.soft, settings.soft_limit)

    def batch(hosts: pa.Array, paths: pa.Array, urls: pa.Array) -> pa.Array:
        own = UrlFilter(*options)
        rows = [own.judge(*row) for row in zip(hosts.to_pylist(), paths.to_pylist(), urls.to_pylist())]
        rules, verdicts = zip(*rows) if rows else ((), ())
        return pa.StructArray.from_arrays([pa.array(rules, pa.string()), pa.array(verdicts, pa.string())],
                                          ["rule", "verdict"])

    host, path = host_and_path(pages[url_col])
    judged = F.arrow_udf(batch, "rule string, verdict string")(host, path, pages[url_col])
    own = [pages[c] for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return pages.select(*own, host.alias("host"), path.alias("path"), judged.alias("_judged")).select(
        *[F.col(f"`{c.replace('`', '``')}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")],
        "host", "path", "_judged.rule", "_judged.verdict")


def page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every row of ``pages`` in ``folder``."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
