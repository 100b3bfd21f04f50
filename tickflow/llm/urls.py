"""URL filters: explicit rules first, then a classifier over the words of host and path."""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: No part of a host name is longer.
LONGEST_WORD = 63
#: Known words shorter than this can stand in any name by chance.
USUAL_LENGTH = 4
#: What each letter of a word that nobody has seen before costs.
LETTER_COST = math.log(26)
PARTS_AT_ONCE = 1 << 16
WORD_END = "</w>"
NUMBER, OTHER = "<number>", "<other>"

#: Names of gambling, adult, advertising and tracking hosts, from which the classifier starts.
UNWANTED_WORDS = (
    "ad", "ads", "adserver", "adult", "bet", "bets", "betting", "casino", "escort", "gambling", "jackpot", "lottery",
    "malware", "pharmacy", "phishing", "pills",
    "poker", "porn", "roulette", "sex", "slots", "spam", "tracker", "tracking", "warez", "xxx",
)
#: Common parts of host names and paths that running text lacks.
NEUTRAL_WORDS = (
    "blog", "com", "example", "free", "html", "index", "net", "news", "online", "org", "shop", "site", "track", "web",
    "win", "www",
)


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    @property
    def text(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """``counts``: how often each word occurs; ``odds``: what a token adds to the log-odds of blocking."""

    counts: DataFrame
    odds: dict[str, float]
    prior: float
    vocabulary: frozenset[str]


def url_host(url: Column) -> Column:
    """What lies between ``://`` and the path, with A-Z in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What lies between the host and ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """A struct of the longest fitting rule's ``rule`` text and ``verdict``, else null; the first wins a tie."""
    fits = [
        F.when(
            ((host == rule.host) | F.endswith(host, F.lit("." + rule.host))) & F.startswith(path, F.lit(rule.path)),
            F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.text))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def word_splitter(costs: dict[str, float], unknown: float) -> Callable[[str], tuple[str, ...]]:
    """Splits a name into its most probable words.

    Letters of no known word are a word of their own, which costs ``unknown``
    and ``LETTER_COST`` for each letter.
    """

    @lru_cache(maxsize=100_000)
    def split(name: str) -> tuple[str, ...]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        strange = (math.inf, 0)
        for end in range(1, len(name) + 1):
            strange = min((strange[0] + LETTER_COST, strange[1]), (best[-1][0] + unknown + LETTER_COST, end - 1))
            options = [
                (best[start][0] + costs[name[start:end]], start)
                for start in range(max(0, end - LONGEST_WORD), end)
                if name[start:end] in costs
            ]
            best.append(min([*options, strange]))
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end] if name[start:end] in costs else OTHER)
            end = start
        return tuple(reversed(words))

    return split


def url_names(host: str, path: str) -> list[tuple[str, str]]:
    """The runs of letters and of digits in host and path, each with the place it is from."""
    return [(place, name) for place, text in (("host", host), ("path", path.lower())) for name in re.findall(r"[^\W\d_]+|\d+", text)]


def telling_words(words: tuple[str, ...]) -> list[str]:
    """The known words of a name, without unwanted ones that may be there by chance.

    An unwanted word counts only if all other letters of the name form known
    words of usual length, so none is seen in a name like "wessex".
    """
    chance = any(word == OTHER or len(word) < USUAL_LENGTH for word in words if word not in UNWANTED_WORDS)
    return [word for word in words if word != OTHER and not (chance and word in UNWANTED_WORDS)]


def url_tokens(host: str, path: str, split: Callable[[str], tuple[str, ...]]) -> list[str]:
    """The words of the host's names and of the path; numbers are one token, host and path are told apart.

    Letters that belong to no word say nothing about a url and are left out.
    """
    return [
        f"{place} {word}"
        for place, name in url_names(host, path)
        for word in ((NUMBER,) if name[0].isdigit() else telling_words(split(name)))
    ]


def vocabulary_words(path: str) -> frozenset[str]:
    """The whole words of usual length in a tokenizer file that marks the ends of words."""
    vocabulary = json.loads(Path(path).read_text("utf-8"))["model"]["vocab"]
    words = (token.removesuffix(WORD_END) for token in vocabulary if token.endswith(WORD_END))
    return frozenset(word for word in words if len(word) >= USUAL_LENGTH and word.isalpha())


def word_counts(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``word`` and ``n``: how often each word occurs in all pages' texts."""
    words = F.explode(F.split(F.regexp_replace(F.lower(html_col), r"<[^>]*>|[^\p{L}]+", " "), " +"))
    usable = F.char_length("word").between(2, LONGEST_WORD)
    return pages.select(words.alias("word")).where(usable).groupBy("word").agg(F.count("*").alias("n")).checkpoint()


def word_costs(
    counts: DataFrame, pages: DataFrame, url_col: str = "url", vocabulary: frozenset[str] = frozenset()
) -> tuple[dict[str, float], float]:
    """Minus the log-probability of each word that a url of ``pages`` can be split into, and the cost of an unknown word.

    However rare a word is, it is there if it stands in a name of some host or
    path; words that stand in none cannot change how names are split. Only
    the former come to the driver. The common names above and the words of
    ``vocabulary`` count as usual words at least.
    """
    def name_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls = zip(*(column.to_pylist() for column in batch.columns))
            names = {name for host, path in urls for _, name in url_names(host, path) if not name[0].isdigit()}
            found: set[str] = set()
            for name in names:
                for start in range(len(name) - 1):
                    found.update(name[start:end] for end in range(start + 2, min(start + LONGEST_WORD, len(name)) + 1))
                    if len(found) >= PARTS_AT_ONCE:
                        yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string())})
                        found = set()
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(found), pa.string())})

    named = {*UNWANTED_WORDS, *NEUTRAL_WORDS}
    urls = pages.select(url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    parts = urls.mapInArrow(name_parts, "word string").distinct()
    held = {row["word"]: row["n"] for row in counts.join(parts, "word", "left_semi").collect()}
    held |= {row["word"]: row["n"] for row in counts.where(F.col("word").isin(*named)).collect()}
    total, words, least = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.min("n"), F.lit(1))).first()
    usual = max(1, total // max(1, words))
    raised = {word: max(usual, held.get(word, 0)) for word in named | vocabulary}
    total += sum(n - held.get(word, 0) for word, n in raised.items())
    return {word: math.log(total / n) for word, n in (held | raised).items()}, math.log(total / least)


def fit_url_model(
    pages: DataFrame, url_col: str = "url", html_col: str = "html", smoothing: float = 1.0, vocabulary: frozenset[str] = frozenset()
) -> UrlModel:
    """Learns word frequencies from all pages and token odds from all their urls.

    A url is an example of a blocked one if a word of its host is in
    ``UNWANTED_WORDS``, else of an allowed one; the classifier thereby also
    learns the words that go with those. Word counts stay in Spark; only the
    words that urls consist of come to the driver. ``vocabulary`` adds words
    that names may have though no page does. Without any page
    it knows these and the named words only.
    """
    word_table = word_counts(pages, html_col)
    costs, unknown = word_costs(word_table, pages, url_col, vocabulary)
    unwanted = {f"host {word}" for word in UNWANTED_WORDS}

    @F.arrow_udf("struct<unwanted:boolean,tokens:array<string>>")
    def example(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        split = word_splitter(costs, unknown)
        tokens = [url_tokens(host.as_py(), path.as_py(), split) for host, path in zip(hosts, paths)]
        marks = pa.array([not unwanted.isdisjoint(row) for row in tokens], pa.bool_())
        return pa.StructArray.from_arrays([marks, pa.array(tokens, pa.list_(pa.string()))], ["unwanted", "tokens"])

    urls = pages.select(example(url_host(F.col(url_col)), url_path(F.col(url_col))).alias("url"))
    # The empty token counts the urls themselves.
    examples = urls.select("url.unwanted", F.explode(F.concat("url.tokens", F.array(F.lit("")))).alias("token"))
    counts = {(row["unwanted"], row["token"]): row["count"] for row in examples.groupBy("unwanted", "token").count().collect()}
    tokens = {token for _, token in counts if token} | unwanted
    sums = {
        side: sum(n for (kind, token), n in counts.items() if kind == side and token) + smoothing * len(tokens)
        for side in (True, False)
    }

    def odds(token: str) -> float:
        # No allowed example has an unwanted word, so its absence there is certain rather than chance.
        least = smoothing * (0.01 if token in unwanted else 1)
        blocked = (counts.get((True, token), 0) + smoothing) / sums[True]
        return math.log(blocked) - math.log((counts.get((False, token), 0) + least) / sums[False])

    prior = math.log((counts.get((True, ""), 0) + smoothing) / (counts.get((False, ""), 0) + smoothing))
    return UrlModel(word_table, {token: odds(token) for token in tokens}, prior, vocabulary)


def judge_urls(
    pages: DataFrame, model: UrlModel, rules: tuple[UrlRule, ...] = (), id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """The id column, ``host``, ``path``, ``rule``, ``verdict``, ``words`` and ``odds`` of every url.

    The longest fitting rule decides; ``rule`` is null where none fits, and
    the classifier blocks urls with positive log-odds. A null url and one
    without ``://`` have an empty host and path and no words, and are allowed
    unless blocked urls prevail. Urls are judged alone, so repeated rows agree.
    """
    costs, unknown = word_costs(model.counts, pages, url_col, model.vocabulary)
    shared = pages.sparkSession.sparkContext.broadcast((costs, unknown, model.odds, model.prior))

    @F.arrow_udf("struct<words:array<string>,odds:double>")
    def classify(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        costs, unknown, token_odds, prior = shared.value
        split = word_splitter(costs, unknown)
        tokens = [url_tokens(host.as_py(), path.as_py(), split) for host, path in zip(hosts, paths)]
        odds = [prior + sum(token_odds.get(token, 0.0) for token in row) for row in tokens]
        return pa.StructArray.from_arrays([pa.array(tokens, pa.list_(pa.string())), pa.array(odds, pa.float64())], ["words", "odds"])

    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumns({"match": matching_rule(F.col("host"), F.col("path"), rules), "model": classify("host", "path")})
    by_model = F.when(F.col("model.odds") > 0, BLOCK).otherwise(ALLOW)
    return judged.select(
        id_col, "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_model).alias("verdict"),
        F.col("model.words").alias("words"), F.col("model.odds").alias("odds"),
    )
