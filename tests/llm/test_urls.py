"""URL filter: parts, rules, word splitting and the classifier."""

import math
import random
from itertools import combinations, pairwise

from pyspark.sql import functions as F

from tickflow.llm.queries import tokenizer_path
from tickflow.llm.urls import LETTER_COST, NEUTRAL_WORDS, UNWANTED_WORDS, UrlRule, fit_url_model, judge_urls, url_host, url_path
from tickflow.llm.urls import vocabulary_words, word_costs, word_counts, word_splitter

RULES = (UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "com", "/de/"))
SCHEMA = "page_id long, url string, html string, host string, path int"


def test_parts_and_rules(spark):
    cases = {
        "HTTP://Www.Example.ORG/es/A?x": ("www.example.org", "/es/A", "example.org/es/", "block"),
        "https://example.org/en/#t": ("example.org", "/en/", "org/", "allow"),
        "https://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
        "https://org": ("org", "", None, None),
        "https://a.com/de/x://b": ("a.com", "/de/x://b", "com/de/", "block"),
        "https://a.com/de": ("a.com", "/de", None, None),
        "a.com/de/": ("", "", None, None),
        "x://É.Net?q=/de/": ("É.net", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame([(at, url, "<p>text</p>", "x", 1) for at, url in enumerate(cases)], SCHEMA)
    assert [tuple(row) for row in pages.orderBy("page_id").select(url_host(F.col("url")), url_path(F.col("url"))).collect()] == [case[:2] for case in cases.values()]
    judged = judge_urls(pages, fit_url_model(pages), RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(judged, cases.values()):
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict or "allow")


def test_splits_into_the_most_probable_words():
    costs = {word: math.log(100 / n) for word, n in {"free": 20, "bets": 5, "bet": 8, "re": 10, "news": 20, "a": 30}.items()}
    split = word_splitter(costs, 20.0)
    assert split("freebets") == ("free", "bets")
    assert split("newsfreea") == ("news", "free", "a")
    assert split("zfree") == ("<other>", "free") and split("") == ()


def test_no_split_is_more_probable():
    rng = random.Random(2)
    words = {"".join(rng.choices("abc", k=rng.randrange(1, 5))) for _ in range(25)}
    costs, unknown = {word: rng.uniform(1, 12) for word in sorted(words)}, 12.0
    split = word_splitter(costs, unknown)

    def cost(piece):
        return min(costs.get(piece, math.inf), unknown + LETTER_COST * len(piece))

    for _ in range(200):
        name = "".join(rng.choices("abcd", k=rng.randrange(1, 10)))
        least = min(
            sum(cost(name[start:end]) for start, end in pairwise([0, *cuts, len(name)]))
            for count in range(len(name)) for cuts in combinations(range(1, len(name)), count)
        )
        found = split(name)
        known = [word for word in found if word != "<other>"]
        others = unknown * (len(found) - len(known)) + LETTER_COST * (len(name) - sum(map(len, known)))
        assert math.isclose(sum(map(costs.get, known)) + others, least)


def test_clean_names_with_unwanted_letters_pass(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    clean = ["downloads", "roads", "heads", "essex", "wessex", "alphabet", "tibet", "betterworld", "gadsden", "sussexroads"]
    unwanted = ["casino", "onlinepoker", "bestcasinobets", "bet365", "free-slots"]
    asked = spark.createDataFrame([(at, f"https://www.{name}.example.com/en/1", None, None, None) for at, name in enumerate(clean + unwanted)], SCHEMA)
    model = fit_url_model(pages, vocabulary=vocabulary_words(tokenizer_path()))
    judged = judge_urls(asked, model).orderBy("page_id").collect()
    assert [row["verdict"] for row in judged] == ["allow"] * len(clean) + ["block"] * len(unwanted), [(row["words"], row["odds"]) for row in judged]


def test_classifier_blocks_unwanted_hosts(spark):
    """The page texts and host names are made up for the test."""
    words = "sunny garden flower river mountain lucky spin garden river"
    rows = [(n, f"https://{host}.example/en/{n}", f"<p>{words}</p>", None, None) for n, host in enumerate(["sunnygarden", "riverflower", "mountain", "casinoluckyspin", "casino-spin"] * 20)]
    pages = spark.createDataFrame(rows, SCHEMA)
    asked = spark.createDataFrame([(1, "https://gardenriver.example/en/1", None, None, None), (2, "https://luckyspin.example/en/5", None, None, None), (3, "https://www.pokercasino.example/", None, None, None)], SCHEMA)
    assert [row["verdict"] for row in judge_urls(asked, fit_url_model(pages)).orderBy("page_id").collect()] == ["allow", "block", "block"]
    assert judge_urls(asked.where("false"), fit_url_model(pages.where("false"))).count() == 0


def test_rare_words_count_however_many_words_there_are(spark):
    """The page texts and host names are made up for the test."""
    letters = "bcdfghklmnprstvz"
    common = " ".join(f"{a}{b}{c}{d}q" for a in letters for b in letters for c in letters for d in letters)
    rows = [(1, "https://alphabet.example/en/1", f"<p>{common} {common} alphabet al pha</p>", None, None), (2, "https://bet.example/", "<p>al pha</p>", None, None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    clean, unwanted = judge_urls(pages, fit_url_model(pages)).orderBy("page_id").collect()
    assert "host alphabet" in clean["words"] and "host bet" in unwanted["words"]
    assert (clean["verdict"], unwanted["verdict"]) == ("allow", "block")


def test_costs_hold_the_words_of_urls(spark):
    pages = spark.createDataFrame([(1, "https://bigriver.example/Garden", "<p>big river river garden mountain</p>", None, None)], SCHEMA)
    costs, unknown = word_costs(word_counts(pages), pages)
    assert set(costs) - set(NEUTRAL_WORDS + UNWANTED_WORDS) == {"big", "river", "garden"}
    assert costs["river"] < costs["big"] <= unknown
