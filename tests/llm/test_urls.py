import math
import random
from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import make_df, read_input_rows
from tremorgrid.llm.queries import URL_RULES, url_verdicts
from tremorgrid.llm.urls import UrlRule, fit_url_model, classify_urls

MATCHED_URLS = {
    "http://A.Example.COM/en/x?q=/#f": (
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    "http://example.com/en/": ("example.com", "/en/", "example.com/en/", "block"),
    "http://m.www.example.com/en/1": (
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
    "http://example.com/EN/1": ("example.com", "/EN/1", "com/", "allow"),
    "x://É.net/fr/http://b.com/": ("É.net", "/fr/http://b.com/", "net/fr/", "block"),
}
UNMATCHED_URLS = {
    "http://example.com?a=/en/": ("example.com", ""),
    "http://a.net:80/es/\n😀": ("a.net:80", "/es/\n😀"),
    "http://a.org/" + "long/" * 20_000: ("a.org", "/" + "long/" * 20_000),
    "example.com/en/": ("", ""),
    "": ("", ""),
    None: ("", ""),
}


def random_labelled_urls(rng, count):
    """Generate labelled URLs: accepted ones use reading keywords, rejected ones gambling keywords."""
    topics = {
        True: ["news", "library", "science", "guide"],
        False: ["casino", "win", "xx", "bet"],
    }
    return [
        (
            f"http://{'-'.join(rng.choices(topics[accepted], k=2))}.test/{rng.randrange(10**6)}",
            accepted,
        )
        for accepted in rng.choices([True, False], k=count)
    ]


def char_ngrams(url):
    padded = "\x02\x02\x02" + url + "\x03"
    return [(padded[i - 3 : i], padded[i]) for i in range(3, len(padded))]


@pytest.fixture(scope="module")
def labelled(spark):
    return make_df(
        spark,
        random_labelled_urls(random.Random(3), 400),
        "url string, accepted boolean",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_url_model(labelled, max_order=3)


def test_applies_longest_matching_rule_and_classifies_edge_case_urls(spark, model):
    duplicated_rows = [
        (url, "old", "old") for url in [*MATCHED_URLS, *UNMATCHED_URLS] * 2
    ]
    input_df = make_df(spark, duplicated_rows, "url string, score string, host string")
    classified_df = classify_urls(input_df, URL_RULES, model)
    rows = classified_df.collect()

    assert Counter(row.url for row in rows) == dict.fromkeys(
        [*MATCHED_URLS, *UNMATCHED_URLS], 2
    )
    assert len(set(classified_df.columns)) == len(classified_df.columns)
    for row in rows:
        model_fallback = (None, "allow" if row.accept_probability >= 0.5 else "block")
        expected = MATCHED_URLS.get(row.url) or UNMATCHED_URLS[row.url] + model_fallback
        assert (row.host, row.path, row.rule, row.verdict, row.number) == (
            *expected,
            "extra",
        )


def test_scores_are_smoothed_likelihood_ratios_and_classify_unseen_urls(
    spark, labelled, model
):
    counts = {True: defaultdict(Counter), False: defaultdict(Counter)}
    for row in labelled.where("pmod(xxhash64(url), 5) != 0").collect():
        for history, symbol in char_ngrams(row.url):
            for length in range(4):
                counts[row.accepted][history[3 - length :]][symbol] += 1

    def likelihood(accepted, history, symbol):
        probability = 1 / 256
        for context in (history[3 - length :] for length in range(4)):
            observed = counts[accepted][context]
            if (
                observed
                and observed.total() + counts[not accepted][context].total() >= 5
            ):
                probability = (observed[symbol] + len(observed) * probability) / (
                    observed.total() + len(observed)
                )
        return probability

    unseen_urls = dict(random_labelled_urls(random.Random(4), 100))
    for row in model.score(
        make_df(spark, [(url,) for url in unseen_urls], "url string")
    ).collect():
        ratios = [
            likelihood(True, *ngram) / likelihood(False, *ngram)
            for ngram in char_ngrams(row.url)
        ]
        assert row.score == pytest.approx(
            sum(map(math.log, ratios)) / len(ratios), abs=1e-6
        )
        assert row.accept_probability == pytest.approx(
            float(unseen_urls.pop(row.url)), abs=0.1
        )
    assert not unseen_urls


def test_model_blocks_nothing_with_single_class_or_empty_input(spark):
    urls = [(f"http://{i}.bad.test/",) for i in range(20)] + [("http://other.test/",)]
    classified_df = classify_urls(
        make_df(spark, urls, "url string"), [UrlRule(False, "bad.test")]
    )
    assert classified_df.where("verdict = 'allow'").select("host").collect() == [
        ("other.test",)
    ]
    assert classify_urls(make_df(spark, [], "url string"), []).count() == 0


def test_every_page_is_classified_and_model_agrees_with_rules(spark, data_dir):
    rows = url_verdicts(spark, data_dir).collect()

    page_ids = sorted(page["page_id"] for page in read_input_rows(data_dir, "pages"))
    assert sorted(row.page_id for row in rows) == page_ids
    agreements = [
        (r.accept_probability >= 0.5) == (r.verdict == "allow") for r in rows if r.rule
    ]
    assert sum(agreements) >= 0.9 * len(agreements) > 0
