"""Tests for URL rules on hand-written cases and for the URL model on unseen hosts. All URLs are synthetic."""

import random

import numpy as np

from tests.helpers import create_df
from tests.llm.corpora import records, with_conflicting_columns, random_words
from tickvane.llm.plans import URL_RULES
from tickvane.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModelSettings,
    fit_url_model,
    classify_urls,
)

LABELLED_URLS_SCHEMA = "url string, blocked int"


def labelled_url(number: int) -> tuple[str, int]:
    rng, (name, page) = random.Random(number), random_words(2, number)
    blocked = rng.random() < 0.3
    topic = rng.choice(
        ["casino", "pills", "betting"] if blocked else ["library", "garden", "news"]
    )
    return rng.choice(
        [f"http://{name}{topic}.test/{page}", f"https://{name}.test/{topic}-{page}"]
    ), int(blocked)


def test_model_classifies_unseen_urls_by_host_and_path(spark):
    examples = [
        *map(labelled_url, range(600)),
        (None, 1),
        ("http://unlabelled.test", None),
    ]
    model = fit_url_model(
        with_conflicting_columns(create_df(spark, examples * 2, LABELLED_URLS_SCHEMA)),
        UrlModelSettings(training_rows=400),
    )
    classified_rows = classify_urls(
        create_df(
            spark, list(map(labelled_url, range(600, 900))), LABELLED_URLS_SCHEMA
        ),
        model,
    ).collect()
    assert (
        np.mean([(row.verdict == BLOCK) == row.blocked for row in classified_rows])
        >= 0.98
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/1" + "x" * 300_000
    cases = [
        (None, "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        ("example.org/es/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.ORG/es/A?x=/y#z",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            BLOCK,
        ),
        *[("http://example.org/en/2#/es/", "example.org", "/en/2", "org/", ALLOW)] * 2,
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://example.org?u=http://a.com/de/", "example.org", "", None, ALLOW),
        ("x://É.COM/de/\n", "É.com", "/de/\n", "com/de/", BLOCK),
        ("://com/DE/", "com", "/DE/", None, ALLOW),
        (
            f"http://example.org{long_path}",
            "example.org",
            long_path,
            "example.org/en/1",
            BLOCK,
        ),
    ]
    allow_all_model = fit_url_model(create_df(spark, [], LABELLED_URLS_SCHEMA))
    urls_df = with_conflicting_columns(
        create_df(spark, [case[:1] for case in cases], "url string"), "host", "verdict"
    )
    classified_rows = records(classify_urls(urls_df, allow_all_model, URL_RULES))
    assert [
        tuple(row[name] for name in ("url", "host", "path", "rule", "verdict"))
        for row in classified_rows
    ] == cases
    assert classify_urls(urls_df.limit(0), allow_all_model).collect() == []


def test_rules_override_model_and_first_rule_wins_ties(spark):
    conflicting_df = create_df(
        spark,
        [("http://a.test/", 1), ("http://a.test/", 0), ("http://b.test/", 1)],
        LABELLED_URLS_SCHEMA,
    )
    rules = [Rule(ALLOW, "a.test", "/"), Rule(BLOCK, "a.test", "/")]
    classified_df = classify_urls(conflicting_df, fit_url_model(conflicting_df), rules)
    assert [row.verdict for row in classified_df.collect()] == [ALLOW, ALLOW, BLOCK]
