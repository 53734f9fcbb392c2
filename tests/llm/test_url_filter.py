"""Tests for URL rules and the URL classifier. All URLs are synthetic."""

import random
import re
import statistics

import pytest

from tallyweir.llm.url_filter import ALLOW, BLOCK, UrlClassifier, UrlRule, classify_urls
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, create_df

LABELLED_URL_SCHEMA = "url string, blocked boolean"
UNTRAINED_CLASSIFIER = UrlClassifier((0.0, 0.0))


def generate_labelled_urls(seed: int, count: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for _ in range(count):
        site, page = re.findall("[a-z]+", generate_text(rng.random(), 2).lower())
        topic = rng.choice(
            ["casino", "pills", "garden", "library", "weather", "recipes"]
        )
        host, path = rng.choice(
            [
                (f"{site}-{topic}", page),
                (f"{topic}{site}", page),
                (site, f"{topic}/{page}"),
            ]
        )
        rows.append((f"https://{host}.example/{path}", topic in ("casino", "pills")))
    return rows


def test_classifies_unseen_urls_without_python_udfs(spark, stored_plans):
    classifier = UrlClassifier.fit(
        create_df(
            spark,
            [*generate_labelled_urls(0, 600), (None, True), ("x", None)],
            LABELLED_URL_SCHEMA,
        )
    )
    classified_df = classify_urls(
        create_df(spark, generate_labelled_urls(1, 300), LABELLED_URL_SCHEMA),
        [],
        classifier,
    )
    assert (
        statistics.mean(
            (row.verdict == BLOCK) == row.blocked for row in classified_df.collect()
        )
        > 0.97
    )
    assert not re.search(
        "Python|Arrow|Pandas", "".join([*stored_plans, get_final_plan(classified_df)])
    )


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        UrlRule(ALLOW, "org"),
        UrlRule(BLOCK, "example.org", "/en/1"),
        UrlRule(BLOCK, "com", "/de/"),
    ]
    rules += [UrlRule(BLOCK, "a.net", "/"), UrlRule(ALLOW, "net", "/ab")]
    cases = [
        (
            "https://WWW.Example.org/en/15?x=/#y",
            "www.example.org",
            "/en/15",
            "example.org/en/1",
            BLOCK,
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", ALLOW),
        ("http://notexample.org/en/1", "notexample.org", "/en/1", "org/", ALLOW),
        ("http://org/", "org", "/", "org/", ALLOW),
        ("http://example.org?/en/1", "example.org", "", None, ALLOW),
        ("http://shop.com:80/de/", "shop.com:80", "/de/", None, ALLOW),
        (
            "x://Ü.COM/de/\nhttp://b.org/",
            "Ü.com",
            "/de/\nhttp://b.org/",
            "com/de/",
            BLOCK,
        ),
        ("http://a.net/ab", "a.net", "/ab", "a.net/", BLOCK),
        ("http://a.com/" + "é" * 200_000, "a.com", "/" + "é" * 200_000, None, ALLOW),
        *[
            (url, "", "", None, ALLOW)
            for url in ("example.org/en/1", "", "://", None, None)
        ],
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            create_df(spark, [case[:1] for case in cases], "url string")
        ),
        rules,
        UNTRAINED_CLASSIFIER,
    )
    assert to_multiset(
        classified_df.select("url", "host", "path", "rule", "verdict")
    ) == to_multiset(cases)
    assert sorted(classified_df.columns) == sorted(
        {
            *CONFLICTING_COLUMNS,
            "url",
            "host",
            "path",
            "rule",
            "verdict",
            "block_probability",
        }
    )


def test_rules_override_classifier(spark):
    urls_df = create_df(spark, [("http://a.org/",), ("http://a.net/",)], "url string")
    classified_df = classify_urls(
        urls_df, [UrlRule(ALLOW, "org")], UrlClassifier((0.0, 5.0))
    )
    assert [row.verdict for row in classified_df.collect()] == [ALLOW, BLOCK]
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(urls_df, [UrlRule("maybe", "org")], UNTRAINED_CLASSIFIER)


@pytest.mark.parametrize(
    "rows", [[], [("http://a.org/", True)]], ids=["empty", "one label"]
)
def test_allows_all_urls_when_training_data_lacks_a_class(spark, rows):
    labelled_df = create_df(spark, rows, LABELLED_URL_SCHEMA)
    assert [
        row.verdict
        for row in classify_urls(
            labelled_df, [], UrlClassifier.fit(labelled_df)
        ).collect()
    ] == [ALLOW] * len(rows)
