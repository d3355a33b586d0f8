"""Tests for URL filtering against a reference that checks every rule on every URL. The URLs are synthetic."""

import random
import re

from rowtrail.llm.url_filters import classify_urls, create_rules_df
from tests.llm.corpora import table
from tests.support.compare import assert_same_rows

EDGE_CASE_URLS = [
    None,
    "",
    *"org/a :// x://ORG x://É.Org/A?/a x://org:80/a x://xorg/a x://org#/a a?b://org/".split(),
]


def reference_verdict(url, rules):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (
            len(domain + path_prefix),
            verdict == "block",
            len(domain),
            domain + path_prefix,
            verdict,
        )
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *(max(matching_rules)[-2:] if matching_rules else (None, "allow")),
    )


def test_verdicts_match_reference_despite_hash_prefix_collisions(spark, either_join):
    rng = random.Random(1)

    def generate_host():
        return ".".join(
            [
                *rng.choices(["a", "b", "ab"], k=rng.randrange(4)),
                rng.choice(["org", "com"]),
            ]
        )

    def generate_path():
        return "/" + "".join(rng.choices("ab/", k=rng.randrange(5)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path() + "a")
        for _ in range(150)
    ] + [("block", "org", "/")]
    urls = [
        *(f"https://{generate_host()}{generate_path()}?q" for _ in range(500)),
        *EDGE_CASE_URLS,
        f"x://{'a.' * 5000}org{'/b' * 50_000}",
    ]
    pages = [
        *((page_id, url, None) for page_id, url in enumerate(urls)),
        *[(None, "x://org/", None)] * 2,
    ]
    classified = classify_urls(
        table(spark, "pages", pages), create_rules_df(spark, rules), prefix_bytes=1
    )
    assert_same_rows(
        classified,
        [(page_id, url, *reference_verdict(url, rules)) for page_id, url, _ in pages],
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = table(spark, "pages", [(1, "x://a.org", None), (2, "x://com/a", None)])
    rules = [("block", "ORG", None), ("allow", "org", "")]
    rules += [("allow", None, "/"), (None, "com", "/"), ("allow", "co", "m/")]
    classified = classify_urls(pages, create_rules_df(spark, rules), default="review")
    assert_same_rows(
        classified,
        [(1, "org", "block"), (2, None, "review")],
        ["page_id", "rule", "verdict"],
    )
    assert_same_rows(
        classify_urls(pages, create_rules_df(spark, [])), [("allow",)] * 2, ["verdict"]
    )
    assert classify_urls(pages.limit(0), create_rules_df(spark, rules)).count() == 0
