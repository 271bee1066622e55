"""Test hash-prefix URL matching against a brute-force reference that checks every rule."""

from __future__ import annotations

from itertools import product

import pytest

from siltline.llm.url_filter import classify_urls, create_rules_df
from siltline.session import settings
from siltline.sources.tables import create_small_df
from tests.llm.corpora import NO_BROADCAST_CONF, with_conflicting_columns
from tests.support import assert_rows_equal

pytestmark = pytest.mark.usefixtures("without_python")

RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.net", "/en/pri", "block"),
    ("a.example.net", "/e", "allow"),
    ("example.com", "", "block"),
    ("example.com", "/é/", "allow"),
    ("org", "/fr/", "allow"),
    ("org", "/fr/", "block"),
]
HOSTS = [
    "net",
    "example.net",
    "A.Example.NET",
    "notexample.net",
    "É.example.com",
    "x.org",
    "x.org:80",
    "net.io",
    "",
]
PATHS = [
    "",
    "/",
    "/en",
    "/en/",
    "/en/private/x",
    "/EN/",
    "/fr/1",
    "/é/x",
    "/en/" + "long/" * 20_000,
]


def expected_verdict(host: str, path: str) -> tuple:
    host = host.encode().lower().decode()
    matching_rules = [
        (len(h + p), v, len(h), h + p)
        for h, p, v in RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, verdict, _, rule = max(matching_rules, default=(0, "allow", 0, None))
    return host, path, rule, verdict


@pytest.mark.parametrize(
    "prefix_bytes", [4, 0], ids=["four bytes", "all prefixes collide"]
)
def test_longest_matching_rule_determines_verdict(spark, prefix_bytes):
    cases = [
        (f"https://{h}{p}{suffix}", *expected_verdict(h, p))
        for h, p, suffix in product(HOSTS, PATHS, ["", "?to=/en/", "#x://y"])
    ]
    cases += [
        cases[9],
        *((url, "", "", None, "allow") for url in (None, "", "example.net/en/")),
    ]
    pages_df = with_conflicting_columns(
        create_small_df(spark, [case[:1] for case in cases], "url string")
    )
    with settings(spark, {} if prefix_bytes else NO_BROADCAST_CONF):
        verdicts_df = classify_urls(
            pages_df, create_rules_df(spark, RULES), prefix_bytes=prefix_bytes
        )
        assert_rows_equal(
            verdicts_df.filter("key = 'mine'").select(
                "url", "host", "path", "rule", "verdict"
            ),
            cases,
        )


def test_handles_empty_inputs_and_malformed_rules(spark):
    pages_df = create_small_df(spark, [("http://x.net/a/b",)], "url string")
    assert classify_urls(pages_df.limit(0), create_rules_df(spark, RULES)).count() == 0
    assert (
        classify_urls(pages_df, create_rules_df(spark, []), default="block")
        .first()
        .verdict
        == "block"
    )
    malformed_rules_df = create_rules_df(
        spark,
        [(None, "/a/b", "allow"), ("net", None, "allow"), ("X.NET", "a/", "block")],
    )
    assert classify_urls(pages_df, malformed_rules_df).first().rule == "x.net/a/"
    with pytest.raises(Exception, match="allow or block"):
        classify_urls(pages_df, create_rules_df(spark, [("net", "/", "deny")]))
