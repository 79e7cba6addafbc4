"""Tests that URLs are canonicalized and the automaton agrees with rule-by-rule matching. All URLs are synthetic."""

import random
from fnmatch import fnmatchcase

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.jobs import SITE_RULES, filter_page_urls
from tallyhouse.llm.url_filters import UrlRule, apply_url_rules
from tallyhouse.llm.urls import canonicalize_url
from tests.llm.corpus import read_corpus_table, with_extra_columns
from tests.support import (
    assert_transforms_values,
    assert_same_rows,
    get_physical_plan,
    table,
)


def _find_most_specific_rule(rules, host: str, path: str) -> UrlRule | None:
    def matches_url(rule):
        path_pattern = rule.path[:-1] if rule.path.endswith("$") else f"{rule.path}*"
        return fnmatchcase(f".{host}", f"*.{rule.host}") and fnmatchcase(
            path, path_pattern
        )

    return min(
        filter(matches_url, rules),
        key=lambda rule: (-len(rule.name), rule.verdict != "block"),
        default=None,
    )


def test_canonicalizes_urls(spark):
    canonical_urls = {
        " HTTP://kim:pw@Example.COM.:80?utm_source=x#top\n": "http://example.com/",
        "https://example.com:443/a/./b/../%7euser/%2e%2E/c%2fd%?q=%41&gclid=1&": "https://example.com/a/c%2Fd%?q=A",
        "https://example.com:80/../A//b/..": "https://example.com:80/A//",
        "http://[::1]:8080/.well-known/é": "http://[::1]:8080/.well-known/é",
        "no scheme#here ": "no scheme#here",
        "": "",
        None: None,
    }
    assert_transforms_values(
        spark, lambda df: df.withColumn("x", canonicalize_url(col("x"))), canonical_urls
    )


@pytest.mark.parametrize("max_bits", [1 << 20, 1_000])
def test_automaton_agrees_with_fnmatch_on_random_globs(spark, max_bits):
    rng = random.Random(0)
    alphabet = ["a", "b", "é", "."]

    def generate_string(tokens, min_tokens, max_tokens):
        return "".join(rng.choices(tokens, k=rng.randint(min_tokens, max_tokens)))

    glob_tokens = alphabet * 3 + ["*", "?", "[a-b]", "[!a]"]
    rules = [
        UrlRule(
            rng.choice(["allow", "block"]),
            generate_string(glob_tokens, 2, 4),
            "/" + generate_string(glob_tokens, 1, 4) + rng.choice(["", "$"]),
        )
        for _ in range(300)
    ]
    rules.append(UrlRule("block", "a" * 70, "/" + "b" * 130))
    url_parts = [
        (generate_string(alphabet, 0, 6), "/" + generate_string(alphabet, 0, 6))
        for _ in range(4_000)
    ]
    url_parts += [("a" * 70, "/" + "b" * length) for length in (129, 130)]
    urls_df = table(
        spark, "url string", [(f"http://{host}{path}",) for host, path in url_parts]
    )
    expected_rules = [_find_most_specific_rule(rules, *parts) for parts in url_parts]
    assert len(set(expected_rules)) > 100 and expected_rules.count(None) > 100
    outcomes = [
        (rule.name, rule.verdict) if rule else (None, "block")
        for rule in expected_rules
    ]
    result_df = apply_url_rules(
        urls_df, rules, default="block", canonical=False, max_bits=max_bits
    )
    assert_same_rows(
        result_df.drop("url"),
        [
            (*parts, *outcome)
            for parts, outcome in zip(url_parts, outcomes, strict=True)
        ],
    )


def test_rules_match_equivalent_urls_but_not_lookalikes(spark):
    rules = [
        UrlRule("block", "Bad.example", "/secret"),
        UrlRule("block", "*", "*[?&]token="),
    ]
    expected_verdicts = {
        "HTTPS://kim@www.BAD.example.:8443/open/../%73ecret": "block",
        "http://good.example/?a=1&token=2": "block",
        "http://good.example/" + "x/" * 20_000 + "?token=": "block",
        "http://notbad.example/secret": "allow",
        "http://bad.example.org/secret": "allow",
        "http://good.example/x.bad.example#/secret": "allow",
        "bad.example/secret": "allow",
        "": "allow",
        None: "allow",
    }
    assert_transforms_values(
        spark,
        lambda df: apply_url_rules(df, rules, "x").withColumn("x", col("verdict")),
        expected_verdicts,
    )


def test_preserves_rows_and_columns_without_shuffle(spark):
    pages_df = with_extra_columns(
        spark.range(3).selectExpr("'http://a.org/fr/' AS url"),
        "host",
        "verdict",
        "judged_url",
    )
    result_df = apply_url_rules(pages_df, SITE_RULES)
    assert result_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
    ] and "Exchange" not in get_physical_plan(result_df)
    assert_same_rows(
        result_df.select("host", "verdict", "judged_url"),
        [("a.org", "allow", "extra")] * 3,
    )
    assert_same_rows(
        apply_url_rules(pages_df, []).select("rule", "verdict"), [(None, "allow")] * 3
    )
    assert apply_url_rules(pages_df.limit(0), SITE_RULES).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        apply_url_rules(pages_df, [UrlRule("deny", "org")])


def test_site_rules_take_precedence_over_blocklist(spark, tmp_path):
    expected = {
        "x://A.Example.NET/en/1.zip?q#f": (
            "a.example.net",
            "/en/1.zip",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net:80/de/": ("example.net:80", "/de/", None, "allow"),
        "?://casino.org/fr/\n://net/": (
            "casino.org",
            "/fr/\n://net/",
            "org/fr/",
            "allow",
        ),
        "http://Éfree-bets.org/FR/": ("Éfree-bets.org", "/FR/", None, "block"),
        "http://alphabets.org?/fr/": ("alphabets.org", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    table(spark, "page_id long, url string", enumerate(expected)).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert_same_rows(
        filter_page_urls(spark, str(tmp_path)).drop("page_id"), expected.values()
    )


def test_job_selects_longest_matching_site_rule_per_page(spark, realistic):
    result_rows = filter_page_urls(spark, realistic).collect()
    assert len(result_rows) == len(read_corpus_table(realistic, "pages"))
    for row in result_rows:
        rule = _find_most_specific_rule(SITE_RULES, row.host, row.path)
        assert (row.rule, row.verdict) == (
            (rule.name, rule.verdict) if rule else (None, row.verdict)
        )
