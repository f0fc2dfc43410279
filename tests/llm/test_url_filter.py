"""Tests for URL filtering. All hosts and rules are synthetic."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, create_df, collect_rows
from wastetrail.llm.settings import SITE_RULES
from wastetrail.llm.url_filter import (
    index_by_rarest_token,
    apply_url_rules,
    compile_pattern_rules,
    compile_site_rules,
)


@pytest.fixture(params=["in place", "by join"])
def either_path(request):
    if request.param == "by join":
        request.getfixturevalue("as_if_large")


def pages(spark, urls):
    return create_df(spark, "page_id long, url string", enumerate(urls))


def make_site_rules(spark, *rules):
    return compile_site_rules(
        create_df(spark, "verdict string, host string, path string", rules)
    )


def make_pattern_rules(spark, *rules):
    return compile_pattern_rules(
        create_df(spark, "verdict string, pattern string", rules)
    )


def test_longest_matching_site_rule_takes_precedence(spark, either_path):
    long_path = "/en/" + "x/" * 100_000
    expected = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?to=/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.io/a.net/?u=http://b.net/": ("É.io", "/a.net/", None, "allow"),
        "x://a\n.example.com/de/\n": (
            "a\n.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        **dict.fromkeys(["a.net/", "", None], ("", "", None, "allow")),
    }
    result_df = apply_url_rules(
        pages(spark, expected), make_site_rules(spark, *SITE_RULES)
    )
    actual = collect_rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


def test_pattern_rules_exceptions_and_tie_breaking(spark, either_path):
    block_patterns = ["||ads^", "^casino^", "/tmp*.exe|", "banner", None, ""]
    rules_df = make_pattern_rules(
        spark,
        ("allow", "^casino^history"),
        *(("block", pattern) for pattern in block_patterns),
    )
    tied_rules = [("allow", "T.io", None), ("block", "t.io", ""), ("block", "t.io", "")]
    rules_df = rules_df.union(
        make_site_rules(
            spark, *tied_rules, ("allow", "ads.org", "/"), (None, "io", "/")
        )
    )
    expected = {
        "http://www.ads-x.io/": ("||ads^", "block"),
        "http://loads.io/ads/": (None, "unlisted"),
        "http://a.io/CASINO": ("^casino^", "block"),
        "http://a.io/casinos": (None, "unlisted"),
        "http://a.io/casino-history": ("^casino^history", "allow"),
        "http://a.io/tmp1/b.exe": ("/tmp*.exe|", "block"),
        "http://a.io/tmp1/b.exe.txt": (None, "unlisted"),
        "http://a.io/?topbanners": ("banner", "block"),
        "http://ads.org/": ("ads.org/", "allow"),
        "http://t.io": ("t.io", "block"),
        "http://t.iot": (None, "unlisted"),
    }
    result_df = apply_url_rules(pages(spark, expected), rules_df, default="unlisted")
    actual = collect_rows(result_df, "page_id", "rule", "verdict")
    assert [row[1:] for row in actual] == list(expected.values())


@pytest.mark.parametrize("seed", [1, 2])
def test_indexed_lookup_matches_brute_force(spark, either_path, seed):
    rng = Random(seed)

    def random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(3, max_parts)))

    literals = ["a", "b", "ab", "C", ".", "/", "-"]
    patterns = {
        rng.choice(["", "||"])
        + random_string([*literals, "*", "^"], 5)
        + rng.choice(["", "|"])
        for _ in range(150)
    }
    rules_df = make_pattern_rules(spark, *(("block", pattern) for pattern in patterns))
    addresses = [random_string(literals, 9).lower() for _ in range(300)]
    rule_regexes = collect_rows(rules_df, "rule", "regex")
    compiled = [
        (rule, re.compile(regex.replace(r"\z", r"\Z"))) for rule, regex in rule_regexes
    ]
    expected = [
        (
            page_id,
            max(
                (rule for rule, regex in compiled if regex.search(address)),
                default=None,
            ),
        )
        for page_id, address in enumerate(addresses)
    ]
    assert len({rule for _, rule in expected}) > 20
    result_df = apply_url_rules(
        pages(spark, [f"://{address}" for address in addresses]), rules_df
    )
    assert collect_rows(result_df, "page_id", "rule") == expected


def test_rule_is_indexed_by_its_rarest_url_token(spark):
    addresses = [(f"example.com/{n}/",) for n in range(50)] + [("other.org/de/",)]
    rules_df = make_site_rules(spark, ("block", "example.com", "/de/")).union(
        make_pattern_rules(spark, ("block", "de"))
    )
    index_df = index_by_rarest_token(
        rules_df, create_df(spark, "address string", addresses)
    )
    assert collect_rows(index_df, "filed.rule", "token") == [
        ("de", ""),
        ("example.com/de/", "de"),
    ]


def test_pages_are_not_shuffled_with_large_rule_set(spark):
    hosts_df = spark.range(50_000).selectExpr("id", "'h' || id || '.io' AS host")
    rules_df = compile_site_rules(
        hosts_df.where("id % 2 = 0").selectExpr("host", "'/' path", "'block' verdict")
    )
    result_df = apply_url_rules(
        hosts_df.selectExpr("'http://' || host || '/' AS url"), rules_df
    )
    assert sum(row.verdict == "block" for row in result_df.collect()) == 25_000
    before_df, after_df = (
        df.select("host", F.spark_partition_id()) for df in (hosts_df, result_df)
    )
    assert collect_rows(after_df) == collect_rows(before_df)
    for query_df in (
        result_df,
        result_df.select("verdict"),
        result_df.where("verdict = 'allow'").select("url"),
    ):
        assert "AS slots" not in get_executed_plan(query_df)


def test_preserves_duplicate_rows_and_extra_columns_without_python_udfs(
    spark, either_path
):
    duplicates_df = create_df(
        spark, "page_id long, url string", [(None, "http://a.net/")] * 20
    )
    result_df = apply_url_rules(
        with_conflicting_columns(duplicates_df), make_site_rules(spark, *SITE_RULES)
    )
    assert collect_rows(result_df, "verdict") == [("block",)] * 20
    assert get_preserved_columns(result_df) == set(CONFLICTING_COLUMNS) - {
        "host",
        "rule",
        "verdict",
    }
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(result_df)
    )


def test_handles_empty_inputs(spark):
    assert (
        apply_url_rules(pages(spark, []), make_site_rules(spark, *SITE_RULES)).count()
        == 0
    )
    assert (
        apply_url_rules(pages(spark, ["http://a.net/"]), make_site_rules(spark))
        .first()
        .verdict
        == "allow"
    )
