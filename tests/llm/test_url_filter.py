import random
import re

import pytest

from clickloom.llm import url_filter
from clickloom.llm.url_filter import (
    SAMPLE_RULES,
    apply_url_rules,
    query_url_filter,
    create_rule_table,
)
from clickloom.scratch import materialize
from tests.comparing import assert_rows_equal
from tests.llm.samples import ascii_lower, get_physical_plan, read_rows, table


def reference_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_query_matches_reference_without_python_udfs_or_page_shuffle(
    spark, corpus, monkeypatch
):
    captured_dfs = []
    monkeypatch.setattr(
        url_filter, "materialize", lambda df: captured_dfs.append(df) or materialize(df)
    )
    result_df = query_url_filter(spark, corpus)
    assert not re.search(
        "Python|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(*captured_dfs)
    )
    assert not re.search(
        "Python|Arrow|Exchange hashpartitioning", get_physical_plan(result_df)
    )
    pages = read_rows(corpus, "pages")
    assert_rows_equal(
        result_df,
        [
            (row["page_id"], *reference_verdict(row["url"], SAMPLE_RULES))
            for row in pages
        ],
    )


def test_sample_urls_get_expected_verdicts(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/a?x#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://net/es/x://a.com/", "net", "/es/x://a.com/", "net/es/", "block"),
        ("http://a.net/es", "a.net", "/es", None, "block"),
        ("http://a.com?next=/en/", "a.com", "", None, "block"),
        ("http://É.com:80/\n/", "É.com:80", "/\n/", None, "block"),
        *[
            (url, "", "", None, "block")
            for url in (None, None, "", "example.com/en/", "://")
        ],
    ]
    pages = table(spark, "url string, verdict int", [(row[0], 1) for row in expected])
    assert_rows_equal(
        apply_url_rules(pages, create_rule_table(spark, SAMPLE_RULES), default="block"),
        expected,
    )


@pytest.mark.parametrize("is_list_large", [False, True])
def test_hash_prefix_collisions_are_resolved_by_full_digest(
    spark, monkeypatch, request, is_list_large
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    if is_list_large:
        request.getfixturevalue("hot_keys")
    rng = random.Random(6)

    def generate_address() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab", "c"], k=rng.randint(1, 4)))
        return host, "".join(["/", *rng.choices("xy/", k=5)][: rng.randrange(7)])

    rules = [(rng.choice(["allow", "block"]), *generate_address()) for _ in range(400)]
    urls = ["http://" + "".join(generate_address()) for _ in range(1_000)] + [
        "http://" + "a." * 5_000 + "b" + "/x" * 50_000
    ]
    result_df = apply_url_rules(
        table(spark, "url string", zip(urls)), create_rule_table(spark, rules)
    )
    assert_rows_equal(
        result_df, [(url, *reference_verdict(url, rules)) for url in urls]
    )


@pytest.mark.parametrize(
    ("rules", "rule"),
    [
        ([], None),
        (
            [
                ("block", None, "/"),
                ("block", "", "/"),
                (None, "com", "/"),
                ("block", "co", "m/"),
            ],
            None,
        ),
        ([("block", "A.com", None)], "a.com"),
    ],
)
def test_handles_missing_and_malformed_rules(spark, rules, rule):
    result_df = apply_url_rules(
        table(spark, "url string", [("http://a.com/",)]),
        create_rule_table(spark, rules),
    )
    assert_rows_equal(
        result_df.select("rule", "verdict"), [(rule, "block" if rule else "allow")]
    )
