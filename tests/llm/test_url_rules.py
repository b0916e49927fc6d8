import random
from collections import Counter

from pyspark.sql import functions as F

from pitwall.llm.url_rules import apply_url_rules
from pitwall.sources.reports import create_small_dataframe
from tests.llm.support import get_executed_plan, add_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_url_rules_match_brute_force(spark):
    rng = random.Random(5)

    def random_host_path():
        host = ".".join(
            rng.choices(
                ["a", "ab", "a-b", "b", "é", ""],
                [4, 2, 1, 4, 1, 1],
                k=rng.randint(1, 4),
            )
        )
        return host, "".join(
            rng.choices(["/", "/x", "/xy", "/y/"], k=rng.randint(0, 3))
        )

    rules = [(*random_host_path(), rng.choice(["allow", "block"])) for _ in range(300)]
    urls = [random_host_path() for _ in range(3_000)]

    def find_longest_match(host, path):
        host_rules = [
            rule
            for rule in rules
            if rule[0].strip(".") and f".{host}".endswith(f".{rule[0]}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule[1])]
        best = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (best[0] + best[1], best[2]) if best else (None, None)

    expected = []
    for host, path in urls:
        raw_match = find_longest_match(host, path)
        canonical_match = find_longest_match(host.rstrip("."), path or "/")
        expected.append(
            (
                host,
                path,
                raw_match[0],
                raw_match[1] or canonical_match[1] or "allow",
                canonical_match[0],
            )
        )
    pages_df = create_small_dataframe(
        spark,
        [(n, f"https://{host}{path}") for n, (host, path) in enumerate(urls)],
        PAGES,
    )
    assert [
        row[2:]
        for row in sorted(
            apply_url_rules(
                pages_df, create_small_dataframe(spark, rules, RULES)
            ).collect()
        )
    ] == expected


def test_handles_edge_case_urls_and_rules(spark):
    ignored_rules = [(None, "/", "block"), ("example", "/", None)]
    rules = [
        ("Spam.Example", None, "block"),
        ("spam.example", "/ok", "allow"),
        *ignored_rules,
    ]
    cases = [
        (None, "", "", None, "review"),
        ("spam.example/", "", "", None, "review"),
        *[("ftp://A.SPAM.example?x=/ok", "a.spam.example", "", "spam.example", "block")]
        * 2,
        (
            "http://spam.example/okay#/",
            "spam.example",
            "/okay",
            "spam.example/ok",
            "allow",
        ),
        ("http://spam.example/OK", "spam.example", "/OK", "spam.example", "block"),
        (
            "http://nospam.example/a://spam.example",
            "nospam.example",
            "/a://spam.example",
            None,
            "review",
        ),
        ("http://É.example/\n", "É.example", "/\n", None, "review"),
        (
            f"x://{'a.' * 50_000}spam.example",
            f"{'a.' * 50_000}spam.example",
            "",
            "spam.example",
            "block",
        ),
    ]
    pages_df = create_small_dataframe(spark, [(None, case[0]) for case in cases], PAGES)
    pages_df = add_conflicting_columns(pages_df, "host", "key", "page", "range")
    result_df = apply_url_rules(
        pages_df,
        add_conflicting_columns(
            create_small_dataframe(spark, rules, RULES), "key", "url"
        ),
        default="review",
    )
    assert result_df.columns == [
        *pages_df.columns,
        "path",
        "rule",
        "verdict",
        "canonical_rule",
    ]
    actual = result_df.select("url", "host", "path", "rule", "verdict", "key").collect()
    assert Counter(map(tuple, actual)) == Counter((*case, "mine") for case in cases)
    assert {
        row.verdict
        for row in apply_url_rules(
            pages_df, create_small_dataframe(spark, [], RULES)
        ).collect()
    } == {"allow"}


def test_port_userinfo_and_trailing_dot_do_not_bypass_rules(spark):
    rules = [
        ("net", "/", "block"),
        ("example.net", "/en/", "allow"),
        ("example.com", "/de/", "block"),
    ]
    # The credentials in these URLs are dummy values.
    cases = [
        ("http://a.net:8080/x", None, "block", "net/"),
        ("http://a.net./x", None, "block", "net/"),
        ("http://a.net", None, "block", "net/"),
        ("http://me:secret@EXAMPLE.com.:80/de/", None, "block", "example.com/de/"),
        ("http://example.net:443/en/", None, "allow", "example.net/en/"),
        ("http://a.net@example.org/", None, "review", None),
        ("http://me@example.net/en/", "net/", "block", "example.net/en/"),
        ("http://[::1]:80/", None, "review", None),
    ]
    pages_df = create_small_dataframe(
        spark, [(n, case[0]) for n, case in enumerate(cases)], PAGES
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, rules, RULES), default="review"
    ).orderBy("page_id")
    assert (
        result_df.select("url", "rule", "verdict", "canonical_rule").collect() == cases
    )


def test_skewed_host_is_split_and_rules_apply_in_every_partition(spark):
    pages_df = (
        spark.range(8_000)
        .select("id", F.lit("http://big.example/"))
        .toDF("page_id", "url")
    )
    result_df = apply_url_rules(
        pages_df, create_small_dataframe(spark, [("example", "/", "block")], RULES)
    )
    partition_counts = (
        result_df.groupBy(F.spark_partition_id(), "verdict").count().collect()
    )
    assert {row.verdict for row in partition_counts} == {"block"} and max(
        row["count"] for row in partition_counts
    ) < 2_000
    assert "Broadcast" not in get_executed_plan(result_df)
