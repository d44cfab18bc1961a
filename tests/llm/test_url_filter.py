from __future__ import annotations

import re
from random import Random

from pyspark.sql import functions as F

from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, to_tuples
from wordcast.llm.url_filter import apply_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force(url: str | None, rules: list[tuple]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + path_prefix), len(domain), verdict, domain + path_prefix)
        for domain, path_prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def test_nested_rules_across_many_partitions_match_brute_force(spark):
    rng = Random(0)

    def random_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(
                ["a", "b", "ab", "a-b", "é", "😀", "\uffee"],
                k=rng.randint(1, max_parts),
            )
        )
        return host, "".join(
            rng.choices(["/", "/x", "/y/"], k=rng.randrange(max_parts))
        )

    rules = [
        (*random_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    urls = [
        "http://" + "".join(random_host_and_path(4)) + rng.choice(["", "?q=/x", "#/y"])
        for _ in range(1500)
    ]
    urls += [
        None,
        "",
        "a.b/x",
        "://",
        "x://A.B/X",
        "x://É/",
        "x://a:80/",
        "x://a?u=y://b/",
        "x://.a./\n",
    ]
    urls.append("x://a" + "/x" * 50_000)
    rows = [*enumerate(urls), (0, urls[0]), (None, urls[1]), (None, None)]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a", "/", None),
        ("a", "/", "maybe"),
    ]
    result = apply_url_rules(
        with_conflicting_columns(create_df(spark, rows, PAGES)),
        create_df(spark, rules + invalid_rules, RULES),
    )
    expected = [(page_id, *brute_force(url, rules), "extra") for page_id, url in rows]
    assert_rows_equal(
        result.select("page_id", "host", "path", "rule", "verdict", "key"), expected
    )


def test_hot_host_is_spread_across_partitions(spark):
    pages_df = spark.range(4000).select(
        F.col("id").alias("page_id"), F.lit("http://www.Hot.example/a").alias("url")
    )
    result = apply_url_rules(
        pages_df, create_df(spark, [("HOT.example", None, "block")], RULES)
    )
    partition_counts = to_tuples(
        result.groupBy(F.spark_partition_id(), "verdict").count()
    )
    assert all(
        verdict == "block" and row_count < 1200
        for _, verdict, row_count in partition_counts
    )


def test_empty_pages_or_rules(spark):
    assert_rows_equal(
        apply_url_rules(
            create_df(spark, [], PAGES), create_df(spark, [("a", "/", "block")], RULES)
        ),
        [],
    )
    result = apply_url_rules(
        create_df(spark, [(1, "x://a/")], PAGES),
        create_df(spark, [], RULES),
        default="block",
    )
    assert_rows_equal(result, [(1, "x://a/", "a", "/", None, "block")])
