"""Test the Bloom cascade against exact membership, and URL verdicts against hand-written cases."""

import random
import re

import pytest
from pyspark.sql import functions as F

from hirelake.llm import queries
from hirelake.llm.bloom_cascade import BloomCascade
from hirelake.llm.url_filter import apply_url_rules
from hirelake.sources.tables import Table
from tests.builders import make_df
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    get_query_plan,
    collect_sorted_tuples,
)
from tests.llm.corpus import PAGES, export_table, make_df_with_colliding_columns

RULES = Table("rules", "verdict string, host string, path string")


def test_bloom_cascade_is_exact_over_its_universe(spark):
    universe_df = spark.range(300_000).selectExpr(
        "string(nullif(id % 200000, 7)) AS key", "id"
    )
    is_listed = F.col("id") % 10 == 0
    cascade = BloomCascade.build(universe_df.filter(is_listed), universe_df)
    is_correct_df = universe_df.dropna().select(
        cascade.lists(F.array("key"))[0] == is_listed
    )

    assert collect_sorted_tuples(is_correct_df.distinct()) == [(True,)]
    assert len(cascade.levels) >= 3
    assert sum(level.value.nbytes for level in cascade.levels) < 20_000 * 12 / 8
    with pytest.raises(ValueError, match="split the list"):
        BloomCascade.build(universe_df, universe_df, max_bytes=1000)


def test_edge_case_urls_use_matching_rule_or_fall_back_to_blocklist(spark, tmp_path):
    long_host = "a." * 50_000 + "example.org"
    long_path = "/es/" + "x" * 200_000
    expected = {
        "https://M.Example.ORG/es/1?a#b": (
            "m.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://com/de/": ("com", "/de/", "com/de/", "block"),
        "http://casino.com/fr/": ("casino.com", "/fr/", "com/fr/", "allow"),
        "http://m.casino.com/it/": ("m.casino.com", "/it/", None, "block"),
        "http://roads.net/a://com/de/": ("roads.net", "/a://com/de/", None, "allow"),
        "http://É.NET#x": ("É.net", "", None, "allow"),
        f"http://{long_host}{long_path}": (
            long_host,
            long_path,
            "example.org/es/",
            "block",
        ),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [
        {"page_id": page_id or None, "url": url} for page_id, url in enumerate(expected)
    ]
    verdicts_df = queries.url_verdicts(
        spark, export_table(tmp_path, PAGES, [*rows, rows[-1]])
    )

    assert collect_sorted_tuples(verdicts_df.drop("blocked_host")) == [
        (row["page_id"], *expected[row["url"]]) for row in [*rows, rows[-1]]
    ]


def reference_verdict(url, blocked_domains):
    host, path = re.match(r"x://([^/]*)(.*)", url).groups()
    matching_rules = [
        (len(domain + path_prefix), domain + path_prefix, verdict)
        for verdict, domain, path_prefix in queries.URL_RULES
        if f".{host.lower()}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    normalized_host = "." + host.lower().split("@")[-1].split(":")[0].rstrip(".")
    is_blocked = any(
        normalized_host.endswith(f".{domain}") for domain in blocked_domains
    )
    return (
        max(matching_rules)[1:]
        if matching_rules
        else (None, "block" if is_blocked else "allow")
    )


def test_verdicts_match_reference_and_blocklist_catches_obfuscated_hosts(
    spark, tmp_path
):
    # Synthetic hosts and pages: one host is blocklisted, and another serves link-only pages.
    rng, rows = random.Random(1), []
    for page_id in range(400):
        domain = rng.choice(
            ["bad.net", "notbad.net", "farm.com", "example.org", "poker.io"]
        )
        prefix = rng.choice(["", "M.", "u:p@", "bad.net@"])
        suffix = rng.choice(["", ".", ".:80"])
        url = f"x://{prefix}{domain}{suffix}{rng.choice(['', '/es/', '/en/12', '/fr/a', '/de/'])}"
        html = "<p>See <a href=x>these great offers</a>" + " and prose" * 9 * (
            "farm" not in url
        )
        rows.append({"page_id": page_id, "url": url, "html": html})
    make_df(RULES, [{"host": "BAD.net."}]).write.parquet(
        f"{tmp_path}/blocked_hosts.parquet"
    )
    verdicts_df = queries.url_verdicts(spark, export_table(tmp_path, PAGES, rows))

    blocked_domains = ("bad.net", "farm.com", "poker.io")
    assert collect_sorted_tuples(verdicts_df, "page_id", "rule", "verdict") == [
        (row["page_id"], *reference_verdict(row["url"], blocked_domains))
        for row in rows
    ]


def test_ties_prefer_longer_host_then_block_rule():
    rule_rows = [
        ("allow", "A.net", "/"),
        ("block", "net", "/xy"),
        ("allow", "b.io", None),
    ]
    rule_rows += [("block", "b.io", ""), ("block", None, "/"), (None, "c.io", "/")]
    rules_df = make_df(RULES, [dict(zip(RULES.columns, rule)) for rule in rule_rows])
    urls = ["x://a.net/xy", "x://b.io/", "x://c.io/", "x://sub.d.io"]
    pages_df = make_df_with_colliding_columns(
        PAGES, [{"page_id": n, "url": url} for n, url in enumerate(urls)]
    )
    verdicts_df = apply_url_rules(
        pages_df, rules_df, make_df(RULES, [{"host": "d.io"}, {}])
    )

    assert collect_sorted_tuples(
        verdicts_df, "page_id", "rule", "verdict", "blocked_host"
    ) == [
        (0, "a.net/", "allow", None),
        (1, "b.io", "block", None),
        (2, None, "allow", None),
        (3, None, "block", "d.io"),
    ]
    assert (
        collect_sorted_tuples(
            apply_url_rules(pages_df, make_df(RULES), make_df(RULES)), "verdict"
        )
        == [("allow",)] * 4
    )
    assert apply_url_rules(make_df(PAGES), rules_df, make_df(RULES)).isEmpty()


def test_verdicts_match_reference_sql_without_join(spark, data_dir):
    verdicts_df = queries.url_verdicts(spark, data_dir)

    assert_same_rows(
        verdicts_df,
        connect_duckdb(data_dir).sql(queries.URL_VERDICTS_SQL).to_arrow_table(),
    )
    assert "Join" not in get_query_plan(verdicts_df) and "html" not in get_query_plan(
        verdicts_df
    )
