"""Filter URLs with host and path allowlists and blocklists, without joining pages to the lists.

A URL can match only a few keys: each suffix of its host, combined with each prefix of its path that
has the same length as some rule's path. The candidate keys of the whole corpus form the universe of
a Bloom filter cascade, which gives every task an exact membership test for them.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.bloom_cascade import BloomCascade
from hirelake.session import checkpoint

VERDICTS = ("block", "allow")
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Hostname keywords that indicate gambling, pharmacy spam, adult sites and ad servers.
SPAM_WORDS = (
    "casino",
    "bets",
    "betting",
    "poker",
    "pills",
    "porn",
    "xxx",
    "adult",
    "ads",
    "adserver",
    "spam",
)
# Userinfo, trailing dot and port, none of which change the host that a URL points to.
USERINFO_AND_PORT_PATTERN = r"(?s)^.*@|\.?(:[0-9]*)?\z"
# Non-visible HTML (scripts, styles, tags and whitespace), and an anchor tag with its text.
NON_VISIBLE_PATTERN = (
    r"(?is)<script.*?(</script>|\z)|<style.*?(</style>|\z)|<[^<>]*>|[ \t\n\r]+"
)
LINK_PATTERN = r"(?i)<a [^<>]*>[^<]*"


def url_host(url: Column | str) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return _ascii_lower(_url_part(url, 1))


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _url_part(url, 2)


def find_hosts_by_keyword(
    pages: DataFrame, keywords: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return each distinct ``host`` that contains one of the keywords as a whole word."""
    hosts = pages.select(_normalize_host(url_host("url")).alias("host"))
    return hosts.filter(
        F.arrays_overlap(F.split("host", "[^a-z]+"), F.lit(list(keywords)))
    ).distinct()


def find_link_farms(
    pages: DataFrame, min_pages: int = 5, min_pct: int = 80
) -> DataFrame:
    """Return each ``host`` with at least ``min_pages`` pages and ``min_pct`` percent link-heavy.

    A page is link-heavy if most of its visible text is anchor text. Duplicate pages are counted,
    and a page without HTML is not link-heavy. Each task shuffles only two counts per host.
    """

    def visible_length(html: Column) -> Column:
        return F.length(F.regexp_replace(html, NON_VISIBLE_PATTERN, ""))

    is_link_heavy = 2 * visible_length(
        F.regexp_replace("html", LINK_PATTERN, "")
    ) < visible_length(F.col("html"))
    host_counts = pages.groupBy(_normalize_host(url_host("url")).alias("host")).agg(
        F.count("*").alias("pages"), F.count_if(is_link_heavy).alias("farmed")
    )
    return host_counts.filter(
        f"pages >= {min_pages} AND 100 * farmed >= {min_pct} * pages"
    ).select("host")


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, blocked_hosts: DataFrame
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, blocked_host)`` for each ``(page_id, url)``.

    ``rules`` has rows of ``(verdict, host, path)``. A rule matches its host and all subdomains when
    its path is a prefix of the URL's path. The longest rule takes precedence, then the one with the
    longer host, then block over allow. If no rule matches, ``rule`` is null and the URL is blocked
    when its host or a parent domain is a ``host`` in ``blocked_hosts``; ``blocked_host`` holds the
    matching entry. Userinfo, a port or a trailing dot cannot be used to bypass that blocklist.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. URLs may have any
    length, and duplicate rows are preserved. In the lists, a null path is treated as empty, and
    rows with no host or an unknown verdict are ignored. Other columns are ignored, and any input
    may be empty.
    """
    valid_rules = rules.filter(F.col("verdict").isin(*VERDICTS)).select(
        F.col("verdict").alias("kind"),
        "host",
        F.coalesce("path", F.lit("")).alias("path"),
    )
    list_entries = checkpoint(
        valid_rules.union(
            blocked_hosts.select(F.lit("host"), _normalize_host("host"), F.lit(""))
        )
        .filter(F.col("host") != "")
        .withColumn("host", _ascii_lower(F.col("host")))
    )
    max_labels, path_lengths = list_entries.agg(
        F.max(F.size(F.split("host", r"\."))), F.collect_set(F.length("path"))
    ).first()

    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    urls = urls.withColumn("bare_host", _normalize_host("host"))
    with_candidates = urls.withColumn(
        "offers", _candidate_rule_keys(max_labels or 1, sorted({0, *path_lengths}))
    )
    candidate_keys = F.transform("offers", _key)
    cascade = BloomCascade.build(
        list_entries.select(_key(F.struct("kind", "host", "path")).alias("key")),
        with_candidates.select(F.explode(candidate_keys).alias("key")),
    )

    match_index = F.array_position(cascade.lists(candidate_keys), True) - 1
    match = F.col("match")
    is_rule = match["kind"] != "host"
    return with_candidates.withColumn(
        "match", F.get("offers", match_index.cast("int"))
    ).select(
        "page_id",
        "host",
        "path",
        F.when(is_rule, F.concat(match["host"], match["path"])).alias("rule"),
        F.when(match["kind"] != "allow", "block").otherwise("allow").alias("verdict"),
        F.when(~is_rule, match["host"]).alias("blocked_host"),
    )


def _candidate_rule_keys(max_labels: int, path_lengths: Sequence[int]) -> Column:
    """Build every entry that could match a row's ``host`` and ``path``, in precedence order."""
    path_prefixes = F.array_distinct(
        F.transform(F.lit(path_lengths), lambda n: F.left("path", n))
    )

    def host_suffixes(host_column: str) -> Column:
        suffixes = (
            F.substring_index(host_column, ".", -n) for n in range(1, max_labels + 1)
        )
        return F.array_distinct(F.array(*suffixes))

    def build_entry(kind: str, host: Column, path: Column) -> Column:
        return F.struct(
            F.lit(kind != "host").alias("is_rule"),
            (F.length(host) + F.length(path)).alias("length"),
            F.length(host).alias("host_length"),
            F.lit(kind).alias("kind"),
            host.alias("host"),
            path.alias("path"),
        )

    def build_rule_entries(host: Column) -> Column:
        return F.transform(
            path_prefixes,
            lambda path: F.array(
                *(build_entry(verdict, host, path) for verdict in VERDICTS)
            ),
        )

    rule_entries = F.flatten(
        F.flatten(F.transform(host_suffixes("host"), build_rule_entries))
    )
    host_entries = F.transform(
        host_suffixes("bare_host"), lambda host: build_entry("host", host, F.lit(""))
    )
    return F.sort_array(F.concat(rule_entries, host_entries), asc=False)


def _normalize_host(host: Column | str) -> Column:
    return F.regexp_replace(host, USERINFO_AND_PORT_PATTERN, "")


def _key(entry: Column) -> Column:
    """Build a lookup key delimited by ``?``, which cannot occur in a URL's host or path."""
    return F.concat_ws("?", entry["kind"], entry["host"], entry["path"])


def _url_part(url: Column | str, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
