"""Classify job titles by role family and seniority using ordered keyword rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import let
from hirelake.functions.postings import clean_or_raw_title, is_classified, is_real
from hirelake.functions.rules import (
    collect_rules,
    first_substring_rule,
    rules_literal,
    find_substring_rules,
)
from hirelake.functions.text import first_non_empty, words
from hirelake.functions.titles import clean_title, infer_seniority
from hirelake.scale.ranking import paginate
from hirelake.vocabulary import OTHER_FAMILY


def build_family_rules(title_rules: DataFrame) -> Column:
    """Build an array literal of the title rules in priority order, with the family as each value."""
    rules = collect_rules(title_rules, "rule_rank")
    return rules_literal((rule.keyword, rule.title_family) for rule in rules)


def normalize_titles(records: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Add ``title_normalized`` and ``title_family``, and fill in a missing ``seniority_level``.

    Keywords match as substrings, even inside a word; pad a keyword with spaces to prevent that.
    """
    title = F.col("title_normalized")
    matched_rule = first_substring_rule(title, build_family_rules(title_rules))
    return records.withColumn("title_normalized", clean_title("title_raw")).withColumns(
        {
            "title_family": F.coalesce(matched_rule["value"], F.lit(OTHER_FAMILY)),
            "seniority_level": first_non_empty(
                F.col("seniority_level"), infer_seniority(title)
            ),
        }
    )


def with_rule_families(postings: DataFrame, rules: Column) -> DataFrame:
    """Set ``title_family`` using rules from ``build_family_rules``; add ``old_family`` and ``keyword``.

    Postings that match no rule keep their family, which preserves any label set by a classifier.
    """
    with_rule = postings.select(
        "*", F.inline(F.array(first_substring_rule(clean_or_raw_title(), rules)))
    )
    return with_rule.withColumns(
        {
            "old_family": F.col("title_family"),
            "title_family": F.coalesce("value", "title_family"),
        }
    ).drop("value")


def title_rule_usage(postings: DataFrame, title_rules: DataFrame) -> DataFrame:
    """Count the real postings each rule ``matches``, and those it ``decides`` as the first match.

    ``overruled`` counts decided postings whose stored family is neither the rule's nor Other. A rule
    that never decides is unused or shadowed, and one often overruled likely yields false positives.
    """
    rules = collect_rules(title_rules, "rule_rank")
    rank_rules = rules_literal((rule.keyword, str(rule.rule_rank)) for rule in rules)
    matched_ranks = find_substring_rules(F.col("title"), rank_rules)["value"].cast(
        "array<bigint>"
    )
    match_counts = (
        _count_titles_by_family(postings)
        .select(
            "family", "count", F.posexplode(matched_ranks).alias("place", "rule_rank")
        )
        .groupBy("rule_rank", "family", (F.col("place") == 0).alias("is_first"))
        .agg(F.sum("count").alias("count"))
    )
    is_first = F.col("is_first")
    count = F.col("count")
    metrics = {
        "matches": count,
        "decides": F.when(is_first, count),
        "overruled": F.when(
            is_first & (F.col("family") != F.col("title_family")), count
        ),
    }
    return (
        title_rules.join(match_counts, "rule_rank", "left")
        .groupBy("rule_rank", "title_family", "keyword")
        .agg(*(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()))
    )


def _count_titles_by_family(postings: DataFrame) -> DataFrame:
    """Count real postings per ``title`` and ``family``; ``family`` is null if unclassified."""
    family = F.when(is_classified(), F.col("title_family")).alias("family")
    return (
        postings.filter(is_real())
        .groupBy(clean_or_raw_title().alias("title"), family)
        .count()
    )


def extract_ngrams(text: Column | str) -> Column:
    """Return the text's distinct unigrams and bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda word, i: F.concat(word, F.lit(" "), F.get(unigrams, i + 1))
        )
        return F.array_union(unigrams, F.array_compact(bigrams))

    return let(words(text), append_bigrams)


def rank_unclassified_phrases(postings: DataFrame, limit: int = 100) -> DataFrame:
    """Rank the phrases found more often in unclassified titles than in classified ones.

    These are candidates for new title rules; ``top_family`` suggests a family for each rule.
    """
    family, count = F.col("family"), F.col("count")
    most_frequent_first = F.when(family.isNotNull(), F.struct(-count, family))
    phrase_counts = (
        _count_titles_by_family(postings)
        .select(F.explode(extract_ngrams("title")).alias("phrase"), family, count)
        .groupBy("phrase", "family")
        .agg(F.sum(count).alias("count"))
        .groupBy("phrase")
        .agg(
            F.sum(F.when(family.isNull(), count).otherwise(0)).alias("unclassified"),
            F.sum(F.when(family.isNotNull(), count).otherwise(0)).alias("classified"),
            F.min_by(family, most_frequent_first).alias("top_family"),
        )
        .filter("unclassified > classified")
    )
    return paginate(phrase_counts, [F.desc("unclassified"), "phrase"], limit).select(
        "phrase", "rank", "unclassified", "classified", "top_family"
    )
