"""Extract taxonomy skills from descriptions and classify them as required or preferred."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.functions.basics import typed_literal, with_pushdown_barrier
from hirelake.functions.postings import is_real
from hirelake.functions.rules import collect_rules
from hirelake.scale.joins import apply_bloom_filter
from hirelake.session import checkpoint
from hirelake.sources.tables import JOB_SKILLS

RULE_BASED = "rule_based"

# Cue patterns for required and preferred skills, and how many characters before a mention to search.
REQUIRED_CUES = (
    "required",
    "must have",
    "must-have",
    "you (?:will|should|must) (?:have|know|be)",
    "strong (?:background|experience|knowledge|understanding|proficiency) in",
    "expertise in",
    "proven experience with",
)
PREFERRED_CUES = (
    "nice to have",
    "nice-to-have",
    "preferred",
    "bonus",
    "plus",
    "familiarity",
    "exposure to",
    "ideally",
    r"experience with [^\n]{0,30} is a (?:plus|bonus)",
)
CUE_LOOKBACK = 200

# Confidence scores by the type of cue that determined the label.
REQUIRED_CONFIDENCE = 0.95
PREFERRED_CONFIDENCE = 0.85
DEFAULT_CONFIDENCE = 0.80

_MATCHER_SCHEMA = """array<struct<anchor:string, skill_name:string, skill_category:string,
    skill_raw:string, pattern:string, outranked_by:string>>"""


def _build_whole_word_pattern(alias: str) -> str:
    """Build a regex that matches the alias with no letter a-z directly before or after it.

    The literal comes before the lookbehind, which is several times faster than the reverse order.
    """
    literal = re.escape(alias)
    return f"{literal}(?<![a-z]{literal})(?![a-z])"


def _build_alias_matchers(skill_aliases: DataFrame) -> DataFrame:
    """Build a lookup table with one row per alias, holding its anchor token and regex pattern.

    Wherever an alias matches, each of its alphabetic tokens is a whole word in the text. The anchor
    is the token shared by the fewest aliases. ``outranked_by`` matches the skill's higher-priority
    aliases.
    """
    aliases = collect_rules(skill_aliases, "alias_rank")
    alias_tokens = {
        row.alias: re.findall("[a-z]+", row.alias.lower()) for row in aliases
    }
    token_counts = Counter(
        token for tokens in alias_tokens.values() for token in set(tokens)
    )
    patterns_by_skill: dict[str, list[str]] = defaultdict(list)
    matchers = []
    for row in aliases:
        anchor = min(
            alias_tokens[row.alias],
            key=lambda token: (token_counts[token], -len(token)),
            default="",
        )
        pattern = _build_whole_word_pattern(row.alias.lower())
        matchers.append(
            {
                "anchor": anchor,
                "skill_name": row.skill_name,
                "skill_category": row.skill_category,
                "skill_raw": row.alias.lower(),
                "pattern": pattern,
                "outranked_by": "|".join(patterns_by_skill[row.skill_name]) or None,
            }
        )
        patterns_by_skill[row.skill_name].append(pattern)
    return skill_aliases.sparkSession.tvf.inline(
        typed_literal(matchers, _MATCHER_SCHEMA)
    )


def _has_letter_at(text: Column, byte_pos: Column) -> Column:
    """Check whether the byte at a 1-based position is a letter a-z."""
    return (byte_pos > 0) & F.substr(text.cast("binary"), byte_pos, F.lit(1)).between(
        b"a", b"z"
    )


def _text_before_first_match(text: Column, prefix: Column) -> Column:
    """Return an array holding the text before the first ``pattern`` match, or empty if none matches.

    ``prefix`` is the text before the alias's first occurrence as a substring. That occurrence is
    usually a whole word, in which case the regex, which would be compiled per row, is skipped.
    """
    start = F.octet_length(prefix)
    end = start + F.octet_length("skill_raw")
    is_in_word = _has_letter_at(text, start) | _has_letter_at(text, end + 1)
    regex_fallback = F.slice(F.split(text, F.col("pattern"), 2), -2, 1)
    return F.when((end > start) & ~is_in_word, F.array(prefix)).otherwise(
        regex_fallback
    )


def extract_skill_mentions(
    records: DataFrame, skill_aliases: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per record and skill mentioned in its ``description_raw``.

    The output has the ``keep`` columns, the skill's name and category, its highest-priority matching
    alias as ``skill_raw``, the ``position`` of that alias's first match, and the preceding text as
    ``lead_in``. Matching is case-insensitive.

    Description tokens are broadcast-joined to the alias anchors, so only a few patterns run per text
    regardless of taxonomy size. This needs no shuffle and supports streaming DataFrames.
    """
    text = F.col("_text")
    alias = F.col("skill_raw")
    preceding_text = F.col("_before")
    # The leading space yields an empty token, the join key for aliases with no letter a-z.
    tokens = F.array_distinct(F.split(F.concat(F.lit(" "), text), "[^a-z]+"))
    is_best_alias = F.isnull("outranked_by") | ~F.rlike(text, F.col("outranked_by"))
    return (
        records.select(*keep, F.lower("description_raw").alias("_text"))
        .select("*", F.explode(tokens).alias("anchor"))
        .join(F.broadcast(_build_alias_matchers(skill_aliases)), "anchor")
        .filter(text.contains(alias) & is_best_alias)
        .withColumn("_ahead", F.call_function("substring_index", text, alias, F.lit(1)))
        .withColumn(
            "_before", F.explode(_text_before_first_match(text, F.col("_ahead")))
        )
        .select(
            *keep,
            "skill_name",
            "skill_category",
            "skill_raw",
            (F.length(preceding_text) + 1).alias("position"),
            F.right(preceding_text, F.lit(CUE_LOOKBACK)).alias("lead_in"),
        )
    )


def _locate_cue_prefix(text: Column, cue: str) -> Column:
    """Return the first byte position of a cue's literal prefix, or null if it is absent.

    The prefix extends through the cue's first alternation group. The alternatives are searched only
    if the text contains the literal that precedes them.
    """
    literal, alternatives = re.match(r"([a-z -]+)(?:\(\?:([a-z|]+)\))?", cue).groups("")

    def locate_phrase(phrase: str) -> Column:
        return F.when(
            text.contains(phrase),
            F.octet_length(F.substring_index(text, phrase, 1)) + 1,
        )

    first, *rest = (
        locate_phrase(literal + alternative) for alternative in alternatives.split("|")
    )
    return F.when(text.contains(literal), F.least(first, *rest)) if rest else first


def _with_first_cue_end(
    mentions: DataFrame, output_col: str, cues: Sequence[str]
) -> DataFrame:
    """Add the byte position in ``lead_in`` where the first matching cue ends, or 0 if none matches.

    Substring searches for the cue prefixes are much cheaper than the regex, so the regex runs
    only from the earliest prefix onwards.
    """
    lead_in = F.col("lead_in")
    start = F.col("_start")
    length = F.col("_length")
    prefix_positions = (_locate_cue_prefix(lead_in, cue) for cue in cues)
    remaining_text = F.substr(lead_in.cast("binary"), start).cast("string")
    matched_text = F.regexp_extract(remaining_text, f"(?s)^.*?(?:{'|'.join(cues)})", 0)
    return (
        mentions.withColumn("_start", F.least(*prefix_positions))
        .withColumn("_length", F.octet_length(matched_text))
        .withColumn(output_col, F.when(length > 0, start + length).otherwise(0))
        .drop("_start", "_length")
    )


def label_requirements(mentions: DataFrame) -> DataFrame:
    """Add ``is_required`` and ``confidence_score`` from the cues in each mention's ``lead_in``.

    Of the first required cue and the first preferred cue, the one that ends later sets the label.
    A skill with no cue defaults to required.
    """
    mentions = _with_first_cue_end(mentions, "_required", REQUIRED_CUES)
    mentions = _with_first_cue_end(mentions, "_preferred", PREFERRED_CUES)
    required_end = F.col("_required")
    preferred_end = F.col("_preferred")
    return mentions.withColumns(
        {
            "is_required": required_end >= preferred_end,
            "confidence_score": F.when(
                required_end > preferred_end, REQUIRED_CONFIDENCE
            )
            .when(required_end < preferred_end, PREFERRED_CONFIDENCE)
            .otherwise(DEFAULT_CONFIDENCE),
        }
    ).drop("_required", "_preferred")


def tag_postings(
    postings: DataFrame, skill_aliases: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the ``job_skills`` rows for postings, passing through the ``keep`` columns."""
    labelled = label_requirements(
        extract_skill_mentions(postings, skill_aliases, ["job_id", *keep])
    )
    tags = labelled.withColumn("extraction_method", F.lit(RULE_BASED))
    return tags.select(*JOB_SKILLS.columns, *keep)


def compute_tag_changes(
    postings: DataFrame, skills: DataFrame, skill_aliases: DataFrame
) -> DataFrame:
    """Diff stored tags against a fresh extraction, returning ``job_skills`` rows with a ``change``.

    A tag that is extracted but not stored is ``added``. A stored tag that is no longer extracted is
    ``removed``, but only if it is rule-based; tags from editors and models are preserved.

    Most postings' tags are unchanged, so only those whose checksums differ are compared tag by tag.
    """
    mentions = extract_skill_mentions(postings, skill_aliases, ["job_id"])
    checksums = _compute_tag_checksums(mentions, "found").join(
        _compute_tag_checksums(skills, "stored"), "job_id", "full"
    )
    changed_ids = checkpoint(
        checksums.filter(~F.equal_null("found", "stored")).select("job_id")
    )
    postings, skills = (
        apply_bloom_filter(df, changed_ids, ["job_id"]) for df in (postings, skills)
    )

    join_keys = ["job_id", "skill_name"]
    details = F.struct(*(name for name in JOB_SKILLS.columns if name not in join_keys))
    extracted_tags = tag_postings(postings, skill_aliases).select(
        *join_keys, details.alias("found")
    )
    stored_tags = skills.select(*join_keys, details.alias("stored"))
    change_type = F.when(F.isnull("stored"), "added").when(
        F.isnull("found") & (F.col("stored.extraction_method") == RULE_BASED), "removed"
    )
    return (
        extracted_tags.join(stored_tags, join_keys, "full")
        .select(
            *join_keys,
            F.coalesce("stored", "found").alias("details"),
            change_type.alias("change"),
        )
        .filter(F.isnotnull("change"))
        .select(*join_keys, "details.*", "change")
    )


def _compute_tag_checksums(tags: DataFrame, output_col: str) -> DataFrame:
    """Compute each posting's tag count and an order-independent 64-bit hash of its skill names."""
    checksum = F.struct(F.count("*").alias("tags"), F.bit_xor(F.xxhash64("skill_name")))
    return tags.groupBy("job_id").agg(checksum.alias(output_col))


def discover_new_skills(
    postings: DataFrame, skill_aliases: DataFrame, min_companies: int = 2
) -> DataFrame:
    """Count terms that are listed alongside known skills but are missing from the taxonomy.

    Descriptions are split into clauses at punctuation, and clauses into entries at commas and spaced
    slashes. A term is an entry of up to three words that matches no skill, in a clause that mentions
    a known skill. Clauses are matched map-side, and only their short entries are shuffled.
    """
    clauses = F.split(F.lower("description_cleaned"), r"[.:;!?](?= |\z)")
    entries = F.transform(
        F.split("clause", ",|(?<= )/(?= )"), lambda entry: F.trim(entry)
    )
    short_entries = F.filter(
        "entries", lambda entry: entry.rlike(r"^[^ ]++(?: ++[^ ]++){0,2}\z")
    )
    list_clauses = (
        postings.filter(is_real())
        .select(
            "job_id", "company_id", F.explode(F.array_distinct(clauses)).alias("clause")
        )
        .filter(F.col("clause").rlike("[,/]"))
        .withColumn("entries", with_pushdown_barrier(entries))
        .withColumn("short", with_pushdown_barrier(short_entries))
        .filter(F.size("short") > 0)
        # No alias contains a null character, so this delimiter prevents matches across entries.
        .withColumn("description_raw", F.array_join("entries", "\0"))
    )
    candidates = checkpoint(
        extract_skill_mentions(
            list_clauses, skill_aliases, ["job_id", "company_id", "short"]
        )
        .select("job_id", "company_id", F.explode("short").alias("term"))
        .distinct()
        .groupBy("term")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("company_id").alias("companies"),
        )
        .filter(F.col("companies") >= min_companies)
    )
    term_records = candidates.withColumn("description_raw", F.col("term"))
    return candidates.join(
        extract_skill_mentions(term_records, skill_aliases, ["term"]),
        "term",
        "left_anti",
    )


def skill_taxonomy(skill_aliases: DataFrame) -> DataFrame:
    """Return one row per skill, with its category and its aliases in priority order."""
    ranked_aliases = F.sort_array(
        F.collect_list(F.struct("alias_rank", "alias", "skill_category"))
    )
    return skill_aliases.groupBy("skill_name").agg(
        ranked_aliases[0]["skill_category"].alias("skill_category"),
        ranked_aliases["alias"].alias("aliases"),
    )


def with_skill_category(ranking: DataFrame, skill_aliases: DataFrame) -> DataFrame:
    """Add ``skill_category``, which is null for skills no longer in the taxonomy."""
    return ranking.join(
        skill_taxonomy(skill_aliases).drop("aliases"), "skill_name", "left"
    )


def collect_skill_lists(skills: DataFrame) -> DataFrame:
    """Collect each tagged posting's sorted ``skills``, with at most one entry per known skill."""
    return skills.groupBy("job_id").agg(
        F.sort_array(F.collect_list("skill_name")).alias("skills")
    )


def with_skills(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Add each posting's sorted ``skills`` array, which may be empty."""
    joined = postings.join(collect_skill_lists(skills), "job_id", "left")
    return joined.withColumn("skills", F.coalesce("skills", F.array()))


def select_facts_with_skills(
    postings: DataFrame, skills: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select the given narrow columns of each posting, along with its unordered ``skills``.

    Skills are aggregated before the join, so that a posting's columns are not sorted once per tag.
    Duplicate postings collapse into one row, with each skill repeated once per source row.
    """
    skill_lists = (
        skills.repartition("job_id").groupBy("job_id").agg(F.collect_list("skill_name"))
    )
    deduplicated = postings.repartition("job_id").groupBy("job_id", *columns).count()
    repeated_skills = F.array_repeat(
        F.coalesce("skills", F.array()), F.col("count").cast("int")
    )
    joined = deduplicated.join(skill_lists.toDF("job_id", "skills"), "job_id", "left")
    return joined.select(*columns, F.flatten(repeated_skills).alias("skills"))
