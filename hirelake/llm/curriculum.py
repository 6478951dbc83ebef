"""Interleave data sources into one training order, with mixture weights that vary over training.

Each source has a piecewise linear schedule, given as weights at evenly spaced knots from the start
of training to the end. The schedule's integral determines the source's share of the budget, and its
cumulative integral gives the number of words to draw from the source by each point in training.
A source's documents are read in the same shuffled order every epoch, and inverting the cumulative
integral gives each one's position. A range sort on that position interleaves the sources.

Planning shuffles only ids and sizes. Running totals are computed over range partitions, so neither
a large source nor a large number of sources ends up in a single task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.quality import WORD_PATTERN
from hirelake.scale.joins import broadcast_if_small, join_group_aggregates
from hirelake.scale.ranking import with_row_number, with_running_total
from hirelake.session import checkpoint, checkpoint_with_metrics


@dataclass(frozen=True)
class TrainingBudget:
    """A budget of ``share`` times the corpus word count, capped at ``max_epochs`` per source.

    ``seed`` sets the order within each source, and therefore the documents in a partial epoch.
    """

    share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.share < math.inf and 0 < self.max_epochs < math.inf):
            raise ValueError("share and max_epochs must be positive and finite")


class Curriculum(NamedTuple):
    """A training plan that specifies which documents are read and in what order.

    ``documents`` has one ``(row, doc_id, source, size, source_size, target)`` row per input row.
    ``readings`` has one ``(row, doc_id, source, size, epoch, words, position, offset)`` row each
    time a document is read. ``position`` is the training progress, from 0 to 1, at which its middle
    word is scheduled, and ``offset`` is the number of words read before it.
    """

    documents: DataFrame
    readings: DataFrame


def compute_document_sizes(docs_df: DataFrame) -> DataFrame:
    """Count the words in each full text and checkpoint as ``(row, doc_id, source, size)``.

    A null text has size 0. ``row`` is a surrogate key that distinguishes rows with null or
    duplicate ids. Other columns are ignored.
    """
    doc_sizes_df = docs_df.select("doc_id", "source", _word_count())
    return checkpoint(
        doc_sizes_df.select(F.monotonically_increasing_id().alias("row"), "*")
    )


def assign_schedules_round_robin(
    doc_sizes_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign schedules round-robin to the sources, ordered by code point with nulls last."""
    sources_df = with_row_number(
        doc_sizes_df.select("source").distinct(), "turn", [F.asc_nulls_last("source")]
    )
    schedule_array = F.array(
        *(F.lit(list(map(float, weights))) for weights in schedules)
    )
    schedule_index = ((F.col("turn") - 1) % len(schedules)).cast("int")
    return sources_df.select(
        "source", F.get(schedule_array, schedule_index).alias("schedule")
    )


def plan_curriculum(
    doc_sizes_df: DataFrame,
    schedules_df: DataFrame,
    budget: TrainingBudget = TrainingBudget(),
) -> Curriculum:
    """Plan the training order from ``compute_document_sizes`` and ``(source, schedule)`` rows.

    Each schedule needs at least two weights. The budget is split across sources in proportion to
    their schedules' integrals. A ``target`` is capped at ``max_epochs`` times its source's size, and
    the excess is redistributed proportionally to the other sources. Each source meets its target to
    the nearest word: its last reading may be truncated to the first ``words`` of a document, and all
    other readings use the full document.

    A null source is treated like any other. Sources with no schedule or all-zero weights are
    skipped, as are documents with no words. Duplicate rows are each read. Ties on position are
    broken by source, so results are deterministic regardless of input partitioning. Empty input
    gives empty results. Raises ``ValueError`` if a source has conflicting schedules or a null,
    negative or infinite weight.
    """
    targets_df = _with_targets(doc_sizes_df, schedules_df, budget)
    shuffle_order = [F.xxhash64(F.lit(budget.seed), "doc_id"), "doc_id", "size", "row"]
    cumulative_df = with_running_total(
        doc_sizes_df, "through", F.col("size"), shuffle_order, ["source"]
    )
    cumulative_df = join_group_aggregates(cumulative_df, targets_df, ["source"])

    target_words = F.round("target").cast("long")
    words_before = F.col("through") - F.col("size")
    last_epoch = F.call_function(
        "div", target_words - words_before - 1, F.col("source_size")
    )
    words_read = F.col("epoch") * F.col("source_size") + words_before
    exploded_df = (
        cumulative_df.filter((F.col("size") > 0) & (words_before < target_words))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch.cast("int"))))
        .withColumn("words", F.least("size", target_words - words_read))
        .withColumn(
            "area",
            (words_read + F.col("words") / 2) / F.col("target") * F.col("weight"),
        )
    )
    positions_df = checkpoint(
        _with_schedule_position(exploded_df).select(
            *doc_sizes_df.columns, "epoch", "words", "position"
        )
    )
    readings_df = with_running_total(
        positions_df, "offset", F.col("words"), ["position", "source", "row"]
    )
    documents_df = join_group_aggregates(doc_sizes_df, targets_df, ["source"])
    return Curriculum(
        documents_df.select(*doc_sizes_df.columns, "source_size", "target"),
        readings_df.withColumn("offset", F.col("offset") - F.col("words")),
    )


def materialize_curriculum(docs_df: DataFrame, readings_df: DataFrame) -> DataFrame:
    """Join each reading to its ``text`` and sort globally, so output files are in training order.

    A source's last reading may end mid-document, in which case its text is truncated after that
    word, so the texts match the planned word counts exactly. Rows with duplicate or null ids are
    distinguished by source and size, and remaining ties use the lexicographically smallest text.
    Other columns are ignored.

    This is the only step that shuffles texts.
    """
    join_keys = ["doc_id", "source", "size"]
    texts_df = docs_df.groupBy("doc_id", "source", _word_count()).agg(
        F.min("text").alias("text")
    )
    words_with_separators = F.regexp_extract_all(
        "text", F.lit(rf"(?s)\G.*?{WORD_PATTERN}"), 0
    )
    truncated_text = F.array_join(
        F.slice(words_with_separators, 1, F.col("words").cast("int")), ""
    )
    output_text = F.when(F.col("words") < F.col("size"), truncated_text).otherwise(
        F.col("text")
    )
    joined_df = join_group_aggregates(readings_df, texts_df, join_keys).withColumn(
        "text", output_text
    )
    return joined_df.drop("row").orderBy("offset")


def _word_count() -> Column:
    return (
        F.zeroifnull(F.regexp_count("text", F.lit(WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )


def _with_targets(
    doc_sizes_df: DataFrame, schedules_df: DataFrame, budget: TrainingBudget
) -> DataFrame:
    """Return one row per source with its size, integrated schedule and ``target`` word count."""
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    joined_df = join_group_aggregates(
        source_sizes_df, _integrate_schedules(schedules_df), ["source"], "left"
    ).fillna(0, "weight")
    sources_df, num_sources, max_knots, corpus_words, num_invalid = (
        checkpoint_with_metrics(
            joined_df,
            F.count(F.lit(1)),
            F.max(F.size("schedule")),
            F.sum("source_size"),
            F.count_if("is_faulty"),
        )
    )
    if num_invalid:
        raise ValueError(
            "a source needs one schedule of two or more finite weights from 0 up"
        )

    weight = F.col("weight")
    max_words = F.col("source_size") * float(budget.max_epochs)
    # Water-filling: each iteration redistributes the budget that capped sources cannot use.
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (weight * words_per_weight >= max_words)
        capped_size, uncapped_weight = sources_df.agg(
            F.sum(F.when(is_capped, F.col("source_size"))),
            # Sum as decimals so the result does not depend on aggregation order.
            F.sum(F.when(~is_capped, weight).cast("decimal(38,18)")),
        ).first()
        remaining_words = budget.share * (corpus_words or 0) - budget.max_epochs * (
            capped_size or 0
        )
        if (
            not uncapped_weight
            or remaining_words / float(uncapped_weight) <= words_per_weight
        ):
            break
        words_per_weight = remaining_words / float(uncapped_weight)
    targets_df = sources_df.withColumn(
        "target", F.least(max_words, weight * words_per_weight)
    )
    return broadcast_if_small(targets_df, num_sources * (max_knots or 1))


def _integrate_schedules(schedules_df: DataFrame) -> DataFrame:
    """Add each schedule's cumulative integral at every knot as ``areas``, and the total as ``weight``."""
    schedule = F.col("schedule")
    num_spans = F.size("schedule") - 1

    def append_cumulative_area(acc: Column, span: Column) -> Column:
        trapezoid_area = (F.get(schedule, span - 1) + F.get(schedule, span)) / (
            2 * num_spans
        )
        return F.array_append(acc, F.element_at(acc, -1) + trapezoid_area)

    weights_in_range = F.forall(
        schedule, lambda weight: (weight >= 0) & (weight < math.inf)
    )
    is_valid = F.coalesce(
        (F.col("given") == 1) & (num_spans > 0) & weights_in_range, F.lit(False)
    )
    areas = F.aggregate(
        F.sequence(F.lit(1), num_spans), F.array(F.lit(0.0)), append_cumulative_area
    )
    return (
        schedules_df.select("source", schedule.cast("array<double>").alias("schedule"))
        .groupBy("source")
        .agg(
            F.min(schedule).alias("schedule"), F.count_distinct(schedule).alias("given")
        )
        .select(
            "source", schedule, (~is_valid).alias("is_faulty"), F.when(is_valid, areas)
        )
        .toDF("source", "schedule", "is_faulty", "areas")
        .withColumn("weight", F.element_at("areas", -1))
    )


def _with_schedule_position(readings_df: DataFrame) -> DataFrame:
    """Add the ``position`` at which the cumulative integral of a row's schedule reaches ``area``."""
    span = F.col("span")
    num_spans = F.size("schedule") - 1
    num_knots_before = F.size(F.filter("areas", lambda area: area < F.col("area")))
    weight = F.get("schedule", span)
    slope = F.get("schedule", span + 1) - weight
    residual = (F.col("area") - F.get("areas", span)) * num_spans
    # Solve weight * x + slope * x**2 / 2 = residual, in a form that also works when the slope is 0.
    sqrt_discriminant = F.sqrt(
        F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0))
    )
    span_fraction = F.least(
        F.try_divide(2 * residual, weight + sqrt_discriminant), F.lit(1.0)
    )
    return readings_df.withColumn(
        "span", F.least(num_knots_before, num_spans) - 1
    ).withColumn("position", (span + span_fraction) / num_spans)
