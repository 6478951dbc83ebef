"""Main text extraction from web pages, based on the line-block distribution of text density.

With the markup stripped, an article is a run of long lines close together, while boilerplate is
short lines far apart. Text lengths are summed over a sliding window of lines. The article starts
at the first run of nonzero sums that reaches a threshold relative to the page's peak, and ends
where the last such run drops back to zero. Tag and name hints only weight a line's length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column

from hirelake.llm.batches import map_texts
from hirelake.llm.html_lines import Line, extract_text_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """Window size and thresholds for line-block extraction.

    A sum over ``window`` lines indicates article text when it is at least ``surge_share`` of the
    page's maximum and at least one character. Within the article, a line is dropped as boilerplate
    (e.g. an ad) if its weight is below ``faint_share`` times the weight of the line with the
    greatest weighted length.
    """

    window: int = 2
    surge_share: float = 0.3
    faint_share: float = 0.01

    def __post_init__(self):
        if self.window < 1 or not 0 < self.surge_share <= 1:
            raise ValueError(
                "window must be positive, and surge_share above 0 and at most 1"
            )


def extract_main_text(
    html: Column | str, config: LineBlockConfig = LineBlockConfig()
) -> Column:
    """Extract the article from each full HTML page, as blocks in page order joined by two newlines.

    Character references are decoded, and whitespace inside a block is collapsed to one space.
    Short blocks within the article span are kept, and blocks are never truncated.

    Null or empty HTML, and pages with only boilerplate or navigation, return an empty string.
    Malformed markup is parsed on a best-effort basis. Runs with equal peaks are all kept. Rows are
    processed independently, so duplicate rows, empty tables and extra columns need no handling.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        articles = (
            select_article_lines(extract_text_lines(page), config)
            for page in pages.to_pylist()
        )
        return pa.array(["\n\n".join(article) for article in articles], pa.string())

    return map_texts(html, extract_batch, "string")


def select_article_lines(lines: Sequence[Line], config: LineBlockConfig) -> list[str]:
    """Return the text of each line in the article span, excluding low-weight boilerplate."""
    span = surge_to_dive(lines, config)
    top_line = max(span, key=lambda line: line.weight * line.length, default=None)
    return [
        line.text
        for line in span
        if line.weight >= config.faint_share * top_line.weight
    ]


def surge_to_dive(lines: Sequence[Line], config: LineBlockConfig) -> list[Line]:
    """Return the lines from the first to the last run of window sums that reaches the threshold."""
    lengths, indexed_lines = [], []
    for line in lines:
        lengths += [0] * min(line.gap, config.window) + [line.weight * line.length]
        indexed_lines.append((len(lengths) - 1, line))

    window_sums = [sum(lengths[i : i + config.window]) for i in range(len(lengths))]
    threshold = max(config.surge_share * max(window_sums, default=0), 1)
    runs = (
        list(run)
        for has_text, run in groupby(
            range(len(window_sums)), lambda i: window_sums[i] > 0
        )
        if has_text
    )
    dense_runs = [run for run in runs if max(window_sums[i] for i in run) >= threshold]
    if not dense_runs:
        return []
    start = next(i for i in dense_runs[0] if lengths[i])
    return [line for i, line in indexed_lines if start <= i <= dense_runs[-1][-1]]
