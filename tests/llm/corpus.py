"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.sources.tables import Table
from tests.builders import make_df

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
PAGES = Table("pages", "page_id bigint, url string, html string")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>")

# Output and intermediate column names used by the operators.
COLLIDING_COLUMNS = (
    "kept",
    "words",
    "lines",
    "carried",
    "point",
    "stratum",
    "row_key",
    "key",
    "host",
    "path",
    "offers",
    "verdict",
    "id",
    "score",
    "rank",
    "entries",
    "node",
    "root",
    "digest",
    "sketch",
    "winner",
    "row",
    "found",
    "spans",
    "ids",
    "trip",
    "predicted",
    "held_out",
    "payload",
    "start",
    "length",
    "offset",
    "count",
)

SYLLABLES = {
    "en": ("th", "er", "ing", "an", "on", "wh", "ly", "ed", "st", "ow"),
    "de": ("sch", "ung", "ei", "ch", "keit", "ver", "ü", "zu", "pf", "ä"),
    "es": ("ción", "ado", "ll", "ñ", "os", "que", "ez", "rr", "ja", "í"),
}


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate deterministic multiline text from pseudo-words that resemble ``lang``."""
    rng = random.Random(seed)
    return "".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 2, 1])[0]
        for _ in range(words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df_with_colliding_columns(table: Table, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with those the operators use."""
    return make_df(table, rows).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, F.lit("extra"))
    )


def documents(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def export_table(folder, table: Table, rows: Iterable[dict]) -> str:
    """Export one table, with extra colliding columns, to ``folder`` and return the folder path."""
    make_df_with_colliding_columns(table, rows).write.parquet(
        table.path_in(str(folder))
    )
    return str(folder)
