"""Quality rules: reject documents whose statistics lie far from those of their peers.

Peers are the documents of the same language and source. Each such stratum gets its own estimate,
shrunk towards that of its language the more, the smaller it is. No language ever bears on another.
Everything here runs in built-in functions, with no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.mcd import RobustFit, chi_square_quantile
from hirelake.llm.rows import row_key, drop_rows_by_key
from hirelake.scale.joins import join_group_aggregates
from hirelake.session import checkpoint, checkpoint_with_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
_UPPERCASE_PATTERN = r"\p{Lu}"
_LETTER_PATTERN = r"[\p{L}\p{M}]"
# Characters are listed one by one, since Java looks those up in a table but tests ranges in turn.
_CONTROL_WHITESPACE = r"\t\n\x0B\f\r"
_LOWERCASE_OR_SPACE_PATTERN = f"[{ascii_lowercase} {_CONTROL_WHITESPACE}]"
_ROW_KEY_COLUMNS = ("doc_id", "lang", "source", "text")

# Each statistic, and the spread that is harmless however uniform a document's peers are. The log
# and the arcsine of a share's root bring the statistics close to normal with an even variance.
# Most documents repeat nothing, so a fit finds next to no spread in the last two. Among such peers,
# their floors alone allow about 59% duplicate lines, or 44% repeated words.
STATISTICS = {
    "ln(word_chars / n_words)": 0.05,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.12,
    "asin(sqrt(n_repeat_words / n_words))": 0.1,
}


@dataclass(frozen=True)
class QualityRules:
    """What is rejected outright, and how strict the comparison with peers is.

    ``false_alarm_rate`` is the share of normally distributed documents that would be rejected.
    ``support`` is the share of each stratum that is assumed to be sound. A stratum's own
    estimate weighs as much as its language's once it rests on ``even_peers`` documents. Its odds
    grow with the cube of their number, since two or three cannot outvote an outlier among them.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    false_alarm_rate: float = 1e-9
    support: float = 0.6
    even_peers: int = 8


def compute_text_statistics(docs: DataFrame, *carried: Column | str) -> DataFrame:
    """Count over each whole ``text`` (null: empty), and keep the ``carried`` columns.

    ``word_chars`` counts the code points in words. ``n_dup_lines`` counts the lines with a word
    that equal an earlier line. ``n_repeat_words`` counts the words inside any three-word window
    that occurs twice or more, the first occurrence included.
    """
    text = F.col("text")

    def without(column: str, character: str) -> Column:
        return F.regexp_replace(column, f"{character}+", "")

    def hashed(word: Column, at: Column) -> Column:
        three = F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2))
        return F.shiftleft(three, 32).bitwiseOR(at)

    def spelled(key: Column) -> Column:
        at = key.bitwiseAND(2**32 - 1).cast("int")
        three = F.array_join(F.slice("words", at + 1, 3), " ")
        return F.struct(three.alias("words"), at.alias("at"))

    # Sorting numbers is several times faster than sorting words, so windows are first sorted as a
    # hash and a position in one number. Only those that share a hash are compared by their words.
    first_words = F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0)))
    suspects = _duplicate_entries("hashes", lambda key: F.shiftright(key, 32))
    repeated = _duplicate_entries("windows", lambda window: window["words"])
    covered = F.transform(
        repeated, lambda window: F.sequence(window["at"], window["at"] + 2)
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(text) - (F.size("between_spaces") - 1),
        "n_symbols": F.length("non_letters")
        - F.length(without("non_letters", SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(F.flatten(covered))),
        "n_lines": F.size("lines"),
        "n_capitals": F.length("remarkable") - F.length("non_capitals"),
        "n_non_letters": F.length("non_letters"),
    }
    # Each array is a column of its own, so that lambdas look it up instead of rebuilding it.
    # Characters are counted by deleting one class after another, so only one pass is a long one.
    return (
        docs.select(
            F.struct(*carried).alias("carried"),
            F.coalesce(text.cast("string"), F.lit("")).alias("text"),
        )
        .withColumn(
            "between_spaces",
            F.split(F.regexp_replace(text, f"[{_CONTROL_WHITESPACE}]", " "), " "),
        )
        .withColumn("words", F.array_remove("between_spaces", ""))
        .withColumn(
            "lines",
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("remarkable", without("text", _LOWERCASE_OR_SPACE_PATTERN))
        .withColumn("non_capitals", without("remarkable", _UPPERCASE_PATTERN))
        .withColumn("non_letters", without("non_capitals", _LETTER_PATTERN))
        .withColumn("hashes", F.sort_array(F.transform(first_words, hashed)))
        .withColumn("windows", F.sort_array(F.transform(suspects, spelled)))
        .select(
            "carried.*",
            *(count.cast("long").alias(name) for name, count in counts.items()),
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Give every row of ``(doc_id, text, lang, source)`` its statistics and a verdict.

    ``base_failed`` marks texts that are too short or too repetitive. The others are measured
    against the minimum covariance determinant estimate of their ``stratum``, and are ``kept``
    unless their Mahalanobis ``distance`` is too large. Failed texts have a null distance.

    A null or empty text has no words and fails. A null language or source is a value like any
    other, and ids may be null or repeated. Repeated rows are each returned, but equal statistics
    count once in a fit, so a flood of copies cannot become the norm. Equal distances get equal
    verdicts, and the only document of a language is kept. Other columns are ignored, and an empty
    table gives an empty result.
    """
    base_failed = (F.col("n_words") < max(rules.min_words, 1)) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    key = row_key(*_ROW_KEY_COLUMNS).alias("row_key")
    measured = (
        checkpoint(compute_text_statistics(docs, "doc_id", "lang", "source", key))
        .withColumn("base_failed", base_failed)
        .withColumn("point", F.when(~base_failed, F.array(*map(F.expr, STATISTICS))))
    )
    own, wider = _stratum_keys()
    sound = measured.filter(~base_failed).select(
        own.alias("stratum"), wider.alias("wider"), "point"
    )
    sound = checkpoint(sound.distinct())
    robust = RobustFit(list(STATISTICS.values()), rules.support)
    fitted = robust.fit(
        sound.selectExpr("explode(array(stratum, wider)) AS stratum", "point")
    )
    estimates, count = checkpoint_with_count(
        _apply_shrinkage(sound, fitted, robust, rules.even_peers)
    )

    placed = measured.withColumn("stratum", own)
    limit = chi_square_quantile(1 - rules.false_alarm_rate, len(STATISTICS))
    return robust.with_distance(placed, estimates, count).select(
        *measured.drop("lang", "source", "point").columns,
        (~F.col("base_failed") & (F.col("squared_distance") <= limit)).alias("kept"),
        F.round(F.sqrt("squared_distance"), 4).alias("distance"),
        "stratum",
    )


def drop_low_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The rows that ``judge_quality`` keeps, with all of their columns."""
    return drop_rows_by_key(
        docs,
        row_key(*_ROW_KEY_COLUMNS),
        evaluate_quality(docs, rules).filter("NOT kept"),
    )


def _duplicate_entries(ordered: str, key: Callable[[Column], Column]) -> Column:
    """The entries of a sorted array that share their ``key`` with a neighbour."""

    def has_twin(entry: Column, place: Column) -> Column:
        before = F.get(ordered, place - 1)
        after = F.get(ordered, place + 1)
        return (key(entry) == key(before)) | (key(entry) == key(after))

    return F.filter(ordered, has_twin)


def _stratum_keys() -> tuple[Column, Column]:
    """A row's own stratum and its language's, such as ``["en","news"]`` and ``["en"]``."""
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return F.to_json(F.array(lang, source)), F.to_json(F.array(lang))


def _apply_shrinkage(
    sound: DataFrame, fitted: DataFrame, robust: RobustFit, even_peers: int
) -> DataFrame:
    """Blend each stratum's estimate with its language's. A small language gets higher floors."""
    fits = fitted.select("stratum", F.struct("n", "center", "scatter"))
    pairs = sound.select("stratum", F.col("wider").alias("language")).distinct()
    pairs = join_group_aggregates(pairs, fits.toDF("stratum", "own"), ["stratum"])
    pairs = join_group_aggregates(pairs, fits.toDF("language", "wider"), ["language"])
    odds = F.pow(F.col("own.n") / even_peers, 3)
    return robust.blended(pairs, odds / (1 + odds), len(STATISTICS) / F.col("wider.n"))
