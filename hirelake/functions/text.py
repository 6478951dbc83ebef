"""White space, markup and pattern handling for free text."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.basics import let

# Unicode white space, with the four ASCII separator controls.
_WHITESPACE_CHARS = "".join(filter(str.isspace, map(chr, range(0x3001))))
_WHITESPACE_CLASS = r"\p{IsWhite_Space}\x1c-\x1f"
# A stretch that can stay as it is, and the white space after it. Printable ASCII and lone spaces,
# which are most of a text, are passed over a word at a time.
_WHITESPACE_RUN_PATTERN = (
    rf"((?: ?[!-~]+|[^{_WHITESPACE_CLASS}])*+)[{_WHITESPACE_CLASS}]*"
)

# Entities in decoding order. The ampersand comes first, so "&amp;lt;" ends up as "<".
BASIC_ENTITIES = (("&amp;", "&"), ("&lt;", "<"), ("&gt;", ">"), ("&nbsp;", " "))
QUOTE_ENTITIES = (*BASIC_ENTITIES, ("&#39;", "'"), ("&quot;", '"'))

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_malformed",
}


def trim_space(text: Column | str) -> Column:
    """Strip Unicode white space from both ends."""
    return F.btrim(text, F.lit(_WHITESPACE_CHARS))


def collapse_space(text: Column | str) -> Column:
    """Reduce each run of Unicode white space to one space, and trim."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_RUN_PATTERN, "$1 "))


def first_non_empty(*choices: Column | str | None) -> Column:
    """Pick the first choice that is neither null nor empty, or else the last one as it is.

    Python strings are literal text here, not column names.
    """
    *preferred, last = choices
    return F.coalesce(
        *(F.when(choice != "", choice) for choice in preferred), F.lit(last)
    )


def null_to_empty(text: Column | str) -> Column:
    """Read null as empty text."""
    return F.coalesce(text, F.lit(""))


def before_comma(text: Column | str) -> Column:
    """Keep what precedes the first comma, trimmed."""
    return trim_space(F.substring_index(text, ",", 1))


def strip_markup(
    html: Column,
    entities: Sequence[tuple[str, str]] = BASIC_ENTITIES,
    decimal_entities_as: str | None = None,
) -> Column:
    """Turn HTML into one line of plain text.

    Tags become spaces and ``entities`` are decoded in turn. Decimal entities that are left stay
    as they are, unless ``decimal_entities_as`` names a replacement.
    """
    text = F.regexp_replace(html, "<[^>]+>", " ")
    for entity, character in entities:
        text = F.replace(text, F.lit(entity), F.lit(character))
    if decimal_entities_as is not None:
        text = F.regexp_replace(text, r"&#\d+;", decimal_entities_as)
    return collapse_space(text)


def words(text: Column | str) -> Column:
    """List the lowercased text's runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def whole_word_pattern(alternatives: Sequence[str]) -> str:
    """Build a pattern that finds an alternative with no letter, digit or underscore beside it."""
    return rf"(?<![\p{{L}}\p{{N}}_])(?:{'|'.join(alternatives)})(?![\p{{L}}\p{{N}}_])"


def like_pattern(search: str) -> str:
    """The LIKE pattern for ``search``, in which ``_`` is any one character and ``%`` any run."""
    return "%" + search.replace("\\", "\\\\") + "%"


def matches_search(text: Column | str, search: str) -> Column:
    """Test for a ``search_pattern`` in any case."""
    return F.ilike(text, F.lit(like_pattern(search)))


def is_json(text: Column) -> Column:
    """Test that the text, as a whole, is exactly one JSON value."""
    return F.isnotnull(
        _parse_single_json_value(text, "string", '"%s"', lambda value: value)
    )


def json_items(text: Column, field: str | None = None) -> Column:
    """The items of a JSON array, or of the array in an object's ``field``, each as JSON text.

    Other well-formed JSON has no items, and anything else gives null. Text of the expected shape
    is parsed only once.
    """
    kind, ending = "array<string>", '["%s"]'
    if field:
        kind, ending = f"struct<{field}:{kind}>", f'{{"{field}":{ending}}}'

    def items(value: Column) -> Column:
        return F.coalesce(value[field] if field else value, F.array())

    def unwrapped(parsed: Column) -> Column:
        other_shape = F.when(is_json(text), items(F.from_json(text, kind)))
        return F.when(parsed.isNotNull(), items(parsed[0])).otherwise(other_shape)

    return let(
        _parse_single_json_value(
            text, kind, ending, lambda value: F.get(items(value), 0)
        ),
        unwrapped,
    )


def _parse_single_json_value(
    text: Column, kind: str, ending: str, marker_in: Callable[[Column], Column]
) -> Column:
    """A list of the text's value, or null unless the text is exactly one JSON value of ``kind``.

    The parser stops after a first value and salvages what it can of a cut-off one. So the text is
    listed before an ``ending`` that holds its digest, which no text can contain, and that ending
    must come out second.
    """
    digest = F.md5(text)
    wrapped = F.concat(
        F.lit('{"listed":['), text, F.format_string(f",{ending}]}}", digest)
    )

    def checked(parsed: Column) -> Column:
        is_whole = parsed["_malformed"].isNull() & (
            marker_in(F.get(parsed["listed"], 1)) == digest
        )
        return F.when(is_whole, F.slice(parsed["listed"], 1, 1))

    schema = f"listed array<{kind}>, _malformed string"
    return let(F.from_json(wrapped, schema, _STRICT_JSON), checked)
