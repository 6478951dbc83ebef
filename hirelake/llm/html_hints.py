"""Derive a content weight from 0 to 1 for an element from its tag, class, id and role."""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

# Weights for boilerplate identified by its tag, by an unambiguous class, id or role name, and by an
# ambiguous one. NAMED text is still extracted as the article if it outweighs the rest of the page.
DECLARED, NAMED, SUSPECTED = 1e-12, 0.002, 0.25

BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "menu", "dialog"}
# Keywords that mark a class, id or role as boilerplate.
_BOILERPLATE_WORDS = {
    "nav",
    "navbar",
    "navigation",
    "menu",
    "breadcrumb",
    "breadcrumbs",
    "pagination",
    "masthead",
    "footer",
    "contentinfo",
    "copyright",
    "sidebar",
    "complementary",
    "related",
    "share",
    "social",
    "cookie",
    "cookies",
    "consent",
    "notice",
    "banner",
    "popup",
    "modal",
    "dialog",
    "newsletter",
    "subscribe",
    "ad",
    "ads",
    "advert",
    "adverts",
    "advertisement",
    "promo",
    "sponsor",
    "sponsored",
    "comment",
    "comments",
    "replies",
}
# Generic positional or structural words that do not change the meaning of a name.
_FILLER_WORDS = {
    "site",
    "page",
    "main",
    "primary",
    "secondary",
    "top",
    "bottom",
    "left",
    "right",
    "inner",
    "inline",
    "wrap",
    "wrapper",
    "container",
    "content",
    "body",
    "text",
    "box",
    "bar",
    "block",
    "area",
    "section",
    "widget",
    "slot",
    "unit",
    "list",
    "item",
    "items",
    "links",
    "buttons",
    "form",
    "signup",
    "post",
    "posts",
    "article",
    "articles",
    "stories",
    "user",
    "reader",
    "thread",
}
# A name that starts with one of these describes its element's state or topic, not its purpose.
_MODIFIER_WORDS = {"has", "no", "with", "without", "is", "tag", "category"}
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S++)))?""")


class TagHints(NamedTuple):
    weight: float = 1.0
    is_main: bool = False
    is_hidden: bool = False


def parse_tag_hints(tag: str, attributes: str, in_article: bool) -> TagHints:
    """Parse a start tag's hints. A header in an article holds its title and is not boilerplate."""
    is_boilerplate_tag = tag in BOILERPLATE_TAGS and not (
        in_article and tag == "header"
    )
    weight = DECLARED if is_boilerplate_tag else NAMED if tag == "form" else 1.0
    if not attributes:
        return TagHints(weight, tag == "main")
    attrs = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        weight = min(weight, _name_weight(name, in_article))
    is_hidden = "hidden" in attrs or "display:none" in "".join(
        attrs.get("style", "").split()
    )
    return TagHints(weight, "main" in (tag, attrs.get("role")), is_hidden)


@lru_cache(1024)
def _name_weight(name: str, in_article: bool) -> float:
    """Return the weight for a class, id or role name.

    ``related-posts`` is boilerplate, while ``related-work`` and ``share-price`` are ambiguous.
    """
    tokens = [token.lower() for token in re.findall(r"[A-Z]?[a-z]+|[A-Z]+", name)]
    keywords = {token for token in tokens if token in _BOILERPLATE_WORDS}
    if "header" in tokens and not in_article:
        keywords.add("header")
    if not keywords or tokens[0] in _MODIFIER_WORDS:
        return 1.0
    return NAMED if set(tokens) - keywords <= _FILLER_WORDS else SUSPECTED
