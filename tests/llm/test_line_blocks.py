"""Test main content extraction on synthetic layouts, and on sample pages against HTMLParser."""

import random
import re
import time
from html.parser import HTMLParser

import pytest

from hirelake.llm import line_blocks, queries
from hirelake.llm.html_lines import Line, extract_text_lines
from hirelake.llm.line_blocks import (
    LineBlockConfig,
    select_article_lines,
    surge_to_dive,
)
from tests.comparing import connect_duckdb, collect_mapping, collect_sorted_tuples
from tests.llm.corpus import PAGES, export_table, prose

FIRST, SECOND, ASIDE = (" ".join(prose(seed, 80).split()) for seed in range(3))
BODY_HTML = f"<h1>Title</h1><p>{FIRST}</p><p>So.</p><p>{SECOND}</p><p>End.</p>"
ARTICLE_BLOCKS = ["Title", FIRST, "So.", SECOND, "End."]
LINKS_HTML = "".join(f'<li><a href="/{n}">Section number {n}</a>' for n in range(30))


def extracted(html):
    return select_article_lines(extract_text_lines(html), LineBlockConfig())


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{BODY_HTML}</main><footer>{ASIDE}",
        f"<div><ul>{LINKS_HTML}</ul></div><div>Buy now, and save.</div><div>{BODY_HTML}</div><div>© Us</div>",
        f"<ul>{LINKS_HTML}</ul>{BODY_HTML}<ul>{LINKS_HTML}</ul>",
        f'<div id="cookieNotice">{ASIDE}</div><div>{BODY_HTML}</div><div class="x ads">{ASIDE}</div>',
        f'<article>{BODY_HTML}<section class="comments"><article>{ASIDE}</article></section></article>',
        f"<div>{ASIDE}</div><article>{BODY_HTML}<form><p>{ASIDE}</p></form></article><div>{ASIDE}</div>",
        f'<form><div class="layout sidebar-left">{BODY_HTML}</div></form><aside>{ASIDE}</aside>',
        f"<table><tr><td>Welcome, visitor<td>{BODY_HTML}<td>Cheap flights</table>",
        f'<title>T</title><script>a = "</p>{ASIDE}"</script><!-- <p>{ASIDE} -->{BODY_HTML}<style>p{{}}',
        BODY_HTML.replace(
            "<p>So.", f'<div class="ad">{ASIDE}</div><div><img></div><p hidden>x<p>So.'
        ),
        f"<article><header><h1><a href=x>Title</a></h1></header><div>{BODY_HTML[14:]}</div></article>",
    ],
    ids=lambda html: html[:24],
)
def test_extracts_article_across_layouts(html):
    assert extracted(html) == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "wrapped",
    [
        '<div class="content-sidebar-wrap">{}<div class="sidebar"><h2>About</h2>{}</div></div>',
        '<div>Welcome</div><form><div>{}</div><div id="comments"><h2>Comments</h2>{}</div></form>',
        '<div class="post comments-open">{}</div><div class="comments"><h2>Replies</h2>{}</div>',
        '<header><h1>Site</h1></header><article class="post comments-open">{}</article><div>{}',
        '<div class="masthead"><h1>Site</h1></div><div class="sidebar-left">{}</div><aside>{}',
    ],
    ids=range(5),
)
def test_keeps_article_inside_boilerplate_like_wrapper(wrapped):
    assert (
        extracted(wrapped.format(BODY_HTML.replace("h1", "h2"), ASIDE * 3))
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_links_and_boilerplate_like_elements_inside_article(tag):
    body = f"""<h2><a href="/self">Title</a></h2><p>{FIRST}</p>
        <p>The <span class="share-price">share price of 42</span> fell <i class="ad">by 3</i>.</p>
        <section id="related-work"><h3>Related work</h3><p>{SECOND}</p></section>
        <aside><ul>{LINKS_HTML}</ul></aside>
        <pre><span class="hljs-comment"># a remark</span></pre>
        <p><a href="/source">The whole report</a></p>"""

    assert extracted(
        f"<div><ul>{LINKS_HTML}</ul></div><{tag}>{body}</{tag}><div>Contact us</div>"
    ) == [
        *("Title", FIRST, "The share price of 42 fell by 3."),
        *("Related work", SECOND, "# a remark", "The whole report"),
    ]


@pytest.mark.parametrize("window", [1, 2, 4])
def test_content_span_matches_naive_sliding_window_sums(window):
    rng = random.Random(window)
    for _ in range(300):
        lines = [
            Line(
                str(n),
                rng.choice([0, 0, 5, 30, 400]),
                rng.choice([1, 0.25]),
                rng.randrange(4),
            )
            for n in range(12)
        ]
        rows = [
            row for line in lines for row in [*[Line("", 0, 1, 0)] * line.gap, line]
        ]
        weighted_lengths = [row.length * row.weight for row in rows]
        window_sums = [
            sum(weighted_lengths[i : i + window]) for i in range(len(rows))
        ] + [0]
        dense_indices = [
            i for i, total in enumerate(window_sums) if total >= 0.3 * max(window_sums)
        ]
        start, end = dense_indices[0], dense_indices[-1]
        while window_sums[start - 1]:
            start -= 1
        while not weighted_lengths[start]:
            start += 1

        expected = [row for row in rows[start : window_sums.index(0, end)] if row.text]
        assert surge_to_dive(lines, LineBlockConfig(window)) == expected


@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<div><h1>Title</h1></div>"])
@pytest.mark.parametrize(
    "part",
    [
        "<div>{0}</div>",
        "<section><p>{0}</p></section>",
        "<div><div><p>{0}</p></div></div>",
        "<div><p>{0}</p><p>{0}</p></div>",
        "<section><p>{0}</p><p>{0}</p></section>",
    ],
)
def test_keeps_short_first_and_last_sections_without_article_tag(title, part):
    texts = [FIRST[:250].strip(), (SECOND * 3)[:1000].strip(), ASIDE[:250].strip()]
    article = title + "".join(map(part.format, texts))
    blocks = [text for text in texts for _ in range(part.count("{0}"))]
    page = f"<div>Buy now.</div><div>{article}</div><div>© Us</div>"

    assert extracted(page) == ["Title", *blocks]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a<b>b</b> &amp;lt; &#233;&nbsp;\n c<br>d<br> <br>e",
            ["ab &lt; é c d", "e"],
        ),
        (
            '<P title="a>b">1 < 2<ul><li>x<li>y</ul>z</p></div>',
            ["1 < 2", "x", "y", "z"],
        ),
        (
            "<article><h1>Hi</h1><p><b>Hi<br><p><a href=x>link</a><p>.",
            ["Hi", "Hi", "link", "."],
        ),
        ("<div>same</div><div></div><div><div>size</div></div>", ["same", "size"]),
        ("plain text", ["plain text"]),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
        (f"<nav>{ASIDE}</nav><ul>{LINKS_HTML}</ul>", []),
    ],
    ids=range(7),
)
def test_handles_block_elements_entities_and_malformed_markup(html, blocks):
    assert extracted(html) == blocks


@pytest.mark.parametrize(
    "piece", ["<div>", "<a b='", "<!--", "<script>", "</x>", "<b>x<p>", "<svg "]
)
def test_pathological_markup_is_parsed_in_linear_time(piece):
    start_time = time.process_time()
    extracted(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_returns_text_for_every_edge_case_row(spark, tmp_path):
    long_text = "\n\n".join([FIRST] * 5000)
    cases = [(None, "<p>😀", "😀"), (1, None, ""), (2, "", ""), (2, "", "")]
    cases += [(3, long_text.replace("\n\n", "<p>"), long_text)]
    rows = [{"page_id": page_id, "html": html} for page_id, html, _ in cases]

    assert collect_sorted_tuples(
        queries.page_texts(spark, export_table(tmp_path / "odd", PAGES, rows))
    ) == [(page_id, None, text, len(text)) for page_id, _, text in cases]
    assert queries.page_texts(
        spark, export_table(tmp_path / "none", PAGES, [])
    ).isEmpty()


class ArticleParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.blocks = [""]
        self.feed(html[html.index("<article>") : html.index("</article>")])
        self.close()

    def handle_starttag(self, tag, attrs):
        self.blocks += [""] * (tag == "p")

    def handle_data(self, data):
        self.blocks[-1] += data


def article_of(html):
    return [
        " ".join(block.split()) for block in ArticleParser(html).blocks if block.strip()
    ]


def test_sample_page_texts_match_reference_parser(spark, data_dir):
    pages = connect_duckdb(data_dir).sql("SELECT page_id, html FROM pages").fetchall()
    assert collect_mapping(queries.page_texts(spark, data_dir), "page_id", "text") == {
        page_id: "\n\n".join(article_of(html)) for page_id, html in pages
    }


def test_text_density_finds_articles_without_semantic_tags_or_attributes(
    data_root, monkeypatch
):
    rows = connect_duckdb(data_root / "sf0.1").sql("SELECT html FROM pages").fetchall()
    pages = [html for (html,) in rows]
    stripped_pages = [
        re.sub(r"(</?)(?:nav|article|footer|div)[^>]*", r"\1div", html)
        for html in pages
    ]
    articles = list(map(article_of, pages))
    assert list(map(extracted, stripped_pages)) == articles

    monkeypatch.setattr(line_blocks, "surge_to_dive", lambda lines, config: lines)
    assert not any(
        extracted(html) == article for html, article in zip(stripped_pages, articles)
    )
