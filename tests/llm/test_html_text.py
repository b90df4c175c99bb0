"""Tests for main text extraction, using synthetic sites with known article text."""

import html
import random
from collections import Counter

import pytest

from subferry.llm.html_text import extract_main_text
from subferry.session import changed_settings
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_dataframe,
    prose,
    records,
    with_conflicting_columns,
)
from tests.support import NON_DEFAULT_SESSION_CONF

PAGES_SCHEMA = "url string, html string, article string"

SEMANTIC_SITE_TEMPLATE = """<!DOCTYPE html><html><head><title>{other}</title><script>var p = "</p><article>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><a href="/">{other}</a></nav><div class="ad">{other}</div>
<article>{article}<div class="share-box">{other}</div><form>{other}</form></article><aside>{other}</aside>
<section id="comments"><article><p>{other} {other} {other} {other}</p></article></section><footer>{other}</footer>"""

# No semantic markup, so boilerplate can only be detected by comparing pages from the same host.
PLAIN_SITE_TEMPLATE = """<html><body><div><a href="/">Home</a> | <a href="/x">{short}</a></div><div><div>Seen: {short}</div>
<div><div>Welcome, reader, to the finest site.</div>{article}<p>Please tell all your friends about us.</p></div>
<div>{terms}</div></div><div>All rights are reserved.</div></body></html>"""

# On these sites, reader comments have no identifying markup and are sometimes longer than the article.
TABLE_SITE_TEMPLATE = """<table><tr><td><a href="/">Home</a> ({short})<td><div class="k1">{article}</div>
<div class="k2">{comments}</div><td>Most read: {short}<tr><td>All rights are reserved.</table>"""
BOXED_SITE_TEMPLATE = """<div class="x">{article}<p><a href="/a">one topic</a> <a href="/b">{short}</a></p>
<div class="y"><h3>What readers say</h3>{comments}</div></div>"""

# The whole page is wrapped in a form, and the article in elements whose class names suggest boilerplate.
WRAPPED_SITE_TEMPLATE = """<form id="page"><div class="site menu-closed"><div class="header"><h1>Site</h1><p>{short}</p></div>
<div class="content-sidebar-wrap"><div class="post tag-social">{article}</div><div class="sidebar">{other}</div></div>
<div id="comments">{comments}</div><footer>{terms}</footer></div></form>"""


def generate_site_pages(
    rng: random.Random, host: str, template: str, num_pages: int
) -> list[tuple]:
    terms, pages = prose(rng, 30), []
    for page_index in range(num_pages):
        title, *lines = prose(rng, rng.randrange(3, 9)).splitlines()
        if page_index % 2:
            lines.append("Half of the articles say that 1 < 2 & so on.")
        body = f"<h1>{title}</h1>" + "".join(
            f"<p>{html.escape(line)}" + rng.choice(["</p>", ""]) for line in lines
        )
        num_comments = page_index % 3 if page_index else 12
        comments = "".join(
            f"<div><b>reader</b><p>{prose(rng, 1)}</div>" for _ in range(num_comments)
        )
        template_values = {
            "other": prose(rng, 2),
            "short": f"{page_index} times",
            "terms": terms,
            "comments": comments,
        }
        markup = template.format(article=body, **template_values)
        pages.append(
            (
                f"https://{rng.choice([host, host.upper()])}/{page_index}",
                markup,
                " ".join([title, *lines]),
            )
        )
    return pages


def assert_articles(spark, pages: list[tuple]) -> None:
    actual = records(
        extract_main_text(
            with_conflicting_columns(make_dataframe(spark, pages, PAGES_SCHEMA), "text")
        )
    )
    assert Counter(
        (row["url"], row["html"], row["article"]) for row in actual
    ) == Counter(pages)
    assert [
        (row["text"], row["article"]) for row in actual if row["text"] != row["article"]
    ] == []
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("settings", [{}, NON_DEFAULT_SESSION_CONF])
def test_removes_template_boilerplate_per_host(spark, settings):
    rng = random.Random(12)
    pages = generate_site_pages(
        rng, "marked.example", SEMANTIC_SITE_TEMPLATE, 300
    ) + generate_site_pages(rng, "plain.example", PLAIN_SITE_TEMPLATE, 12)
    pages += generate_site_pages(
        rng, "table.example", TABLE_SITE_TEMPLATE, 20
    ) + generate_site_pages(rng, "boxed.example", BOXED_SITE_TEMPLATE, 20)
    pages += (
        generate_site_pages(rng, "small.example", SEMANTIC_SITE_TEMPLATE, 1)
        + generate_site_pages(rng, "mirror.example", SEMANTIC_SITE_TEMPLATE, 1) * 8
    )
    pages += generate_site_pages(
        rng, "wrapped.example", WRAPPED_SITE_TEMPLATE, 20
    ) + generate_site_pages(rng, "lone.example", WRAPPED_SITE_TEMPLATE, 1)
    with changed_settings(spark, settings):
        assert_articles(spark, [*pages, *pages[298:303]])


def test_parses_markup_like_a_browser(spark):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        "<p>in<b>line</b><br>break&nbsp; &amp;amp; &#x1F600;&copy</p><p>\n on\t</p>": "inline break &amp; 😀© on",
        "<P title='a > b'>1 < 2<!-- <p>hidden --></P></div><style>p{}</style>": "1 < 2",
        "<ul><li>one<li>two</ul><hr>three<p hidden>no<p>yes<script>never closed": "one two three yes",
        "<article>first</article><article>other</article>": "first",
        "<section>the longest part</section><section>end</section>": "the longest part end",
        "<div>x</div><h1>Title</h1><div>and the text that it is the title of</div>": (
            "Title and the text that it is the title of"
        ),
        "<nav>menu</nav><article></article>": "",
        f"<p>&#{'9' * 5000};<a href=": "\ufffd",
        "<div>" * 20_000 + "deep": "deep",
        "<p>long</p>" * 50_000: " ".join(["long"] * 50_000),
    }
    urls = [None, "", "not an address", *(f"//host{i}:80" for i in range(len(cases)))]
    assert_articles(spark, [(url, *case) for url, case in zip(urls, cases.items())])


def test_markup_hints_remove_boilerplate_and_preserve_article(spark):
    cases = {
        "<p>one <span class=ad>buy <span>it</span> now</span><span hidden>no</span>two": "one two",
        "<p>one<ins class='adsbygoogle'>never closed<p><span class=comment>two</span>": "one two",
        "<p>one<div hidden class=x>no</div><video>no player</video><p title='a hidden gem'>two": "one two",
        "<p>one<svg/><p>two<svg><text>no</text></svg>": "one two",
        "<h2 id=search-and-rescue>Search and rescue</h2><a name=top><li>one": "Search and rescue one",
        "<header><h1>Site</h1></header><article><header><h1>Title</h1>by me</header>text</article>": "Title text",
        "<div class=header><h1>Site</h1>a long motto</div><article>text</article>": "text",
        "<aside><div class=widget><h1>Box</h1>a long notice</div></aside>text": "text",
        "<form>Sign in to go on</form><div class=comments>first</div>": "",
        "<div class=side>" * 20_000 + "<h1>deep</h1>" * 20_000: "",
    }
    assert_articles(spark, [(None, *case) for case in cases.items()])


def test_unclosed_elements_are_included_in_article(spark):
    lines = prose(random.Random(14), 3000).splitlines()
    cases = {
        "".join(f"<div class=part><p>{line}" for line in lines[:count]): " ".join(
            lines[:count]
        )
        for count in (6, 3000)
    }
    cases[f"<div><p>A lead.</p><div>{lines[0]}</div></div>"] = f"A lead. {lines[0]}"
    cases[
        f"<div class=page><p>Seen 3 times</p><div class=post>{lines[0]}</div></div>"
    ] = lines[0]
    assert_articles(spark, [(None, *case) for case in cases.items()])


def test_keeps_links_in_lists_and_tables_with_low_link_density(spark):
    cases = {
        "<ul><li>two spoons of flour<li><a href=/salt>salt</a><li class=ad><a href=/x>buy</a></ul>": (
            "two spoons of flour salt end"
        ),
        "<table><tr><td><a href=/lima>Lima</a><td>capital of Peru</table>": "Lima capital of Peru end",
        "<ul><li><a href=/a>older posts</a><li><a href=/b>newer posts</a><li>page 2</ul>": "page 2 end",
    }
    assert_articles(
        spark,
        [
            (None, f"<article>{markup}<p>end</article>", text)
            for markup, text in cases.items()
        ],
    )


def test_reordered_elements_are_not_treated_as_boilerplate(spark):
    rng, pages = random.Random(13), []
    for page_index in range(8):
        line, tag_order = prose(rng, 1), ("h2", "h3") if page_index else ("h3", "h2")
        markup = (
            "".join(f"<{tag}>{tag}</{tag}>" for tag in tag_order) + f"<p>{line}</p>"
        )
        pages.append(
            ("http://a.example", markup, line if page_index else f"h3 h2 {line}")
        )
    assert_articles(spark, pages)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(make_dataframe(spark, [], PAGES_SCHEMA)).isEmpty()
