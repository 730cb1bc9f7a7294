"""Tests for HTML text extraction. All sites and pages are synthetic, and some markup is intentionally malformed."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import generate_prose
from tests.rows import assert_rows, read_input_rows
from tidemark.llm.html_templates import infer_templates, extract_main_text
from tidemark.llm.html_tokens import END, TEXT, tokenize
from tidemark.llm.queries import page_main_text

PAGES_SCHEMA = "page_id bigint, url string, html string"
HTML_FRAGMENTS = '<p> </p> <div> </div> <b> </b> <li> <td> <tr> <nav> <head> <br> x < > " <!--'.split()

SINGLE_PAGE_CASES = {
    None: "",
    "": "",
    "just  text &amp; 1 < 2": "just text & 1 < 2",
    "<title>t</title><p>a<b>b</b>\n c<br>d<p>&lt;p&gt; &#233;&#x1F600;&amp;lt;": "ab c\nd\n<p> é\U0001f600&lt;",
    '<script>var t="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes<script>never ends': "yes",
    "<header>site</header><div>notice</div><ARTICLE><header><h1>Title</h1></header><p>Body</article>": "Title\nBody",
    "<article><p>a <span class='ad'>buy</span>b</p><aside>x</aside><form><p>y</form><div id=comments>z</div>": "a b",
    "<article><p>post</p><section><article><p>reply</p></article></section></article>": "post",
    "<div class='has-sidebar'><main><ul><li>one<li>two</ul><p hidden>no</main></div><footer>f</footer>": "one\ntwo",
    "<div><a href=/a>Home</a> | <a href=/b>News</a></div><p>Prose with a <a href=/c>link</a>": "Prose with a link",
    "<form><div class='sidebar-left'><nav>x</nav><article><h1>Title</h1><p>Body<p class=ad>y</article>": "Title\nBody",
    "<p>Prose</p><div class='related'><article><h1>Teaser</h1></article></div>": "Prose",
    "<aside><article><h1>Teaser</h1></article></aside>": "",
    "<table><tr><td>a<td>b<tr><td>c</table></div></p>": "a\nb\nc",
    "<div>" * 5000 + "deep": "deep",
    "<article>" + "<p>long line</p>" * 20_000: "\n".join(["long line"] * 20_000),
}


def make_page_without_hints(
    rng: random.Random, title: str, paragraphs: list[str]
) -> str:
    """Build a page with no semantic markup, so the article can only be found by comparing pages from the same host."""
    menu = "".join(
        f"<li>{entry}</li>" for entry in ("Home", "World news", "About this site")
    )
    replies = "".join(
        f"<div class='k5'><p>{generate_prose(rng, 8)}</p></div>"
        for _ in range(rng.randrange(3))
    )
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f"<html><body><div class='ka'><ul>{menu}</ul></div><div class='kb'>{generate_prose(rng, 9)}</div>"
        f"<div class='kc'><h1>{title}</h1><div id='kd{rng.randrange(999)}'>{body}<p>Thanks for reading!</p></div>"
        f"<div class='ke'>{replies}</div></div><div class='kf'><p>All rights are reserved.</p></div></body></html>"
    )


def test_extraction_falls_back_to_markup_without_template(table):
    rows = [
        (n, f"http://site{n}.example.org/" if n % 2 else None, page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    rows += [(None, "no host", "<p>x"), rows[3]]
    pages = table(PAGES_SCHEMA, rows).selectExpr(
        "*", "'mine' AS text", "'mine' AS host"
    )
    assert_rows(
        extract_main_text(pages),
        [
            (page_id, url, SINGLE_PAGE_CASES.get(page, "x"))
            for page_id, url, page in rows
        ],
    )


def test_template_extracts_article_without_semantic_markup(table, either_path):
    rng = random.Random(1)
    common_line = generate_prose(rng, 10)
    shared_paragraphs = [generate_prose(rng, 40) for _ in range(6)]
    articles = [
        (
            generate_prose(rng, 5),
            [generate_prose(rng, 40) for _ in range(rng.randint(1, 6))],
        )
        for _ in range(60)
    ]
    articles += [
        (generate_prose(rng, 5), [common_line, generate_prose(rng, 90)])
        for _ in range(30)
    ]
    rows = [
        (n, f"http://news.example.org/{n}", make_page_without_hints(rng, *article))
        for n, article in enumerate(articles)
    ]
    expected = [
        (n, "\n".join([title, *paragraphs]))
        for n, (title, paragraphs) in enumerate(articles)
    ]
    for n in range(100, 112):
        host, paragraphs = (
            ("copies", shared_paragraphs)
            if n % 2
            else ("edits", [*shared_paragraphs, generate_prose(rng, 60)])
        )
        rows.append(
            (
                n,
                f"http://{host}.example.org/{n}",
                "<article><p>" + "<p>".join(paragraphs),
            )
        )
        expected.append((n, "\n".join(paragraphs)))
    for n in range(200, 216):
        tag, paragraphs = (
            ("blockquote", shared_paragraphs[:1])
            if n % 4 == 0
            else ("p", [generate_prose(rng, 60)])
        )
        rows.append(
            (n, f"http://reposts.example.org/{n}", f"<article><{tag}>{paragraphs[0]}")
        )
        expected.append((n, paragraphs[0]))

    pages = table(PAGES_SCHEMA, rows)
    templates = infer_templates(pages)
    assert_rows(extract_main_text(pages, templates).select("page_id", "text"), expected)
    (template,) = templates.filter("host = 'news.example.org'").collect()
    root_class, reply_class = template.classes
    assert root_class.inside is None and reply_class.inside == root_class.id
    assert len(template.boilerplate) == 5


@settings(max_examples=300, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_tokens_are_always_well_nested(pieces):
    stack = [0]
    for token in tokenize("".join(pieces)):
        assert token.parent == stack[-1]
        if token.kind == END:
            stack.pop()
        elif token.kind != TEXT:
            stack.append(token.key)
    assert stack == [0]


@pytest.mark.parametrize(
    "piece",
    ["<", "<a ", '<a b="', "<!--", "<script>", "<script ", "</i>", "<i>", "<b x=' "],
)
def test_tokenizes_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    tokenize(piece * 50_000)
    assert time.process_time() - start_time < 5


def test_query_extracts_article_from_each_sample_page(spark, medium_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    texts = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in read_input_rows(medium_dir, "pages")
    ]
    assert_rows(
        page_main_text(spark, medium_dir), [(*row, len(row[-1])) for row in texts]
    )
