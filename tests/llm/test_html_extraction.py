"""HTML extraction tests. All pages are synthetic, and some are intentionally malformed."""

import html
import itertools
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import data_dir, prose
from wattpath.llm import html_extraction
from wattpath.llm.html_article import extract_article_blocks
from wattpath.llm.html_extraction import extract_main_text, infer_wrappers
from wattpath.llm.html_tree import TEXT, parse_page
from wattpath.llm.html_wrappers import Term
from wattpath.llm.queries import page_texts, read_table

MENU_HTML = "<ul><li><a href='/'>Home</a><li><a href='/a'>About us</a></ul>"
COOKIE_NOTICE = (
    "This site keeps small files on your device, and by reading on you agree to that."
)
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article><header><h1>{{title}}</h1>"
        "<p>By someone</p></header>{body}<div class='share-box'>{other}</div>"
        "<section id=comments>{comments}</section></article><aside><p>{other}</aside></main>"
        "<form><label>Mail</label></form><footer>{other}</footer>"
    ),
    "named": (
        f"<div class='page with-sidebar'><div class=topNav>{MENU_HTML}</div><div class=cookie>{COOKIE_NOTICE}"
        "</div><div id='post-{n}'><h1>{title}</h1><div class=entry>{body}<div class=ad>{other}"
        "</div></div></div><div class=sidebar><p>{other}</div><div class=comments>{comments}</div>"
    ),
    "generated names": (
        f"<div class=x1>{MENU_HTML}</div><div class=x2><p>{COOKIE_NOTICE}</div><div class=x7ad3><h1>{{title}}"
        "</h1>{body}<div class=x4>Tell your friends</div><div class=x5><h3>Readers write</h3>"
        "{comments}</div></div><div class=x6><p>{other}</div>"
    ),
    "no names": (
        f"<div>{MENU_HTML}</div><div><p>{COOKIE_NOTICE}</p></div><div><div><h1>{{title}}</h1>{{body}}</div>"
        "<div>{comments}</div></div><div>{other}</div>"
    ),
    "table": (
        f"<table><tr><td>{MENU_HTML}<td><h1>{{title}}</h1>{{body}}<td>{{other}}<tr><td>{COOKIE_NOTICE}</table>"
    ),
    "flat": f"<div>{MENU_HTML}</div><h1>{{title}}</h1>{{body}}<div>{{comments}}</div><div>{COOKIE_NOTICE}",
}


def make_page(layout, page_id):
    """Return a synthetic page and its expected article blocks."""
    rng = random.Random(page_id)

    def make_line(n_words):
        return " ".join(prose(rng.getrandbits(32), n_words).split())

    title = make_line(5)
    paragraphs = [make_line(rng.randint(8, 60)) for _ in range(rng.randint(1, 6))]
    comments = (
        f"<div><div>{make_line(1)}</div><p>{make_line(50)}</div>"
        for _ in range(rng.randint(0, 5))
    )
    body = "".join(f"<p>{text}</p>" for text in paragraphs)
    page = layout.format(
        n=page_id,
        title=title,
        body=body,
        comments="".join(comments),
        other=make_line(20),
    )
    return page, [title, *paragraphs]


def infer_test_wrapper(pages):
    wrapper = Term.of(parse_page(pages[0]))
    for page in pages[1:]:
        wrapper.absorb(Term.of(parse_page(page)))
    return Term.from_json(wrapper.to_json())


def tokens(node):
    inner = "".join(map(tokens, node.children))
    return "#" if node.tag == TEXT else f"<{node.tag}>{inner}</{node.tag}>"


def test_mismatches_generalize_to_slots_and_optional_and_repeated_groups():
    first = "<h1>Shop</h1><h2>Pears</h2><dl><dt>a<dd>1</dl>"
    second = "<h1>Shop</h1><pre>New</pre><h2>Figs</h2><dl><dt>b<dd>2<dt>c<dd>3</dl>"
    assert infer_test_wrapper([first, second]).expression() == (
        "<body><h1>#constant</h1>(<pre>#slot</pre>)?<h2>#slot</h2>"
        "<dl>(<dt>#slot</dt><dd>#slot</dd>)+</dl></body>"
    )


ELEMENTS = st.recursive(
    st.sampled_from(["<p>a</p>", "<pre>b</pre>", "<h2>c</h2>", "<ul></ul>", "d<br>"]),
    lambda inner: st.lists(inner, max_size=5).map(
        lambda children: f"<main>{''.join(children)}</main>"
    ),
    max_leaves=8,
)
SITES = st.lists(st.lists(ELEMENTS, max_size=6).map("".join), min_size=1, max_size=3)


@settings(deadline=None, max_examples=300)
@given(SITES, SITES)
def test_merged_wrapper_matches_all_input_pages(left_pages, right_pages):
    wrapper = infer_test_wrapper(left_pages)
    wrapper.absorb(infer_test_wrapper(right_pages))
    pattern = re.sub(r"#\w+", "#", wrapper.expression())
    assert all(
        re.fullmatch(pattern, tokens(parse_page(page)))
        for page in left_pages + right_pages
    )


@pytest.mark.parametrize("n_pages", [3, 60])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_content(layout, n_pages):
    pages, articles = zip(*(make_page(LAYOUTS[layout], n) for n in range(n_pages)))
    wrapper = infer_test_wrapper(pages)
    assert (
        tuple(extract_article_blocks(parse_page(page), wrapper) for page in pages)
        == articles
    )


@pytest.mark.parametrize("n_copies", [1, 20])
@pytest.mark.parametrize("layout", sorted(set(LAYOUTS) - {"generated names"}))
def test_extracts_article_from_site_with_one_distinct_page(layout, n_copies):
    for page, article in (make_page(LAYOUTS[layout], n) for n in range(10)):
        assert (
            extract_article_blocks(
                parse_page(page), infer_test_wrapper([page] * n_copies)
            )
            == article
        )


def test_extracts_full_article_after_pruning_rare_terms():
    pages = [
        f"<article><p>{n} a</p><div class=own{n}><p>{n} b</div></article>"
        for n in range(20)
    ]
    wrapper = infer_test_wrapper(pages)
    wrapper.forget_rare_terms(10)
    assert len(list(wrapper.walk())) == 4
    assert extract_article_blocks(parse_page(pages[7]), wrapper) == ["7 a", "7 b"]


@pytest.mark.parametrize("long_page", [0, 5, 11])
def test_drops_inline_cookie_notice_regardless_of_page_length(long_page):
    articles = [
        [f"Paragraph {i} of page {n}." for i in range(1000 if n == long_page else 5)]
        for n in range(12)
    ]
    pages = [
        "<article><p>" + "<p>".join([*blocks[:2], COOKIE_NOTICE, *blocks[2:]])
        for blocks in articles
    ]
    wrapper = infer_test_wrapper(pages[:6])
    wrapper.absorb(infer_test_wrapper(pages[6:]))
    assert [
        extract_article_blocks(parse_page(page), wrapper) for page in pages
    ] == articles


SECTIONS = {
    "section": "<section><h2>{title}</h2>{body}</section>",
    "named section": "<section id={title}><h2>{title}</h2>{body}</section>",
    "div": "<div><h2>{title}</h2>{body}</div>",
    "header": "<section><header><h2>{title}</h2></header>{body}</section>",
    "bare": "<h2>{title}</h2>{body}",
    "wrapped": "<div class=x1><h2>{title}</h2></div>{body}",
}


def make_sections(template, page_id):
    """Return article HTML with section headings shared by all pages, and its expected blocks."""
    content = f"<h1>Study {page_id}</h1>"
    blocks = [f"Study {page_id}"]
    for title in ("Background", "Methods", "Results"):
        texts = [f"Paragraph {i} on the {title} of study {page_id}." for i in range(2)]
        content += template.format(
            title=title, body="".join(f"<p>{text}</p>" for text in texts)
        )
        blocks += [title, *texts]
    return content, blocks


@pytest.mark.parametrize("n_pages", [3, 60])
@pytest.mark.parametrize("tag", ["article", "main"])
@pytest.mark.parametrize("section", SECTIONS)
def test_preserves_sections_with_shared_headings(section, tag, n_pages):
    contents, articles = zip(
        *(make_sections(SECTIONS[section], n) for n in range(n_pages))
    )
    pages = [f"<{tag}>{content}</{tag}>" for content in contents]
    wrapper = infer_test_wrapper(pages)
    assert (
        tuple(extract_article_blocks(parse_page(page), wrapper) for page in pages)
        == articles
    )


@pytest.mark.parametrize(
    "box",
    [
        f"<div><h3>About us</h3><p>{COOKIE_NOTICE}</div>",
        f"<section><h2>About us</h2><p>{COOKIE_NOTICE}</section>",
        f"<section><h2>See also</h2>{MENU_HTML * 50}</section>",
        f"<h2>See also</h2>{MENU_HTML}",
        "<div><h3>More to read on this site</h3><p><a href='/'>Story {n}</a></div>",
        "<div><h3>Readers write</h3><ol><li><div>A{n}</div><p>Yes {n}<li><div>B{n}</div><p>No {n}",
        "<div><h4>Paid content</h4></div>",
    ],
    ids=[
        "constant",
        "constant section",
        "menus",
        "bare menu",
        "link",
        "records",
        "empty",
    ],
)
def test_drops_boilerplate_next_to_sections_with_shared_headings(box):
    contents, articles = zip(
        *(make_sections(SECTIONS["section"], n) for n in range(60))
    )
    pages = [
        f"<article>{content}{box.format(n=n)}</article>"
        for n, content in enumerate(contents)
    ]
    wrapper = infer_test_wrapper(pages)
    assert (
        tuple(extract_article_blocks(parse_page(page), wrapper) for page in pages)
        == articles
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a&amp;b &lt;i&gt; &#233;&#x41;\n\t c<b>d</b> <a href='>'>e</a>",
            ["a&b <i> éA cd e"],
        ),
        (
            '<script>"</p><p>x"</SCRIPT><style>p{}</style><!-- <p>y --><p><b>a<br><p>b',
            ["a", "b"],
        ),
        (
            "<p>1 < 2 </i></div>or<span hidden>x</span><button>y</button> 3<a href=",
            ["1 < 2 or 3"],
        ),
        ("<nav>a</nav><article></article><footer>b</footer>", []),
        ("just text", ["just text"]),
        pytest.param("<div>" * 5000 + "<p>a<p>b", ["a", "b"], id="deep"),
        pytest.param("<p>a&#" + "9" * 5000 + ";", ["a�"], id="long reference"),
    ],
)
def test_handles_markup_edge_cases(page, blocks):
    assert extract_article_blocks(parse_page(page), None) == blocks


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    long_text = prose(0, 100_000)
    site = [make_page(LAYOUTS["generated names"], n) for n in range(12)]
    rows = [
        (None, "http://a.example/1", None, ""),
        (1, None, "<p>x</p>", "x"),
        (1, None, "<p>x</p>", "x"),
        (2, "not a url", "", ""),
        (
            3,
            "http://a.example/2",
            "<article><p>" + long_text.replace("\n", "<p>"),
            long_text,
        ),
        *(
            (9, f"https://B.example:80/{len(page)}", page, "\n".join(blocks))
            for page, blocks in site
        ),
    ]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, expected string"
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(7) for name in ("text", "host", "wrapper", "row")}
    )
    actual = extract_main_text(pages_df, infer_wrappers(pages_df)).collect()
    assert len(actual) == len(rows)
    assert all(
        row.text == row.expected and row.host == row.wrapper == 7 for row in actual
    )
    assert (
        extract_main_text(
            pages_df.limit(0), infer_wrappers(pages_df.limit(0))
        ).collect()
        == []
    )


def extract_site(spark, pages, n_partitions):
    """Return the extracted blocks for each page of a single host, and the inferred wrapper."""
    rows = [(n, f"http://a.example/{n}", page) for n, page in enumerate(pages)]
    pages_df = spark.createDataFrame(rows, "n long, url string, html string")
    wrappers_df = infer_wrappers(pages_df.repartitionByRange(n_partitions, "n"))
    extracted_rows = sorted(
        extract_main_text(pages_df, wrappers_df).select("n", "text").collect()
    )
    (host_row,) = wrappers_df.collect()
    return [text.split("\n") for _, text in extracted_rows], Term.from_json(
        host_row.wrapper
    )


@pytest.mark.parametrize("n_partitions", [1, 12])
@pytest.mark.parametrize(("name", "n_terms"), [("p{at}", 609), ("p{n}x{at}", 9)])
def test_infers_wrapper_for_large_pages(spark, name, n_terms, n_partitions):
    pages, articles = [], []
    for n in range(12):
        texts = [f"Paragraph {i} of page {n}." for i in range(300)]
        body = "".join(
            f"<p id={name.format(n=n, at=i)}>{text}" for i, text in enumerate(texts)
        )
        comments = "".join(
            f"<div id=c{n}x{i}><div>Reader {n}{i}</div><p>{prose(9 * n + i, 20)}</div>"
            for i in range(n % 4)
        )
        pages.append(
            f"<div class=x1><h1>Title {n}</h1>{body}<p>{COOKIE_NOTICE}"
            f"<div class=x2><h3>Readers write</h3>{comments}</div></div>"
        )
        articles.append([f"Title {n}", *texts])
    actual, wrapper = extract_site(spark, pages, n_partitions)
    assert actual == articles
    assert len(list(wrapper.walk())) == n_terms


def test_keeps_terms_that_repeat_only_across_partitions(spark):
    pages = [
        "".join(f"<p id=p{n % 3}x{i}>{n} {i}" for i in range(300)) for n in range(6)
    ]
    _, wrapper = extract_site(spark, pages, 2)
    assert [term.n_pages for term in wrapper.terms] == [2] * 900


@pytest.mark.parametrize("tag", ["p", "div"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_pruning_single_page_terms_preserves_extracted_text(layout, tag):
    element_ids = itertools.count()
    pages = [make_page(LAYOUTS[layout], n)[0] for n in range(20)]
    pages = [
        re.sub(f"<{tag}>", lambda _: f"<{tag} id=n{next(element_ids)}>", page)
        for page in pages
    ]
    full_wrapper = infer_test_wrapper(pages)
    pruned_wrapper = infer_test_wrapper(pages)
    pruned_wrapper.forget_rare_terms(0)
    for page in map(parse_page, pages):
        assert extract_article_blocks(page, pruned_wrapper) == extract_article_blocks(
            page, full_wrapper
        )


def test_page_texts_returns_each_article(spark):
    def extract_expected_text(page):
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = (
            " ".join(html.unescape(b).split()) for b in re.split("<[^>]*>", article)
        )
        return "\n".join(filter(None, blocks))

    pages = read_table(spark, data_dir("sf0.1"), "pages").collect()
    expected = [
        (i, url, text := extract_expected_text(page), len(text))
        for i, url, page in pages
    ]
    assert sorted(page_texts(spark, data_dir("sf0.1")).collect()) == sorted(expected)
