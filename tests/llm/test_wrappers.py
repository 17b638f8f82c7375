import html
import re

import pytest

from meterlens.llm import queries
from meterlens.llm.dom import match_trees, read_page, iter_slot_paths
from meterlens.llm.inputs import load_corpus_table
from meterlens.llm.wrappers import extract_main_text
from tests.llm.support import (
    assert_extra_columns_preserved,
    apply_random_edits,
    prose,
    create_dataframe,
    with_conflicting_columns,
    words,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_paragraphs(seed: int) -> list[str]:
    return [" ".join(words(prose(40, 10 * seed + i))) for i in range(1 + seed % 4)]


def extract_texts(spark, pages: list[tuple[str | None, str | None]]) -> list[str]:
    pages_df = create_dataframe(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [row.text for row in sorted(extract_main_text(pages_df).collect())]


def test_learns_template_without_semantic_markup(spark):
    def make_page(seed: int) -> str:
        banner = "<div class=q><b>Closed on Monday</b></div>" * (seed % 3 == 0)
        links = "".join(f"<li><a href=/>{word}</a>" for word in words(prose(5, seed)))
        body = "".join(f"<p>{text}" for text in make_paragraphs(seed))
        return (
            f"{banner}<div class=a><h1>The Daily Thing</h1></div><div class=b><h2>Title {seed}</h2><ul>{links}</ul>"
            f"{body}<p>Thanks for reading</p><div class=c>Buy product {seed % 2}</div></div>"
            f"<div class=d><p>Visitor {seed}</div>"
        )

    actual = extract_texts(
        spark,
        [(f"https://Example.org:80/{seed}", make_page(seed)) for seed in range(24)],
    )
    assert actual == [
        " ".join([f"Title {seed}", *make_paragraphs(seed)]) for seed in range(24)
    ]


def test_boilerplate_is_detected_per_host(spark):
    pages = [
        (
            f"http://a.example/{n}",
            f"<div><p>{make_paragraphs(n)[0]}<p>Stock phrase</div>",
        )
        for n in range(4)
    ]
    actual = extract_texts(spark, [*pages, ("http://b.example/", pages[0][1])])
    assert [text.endswith("Stock phrase") for text in actual] == [False] * 4 + [True]


def test_duplicate_articles_are_not_treated_as_boilerplate(spark):
    first, second = make_paragraphs(1)
    versions = [(first, second)] * 5 + [
        (first, apply_random_edits(second[:50], 1, seed)) for seed in range(12)
    ]
    pages = [
        ("http://a.example/", f"<article><h1>Same</h1><p>{a}<p>{b}</article>")
        for a, b in versions
    ]
    assert extract_texts(spark, pages) == [f"Same {a} {b}" for a, b in versions]


def test_preserves_titles_with_many_near_duplicates(spark):
    near_duplicates = [
        ("Copied title", apply_random_edits(make_paragraphs(0)[0], 2, seed))
        for seed in range(150)
    ]
    articles = [
        *near_duplicates,
        *((f"Title {seed}", make_paragraphs(seed)[0]) for seed in range(1, 6)),
    ]
    pages = [
        ("http://a.example/", f"<article><h1>{title}</h1><p>{body}</article>")
        for title, body in articles
    ]
    assert extract_texts(spark, pages) == [
        f"{title} {body}" for title, body in articles
    ]


def test_preserves_unique_texts_sharing_a_slot_with_boilerplate(spark):
    captions = ["No caption"] * 150 + [f"Caption {i}" for i in range(5)]
    pages = (
        f"<div><p>{make_paragraphs(seed)[0]}<h3>{caption}</h3></div>"
        for seed, caption in enumerate(captions)
    )
    actual = extract_texts(spark, [("http://a.example/", page) for page in pages])
    assert [text.endswith(caption) for text, caption in zip(actual, captions)] == [
        False
    ] * 150 + [True] * 5


def test_standalone_and_edge_case_pages(spark):
    long_text = " ".join(words(prose(50_000, 0)))
    page_with_boilerplate = (
        "<title>T</title><script>s='</p>'</script><header><h1>Site</h1></header><div id=cookie-bar>We use cookies</div>"
        "<main class=has-sidebar><article><header><h1>A &amp; B</h1></header><p>one<b>two</b><br>three&nbsp;&#x20AC;"
        "<div class='ad'>Buy</div><form>Search</form><p>last<article>A reply</article></article>"
        f"<section class=comments><article>{long_text[:900]}</article></section>"
        "</main><aside>More</aside><footer>Imprint</footer>"
    )
    cases = {
        page_with_boilerplate: "A & B onetwo three € last",
        "<form><div class=page-with-sidebar><article>wrapped</article></div></form>": "wrapped",
        "<div class=x><h2>first</h2><p>long part</div><div class=x><p>second</div>": "first long part second",
        "<table><tr><td class=a>aside<td class=b>the whole<br>story</table>": "the whole story",
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "no  markup": "no markup",
        "<div>" * 5000 + "deep": "deep",
        "</p><p>a < b <![oops]> &#" + "9" * 5000 + "; <a href='cut off": "a < b \ufffd",
        f"<p>{long_text}": long_text,
    }
    assert (
        extract_texts(spark, [(None, page) for page in cases] * 2)
        == list(cases.values()) * 2
    )


def test_preserves_extra_columns(spark):
    pages = with_conflicting_columns(
        create_dataframe(spark, [(None, "not a url", "<p>x")], PAGES_SCHEMA),
        "text",
        "host",
        "blocks",
    )
    rows = extract_main_text(pages).collect()
    assert (rows[0].text, rows[0].host) == ("x", "extra")
    assert_extra_columns_preserved(rows)


def test_tree_matching_preserves_order_and_skips_optional_nodes():
    template_tree = read_page(
        "<div class=a><h1></h1></div><div class=b><p></p></div><ul></ul>"
    )[0]
    page_tree = read_page("<ul></ul><div class=b><h2></h2><p></p><p></p></div>")[0]
    assert match_trees(page_tree, template_tree) == (6, ((1, 1),))
    assert list(iter_slot_paths(page_tree, template_tree)) == [
        "/",
        "/ul:/",
        "/div:1/",
        "/div:1/h2:/",
        "/div:1/p:0/",
    ]


@pytest.mark.parametrize("folder", ["tiny_dir", "sample_dir"])
def test_job_extracts_sample_articles(spark, request, folder):
    def extract_article(page: str) -> str:
        article_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    data_dir = request.getfixturevalue(folder)
    expected = {
        row.page_id: extract_article(row.html)
        for row in load_corpus_table(spark, data_dir, "pages").collect()
    }
    rows = queries.page_texts(spark, data_dir).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)
