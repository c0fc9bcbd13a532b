"""Template deduction and main-text extraction. The sites and their readers' comments are made up for the tests."""

import html
import re
from itertools import product

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import random_text, read_rows, table
from wheelsdown.llm import queries
from wheelsdown.llm.html import deduce_templates, extract_main_text
from wheelsdown.llm.html.templates import NestingValidator

TEASER = random_text(150, "teaser")


def soup_page(number):
    """Return a page with non-semantic markup and its main text. Page 0 has a very short article and a long comment."""
    headline = random_text(5, number)
    paragraphs = [
        random_text(40 if number else 2, (number, i)) for i in range(1 + number % 4)
    ]
    comments = [
        random_text(8 if number else 90, (i, number)) for i in range((number + 1) % 3)
    ]
    source = f"""
        <div class=k1><div><a href=/>Home</a> <a href=/news>News</a></div><div>Edition {number}</div></div>
        <div class=zq><h1>{headline}</h1>
            <div class=v>{"".join(f"<p>{text}" for text in paragraphs)}<p>Like us, please.</p></div></div>
        <div class=wx>{"".join(f"<div class=u><div>Reader</div><p>{text}</p></div>" for text in comments)}</div>
        <div class=m><p>{TEASER}</p></div>"""
    return (number, f"https://Soup.example/{number}", source), " ".join(
        [headline, *paragraphs]
    )


MALFORMED_PAGES = dict(map(soup_page, range(12)))
DUPLICATE_PAGES = [
    (100 + i, f"http://copies.example/{i}", f"<nav>{i}</nav><p>One story.</p>")
    for i in range(8)
]
STANDALONE_PAGES = {
    None: "",
    "": "",
    "plain text, 1 < 2": "plain text, 1 < 2",
    "<nav><a href=/>Home</a></nav><footer>Imprint</footer><!-- open": "",
    "<p>a&amp;b &lt;i&gt; &#x1F600;\n\t&eacute;<b>t</b>é<br>next<p title='>'>last": "a&b <i> 😀 été next last",
    "<title>T</title><script>x='</p>'</script><P>kept</P><STYLE>p{}</STYLE><script>never closed": "kept",
    """<header><h1>Site</h1></header><div id=cookie-notice>We use cookies and say so at very great length.</div>
       <form><main><article><header><h1>Headline</h1></header><p>Text <span class=ad>Buy <span>it</span> now</span>on.
       <aside>Related</aside><ul><li><a href=x>One</a><li>Two</ul><p hidden>Hidden</p><button>Share</button>
       <section class=comments><article><p>A comment that is much longer than the article</article></section>
       </article></main></form>""": "Headline Text on. One Two",
    f"&#{'0' * 5000}65; &#{'9' * 5000};": "A \ufffd",
    f"<p title='not hidden'>shown<p{' hidden' * 20_000} \">gone": "shown",
    "<title-bar></title-bar><p>after a custom element</p>": "after a custom element",
    "<script>x='</scripts>'</script ignored><p>after a sloppy end tag</p>": "after a sloppy end tag",
    "<a name=top><div><p>after an open anchor</p><p><a href=/>Home</a></p></div>": "after an open anchor",
    "<p>Watch <video src=x>Your browser can't play this.</video> and read.</p>": "Watch and read.",
    "<div>" * 3000 + "deep": "deep",
    "<article>" + "<p>word</p>" * 20_000: " ".join(["word"] * 20_000),
}


@pytest.fixture(scope="module")
def pages(spark):
    standalone_rows = [
        (200 + i, f"//lone{i}.example" if i % 2 else None, source)
        for i, source in enumerate(STANDALONE_PAGES)
    ]
    duplicate_rows = [(None, "no address", "<p>twice</p>")] * 2
    return table(
        spark,
        "pages",
        [*MALFORMED_PAGES, *DUPLICATE_PAGES, *standalone_rows, *duplicate_rows],
        clashing=["host", "text", "tokens", "n_chars"],
    )


@pytest.fixture(scope="module")
def templates(pages):
    return deduce_templates(pages)


@pytest.fixture(scope="module")
def extracted(pages, templates):
    rows = extract_main_text(pages, templates).collect()
    assert all(row.n_chars == len(row.text) for row in rows)
    return lambda page_id: [
        (row.text, row.by_template) for row in rows if row.page_id == page_id
    ]


def test_template_removes_boilerplate_without_semantic_markup(extracted):
    assert [extracted(page[0]) for page in MALFORMED_PAGES] == [
        [(text, True)] for text in MALFORMED_PAGES.values()
    ]


def test_repeated_sections_nest_under_root_class(templates):
    classes = templates.filter("host = 'soup.example'").first().classes
    (root,) = (entry for entry in classes if entry.parent_id is None)
    comments = [
        entry
        for entry in classes
        if entry.parent_id == root.class_id and entry.n_pages == 8
    ]
    assert root.n_pages == 12
    assert [len(entry.tokens) for entry in comments] == [7]


def test_falls_back_to_single_page_extraction_without_template(extracted):
    assert [extracted(200 + i) for i in range(len(STANDALONE_PAGES))] == [
        [(text, False)] for text in STANDALONE_PAGES.values()
    ]
    assert extracted(None) == [("twice", False)] * 2


def test_keeps_article_duplicated_on_every_page_of_host(extracted):
    assert extracted(100) == [("One story.", False)]


@pytest.mark.parametrize(
    "n_layouts", [12, 400], ids=["whole template", "split template"]
)
def test_deduces_templates_for_rare_layouts_within_host(spark, n_layouts):
    layout_names = ["".join(letters) for letters in product("kqvwxyzj", repeat=3)][
        :n_layouts
    ]
    rows = list(MALFORMED_PAGES)
    expected = [(page[0], text, True) for page, text in MALFORMED_PAGES.items()]
    for number, name in enumerate(layout_names * 5, 100):
        article = random_text(10, number)
        boilerplate = random_text(40, name)
        source = f"<div class={name}><p>{article}</p></div><div class=m{name}><p>{boilerplate}</p></div>"
        rows.append((number, f"https://many.example/{number}", source))
        expected.append((number, article, True))
    result = extract_main_text(table(spark, "pages", [*rows, rows[-1]]))
    assert_rows_equal(
        result.select("page_id", "text", "by_template"), [*expected, expected[-1]]
    )


def test_rare_enclosing_class_does_not_reparent_frequent_class():
    validator = NestingValidator({10: [1, 2, 3], 20: [4, 5]}, n_pages={10: 100, 20: 5})
    assert (
        validator.place([4, 1, 2, 3, 5])[10]
        == validator.place([1, 2, 3])[10]
        == ((1, 2, 3), None, 0)
    )


def test_classes_must_be_ordered_and_nested():
    validator = NestingValidator({10: [1, 2, 3], 20: [4, 5]})
    outer = (1, 2, 3), None, 0
    assert validator.place([1, 2, 4, 9, 5, 4, 5, 3]) == {10: outer, 20: ((4, 5), 10, 2)}
    for unordered_split_or_crossing in (
        [1, 4, 5, 5, 4, 2, 3],
        [1, 4, 5, 2, 4, 5, 3],
        [1, 4, 2, 5, 3],
    ):
        assert validator.place(unordered_split_or_crossing) == {10: outer, 20: None}


def test_extracts_article_element_from_realistic_pages(spark, larger_dir):
    def extract_article_text(source):
        element = re.search("(?s)<article>.*</article>", source)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", element)).split())

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(larger_dir, "pages")
    ]
    assert_rows_equal(
        queries.page_main_text(spark, larger_dir).select("page_id", "url", "text"),
        expected,
    )


def test_empty_input(spark):
    assert extract_main_text(table(spark, "pages", [])).isEmpty()
