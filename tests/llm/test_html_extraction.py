import html
import re
from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from salesift.llm import queries
from salesift.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    extract_page_text,
)
from salesift.llm.min_cut import label_by_min_cut
from tests.llm import corpora
from tests.llm.corpora import make_documents_df, make_random_text, collect_records

FIRST = f"{make_random_text(1, 60)}."
SECOND = f"{make_random_text(2, 50)}."
NOISE = f"{make_random_text(3, 25)}."
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Short</p><p>{SECOND}</p>"
ARTICLE = f"Title {FIRST} Short {SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Another story to read</a>" * 4 + "</ul>"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}</article>"
    f"<aside><p>{NOISE}</p></aside></main><footer>{NOISE}</footer>",
    "class names": f"<body class='sidebar-left'><div id='topMenu'>{LINKS}</div>"
    f"<div class='wrap has-sidebar'><div class='post-body'>{BODY}</div>"
    f"<div class='cookie_notice'><p>{NOISE}</p></div></div>",
    "no hints": f"<div><div>Site</div>{LINKS}</div><div><div>{BODY}</div></div>"
    f"<div>{LINKS}<div>All rights reserved.</div></div>",
    "tables": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Imprint | <a href=/>Home</a></table>",
    "long comments": f"<article>{BODY}</article><section id='comments'><h2>Replies</h2>"
    + f"<article><p>{NOISE}</p></article>" * 20,
    "clutter inside": f"<article><header><h1>Title</h1><p>By Ann</p></header><p>{FIRST}"
    f"<div class='ad'>{NOISE}</div><p>Short<form><p>{NOISE}</p><button>Go</button></form>"
    f"<p hidden>{NOISE}</p><p>{SECOND}<script>var a = '</p>';</script></p>{LINKS}</article>",
    "page in a form": f"<title>Tab</title><form><main>{BODY}</main><input name=q></form>",
    "opaque names": f"<div class=a1>{LINKS}</div><div class=b2><div class=c3>{BODY}</div>"
    f"<div class=d4><p>{NOISE}</p></div><div class=e5>"
    + f"<div><p>{NOISE}</p></div>" * 5,
    "title outside": f"<div id=content><h1>Title</h1><div class='post-text comments-open'>"
    f"<p>{FIRST}<p>Short<p>{SECOND}</div><div class='post comment'><p>{NOISE}</div></div>",
    "sections": f"<div>{LINKS}</div><div><h1>Title</h1><div><p>{FIRST}</p><p>Short</p></div>"
    f"<div><p>{SECOND}</p></div></div><div>Contact</div>",
}
HTML_FRAGMENTS = [
    "<",
    "</",
    "<!",
    "<![",
    "<?",
    "&",
    "&#xd800;",
    "\x00",
    *["word ", NOISE] * 20,
]


def make_pages_df(spark, html_pages):
    return make_documents_df(spark, list(enumerate(html_pages)), ("page_id", "html"))


@given(st.data())
def test_min_cut_minimizes_labelling_cost(data):
    gains = data.draw(st.lists(st.integers(-9, 9), min_size=2, max_size=7))
    endpoints = st.lists(
        st.sampled_from(range(len(gains))), min_size=2, max_size=2, unique=True
    )
    edges = [
        (*pair, c)
        for pair, c in data.draw(st.lists(st.tuples(endpoints, st.integers(0, 9))))
    ]

    def compute_cost(labels):
        unary_cost = sum(
            abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
        )
        return unary_cost + sum(c for a, b, c in edges if labels[a] != labels[b]), sum(
            labels
        )

    min_cost = min(map(compute_cost, product([False, True], repeat=len(gains))))
    assert compute_cost(label_by_min_cut(gains, edges)) == min_cost


@pytest.fixture(scope="module")
def classifiers(spark, data_root):
    sample_df = queries.read_table(spark, str(data_root / "sf0.01"), "pages")
    return (
        {},
        fit_block_classifier(sample_df),
        fit_block_classifier(make_pages_df(spark, LAYOUTS.values())),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_regardless_of_training_data(classifiers, layout):
    assert [
        extract_page_text(LAYOUTS[layout], classifier) for classifier in classifiers
    ] == [ARTICLE] * 3


@given(
    st.lists(
        st.sampled_from(
            re.findall(r"<[^>]*>", "".join(LAYOUTS.values())) + HTML_FRAGMENTS
        )
    )
)
def test_normalizes_whitespace_for_malformed_html(fragments):
    text = extract_page_text("".join(fragments), {})
    assert text == " ".join(text.split())


@pytest.mark.parametrize(
    ("inside", "shown"),
    [
        ("un<span hidden>seen</span>broken", "unbroken"),
        ("a <span style='display: none'>b <span>c</span> d</span> e", "a e"),
        ("a <i style='visibility:hidden'>b</i> c", "a c"),
        ("a <a class='sponsored-link' href='/x'>Buy now</a> c", "a c"),
        ("a <span hidden>never closed", "a"),
        ("x = 1 <span class='comment'># one</span>", "x = 1 # one"),
    ],
)
def test_removes_inline_hidden_text_and_ads(inside, shown):
    page = f"<article><p>{FIRST} {inside}<p>{SECOND}</article>"
    assert extract_page_text(page, {}) == f"{FIRST} {shown} {SECOND}"


def test_ambiguous_block_takes_label_of_adjacent_blocks():
    link = "<p><a href='/x'>Read the source</a></p>"
    page = (
        f"<article><p>{FIRST}</p>{link}<p>{SECOND}</p><div>{link * 3}</div></article>"
    )
    assert extract_page_text(page, {}) == f"{FIRST} Read the source {SECOND}"


def test_classifier_generalizes_from_tagged_boilerplate_to_untagged_pages(spark):
    tagged_pages = [
        f"<article>{BODY}</article><footer>{make_random_text(n, 25)}.</footer>"
        for n in range(9000)
    ]
    untagged_page = f"<div>{BODY}<center><div>{NOISE}</div></center></div>"
    assert extract_page_text(untagged_page, {}) == f"{ARTICLE} {NOISE}"
    assert (
        extract_page_text(
            untagged_page,
            fit_block_classifier(make_pages_df(spark, tagged_pages), 9000),
        )
        == ARTICLE
    )


def test_handles_edge_case_pages(spark):
    expected = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><!-- {NOISE} -->": "",
        FIRST: FIRST,
        f"<p>a &#{'9' * 5000}; b": "a \ufffd b",
        "<main><p> a&amp;b &lt;p&gt;\n\tca<b>f</i>&#233;<br>1 < 2</div></p>": "a&b <p> café 1 < 2",
        f"<![odd]><![if IE]><p>{FIRST}<![endif]>": FIRST,
        "<div>" * 20_000 + f"<p>{FIRST}": FIRST,
        "<article>" + f"<p>{FIRST}" * 10_000: " ".join([FIRST] * 10_000),
    }
    pages_df = corpora.with_colliding_columns(
        make_pages_df(spark, [*expected, FIRST]), "text"
    )
    records = collect_records(extract_main_text(pages_df))
    corpora.assert_colliding_columns_preserved(records)
    assert len(records) == len(expected) + 1
    assert [
        row["page_id"] for row in records if row["text"] != expected[row["html"]]
    ] == []
    assert collect_records(extract_main_text(make_pages_df(spark, []))) == []


def test_query_extracts_article_text_from_every_sample_page(spark, data_root):
    expected = {}
    for page_id, page in corpora.read_sample_table(
        data_root, "pages", "page_id", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected[page_id] = (text, len(text))
    records = collect_records(queries.page_texts(spark, str(data_root / "sf0.01")))
    assert {
        row["page_id"]: (row["text"], row["n_chars"]) for row in records
    } == expected
