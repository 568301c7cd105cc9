"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

from random import Random

import pytest

from skytally.llm.dom import parse_html
from skytally.llm.main_text import extract_main_text, extract_cohort_texts
from skytally.llm.wrapper import Part, induce_wrapper, match_trees
from tests.llm.support import sort_rows, random_words, with_clashing_columns
from tests.support import make_df, values

PAGE_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "declared": (
        "<header><h1>Site</h1></header><nav>{menu}</nav><div class='cookie-bar'>{noise}</div>"
        "<main><article><header><h1>{title}</h1><p>{noise}</p></header>{body}"
        "<div class=adSlot>{noise}</div><footer>{noise}</footer></article>"
        "<section id=comments><article>{comments}</article></section></main><aside>{noise}</aside>"
    ),
    "meaningless names": (
        "<div class=k>{menu}</div><div class=w><div class=q><p>We use biscuits.</p></div>"
        "<div class=t><h1>{title}</h1></div><div class=b>{body}<p>Follow us!</p></div>"
        "<div class=z>{noise}</div><div class=c><h3>Voices</h3>{comments}</div></div>"
    ),
    "no names": (
        "<div>{menu}</div><div>A very long notice. "
        + "It never changes. " * 200
        + "</div>"
        "<div><h1>{title}</h1>{body}</div><div>{comments}</div><div>© Site</div>"
    ),
    "table": (
        "<form><table><tr><td>Site<tr><td>{menu}<td><h1>{title}</h1>{body}<td>{noise}"
        "<tr><td>© Site</table></form>"
    ),
    "flat": "<p>Welcome to Site</p><ul>{menu}</ul><h1>{title}</h1>{body}<p>© Site</p>",
    "no headline tag": (
        "<div id=top>{menu}</div><div id=x7><h2>{title}</h2>{body}</div><div id=y>{comments}</div>"
    ),
    "comments inside": (
        "<div class=k>{menu}</div><div class=b><h1>{title}</h1>{body}<div class=c>{comments}</div>"
        "</div>"
    ),
    "teasers": (
        "<div class=b><h1>{title}</h1>{body}</div>"
        "<div class=m><article><p>{noise}</p></article><article><p>{noise}!</p></article></div>"
    ),
    "misleading frame": (
        "<div class='page has-sidebar'><div class=b><h2>{title}</h2>{body}</div>"
        "<div class=sidebar>{noise}</div></div>"
    ),
}


def site(layout: str, n_pages: int) -> tuple[list[str], list[str]]:
    """Generate HTML pages with the given layout and the expected article text for each."""
    rng, pages, articles = Random(layout), [], []

    def random_text(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    for _ in range(n_pages):
        title, paragraphs = random_text(4), [
            random_text(30) for _ in range(rng.randint(1, 12))
        ]
        comments = (
            f"<div class=r><div class=n>{random_text(1)}</div><p>{random_text(25)}</p></div>"
            for _ in range(rng.randrange(12))
        )
        page = LAYOUTS[layout].format(
            menu="".join(
                f"<li><a href='/'>{random_text(1)}</a></li>" for _ in range(5)
            ),
            noise=random_text(12),
            title=title,
            body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
            comments="".join(comments),
        )
        pages.append(f"<html><head><title>{title}</title></head><body>{page}")
        articles.append("\n".join([title, *paragraphs]))
    return pages, articles


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages, articles = site(layout, 12)
    assert extract_cohort_texts(pages) == articles


def test_template_detection_requires_distinct_pages():
    pages, articles = site("flat", 5)
    assert (
        extract_cohort_texts(pages[:1] * 5)
        == [f"Welcome to Site\n{articles[0]}\n© Site"] * 5
    )


def test_near_duplicate_articles_are_not_treated_as_template():
    article = "<article><p>The same long opening paragraph</p><p>{}</p></article>"
    expected = [f"The same long opening paragraph\n{n}" for n in range(9)]
    assert extract_cohort_texts([article.format(n) for n in range(9)]) == expected


def test_duplicate_articles_with_different_teasers_are_not_treated_as_template():
    pages = [
        f"<article><h1>Title</h1><p>Text</article><div>Teaser {n}</div>"
        for n in range(6)
    ]
    assert extract_cohort_texts(pages) == ["Title\nText"] * 6


def test_random_malformed_html_yields_trimmed_lines():
    rng = Random(0)
    tags = "a article b br div form h1 header li main p pre script section table td tr ul".split()
    attributes = ["", "", " class=x", " class=ad", " href=/", " hidden", "/"]

    def random_fragment() -> str:
        start_tag = f"<{rng.choice(tags)}{rng.choice(attributes)}>"
        end_tag = f"</{rng.choice(tags)}>"
        return rng.choice([start_tag, start_tag, end_tag, *rng.sample("ab <&", 2)])

    for _ in range(300):
        cohort = [
            "".join(random_fragment() for _ in range(60))
            for _ in range(rng.randint(1, 5))
        ]
        lines = [
            line for text in extract_cohort_texts(cohort) for line in text.splitlines()
        ]
        assert all(line and line == " ".join(line.split()) for line in lines)


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; &#x41;&eacute; &lt;p&gt;\n\t b<b>ol</b>d",
            "a &amp; Aé <p> bold",
        ),
        ("<p><b>one<br><p>two<li>three<li>four</i></div>", "one\ntwo\nthree\nfour"),
        (
            "<script>'</p><p>no'</SCRIPT ><!-- <p>no --><p title='>'>1 < 2<style>no",
            "1 < 2",
        ),
        (
            "<p>a<span hidden>no</span><button>no</button> b</p><p style='display: none'>no",
            "a b",
        ),
        (
            "<article><section><p>one</section><section><p>two</section></article>",
            "one\ntwo",
        ),
        (
            "<div><p class=x>a long lead</p><p class=y>rest</p></div>",
            "a long lead\nrest",
        ),
        (
            "<h1>T</h1><p class=x>lead</p><div><p>the long body</div>",
            "T\nlead\nthe long body",
        ),
        (
            "<h1>T</h1><div id=x><p>first half</div><div id=y><p>more</div>",
            "T\nfirst half\nmore",
        ),
        ("<h1>T</h1><table><tr><td>a long table</table><p>end", "T\na long table\nend"),
        ("<article><h2 class=header><a href=#>T</a></h2><p>text</article>", "T\ntext"),
        ("<div><a href=/>A</a> | <a href=/>B</a></div><p>a<p>b<p>***", "a\nb\n***"),
        ("<pre>x = 1 <span class=comment># one</span></pre>", "x = 1 # one"),
        ("<nav><a href=/>only a menu</a></nav>", ""),
        ("<div>x" * 3000, "\n".join("x" * 3000)),
        ("<p>a&#" + "1" * 5000 + ";<a href='never closed", "a\ufffd"),
    ],
    ids=lambda text: ascii(text[:20]),
)
def test_parses_html_like_a_browser(html, text):
    assert extract_cohort_texts([html]) == [text]


@pytest.mark.parametrize("unclosed", ["<font>", "<div>"])
@pytest.mark.parametrize("depth", [124, 125, 126, 127, 128, 3000])
def test_removes_boilerplate_and_hidden_text_at_any_depth(unclosed, depth):
    page = (
        "<nav><p>menu</p></nav><form><article><h1>Title</h1><p>one<span hidden>no</span></p>"
        "<div class=ad><p>advert</p></div><p style='display: none'>no</p>"
        "<ul><li><a href=/>link</a></ul><p>two</p></article></form><footer>imprint</footer>"
    )
    assert extract_cohort_texts([unclosed * depth + page]) == ["Title\none\ntwo"]


@pytest.mark.parametrize("unclosed", ["<font>", "<div>"])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_nested_in_many_unclosed_elements(unclosed, layout):
    pages, articles = site(layout, 12)
    assert extract_cohort_texts([unclosed * 300 + page for page in pages]) == articles


def test_sparse_tree_matching_equals_dense_dynamic_programming():
    rng = Random(0)

    def random_html(depth: int) -> str:
        class_names = rng.choices("abc", k=rng.randrange(6) if depth else 0)
        return "".join(
            f"<div class={name}>{random_html(depth - 1)}</div>" for name in class_names
        )

    def dense_score(left, right) -> int:
        if left.label != right.label:
            return 0
        row = [0] * (len(right.children) + 1)
        for left_child in left.children:
            prev_row = row.copy()
            for j, right_child in enumerate(right.children, 1):
                row[j] = max(
                    prev_row[j],
                    row[j - 1],
                    prev_row[j - 1] + dense_score(left_child, right_child),
                )
        return 1 + row[-1]

    for _ in range(200):
        first, second = (Part.of([parse_html(random_html(3))]) for _ in range(2))
        assert match_trees(induce_wrapper([first]), second)[0] == dense_score(
            first, second
        )


def test_splits_large_host_and_handles_edge_case_rows(spark, without_broadcasts):
    pages, articles = site("flat", 90)
    rows = [
        (n, f"https://A.example:{n}/{n}", *pair)
        for n, pair in enumerate(zip(pages, articles))
    ]
    rows += [
        (100, "http://b.example/", None, ""),
        (101, None, "", ""),
        (102, "::", "<p>é" * 30_000, "\n".join("é" * 30_000)),
        *[(None, "http://c.example/", "<p>😀 again", "😀 again")] * 70,
    ]
    pages_df = with_clashing_columns(
        make_df(spark, PAGE_SCHEMA, (row[:3] for row in rows))
    )
    result_df = extract_main_text(pages_df, cohort_pages=30)
    expected = sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert values(result_df, *result_df.columns) == expected
    assert extract_main_text(make_df(spark, PAGE_SCHEMA, [])).isEmpty()
