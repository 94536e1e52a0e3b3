"""Tests for main text extraction on synthetic sites with known article text."""

import html
import random
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapweave.llm.alignment import longest_common_subsequence
from tapweave.llm.html_extraction import extract_main_text, extract_main_lines
from tapweave.llm.html_lines import parse_page
from tapweave.llm.queries import page_texts
from tests.comparison import assert_rows_equal, sample_dir
from tests.llm.corpus import generate_text, read_sample_rows, with_clashing_columns

# Only the last layout has semantic markup that distinguishes boilerplate from the article.
LAYOUTS = [
    "<body><p>{fixed}</p><h1>{title}</h1>{paragraphs}<p>{fixed} end</p></body>",
    "<div class=a><p>{fixed}</div><div class=b><h2>{title}</h2>{paragraphs}"
    "<div class=c>{fixed} again</div></div><div class=d>{changing}</div>",
    "<table><tr><td>{fixed}<td><h1>{title}</h1>{paragraphs}<tr><td>{fixed} end</table>",
    "<div id=x><p>{fixed}</p><h1>{title}</h1>{paragraphs}<p>{fixed} end</p></div>",
    "<div class=t><h1>{title}</h1></div><div class=u>{paragraphs}</div>"
    "<div class=v><div><p>{changing}</div><div><p>{changing} too</div></div><div>{fixed}</div>",
    "<head><title>{title}</title></head><header>{fixed}</header><div class='with-sidebar'><main>"
    "<article><header><h1>{title}</h1>{changing}</header>{paragraphs}<div class=adSlot>{changing}"
    "</div></article><section id=comments><article><p>{changing}</article></section></main></div>",
]


def pages(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return with_clashing_columns(df.repartition(3))


def test_removes_boilerplate_when_templates_vary_within_a_host(spark):
    rng, rows, expected = random.Random(1), [], []
    for section, layout in enumerate(LAYOUTS * 2):
        boilerplate = generate_text(rng, 80)
        common_phrase = generate_text(rng, 8)
        for _ in range(30):
            title, *texts = (generate_text(rng, size) for size in (4, 20, 15, 25))
            texts[1] = rng.choice([texts[1], common_phrase])
            markup = layout.format(
                fixed=boilerplate,
                changing=generate_text(rng, 12),
                title=title,
                paragraphs="".join(f"<p>{text}</p>" for text in texts),
            )
            host = rng.choice(["http://Site.example", "https://user@site.example:443"])
            rows.append((len(rows), f"{host}/{section}/{rng.random()}?page=2", markup))
            expected.append((*rows[-1][:2], "\n".join([title, *texts])))
    assert_rows_equal(extract_main_text(pages(spark, rows)), expected)


def test_extracts_articles_from_sample_data(spark):
    expected = []
    for row in read_sample_rows("sf0.1", "pages"):
        article = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows_equal(page_texts(spark, sample_dir("sf0.1")), expected)


def test_preserves_text_of_edge_case_and_duplicate_rows(spark):
    long_lines = [f"line {n}" for n in range(30_000)]
    cases = [
        (1, "http://a.example/x", None, ""),
        (2, "http://a.example/y", "", ""),
        *[(3, "http://a.example/z", "<p>twice</p>", "twice")] * 2,
        (4, "http://a.example/z#top", "<p>twice</p>", "twice"),
        (None, None, "<p>no</p><p>host</p>", "no\nhost"),
        (5, None, "<p>no</p><p>address</p>", "no\naddress"),
        (6, "::", "plain", "plain"),
        (7, "http://b.example/", "<p>".join(["", *long_lines]), "\n".join(long_lines)),
        (8, "http://c.example/", "<div>" * 30_000 + "deep", "deep"),
    ]
    actual = extract_main_text(pages(spark, [case[:3] for case in cases]))
    assert_rows_equal(actual, [(page_id, url, text) for page_id, url, _, text in cases])


def test_preserves_text_when_both_neighbors_are_near_duplicates():
    previous_page, page, next_page = (
        parse_page(f"<article><h1>News</h1><p>{first}<p>{second}</article>")
        for first, second in [("one", "old"), ("one", "two"), ("new", "two")]
    )
    assert extract_main_lines(page, [previous_page, next_page]) == [
        "News",
        "one",
        "two",
    ]


def test_recrawled_article_is_not_treated_as_boilerplate():
    def make_page(headline: str, text: str, ad_text: str):
        return parse_page(
            f"<title>{headline} | Site</title><div class=a>Welcome to the site</div>"
            f"<div class=b><h1>{headline}</h1><p>{text}<p>All rights reserved</div>"
            f"<div class=c><p>{ad_text}</div>"
        )

    text = generate_text(random.Random(1), 30)
    page = make_page("Story", text, "Buy tea")
    recrawl = make_page("Story", text, "Buy hats")
    assert extract_main_lines(
        page, [recrawl, make_page("Other", "Else", "Buy ink")]
    ) == ["Story", text]
    assert extract_main_lines(page, [recrawl]) == ["Story", text, "All rights reserved"]


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(pages(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("markup", "lines"),
    [
        ("<p>a &amp;\n\t b&#233;&nbsp;<b>c</b>d<br>e", ["a & bé cd", "e"]),
        (
            "<script>x='</p>'</script><!-- no --><style>p{}</style><p>a<script></script>b",
            ["ab"],
        ),
        ("<p>a<span hidden>b<span>c</span>d</span>e<button>f</button>", ["ae"]),
        ("<p>x = 1 <span class='token comment'># one</span>", ["x = 1 # one"]),
        (
            "<div>one line<br>and more</div><div class=x>buy</div>",
            ["one line", "and more"],
        ),
        ("<div><a>home</a></div><p>a<p><a>b</a><p>c<p><a>more</a>", ["a", "b", "c"]),
        (
            "<article class=has-comments><p>the text</article><nav>menu</nav>",
            ["the text"],
        ),
        ("<![oops]><p>1 < 2</div></p>", ["1 < 2"]),
        (
            "<form><h1>All</h1><p>in one form</p><nav>menu</nav></form>",
            ["All", "in one form"],
        ),
        (
            "<div><section><p>1</section><section><h2>2</h2><p>3</section></div>",
            ["1", "2", "3"],
        ),
        (
            "<div><p>Intro</p><ul><li>a long item<li>b</ul></div>",
            ["Intro", "a long item", "b"],
        ),
    ],
)
def test_parses_markup_like_a_browser(markup, lines):
    assert extract_main_lines(parse_page(markup), []) == lines


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*"<>/&;#![]- ", *"p h1 a header svg li article x".split()])
    )
)
def test_malformed_markup_does_not_raise(parts):
    tags = "".join(f"<{part}>x" for part in parts)
    for markup in ("".join(parts), tags, tags.replace("<p", "</p")):
        extract_main_lines(parse_page(markup), [parse_page(tags[::2])])


@settings(deadline=None, database=None)
@given(st.text("abcd", max_size=25), st.text("abce", max_size=25))
def test_common_subsequence_has_maximum_length(left, right):
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not a or not b:
            return 0
        diagonal = lcs_length(a[1:], b[1:]) + (a[0] == b[0])
        return max(diagonal, lcs_length(a[1:], b), lcs_length(a, b[1:]))

    indices = longest_common_subsequence(left, right)
    subsequence = "".join(left[index] for index in sorted(set(indices)))
    assert len(subsequence) == lcs_length(left, right) == lcs_length(subsequence, right)
