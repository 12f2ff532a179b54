"""Test the region search against brute force, and main text extraction across layouts. The pages are synthetic."""

import html
import random
import re
from itertools import combinations

import pytest

from munipanel.llm import main_text as extraction
from munipanel.llm.markup import parse_page
from tests.llm.corpus import read_sample_rows, text
from tests.support import assert_rows, sample_dir, table

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">{text(n, 2)}</a>' for n in range(8)) + "</ul>"
)
BLOCKS = [
    "A headline",
    text(1, 60),
    "Short.",
    f"{text(2, 20)} a link & more",
    "one",
    "two",
    text(3, 40),
    "End.",
]
START = f"<h1>{BLOCKS[0]}</h1><p>{BLOCKS[1]}<p>Short."
END = (
    f"<p>{text(2, 20)} <a href='>'>a\n l<b>in</b>k</a> &amp;<br>more</p>"
    f"<ul><li>one<li>two</ul><p>{BLOCKS[6]}</p><p>End.</p>"
)
POSTS = "".join(
    f"<div class=y1><div>{text(n, 2)}</div><p>{text(-n, 80)}</p></div>"
    for n in range(20, 23)
)
TEASERS = "".join(
    f"<article><h2><a href=/{n}>{text(n, 4)}</a></h2><p>{text(-n, 90)}</article>"
    for n in range(30, 33)
)
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{START}<aside>{text(4, 30)}</aside>{END}"
    f"<footer>Share</footer></article><section id=comments><article>{text(5, 400)}</article></section></main>",
    "named": f'<div class="page has-sidebar"><div class=cookieNotice>{text(6, 40)}</div><div class="post-body">'
    f'{START}<div class="ad-slot">{text(7, 12)}</div>{END}</div><div class=sidebar>{text(8, 300)}</div></div>',
    "opaque": f"<div class=x1>{MENU}</div><div class=x2>{text(9, 4)}</div><div><div class=x3>{START}"
    f"<div><a href=/buy>{text(12, 5)}</a></div>{END}</div></div>"
    f"<div class=x4>{MENU}</div><div class=x5>{text(10, 6)}</div>",
    "table": f"<TABLE><TR><TD>{MENU}<TD>{START}<script>x='</p>'</script><!-- <p>no -->{END}<TD>{MENU}</TABLE>",
    "wrapped in a form": f"<form><nav>Home</nav>{START}<p hidden>{text(11, 9)}</p>{END}<button>Send</button></form>",
    "titled comments": f"<div>{MENU}</div><div><div>{START}{END}</div><div><h3>3 Kommentare</h3>"
    f"<p>{text(13, 90)}<p>{text(14, 200)}</div></div>",
    "titled comments without a box": f"<article>{START}{END}<h2>Comments (2)</h2><h3>Ann</h3><p>{text(13, 90)}"
    f"<p>{text(14, 200)}</article>",
    "unnamed comments": f"<div>{MENU}</div><main><div class=x1>{START}{END}</div><div class=x2>{POSTS}</div></main>",
    "unnamed comments in the article": f"<article><div>{START}{END}</div><div class=x2>{POSTS}</div></article>",
    "unnamed notices": f"<div class=x1><p>{text(15, 40)}</p><button>OK</button></div><div class=x2>{START}"
    f"<div class=x3><p>{text(16, 25)}</p><form><input></form></div>{END}</div>"
    f"<div class=x4><p>{text(17, 30)}</p><p>&copy; 2024 Site</p></div>",
    "unnamed sidebar": f"<div class=x1>{START}{END}</div><div class=x2><h3>{text(18, 2)}</h3><p>{text(19, 45)}</p>"
    f"{MENU}</div>",
    "short names": f"<div id=top-bar>{text(6, 30)}</div><div>{START}{END}</div><div class=side>{text(8, 300)}</div>"
    f"<div id=foot>{text(9, 40)}</div>",
    "teasers": f"<main><article>{START}{END}</article>{TEASERS}</main>",
    "teasers in boxes": f"<div>{START}{END}</div>{TEASERS.replace('article', 'div')}",
    "site name as headline": f"<h1><a href=/>Site</a></h1><article>{START.replace('h1', 'h2')}{END}</article>",
    "misleading names": f'<div class=content-sidebar-wrap><article class="post comments-open">{START}{END}</article>'
    f"</div><aside>{text(8, 900)}</aside>",
    "sections": f"<div>{MENU}</div><div><div class=x1>{START}</div><div class=x1>{END}</div></div>",
}


@pytest.fixture(scope="module")
def weights(spark):
    pages_df = spark.read.parquet(f"{sample_dir('sf0.01')}/pages.parquet")
    return extraction.learn_weights(extraction.sample_declared_articles(pages_df))


def test_best_region_matches_brute_force_maximum():
    def score_region(steps, start, stop):
        return sum(map(sum, steps[start:stop])) - steps[start][0] if start < stop else 0

    rng = random.Random(0)
    for _ in range(300):
        steps = [
            (-rng.randrange(6), rng.randint(-3, 6)) for _ in range(rng.randrange(9))
        ]
        region = extraction.find_best_region(steps)
        scores = [
            score_region(steps, *bounds)
            for bounds in combinations(range(len(steps) + 1), 2)
        ]
        assert score_region(steps, region.start, region.stop) == max([0, *scores])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    assert all(
        (weight > 0) == kind.endswith("word") for (_, kind), weight in weights.items()
    )
    for model_weights in (weights, extraction.PRIOR_WEIGHTS):
        assert (
            extraction.extract_page_text(LAYOUTS[layout], model_weights).split("\n\n")
            == BLOCKS
        )


@pytest.mark.parametrize(
    "part",
    [
        f"<h2>Comments on the new law</h2><p>{text(40, 30)}",
        "".join(
            f"<section><h2>{text(n, 2)}</h2><p>{text(-n, 30)}</p></section>"
            for n in range(41, 44)
        ),
        "".join(
            f"<div><div>{text(n, 3)}?</div><p>{text(-n, 30)}</p></div>"
            for n in range(44, 47)
        ),
        f"<div><pre>{text(47, 30)}</pre><button></button></div>",
        f"<div><p>{text(48, 30)}</p></div><div class=side-by-side>{text(49, 30)}</div>",
    ],
    ids=["title", "sections", "interview", "listing", "columns"],
)
def test_keeps_article_content_that_resembles_boilerplate(part):
    page = f"<article><div>{START}</div><div>{part}</div></article>"
    assert extraction.extract_page_text(page).split("\n\n") == [
        block.text for block in parse_page(page).blocks
    ]


@pytest.mark.parametrize("second_class", ["article-body", "x1"])
def test_keeps_text_adjacent_to_declared_article(weights, second_class):
    paragraphs = [text(60, 600), text(61, 400)]
    body = f"<div class=article-body><p>{paragraphs[0]}</p></div><div class={second_class}><p>{paragraphs[1]}</p></div>"
    page = f"<nav>{MENU}</nav><h1>A headline</h1><div class=content>{body}</div><footer>{text(62, 30)}</footer>"
    for model_weights in (weights, extraction.PRIOR_WEIGHTS):
        assert extraction.extract_page_text(page, model_weights).split("\n\n") == [
            "A headline",
            *paragraphs,
        ]


def test_boilerplate_section_ends_at_next_heading_of_same_level():
    page = f"<article>{START}<h2>Advertisement</h2><p>{text(50, 20)}<h2>Part two</h2>{END}</article>"
    assert extraction.extract_page_text(page).split("\n\n") == [
        *BLOCKS[:3],
        "Part two",
        *BLOCKS[3:],
    ]


def test_learned_weights_handle_layout_where_priors_fail(spark):
    def make_labelled_page(seed):
        lines = [text(10 * seed + n, 3) for n in range(6)]
        divs = "".join(f"<div>{line}</div>" for line in lines)
        return f"{MENU}{divs}<table><tr><td>{text(-seed, 4)}</table>", "\n\n".join(
            lines
        )

    labelled_df = table(
        spark,
        "html string, text string",
        [*map(make_labelled_page, range(1, 60)), (None, None), (None, "x")],
    )
    markup, expected = make_labelled_page(99)
    assert extraction.extract_page_text(markup) != expected
    assert (
        extraction.extract_page_text(markup, extraction.learn_weights(labelled_df))
        == expected
    )


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<div>", "</p>", "<!--", '<b x="', "<script>", "<", "&#9", "<nav><h1>x"],
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert len(extraction.extract_page_text(piece * 50_000)) <= 3 * 50_000


@pytest.mark.parametrize(
    "piece", ["<div><h2>Comments</h2>", "<div><div>Ann</div><p>Yes.</p></div>"]
)
def test_detects_repeated_boilerplate_in_linear_time(piece):
    assert (
        extraction.extract_page_text(f"<div>{START}{END}</div>{piece * 30_000}").split(
            "\n\n"
        )
        == BLOCKS
    )


def test_parses_html_entities_and_line_breaks():
    page = parse_page(
        f"<title>a &lt; b</title>1 < 2&nbsp;&#x1F600;&am<br> <br>&#{'9' * 5000};"
    )
    assert (page.title, [block.text for block in page.blocks]) == (
        "a < b",
        ["1 < 2 😀&am", "\ufffd"],
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    paragraphs = [text(n, 50) for n in range(2000)]
    rows = [
        (1, None, ""),
        (1, "", ""),
        (None, "plain", "plain"),
        (2, f"<nav>{MENU}</nav>", ""),
    ] * 2
    rows.append((3, "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)))
    pages_df = table(
        spark,
        "page_id long, html string, text string",
        [(*row[:2], "clash") for row in rows],
    )
    for input_df, expected in ((pages_df, rows), (pages_df.limit(0), [])):
        learned_weights = extraction.learn_weights(
            extraction.sample_declared_articles(input_df)
        )
        assert_rows(extraction.extract_main_text(input_df, learned_weights), expected)


def test_extracts_articles_from_sample_pages(spark):
    expected = []
    for page in read_sample_rows("pages"):
        parts = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        article = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], article, len(article)))
    assert_rows(extraction.extract_page_articles(spark, sample_dir("sf0.01")), expected)
