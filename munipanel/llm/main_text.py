"""Extract the main text of web pages using maximum subsequence segmentation.

The method follows Pasternack and Roth, "Extracting article text from the web with maximum subsequence
segmentation" (2009). A page is a sequence of words (positive weights) and tags (negative weights). Weights are
learned from labelled pages for each token kind and zone: inside the article that the markup declares, in the
boilerplate and teasers outside it, or undeclared. Other text outside a declared article also counts as undeclared,
so it can outweigh the tags separating it from the article. A single linear scan finds the highest-scoring region.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, length, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from munipanel.llm.layout import Layout
from munipanel.llm.markup import Block, Page, parse_page
from munipanel.llm.tables import read_table, sanitize_text
from munipanel.llm.tasks import make_text_udf

Token = tuple[str, str]
Weights = Mapping[Token, float]

INSIDE = "inside"
OUTSIDE = "outside"
UNDECLARED = "undeclared"
MAX_LABELLED_PAGES = 2000
PRIOR_TOKENS = 20
# Words in a block are not independent evidence, so word weights have a lower cap than tag weights.
LEAST_WEIGHT = 0.01
GREATEST_WORD_WEIGHT = 1.0
GREATEST_TAG_WEIGHT = 8.0
BLOCK_SEPARATOR = "\n\n"

# Token kind for each block tag. Unlisted tags are containers.
TAG_KINDS = {
    tag: kind
    for kind, tags in {
        "paragraph": "p pre blockquote",
        "heading": "h1 h2 h3 h4 h5 h6",
        "list": "ul ol li dl dt dd",
        "table": "table caption thead tbody tfoot tr th td",
        "figure": "figure figcaption picture source hr",
    }.items()
    for tag in tags.split()
}
# Prior weight of each token kind on a page with no declared article.
PRIORS = {
    "word": 1.0,
    "link word": 0.1,
    "furniture word": LEAST_WEIGHT,
    "inline": -0.1,
    "link inline": -1.0,
    "paragraph": -0.2,
    "heading": -0.2,
    "list": -0.5,
    "table": -1.0,
    "figure": -0.5,
    "container": -3.0,
    "furniture tag": -3.0,
}
PRIOR_WEIGHTS = {
    (zone, kind): weight
    for kind, prior in PRIORS.items()
    for zone, weight in (
        (UNDECLARED, prior),
        (INSIDE, GREATEST_WORD_WEIGHT if prior > 0 else -LEAST_WEIGHT),
        (OUTSIDE, LEAST_WEIGHT if prior > 0 else -GREATEST_TAG_WEIGHT),
    )
}

_TOKEN_COUNTS_TYPE = pa.list_(
    pa.struct(
        {
            "zone": pa.string(),
            "kind": pa.string(),
            "is_content": pa.bool_(),
            "n": pa.int64(),
        }
    )
)


def find_best_region(scores: Iterable[tuple[float, float]]) -> range:
    """Return the first block range with the maximum positive sum, using Kadane's algorithm.

    Each item pairs the score of the tags before a block, counted only within a range, with the block's own score.
    """
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, (tag_score, block_score) in enumerate(scores):
        running_sum += tag_score
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += block_score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def extract_page_text(html: str, weights: Weights = PRIOR_WEIGHTS) -> str:
    """Return the text of a page's highest-scoring region, excluding boilerplate blocks."""
    page = parse_page(html)
    layout = Layout(page)
    region = find_best_region(
        (
            sum(map(weights.get, leading_tags)),
            sum([weights[token] * n for token, n in block_counts]),
        )
        for leading_tags, block_counts in _iter_block_tokens(
            page, layout, layout.article
        )
    )
    return _join_content_blocks(page, layout, region)


def sample_declared_articles(
    pages: DataFrame, max_pages: int = MAX_LABELLED_PAGES
) -> DataFrame:
    """Sample pages and label them (`html`, `text`) with their declared article, as a substitute for manual labels.

    The sample contains at most `max_pages` distinct pages, selected by hash.
    """
    html_hash = xxhash64("html")
    candidates = pages.select(sanitize_text("html").alias("html")).where(
        pmod(html_hash, lit(max(pages.count(), 1))) < max_pages
    )
    sample = candidates.distinct().orderBy(html_hash).limit(max_pages)
    article_udf = make_text_udf(
        pages.sparkSession, _extract_declared_articles, "string"
    )
    return sample.withColumn("text", article_udf("html"))


def learn_weights(labelled_pages: DataFrame) -> Weights:
    """Learn token weights from pages (`html`) and their main `text`, whose blocks are separated by blank lines.

    A weight is the log ratio of the token's frequency in content to that in non-content, shrunk towards its prior
    for rare tokens, and clipped to be positive for words and negative for tags. Every page is also counted as if it
    had no declared article. Pages with null text are skipped; if no labelled pages remain, the priors are returned.
    """
    count_udf = make_text_udf(
        labelled_pages.sparkSession,
        _count_batch_tokens,
        from_arrow_type(_TOKEN_COUNTS_TYPE).simpleString(),
    )
    token_counts = labelled_pages.select(
        count_udf(sanitize_text("html"), "text").alias("tally")
    ).select(inline("tally"))
    content_counts = Counter()
    other_counts = Counter()
    for zone, kind, is_content, n in (
        token_counts.groupBy("zone", "kind", "is_content").sum("n").collect()
    ):
        (content_counts if is_content else other_counts)[zone, kind] = n
    odds = (content_counts.total() + 1) / (other_counts.total() + 1)
    weights = {}
    for token, prior in PRIOR_WEIGHTS.items():
        ratio = (content_counts[token] + odds) / (other_counts[token] + 1) / odds
        n_observed = content_counts[token] + other_counts[token]
        estimate = (n_observed * math.log(ratio) + PRIOR_TOKENS * prior) / (
            n_observed + PRIOR_TOKENS
        )
        low, high = (
            (LEAST_WEIGHT, GREATEST_WORD_WEIGHT)
            if prior > 0
            else (-GREATEST_TAG_WEIGHT, -LEAST_WEIGHT)
        )
        weights[token] = min(max(estimate, low), high)
    return weights


def extract_main_text(pages: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Add or replace the `text` column with the main text extracted from each row's full `html`.

    Blocks are separated by a blank line. The text is empty for null, empty and boilerplate-only pages.
    Extraction depends only on the markup, so rows with null or duplicate ids pass through.
    """
    extract_udf = make_text_udf(
        pages.sparkSession,
        partial(_extract_text_batch, weights=dict(weights)),
        "string",
    )
    return pages.withColumn("text", extract_udf(sanitize_text("html")))


def extract_page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from every page, using weights learned from pages with a declared article."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, learn_weights(sample_declared_articles(pages)))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def _iter_block_tokens(
    page: Page, layout: Layout, article: range | None
) -> Iterator[tuple[list[Token], list[tuple[Token, int]]]]:
    """Yield each block's leading tag tokens and its own (token, count) pairs."""
    boilerplate = layout.furniture
    prev_zone = UNDECLARED if article is None else OUTSIDE
    for index, (block, is_boilerplate) in enumerate(zip(page.blocks, boilerplate)):
        non_article_zone = (
            OUTSIDE if is_boilerplate or layout.teasers[index] else UNDECLARED
        )
        zone = (
            UNDECLARED
            if article is None
            else INSIDE if index in article else non_article_zone
        )
        tag_zone = (
            zone
            if zone == prev_zone
            else OUTSIDE if OUTSIDE in (zone, prev_zone) else UNDECLARED
        )
        kinds = [TAG_KINDS.get(tag, "container") for tag in block.tags_before]
        if is_boilerplate or (index and boilerplate[index - 1]):
            # List and table tags used for menus carry no signal about those used in articles.
            kinds = ["container"] * kinds.count("container") + [
                "furniture tag"
            ] * is_boilerplate
        yield [(tag_zone, kind) for kind in kinds], [
            ((zone, kind), n) for kind, n in _count_block_tokens(block, is_boilerplate)
        ]
        prev_zone = zone


def _count_block_tokens(block: Block, is_boilerplate: bool) -> list[tuple[str, int]]:
    if is_boilerplate:
        return [("furniture word", block.n_words)]
    if 2 * block.n_link_words > block.n_words:
        return [("link word", block.n_words), ("link inline", block.n_inline_tags)]
    return [("word", block.n_words), ("inline", block.n_inline_tags)]


def _join_content_blocks(page: Page, layout: Layout, region: range) -> str:
    return BLOCK_SEPARATOR.join(
        [page.blocks[index].text for index in region if not layout.furniture[index]]
    )


def _extract_text_batch(pages: pa.Array, weights: Weights) -> pa.Array:
    return pa.array(
        [extract_page_text(html, weights) for html in pages.to_pylist()], pa.string()
    )


def _extract_declared_articles(pages: pa.Array) -> pa.Array:
    page_layouts = ((page, Layout(page)) for page in map(parse_page, pages.to_pylist()))
    articles = [
        layout.article and _join_content_blocks(page, layout, layout.article)
        for page, layout in page_layouts
    ]
    return pa.array(articles, pa.string())


def _count_batch_tokens(pages: pa.Array, texts: pa.Array) -> pa.Array:
    page_counts = map(_count_page_tokens, pages.to_pylist(), texts.to_pylist())
    return pa.array(
        [
            [(*token, is_content, n) for (token, is_content), n in counts.items()]
            for counts in page_counts
        ],
        _TOKEN_COUNTS_TYPE,
    )


def _count_page_tokens(html: str, text: str | None) -> Counter:
    """Count each token's occurrences inside and outside the labelled region of a page."""
    counts = Counter()
    if text is None:
        return counts
    page = parse_page(html)
    labelled_blocks = set(text.split(BLOCK_SEPARATOR))
    layout = Layout(page)
    matched_indices = [
        index
        for index, block in enumerate(page.blocks)
        if block.text in labelled_blocks and not layout.furniture[index]
    ]
    region = (
        range(matched_indices[0], matched_indices[-1] + 1)
        if matched_indices
        else range(0)
    )
    for article in {layout.article, None}:
        pass_counts = Counter()
        for index, (leading_tags, block_counts) in enumerate(
            _iter_block_tokens(page, layout, article)
        ):
            for token in leading_tags:
                pass_counts[token, index in region and index - 1 in region] += 1
            for token, n in block_counts:
                pass_counts[token, index in region] += n
        # Take the union to avoid double-counting tokens that are undeclared in both passes.
        counts |= pass_counts
    return counts
