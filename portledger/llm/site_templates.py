"""Extract the main text of web pages by removing each site's template.

Every subtree of every page is hashed, the hashes are counted per host, and subtrees that recur across the
host's pages are removed. The counts also identify slots where a host rotates its ads or menus, so even a
variant seen only once is removed.

Frequency counts cannot detect boilerplate that varies between pages, such as reader comments, or the template of a
host with few pages. In those cases the page's markup is used where it is unambiguous. A class name that only suggests
boilerplate is trusted only if its subtree recurs or is mostly links.
"""

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from portledger.llm.page_outline import PROSE_TAGS, Block, Element, OutlineParser
from portledger.operators.joins import lookup_join
from portledger.workspace import materialize, with_staging

# A marked article without the page title must contain this share of the text, or it is treated as a teaser.
_MIN_ARTICLE_SHARE = 1 / 3
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for classifying a subtree as template.

    A subtree must appear on at least `min_pages` of its host's deduplicated pages. That is sufficient for a container
    outside the main text, such as one of several rotating ads. A paragraph must also appear on `min_share` of the
    pages, and anything inside a marked article on `min_share_in_article`, because articles quote each other.

    A slot is rotating if two or more of its variants recur and fill it on `min_share_in_slot` of the pages that have it.
    Outside a marked article, any content in such a slot is treated as a recurring container.
    """

    min_pages: int = 3
    min_share: float = 0.5
    min_share_in_article: float = 0.8
    min_share_in_slot: float = 0.25


def extract_main_text(
    pages: DataFrame,
    recurrence: TemplateThresholds = TemplateThresholds(),
    use_markup: bool = True,
) -> DataFrame:
    """Return `page_id`, `url`, the main `text` and the number of `template_blocks` removed for each row of `pages`.

    The text has one line per block, in page order, with character references decoded and whitespace collapsed.
    If `use_markup` is false, only frequency counts are used, which suits large sites with misleading tags and classes.

    Null or empty HTML yields empty text, and long pages are not truncated. A page whose URL is null or has no host
    has no template. IDs may be null or duplicated, other columns are ignored, and empty input yields empty output.
    """

    @arrow_udf("text string, template_blocks bigint")
    def extract_text(htmls: pa.Array, digests: pa.Array, shares: pa.Array) -> pa.Array:
        share_maps = (
            dict(zip(keys.as_py() or (), values.as_py() or ()))
            for keys, values in zip(digests, shares)
        )
        outlines = (OutlineParser(html.as_py()) for html in htmls)
        results = [
            _extract_page_text(page, page_shares, recurrence, use_markup)
            for page, page_shares in zip(outlines, share_maps)
        ]
        return pa.array(
            results, pa.struct({"text": pa.string(), "template_blocks": pa.int64()})
        )

    html = make_valid_utf8(coalesce("html", lit("")))
    keyed_pages = pages.select(
        xxhash64("page_id", "url", "html").alias("page"),
        "page_id",
        "url",
        html.alias("html"),
    )
    joined = keyed_pages.join(
        _find_recurring_subtrees(keyed_pages, recurrence).hint("shuffle_hash"),
        "page",
        "left",
    )
    extracted = extract_text("html", "recurring.digest", "recurring.share").alias(
        "extracted"
    )
    return joined.select("page_id", "url", extracted).select(
        "page_id", "url", "extracted.*"
    )


@with_staging
def _find_recurring_subtrees(
    pages: DataFrame, recurrence: TemplateThresholds
) -> DataFrame:
    """Return, per `page`, the `digest` of each recurring subtree or rotating slot and its `share` of the host's pages."""
    pages_with_host = pages.withColumn(
        "host", regexp_extract(lower("url"), _HOST_PATTERN, 1)
    ).where(col("host") != "")
    summarized = pages_with_host.select(
        "page", xxhash64("host").alias("host"), _summarize_page("html").alias("summary")
    )
    summaries = materialize(summarized.select("page", "host", "summary.*"))

    representative = F.min(struct("digests", "boxes")).alias("first")
    unique_pages = materialize(
        summaries.groupBy("host", "content")
        .agg(representative)
        .select("host", "first.*")
    )
    digest_counts = (
        unique_pages.select("host", explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .count()
    )
    page_counts = unique_pages.groupBy("host").agg(count("*").alias("pages"))
    frequent = materialize(
        digest_counts.union(_find_rotating_slots(unique_pages, recurrence)).where(
            col("count") >= recurrence.min_pages
        )
    )
    recurring = lookup_join(frequent, page_counts, "host", "inner")
    templates = materialize(
        recurring.select("host", "digest", (col("count") / col("pages")).alias("share"))
    )

    subtrees = summaries.select(
        "page", "host", explode(concat("digests", "boxes.slot")).alias("digest")
    )
    matched = lookup_join(subtrees, templates, ["host", "digest"], "inner")
    return matched.groupBy("page").agg(
        collect_set(struct("digest", "share")).alias("recurring")
    )


def _find_rotating_slots(pages: DataFrame, recurrence: TemplateThresholds) -> DataFrame:
    """Return, per `host`, each rotating `slot` and the `count` of pages where it contains a recurring variant."""
    variants = (
        pages.select("host", inline("boxes"))
        .groupBy("host", "slot", "digest")
        .agg(count("*").alias("seen"))
    )
    recurring_count = when(col("seen") > 1, col("seen"))
    is_rotating = (count(recurring_count) > 1) & (
        F.sum(recurring_count) >= recurrence.min_share_in_slot * F.sum("seen")
    )
    slots = variants.groupBy("host", "slot").agg(
        F.sum(recurring_count).alias("count"), is_rotating.alias("rotates")
    )
    return slots.where("rotates").drop("rotates")


def _summarize_page(html: str) -> Column:
    """Return a page's content hash for deduplication, its subtree digests and its (slot, digest) pairs."""

    def summarize_outline(
        page: OutlineParser,
    ) -> tuple[int, list[int], list[tuple[int, int]]]:
        content = "\n".join(block.text for block in _find_marked_content(page, {})[0])
        digests = sorted({element.digest for element in page.elements} - {None})
        return (
            xxh3_64_intdigest(content.encode()) >> 1,
            digests,
            [
                (container.slot, container.digest)
                for container in _find_slot_containers(page)
            ],
        )

    @arrow_udf(
        "content bigint, digests array<bigint>, boxes array<struct<slot: bigint, digest: bigint>>"
    )
    def summarize_pages(htmls: pa.Array) -> pa.Array:
        boxes_type = pa.list_(pa.struct({"slot": pa.int64(), "digest": pa.int64()}))
        summary_type = pa.struct(
            {
                "content": pa.int64(),
                "digests": pa.list_(pa.int64()),
                "boxes": boxes_type,
            }
        )
        return pa.array(
            [summarize_outline(OutlineParser(page.as_py())) for page in htmls],
            summary_type,
        )

    return summarize_pages(html)


def _find_slot_containers(page: OutlineParser) -> list[Element]:
    """Return the containers that have a unique slot on the page and do not contain the title."""
    containers = [
        element
        for element in page.elements
        if element.digest is not None and element.tag not in PROSE_TAGS
    ]
    slot_counts = Counter(container.slot for container in containers)
    title_ancestors = _collect_with_ancestors(page, lambda element: element.tag == "h1")
    return [
        container
        for container in containers
        if slot_counts[container.slot] == 1 and container not in title_ancestors
    ]


def _extract_page_text(
    page: OutlineParser,
    shares: Mapping[int, float],
    recurrence: TemplateThresholds,
    use_markup: bool,
) -> tuple[str, int]:
    visible_blocks = [block for block in page.blocks if block.element.tag != "title"]
    blocks, article = (
        _find_marked_content(page, shares) if use_markup else (visible_blocks, set())
    )
    rotating_shares = {
        container.digest: 0.0
        for container in _find_slot_containers(page)
        if container.slot in shares and container not in article
    }
    template = _find_template_elements(
        page, blocks, article, {**rotating_shares, **shares}, recurrence
    )
    blocks = [block for block in blocks if block.element not in template]
    if use_markup and not article:
        blocks = _infer_article_blocks(page, blocks)
    return "\n".join(block.text for block in blocks), sum(
        block.element in template for block in page.blocks
    )


def _find_template_elements(
    page: OutlineParser,
    blocks: list[Block],
    article: set[Element],
    shares: Mapping[int, float],
    recurrence: TemplateThresholds,
) -> set[Element]:
    """Return the elements to remove by frequency. `shares` maps each recurring digest to its share of the host's pages."""

    def is_template(element: Element) -> bool:
        threshold = (
            recurrence.min_share_in_article
            if element in article
            else recurrence.min_share
        )
        return shares.get(element.digest, -1) >= threshold

    template = _collect_subtrees(page, is_template)
    char_counts = _count_chars_by_element(
        page, [block for block in blocks if block.element not in template]
    )
    # A recurring subtree that contains most of the remaining text is an article the host has republished.
    republished = _collect_subtrees(
        page,
        lambda element: element.digest in shares
        and 2 * char_counts[element] > char_counts[None],
    )

    def is_recurring_container(element: Element) -> bool:
        is_peripheral = (
            element.suspect or element.tag not in PROSE_TAGS and element not in article
        )
        return element.digest in shares and is_peripheral and element not in republished

    return template | _collect_subtrees(page, is_recurring_container)


def _infer_article_blocks(page: OutlineParser, blocks: list[Block]) -> list[Block]:
    """Infer an unmarked article as the smallest element that contains the title and most of the other text."""
    titles = {block.element for block in blocks if block.element.tag == "h1"}
    char_counts = _count_chars_by_element(
        page, [block for block in blocks if block.element not in titles]
    )
    candidates = [
        element
        for element in _collect_with_ancestors(page, titles.__contains__)
        if 2 * char_counts[element] > char_counts[None]
    ]
    article_root = min(
        filter(None, candidates), key=char_counts.get, default=page.elements[0]
    )
    article = _collect_subtrees(page, lambda element: element is article_root)
    return [
        block for block in blocks if block.element in article or block.element in titles
    ]


def _find_marked_content(
    page: OutlineParser, shares: Mapping[int, float]
) -> tuple[list[Block], set[Element]]:
    """Return the candidate main-text blocks according to the markup, and the elements of the marked article, if any."""
    title_ancestors = _collect_with_ancestors(page, lambda element: element.tag == "h1")
    boilerplate = _find_boilerplate(page, title_ancestors)
    landmarks = [
        element
        for element in page.elements
        if element.landmark and element not in boilerplate
    ]
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    recurring = _collect_subtrees(page, lambda element: element.digest in shares)
    for roots in (
        {
            element
            for element in landmarks
            if element.landmark == "article" and element in title_ancestors
        },
        {element for element in landmarks if element.landmark == "main"},
        set(landmarks),
    ):
        article = _collect_subtrees(page, roots.__contains__)
        article_blocks = [block for block in blocks if block.element in article]
        other_blocks = [
            block
            for block in blocks
            if block.element not in article and block.element not in recurring
        ]
        if article_blocks and _is_plausible_article(
            article_blocks, [block for block in other_blocks if not block.is_link]
        ):
            return article_blocks, article
    return [block for block in blocks if not block.is_link], set()


def _find_boilerplate(
    page: OutlineParser, title_ancestors: set[Element]
) -> set[Element]:
    char_counts = _count_chars_by_element(page, page.blocks)
    link_char_counts = _count_chars_by_element(
        page, [b for b in page.blocks if b.is_link]
    )
    landmark_elements = _collect_subtrees(
        page, lambda element: element.landmark is not None
    )

    def is_protected(element: Element) -> bool:
        """Check whether the element wraps the article and must be kept, even if it is a form or has a sidebar class."""
        has_most_text = 2 * char_counts[element] > char_counts[None]
        return (
            element.landmark == "main"
            or element in title_ancestors
            and (element in landmark_elements or has_most_text)
        )

    def is_marked_boilerplate(element: Element) -> bool:
        return (
            element.furniture
            or element.suspect
            and 2 * link_char_counts[element] > char_counts[element]
        )

    protected = _collect_with_ancestors(page, is_protected)
    return _collect_subtrees(
        page,
        lambda element: is_marked_boilerplate(element) and element not in protected,
    )


def _is_plausible_article(
    article_blocks: list[Block], other_blocks: list[Block]
) -> bool:
    """Check whether only the marked article has a title, or it contains enough of the page's non-recurring text."""
    article_has_title, other_has_title = (
        any(block.element.tag == "h1" for block in blocks)
        for blocks in (article_blocks, other_blocks)
    )
    article_chars, other_chars = (
        sum(len(block.text) for block in blocks)
        for blocks in (article_blocks, other_blocks)
    )
    return (
        article_has_title
        and not other_has_title
        or article_chars >= _MIN_ARTICLE_SHARE * (article_chars + other_chars)
    )


def _count_chars_by_element(page: OutlineParser, blocks: list[Block]) -> Counter:
    """Count the characters of `blocks` within each element's subtree. The page total is stored under `None`."""
    char_counts = Counter()
    for block in blocks:
        char_counts[block.element] += len(block.text)
    for element in reversed(page.elements):
        if element in char_counts:
            char_counts[element.parent] += char_counts[element]
    return char_counts


def _collect_subtrees(
    page: OutlineParser, is_root: Callable[[Element], bool]
) -> set[Element]:
    collected = set()
    for element in page.elements:
        if element.parent in collected or is_root(element):
            collected.add(element)
    return collected


def _collect_with_ancestors(
    page: OutlineParser, predicate: Callable[[Element], bool]
) -> set[Element]:
    collected = set()
    for element in reversed(page.elements):
        if element in collected or predicate(element):
            collected.update((element, element.parent))
    return collected
