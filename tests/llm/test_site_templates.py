"""All pages in this module, including the malformed ones, are synthetic test data."""

import html
import random
import re
from collections import Counter

import pytest
from portledger.llm.site_templates import extract_main_text
from tests.llm.samples import make_paragraphs
from tests.support import collect_rows, table, sort_rows

SINGLE_PAGE_CASES = {
    "<h1>A &amp; B</h1><p>one\n  <b>two</b>,&nbsp;thr<i>ee<p>1 &lt; 2<br>next</p>": (
        "A & B\none two, three\n1 < 2\nnext"
    ),
    "<head><title>T</title><style>p{}</style></head><script>'<p>x</p>'</script><!-- c -->text": "text",
    "<header>Site</header><nav>Menu</nav><p>Body</p><aside>Side</aside><form>Mail</form><footer>F</footer>": "Body",
    '<p>Out</p><article><header><h1>Title</h1></header><p>In <span class="ad">buy</span>here</p></article>': (
        "Title\nIn here"
    ),
    '<main><p>Body</p><div id="readerComments"><article><p>First!</p></article></div></main>': "Body",
    '<form><div class="has-sidebar"><h1>Title</h1><p>Long body</p><div class="sidebar">Side</div></div></form>': (
        "Title\nLong body"
    ),
    "<div><a href=a>Home</a> | <a href=b>About</a></div><p hidden>no</p><p>See <a href=c>this</a>.</p>": "See this.",
    "<article><ul><li>one<li><a href=x>two</a></ul><table><tr><td>a<td>b<tr><td>c</table></div><p>cut <a hr": (
        "one\ntwo\na\nb\nc\ncut"
    ),
    "<div><div><h1>Title</h1></div><p>The body</p></div><div><p>Nice!</p></div>": "Title\nThe body",
    '<article><h1>Title</h1><div class="entry-content share-enabled"><p>Body</p></div></article>': "Title\nBody",
    '<main><section id="related-work">A</section><section id="Social_history">B</section><p id=Advertising>C</main>': (
        "A\nB\nC"
    ),
    '<article><p>It rose to <span class="share-price">41.50</span> today.</p></article>': "It rose to 41.50 today.",
    '<article><section><header><h2>Part</h2></header><table><tr class="header"><th>Year</table>': "Part\nYear",
    '<article><pre>x = 1 <span class="comment"># one</span></pre><section id=comments>First!</section>': "x = 1 # one",
    '<article><p>Body</p><div class="more-related-reading"><a href=a>Another story</a></div></article>': "Body",
    "<div><h1>Title</h1><p>The long body of the page</p></div><article><p>Teaser</p></article>": (
        "Title\nThe long body of the page"
    ),
    "<article><h1>Title</h1><p>Short</p></article><div>Many readers wrote many words below.</div>": "Title\nShort",
    "<div>" * 20_000 + "deep": "deep",
    "<nav>Only a menu</nav>": "",
    "": "",
    None: "",
}


def collect_main_text(spark, rows: list[tuple]) -> list[tuple]:
    pages = table(spark, "pages", rows).selectExpr(
        "*", "1 AS page", "2 AS host", "3 AS text", "4 AS recurring"
    )
    return sort_rows(collect_rows(extract_main_text(pages), "page_id", "text"))


def make_non_semantic_page(page_number: int, article: str) -> str:
    """Build a page with no semantic tags or class hints to identify its boilerplate."""
    body = "".join(f"<p>{line}</p>" for line in article.split("\n"))
    return f"""<div class="a{page_number}">Welcome to our site</div><div><div>Offer number {page_number % 5}</div></div>
        <div>{body}<p>Thank you for reading.</p></div><div>Since 1999</div>"""


def test_pages_without_host_use_markup_heuristics_only(spark):
    rows = [
        (n, None if n % 2 else "no host", page)
        for n, page in enumerate(SINGLE_PAGE_CASES)
    ]
    assert collect_main_text(spark, rows) == sort_rows(
        enumerate(SINGLE_PAGE_CASES.values())
    )


def test_removes_repeated_blocks_only_within_same_host(spark, no_broadcast):
    articles = [
        make_paragraphs(n, 2) + ("\nA much quoted line." if n % 3 == 0 else "")
        for n in range(20)
    ]
    base_urls = ["https://Site.example/", "http://user@site.example:8080/"]
    rows = [
        (n, f"{base_urls[n % 2]}{n}", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    other_host_row = (99, "https://other.example/", make_non_semantic_page(1, "Text"))
    full_text = (
        "Welcome to our site\nOffer number 1\nText\nThank you for reading.\nSince 1999"
    )
    assert collect_main_text(spark, [*rows, other_host_row]) == sort_rows(
        [*enumerate(articles), (99, full_text)]
    )


def test_boilerplate_class_hint_in_article_applies_only_to_repeated_subtrees(spark):
    def make_page(page_number: int, note: str) -> str:
        return f'<article><p>{make_paragraphs(page_number, 1)}</p><p class="newsletter-plug">{note}</p></article>'

    rows = [
        (n, "https://site.example/", make_page(n, "Sign up" if n < 3 else f"Note {n}"))
        for n in range(10)
    ]
    assert dict(collect_main_text(spark, rows)) == {
        n: make_paragraphs(n, 1) + ("" if n < 3 else f"\nNote {n}") for n in range(10)
    }


def test_frequency_only_extraction_matches_reference(spark):
    rng = random.Random(1)
    boilerplate = [
        (tag, f"Stock {tag} {n}", 0.1 * n) for tag in ("p", "div") for n in range(1, 9)
    ]
    hosts = rng.choices("abcdef", [1, 2, 4, 8, 16, 32], k=120)
    page_blocks = [
        [
            ("p", make_paragraphs(n, 1)),
            *[(tag, text) for tag, text, rate in boilerplate if rng.random() < rate],
        ]
        for n in range(len(hosts))
    ]
    counts = Counter(
        (host, *block) for host, blocks in zip(hosts, page_blocks) for block in blocks
    )

    def is_content(host: str, tag: str, text: str) -> bool:
        return (
            counts[host, tag, text] < 3
            or tag == "p"
            and 2 * counts[host, tag, text] < hosts.count(host)
        )

    markup = [
        "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks)
        for blocks in page_blocks
    ]
    pages = table(
        spark,
        "pages",
        [(n, f"https://{host}.example/", markup[n]) for n, host in enumerate(hosts)],
    )
    assert sorted(
        collect_rows(extract_main_text(pages, use_markup=False), "page_id", "text")
    ) == [
        (
            n,
            "\n".join(
                text for tag, text in page_blocks[n] if is_content(host, tag, text)
            ),
        )
        for n, host in enumerate(hosts)
    ]


def test_removes_rare_variants_of_rotating_slot_but_keeps_content_in_placeholder_slot(
    spark,
):
    def make_page(page_number: int) -> str:
        offer, summary = (
            (page_number // 2, "No summary")
            if page_number < 6
            else (page_number, f"Summary {page_number}")
        )
        return f'<div class="x">Offer {offer}</div><div class="y">{summary}</div><p>{make_paragraphs(page_number, 1)}</p>'

    rows = [(n, "https://site.example/", make_page(n)) for n in range(12)]
    assert dict(collect_main_text(spark, rows)) == {
        n: f"Summary {n}\n" * (n >= 6) + make_paragraphs(n, 1) for n in range(12)
    }


def test_duplicate_articles_are_not_treated_as_template(spark):
    articles = [make_paragraphs(n, 2) for n in range(15)] + [
        make_paragraphs(99, 3)
    ] * 100
    rows = [
        (n // 2 or None, "https://site.example/", make_non_semantic_page(n, text))
        for n, text in enumerate(articles)
    ]
    assert collect_main_text(spark, rows * 2) == sort_rows(
        [(row[0], text) for row, text in zip(rows, articles)] * 2
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, "https://site.example/", "<p>word</p>" * 50_000)]],
    ids=["empty", "long"],
)
def test_handles_empty_input_and_long_page(spark, rows):
    assert (
        collect_main_text(spark, rows)
        == [(1, "\n".join(["word"] * 50_000))][: len(rows)]
    )


def expected_article_text(page: str) -> str:
    blocks = re.split(
        "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )
