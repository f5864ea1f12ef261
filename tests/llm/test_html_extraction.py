"""All pages in this module are synthetic test data."""

import random
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.html_extraction import (
    ExtractionSettings,
    extract_main_text,
    extract_main_text_local,
)
from holdfast.llm.suffix_array import repeat_support, build_suffix_array
from holdfast.workspace import small_table
from tests.llm.corpus import prose, with_conflicting_columns
from tests.support import assert_rows

TAGS = [
    "<div hidden>",
    *"<p> </p> <li> <b> </div> <noscript> <article> <h1> <tr> <![x <!--".split(),
]


def article(seed):
    return [
        prose(f"title{seed}", 4),
        prose(f"first{seed}", 40),
        "Short.",
        prose(f"second{seed}", 30),
    ]


def make_non_semantic_page(blocks, seed):
    """Build a page with no semantic markup hints and one of three ads in the middle of the article."""
    title, first, *rest = blocks
    return (
        f"<div class=x1>Home</div><div class=x1>About us</div><div class=x2>{prose('legal', 25)}</div>"
        f"<div class=x3><h2>{title}</h2><p>{first}</p><div class=x4>{prose(seed % 3, 9)}</div>"
        f"{''.join(f'<p>{block}' for block in rest)}</div><div class=x5>{prose('footer', 20)} page {seed}</div>"
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40))
def test_suffix_array_is_fully_sorted_at_sufficient_depth(tokens):
    order, _ = build_suffix_array(np.array(tokens), depth=64)
    assert order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )


@given(
    st.lists(st.lists(st.integers(0, 1), max_size=12), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_repeat_support_counts_distinct_pages_sharing_an_ngram(pages, length):
    tokens = [
        token for page_id, page in enumerate(pages) for token in [*page, 2 + page_id]
    ]
    page_ids = [
        page_id for page_id, page in enumerate(pages) for _ in range(len(page) + 1)
    ]
    ngrams = [tokens[i : i + length] for i in range(len(tokens))]
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]
    expected = [
        max(page_counts[max(0, i - length + 1) : i + 1]) for i in range(len(tokens))
    ]
    assert (
        repeat_support(np.array(tokens), np.array(page_ids), length).tolist()
        == expected
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p>a &amp;amp; b&#33; &eacute;\n\t x&nbsp;y <b>bo</b>ld<p>next<br>line",
            "a &amp; b! é x y bold\nnext\nline",
        ),
        (
            "<title>t</title><style>p{}</style><script>s='</p>'</script><!-- c --><p>only",
            "only",
        ),
        (
            "<header><h1>Site</h1></header><nav>m</nav><p>body</p><aside>s</aside><footer>f</footer>",
            "body",
        ),
        (
            "<div>x</div><article><header><h1>T</h1><p>by me</header><ul><li>a<li>b</ul></article>",
            "T\na\nb",
        ),
        (
            "<article><p>body<form>sign up</form><div class=ad-box>buy</div><article>me too</article></article>",
            "body",
        ),
        (
            "<article><h1>T</h1><p>body<section id=comments><p>first!</section></article><article>teaser",
            "T\nbody",
        ),
        (
            "<form><div class='has-sidebar'><main><p>a<span hidden>b</span><noscript><p>c</p></noscript>d</main>",
            "ad",
        ),
        (
            "<div><a href=/>Home</a> <a href=/x>More</a></div><div><h1>T</h1><p>long body</div><div>bye",
            "T\nlong body",
        ),
        (
            "<form><div class=sidebar-left><h1>T</h1><p>long body<div class=sidebar>side</div></form>",
            "T\nlong body",
        ),
        (
            "<div><h1>T</h1><p>the body</div><div><p>a longer comment</div>",
            "T\nthe body",
        ),
        ("<div>" * 5_000 + "deep" + "</span>" * 5_000, "deep"),
        ("no markup at all", "no markup at all"),
    ],
    ids=lambda value: value[:20],
)
def test_single_page_extraction_uses_markup(html, text):
    assert extract_main_text_local([html]) == [text]


@given(
    st.lists(
        st.lists(st.sampled_from(TAGS) | st.text(max_size=4), max_size=12).map("".join),
        max_size=4,
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(pages):
    for text in filter(None, extract_main_text_local(pages)):
        assert all(
            block and block == " ".join(block.split()) for block in text.split("\n")
        )


def test_detects_boilerplate_by_repetition_and_preserves_duplicate_articles():
    articles = [article(seed) for seed in range(12)]
    articles += [articles[0], [*article(20)[:3], articles[1][1]]]
    pages = [
        make_non_semantic_page(blocks, seed) for seed, blocks in enumerate(articles)
    ]
    assert extract_main_text_local([*pages, pages[2]]) == [
        "\n".join(blocks) for blocks in [*articles, articles[2]]
    ]
    assert prose("legal", 25) in extract_main_text_local(pages[:1])[0]


def test_removes_in_article_boilerplate_and_preserves_common_quotation():
    articles = [
        [*article(seed), *[prose("quotation", 12)] * (seed % 2)] for seed in range(12)
    ]
    pages = [
        f"<article><p>{'<p>'.join(blocks)}<p>{prose('subscribe', 8)}</article>"
        for blocks in articles
    ]
    assert extract_main_text_local(pages) == ["\n".join(blocks) for blocks in articles]


def test_preserves_articles_when_all_host_pages_are_near_duplicates():
    articles = [[*article(0), f"edition {seed}"] for seed in range(15)]
    assert extract_main_text_local(
        [f"<article><p>{'<p>'.join(blocks)}" for blocks in articles]
    ) == list(map("\n".join, articles))


def test_shards_large_host_and_preserves_edge_case_rows(spark, either_size):
    urls = [
        f"{('http://www.', 'HTTPS://')[seed % 2]}big.example:80/{seed}"
        for seed in range(400)
    ]
    rows = [
        (
            seed,
            url,
            make_non_semantic_page(article(seed), seed),
            "\n".join(article(seed)),
        )
        for seed, url in enumerate(urls)
    ]
    long_text = prose("long", 100_000)
    legal_text = prose("legal", 25)
    rows += [
        rows[0],
        (
            None,
            "http://other.example/",
            f"<div class=x2>{legal_text}</div>",
            legal_text,
        ),
        (500, None, f"<p>{long_text}", long_text),
        (501, "not an address", None, ""),
        (501, urls[0], "", ""),
    ]
    schema = "page_id long, url string, html string"
    result_df = extract_main_text(
        with_conflicting_columns(small_table(spark, rows, schema)),
        ExtractionSettings(shard_bytes=100_000),
    )
    assert_rows(result_df, [(page_id, url, text) for page_id, url, _, text in rows])
    assert extract_main_text(small_table(spark, [], schema)).count() == 0


def test_decodes_very_long_numeric_character_references():
    out_of_range_ref, padded_ref = f"&#{'9' * 5_000};", f"&#{'0' * 5_000}65;"
    page = f"<p title='{out_of_range_ref}'>{out_of_range_ref} {padded_ref} &#0001114109; &#0000000000;"
    assert extract_main_text_local([page]) == ["\ufffd A \U0010fffd \ufffd"]


def test_preserves_heavily_duplicated_rows(spark):
    pages = [
        (seed, "http://heap.example/", make_non_semantic_page(article(seed), seed))
        for seed in range(12)
    ]
    rows = pages + [pages[3]] * 25_000
    pages_df = small_table(spark, rows, "page_id long, url string, html string")
    counts_df = (
        extract_main_text(pages_df, ExtractionSettings(shard_bytes=1 << 30))
        .groupBy("page_id", "text")
        .count()
    )
    assert_rows(
        counts_df,
        [
            (seed, "\n".join(article(seed)), 25_001 if seed == 3 else 1)
            for seed in range(12)
        ],
    )
    assert extract_main_text(
        pages_df, ExtractionSettings(shard_bytes=100_000)
    ).count() == len(rows)


def extract_page_texts(spark, pages_by_host, settings):
    """Extract the main text of each host's pages and return the texts in input order."""
    pages = [
        (f"//host{host}.example/", html)
        for host, host_pages in enumerate(pages_by_host)
        for html in host_pages
    ]
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    result_df = extract_main_text(
        small_table(spark, rows, "page_id long, url string, html string"), settings
    )
    return [row.text for row in sorted(result_df.collect())]


@pytest.mark.parametrize("shard_bytes", [1_000, 1 << 30])
def test_removes_rare_boilerplate_regardless_of_shard_size(spark, shard_bytes):
    rare_block = f"<div class=x6>{prose('rare', 15)}</div>"
    pages = [
        make_non_semantic_page(article(seed), seed) + rare_block * (seed % 50 == 0)
        for seed in range(150)
    ]
    actual = extract_page_texts(
        spark, [pages], ExtractionSettings(shard_bytes=shard_bytes)
    )
    assert actual == ["\n".join(article(seed)) for seed in range(150)]


@pytest.mark.parametrize(
    "settings", [ExtractionSettings(), ExtractionSettings(shard_bytes=1 << 30)]
)
def test_removes_in_article_boilerplate_from_large_pages(spark, settings):
    script = f"<script>{'x' * 400_000}</script>"
    boilerplate = prose("subscribe", 8)
    pages = [
        f"{script}<article><p>{'<p>'.join(article(seed))}<p>{boilerplate}</article>"
        for seed in range(24)
    ]
    assert extract_page_texts(spark, [pages], settings) == [
        "\n".join(article(seed)) for seed in range(24)
    ]


@pytest.mark.parametrize("shard_bytes", [200, 3_000, 1 << 30])
def test_sharded_extraction_matches_local_extraction_per_host(spark, shard_bytes):
    rng = random.Random(0)
    tags = [
        "<p>",
        "<h1>",
        "</h1>",
        "<div class=a>",
        "<div class=b>",
        "</div>",
        "<article>",
        "<li><a href=/>",
    ]

    def make_random_block():
        seed = rng.randrange(rng.choice([4, 40, 10_000]))
        return rng.choice(tags) + prose(seed, 1 + seed * 5 % 12)

    pages_by_host = []
    for num_pages in [1, 2, 3, 5, 9, 10, 11, 12, 20, 40] * 2:
        lines = [
            f"<p>{prose('line', 7)}" * (rng.random() < 0.93) for _ in range(num_pages)
        ]
        pages = [
            "".join(make_random_block() for _ in range(rng.randrange(7))) + line
            for line in lines
        ]
        duplicates = [f"<!-- {i} -->{rng.choice(pages)}" for i in range(12)]
        pages_by_host.append([*pages, *duplicates, ""])
    expected = [
        text for pages in pages_by_host for text in extract_main_text_local(pages)
    ]
    assert (
        extract_page_texts(
            spark, pages_by_host, ExtractionSettings(shard_bytes=shard_bytes)
        )
        == expected
    )


def test_result_input_files_exclude_repeated_windows(spark):
    num_words = 20_000
    quotation = prose("quoted", num_words)
    rows = [
        (
            seed,
            "//quotes.example/",
            f"<article><p>{prose(seed, 9)}<p>{quotation}</article>",
        )
        for seed in range(2)
    ]
    result_df = extract_main_text(
        small_table(spark, rows, "page_id long, url string, html string")
    )
    assert_rows(
        result_df.select("page_id", "text"),
        [(seed, f"{prose(seed, 9)}\n{quotation}") for seed in range(2)],
    )
    # Storing the windows would take eight bytes each for the hash alone.
    assert (
        sum(Path(urlparse(file).path).stat().st_size for file in result_df.inputFiles())
        < 8 * num_words
    )
