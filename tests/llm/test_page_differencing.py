import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import random_text, collect_sorted, with_conflicting_columns
from wattcurve.llm.html_lines import page_lines
from wattcurve.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from wattcurve.sources.tables import create_small_dataframe


def make_pages(spark, rows):
    rows_with_ids = [row if len(row) == 3 else (n, *row) for n, row in enumerate(rows)]
    return create_small_dataframe(
        spark, rows_with_ids, "page_id long, url string, html string"
    )


def extract_texts(spark, rows, **options):
    return [
        row["text"]
        for row in collect_sorted(extract_main_text(make_pages(spark, rows), **options))
    ]


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<p>a &amp;\n <b>b</b>&#233;<br>c<p>d &lt;p&gt;", ["a & bé c", "d <p>"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- c -->a',
            ["a"],
        ),
        (
            "<header>h</header><nav>n</nav><p>a</p><aside>s</aside><footer>f</footer>",
            ["a"],
        ),
        (
            "x<article><header><h1>h</h1></header><p>a<form>f</form></article>y",
            ["h", "a"],
        ),
        (
            '<p class="cookie-notice">c<p class="lead address">a<div id=comments>c</div>',
            ["a"],
        ),
        (
            "<article>a</article><section class=comments><article>c</article></section>",
            ["a"],
        ),
        (
            '<body class="nav-open"><div class="has-sidebar">a<i hidden>h</i></div>',
            ["a"],
        ),
        ("<form>f<div class=ad>x<main><p>a</main></div></form>", ["a"]),
        (
            '<div><a href="/">Home</a> | <a>News</a></div><p>read <a>it</a> now',
            ["read it now"],
        ),
        (
            "<ul><li class=share>s<li>a</ul></div></b><table><tr><td>b<td>c",
            ["a", "b", "c"],
        ),
        (
            "<div>buy</div><div><h1>h</h1><p>the story</div><div>nice</div>",
            ["h", "the story"],
        ),
        (
            "<div><h1>a long title</h1>by</div><p>the story",
            ["a long title", "by", "the story"],
        ),
        ("<div>" * 5000 + "a<![bogus]><", ["a<"]),
        ("<p>&#" + "9" * 5000 + ";" + "<a" * 100_000, ["\ufffd" + "<a" * 100_000]),
        ("&#" + "0" * 5000 + "65;&#0000000066C", ["ABC"]),
    ],
    ids=range(15),
)
def test_parses_html_into_lines(html, lines):
    assert page_lines(html)[0] == lines


ARTICLE_LINES = ["Title", random_text(1, 40), random_text(2, 30)]
BODY = "<h1>{}</h1><p>{}</p><p>{}</p>".format(*ARTICLE_LINES)
LONG_COMMENT = random_text(3, 900)
LAYOUTS = {
    "form around the page": f"<form id=aspnetForm><label>Search</label><div>{BODY}</div></form>",
    "wrapper named for its sidebar": f"""
        <div class=content-with-sidebar><article>{BODY}</article><p class=sidebar>s</div>""",
    "plain wrapper": f'Welcome<div class="layout sidebar-left">{BODY}<p class=share-this>s</div>',
    "article named for its comments": f'<article class="post comments-open">{BODY}</article>x',
    "story in a widget": f'<div class="widget blog"><article>{BODY}</article></div><p>Imprint',
    "teaser beside main": f"<main>{BODY}</main><article><h1>Next</h1><p>Read on</article>",
    "teaser beside a plain story": f"{BODY}<article>Read on</article>",
    "teaser beside the article": f"<article>{BODY}</article><article>Read on</article>",
    "nested comment": f"<article>{BODY}<article>{LONG_COMMENT}</article></article>",
    "long comment": f"<article>{BODY}</article><div class=comment-body>{LONG_COMMENT}</div>",
    "long comments under a plain story": f"{BODY}<div id=comments><p>{LONG_COMMENT}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_content_from_common_layouts(layout):
    assert page_lines(LAYOUTS[layout])[0] == ARTICLE_LINES


@pytest.mark.parametrize("region", ["article", "main"])
def test_main_content_keeps_linked_paragraphs_and_sections_with_boilerplate_like_ids(
    region,
):
    extra_html = """<section id=related-work>Related work</section><h2 id=social-impact>Social impact</h2>
        <h2 id=cookies>Cookies</h2><p>See <a>the whole report</a></p><div id=comment-17>c</div>"""
    retained_lines = [
        "Related work",
        "Social impact",
        "Cookies",
        "See the whole report",
    ]
    assert (
        page_lines(f"<{region}>{BODY}{extra_html}</{region}>")[0]
        == ARTICLE_LINES + retained_lines
    )


def test_boilerplate_only_page_has_no_lines():
    assert (
        page_lines("<div class=cookie-banner>We use cookies</div><form><label>Name")[0]
        == []
    )


@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_alignment_is_longest_common_subsequence(left, right):
    lcs_lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            best_if_skipped = max(lcs_lengths[i][j + 1], lcs_lengths[i + 1][j])
            lcs_lengths[i + 1][j + 1] = max(
                lcs_lengths[i][j] + (a == b), best_if_skipped
            )
    positions = longest_common_subsequence(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and len(positions) == lcs_lengths[-1][-1]
    assert all(left[pos] in remaining for pos in positions)


def test_removes_site_template_without_markup_hints(spark):
    rows, expected = [], []
    for n in range(12):
        section = ("news", "shop")[n % 2]
        content = [random_text(n, 20), random_text(100 + n, 30)]
        html = wrap_in_divs(
            f"Welcome to {section}",
            content[0],
            "Our sponsor says",
            content[1],
            "Imprint",
        )
        rows.append((f"http{'s' * (n % 3 > 0)}://Site.example/{section}/{n}#top", html))
        expected.append("\n\n".join(content))
    rows.append(("https://other.example/news/1", wrap_in_divs("Imprint", "alone")))
    assert extract_texts(spark, rows) == [*expected, "Imprint\n\nalone"]


def test_finds_neighbours_across_range_partitions_of_large_host(spark, no_broadcasts):
    """Each page shares one line with the page before it, and another with the page after it."""
    rows = [
        (f"//h/{n:03d}", wrap_in_divs(f"link {n}", f"own {n}", f"link {n + 1}"))
        for n in range(300)
    ]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        texts = extract_texts(spark, rows, neighbours_per_side=1, min_witnesses=1)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    interior_texts = [f"own {n}" for n in range(1, 299)]
    assert texts == ["link 0\n\nown 0", *interior_texts, "own 299\n\nlink 300"]


def test_removes_article_lines_only_if_shared_by_all_neighbours(spark):
    bodies = [
        [random_text(n, 40)] + ["A stock phrase."] * (n in (1, 2, 3)) for n in range(6)
    ]
    rows = [
        (f"//h/{n}", "<article>" + wrap_in_divs(*body, "Follow us!"))
        for n, body in enumerate(bodies)
    ]
    assert extract_texts(spark, rows) == ["\n\n".join(body) for body in bodies]


def test_duplicate_pages_keep_their_content(spark):
    duplicate_html = wrap_in_divs("Menu", random_text(1, 50))
    rows = [("//h/a", duplicate_html)] * 30 + [
        ("//h/a?from=feed", duplicate_html),
        ("//h/b", wrap_in_divs("Menu", "b")),
    ]
    rows.append(("//h/c", wrap_in_divs("Menu", "c")))
    assert extract_texts(spark, rows) == [random_text(1, 50)] * 31 + ["b", "c"]


def test_keeps_line_shared_with_only_one_neighbour(spark):
    recipes = [["Ingredients", random_text(n, 20)] for n in range(2)]
    rows = [(f"//h/{n}", wrap_in_divs(*lines)) for n, lines in enumerate(recipes)]
    assert extract_texts(spark, rows) == ["\n\n".join(lines) for lines in recipes]


def test_template_removal_matches_reference_neighbour_vote(spark):
    """Template lines have a fixed order, so the alignment of two pages equals their shared lines."""
    rng, pages = random.Random(5), {}
    for n in range(200):
        lines = [f"stock {k}" for k in range(8) if rng.random() < (k + 1) / 8]
        lines.insert(rng.randint(0, len(lines)), random_text(n, 30))
        pages[
            rng.choice("aaaaaaaaaabbbc") if n > 2 else "d", f"/{rng.random():.8f}"
        ] = lines

    expected = []
    for (host, path), lines in pages.items():
        paths = sorted(
            other_path for other_host, other_path in pages if other_host == host
        )
        pos = paths.index(path)
        neighbours = [
            pages[host, other_path]
            for i, other_path in enumerate(paths)
            if 0 < abs(i - pos) <= 3
        ]
        min_votes = max(len(neighbours) / 2, 2)
        expected.append(
            [
                line
                for line in lines
                if sum(line in page for page in neighbours) < min_votes
            ]
        )

    rows = [
        (f"//{host}{path}", wrap_in_divs(*lines))
        for (host, path), lines in pages.items()
    ]
    assert extract_texts(spark, rows) == list(map("\n\n".join, expected))


def test_edge_case_rows(spark):
    lines = [f"line {n}" for n in range(50_000)]
    rows = [
        (None, "//h/0", "no id"),
        (1, "//h/1", None),
        (2, None, "no url"),
        (3, "not a url", ""),
        (4, "//h/4", wrap_in_divs(*lines)),
        *[(5, "//h/5", "twice")] * 2,
    ]
    result = collect_sorted(
        extract_main_text(with_conflicting_columns(make_pages(spark, rows)))
    )
    assert [(row["page_id"], row["url"]) for row in result] == [row[:2] for row in rows]
    expected = ["no id", "", "no url", "", "\n\n".join(lines), "twice", "twice"]
    assert [row["text"] for row in result] == expected
