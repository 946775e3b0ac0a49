"""Test extraction against known articles and repeats against naive counts, on synthetic pages."""

import html
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmlink.llm import html_extraction, queries
from firmlink.llm.html_blocks import Zone, parse_blocks
from firmlink.llm.html_extraction import (
    BoilerplateRules,
    extract_main_text,
    tokenize_page,
    find_repeated_runs,
)
from firmlink.llm.runtime import with_computed
from tests.helpers import create_df, rows, run_all
from tests.llm import plain
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    VERY_LONG_TEXT,
    generate_text,
    read_table_rows,
    get_preserved_columns,
    with_conflicting_columns,
)
from tests.sql_check import assert_same_rows

PAGES_SCHEMA = "url string, html string, article string"


def make_unmarked_page(host: str, number: int, *paragraphs: str) -> tuple:
    """Build a page with no semantic markup and one of eight ads."""
    paragraphs = paragraphs or (
        generate_text((host, number), 3),
        generate_text((host, -number - 1), 40),
    )
    header_blocks = [
        *generate_text((host, "menu"), 6).split(),
        generate_text((host, "advert", number % 8), 14),
    ]
    blocks = [*header_blocks, *paragraphs, f"Copyright {generate_text(host, 6)}"]
    markup = "".join(f"<div><div>{block}</div></div>" for block in blocks)
    return f"https://{host}.example/{number}", markup, "\n".join(paragraphs)


def marked_page(number: int) -> tuple:
    """Build a semantic HTML page whose only text shared across pages is a notice in the article."""
    text = {part: generate_text((part, number), 20) for part in "tpmacf"}
    markup = f"""<title>{text['t']}</title><header>{text['m']}</header><main><article>
        <h1>{text['t']}</h1><p>{generate_text('notice', 20)}<p>{text['p']}
        <div class="top-ad">{text['a']}</div><form>{text['f']}</form></article>
        <section id="comments"><article>{text['c']}</article></section></main>"""
    return f"http://MARKED.example:80/{number}", markup, f"{text['t']}\n{text['p']}"


def make_section_page(
    path: str, extra: str = "", keep_extra: bool = True, opening_tags: str = "<article>"
) -> tuple:
    """Build a page with an `extra` paragraph between two unique paragraphs."""
    first = generate_text((path, "first"), 30)
    last = generate_text((path, "last"), 30)
    article = "\n".join(filter(None, [first, extra if keep_extra else "", last]))
    return (
        f"https://wide.example/{path}",
        f"{opening_tags}<p>{first}<p>{extra}<p>{last}",
        article,
    )


_QUOTE = generate_text("quote", 30)
CASES = {
    "unmarked": [
        *(make_unmarked_page("large", n) for n in range(60)),
        *(
            make_unmarked_page(
                "large", n, generate_text(n, 20), _QUOTE, generate_text(-n, 20)
            )
            for n in range(60, 64)
        ),
        *(
            make_unmarked_page("large", n, generate_text("mirrored", 50))
            for n in (64, 72)
        ),
        *(
            make_unmarked_page(
                "large", n, generate_text("revised", 50), generate_text(n, 20)
            )
            for n in (73, 74, 75)
        ),
        *(make_unmarked_page("small", n) for n in (0, 8)),
        make_unmarked_page("small", 16, generate_text(("large", "advert", 0), 14)),
    ],
    "marked": [
        *map(marked_page, range(8)),
        (
            None,
            '<p>Top<h1>Title</h1><div class="post-body">Text</div><p>Reply',
            "Title\nText",
        ),
    ],
    "sections": [
        *(make_section_page(f"en/news/{n}") for n in range(40)),
        *(make_section_page(f"en/news/quoting-{n}", _QUOTE) for n in range(8)),
        *(
            make_section_page(f"de/{n}/", generate_text("language", 20), False)
            for n in range(30)
        ),
        make_section_page("en/news/citing", generate_text("language", 20)),
        *(
            make_section_page(f"en/sport/{n}", generate_text("sport", 20), False)
            for n in range(6)
        ),
        make_section_page("en/sport/quoting", _QUOTE),
        *(
            make_section_page(
                f"{n}", generate_text("template", 20), False, "<main><article>"
            )
            for n in range(6)
        ),
        *(
            make_section_page(f"bare/{n}", generate_text("unmarked", 20), False, "")
            for n in range(6)
        ),
    ],
    "odd": [
        *[("http://a.example/", f"<p>{_QUOTE}", _QUOTE)] * 2,
        *[
            (url, f"<p>{_QUOTE}<p>{url}", f"{_QUOTE}\n{url}")
            for url in (None, "no host")
        ],
        ("http://a.example/long", f"<p>{VERY_LONG_TEXT}</p>", VERY_LONG_TEXT),
        ("http://a.example/deep", "<div>" * 20_000 + "x", "x"),
        *[
            ("http://a.example/", markup, "")
            for markup in (None, "", " <br> ", "<script>x")
        ],
        (None, None, ""),
    ],
    "empty": [],
}


@pytest.fixture(scope="module")
def runs(spark):
    def run_extraction(name):
        pages_df = with_conflicting_columns(create_df(spark, PAGES_SCHEMA, CASES[name]))
        return extract_main_text(
            pages_df, BoilerplateRules(use_markup=name != "unmarked")
        )

    return run_all(run_extraction, CASES)


@pytest.mark.parametrize(
    "markup, texts",
    [
        (
            "<p>a &amp;lt; b&#x21; &copy\n\tc<b>d</b> </p>e<br>f",
            ["a &lt; b! © cd", "e", "f"],
        ),
        ('<script>"</p>"</script><!-- <p>x --><style>p{}</style><a title=">">a', ["a"]),
        ("1 < 2 <3 <li>a<li>b <button>Share</button> c<p", ["1 < 2 <3", "a", "b c"]),
        ("&#" + "9" * 9_000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["references", "unshown", "broken", "huge reference"],
)
def test_parsed_blocks_match_browser_rendered_text(markup, texts):
    assert [block.text for block in parse_blocks(markup)] == texts


def test_link_only_block_is_boilerplate_unless_in_heading_or_article():
    links = '<a href="/a">a</a> | <a href="/b">b</a>'
    blocks = parse_blocks(f"<p>{links}<p>see {links}<h1>{links}</h1><article>{links}")
    expected = [Zone.FURNITURE, Zone.UNMARKED, Zone.UNMARKED, Zone.ARTICLE]
    assert [block.zone for block in blocks] == expected


@pytest.mark.parametrize("name", CASES)
def test_extracted_text_matches_expected_article(runs, name):
    assert_same_rows(rows(runs[name].result(), "url", "html", "text"), CASES[name])


def test_preserves_conflicting_columns(runs):
    assert get_preserved_columns(runs["marked"].result()) == set(CONFLICTING_COLUMNS)


def test_page_is_parsed_once_for_repeat_detection_and_once_for_extraction(
    brisk, monkeypatch
):
    parse_count = brisk.sparkContext.accumulator(0)

    def with_computed_spy(pages_df, source, schema, compute):
        def count_and_compute(values):
            if not pa.types.is_struct(values.type) or "html" in values.type.names:
                parse_count.add(len(values))
            return compute(values)

        return with_computed(pages_df, source, schema, count_and_compute)

    monkeypatch.setattr(html_extraction, "with_computed", with_computed_spy)
    extracted_df = extract_main_text(create_df(brisk, PAGES_SCHEMA, CASES["marked"]))
    assert_same_rows(rows(extracted_df, "url", "html", "text"), CASES["marked"])
    assert parse_count.value == 2 * len(CASES["marked"])


def test_repeats_match_brute_force_ngram_counts_with_hot_keys(spark):
    rng = random.Random(0)
    pages = ["".join(rng.choices(["a ", "b ", "c ", "<p>"], k=60)) for _ in range(80)]
    data = [(number, number % 2, page) for number, page in enumerate(pages)]
    repeats_df = find_repeated_runs(
        create_df(spark, "stream long, scope long, html string", data), 7, 6
    )
    streams = [tokenize_page(page, 7).split() for page in pages]
    page_counts = [[1] * len(stream) for stream in streams]
    for number, start, end, count in repeats_df.select(
        "stream", F.inline("repeats")
    ).collect():
        page_counts[number][start:end] = [
            max(count, prev) for prev in page_counts[number][start:end]
        ]
    for host in (0, 1):
        assert page_counts[host::2] == plain.pages_per_token(streams[host::2], 7)


def test_page_texts_job_extracts_article_element_of_every_page(spark, medium_dir):
    expected = []
    for page_id, url, page in read_table_rows(
        medium_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    result_df = queries.page_texts(spark, medium_dir)
    assert_same_rows(rows(result_df, "page_id", "url", "text", "n_chars"), expected)
