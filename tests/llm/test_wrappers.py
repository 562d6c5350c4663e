"""Tests for article extraction, using synthetic pages with known article text."""

import random
import time
from itertools import combinations

import pytest

from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import collect_multiset, create_df
from tidemark.llm.dom import Page
from tidemark.llm.tree_matching import TreeMatcher, Shape
from tidemark.llm.wrappers import assign_slots, extract_articles, induce_wrappers


def collect_extracted_articles(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, rows, "page_id long, url string, html string")
    )
    return collect_multiset(
        extract_articles(pages_df, induce_wrappers(pages_df)), "page_id", "text"
    )


def unmarked_page(dice, title, paragraphs):
    """Build a page without semantic markup.

    The first and last lines of the article container can only be identified as boilerplate by
    comparing pages.
    """
    optional_banner = "<section><div>Breaking</div></section>" * dice.randrange(2)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    return (
        f'<div class="k1"><ul><li><a href="/">{generate_text(dice, 1)}</a></ul></div>{optional_banner}'
        f'<div class="k2"><div>Read us every day</div><h1>{title}</h1>{body}'
        "<div>All rights reserved</div></div>"
        f'<div class="k3">{generate_text(dice, 3)}</div>'
    )


def marked_page(dice, title, paragraphs):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return (
        f'<header>{generate_text(dice, 3)}</header><div class="has-sidebar"><main>'
        f'<div class="ad">{generate_text(dice, 9)}</div>'
        f"<article><header><h1>{title}</h1></header>{body}"
        f'<div class="shareBar">{generate_text(dice, 2)}</div></article>'
        f'<div id="comments"><article><p>{generate_text(dice, 300)}</p></article></div></main>'
        f"<aside>{generate_text(dice, 50)}</aside></div>"
        f"<form>{generate_text(dice, 2)}</form><footer>{generate_text(dice, 2)}</footer>"
    )


def test_removes_boilerplate_and_preserves_full_articles(spark, any_plan):
    rng, rows, expected = random.Random(6), [], {}
    hosts = (
        [("a", unmarked_page)] * 30
        + [("b", unmarked_page)] * 3
        + [("c", marked_page)] * 8
        + [("d", marked_page)]
    )
    for page_id, (host, layout) in enumerate(hosts):
        title = "Same title" if layout is marked_page else generate_text(rng, 4)
        paragraphs = [generate_text(rng, 30) for _ in range(rng.randrange(1, 7))] + [
            "A line that all stories have."
        ]
        rows.append(
            (
                page_id,
                f"https://{host}.example.com/{page_id}",
                layout(rng, title, paragraphs),
            )
        )
        expected[page_id, "\n".join([title, *paragraphs])] = 1
    assert collect_extracted_articles(spark, rows) == expected


@pytest.mark.parametrize("layout", [marked_page, unmarked_page])
def test_repeated_stub_text_does_not_remove_other_articles(spark, layout):
    rng = random.Random(7)
    articles = [
        (generate_text(rng, 4), [generate_text(rng, 30), generate_text(rng, 30)])
        for _ in range(10)
    ]
    stubs = [(f"Stub {i}", ["This page has not been written yet."]) for i in range(60)]
    rows = [
        (page_id, f"https://a.example.com/{page_id}", layout(rng, *article))
        for page_id, article in enumerate([*articles, *stubs])
    ]
    text_by_page_id = dict(collect_extracted_articles(spark, rows).keys())
    for page_id, (title, paragraphs) in enumerate(articles):
        assert text_by_page_id[page_id] == "\n".join([title, *paragraphs])


def test_near_duplicates_count_as_one_article_and_keep_body(spark):
    rng, rows, expected = random.Random(8), [], {}
    body = generate_text(rng, 200)
    for i in range(6):
        unique_text = generate_text(rng, 25)
        layouts = {
            "updated": (
                f"<div><div>Updated {i}</div><p>{body}</div>",
                f"Updated {i}\n{body}",
            ),
            "retitled": (
                f"<article><h1>{unique_text}</h1><p>{body}</article>",
                f"{unique_text}\n{body}",
            ),
            "reintroduced": (
                f"<article><div>{unique_text}</div><p>{body}</article>",
                f"{unique_text}\n{body}",
            ),
            f"twice{i // 2}": (
                f"<div><div>{unique_text}</div><p>{body}</div>",
                f"{unique_text}\n{body}",
            ),
            # Here the long text is shared by six distinct articles, so it is boilerplate.
            "wordy": (f"<div><p>{unique_text}<div>{body}</div></div>", unique_text),
        }
        for host, (html, text) in layouts.items():
            expected[len(rows), text] = 1
            rows.append((len(rows), f"https://{host}.example.com/", html))
    assert collect_extracted_articles(spark, rows) == expected


def test_detects_boilerplate_in_deeply_nested_html(spark):
    rng = random.Random(9)
    articles = [generate_text(rng, 30) for _ in range(3)]
    rows = [
        (
            page_id,
            "https://deep.example.com/",
            "<div>" * 3000 + f"<div>Read us daily</div><p>{article}",
        )
        for page_id, article in enumerate(articles)
    ]
    assert collect_extracted_articles(spark, rows) == dict.fromkeys(
        enumerate(articles), 1
    )


def test_extracts_expected_text_from_edge_case_pages(spark):
    long_text = "word " * 100_000
    cases = [
        (None, ""),
        ("", ""),
        ("just  text &amp; 1 < 2", "just text & 1 < 2"),
        (
            '<title>t</title><script>"</p>"</script><p>a <b>b</b>c\n&#233;<!-- <p>x --><br>d<style>',
            "a bc é\nd",
        ),
        (
            '<article><p title="a>b">one<p hidden>no<ul><li>two<li>three</ul><p>cut <a href="',
            "one\ntwo\nthree\ncut",
        ),
        ("<form><nav>menu</nav><h1>Title</h1><p>Story</p></form>", "Title\nStory"),
        (
            '<div class="sidebar-left"><article><h1>Title</h1><p>Story</article></div>end',
            "Title\nStory",
        ),
        ("<nav>only a menu</nav>", ""),
        (
            '<article><p>One<section id="related-work">Two</section><div id="related-posts">No</div>',
            "One\nTwo",
        ),
        (
            '<article><p>Story<ul><li><a href="/1">A source</a><li><a href="/2">More</a></ul>',
            "Story\nA source\nMore",
        ),
        (
            "<article>Teaser</article><main><h1>Title</h1><p>The real story</p></main>",
            "Title\nThe real story",
        ),
        (
            '<p>a <span class="ad">buy <span>it</span> now</span>b <i hidden>unclosed<p>c',
            "a b\nc",
        ),
        (
            '<body class="sidebar"><pre>x <span class="comment"># kept</span></pre>',
            "x # kept",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>{long_text}</p>", long_text.strip()),
    ]
    rows = [
        (page_id, [None, "no url"][page_id % 2], html)
        for page_id, (html, _) in enumerate(cases)
    ]
    duplicates = [
        (None, "http://copies.example.com/", "<div><h1>Title</h1><p>Story</p></div>")
    ] * 9
    expected = {(page_id, text): 1 for page_id, (_, text) in enumerate(cases)}
    assert collect_extracted_articles(spark, [*rows, *duplicates]) == {
        **expected,
        (None, "Title\nStory"): 9,
    }


def test_deeply_nested_blocks_keep_markup_and_do_not_close_ancestors(spark):
    boilerplate = '<nav>menu</nav><aside>aside</aside><div class="ad">advert</div><div id="comments">reply</div>'
    rows = []
    for depth in (3, 98, 150, 5000):
        open_tags = "<div>" * depth
        close_tags = "</div>" * depth
        for html in (
            f"{open_tags}{boilerplate}<article><h1>Title</h1><p>One</p>{boilerplate}<p>Two</p></article>rest",
            f"<div><article><h1>Title</h1>{open_tags}<p>One</p>{close_tags}<p>Two</p></article></div>",
        ):
            rows.append((len(rows), f"https://host{len(rows)}.example.com/", html))
    assert collect_extracted_articles(spark, rows) == {
        (page_id, "Title\nOne\nTwo"): 1 for page_id, _, _ in rows
    }


def test_empty_input_returns_no_articles(spark):
    assert not collect_extracted_articles(spark, [])


@pytest.mark.parametrize(
    ("html", "slots"),
    [
        ("<nav></nav><div><h1></h1><p></p></div><footer></footer>", [1, 3, 6]),
        ("<div><h1></h1></div><aside></aside><footer></footer>", [3, None, 6]),
        ("<footer></footer><div></div><div><p></p><p></p></div>", [None, 2, 3]),
    ],
)
def test_tree_matching_selects_largest_order_preserving_mapping(html, slots):
    template = Page(
        "<nav></nav><div></div><div><h1></h1><p></p></div><footer></footer>"
    )
    page = Page(html)
    assign_slots(page, template.root.shape, TreeMatcher())
    assert [node.slot for node in page.root.children] == slots


def largest_mapping(one, other):
    """Return the largest mapping size by brute force over both trees' child subsequences."""
    if one.label != other.label:
        return 0
    return 1 + max(
        sum(map(largest_mapping, left_children, right_children))
        for size in range(min(len(one.children), len(other.children)) + 1)
        for left_children in combinations(one.children, size)
        for right_children in combinations(other.children, size)
    )


def test_tree_matching_agrees_with_brute_force():
    rng, matcher = random.Random(10), TreeMatcher()

    def generate_tree(depth):
        return Shape(
            rng.choice("aab"),
            [generate_tree(depth - 1) for _ in range(rng.randrange(5) if depth else 0)],
        )

    for _ in range(300):
        left, right = generate_tree(2), Shape.from_json(generate_tree(2).to_json())
        size, pairs = matcher.match(left, right)
        assert size == largest_mapping(left, right)
        assert all(a < c and b < d for (a, b), (c, d) in combinations(pairs, 2))
        assert not size or size == 1 + sum(
            largest_mapping(left.children[a], right.children[b]) for a, b in pairs
        )


def test_tree_matching_scales_to_20k_siblings_differing_at_both_ends():
    siblings = "<p>a</p><div>b</div>" * 10_000
    start_time = time.process_time()
    left = Page(f"<nav></nav>{siblings}")
    right = Page(f"{siblings}<footer></footer>")
    assert TreeMatcher().match(left.root.shape, right.root.shape)[0] == 20_001
    assert time.process_time() - start_time < 30
