"""Tests for main text extraction. The inline HTML is synthetic, and some of it is deliberately malformed."""

import html
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tapehouse.llm import queries
from tapehouse.llm.main_text import container_scores, extract, extract_pages
from tests.llm.corpora import PAGES_SCHEMA, stored, with_conflicting_columns
from tests.support import assert_rows_equal, frame

FIRST_PARAGRAPH = "The river rose overnight, flooding the lower fields, and by morning the road to the mill was closed."
SECOND_PARAGRAPH = "Farmers moved their herds uphill, as they do most springs, and waited for the water to fall again."
DISTRACTOR_TEXT = "Something else entirely, with commas, many commas, and enough length to tempt any scorer into keeping it."
LINKS_HTML = (
    "<ul>"
    + "".join(
        f"<li><a href='/{n}'>Another story, number {n}, worth reading</a>"
        for n in range(9)
    )
    + "</ul>"
)
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
STORY_HTML = f"<h1>Flood</h1>{BODY_HTML}"
COMMENTS_HTML = "".join(
    f"<div><span>reader {n}</span><p>{DISTRACTOR_TEXT}</p></div>" for n in range(8)
)


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div>{BODY_HTML}</div><div>Imprint</div>",
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main>{BODY_HTML}</main><aside><p>{DISTRACTOR_TEXT}</aside><footer>{DISTRACTOR_TEXT}",
        f"<article>{BODY_HTML}<div class='shareBar'>Share</div>{LINKS_HTML}<form><p>{DISTRACTOR_TEXT}<input></form></article>",
        f"<div>{BODY_HTML}</div><div id=comments>{f'<article><p>{DISTRACTOR_TEXT}</p></article>' * 20}</div>",
        f"<div class='cookie-notice'><p>{DISTRACTOR_TEXT}</div><div class='story has-sidebar'>{BODY_HTML}<p hidden>{DISTRACTOR_TEXT}</div>",
        f"<div><div><p>{FIRST_PARAGRAPH}</div><div class=ad>{DISTRACTOR_TEXT}</div><div><div><p>{SECOND_PARAGRAPH}</div></div></div>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f"<form><nav>{LINKS_HTML}</nav><article>{BODY_HTML}</article></form>",
        f"<title>a <b> c</title><script>x='</p>';</script><style>p {{}}</style><!-- <p>{DISTRACTOR_TEXT} -->{BODY_HTML}<a href='",
        f"<article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</article></b></div><![bogus]><!-- never closed <p>{DISTRACTOR_TEXT}",
    ],
)
def test_extracts_only_article_text(page):
    assert extract(page) == f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=content-sidebar-wrap><article>{STORY_HTML}</article><aside>{DISTRACTOR_TEXT}</aside></div><div>Imprint</div>",
        f"<form><div>{STORY_HTML}</div></form><div>Imprint</div>",
        f"<article class='post comments-open'>{STORY_HTML}</article>",
        f"<article><div class=entry-header><h1>Flood</h1>by us</div>{BODY_HTML}</article>",
        f"<article><header><div><h1>Flood</h1></div><nav><h1>Menu</h1></nav></header>{BODY_HTML}</article>",
        f"<article><h1 class=article-header>Flood</h1>{BODY_HTML}</article>",
        f"<article><h2 id=social-life>Flood</h2>{BODY_HTML}</article>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</p><pre><span class='token comment'>{SECOND_PARAGRAPH}</span></pre></article>",
        f"<div><div class=top><h1>Flood</h1></div><div>{BODY_HTML}</div></div><div>Imprint</div>",
        f"<article><h1>Flood</h1><p>{FIRST_PARAGRAPH}</article><article><p>{SECOND_PARAGRAPH}</article>",
    ],
)
def test_extracts_full_article_despite_misleading_markup(page):
    assert extract(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=a>{STORY_HTML}</div><div class=b>{COMMENTS_HTML}</div>",
        f"<div>{STORY_HTML}<div><h3>Kommentare</h3></div><p>{DISTRACTOR_TEXT}<p>{DISTRACTOR_TEXT}</div>",
        f"<main><article>{STORY_HTML}</article><section><h2>8 responses</h2>{COMMENTS_HTML}</section></main>",
        f"<article>{STORY_HTML}<section><h2>Comments (8)</h2>{COMMENTS_HTML}</section></article>",
        f"<div>{STORY_HTML}</div><ol class=commentlist>{f'<li><p>{DISTRACTOR_TEXT}' * 5}</ol>",
        f"<div>{STORY_HTML}</div><div class=side-bar><p>{DISTRACTOR_TEXT}</div>",
        f"<div class=a><p>{DISTRACTOR_TEXT}</p><button>OK</button></div><div class=b>{STORY_HTML}</div>",
        f"<article>{STORY_HTML}</article><article><h2><a href=/>Next</a></h2><p>{DISTRACTOR_TEXT}</article>",
        f"<article>{STORY_HTML}<div aria-label=Advertisement>{DISTRACTOR_TEXT}</div></article>",
    ],
)
def test_removes_boilerplate_without_standard_class_names(page):
    assert extract(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div><h1>Forum</h1><div>{COMMENTS_HTML}</div></div>",
        f"<article>{STORY_HTML}<div>{COMMENTS_HTML}</div></article>",
        f"<div>{STORY_HTML}<div>{COMMENTS_HTML}</div></div>",
        f"<article><h1>Flood</h1><h5>3 comments</h5>{BODY_HTML}</article>",
        f"<article>{STORY_HTML}<h2>Comments from the mayor</h2><p>{DISTRACTOR_TEXT}</article>",
    ],
)
def test_keeps_content_that_resembles_comments(page):
    assert extract(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


COPYRIGHT_HTML = (
    "<p>Copyright 2025 by the Valley Courier, all rights reserved, no reprints.</p>"
)


@pytest.mark.parametrize(
    "article",
    [
        BODY_HTML,
        STORY_HTML,
        f"<h2>Flood</h2>{BODY_HTML}",
        f"<article>{STORY_HTML}</article>",
    ],
)
@pytest.mark.parametrize(
    "page",
    [
        f"<div class='site header-fixed'>{{}}</div>{COPYRIGHT_HTML}",
        f"<form>{{}}</form><div>{COPYRIGHT_HTML}</div>",
        "<div class='layout sidebar-right'>{}</div>",
        f"<form><div id=menu-pusher><div>{{}}</div><div class=sidebar>{f'<p>{DISTRACTOR_TEXT}' * 9}</div></form>{COPYRIGHT_HTML}",
    ],
)
def test_extracts_article_inside_boilerplate_like_wrapper(page, article):
    assert extract(page.format(article)) == extract(article) != ""


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "part",
    [
        f"<section id=related-work><h2>Related work</h2><p>{DISTRACTOR_TEXT}</p></section>",
        f"<section id=social-impact>{f'<p>{DISTRACTOR_TEXT}</p>' * 9}</section>",
        "<p>It closed at <span class=share-price>41.20</span> today, <a class=ad href=/>up</a> a little.</p>",
        "<table><tr class=header><th>Year<td class=header>Height<tr><td>2024<td class=share-value>3.1</table>",
    ],
)
def test_keeps_content_with_boilerplate_keywords_in_id_or_class(container, part):
    page = f"<{container}>{STORY_HTML}{part}</{container}>"
    assert extract(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_keeps_lead_paragraph_in_article_header():
    page = f"<article><header><h1>Flood</h1><p>By us</p><p>{DISTRACTOR_TEXT}</p></header>{BODY_HTML}</article>"
    assert (
        extract(page) == f"Flood {DISTRACTOR_TEXT} {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{STORY_HTML}</div><div class=sidebar-right>{f'<p>{DISTRACTOR_TEXT}' * 20}</div>",
        f"<div class=site-header><h1>Courier</h1><p>{DISTRACTOR_TEXT}</div><div>{STORY_HTML}</div>",
        f"<article>{STORY_HTML}<div class=newsletter-cta><h3>Join</h3><p>{DISTRACTOR_TEXT}</p><form></form></div></article>",
        f"<article>{STORY_HTML}<span class=sponsored>{DISTRACTOR_TEXT}</span><p class=ad-label>Advertisement</article>",
        f"<div>{STORY_HTML}</div><section id=cookie-policy><h2>Cookies</h2>{f'<p>{DISTRACTOR_TEXT}' * 9}</section>",
    ],
)
def test_prefers_article_over_likely_boilerplate_of_any_length(page):
    assert extract(page) == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"


@pytest.mark.parametrize(
    "article",
    ["<article><p>Flood Soon.</p>{}</article>", "<div><h1>Flood</h1><p>Soon.</div>{}"],
)
@pytest.mark.parametrize(
    "furniture",
    [
        f"<form><h3>Join</h3><p>{DISTRACTOR_TEXT}<p>{DISTRACTOR_TEXT}</form>",
        f"<div class=sidebar-right><p>{DISTRACTOR_TEXT}<p>{DISTRACTOR_TEXT}</div>",
        f"<section class=comments-pane><h2>Discussion</h2><article><p>{DISTRACTOR_TEXT}</article></section>",
        f"<p class=promo-offer>{DISTRACTOR_TEXT}</p>",
    ],
)
def test_prefers_very_short_article_over_likely_boilerplate(article, furniture):
    assert extract(article.format(furniture)) == "Flood Soon."


def random_container(rng, name, depth):
    """Return a random (name, children) tree whose children are containers or (plain text, link text) paragraphs."""

    def make_paragraph():
        plain_text = (
            " ".join(
                rng.choices(
                    ["so,", "river", "rose", "overnight"], k=rng.randrange(12, 90)
                )
            )
            + "."
        )
        return plain_text, rng.choice(["", "", "more " * rng.randrange(30) + "here."])

    def make_child(index):
        return (
            random_container(rng, f"{name}_{index}", depth - 1)
            if depth and rng.random() < 0.5
            else make_paragraph()
        )

    return name, [make_child(index) for index in range(rng.randrange(1, 5))]


def markup(node):
    if isinstance(node[1], list):
        return f"<div id={node[0]}>{''.join(map(markup, node[1]))}</div>"
    return (
        f"<p>{node[0]} <a href=/>{node[1]}</a></p>" if node[1] else f"<p>{node[0]}</p>"
    )


def iter_paragraphs(node, depth=0):
    for child in node[1]:
        if isinstance(child[1], list):
            yield from iter_paragraphs(child, depth + 1)
        else:
            yield depth, " ".join(child).strip(), len(child[1]) + bool(child[1])


def reference_scores(node):
    paragraphs = list(iter_paragraphs(node))
    depth_weights = dict(enumerate([1, 1 / 2, 1 / 6, 1 / 9, 1 / 12]))
    content_score = sum(
        depth_weights.get(depth, 0) * (1 + min(len(text) / 100, 3) + text.count(","))
        for depth, text, _ in paragraphs
    )
    link_density = sum(link_chars for *_, link_chars in paragraphs) / sum(
        len(text) for _, text, _ in paragraphs
    )
    yield node[0], (
        content_score * (1 - link_density),
        " ".join(text for _, text, _ in paragraphs),
    )
    for child in node[1]:
        if isinstance(child[1], list):
            yield from reference_scores(child)


def test_scores_and_top_container_match_recursive_reference():
    for seed in range(200):
        tree = random_container(random.Random(seed), "c", depth=6)
        expected = dict(reference_scores(tree))
        assert container_scores(markup(tree)) == pytest.approx(
            {name: score for name, (score, _) in expected.items()}
        )
        assert max(expected.values())[1] in extract(markup(tree))


def test_keeps_all_article_blocks_in_order():
    page = (
        f"<article><header><h1>Flood</h1><span>Posted today</span></header><section>{BODY_HTML}</section><h2>So</h2>"
        "<ul><li>a<li><a href=/>b</a></ul><blockquote>c</blockquote>"
        "<table><tr><td>d<td>e</table>un<i>broken</i></article>"
    )
    assert (
        extract(page)
        == f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} So a b c d e unbroken"
    )


def test_decodes_html_entities_once_and_collapses_whitespace():
    assert (
        extract("<p>\n caf&eacute; &#x41;&#66; &amp;lt; \t 1 < 2 &lt;b&gt; AT&T")
        == "café AB &lt; 1 < 2 <b> AT&T"
    )


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<html></html>",
        f"<nav>{LINKS_HTML}</nav><footer>{DISTRACTOR_TEXT}</footer>",
        LINKS_HTML,
    ],
)
def test_returns_empty_text_for_pages_without_article(page):
    assert extract(page) == ""


TAGS = re.findall(
    "<[^>]*>",
    f"{LINKS_HTML}{STORY_HTML}<td><div></div><b><br/><h2></h2><form><article><header><svg>",
)


@given(st.lists(st.sampled_from([*TAGS, *"<>&#;![-x ", FIRST_PARAGRAPH, "Comments"])))
def test_handles_arbitrary_malformed_html(fragments):
    text = extract("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_pages_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, ""),
        (None, "u", "bare text", "bare text"),
        *[(2, "u", "<div>" * 50_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH)] * 2,
        (
            3,
            "u",
            BODY_HTML * 10_000,
            " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
        ),
        (4, "u", f"<p>&#{'1' * 5000}; {'<a ' * 50_000}", "�"),
    ]
    pages_df = with_conflicting_columns(
        frame(
            spark,
            f"{PAGES_SCHEMA}, text STRING",
            [(*row[:3], "theirs") for row in rows],
        )
    )
    assert_rows_equal(extract_pages(pages_df), [(*row[:2], row[3]) for row in rows])
    assert extract_pages(frame(spark, PAGES_SCHEMA, [])).count() == 0


def test_query_matches_reference_on_sample_pages(spark, data_dir):
    expected = []
    for page_id, url, page in stored(data_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, data_dir), expected)
