import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadloom.llm import queries
from leadloom.llm.__main__ import main
from leadloom.llm.html_examples import generate_training_blocks
from leadloom.llm.html_extraction import (
    extract_main_text,
    fit_block_classifier,
    label_blocks,
    get_main_text,
)
from leadloom.llm.html_features import BlockFeatures, extract_block_features
from tests.support import table, collect_sorted

BLOCK_CLASSIFIER = fit_block_classifier(generate_training_blocks())

# All pages, notices and reader comments in this file are synthetic test data.
TITLE = "Tides of the bay"
LONG_PARAGRAPH = (
    "The water rises twice a day and covers the flats where the birds feed, " * 3
    + "then it leaves."
)
BODY = f"<p>{LONG_PARAGRAPH}</p><p>Yes.</p><h2>Neap tides</h2><p>See the <a href=/t>tide table</a> for the times.</p><p>End"
ARTICLE_BLOCKS = [
    TITLE,
    LONG_PARAGRAPH,
    "Yes.",
    "Neap tides",
    "See the tide table for the times.",
    "End",
]
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/c>Contact us</a></ul>"
COOKIE_NOTICE = "We use cookies to improve your visit, and by reading on you agree to all of our terms and conditions."
COMMENT = f"<div><a href=/u>reader</a><p>{'I have lived here for years and never saw it like that. ' * 9}</p></div>"
LAYOUTS = {
    "semantic": f"""<header><h1>Bay Post</h1>{MENU}</header><main><article><header><h1>{TITLE}</h1></header>{BODY}
        <aside>{COOKIE_NOTICE}</aside><section class=comments><article>{COMMENT}</article></section></article></main>
        <footer>{COOKIE_NOTICE}</footer>""",
    "named divisions": f"""<body class=has-sidebar><div id=cookieNotice>{COOKIE_NOTICE}</div><div class=top-nav>{MENU}</div>
        <div class=post><h1>{TITLE}</h1><div class=entry>{BODY}</p><div class="ad slot">{COOKIE_NOTICE}</div></div></div>
        <div id=comments>{COMMENT}</div><div class=sidebar><p>{COOKIE_NOTICE}</div>""",
    "nameless divisions": f"""<div class=x1>{MENU}</div><div class=x2>{COOKIE_NOTICE}</div><div class=x3><h1>{TITLE}</h1>{BODY}
        </div><div class=x4><h3>Replies</h3>{COMMENT * 3}</div><div class=x5>{COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td>{MENU}<td><h2>{TITLE}</h2>{BODY}<td>{COOKIE_NOTICE}<tr><td colspan=3>© Bay Post</table>""",
    "flat": f"{MENU}<h1>{TITLE}</h1>{BODY}</p>{MENU}<p>© Bay Post</p>",
    "wrapped in a form": f"<form><nav>{MENU}</nav><div><h1>{TITLE}</h1>{BODY}</div><div>{COOKIE_NOTICE}</div></form>",
    "linked heading": f"""<div><h1>Bay Post</h1>{MENU}</div><p>{COOKIE_NOTICE}</p>
        <article><h1><a href=/tides>{TITLE}</a></h1>{BODY}</article>""",
    "heading apart": f"<div>{MENU}</div><h1>{TITLE}</h1><div>{BODY}</div><div>{COOKIE_NOTICE}</div>",
    "sections": f"""<div>{MENU}</div><div role=main><h1>{TITLE}</h1><section>
        {BODY.replace("<h2>", "</section><section><h2>")}</section><form><p>{COOKIE_NOTICE}</form></div><div>{COOKIE_NOTICE}</div>""",
}
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <article> <main> <nav> <li> <td> <a\thref> <b> x y. < &#".split(
    " "
)
PATHOLOGICAL_FRAGMENTS = [
    "<div>x",
    "</i>x",
    "<b>",
    "<a href='",
    '<p a="',
    "<!--",
    "<script ",
    "<li>x",
    "&#11",
]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(layout):
    assert (
        get_main_text(
            f"<title>{TITLE} | Bay Post</title>{LAYOUTS[layout]}", BLOCK_CLASSIFIER
        ).split("\n")
        == ARTICLE_BLOCKS
    )


@pytest.mark.parametrize(
    "wrapper",
    [
        '<div class="content-sidebar-wrap"><main><article>{}</article></main></div>',
        '<article class="post comments-open">{}</article>',
        "<div class=sidebar-wrapper><article>{}</article></div>",
        "<div id=comments>{}</div>",
    ],
)
@pytest.mark.parametrize("menus", [0, 1, 20])
def test_extracts_article_regardless_of_wrapper_class_or_id(wrapper, menus):
    page = MENU * menus + wrapper.format(f"<h1>{TITLE}</h1>{BODY}") + MENU * menus
    assert get_main_text(page, BLOCK_CLASSIFIER).split("\n") == ARTICLE_BLOCKS


@pytest.mark.parametrize(
    "markup, kept",
    [
        (
            '<p>Do <span class="search-highlight">not</span> mix <ins class=ad>them</ins>.</p>',
            ["Do not mix them."],
        ),
        (
            f'<section id="related-work"><h2>Related work</h2><p>{LONG_PARAGRAPH}</p></section>',
            ["Related work", LONG_PARAGRAPH],
        ),
        (
            '<section id="social-history"><p>Lives alone.</p></section>',
            ["Lives alone."],
        ),
        (
            '<h2 id="binary-search">Binary search</h2><h2 id=cookies>Cookies</h2>',
            ["Binary search", "Cookies"],
        ),
        (
            '<pre><code>x = 1 <span class="hljs-comment"># one</span></code></pre>',
            ["x = 1 # one"],
        ),
        (
            '<table><tr class="header"><th>Day<th>Tide<tr><td>Monday<td>4 m</table>',
            ["Day", "Tide", "Monday", "4 m"],
        ),
        (f"<div class=commentList>{COMMENT}</div>", []),
        (f"<ol class=commentList><li>{COOKIE_NOTICE}</ol>", []),
        ('<ins class="adsbygoogle">Buy boats now, the best in the bay.</ins>', []),
        (
            f"<div class=adsbygoogle>{COOKIE_NOTICE}</div><div id=cookieNotice><p>{COOKIE_NOTICE}</p></div>",
            [],
        ),
    ],
)
@pytest.mark.parametrize("opening", [[TITLE], []])
def test_keeps_content_and_drops_boilerplate_within_article(markup, kept, opening):
    page = f"{MENU}<article>{f'<h1>{TITLE}</h1>' * len(opening)}<p>{LONG_PARAGRAPH}</p>{markup}<p>{LONG_PARAGRAPH}</p></article>"
    assert get_main_text(page, BLOCK_CLASSIFIER).split("\n") == [
        *opening,
        LONG_PARAGRAPH,
        *kept,
        LONG_PARAGRAPH,
    ]


@pytest.mark.parametrize("seed", range(3))
def test_classifier_keeps_all_article_text_across_training_seeds(seed):
    rng = random.Random(seed)
    classifier = fit_block_classifier(generate_training_blocks(seed))
    tags = [
        "p",
        "p",
        "div",
        "h2",
        "h3",
        "li",
        "pre",
        "blockquote",
        "td",
        "section",
        "figcaption",
    ]
    for _ in range(300):
        lengths = [int(3 ** rng.uniform(-1, 6)) for _ in range(rng.randint(1, 9))]
        texts = ["word " * length + rng.choice(["end", "end."]) for length in lengths]
        tagged_texts = zip([rng.choice(["h1", "p"]), *rng.choices(tags, k=9)], texts)
        article = "".join(f"<{tag}>{text}</{tag}>" for tag, text in tagged_texts)
        page = f"<nav>{MENU}</nav><article>{article}</article><footer>{COOKIE_NOTICE}</footer>"
        assert get_main_text(page, classifier).split("\n") == texts


def test_classifier_requires_word_count_and_link_density_features():
    zeroed_features = {
        name: 0
        for name in BlockFeatures._fields
        if "words" in name or "link_density" in name
    }
    examples = list(generate_training_blocks())
    ablated_classifier = fit_block_classifier(
        (features._replace(**zeroed_features), label) for features, label in examples
    )
    baseline_errors, ablated_errors = (
        sum(classifier(features) != label for features, label in examples)
        for classifier in (BLOCK_CLASSIFIER, ablated_classifier)
    )
    assert ablated_errors > 5 * baseline_errors
    assert (
        get_main_text(LAYOUTS["flat"], ablated_classifier).split("\n") != ARTICLE_BLOCKS
    )


def test_uses_length_and_neighbour_link_density_without_containers():
    page = f"{MENU}<p>Most read today</p>{MENU}<p>{LONG_PARAGRAPH}</p>{MENU}<p>More from us.</p>{MENU}"
    assert get_main_text(page, BLOCK_CLASSIFIER) == LONG_PARAGRAPH


def test_keeps_short_blocks_between_links_inside_article_tag():
    assert (
        get_main_text(
            f"{MENU}<article><h1>{TITLE}</h1>{MENU}<p>Yes</p></article>",
            BLOCK_CLASSIFIER,
        )
        == f"{TITLE}\nYes"
    )


def test_cli_writes_output(spark, sample_folder, tmp_path):
    main(["page-main-texts", f"--tables={sample_folder}", f"--output={tmp_path}/texts"])
    assert (
        spark.read.parquet(f"{tmp_path}/texts").count()
        == queries.read(spark, sample_folder, "pages").count()
    )


def test_query_extracts_exact_article_text_from_sample_pages(spark, sample_folder):
    expected = []
    for page_id, url, page in collect_sorted(
        queries.read(spark, sample_folder, "pages")
    ):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", page)[1].replace("<b>", ""),
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page_id, url, text, len(text)))
        assert (
            get_main_text(
                re.sub(r'<(/?)(nav|article|footer|div class="ad")>', r"<\1div>", page),
                BLOCK_CLASSIFIER,
            )
            == text
        )
    assert collect_sorted(queries.page_main_texts(spark, sample_folder)) == expected


def test_parses_markup_like_a_browser():
    page = """<!DOCTYPE html><SCRIPT>if (a<b) write("</p><p>no")</script><!-- <p>no --><style>p>b{}</style>
        <P title="a > b">un<b>bro</b>ken &amp;amp; 1 < 2 &lt;i&gt; &#233;&#x20AC;&#00000000065;\n\t spaced<br>next
        <div hidden>no</div><div style="display: none"><p>no</p></div><button>no</button><p>open <a href=x"""
    assert [text for text, _ in extract_block_features(page)] == [
        "unbroken &amp; 1 < 2 <i> é€A spaced",
        "next",
        "open",
    ]


def test_block_features_include_neighbour_statistics():
    _, (_, middle_features), _ = extract_block_features(
        "<p>a b c</p><p>ab <a href=x>cd</a></p><p><a href=y>link</a></p>"
    )
    assert middle_features[:6] == (2, 0.5, 3, 0.0, 1, 1.0)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert set(get_main_text("".join(fragments), BLOCK_CLASSIFIER)) <= set(
        "".join(fragments)
    ) | {"\n", " "}


@pytest.mark.parametrize("piece", PATHOLOGICAL_FRAGMENTS)
def test_parses_pathological_markup_in_linear_time(piece):
    start_time = time.process_time()
    get_main_text(piece * 30_000 + "1" * 5000, BLOCK_CLASSIFIER)
    assert time.process_time() - start_time < 5


def test_classifier_can_be_trained_on_custom_labels():
    page = f"{MENU}<p>{LONG_PARAGRAPH}</p>"
    menu_classifier = fit_block_classifier(
        label_blocks(page, "Home\nNews\nContact us"), min_leaf=1
    )
    assert get_main_text(page, menu_classifier) == "Home\nNews\nContact us"


def test_handles_edge_case_rows(spark):
    schema = "page_id long, html string, text string, words string"
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        *[(4, "Bare text.")] * 2,
        (5, f"<p>{LONG_PARAGRAPH}" * 5000),
    ]
    extracted = extract_main_text(
        table(spark, schema, [(*row, "lost", "mine") for row in rows])
    )
    expected_texts = [
        "",
        "",
        "",
        "Bare text.",
        "Bare text.",
        "\n".join([LONG_PARAGRAPH] * 5000),
    ]
    assert collect_sorted(extracted) == [
        (row[0], text, "mine") for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(table(spark, schema, [])).count() == 0
