"""Generate the default synthetic training set for the block classifier.

Each handwritten layout is rendered several times with variable-length placeholder text, randomly omitting and
inserting boilerplate. The word `story` appears only in main text and is used to label the blocks.
"""

import random
import re
from collections.abc import Iterator

from leadloom.llm.html_features import BlockFeatures, extract_block_features

PAGES_PER_LAYOUT = 40
OMIT_PROBABILITY = 0.15
BOILERPLATE_TEMPLATES = (
    "<div class=ad>{text}</div>",
    "<div class=notice><p>{text}</p></div>",
    "<div class=comment>{author}<p>{text}</p></div>",
    "<p class=promo>{text}</p>",
    "<ul class=replies><li>{text}</ul>",
    "<br><ins class=ad>{text}</ins><br>",
)
BOILERPLATE_PROBABILITY = 0.3
BRAND_TEMPLATES = ("<div>{}</div>", "<h1>{}</h1>")
HEADLINE_TEMPLATES = ("<h1>{}</h1>", "<h2>{}</h2>", "<h1><a href=/>{}</a></h1>")
LAYOUT_TEMPLATES = (
    "<header>{brand}<nav>{menu}</nav></header><main><article>{headline}{body}</article></main><footer>{legal}</footer>",
    "<article>{headline}<div>{bar}</div>{body}<div class=related>{label}{teasers}</div>{body}</article>{teasers}",
    "<nav>{menu}</nav><div class=promo>{blurb}</div><article>{headline}{body}</article><footer>{blurb}</footer>",
    """<div class=cookie-notice>{blurb}</div><article><header>{headline}<p>{byline}</p></header>{body}
    <aside>{label}<p>{blurb}</p></aside>{body}<div class=ad>{blurb}</div>{body}<div>{bar}</div>
    <footer>{byline}</footer></article><section id=comments>{label}{comments}{form}</section>""",
    "<div>{bar}</div><p>{blurb}</p><article>{headline}{body}{teasers}</article><div>{comments}</div><p>{legal}</p>",
    """<div id=header>{brand}{menu}</div><div id=content>{headline}{body}<div class=share>{bar}</div></div>
    <div class=sidebar>{label}<p>{blurb}</p>{teasers}</div><div id=footer>{legal}</div>""",
    """<div>{brand}{menu}</div><div>{blurb}</div><div><div>{headline}{body}{bar}</div><div>{label}{teasers}</div></div>
    <div>{label}{comments}</div>{form}<div>{bar}<p>{legal}</p></div>""",
    "<div>{menu}</div><div>{body}{body}</div><div>{label}{teasers}</div><div>{legal}</div>",
    """<table><tr><td colspan=2>{bar}</td></tr><tr><td>{teasers}</td><td>{headline}{lines}</td></tr>
    <tr><td colspan=2>{legal}</td></tr></table>""",
    "{brand}{menu}{headline}{body}{label}{teasers}<p>{bar}</p><p>{legal}</p>",
    "<p>{bar}</p><hr>{headline}{lines}<hr><p>{bar}</p><p>{legal}</p>",
    """{bar}<p>{note}</p>{menu}{headline}{body}{bar}{passage}{teasers}<p>{note}</p>{bar}<p>{note}</p>{menu}
    <p>{legal}</p>""",
    "{menu}<p>{note}</p>{bar}{passage}{teasers}<p>{note}</p>{bar}<p>{legal}</p>",
    "<nav>{menu}</nav><article>{headline}{menu}{snippet}{teasers}{snippet}</article>",
    "<header>{menu}</header><article>{snippet}{body}</article>",
    "<div>{menu}</div><div>{snippet}{body}</div><div>{bar}</div>",
    "<div>{menu}</div><div>{headline}{menu}{snippet}{teasers}{snippet}</div><div>{bar}<p>other.</p></div>",
    "<nav>{menu}</nav>{headline}{body}{form}<footer>{legal}</footer>",
    "{menu}{headline}{body}{menu}<p>{legal}</p>",
    "{menu}{passage}{body}{teasers}{passage}{menu}",
    "<div class=content-sidebar>{menu}<main>{headline}{body}{rich}{boxed}</main><div>{label}{blurb}</div></div>",
    "<header>{brand}{blurb}</header><article>{headline}{boxed}{body}{rich}{rich}{boxed}</article><p>{blurb}</p>",
    "<article>{body}{rich}{boxed}{rich}<div class=comments><p>{blurb}</p>{comments}</div></article>",
    "<article>{headline}{snippet}{rich}{form}{rich}{rich}<nav>{label}{teasers}</nav>{rich}</article>",
    "<main>{headline}{rich}{rich}{rich}</main><div>{blurb}</div><aside>{label}<p>{blurb}</p></aside>",
    "<div>{menu}</div>{headline}<article>{body}{rich}</article><div>{label}{comments}</div>",
    "<div>{menu}</div>{headline}<div>{body}{boxed}</div><div>{blurb}</div><div>{legal}</div>",
    "<div>{bar}</div><div>{blurb}</div><div>{headline}{snippet}{snippet}</div><div>{blurb}</div>",
    "<div class=menu>{menu}</div><div>{headline}<div>{body}</div>{boxed}<div>{passage}{body}</div></div>{boxed}",
    "<table><tr><td>{menu}<td>{headline}{body}<td>{blurb}<tr><td>{legal}</table>",
    "<div>{brand}{menu}</div><div>{headline}{body}</div><div>{label}{comments}</div><div>{blurb}</div>",
    "{headline}{body}",
    "{bare}",
    "<div>{menu}</div><div class=sidebar-wrap>{passage}{body}{passage}</div><div>{bar}</div>",
    "<div>{menu}</div><div>{blurb}</div><div>{headline}{snippet}</div><div>{comments}</div><div>{blurb}</div>",
    "<div>{menu}</div><div>{blurb}</div><div>{headline}{snippet}</div><div>{blurb}</div>",
    "{body}",
)


def generate_training_blocks(seed: int = 0) -> Iterator[tuple[BlockFeatures, bool]]:
    """Yield `(features, is_main_text)` for every block in the synthetic pages."""
    rng = random.Random(seed)
    for layout in LAYOUT_TEMPLATES * PAGES_PER_LAYOUT:
        html = re.sub(
            r"\{(\w+)\}",
            lambda match: _randomize_section(_generate_section(match[1], rng), rng),
            layout,
        )
        yield from (
            (features, "story" in text)
            for text, features in extract_block_features(html)
        )


def _randomize_section(section: str, rng: random.Random) -> str:
    boilerplate = (
        _generate_section("boxed", rng)
        if rng.random() < BOILERPLATE_PROBABILITY
        else ""
    )
    return (
        section if "story" in section or rng.random() >= OMIT_PROBABILITY else ""
    ) + boilerplate


def _generate_section(name: str, rng: random.Random) -> str:
    def make_text(word: str, min_words: int, max_words: int) -> str:
        return " ".join(
            [word] * round(min_words * (max_words / min_words) ** rng.random())
        )

    def make_link(max_words: int) -> str:
        return f"<a href=/more>{make_text('other', 1, max_words)}{rng.choice(['', '', '.'])}</a>"

    def repeat(factory, min_count: int, max_count: int, separator: str = "") -> str:
        return separator.join(
            factory() for _ in range(rng.randint(min_count, max_count))
        )

    def make_subheading(word: str) -> str:
        return "<h{0}>{1}</h{0}>".format(rng.randint(2, 5), make_text(word, 1, 6))

    def make_sentence() -> str:
        return make_text("story", 1, 120) + rng.choice(["", ".", ".", "."])

    def make_paragraph() -> str:
        with_link = f"<p>{make_text('story', 2, 12)} <a href=/source>{make_text('story', 1, 6)}</a> {make_text('story', 1, 12)}</p>"
        bullet_list = (
            f"<ul>{repeat(lambda: '<li>' + make_text('story', 1, 12), 2, 4)}</ul>"
        )
        with_heading = f"{make_subheading('story')}<p>{make_text('story', 10, 90)}.</p>"
        variants = [
            with_link,
            with_link.replace("</p>", ".</p>"),
            bullet_list,
            with_heading,
            *[f"<p>{make_sentence()}</p>"] * 3,
        ]
        return rng.choice(variants) + rng.choice(
            ["", "", f"<p>{make_text('story', 1, 3)}</p>"]
        )

    def make_rich_content() -> str:
        table_rows = repeat(
            lambda: f"<tr><td>{make_text('story', 1, 3)}<td>{make_text('story', 1, 12)}",
            1,
            3,
        )
        attribute = rng.choice(
            ["", "id=related-work", "class=menu-of-the-day", "id=ad-hoc-networks"]
        )
        variants = [
            f"<table><tr><th>story<th>story{table_rows}</table>",
            f"<div>{make_sentence()}</div>",
        ]
        variants += [
            f"<div><{tag}>{make_sentence()}</{tag}></div>"
            for tag in ("pre", "blockquote")
        ]
        variants += [
            f"<section {attribute}>{make_subheading('story')}{repeat(make_paragraph, 1, 3)}</section>"
        ] * 3
        return rng.choice(variants)

    def make_headline() -> str:
        title = make_text("Top-story", 1, 12)
        return f"<title>{title}</title>{rng.choice(HEADLINE_TEMPLATES).format(title)}"

    def make_comment() -> str:
        author = rng.choice(["{}", "<div>{}</div>", "<p>{} other:</p>"]).format(
            make_link(2)
        )
        return f"<div>{author}<p>{make_text('other', 3, 200)}.</p></div>"

    def make_boilerplate() -> str:
        text = make_text("other", 1, 200) + rng.choice(
            ["", ".", ".", f". {make_link(3)}"]
        )
        return rng.choice(BOILERPLATE_TEMPLATES).format(text=text, author=make_link(2))

    factories = {
        "rich": make_rich_content,
        "boxed": make_boilerplate,
        "bare": make_sentence,
        "headline": make_headline,
        "body": lambda: f"<p>{make_text('story', 8, 120)}.</p>{repeat(make_paragraph, 0, 4)}",
        "passage": lambda: repeat(
            lambda: f"<p>{make_text('story', 14, 120)}.</p>", 1, 3
        ),
        "snippet": lambda: f"<p>{make_sentence()}</p>",
        "note": lambda: make_text("other", 1, 7) + rng.choice(["", ":", "."]),
        "lines": lambda: f"{make_text('story', 15, 120)}.<br><br>{repeat(make_sentence, 1, 6, '<br>')}",
        "brand": lambda: rng.choice(BRAND_TEMPLATES).format(
            rng.choice([make_link(3), make_text("other", 1, 3)])
        ),
        "menu": lambda: f"<ul>{repeat(lambda: '<li>' + make_link(3), 3, 7)}</ul>",
        "bar": lambda: repeat(lambda: make_link(2), 2, 6, " | "),
        "teasers": lambda: f"<ul>{repeat(lambda: '<li>' + make_link(12), 2, 5)}</ul>",
        "label": lambda: make_subheading("other"),
        "blurb": lambda: f"{make_text('other', 3, 50)}.",
        "byline": lambda: f"other {make_link(2)} other",
        "legal": lambda: f"{make_text('other', 3, 10)} {rng.choice(['', make_link(2)])}",
        "comments": lambda: repeat(make_comment, 1, 4),
        "form": lambda: f"<form><p>{make_text('other', 3, 20)}.</p><label>other</label><input name=address></form>",
    }
    return factories[name]()
