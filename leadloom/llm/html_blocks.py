"""Parse HTML into a flat list of text blocks in a single pass, tolerating malformed markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in text layout, based on the HTML standard.
RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
IGNORED_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
SECTION_BREAK_TAGS = set(
    "article aside body center dialog div footer form header hr html main menu nav section td".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | SECTION_BREAK_TAGS
    | set(
        """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup legend li ol p pre summary table
    tbody tfoot th thead tr ul""".split()
    )
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}

# Semantic tags and ARIA roles that identify page regions.
PERIPHERY, HEADER, UNMARKED, MAIN, ARTICLE = range(5)
LANDMARKS = {
    **dict.fromkeys(
        "aside complementary contentinfo dialog footer menu nav navigation search".split(),
        PERIPHERY,
    ),
    **dict.fromkeys(("banner", "header"), HEADER),
    "main": MAIN,
    "article": ARTICLE,
}
# Containers whose class and id are scored, words that indicate boilerplate, and neutral words to ignore.
NAME_HINT_TAGS = set("article div ins ol p section ul".split())
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle adsense advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar signup sponsor sponsored subscribe widget""".split()
)
NEUTRAL_WORDS = set(
    """area bar block bottom box buttons container inline inner item left links list main page posts reader right
    section site slot top unit user wrap wrapper""".split()
)

ATTRIBUTE_LIST_PATTERN = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    |<(?P<raw>{"|".join(RAW_TEXT_TAGS)})(?=[\s/>]){ATTRIBUTE_LIST_PATTERN}(?<!/)>(?P<content>.*?)(?:</(?P=raw)\b[^>]*>?|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{ATTRIBUTE_LIST_PATTERN})>?
    |<[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S++))?""")
NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]++|[A-Z]++")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*+(\d{8,})?")


class BoilerplateHint(NamedTuple):
    """A container's boilerplate score (0 to 1) and the index of its first block."""

    strength: float = 0.0
    start: int = 0


class Block(NamedTuple):
    """A text block. Consecutive blocks share a `run` ID unless a tag in `SECTION_BREAK_TAGS` separates them."""

    text: str
    words: int
    link_density: float
    tag: str = ""
    run: int = 0
    landmark: int = UNMARKED
    hint: BoilerplateHint = BoilerplateHint()


@dataclass(slots=True)
class Element:
    """State of an open element, inherited by its text. `block_tag` is its own tag or its nearest block ancestor's."""

    tag: str
    block_tag: str
    linked: bool = False
    unread: bool = False
    landmark: int = UNMARKED
    hint: BoilerplateHint = BoilerplateHint()


class Page:
    """A page parsed into its `title` and `blocks`. Only text that a browser would not render is excluded."""

    def __init__(self, html: str):
        self.title = ""
        self.blocks: list[Block] = []
        self._open = [Element("", "")]
        self._open_tags = Counter()
        self._pieces: list[str] = []
        self._linked = self._run = 0
        self._least_hint: BoilerplateHint | None = None
        position = 0
        for match in MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            if match["tag"] and match["end"]:
                self._end_tag(match["tag"].lower())
            elif match["tag"]:
                self._start_tag(match["tag"].lower(), match["attributes"])
            elif match["raw"] and match["raw"].lower() == "title" and not self.title:
                self.title = " ".join(_decode_entities(match["content"]).split())
        self._add_text(html[position:])
        self._end_block("html")

    def _add_text(self, text: str) -> None:
        if text and not (element := self._open[-1]).unread:
            self._pieces.append(_decode_entities(text))
            self._linked += (
                len("".join(self._pieces[-1].split())) if element.linked else 0
            )
            if not text.isspace():
                self._least_hint = min(self._least_hint or element.hint, element.hint)

    def _end_block(self, tag: str) -> None:
        if words := "".join(self._pieces).split():
            text, element = " ".join(words), self._open[-1]
            density = self._linked / (len(text) - len(words) + 1)
            hint = self._least_hint
            self.blocks.append(
                Block(
                    text,
                    len(words),
                    density,
                    element.block_tag,
                    self._run,
                    element.landmark,
                    hint,
                )
            )
        self._pieces, self._linked, self._least_hint = [], 0, None
        self._run += tag in SECTION_BREAK_TAGS

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block(tag)
        if tag in VOID_TAGS or (
            tag not in BLOCK_TAGS and tag != "a" and attribute_text.endswith("/")
        ):
            return
        while tag in BLOCK_TAGS and self._open[-1].block_tag in {
            "p",
            *IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._close()
        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        parent = self._open[-1]
        landmark = LANDMARKS.get(
            attributes.get("role"), LANDMARKS.get(tag, parent.landmark)
        )
        element_hint = BoilerplateHint(
            _boilerplate_hint_score(tag, attributes), len(self.blocks)
        )
        starts_main = landmark == MAIN != parent.landmark
        element = Element(
            tag,
            block_tag=tag if tag in BLOCK_TAGS else parent.block_tag,
            linked=parent.linked or (tag == "a" and "href" in attributes),
            unread=parent.unread or _is_non_content(tag, attributes),
            landmark=(
                landmark if starts_main or parent.landmark != PERIPHERY else PERIPHERY
            ),
            hint=element_hint if starts_main else max(element_hint, parent.hint),
        )
        self._open.append(element)
        self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block(tag)
        if self._open_tags[tag]:
            while self._close().tag != tag:
                pass

    def _close(self) -> Element:
        if (tag := self._open[-1].tag) in BLOCK_TAGS:
            self._end_block(tag)
        self._open_tags[tag] -= 1
        return self._open.pop()


def _decode_entities(text: str) -> str:
    if "&#" in text:
        text = OVERLONG_CHARREF_PATTERN.sub(
            lambda match: "&#65533" if match[1] else match[0][:3], text
        )
    return unescape(text)


def _is_non_content(tag: str, attributes: dict[str, str]) -> bool:
    style = attributes.get("style", "").replace(" ", "").lower()
    return (
        tag in IGNORED_TAGS
        or "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )


def _boilerplate_hint_score(tag: str, attributes: dict[str, str]) -> float:
    """Return the highest boilerplate word ratio of any class or id: 1 for `commentList`, 0.5 for `related-work`."""
    if tag not in NAME_HINT_TAGS or not attributes:
        return float(tag == "form")
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    word_sets = (
        {word.lower() for word in NAME_WORD_PATTERN.findall(name)} - NEUTRAL_WORDS
        for name in names
    )
    return max(
        (len(words & BOILERPLATE_WORDS) / len(words) for words in word_sets if words),
        default=0.0,
    )
