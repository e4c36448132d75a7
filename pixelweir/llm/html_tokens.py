"""Tokenize HTML into a well-nested tree of block elements and the text nodes between their tags."""

import re
from html import unescape

TEXT, LINK = "#text", "#link"

# Block tag categories: containers of other blocks, prose, and boilerplate or embedded content.
CONTAINER_TAGS = frozenset("div section article main table tr td center".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = HEADING_TAGS | set(
    "p blockquote pre ul ol li dl dt dd th caption figure figcaption address summary".split()
)
BOILERPLATE_TAGS = frozenset(
    "nav header footer aside form dialog menu button select noscript template svg iframe".split()
)
_BLOCK_TAGS = CONTAINER_TAGS | _PROSE_TAGS | BOILERPLATE_TAGS
_BREAK_TAGS = frozenset("br hr body details fieldset".split())
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}
# Deeper elements still split text blocks, but their text is attached to the ancestor at this depth.
_MAX_DEPTH = 64

# Keywords in an element's class, id or role that indicate boilerplate or article content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising adsense sponsor sponsored promo banner cookie cookies consent
    gdpr notice alert dialog popup modal comment comments reply replies discussion disqus sidebar side aside widget
    complementary menu nav navbar navigation breadcrumb breadcrumbs pagination header masthead footer foot contentinfo
    copyright share sharing social related recommended newsletter subscribe signup login search byline hidden""".split()
)
_ARTICLE_WORDS = frozenset("article main content post entry story".split())
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Matches a comment, raw text element, tag or declaration. Each can match to end of input, which avoids backtracking.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_SERIAL_NUMBER_PATTERNS = {
    "class": re.compile(r"\d{3,}"),
    "id": re.compile(r"\d+"),
    "role": re.compile(r"\d+"),
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class Token:
    """An element with ``children``, or a text node with ``text``.

    An element's ``label`` is its ``tag`` followed by its class, id and role names. A text node's label indicates
    whether it is mostly link text.
    """

    __slots__ = ("tag", "label", "children", "text")

    def __init__(self, tag: str, label: str, text: str = ""):
        self.tag = tag
        self.label = label
        self.children = []
        self.text = text


def tokenize(html: str) -> Token:
    """Parse a page and return its body token.

    Missing end tags are inferred and unmatched ones are ignored. Scripts and styles are dropped.
    """
    open_elements = [Token("div", "body")]
    text_buffer, n_link_chars, in_link = [], 0, False

    def flush_text() -> None:
        nonlocal n_link_chars
        if text := " ".join("".join(text_buffer).split()):
            open_elements[-1].children.append(
                Token(TEXT, LINK if 2 * n_link_chars > len(text) else TEXT, text)
            )
        text_buffer.clear()
        n_link_chars = 0

    parts = [None, None, None, None, *_MARKUP_PATTERN.split(html)]
    for closing, tag, attributes, text in zip(
        parts[1::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if text_buffer:
                flush_text()
            if closing:
                in_link = False
                _close_element(open_elements, tag)
            elif tag in _BLOCK_TAGS and not (
                tag in BOILERPLATE_TAGS and attributes.endswith("/")
            ):
                _open_element(open_elements, tag, attributes)
        if text:
            text_buffer.append(
                unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
                if "&" in text
                else text
            )
            n_link_chars += len(text_buffer[-1].strip()) + 2 if in_link else 0
    flush_text()
    return open_elements[0]


def infer_roles(label: str) -> list[str]:
    """Infer an element's roles from keywords in its label: any of 'article', 'aside' (boilerplate) and 'header'."""
    words = {word.lower() for word in _WORD_PATTERN.findall(label)}
    matches = {
        "article": words & _ARTICLE_WORDS,
        "aside": words & _BOILERPLATE_WORDS,
        "header": "header" in words,
    }
    return [role for role in matches if matches[role]]


def _open_element(open_elements: list[Token], tag: str, attributes: str) -> None:
    while open_elements[-1].tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
        open_elements.pop()
    if len(open_elements) < _MAX_DEPTH:
        element = Token(
            tag, " ".join([tag, *_names(attributes)]) if attributes else tag
        )
        open_elements[-1].children.append(element)
        open_elements.append(element)


def _close_element(open_elements: list[Token], tag: str) -> None:
    for depth in range(len(open_elements) - 1, 0, -1):
        if open_elements[depth].tag == tag:
            del open_elements[depth:]
            return


def _names(attributes: str) -> list[str]:
    """Return an element's sorted class, id and role names, including 'hidden' if the element is hidden.

    Serial numbers are stripped because they vary between pages.
    """
    names = set()
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _SERIAL_NUMBER_PATTERNS:
            names.update(
                _SERIAL_NUMBER_PATTERNS[name].sub("", value.strip("\"'")).split()
            )
        elif (
            name == "hidden" or name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            names.add("hidden")
    return sorted(names)
