"""Extract text lines from a web page and classify them using its HTML markup."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

# Prose tags hold running text, block tags end a line, void tags have no end tag, and non-text tags hold no body text.
PROSE_TAGS = {
    "blockquote",
    "dd",
    "dt",
    "figcaption",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "li",
    "p",
    "pre",
    "td",
    "th",
}
BLOCK_TAGS = PROSE_TAGS | set(
    "address article aside body caption center details dialog div dl fieldset figure footer form header hgroup hr html "
    "legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)

# Maps a start tag to the open elements it implicitly closes. Any block tag also closes an open paragraph.
IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Tags and class, id or role keywords that identify the boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related replies reply search share sharing sidebar social sponsor sponsored subscribe widget".split()
)

# Minimum fraction of linked characters in a link line, and minimum fraction of the page text in a declared article.
LINK_DENSITY_THRESHOLD = 0.7
MIN_ARTICLE_SHARE = 0.1

# Numeric character references too long for Python to convert. Unless zero-padded, they are far outside Unicode.
OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=[0-9]{99})0*([0-9]{1,9})[0-9]*")

IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Line(NamedTuple):
    """A block of text. Plain prose lines under the same parent share a ``passage`` id, which is None for non-prose."""

    text: str
    passage: int | None
    is_declared: bool


class Page(NamedTuple):
    """A page's candidate article ``lines``, with its title and ``h1`` headings concatenated as ``headline``."""

    headline: str
    lines: list[Line]


@dataclass(eq=False, slots=True)
class _Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    names: str
    number: int
    first: int
    end: int = 0
    parent: "_Element | None" = field(default=None, repr=False)
    is_shown: bool = True
    is_link: bool = False
    in_article: bool = False


def parse_page(html: str, trust_markup: bool = True) -> Page:
    """Split possibly malformed ``html`` into lines, decoding character references and collapsing whitespace.

    If ``trust_markup`` is set, drop lines that the markup identifies as boilerplate or places outside the article.
    """
    parser = _Parser()
    parser.feed(OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html))
    parser.close()
    texts, owners = parser.texts, parser.owners
    headings = [
        text for text, owner in zip(texts, owners, strict=True) if owner.tag == "h1"
    ]
    headline = " ".join(parser.title + headings)
    if not trust_markup:
        return Page(headline, [Line(text, None, False) for text in texts])

    layout = _PageLayout(parser)
    article_mask, is_declared = layout.article()
    lines = []
    for i in range(len(texts)):
        owner, is_link = owners[i], parser.is_link[i]
        if (
            article_mask[i]
            and layout.is_content[i]
            and (is_declared or owner.tag == "h1" or not is_link)
        ):
            is_prose = (
                owner.tag in PROSE_TAGS
                and not is_link
                and owner.parent.tag not in ("", "html", "body")
            )
            passage = (
                hash((owner.parent.number, *owner.names.encode())) if is_prose else None
            )
            is_plain = (
                is_prose
                and not owner.names
                and (owner.parent.tag == "article" or not owner.parent.names)
            )
            lines.append(
                Line(texts[i], passage, is_declared and (is_plain or owner.tag == "h1"))
            )
    return Page(headline, lines)


class _Parser(HTMLParser):
    """HTML parser that collects line ``texts``, the enclosing block of each line, and all ``blocks``."""

    def __init__(self) -> None:
        super().__init__()
        self.texts: list[str] = []
        self.owners: list[_Element] = []
        self.is_link: list[bool] = []
        self.title: list[str] = []
        self.blocks = [_Element("", "", 0, 0)]
        self._open, self._open_blocks = self.blocks[:], self.blocks[:]
        self._open_by_tag = defaultdict(list, {"": self.blocks[:]})
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if is_block := tag in BLOCK_TAGS:
            self._end_line()
            while self._open_blocks[-1].tag in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                self.handle_endtag(self._open_blocks[-1].tag)
        if tag in VOID_TAGS:
            self.handle_data(" " if tag == "br" else "")
            return

        outer = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        names = " ".join(
            filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
        )
        element = _Element(
            tag, names, len(self.blocks), len(self.texts), parent=self._open_blocks[-1]
        )
        is_hidden = (
            tag in NON_TEXT_TAGS
            or "hidden" in attributes
            or HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
        element.is_shown = outer.is_shown and not is_hidden
        element.is_link = outer.is_link or (tag == "a" and "href" in attributes)
        element.in_article = outer.in_article or outer.tag == "article"
        self._open.append(element)
        self._open_by_tag[tag].append(element)
        if is_block:
            self.blocks.append(element)
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        if not self._open_by_tag[tag]:
            return
        element = self._open_by_tag[tag][-1]
        # Closing an inline formatting tag does not close a block that is still open inside it.
        if (
            tag in BLOCK_TAGS
            or element.parent is self._open_blocks[-1]
            or element.is_link
            or not element.is_shown
        ):
            while self._close_innermost() is not element:
                pass

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.is_shown:
            self._pieces.append(data)
            self._linked += element.is_link and len(data.strip())
        elif element.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` sections as browsers do; the standard library parser fails on unknown keywords in them."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        super().close()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> _Element:
        if self._open[-1] is self._open_blocks[-1]:
            self._end_line()
            self._open_blocks.pop().end = len(self.texts)
        return self._open_by_tag[self._open.pop().tag].pop()

    def _end_line(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.texts.append(text)
            self.owners.append(self._open_blocks[-1])
            self.is_link.append(self._linked >= LINK_DENSITY_THRESHOLD * len(text))
        self._pieces, self._linked = [], 0


class _PageLayout:
    """Layout analysis of a parsed page. ``is_content`` flags the lines that are not boilerplate."""

    def __init__(self, page: _Parser) -> None:
        self.page = page
        self._weigh([True] * len(page.texts))
        self.is_content = [
            not in_boilerplate
            for in_boilerplate in self._inside(filter(self._is_furniture, page.blocks))
        ]
        self._weigh(self.is_content)

    def article(self) -> tuple[list[bool], bool]:
        """Return a mask of the article's lines, and whether the article is declared with an ``<article>`` tag."""
        blocks = [block for block in self.page.blocks if self._share(block) > 0]
        articles = [block for block in blocks if block.tag == "article"]
        articles = [
            block for block in articles if self._has_top_heading(block)
        ] or articles
        if sum(map(self._share, articles)) >= MIN_ARTICLE_SHARE or any(
            map(self._has_top_heading, articles)
        ):
            return self._inside(articles), True

        # Fall back to the innermost <main> or block with an h1 and most of the text, plus any matching siblings.
        containers = [
            block for block in blocks if block.tag == "main" or self._is_frame(block)
        ]
        if not containers:
            return [True] * len(self.page.texts), False
        signature = containers[-1].parent, containers[-1].tag, containers[-1].names
        return (
            self._inside(
                block
                for block in blocks
                if (block.parent, block.tag, block.names) == signature
            ),
            False,
        )

    def _is_furniture(self, block: _Element) -> bool:
        words = (
            {word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(block.names)}
            if block.names
            else set()
        )
        if block.tag in ("html", "body", "main") or (
            block.tag == "article" and self._has_top_heading(block)
        ):
            return False
        if (
            block.tag in BOILERPLATE_TAGS
            or words & BOILERPLATE_KEYWORDS
            or (block.tag == "article" and block.in_article)
        ):
            return not self._is_frame(block)
        return (
            "header" in (block.tag, *words)
            and not block.in_article
            and not self._has_top_heading(block)
        )

    def _is_frame(self, block: _Element) -> bool:
        return (
            self._has_top_heading(block)
            and block.end - block.first > 1
            and self._share(block) > 0.5
        )

    def _weigh(self, line_mask: list[bool]) -> None:
        lines = list(
            zip(
                self.page.texts,
                self.page.owners,
                self.page.is_link,
                line_mask,
                strict=True,
            )
        )
        self._characters = [
            0,
            *accumulate(
                len(text) * (keep and not is_link) for text, _, is_link, keep in lines
            ),
        ]
        self._top_headings = [
            0,
            *accumulate(keep and owner.tag == "h1" for _, owner, _, keep in lines),
        ]

    def _share(self, block: _Element) -> float:
        return (self._characters[block.end] - self._characters[block.first]) / max(
            self._characters[-1], 1
        )

    def _has_top_heading(self, block: _Element) -> bool:
        return self._top_headings[block.end] > self._top_headings[block.first]

    def _inside(self, blocks: Iterable[_Element]) -> list[bool]:
        depth_deltas = [0] * (len(self.page.texts) + 1)
        for block in blocks:
            depth_deltas[block.first] += 1
            depth_deltas[block.end] -= 1
        return [depth > 0 for depth in accumulate(depth_deltas[:-1])]
