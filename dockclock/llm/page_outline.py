"""Parse a web page into containers and text blocks, and flag its boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Candidate article containers, followed by other elements that group blocks or are blocks.
CONTAINER_TAGS = frozenset("article center div form main section td".split())
GROUPING_TAGS = CONTAINER_TAGS | {
    "blockquote",
    "details",
    "dl",
    "figure",
    "header",
    "ol",
    "table",
    "ul",
}
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | set(
    "address caption dd dt figcaption hr li p pre summary th tr".split()
)
# Void elements, and elements whose content is not prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr header masthead "
    "menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended "
    "related replies reply share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
# A class with one of these words describes a layout or a topic, as in "has-sidebar" or "tag-ads".
QUALIFIERS = frozenset("category has no tag with without".split())
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
BLOCK_TAGS = GROUPING_TAGS | PARAGRAPH_TAGS | BOILERPLATE_TAGS

NAME_TOKEN_REGEX = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
GENERATED_NAME_REGEX = re.compile(r"[^\W_]*\d[a-zA-Z][^\W_]*|\d+")
HIDDEN_STYLE_REGEX = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Prose counts fully toward its own container, and with this weight toward the parent container.
PARENT_WEIGHT = 0.5
HEADLINE_BONUS = ARTICLE_BONUS = 2.5
MENU_LINK_DENSITY = 0.8


@dataclass(eq=False)
class Element:
    """An HTML element with aggregate statistics for its content."""

    tag: str
    step: str
    parent: Element | None
    furniture: bool = False
    unseen: bool = False
    in_article: bool = False
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    has_headline: bool = False
    prose: float = 0.0


class Outline(HTMLParser):
    """HTML parser that scores a page's containers and extracts their text by path."""

    def __init__(self, html: str):
        super().__init__()
        self._open = [Element("body", "body", None)]
        self._n_open: Counter[str] = Counter()
        self._elements = self._open[:]
        # Text fragments paired with their enclosing element; None marks a block boundary.
        self._pieces: list[tuple[Element, str] | None] = []
        self.feed(html.removeprefix("\ufeff"))
        self.close()
        self._weigh()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._pieces.append(None)
        if tag in BLOCK_TAGS:
            if self._n_open["p"] and not self._open[-1].unseen:
                self.handle_endtag("p")
            while self._open[-1].tag == "p" or tag in IMPLICITLY_CLOSED_BY.get(
                self._open[-1].tag, ()
            ):
                self.handle_endtag(self._open[-1].tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        parent = self._open[-1]
        element = Element(
            tag,
            tag,
            parent,
            tag in BOILERPLATE_TAGS,
            parent.unseen or tag in NON_TEXT_TAGS,
        )
        element.in_article = parent.in_article or tag in ("article", "main")
        element.n_links = int(tag == "a")
        if attrs:
            _parse_attributes(element, {name: value or "" for name, value in attrs})
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and not self._open[-1].unseen:
            self._pieces.append(None)
        # A misnested inline end tag must not close a block opened inside that element.
        while self._n_open[tag]:
            if (
                self._open[-1].tag in BLOCK_TAGS
                and tag not in BLOCK_TAGS
                and tag not in NON_TEXT_TAGS
            ):
                return
            closed_tag = self._open.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.unseen:
            self._pieces.append((element, data))
            n_chars = len(data.strip())
            element.n_chars += n_chars
            element.has_headline |= bool(n_chars and self._n_open["h1"])
            if self._n_open["a"]:
                element.n_link_chars += n_chars
            else:
                element.prose += n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as a comment, as browsers do; the standard parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _weigh(self) -> None:
        """Classify boilerplate, and propagate the other elements' statistics to their parents."""
        page_chars = sum(element.n_chars for element in self._elements)
        for element in reversed(self._elements[1:]):
            parent = element.parent
            if element.has_headline or element.tag == "main":
                # Page wrappers and article headings are not boilerplate, regardless of their names.
                wraps_page = (
                    element.tag in CONTAINER_TAGS and element.n_chars * 2 > page_chars
                )
                element.furniture &= not (wraps_page or _is_article_heading(element))
            elif (
                element.tag in GROUPING_TAGS
                and element.tag != "article"
                and element.n_links > 1
            ):
                element.furniture |= (
                    element.n_link_chars > MENU_LINK_DENSITY * element.n_chars
                )
            if not element.furniture:
                parent.n_chars += element.n_chars
                parent.n_link_chars += element.n_link_chars
                parent.n_links += element.n_links
                parent.has_headline |= element.has_headline
                weight = PARENT_WEIGHT if element.tag in CONTAINER_TAGS else 1
                parent.prose += weight * element.prose

    def _outside_furniture(self, roots: list[Element]) -> set[Element]:
        """Return ``roots`` and their descendants, excluding boilerplate subtrees."""
        reachable = set(roots)
        for element in self._elements:
            if element.parent in reachable and not element.furniture:
                reachable.add(element)
        return reachable

    def best_path(self) -> str | None:
        """Return the normalised path of the top-scoring container, or None if it has no prose."""
        body = self._elements[0]
        content_elements = self._outside_furniture([body])
        containers = [
            e
            for e in reversed(self._elements)
            if e.tag in CONTAINER_TAGS and e in content_elements
        ]
        best = max([*containers, body], key=_score_element)
        if not best.prose:
            return None
        steps = []
        while best:
            if best.tag in CONTAINER_TAGS or best is body:
                steps.append(best.step)
            best = best.parent
        return " ".join(reversed(steps))

    def text_at(self, path: str) -> str | None:
        """Return the non-boilerplate text of the containers at ``path``, or None if none match.

        Sections, and containers with the same class, are treated as parts of one article. Other
        containers that share a path are unrelated, so only the top-scoring one is used.
        """
        steps = path.split(" ")
        depths = {self._elements[0]: 1}
        for element in self._elements:
            if element.parent in depths and not element.furniture:
                depth = depths[element.parent]
                if element.tag not in CONTAINER_TAGS:
                    depths[element] = depth
                elif steps[depth : depth + 1] == [element.step]:
                    depths[element] = depth + 1
        matches = [
            e
            for e, depth in depths.items()
            if depth == len(steps) and e.step == steps[-1]
        ]
        if not matches:
            return None
        if steps[-1] in CONTAINER_TAGS - {"section"}:
            matches = [max(matches, key=_score_element)]
        content_elements = self._outside_furniture(matches)
        blocks = [[]]
        for fragment in self._pieces:
            if fragment is None:
                blocks.append([])
            elif fragment[0] in content_elements:
                blocks[-1].append(fragment[1])
        return "\n\n".join(
            filter(None, (" ".join("".join(b).split()) for b in blocks if b))
        )


def _parse_attributes(element: Element, attrs: dict[str, str]) -> None:
    """Set an element's path step, visibility and boilerplate flag from its attributes.

    Numbers and hashes in classes and ids vary between pages, so they are replaced with wildcards.
    """
    normalised = GENERATED_NAME_REGEX.sub(
        "*", f"{attrs.get('class', '')} #{attrs.get('id', '')}"
    )
    names = {
        name: {word.lower() for word in NAME_TOKEN_REGEX.findall(name)}
        for name in normalised.split()
    }
    names = {
        name: words for name, words in names.items() if words and not words & QUALIFIERS
    }
    classes = sorted(name for name in names if not name.startswith("#"))
    element.step = ".".join([element.tag, *(classes or names)])
    element.unseen |= (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_REGEX.search(attrs.get("style", "")))
    )
    # Ignore heading ids, which are usually generated from the heading text.
    names_to_check = classes if element.tag in HEADING_TAGS else names
    element.furniture |= attrs.get("role") in BOILERPLATE_ROLES or any(
        names[name] & BOILERPLATE_WORDS for name in names_to_check
    )


def _is_article_heading(element: Element) -> bool:
    is_header = element.tag == "header" or "header" in element.step
    return element.tag == "h1" or is_header and element.in_article


def _score_element(element: Element) -> float:
    headline_bonus = HEADLINE_BONUS if element.has_headline else 1
    return (
        element.prose
        * headline_bonus
        * (ARTICLE_BONUS if element.tag == "article" else 1)
    )
