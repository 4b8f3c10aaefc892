"""Parse an HTML page into text blocks and score its containers for main content extraction."""

import re
from collections import Counter
from dataclasses import dataclass, field
from hashlib import blake2b
from html.parser import HTMLParser

# HTML tags grouped by their role in text extraction.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside center div footer form header main nav section table td".split()
)
_LIST_TAGS = set("dl menu ol ul".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = (_CONTAINER_TAGS | _LIST_TAGS | _HEADING_TAGS) | set(
    "address blockquote caption dd details dialog dt fieldset figcaption figure hr li p pre "
    "summary th tr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas iframe noscript object option script select style svg template textarea "
    "title video".split()
)
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Maps a start tag to the elements it implicitly closes when they are the innermost open block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role attribute that indicate boilerplate or main content.
_BOILERPLATE_KEYWORDS = set(
    "ad adbox ads adsense adslot advert advertisement advertising adverts alert aside banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disclaimer discussion disqus feedback foot footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice overlay pagination popup promo rail recommended "
    "related replies reply responses share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_CONTENT_KEYWORDS = set("article content entry main post story".split())
# These boilerplate keywords also appear on page-level wrappers, which may contain the article.
_WRAPPER_KEYWORDS = set(
    "foot footer form header menu modal nav rail side sidebar widget".split()
)
# Class names with these prefixes or suffixes describe a state or topic, not the element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with|without)[-_]\S*|\S*-(?:closed|enabled|open)\b)"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_NUMERIC_SUFFIX_PATTERN = re.compile(r"\d\S*")
# Generated names such as "f3ad09", which may contain a keyword like "ad" by accident.
_GENERATED_NAME_PATTERN = re.compile(
    r"(?<![A-Za-z\d])[A-Za-z]*+\d++[A-Za-z][A-Za-z\d]*"
)
# Input that HTMLParser fails on: marked sections and overlong numeric character references.
_UNPARSABLE_PATTERN = re.compile(r"(?<=<!)\[|(?<=&#\d{20})\d+")

_FURNITURE_WEIGHT = 0.02
_CONTENT_BONUS = 1.25
_ARTICLE_BONUS = 4
_NESTED_SHARE, _HEADLINE_EXTRA = 0.6, 2
_PARAGRAPH_CHARS = 80
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


@dataclass(slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    path: int = 0
    step: str = ""
    is_furniture: bool = False
    is_unseen: bool = False
    in_link: bool = False
    in_article: bool = False
    weight: float = 1.0
    bonus: float = 1.0
    n_chars: int = 0
    n_link_chars: int = 0
    n_links: int = 0
    n_paragraphs: int = 0
    prose: float = 0.0
    nested_prose: float = 0.0
    has_headline: bool = False
    # Text nodes and child elements in document order; None represents a line break.
    children: list = field(default_factory=list)

    @property
    def is_left_out(self) -> bool:
        """Whether this element is excluded from the text of its enclosing containers."""
        is_menu = (
            self.n_links >= _MENU_LINKS
            and self.n_link_chars > _MENU_LINK_SHARE * self.n_chars
            and (self.tag in _CONTAINER_TAGS or self.tag in _LIST_TAGS)
        )
        return self.is_furniture or is_menu

    @property
    def worth(self) -> float:
        """Text length excluding links and boilerplate.

        Text in nested containers is discounted unless this element has a headline.
        """
        return self.prose + self.nested_prose * (
            1 if self.has_headline else _NESTED_SHARE
        )

    @property
    def score(self) -> float:
        """Content score: ``worth`` weighted by tag and attribute keywords.

        Inside boilerplate, only elements with a headline or a content bonus are eligible.
        Paragraphs directly under a headline are boosted so that an article can outscore a longer
        comment section when no keyword distinguishes them.
        """
        is_eligible = self.weight == 1 or self.has_headline or self.bonus > 1
        headline_bonus = (
            _HEADLINE_EXTRA * self.prose * (self.has_headline and self.n_paragraphs > 1)
        )
        return (self.worth + headline_bonus) * self.weight * self.bonus * is_eligible


class Page(HTMLParser):
    """A parsed page. Accepts any input: missing end tags are implied and unmatched ones ignored.

    A container's path is a hash of the tags and class names from the root down to it. Numeric
    suffixes are stripped, so ``div.post-17`` and ``div.post-4711`` are the same path segment.
    """

    def __init__(self, html: str):
        super().__init__()
        self._root = self._current = _Element("", None)
        self._open_blocks = [self._root]
        self._n_open = Counter()
        self._containers: list[_Element] = []
        self.feed(_UNPARSABLE_PATTERN.sub("", html))
        self.close()
        while self._current is not self._root:
            self._close_current()

    def paths(self) -> set[int]:
        """Return the path hashes of all non-boilerplate containers."""
        return {container.path for container in self._containers}

    def best_path(self) -> tuple[int, str] | None:
        """Return the top-scoring container's path hash and path string; ties go to the first."""
        best = max([*self._containers, self._root], key=lambda element: element.score)
        if best is self._root or not best.score:
            return None
        segments, element = [], best
        while element:
            segments += [element.step] if element.step else []
            element = element.parent
        return best.path, ">".join(reversed(segments))

    def main_text(self, preferred_paths: list[int]) -> tuple[str, int | None]:
        """Return the text under the first preferred path found in the page, and that path's index.

        Falls back to the page's own best container if none of the paths is present.
        """
        paths = self.paths()
        for position, path in enumerate(preferred_paths):
            if path in paths:
                return self._text_under(path), position
        fallback = self.best_path()
        return (
            self._text_under(fallback[0]) if fallback else _extract_text([self._root])
        ), None

    def _text_under(self, path: int) -> str:
        matches = [
            container for container in self._containers if container.path == path
        ]
        best = max(matches, key=lambda container: container.score)
        # Containers sharing a class are parts of the same content; a tag alone does not imply that.
        if "." not in best.step:
            return _extract_text([best])
        return _extract_text(
            [container for container in matches if container.weight == best.weight]
        )

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while (
                innermost_tag := self._open_blocks[-1].tag
            ) == "p" or innermost_tag in implied_end_tags:
                self.handle_endtag(innermost_tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag in _VOID_TAGS:
            self._current.children += [None] if tag in ("br", "hr") else []
            return
        element = _build_element(tag, dict(attrs), self._current)
        self._current.children.append(element)
        self._current = element
        self._n_open[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)
        if element.step and not element.is_furniture:
            self._containers.append(element)

    def handle_endtag(self, tag: str) -> None:
        if self._n_open[tag]:
            while self._close_current() != tag:
                pass
        elif tag in ("p", "br"):
            self._current.children.append(None)

    def handle_data(self, data: str) -> None:
        element = self._current
        if not element.is_unseen:
            element.children.append(data)
            n_chars = len(data.strip())
            element.n_chars += n_chars
            element.n_link_chars += n_chars * element.in_link
            element.prose += n_chars * (not element.in_link)

    def _close_current(self) -> str:
        element = self._current
        parent = self._current = element.parent
        self._n_open[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._open_blocks.pop()
        if not element.is_left_out:
            parent.n_chars += element.n_chars
            parent.n_link_chars += element.n_link_chars
            parent.n_links += element.n_links + (element.tag == "a")
            parent.n_paragraphs += (
                element.tag == "p" and element.prose >= _PARAGRAPH_CHARS
            )
            parent.has_headline |= element.tag == "h1" and bool(
                parent.step and element.prose
            )
            if element.step and not parent.in_article:
                parent.nested_prose += element.worth
            else:
                parent.prose += element.prose
                parent.nested_prose += element.nested_prose
        return element.tag


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: _Element
) -> _Element:
    classes = _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class") or "")
    element_id = attributes.get("id") or ""
    # Ignore heading IDs, which are slugs of the heading text, such as "related-work".
    attribute_text = f"{classes} {'' if tag in _HEADING_TAGS else element_id} {attributes.get('role') or ''}"
    tokens = {
        word.lower()
        for word in _NAME_TOKEN_PATTERN.findall(
            _GENERATED_NAME_PATTERN.sub("", attribute_text)
        )
    }
    style = (attributes.get("style") or "").replace(" ", "").lower()
    is_hidden = (
        "hidden" in attributes
        or "display:none" in style
        or "visibility:hidden" in style
    )

    boilerplate_hints = (tokens & _BOILERPLATE_KEYWORDS) | ({tag} & _BOILERPLATE_TAGS)
    if (
        parent.in_article
        or tag in _HEADING_TAGS
        or tokens & (_CONTENT_KEYWORDS - {"main"})
    ):
        # An article's own header contains its headline, so it is not boilerplate.
        boilerplate_hints.discard("header")
    element = _Element(
        tag,
        parent,
        parent.path,
        is_furniture=bool(boilerplate_hints),
        is_unseen=parent.is_unseen or is_hidden or tag in _NON_TEXT_TAGS,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_article=parent.in_article or tag == "article",
        weight=parent.weight
        * (
            _FURNITURE_WEIGHT * (boilerplate_hints <= _WRAPPER_KEYWORDS)
            if boilerplate_hints
            else 1
        ),
    )
    if tag in _CONTAINER_TAGS:
        class_selector = "".join(
            f".{class_name}"
            for class_name in sorted(
                set(_NUMERIC_SUFFIX_PATTERN.sub("", classes).split())
            )
        )
        element.step = tag + (
            class_selector
            or _NUMERIC_SUFFIX_PATTERN.sub("", f"#{element_id}").removesuffix("#")
        )
        digest = blake2b(
            f"{parent.path}>{element.step}".encode(), digest_size=8
        ).digest()
        element.path = int.from_bytes(digest, signed=True)
        if _CONTENT_KEYWORDS & {tag, *tokens}:
            element.bonus = _ARTICLE_BONUS if tag == "article" else _CONTENT_BONUS
    return element


def _extract_text(containers: list[_Element]) -> str:
    """Return the text of ``containers`` with boilerplate removed, one block per line."""
    blocks = [[]]
    stack = [
        node
        for container in reversed(containers)
        for node in [None, *reversed(container.children)]
    ]
    while stack:
        node = stack.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        else:
            separator = [None] if node.tag in _BLOCK_TAGS else []
            stack += (
                separator
                if node.is_left_out
                else [*separator, *reversed(node.children), *separator]
            )
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)
