"""Parse HTML into text blocks, each labeled with its tag path from the root."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from itertools import count
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Element categories from the HTML standard.
_LAYOUT_TAGS = frozenset(
    "article aside center dialog div footer form header main menu nav section".split()
)
_BLOCK_TAGS = (
    _LAYOUT_TAGS
    | HEADINGS
    | frozenset(
        """address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary
    table tbody td tfoot th thead tr ul""".split()
    )
)
_CHILDLESS_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(("tbody", "tfoot"), {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys((*HEADINGS, "p"), HEADINGS),
}

# On unclosed markup, every alternative matches to the end of the input, which keeps the scan linear.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (script|style|title|textarea|noscript|noframes|iframe)(?=[\s>])(?![^>]*/>)
             .*? (?:</\1(?=[\s/>])[^>]*+>?|\Z)
           | (?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_PART = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# CSS classes that denote a state, a topic or the article's own header, and so do not indicate boilerplate.
_NEUTRAL_CLASS = re.compile(
    r"(?<!\S)(?:(?:has|no|with|tag|category)-|(?:article|entry|post|story)[-_]+head)\S*"
)
# Keywords in classes, ids and ARIA roles that indicate boilerplate around an article.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr
    header legal login masthead menu menubar modal nav navbar navigation newsletter notice pager pagination popup promo
    recommended related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar trending widget widgets""".split()
)


class TagPath:
    """A path of block elements. Only layout elements have a ``label``, usually their class, to distinguish paths.

    ``region`` is the path of the enclosing article, falling back to the nearest layout element.
    """

    def __init__(
        self,
        parent: TagPath | None,
        tag: str,
        label: str | int | None,
        is_suspect: bool,
    ) -> None:
        self.parent, self.tag = parent, tag
        self.is_suspect = is_suspect
        self.is_nameless = tag == "div" and not label
        self.is_furniture = tag in _BOILERPLATE_TAGS
        self.in_article = tag == "article" or bool(parent and parent.in_article)
        self.is_declared = tag in ("article", "main") or bool(
            parent and parent.is_declared
        )
        starts_region = parent is None or (label is not None and not parent.in_article)
        self.region = self if starts_region else parent.region
        self.has_paragraphs = False
        self.region.has_paragraphs |= tag == "p"


class Block(NamedTuple):
    """Text between two block tags, with its link character count (``linked``) and layout element id (``box``)."""

    path: TagPath
    text: str
    linked: int
    box: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    block_depth: int
    box: int
    is_unread: bool
    is_link: bool


class Page:
    """A parsed page, with ``blocks`` in document order and ``paths`` ordered parents first.

    Parsing is lenient, as in a browser: missing end tags are inferred and unmatched ones are ignored.
    A path's ``is_furniture`` flag marks a boilerplate tag. ``is_suspect`` marks likely boilerplate, such as
    a header, a form, or an element with a boilerplate keyword in its class, id or role.
    """

    def __init__(self, markup: str) -> None:
        root = TagPath(None, "body", label=None, is_suspect=False)
        self.blocks: list[Block] = []
        self._paths = {None: root}
        self._open = [_Element("body", root, 0, 0, False, False)]
        self._boxes = count(1)
        self._depths = defaultdict(list)
        self._pieces = []
        self._linked = 0
        self._after_break = False

        position = 0
        for match in _MARKUP.finditer(markup):
            if match.start() > position:
                self._add_text(markup[position : match.start()])
            position = match.end()
            _, is_end_tag, tag, raw_attrs = match.groups()
            if is_end_tag:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        self._add_text(markup[position:])
        self._end_block()
        self.paths = list(self._paths.values())

    def _add_text(self, text: str) -> None:
        element = self._open[-1]
        if element.is_unread:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        self._after_break &= text.isspace()
        if element.is_link:
            self._linked += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._open[-1]
                self.blocks.append(
                    Block(element.path, text, min(self._linked, len(text)), element.box)
                )
            self._pieces, self._linked = [], 0

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _end(self, tag: str) -> None:
        depths = self._depths.get(tag)
        if tag == "p" or (depths and tag in _BLOCK_TAGS):
            self._end_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                block := self._open[self._open[-1].block_depth]
            ).tag == "p" or block.tag in tags_to_close:
                self._close_from(block.block_depth)
        elif tag == "a":
            self._end(tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._add_text(" ")
            self._after_break = True
        if tag not in _CHILDLESS_TAGS and not (
            raw_attrs.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            self._open.append(self._element(tag, raw_attrs))
            self._depths[tag].append(len(self._open) - 1)

    def _element(self, tag: str, raw_attrs: str) -> _Element:
        parent = self._open[-1]
        attrs = (
            {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attrs)
            }
            if raw_attrs
            else {}
        )
        is_skipped = parent.is_unread or tag in _SKIPPED_TAGS
        is_suspect = False
        if attrs.keys() - {"href"}:
            is_skipped |= _is_hidden(attrs)
            is_suspect = not (
                self._depths["pre"] or self._depths["code"]
            ) and _has_boilerplate_name(tag, attrs)
        is_link = parent.is_link or (tag == "a" and "href" in attrs)
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                parent.path,
                parent.block_depth,
                parent.box,
                is_skipped or is_suspect,
                is_link,
            )
        if tag == "h1" and parent.tag == "div" and parent.path.is_nameless:
            # Label the anonymous div that contains the headline to distinguish it from its siblings.
            headline_path = self._path(
                parent.path.parent, "div", {"class": "headline"}, parent.path.is_suspect
            )
            parent = self._open[-1] = parent._replace(path=headline_path)
        path = self._path(parent.path, tag, attrs, is_suspect)
        container_id = next(self._boxes) if path.region is path else parent.box
        return _Element(tag, path, len(self._open), container_id, is_skipped, is_link)

    def _path(
        self, parent: TagPath, tag: str, attrs: dict[str, str], is_suspect: bool
    ) -> TagPath:
        if attrs.get("role") in ("article", "main"):
            tag = attrs["role"]
        label = (
            (attrs.get("class") or attrs.get("id", "")) if tag in _LAYOUT_TAGS else None
        )
        if tag == "section":
            label = attrs.get("class", "")
        elif (
            tag == "td"
            and parent.region.tag in ("body", "center")
            and not parent.region.has_paragraphs
        ):
            # A table outside any container and before any paragraph is a layout table, so each cell is a region.
            label = len(self._paths)
        is_suspect |= tag == "form" or (tag == "header" and not parent.is_declared)
        is_suspect |= tag == "article" and parent.in_article
        key = parent, tag, label, is_suspect
        if key not in self._paths:
            self._paths[key] = TagPath(parent, tag, label, is_suspect)
        return self._paths[key]


def _is_hidden(attrs: dict[str, str]) -> bool:
    is_invisible = _INVISIBLE.search(attrs.get("style", "")) is not None
    return is_invisible or "hidden" in attrs or attrs.get("aria-hidden") == "true"


def _has_boilerplate_name(tag: str, attrs: dict[str, str]) -> bool:
    # Avoid false positives: headings may have the class "header", and heading ids and long section ids
    # are slugs of the heading text.
    if tag in HEADINGS:
        return False
    names = f"{attrs.get('class', '')} {attrs.get('role', '')}"
    if tag != "section" or attrs.get("id", "").count("-") < 2:
        names += f" {attrs.get('id', '')}"
    return any(
        part.lower() in _BOILERPLATE_WORDS
        for part in _NAME_PART.findall(_NEUTRAL_CLASS.sub("", names))
    )
