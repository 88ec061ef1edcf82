"""Parse HTML pages into trees of text blocks, and align pairs of trees."""

import html
import re
from collections import Counter
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

# Elements nested deeper than this still separate blocks, but add no level to the tree.
MAX_DEPTH = 64
TEXT = "#text"

# HTML element categories: block-level, void (no end tag) and raw text (no nested markup).
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Open elements that a start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Tags, and keywords in a class, id or role, that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising banner breadcrumb breadcrumbs "
    "comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo related replies "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class such as "has-sidebar" or "category-ads" describes the article rather than boilerplate.
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REF = re.compile("&#[0-9]{99,};?")

Shape = tuple[str, tuple["Shape", ...]]


class Region(NamedTuple):
    """Flags inferred from the enclosing markup. `furniture` marks boilerplate or hidden text."""

    furniture: bool = False
    article: bool = False
    main: bool = False


class Block(NamedTuple):
    """A block of text. `path` holds the IDs of its ancestor elements, outermost first."""

    number: int
    text: str
    link_chars: int
    is_title: bool
    region: Region
    path: tuple[int, ...]


class Page(NamedTuple):
    """A page's tree shape, with consecutive identical siblings merged, and each leaf's blocks."""

    shape: Shape
    leaves: list[list[Block]]


class _Element(NamedTuple):
    tag: str
    region: Region
    path: tuple[int, ...]
    children: list


@lru_cache(maxsize=2**10)
def _classify_element(tag: str, attributes: str, outer: Region) -> tuple[str, Region]:
    """Return an element's alignment label and the region of its content."""
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(attrs.get(name, "") for name in ("class", "id", "role")).split()
    token_sets = [set(re.split("[^a-z]+", name)) for name in names]
    keywords = set().union(
        *(tokens for tokens in token_sets if not tokens & _QUALIFIERS)
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    is_header = (tag == "header" or "header" in keywords) and not (
        outer.article or tag in _HEADING_TAGS
    )
    is_main = tag == "main" or attrs.get("role") == "main"
    is_boilerplate = (
        outer.furniture
        or is_header
        or tag in _BOILERPLATE_TAGS
        or keywords & _BOILERPLATE_KEYWORDS
    )
    region = Region(
        is_hidden or bool(is_boilerplate and not is_main),
        outer.article or tag == "article" or attrs.get("itemprop") == "articlebody",
        outer.main or is_main,
    )
    return ".".join([tag, *re.findall("[a-z_-]+", attrs.get("class", ""))[:1]]), region


class _TreeBuilder:
    """Builds a tree without inline elements, handling unclosed and stray tags like a browser."""

    def __init__(self) -> None:
        self.holder = _Element("", Region(), (), [])
        self.open, self.n_open = [self.holder], Counter()
        self.pending = []
        self.link_chars = 0
        self.in_link = False
        self.count = 0

    def text(self, raw: str) -> None:
        current = self.open[-1]
        if current.tag in _BLOCK_TAGS or not current.region.furniture:
            self.holder = current
            self.pending.append(text := _unescape(raw))
            self.link_chars += len(text.strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self.pending and (text := " ".join("".join(self.pending).split())):
            self.count += 1
            tag, region, path, children = self.holder
            children.append(
                Block(self.count, text, self.link_chars, tag == "h1", region, path)
            )
        self.pending, self.link_chars = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (open_tag := self.open[-1].tag) == "p"
                or open_tag in _HEADING_TAGS
                or open_tag in tags_to_close
            ):
                self.end(open_tag)
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "br":
            self.pending.append(" ")
        elif tag not in _VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, attributes)

    def _enter(self, tag: str, attributes: str) -> None:
        _, outer, path, children = self.open[-1]
        label, region = _classify_element(tag, attributes, outer)
        if tag not in _BLOCK_TAGS:
            if attributes.endswith("/") or (region == outer and not self.n_open[tag]):
                return
        elif len(path) < MAX_DEPTH:
            self.count += 1
            children.append((label, []))
            path = (*path, self.count)
            children = children[-1][1]
        self.open.append(_Element(tag, region, path, children))
        self.n_open[tag] += 1

    def end(self, tag: str) -> None:
        self.in_link = self.in_link and tag != "a" and tag not in _BLOCK_TAGS
        if tag in _BLOCK_TAGS:
            self.end_block()
        while self.n_open[tag]:
            closed_tag = self.open.pop().tag
            self.n_open[closed_tag] -= 1
            if closed_tag == tag:
                break
            self.end_block()


def _unescape(raw: str) -> str:
    return (
        html.unescape(_OVERSIZED_CHAR_REF.sub("&#xFFFD;", raw)) if "&" in raw else raw
    )


def parse_page(source: str) -> Page:
    """Parse any string as HTML, discarding scripts, styles and comments."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(source, position):
        if markup.start() > position:
            builder.text(source[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, attributes = markup.groups("")
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(source, position).end()
        elif tag:
            builder.start(tag, attributes)
    builder.text(source[position:])
    builder.end_block()
    return _collapse_siblings("", builder.open[0].children)


def _collapse_siblings(label: str, children: list) -> Page:
    """Drop elements without text and merge adjacent same-shape siblings, such as paragraphs."""
    shapes, leaves = [], []
    for child in children:
        shape, child_leaves = (
            ((TEXT, ()), [[child]])
            if isinstance(child, Block)
            else _collapse_siblings(*child)
        )
        if shapes and shape == shapes[-1]:
            for blocks, child_blocks in zip(
                leaves[-len(child_leaves) :], child_leaves, strict=True
            ):
                blocks += child_blocks
        elif child_leaves:
            shapes.append(shape)
            leaves += child_leaves
    return Page((label, tuple(shapes)), leaves)


def _count_leaves(shape: Shape) -> int:
    return 1 if shape[0] == TEXT else sum(map(_count_leaves, shape[1]))


@lru_cache(maxsize=2**10)
def match_trees(
    page: Shape, template: Shape
) -> tuple[int, tuple[tuple[int, int], ...]]:
    """Align two trees by simple tree matching (Yang, 1991), preserving node order and depth.

    Return the maximum number of matched nodes and the index pairs of the matched leaves.
    """
    if page[0] != template[0]:
        return 0, ()
    if page[0] == TEXT:
        return 1, ((0, 0),)
    page_children = page[1]
    template_children = template[1]
    scores = [[0] * (len(template_children) + 1)]
    child_pairs = {}
    for i, page_child in enumerate(page_children):
        prev_row, row = scores[-1], [0]
        for j, template_child in enumerate(template_children):
            n_matched, leaf_pairs = (
                match_trees(page_child, template_child)
                if page_child[0] == template_child[0]
                else (0, ())
            )
            row.append(max(row[j], prev_row[j + 1]))
            if prev_row[j] + n_matched > row[-1]:
                row[-1], child_pairs[i, j] = prev_row[j] + n_matched, leaf_pairs
        scores.append(row)

    page_offsets, template_offsets = (
        list(accumulate(map(_count_leaves, children), initial=0))
        for children in (page_children, template_children)
    )
    pairs, i, j = [], len(page_children), len(template_children)
    while scores[i][j]:
        if scores[i][j] == scores[i - 1][j]:
            i -= 1
        elif scores[i][j] == scores[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += [
                (page_offsets[i] + leaf, template_offsets[j] + slot)
                for leaf, slot in child_pairs[i, j]
            ]
    return scores[-1][-1] + 1, tuple(pairs)
