"""Parse HTML into a tree of blocks and text runs and extract node features. Accepts any input."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape
from itertools import batched

import numpy as np

from gaugeflow.llm.arrays import mark_run_starts

# HTML tags for each node kind. Unlisted tags are treated as inline.
KINDS = {
    "text": "",
    "inline": "",
    "division": "div center details summary hgroup",
    "section": "section",
    "article": "article",
    "main": "main",
    "paragraph": "p pre blockquote",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "figure": "figure figcaption",
    "header": "header",
    "form": "form fieldset",
    "furniture": "nav aside footer menu dialog address",
    "control": "button select label legend svg canvas video audio object template",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(KINDS)}
_KIND_OF_TAG = {
    tag: KIND_IDS[name] for name, tags in KINDS.items() for tag in tags.split()
}
_HEADINGS = KIND_IDS["headline"], KIND_IDS["heading"]
_VOID_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
# Beyond this depth, plain divisions reuse their parent's node (e.g. on pages with unclosed divs).
_MAX_DIVISION_DEPTH = 32
# For each start tag: the open tags it implicitly closes, and the scope tags that stop the search.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Bit flags derived from an element's attributes, and the class, id and role keywords that set them.
CONTENT_HINT = 1
FURNITURE_HINT = 2
HEADER_HINT = 4
HIDDEN = 8
_HINT_WORDS = {
    CONTENT_HINT: "article articlebody body content entry main post prose story text",
    FURNITURE_HINT: (
        "ad ads adsbygoogle advert advertisement advertising alert aside banner breadcrumb"
        " breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright"
        " dialog disclaimer discussion disqus foot footer gdpr legal login menu modal nav navbar"
        " navigation newsletter notice pager pagination popular popup promo rail recommended"
        " related replies reply respond responses search share sharing side sidebar signup skip"
        " social sponsor sponsored subscribe tags teaser toolbar topbar trending widget"
    ),
    HEADER_HINT: "head header masthead",
}
_HINT_OF_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}

_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))"
    r"|<(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"|<[!?/][^>]*+>?",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NUMERIC_CHAR_REF = re.compile(r"(?<=&#)0*([0-9]{1,8})[0-9]*")
_SENTENCE_ENDS = tuple('.!?:"”»。')

_LENGTH_BIN_EDGES = [1, 10, 25, 60, 150, 400, 1000]
_RATIO_BIN_EDGES = [0.001, 0.1, 0.3, 0.5, 0.7, 0.9, 0.999]
# Minimum characters of sentence text for an element with a headline to count as a story.
_STORY_CHARS = 80
_VALUES_PER_SLOT = 32
NUM_SLOTS = 13
NUM_FEATURES = NUM_SLOTS * _VALUES_PER_SLOT


@dataclass
class Forest:
    """Nodes of a batch of pages in document order, so each subtree is a contiguous index range."""

    parents: list[int] = field(default_factory=list)
    """Parent index of each node, or -1 for the root of a page."""
    depths: list[int] = field(default_factory=list)
    ends: list[int] = field(default_factory=list)
    kinds: list[int] = field(default_factory=list)
    hints: list[int] = field(default_factory=list)
    runs: list[list["Run"]] = field(default_factory=list)
    """The text runs of each page."""

    def add_page(self, html: str) -> None:
        builder = _TreeBuilder(self)
        leading_text, *tokens = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        builder.text(leading_text)
        for _, closing_slash, tag, attributes, text in batched(tokens, 5):
            if closing_slash:
                builder.end(tag.lower())
            elif tag:
                builder.start(tag.lower(), attributes)
            if text:
                builder.text(text)
        builder.close_from(0)

    def add_node(self, parent: int, kind: int, hint: int = 0) -> int:
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.parents.append(parent)
        self.kinds.append(kind)
        self.hints.append(hint)
        self.ends.append(len(self.parents))
        return len(self.parents) - 1

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def under(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including itself, that are set in `mask`."""
        end_counts = np.bincount(
            np.array(self.ends, int)[mask], minlength=len(mask) + 1
        )
        return np.cumsum(mask - end_counts[:-1])


@dataclass(slots=True)
class Run:
    """Contiguous text with a single parent node, within one block (a rendered line of the page)."""

    node: int
    block: int
    parts: list[str]
    link_chars: int = 0

    @property
    def text(self) -> str:
        return "".join(self.parts)


class _TreeBuilder:
    """Adds one page to a forest, automatically closing unclosed elements."""

    def __init__(self, forest: Forest):
        self._forest = forest
        self._runs = []
        self._block = 0
        self._stack = [("", forest.add_node(-1, KIND_IDS["division"]), 0)]
        """Open elements as (tag, own or nearest ancestor node, stack level of nearest block)."""
        self._levels = defaultdict(list)
        forest.runs.append(self._runs)

    def text(self, text: str) -> None:
        if "&" in text:
            text = unescape(
                _NUMERIC_CHAR_REF.sub(r"\1", text) if "&#" in text else text
            )
        forest, parent = self._forest, self._stack[-1][1]
        run = self._runs[-1] if self._runs else None
        in_same_block = run is not None and run.block == self._block
        if not text or text.isspace():
            if not in_same_block:
                return
        elif not in_same_block or forest.parents[run.node] != parent:
            run = Run(forest.add_node(parent, KIND_IDS["text"]), self._block, [])
            self._runs.append(run)
        run.parts.append(text)
        if self._levels["a"]:
            run.link_chars += len(text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self._block += 1
            return
        kind = _KIND_OF_TAG.get(tag, KIND_IDS["inline"])
        is_block = kind not in (KIND_IDS["inline"], KIND_IDS["control"])
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            return
        if is_block:
            self._block += 1
            self._close_innermost(("p",))
            if tag in _IMPLIED_END_TAGS:
                self._close_innermost(*_IMPLIED_END_TAGS[tag])
        elif tag == "a" and "href" not in attributes.lower():
            return
        hint = _extract_hints(attributes, kind) if attributes else 0
        # In code blocks, class names such as "comment" are only for syntax highlighting.
        if hint and not is_block and (self._levels["pre"] or self._levels["code"]):
            hint &= HIDDEN
        # Per the HTML standard, a nested article is a comment on the outer one or related content.
        if (
            tag == "article"
            and self._levels[tag]
            and self._holds_text(self._levels[tag][-1])
        ):
            hint |= FURNITURE_HINT
        _, node, block_level = self._stack[-1]
        too_deep = (
            kind == KIND_IDS["division"]
            and self._forest.depths[node] >= _MAX_DIVISION_DEPTH
        )
        if not (too_deep or kind == KIND_IDS["inline"]) or hint & (
            FURNITURE_HINT | HIDDEN
        ):
            node = self._forest.add_node(node, kind, hint)
        self._levels[tag].append(len(self._stack))
        self._stack.append((tag, node, len(self._stack) if is_block else block_level))

    def end(self, tag: str) -> None:
        open_levels = self._levels[tag]
        # An inline end tag does not close block elements that were opened inside it.
        if open_levels and (
            tag in _KIND_OF_TAG or tag == "a" or open_levels[-1] > self._stack[-1][2]
        ):
            self.close_from(open_levels[-1])
        elif tag == "p":
            self._block += 1

    def close_from(self, level: int) -> None:
        self._block += self._stack[-1][2] >= level
        while len(self._stack) > level:
            tag, node, _ = self._stack.pop()
            self._forest.ends[node] = len(self._forest.ends)
            del self._levels[tag][-1:]

    def _holds_text(self, level: int) -> bool:
        return bool(self._runs) and self._runs[-1].node > self._stack[level][1]

    def _close_innermost(
        self, tags: tuple[str, ...], scope_tags: tuple[str, ...] = ()
    ) -> None:
        for tag in tags:
            if open_levels := self._levels[tag]:
                if all(
                    self._levels[scope_tag][-1:] < open_levels[-1:]
                    for scope_tag in scope_tags
                ):
                    self.close_from(open_levels[-1])


def _extract_hints(attributes: str, kind: int) -> int:
    hints = 0
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        # Ignore heading ids, which are slugs of the heading text (e.g. "related-work").
        if name in ("class", "role", "itemprop") or (
            name == "id" and kind not in _HEADINGS
        ):
            for word in _NAME_WORD.findall(value):
                hints |= _HINT_OF_WORD.get(word.lower(), 0)
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            hints |= HIDDEN
        elif name == "aria-hidden" and "true" in value.lower():
            hints |= HIDDEN
    return hints


def is_marked_boilerplate(forest: Forest) -> np.ndarray:
    """Return a mask of the nodes whose own tag or attributes mark them as boilerplate."""
    has_boilerplate_tag = np.isin(
        forest.kinds, [KIND_IDS["furniture"], KIND_IDS["control"], KIND_IDS["form"]]
    )
    return has_boilerplate_tag | (
        np.array(forest.hints, int) & (FURNITURE_HINT | HIDDEN) > 0
    )


def node_features(forest: Forest) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's `NUM_SLOTS` subtree feature indices and its own fraction of page text."""
    parents, kinds, hints = (
        np.array(a, int) for a in (forest.parents, forest.kinds, forest.hints)
    )
    own_chars, own_link_chars, own_sentence_chars = np.zeros((3, len(parents)))
    for runs in forest.runs:
        for run in runs:
            text = run.text.strip()
            own_chars[run.node], own_link_chars[run.node] = len(text), run.link_chars
            own_sentence_chars[run.node] = len(text) * text.endswith(_SENTENCE_ENDS)

    node_ids = np.arange(len(parents))
    roots = np.maximum.accumulate(np.where(parents < 0, node_ids, 0))
    parent_or_self = np.where(parents < 0, node_ids, parents)
    subtree_chars = forest.below(own_chars)
    is_boilerplate = is_marked_boilerplate(forest)
    # Down-weight prose per boilerplate ancestor, so flagging a whole page leaves ratios unchanged.
    prose_weight = forest.below(
        (own_chars - own_link_chars)
        * 0.01 ** np.minimum(forest.under(is_boilerplate), 2)
    )
    is_landmark = np.isin(kinds, [KIND_IDS["article"], KIND_IDS["main"]]) | (
        hints == CONTENT_HINT
    )
    is_headline = kinds == KIND_IDS["headline"]
    is_leaf = np.isin(
        kinds,
        [
            KIND_IDS["text"],
            KIND_IDS["paragraph"],
            KIND_IDS["headline"],
            KIND_IDS["heading"],
        ],
    )
    leaf_child_chars = np.bincount(
        parent_or_self, subtree_chars * is_leaf, len(parents)
    )
    has_headline = forest.below(is_headline) > 0
    has_controls = forest.below(kinds == KIND_IDS["control"]) > 0
    headlines_before = np.cumsum(is_headline) - is_headline
    sentence_chars = forest.below(own_sentence_chars)
    is_story = np.isin(node_ids, parents[is_headline]) & (
        sentence_chars >= _STORY_CHARS
    )
    is_article = (kinds == KIND_IDS["article"]) & (forest.under(is_boilerplate) == 0)
    # Comments and teasers are sequences of containers, while articles are sequences of paragraphs.
    container_counts = np.minimum(
        np.bincount(parent_or_self[~is_leaf & (parents >= 0)], minlength=len(parents)),
        3,
    )

    def bin_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return np.searchsorted(
            _RATIO_BIN_EDGES, numerator / np.maximum(denominator, 1e-6)
        )

    def bin_prose_ratio(ancestors: np.ndarray) -> np.ndarray:
        # Leaf ratios and very small ratios would only reflect page length.
        return (
            np.maximum(bin_ratio(prose_weight, prose_weight[ancestors]), 1) * ~is_leaf
        )

    def encode_containment(mask: np.ndarray) -> np.ndarray:
        is_inside = forest.under(mask) > 0
        contains = forest.below(mask) > 0
        return (
            is_leaf
            + 2 * is_inside
            + 4 * contains
            + 8 * contains[roots]
            + 16 * is_boilerplate
        )

    slots = [
        kinds,
        hints,
        is_boilerplate + 2 * bin_prose_ratio(roots) + 16 * has_headline,
        is_leaf + 2 * bin_ratio(forest.below(own_link_chars), subtree_chars),
        is_leaf + 2 * np.searchsorted(_LENGTH_BIN_EDGES, subtree_chars, "right"),
        is_leaf + 2 * bin_ratio(sentence_chars, subtree_chars),
        is_leaf + 2 * bin_ratio(leaf_child_chars, subtree_chars) + 16 * has_headline,
        is_leaf + 2 * bin_prose_ratio(parent_or_self),
        is_landmark
        + 2 * (forest.below(is_landmark) > is_landmark)
        + 4 * has_controls
        + 8 * is_boilerplate,
        (headlines_before > headlines_before[roots])
        + 2 * has_headline
        + 4 * has_headline[roots],
        encode_containment(is_story),
        encode_containment(is_article),
        is_leaf
        + 2 * container_counts
        + 8 * container_counts[parent_or_self] * ~is_leaf,
    ]
    return np.stack(slots, 1) + np.arange(NUM_SLOTS) * _VALUES_PER_SLOT, own_chars / (
        subtree_chars[roots] + 1
    )


def levels(depths: list[int]) -> list[np.ndarray]:
    """Group node indices by depth, starting with the roots."""
    order = np.argsort(depths, kind="stable")
    return np.split(order, np.flatnonzero(mark_run_starts(np.array(depths)[order]))[1:])
