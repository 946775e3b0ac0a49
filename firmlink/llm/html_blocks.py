"""Parse visible text blocks from HTML in linear time, tolerating malformed markup."""

import re
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


class Zone(IntEnum):
    """The page region a block belongs to according to the markup. `FURNITURE` is boilerplate."""

    FURNITURE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """A text block, with its zone and the names of the tags that precede it or occur inside it."""

    text: str
    zone: Zone
    tags: list[str]


# HTML element categories, and the role and class keywords used to identify page regions.
NON_RENDERED_ELEMENTS = frozenset(
    "iframe noscript script style template textarea title".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_ELEMENTS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu
    nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_ELEMENTS = frozenset("h1 h2 h3 h4 h5 h6".split())
OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option p td th tr".split())
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer masthead menu menubar
    modal nav navbar navigation newsletter notice pagination popup promo related replies reply
    search share sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
CONTENT_WORDS = frozenset("article content entry main post story".split())
STATE_WORDS = frozenset("category has is no tag with without".split())

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
           |!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_END_TAGS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in NON_RENDERED_ELEMENTS
}
_WORD_CHARACTER = re.compile(r"\w")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,}+;?")


@lru_cache(maxsize=4096)
def _classify_zone(name: str, attributes: str, outer: Zone) -> Zone:
    attrs = {
        key: "".join(value) for key, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
        return Zone.FURNITURE
    if name == "main" or attrs.get("role") == "main":
        return max(outer, Zone.MAIN)
    if name in ("html", "body") or outer == Zone.FURNITURE:
        return outer

    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    label_tokens = [re.split("[^a-z]+", label) for label in labels]
    words = {
        word
        for tokens in label_tokens
        if tokens[0] not in STATE_WORDS
        for word in tokens
    }
    is_page_header = (name == "header" or "header" in words) and outer == Zone.UNMARKED
    if (
        name in BOILERPLATE_ELEMENTS
        or is_page_header
        or not BOILERPLATE_WORDS.isdisjoint(words)
    ):
        return Zone.FURNITURE
    if "article" in (name, attrs.get("role")) or attrs.get("itemprop") == "articlebody":
        return Zone.ARTICLE
    if any(
        first in CONTENT_WORDS and {*rest} <= {"body", "content"}
        for first, *rest in label_tokens
    ):
        return max(outer, Zone.MAIN)
    return outer


def parse_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed."""
    blocks, fragments, tags = [], [], []
    tag_stack, zone_stack, open_counts = [""], [Zone.UNMARKED], defaultdict(int)
    block_zone, in_link, has_non_link_text = Zone.UNMARKED, False, False

    def add_text(raw: str) -> None:
        nonlocal block_zone, has_non_link_text
        if "&" in raw:
            raw = unescape(_OVERSIZED_CHAR_REF.sub("�", raw))
        # Exclude inline boilerplate, such as a button, from the enclosing block.
        if not fragments or zone_stack[-1] and not block_zone:
            if raw.isspace():
                return
            fragments.clear()
            block_zone = zone_stack[-1]
        if zone_stack[-1] or not block_zone:
            fragments.append(raw)
            if not (has_non_link_text or in_link):
                has_non_link_text = bool(_WORD_CHARACTER.search(raw))

    def flush_block() -> None:
        nonlocal has_non_link_text
        if text := " ".join("".join(fragments).split()):
            is_link_only = (
                not has_non_link_text
                and "a" in tags
                and HEADING_ELEMENTS.isdisjoint(tags)
            )
            is_menu = is_link_only and block_zone == Zone.UNMARKED
            blocks.append(
                Block(text, Zone.FURNITURE if is_menu else block_zone, tags.copy())
            )
            tags.clear()
        fragments.clear()
        has_non_link_text = False

    def close_element(name: str) -> None:
        while True:
            zone_stack.pop()
            open_counts[closed_name := tag_stack.pop()] -= 1
            if closed_name == name:
                return

    position = 0
    while tag_match := _MARKUP.search(html, position):
        start, end = tag_match.span()
        if start > position:
            add_text(html[position:start])
        position = end
        closing_slash, name, attributes = tag_match.groups()
        if not name:
            continue
        name = name.lower()
        if name in BLOCK_ELEMENTS:
            in_link = False
            if fragments:
                flush_block()
        elif name == "a":
            in_link = "href" in attributes
        tags.append(closing_slash + name)
        if closing_slash:
            if open_counts[name]:
                close_element(name)
        elif name in NON_RENDERED_ELEMENTS:
            if not attributes.endswith("/"):
                position = _END_TAGS[name].search(html, position).start()
        elif name not in VOID_ELEMENTS and not (
            attributes.endswith("/") and name != "a"
        ):
            if name == tag_stack[-1] and name in OPTIONAL_END_TAG_ELEMENTS:
                close_element(name)
            elif name in BLOCK_ELEMENTS and open_counts["p"]:
                close_element("p")
            tag_stack.append(name)
            inherits_zone = not zone_stack[-1] and name not in BLOCK_ELEMENTS
            zone_stack.append(
                zone_stack[-1]
                if inherits_zone
                else _classify_zone(name, attributes, zone_stack[-1])
            )
            open_counts[name] += 1
    if position < len(html):
        add_text(html[position:])
    flush_block()
    return blocks
