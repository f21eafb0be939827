"""Parse a batch of HTML pages into one forest of DOM nodes, with browser-like error recovery.

Nodes are numbered in document order, so a subtree is a contiguous index range. Block elements and text runs
become nodes. An inline element becomes a node only if its tag or attributes contain a semantic cue.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from html import unescape

# Tag names and class, id and role tokens that indicate an element's purpose.
CUES = {
    "content": "article main content post entry story body text prose",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toc toolbar topbar skip",
    "header": "header masthead brand logo",
    "footer": "footer foot copyright colophon legal contentinfo",
    "sidebar": "aside sidebar side widget related recommended popular trending rail complementary teaser",
    "notice": "notice cookie cookies consent gdpr alert modal popup dialog overlay banner disclaimer",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "form": "form button select label input search subscribe newsletter login signup",
    "comment": "comment comments reply replies respond responses discussion disqus feedback",
    "social": "share sharing social follow tags",
    "hidden": "hidden",
}

# Block-level tags grouped by node kind. The last three kinds have no block-level tags.
KINDS = {
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl menu",
    "item": "li dt dd option",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
    "quotation": "blockquote pre figure figcaption",
    "landmark": "article main",
    "box": "div section header footer nav aside form fieldset address center details summary dialog hgroup",
    "inline": "",
    "text": "",
    "page": "",
}
KIND = {name: index for index, name in enumerate(KINDS)}

_TAG_TO_KIND = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_WORD_TO_CUE = {
    word: 1 << bit for bit, words in enumerate(CUES.values()) for word in words.split()
}
_BREAK_TAGS = {"br", "hr", "html", "head", "body"}
_VOID_TAGS = set(
    "area base col embed img input link meta param source track wbr".split()
)

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Elements whose content is never treated as page text.
_SKIPPED_TAGS = "script|style|title|textarea|noscript|template|iframe|svg"

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        | ({_SKIPPED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\b[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Names such as "has-comments" and "tag-social" describe an element's state or topic, not its purpose.
_STATE_NAME = re.compile(r"(?<![\w-])(?:has|no|with|without|tag|category)[-_]\S*")
_INVISIBLE = re.compile(
    r"(?is)hidden=|aria-hidden=.?true|style=.*(?:display\s*:\s*none|visibility\s*:\s*hidden)"
)

# Decimal references with 8+ significant digits are outside the Unicode range, and very long ones make int() fail.
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+\d{8,};?")


class Forest:
    """Parsed pages, stored as ``nodes`` (parent, kind, cues) and text ``runs`` (node, char_count, is_link, is_main).

    ``texts`` holds the text of each run. Whitespace and block boundary runs belong to the page root, which
    is its own parent. Training pages label their main text with ``data-main="1"``, and boilerplate nested
    inside it with ``data-main="0"``.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.nodes: list[tuple[int, int, int]] = []
        self.runs: list[tuple[int, int, bool, bool]] = []
        self.texts: list[str] = []
        self.first_runs = [0]
        self._hints: dict[str, tuple[int, bool | None]] = {"": (0, None)}
        for html in pages:
            self._parse(html or "")
            self.first_runs.append(len(self.runs))

    def _parse(self, html: str) -> None:
        nodes = self.nodes
        runs = self.runs
        texts = self.texts
        root = len(nodes)
        nodes.append((root, KIND["page"], 0))
        # Stack of open elements: (tag, node, stack depth of the innermost block, is_main).
        stack = [("", root, 0, False)]
        depths_by_tag = defaultdict(list)
        text_node, link_depth = None, 0

        def pop_to_depth(depth: int) -> None:
            while len(stack) > depth:
                depths_by_tag[stack.pop()[0]].pop()

        tokens = _MARKUP.split(html) + [None] * 4
        for text, closing, tag, attributes in zip(
            tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            _, node, block_depth, is_main = stack[-1]
            if text:
                text = (
                    unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text))
                    if "&" in text
                    else text
                )
                if (char_count := len(text.strip())) and (
                    text_node is None or nodes[text_node][0] != node
                ):
                    text_node = len(nodes)
                    nodes.append((node, KIND["text"], 0))
                runs.append(
                    (
                        text_node if char_count else root,
                        char_count,
                        link_depth > 0,
                        is_main,
                    )
                )
                texts.append(text)
            if tag is None:
                continue
            tag = tag.lower()
            kind = _TAG_TO_KIND.get(tag)
            if kind is not None or tag in _BREAK_TAGS:
                if texts and texts[-1] != " ":
                    runs.append((root, 0, False, False))
                    texts.append(" ")
                if kind is None:
                    continue
            if closing:
                # An unmatched inline end tag never closes a block element.
                if depths_by_tag[tag] and (
                    kind is not None or depths_by_tag[tag][-1] > block_depth
                ):
                    pop_to_depth(depths_by_tag[tag][-1])
                link_depth = 0 if tag == "a" or link_depth >= len(stack) else link_depth
                continue
            while kind is not None and (
                stack[block_depth][0] == "p"
                or stack[block_depth][0] in _IMPLIED_END_TAGS.get(tag, ())
            ):
                pop_to_depth(block_depth)
                _, node, block_depth, is_main = stack[-1]
            link_depth = (
                len(stack)
                if tag == "a"
                else link_depth if link_depth < len(stack) else 0
            )
            cues, label = self._hints.get(attributes) or self._read_attributes(
                attributes
            )
            cues |= _WORD_TO_CUE.get(tag, 0)
            if kind is not None or cues:
                nodes.append((node, KIND["inline"] if kind is None else kind, cues))
                node, text_node = len(nodes) - 1, None
            if tag not in _VOID_TAGS:
                depths_by_tag[tag].append(len(stack))
                stack.append(
                    (
                        tag,
                        node,
                        block_depth if kind is None else len(stack),
                        is_main if label is None else label,
                    )
                )

    def _read_attributes(self, attributes: str) -> tuple[int, bool | None]:
        """Parse a start tag's attributes into a cue bitmask and an optional training label, and cache the result."""
        cues, label = 0, None
        for name, value in _ATTRIBUTE.findall(attributes):
            name = name.lower()
            if name in ("class", "id", "role", "itemprop"):
                for word in _NAME_WORD.findall(_STATE_NAME.sub("", value)):
                    cues |= _WORD_TO_CUE.get(word.lower(), 0)
            elif _INVISIBLE.match(f"{name}={value}"):
                cues |= _WORD_TO_CUE["hidden"]
            elif name == "data-main":
                label = "1" in value
        self._hints[attributes] = cues, label
        return cues, label
