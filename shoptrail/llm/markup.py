"""Parse HTML into a flat list of tokens, each labelled with its path of block elements."""

from __future__ import annotations

import html
import re
from functools import lru_cache
from typing import NamedTuple

INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rt ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that end a text block without adding a path segment.
BREAK_TAGS = frozenset(
    "area base body br col embed head hr html input link meta param source track".split()
)
# Elements that hold a fragment of the content and are never its top-level container.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre ul".split()
)
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
MAX_PATH_DEPTH = 64

_MARKUP_PATTERN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)"
    r"|[!?][^>]*>?"
    r"""|(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PATTERN = re.compile(r"[a-z]+")


class Token(NamedTuple):
    """An element or, if ``text`` is set, a text block directly inside the element at ``path``."""

    path: str
    text: str = ""
    link_chars: int = 0


def tokenize_html(page: str) -> list[Token]:
    """Return element and text tokens in document order, skipping scripts, styles and comments.

    Missing end tags are inferred and unmatched ones are ignored. Paths are truncated at the
    maximum depth, so very deeply nested elements share a path.
    """
    tokens: list[Token] = []
    tag_stack, path_stack, text_buffer = [""], [""], []
    link_chars, in_link = 0, False

    def flush_text() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            tokens.append(Token(path_stack[-1], text, min(link_chars, len(text))))
        text_buffer.clear()
        link_chars = 0

    parts = _MARKUP_PATTERN.split(page)
    text_buffer.append(html.unescape(parts[0]))
    for closing, tag, attributes, text in zip(
        *(parts[offset::5] for offset in range(2, 6))
    ):
        tag = tag and tag.lower()
        if tag == "a":
            in_link = not closing
        elif tag and tag not in INLINE_TAGS:
            if text_buffer:
                flush_text()
            if closing and tag in tag_stack:
                depth = len(tag_stack) - 1 - tag_stack[::-1].index(tag)
                del tag_stack[depth:], path_stack[depth:]
                in_link = False
            elif not closing and tag not in BREAK_TAGS and not attributes.endswith("/"):
                while tag_stack[-1] == "p" or tag_stack[-1] in IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    del tag_stack[-1], path_stack[-1]
                tag_stack.append(tag)
                path_stack.append(
                    path_stack[-1]
                    + _format_path_segment(tag, attributes)
                    * (len(tag_stack) <= MAX_PATH_DEPTH)
                )
                tokens.append(Token(path_stack[-1]))
        if text:
            text_buffer.append(html.unescape(text))
            link_chars += len(text_buffer[-1]) * in_link
    flush_text()
    return tokens


@lru_cache(maxsize=4_096)
def _format_path_segment(tag: str, attributes: str) -> str:
    """Build a segment like ``div.post-body/``. Digits in names vary by page and are dropped."""
    names = set()
    for key, *values in _ATTRIBUTE_PATTERN.findall(attributes.lower()):
        value = "".join(values)
        if key in ("class", "id", "role"):
            names.update(
                "-".join(_NAME_PATTERN.findall(name)) for name in value.split()
            )
        elif (
            key == "hidden"
            or key == "style"
            and "display:none" in value.replace(" ", "")
        ):
            names.add("hidden")
    return ".".join([tag, *sorted(names - {""})]) + "/"


def parse_path_segments(path: str) -> list[list[str]]:
    """Split a path into segments of the form ``[tag, *names]``."""
    return [segment.split(".") for segment in path.split("/")[:-1]]
