"""Match a template against a page and identify the slot that holds the main content."""

from __future__ import annotations

import json
from bisect import bisect, insort
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import xxhash

from shoptrail.llm.markup import PROSE_TAGS, Token, parse_path_segments

# Tags, and keywords in class names, ids and roles, that mark a slot as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav select svg template".split()
)
BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer hidden masthead menu modal nav navbar navigation
    newsletter notice pagination popup promo related replies share sidebar social sponsor sponsored
    subscribe widget
    """.split())
# A name such as "has-sidebar" describes the page layout, not the element itself.
LAYOUT_NAMES = frozenset("has no with without layout category tag".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN_CONTENT_SHARE = 2 / 3


def hash_token(path: str, text: str = "") -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}".encode()) - (1 << 63)


@dataclass(frozen=True)
class Template:
    """A page template: token equivalence classes, each in page order, and the main slot's path."""

    classes: Sequence[Sequence[int]] = ()
    slot: str | None = None

    def to_json(self) -> str:
        return json.dumps(vars(self))

    @classmethod
    def from_json(cls, text: str) -> Template:
        return cls(**json.loads(text))

    def fixed_places(self, tokens: Sequence[Token]) -> set[int]:
        """Return the positions of the page tokens that belong to the template.

        Classes are matched widest span first. A class is valid if each of its occurrences has its
        tokens in order and lies within a single gap between the tokens accepted so far.
        """
        positions = defaultdict(list)
        for position, token in enumerate(tokens):
            positions[hash_token(token.path, token.text)].append(position)
        matches = (
            list(zip(*(positions.get(key, ()) for key in keys)))
            for keys in self.classes
        )

        accepted: list[int] = []
        for occurrences in sorted(
            filter(None, matches), key=lambda occs: occs[0][0] - occs[0][-1]
        ):
            flattened = [
                position for occurrence in occurrences for position in occurrence
            ]
            is_nested = all(
                bisect(accepted, occ[0]) == bisect(accepted, occ[-1])
                for occ in occurrences
            )
            if is_nested and flattened == sorted(flattened):
                for position in flattened:
                    insort(accepted, position)
        return set(accepted)

    def main_blocks(self, tokens: Sequence[Token]) -> list[str]:
        """Return the main slot's text blocks, prepending the nearest earlier h1 if it has none."""
        template_positions = self.fixed_places(tokens)
        blocks = [
            token
            for position, token in enumerate(tokens)
            if token.text
            and position not in template_positions
            and not is_furniture(token.path)
        ]
        slot = self.slot
        if not slot or not any(token.path == slot for token in tokens):
            chars_by_path: Counter = Counter()
            for block in blocks:
                chars_by_path[block.path] += count_prose_chars(block)
            slot = find_main_slot(chars_by_path)

        blocks = list(filter(_is_content_block, blocks))
        main_indices = [
            i for i, block in enumerate(blocks) if block.path.startswith(slot)
        ]
        h1_indices = [i for i, block in enumerate(blocks) if _tag(block.path) == "h1"]
        if main_indices and not set(h1_indices) & set(main_indices):
            main_indices[:0] = [i for i in h1_indices if i < main_indices[0]][-1:]
        return [blocks[i].text for i in main_indices]


def count_prose_chars(block: Token) -> int:
    return 0 if is_furniture(block.path) else len(block.text) - block.link_chars


def find_main_slot(chars_by_path: Mapping[str, int]) -> str:
    """Return the path of the innermost container that holds most of the prose.

    ``chars_by_path`` counts the prose characters directly at each path. The search is restricted to
    ``<article>``, or else ``<main>``, if it contains prose, and stops at an ``<article>``.
    """
    for tag in ("article", "main"):
        chars_in_tag = {
            path: chars
            for path, chars in chars_by_path.items()
            if _is_within(path, tag)
        }
        if any(chars_in_tag.values()):
            chars_by_path = chars_in_tag
            break
    slot = ""
    min_chars = MAIN_CONTENT_SHARE * sum(chars_by_path.values())
    while min_chars and _tag(slot) != "article":
        chars_by_child: Counter = Counter()
        for path, chars in chars_by_path.items():
            if path != slot and path.startswith(slot):
                chars_by_child[path[: path.index("/", len(slot)) + 1]] += chars
        child = max(chars_by_child, key=chars_by_child.get, default=None)
        if (
            child is None
            or chars_by_child[child] < min_chars
            or _tag(child) in PROSE_TAGS
        ):
            break
        slot = child
    return slot


@lru_cache(maxsize=16_384)
def is_furniture(path: str) -> bool:
    """Return whether a path is marked up as boilerplate. Headings in an article header are not."""
    segments = parse_path_segments(path)
    in_article = False
    # Skip the ancestors of <main>: they are layout wrappers, even if one is a <form>.
    main_depth = next(
        (depth for depth, segment in enumerate(segments) if segment[0] == "main"), 0
    )
    for tag, *names in segments[main_depth:]:
        name_parts = (set(name.split("-")) for name in names)
        words = set().union(
            *(parts for parts in name_parts if not parts & LAYOUT_NAMES)
        )
        in_article |= bool({tag, *words} & {"article", "main", "post", "entry"})
        if tag in BOILERPLATE_TAGS or words & BOILERPLATE_NAMES:
            return True
        if "header" in {tag, *words} and not (
            in_article and _tag(path) in HEADING_TAGS
        ):
            return True
    return False


def _is_content_block(block: Token) -> bool:
    """Return whether a block is content rather than navigation.

    A link-heavy block is content only if it is a paragraph, a heading or inside an ``<article>``.
    """
    has_prose = 5 * block.link_chars < 4 * len(block.text)
    return (
        has_prose
        or _tag(block.path) in {"p", *HEADING_TAGS}
        or _is_within(block.path, "article")
    )


@lru_cache(maxsize=16_384)
def _is_within(path: str, tag: str) -> bool:
    return any(segment[0] == tag for segment in parse_path_segments(path))


@lru_cache(maxsize=16_384)
def _tag(path: str) -> str:
    return parse_path_segments(path)[-1][0] if path else ""
