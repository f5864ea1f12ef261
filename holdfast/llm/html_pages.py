"""Serializable representation of a parsed HTML page, and selection of its main content."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from holdfast.llm.html_blocks import Block, Element, parse_blocks
from holdfast.llm.runtime import lengths_to_offsets


class Page(NamedTuple):
    """A parsed page: the text, layout slot and markup metadata of each block, referenced by block index."""

    texts: tuple[str, ...]
    slots: tuple[int, ...]
    # Candidate article blocks, and the subsets that are plain prose or link-heavy menus.
    candidates: list[int]
    prose: set[int]
    menus: set[int]
    # For pages without an <article>: maps each h1 block to its index in ``elements``, which stores the h1
    # elements and their ancestors as (start block, exclusive stop block, parent index).
    headlines: dict[int, int]
    elements: list[tuple[int, float, int | None]]

    @property
    def content(self) -> tuple:
        """The key used to deduplicate pages."""
        return self.slots, self.texts

    def article(
        self, in_template: Sequence[bool], is_ubiquitous: Sequence[bool]
    ) -> str:
        """Return the main text, given which blocks are covered in a template slot and which are on nearly every page."""
        # If most of the article appears on nearly every page, the pages are near-duplicates of it.
        lengths = {block: len(self.texts[block]) for block in self.prose}
        is_duplicate = 2 * sum(
            lengths[block] for block in self.prose if is_ubiquitous[block]
        ) > sum(lengths.values())

        def is_boilerplate(block: int) -> bool:
            if block in self.prose:
                return is_ubiquitous[block] and not is_duplicate
            return is_ubiquitous[block] or in_template[block] or block in self.menus

        content_blocks = [
            block for block in self.candidates if not is_boilerplate(block)
        ]
        return "\n".join(
            self.texts[block] for block in self._around_headline(content_blocks)
        )

    def _around_headline(self, blocks: list[int]) -> list[int]:
        """If there is exactly one h1, narrow ``blocks`` to its nearest ancestor with over a quarter of the body text."""
        headlines = [block for block in blocks if block in self.headlines]
        if len(headlines) != 1:
            return blocks
        block_indices = np.array(blocks, float)
        text_offsets = lengths_to_offsets(
            [0 if block == headlines[0] else len(self.texts[block]) for block in blocks]
        )
        element_index = self.headlines[headlines[0]]
        while element_index is not None:
            *span, element_index = self.elements[element_index]
            start, stop = np.searchsorted(block_indices, span)
            if 4 * (text_offsets[stop] - text_offsets[start]) > text_offsets[-1]:
                return blocks[start:stop]
        return blocks


def read_page(html: str) -> Page:
    blocks = parse_blocks(html)
    candidates = _select_content_blocks(
        [block for block in blocks if not block.is_furniture]
    )
    non_article_blocks = [
        block for block in candidates if block.element.article is None
    ]
    headlines = [block for block in non_article_blocks if block.element.tag == "h1"]
    element_indices: dict[Element, int] = {}
    for block in headlines:
        element = block.element
        while element.parent is not None and element not in element_indices:
            element_indices[element] = len(element_indices)
            element = element.parent
    return Page(
        texts=tuple(block.text for block in blocks),
        slots=tuple(block.element.slot for block in blocks),
        candidates=[block.number for block in candidates],
        prose={block.number for block in candidates if block.element.plain},
        menus={
            block.number
            for block in non_article_blocks
            if block.mostly_links and block.element.tag != "h1"
        },
        headlines={block.number: element_indices[block.element] for block in headlines},
        elements=[
            (element.first, element.stop, element_indices.get(element.parent))
            for element in element_indices
        ],
    )


def _select_content_blocks(blocks: list[Block]) -> list[Block]:
    """Select blocks in articles with an h1, falling back to all articles, then the main element, then all blocks."""
    article_blocks = [block for block in blocks if block.element.article is not None]
    articles_with_h1 = {
        block.element.article for block in article_blocks if block.element.tag == "h1"
    }
    return (
        [block for block in article_blocks if block.element.article in articles_with_h1]
        or article_blocks
        or [block for block in blocks if block.element.in_main]
        or blocks
    )
