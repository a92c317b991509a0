"""Feature extraction for page blocks: ancestors, text statistics, and position relative to the title and prose."""

from collections import Counter
from itertools import pairwise

from tableloupe.llm.crf import LabelledSequence
from tableloupe.llm.page_blocks import Block, Page

# A block's relation to the previous one: same group, different group with the same marker, or different in both.
N_RELATIONS = 3

_CONTENT_MARKERS = ("in:article", "in:main", "in:content")
# A page section is substantial if it has at least this fraction of the largest group's prose characters.
_SUBSTANTIAL_PROSE_RATIO = 0.25


def extract_page_features(page: Page) -> LabelledSequence:
    """Return the block features, the relations between adjacent blocks, and the labels if the page is labelled."""
    distribution = _ProseDistribution(page)
    blocks = page.blocks
    relations = [
        (
            0
            if distribution.group(a) == distribution.group(b)
            else 1 if a.element.marker == b.element.marker else 2
        )
        for a, b in pairwise(blocks)
    ]
    return LabelledSequence(
        [distribution.describe(block) for block in blocks],
        relations,
        [block.is_main for block in blocks],
    )


class _ProseDistribution:
    """Distribution of prose across a page's containers, excluding blocks marked as boilerplate (``furniture``)."""

    def __init__(self, page: Page):
        self._containers = page.containers
        content_blocks = [
            block
            for block in page.blocks
            if "in:furniture" not in block.element.ancestry
        ] or page.blocks
        self._n_blocks = self._subtree_sums(
            Counter(block.element.container for block in page.blocks)
        )
        self._prose = Counter()
        container_chars = Counter()
        for block in content_blocks:
            self._prose[self.group(block)] += block.prose_chars
            container_chars[block.element.container] += block.prose_chars
        self._most = max([1, *self._prose.values()])
        min_chars = _SUBSTANTIAL_PROSE_RATIO * self._most
        subtree_chars = self._subtree_sums(container_chars)
        self._first = next(
            (group for group, chars in self._prose.items() if chars >= min_chars), None
        )

        headings = sorted(
            (b for b in content_blocks if b.element.tag in ("h1", "h2")),
            key=lambda block: block.element.tag,
        )
        self._title = title_scope = None
        for heading in headings:
            scope = self.group(heading)[0]
            if subtree_chars[
                scope
            ] - heading.prose_chars >= min_chars and self._n_blocks[scope] < len(
                page.blocks
            ):
                self._title, title_scope = heading, scope
                break
        self._below_title = [None if title_scope is None else False]
        for container_id, container in enumerate(self._containers[1:], 1):
            self._below_title.append(
                container_id == title_scope or self._below_title[container.parent]
            )

        ancestor_features = frozenset().union(
            *(block.element.ancestry for block in content_blocks)
        )
        self._mark = next(
            (marker for marker in _CONTENT_MARKERS if marker in ancestor_features), None
        )

    def group(self, block: Block) -> tuple[int, str]:
        """Return the block's group key, normally based on its own container.

        Sibling containers that share a signature and each wrap a single block are grouped under their parent.
        """
        container_id = block.element.container
        container = self._containers[container_id]
        return (
            (container.parent, container.look)
            if self._n_blocks[container_id] == 1
            else (container_id, "")
        )

    def describe(self, block: Block) -> list[str]:
        element = block.element
        text = block.text
        group = self.group(block)
        in_content = f"{self._mark}:{self._mark in element.ancestry}"
        word_count = f"words:{min(text.count(' '), 256).bit_length()}"
        link_density = f"links:{min(-(-4 * block.link_chars // len(text)), 4)}"
        below_title = f"below-title:{self._below_title[element.container]}"
        prose_ratio = (
            f"bulk:{3 * self._prose[group] // self._most}&first:{group == self._first}"
        )
        features = [
            f"tag:{element.tag}",
            f"nearest:{element.marker}",
            word_count,
            f"{word_count}&{prose_ratio}",
        ]
        features += [
            f"sentence:{text[-1] in '.!?。'}",
            f"rights:{'©' in text}",
            in_content,
            link_density,
            below_title,
            prose_ratio,
        ]
        features += [
            f"{in_content}&{link_density}",
            f"{below_title}&{prose_ratio}",
            f"{in_content}&{below_title}",
            f"{element.marker}&{element.tag}",
        ]
        features += [
            f"{in_content}&{prose_ratio}",
            f"{element.tag}&{link_density}",
            f"alone:{self._prose[group] == block.prose_chars}&{prose_ratio}",
        ]
        return [*element.ancestry, *features, f"is-title:{block is self._title}"]

    def _subtree_sums(self, counts: Counter) -> Counter:
        sums = Counter(counts)
        for container_id in reversed(range(1, len(self._containers))):
            sums[self._containers[container_id].parent] += sums[container_id]
        return sums
