"""Identify blocks outside the main article from page layout, regardless of class or id names.

Comments and notices look like ordinary prose, so they are detected by position: outside the element
containing both the headline and the body, or under a heading that introduces them.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

from dealcast.llm.html_blocks import HEADING_TAGS, Block, Element

OUTSIDE, UNDECIDED, HEADLINE = range(3)

# Headings of comment or related-content sections, in English, German, French and Spanish.
_APPENDIX_HEADING = re.compile(
    r"(\d+ |readers?'? |user )?(comments?|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|\d+ (replies|reply|responses?|thoughts?)( (on|to) [\"“].*)?"
    r"|(add|leave|post) a (comment|reply)"
    r"|related (articles|posts|stories)"
    r"|you (may|might) also like",
    re.IGNORECASE,
)


def classify_block_positions(
    blocks: Sequence[Block], is_prose: Sequence[bool]
) -> list[int]:
    """Label each block as the article's ``HEADLINE``, ``OUTSIDE`` the article, or ``UNDECIDED``.

    All blocks are ``UNDECIDED`` if the page layout provides no signal.
    """
    labels = [UNDECIDED] * len(blocks)
    paragraph_indices = [
        index
        for index, block in enumerate(blocks)
        if is_prose[index]
        and block.may_be_content
        and block.element.tag not in HEADING_TAGS
    ]
    if not paragraph_indices:
        return labels
    if story_match := _find_story(blocks, paragraph_indices):
        headline_index, story = story_match
        # By HTML convention, a nested <article> is a comment on the enclosing article.
        has_own_text = any(
            blocks[index].element.article is story for index in paragraph_indices
        )
        for index, block in enumerate(blocks):
            is_nested = has_own_text and block.element.article is not story
            if is_nested or not story.first <= index < story.stop:
                labels[index] = OUTSIDE
        if (
            story.tag == "article"
            or headline_index == story.first
            and headline_index + 1 in paragraph_indices
        ):
            labels[headline_index] = HEADLINE
    body_start = next(index for index in paragraph_indices if labels[index] != OUTSIDE)
    for index in _find_appendix_blocks(blocks, body_start):
        labels[index] = OUTSIDE
    return labels


def _find_story(
    blocks: Sequence[Block], paragraph_indices: Sequence[int]
) -> tuple[int, Element] | None:
    """Return the index of the headline preceding the body, and the element containing both."""
    body_indices = _find_body_paragraphs(blocks, paragraph_indices)
    headline_index = next(
        (i for i in reversed(range(body_indices[0])) if blocks[i].is_headline), None
    )
    if headline_index is None:
        return None
    story = blocks[headline_index].element
    if story.article and any(
        blocks[i].element.article is story.article for i in paragraph_indices
    ):
        return headline_index, story.article
    while story.first > min(body_indices) or story.stop <= max(body_indices):
        story = story.parent
    return headline_index, story


def _find_body_paragraphs(
    blocks: Sequence[Block], paragraph_indices: Sequence[int]
) -> list[int]:
    """Return the indices of the paragraphs that make up the article body.

    The longest paragraph group and its siblings with the same tag and classes come first, followed
    by groups with their own headline. A single paragraph without a heading, which is typical of
    comments, is chosen only as a fallback.
    """
    groups = defaultdict(list)
    for index in paragraph_indices:
        groups[blocks[index].element.container()].append(index)

    def score_container(container: Element) -> tuple[bool, int]:
        is_section = (
            len(groups[container]) > 1
            or blocks[container.first].element.tag in HEADING_TAGS
        )
        length = sum(len(blocks[index].text) for index in groups[container])
        return is_section and container.tag != "header", length

    def get_sibling_key(container: Element) -> tuple:
        return container.parent, container.tag, container.classes

    def is_titled(container: Element) -> bool:
        has_child_paragraph = any(
            blocks[index].element.parent is container for index in groups[container]
        )
        return has_child_paragraph and blocks[container.first].is_headline

    best_key = get_sibling_key(max(groups, key=score_container))
    body_containers = [
        *(container for container in groups if get_sibling_key(container) == best_key),
        *filter(is_titled, groups),
    ]
    return [index for container in body_containers for index in groups[container]]


def _find_appendix_blocks(blocks: Sequence[Block], start: int) -> Iterator[int]:
    """Yield the indices of blocks in comment or related-content sections, from ``start`` onward."""
    stop, level = 0, ""
    for index in range(start, len(blocks)):
        element = blocks[index].element
        if element.tag in HEADING_TAGS and (index >= stop or element.tag <= level):
            is_appendix = _APPENDIX_HEADING.fullmatch(blocks[index].text)
            stop = element.container().stop if is_appendix else 0
            level = element.tag
        if index < stop:
            yield index
