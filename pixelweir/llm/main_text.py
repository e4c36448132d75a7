"""Identify the wrapper slots that contain the article, and use the scored wrapper to extract a page's text.

The heuristics use each slot's content across all pages of a host. Template text repeats across different articles,
menus are mostly links, comments are repeated records after the prose, and the article is the first large body of
variable prose after the headline. Attributes such as ``class="advert"`` provide extra signals when present.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pixelweir.llm.html_tokens import (
    CONTAINER_TAGS,
    BOILERPLATE_TAGS,
    HEADING_TAGS,
    LINK,
    TEXT,
    Token,
    infer_roles,
)
from pixelweir.llm.wrappers import (
    Item,
    align,
    find_wildcard,
    merge_page,
    iter_text_paths,
)

_ARTICLE_BONUS = 3.0
# A slot is fixed (part of the template) if it has at least this many distinct articles per distinct text.
ARTICLES_PER_FIXED_TEXT = 3
# The content after the headline is the article unless a later section, such as the comments, is this many times as long.
_DOMINANCE_RATIO = 4.0
# Within an article, these tags can legitimately contain the same text on every page.
_FIXED_CANDIDATE_TAGS = HEADING_TAGS | {"th", "td", "dt", "li"}


class _Block(NamedTuple):
    """A text block and the path of wrapper items from the root to its parent element."""

    text: str
    path: tuple[Item, ...]


class _Container(NamedTuple):
    """A container's range of block indices and its path of wrapper items from the root."""

    start: int
    end: int
    path: tuple[Item, ...]


def score_wrapper(
    wrapper: Item, fixed_slots: Iterable[tuple[int, int | None]] = ()
) -> Item:
    """Mark non-article items as noise and score each container as an article candidate.

    A slot is fixed if its stored text and article hashes indicate template text, or if it is listed in
    ``fixed_slots``. Each entry pairs an item's index in ``wrapper.walk()`` with a path from ``iter_slot_texts``.
    """
    items = list(wrapper.walk())
    for item in items:
        item.is_fixed |= (
            0 < ARTICLES_PER_FIXED_TEXT * len(item.texts) <= len(item.articles)
        )
        item.texts, item.articles = set(), set()
    for index, path in fixed_slots:
        if path is None:
            items[index].is_fixed = True
        else:
            items[index].fixed_paths.add(path)
    _score_item(wrapper, _count_prose_chars(wrapper), in_article=False, is_named=False)
    for noise_item in (node for item in items if item.is_noise for node in item.walk()):
        noise_item.fixed_paths.clear()
    return wrapper


def extract_article_text(page: Token, wrapper: Item | None) -> str:
    """Return the article's text blocks, one per line. If no scored wrapper is given, build one from this page."""
    blocks: list[_Block] = []
    containers: list[_Container] = []
    _collect_blocks(page, wrapper, (), blocks, containers)
    if not blocks:
        return ""
    headlines = [i for i, block in enumerate(blocks) if block.path[-1].tag == "h1"]
    variable_headlines = [i for i in headlines if blocks[i].path[-1].score]
    best_path = _find_article_container(containers, variable_headlines)
    depth = next(
        (depth for depth, item in enumerate(best_path) if item.tag == "article"),
        len(best_path) - 1,
    )
    article_root = best_path[depth]

    def is_in_article(path: tuple[Item, ...]) -> bool:
        if len(path) <= depth or path[:depth] != best_path[:depth]:
            return False
        return (
            path[depth] is article_root
            or path[depth].label == article_root.label != article_root.tag
        )

    selected = [i for i, block in enumerate(blocks) if is_in_article(block.path)]
    if selected and not set(headlines) & set(selected):
        # The headline and lead paragraph are often just outside the element that contains the article body.
        for start in [i for i in variable_headlines if i < selected[0]][-1:]:
            selected[:0] = [
                i
                for i in range(start, selected[0])
                if blocks[i].path[-1].tag not in CONTAINER_TAGS
            ]
    return "\n".join(blocks[i].text for i in selected)


def _collect_blocks(
    token: Token,
    item: Item | None,
    path: tuple[Item, ...],
    blocks: list,
    containers: list,
) -> None:
    """Append text blocks to ``blocks`` and containers to ``containers`` in post-order, skipping noise subtrees."""
    item = item or _build_fallback_wrapper(token, path)
    if item.is_noise:
        return
    if token.tag == TEXT:
        blocks.append(_Block(token.text, path))
        return
    start, path = len(blocks), (*path, item)
    for child, match in zip(token.children, align(item.children, token.children)):
        _collect_blocks(child, match, path, blocks, containers)
    if token.tag in CONTAINER_TAGS:
        containers.append(_Container(start, len(blocks), path))


def _build_fallback_wrapper(token: Token, path: tuple[Item, ...]) -> Item:
    """Build and score a wrapper for an unmatched subtree, reusing host-level signals where available.

    A wildcard item cannot be used instead, because it may cover both an article and the adjacent comments.
    """
    wrapper = merge_page(None, token)
    if not path:
        return score_wrapper(wrapper)
    fixed_paths = path[-1].fixed_paths
    for item in wrapper.walk():
        item.fixed_paths = fixed_paths
    for slot, label_path in iter_text_paths(
        wrapper, tuple(item.label for item in path)
    ):
        slot.is_fixed = label_path in fixed_paths
    in_article = any(item.tag == "article" for item in path)
    _score_item(
        wrapper,
        _count_prose_chars(wrapper),
        in_article,
        is_named=any("article" in infer_roles(item.label) for item in path),
    )
    wildcard = find_wildcard(path[-1].children, token)
    wrapper.is_noise |= bool(wildcard and wildcard.is_noise and not _is_menu(wildcard))
    return wrapper


def _find_article_container(
    containers: list[_Container], headlines: list[int]
) -> tuple[Item, ...]:
    """Return the path of the first container at or after the headline scoring within ``_DOMINANCE_RATIO`` of the best.

    Fall back to the highest-scoring container if there is no headline or no such container.
    """
    following = [
        container
        for container in containers
        if headlines and container.end > headlines[0]
    ]
    best = max(following or containers, key=lambda container: container.path[-1].score)
    candidates = [
        container
        for container in following
        if _DOMINANCE_RATIO * container.path[-1].score > best.path[-1].score
    ]
    return min(
        candidates,
        key=lambda container: (container.start, len(container.path)),
        default=best,
    ).path


def _score_item(
    item: Item, n_prose_chars: int, in_article: bool, is_named: bool
) -> None:
    roles = infer_roles(item.label)
    if (
        item.tag in BOILERPLATE_TAGS
        or "aside" in roles
        or in_article
        and item.tag == "article"
    ):
        # An ancestor of the article can look like boilerplate, e.g. a "has-sidebar" class or a page-wide form.
        if not (
            2 * _count_prose_chars(item) > n_prose_chars
            and any(node.tag in ("h1", "main") for node in item.walk())
        ):
            item.is_noise = not ("header" in roles and _keep_only_headline(item))
            return
    if item.tag not in HEADING_TAGS and _is_menu(item):
        item.is_noise = True
        return
    is_named = is_named or "article" in roles
    for child in item.children:
        if child.tag != TEXT:
            _score_item(
                child, n_prose_chars, in_article or item.tag == "article", is_named
            )
        elif item.tag not in _FIXED_CANDIDATE_TAGS and not (
            in_article and item.label == "p"
        ):
            child.is_noise = (
                child.is_fixed or child.label == LINK and item.tag in CONTAINER_TAGS
            )
    if item.tag == "h1":
        item.score = _count_prose_chars(item) / item.count
    elif item.tag in CONTAINER_TAGS:
        _score_container(item, _ARTICLE_BONUS if is_named else 1)


def _score_container(container: Item, bonus: float) -> None:
    """Score a container by its own paragraphs, and mark minor text-only divs and trailing repeated records as noise."""
    children = [child for child in container.children if not child.is_noise]
    repeated_labels = {
        child.label for child in children if child.group and _is_text_only_div(child)
    }
    prose = [child for child in children if child.tag not in CONTAINER_TAGS]
    paragraphs = prose + [
        child
        for child in children
        if _is_text_only_div(child) and child.label in repeated_labels
    ]
    paragraph_chars = sum(
        _count_prose_chars(child)
        for child in paragraphs
        if child.tag not in HEADING_TAGS | BOILERPLATE_TAGS
    )
    container.score = round(bonus * paragraph_chars / container.count, 1)
    for div in filter(_is_text_only_div, children):
        same_label_chars = sum(
            _count_prose_chars(sibling)
            for sibling in children
            if sibling.label == div.label
        )
        div.is_noise = 2 * same_label_chars < sum(map(_count_prose_chars, prose))
    for child in children[children.index(prose[-1]) + 1 :] if prose else ():
        nested_containers = [
            item for item in child.walk() if item.tag in CONTAINER_TAGS
        ]
        if any(
            item.group and item.tag == "div" and not _is_text_only_div(item)
            for item in nested_containers
        ):
            child.is_noise = (
                max(item.score for item in nested_containers) < 2 * container.score
            )


def _keep_only_headline(item: Item) -> bool:
    """Mark everything in a header as noise except article-specific headlines. Return True if one is found."""
    if item.tag == "h1":
        item.score = _count_prose_chars(item) / item.count
        return item.score > 0
    for child in item.children:
        child.is_noise = not _keep_only_headline(child)
    return not all(child.is_noise for child in item.children)


def _is_text_only_div(item: Item) -> bool:
    return item.tag == "div" and all(child.tag == TEXT for child in item.children)


def _is_menu(item: Item) -> bool:
    """Return True if the item is mostly link text and has no nested container that could hold the article."""
    descendants = [node for child in item.children for node in child.walk()]
    link_chars = sum(node.chars for node in descendants if node.label == LINK)
    return 2 * link_chars > sum(node.chars for node in descendants) and not any(
        node.tag in CONTAINER_TAGS for node in descendants
    )


def _count_prose_chars(item: Item) -> int:
    """Count the characters of non-template, non-link text in this item's subtree across all pages."""
    return sum(
        node.chars for node in item.walk() if node.label == TEXT and not node.is_fixed
    )
