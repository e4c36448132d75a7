"""Union-free regular expressions over page tokens, inferred by alignment (after Crescenzi et al., 2001).

A wrapper starts empty and is built by merging in one page at a time. The page's tokens are aligned with the wrapper's
items, and each mismatch generalizes the wrapper: texts become slots, items missing from either side become optional,
and items that the page matches more than once become a repeated group. Wrappers merge with each other in the same
way, so a host's pages can be partitioned across any number of tasks.

Page-specific labels would make a wrapper grow without bound, so its least frequent items are collapsed into one
wildcard per tag and role. A wildcard preserves their occurrence and character counts for the enclosing elements.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, fields
from itertools import accumulate, pairwise
from statistics import median_low

from xxhash import xxh3_64_intdigest

from pixelweir.llm.html_tokens import CONTAINER_TAGS, TEXT, Token, infer_roles

# General-purpose elements, which can only be matched to each other by their content.
_GENERIC_CONTAINER_TAGS = CONTAINER_TAGS - {"article", "main"}
# Alignment costs for making an item optional, starting a repeated group and inserting an item.
_SKIP, _NEW_GROUP, _INSERT = 1.0, 1.2, 1.5
# Number of consecutive similar unnamed elements in one page that counts as a repetition.
_UNNAMED_RUN_LENGTH = 4
# Size thresholds, per element and per wrapper, for collapsing the least frequent items into wildcards.
_MAX_CHILDREN, _MAX_ITEMS = 128, 2048
# Prefix of wildcard labels. Token labels never start with it.
_WILDCARD = "*"


@dataclass(eq=False, slots=True)
class Item:
    """A wrapper node: either an element with ordered ``children`` or a text slot.

    ``group`` is the first item of this item's repeated group, and ``count`` is its number of occurrences. A slot also
    tracks its total ``chars`` and, via ``merge_page``, the hashes of its ``texts`` and of their source ``articles``.
    ``is_fixed``, ``is_noise``, ``score`` and ``fixed_paths`` are set when the finished wrapper is scored.
    ``fixed_paths`` holds the ``iter_text_paths`` hashes of fixed descendant texts that have no dedicated slot.
    """

    tag: str
    label: str
    optional: bool = False
    count: int = 0
    chars: int = 0
    is_fixed: bool = False
    is_noise: bool = False
    score: float = 0.0
    fixed_paths: set[int] = field(default_factory=set)
    texts: set[int] = field(default_factory=set)
    articles: set[int] = field(default_factory=set)
    children: list["Item"] = field(default_factory=list)
    group: "Item | None" = None

    def walk(self) -> Iterator["Item"]:
        yield self
        for child in self.children:
            yield from child.walk()

    def __str__(self) -> str:
        """Format the item as an expression, such as ``<ul>(<li>#link</li>)+</ul>``."""
        if self.tag == TEXT:
            return self.label
        terms = [
            f"({child})?" if child.optional else str(child) for child in self.children
        ]
        for first, last in _get_repeated_groups(self.children):
            terms[first] = "(" + terms[first]
            terms[last] += ")+"
        return f"<{self.label}>{''.join(terms)}</{self.label.partition(' ')[0]}>"


def merge_page(wrapper: Item | None, page: Token) -> Item:
    """Generalize ``wrapper`` to also match ``page`` and return it, creating a new wrapper if it is None."""
    wrapper = wrapper or Item(page.tag, page.label)
    _merge_item(wrapper, page, article_hash(page))
    return wrapper


def merge_layout(wrapper: Item | None, page: Token) -> Item:
    """Like ``merge_page``, but skip the hash sets, which grow with the number of pages. See ``iter_slot_texts``."""
    wrapper = wrapper or Item(page.tag, page.label)
    _merge_item(wrapper, page, None)
    return wrapper


def take_wrapper(wrapper: Item | None, other: Item) -> Item:
    """Merge ``other`` into ``wrapper``, generalizing it to match everything that ``other`` matches."""
    if wrapper is None:
        return other
    _merge_item(wrapper, other, None)
    return compact_wrapper(wrapper)


def compact_wrapper(wrapper: Item) -> Item:
    """Return ``wrapper``, collapsing its least frequent items into wildcards if it exceeds the size limit."""
    counts = sorted((item.count for item in wrapper.walk()), reverse=True)
    if len(counts) > _MAX_ITEMS:
        for item in wrapper.walk():
            _collapse_into_wildcards(
                item,
                {
                    child
                    for child in _get_collapsible_children(item)
                    if child.count <= counts[_MAX_ITEMS]
                },
            )
    return wrapper


def align(items: Sequence[Item], tokens: Sequence[Token | Item]) -> list[Item | None]:
    """Return the matching item for each token, or None, using the alignment that changes the wrapper least."""
    candidates = [
        [
            index
            for index, item in enumerate(items)
            if item.label == token.label and _is_similar(item, token)
        ]
        for token in tokens
    ]
    if any(
        len(indices) > 1 or indices and token.label in _GENERIC_CONTAINER_TAGS
        for token, indices in zip(tokens, candidates)
    ):
        return _find_min_cost_path(items, tokens, candidates)
    return [items[indices[0]] if indices else None for indices in candidates]


def find_wildcard(items: Sequence[Item], token: Token | Item) -> Item | None:
    """Return the wildcard item for the token's tag and role, or None if there is none."""
    label = _get_wildcard_label(token)
    return next((item for item in items if item.label == label), None)


def iter_slot_texts(
    item: Item, token: Token, labels: tuple[str, ...] = ()
) -> Iterator[tuple[Item, int | None, int]]:
    """Map each text of a page onto a finished wrapper, yielding (item, path hash, text hash).

    The path hash is None for a slot. A text with no dedicated slot is reported under its nearest matched ancestor,
    with its hash from ``iter_text_paths``, so it is still counted separately from other texts in the same wildcard.
    """
    if token.tag == TEXT:
        yield item, None, _hash(token.text)
        return
    labels = (*labels, token.label)
    for child, match in zip(token.children, align(item.children, token.children)):
        if match:
            yield from iter_slot_texts(match, child, labels)
            continue
        yield from (
            (item, path_hash, _hash(text_token.text))
            for text_token, path_hash in iter_text_paths(child, labels)
        )
        if wildcard := find_wildcard(item.children, child):
            yield from (
                (slot, None, text_hash)
                for slot, path_hash, text_hash in iter_slot_texts(wildcard, child)
                if path_hash is None
            )


def iter_text_paths(
    element: Token | Item, labels: tuple[str, ...]
) -> Iterator[tuple[Token | Item, int]]:
    """Yield each text or slot in ``element`` with a hash of its full label path, given the ancestor ``labels``."""
    labels = (*labels, element.label)
    if element.tag == TEXT:
        yield element, _hash("\n".join(labels))
    for child in element.children:
        yield from iter_text_paths(child, labels)


def to_json(wrapper: Item) -> str:
    field_names = [attribute.name for attribute in fields(Item)[:-2]]

    def serialize(item: Item) -> list:
        return [
            *(getattr(item, name) for name in field_names),
            list(map(serialize, item.children)),
            _get_repeated_groups(item.children),
        ]

    return json.dumps(serialize(wrapper), separators=(",", ":"), default=sorted)


def from_json(text: str) -> Item:
    def deserialize(serialized: list) -> Item:
        *scalar_fields, fixed_paths, texts, articles, children, groups = serialized
        item = Item(
            *scalar_fields,
            set(fixed_paths),
            set(texts),
            set(articles),
            list(map(deserialize, children)),
        )
        for first, last in groups:
            _mark_repeated(item.children, first, last)
        return item

    return deserialize(json.loads(text))


def _merge_item(item: Item, other: Token | Item, article_key: int | None) -> None:
    """Merge another wrapper's item or a page token into ``item``. Page texts are hashed if ``article_key`` is given."""
    is_new = item.count == 0
    from_page = isinstance(other, Token)
    item.count += 1 if from_page else other.count
    if item.tag == TEXT:
        item.chars += len(other.text) if from_page else other.chars
        if not from_page:
            item.texts |= other.texts
            item.articles |= other.articles
        elif article_key is not None:
            item.texts.add(_hash(other.text))
            item.articles.add(article_key)
        return

    children, visited, previous, collapsed = item.children, [], None, set()
    for token, match in zip(other.children, align(children, other.children)):
        if not match or match in collapsed:
            collapsed |= _compact_children(item, keep=previous)
            match = _get_or_create_item(children, token, previous, optional=not is_new)
        visited.append(match)
        _merge_item(match, token, article_key)
        match.optional |= not from_page and token.optional
        previous = match
    # A wildcard represents elements at any position, so it does not constrain the order of its siblings.
    visited = [
        None if match in collapsed or match.label.startswith(_WILDCARD) else match
        for match in visited
    ]
    path = [children.index(match) for match in visited if match]
    for source, target in pairwise([-1, *path, len(children)]):
        if target <= source:
            _mark_repeated(children, target, source)
        for skipped in children[source + 1 : target]:
            skipped.optional = True
    for first, last in () if from_page else _get_repeated_groups(other.children):
        if indices := [
            children.index(match) for match in visited[first : last + 1] if match
        ]:
            _mark_repeated(children, min(indices), max(indices))


def _get_or_create_item(
    items: list[Item], token: Token | Item, previous: Item | None, optional: bool
) -> Item:
    """Return an item for an unmatched token, reusing one just added by the same page or inserting a new one."""
    similar_items = [
        item for item in items if item.label == token.label and _is_similar(item, token)
    ]
    index = items.index(previous) + 1 if previous else 0
    if token.label not in _GENERIC_CONTAINER_TAGS:
        if similar_items:
            return similar_items[-1]
    elif (
        sum(
            item in similar_items
            for item in items[max(0, index - _UNNAMED_RUN_LENGTH + 1) : index]
        )
        == _UNNAMED_RUN_LENGTH - 1
    ):
        return previous
    enclosing_group = (
        previous.group
        if previous and index < len(items) and previous.group is items[index].group
        else None
    )
    items.insert(index, Item(token.tag, token.label, optional, group=enclosing_group))
    return items[index]


def _compact_children(item: Item, keep: Item | None) -> set[Item]:
    """Collapse and return the less frequent half of an element's children if it has too many, excluding ``keep``."""
    if (
        len(item.children) < _MAX_CHILDREN
        or len(children := _get_collapsible_children(item)) < _MAX_CHILDREN // 2
    ):
        return set()
    median_count = median_low(child.count for child in children)
    rare_children = {
        child for child in children if child.count <= median_count and child is not keep
    }
    _collapse_into_wildcards(item, rare_children)
    return rare_children


def _get_collapsible_children(item: Item) -> list[Item]:
    """Return the children whose number per tag is unbounded: named elements and generic containers."""
    children = (
        child
        for child in item.children
        if child.tag != TEXT and not child.label.startswith(_WILDCARD)
    )
    return [
        child
        for child in children
        if child.label != child.tag or child.label in _GENERIC_CONTAINER_TAGS
    ]


def _collapse_into_wildcards(item: Item, rare_children: set[Item]) -> None:
    """Merge ``rare_children`` into the element's wildcards. A new wildcard takes the position of its last member."""
    children = item.children
    for index, child in reversed(list(enumerate(children))):
        if child not in rare_children:
            continue
        if wildcard := find_wildcard(children, child):
            del children[index]
        else:
            wildcard = children[index] = Item(
                child.tag, _get_wildcard_label(child), optional=True, group=child.group
            )
        _merge_item(wildcard, child, None)
        if wildcard.count > item.count:
            wildcard.group = wildcard.group or wildcard
    group_heads = {}
    for child in children:
        child.group = child.group and group_heads.setdefault(child.group, child)


def _get_wildcard_label(element: Token | Item) -> str:
    return " ".join([_WILDCARD + element.tag, *infer_roles(element.label)])


def _mark_repeated(items: list[Item], first: int, last: int) -> None:
    """Mark ``items[first : last + 1]`` as repeated. Overlapping groups merge; items not in all become optional."""
    spans = {
        (first, last),
        *(
            (start, end)
            for start, end in _get_repeated_groups(items)
            if start <= last and first <= end
        ),
    }
    starts, ends = zip(*spans)
    for index in range(min(starts), max(ends) + 1):
        items[index].group = items[min(starts)]
        items[index].optional |= not max(starts) <= index <= min(ends)


def _get_repeated_groups(items: Sequence[Item]) -> list[tuple[int, int]]:
    """Return the first and last index of each repeated group."""
    last_indices = {item.group: index for index, item in enumerate(items) if item.group}
    return [(items.index(head), last) for head, last in last_indices.items()]


def _find_min_cost_path(
    items: Sequence[Item], tokens: Sequence[Token | Item], candidates: list[list[int]]
) -> list:
    """Find the minimum-cost alignment with the Viterbi algorithm. A state is the index of the last matched item."""
    cumulative_required = [0, *accumulate(not item.optional for item in items)]

    def transition_cost(source: int, target: int) -> float:
        if target > source:
            return _SKIP * (
                cumulative_required[target] - cumulative_required[source + 1]
            )
        return (
            0.0
            if items[source].group and items[source].group is items[target].group
            else _NEW_GROUP + source - target
        )

    states = {-1: (0.0, None)}
    for token, indices in zip(tokens, candidates):
        next_states = {
            source: (cost + _INSERT, (None, backpointer))
            for source, (cost, backpointer) in states.items()
        }
        for target in indices:
            cost, source = min(
                (cost + transition_cost(source, target), source)
                for source, (cost, _) in states.items()
            )
            cost += _jaccard_distance(items[target], token)
            if target not in next_states or cost <= next_states[target][0]:
                next_states[target] = (cost, (items[target], states[source][1]))
        states = next_states
    backpointer, path = (
        states[
            min(
                states,
                key=lambda source: states[source][0]
                + transition_cost(source, len(items)),
            )
        ][1],
        [],
    )
    while backpointer:
        match, backpointer = backpointer
        path.append(match)
    return path[::-1]


def _is_similar(item: Item, token: Token | Item) -> bool:
    if item.tag not in _GENERIC_CONTAINER_TAGS:
        return True
    item_labels, token_labels = _get_child_labels(item, token)
    return len(item_labels & token_labels) >= min(
        _count_mismatches(item_labels - token_labels),
        _count_mismatches(token_labels - item_labels),
    )


def _count_mismatches(labels: set[str]) -> int:
    """Count mismatched labels. Non-containers count once per tag, since every paragraph may have a unique name."""
    return len(
        {
            label if (tag := label.partition(" ")[0]) in CONTAINER_TAGS else tag
            for label in labels
        }
    )


def _jaccard_distance(item: Item, token: Token | Item) -> float:
    item_labels, token_labels = _get_child_labels(item, token)
    return len(item_labels ^ token_labels) / max(len(item_labels | token_labels), 1)


def _get_child_labels(item: Item, token: Token | Item) -> tuple[set[str], set[str]]:
    """Return both sides' child labels. A child matched only by a wildcard on the other side uses that label."""
    item_labels = {child.label for child in item.children}
    token_labels = {child.label for child in token.children}
    if not any(label.startswith(_WILDCARD) for label in item_labels | token_labels):
        return item_labels, token_labels

    def resolve_label(labels: set[str], child: Token | Item) -> str:
        return (
            wildcard_label
            if child.label not in labels
            and (wildcard_label := _get_wildcard_label(child)) in labels
            else child.label
        )

    return {resolve_label(token_labels, child) for child in item.children}, {
        resolve_label(item_labels, child) for child in token.children
    }


def article_hash(page: Token) -> int:
    """Hash the main headings and the longest text, which duplicates of an article share even if their ads differ."""
    tokens = [page]
    for token in tokens:
        tokens += token.children
    headings = [
        child.text
        for token in tokens
        if token.tag in ("h1", "h2")
        for child in token.children
    ]
    return _hash("\n".join([*headings, max((token.text for token in tokens), key=len)]))


def _hash(text: str) -> int:
    """Return a 64-bit hash shifted into the range of Spark's ``bigint``."""
    return xxh3_64_intdigest(text.encode()) - (1 << 63)
