"""Site template induction by aligning the DOM trees of a site's pages.

Each page is aligned with the template by simple tree matching (Yang, "Identifying Syntactic
Differences Between Two Programs", 1991), and unmatched nodes are added to the template. Each
template node (slot) then records its text across all pages. Constant text belongs to the template.
The slot with the most varying text is the article.

Ads, teasers and comments also vary, and a single page has nothing to be compared with. Elements
identified as boilerplate by their tag, class, id or role are therefore removed first.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from dewline.llm.dom import PROSE_TAGS, TEXT_NODE_TAG, TextBlock, Node

# Tags, and keywords in classes, ids and roles, that indicate boilerplate around an article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "header", "menu", "nav"}
BOILERPLATE_NAMES = {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "advertising",
        "alert",
        "banner",
        "breadcrumb",
    ),
    *(
        "breadcrumbs",
        "comment",
        "comments",
        "complementary",
        "consent",
        "contentinfo",
        "cookie",
    ),
    *(
        "cookies",
        "copyright",
        "foot",
        "footer",
        "header",
        "hidden",
        "masthead",
        "menu",
        "modal",
    ),
    *(
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
    ),
    *(
        "related",
        "replies",
        "reply",
        "share",
        "side",
        "sidebar",
        "social",
        "sponsor",
        "sponsored",
    ),
    *("subscribe", "widget"),
}
# Text is constant if it appears in the same slot on at least this fraction and number of pages.
CONSTANT_RATIO_THRESHOLD = 0.8
MIN_SUPPORTING_PAGES = 3
# Pages with at least this much text overlap are duplicates and are counted once.
DUPLICATE_OVERLAP_THRESHOLD = 0.85
# An element is a menu above this link density, and rotating content above this recurring-text ratio.
LINK_DENSITY_THRESHOLD = 0.7
ROTATING_RATIO_THRESHOLD = 0.8
# Weight multiplier for text in the same element as the headline.
HEADLINE_BONUS = 5
LISTING_WEIGHT = 0.1
# Up to this relative weight, bare text next to a complete article is treated as a date or caption.
LOOSE_TEXT_RATIO_THRESHOLD = 0.1
# Longer runs of siblings with the same tag and classes are list records and share one slot.
MAX_DISTINCT_SIBLINGS = 6
# Children are aligned in windows of this size to keep the runtime linear on very wide pages.
STRETCH = 64


@dataclass(eq=False)
class Slot:
    """A template node, with text statistics for its subtree aggregated across pages."""

    tag: str
    classes: str
    children: list["Slot"] = field(default_factory=list)
    texts: Counter = field(default_factory=Counter)
    pages: int = 0
    chars: int = 0
    linked: int = 0
    recurring: int = 0
    varying: float = 0

    def weight(self) -> float:
        """Return the mean length of non-link text per page, discounting repeated text."""
        return self.varying / max(self.pages, 1)


def extract_articles(pages: Sequence[Node]) -> list[str]:
    """Induce one template from ``pages`` and return each page's article, one line per block."""
    template, slots = Slot("body", ""), {}
    for page in pages:
        _simplify_tree(page, in_article=False)
        _align_to_template(template, page, slots)
    for page in _deduplicate_pages(pages):
        for node in page.walk():
            slots[node].pages += 1
            slots[node].texts.update(
                {(block.text, block.linked) for block in node.blocks}
            )
    _aggregate_slot_stats(template)
    min_constant_pages = max(
        MIN_SUPPORTING_PAGES, CONSTANT_RATIO_THRESHOLD * template.pages
    )
    articles = (
        _select_article_blocks(page, slots, min_constant_pages) for page in pages
    )
    return ["\n".join(block.text for block in sorted(blocks)) for blocks in articles]


def match_trees(slot: Slot | Node, node: Node) -> list[tuple]:
    """Return a maximum matching of two trees by tag and classes, preserving ancestry and order."""
    if slot.tag != node.tag or slot.classes != node.classes:
        return []
    pairs = [(slot, node)]
    for start in range(0, len(node.children), STRETCH):
        window = node.children[start : start + STRETCH]
        # best[j] is the best matching of the slots so far with the first j nodes.
        best = [[]] * (len(window) + 1)
        for slot_child in slot.children[start : start + 2 * STRETCH]:
            prev_best, best = best, [[]]
            for j, node_child in enumerate(window):
                subtree_pairs = match_trees(slot_child, node_child)
                candidate = (
                    prev_best[j] + subtree_pairs if subtree_pairs else subtree_pairs
                )
                best.append(max(prev_best[j + 1], best[j], candidate, key=len))
        pairs += best[-1]
    return pairs


def _align_to_template(template: Slot, page: Node, slots: dict[Node, Slot]) -> None:
    """Map each page node to a slot, inserting new slots after the previous sibling's slot."""
    slots.update((node, slot) for slot, node in match_trees(template, page))
    for node in page.walk():
        if all(child in slots for child in node.children):
            continue
        new_slots, anchor = {}, None
        for child in node.children:
            if child in slots:
                anchor = slots[child]
            else:
                slots[child] = Slot(child.tag, child.classes)
                new_slots.setdefault(anchor, []).append(slots[child])
        merged = [
            slot
            for existing in slots[node].children
            for slot in (existing, *new_slots.get(existing, ()))
        ]
        slots[node].children = new_slots.get(None, []) + merged


def _simplify_tree(node: Node, in_article: bool) -> None:
    """Remove elements marked up as boilerplate and merge each list's records into one node."""
    in_article |= node.tag in ("article", "main")
    content_children = (
        child for child in node.children if not _is_boilerplate(child, in_article)
    )
    runs = [
        [*run]
        for _, run in groupby(
            content_children, lambda child: (child.tag, child.classes)
        )
    ]
    node.children = []
    for first, *siblings in runs:
        if first.tag == TEXT_NODE_TAG or len(siblings) >= MAX_DISTINCT_SIBLINGS:
            first.children += [
                child for sibling in siblings for child in sibling.children
            ]
            first.blocks += [block for sibling in siblings for block in sibling.blocks]
            siblings = []
        node.children += [first, *siblings]
    for child in node.children:
        if child.children:
            _simplify_tree(child, in_article)


def _is_boilerplate(node: Node, in_article: bool) -> bool:
    """Check for boilerplate, exempting article wrappers such as ``<div id="text-and-sidebar">``."""
    if node.tag in BOILERPLATE_TAGS:
        content_tags = (
            {"main", "h1", "h2"} if in_article and node.tag == "header" else {"main"}
        )
    elif node.tag == "form" or not BOILERPLATE_NAMES.isdisjoint(node.names.split()):
        content_tags = {"main", "h1"}
    else:
        return False
    return not any(descendant.tag in content_tags for descendant in node.walk())


def _deduplicate_pages(pages: Sequence[Node]) -> Iterator[Node]:
    """Skip near-duplicate pages so that a reposted article is not mistaken for template text."""
    seen: list[set[str]] = []
    for page in pages:
        texts = {block.text for node in page.walk() for block in node.blocks}
        min_overlap = DUPLICATE_OVERLAP_THRESHOLD * sum(map(len, texts))
        if not any(
            sum(map(len, texts & seen_texts)) >= min_overlap for seen_texts in seen
        ):
            seen.append(texts)
            yield page


def _aggregate_slot_stats(slot: Slot) -> None:
    for (text, link_chars), n_pages in slot.texts.items():
        slot.chars += n_pages * len(text)
        slot.linked += n_pages * link_chars
        slot.recurring += n_pages * len(text) * (n_pages > 1)
        slot.varying += (len(text) - link_chars) / n_pages
    for child in slot.children:
        _aggregate_slot_stats(child)
        slot.chars += child.chars
        slot.linked += child.linked
        slot.recurring += child.recurring
        slot.varying += child.varying


def _select_article_blocks(
    page: Node, slots: dict[Node, Slot], min_constant_pages: float
) -> set[TextBlock]:
    """Return the content slot's text blocks plus the headline, which may be outside that slot."""
    root = _find_content_root(page, slots)
    # If most of the slot's text recurs, the pages are revisions of one article, not template text.
    compare = slots[root].recurring < ROTATING_RATIO_THRESHOLD * slots[root].chars

    def iter_content(node: Node) -> Iterator[TextBlock]:
        slot = slots[node]
        for block in node.blocks:
            if not compare or slot.texts[block.text, block.linked] < min_constant_pages:
                yield block
        for child in node.children:
            has_min_support = slots[child].pages >= MIN_SUPPORTING_PAGES
            is_template = _is_template(slots[child], compare and has_min_support)
            if child.tag in (TEXT_NODE_TAG, "h1") or not (
                is_template or _is_listing(child, slots)
            ):
                yield from iter_content(child)

    blocks = set(iter_content(root))
    if blocks and not _has_headline(root):
        headlines = (node for node in page.walk() if _is_headline(node, slots))
        first_block = min(blocks)
        blocks.update(
            sorted(
                block
                for node in headlines
                for block in iter_content(node)
                if block < first_block
            )[-1:]
        )
    return blocks


def _is_template(slot: Slot, compare: bool) -> bool:
    is_rotating = compare and slot.recurring > ROTATING_RATIO_THRESHOLD * slot.chars
    return is_rotating or slot.linked > LINK_DENSITY_THRESHOLD * slot.chars


def _find_content_root(page: Node, slots: dict[Node, Slot]) -> Node:
    """Descend while one child holds most of the varying text and is not an article fragment."""

    def score_node(node: Node) -> float:
        headline_weight = sum(
            slots[descendant].weight()
            for descendant in node.walk()
            if _is_headline(descendant, slots)
        )
        weight = slots[node].weight() * (
            LISTING_WEIGHT if _is_listing(node, slots) else 1
        )
        return (
            max(weight, HEADLINE_BONUS * (weight - headline_weight))
            if headline_weight
            else weight
        )

    def is_fragment(node: Node, siblings: Sequence[Node]) -> bool:
        """Check whether the article continues in same-named siblings or bare sibling text."""
        looks_complete = node in page.children or _has_headline(node)
        is_unnamed = node.tag in ("div", "td") and not node.names
        if any(
            (sibling.tag, sibling.names) == (node.tag, node.names)
            for sibling in siblings
        ):
            return not (looks_complete and is_unnamed)
        loose_text_score = sum(
            score_node(sibling) for sibling in siblings if sibling.tag == TEXT_NODE_TAG
        )
        return loose_text_score > (
            LOOSE_TEXT_RATIO_THRESHOLD * score_node(node) if looks_complete else 0
        )

    candidates = [node for node in page.walk() if node.tag in ("article", "main")]
    titled_articles = [
        elem for elem in candidates if elem.tag == "article" and _has_headline(elem)
    ]
    node = max(
        titled_articles
        or [elem for elem in candidates if elem.tag == "main"]
        or [page],
        key=score_node,
    )
    while node.children and node.tag != "article":
        best_child = max(node.children, key=score_node)
        siblings = [child for child in node.children if child is not best_child]
        siblings = [
            sibling
            for sibling in siblings
            if not _is_template(slots[sibling], compare=True)
        ]
        if best_child.tag in (TEXT_NODE_TAG, "h1", *PROSE_TAGS) or score_node(
            best_child
        ) < sum(map(score_node, siblings)):
            break
        if best_child.tag != "article" and is_fragment(best_child, siblings):
            break
        node = best_child
    return node


def _is_listing(node: Node, slots: dict[Node, Slot]) -> bool:
    """Check for a constant heading followed by repeated records, such as comments or teasers."""
    records = [
        (child.tag, child.classes)
        for child in slots[node].children
        if child.tag in ("div", "article")
    ]
    if len(set(records)) == len(records) or _has_headline(node):
        return False
    first_node = next(
        descendant
        for descendant in node.walk()
        if descendant.blocks or not descendant.children
    )
    min_constant_pages = max(
        MIN_SUPPORTING_PAGES, CONSTANT_RATIO_THRESHOLD * slots[node].pages
    )
    return any(
        block.is_heading
        and slots[first_node].texts[block.text, block.linked] >= min_constant_pages
        for block in first_node.blocks[:1]
    )


def _is_headline(node: Node, slots: dict[Node, Slot]) -> bool:
    """Check whether the node is the page title rather than the site name."""
    return node.tag == "h1" and not _is_template(slots[node], compare=True)


def _has_headline(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())
