"""Match a host's template against a page and extract the article from its slots."""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from tillwright.llm.html_pages import PARAGRAPHS, TEXT, Element, Page

_LANDMARKS = ("article", "main")
_BODY_CONTENT_TAGS = PARAGRAPHS | {"blockquote", "dl", "figure", "ol", "ul"}
_DOMINANT_PROSE_SHARE = 0.7
# A page with a rare layout matches only minor slots of its host's template, and none of those holds its article.
_MIN_SHARE_OF_LARGEST_SLOT = 0.2


class TemplateMatch(NamedTuple):
    """The result of matching equivalence classes against a page.

    ``fits`` records whether each class on the page is correctly ordered and nested. ``placed`` maps each token
    position of a matched class to the class index. ``gap_of[i]`` is the position of the template token that opens
    the innermost gap containing position ``i``, or -1. That token's role identifies the gap's template slot.
    """

    fits: dict[int, bool]
    placed: dict[int, int]
    gap_of: list[int]


def match_template(
    roles: Sequence[int], classes: Sequence[Sequence[int]]
) -> TemplateMatch:
    """Match ``classes`` against a page's ``roles``. Classes must be outermost first, each with its roles in order.

    A class matches if its tokens occur as complete runs in that order, and each run falls within a single gap of
    the previously matched classes.
    """
    class_by_role = {
        role: class_idx for class_idx, members in enumerate(classes) for role in members
    }
    positions_by_class = defaultdict(list)
    for position, role in enumerate(roles):
        if role in class_by_role:
            positions_by_class[class_by_role[role]].append(position)
    is_match = {}
    class_by_position = {}
    gap_by_position = [-1] * len(roles)
    for class_idx, positions in sorted(positions_by_class.items()):
        members = list(classes[class_idx])
        runs = [
            positions[start : start + len(members)]
            for start in range(0, len(positions), len(members))
        ]
        is_match[class_idx] = all(
            [roles[position] for position in run] == members
            and len({gap_by_position[position] for position in run}) == 1
            for run in runs
        )
        if is_match[class_idx]:
            class_by_position.update(dict.fromkeys(positions, class_idx))
            for gap_start, gap_end in (pair for run in runs for pair in pairwise(run)):
                for position in range(gap_start + 1, gap_end):
                    if gap_by_position[position] == gap_by_position[gap_start]:
                        gap_by_position[position] = gap_start
    return TemplateMatch(is_match, class_by_position, gap_by_position)


def count_prose_per_gap(
    prose_lengths: Sequence[int], template_match: TemplateMatch
) -> Counter[int]:
    """Count the prose characters directly inside each gap, excluding template text."""
    totals = Counter()
    for position, gap in enumerate(template_match.gap_of):
        if (
            prose_lengths[position]
            and gap >= 0
            and position not in template_match.placed
        ):
            totals[gap] += prose_lengths[position]
    return totals


def extract_article_text(
    page: Page, classes: Sequence[Sequence[int]], prose_by_slot: Mapping[int, int]
) -> str:
    """Return the article text, one block per line. ``prose_by_slot`` is each slot's prose length across the host.

    The article is located around the slot with the most prose. Template text and fixed template elements next to
    that slot are excluded. The body of an ``<article>`` is always kept, since other pages may be revisions of it.
    """
    template_match = match_template(page.roles, classes)
    prose_by_gap = count_prose_per_gap(page.prose, template_match)
    min_prose = _MIN_SHARE_OF_LARGEST_SLOT * max(prose_by_slot.values(), default=1)
    gaps = [
        position
        for position in template_match.placed
        if prose_by_slot.get(page.roles[position], 0) >= min_prose
    ]
    best_gap = max(
        gaps,
        key=lambda gap: (prose_by_slot[page.roles[gap]], prose_by_gap[gap], -gap),
        default=None,
    )
    body = (
        page.elements[0]
        if best_gap is None
        else _find_unique_enclosing_element(page, best_gap)
    )
    article = next(
        (
            element
            for element in _iter_self_and_ancestors(body)
            if element.tag == "article"
        ),
        None,
    )
    region = (
        article
        or _find_larger_article(page, body)
        or _narrow_to_main_content(page, body, trusted=body.parent is not None)
    )
    region_class = (
        None if region.tag == "article" else template_match.placed.get(region.first)
    )
    body_elements = (
        _find_body_elements(page, template_match, region)
        if region.tag == "article"
        else set()
    )

    excluded_elements = set()
    for element in page.elements:
        is_fixed = (
            region_class is not None
            and template_match.placed.get(element.first) == region_class
            and element.tag not in _BODY_CONTENT_TAGS
        )
        if region.first < element.first < region.last and (
            is_fixed or element.parent in excluded_elements
        ):
            excluded_elements.add(element)
    text_positions = {
        position
        for position in range(region.first, region.last)
        if page.kinds[position] == TEXT
        and (
            position not in template_match.placed
            or page.owners[position] in body_elements
        )
        and not page.owners[position].is_furniture
        and page.owners[position] not in excluded_elements
    }
    return "\n".join(
        page.texts[position]
        for position in sorted(
            text_positions.union(_find_title(page, template_match, region))
        )
    )


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_unique_enclosing_element(page: Page, gap: int) -> Element:
    """Return the gap's innermost container with a unique role, skipping repeated ones such as article sections."""
    role_counts = Counter(element.role for element in page.elements)
    owner = page.owners[gap]
    innermost = owner.parent if gap == owner.last else owner
    return next(
        element
        for element in _iter_self_and_ancestors(innermost)
        if role_counts[element.role] == 1 and element.tag not in _BODY_CONTENT_TAGS
    )


def _find_larger_article(page: Page, body: Element) -> Element | None:
    """Return the article enclosing the title if it has more prose than ``body``, counting text shared across pages."""
    title = next(
        (
            element
            for element in page.elements
            if element.tag == "h1" and not element.is_furniture
        ),
        None,
    )
    article = next(
        (
            element
            for element in _iter_self_and_ancestors(title)
            if element.tag == "article"
        ),
        None,
    )
    is_larger = article and sum(page.prose[article.first : article.last]) > sum(
        page.prose[body.first : body.last]
    )
    return article if is_larger else None


def _find_body_elements(
    page: Page, template_match: TemplateMatch, article: Element
) -> set[Element]:
    """Return the article's body elements: paragraphs, headings, lists, quotations and tables, plus any element
    whose role holds non-template text in this article."""
    text_positions = (
        position
        for position in range(article.first, article.last)
        if page.kinds[position] == TEXT
    )
    content_roles = {
        page.owners[position].role
        for position in text_positions
        if position not in template_match.placed
    }
    subtree = [
        element
        for element in page.elements
        if article.first <= element.first < article.last
    ]
    body_elements = set()
    for element in subtree:
        if (
            element.tag in _BODY_CONTENT_TAGS
            or element.tag == "table"
            or element.parent in body_elements
        ):
            body_elements.add(element)
    return body_elements.union(
        element for element in subtree if element.role in content_roles
    )


def _narrow_to_main_content(page: Page, body: Element, trusted: bool) -> Element:
    """Pick the largest landmark or innermost element with most of the prose when the template is inconclusive."""
    prefix_sums = [0, *accumulate(page.prose)]

    def count_prose(element: Element) -> int:
        return prefix_sums[element.last] - prefix_sums[element.first]

    candidates = [
        element
        for element in page.elements
        if body.first <= element.first < body.last and not element.is_furniture
    ]
    dominant_elements = [
        element
        for element in candidates
        if count_prose(element) >= _DOMINANT_PROSE_SHARE * count_prose(body) > 0
    ]
    for tag in _LANDMARKS:
        if landmarks := [
            element
            for element in (dominant_elements if trusted else candidates)
            if element.tag == tag
        ]:
            return max(landmarks, key=count_prose)
    containers = [
        element
        for element in dominant_elements
        if element.tag not in _BODY_CONTENT_TAGS
    ]
    return containers[-1] if containers and not trusted else body


def _find_title(
    page: Page, template_match: TemplateMatch, region: Element
) -> list[int]:
    """Return the text positions of the region's first top-level ``<h1>``, even if it is inside a header. Fall back to
    the last ``<h1>`` before the end of the region that is neither boilerplate nor template text.
    """
    headings = [
        element
        for element in page.elements
        if element.tag == "h1" and element.first < region.last
    ]
    region_headings = [
        element
        for element in headings
        if element.first > region.first
        and region in (element.parent, element.parent.parent)
    ]
    fallback_headings = [
        element
        for element in headings
        if not element.is_furniture and element.first + 1 not in template_match.placed
    ]
    for heading in region_headings[:1] or fallback_headings[-1:]:
        return [
            position
            for position in range(heading.first, heading.last)
            if page.kinds[position] == TEXT
        ]
    return []
