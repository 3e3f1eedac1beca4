"""Match a page against its site's template to find its equivalence class layouts and the slots holding the article."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

from vitalspark.llm.markup import (
    FLOW_TAGS,
    HEADING_TAGS,
    Block,
    Element,
    Page,
    names_furniture,
)

# Character pseudocount given even to an empty slot, so that the site-wide prior can outweigh one page's long comment.
PRIOR_CHARS = 200
# Score multiplier for text in an article element or under the headline.
ARTICLE_BONUS = 4
MIN_SHARE = 0.02
# Minimum length for a paragraph to indicate body text, unless it is next to the headline.
LEAD_CHARS = 60
LINK_LIST_DENSITY = 0.8


@dataclass
class Template:
    """The structure shared by a host's pages. An empty template treats the whole page as one slot.

    ``classes`` maps each template token to its equivalence class. ``shares`` maps each template element to the fraction
    of its pages on which its slots hold the article. ``stock`` holds the elements whose text repeats across articles.
    """

    classes: dict[int, int] = field(default_factory=dict)
    shares: dict[int, float] = field(default_factory=dict)
    stock: set[int] = field(default_factory=set)


def iter_class_layouts(
    page: Page, template: Template
) -> Iterator[tuple[int, list[int], int | None]]:
    """Yield the id, token order and parent slot of each equivalence class that is valid on this page.

    A class is valid if its tokens occur in complete runs with a consistent order, and every run is nested in the same
    slot of the enclosing class. A slot is identified by the template token that precedes it.
    """
    tokens = [token for token in page.tokens if token in template.classes]
    tokens_by_class = defaultdict(list)
    for token in tokens:
        tokens_by_class[template.classes[token]].append(token)
    orders = {
        class_id: list(dict.fromkeys(class_tokens))
        for class_id, class_tokens in tokens_by_class.items()
    }
    orders = {
        class_id: order
        for class_id, order in orders.items()
        if tokens_by_class[class_id]
        == order * (len(tokens_by_class[class_id]) // len(order))
    }

    open_runs = {}
    parent_slots = defaultdict(set)
    misnested = set()
    for token in tokens:
        if (class_id := template.classes[token]) not in orders or class_id in misnested:
            continue
        if class_id not in open_runs:
            parent_slots[class_id].add(next(reversed(open_runs.values()), None))
        open_runs[class_id] = token
        while next(reversed(open_runs)) != class_id:
            misnested.add(open_runs.popitem()[0])
        if token == orders[class_id][-1]:
            open_runs.popitem()
    return (
        (class_id, orders[class_id], *parent_slots[class_id])
        for class_id in orders
        if class_id not in misnested and len(parent_slots[class_id]) == 1
    )


def _find_nearest_ancestors(
    page: Page, predicate: Callable[[Element], bool]
) -> dict[Element, Element]:
    """Map each element to its nearest matching ancestor-or-self, if any. Takes one pass regardless of page depth."""
    nearest = {}
    for element in page.elements:
        if ancestor := element if predicate(element) else nearest.get(element.parent):
            nearest[element] = ancestor
    return nearest


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the elements and all their ancestors."""
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


def _classify_boilerplate(
    page: Page,
) -> tuple[set[Element], set[Element], set[Element]]:
    """Return definite boilerplate, definite or probable boilerplate, and suspect elements, each with all descendants.

    Boilerplate names are ignored on wrappers of the page's main content. A suspect name alone is not sufficient inside
    an article element, or when the page has almost no other text.
    """
    content_ancestors = _find_nearest_ancestors(
        page, lambda element: element.tag in ("main", "article")
    )
    n_chars = page.elements[0].n_chars
    landmarks = [element for element in page.elements if element.tag in ("main", "h1")]
    exempt = {
        ancestor
        for ancestor in _with_ancestors(landmarks)
        if 2 * ancestor.n_chars > n_chars
    }
    exempt |= _with_ancestors(
        landmark for landmark in landmarks if landmark in content_ancestors
    )
    exempt = {
        ancestor
        for ancestor in exempt
        if ancestor.tag not in ("aside", "nav", "footer")
    }
    definite = set(
        _find_nearest_ancestors(
            page, lambda element: element.marked and element not in exempt
        )
    )

    suspect = _find_nearest_ancestors(
        page, lambda element: element.suspect and element not in exempt
    )
    unflagged_blocks = (
        block
        for block in page.blocks
        if block.element not in definite and block.element not in suspect
    )
    if (
        suspect
        and sum(len(block.text) - block.link_chars for block in unflagged_blocks)
        < LEAD_CHARS
    ):
        exempt |= {
            element
            for element in suspect
            if 2 * element.n_chars > n_chars and not landmarks
        }
    exempt |= {
        element
        for element in suspect
        if element in content_ancestors and content_ancestors[element].tag == "article"
    }
    probable = (
        _find_nearest_ancestors(
            page, lambda element: element.suspect and element not in exempt
        )
        if suspect
        else ()
    )
    return definite, definite.union(probable), set(suspect)


def _find_containers(page: Page) -> dict[Element, Element]:
    """Map each element to its nearest text container.

    A div or td that wraps a single block counts as a paragraph if it is unnamed or repeated.
    """
    containers = {}
    sibling_counts = Counter(
        (element.parent, element.token) for element in page.elements
    )
    for element in page.elements:
        wraps_single_block = element.tag in ("div", "td") and element.n_blocks == 1
        is_paragraph = wraps_single_block and (
            not element.named or sibling_counts[element.parent, element.token] > 1
        )
        containers[element] = (
            containers[element.parent]
            if element.tag in FLOW_TAGS or is_paragraph
            else element
        )
    return containers


def _is_paragraph(block: Block, min_chars: int) -> bool:
    """Return whether a block is a plain paragraph with at least ``min_chars`` characters outside links."""
    return (
        block.element.tag == "p"
        and not block.element.named
        and len(block.text) - block.link_chars >= min_chars
    )


def _is_link_block(block: Block) -> bool:
    """Return whether a block has high link density and is neither a paragraph nor a heading."""
    is_mostly_links = block.link_chars > LINK_LIST_DENSITY * len(block.text)
    return (
        is_mostly_links
        and block.element.tag != "p"
        and block.element.tag not in HEADING_TAGS
    )


class SlottedPage:
    """A page's text blocks, classified as template, boilerplate (``furniture``) or slot content (``filling``)."""

    def __init__(self, page: Page, template: Template) -> None:
        self.page, self.template = page, template
        (self.marked, self.furniture, self.doubtful), self.container = (
            _classify_boilerplate(page),
            _find_containers(page),
        )
        non_template_blocks = (
            block for block in page.blocks if block.token not in template.classes
        )
        self.filling = [
            block
            for block in non_template_blocks
            if block.element not in self.furniture
        ]

    @cached_property
    def _slot_owners(self) -> dict[Element, Element]:
        return _find_nearest_ancestors(
            self.page, lambda element: element.token in self.template.classes
        )

    def slot_owner(self, element: Element) -> int:
        """Return the token of the element's nearest ancestor-or-self in the template, falling back to the root."""
        return self._slot_owners.get(element, self.page.elements[0]).token

    def main_container(self) -> Element:
        """Return the container with the most non-link slot text, weighted by how often it holds the site's articles."""
        non_link_chars = Counter()
        headline_containers = set()
        follows_headline = False
        for block in self.filling:
            container = self.container[block.element]
            tag = block.element.tag
            non_link_chars[container] += len(block.text) - block.link_chars
            if tag == "h1" or follows_headline and tag == "p":
                headline_containers.add(container)
                follows_headline = tag == "h1"

        def score_container(element: Element) -> float:
            share = max(
                self.template.shares.get(self.slot_owner(element), 0), MIN_SHARE
            )
            bonus = (
                ARTICLE_BONUS
                if element in headline_containers or element.tag in ("article", "main")
                else 1
            )
            return (
                non_link_chars[element] * bonus
                + PRIOR_CHARS * self.template.shares.get(element.token, 0)
            ) * share**2

        containers = dict.fromkeys(self.container.values())
        return max(
            (element for element in containers if element not in self.furniture),
            key=score_container,
        )

    def _is_aside(self, block: Block, main: Element) -> bool:
        """Return whether a block inside the article is a standalone link block or text repeated across the site.

        Links in the article's own lists and tables count as content, as does repeated text in its plain paragraphs.
        """
        element = block.element
        container = self.container[block.element]
        is_text = (
            element.tag in FLOW_TAGS or element.tag == "td" and container is not element
        )
        is_link = _is_link_block(block) and (
            not is_text or element in self.doubtful and main not in self.doubtful
        )
        in_article_container = container.token == main.token or container.tag in (
            "section",
            "article",
        )
        is_body_text = (
            is_text
            and in_article_container
            and (not element.named or element.tag != "p")
        )
        is_repeated = (
            element.token in self.template.stock or block.token in self.template.classes
        )
        return element.tag not in HEADING_TAGS and (
            is_link or is_repeated and not is_body_text
        )

    def _text_around(self, main: Element, blocks: list[Block]) -> list[int]:
        """Return the indices of body text blocks around the main container, as when it is a section or long example."""
        outer_container = next(
            (
                self.container[ancestor]
                for ancestor in main.lineage()
                if ancestor.n_blocks > main.n_blocks
            ),
            None,
        )
        body_blocks = {
            index: block
            for index, block in enumerate(blocks)
            if block.element.tag in FLOW_TAGS
            and self.container[block.element] is outer_container
        }
        min_chars = (
            1
            if any(block.element.tag == "h1" for block in body_blocks.values())
            else LEAD_CHARS
        )
        return (
            list(body_blocks)
            if any(_is_paragraph(block, min_chars) for block in body_blocks.values())
            else []
        )

    def _is_subheading(self, block: Block) -> bool:
        """Return whether a block is a subheading of this article rather than a site-wide boilerplate heading."""
        is_article_specific = (
            not block.link_chars and block.element.token not in self.template.stock
        )
        return (
            block.element.tag in HEADING_TAGS - {"h1"}
            and is_article_specific
            and not names_furniture(block.text)
        )

    def _sibling_parts(self, main: Element, blocks: list[Block]) -> Iterator[int]:
        """Yield the block indices of the main container's siblings that belong to the same article.

        A sibling qualifies if it has its own body text after the headline and either precedes the main container or
        starts with a subheading. The first following sibling with body text but no subheading ends the article.
        """
        *_, main_wrapper = (
            ancestor
            for ancestor in main.lineage()
            if ancestor.n_blocks == main.n_blocks
        )
        indices_by_sibling = defaultdict(list)
        sibling_by_element = _find_nearest_ancestors(
            self.page, lambda element: element.parent is main_wrapper.parent
        )
        for index, block in enumerate(blocks):
            indices_by_sibling[sibling_by_element.get(block.element)].append(index)
        if main_wrapper not in indices_by_sibling or main_wrapper.tag == "td":
            return
        blocks_through_main = enumerate(
            blocks[: indices_by_sibling[main_wrapper][-1] + 1]
        )
        headline_indices = [
            index
            for index, block in blocks_through_main
            if block.element.tag == "h1" and not block.link_chars
        ]
        for sibling, indices in indices_by_sibling.items():
            body_blocks = (
                blocks[index]
                for index in indices
                if self.container[blocks[index].element] is sibling
            )
            if (
                sibling is main_wrapper
                or not headline_indices
                or not any(_is_paragraph(block, LEAD_CHARS) for block in body_blocks)
            ):
                continue
            if indices[0] > indices_by_sibling[main_wrapper][
                0
            ] and not self._is_subheading(blocks[indices[0]]):
                return
            yield from (index for index in indices if index >= headline_indices[-1])

    def _with_fixed_parts(
        self, selected: list[Block], main: Element, region: dict[Element, Element]
    ) -> list[Block]:
        """Restore template or suspect blocks that lie between the article's slots and are laid out like its text.

        Examples are a heading shared by every recipe, or a table header. If the region is the whole page, leading and
        trailing link blocks are treated as navigation and dropped.
        """
        if main.tag in ("root", "body"):
            text_indices = [
                index
                for index, block in enumerate(selected)
                if not _is_link_block(block)
            ]
            selected = (
                selected[text_indices[0] : text_indices[-1] + 1] if text_indices else []
            )
        if not selected:
            return []
        blocks = self.page.blocks
        selected_set = set(selected)
        selected_containers = {self.container[block.element] for block in selected}
        first, last = blocks.index(selected[0]), blocks.index(selected[-1])
        if (
            first
            and blocks[first - 1].element.tag in HEADING_TAGS - {"h1"}
            and selected[0].element.tag not in HEADING_TAGS
        ):
            first -= main.tag not in ("root", "body")

        def belongs_to_article(block: Block) -> bool:
            if block.element in self.marked or self._is_aside(block, main):
                return False
            is_template = block.token in self.template.classes
            return (
                self.container[block.element] in selected_containers
                if is_template
                else block.element in region
            )

        return [
            block
            for block in blocks[first : last + 1]
            if block in selected_set or belongs_to_article(block)
        ]

    def article(self) -> list[Block]:
        """Extract the headline, the main region's slot content, its sibling sections and the surrounding body text."""
        main = self.main_container()
        article = next(
            (ancestor for ancestor in main.lineage() if ancestor.tag == "article"), None
        )
        region = _find_nearest_ancestors(
            self.page,
            lambda element: (
                element is article if article else element.token == main.token
            ),
        )
        blocks = [block for block in self.filling if not self._is_aside(block, main)]
        indices = [
            index for index, block in enumerate(blocks) if block.element in region
        ]
        if (
            indices
            and not article
            and (surrounding_indices := self._text_around(main, blocks))
            and surrounding_indices[0] < indices[0]
        ):
            indices = list(
                range(surrounding_indices[0], max(indices + surrounding_indices) + 1)
            )
        if not article:
            indices = sorted({*indices, *self._sibling_parts(main, blocks)})
        if indices and not any(blocks[index].element.tag == "h1" for index in indices):
            headline_indices = [
                index
                for index in range(indices[0])
                if blocks[index].element.tag == "h1"
            ]
            indices = [
                index for index in headline_indices if not blocks[index].link_chars
            ][-1:] + indices
        return self._with_fixed_parts(
            [blocks[index] for index in indices], main, region
        )
