"""Extract the main text of web pages by scoring each page's element tree.

Each paragraph is scored by length and comma count, and the score propagates to its ancestors with decaying weight.
An element's score is then discounted by its link density. The highest-scoring container is selected, along with
siblings that appear to continue it. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from waymark.llm.corpus import text_or_empty, with_struct_fields
from waymark.llm.html_tree import HEADING_TAGS, Block, Element, Page
from waymark.llm.tasks import map_texts

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button dialog footer head menu nav object select svg template video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie
    cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Tags, and class, id or role keywords, that indicate the main content.
CONTENT_TAGS = frozenset("article main".split())
CONTENT_WORDS = frozenset(
    "article articlebody body content entry main post story text".split()
)

_PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dt figcaption li p pre summary".split()
)
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_CONTENT_BONUS = 25
_INHERITED_SCORE_RATIO = 0.7
_FULL_PARAGRAPH_SCORE = 5
_SIBLING_SCORE_RATIO = 0.3
_TOP_CANDIDATE_SCORE_RATIO = 0.75
_LINK_LIST_DENSITY = 0.5

_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Classes such as has-sidebar describe an element's context or topic, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?<![a-z])(?:and|category|has|no|tag|with|without)[-_]\S*"
)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the article extracted from each row's ``html``, and ``n_chars``, its length in code points.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. A null or empty page, or one without an article, yields an empty string. Malformed or truncated
    markup is parsed on a best-effort basis, with no length or depth limit. Duplicate rows are preserved.
    """
    source = make_valid_utf8(text_or_empty("html"))
    return with_struct_fields(
        pages,
        map_texts(
            pages.sparkSession,
            _extract_text_and_length,
            "text string, n_chars bigint",
            source,
        ),
    )


def extract_page_text(source: str) -> str:
    """Extract the article text from a single HTML page."""
    page = Page(source, hides=_is_boilerplate)
    # An article wrapper can be misclassified as boilerplate by a name such as content-sidebar-wrap.
    hidden_main = next(filter(_is_hidden_main, page.elements), None)
    if wrappers := {
        (ancestor.tag, ancestor.attributes) for ancestor in _iter_ancestors(hidden_main)
    }:
        page = Page(
            source,
            lambda node: (node.tag, node.attributes) not in wrappers
            and _is_boilerplate(node),
        )
    scores = _ElementScores(page)
    content_elements = scores.article()
    for element in page.elements:
        if element.parent in content_elements and not scores.is_clutter(element):
            content_elements.add(element)
    return "\n".join(
        block.text for block in page.blocks if block.container in content_elements
    )


def _extract_text_and_length(source: str) -> tuple[str, int]:
    text = extract_page_text(source)
    return text, len(text)


class _ElementScores:
    """Content score, text length and link text length for each element of a page."""

    def __init__(self, page: Page):
        self._page = page
        self._points = Counter()
        self._own_points = Counter()
        self._length = Counter()
        self._linked = Counter()
        for block in page.blocks:
            self._length[block.container] += len(block.text)
            self._linked[block.container] += block.linked
            self._pass_up(block)
        for element in reversed(page.elements):
            if element in self._length:
                self._length[element.parent] += self._length[element]
                self._linked[element.parent] += self._linked[element]

    def article(self) -> set[Element]:
        """Return the best container and any siblings that continue its content."""
        scores = self._scores()
        best = max(scores, key=scores.get, default=None)
        if best is None or not scores[best]:
            return set()
        best_points = self._points[best]
        candidates = [
            element
            for element, score in scores.items()
            if score >= _TOP_CANDIDATE_SCORE_RATIO * scores[best]
        ]
        articles = [
            element
            for element in (best, *_iter_ancestors(best))
            if element.tag == "article"
        ]
        best = articles[-1] if articles else _find_common_ancestor(best, candidates)
        while (
            best.parent
            and self._length[best.parent] == self._length[best]
            and best.tag not in CONTENT_TAGS
        ):
            best = best.parent
        siblings = (
            element for element in self._page.elements if element.parent is best.parent
        )
        return {
            best,
            *(
                element
                for element in siblings
                if self._continues(element, best, best_points)
            ),
        }

    def is_clutter(self, element: Element) -> bool:
        """Check whether an element in the article is a form, a link list, or a nested article such as a reply."""
        is_link_list = (
            element.tag in ("div", "ol", "section", "ul")
            and self._density(element) > _LINK_LIST_DENSITY
        )
        return is_link_list or element.tag == "article" or self._is_small_form(element)

    def _pass_up(self, block: Block) -> None:
        points = (
            min(len(block.text) / 25, 1)
            + min(len(block.text) / 100, 10)
            + sum(map(block.text.count, ",，、"))
        )
        ancestor = (
            block.container.parent.container
            if block.container.tag in _PARAGRAPH_TAGS
            else block.container
        )
        self._own_points[ancestor] += points
        for weight in _ANCESTOR_WEIGHTS:
            self._points[ancestor] += weight * points
            # Articles are self-contained, so a container of several articles should not accumulate their scores.
            if ancestor.parent is None or ancestor.tag == "article":
                break
            ancestor = ancestor.parent.container

    def _scores(self) -> dict[Element, float]:
        """Compute scores discounted by link density, with a bonus for direct paragraphs in or under content markers."""
        scores = {}
        bonus = Counter()
        form_elements = set()
        for element in self._page.elements:
            if element.parent in form_elements or self._is_small_form(element):
                form_elements.add(element)
            elif element in self._length:
                bonus[element] = (
                    _CONTENT_BONUS
                    if _is_content(element)
                    else bonus[element.parent] * _INHERITED_SCORE_RATIO
                )
                if element in self._points:
                    scaled_bonus = bonus[element] * min(
                        1, self._own_points[element] / _FULL_PARAGRAPH_SCORE
                    )
                    scores[element] = (self._points[element] + scaled_bonus) * (
                        1 - self._density(element)
                    )
        return scores

    def _density(self, element: Element) -> float:
        return self._linked[element] / max(self._length[element], 1)

    def _is_small_form(self, element: Element) -> bool:
        # Some frameworks wrap the whole page in a form.
        return element.tag == "form" and self._length[element] < max(
            250, self._length[self._page.elements[0]] / 2
        )

    def _continues(self, sibling: Element, best: Element, best_points: float) -> bool:
        if not self._length[sibling] or self.is_clutter(sibling):
            return False
        if best.tag in CONTENT_TAGS or sibling.tag == "h1":
            return sibling.tag == "h1"
        if sibling.tag in _PARAGRAPH_TAGS:
            return self._density(sibling) < 0.25
        if (sibling.tag, sibling.attributes) == (best.tag, best.attributes) and (
            best.attributes or best.tag != "div"
        ):
            return True
        # Count only the sibling's direct paragraphs, or a comment list could be mistaken for article content.
        return (
            self._own_points[sibling] * (1 - self._density(sibling))
            >= _SIBLING_SCORE_RATIO * best_points
        )


def _iter_ancestors(element: Element | None) -> Iterator[Element]:
    while element and (element := element.parent):
        yield element


def _iter_nearest_ancestors(element: Element) -> Iterator[Element]:
    return islice(_iter_ancestors(element), len(_ANCESTOR_WEIGHTS))


def _find_common_ancestor(best: Element, candidates: list[Element]) -> Element:
    """Find the nearest ancestor of three or more candidates matching ``best``, as in a multi-section article."""
    matching = (
        candidate
        for candidate in candidates
        if (candidate.tag, candidate.attributes) == (best.tag, best.attributes)
    )
    match_counts = Counter(
        ancestor
        for candidate in matching
        for ancestor in _iter_nearest_ancestors(candidate)
    )
    return next(
        (
            ancestor
            for ancestor in _iter_nearest_ancestors(best)
            if match_counts[ancestor] >= 3 and ancestor.parent
        ),
        best,
    )


def _is_hidden_main(element: Element) -> bool:
    if element.tag == "h1":
        return any(
            ancestor.hidden and ancestor.tag == "article"
            for ancestor in _iter_nearest_ancestors(element)
        )
    return element.hidden and element.tag == "main"


def _is_content(element: Element) -> bool:
    has_content_keyword = element.container is element and not CONTENT_WORDS.isdisjoint(
        _extract_name_tokens(_parse_attributes(element))
    )
    return has_content_keyword or element.tag in CONTENT_TAGS


def _is_boilerplate(element: Element) -> bool:
    if element.tag in BOILERPLATE_TAGS:
        return True
    if element.tag == "header" and CONTENT_TAGS.isdisjoint(
        ancestor.tag for ancestor in _iter_nearest_ancestors(element)
    ):
        return True
    if not element.attributes:
        return False
    attributes = _parse_attributes(element)
    if (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    if _INVISIBLE_STYLE.search(attributes.get("style", "")):
        return True
    words = _extract_name_tokens(attributes)
    is_page_header = "header" in words and CONTENT_WORDS.isdisjoint(words)
    return element.tag != "main" and (
        is_page_header or not BOILERPLATE_WORDS.isdisjoint(words)
    )


def _parse_attributes(element: Element) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(element.attributes.lower())
    }


def _extract_name_tokens(attributes: dict[str, str]) -> list[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "itemprop", "role")
    )
    return re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", names))
