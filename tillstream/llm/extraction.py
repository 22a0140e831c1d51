"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. Container scores are then discounted by link density. The best container is
selected along with any siblings that appear to continue its content.

Pages are processed independently, in a single scan with no shuffle.
"""

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillstream.llm.frames import map_chunks
from tillstream.llm.page_tree import PARAGRAPH_TAGS, Block, Element, parse_page

# Boilerplate is identified by tag, or by keywords in the class, id or role attribute.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Keywords that indicate an article, and qualifiers that describe a layout, as in "has-sidebar".
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
_QUALIFIERS = frozenset("category has no tag with without".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Lists, figures and quotes are part of the surrounding text, so they score for their container.
_TEXT_CONTENT_TAGS = PARAGRAPH_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hgroup",
    "ol",
    "ul",
}
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 10
_SIBLING_SCORE_RATIO = 0.2
_MIN_SIBLING_SCORE = 10
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.6


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return ``page_id, url, text, n_chars`` for each ``page_id, url, html`` row.

    ``text`` is the article and its heading, excluding menus, headers, footers, sidebars, notices,
    ads, forms, scripts, styles and comments. Character references are decoded, whitespace within
    each block is collapsed, and blocks are joined with newlines in document order.

    Null, empty or boilerplate-only pages produce an empty string. There is no limit on page length
    or nesting depth. Ties between containers go to the first. Duplicate rows are preserved, null IDs
    and URLs pass through, other columns are ignored, and empty input produces no rows.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> dict:
        texts = [extract_page_text(html or "") for html in chunk["text"].to_pylist()]
        return {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}

    markup = pages.selectExpr(
        "bigint(page_id) page_id", "string(url) url", "string(html) text"
    )
    texts = map_chunks(markup, extract_chunk, "page_id long, url string, text string")
    return texts.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    elements, blocks = parse_page(html)
    is_boilerplate = _flag_boilerplate(elements, blocks)
    blocks = [block for block in blocks if not is_boilerplate[block.element]]
    text_lengths = _subtree_sums(
        elements, [(block.element, len(block.text)) for block in blocks]
    )
    link_lengths = _subtree_sums(
        elements, [(block.element, block.link_length) for block in blocks]
    )
    link_densities = [
        link_len / max(text_len, 1)
        for link_len, text_len in zip(link_lengths, text_lengths)
    ]
    scores = [
        score * (1 - d)
        for score, d in zip(_score_elements(elements, blocks), link_densities)
    ]
    if not any(scores):
        return ""

    best_idx = _find_best_container(elements, scores, text_lengths)
    selected = _expand_to_siblings(best_idx, elements, scores, link_densities)
    for idx, element in enumerate(elements):
        is_menu = link_densities[idx] > _MENU_LINK_DENSITY and element.tag in (
            "div",
            "ul",
            "section",
        )
        if element.parent in selected and not is_menu:
            selected.add(idx)
    return "\n".join(block.text for block in blocks if block.element in selected)


def _subtree_sums(elements: list[Element], values: list[tuple[int, int]]) -> list[int]:
    sums = [0] * len(elements)
    for idx, value in values:
        sums[idx] += value
    for idx in range(len(elements) - 1, 0, -1):
        sums[elements[idx].parent] += sums[idx]
    return sums


def _classify_element(element: Element) -> int:
    """Classify an element by tag and attributes: 1 for article, -1 for boilerplate, otherwise 0."""
    names = " ".join(
        element.attributes.get(key) or "" for key in ("class", "id", "role")
    )
    word_sets = [
        {word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)}
        for name in names.split()
    ]
    keywords = set().union(
        *(words for words in word_sets if words.isdisjoint(_QUALIFIERS))
    )
    if element.tag in _BOILERPLATE_TAGS or keywords & _BOILERPLATE_KEYWORDS:
        return -1
    return int(element.tag in ("article", "main") or bool(keywords & _ARTICLE_KEYWORDS))


def _flag_boilerplate(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Flag boilerplate elements and their descendants.

    Some pages wrap all content in a form or in a layout element named after its sidebar. These
    wrappers are exempt if they contain the main heading and most of the text. Within an article,
    elements containing that heading are exempt, and small nested articles count as user comments.
    """
    landmarks = [(idx, 1) for idx, e in enumerate(elements) if e.tag in ("h1", "main")]
    landmarks = _subtree_sums(elements, landmarks)
    prose_lengths = _subtree_sums(
        elements, [(b.element, len(b.text) - b.link_length) for b in blocks]
    )
    is_boilerplate = [False] * len(elements)
    nearest_article = [0] * len(elements)
    for idx, element in enumerate(elements):
        outer_idx = nearest_article[element.parent]
        nearest_article[idx] = idx if element.tag == "article" else outer_idx
        is_comment = (
            element.tag == "article"
            and outer_idx > 0
            and 2 * prose_lengths[idx] < prose_lengths[outer_idx]
        )
        is_wrapper = (
            element.tag not in ("header", "nav", "footer")
            and 2 * prose_lengths[idx] > prose_lengths[0]
        )
        is_exempt = element.tag in ("html", "body", "main") or (
            landmarks[idx] > 0 and (is_wrapper or nearest_article[idx] > 0)
        )
        is_flagged = element.block == idx and (
            is_comment or _classify_element(element) < 0
        )
        is_boilerplate[idx] = is_boilerplate[element.parent] or (
            is_flagged and not is_exempt
        )
    return is_boilerplate


def _score_elements(elements: list[Element], blocks: list[Block]) -> list[float]:
    containers = []
    for idx, element in enumerate(elements):
        is_container = element.block == idx and element.tag not in _TEXT_CONTENT_TAGS
        containers.append(idx if is_container else containers[element.parent])

    scores = [0.0] * len(elements)
    for block in blocks:
        block_score = (
            1 + sum(map(block.text.count, ",，、،")) + min(len(block.text) / 100, 3)
        )
        container = containers[block.element]
        for weight in _ANCESTOR_WEIGHTS:
            scores[container] += block_score * weight
            if not container:
                break
            container = containers[elements[container].parent]
    return scores


def _find_best_container(
    elements: list[Element], scores: list[float], text_lengths: list[int]
) -> int:
    """Find the top-scoring container's enclosing ``article``, or else its outermost wrapper."""

    def adjusted_score(idx: int) -> float:
        bonus = min(_ARTICLE_BONUS, 4 * scores[idx])
        return scores[idx] + bonus * (_classify_element(elements[idx]) > 0)

    best_idx = article_idx = max(
        (idx for idx, score in enumerate(scores) if score), key=adjusted_score
    )
    while article_idx and elements[article_idx].tag != "article":
        article_idx = elements[article_idx].parent
    while (
        best_idx and text_lengths[elements[best_idx].parent] == text_lengths[best_idx]
    ):
        best_idx = elements[best_idx].parent
    return article_idx or best_idx


def _expand_to_siblings(
    best_idx: int,
    elements: list[Element],
    scores: list[float],
    link_densities: list[float],
) -> set[int]:
    """Return the indices of the best container and the siblings that continue its content.

    Standalone text elements next to an ``article`` are excluded.
    """
    container = elements[best_idx]
    tag_and_class = container.tag, container.attributes.get("class")
    min_score = max(_MIN_SIBLING_SCORE, _SIBLING_SCORE_RATIO * scores[best_idx])

    def is_continuation(idx: int, sibling: Element) -> bool:
        if link_densities[idx] > _PROSE_LINK_DENSITY:
            return False
        is_similar = tag_and_class == (sibling.tag, sibling.attributes.get("class"))
        if container.tag in ("article", "main"):
            return is_similar and scores[idx] >= min_score
        is_text = sibling.tag in _TEXT_CONTENT_TAGS
        is_related_section = is_similar and (
            container.tag == "section" or "class" in container.attributes
        )
        return is_text or is_related_section or scores[idx] >= min_score

    siblings = (
        item
        for item in enumerate(elements)
        if item[0] and item[1].parent == container.parent
    )
    return {
        best_idx,
        *(
            idx
            for idx, sibling in siblings
            if best_idx and is_continuation(idx, sibling)
        ),
    }
