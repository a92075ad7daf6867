"""Extracting the main text of web pages, by labelling their blocks with a minimum cut.

Each block gets the log odds of being content: from a classifier of its text, from what the markup
declares, and from whether it lies where the page has most of its prose. The odds become the block's
capacity from the source or to the sink. Edges tie a block to the next one and to the next under the
same parent, the more strongly the closer they are in the tree. The minimum cut then keeps a short
line between paragraphs and drops a wordy one between links.

The classifier needs no hand labels. It learns from the blocks whose markup says what they are, and
carries that over to pages and blocks whose markup doesn't.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesift.llm.frames import unnest_rows, nest_rows
from salesift.llm.html_blocks import HEADINGS, Block, Element, parse_blocks
from salesift.llm.min_cut import label_by_min_cut

# What the classifier sees: length class, link class, whether the block is in an element meant for
# prose, and whether it ends a sentence. That makes 112 kinds of block.
Features = tuple[int, int, bool, bool]

_PROSE_TAGS = HEADINGS | {"p", "blockquote", "pre"}
_SENTENCE_ENDS = tuple(".!?…。")
# The untrained classifier's opinion on a kind of block counts as this many examples.
_PRIOR_EXAMPLES = 200
# Evidence, as log odds.
_MAX_TEXT_LOG_ODDS = 3.0
_DECLARED_REGION_LOG_ODDS = 4.0
_DENSEST_ELEMENT_LOG_ODDS = 2.5
_OUTSIDE_MAIN_LOG_ODDS = -4.0
_BOILERPLATE_LOG_ODDS = -20.0
_HIGH_LINK_DENSITY_LOG_ODDS = -3.0
# The capacity between neighbours in one element or in sibling elements.
_SMOOTHNESS_WEIGHT = 1.5
# Capacities are whole numbers, in hundredths of the log odds.
_CAPACITY_SCALE = 100
_MAX_ANCESTORS = 4


def fit_block_classifier(
    pages: DataFrame, sample_pages: int = 2000
) -> dict[Features, float]:
    """The log odds of content for each kind of block, from about ``sample_pages`` distinct pages.

    The sample is chosen by a hash of the ``html``, so it is the same in every run. Kinds that it
    lacks keep the untrained odds, so an empty table gives a classifier that works.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[tuple[int, ...]] = Counter()
        for html in (html for batch in batches for html in batch["html"]):
            for block in parse_blocks(html.as_py() or ""):
                if block.element.is_boilerplate or block.element.region:
                    seen[
                        *_extract_features(block), not block.element.is_boilerplate
                    ] += 1
        kinds = pa.array([list(map(int, kind)) for kind in seen], pa.list_(pa.int64()))
        yield pa.record_batch(
            {"kind": kinds, "blocks": pa.array(seen.values(), pa.int64())}
        )

    every = max(1, pages.count() // sample_pages)
    sample = (
        pages.select("html")
        .filter(F.pmod(F.xxhash64("html"), F.lit(every)) == 0)
        .distinct()
    )
    counted = (
        sample.mapInArrow(examples, "kind array<long>, blocks long")
        .groupBy("kind")
        .sum()
    )
    counts = Counter({tuple(kind): blocks for kind, blocks in counted.collect()})
    classifier = {}
    for kind in {labelled[:-1] for labelled in counts}:
        expected = _PRIOR_EXAMPLES / (1 + exp(-_prior_log_odds(kind)))
        content = counts[*kind, True]
        other = counts[*kind, False]
        classifier[kind] = log(
            (content + expected) / (other + _PRIOR_EXAMPLES - expected)
        )
    return classifier


def extract_main_text(
    pages: DataFrame, classifier: Mapping[Features, float] | None = None
) -> DataFrame:
    """Adds ``text``: the content blocks of each ``html`` in page order, joined by one space.

    Without a ``classifier``, one is fitted to these pages. Nothing is shuffled. A null or empty
    page, or one of boilerplate only, gives an empty text. Broken markup is read leniently, and long
    pages are read whole. Repeated rows get the same text, and an empty table stays empty.
    """
    odds = dict(fit_block_classifier(pages) if classifier is None else classifier)

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "", odds) for html in htmls), pa.string()
        )

    # A deterministic function would be evaluated again for a filter on its result.
    return unnest_rows(
        nest_rows(pages, text=extract.asNondeterministic()("html")), "text"
    )


def extract_page_text(html: str, classifier: Mapping[Features, float]) -> str:
    """The main text of one page."""
    blocks = parse_blocks(html)
    gains = []
    for block, place_odds in zip(blocks, _position_log_odds(blocks)):
        kind = _extract_features(block)
        text_odds = classifier[kind] if kind in classifier else _prior_log_odds(kind)
        odds = max(-_MAX_TEXT_LOG_ODDS, min(_MAX_TEXT_LOG_ODDS, text_odds)) + place_odds
        gains.append(
            round(
                _CAPACITY_SCALE
                * (odds + _HIGH_LINK_DENSITY_LOG_ODDS * (block.link_share > 0.5))
            )
        )
    is_content = label_by_min_cut(gains, _smoothness_edges(blocks))
    return " ".join(block.text for block, kept in zip(blocks, is_content) if kept)


def _extract_features(block: Block) -> Features:
    length = min(6, (len(block.text) // 8).bit_length())
    links = (
        (block.link_share > 0) + (block.link_share > 0.25) + (block.link_share > 0.5)
    )
    return (
        length,
        links,
        block.element.tag in _PROSE_TAGS,
        block.text.endswith(_SENTENCE_ENDS),
    )


def _prior_log_odds(kind: Features) -> float:
    length, links, is_prose, ends_sentence = kind
    return -2.0 + 0.5 * length - 0.4 * links**2 + 1.0 * is_prose + 0.5 * ends_sentence


def _position_log_odds(blocks: list[Block]) -> list[float]:
    """Favours the blocks in the main element and the headline just before it."""
    if (main := _find_main_element(blocks)) is None:
        return [
            _BOILERPLATE_LOG_ODDS * block.element.is_boilerplate for block in blocks
        ]
    is_whole_page = main.tag in ("", "html", "body")
    inside = (
        _DECLARED_REGION_LOG_ODDS
        if main.region
        else _DENSEST_ELEMENT_LOG_ODDS / (1 + is_whole_page)
    )

    wider_region = main.parent and main.parent.region
    known = {wider_region: _OUTSIDE_MAIN_LOG_ODDS / 2} | {
        None: _OUTSIDE_MAIN_LOG_ODDS,
        main: inside,
    }
    odds = []
    for block in blocks:
        path = [block.element]
        while (element := path[-1]) not in known:
            if element.parent is main.parent and _has_same_tag_and_classes(
                element, main
            ):
                known[element] = (
                    0.0 if main.classes or main.region else _OUTSIDE_MAIN_LOG_ODDS / 2
                )
            else:
                path.append(element.parent)
        known.update(dict.fromkeys(path, known[element]))
        odds.append(
            _BOILERPLATE_LOG_ODDS if block.element.is_boilerplate else known[element]
        )

    before = [
        index
        for index in range(odds.index(inside))
        if odds[index] != _BOILERPLATE_LOG_ODDS
    ]
    has_own = any(
        block.element.tag == "h1" and own == inside for block, own in zip(blocks, odds)
    )
    if before and not has_own and (headline := blocks[before[-1]].element).tag == "h1":
        odds[before[-1]] = (
            inside
            if main.parent in _get_ancestors(headline)[:3]
            else _OUTSIDE_MAIN_LOG_ODDS
        )
    return odds


def _find_main_element(blocks: list[Block]) -> Element | None:
    """The element with the most prose close below it, or the declared content around that."""
    prose: Counter[Element] = Counter()
    headed = set()
    for block in blocks:
        if not block.element.is_boilerplate:
            for ancestor, share in zip(
                _get_ancestors(block.element)[1:], (1.0, 0.7, 0.4)
            ):
                prose[ancestor] += len(block.text) * (1 - block.link_share) * share
            if block.element.tag == "h1":
                headed.add(block.element.parent)

    def weight(element: Element) -> float:
        return (
            prose[element]
            * (3 if element.region else 1)
            * (1.4 if element in headed else 1)
        )

    densest = max(prose, key=weight, default=None)
    return densest and (densest.region or densest)


def _has_same_tag_and_classes(first: Element, second: Element) -> bool:
    return (first.tag, first.classes) == (second.tag, second.classes)


def _smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Ties between blocks. Declared boilerplate is skipped: an advert doesn't end an article."""
    previous, last_under = None, {}
    for index, block in enumerate(blocks):
        if block.element.is_boilerplate:
            continue
        if previous is not None:
            steps = _tree_distance(blocks[previous].element, block.element)
            yield previous, index, round(
                _CAPACITY_SCALE * _SMOOTHNESS_WEIGHT / max(1, steps - 1) ** 2
            )
        sibling = last_under.get(block.element.parent, previous)
        if sibling != previous:
            yield sibling, index, round(_CAPACITY_SCALE * _SMOOTHNESS_WEIGHT / 2)
        previous = last_under[block.element.parent] = index


def _tree_distance(first: Element, second: Element) -> int:
    """The length of the way through the tree, for elements that are near each other."""
    if first.parent is second.parent:
        return 2
    return len(set(_get_ancestors(first)) ^ set(_get_ancestors(second))) + 1


def _get_ancestors(element: Element) -> list[Element]:
    """The element and its nearest ancestors."""
    line = [element]
    while line[-1].parent and len(line) < _MAX_ANCESTORS:
        line.append(line[-1].parent)
    return line
