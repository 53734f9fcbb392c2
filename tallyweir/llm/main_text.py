"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A classifier scores each block with its log odds of being content, which become the capacity of the block's edge to
the source or sink. Edges between neighbouring blocks penalize giving them different labels, with higher weights
for blocks closer in the DOM tree. This keeps short lines inside an article and drops long lines inside navigation.
"""

import collections
import dataclasses
import itertools
import math
import operator
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from tallyweir.llm.batches import Kernel, text_or_empty, apply_arrow_kernel
from tallyweir.llm.html_blocks import HEADING_TAGS, Block, BlockParser, Element, Region
from tallyweir.llm.min_cut import find_source_side

# Classifier features and their default weights before training.
PRIOR_WEIGHTS = {
    "intercept": -3.5,
    "log_words": 0.6,
    "link_share": -4.0,
    "ends_sentence": 0.5,
    "is_heading": 0.5,
    "is_paragraph": 0.5,
    "has_copyright_sign": -2.0,
    "among_links": -5.0,
    "in_core": 3.0,
}

# Per-region adjustment, added after the classifier's log odds are clipped to +/- _MAX_LOG_ODDS.
_MARKUP_LOG_ODDS = {
    Region.BOILERPLATE: -12.0,
    Region.UNMARKED: 0.0,
    Region.MAIN: 0.5,
    Region.ARTICLE: 3.0,
}
# Overrides that adjustment for non-boilerplate regions ranked below the core's region.
_OUTSIDE_CORE_LOG_ODDS = -2.5
_HEADLINE_LOG_ODDS = 6.0
_MAX_LOG_ODDS = 4.0
# Edge weights for adjacent siblings and for non-adjacent siblings with the same tag and region.
_ADJACENT, _ALIKE = 1.5, 0.5
_CAPACITY_SCALE = 1000
# Cap on the word count feature. Extra length does not indicate content, since user comments can be just as long.
_FULL_PARAGRAPH_WORDS = 40
_WRAPPER_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "li",
    "ol",
    "table",
    "tbody",
    "thead",
    "tr",
    "ul",
}
_SENTENCE_ENDS = tuple('.!?…。"”»')


@dataclasses.dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression over the features listed in ``PRIOR_WEIGHTS``."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def fit(cls, pages: DataFrame, penalty: float = 0.02) -> "BlockClassifier":
        """Train on blocks marked up as article or boilerplate, in order to classify unlabelled blocks.

        Features are rounded, so the examples aggregate to a bounded table of counts regardless of the page count.
        ``penalty`` is the L2 regularization strength towards the prior weights, which are used unchanged if there
        are no examples.
        """

        def make_kernel() -> Kernel:
            parse_blocks = BlockParser()

            def extract_examples(page: str) -> list[tuple]:
                blocks = parse_blocks(page)
                return [
                    (features, block.region == Region.ARTICLE)
                    for block, features in zip(blocks, _extract_block_features(blocks))
                    if block.region in (Region.ARTICLE, Region.BOILERPLATE)
                ]

            return lambda batch: {
                "examples": list(map(extract_examples, batch.to_pylist()))
            }

        schema = "examples array<struct<features array<double>, is_content boolean>>"
        examples_df = apply_arrow_kernel(
            pages.select("html"), make_kernel, schema, text_or_empty("html")
        ).select(inline("examples"))
        if not (
            example_counts := sorted(
                examples_df.groupBy("features", "is_content").count().collect()
            )
        ):
            return cls()
        features, is_content, counts = map(np.array, zip(*example_counts))
        sample_weights = (
            counts
            / np.where(is_content, counts[is_content].sum(), counts[~is_content].sum())
            / 2
        )
        weights = prior = np.array(cls().weights)
        # Use a fixed upper bound on the Hessian so that the Newton steps cannot overshoot.
        hessian_bound = features.T * sample_weights @ features / 4 + penalty * np.eye(
            len(prior)
        )
        for _ in range(200):
            errors = 1 / (1 + np.exp(-features @ weights)) - is_content
            weights = weights - np.linalg.solve(
                hessian_bound,
                features.T @ (sample_weights * errors) + penalty * (weights - prior),
            )
        return cls(tuple(weights.tolist()))

    def log_odds(self, blocks: list[Block]) -> np.ndarray:
        """Return each block's log odds of being content rather than boilerplate, based on its text and markup."""
        features = np.array(_extract_block_features(blocks))
        core_region = max(
            (block.region for block in itertools.compress(blocks, features[:, -1])),
            default=0,
        )
        region_log_odds = _MARKUP_LOG_ODDS | dict.fromkeys(
            range(Region.UNMARKED, core_region), _OUTSIDE_CORE_LOG_ODDS
        )
        scores = (features @ self.weights).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        scores += [region_log_odds[block.region] for block in blocks]
        # The headline may precede the core, so search all blocks up to and including the first core block.
        headline_indices = [
            i
            for i in range(features[:, -1].argmax() + 1)
            if blocks[i].element.tag == "h1"
        ]
        if headline_indices and not blocks[headline_indices[-1]].link_share:
            scores[headline_indices[-1]] += _HEADLINE_LOG_ODDS
        return scores


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add a ``text`` column with the content blocks of ``html``, joined by newlines in document order.

    Scripts, styles, hidden elements and markup are excluded. A single ``<br>`` is whitespace, and two end a block.
    Null, empty and boilerplate-only pages produce an empty string. A block is dropped if both labels have equal
    cost. Neither input nor output is truncated. Duplicate rows are preserved, and other columns pass through,
    except that an existing ``text`` column is replaced.
    """

    def make_kernel() -> Kernel:
        parse_blocks = BlockParser()

        def extract_page_text(page: str) -> str:
            if not (blocks := parse_blocks(page)):
                return ""
            gains = (
                np.rint(classifier.log_odds(blocks) * _CAPACITY_SCALE)
                .astype(int)
                .tolist()
            )
            return "\n".join(
                block.text
                for block in itertools.compress(
                    blocks, find_source_side(gains, _build_edges(blocks))
                )
            )

        return lambda batch: {"text": list(map(extract_page_text, batch.to_pylist()))}

    return apply_arrow_kernel(pages, make_kernel, "text string", text_or_empty("html"))


def _build_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    last_index_by_key = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, round(
                _CAPACITY_SCALE * _ADJACENT / max(block.distance - 1, 1)
            )
        sibling_key = block.element.parent, block.element.tag, block.region
        if last_index_by_key.get(sibling_key, i) < i - 1:
            yield last_index_by_key[sibling_key], i, round(_CAPACITY_SCALE * _ALIKE)
        last_index_by_key[sibling_key] = i


def _extract_block_features(blocks: list[Block]) -> list[tuple[float, ...]]:
    core_indices, link_heavy_indices = _find_core_blocks(blocks)
    return [
        (
            1.0,
            round(math.log(min(block.text.count(" ") + 1, _FULL_PARAGRAPH_WORDS)), 1),
            round(block.link_share, 1),
            float(block.text.endswith(_SENTENCE_ENDS)),
            float(block.element.tag in HEADING_TAGS),
            float(block.element.tag == "p"),
            float("©" in block.text),
            float(i in link_heavy_indices),
            float(i in core_indices),
        )
        for i, block in enumerate(blocks)
    ]


def _find_core_blocks(blocks: list[Block]) -> tuple[set[int], set[int]]:
    """Split the block indices inside the content containers into body text (the core) and link-heavy sections.

    Link-heavy sections are typically menus, teasers, or user comments with linked author names.
    """
    containers = _find_content_containers(blocks)
    core_indices = set()
    link_heavy_indices = set()
    link_prefix_sums = [
        0,
        *itertools.accumulate(block.link_share > 0.5 for block in blocks),
    ]
    for i in sorted(
        {
            i
            for container in containers
            if container.parent not in containers
            for i in container.blocks
        }
    ):
        if i not in core_indices and i not in link_heavy_indices:
            section = blocks[i].element
            while section not in containers and section.parent not in containers:
                section = section.parent
            if (
                section in containers
                or section.tag == "p"
                or section.tag in HEADING_TAGS
            ):
                core_indices.add(i)
            else:
                has_many_links = 4 * (
                    link_prefix_sums[section.end] - link_prefix_sums[section.first]
                ) >= len(section.blocks)
                (link_heavy_indices if has_many_links else core_indices).update(
                    section.blocks
                )
    return core_indices, link_heavy_indices


def _find_content_containers(blocks: list[Block]) -> set[Element]:
    """Return the element with the most body text, its ancestors up to the article, and their matching siblings.

    Each block adds its score to the nearest element that groups it with other blocks, and half to the next one up.
    A headline scores like a long paragraph, so that a short article outranks a longer comment section.
    """
    container_cache: dict[Element, Element] = {}

    def find_container(element: Element) -> Element:
        visited = []
        while (
            element not in container_cache
            and element.parent
            and element.region <= element.parent.region
        ):
            if element.end - element.first > 1 and element.tag not in _WRAPPER_TAGS:
                break
            visited.append(element)
            element = element.parent
        resolved = container_cache.get(element, element)
        container_cache.update(dict.fromkeys(visited, resolved))
        return resolved

    scores = collections.Counter()
    for block in blocks:
        if block.region != Region.BOILERPLATE:
            block_score = (len(block.text) + 500 * (block.element.tag == "h1")) * (
                1 - block.link_share
            )
            scores[container := find_container(block.element)] += block_score * (
                2 if block.region == Region.ARTICLE else 1
            )
            if container.parent:
                scores[find_container(container.parent)] += block_score / 2
    if not scores:
        return set()
    path = [max(scores, key=scores.get)]
    while (
        path[-1].tag != "article"
        and path[-1].region == Region.ARTICLE == path[-1].parent.region
    ):
        path.append(path[-1].parent)
    get_signature = operator.attrgetter("parent", "tag", "attributes")
    signatures = {
        get_signature(node)
        for node in path
        if node.tag == "section" or (node.tag == "div" and node.attributes)
    }
    return {
        *path,
        *(
            node
            for node in [*scores, *container_cache]
            if get_signature(node) in signatures
        ),
    }
