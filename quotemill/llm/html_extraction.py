"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier gives each block its log odds of being content, which set the capacity of its edge to the
source (content) or the sink (boilerplate). Smoothness edges connect adjacent blocks and blocks that share a
container, so a short line inside an article is kept and a long one inside a menu is dropped.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.frames import map_column_slices, sanitize_text, with_struct_fields
from quotemill.llm.html_blocks import HEADING_TAGS, Block, parse_blocks
from quotemill.llm.logistic import fit_logistic
from quotemill.llm.min_cut import solve_min_cut

# Weights before any training, in log odds per unit of each feature.
PRIOR_WEIGHTS = {
    "constant": -4.0,
    "in_story": 6.0,
    "in_furniture": -14.0,
    "link_share": -4.0,
    "log_words": 0.3,
    "is_heading": 0.5,
    "ends_sentence": 0.3,
}

# Smoothness penalties, in log odds, for assigning different labels to two blocks.
SAME_CONTAINER = 1.5
NEARBY_CONTAINER = 0.5
ADJACENT = 0.1
CAPACITY_PER_LOG_ODDS = 100


@dataclass(frozen=True)
class BlockClassifier:
    """A logistic classifier of content versus boilerplate over the features named in :data:`PRIOR_WEIGHTS`."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())

    @classmethod
    def train(
        cls,
        pages: DataFrame,
        max_pages: int = 500,
        max_blocks: int = 20_000,
        html_column: str = "html",
    ) -> "BlockClassifier":
        """Fine-tune the prior weights on up to ``max_blocks`` blocks from ``max_pages`` pages, both sampled by hash.

        Training is weakly supervised: on pages with an ``<article>``, its text is labelled as content and the rest
        as boilerplate. The learned weights generalise to pages without such markup. If no page has an
        ``<article>``, the prior weights are unchanged.
        """
        html_df = pages.select(sanitize_text(html_column).alias("html")).filter(
            F.col("html").contains("<article")
        )
        html_df = html_df.withColumn("page", F.xxhash64("html"))
        sampled_pages_df = (
            html_df.select("page").distinct().orderBy("page").limit(max_pages)
        )

        def build_examples(batch: pa.Array) -> pa.Array:
            page_examples = [
                [_build_training_example(block) for block in parse_blocks(page)]
                for page in batch.to_pylist()
            ]
            return pa.array(page_examples, pa.list_(pa.list_(pa.float64())))

        sample_df = (
            html_df.join(F.broadcast(sampled_pages_df), "page")
            .dropDuplicates(["page"])
            .select(
                "page",
                F.posexplode(
                    map_column_slices(
                        F.col("html"), "array<array<double>>", lambda: build_examples
                    )
                ),
            )
            .orderBy(F.xxhash64("page", "pos"))
            .limit(max_blocks)
        )
        examples = (
            pc.list_flatten(sample_df.toArrow()["col"])
            .to_numpy()
            .reshape(-1, len(PRIOR_WEIGHTS) + 1)
        )
        weights = fit_logistic(
            examples[:, 1:],
            examples[:, 0],
            penalty=1 + len(examples) / 100,
            prior=np.array(cls().weights),
        )
        return cls(tuple(weights.tolist()))

    def log_odds(self, block: Block) -> float:
        """Return the log odds that the block is content rather than boilerplate."""
        return math.sumprod(self.weights, _extract_block_features(block))


def extract_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    html_column: str = "html",
) -> DataFrame:
    """Add ``text`` (the space-joined content blocks in document order), ``n_blocks`` and ``n_content_blocks``.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only pages yield an
    empty string. Each page is processed independently and in full, so no shuffle is needed.
    """
    result_type = pa.struct(
        {"text": pa.string(), "n_blocks": pa.int64(), "n_content_blocks": pa.int64()}
    )

    def extract_page(html: str) -> tuple[str, int, int]:
        blocks = parse_blocks(html)
        terminal_capacities = [
            round(CAPACITY_PER_LOG_ODDS * classifier.log_odds(block))
            for block in blocks
        ]
        content = [
            block.text
            for block, is_content in zip(
                blocks,
                solve_min_cut(terminal_capacities, _build_smoothness_edges(blocks)),
            )
            if is_content
        ]
        return " ".join(content), len(blocks), len(content)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array([extract_page(html) for html in batch.to_pylist()], result_type)

    schema = "text string, n_blocks long, n_content_blocks long"
    return with_struct_fields(
        pages,
        map_column_slices(sanitize_text(html_column), schema, lambda: extract_batch),
    )


def _extract_block_features(block: Block) -> tuple[float, ...]:
    return (
        1.0,
        float(block.element.in_story),
        float(block.element.furniture),
        block.link_share,
        math.log(block.text.count(" ") + 1),
        float(block.element.tag in HEADING_TAGS),
        float(block.text[-1] in ".!?。"),
    )


def _build_training_example(block: Block) -> list[float]:
    """Return the block's label followed by its features.

    The boilerplate flag is masked outside the main content to simulate pages without semantic markup.
    """
    element = block.element
    masked_block = replace(
        block,
        element=replace(element, furniture=element.furniture and element.in_story),
    )
    return [
        float(element.article is not None and not element.furniture),
        *_extract_block_features(masked_block),
    ]


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges linking each block to the previous block in its container and the previous block on the page.

    Boilerplate between paragraphs is treated as a separate container.
    """
    groups = [(block.element.container, block.element.furniture) for block in blocks]
    last_index_by_group = {}
    for index, group in enumerate(groups):
        if group in last_index_by_group:
            yield last_index_by_group[group], index, round(
                CAPACITY_PER_LOG_ODDS * SAME_CONTAINER
            )
        if index and groups[index - 1] != group:
            prev_container = groups[index - 1][0]
            container = group[0]
            is_nearby = (
                prev_container.parent in (container, container.parent)
                or container.parent is prev_container
            )
            yield index - 1, index, round(
                CAPACITY_PER_LOG_ODDS * (NEARBY_CONTAINER if is_nearby else ADJACENT)
            )
        last_index_by_group[group] = index
