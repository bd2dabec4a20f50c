"""Main text of web pages: a conditional random field over the blocks of a page.

A page is a chain of text blocks. Features of a block are the elements around it, the
words in their class and id names, and traits of its text: length, share of links and
how it ends. A linear-chain conditional random field scores each block as main text or
not, together with its neighbours; the best labelling is found with the Viterbi
algorithm. It is trained on labelled example pages.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.llm.page_blocks import Block, page_blocks
from rillet.llm.page_layouts import example_page

SAMPLE_PAGES = 100
EXAMPLE_PAGES = 800
EPOCHS = 4
RATE = 0.3


@dataclass
class BlockModel:
    """Weight of each feature for "main text", and scores of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray


def features(block: Block) -> list[str]:
    """Names of the features a block has."""
    size = len(block.text.split())
    found = {f"in {tag}" for tag in block.tags if tag not in ("html", "body")}
    # "comments" and "comment" say the same.
    found |= {f"name {name.removesuffix('s')}" for name in block.names}
    found.add(f"words {min(size.bit_length(), 6)}")
    found.add(f"links {round(4 * min(block.link_share, 1.0))}")
    found.add(f"ends {'.' if block.text[-1] in '.!?' else 'open'}")
    if "©" in block.text:
        found.add("copyright")
    found.add("always")
    return sorted(found)


def train(pages: list[list[Block]], seed: int = 3) -> BlockModel:
    """Fit by stochastic gradient descent on the log likelihood of the marked labels.

    In half of the visits either element or name features are left out, so that neither
    is relied upon alone.
    """
    choose = random.Random(seed)
    weights: dict[str, float] = {}
    squares: dict[str, float] = {}
    steps = np.zeros((2, 2))
    examples = [([features(b) for b in page], [int(b.marked) for b in page]) for page in pages if page]
    for _ in range(EPOCHS):
        choose.shuffle(examples)
        for named, labels in examples:
            dropped = choose.choice(("in ", "name ", None, None))
            rows = [[f for f in row if not dropped or not f.startswith(dropped)] for row in named]
            scores = np.array([sum(weights.get(f, 0.0) for f in row) for row in rows])
            chance, pairs = _expected(scores, steps)
            for row, label, expected in zip(rows, labels, chance):
                error = label - float(expected)
                for name in row:
                    squares[name] = squares.get(name, 1e-2) + error * error
                    weights[name] = weights.get(name, 0.0) * (1 - 1e-5) + RATE * error / squares[name] ** 0.5
            for before, after in zip(labels, labels[1:]):
                pairs[before, after] -= 1
            steps -= 0.02 * pairs
    return BlockModel(weights, steps)


def _expected(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each block is main text, and expected counts of neighbouring labels."""
    size = len(scores)
    emit = np.stack([np.zeros(size), scores], axis=1)
    move = np.exp(steps)
    forward, backward = np.empty((size, 2)), np.ones((size, 2))
    emit = np.exp(emit - emit.max(axis=1, keepdims=True))
    forward[0] = emit[0] / emit[0].sum()
    for k in range(1, size):
        forward[k] = forward[k - 1] @ move * emit[k]
        forward[k] /= forward[k].sum()
    pairs = np.zeros((2, 2))
    for k in range(size - 1, 0, -1):
        ahead = emit[k] * backward[k]
        joint = forward[k - 1][:, None] * move * ahead
        pairs += joint / joint.sum()
        backward[k - 1] = move @ ahead
        backward[k - 1] /= backward[k - 1].sum()
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def label_blocks(model: BlockModel, blocks: list[Block]) -> list[bool]:
    """The most likely labelling of a page (Viterbi); True is main text."""
    (rest_rest, rest_main), (main_rest, main_main) = model.steps.tolist()
    rest, main = 0.0, 0.0
    came: list[tuple[bool, bool]] = []
    for k, block in enumerate(blocks):
        score = sum(model.weights.get(f, 0.0) for f in features(block))
        if k == 0:
            rest, main = 0.0, score
            continue
        to_rest = (rest + rest_rest, main + main_rest)
        to_main = (rest + rest_main, main + main_main)
        came.append((to_rest[1] > to_rest[0], to_main[1] > to_main[0]))
        rest, main = max(to_rest), max(to_main) + score
    if not blocks:
        return []
    labels = [main > rest]
    for from_rest, from_main in reversed(came):
        labels.append(from_main if labels[-1] else from_rest)
    return labels[::-1]


def fit_on_layouts(pages: DataFrame, html_col: str = "html", seed: int = 3) -> BlockModel:
    """Train on example layouts filled with the texts of at most ``SAMPLE_PAGES`` pages.

    The pages are those with the smallest hashes, so equal tables give equal models.
    """
    short = pages.select(html_col).where(F.length(html_col) < 100_000)
    sample = short.orderBy(F.xxhash64(html_col), html_col).limit(SAMPLE_PAGES)
    texts = [b.text for row in sample.collect() for b in page_blocks(row[0])] or ["text"]
    choose = random.Random(seed)
    examples = [page_blocks(example_page(texts, choose)) for _ in range(EXAMPLE_PAGES)]
    return train(examples, seed)


def extract_main_text(
    pages: DataFrame,
    model: BlockModel,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Extract the main text of every whole page.

    Returns one row per input row: ``page_id``, ``url``, ``text`` and ``n_chars``. Blocks
    follow one another with a space between. A null page, or one without main text, has
    an empty text. The time grows with the length of a page, however deep its elements nest.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch["html"]:
                blocks = page_blocks(page.as_py())
                kept = zip(blocks, label_blocks(model, blocks))
                texts.append(" ".join(block.text for block, main in kept if main))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["page_id"],
                    batch["url"],
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                ["page_id", "url", "text", "n_chars"],
            )

    whole = pages.select(
        F.col(id_col).cast("bigint").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
    )
    return whole.mapInArrow(run, "page_id bigint, url string, text string, n_chars bigint")
