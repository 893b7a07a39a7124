"""Main text of web pages by a linear-chain conditional random field.

A page is the chain of its leaf blocks. Each block is main text or not, judged by the elements around
it, their class names, and its own text, and by what its neighbours are. Weights are learned from labelled pages by
gradient ascent on the likelihood of their labels; Viterbi finds a page's most probable labels.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.llm.html_blocks import Block, leaf_blocks
from starload.llm.page_layouts import labelled_pages
from starload.llm.tables import read


def block_features(block: Block) -> list[str]:
    words = block.text.count(" ") + 1
    return [
        "any",
        *block.around,
        f"is <{block.tag}>",
        f"words {min(words.bit_length(), 7)}",
        f"links {round(block.linked * 3)}",
        f"ends {block.text[-1] if block.text[-1] in '.!?:,' else ''}",
        *(["sign"] if "©" in block.text else []),
    ]


@dataclass(frozen=True)
class BlockLabeller:
    """Log weights: of each feature for main text over other text, and of each step from label to label."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]

    def main_blocks(self, blocks: list[Block]) -> list[bool]:
        """The most probable labels of a page's blocks (Viterbi)."""
        other, main, back = 0.0, 0.0, []
        (oo, om), (mo, mm) = self.steps
        for i, block in enumerate(blocks):
            gain = sum(self.weights.get(f, 0.0) for f in block_features(block))
            if i:
                back.append((main + mo > other + oo, main + mm >= other + om))
                other, main = max(other + oo, main + mo), max(other + om, main + mm)
            main += gain
        out = [main >= other] if blocks else []
        for step in reversed(back):
            out.append(step[out[-1]])
        return out[::-1]


def fit_labeller(
    pages: Iterable[tuple[str, list[str]]], rounds: int = 150, rate: float = 0.1, penalty: float = 0.002
) -> BlockLabeller:
    """Learn from pages given as html and the texts of their main blocks."""
    chains, truth, names = [], [], {}
    for html, main in pages:
        wanted, blocks = set(main), leaf_blocks(html)
        if blocks:
            chains.append([[names.setdefault(f, len(names)) for f in block_features(b)] for b in blocks])
            truth.append([b.text in wanted for b in blocks])
    longest, count = max(map(len, chains)), len(chains)
    real, gold = np.zeros((count, longest), bool), np.zeros((count, longest), int)
    cells, columns = [], []
    for i, (chain, labels) in enumerate(zip(chains, truth, strict=True)):
        real[i, : len(chain)], gold[i, : len(chain)] = True, labels
        for j, features in enumerate(chain):
            cells += [i * longest + j] * len(features)
            columns += features
    cells, columns = np.array(cells), np.array(columns)
    theta = np.zeros(len(names) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    pairs = real[:, 1:]
    seen = np.bincount((2 * gold[:, :-1] + gold[:, 1:])[pairs], minlength=4)
    for turn in range(1, rounds + 1):
        node = np.zeros((count, longest, 2))
        node[:, :, 1] = np.bincount(cells, theta[columns], count * longest).reshape(count, longest)
        single, double = _marginals(node, theta[-4:].reshape(2, 2), real)
        miss = np.where(real, gold - single, 0).ravel()
        slope = np.append(np.bincount(columns, miss[cells], len(names)), seen - double) / count - penalty * theta
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        theta += rate * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    oo, om, mo, mm = theta[-4:].tolist()
    return BlockLabeller({name: float(theta[i]) for name, i in names.items()}, ((oo, om), (mo, mm)))


def _marginals(node: np.ndarray, steps: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each block's chance to be main text, and the expected number of each step, by forward-backward sums."""
    count, longest, _ = node.shape
    ahead, behind = np.zeros_like(node), np.zeros_like(node)
    ahead[:, 0] = node[:, 0]
    for t in range(1, longest):
        ahead[:, t] = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + node[:, t]
    for t in range(longest - 2, -1, -1):
        after = np.logaddexp.reduce(steps + (node[:, t + 1] + behind[:, t + 1])[:, None, :], axis=2)
        behind[:, t] = np.where(real[:, t + 1, None], after, 0)
    both = ahead + behind
    total = np.logaddexp.reduce(both, axis=2)
    double = ahead[:, :-1, :, None] + steps + (node + behind)[:, 1:, None, :] - total[:, :-1, None, None]
    return np.exp(both[:, :, 1] - total), np.exp(double)[real[:, 1:]].sum(0).ravel()


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """The main text of every page, its blocks joined by blank lines.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Returns one row per input row: ``page_id``, ``url``,
    ``text`` and ``n_chars`` (its code points). Null, empty and textless pages give an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html in batch["html"]:
                blocks = leaf_blocks(html.as_py())
                keep = labeller.main_blocks(blocks)
                texts.append("\n\n".join(b.text for b, good in zip(blocks, keep, strict=True) if good))
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.record_batch(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), sizes],
                names=["page_id", "url", "text", "n_chars"],
            )

    return pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")
    ).mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of all ``pages``, by a labeller trained on the library's own labelled pages."""
    return extract_main_text(read(spark, folder, "pages"), fit_labeller(labelled_pages()))
