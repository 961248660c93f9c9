"""Extract the main text of web pages with a linear-chain conditional random field over their blocks.

A page is read as a row of leaf blocks: runs of text between block-level tags.  Each block is described
by the tags around it, the words of their class, id and role attributes, and a few facts about its text.
The field scores these features and the step from one block to the next, and Viterbi decoding finds the
best labelling of the whole page: main text or not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortcast._shipping import ship_with_tasks
from cohortcast.llm.common import bounded_sample

ship_with_tasks(__name__)

#: Labelled pages the field is trained on, at most.
MOST_LABELLED = 2_000

#: A comment, an element whose content is not shown as text, a tag, or a tag cut off by the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|svg|iframe|object|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*(?:>|\Z)|</?[a-zA-Z][^<>]*\Z""",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")

#: Tags that stand inside a line of text; all others begin and end blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Tags without content, and tags that a following one of their own kind ends.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SELF_ENDING = frozenset("p li dt dd tr td th option h1 h2 h3 h4 h5 h6".split())


@dataclass
class Block:
    text: str
    within: frozenset[str]
    linked: float


def blocks(html: str | None) -> list[Block]:
    """The text blocks of a page in order, white space made single, references decoded; none is empty."""
    found: list[Block] = []
    around: list[tuple[str, frozenset[str]]] = []
    parts: list[str] = []
    links = [0, 0]  # depth of open links, characters inside links

    def take(text: str) -> None:
        if text:
            parts.append(text)
            links[1] += len(text) if links[0] else 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(Block(text, frozenset().union(*(x for _, x in around)), min(links[1] / len(text), 1.0)))
        parts.clear()
        links[:] = [0, 0]

    html, at = html or "", 0
    for m in MARKUP.finditer(html):
        take(html[at:m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif tag in INLINE:
            if tag == "a":
                links[0] = 0 if m[2] else 1
        elif m[2]:
            end_block()
            if any(tag == t for t, _ in around):
                while around.pop()[0] != tag:
                    pass
        else:
            end_block()
            if tag in SELF_ENDING and around and around[-1][0] == tag:
                around.pop()
            if tag not in VOID:
                named = " ".join("".join(x) for x in NAMES.findall(m[4])).lower()
                around.append((tag, frozenset([f"<{tag}>", *WORDS.findall(named)])))
    take(html[at:])
    end_block()
    return found


def features(page: list[Block]) -> list[list[str]]:
    """Names of what holds for each block."""
    out = []
    for i, b in enumerate(page):
        words = b.text.count(" ") + 1
        own = [*b.within, f"words {min(words.bit_length(), 7)}", f"linked {round(b.linked * 2)}"]
        own.append("sentence" if b.text[-1] in ".!?:;\"'" else "no sentence")
        if i == 0:
            own.append("first")
        if b.text[0] in "©®" or "©" in b.text:
            own.append("copyright")
        out.append(own)
    return out


@dataclass(frozen=True)
class PageModel:
    """Weight of each feature for main text, and of each step between labels (other, main)."""

    weights: dict[str, float]
    steps: np.ndarray

    def labels(self, page: list[Block]) -> list[bool]:
        """The best labelling of a page, by Viterbi decoding."""
        (oo, om), (mo, mm) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for own in features(page):
            score = sum(self.weights.get(x, 0.0) for x in own)
            back.append((other + oo < main + mo, other + om < main + mm))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        label, out = main > other, []
        for step in reversed(back):
            out.append(label)
            label = step[label]
        return out[::-1]

    def extract(self, html: str | None) -> str:
        page = blocks(html)
        return "\n".join(b.text for b, main in zip(page, self.labels(page), strict=True) if main)

    def main_text(self, html: Column) -> Column:
        """Main text of a page, one line for each block; empty for a null page or one without main text."""

        @F.pandas_udf("string")
        def extracted(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in pages:
                yield batch.map(self.extract)

        return extracted(html)


def _gradient(emission: np.ndarray, steps: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of main text at each place of each page, and the expected steps, by forward and backward sums."""
    pages, length = there.shape
    scores = np.stack([np.zeros_like(emission), emission], 2)
    forward, backward = np.zeros((length, pages, 2)), np.zeros((length, pages, 2))
    forward[0] = scores[:, 0]
    for t in range(1, length):
        forward[t] = np.logaddexp.reduce(forward[t - 1][:, :, None] + steps, 1) + scores[:, t]
        forward[t] = np.where(there[:, t, None], forward[t], forward[t - 1])
    for t in range(length - 2, -1, -1):
        after = np.logaddexp.reduce(steps + (scores[:, t + 1] + backward[t + 1])[:, None, :], 2)
        backward[t] = np.where(there[:, t + 1, None], after, backward[t + 1])
    total = np.logaddexp.reduce(forward[-1], 1)
    main = np.exp(forward[:, :, 1] + backward[:, :, 1] - total).T
    pairs = forward[:-1][:, :, :, None] + steps + (scores.transpose(1, 0, 2) + backward)[1:][:, :, None, :] - total[:, None, None]
    return main, (np.exp(np.minimum(pairs, 0)) * there.T[1:, :, None, None]).sum((0, 1))


def fit(labelled: DataFrame, rounds: int = 300, ridge: float = 0.5) -> PageModel:
    """Train on ``labelled`` pages: html, and text with the lines that are main text.

    At most ``MOST_LABELLED`` pages are used.  A feature seen on a single page is left out.  Without any
    labelled block, nothing is main text.
    """
    rows = bounded_sample(labelled.select("html", "text"), "html", MOST_LABELLED).toPandas()
    pages = [(page, set((text or "").split("\n"))) for html, text in zip(rows.html, rows.text, strict=True) if (page := blocks(html))]
    if not pages:
        return PageModel({}, np.array([[0.0, -9.0], [9.0, 0.0]]))
    described = [features(page) for page, _ in pages]
    seen: dict[str, int] = {}
    for page in described:
        for name in {x for own in page for x in own}:
            seen[name] = seen.get(name, 0) + 1
    index = {name: i for i, name in enumerate(sorted(x for x, n in seen.items() if n > 1))}
    length = max(len(page) for page, _ in pages)
    x, y = np.zeros((len(pages), length, len(index)), np.float32), np.zeros((len(pages), length))
    there = np.zeros((len(pages), length), bool)
    for i, ((page, main), own) in enumerate(zip(pages, described, strict=True)):
        there[i, :len(page)] = True
        for t, (block, names) in enumerate(zip(page, own, strict=True)):
            y[i, t] = block.text in main
            x[i, t, [index[n] for n in names if n in index]] = 1
    real = y.astype(int)
    steps_seen = np.zeros((2, 2))
    np.add.at(steps_seen, (real[:, :-1][there[:, 1:]], real[:, 1:][there[:, 1:]]), 1)
    weights, mean, square = np.zeros(len(index) + 4), 0.0, 0.0
    for step in range(1, rounds + 1):  # Adam
        main, pairs = _gradient(x @ weights[4:], weights[:4].reshape(2, 2), there)
        gradient = np.concatenate([(steps_seen - pairs).ravel(), np.tensordot(np.where(there, y - main, 0), x, 2)]) - ridge * weights
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        weights = weights + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return PageModel({n: float(weights[4 + i]) for n, i in index.items()}, weights[:4].reshape(2, 2))


def main_texts(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """page_id, url, main text and its length in characters, for every row of ``pages``.

    ``labelled`` has the pages to learn from.  A null page has an empty text; repeated rows are repeated;
    other columns are not read.
    """
    text = fit(labelled).main_text(F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
