"""Main text of web pages, chosen block by block with a recurrent network.

A page is a sequence of text blocks (leaves). Each is described by the tags above it, its words and
its shape. A bidirectional recurrent network reads the whole sequence, so that what stands before and
after a block counts as well, and decides for each block whether it belongs to the article.
"""

from __future__ import annotations

import html
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.quality import sigmoid
from marketlake.sources.files import read_source

SAMPLE_PAGES = 300  # pages that train the network, at most about so many
PATH_SIZE, WORD_SIZE, SHAPE_SIZE, HIDDEN = 32, 24, 4, 16
MAX_DEPTH = 512  # elements nested deeper stand beside each other, as in browsers
BATCH_PAGES, BATCH_BLOCKS = 128, 20_000  # pages classified together, and their blocks with padding
INPUT_SIZE = PATH_SIZE + WORD_SIZE + SHAPE_SIZE

# As in browsers, quotes count after an equals sign only, and a tag without an end takes the rest of the page; no text
# is therefore scanned twice.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(script|style|noscript|template|svg|textarea|title)\b"
                    r"[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9-]*)"
                    r"((?:[^>=]+|=\s*(?:\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))?)*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSED_BY_BLOCK = frozenset("p dt dd li option tr td th".split())

# What element names and class, id or role words say of a block; used only to label training pages.
MAIN = frozenset("article main".split())
ASIDE = frozenset("nav header footer aside form menu dialog button select iframe ad ads advert adverts advertisement "
                  "banner sponsored promo sidebar side comment comments reply replies discussion cookie consent notice "
                  "alert popup modal newsletter subscribe signup login search share social related breadcrumb breadcrumbs "
                  "pagination toolbar widget copyright menu navigation complementary contentinfo".split())


@dataclass
class Block:
    """Text without markup, the names above it from the outside in, and how much of it is links."""
    text: str
    path: tuple[str, ...]
    linked: float = 0.0


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order; scripts, styles, titles and comments are none.

    Character references are decoded, white space within a block becomes one space, and empty blocks
    are left out. Inline elements don't end a block. Unclosed elements end with the one around them.
    """
    found, stack, parts, linked, links, at = [], [], [], 0, 0, 0
    paths = {}  # blocks with equal paths share one

    def end() -> None:
        nonlocal linked
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                path = tuple(name for names in stack for name in names[1])
                found.append(Block(text, paths.setdefault(path, path), min(1.0, linked / len(text))))
            parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if links else 0

    for m in _TOKEN.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        if not m[3]:
            if m[0].startswith("<![CDATA["):
                add(html.escape(m[0][9:].removesuffix("]]>")))
            continue
        name, closing = m[3].lower(), bool(m[2])
        if name == "a":
            links = int(not closing)
        if name in INLINE:
            continue
        end()
        if name in VOID:
            continue
        if closing:
            if any(names[0] == name for names in stack):
                while stack.pop()[0] != name:
                    pass
        else:
            if stack and stack[-1][0] in CLOSED_BY_BLOCK and name in CLOSED_BY_BLOCK | {"div", "h1", "h2", "h3", "ul"}:
                stack.pop()
            del stack[MAX_DEPTH - 1:]
            words = [w for g in _NAMES.findall(m[4]) for w in re.findall(r"[a-z]+", "".join(g).lower())]
            stack.append((name, (name, *words)))
    add(page[at:])
    end()
    return found


def _hashed(names: list[bytes], size: int) -> np.ndarray:
    """Hashed counts of some names, scaled to length one."""
    vector = np.bincount([zlib.crc32(name) % size for name in names], minlength=size).astype(float)
    return vector / math.sqrt(max(vector @ vector, 1e-9))


@lru_cache(maxsize=10_000)
def _path_vector(path: tuple[str, ...]) -> np.ndarray:
    """A tag path by its names and by the inner pairs of them."""
    inner = path[-6:]
    return _hashed([name.encode() for name in (*path, *map(">".join, zip(inner, inner[1:])))], PATH_SIZE)


def describe(found: list[Block]) -> np.ndarray:
    """A row of network input for each block: tag path, all its words, and its shape."""
    rows = np.zeros((len(found), INPUT_SIZE))
    for n, block in enumerate(found):
        rows[n, :PATH_SIZE] = _path_vector(block.path)
        rows[n, PATH_SIZE:-SHAPE_SIZE] = _hashed(block.text.lower().encode().split(), WORD_SIZE)
        rows[n, -SHAPE_SIZE:] = (math.log1p(len(block.text)) / 5, block.linked, n / len(found), block.text[-1] in ".!?…")
    return rows


@dataclass
class Network:
    """A bidirectional LSTM with a logistic output per block."""
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, seed: int = 0) -> Network:
        rng, rows = np.random.default_rng(seed), INPUT_SIZE + HIDDEN + 1
        made = {side: rng.normal(0, rows ** -0.5, (rows, 4 * HIDDEN)) for side in ("ahead", "back")}
        for side in made.values():
            side[-1, HIDDEN:2 * HIDDEN] = 1  # remember at first
        return cls(made | {"out": rng.normal(0, 0.2, 2 * HIDDEN + 1)})

    def _read(self, side: str, x: np.ndarray, mask: np.ndarray, keep: bool = True) -> tuple[np.ndarray, list]:
        """States of one direction over ``x`` (step, page, input); masked steps keep the state.

        What training needs of each step is returned too, unless ``keep`` is false.
        """
        steps, pages, _ = x.shape
        h, c, states, kept = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN)), np.zeros((steps, pages, HIDDEN)), []
        for t in range(steps):
            joined = np.hstack([x[t], h, np.ones((pages, 1))])
            z = joined @ self.weights[side]
            gates, new = sigmoid(z[:, :3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN:])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN:2 * HIDDEN], gates[:, 2 * HIDDEN:]
            m, before = mask[t][:, None], c
            c = m * (f * c + i * new) + (1 - m) * c
            squashed = np.tanh(c)
            h = m * o * squashed + (1 - m) * h
            states[t] = h
            if keep:
                kept.append((joined, i, f, o, new, before, squashed, m))
        return states, kept

    def _learn(self, side: str, kept: list, errors: np.ndarray) -> np.ndarray:
        """Gradient of one direction's weights, from the errors of its states."""
        gradient, dh, dc = np.zeros_like(self.weights[side]), 0.0, 0.0
        for (joined, i, f, o, new, before, squashed, m), error in zip(reversed(kept), errors[::-1]):
            dh = dh + error
            own = m * dh
            inner = own * o * (1 - squashed ** 2) + m * dc
            dz = np.hstack([inner * new * i * (1 - i), inner * before * f * (1 - f), own * squashed * o * (1 - o),
                            inner * i * (1 - new ** 2)])
            gradient += joined.T @ dz
            dh = (1 - m) * dh + (dz @ self.weights[side].T)[:, INPUT_SIZE:-1]
            dc = (1 - m) * dc + inner * f
        return gradient

    @staticmethod
    def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        x = np.zeros((max(map(len, pages)), len(pages), INPUT_SIZE))
        mask = np.zeros(x.shape[:2])
        for n, page in enumerate(pages):
            x[:len(page), n], mask[:len(page), n] = page, 1
        return x, mask

    def _states(self, x: np.ndarray, mask: np.ndarray, keep: bool = True) -> tuple[np.ndarray, list, list]:
        ahead, kept = self._read("ahead", x, mask, keep)
        back, kept_back = self._read("back", x[::-1], mask[::-1], keep)
        return np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1))], axis=2), kept, kept_back

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """How likely each block of each page belongs to the article."""
        x, mask = self._padded(pages)
        likely = sigmoid(self._states(x, mask, keep=False)[0] @ self.weights["out"])
        return [likely[:len(page), n] for n, page in enumerate(pages)]

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], passes: int = 12, seed: int = 0) -> None:
        """Fit by back-propagation through time with Adam, on pages of like length together."""
        rng, order = np.random.default_rng(seed), sorted(range(len(pages)), key=lambda n: len(pages[n]))
        batches = [order[n:n + 32] for n in range(0, len(order), 32)]
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second, step = {k: np.zeros_like(w) for k, w in self.weights.items()}, 0
        for _ in range(passes):
            for number in rng.permutation(len(batches)):
                batch = batches[number]
                x, mask = self._padded([pages[n] for n in batch])
                states, kept, kept_back = self._states(x, mask)
                target = np.zeros_like(mask)
                for n, page in enumerate(batch):
                    target[:len(labels[page]), n] = labels[page]
                error = mask * (sigmoid(states @ self.weights["out"]) - target) / mask.sum()
                spread = error[..., None] * self.weights["out"]
                gradients = {"out": np.einsum("tp,tpk->k", error, states),
                             "ahead": self._learn("ahead", kept, spread[..., :HIDDEN]),
                             "back": self._learn("back", kept_back, spread[::-1, :, HIDDEN:-1])}
                step += 1
                for k, g in gradients.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.99 * second[k] + 0.01 * g * g
                    rate = 0.02 * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                    self.weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)


def taught(found: list[Block]) -> np.ndarray | None:
    """Labels of a page that names its parts: 1 within an article and outside all side matter.

    None for a page without a named article, which teaches nothing.
    """
    if not any(MAIN & set(b.path) for b in found):
        return None
    return np.array([float(bool(MAIN & set(b.path)) and not ASIDE & set(b.path)) for b in found])


def _varied(found: list[Block], label: np.ndarray, texts: list[str],
            rng: np.random.Generator) -> tuple[list[Block], np.ndarray]:
    """The page as another site might build it: some names missing, and more side matter.

    The network so learns from words and order too, and what each side name means wherever it stands.
    The added blocks have other pages' texts.
    """
    hidden = {name: "div" for name in sorted(MAIN | ASIDE) if rng.random() < 0.4}
    page = [(Block(b.text, tuple(hidden.get(n, n) for n in b.path), b.linked), y) for b, y in zip(found, label)]
    for _ in range(rng.integers(1, 7)):
        at, name = int(rng.integers(len(page))), str(rng.choice(sorted(ASIDE)))
        inner = tuple(str(x) for x in rng.choice(["div", "p", "section", "ul", "li", "span"], rng.integers(0, 3)))
        side = [(Block(str(rng.choice(texts)), (*page[at][0].path[:-1], name, *inner), float(rng.random() < 0.2)), 0.0)
                for _ in range(rng.integers(1, 4))]
        page[at + 1:at + 1] = side
    return [b for b, _ in page], np.array([y for _, y in page])


def train_network(pages: list[str], seed: int = 0) -> Network:
    """A network trained on the pages that name their parts, each also in a varied form."""
    rng, rows, labels = np.random.default_rng(seed), [], []
    pages = [found for page in pages if (found := blocks(page)) and taught(found) is not None]
    texts = [b.text[:400] for found in pages for b in found]
    for found in pages:
        for page, label in ((found, taught(found)), _varied(found, taught(found), texts, rng)):
            rows.append(describe(page))
            labels.append(label)
    network = Network.new(seed)
    if rows:
        network.train(rows, labels, seed=seed)
    return network


def alike(sizes: list[int]) -> Iterator[list[int]]:
    """Places of pages with blocks, by size, in parts that stay small when padded to their longest page."""
    part = []
    for n in sorted((n for n, size in enumerate(sizes) if size), key=sizes.__getitem__):
        if part and (len(part) == BATCH_PAGES or (len(part) + 1) * sizes[n] > BATCH_BLOCKS):
            yield part
            part = []
        part.append(n)
    if part:
        yield part


def extract_text(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """``pages(page_id, url, html)`` with ``text``: the article's blocks in page order, one per line.

    The network learns from a sample of pages drawn by a hash of their id; every block of every page is
    then classified. NULL and empty pages, and those without an article, have an empty text.
    """
    share = min(1.0, sample_pages / max(pages.count(), 1))
    drawn = pages.where(F.pmod(F.xxhash64("page_id"), F.lit(1_000_003)) < share * 1_000_003)
    sample = drawn.select("page_id", "html").dropna().toPandas().sort_values(["page_id", "html"])
    network = train_network(sample["html"].tolist())

    @F.pandas_udf("string")
    def article(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, texts = [blocks(page or "") for page in batch], [""] * len(batch)
            for part in alike(list(map(len, found))):
                for n, likely in zip(part, network.predict([describe(found[n]) for n in part])):
                    texts[n] = "\n".join(b.text for b, p in zip(found[n], likely) if p >= 0.5)
            yield pd.Series(texts)

    return pages.select("page_id", "url", article("html").alias("text"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every page, and its length in code points."""
    return extract_text(read_source(spark, source_dir, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
