"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is cut into blocks.  A bidirectional LSTM, written in numpy, reads the
whole sequence of a page, with one vector per block from its tag path, its
hashed words, its length and its share of links, and labels every block as
article or not.  So a block is judged by its place in the page as well.

The network learns from pages composed for this purpose: articles, menus,
sidebars, notices, adverts, forms and reader comments in varied markup.  It is
the same after every fit, and nothing about a site or language is built in.

Defined results: a missing or empty page, or one without an article, has the
empty text; a page cut off in a tag ends there; repeated pages are each
extracted; other columns are kept.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.hashing import LETTERS, hashed_words
from touchline.llm.page_blocks import Block, page_blocks
from touchline.llm.training import sigmoid

BUCKETS, WIDTH, HIDDEN = 512, 16, 12
#: Blocks of several pages that the network reads at once.
MOST_CELLS = 60_000

#: Parts of made pages that are not article text: elements, class names, and some words they use.
OTHER_PARTS = (
    (("nav", "ul", "div"), ("nav", "menu", "navbar", "navigation", "breadcrumb", "breadcrumbs", "links", "tabs"), "home about contact news more"),
    (("header", "div"), ("header", "masthead", "banner", "top", "branding", "logo"), "welcome search login"),
    (("footer", "div"), ("footer", "bottom", "copyright", "colophon", "legal"), "© copyright rights reserved privacy terms"),
    (("aside", "div", "section"), ("sidebar", "aside", "related", "widget", "recommended", "trending", "share", "social"), "related popular read also share"),
    (("div", "section"), ("cookie", "notice", "consent", "alert", "gdpr", "popup", "modal", "message"), "cookies accept we use agree"),
    (("div", "aside", "ins"), ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "sponsor"), "sponsored offer buy now"),
    (("form", "div"), ("form", "newsletter", "subscribe", "signup", "search", "login"), "subscribe email submit name"),
    (("section", "div", "ol"), ("comments", "comment", "replies", "respond", "discussion", "disqus", "reviews"), "says reply posted comment"),
)
ARTICLE_NAMES = ("article", "content", "post", "entry", "main", "story", "body", "text", "page", "article-body", "post-content", "")

_letters = random.Random(1)
MADE_WORDS = ["".join(_letters.choices("aeiourstnlmdéß", k=_letters.randint(2, 9))) for _ in range(5000)]


def _sentence(r: random.Random, words: int) -> str:
    # Now and then one word over and over, so that no single word decides.
    chosen = r.choices(MADE_WORDS, k=words) if r.random() < 0.8 else [r.choice(MADE_WORDS)] * words
    return " ".join(chosen).capitalize() + r.choice((".", ".", ".", "", "?", " |"))


def _made_part(r: random.Random, kind: tuple) -> str:
    elements, names, said = kind
    element = r.choice(elements)
    plain = element in ("nav", "header", "footer", "aside", "form")
    mark = "" if plain and r.random() < 0.6 else f' {r.choice(("class", "id"))}="{r.choice(names)}"'
    items = []
    for _ in range(r.choice((1, 1, 2, 3, 6))):
        text = _sentence(r, r.choice((1, 2, 5, 12, 30)))
        text = f"{r.choice(said.split())} {text}" if r.random() < 0.4 else text
        items.append(r.choice(("<p>{}</p>", "<li><a href='#'>{}</a></li>", "<div>{}</div>", "{}", "<a href='#'>{}</a>", "<h3>{}</h3>", "<label>{}</label>")).format(text))
    if r.random() < 0.3:
        items = ["<ul>", *items, "</ul>"]
    return f"<{element}{mark}>{''.join(items)}</{element}>"


def made_page(number: int) -> tuple[str, list[str]]:
    """A composed page and the texts of its article blocks, which end in a mark of their own."""
    r = random.Random(number)
    blocks = [f"<h1>{_sentence(r, r.randint(1, 10))}\x02</h1>"] if r.random() < 0.9 else []
    for _ in range(r.choice((0, 1, 2, 4, 8, 20))):
        text = _sentence(r, r.choice((1, 1, 4, 15, 40, 90))) + "\x02"
        blocks.append(r.choice(("<p>{}</p>",) * 6 + ("<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<p><a href='#'>{}</a></p>")).format(text))
    inside = [_made_part(r, r.choice(OTHER_PARTS[3:])) for _ in range(r.choice((0, 0, 0, 1, 2)))]
    for part in inside:
        blocks.insert(r.randint(0, len(blocks)), part)
    element, name = r.choice((("article", ""), ("article", ""), ("main", ""), ("div", "x"), ("section", "x")))
    mark = f' class="{r.choice(ARTICLE_NAMES)}"' if name or r.random() < 0.3 else ""
    before = [_made_part(r, r.choice(OTHER_PARTS)) for _ in range(r.randint(0, 4))]
    after = [_made_part(r, r.choice(OTHER_PARTS)) for _ in range(r.randint(0, 4))]
    return "<html><body>" + "".join([*before, f"<{element}{mark}>", *blocks, f"</{element}>", *after]) + "</body></html>"


class BlockFeatures:
    """Sparse inputs of a run of blocks: tag-path buckets, word buckets and four numbers."""

    def __init__(self, blocks: list[Block]):
        paths: dict[tuple[str, ...], int] = {}
        self.path = np.array([paths.setdefault(b.path, len(paths)) for b in blocks], np.int64)
        self.path_parts = [np.array([zlib.crc32(p.encode()) % BUCKETS for p in set(path)] or [0]) for path in paths]
        buckets, counts = [np.zeros(0, np.int64)], []
        for words in hashed_words(pa.array([b.text for b in blocks], pa.string()), LETTERS):
            buckets.append((words.hashes % np.uint64(BUCKETS)).astype(np.int64) + BUCKETS)
            counts.append(np.diff(words.first))
        self.words, self.counts = np.concatenate(buckets), np.concatenate(counts)
        length = np.array([len(b.text) for b in blocks], float)
        ends = np.array([b.text[-1] in ".!?…。" for b in blocks], float)
        self.numbers = np.stack([np.log1p(length) / 5, np.minimum(self.counts, 50) / 50, [b.linked for b in blocks], ends], axis=1)

    def vectors(self, table: np.ndarray) -> np.ndarray:
        paths = np.stack([table[parts].sum(axis=0) for parts in self.path_parts])
        words = np.zeros((len(self.path), WIDTH))
        some = self.counts > 0
        starts = np.concatenate([[0], np.cumsum(self.counts)[:-1]])[some]
        if some.any():
            words[some] = np.add.reduceat(table[self.words], starts, axis=0) / self.counts[some][:, None]
        return np.concatenate([paths[self.path], words, self.numbers], axis=1)

    def add_slopes(self, slopes: np.ndarray, table: np.ndarray) -> None:
        """Add the slopes of the vectors to those of the bucket table."""
        by_path = np.zeros((len(self.path_parts), WIDTH))
        np.add.at(by_path, self.path, slopes[:, :WIDTH])
        for parts, slope in zip(self.path_parts, by_path, strict=True):
            table[parts] += slope
        shares = slopes[:, WIDTH : 2 * WIDTH] / np.maximum(self.counts, 1)[:, None]
        np.add.at(table, self.words, np.repeat(shares, self.counts, axis=0))


def _padded(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the blocks in a (time, page) grid, read forwards and backwards; -1 beyond a page's end."""
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    time = np.arange(lengths.max())[:, None]
    inside = time < lengths
    return np.where(inside, starts + time, -1), np.where(inside, starts + lengths - 1 - time, -1)


class Direction:
    """One LSTM that reads the blocks of several pages side by side."""

    def __init__(self, weights: np.ndarray, recurrent: np.ndarray):
        self.weights, self.recurrent = weights, recurrent

    def forward(self, x: np.ndarray, keep: bool = False) -> np.ndarray:
        """Hidden states for inputs of shape (time, page, width + 1), whose last input is 1."""
        steps, pages = x.shape[:2]
        drive = x @ self.weights
        h, c, out, self.kept = np.zeros((pages, HIDDEN)), np.zeros((pages, HIDDEN)), np.empty((steps, pages, HIDDEN)), []
        for t in range(steps):
            z = drive[t] + h @ self.recurrent
            gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before = c
            c = f * c + i * new
            squashed = np.tanh(c)
            if keep:
                self.kept.append((h, before, i, f, o, new, squashed))
            h = out[t] = o * squashed
        return out

    def backward(self, x: np.ndarray, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slopes of the inputs, the input weights and the recurrent weights."""
        dz = np.empty((*x.shape[:2], 4 * HIDDEN))
        dh, dc, recurrent = np.zeros(slopes.shape[1:]), np.zeros(slopes.shape[1:]), np.zeros_like(self.recurrent)
        for t in range(len(x) - 1, -1, -1):
            h, before, i, f, o, new, squashed = self.kept[t]
            dh = dh + slopes[t]
            dc = dc + dh * o * (1 - squashed**2)
            dz[t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            recurrent += h.T @ dz[t]
            dh, dc = dz[t] @ self.recurrent.T, dc * f
        flat = dz.reshape(-1, 4 * HIDDEN)
        return dz @ self.weights.T, x.reshape(len(flat), -1).T @ flat, recurrent


class BlockLabeller:
    """Chance that each block of a page belongs to its article."""

    def __init__(self, seed: int = 5):
        r = np.random.default_rng(seed)
        inputs = 2 * WIDTH + 5
        self.parameters = {
            "table": r.normal(0, 0.3, (2 * BUCKETS, WIDTH)),
            **{f"{way}{part}": r.normal(0, 0.2, (size, 4 * HIDDEN)) for way in ("ahead", "back") for part, size in (("_in", inputs), ("_loop", HIDDEN))},
            "out": np.zeros(2 * HIDDEN + inputs),
        }

    def _run(self, features: BlockFeatures, lengths: np.ndarray, keep: bool = False):
        p = self.parameters
        x = np.concatenate([features.vectors(p["table"]), np.ones((len(features.path), 1))], axis=1)
        padded = np.concatenate([x, np.zeros((1, x.shape[1]))])
        places = _padded(lengths)
        ways = [Direction(p[f"{way}_in"], p[f"{way}_loop"]) for way in ("ahead", "back")]
        states = []
        for way, at in zip(ways, places, strict=True):
            state = np.zeros((len(x) + 1, HIDDEN))
            state[at] = way.forward(padded[at], keep)
            states.append(state[:-1])
        joined = np.concatenate([*states, x], axis=1)
        return sigmoid(joined @ p["out"]), joined, padded, places, ways

    def label(self, features: BlockFeatures, lengths: np.ndarray) -> np.ndarray:
        return self._run(features, lengths)[0]

    def slopes(self, features: BlockFeatures, lengths: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        p, found = self.parameters, {name: np.zeros_like(value) for name, value in self.parameters.items()}
        chance, joined, padded, places, ways = self._run(features, lengths, keep=True)
        error = (chance - wanted) / len(lengths)
        found["out"] = joined.T @ error
        back = error[:, None] * p["out"]
        dx = back[:, 2 * HIDDEN :].copy()
        for k, (name, way, at) in enumerate(zip(("ahead", "back"), ways, places, strict=True)):
            state = np.concatenate([back[:, k * HIDDEN : (k + 1) * HIDDEN], np.zeros((1, HIDDEN))])
            inputs, found[f"{name}_in"], found[f"{name}_loop"] = way.backward(padded[at], state[at])
            inside = at >= 0
            dx[at[inside]] += inputs[inside]
        features.add_slopes(dx, found["table"])
        return found

    def fit(self, pages: int = 1200, passes: int = 7, batch: int = 30, rate: float = 0.01) -> BlockLabeller:
        """Learn from made pages with Adam steps."""
        batches = []
        for first in range(0, pages, batch):
            cut = [b for n in range(first, first + batch) if (b := page_blocks(made_page(n)))]
            wanted = np.array([b.text.endswith("\x02") for page in cut for b in page], float)
            clean = [b._replace(text=b.text.rstrip("\x02") or ".") for page in cut for b in page]
            batches.append((BlockFeatures(clean), np.array([len(page) for page in cut]), wanted))
        mean, square, step = ({k: np.zeros_like(v) for k, v in self.parameters.items()} for _ in range(2)), None, 0
        mean, square = mean
        for turn in range(passes):
            for features, lengths, wanted in batches:
                step += 1
                for name, slope in self.slopes(features, lengths, wanted).items():
                    mean[name] = 0.9 * mean[name] + 0.1 * slope
                    square[name] = 0.999 * square[name] + 0.001 * slope**2
                    change = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.parameters[name] -= rate * (1 - turn / passes) * change
        return self


def extract_texts(pages: list[str | None], labeller: BlockLabeller) -> list[str]:
    """Main texts; pages of like length are read side by side, and long ones in small company."""
    cut = [page_blocks(page or "") for page in pages]
    texts = [""] * len(pages)
    order = sorted((i for i in range(len(pages)) if cut[i]), key=lambda i: len(cut[i]))
    while order:
        count = max(1, min(len(order), 256, MOST_CELLS // len(cut[order[-1]])))
        group, order = order[-count:], order[:-count]
        blocks = [b for i in group for b in cut[i]]
        chances = iter(labeller.label(BlockFeatures(blocks), np.array([len(cut[i]) for i in group])))
        for i in group:
            texts[i] = "\n".join([b.text for b in cut[i] if next(chances) >= 0.5])
    return texts


def main_text(page: Column, labeller: BlockLabeller | None = None) -> Column:
    """The main text of an HTML column."""
    labeller = labeller or BlockLabeller().fit()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            texts = []
            for at in range(0, len(pages), 512):
                texts += extract_texts(pages.iloc[at : at + 512].tolist(), labeller)
            yield pd.Series(texts, dtype=object)

    return extract(page)
