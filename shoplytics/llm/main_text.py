"""Main text of web pages, chosen block by block with a recurrent network.

A page becomes the sequence of its text blocks. Each block is described by the
tags and names around it and by its own words. A bidirectional LSTM reads the
whole sequence from both ends and says of every block whether it belongs to the
article, so a block is judged by its place in the page and not only by itself.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.samples import Adam

PATH_BITS, WORD_BITS, HIDDEN = 256, 32, 16
INPUTS = PATH_BITS + WORD_BITS + 3
#: The words of a longer block weigh as much as those of a block of this many.
FEW_WORDS = 12

#: Elements that stand alone, that never show text, and that stay within a block.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN_TAGS = frozenset("head script style template noscript svg math iframe object canvas audio video title".split())
#: Elements that can stand in a head; any other begins the body.
HEAD_TAGS = frozenset("head base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
#: An opening tag that ends an open one of the same kind, up to the nearest container.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
CONTAINERS = frozenset("ul ol dl table div section article aside nav header footer main form blockquote body".split())

#: Names that page authors give to the article's surroundings and to what isn't part of it; for training pages.
MAIN_NAMES = "article main content post entry story text body article-body post-content entry-content".split()
SIDE_NAMES = ("nav menu navbar breadcrumb header masthead footer sidebar aside widget related notice cookie consent banner alert "
              "ad ads advert advertisement sponsored promo form newsletter subscribe login search comment comments reply "
              "discussion respond share social tags pagination").split()
SIDE_TAGS = "nav header footer aside form".split()
#: Tags and names with a feature of their own; all others share the rest by hash.
KNOWN = {name: n for n, name in enumerate(dict.fromkeys(
    [f"<{t}>" for t in (*SIDE_TAGS, *"article main section div html body p ul ol li h1 h2 h3 table tr td span blockquote pre".split())]
    + [word for name in MAIN_NAMES + SIDE_NAMES for word in (name, *name.split("-"))]))}


@dataclass
class Block:
    """A run of text between block-level tags."""

    path: int
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join("".join(self.parts).split())


@lru_cache(maxsize=1 << 14)
def _names(tag: str, names: str) -> int:
    """The feature bits of a tag and the words in its class, id and role."""
    words = {f"<{tag}>"}
    for name in re.findall(r"[a-z]+(?:-[a-z]+)*", names.lower()):
        words |= {name, *name.split("-")}
    bits = 0
    for word in words:
        bits |= 1 << KNOWN.get(word, len(KNOWN) + crc32(word.encode()) % (PATH_BITS - len(KNOWN)))
    return bits


class _Blocks(HTMLParser):
    """Collects the text blocks of a page; broken and unclosed markup is read as browsers do, roughly."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open: list[tuple[str, int]] = []
        self.hidden = self.links = 0
        self.fresh = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_TAGS:
            self._end_head()
        if tag == "br" or tag not in INLINE:
            if tag == "br":
                self._add(" ")
            else:
                self.fresh = True
        if tag in VOID:
            return
        if tag in SELF_ENDING:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self._close(i)
                    break
                if self.open[i][0] in CONTAINERS:
                    break
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.open.append((tag, (self.open[-1][1] if self.open else 0) | _names(tag, names)))
        self.hidden += tag in HIDDEN_TAGS
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "math"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.fresh = True
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self._close(i)
                break
            if tag in INLINE and self.open[i][0] in CONTAINERS:
                break

    def _end_head(self) -> None:
        """Close a head whose end tag is left out."""
        if self.open and self.open[-1][0] == "head":
            self._close(next(i for i, (tag, _) in enumerate(self.open) if tag == "head"))
            self.fresh = True

    def _close(self, i: int) -> None:
        for tag, _ in self.open[i:]:
            self.hidden -= tag in HIDDEN_TAGS
            self.links -= tag == "a"
        del self.open[i:]

    def handle_data(self, data: str) -> None:
        if self.hidden and data.strip():
            self._end_head()
        if not self.hidden:
            self._add(data)

    def _add(self, data: str) -> None:
        if self.fresh:
            if not data.strip():
                return
            self.blocks.append(Block(self.open[-1][1] if self.open else 0))
            self.fresh = False
        if self.blocks:
            self.blocks[-1].parts.append(data)
            self.blocks[-1].linked += len(data) * (self.links > 0)


def text_blocks(html: str | None) -> list[tuple[int, str, float]]:
    """The blocks of a page in order: bits of the path, text, and the share of it that is links."""
    if not html:
        return []
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    found = ((b, b.text()) for b in parser.blocks)
    return [(b.path, text, min(1.0, b.linked / len(text))) for b, text in found if text]


def inputs(blocks: list[tuple[int, str, float]]) -> np.ndarray:
    """One row of features per block."""
    x = np.zeros((len(blocks), INPUTS), np.float32)
    if blocks:
        bits = np.frombuffer(b"".join(path.to_bytes(PATH_BITS // 8, "little") for path, _, _ in blocks), np.uint8)
        x[:, :PATH_BITS] = np.unpackbits(bits.reshape(len(blocks), -1), axis=1, bitorder="little")
    for row, (_, text, linked) in zip(x, blocks):
        words = text.lower().split()
        counts = np.bincount(np.array([crc32(word.encode()) % WORD_BITS for word in words], np.int64), minlength=WORD_BITS)
        row[PATH_BITS:PATH_BITS + WORD_BITS] = counts * (0.1 * min(1, FEW_WORDS / max(1, len(words))))
        row[-3:] = np.log1p(len(text)) / 8, linked, 1
    return x


@dataclass
class Labeller:
    """Weights of both directions and of the layer that joins them."""

    reads: list[np.ndarray]
    recalls: list[np.ndarray]
    out: np.ndarray
    shift: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.reads, *self.recalls, self.out, self.shift]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _forward(x: np.ndarray, real: np.ndarray, read: np.ndarray, recall: np.ndarray) -> tuple[np.ndarray, list]:
    """Run one direction over ``x`` (steps, pages, inputs); padding leaves the state as it is."""
    state = cell = np.zeros((x.shape[1], HIDDEN), np.float32)
    drive, states, kept = x @ read, [], []
    for t in range(len(x)):
        gates = drive[t] + state @ recall
        i, f, o = (_sigmoid(gates[:, k * HIDDEN:(k + 1) * HIDDEN]) for k in range(3))
        g = np.tanh(gates[:, 3 * HIDDEN:])
        mask = real[t][:, None]
        new = f * cell + i * g
        shown = np.tanh(new)
        kept.append((state, cell, i, f, o, g, shown, mask))
        cell = np.where(mask, new, cell)
        state = np.where(mask, o * shown, state)
        states.append(state)
    return np.stack(states), kept


def _backward(x: np.ndarray, recall: np.ndarray, kept: list, d_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    d_state = d_cell = np.zeros_like(d_states[0])
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    d_recall = np.zeros_like(recall)
    for t in range(len(x) - 1, -1, -1):
        state, cell, i, f, o, g, shown, mask = kept[t]
        d = d_state + d_states[t]
        d_new = np.where(mask, d_cell + d * o * (1 - shown * shown), 0)
        gates = np.hstack((d_new * g * i * (1 - i), d_new * cell * f * (1 - f), np.where(mask, d * shown, 0) * o * (1 - o), d_new * i * (1 - g * g)))
        d_gates[t] = gates
        d_recall += state.T @ gates
        d_state = np.where(mask, 0, d) + gates @ recall.T
        d_cell = np.where(mask, d_new * f, d_cell)
    return np.einsum("tni,tng->ig", x, d_gates, optimize=True), d_recall


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), INPUTS), np.float32)
    for n, page in enumerate(pages):
        x[:len(page), n] = page
    return x, np.arange(steps)[:, None] < np.array([len(p) for p in pages])


def _read(model: Labeller, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
    """How much each block looks like article text, above or below 0."""
    ahead, kept_a = _forward(x, real, model.reads[0], model.recalls[0])
    back, kept_b = _forward(x[::-1], real[::-1], model.reads[1], model.recalls[1])
    both = np.concatenate((ahead, back[::-1]), axis=2)
    return both @ model.out + model.shift, [both, kept_a, kept_b]


def train(pages: list[np.ndarray], labels: list[np.ndarray], epochs: int = 24, batch: int = 32, seed: int = 3) -> Labeller:
    """Learn from feature rows and 0 or 1 for every block, by gradient steps through whole pages."""
    draw = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return (draw.standard_normal(shape) * 0.1).astype(np.float32)

    model = Labeller([start(INPUTS, 4 * HIDDEN) for _ in range(2)], [start(HIDDEN, 4 * HIDDEN) for _ in range(2)],
                     start(2 * HIDDEN), np.zeros(1, np.float32))
    steps = Adam(model.weights(), 0.01)
    order = np.argsort([len(p) for p in pages], kind="stable")
    groups = [order[i:i + batch] for i in range(0, len(order), batch)]
    for epoch in range(epochs):
        steps.rate = 0.015 * (1 - epoch / epochs) + 0.0005
        for g in draw.permutation(len(groups)):
            x, real = _padded([pages[n] for n in groups[g]])
            wanted = np.zeros(real.shape, np.float32)
            for n, page in enumerate(groups[g]):
                wanted[:len(labels[page]), n] = labels[page]
            marks, (both, kept_a, kept_b) = _read(model, x, real)
            d = np.where(real, _sigmoid(marks) - wanted, 0).astype(np.float32) / real.sum()
            d_both = d[:, :, None] * model.out
            read_a, recall_a = _backward(x, model.recalls[0], kept_a, d_both[:, :, :HIDDEN])
            read_b, recall_b = _backward(x[::-1], model.recalls[1], kept_b, d_both[::-1, :, HIDDEN:])
            steps.step([read_a, read_b, recall_a, recall_b, np.einsum("tn,tnh->h", d, both), d.sum(keepdims=True)[0]])
    return model


def main_blocks(model: Labeller, pages: list[np.ndarray]) -> list[np.ndarray]:
    """For every page, which of its blocks belong to the article."""
    found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
    order = sorted((n for n in range(len(pages)) if len(pages[n])), key=lambda n: len(pages[n]))
    while order:
        group = order[:max(1, min(128, 20_000 // len(pages[order[min(127, len(order) - 1)]])))]
        order = order[len(group):]
        marks = _read(model, *_padded([pages[n] for n in group]))[0]
        for i, n in enumerate(group):
            found[n] = marks[:len(pages[n]), i] > 0
    return found


def training_pages(texts: list[str], count: int = 600, seed: int = 9) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Pages put together from ``texts`` in many layouts, with the label of each block.

    Articles stand in elements with any of the usual tags and names, between and
    around menus, notices, adverts, forms, comments and footers.
    """
    draw = np.random.default_rng(seed)

    def pick(options: list[str]) -> str:
        return options[draw.integers(len(options))]

    def words(low: int, high: int) -> str:
        text = pick(texts).split() if texts else ["text"]
        at = draw.integers(len(text))
        return " ".join(text[at:at + int(draw.integers(low, high))]).replace("<", "").replace("&", "") or "text"

    def side(depth: int = 0) -> str:
        tag = pick(SIDE_TAGS) if draw.random() < 0.5 else pick(["div", "div", "section", "ul", "article"])
        name = f' {pick(["class", "id"])}="{pick(SIDE_NAMES)}"' if tag not in SIDE_TAGS or draw.random() < 0.4 else ""
        kind = draw.integers(4)
        if kind == 0:
            inner = "<ul>" + "".join(f'<li><a href="#">{words(1, 3)}</a></li>' for _ in range(draw.integers(2, 8))) + "</ul>"
        elif kind == 1 and depth < 2:
            inner = f"<h3>{words(1, 4)}</h3>" + side(depth + 1)
        else:
            inner = "".join(pick(["<p>{}</p>", "<div>{}</div>", "{}", "<span>{}</span>"]).format(words(1, 30)) for _ in range(draw.integers(1, 4)))
        return f"<{tag}{name}>{inner.replace(MARK, '')}</{tag}>"

    pages, labels = [], []
    for _ in range(count):
        body = [f"<h1>{MARK}{words(1, 12)}</h1>"] * int(draw.random() < 0.8)
        for _ in range(draw.integers(1, 12) if draw.random() < 0.8 else draw.integers(12, 60)):
            tag = pick(["p", "p", "p", "p", "h2", "blockquote", "pre", "li", "td"])
            body.append(f"<{tag}>{MARK}{words(1, 60)}</{tag}>")
            if draw.random() < 0.1:
                body.append(side())
        tag = pick(["article", "main", "div", "section"])
        name = f' class="{pick(MAIN_NAMES)}"' if tag in ("div", "section") or draw.random() < 0.2 else ""
        main = f"<{tag}{name}>{''.join(body)}</{tag}>"
        if draw.random() < 0.3:
            main = f"<div class='{pick(['page', 'wrapper', 'container', 'row'])}'>{main}</div>"
        before, after = ("".join(side() for _ in range(draw.integers(0, 4))) for _ in range(2))
        blocks = text_blocks(f"<html><body>{before}{main}{after}</body></html>")
        labels.append(np.array([text.startswith(MARK) for _, text, _ in blocks], np.float32))
        pages.append(inputs([(path, text.removeprefix(MARK), linked) for path, text, linked in blocks]))
    return pages, labels


#: Marks the article's blocks while a training page is put together.
MARK = "\ue000"


def learn_blocks(pages: DataFrame, sample: int = 200) -> Labeller:
    """Train on layouts filled with the words of at most ``sample`` different pages, drawn by a hash of their html.

    The driver gets the first 16,384 characters of each.
    """
    html = F.col("html").cast("string")
    placed = pages.select(F.xxhash64(html).alias("place"), F.substring(html, 1, 1 << 14).alias("html")).where("html is not null")
    last = placed.select("place").distinct().orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    rows = placed.where(F.col("place") <= F.lit(last)).groupBy("place").agg(F.any_value("html").alias("html")).orderBy("place").collect()
    texts = [" ".join(text for _, text, _ in text_blocks(r["html"]))[:2000] for r in rows]
    return train(*training_pages([t for t in texts if t]))


def extract_main_text(pages: DataFrame, model: Labeller) -> DataFrame:
    """The article of every whole page: ``page_id``, ``url``, ``text`` and ``n_chars`` (its code points).

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space in a block becomes one blank,
    and the blocks of the article are joined by one. Pages without an article,
    and null or empty ones, get an empty text. Repeated rows are answered each.
    An empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), 256):
                part = batch.slice(row, 256)
                blocks = [text_blocks(html.as_py()) for html in part.column(2)]
                chosen = main_blocks(model, [inputs(b) for b in blocks])
                texts = [" ".join(b[1] for b, main in zip(page, keep) if main) for page, keep in zip(blocks, chosen)]
                yield pa.record_batch([part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                      ["page_id", "url", "text", "n_chars"])

    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return (pages.select("page_id", "url", F.col("html").cast("string").alias("html"))
            .mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long"))
