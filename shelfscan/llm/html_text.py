"""Main text of web pages: a recurrent network labels each block of a page in the light of all others."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscan.llm.common import sliced
from shelfscan.llm.html_blocks import Block, html_blocks
from shelfscan.llm.page_layouts import labelled_pages

PATH_BUCKETS = 256
WORD_BUCKETS = 32
NEAREST = 6


@lru_cache(maxsize=50_000)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Hashed names of the elements around a block; the nearest ones also by their distance."""
    out = np.zeros(PATH_BUCKETS, "f4")
    for word in path:
        out[crc32(word.encode()) % PATH_BUCKETS] = 1
    for k, word in enumerate(reversed(path[-NEAREST:])):
        out[crc32(f"{k} {word}".encode()) % PATH_BUCKETS] += 0.5
    return out


def block_vectors(blocks: list[Block]) -> np.ndarray:
    """A row per block: its tag path, then its hashed words."""
    out = np.zeros((len(blocks), PATH_BUCKETS + WORD_BUCKETS), "f4")
    for k, block in enumerate(blocks):
        out[k, :PATH_BUCKETS] = path_vector(block.path)
        words = block.text.lower().encode("utf-8", "replace").split()
        hashed = np.fromiter(map(crc32, words), "i8", len(words)) % WORD_BUCKETS
        out[k, PATH_BUCKETS:] = np.log1p(np.bincount(hashed, minlength=WORD_BUCKETS)) / 4
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(steps x pages x features, steps x pages mask) of pages of different lengths."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), "f4")
    mask = np.zeros((steps, len(pages), 1), "f4")
    for k, page in enumerate(pages):
        x[:len(page), k], mask[:len(page), k] = page, 1
    return x, mask


@dataclass
class BlockLabeller:
    """A bidirectional LSTM: two cells read a page's blocks forwards and backwards.

    ``cells``: for each direction the weights of input, state and bias for the
    four gates; ``out``: the weights that turn both states into one margin.
    """

    cells: list[list[np.ndarray]]
    out: np.ndarray

    @classmethod
    def new(cls, size: int, state: int = 24, seed: int = 3) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        cells = [[rng.normal(0, 0.1, (size, 4 * state)).astype("f4"), rng.normal(0, 0.1, (state, 4 * state)).astype("f4"),
                  np.repeat([0, 1, 0, 0], state).astype("f4")] for _ in range(2)]
        return cls(cells, rng.normal(0, 0.1, 2 * state + 1).astype("f4"))

    def _read(self, x: np.ndarray, mask: np.ndarray, cell: list[np.ndarray]) -> tuple[np.ndarray, list[tuple]]:
        wx, wh, b = cell
        inputs = x @ wx + b
        h = c = np.zeros((x.shape[1], wh.shape[0]), "f4")
        states, kept = np.empty((*x.shape[:2], wh.shape[0]), "f4"), []
        for t, (row, on) in enumerate(zip(inputs, mask)):
            row = row + h @ wh
            i, f, o = np.split(_sigmoid(row[:, :-h.shape[1]]), 3, axis=1)
            g = np.tanh(row[:, -h.shape[1]:])
            new_c = f * c + i * g
            tan = np.tanh(new_c)
            kept.append((h, c, i, f, o, g, tan))
            h, c = on * o * tan + (1 - on) * h, on * new_c + (1 - on) * c
            states[t] = h
        return states, kept

    def margins(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """steps x pages: above 0 for main text."""
        ahead = self._read(x, mask, self.cells[0])[0]
        back = self._read(x[::-1], mask[::-1], self.cells[1])[0][::-1]
        return np.concatenate([ahead, back], 2) @ self.out[:-1] + self.out[-1]

    def slopes(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean logistic loss, in the order of ``parameters``."""
        runs = [self._read(x, mask, self.cells[0]), self._read(x[::-1], mask[::-1], self.cells[1])]
        both = np.concatenate([runs[0][0], runs[1][0][::-1]], 2)
        error = (_sigmoid(both @ self.out[:-1] + self.out[-1]) - y) * mask[..., 0] / mask.sum()
        out = np.r_[np.tensordot(error, both, ((0, 1), (0, 1))), error.sum()]
        found, size = [], self.cells[0][1].shape[0]
        for k, (cell, (_, kept)) in enumerate(zip(self.cells, runs)):
            own, inputs, on = error[..., None] * self.out[k * size:(k + 1) * size], x, mask
            if k:
                own, inputs, on = own[::-1], x[::-1], mask[::-1]
            dh = dc = np.zeros_like(kept[0][0])
            gates = np.empty((*x.shape[:2], 4 * size), "f4")
            wh = np.zeros_like(cell[1])
            for t in range(len(kept) - 1, -1, -1):
                h, c, i, f, o, g, tan = kept[t]
                dh = dh + own[t]
                live = on[t] * dh
                cell_slope = on[t] * dc + live * o * (1 - tan * tan)
                gates[t] = np.concatenate([cell_slope * g * i * (1 - i), cell_slope * c * f * (1 - f),
                                           live * tan * o * (1 - o), cell_slope * i * (1 - g * g)], 1)
                wh += h.T @ gates[t]
                dh = (1 - on[t]) * dh + gates[t] @ cell[1].T
                dc = (1 - on[t]) * dc + cell_slope * f
            found += [np.tensordot(inputs, gates, ((0, 1), (0, 1))), wh, gates.sum((0, 1))]
        return [*found, out]

    def parameters(self) -> list[np.ndarray]:
        return [*self.cells[0], *self.cells[1], self.out]


def fit_labeller(pages: list[tuple[list[Block], list[bool]]], epochs: int = 8, batch: int = 32, rate: float = 0.01) -> BlockLabeller:
    """Train on pages whose blocks are marked as main text or not."""
    data = [(block_vectors(blocks), np.array(marks, "f4")[:, None]) for blocks, marks in pages if blocks]
    model = BlockLabeller.new(PATH_BUCKETS + WORD_BUCKETS)
    rng = np.random.default_rng(1)
    first = [np.zeros_like(p) for p in model.parameters()]
    second = [np.zeros_like(p) for p in model.parameters()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(data))
        for at in range(0, len(data), batch):
            step += 1
            part = [data[k] for k in order[at:at + batch]]
            x, mask = padded([v for v, _ in part])
            y = padded([m for _, m in part])[0][..., 0]
            for p, m, v, slope in zip(model.parameters(), first, second, model.slopes(x, mask, y)):
                slope = np.clip(slope, -1, 1)
                m += 0.1 * (slope - m)
                v += 0.01 * (slope * slope - v)
                p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


@lru_cache(maxsize=1)
def default_labeller() -> BlockLabeller:
    """A labeller trained on made-up pages of many layouts."""
    return fit_labeller(labelled_pages(1000))


def main_texts(htmls: list[str], model: BlockLabeller) -> list[str]:
    """Each page's main blocks, joined by an empty line."""
    pages = [html_blocks(h) for h in htmls]
    texts = [""] * len(pages)
    order = sorted((k for k in range(len(pages)) if pages[k]), key=lambda k: len(pages[k]))
    start = 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and (stop - start + 1) * len(pages[order[stop]]) <= 50_000:
            stop += 1
        part = order[start:stop]
        margins = model.margins(*padded([block_vectors(pages[k]) for k in part]))
        for n, k in enumerate(part):
            texts[k] = "\n\n".join(b.text for b, m in zip(pages[k], margins[:, n]) if m > 0)
        start = stop
    return texts


def _text_batches(batches: Iterator[pa.RecordBatch], model: BlockLabeller) -> Iterator[pa.RecordBatch]:
    for batch in sliced(batches, 1000):
        texts = main_texts([h or "" for h in batch.column("html").to_pylist()], model)
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                              ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame, model: BlockLabeller | None = None) -> DataFrame:
    """(page_id, url, text): the main text of every page's whole ``html``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms,
    scripts, styles and reader comments. A null or empty page has an empty text.
    """
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.select("page_id", "url", "html").mapInArrow(
        partial(_text_batches, model=model or default_labeller()),
        f"page_id {kinds['page_id']}, url {kinds['url']}, text string")
