"""Extract a web page's main text with a linear-chain conditional random field.

A page is read as the row of its leaf blocks: stretches of text between block-level
tags.  Each block has features from the tags above it and from its text, and the
field labels the whole row at once as main text or not, since neighbours tend to
agree.

Labelled pages are made from real ones.  Pages that mark their article give texts
of both kinds; these are laid out anew in many layouts, with the names that sites
use for menus, notices, comments and the like, so that the field learns names and
text features rather than one site's layout.

A null or empty page has an empty text, as has one without blocks of main text.
Broken markup is read as far as it goes.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|[!?/][^>]*+>|[a-zA-Z/][^>]*+(?:>|\Z))",
    re.S,
)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_RAW = frozenset("script style noscript template textarea title iframe svg select".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Tags that end an open one of their own kind when they start.
_SIBLINGS = frozenset("p li dt dd tr td th option".split())
FEATURES = 1 << 12


@dataclass
class Block:
    """A stretch of text with the tags above it and the share of it that is linked."""

    path: tuple[str, ...]
    text: str
    linked: float


def blocks(page: str) -> list[Block]:
    """The leaf blocks of a page, in order."""
    out: list[Block] = []
    stack: list[tuple[str, str]] = []
    parts: list[str] = []
    linked, at = 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(tuple(label for _, label in stack if label), text, min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        if any(name == "a" for name, _ in stack):
            linked += len(text)

    while found := _MARKUP.search(page, at):
        if found.start() > at:
            add(page[at : found.start()])
        at = found.end()
        if not found[2]:
            continue
        name, closes = found[2].lower(), bool(found[1])
        if name in _RAW and not closes:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name == "br":
            parts.append("\n")
        if name not in _INLINE:
            close_block()
        if name in _VOID:
            continue
        if closes or name in _SIBLINGS:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == name:
                    del stack[k:]
                    break
                if not closes and stack[k][0] in ("ul", "ol", "dl", "table", "select", "div", "article", "section"):
                    break
        if not closes:
            names = " ".join("".join(groups) for groups in _NAMES.findall(found[3])) if "=" in found[3] else ""
            stack.append((name, "" if name in _INLINE else f"{name} {names}".strip().lower()))
    add(page[at:])
    close_block()
    return out


def _bucket(feature: str) -> int:
    return zlib.crc32(feature.encode()) % FEATURES


class Features:
    """Hashed features of blocks; those of a path are worked out once."""

    def __init__(self) -> None:
        self.paths: dict[tuple[str, ...], list[int]] = {}

    def of(self, page: list[Block]) -> list[list[int]]:
        return [self._path(b.path) + self._text(b) for b in page]

    def _path(self, path: tuple[str, ...]) -> list[int]:
        if path not in self.paths:
            if len(self.paths) > 50_000:
                self.paths.clear()
            names = set()
            for label in path:
                tag, *rest = label.split()
                names.add(f"tag {tag}")
                names.update(f"name {part}" for word in rest for part in re.split(r"[-_\d]+", word) if part)
            if path:
                names.add(f"own {path[-1].split()[0]}")
            self.paths[path] = [_bucket(name) for name in sorted(names)]
        return self.paths[path]

    @staticmethod
    def _text(block: Block) -> list[int]:
        n = len(block.text)
        ends = block.text[-1] in ".!?\"'"
        return [_bucket(f"length {min(n.bit_length(), 10)}"), _bucket(f"linked {round(block.linked * 3)}"), _bucket(f"ends {ends}")]


@dataclass
class Field:
    """Weights of features for each label, and of one label following another."""

    weights: np.ndarray
    follows: np.ndarray

    def main_blocks(self, features: list[list[int]]) -> list[bool]:
        """The most probable labels of a page's blocks, by Viterbi's algorithm."""
        if not features:
            return []
        (a, b), (c, d) = self.follows.tolist()
        flat = np.concatenate(features)
        starts = np.cumsum([0, *map(len, features[:-1])])
        scores = np.add.reduceat(self.weights[flat], starts, axis=0).tolist()
        no, yes = scores[0]
        came = []
        for other, main in scores[1:]:
            came.append((no + a < yes + c, no + b < yes + d))
            no, yes = max(no + a, yes + c) + other, max(no + b, yes + d) + main
        labels = [yes > no]
        for from_no, from_yes in reversed(came):
            labels.append(from_yes if labels[-1] else from_no)
        return labels[::-1]


def fit_field(pages: list[tuple[list[list[int]], list[bool]]], steps: int = 80, rate: float = 0.3) -> Field:
    """Maximize the labels' probability by gradient steps over all pages at once."""
    pages = sorted((p for p in pages if p[0]), key=lambda p: -len(p[0]))
    weights, follows = np.zeros((FEATURES + 1, 2)), np.zeros((2, 2))
    if not pages:
        return Field(weights, follows)
    most, width = len(pages[0][0]), max(len(f) for page, _ in pages for f in page)
    rows = np.full((most, len(pages), width), FEATURES)
    truth, used = np.zeros((most, len(pages)), int), np.zeros((most, len(pages)), bool)
    for p, (page, labels) in enumerate(pages):
        for t, feature in enumerate(page):
            rows[t, p, : len(feature)] = feature
        truth[: len(page), p], used[: len(page), p] = labels, True
    squares, squares_follow = np.full(weights.shape, 1e-6), np.full((2, 2), 1e-6)
    pairs = used[1:]
    seen = np.array([[((truth[:-1] == i) & (truth[1:] == j) & pairs).sum() for j in (0, 1)] for i in (0, 1)])
    for _ in range(steps):
        scores = weights[rows].sum(2)
        forward, backward = [scores[0]], [np.zeros((len(pages), 2))]
        for t in range(1, most):
            step = np.logaddexp.reduce(forward[-1][:, :, None] + follows, axis=1) + scores[t]
            forward.append(np.where(used[t][:, None], step, forward[-1]))
        for t in range(most - 1, 0, -1):
            step = np.logaddexp.reduce(follows + (scores[t] + backward[-1])[:, None], axis=2)
            backward.append(np.where(used[t][:, None], step, backward[-1]))
        forward, backward = np.array(forward), np.array(backward[::-1])
        total = np.logaddexp.reduce(forward[-1], axis=1)[:, None]
        p = np.exp(forward + backward - total) * used[..., None]
        joint = np.exp(forward[:-1, :, :, None] + follows + (scores[1:] + backward[1:])[:, :, None] - total[..., None])
        gap = (np.eye(2)[truth] - p) * used[..., None]
        gradient = np.stack([np.bincount(rows.ravel(), np.repeat(gap[..., k].ravel(), width), FEATURES + 1) for k in (0, 1)], 1)
        gradient -= 0.05 * weights
        gradient[FEATURES] = 0
        change = seen - (joint * pairs[..., None, None]).sum((0, 1)) - 0.05 * follows
        squares += gradient**2
        squares_follow += change**2
        weights += rate * gradient / np.sqrt(squares)
        follows += rate * change / np.sqrt(squares_follow)
    return Field(weights, follows)


#: Wrappers that sites put around main text and around everything else.
_MAIN = ("article", "main", 'div class="content"', 'div class="post-body"', 'div class="entry-content"', 'div id="article"',
         'section class="story text"', 'div class="main-text"', 'div role="main"')
_OTHER = ("nav", "header", "footer", "aside", "form", 'div class="menu"', 'div class="nav"', 'div class="header"',
          'div class="footer"', 'div class="sidebar"', 'div class="ad"', 'div class="ads"', 'div class="advert banner"',
          'div class="cookie-notice"', 'div class="notice consent"', 'div class="comments"', 'section id="comments"',
          'div class="comment"', 'div class="related share"', 'div class="newsletter subscribe"', 'div class="breadcrumb"',
          'div class="promo sponsored"', 'ul class="menu"', 'div role="navigation"', 'div class="popup modal"')
_MARK = "\x01"


def _layout(main: list[str], other: list[str], random: np.random.Generator) -> str:
    """A page in a layout of its own; blocks of main text begin with a mark."""

    def wrapped(wrapper: str, inner: str) -> str:
        return f"<{wrapper}>{inner}</{wrapper.split()[0]}>"

    def aside() -> str:
        texts = [html.escape(t) for t in random.choice(other, min(len(other), random.integers(1, 6)))]
        if random.random() < 0.4:
            texts = [html.escape(t) for t in random.choice(main, 1)]  # comments and adverts can read like main text
        tag = random.choice(["p", "li", "div", "span"])
        linked = random.random() < 0.5
        return wrapped(random.choice(_OTHER), "".join(wrapped(tag, f'<a href="/">{t}</a>' if linked else t) for t in texts))

    tags = ["h1", *random.choice(["p", "p", "p", "p", "h2", "li", "blockquote", "div", "pre", "td"], len(main))]
    body = [wrapped(tag, _MARK + html.escape(text)) for tag, text in zip(tags, main, strict=False)]
    body = [wrapped("ul", item) if item.startswith("<li") else item for item in body]
    if random.random() < 0.4:
        body.insert(int(random.integers(0, len(body) + 1)), aside())
    if random.random() < 0.3:
        body.append(aside())
    middle = wrapped(random.choice(_MAIN), "".join(body))
    if random.random() < 0.5:
        middle = wrapped(random.choice(["div", 'div class="page"', 'div class="wrapper"', 'div id="container"']), middle)
    around = [aside() for _ in range(random.integers(2, 6))]
    cut = int(random.integers(0, len(around) + 1))
    return "<html><body>" + "".join([*around[:cut], middle, *around[cut:]]) + "</body></html>"


def _inside_and_outside(page: str) -> tuple[list[str], list[str]]:
    """The texts of a page's blocks inside its article, and those of the others."""
    texts: tuple[list[str], list[str]] = ([], [])
    for b in blocks(page):
        texts[not any(label.split()[0] in ("article", "main") for label in b.path)].append(b.text)
    return texts


def learn_field(pages: DataFrame, markup: str = "html", sample: int = 300, layouts: int = 5) -> Field:
    """Train on ``layouts`` new layouts of each of ``sample`` pages that mark their article.

    A hash draws the sample from all pages; a classifier's training set is the
    only thing here that does not grow with the input.  Only pages with text both
    inside and outside their article can serve; if there is none although pages
    have markup, a ``ValueError`` says so.
    """
    marked = pages.where(F.col(markup).rlike("(?i)<article|<main")).select(markup)

    def drawn(rows: DataFrame) -> list[tuple[list[str], list[str]]]:
        # Tasks send hashes only, so no more than the sampled pages reach the driver.
        lot = rows.select(F.xxhash64(F.lit(3), markup).alias("lot"), markup)
        lots = lot.select("lot").distinct().orderBy("lot").limit(sample).collect()
        if not lots:
            return []
        pages = lot.where(F.col("lot") <= lots[-1][0]).groupBy("lot").agg(F.min(markup).alias("page")).orderBy("lot").collect()
        return [texts for _, page in pages if all(texts := _inside_and_outside(page))]

    # Reading every marked page is only worth it when the sample has none that serves.
    usable = drawn(marked) or drawn(marked.where(F.udf(lambda page: all(_inside_and_outside(page)), "boolean")(markup)))
    if not usable and not pages.where(F.col(markup).contains("<")).isEmpty():
        raise ValueError("no page has text both inside and outside an <article> or <main> tag; learn the field from other pages")
    random, features, labelled = np.random.default_rng(5), Features(), []
    for main, other in usable:
        for _ in range(layouts):
            page_blocks = blocks(_layout(main[:40], other, random))
            labels = [b.text.startswith(_MARK) for b in page_blocks]
            for b in page_blocks:
                b.text = b.text.removeprefix(_MARK) or "-"
            labelled.append((features.of(page_blocks), labels))
    return fit_field(labelled)


def main_text(markup: Column, field: Field) -> Column:
    """The blocks of main text of each page, joined by spaces."""
    features = Features()

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        out = []
        for page in column:
            found = blocks(page.as_py() or "")
            kept = field.main_blocks(features.of(found))
            out.append(" ".join(b.text for b, main in zip(found, kept, strict=True) if main))
        return pa.array(out, pa.string())

    return extract(markup)
