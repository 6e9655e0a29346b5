"""Main text of web pages, chosen block by block by a bidirectional LSTM."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.sources.tables import read_table

#: Markup, or the whole of an element whose content is no text.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[!?][^>]*+>|</?[a-z][^>]*+>""",
    re.S | re.I)
#: What hides the rest of a page if it is never closed.
HIDING = re.compile(r"<(?:!--|(?:script|style|noscript|template|svg|iframe)\b)", re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Element, class, id and role names that tell page furniture and main text apart, for labelling training pages.
FURNITURE = frozenset("""ad ads advert advertisement aside banner breadcrumb breadcrumbs button comment comments consent cookie footer form head
    header menu modal nav navigation newsletter notice pagination popup promo related respond search share sidebar signup social sponsor subscribe tags title widget""".split())
MAIN = frozenset("article content entry main post story".split())

PATH, WORDS, EXTRA, HIDDEN = 128, 32, 4, 16
#: Blocks of a training page that are learned from in one go; a longer page is learned in several parts.
STRETCH = 300


@dataclass
class Leaf:
    """A block of text, the names on its path from the root, and the share of it inside links."""

    text: str
    path: tuple[str, ...]
    linked: float


def leaves(html: str) -> list[Leaf]:
    """The page's blocks of text in order, with character references decoded and white space collapsed."""
    found: list[Leaf] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    held: list[str] = []
    linked = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(held)).split())
        if text:
            found.append(Leaf(text, tuple(n for _, names in stack for n in names), min(1.0, linked / len(text))))
        held.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        held.append(text)
        if any(tag == "a" for tag, _ in stack):
            linked += len(text)

    # No tag can end behind the last ">", so tags are looked for before it only.
    tags_end = html.rfind(">") + 1
    hidden = HIDING.search(html, tags_end)
    end = hidden.start() if hidden else len(html)
    at = 0
    for m in MARKUP.finditer(html, 0, tags_end):
        add(html[at : m.start()])
        at = m.end()
        if at == tags_end and HIDING.match(m[0]) and not re.search(rf"</{m[1]}\s*>\Z" if m[1] else r"-->\Z", m[0], re.I):
            end = at
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close()
        open_tags = [t for t, _ in stack]
        if m[2] or tag in ("p", "li", "td", "tr", "dt", "dd", "option"):
            # An end tag closes what is still open inside it; these elements also end at the next of their kind.
            last = max((i for i, t in enumerate(open_tags) if t == tag), default=None)
            between = open_tags[last + 1 :] if last is not None else []
            if last is not None and (m[2] or not {"ul", "ol", "table", "dl", "div", "section"} & set(between)):
                del stack[last:]
        if not m[2] and tag not in VOID and not m[4].endswith("/"):
            words = [w for a in NAMES.finditer(m[4]) for w in re.findall("[a-z]+", a[1].lower())]
            stack.append((tag, (tag, *words)))
    add(html[at:end])
    close()
    return found


def features(page: list[Leaf]) -> np.ndarray:
    """One row per leaf: hashed names of its tag path, hashed words, length, links and place."""
    rows = np.zeros((len(page), PATH + WORDS + EXTRA), np.float32)
    for i, leaf in enumerate(page):
        rows[i, [crc32(n.encode()) % PATH for n in leaf.path]] = 1
        words = leaf.text.split()
        np.add.at(rows[i], [PATH + crc32(w.lower().encode("utf-8", "replace")) % WORDS for w in words], 1 / len(words))
        rows[i, PATH + WORDS :] = np.log1p(len(words)) / 5, leaf.linked, i / len(page), 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _lstm(x: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states over ``x`` (time, batch, features), and what the backward pass needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
    for t in range(len(x)):
        joined = np.concatenate([x[t], h], axis=1)
        z = joined @ weights
        i, f, o = (_sigmoid(z[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
        g = np.tanh(z[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        h = o * np.tanh(c)
        states[t] = h
        kept.append((joined, i, f, o, g, before, c))
    return states, kept


def _lstm_gradient(error: np.ndarray, kept: list, weights: np.ndarray) -> np.ndarray:
    gradient = np.zeros_like(weights)
    dh = dc = np.zeros(error.shape[1:], np.float32)
    for t in range(len(kept) - 1, -1, -1):
        joined, i, f, o, g, before, c = kept[t]
        dh = dh + error[t]
        wide = np.tanh(c)
        dc = dc + dh * o * (1 - wide**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * wide * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        gradient += joined.T @ dz
        dh, dc = (dz @ weights.T)[:, -HIDDEN:], dc * f
    return gradient


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as (time, batch, features), and for each the order that reverses its own leaves."""
    longest = max(len(p) for p in pages)
    x = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32)
    back = np.tile(np.arange(longest)[:, None], (1, len(pages)))
    for b, p in enumerate(pages):
        x[: len(p), b] = p
        back[: len(p), b] = np.arange(len(p))[::-1]
    return x, back


def scores(pages: list[np.ndarray], model: dict[str, np.ndarray]) -> list[np.ndarray]:
    """For each page, the chance of each leaf to belong to the main text."""
    x, back = _padded(pages)
    column = np.arange(len(pages))
    forward, backward = _lstm(x, model["forward"])[0], _lstm(x[back, column], model["backward"])[0][back, column]
    chance = _sigmoid(np.concatenate([forward, backward], axis=2) @ model["out"][:-1] + model["out"][-1])
    return [chance[: len(p), b] for b, p in enumerate(pages)]


def train(pages: list[tuple[np.ndarray, np.ndarray]], rounds: int = 25, batch: int = 32, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights fitted by Adam to pages given as (features, 0/1 labels); equal input gives equal weights."""
    rng = np.random.default_rng(seed)
    shape = (PATH + WORDS + EXTRA + HIDDEN, 4 * HIDDEN)
    model = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in (("forward", shape), ("backward", shape), ("out", 2 * HIDDEN + 1))}
    moments, step = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in model.items()}, 0
    for _ in range(rounds):
        order = rng.permutation(len(pages))
        for start in range(0, len(order), batch):
            part = [pages[i] for i in order[start : start + batch]]
            x, back = _padded([p for p, _ in part])
            column = np.arange(len(part))
            target, mask = np.zeros((2, *x.shape[:2]), np.float32)
            for b, (_, labels) in enumerate(part):
                target[: len(labels), b], mask[: len(labels), b] = labels, 1
            ahead, kept_ahead = _lstm(x, model["forward"])
            behind, kept_behind = _lstm(x[back, column], model["backward"])
            states = np.concatenate([ahead, behind[back, column]], axis=2)
            error = (_sigmoid(states @ model["out"][:-1] + model["out"][-1]) - target) * mask / mask.sum()
            spread = error[:, :, None] * model["out"][:-1]
            gradients = {
                "forward": _lstm_gradient(spread[:, :, :HIDDEN], kept_ahead, model["forward"]),
                "backward": _lstm_gradient(spread[:, :, HIDDEN:][back, column], kept_behind, model["backward"]),
                "out": np.append(np.einsum("tb,tbh->h", error, states), error.sum())}
            step += 1
            for k, g in gradients.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                model[k] -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return model


def label(page: list[Leaf]) -> np.ndarray:
    """1 for leaves inside main text and outside page furniture, by the names on their path."""
    return np.array([bool(MAIN & set(x.path)) and not FURNITURE & set(x.path) for x in page], np.float32)


def varied(html: str, rng: np.random.Generator) -> str:
    """The page with invented furniture added, and its article sometimes marked by a class instead."""
    words = re.findall(r"[^\W\d_]+", html[-4000:]) or ["word"]
    say = lambda n: " ".join(rng.choice(words, n))
    names = sorted(FURNITURE - {"head", "title", "nav", "header", "footer", "aside", "form", "button"})
    for _ in range(rng.integers(0, 6)):
        name, tag = rng.choice(names), rng.choice(["div", "section", "aside", "ul", "form", "header", "nav"])
        inner = "".join(f"<p>{say(rng.integers(1, 40))}</p>" for _ in range(rng.integers(1, 5)))
        block = f'<{tag} {rng.choice(["class", "id"])}="{name}{rng.choice(["", "-box", " wide", "-list"])}">{inner}</{tag}>'
        places = [m.start() for m in re.finditer(r"<p>|</article>|<article|<footer|</body>", html)] or [len(html)]
        at = int(rng.choice(places))
        html = html[:at] + block + html[at:]
    if rng.random() < 0.4:
        name = rng.choice(sorted(MAIN))
        html = html.replace("<article", f'<div class="{name}"').replace("</article>", "</div>")
    return html


def examples(page: list[Leaf]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Features and labels of all leaves, in parts of at most STRETCH leaves, which bounds the memory of training."""
    x, y = features(page), label(page)
    return [(x[i : i + STRETCH], y[i : i + STRETCH]) for i in range(0, len(page), STRETCH)]


def fit_labeller(df: DataFrame, html_col: str = "html", sample: int = 200, max_chars: int = 100_000) -> dict[str, np.ndarray]:
    """Weights learned from at most ``sample`` pages of up to ``max_chars`` characters, the same for equal tables.

    Training pages are labelled by the names of their elements, after invented furniture was added to
    them, so the labeller also meets comments, notices and forms that the sample lacks.
    """
    page = F.col(html_col).alias("html")
    rows = df.select(page).filter(F.length("html").between(1, max_chars)).orderBy(F.xxhash64("html"), "html").limit(sample).collect()
    rng = np.random.default_rng(1)
    pages = [p for r in rows for p in (leaves(r.html), leaves(varied(r.html, rng)), leaves(varied(r.html, rng))) if p]
    return train([part for p in pages for part in examples(p)])


def _extract(model: dict[str, np.ndarray]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 64):
                part = batch.slice(start, 64)
                pages = [leaves(h.as_py() or "") for h in part.column("_html")]
                texts = [""] * len(pages)
                # Pages of similar length share a run, so short ones are hardly padded.
                order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
                for k in range(0, len(order), 16):
                    own = order[k : k + 16]
                    for i, chance in zip(own, scores([features(pages[i]) for i in own], model)):
                        texts[i] = " ".join(x.text for x, c in zip(pages[i], chance) if c > 0.5)
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(texts, pa.string())], names=["row", "main_text"])

    return run


def main_text(df: DataFrame, model: dict[str, np.ndarray], html_col: str = "html") -> DataFrame:
    """``(row, main_text)``: every input row as a struct, and the main text of its page.

    Blocks that the labeller takes for main text are joined by single spaces, in page order and in full.
    Null and empty pages, and pages without main text, give an empty string. An empty table gives an
    empty result. The input row stays packed, so its column names cannot clash.
    """
    packed = df.select(F.struct("*").alias("row"), F.col(html_col).alias("_html"))
    return packed.mapInArrow(_extract(model), StructType([packed.schema["row"]]).add("main_text", "string"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text and its length in characters for every web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    found = main_text(pages, fit_labeller(pages))
    return found.select("row.page_id", "row.url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))
