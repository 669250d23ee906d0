"""Extract the main text of web pages with a conditional random field.

A page becomes its leaf blocks in order: runs of text between block-level
tags.  A linear-chain conditional random field over each block's ancestors,
their class names and the shape of its text labels it as article or not; the
best sequence of labels is found by Viterbi.  The field is trained on
labelled pages that are made from common page parts.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wordtide.llm.arrays import slices

ATTRIBUTES = r"""((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)(?:>|\Z)"""
TAG = re.compile(rf"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*){ATTRIBUTES}", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
SPACE = re.compile(r"\s+")
# Elements without text for readers; all up to their end tag is skipped.  Without an end
# tag, those of raw text run to the end of the page, and of others only the tag is skipped.
SKIPPED = {"noscript", "template", "svg", "select", "canvas", "annotation", "annotation-xml"}
RAW = {"script", "style", "iframe", "textarea", "title"}
VOID = {"br", "img", "input", "meta", "link", "hr", "wbr", "source", "area", "base", "col", "embed", "param", "track"}
BLOCKS = set(
    "address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul".split()
)
MARK = "\ue000"  # opens the article's blocks in training pages


def element_ends(page: str, name: str) -> dict[int, int]:
    """Where each element of this name ends, by the end of its start tag; those without an end tag are left out."""
    ends, waiting = {}, []
    for tag in re.compile(rf"<(/?){name}(?=[\s/>]){ATTRIBUTES}", re.I | re.S).finditer(page):
        if not tag[1]:
            if name == "svg" and tag[2].endswith("/"):
                ends[tag.end()] = tag.end()
            else:
                waiting.append(tag.end())
        elif waiting:
            ends[waiting.pop()] = tag.end()
    return ends


def leaf_blocks(page: str) -> list[tuple[str, list[str]]]:
    """Text and features of every leaf block, in page order."""
    found, stack, text, linked, at, size = [], [], [], 0, 0, len(page)
    link_depth, ends = 0, {}

    def close_block() -> None:
        nonlocal linked
        words = SPACE.sub(" ", html.unescape("".join(text))).strip()
        if words:
            names = [name for _, own in stack for name in own]
            found.append((words, [*names, *shape(words, min(1.0, linked / len(words))), "own:" + (stack[-1][0] if stack else "")]))
        text.clear()
        linked = 0

    while at < size:
        tag = TAG.search(page, at)
        run = page[at : tag.start()] if tag else page[at:]
        text.append(run)
        linked += len(run) * (link_depth > 0)
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name, closing = tag[2].lower(), bool(tag[1])
        if name == "br":
            text.append(" ")
        elif name == "a":
            link_depth = max(0, link_depth + (-1 if closing else 1))
        elif name in RAW and not closing:
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else size
        elif name in SKIPPED and not closing:
            if name not in ends:
                ends[name] = element_ends(page, name)
            at = ends[name].get(at, at)
        elif name in BLOCKS:
            close_block()
            if closing:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth][0] == name:
                        del stack[depth:]
                        break
            elif name not in VOID:
                if stack and stack[-1][0] == "p":
                    stack.pop()  # a paragraph ends where the next block starts
                words = {w for m in NAMES.finditer(tag[3]) for w in re.findall(r"[a-z]+", (m[1] or m[2] or m[3] or "").lower())}
                stack.append((name, [f"in:{name}", *(f"name:{w}" for w in sorted(words))]))
    close_block()
    return found


def shape(text: str, linked: float) -> list[str]:
    """Features of a block's text: length, links, end and symbols."""
    return [
        f"length:{min(7, len(text).bit_length() // 2)}",
        f"linked:{round(3 * linked)}",
        f"ends:{'stop' if text[-1] in '.!?:;…\"”»)' else 'open'}",
        *(["symbol:©"] if "©" in text else []),
        *(["symbol:comma"] if "," in text else []),
    ]


class ChainField:
    """Weights of a linear chain over two labels, 1 for article."""

    def __init__(self, features: dict[str, int]):
        self.features = features
        self.weights, self.moves = np.zeros((len(features), 2)), np.zeros((2, 2))

    def scores(self, blocks: list[list[str]]) -> np.ndarray:
        return np.array([self.weights[[self.features[f] for f in own if f in self.features]].sum(axis=0) for own in blocks])

    def fit(self, pages: list[tuple[list[list[str]], list[int]]], passes: int = 4, rate: float = 0.3, decay: float = 1e-3) -> None:
        """Raise the labels' log-likelihood by adaptive gradient steps, a page at a time."""
        seen, seen_moves = np.full_like(self.weights, 1e-6), np.full_like(self.moves, 1e-6)
        for _ in range(passes):
            for blocks, labels in pages:
                score, n = self.scores(blocks), len(blocks)
                forward, backward = score.copy(), np.zeros((n, 2))
                for i in range(1, n):
                    forward[i] += np.logaddexp(*(forward[i - 1][:, None] + self.moves))
                for i in range(n - 2, -1, -1):
                    backward[i] = np.logaddexp(*(self.moves + score[i + 1] + backward[i + 1]).T)
                total = np.logaddexp(*forward[-1])
                error = np.eye(2)[labels] - np.exp(forward + backward - total)
                pairs = np.exp(forward[:-1, :, None] + self.moves + (score + backward)[1:, None, :] - total).sum(axis=0)
                held = np.zeros((2, 2))
                np.add.at(held, (labels[:-1], labels[1:]), 1)
                rows = np.array([self.features[f] for own in blocks for f in own])
                used, place = np.unique(rows, return_inverse=True)
                slope = np.zeros((len(used), 2))
                np.add.at(slope, place, np.repeat(error, [len(own) for own in blocks], axis=0))
                slope -= decay * self.weights[used]
                seen[used] += slope**2
                self.weights[used] += rate * slope / np.sqrt(seen[used])
                seen_moves += (held - pairs) ** 2
                self.moves += rate * (held - pairs) / np.sqrt(seen_moves)

    def decode(self, blocks: list[list[str]]) -> list[int]:
        """The most likely labels."""
        if not blocks:
            return []
        score = self.scores(blocks).tolist()
        (aa, ab), (ba, bb) = self.moves.tolist()
        other, article = score[0]
        back = []
        for a, b in score[1:]:
            back.append((int(article + ba > other + aa), int(article + bb > other + ab)))
            other, article = max(other + aa, article + ba) + a, max(other + ab, article + bb) + b
        labels = [int(article > other)]
        for step in reversed(back):
            labels.append(step[labels[-1]])
        return labels[::-1]


def training_pages(count: int = 200, seed: int = 3) -> Iterator[str]:
    """Invented pages from common parts; MARK stands at the start of each block of the article."""
    rng = random.Random(seed)
    pick = rng.choice
    word = lambda: "".join(pick("abcdeghilmnorstuéö") for _ in range(rng.randint(2, 9)))
    words = lambda low, high: " ".join(word() for _ in range(rng.randint(low, high))).capitalize()
    prose = lambda: " ".join(words(1, 25) + pick(["", ","]) + " " + words(1, 9).lower() + pick("...?!") for _ in range(rng.randint(1, 6)))
    links = lambda: "".join(f'<li><a href="/{word()}">{words(1, 3)}</a></li>' for _ in range(rng.randint(3, 9)))
    named = lambda names: f'{pick(["class", "id"])}="{pick(names)}{pick(["", "-box", " wide", "-1"])}"'

    def aside(names: list[str], tags: list[str], *bodies: str) -> str:
        tag = pick(tags)
        return f"<{tag} {named(names)}>{pick(bodies)}</{tag}>" if tag == "div" or rng.random() < 0.5 else f"<{tag}>{pick(bodies)}</{tag}>"

    def extra(kind: str) -> str:
        p = f"<p>{prose()}</p>"
        return {
            "menu": lambda: aside(["menu", "nav", "breadcrumb", "navbar"], ["nav", "nav", "div"], f"<ul>{links()}</ul>", f"<a href='/'>{words(1, 2)}</a> <a href='/b'>{words(1, 2)}</a>"),
            "top": lambda: aside(["header", "masthead", "banner", "topbar"], ["header", "div"], f"<div>{words(1, 4)}</div><ul>{links()}</ul>", words(2, 6), p),
            "advert": lambda: f"<div {named(['ad', 'ads', 'advert', 'sponsored', 'promo', 'banner'])}>{pick([prose(), p, words(3, 12)])}</div>",
            "notice": lambda: f"<div {named(['cookie', 'consent', 'notice', 'gdpr', 'popup', 'alert', 'modal', 'overlay'])}>{pick([p, prose()])}<button>{words(1, 2)}</button></div>",
            "side": lambda: aside(["sidebar", "related", "widget", "recommended", "trending", "aside", "share", "social", "tags"], ["aside", "aside", "div"], f"<h3>{words(1, 4)}</h3><ul>{links()}</ul>", p, prose()),
            "form": lambda: f"<form {named(['newsletter', 'subscribe', 'search', 'login', 'signup'])}><label>{words(1, 6)}</label><input><p>{prose()}</p><button>{words(1, 2)}</button></form>",
            "comments": lambda: f"<{(t := pick(['section', 'div']))} {named(['comments', 'comment', 'replies', 'discussion', 'respond', 'disqus'])}><h2>{words(1, 3)}</h2>"
            + "".join(f"<{(u := pick(['div', 'article', 'li']))} class='{pick(['comment', 'reply', 'comment-body'])}'><b>{word()}</b><p>{prose()}</p></{u}>" for _ in range(rng.randint(1, 5))) + f"</{t}>",
            "foot": lambda: aside(["footer", "copyright", "legal", "bottom"], ["footer", "footer", "div"], f"© {word()}.com · {prose()}", f"<p>{words(3, 9)}</p><ul>{links()}</ul>", prose()),
        }[kind]()

    def story() -> str:
        parts = [f"<h1>{MARK}{words(2, 12)}{pick(['', '.'])}</h1>"]
        for _ in range(rng.randint(1, 9)):
            parts.append(
                pick([f"<p>{MARK}{prose()}</p>"] * 8 + [f"<p><b>{MARK}{prose()}<br><p>{MARK}{prose()}</p>", f"<h2>{MARK}{words(2, 7)}</h2>", f"<ul><li>{MARK}{words(3, 15)}</li><li>{MARK}{prose()}</li></ul>",
                      f"<blockquote>{MARK}{prose()}</blockquote>", f"<pre>{MARK}{words(3, 12)}</pre>", f"<table><tr><td>{MARK}{words(1, 4)}</td><td>{MARK}{words(1, 3)}</td></tr></table>",
                      f"<p>{MARK}{words(1, 2)}.</p>", f"<figure><img src=x><figcaption>{MARK}{words(3, 9)}</figcaption></figure>"])
            )
            if rng.random() < 0.08:
                parts.append(extra(pick(["advert", "side", "form", "notice"])))
        tag, names = pick([("article", [""]), ("article", ["post", "entry"]), ("main", [""]), ("div", ["content", "article", "post", "entry", "story", "main", "body", "text"])])
        return f"<{tag}{' ' + named(names) if names[0] else ''}>{''.join(parts)}</{tag}>"

    for _ in range(count):
        before = [extra(k) for k in ("top", "menu", "notice", "advert", "side") if rng.random() < 0.5]
        after = [extra(k) for k in ("comments", "side", "form", "advert", "notice", "foot") if rng.random() < 0.5]
        yield f"<html><head><title>{words(2, 9)}</title></head><body>{''.join(before)}{story()}{''.join(after)}</body></html>"


@lru_cache(maxsize=1)
def trained_field() -> ChainField:
    pages = []
    for page in training_pages():
        blocks = leaf_blocks(page)
        # The mark is no part of the text whose shape is learned.
        pages.append(([own for _, own in blocks], [int(text.startswith(MARK)) for text, _ in blocks]))
    features = {name: i for i, name in enumerate(sorted({f for blocks, _ in pages for own in blocks for f in own}))}
    field = ChainField(features)
    field.fit(pages)
    return field


def article_text(page: str | None, field: ChainField) -> str:
    """The article's blocks, one a line; empty if there are none."""
    blocks = leaf_blocks(page or "")
    return "\n".join(text for (text, _), label in zip(blocks, field.decode([own for _, own in blocks])) if label)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for every row of ``pages``.

    A null or empty page has an empty text.  Repeated rows give repeated
    results; other columns are not read; an empty table gives no rows.
    """
    field, rows = trained_field(), pages.select("page_id", "url", "html")
    kinds = dict(rows.dtypes)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [article_text(page, field) for page in batch["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"]
            )

    return rows.mapInArrow(extracted, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
