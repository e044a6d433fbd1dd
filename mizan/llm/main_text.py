"""Main text of web pages by tag-path ratios.

Every block of text has a path of tags from the root to it. Over a page, paths
add up the text, the punctuation and the link text of their blocks. Article
paths carry long, punctuated text; menus and notices don't. The ratios are
smoothed over neighbouring blocks in page order, fused into one value for each
path, and paths above a share of the page's typical value are kept. Parts whose
tags or names say that they aren't the article count for nothing, unless they
wrap the article: names say less about a part than the text it holds.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizan.llm.words import column

KEEP = 0.08
# A tag ends before the next "<" outside quotes, so a page of unclosed tags is read once, not once for each.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|object|title)\b[^<>]*+>.*?(?:</\1\s*+>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*+)((?:\"[^\"]*+\"|'[^']*+'|[^'\"<>])*+)>|<[!?][^<>]*+>", re.S | re.I)
ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
NOT_SHOWN = re.compile(r"display\s*:\s*none")
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
OUTSIDE = set("nav footer aside button head menu dialog".split())
# Class, id and role names of parts that aren't the article, alone or joined ("cookie-banner").
OUTSIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navigation navbar menu "
    "breadcrumb breadcrumbs sidebar side footer comment comments reply replies disqus discussion cookie cookies consent "
    "notice notices alert gdpr newsletter subscribe signup login share sharing social related recommended widget popup "
    "modal search pagination pager masthead complementary contentinfo".split())
# Words that such names may be joined with ("site-footer"); others change the meaning ("has-sidebar").
JOINED = set("slot unit content user reader visitor site page main top bottom left right block box area container wrapper section list bar item items post posts article links button buttons".split())
# These can be longer than the article, so their length doesn't make them its wrapper.
ANSWERS = set("comment comments reply replies disqus discussion".split())
CLOSES = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
FENCES = {"table", "ul", "ol", "dl", "article", "section", "div", "main", "body", "blockquote", "aside", "nav", "footer", "header"}


def _attributes(text: str) -> dict[str, str]:
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(text):
        found.setdefault(name.lower(), "".join(values).lower())
    return found


def _outside_words(attributes: dict[str, str]) -> set[str]:
    """Words of the names that mark a part as not the article."""
    found = set()
    for name in " ".join(attributes.get(k, "") for k in ("class", "id", "role")).split():
        words = set(re.findall("[a-z]+", name))
        if words <= OUTSIDE_NAMES | JOINED:
            found |= words & OUTSIDE_NAMES
    return found


@dataclass
class _Part:
    """A part of the page that may not belong to the article, within ``around``
    (-1: none). ``strict``: hidden, or answers to the article; ``headed``: it
    holds a heading or article tag."""

    around: int
    strict: bool
    headed: bool


def _without_furniture(blocks: list[tuple], parts: list[_Part], headed_page: bool) -> list[tuple[int, str, int, bool]]:
    """Leave out the blocks of doubtful parts, except parts that wrap the
    article: those with most of the text. Strict parts, and a single block on a
    page with a heading or article tag, must also hold such a tag. Blocks name
    their innermost part; what holds for it is passed on to those around it."""
    inwards = range(len(parts) - 1, -1, -1)
    for k in inwards:
        if parts[k].headed and parts[k].around >= 0:
            parts[parts[k].around].headed = True
    for needs in (True, False):
        sizes, count = [0] * (len(parts) + 1), [0] * (len(parts) + 1)
        for _, text, linked, _, part in blocks:
            sizes[part] += len(text) - min(linked, len(text))
            count[part] += 1
        total = sum(sizes)
        for k in inwards:
            if parts[k].around >= 0:
                sizes[parts[k].around] += sizes[k]
                count[parts[k].around] += count[k]
        out = [False] * (len(parts) + 1)
        for k, part in enumerate(parts):
            wraps = 2 * sizes[k] > total and (part.headed or not part.strict and (count[k] > 1 or not headed_page))
            out[k] = part.strict == needs and not wraps or out[part.around]
        blocks = [block for block in blocks if not out[block[4]]]
    return [block[:4] for block in blocks]


def text_blocks(html: str) -> list[tuple[int, str, int, bool]]:
    """Path (as a number), text, length of link text and whether an article or
    main part holds it, for each block outside the parts that never count."""
    root = ("", False, False, -1, 0)
    stack: list[tuple[str, bool, bool, int, int]] = []
    opened: Counter[str] = Counter()
    paths: dict[tuple[int, str], int] = {}
    doubtful: list[_Part] = []
    blocks, parts, linked, in_link, place, headed = [], [], 0, False, 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            _, _, inside, part, path = stack[-1] if stack else root
            blocks.append((path, text, linked, inside, part))
        parts.clear()
        linked = 0

    def close_tag() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    def add(text: str) -> None:
        nonlocal linked
        if text and not (stack and stack[-1][1]):
            parts.append(text)
            linked += len(text) if in_link else 0

    for found in TOKEN.finditer(html):
        add(html[place:found.start()])
        place = found.end()
        tag = (found[3] or "").lower()
        if tag == "br":
            add(" ")
        if not tag or tag in EMPTY - {"hr"}:
            continue
        if tag in INLINE:
            in_link = not found[2] if tag == "a" else in_link
            continue
        close_block()
        if found[2]:
            if opened[tag]:
                while close_tag() != tag:
                    pass
            continue
        ends = CLOSES.get(tag, {"p"})
        while stack and stack[-1][0] in ends and stack[-1][0] not in FENCES:
            close_tag()
        if tag == "hr":
            continue
        attributes = _attributes(found[4] or "")
        _, outside, inside, part, path = stack[-1] if stack else root
        if tag in ("h1", "article", "main"):
            headed = True
            if part >= 0:
                doubtful[part].headed = True
        names = _outside_words(attributes) if tag not in ("body", "html", "article", "main") else set()
        hidden = (attributes.get("hidden", "until-found") != "until-found" or attributes.get("aria-hidden") == "true"
                  or bool(NOT_SHOWN.search(attributes.get("style", ""))))
        if names or hidden or tag == "form":
            doubtful.append(_Part(part, hidden or bool(names & ANSWERS), tag in ("article", "main")))
            part = len(doubtful) - 1
        opened[tag] += 1
        stack.append((tag, outside or tag in OUTSIDE or tag == "header" and not inside, inside or tag in ("article", "main"), part,
                      paths.setdefault((path, tag), len(paths) + 1)))
    add(html[place:])
    close_block()
    return _without_furniture(blocks, doubtful, headed)


def main_text(html: str | None, keep: float = KEEP) -> str:
    """The article's blocks in page order, one on each line."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    total = defaultdict(lambda: np.zeros(4))
    for path, text, linked, _ in blocks:
        total[path] += (1, len(text), sum(text.count(c) for c in ".,;:!?"), linked)
    # Text and punctuation for each block of a path; links speak against it.
    ratios = np.array([(length + 20 * marks) / count * max(0.0, 1 - min(links, length) / length) ** 2
                       for count, length, marks, links in (total[path] for path, *_ in blocks)])
    lengths = np.array([len(text) for _, text, *_ in blocks])
    owned = np.array([own for *_, own in blocks])
    # Article tags speak for their text, if it is worth as much as the rest.
    article = owned.any() and (ratios * lengths)[owned].sum() >= (ratios * lengths)[~owned].sum()
    if article:
        ratios = np.where(owned, ratios, 0.02 * ratios)
    padded = np.concatenate((ratios[:1], ratios, ratios[-1:]))
    smooth = np.maximum(ratios, (padded[:-2] + 2 * ratios + padded[2:]) / 4 * (ratios > 0))
    fused = defaultdict(float)
    for (path, *_), value in zip(blocks, smooth):
        fused[path] = max(fused[path], value)
    typical = (smooth * lengths).sum() / lengths.sum()
    kept = np.array([fused[path] >= keep * typical or article and own and linked < 0.5 * len(text) for path, text, linked, own in blocks])
    if not article and kept.any():
        # Short unlinked blocks amid the article, such as the cells of a table, belong to it.
        first, last = np.flatnonzero(kept)[[0, -1]]
        kept[first:last] |= np.array([not linked for _, _, linked, _ in blocks[first:last]], bool)
    return "\n".join(text for (_, text, *_), wanted in zip(blocks, kept) if wanted)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(html.as_py()) for html in column(batch, "html")]
        yield pa.RecordBatch.from_arrays([column(batch, "page_id"), column(batch, "url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every row of ``pages``, from the
    whole ``html``. Character references are decoded and white space within a
    block becomes one space. Null or empty pages and pages without an article
    give an empty text; repeated rows are extracted each."""
    return pages.select("page_id", "url", "html").mapInArrow(_extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every crawled page, as training text."""
    return extract_main_text(spark.read.parquet(f"{tables_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("bigint"))
