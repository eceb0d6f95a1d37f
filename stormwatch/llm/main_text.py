"""Main text of web pages, with a style tree per site.

The element trees of all pages of a host are merged by their paths (element names and
classes).  For every path two entropies over the host's pages are computed, each 0 when
all pages agree and 1 when all differ:

* content: how much the text at that path varies;
* presentation: how much the sequence of elements around it varies.

Template parts repeat, so a path where both are low is unimportant, and its branch is
left out of every page.  Copies of a page count once here, as they repeat its main text
too.  What a page says about itself goes first: elements and classes
that name a menu, header, footer, sidebar, notice, advert, form or reader comments are
left out in any case, and if a page has an ``article`` or ``main`` element, only that counts,
and only branches with a class of their own are dropped from it.

Blocks are the texts between block-level tags, with character references decoded and
white space runs turned into one space; they are joined by line feeds in page order.

Null or empty pages, and pages without main text, give an empty text; broken markup is read
as far as it goes; pages without a host form one site; small sites have no unimportant
paths; repeated rows each give a row; further columns are ignored.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stormwatch.llm.batches import map_batches, slices
from stormwatch.session import new_work_dir

LEAST_PAGES = 10        # pages that a path must be on to be judged
LEAST_IMPORTANCE = 0.25

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*>", re.S)
_LABELS = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_DIGITS = re.compile(r"\d+")

# Elements that do not start a new block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr img br input meta link".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is not markup and not part of the page's text.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
BOILERPLATE = frozenset(
    "nav footer aside form noscript template button select dialog menu svg object canvas head fieldset".split()
)
LANDMARKS = frozenset(["article", "main"])
# An opening tag ends these elements when they are still open.
ENDS = {
    **dict.fromkeys("p div ul ol dl table section article aside nav header footer form blockquote pre figure main "
                    "h1 h2 h3 h4 h5 h6 hr address fieldset details".split(), frozenset(["p"])),
    "li": frozenset(["li", "p"]), "dt": frozenset(["dt", "dd", "p"]), "dd": frozenset(["dt", "dd", "p"]),
    "tr": frozenset(["tr", "td", "th", "p"]), "td": frozenset(["td", "th", "p"]), "th": frozenset(["td", "th", "p"]),
    "body": frozenset(["head"]), "option": frozenset(["option"]),
}
# Words in classes, ids and roles that name parts around the main text.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ad|ads|advert\w*|adsense|banner|sponsor\w*|promo\w*|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|"
    r"cookies?|consent|gdpr|notice|alert|popup|modal|overlay|newsletter|subscribe|subscription|signup|login|share|sharing|"
    r"social|related|recommended|comments?|replies|disqus|respond|footer|header|masthead|contentinfo|complementary|"
    r"toolbar|pagination|pager|search|skip|widget)(?:$|[\s_-])", re.I)
_COMMENTS = re.compile(r"(?:^|[\s_-])(?:comments?|reply|replies)(?:$|[\s_-])", re.I)


@dataclass
class Element:
    name: str
    path: str
    around: bool      # belongs to what surrounds the main text
    landmark: bool    # lies in an article or main element
    labelled: bool    # a class or id sets it or a parent inside the landmark apart
    children: list[str] = field(default_factory=list)


@dataclass
class Block:
    text: str
    place: Element
    parent: Element


def _enter(name: str, attributes: str, parent: Element) -> Element:
    labels = {k.lower(): a or b or c for k, a, b, c in _LABELS.findall(attributes)} if attributes else {}
    named = " ".join(labels.values())
    landmark = name in LANDMARKS or labels.get("role") == "main"
    if landmark or name in ("body", "html"):
        around = bool(named) and name != "body" and bool(_COMMENTS.search(named))
    else:
        around = name in BOILERPLATE or name == "header" and not parent.landmark or bool(named) and bool(_AROUND.search(named))
    style = _DIGITS.sub("", labels.get("class") or labels.get("id") or "")
    return Element(
        name, f"{parent.path}/{name}.{style}" if style else f"{parent.path}/{name}",
        parent.around or around, parent.landmark or landmark, parent.labelled or parent.landmark and bool(style),
    )


def blocks(page: str) -> list[Block]:
    """The texts between block-level tags, in page order, with the elements that hold them."""
    root = Element("", "", False, False, False)
    stack, out, pieces, at = [root], [], [], 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            out.append(Block(text, stack[-1], stack[-2] if len(stack) > 1 else root))

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in RAW:
            if not tag[1]:
                close = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            continue
        if name in INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        flush()
        if tag[1]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].name == name:
                    del stack[depth:]
                    break
            continue
        while len(stack) > 1 and stack[-1].name in ENDS.get(name, ()):
            stack.pop()
        stack[-1].children.append(name)
        if name not in VOID:
            stack.append(_enter(name, tag[3], stack[-1]))
    pieces.append(page[at:])
    flush()
    return out


def main_text(page: str | None, unimportant: frozenset[int] = frozenset()) -> str:
    """Text of the page's main blocks, without the paths (by number) in ``unimportant``."""
    found = [b for b in blocks(page or "") if not b.place.around]
    inside = [b for b in found if b.place.landmark]
    kept = (b for b in inside or found if (inside and not b.place.labelled) or path_number(b.place.path) not in unimportant)
    return "\n".join(b.text for b in kept)


def path_number(path: str) -> int:
    return crc32(path.encode("utf-8", "replace"))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per page and path: hashes of the text there and of the elements around it.

    ``page`` is a hash of the page's texts, the same for copies of a page.
    """
    for batch in slices(batches, "html"):
        rows = []
        for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
            seen: dict[int, list[int]] = {}
            for block in blocks(page or ""):
                if not block.place.around:
                    values = seen.setdefault(path_number(block.place.path), [0, 0])
                    values[0] = crc32(block.text.encode("utf-8", "replace"), values[0])
                    values[1] = crc32(" ".join(block.parent.children).encode(), values[1])
            texts = sorted((path, values[0]) for path, values in seen.items())
            digest = blake2b(repr(texts).encode(), digest_size=8).digest()
            copy = int.from_bytes(digest, "little", signed=True)
            rows += [(host, copy, path, kind, value) for path, values in seen.items() for kind, value in enumerate(values)]
        host, copy, path, kind, value = zip(*rows) if rows else ((), (), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(host, pa.string()), pa.array(copy, pa.int64()), pa.array(path, pa.int64()), pa.array(kind, pa.int32()), pa.array(value, pa.int64())],
            names=["host", "page", "path", "kind", "value"],
        )


def path_importance(pages: DataFrame) -> DataFrame:
    """host, path, pages (without copies) and importance of every path of a site's merged tree."""
    features = map_batches(pages.select("host", "html"), _features, "host string, page long, path long, kind int, value long")
    alike = features.distinct().groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"))
    entropy = 1 - F.sum(F.col("n") * F.log("n")) / (F.sum("n") * F.log(F.sum("n")))
    each = alike.groupBy("host", "path", "kind").agg(F.sum("n").alias("pages"), F.when(F.sum("n") > 1, entropy).otherwise(1.0).alias("entropy"))
    return each.groupBy("host", "path").agg(F.max("pages").alias("pages"), F.max("entropy").alias("importance"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html)."""
    spark = pages.sparkSession
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[^:/?#]+://([^/?#:]*)", 1))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    unimportant = path_importance(pages).where((F.col("pages") >= LEAST_PAGES) & (F.col("importance") < LEAST_IMPORTANCE))
    unimportant.groupBy("host").agg(F.collect_list("path").alias("paths")).write.parquet(folder := new_work_dir(spark, "style-tree"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            texts = [main_text(page, frozenset(paths or ())) for page, paths in zip(batch.column("html").to_pylist(), batch.column("paths").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    judged = pages.join(spark.read.schema("host string, paths array<long>").parquet(folder), "host", "left")
    return map_batches(judged.select("page_id", "url", "html", "paths"), extract, "page_id long, url string, text string, n_chars long")
