"""Main text of web pages, by deducing the templates that the pages of one host share.

Tokens of a page are its elements, named by their path, and its text blocks.  Tokens that occur
equally often on the same pages have equal occurrence vectors and form an equivalence class.
Classes are nested: wording that nearly all pages of a host hold, inside it wording that nearly all
pages of one layout hold, and inside that wording that every item of a repeated element carries.
Together they are the template; what stands between its wording are the slots, whose text differs
from page to page.  Vectors are compared by sums of hashes, so a host with very many pages is
combined before the shuffle.

The main text is taken from the slots.  Article elements only choose among them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline import session
from wardline.llm import repeats
from wardline.sources.small import broadcast_if_small

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|title|svg|iframe)\b[^>]*+(?:>.*?(?:</\1\s*>|\Z)|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*+(?:>|\Z))"
    r"|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL | re.IGNORECASE,
)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that never hold article text (an article's own header does), and words that mark others.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "dialog", "head"}
ASIDE_WORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies footer header menu modal "
    "nav navbar navigation newsletter notice popup promo related respond share sharing sidebar social sponsor sponsored "
    "subscribe".split()
)
# Words that say only where or how: a class or id of these and at least one of the above marks an aside.
PLACE_WORDS = set("area bar block bottom box container global inner left list main outer page right section site top widget wrap wrapper".split())
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Elements that lay out a page; others belong to its text and differ between pages of one layout.
FRAME = set("html body div section main table tbody tr td center".split())
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
WHITE = re.compile(r"\s+")


def _marks_aside(name: str) -> bool:
    """Whether a whole class or id names an aside, as ``site-footer`` does and ``related-work`` does not."""
    words = set(re.split(r"[^a-z]+", name)) - {""}
    return bool(words & ASIDE_WORDS) and words <= ASIDE_WORDS | PLACE_WORDS


def _end_implied(stack: list[tuple[str, int, bool, int]], name: str) -> None:
    """A block ends an open paragraph, and a list item the item before it."""
    low = len(stack)
    while low and (stack[low - 1][0] in INLINE or stack[low - 1][0] == "p"):
        low -= 1
    if name == "li" and low and stack[low - 1][0] == "li":
        del stack[low - 1 :]
    for i in range(low, len(stack)):
        if stack[i][0] == "p":
            del stack[i:]
            break


class Block(NamedTuple):
    """A text block: its element's path and number, the article it is in, and whether it is outside asides.

    ``article`` numbers the innermost article element, or main element with a minus sign; 0 is neither.
    """

    path: str
    element: int
    article: int
    outside: bool
    text: str


def blocks(page: str) -> list[Block]:
    """Text blocks in page order.

    White space inside a block is one space.  Unclosed elements end with their parent.
    """
    stack: list[tuple[str, int, bool, int]] = []
    out: list[Block] = []
    text: list[str] = []
    at = 0

    def close() -> None:
        joined = WHITE.sub(" ", html.unescape("".join(text))).strip()
        text.clear()
        if joined:
            article, aside = stack[-1][1:3] if stack else (0, False)
            around = [(own[0], own[3]) for own in stack if own[0] not in INLINE and own[0] != "p"]
            out.append(Block("/".join(own for own, _ in around), around[-1][1] if around else 0, article, not aside, joined))

    for token in TOKEN.finditer(page):
        text.append(page[at : token.start()])
        at = token.end()
        name = (token[3] or "").lower()
        if not name:
            continue
        if name not in INLINE:
            close()
        elif name == "br":
            text.append(" ")
        if token[2]:
            if any(name == own[0] for own in stack):
                while stack.pop()[0] != name:
                    pass
        elif name not in VOID and not token[4].endswith("/>"):
            if name not in INLINE:
                _end_implied(stack, name)
            article, aside = stack[-1][1:3] if stack else (0, False)
            main = name == "main"
            if not aside and token[4] != ">":
                names = {w for m in MARKS.findall(token[4]) for w in "".join(m).lower().split()}
                aside = name not in HEADINGS | {"html", "body", "article", "main"} and any(map(_marks_aside, names))
                main |= "main" in names and "role" in token[4].lower()
            if name == "article" or main:
                article = at if name == "article" else -at
            stack.append((name, article, aside or name in ASIDE and not (name == "header" and article > 0), at))
    text.append(page[at:])
    close()
    return out


def _token_hash(kind: str, value: str) -> int:
    return (xxhash.xxh3_64_intdigest(f"{kind}:{value}") >> 1) or 1


def _text_token(block: Block) -> int:
    return _token_hash("text", f"{block.path}\n{block.text}")


def layout_of(found: list[Block]) -> int:
    """Pages whose text stands in the same outer layout elements have the same layout."""
    paths = {b.path for b in found if b.outside}
    frames = {"/".join(takewhile(FRAME.__contains__, path.split("/"))) for path in paths}
    return _token_hash("layout", "\n".join(sorted(frames)))


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """Fixed wording (``fixed``, hashes of text blocks) per ``host`` and ``layout``; layout 0 is all of the host.

    ``pages`` has ``id``, ``host`` and ``html``.  Pages without text are not counted.  A class is part
    of the template when at least ``min_pages`` pages hold it and they are ``min_share`` of the pages
    of the host or layout, or when it has the occurrence vector of the repeated element it stands in.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = repeats.mix(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            sums: dict[tuple[str, int, int, int], list[int]] = {}
            for key, host, page in zip(keys.tolist(), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = blocks(page or "")
                if not found:
                    continue
                layout = layout_of(found)
                paths = {b.path: _token_hash("element", b.path) for b in found if b.outside}
                tokens = Counter((_text_token(b), paths[b.path]) for b in found if b.outside)
                tokens.update((paths[path], 0) for path, _ in {(b.path, b.element) for b in found if b.outside})
                tokens[0, 0] = 1
                for (token, element), times in tokens.items():
                    own = sums.setdefault((host, layout, token, element), [0, 0, 0])
                    own[0] = (own[0] + key * times) % (1 << 62)
                    own[1] += 1
                    own[2] += times
            columns = [*zip(*(k + tuple(v) for k, v in sums.items()))] or [()] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64() if i else pa.string()) for i, c in enumerate(columns)], names=names
            )

    names = ["host", "layout", "token", "element", "vector", "pages", "times"]
    sums = [
        F.expr(f"cast(sum(cast(vector as decimal(38,0))) % {1 << 62} as long)").alias("vector"),
        F.sum("pages").alias("pages"),
        F.sum("times").alias("times"),
    ]
    session.checkpoint_root(pages.sparkSession)
    by_layout = (
        pages.select("id", "host", "html")
        .mapInArrow(count, "host string, " + ", ".join(f"{n} long" for n in names[1:]))
        .groupBy(*names[:4])
        .agg(*sums)
        .checkpoint()
    )
    by_host = by_layout.groupBy("host", "token", "element").agg(*sums).withColumn("layout", F.lit(0).cast("long"))
    classes = by_layout.unionByName(by_host).where(F.col("pages") >= min_pages).checkpoint()
    whole = classes.where("token = 0").select("host", "layout", F.col("pages").alias("of"))
    texts = classes.where("element != 0")
    common = texts.join(broadcast_if_small(whole), ["host", "layout"]).where(F.col("pages") >= min_share * F.col("of"))
    elements = classes.where("element = 0 and token != 0").select("host", "layout", F.col("token").alias("element"), "vector")
    items = texts.where("times > pages").join(elements, ["host", "layout", "element", "vector"])
    fixed = common.select("host", "layout", "token").union(items.select("host", "layout", "token"))
    return fixed.groupBy("host", "layout").agg(F.collect_set("token").alias("fixed")).checkpoint()


def main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_pages: int = 5,
    min_share: float = 0.8,
) -> DataFrame:
    """The main text of every page: its blocks in page order, joined by an empty line.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles, markup and reader
    comments are left out, and so is the wording of the page's template (see :func:`templates`).
    All slots of the template stay.  If some are in article or main elements, only those do; an
    article element with a slot is taken whole, as its author may repeat a sentence on many pages.
    A page without any text of its own keeps the wording it has.  Returns ``id_col``, ``url_col``
    and ``text``, empty where there is none.  Ids must be distinct, non-null integers.  A null page
    has no text; pages without a URL count as one host; other columns are ignored, whatever their names.
    """
    own = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), host_of(url_col).alias("host"), F.col(html_col).alias("html")
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [blocks(page or "") for page in batch.column(3).to_pylist()]
            outside = [[b for b in page if b.outside] for page in found]
            flat = [b for page in outside for b in page]
            parts = pa.StructArray.from_arrays(
                [
                    pa.array([b.text for b in flat], pa.string()),
                    pa.array([_text_token(b) for b in flat], pa.int64()),
                    pa.array([b.article for b in flat], pa.int32()),
                ],
                names=["text", "token", "article"],
            )
            ends = np.cumsum([0, *map(len, outside)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(map(layout_of, found), pa.int64()), pa.ListArray.from_arrays(pa.array(ends), parts)],
                names=["id", "url", "host", "layout", "blocks"],
            )

    fixed = templates(own, min_pages, min_share)
    of_host = fixed.where("layout = 0").select("host", F.col("fixed").alias("of_host"))
    of_layout = fixed.where("layout != 0").withColumnRenamed("fixed", "of_layout")
    none = F.array().cast("array<bigint>")
    found = (
        own.mapInArrow(parse, "id long, url string, host string, layout long, blocks array<struct<text:string,token:long,article:int>>")
        .join(broadcast_if_small(of_host), "host", "left")
        .join(broadcast_if_small(of_layout), ["host", "layout"], "left")
        .withColumn("fixed", F.concat(F.coalesce("of_host", none), F.coalesce("of_layout", none)))
    )

    def varies(b: Column) -> Column:
        return ~F.array_contains("fixed", b["token"])

    found = found.withColumn(
        "articles", F.array_distinct(F.filter(F.transform("blocks", lambda b: F.when(varies(b), b["article"]).otherwise(0)), lambda a: a != 0))
    )
    chosen = F.when(
        F.size("articles") > 0,
        F.filter("blocks", lambda b: F.array_contains("articles", b["article"]) & ((b["article"] > 0) | varies(b))),
    ).otherwise(F.filter("blocks", lambda b: (b["article"] != 0) | varies(b)))
    found = found.select("id", "url", "blocks", chosen.alias("chosen"))
    kept = F.when(F.size("chosen") > 0, F.col("chosen")).otherwise(F.col("blocks"))
    return found.select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text")
    )
