"""Main text of web pages by differencing each page with its nearest neighbour on the same host.

Pages of a host are paired in the order of their URL paths.  A longest common subsequence aligns the
text lines of a pair, and lines that both pages share are taken for the site's frame and deleted.  Markup
corrects the choice where it is plain: a menu or notice goes though no neighbour has it, and an article
keeps the sentences that others share.  Inside articles only whole sections go, such as an unmarked notice.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundrecon.llm.storage import small, stored
from fundrecon.llm.url_filter import url_host, url_path

#: What markup says of a line.  An element named like a frame may hold the article, one of a frame's tags may not.
UNSURE, ARTICLE, NAMED_FRAME, FRAME = 0, 1, 2, 3

FRAME_TAGS = frozenset("aside button dialog footer form header menu nav noscript select".split())
DROPPED_TAGS = frozenset("script style template textarea title iframe svg noembed noframes object canvas math".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements that set a section of an article apart from its own text.
SECTION_TAGS = frozenset(("div", "section"))
#: Elements that an opening tag of the named kinds ends when they were left open.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

#: Words of class, id and role attributes that mark a page's frame.
FRAME_NAMES = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment commentlist comments complementary
    consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice
    notices notification pager pagination popup promo promoted promotion related replies reply search share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget""".split()
)

_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)/?>", re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _has_frame_name(tag: str, attributes: str) -> bool:
    names = (x for groups in _NAMES.findall(attributes) for x in groups if x) if attributes else ()
    return tag not in ("html", "body") and any(w.lower() in FRAME_NAMES for x in names for w in _WORD.findall(x))


def page_lines(source: str | None) -> tuple[list[str], list[int], list[int]]:
    """The page's lines of text in order, what markup says of each, and the number of each one's section.

    Runs of white space become one space.
    """
    lines: list[str] = []
    kinds: list[int] = []
    sections: list[int] = []
    piece: list[str] = []
    open_tags: list[tuple[str, int, int]] = []
    at, kind, section, n_sections = 0, UNSURE, 0, 0
    source = source or ""

    def end_line() -> None:
        if text := " ".join(html.unescape("".join(piece)).split()):
            lines.append(text)
            kinds.append(kind)
            sections.append(section)
        piece.clear()

    while tag := _TAG.search(source, at):
        piece.append(source[at : tag.start()])
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3]
        if not name:
            continue
        if name not in INLINE_TAGS:
            end_line()
        if name in VOID_TAGS:
            continue
        if closing:
            depth = next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), None)
            if depth is not None:
                if len(open_tags) > depth + 1 or open_tags[depth][1] != (open_tags[depth - 1][1] if depth else UNSURE):
                    end_line()
                del open_tags[depth:]
        elif name in DROPPED_TAGS:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        else:
            if open_tags and open_tags[-1][0] in CLOSED_BY.get(name, ()):
                open_tags.pop()
            elif open_tags and open_tags[-1][0] == "p" and name not in INLINE_TAGS:
                open_tags.pop()
            kind = open_tags[-1][1] if open_tags else UNSURE
            if kind == FRAME or name in FRAME_TAGS:
                inner = FRAME
            elif _has_frame_name(name, attributes):
                inner = NAMED_FRAME
            elif name in ("article", "main"):
                inner = ARTICLE
            elif "articleBody" in attributes:
                inner = max(kind, ARTICLE)
            else:
                inner = kind
            if inner != kind:
                end_line()
            section = open_tags[-1][2] if open_tags else 0
            if name in SECTION_TAGS:
                n_sections += 1
                section = n_sections
            open_tags.append((name, inner, section))
        kind, section = open_tags[-1][1:] if open_tags else (UNSURE, 0)
    piece.append(source[at:])
    end_line()
    return lines, kinds, sections


def _prefix_lengths(a: list[int], b: list[int]) -> np.ndarray:
    """Length of the longest common subsequence of ``a`` with each prefix of ``b``, by bit vectors."""
    places: dict[int, int] = {}
    for j, x in enumerate(b):
        places[x] = places.get(x, 0) | 1 << j
    row = full = (1 << len(b)) - 1
    for x in a:
        match = row & places.get(x, 0)
        row = ((row + match) | (row - match)) & full
    bits = np.unpackbits(np.frombuffer(row.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")[: len(b)]
    return np.append(0, np.cumsum(1 - bits.astype(np.int64)))


def common_lines(a: list[int], b: list[int]) -> list[tuple[int, int]]:
    """Places of one longest common subsequence in both lists, in memory that grows with their length."""
    found: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        i, k, j, m = todo.pop()
        while i < k and j < m and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < k and j < m and a[k - 1] == b[m - 1]:
            k, m = k - 1, m - 1
            found.append((k, m))
        if i >= k or j >= m:
            continue
        if k - i == 1:
            if a[i] in b[j:m]:
                found.append((i, b.index(a[i], j, m)))
            continue
        half = (i + k) // 2
        ahead = _prefix_lengths(a[i:half], b[j:m])
        behind = _prefix_lengths(a[half:k][::-1], b[j:m][::-1])[::-1]
        cut = j + int(np.argmax(ahead + behind))
        todo += [(i, half, j, cut), (half, k, cut, m)]
    return sorted(found)


def _line_hashes(lines: list[str]) -> list[int]:
    return [xxhash.xxh64_intdigest(line) - (1 << 63) for line in lines]


def _shared(pages: Iterator[tuple]) -> Iterator[tuple[int, list[int]]]:
    """For each two successive pages of one host, ``(key, lines)`` that they share, for both.

    Lines of both articles do not count if they are half of the shorter article or more: it is a copy then.
    """
    before = None
    for page in pages:
        # A page that equals its neighbour line by line says nothing about either's frame.
        if before and before[1] == page[1] and list(before[2]) != list(page[2]):
            a, b = before[3], page[3]
            # An article's line in the frame of its neighbour is a link to it.
            pairs = [(i, j) for i, j in common_lines(list(before[2]), list(page[2])) if min(a[i], b[j]) >= 0 or max(a[i], b[j]) <= 0]
            inside = sum(a[i] for i, j in pairs if a[i] > 0 and b[j] > 0)
            if 2 * inside >= min(sum(x for x in sizes if x > 0) for sizes in (a, b)):
                pairs = [(i, j) for i, j in pairs if a[i] <= 0 or b[j] <= 0]
            if pairs:
                yield before[0], [i for i, _ in pairs]
                yield page[0], [j for _, j in pairs]
        before = page


_PAGE = ["key", "host", "lines", "sizes"]


def _hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each page's lines as hashes, and their sizes: characters in an article, -1 in a marked frame, else 0."""
    size = lambda line, kind: len(line) if kind == ARTICLE else -1 if kind in (NAMED_FRAME, FRAME) else 0
    for frame in frames:
        pages = [page_lines(source) for source in frame["html"]]
        frame["lines"] = [_line_hashes(lines) for lines, _, _ in pages]
        frame["sizes"] = [list(map(size, lines, kinds)) for lines, kinds, _ in pages]
        yield frame[["key", "host", "path", "lines", "sizes"]]


def _difference(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Shared lines of neighbours in this partition, and the partition's first and last page."""
    part, last = TaskContext.get().partitionId(), None
    for frame in frames:
        pages = list(frame[_PAGE].itertuples(index=False, name=None))
        if not pages:
            continue
        out = [(key, shared, -1, None, None, None) for key, shared in _shared(([last] if last else []) + pages)]
        if last is None:
            out.append((pages[0][0], None, 2 * part, *pages[0][1:]))
        last = pages[-1]
        yield pd.DataFrame(out, columns=["key", "shared", "edge", *_PAGE[1:]])
    if last is not None:
        yield pd.DataFrame([(last[0], None, 2 * part + 1, *last[1:])], columns=["key", "shared", "edge", *_PAGE[1:]])


def neighbour_lines(pages: DataFrame) -> DataFrame:
    """``key`` and ``shared``: numbers of the lines that a page shares with a neighbour on its host.

    ``pages`` has ``key``, ``host``, ``path`` and ``html``.  Pages of one key are copies and count once,
    at their first path.  Pages are sorted over all partitions, so a
    host of any size is spread over many tasks; pairs that a partition border parts are compared from
    the borders' pages alone.
    """
    lines = pages.mapInPandas(_hashed, "key long, host string, path string, lines array<long>, sizes array<int>")
    least = F.min_by(F.struct("host", "path", "lines", "sizes"), F.struct("host", "path")).alias("page")
    lines = lines.filter("size(lines) > 0").groupBy("key").agg(least).select("key", "page.*")
    ordered = lines.repartitionByRange("host", "path", "key").sortWithinPartitions("host", "path", "key")
    schema = "key long, shared array<int>, edge int, host string, lines array<long>, sizes array<int>"
    found = stored(ordered.mapInPandas(_difference, schema), "shared-lines")
    edges = found.filter("edge >= 0")
    order = Window.orderBy("edge")  # two pages for each partition
    after = F.lead(F.struct(*_PAGE)).over(order)
    borders = edges.select("edge", *_PAGE, after.alias("next")).filter("edge % 2 = 1 and next is not null and next.host = host")

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for row in frame.itertuples(index=False):
                following = row.next if isinstance(row.next, dict) else row.next.asDict()
                out += _shared(iter([tuple(getattr(row, c) for c in _PAGE), tuple(following[c] for c in _PAGE)]))
            yield pd.DataFrame(out, columns=["key", "shared"])

    both = found.filter("edge < 0").select("key", "shared").unionByName(borders.mapInPandas(compare, "key long, shared array<int>"))
    return both.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_set("shared"))).alias("shared"))


def main_text(source: str | None, shared: list[int] | None) -> str:
    """The page's main text, given the lines it shares with its neighbours.

    If markup names an article, the text is that article without the sections of which every line is
    shared; the section with the most text stays.  Otherwise it is every line that is neither shared nor
    in a marked frame.  A page that would lose all its lines that way keeps the shared ones.
    """
    lines, kinds, sections = page_lines(source)
    wanted = ARTICLE if ARTICLE in kinds else UNSURE
    inside = [i for i, kind in enumerate(kinds) if kind == wanted]
    common = set(() if shared is None else shared)
    if wanted == ARTICLE:
        sizes: dict[int, int] = {}
        for i in inside:
            sizes[sections[i]] = sizes.get(sections[i], 0) + len(lines[i])
        own = {sections[i] for i in inside if i not in common} | {max(sizes, key=sizes.get)}
        return " ".join(lines[i] for i in inside if sections[i] in own)
    return " ".join(lines[i] for i in [i for i in inside if i not in common] or inside)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (code points) of every row of ``pages``.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Null or empty HTML
    gives empty text.  Pages without a URL count as one host.  Repeated rows give repeated results.
    """
    host = url_host(F.col("url"))
    keyed = pages.select("page_id", "url", "html", F.xxhash64(host, "html").alias("key"))
    located = keyed.select("key", host.alias("host"), url_path(F.col("url")).alias("path"), "html")
    shared = stored(neighbour_lines(located), "page-frames")

    def extract(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["text"] = [main_text(source, lines) for source, lines in zip(frame["html"], frame["shared"])]
            yield frame[["page_id", "url", "text"]]

    joined = keyed.join(small(shared), "key", "left").select("page_id", "url", "html", "shared")
    return joined.mapInPandas(extract, "page_id long, url string, text string").withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every row of ``pages``."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
