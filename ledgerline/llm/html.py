"""Extract the main text of web pages."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import number_rows, ship_code, stored
from ledgerline.llm.urlfilter import host_and_path

MAIN = {"article", "main"}
# Elements that never hold main text; a header inside the article does.
ASIDE = set(
    "head title nav footer aside form script style noscript template button select textarea "
    "iframe object svg canvas dialog menu".split()
)
# Words in a class, id or role that mark the same; inside the article only as a whole name.
ASIDE_WORDS = (
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|comments?|sidebar|menu|"
    r"nav\w*|breadcrumbs?|footer|share|social|related|newsletter|popup|modal)"
)
# Inside the article also names that begin with one of these, such as ad-slot.
ASIDE_STARTS = r"(?:ads?|advert\w*|sponsor\w*|promo\w*|cookies?|consent|comments?|share|social|newsletter|popup|modal)"
ASIDE_NAME = re.compile(rf"(?:^|[\s_-]){ASIDE_WORDS}(?:$|[\s_-])", re.IGNORECASE)
WHOLE_ASIDE_NAME = re.compile(rf"(?:^|\s)(?:{ASIDE_WORDS}(?:$|\s)|{ASIDE_STARTS}[_-])", re.IGNORECASE)
INLINE = set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr br".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose end tag may be left out, and the start tags that end them.
ENDED_BY = {
    "p": set(
        "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
        "header hr li main menu nav ol p pre section table ul".split()
    ),
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
}
UNFINISHED_TAG = re.compile(r"<[A-Za-z/!?][^>]*\Z")


class _Blocks(HTMLParser):
    """Text blocks of a page: (text, whether it lies inside the article, innermost element named as furniture)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, bool, int]] = []
        self.open: list[tuple[str, bool, bool, int]] = []  # tag, aside, main, named
        self.text: list[str] = []
        # Named elements from 1 on: the next one around each, and how deep it lies.
        self.outer, self.depth = [0], [0]
        # Innermost named element around the article: of all articles, the first with the fewest.
        self.around: int | None = None

    def _state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        aside, main, named = self._state()
        if text and not aside:
            self.blocks.append((text, main, named))
        self.text.clear()

    def end_omitted(self, tag: str) -> None:
        """Close the elements that a start tag ends, with inline ones left open in them."""
        while True:
            inner = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] not in INLINE), None)
            if inner is None or tag not in ENDED_BY.get(self.open[inner][0], ()):
                return
            del self.open[inner:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.text.append(" ")
        if tag not in INLINE:
            self.end_block()
            self.end_omitted(tag)
        if tag in VOID:
            return
        aside, main, named = self._state()
        aside = aside or tag in ASIDE or (tag == "header" and not main)
        name = WHOLE_ASIDE_NAME if main or tag in MAIN else ASIDE_NAME
        if tag not in ("html", "body") and any(k in ("class", "id", "role") and v and name.search(v) for k, v in attrs):
            self.outer.append(named)
            self.depth.append(self.depth[named] + 1)
            named = len(self.outer) - 1
        if tag in MAIN and not aside and (self.around is None or self.depth[named] < self.depth[self.around]):
            self.around = named
        self.open.append((tag, aside, main or tag in MAIN, named))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        if not self._state()[0]:
            self.text.append(data)


def page_blocks(html: str | None) -> list[tuple[str, bool]]:
    """Blocks outside menus, adverts and the like, with white space made single.

    An element around the article is no furniture, whatever its name.
    """
    parser = _Blocks()
    parser.feed(UNFINISHED_TAG.sub("", html or ""))
    parser.close()
    parser.end_block()
    at = parser.around or 0
    around = {0, at}
    while at:
        at = parser.outer[at]
        around.add(at)
    return [(text, main) for text, main, named in parser.blocks if named in around]


def shared_lines(a: list, b: list) -> set[int]:
    """Positions in ``a`` of a longest common subsequence of two lists of lines."""
    head = 0
    while head < min(len(a), len(b)) and a[head] == b[head]:
        head += 1
    tail = 0
    while tail < min(len(a), len(b)) - head and a[-1 - tail] == b[-1 - tail]:
        tail += 1
    found = {*range(head), *range(len(a) - tail, len(a))}
    where: dict[str, list[int]] = defaultdict(list)
    for j in range(len(b) - tail - 1, head - 1, -1):
        where[b[j]].append(j)
    # Smallest end in b of a common subsequence of each length, and its chain.
    ends: list[int] = []
    chains: list[tuple | None] = []
    for i in range(head, len(a) - tail):
        for j in where.get(a[i], ()):
            at = bisect_left(ends, j)
            chain = (i, chains[at - 1] if at else None)
            ends[at : at + 1] = [j]
            chains[at : at + 1] = [chain]
    chain = chains[-1] if chains else None
    while chain:
        found.add(chain[0])
        chain = chain[1]
    return found


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars.

    Every page is compared with the one whose URL path comes nearest on the
    same host and that is no copy: lines common to both, by longest common
    subsequence, are the site's furniture.  Landmarks then correct this: lines
    in an article stay, also shared ones, and menus, adverts, forms and
    comments go, also those of one page only.

    Null and empty pages give an empty text.  Repeated rows are kept.
    """
    ship_code(pages.sparkSession)
    parsed_type = "page_id long, url string, lines array<string>, main array<boolean>"

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [page_blocks(h) for h in batch.column("html").to_pylist()]
            lines = pa.array([[t for t, _ in page] for page in blocks], pa.list_(pa.string()))
            main = pa.array([[m for _, m in page] for page in blocks], pa.list_(pa.bool_()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), lines, main], ["page_id", "url", "lines", "main"]
            )

    source = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"))
    parsed = stored(source.mapInArrow(parse, parsed_type), "blocks")
    host, path = host_and_path(F.col("url"))
    keyed = parsed.withColumns({"host": host, "path": path, "content": F.xxhash64("lines", "main")})
    outside = F.filter("shared", lambda i: ~F.get("main", i))
    furniture = _shared_with_neighbour(keyed).select("host", "content", outside.alias("gone")).filter(F.size("gone") > 0)
    same = F.col("p.host").eqNullSafe(F.col("f.host")) & (F.col("p.content") == F.col("f.content"))
    left = F.filter("lines", lambda x, i: ~F.array_contains(F.coalesce("gone", F.array().cast("array<int>")), i))
    return (
        keyed.alias("p")
        .join(stored(furniture, "furniture").alias("f"), same, "left")
        .select("page_id", "url", F.array_join(left, "\n").alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )


def _shared_with_neighbour(keyed: DataFrame) -> DataFrame:
    """Positions of the lines that the nearest other page of the host has too: host, content, main, shared.

    Copies of a page on one host count as one page, at the first of their
    paths, so that no page is compared with its own copy.  Pages with lines
    outside an article are compared among themselves, as are the others.
    """
    once = (
        keyed.select("host", "path", "content", "main", F.transform("lines", lambda x: F.xxhash64(x)).alias("lines"))
        .groupBy("host", "content")
        .agg(F.min("path").alias("path"), F.first("lines").alias("lines"), F.first("main").alias("main"))
        .withColumn("unsure", F.exists("main", lambda m: ~m))
    )
    numbered = number_rows(once, "host", "unsure", "path", "content")

    def beside(step: int, name: str) -> DataFrame:
        return numbered.select(
            (F.col("row_no") + step).alias("row_no"),
            F.struct("host", "unsure").alias(f"{name}_site"),
            F.struct("path", "lines").alias(name),
        )

    def near(name: str) -> Column:
        same_site = F.col(f"{name}_site") == F.struct("host", "unsure")
        return F.when(same_site, F.levenshtein(F.col(f"{name}.path"), F.col("path")))

    other = F.when(near("after") < F.coalesce(near("before"), F.lit(1 << 30)), F.col("after.lines")).when(
        near("before").isNotNull(), F.col("before.lines")
    )
    paired = (
        numbered.join(beside(1, "before"), "row_no", "left")
        .join(beside(-1, "after"), "row_no", "left")
        .select("host", "content", "main", "lines", other.alias("other"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = zip(batch.column("lines").to_pylist(), batch.column("other").to_pylist(), strict=True)
            shared = pa.array([sorted(shared_lines(lines, other or [])) for lines, other in pages], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], shared], ["host", "content", "main", "shared"])

    return paired.mapInArrow(compare, "host string, content long, main array<boolean>, shared array<int>")
