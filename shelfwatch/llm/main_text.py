"""The main text of web pages, by differencing each page with its nearest neighbour.

Pages of one site share menus, notices and footers. Each page is paired with the
page of its host whose URL path is nearest and whose text is not the same. Their
text lines outside article elements are aligned by longest common subsequence,
and shared lines are deleted. Markup overrules the alignment in two places only:
an article element keeps its lines even where another page quotes them, and
elements that can only be furniture are left out with all they hold.

Pages are divided into stretches of the order by host, path and page_id. Each
stretch also gets the pages beyond its ends that its own are compared with, so
the result does not depend on where it was cut.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.tables import saved

ARTICLE = {"article", "main"}
FURNITURE = set("head nav menu footer aside form script style noscript template iframe svg canvas object button select textarea dialog audio video".split())
BREAKS = ARTICLE | set(
    "address aside blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr "
    "html legend li menu nav ol p pre section summary table tbody tfoot thead tr ul".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Words in a class or id, and roles, that mark page furniture.
LABELS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice popup promo promotion related replies respond share sidebar social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Elements that hold blocks; a heading, paragraph or phrase is text, whatever its class or id says.
CONTAINERS = set("div section ul ol dl table details figure fieldset center address".split())
# Inside an article a class must say nothing else than furniture ("share-buttons", not "share-price"), and an id is mostly a section's name.
PLAIN = set("area bar block box body btn button buttons container content form group inner item items link links list outer section signup slot unit widget wrap wrapper".split())
COMMENTS = set("comment comments disqus replies respond".split())
ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())


class _Lines(HTMLParser):
    """Text lines of a page, each marked a (in the article), f (furniture) or o (open)."""

    def __init__(self, left_open: frozenset[int] = frozenset(), read_forms: bool = False) -> None:
        """left_open: the numbers of start tags without an end tag; read_forms: whether a form can hold the text."""
        super().__init__(convert_charrefs=True)
        self.left_open = left_open
        self.read_forms = read_forms
        self.tags = 0
        self.unclosed: dict[str, list[int]] = {}
        self.lines: list[str] = []
        self.marks: list[str] = []
        self.text: list[str] = []
        self.article = 0
        self.skipped, self.depth = "", 0
        self.ends = False  # whether the skipped element was left open, and so ends at the next article
        self.inner = 0  # open article elements inside the skipped element
        self.hidden = False  # whether the skipped element has held an article

    def flush(self) -> None:
        line = " ".join("".join(self.text).split())
        self.text.clear()
        if line:
            self.lines.append(line)
            self.marks.append("f" if self.skipped else "a" if self.article else "o")

    def furniture(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag == "form" and self.read_forms:
            return False
        if tag in FURNITURE or tag == "header" and not self.article:
            return True
        for name, value in attrs:
            if value and name == "role" and value.lower() in ROLES and tag not in ("html", "body") and tag not in ARTICLE:
                return True
            if value and name in ("class", "id") and tag in CONTAINERS and self.labelled(name, value.lower()):
                return True
        return False

    def labelled(self, name: str, value: str) -> bool:
        """Whether a container's class or id marks it as furniture."""
        if not self.article:
            return not LABELS.isdisjoint(re.split(r"[^a-z0-9]+", value))
        known = LABELS if name == "class" else COMMENTS
        words = [set(re.split(r"[^a-z0-9]+", label)) for label in value.split()]
        return any(w & known and w <= known | PLAIN for w in words)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BREAKS or tag in FURNITURE:
            self.flush()
        elif tag in ("br", "td", "th"):
            self.text.append(" ")
        if tag in VOID:
            return
        self.tags += 1
        self.unclosed.setdefault(tag, []).append(self.tags)
        if self.skipped:
            if tag == self.skipped:
                self.depth += 1
            elif tag == "body" or tag in ARTICLE and not self.article and (self.ends or self.skipped == "form"):
                self.skipped = ""
            elif tag in ARTICLE:
                self.inner += 1
                self.hidden = self.hidden or not self.article
        if not self.skipped and self.furniture(tag, attrs):
            self.flush()
            self.skipped, self.depth, self.ends, self.inner, self.hidden = tag, 1, self.tags in self.left_open, 0, False
        elif not self.skipped and tag in ARTICLE:
            self.article += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BREAKS or tag == self.skipped:
            self.flush()
        if self.unclosed.get(tag):
            self.unclosed[tag].pop()
        if self.skipped:
            if tag == self.skipped:
                self.depth -= 1
                if not self.depth:
                    self.skipped = ""
            elif tag in ARTICLE and self.inner:
                self.inner -= 1
            elif tag in ARTICLE and self.article:  # an element left open inside the article ends with it
                self.skipped = ""
                self.article -= 1
        elif tag in ARTICLE and self.article:
            self.article -= 1

    def handle_data(self, data: str) -> None:
        self.text.append(data)


def page_lines(html: str | None) -> tuple[str, str]:
    """The text lines of a page joined by line feeds, and one mark for each."""
    parser = _parsed(html or "", frozenset())
    if parser.skipped and parser.hidden:  # furniture without an end tag would hide the article after it
        parser = _parsed(html or "", frozenset(n for found in parser.unclosed.values() for n in found))
    if parser.lines and set(parser.marks) == {"f"}:  # a form around the whole page hides all of it
        parser = _parsed(html or "", parser.left_open, read_forms=True)
    return "\n".join(parser.lines), "".join(parser.marks)


def _parsed(html: str, left_open: frozenset[int], read_forms: bool = False) -> _Lines:
    parser = _Lines(left_open, read_forms)
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser


def shared_lines(a: list[str], b: list[str]) -> set[int]:
    """Positions in a of a longest common subsequence of a and b (Hunt-Szymanski: fast where few lines match)."""
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    last: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            k = bisect_left(ends, j)
            step = (i, last[k - 1] if k else None)
            if k == len(ends):
                ends.append(j)
                last.append(step)
            else:
                ends[k], last[k] = j, step
    found, step = set(), last[-1] if last else None
    while step:
        found.add(step[0])
        step = step[1]
    return found


def _common(a: list[str], b: list[str]) -> int:
    """How many leading segments two paths share."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _beside(hosts: list[str], content: list[int], order: range) -> list[int | None]:
    """For each page, the last one of its host before it in this order that is no copy of it."""
    found: list[int | None] = [None] * len(content)
    previous = None
    for i in order:
        if previous is not None and hosts[previous] == hosts[i]:
            found[i] = previous if content[previous] != content[i] else found[previous]
        previous = i
    return found


def nearest_pages(hosts: list[str], paths: list[list[str]], content: list[int]) -> list[int | None]:
    """For each page in order of host and path, the neighbour to compare it with.

    Copies are passed over, as they would share all of its text. Of the pages on
    both sides, it is the one that shares more leading segments; the earlier one
    of two alike.
    """
    n = len(paths)
    sides = zip(_beside(hosts, content, range(n)), _beside(hosts, content, range(n - 1, -1, -1)))
    return [max((j for j in near if j is not None), key=lambda j: (_common(paths[i], paths[j]), -j), default=None) for i, near in enumerate(sides)]


# What pages are ordered by; content is a hash of the text outside furniture, alike for copies.
ORDER = ["host", "path", "page_id", "content"]
Place = tuple[str, str, tuple, int]


def _place(host: str, path: str, page_id: object, content: int) -> Place:
    """A page's place in the order, which is Spark's: nulls first."""
    return host, path, (page_id is not None, page_id), content


def _content(lines: str, marks: str) -> int:
    text = "\n".join(line for line, m in zip(lines.split("\n"), marks) if m != "f")
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        content = pa.array([_content(*page_lines(x.as_py())) for x in batch.column("html")], pa.int64())
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ORDER[:3]], content], ORDER)


def _ends(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Cut sorted places into stretches; of each, the first and last page and the nearest to them with another host or text."""
    for batch in batches:
        for start in range(0, len(batch), most):
            part = batch.slice(start, most)
            kinds = list(zip(part.column("host").to_pylist(), part.column("content").to_pylist()))
            last = len(kinds) - 1
            other = (next((i for i in order if kinds[i] != kinds[order[0]]), order[0]) for order in (range(last + 1), range(last, -1, -1)))
            rows = part.take(pa.array(sorted({0, last, *other})))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(range(len(rows)), pa.int32())], [*ORDER, "nth"])


def _beyond(stretches: list[list[Place]]) -> Iterator[tuple[Place, int]]:
    """For each stretch in order, the last page before it that its first page can be compared with, and the stretch's number."""
    near: list[Place] = []  # the last page so far, and the last one of its host with another text
    for k, ends in enumerate(stretches):
        if near and near[0][0] == ends[0][0]:
            yield from ((place, k) for place in [x for x in near if x[3] != ends[0][3]][:1])
        for place in ends:
            if near and near[0][0] != place[0]:
                near = []
            near = [place, *(near[1:] if near and near[0][3] == place[3] else near[:1])]


class Stretches:
    """Where each page goes: to its own stretch, and to those whose pages are compared with it."""

    def __init__(self, ends: list[list[Place]]):
        ends = sorted(ends)
        self.firsts = [x[0] for x in ends]
        self.also: dict[Place, set[int]] = {}
        for place, k in _beyond(ends):
            self.also.setdefault(place, set()).add(k)
        for place, k in _beyond([x[::-1] for x in reversed(ends)]):
            self.also.setdefault(place, set()).add(len(ends) - 1 - k)

    def of(self, place: Place) -> list[int]:
        """The page's own stretch comes first."""
        return [max(0, bisect_right(self.firsts, place) - 1), *self.also.get(place, ())]


def _parse(batches: Iterator[pa.RecordBatch], stretches: Stretches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parsed = [page_lines(x.as_py()) for x in batch.column("html")]
        content = [_content(*p) for p in parsed]
        to = [stretches.of(_place(*x)) for x in zip(*[batch.column(c).to_pylist() for c in ORDER[:3]], content)]
        rows = pa.array([i for i, ks in enumerate(to) for _ in ks], pa.int64())
        added = {
            "content": pa.array(content, pa.int64()), "lines": pa.array([p[0] for p in parsed], pa.string()), "marks": pa.array([p[1] for p in parsed], pa.string()),
        }
        columns = {c: batch.column(c) for c in ("page_id", "url", "host", "path")} | added
        columns = {c: x.take(rows) for c, x in columns.items()}
        columns |= {"stretch": pa.array([k for ks in to for k in ks], pa.int32()), "own": pa.array([not n for ks in to for n in range(len(ks))], pa.bool_())}
        yield pa.RecordBatch.from_pydict(columns)


def _difference(pages: pa.Table) -> pa.Table:
    """Main text of the pages of one stretch."""
    places = [_place(*x) for x in zip(*[pages[c].to_pylist() for c in ORDER])]
    pages = pages.take(pa.array(sorted(range(len(places)), key=places.__getitem__), pa.int64()))
    lines = [x.split("\n") if x else [] for x in pages["lines"].to_pylist()]
    marks = pages["marks"].to_pylist()
    around = [[i for i, m in enumerate(ms) if m != "a"] for ms in marks]
    outside = [[ls[i] for i in at] for ls, at in zip(lines, around)]
    near = nearest_pages(pages["host"].to_pylist(), [x.split("/") for x in pages["path"].to_pylist()], pages["content"].to_pylist())
    own = [i for i, x in enumerate(pages["own"].to_pylist()) if x]
    texts = []
    for i in own:
        shared = {around[i][k] for k in shared_lines(outside[i], outside[near[i]])} if near[i] is not None else set()
        texts.append("\n\n".join(line for k, line in enumerate(lines[i]) if marks[i][k] != "f" and k not in shared))
    pages = pages.take(pa.array(own, pa.int64()))
    return pa.table({"page_id": pages["page_id"], "url": pages["url"], "text": pa.array(texts, pa.string())})


# The ends of all stretches are held in memory, so there are at most about so many of them.
MOST_STRETCHES = 20_000


def main_text(pages: DataFrame, stretch_rows: int = 200) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row of pages (page_id, url, html).

    Blocks are joined by an empty line, in page order, with white space inside
    a block turned into single spaces. A null or empty page has an empty text.
    Pages without a URL form one host. Pages are worked on in stretches of at
    most ``stretch_rows`` (or a 20,000th of all, if that is more), whose size
    has no effect on the text. Every page is parsed twice: once to find its
    place, so that the parsed pages need not be stored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*)?([^?#]*)", 1)
    located = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"), path.alias("path"))
    kind = pages.schema["page_id"].dataType.simpleString()
    order = f"host string, path string, page_id {kind}, content long"
    places = saved(located.select("host", "path", "page_id", "html").mapInArrow(_places, order).distinct(), "page-places")
    most = max(stretch_rows, -(-places.count() // MOST_STRETCHES))
    ends: list[list[Place]] = []
    for row in places.repartitionByRange(*ORDER).sortWithinPartitions(*ORDER).mapInArrow(lambda x: _ends(x, most), f"{order}, nth int").collect():
        if row.nth == 0:
            ends.append([])
        ends[-1].append(_place(*row[:4]))
    stretches = Stretches(ends)
    return (
        located.mapInArrow(lambda x: _parse(x, stretches), f"page_id {kind}, url string, host string, path string, content long, lines string, marks string, stretch int, own boolean")
        .groupBy("stretch")
        .applyInArrow(_difference, f"page_id {kind}, url string, text string")
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
