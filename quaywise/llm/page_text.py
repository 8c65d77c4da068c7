"""Extract the main text of web pages.

A page is read as a stream of parser events and cut into lines at block elements. A
line's score is its text length per tag; the scores are smoothed along the page and
split into two clusters, and the high cluster marks content regions. The page part that
holds most of that content is returned whole, with its short lines, but without the parts
that serve the site rather than the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.sources.tables import parquet_table

SMOOTHING = 1.0  # standard deviation of the Gaussian, in lines
ROWS_PER_BATCH = 500

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog dir div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    optgroup option p pre search section summary table tbody td tfoot th thead tr ul""".split())
REGIONS = frozenset("article main section div td body html".split())
DROPPED = frozenset("""aside button canvas dialog footer form head iframe menu nav noscript object
    script search select style svg template textarea title""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in class, id or role attributes that mark parts outside the article, however long they are.
OTHER_TEXT = frozenset("""ad ads advert advertisement advertising adsense breadcrumb breadcrumbs comment comments
    complementary contentinfo cookie cookies consent disqus footer gdpr menu navbar navigation nav newsletter
    pagination promo promoted promotion recommended related replies reply sponsor sponsored subscribe""".split())
#: Words that do so too, but also name frames around a whole page.
PAGE_PARTS = frozenset("banner modal notice notices popup search share sharing sidebar signup social toolbar widget".split())
#: Before such a word these say what a part has beside it, as in ``has-sidebar``.
BESIDE = frozenset("has have with no without hide show".split())
#: A ``<p>`` ends at the start of these, as browsers read it.
ENDS_PARAGRAPH = BLOCKS - {"body", "html", "td", "th", "tr", "tbody", "thead", "tfoot", "caption", "option",
                           "optgroup", "legend"}
SAME_KIND = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
             "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table div article section main body".split())
SPACE = re.compile(r"\s+")
WORD = re.compile(r"[a-z]+")


@dataclass
class Line:
    """One block of text: the region it stands in, and how many tags it took."""

    region: int
    parts: list[tuple[str, int]] = field(default_factory=list)  # with the service part around them
    tags: int = 0

    def text(self, kept: list[bool]) -> str:
        return SPACE.sub(" ", "".join(p for p, service in self.parts if kept[service])).strip()


@dataclass
class Element:
    tag: str
    dropped: bool
    region: int = 0
    service: int = 0


@dataclass
class Part:
    """A region or service part, by the number of the one around it (always a smaller one)."""

    around: int
    article: bool = False  # for regions: in an article or main element
    innermost: bool = False  # for regions: is itself such an element
    never: bool = False  # for service parts: certainly not the article


class LineReader(HTMLParser):
    """Collects the lines of a page outside dropped parts."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open = [Element("", False)]
        self.open_tags: Counter[str] = Counter()
        self.lines: list[Line] = [Line(0)]
        self.regions = [Part(0)]
        self.services = [Part(0)]

    def parse_html_declaration(self, i: int) -> int:
        """Read ``<![...>`` as a comment, as browsers do."""
        return self.parse_bogus_comment(i) if self.rawdata.startswith("<![", i) else super().parse_html_declaration(i)

    def break_line(self) -> None:
        top = self.open[-1].region
        if self.lines[-1].parts:
            self.lines.append(Line(top))
        else:
            self.lines[-1].region = top

    def close_to(self, depth: int) -> None:
        closed = [e.tag for e in self.open[depth:]]
        del self.open[depth:]
        self.open_tags.subtract(closed)
        if not BLOCKS.isdisjoint(closed):
            self.break_line()

    def close_last(self, tags: set[str] | frozenset[str], scope: frozenset[str]) -> None:
        """Close the innermost open element among ``tags`` unless a ``scope`` element is nearer."""
        if not any(self.open_tags[tag] for tag in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                return self.close_to(depth)
            if self.open[depth].tag in scope:
                return

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ENDS_PARAGRAPH:
            self.close_last({"p"}, SCOPES)
        if tag in SAME_KIND:
            self.close_last(SAME_KIND[tag], SCOPES)
        if tag == "body":  # a head left open ends here
            self.close_last({"head"}, frozenset())
        parent = self.open[-1]
        self.lines[-1].tags += 1
        if tag in EMPTY:
            if tag == "hr":
                self.break_line()
            elif tag == "br" and not parent.dropped:
                self.lines[-1].parts.append((" ", parent.service))
            return
        element = Element(tag, parent.dropped or tag in DROPPED or self.outside_article(tag, attrs),
                          parent.region, parent.service)
        words = set() if element.dropped else self.service_words(tag, attrs)
        if words:
            self.services.append(Part(parent.service, never=not OTHER_TEXT.isdisjoint(words)))
            element.service = len(self.services) - 1
        if tag in REGIONS:
            whole = tag in ("article", "main")
            self.regions.append(Part(parent.region, whole or self.regions[parent.region].article, whole))
            element.region = len(self.regions) - 1
        self.open.append(element)
        self.open_tags[tag] += 1
        if tag in BLOCKS:
            self.break_line()

    def outside_article(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("body", "html", "article", "main"):
            return False
        if tag == "header":  # an article may have a header of its own
            return not self.regions[self.open[-1].region].article
        return any(name == "hidden" or (name == "aria-hidden" and value == "true") for name, value in attrs)

    def service_words(self, tag: str, attrs: list[tuple[str, str | None]]) -> set[str]:
        """What a part's names say about it, if that is outside the article."""
        found = set()
        for name, value in attrs if tag not in ("body", "html", "main", "header") else ():
            if name in ("class", "id", "role") and value:
                for one in re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower().split():
                    words = WORD.findall(one)
                    found.update(w for before, w in zip(["", *words], words, strict=False) if before not in BESIDE)
        return found & (OTHER_TEXT if tag == "article" else OTHER_TEXT | PAGE_PARTS)

    def handle_endtag(self, tag: str) -> None:
        self.lines[-1].tags += 1
        scope = frozenset() if tag in BLOCKS or tag in DROPPED else BLOCKS
        self.close_last({tag}, scope)

    def handle_data(self, data: str) -> None:
        if not self.open[-1].dropped:
            self.lines[-1].parts.append((data, self.open[-1].service))


def with_inner(parts: list[Part], chosen: list[bool]) -> list[bool]:
    """Which parts are chosen or lie in a chosen one."""
    for number, part in enumerate(parts[1:], start=1):
        chosen[number] = chosen[number] or chosen[part.around]
    return chosen


def sums_with_inner(parts: list[Part], sizes: list[int]) -> list[int]:
    """Each part's size with all parts in it."""
    for number in range(len(parts) - 1, 0, -1):
        sizes[parts[number].around] += sizes[number]
    return sizes


def smoothed(values: list[float], deviation: float = SMOOTHING) -> list[float]:
    """Gaussian smoothing; at the ends the weights that remain are scaled up."""
    reach = math.ceil(3 * deviation)
    weights = [math.exp(-(k * k) / (2 * deviation * deviation)) for k in range(-reach, reach + 1)]
    out = []
    for i in range(len(values)):
        near = [(weights[k + reach], values[i + k]) for k in range(-reach, reach + 1) if 0 <= i + k < len(values)]
        out.append(sum(w * v for w, v in near) / sum(w for w, _ in near))
    return out


def threshold(values: list[float]) -> float:
    """The middle between two clusters of values (two-means from the extremes)."""
    low, high = min(values), max(values)
    for _ in range(50):
        middle = (low + high) / 2
        below, above = [v for v in values if v <= middle], [v for v in values if v > middle]
        new = (sum(below) / len(below), sum(above) / len(above)) if above else (low, high)
        if new == (low, high):
            break
        low, high = new
    return (low + high) / 2


def scored(lines: list[tuple[Line, str]]) -> tuple[list[float], float]:
    """Smoothed text length per tag of each line, and the score from which on it is content."""
    scores = smoothed([len(text) / max(line.tags, 1) for line, text in lines])
    return scores, threshold(scores)


def kept_services(reader: LineReader) -> list[bool]:
    """Which service parts to read: only frames that hold most of what could be the article."""
    services = reader.services
    never = with_inner(services, [part.never for part in services])
    possible = [not n for n in never]
    lines = [(line, text) for line in reader.lines if (text := line.text(possible))] if len(services) > 1 else []
    sizes = [0] * len(services)
    if lines:
        scores, limit = scored(lines)
        for (line, _), score in zip(lines, scores, strict=True):
            for part, service in line.parts if score >= limit else ():
                sizes[service] += len(part.strip()) * possible[service]
    sizes = sums_with_inner(services, sizes)
    left_out = [number > 0 and (never[number] or 2 * size <= sizes[0]) for number, size in enumerate(sizes)]
    return [not out for out in with_inner(services, left_out)]


def main_text(html: str | None) -> str:
    """The page's article: blocks in page order, two line breaks between them."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    kept, regions = kept_services(reader), reader.regions
    lines = [(line, text) for line in reader.lines if (text := line.text(kept))]
    if not lines:
        return ""
    scores, limit = scored(lines)
    content = [0] * len(regions)
    for (line, text), score in zip(lines, scores, strict=True):
        content[line.region] += len(text) * (score >= limit)
    in_articles = sum(size for size, region in zip(content, regions, strict=True) if region.article)
    content = sums_with_inner(regions, content)
    chosen = [region.innermost and size > 0 for size, region in zip(content, regions, strict=True)]
    if 2 * in_articles <= content[0]:  # the innermost part that still holds nearly all content
        widest = max(number for number, size in enumerate(content) if size >= 0.9 * content[0])
        chosen = [number == widest for number in range(len(regions))]
    chosen = with_inner(regions, chosen)
    return "\n\n".join(text for line, text in lines if chosen[line.region])


def extract_pages(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages`` (page_id, url, html).

    Other columns are ignored; a NULL page counts as empty and gives an empty text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.iloc[at:at + ROWS_PER_BATCH]
                yield part[["page_id", "url"]].assign(text=[main_text(h) for h in part["html"]])

    return pages.select("page_id", "url", "html").mapInPandas(
        run, "page_id bigint, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_pages(parquet_table(spark, source_dir, "pages"))
