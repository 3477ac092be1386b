"""Main text of web pages, found through the template that pages of a host share.

Elements and blocks of text are the tokens of a page. Tokens that stand equally often on every
page of a host form a class. Classes that stand once on most pages are its template; as an
element's path contains those around it, they nest by their paths. Text in the same class as an
element is part of the template: it stands wherever the element does. A passage that many
articles quote has no such element, and stays. What lies between the template's tokens are
slots. The slot with the most running text that changes from page to page holds the articles.
It is extracted with the changing text around it, such as titles and introductions in elements
of their own.
"""

from __future__ import annotations

import html as entities
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from itertools import groupby

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentwise.llm.common import stored

#: Share of a host's pages that a template element stands on, and pages needed to tell.
MIN_SHARE = 0.5
MIN_PAGES = 3
#: Up to this many hosts, their slots are sent to every task instead of shuffling the pages.
BROADCAST_HOSTS = 200_000
#: Elements elsewhere on the page belong to the article if they have this share of its slot's words.
MIN_SIDE_SHARE = 0.1

#: Elements that structure a page, those without running text, and those within a line.
CONTAINERS = frozenset("body main article section div nav header footer aside form table td ul ol dl dialog".split())
SILENT = frozenset("nav header footer aside form button select dialog".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
    "sub sup time tt u var wbr".split())
#: Words in a class, id or role that mark what isn't part of an article.
BOILERPLATE = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disqus footer header login menu modal nav navbar navigation newsletter notice notices pager "
    "pagination popup promo promotion related search share sidebar signup social sponsor sponsored subscribe "
    "subscription toolbar".split())

#: Stands between blocks of text. It counts as white space.
BORDER = "\x1e"

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|title|svg|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|<[!?][^>]*>", re.IGNORECASE | re.DOTALL)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def pieces(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """Text of ``page`` in order as (path, silent, linked, text).

    ``path`` names the open containers, ``silent`` is set inside boilerplate, ``linked``
    inside links. Blocks are parted by ``BORDER``. Missing end tags are made up for. A form or
    an element marked as boilerplate isn't silent if it is a wrapper: if it holds most of the
    running text of the articles and main parts, or of the page if it has none.
    """
    parsed = list(_parsed(page))
    doubtful = {element for _, _, within, _, _, _ in parsed for element in within}
    if doubtful:
        running = [(within, core, len("".join(text.split()))) for _, silent, within, core, linked, text in parsed
                   if not silent and not linked]
        if any(core and size for _, core, size in running):
            running = [piece for piece in running if piece[1]]
        inside = Counter()
        for within, _, size in running:
            for element in within:
                inside[element] += size
        whole = sum(size for _, _, size in running)
        doubtful = {element for element in doubtful if 2 * inside[element] <= whole}
    for path, silent, within, _, linked, text in parsed:
        yield path, silent or not doubtful.isdisjoint(within), linked, text


def _parsed(page: str) -> Iterator[tuple[str, bool, tuple[int, ...], bool, bool, str]]:
    """Text of ``page`` as (path, silent, within, core, linked, text).

    ``within`` numbers the forms and marked elements around the text, ``core`` is set inside
    article and main elements without such a mark.
    """
    stack: list[tuple[str, str, bool, tuple[int, ...], bool]] = [("", "", False, (), False)]
    linked, at = False, 0
    for token in _TOKEN.finditer(page):
        _, path, silent, within, core = stack[-1]
        if token.start() > at:
            yield path, silent, within, core, linked, entities.unescape(page[at:token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "a":
            linked = not token["close"]
        if tag and tag not in INLINE:
            yield path, silent, within, core, linked, BORDER
        if tag not in CONTAINERS and tag not in SILENT:
            continue
        if token["close"]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
            if depth:
                del stack[depth:]
            continue
        names = " ".join(_MARKS.findall(token["attributes"])).lower()
        marks = re.findall("[a-z]+", names)
        name = ".".join([tag, *marks[:2]])
        # Within an article only the last word of a name tells: "reader-comments", but not "related-research".
        marked = tag != "body" and not BOILERPLATE.isdisjoint(re.findall(r"[a-z]+(?![a-z]|[-_]+[a-z])", names) if core else marks)
        if marked or tag == "form":
            within = (*within, token.start())
        # A form may be a wrapper, and an article's own header holds its title.
        silent = silent or (tag in SILENT and tag != "form" and not (core and tag == "header"))
        core = (core or tag in ("article", "main")) and not marked
        stack.append((tag, f"{path}/{name}", silent, within, core))
    if at < len(page):
        yield *stack[-1][1:], linked, entities.unescape(page[at:])


def blocks(found: Iterable[tuple[str, bool, bool, str]]) -> Iterator[tuple[str, str]]:
    """The path and text of every block in ``pieces`` that isn't silent, with single blanks."""
    for border, parts in groupby(found, lambda piece: piece[3] == BORDER):
        if not border:
            parts = list(parts)
            text = " ".join("".join(part[3] for part in parts).split())
            if text and not parts[0][1]:
                yield parts[0][0], text


def _number(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def main_text(page: str | None, slot: str | None, beside: Collection[str] = (), template: Collection[int] = ()) -> str:
    """The text in the slot of ``page``, with that directly in the elements ``beside`` it.

    A page without text in the slot is read by its article, main part or body. Blocks whose
    hashes are in ``template`` are left out.
    """
    spoken = [(f"{path}/", text) for path, text in blocks(pieces(page or "")) if not template or _number(text) not in template]
    filled = slot and any(path.startswith(f"{slot}/") for path, _ in spoken)
    areas = (lambda path: filled and (path.startswith(f"{slot}/") or path[:-1] in beside), lambda path: "/article" in path,
             lambda path: "/main" in path, lambda path: True)
    texts = (" ".join(text for path, text in spoken if inside(path)) for inside in areas)
    return next(filter(None, texts), "")


def page_tokens(pages: DataFrame) -> DataFrame:
    """The tokens of every page: elements by ``path``, and blocks of ``text`` (a hash) within them.

    Each has its ``times`` on the page, its ``words`` (of elements: their own outside links)
    and a hash of its ``content``. Blocks within article and main elements are no tokens, as
    these elements are extracted whole.
    """

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rows = []
            for host, page in zip(part["host"].to_pylist(), part["html"]):
                page = page.as_py() or ""
                number = _number(page)
                seen: dict[str, list] = {"": [0, []]}
                last = ""
                found = list(pieces(page))
                for path, silent, linked, text in found:
                    entry = seen.setdefault(path, [0, []])
                    # Coming from outside of an element means entering it once more.
                    entry[0] += path != last and not last.startswith(f"{path}/")
                    last = path
                    if not silent and not linked:
                        entry[1].append(text)
                for path, (times, texts) in seen.items():
                    words = "".join(texts).split()
                    rows.append({"host": host, "path": path, "page": number, "times": times, "words": len(words),
                                 "content": _number(" ".join(words))})
                loose = Counter(block for block in blocks(piece for piece in found if not piece[2])
                                if "/article" not in block[0] and "/main" not in block[0])
                rows += [{"host": host, "path": path, "text": _number(text), "page": number, "times": times,
                          "words": times * len(text.split()), "content": 0} for (path, text), times in loose.items()]
            yield pa.RecordBatch.from_pylist(rows, _TOKENS)

    return pages.select("host", "html").mapInArrow(
        scan, "host string, path string, text long, page long, times long, words long, content long")


_TOKENS = pa.schema([("host", pa.string()), ("path", pa.string()), ("text", pa.int64()), ("page", pa.int64()),
                     ("times", pa.int64()), ("words", pa.int64()), ("content", pa.int64())])


def token_classes(tokens: DataFrame) -> DataFrame:
    """Every token of a host with its ``class`` and whether it is part of the ``template``.

    Tokens of a class stand on the same pages equally often. The class is a sum of hashes, so
    that no list of pages is kept. Start and end tag make two tokens, so an element alone is a
    class; a block of text needs an element in its class.
    """
    counted = stored(tokens.groupBy("host", "path", "text").agg(
        F.count("*").alias("n_pages"),
        F.count(F.when(F.col("times") == 1, 1)).alias("n_once"),
        F.sum("words").alias("words"),
        F.approx_count_distinct("content").alias("contents"),
        F.sum(F.pmod(F.xxhash64("page", "times"), F.lit(1 << 40))).alias("class"),
    ))
    hosts = counted.filter("path = '' and text is null").select("host", F.col("n_pages").alias("host_pages"))
    common = (F.col("host_pages") >= MIN_PAGES) & (F.col("n_once") >= MIN_SHARE * F.col("host_pages"))
    marked = counted.join(hosts, "host").withColumn("common", common)
    with_element = marked.filter("common and text is null").select("host", "class").distinct().withColumn("valid", F.lit(True))
    return marked.join(with_element, ["host", "class"], "left").withColumn(
        "template", F.col("common") & F.coalesce("valid", F.lit(False))).drop("common", "valid", "host_pages")


def changing_elements(classes: DataFrame) -> DataFrame:
    """Per element: the ``words`` of its own that aren't part of the template, and whether it is."""
    constant = F.when(F.col("text").isNotNull() & F.col("template"), F.col("words")).otherwise(0)
    own = F.col("text").isNull()

    def of_element(column: str) -> Column:
        return F.max(F.when(own, F.col(column)))

    changes = (of_element("contents") > 1) | (of_element("n_pages") == 1)
    return classes.groupBy("host", "path").agg(
        F.when(changes, F.greatest(of_element("words") - F.sum(constant), F.lit(0))).otherwise(0).alias("words"),
        of_element("template").alias("template"))


def article_slots(elements: DataFrame) -> DataFrame:
    """``host`` and ``slot``: the path of the template element that holds the articles of a host."""
    template = elements.filter("template").select("host", F.col("path").alias("slot"))
    steps = F.split("path", "/")
    around = elements.filter("words > 0 and path <> ''").select("host", "path", "words", F.explode(F.transform(
        F.sequence(F.lit(2), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("slot"))
    # Text belongs to the innermost template element around it.
    owned = around.join(template, ["host", "slot"]).groupBy("host", "path").agg(
        F.max_by("slot", F.length("slot")).alias("slot"), F.first("words").alias("words"))
    best = owned.groupBy("host", "slot").agg(F.sum("words").alias("words")).groupBy("host").agg(
        F.max_by("slot", F.struct("words", "slot")).alias("slot"))
    # A slot inside an article or main element stands for all of it.
    whole = F.regexp_extract("slot", r"^(.*?/(?:article|main)[^/]*)(?:/|$)", 1)
    return best.select("host", F.when(whole != "", whole).otherwise(F.col("slot")).alias("slot"))


def texts_beside(elements: DataFrame, slots: DataFrame) -> DataFrame:
    """``host``, ``slot`` and ``beside``: paths of the other elements whose text belongs to the articles.

    Their text changes from page to page, and they are around the slot, or share an element
    below the body with it, or hold much text. An article or main element is complete.
    """
    joined = elements.join(slots, "host").withColumn("inside", F.expr("startswith(concat(path, '/'), concat(slot, '/'))"))
    sized = joined.filter("inside").groupBy("host").agg(F.sum("words").alias("slot_words"))
    around = F.regexp_extract("slot", "^(.*)/[^/]*$", 1)
    near = F.expr("startswith(slot, concat(path, '/'))") | (
        (F.size(F.split(around, "/")) > 2) & F.startswith(F.concat("path", F.lit("/")), F.concat(around, F.lit("/"))))
    beside = joined.join(sized, "host").filter(
        ~F.col("inside") & ~F.col("slot").rlike("/(article|main)") & (F.col("words") > 0)
        & (near | (F.col("words") >= MIN_SIDE_SHARE * F.col("slot_words")))
    ).groupBy("host").agg(F.collect_list("path").alias("beside"))
    return slots.join(beside, "host", "left")


def host_templates(tokens: DataFrame) -> DataFrame:
    """``host``, ``slot``, ``beside`` and ``template``: where the articles of a host are, and the constant text."""
    classes = stored(token_classes(tokens))
    elements = stored(changing_elements(classes))
    texts = classes.filter("template and text is not null").groupBy("host").agg(F.collect_set("text").alias("template"))
    return texts_beside(elements, stored(article_slots(elements))).join(texts, "host", "left")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (the main text, empty if none) of every page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Character references are decoded, white
    space becomes single blanks. A null html has no text. Pages without a host form a group
    of their own. Hosts with too few pages to show a template, and pages that differ from
    their host's, are read by their article, main or body element. Repeated rows stay.
    """
    hosted = pages.select("page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), _HOST, 1)).alias("host"))
    slots = stored(host_templates(page_tokens(hosted)))
    small = slots.count() <= BROADCAST_HOSTS
    joined = hosted.join(F.broadcast(slots) if small else slots, "host", "left")

    def scan(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = [main_text(page.as_py(), slot, beside or (), template and frozenset(template) or ()) for page, slot, beside, template
                     in zip(part["html"], *(part[c].to_pylist() for c in ("slot", "beside", "template")))]
            yield pa.RecordBatch.from_arrays([part["page_id"], part["url"], pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    id_type = pages.schema["page_id"].dataType.simpleString()
    return joined.select("page_id", "url", "html", "slot", "beside", "template").mapInArrow(
        scan, f"page_id {id_type}, url string, text string")
