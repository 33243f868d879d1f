"""Main text of web pages: markup rules and differencing against the nearest page.

Pages are parsed where they are read. Where the markup names an article, only its lines can
be text. Elsewhere, lines that the markup places in menus, footers, adverts and the like go.
Then every page is compared with the page of its host whose URL path is nearest: their lines
are aligned by longest common subsequence. A line that both share is boilerplate if enough
other pages of the host repeat it, and goes if it stands above or below the page's own text.
Within an article, that takes pages that hold the line outside theirs: what only articles
repeat, such as a licence, belongs to them. A passage that a few articles share stays. Only
hashes of lines are exchanged for this.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html import unescape
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendscope.llm.storage import materialize
from trendscope.operators.adoption import with_position

#: Different pages of a host that must hold a line before it counts as boilerplate. On a
#: host with fewer pages, all of them must.
RECURRENCE = 3
#: On a large host, so large a share of them must: a passage that a few articles quote stays.
RECURRING_SHARE = 0.2
#: Pages parsed at a time.
PAGES_AT_ONCE = 500

#: Elements whose content is no page text at all.
HIDDEN = ("script", "style", "noscript", "template", "title", "textarea", "svg", "iframe", "object", "math")
#: Elements that hold something other than the main text.
ASIDE = ("nav", "header", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "figcaption")
#: Elements that do not end a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = ("article", "main")
#: Words in class, id and role attributes that mark something other than the main text.
MARKERS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disclaimer"
    " footer header masthead menu modal nav navbar navigation newsletter notice popup promo related reply respond"
    " share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})\b(?:\"[^\"]*\"|'[^']*'|[^\"'>])*>.*?(?:</(?P=hidden)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<rest>(?:\"[^\"]*\"|'[^']*'|[^\"'>])*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMING = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)

#: Lines of a page: the text, and 1 inside an article, -1 in something else, 0 unknown.
Lines = list[tuple[str, int]]


def page_lines(html: str) -> Lines:
    """The text blocks of a page in order, with what the markup says about them."""
    lines: Lines = []
    parts: list[str] = []
    articles = 0
    aside, depth = "", 0
    last = 0

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, -1 if aside else int(articles > 0)))
        parts.clear()

    for token in TOKEN.finditer(html):
        parts.append(html[last : token.start()])
        last = token.end()
        name = (token["name"] or "").lower()
        if not name:
            continue
        if name in INLINE and not (token["rest"] and _marked(token["rest"])):
            if name == "br":
                parts.append(" ")
            if name != aside:
                continue
        else:
            end_block()
        closes = bool(token["close"])
        if name in ARTICLE:
            if aside and not closes:
                # An article never lies in a menu: the menu was left open.
                if name != aside:
                    aside, depth = "", 0
            articles = max(0, articles + (-1 if closes else 1)) if not aside else articles
        if aside:
            if name == aside and name not in VOID:
                depth += -1 if closes else 1
                if not depth:
                    end_block()
                    aside = ""
        elif not closes and name not in VOID and name not in ("html", "body", *ARTICLE):
            if name in ASIDE or _marked(token["rest"]):
                end_block()
                aside, depth = name, 1
    parts.append(html[last:])
    end_block()
    return lines


def _marked(attributes: str) -> bool:
    return any(
        not MARKERS.isdisjoint(re.split(r"[^a-z]+", value.lower())) for value in NAMING.findall(attributes)
    )


def common_lines(a: list, b: list) -> set[int]:
    """Positions in `a` of a longest common subsequence of `a` and `b`.

    Rows of the alignment table are whole numbers, one bit per line of `b`, so a page of
    n lines takes n steps and n * n / 8 bytes.
    """
    places: dict = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    rows = [row]
    for line in a:
        match = row & places.get(line, 0)
        row = ((row + match) | (row - match)) & full
        rows.append(row)
    # A zero bit at j in row i: the common subsequence of a[:i] and b[: j + 1] is one
    # longer than that of a[:i] and b[:j].
    found: set[int] = set()
    i, j = len(a), len(b)
    while i and j:
        if rows[i] >> (j - 1) & 1:
            j -= 1
        elif not rows[i - 1] >> (j - 1) & 1:
            i -= 1
        else:
            found.add(i - 1)
            i -= 1
            j -= 1
    return found


def line_hash(text: str) -> int:
    """A number for a line that is the same in every process, and never 0."""
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True) or 1


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The lines that markup leaves of each page.

    Where it names an article, they are the article's. `marks` has their hashes, `hashes`
    those of all lines in order, and `content` one for the page as a whole.
    """
    for table in batches:
        for at in range(0, len(table), PAGES_AT_ONCE):
            part = table.iloc[at : at + PAGES_AT_ONCE]
            rows = []
            for html in part["html"]:
                lines = page_lines(html)
                article = any(kind > 0 for _, kind in lines)
                hashes = [line_hash(text) for text, _ in lines]
                kept = [i for i, (_, kind) in enumerate(lines) if kind == int(article)]
                rows.append((article, [lines[i][0] for i in kept], [hashes[i] for i in kept], hashes, line_hash(repr(lines))))
            found = pd.DataFrame(rows, columns=["article", "lines", "marks", "hashes", "content"], index=part.index)
            yield pd.concat([part.drop(columns="html"), found], axis=1)


def _shared_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each page, the lines of `marks` that the neighbour whose path is nearest has too."""
    for table in batches:
        shared = []
        for row in table.itertuples():
            near = [(len(commonprefix([path, row.path])), list(lines)) for path, lines in ((row.path_before, row.before), (row.path_after, row.after)) if lines is not None]
            own = list(row.hashes)
            nearest = max(near, key=lambda other: other[0])[1] if near else []
            marks = set(row.marks)
            shared.append([own[i] for i in common_lines(own, nearest) if own[i] in marks])
        yield table[["host", "content"]].assign(shared=shared)


def _cuts(parsed: DataFrame) -> DataFrame:
    """host, content, first and after: where the own lines of a page begin, and where they have ended.

    Only pages with lines that are not their own have a row; `first` is 0 if none is.

    Pages are numbered by path within their host, equal ones once, and compared with the
    next page on either side. A line goes if the nearer one has it too, and if it recurs on
    enough pages of the host, outside their articles.
    """
    outside = F.when(F.col("article"), F.array_except("hashes", "marks")).otherwise(F.col("hashes"))
    first = F.min(F.struct("path", "page_id", "hashes", "marks", outside.alias("outside"))).alias("page")
    pages = parsed.where(F.size("hashes") > 0).groupBy("host", "content").agg(first).select("host", "content", "page.*")
    pages = with_position(pages, "host", F.col("path"), F.col("page_id"), F.col("content"))
    pages = materialize(pages, "host_pages")
    side = lambda step, name: pages.select(
        "host", (F.col("position") - step).alias("position"), F.col("path").alias(f"path_{name}"), F.col("hashes").alias(name)
    )
    near = pages.join(side(-1, "before"), ["host", "position"], "left").join(side(1, "after"), ["host", "position"], "left")
    near = near.select("host", "content", "path", "hashes", "marks", "path_before", "before", "path_after", "after")
    shared = near.mapInPandas(_shared_lines, "host string, content long, shared array<long>")
    shared = shared.select("host", "content", F.explode("shared").alias("line"))

    total = F.count(F.lit(1))
    needed = F.greatest(F.least(total, F.lit(RECURRENCE)), F.ceil(RECURRING_SHARE * total))
    needed = pages.groupBy("host").agg(needed.alias("needed"))
    lines = pages.select("host", F.explode(F.array_distinct("outside")).alias("line"))
    recurring = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).join(needed, "host").where("n >= needed")
    gone = shared.join(recurring.select("host", "line"), ["host", "line"], "left_semi")
    gone = gone.groupBy("host", "content").agg(F.collect_set("line").alias("gone"))
    own = "transform(marks, m -> not array_contains(gone, m))"
    first, after = f"array_position({own}, true)", f"size(marks) - array_position(reverse({own}), true) + 2"
    return pages.join(gone, ["host", "content"]).select(
        "host", "content", F.expr(f"int({first})").alias("first"), F.expr(f"int({after})").alias("after")
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars.

    Boilerplate stands above and below a page's own text, so only its first and last lines
    can go; a line between two of the page's own stays, whatever other pages hold. Results
    do not depend on how the pages are dealt out. A null html is an empty page with an
    empty text; pages without a url are compared with each other; repeated rows are kept;
    an empty table gives an empty result; further columns are ignored.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))
    path = F.regexp_replace(F.regexp_replace(url, r"^(?:[a-zA-Z][\w+.-]*:)?//[^/?#]*", ""), r"[?#].*$", "")
    rows = pages.select(
        F.col("page_id").cast("long"), "url", host.alias("host"), path.alias("path"), F.coalesce(F.col("html"), F.lit("")).alias("html")
    )
    schema = """page_id long, url string, host string, path string, article boolean, lines array<string>,
        marks array<long>, hashes array<long>, content long"""
    # A host's pages with an article are compared with each other, and so are those without.
    group = F.concat("host", F.when(F.col("article"), " article").otherwise(""))
    parsed = rows.mapInPandas(_parsed, schema).withColumn("host", group)
    # Only hashes are stored. Parsing again for the text takes less than storing all texts.
    hashes = materialize(parsed.drop("url", "lines"), "page_lines")
    if hashes.where(F.size("hashes") > 0).isEmpty():
        text = F.array_join("lines", "\n")
    else:
        cuts = materialize(_cuts(hashes), "page_cuts")
        parsed = parsed.select("page_id", "url", "host", "content", "lines").join(cuts, ["host", "content"], "left")
        text = F.expr(
            """case when first is null then array_join(lines, '\n') when first = 0 then ''
            else array_join(slice(lines, first, after - first), '\n') end"""
        )
    return parsed.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
