"""Main text of web pages, found where a host's pages agree it is.

Every page names the container that holds most of its running text by a path
of tags and classes, with digits left out so that numbered classes agree. The
pages of a host vote on these paths, and each page's text is taken from the winning
one. A page without it uses its own choice. Containers around it are taken too, as long
as what they add is also article text, such as a title, a lead or further sections.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.staging import read_corpus, staged

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
# Elements that hold no markup, only raw text up to their own closing tag.
RAW_ENDS = {
    tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noembed", "xmp")
}
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements that hold others and make up paths.
CONTAINERS = frozenset(
    "html body main article section div table tbody tr td ul ol dl nav header footer aside form menu dialog head"
    " figure fieldset select button".split()
)
# Elements that only separate blocks of text.
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote hr th caption figcaption address details summary".split())
TITLES = frozenset(("h1", "h2"))
# Running text outside titles has this many characters at least and ends like a sentence.
SENTENCE_CHARS, SENTENCE_ENDS = 30, tuple(".!?…:。！？\"”»'’)")
SPACES = frozenset(("br", "img", "input", "wbr"))
# Elements without content, which are never closed.
EMPTY = SPACES | frozenset("hr link meta area base col embed source track param".split())
# Tags, and classes, ids and roles or their hyphenated parts, of what is not the article.
BESIDE_TAGS = frozenset("head nav header footer aside form menu dialog select button svg template noscript".split())
BESIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs"
    " header masthead footer sidebar widget notice cookie cookies consent gdpr alert popup modal newsletter subscribe"
    " share social related recommended comments comment replies disqus login search pagination toolbar"
    " site-header page-header".split()
)
# A part does not count beside these words, as in "no-sidebar", nor "header", as in "article-header".
STATES = frozenset("has no with without less open closed enabled disabled".split())
# These hold the article whatever they are called.
NEVER_BESIDE = frozenset(("html", "body", "main", "article"))


def _is_beside(name: str) -> bool:
    """Whether a class, id or role names something that is not the article."""
    parts = [part.rstrip("0123456789") for part in re.split("[-_]+", name)]
    return "-".join(filter(None, parts)) in BESIDE_NAMES or (
        STATES.isdisjoint(parts) and not BESIDE_NAMES.isdisjoint({*parts} - {"header"})
    )


def _label(tag: str, attributes: str) -> tuple[str, bool]:
    """An element's part of a path, and whether its name lies beside the article."""
    names = " ".join(filter(None, (x for found in NAMED.findall(attributes) for x in found))).lower()
    words = re.findall(r"[a-z]+", names)
    return ".".join([tag, *dict.fromkeys(words)]), tag not in NEVER_BESIDE and any(map(_is_beside, names.split()))


def blocks(page: str) -> list[tuple[str, str, bool]]:
    """(container path, text, whether it is a title or running text) of the page's blocks in order.

    What lies beside the article is left out. A self-closed element is empty, and one that
    is never closed ends with the element around it.
    """
    found: list[tuple[str, str, bool]] = []
    # Tag, path and whether it lies beside: of containers, and of other elements that do.
    open_tags: list[tuple[str, str, bool]] = [("", "", False)]
    text: list[str] = []
    title = False
    unclosed: set[str] = set()  # raw elements without a closing tag in the rest of the page

    def end_block() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            block = " ".join(words)
            running = title or (len(block) >= SENTENCE_CHARS and block.endswith(SENTENCE_ENDS))
            found.append((open_tags[-1][1], block, running))

    def close(tag: str) -> None:
        if any(tag == t for t, _, _ in open_tags):
            while open_tags.pop()[0] != tag:
                pass

    done = 0
    while mark := MARKUP.search(page, done):
        if not open_tags[-1][2]:
            text.append(page[done : mark.start()])
        done = mark.end()
        closing, tag, attributes = mark[1], (mark[2] or "").lower(), mark[3] or ""
        empty = tag in EMPTY or attributes.rstrip().endswith("/")
        if tag in RAW_ENDS:
            if not closing and not empty:
                end = None if tag in unclosed else RAW_ENDS[tag].search(page, done)
                if not end:
                    unclosed.add(tag)
                following = end.end() if end else page.find("<", done)
                done = following if following >= 0 else len(page)
            continue
        if tag in CONTAINERS or tag in BLOCKS:
            end_block()
            title = tag in TITLES and not closing
            # A paragraph ends where the next block begins, an item where the next one does.
            if not closing and open_tags[-1][0] in BLOCKS and open_tags[-1][0] in ("p", tag):
                open_tags.pop()
        elif tag in SPACES and not open_tags[-1][2]:
            text.append(" ")
        if closing:
            close(tag)
        elif tag and not empty:
            _, path, inside = open_tags[-1]
            label, beside = _label(tag, attributes)
            in_article = tag == "header" and any(t == "article" for t, _, _ in open_tags)
            beside = inside or beside or (tag in BESIDE_TAGS and not in_article)
            if tag in CONTAINERS:
                open_tags.append((tag, f"{path}/{label}", beside))
            elif beside:
                open_tags.append((tag, path, True))
    if not open_tags[-1][2]:
        text.append(page[done:])
    end_block()
    return found


def best_path(found: list[tuple[str, str, bool]]) -> str | None:
    """Path of the container with most text; what lies deeper counts half a level up."""
    scores: defaultdict[str, float] = defaultdict(float)
    for path, text, _ in found:
        weight = float(len(text))
        while path and weight >= 1:
            scores[path] += weight
            path, weight = path.rpartition("/")[0], weight / 2
    return max(scores, key=lambda p: (scores[p], p)) if scores else None


def _inside(path: str, container: str) -> bool:
    return path == container or path.startswith(f"{container}/")


def widened(found: list[tuple[str, str, bool]], path: str) -> str:
    """The outermost container around a path that adds nothing but article text.

    All of an article element is article text, and all of a main element without one.
    Elsewhere at least half of the added text must be titles or running text.
    """
    while "/" in path[1:]:
        above = path.rpartition("/")[0]
        tags = {part.partition(".")[0] for part in above.split("/")}
        whole = "article" in tags or ("main" in tags and "article" not in {p.partition(".")[0] for p in path.split("/")})
        added = [(len(text), running) for at, text, running in found if _inside(at, above) and not _inside(at, path)]
        if not whole and 2 * sum(n for n, running in added if running) < sum(n for n, _ in added):
            break
        path = above
    return path


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [best_path(blocks(p.as_py() or "")) for p in batch["html"]]
        yield pa.record_batch([batch["host"], pa.array(paths, pa.string())], names=["host", "path"])


def _main_text(pages: pa.Array, paths: pa.Array) -> pa.Array:
    texts = []
    for page, path in zip(pages, paths):
        found, path = blocks(page.as_py() or ""), path.as_py()
        if not path or not any(_inside(at, path) for at, _, _ in found):
            path = best_path(found) or ""
        path = widened(found, path)
        texts.append("\n".join(text for at, text, _ in found if _inside(at, path)))
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(row, text): each page with all its columns, and its main text.

    Takes ``url`` and ``html``. Blocks are joined by newlines, with white space inside
    them turned into single spaces and character references decoded. A NULL or
    empty page, or one without running text, has an empty text. Pages without a host
    vote together.
    """
    rows = pages.select(
        F.struct("*").alias("row"),
        F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[a-zA-Z][\w+.-]*:)?//([^/?#\s]*)", 1)).alias("host"),
    )
    votes = (
        rows.select("host", F.col("row.html").alias("html"))
        .mapInArrow(_votes, "host string, path string")
        .where("path IS NOT NULL")
        .groupBy("host", "path")
        .agg(F.count("*").alias("votes"))
        .groupBy("host")
        .agg(F.max(F.struct("votes", "path"))["path"].alias("path"))
    )
    # Stored first: Spark then knows the size of the votes, and sends them to the pages if they are few.
    votes = staged(votes, "host-paths")
    main_text = F.arrow_udf(_main_text, "string")
    return rows.join(votes, "host", "left").select("row", main_text("row.html", "path").alias("text"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Main text of every row of the pages table."""
    return extract_main_text(read_corpus(spark, tables, "pages")).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars")
    )
