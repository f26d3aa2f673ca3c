"""Main-text extraction with site style trees.

Pages of one host are merged into a tree of element styles (tag with class or id). A style's importance
falls with the entropy of its contents over the site's pages: text that returns on page after page is
template, text seen once is content. What an element is for (menu, footer, advert, reader comments) is
its presentation's own weight, since such parts can differ on every page. Branches of low importance are
removed from every page; what stays is the text.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlog.session import materialize, ship_by_value

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<title\b.*?(?:</title\s*>|(?=</head\s*>)|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|</?(?=[a-z])[^<>]*(?:>|(?=<)|\Z)|</[^>]*>",
    re.IGNORECASE | re.DOTALL)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.IGNORECASE)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark output q ruby rb rp rt "
                   "s samp small span strike strong sub sup time tt u var img wbr br".split())
# Elements that a new one of the same kind closes, with the elements that shield those outside them.
CLOSES_ITSELF = {"a": "", "li": "ul ol menu", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
BOILERPLATE_TAGS = frozenset("nav footer aside form button dialog menu".split())
# Words in classes, ids and roles that name a part which is not the article.
BOILERPLATE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus discussion footer form login masthead menu modal nav navbar navigation "
    "newsletter notice notices notification pager pagination popup promo promoted promotion related replies "
    "respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar widget".split())
# Those that are also headings of articles, and so ids of their sections.
HEADING_WORDS = frozenset("advertising discussion navigation notice notices promotion related replies search sharing social".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold the page, whatever a theme writes into their classes.
ROOTS = frozenset("html body main".split())
# Words that themes put first in an article's class to say what it has, not what it is.
ARTICLE_TRAITS = frozenset("comments form login search share sharing sidebar social".split())
ARTICLE_HEADING = re.compile(r"/(?:article|main)\b.*/h[1-6]\b[^/]*$")
PATH_LIMIT = 1000  # characters, beyond which a path is known by its digest


def style_of(tag: str, attributes: str, in_article: bool = False) -> tuple[str, float]:
    """An element's style name and the weight of its presentation: 0 for parts that are no article text.

    Ids of headings, and of sections ``in_article``, are often made from the heading's text and say nothing here.
    """
    if not attributes.strip():
        return tag, 0.0 if tag in BOILERPLATE_TAGS else 1.0
    named = [(m[1].lower(), (m[2] or m[3] or m[4] or "").lower()) for m in ATTRIBUTE.finditer(attributes)]
    words = {word for name, value in named if name != "id" or tag not in HEADINGS and not (tag == "section" and in_article)
             for word in re.split(r"[\W_]+", value) if name != "id" or tag != "section" or word not in HEADING_WORDS}
    hidden = any(name == "hidden" for name, _ in named)
    site_header = "header" in words and tag not in ("h1", "h2", "h3") and not words & {"article", "entry", "post"}
    if tag == "article":  # an advert or a reader's comment can be one, but its class may also list what surrounds it
        words = {re.split(r"[\W_]+", name)[0] for _, value in named for name in value.split()} - ARTICLE_TRAITS
    dropped = hidden or tag not in ROOTS and (tag in BOILERPLATE_TAGS or site_header or bool(words & BOILERPLATE_WORDS))
    return ".".join([tag, *(re.sub(r"\d+", "", value) for name, value in named if name == "class")]), float(not dropped)


def below(path: str, style: str) -> str:
    """The path of an element inside another; that of a deep one keeps its article and a digest of the rest."""
    if len(path) > PATH_LIMIT:
        root = next((f"/{x}" for x in ("article", "main") if re.search(rf"/{x}\b", path)), "")
        path = f"{root}/{_digest(path):x}"
    return f"{path}/{style}"


def page_blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with its style path, without parts of weight 0.

    Inline elements and line breaks stay within their block, also those whose own text is left out. Unclosed
    and stray tags are tolerated as in a browser. Only text inside ``article`` elements counts where they hold
    most of it, else only text inside ``main`` if there is any.
    """
    stack: list[tuple[str, str, float]] = [("", "", 1.0)]
    blocks: list[tuple[str, str]] = []
    pieces: list[str] = []
    hidden = 0  # open elements of weight 0

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                blocks.append((stack[-1][1], text))

    def close(tag: str, shields: tuple[str, ...] = ()) -> None:
        nonlocal hidden
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] == tag:
                if tag not in INLINE:
                    close_block()
                closed = slice(i, i + 1 if tag in INLINE else None)
                hidden -= sum(not weight for _, _, weight in stack[closed])
                del stack[closed]
                return
            if stack[i][0] in shields:
                return

    position = 0
    for m in TOKEN.finditer(page):
        if m.start() > position and not hidden:
            pieces.append(page[position:m.start()])
        position, tag = m.end(), (m["tag"] or "").lower()
        if not tag or tag == "head":  # a head has no text but its title, and its end tag may be left out
            continue
        if tag in INLINE:
            if tag in ("br", "img", "wbr"):
                pieces.append(" " if tag != "wbr" else "")
                continue
            if not hidden and (m["end"] or not m["attributes"]):
                continue
        if m["end"]:
            close(tag)
            continue
        if tag in CLOSES_ITSELF:
            close(tag, tuple(CLOSES_ITSELF[tag].split()))
        elif tag not in INLINE:
            close("p", ("article", "div", "section", "td", "li", "blockquote"))
        if tag in INLINE:
            weight = style_of(tag, m["attributes"])[1]
            if hidden or not weight:  # elsewhere an inline element changes nothing, and its end tag is passed over
                stack.append((tag, stack[-1][1], weight))
                hidden += not weight
            continue
        close_block()
        if tag in VOID:
            continue
        in_article = tag in ("header", "section") and any(x[0] in ("article", "main") for x in stack)
        style, weight = style_of(tag, m["attributes"], in_article)
        if tag == "header" and not in_article:
            weight = 0.0
        if hidden and tag in ("article", "main"):  # a form around an article spans the page
            for i, (outer, path, outer_weight) in enumerate(stack):
                if outer == "form" and not outer_weight:
                    stack[i], hidden = (outer, path, 1.0), hidden - 1
        stack.append((tag, below(stack[-1][1], style), weight))
        hidden += not weight
    if not hidden:
        pieces.append(page[position:])
    close_block()
    articles, main = ([x for x in blocks if re.search(rf"/{root}\b", x[0])] for root in ("article", "main"))
    if 2 * sum(len(text) for _, text in articles) > sum(len(text) for _, text in blocks):
        return articles
    return main or blocks


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode(errors="replace"), digest_size=8).digest(), "big", signed=True)


def site_of(url: Column) -> Column:
    """A page's host in lower case; null for a missing or malformed address."""
    return F.lower(F.try_parse_url(url, F.lit("HOST")))


def style_importance(pages: DataFrame) -> DataFrame:
    """The style tree's nodes: ``site``, ``style`` (digest of its path), ``pages`` and ``importance``.

    A content's entropy over the ``m`` distinct pages that show a style is ``log(count) / log(m)``: 0 if one
    page has it, 1 if all do. A style's importance is 1 less the mean entropy of its contents, and 1 where
    only one page shows it. Copies of a page count once, or they would make their article a template.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for site, page in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                blocks = page_blocks(page.as_py())
                whole = _digest("\n".join(text for _, text in blocks))
                rows.extend((site, _digest(path), _digest(text), whole) for path, text in set(blocks))
            columns = list(zip(*rows, strict=True)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.string()), *(pa.array(x, pa.int64()) for x in columns[1:])],
                ["site", "style", "content", "page"])

    shown = (pages.select(site_of(F.col("url")).alias("site"), "html").where("site is not null and html is not null")
             .mapInArrow(run, "site string, style long, content long, page long").distinct())
    contents = materialize(shown.groupBy("site", "style", "content").agg(F.count("*").alias("count")), "style_contents")
    counted = materialize(shown.select("site", "style", "page").distinct().groupBy("site", "style")
                          .agg(F.count("*").alias("pages")), "style_pages")
    entropy = contents.groupBy("site", "style").agg(F.avg(F.log("count")).alias("mean_log"))
    return (entropy.join(counted, ["site", "style"])
            .select("site", "style", "pages",
                    F.when(F.col("pages") > 1, 1 - F.col("mean_log") / F.log("pages")).otherwise(1.0).alias("importance")))


def extract_text(pages: DataFrame, least_importance: float = 0.3, least_pages: int = 5) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Blocks are joined by line feeds. Styles below ``least_importance`` are removed where at least
    ``least_pages`` distinct pages of the site show them; fewer say nothing about a template. Headings inside an
    article stay, as articles of one kind share them. A null or empty page has empty text. Every input row gives one output row; other columns are ignored.
    """
    template = materialize(style_importance(pages).where((F.col("importance") < least_importance) & (F.col("pages") >= least_pages))
                           .groupBy(F.col("site").alias("template_site")).agg(F.collect_set("style").alias("styles")),
                           "site_templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, styles in zip(batch.column(2), batch.column(3), strict=True):
                blocks, removed = page_blocks(page.as_py() or ""), set(styles.as_py() or ())
                texts.append("\n".join(text for path, text in blocks if not removed or _digest(path) not in removed or ARTICLE_HEADING.search(path)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", site_of(F.col("url")).alias("site"))
    return (rows.join(template, F.col("site") == F.col("template_site"), "left")
            .select("page_id", "url", "html", "styles")
            .mapInArrow(run, "page_id long, url string, text string, n_chars long"))


ship_by_value(__name__)
