"""Main text of web pages from shallow text features.

A page is cut into flat text blocks at its block-level tags. A decision tree decides for each block
whether it is main text, from the word count and link density of the block and its neighbours and
from where the block stands (inside an article, inside a part that names itself navigation, advert
and so on). The tree is grown from a small labelled table of typical blocks.

Odd input: null, empty and unmarked pages are one block or none; unclosed tags end with their
parent. Character references are decoded, white space inside a block becomes one space, and blocks
are joined by a line feed in page order. An empty table gives no rows, repeated rows are each extracted, and
columns other than ``page_id``, ``url`` and ``html`` are ignored, whatever their names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Tags that end a text block.
BLOCK_TAGS = set(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html iframe legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead title tr ul".split()
)
#: Tags without an end tag.
VOID_TAGS = set("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose content is never text of the page.
HIDDEN_TAGS = set("script style noscript template head title svg iframe select button textarea object".split())
#: Tags, and names in class, id or role, that mark parts around the main text.
ASIDE_TAGS = set("nav header footer aside form menu dialog".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "header masthead menu modal nav navbar navigation newsletter notice pagination popup promo promoted related reply "
    "replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say where or how such a part stands: "left-sidebar" is one, "has-sidebar" and "entry-header" are not.
PLACE_WORDS = set(
    "area bar body bottom box buttons container content fixed form global inner left links list main message outer posts "
    "primary right secondary section site slot sticky top unit wrap wrapper".split()
)
#: Words that end the name of an advert, a reader's part or a notice, whoever it belongs to: "google-ad", "user-comments".
OWNED_WORDS = set(
    "ad ads advert advertisement adverts comment comments cookie cookies newsletter popup replies sidebar sponsor".split()
)
#: Words before it that only tell whether a page has such a part.
STATE_WORDS = set("has hide no show with without".split())
MAIN_TAGS = {"article", "main"}
#: Items whose end tag may be left out: the items that the next one ends, and the tags that hold them.
OPEN_ITEMS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
}
#: Tags that are no part around the main text, whatever their names.
UNNAMED_TAGS = set("html body main h1 h2 h3 h4 h5 h6 p".split())

# Quotes delimit a value only right after "=". Possessive, so that a tag without an end is given up at once.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>", re.S
)
NAMED = re.compile(r"(?<![\w-])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
LINK = re.compile(r"(?<![\w-])href\s*=", re.I)
TITLE_OR_TEXT = re.compile(r"<(article|p)\b", re.I)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+")


@dataclass
class Block:
    text: str
    linked: int
    in_main: bool
    in_aside: bool

    @property
    def words(self) -> int:
        return self.text.count(" ") + 1

    @property
    def link_density(self) -> float:
        return self.linked / self.words


def marks_aside(tag: str, attributes: str) -> bool:
    if tag in ASIDE_TAGS or tag in UNNAMED_TAGS:
        return tag in ASIDE_TAGS
    names = ([w.lower() for w in NAME_WORD.findall(name)] for found in NAMED.findall(attributes) for name in "".join(found).split())
    return any(names_aside(words) for words in names)


def names_aside(words: list[str]) -> bool:
    if ASIDE_WORDS.intersection(words) and ASIDE_WORDS.union(PLACE_WORDS).issuperset(words):
        return True
    telling = [w for w in words if w not in PLACE_WORDS]
    return bool(telling) and telling[-1] in OWNED_WORDS and not STATE_WORDS.intersection(words)


def heads_article(page: str, at: int, inside: list[str]) -> bool:
    """Whether a header inside the main part holds the article's title, not the site's name and menu.

    A header in ``main`` that an article follows, with no paragraph between them, is the site's.
    """
    if "article" in inside:
        return True
    end = page.find("</header", at)
    following = TITLE_OR_TEXT.search(page, max(at, end))
    return not following or following[1].lower() == "p"


def text_blocks(page: str) -> list[Block]:
    """The page's flat text blocks in order."""
    blocks: list[Block] = []
    parts: list[str] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, inside main text, inside a part around it, which an article ends
    linked, in_link, at = 0, False, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, main, aside, _ = stack[-1] if stack else ("", False, False, False)
            blocks.append(Block(text, linked, main, aside))
        parts.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.split()) * in_link

    while found := TOKEN.search(page, at):
        take(page[at : found.start()])
        at = found.end()
        tag = (found[2] or "").lower()
        if not tag:
            continue
        if tag in HIDDEN_TAGS:
            if not found[1] and not found[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page) if tag in ("script", "style") else at
            parts.append(" ")
            continue
        if tag == "a":
            in_link = not found[1] and bool(LINK.search(found[3]))  # without a target it only names a place
        if tag == "br":
            parts.append(" ")
        if tag in BLOCK_TAGS:
            close_block()
        if tag in VOID_TAGS or tag not in BLOCK_TAGS and not marks_aside(tag, found[3]) and not found[1]:
            continue
        if found[1]:
            last = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if last is not None:
                if tag not in BLOCK_TAGS:
                    close_block()
                del stack[last:]
        else:
            if tag == "p" and stack and stack[-1][0] == "p":
                stack.pop()
            ended, holders = OPEN_ITEMS.get(tag, ((), ()))
            last = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] in ended or stack[i][0] in holders), None)
            if ended and last is not None and stack[last][0] in ended:
                del stack[last:]
            if tag not in BLOCK_TAGS:
                close_block()
            _, main, aside, ends = stack[-1] if stack else ("", False, False, False)
            if tag in MAIN_TAGS and ends:  # the wrapper of the main text has a misleading name
                aside = ends = False
            headline = tag == "header" and main and heads_article(page, at, [name for name, *_ in stack])
            if marks_aside(tag, found[3]) and not headline:
                # Articles in a part inside the main text, such as comments, belong to that part.
                ends = tag not in ASIDE_TAGS and tag not in MAIN_TAGS and not main and (ends or not aside)
                aside = True
            stack.append((tag, main or tag in MAIN_TAGS, aside, ends))
    take(page[at:])
    close_block()
    return blocks


FEATURES = ("words", "link_density", "words_before", "links_before", "words_after", "links_after", "in_main", "in_aside")

#: Typical blocks: the eight features in order, then 1 for main text.
LABELLED_BLOCKS = [
    (60, 0.0, 45, 0.0, 80, 0.0, 1, 0, 1), (1, 0.0, 60, 0.0, 70, 0.0, 1, 0, 1), (9, 0.0, 4, 0.0, 90, 0.0, 1, 0, 1),
    (30, 0.1, 9, 0.0, 20, 0.0, 1, 0, 1), (3, 0.0, 1, 0.0, 1, 0.0, 1, 0, 1), (12, 0.5, 40, 0.0, 30, 0.0, 1, 0, 1),
    (2, 1.0, 30, 0.0, 50, 0.1, 1, 0, 1), (5, 0.0, 25, 0.0, 8, 0.1, 1, 0, 1), (100, 0.0, 5, 1.0, 12, 0.2, 1, 0, 1),
    (70, 0.0, 50, 0.0, 60, 0.1, 0, 0, 1), (35, 0.0, 8, 0.0, 90, 0.0, 0, 0, 1), (8, 0.0, 1, 1.0, 70, 0.0, 0, 0, 1),
    (22, 0.2, 60, 0.0, 40, 0.0, 0, 0, 1), (4, 0.0, 50, 0.0, 45, 0.0, 0, 0, 1), (28, 0.0, 2, 1.0, 3, 0.0, 0, 0, 1),
    (1, 1.0, 1, 1.0, 1, 1.0, 0, 1, 0), (2, 1.0, 1, 1.0, 9, 0.0, 0, 1, 0), (12, 0.0, 1, 1.0, 9, 0.0, 0, 1, 0),
    (40, 0.0, 1, 1.0, 60, 0.0, 0, 1, 0), (15, 0.0, 80, 0.0, 0, 0.0, 0, 1, 0), (25, 0.1, 60, 0.0, 18, 0.0, 1, 1, 0),
    (6, 0.0, 60, 0.0, 30, 0.0, 1, 1, 0), (55, 0.0, 40, 0.0, 35, 0.0, 1, 1, 0), (3, 1.0, 12, 0.0, 2, 1.0, 1, 1, 0),
    (1, 1.0, 0, 0.0, 1, 1.0, 0, 0, 0), (3, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (10, 0.9, 30, 0.0, 5, 1.0, 0, 0, 0),
    (5, 0.0, 2, 1.0, 3, 1.0, 0, 0, 0), (4, 0.0, 60, 0.0, 0, 0.0, 0, 0, 0), (7, 0.3, 3, 0.8, 2, 1.0, 0, 0, 0),
    # Inside an article: the last block, the only one, one before links, and linked lines.
    (40, 0.0, 50, 0.0, 0, 0.0, 1, 0, 1), (4, 0.0, 30, 0.0, 0, 0.0, 1, 0, 1), (25, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1),
    (2, 0.0, 0, 0.0, 0, 0.0, 1, 0, 1), (45, 0.0, 50, 0.0, 2, 1.0, 1, 0, 1), (6, 0.0, 2, 1.0, 1, 1.0, 1, 0, 1),
    (5, 1.0, 40, 0.0, 35, 0.0, 1, 0, 1), (9, 1.0, 7, 1.0, 8, 1.0, 1, 0, 1), (12, 0.9, 8, 1.0, 0, 0.0, 1, 0, 1),
    (3, 1.0, 0, 0.0, 2, 1.0, 1, 0, 1),
    # The same places on pages that mark no article.
    (40, 0.0, 50, 0.0, 0, 0.0, 0, 0, 1), (25, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (2, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (45, 0.0, 50, 0.0, 2, 1.0, 0, 0, 1), (30, 0.0, 2, 1.0, 1, 1.0, 0, 0, 1), (2, 0.0, 45, 0.0, 0, 0.0, 0, 0, 0),
    (1, 0.0, 2, 1.0, 1, 1.0, 0, 0, 0), (3, 0.0, 30, 0.0, 2, 1.0, 0, 0, 0), (2, 0.0, 1, 1.0, 2, 0.0, 0, 0, 0),
    (1, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1), (3, 1.0, 2, 1.0, 80, 0.0, 0, 0, 0), (25, 1.0, 50, 0.0, 0, 0.0, 0, 0, 0),
    (40, 0.9, 0, 0.0, 60, 0.0, 0, 0, 0), (18, 1.0, 45, 0.0, 4, 0.0, 0, 0, 0), (2, 1.0, 3, 1.0, 50, 0.0, 0, 0, 0),
    (2, 0.0, 0, 0.0, 1, 0.0, 0, 0, 0), (3, 0.0, 0, 0.0, 2, 1.0, 0, 0, 0), (5, 0.0, 30, 0.0, 40, 0.0, 0, 0, 1),
    (8, 0.0, 70, 0.0, 60, 0.0, 0, 0, 1), (6, 0.0, 18, 0.0, 30, 0.0, 0, 0, 1), (10, 0.0, 60, 0.0, 26, 0.0, 0, 0, 1),
    (12, 0.0, 20, 0.0, 15, 0.0, 0, 0, 1), (14, 0.0, 35, 0.0, 3, 1.0, 0, 0, 1), (3, 0.0, 2, 1.0, 55, 0.0, 0, 0, 1),
]


def grow(rows: list[tuple]) -> tuple | int:
    """A decision tree of (feature, bound, tree up to the bound, tree beyond it); leaves are 0 or 1."""
    share = sum(r[-1] for r in rows) / len(rows)
    if share in (0, 1):
        return int(share)
    best = None
    for f in range(len(FEATURES)):
        values = sorted({r[f] for r in rows})
        for low, high in zip(values, values[1:]):
            sides = [r for r in rows if r[f] <= low], [r for r in rows if r[f] > low]
            impurity = sum(len(s) * (p := sum(r[-1] for r in s) / len(s)) * (1 - p) for s in sides)
            if best is None or impurity < best[0] - 1e-9:
                best = impurity, f, (low + high) / 2, sides
    if best is None:
        return int(share >= 0.5)
    return best[1], best[2], grow(best[3][0]), grow(best[3][1])


def is_main(tree: tuple | int, features: tuple) -> bool:
    while isinstance(tree, tuple):
        tree = tree[2] if features[tree[0]] <= tree[1] else tree[3]
    return bool(tree)


def main_text(page: str | None, tree: tuple | int) -> str:
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *((b.words, b.link_density) for b in blocks), (0, 0.0)]
    kept = [
        b.text for i, b in enumerate(blocks)
        if is_main(tree, (*around[i + 1], *around[i], *around[i + 2], b.in_main, b.in_aside))
    ]
    return "\n".join(kept)


def extract_main_text(df: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``page_id, url, html``."""
    tree = grow(LABELLED_BLOCKS)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py(), tree) for page in batch.column("html")]
            yield pa.record_batch({
                "page_id": batch.column("page_id"), "url": batch.column("url"),
                "text": pa.array(texts, pa.string()), "n_chars": pa.array([len(t) for t in texts], pa.int64()),
            })

    kind = df.schema["page_id"].dataType.simpleString()
    return df.select("page_id", "url", "html").mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
