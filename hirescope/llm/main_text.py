"""The main text of web pages, by classifying flat text blocks.

A page is cut into blocks at its block elements.  A block is described by its words and link density, by
those of its two neighbours, and by where it stands: inside an article, or inside a part such as a menu.  A
decision tree, grown from a small labelled table, decides which blocks are main text.
"""

from __future__ import annotations

import html
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from hirescope.llm.arrow import map_rows

#: Elements whose content is never shown as text.
HIDDEN = "script|style|title|noscript|template|textarea|select|button|svg|iframe|object"
#: Whatever starts here also ends, at the latest with the page, so a page is read once, however broken.  Quotes count after = only.
TOKEN = re.compile(rf"""<!--.*?(?:-->|\Z)|<({HIDDEN})\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+(?:>|\Z)"""
                   r"""|<(/?[a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+)(?:>|\Z)""", re.I | re.S)
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
             "time tt u var wbr br".split())
#: Elements that set the place of the blocks inside them.
PARTS = set("article main nav header footer aside form section div ul ol table dialog".split())
#: Whole names of classes, ids and roles.  Names like no-sidebar or entry-header say nothing about what is inside.
OUTSIDE = re.compile(r"(?<!\S)(?:(?:site[_-])?(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|sidebar|footer|header|comments?|commentlist|"
                     r"replies|respond|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|"
                     r"breadcrumbs?|widget|pagination)|(?:ad|nav|menu|comment|cookie|consent|newsletter|share|social|related|widget)s?"
                     r"[_-](?:area|banner|bar|body|box|buttons?|consent|form|icons?|items?|links?|list|menu|notice|popup|posts?|"
                     r"signup))(?!\S)", re.I)
#: Elements that are never around the main text of a page.
ASIDE = ("nav", "aside", "footer", "dialog")
ROLE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Made-up blocks typical of web pages. Columns: place (1 in an article, -1 in a menu, notice or the like, 0
# unknown), words and link density in per cent of the block, of the one before and of the one after; main text or not.
LABELLED = """
 1  40   0   8   0  55   0  1      1   1   0  40   0  30   0  1      1   6   0   5 100  60   0  1
 1  90  10  70   0   2   0  1      1   3   0   0   0   1   0  1      1   2   0   2   0   2   0  1
 1   5 100   4 100   6 100  0      1   3 100  50   0   4 100  0      1  12  40  60   0  45   5  1
 1   1 100  60   0   0   0  0      1  25   0   3 100   0   0  1      1   8   0  90   0  12   0  1
 1  15   0  80   0 110   0  1      1 130   0 150   0  90   0  1      1  10   0  12   0   9   0  1
 1  60   0   2   0  14   0  1      1  28   5  35   0 200   0  1      1   4   0  30   0   9   0  1
-1   4 100   3 100   5 100  0     -1   9   0   5 100  40   0  0     -1  60   0   8   0  70   0  0
-1  30   5  80   0  25   5  0     -1   2   0   2 100   1   0  0     -1 120   0  90   0  60   0  0
-1  15   0   0   0  12   0  0     -1   7  50  10   0   6   0  0     -1  35   0  45   0   3   0  0
 0  45   0  50   0  60   0  1      0  80   5  10   0  40   0  1      0  22   0  40   0  30   0  1
 0   6   0  70   0  80   0  1      0   3   0  60   0  45   0  1      0   4 100   3 100   5 100  0
 0   5  80   6 100  40   0  0      0   2   0   3 100   4 100  0      0   6   0   2 100   3   0  0
 0  30  70  20  90  10 100  0      0   5   0   4   0   3   0  0      0  18   0   5 100  35   0  1
 0   8   0  50   0   2 100  0      0  55  20   4 100   0   0  1      0  14  60  30   0  12  90  0
 1  45   0  60   0   4 100  1      1  80   5  30   0   6 100  1      1  10   0  50   0   3 100  1
 1  14   0   6 100  30   0  1      1  22   0   5 100   4 100  1      1   7   0   0   0   5 100  1
 0   7   0   3 100  30   0  1      0   8   0   0   0  12   0  1      0   6   0   4 100   9   0  1
 0  10   0   7   0  45   0  1      0   9   0  12   0   8   0  1      0  12   0   9   0  20   0  1
 0  15   0  50   0  11   0  1      0   7   0  10   0   0   0  1      0  11   0  15   0   0   0  1
 0   6   0   4 100   0   0  0      0   4   0   2 100   0   0  0      0   9   0  60   0   7   0  1
 0  20   0  12   0   4 100  1      0   6   0   5 100   3 100  0      0   5 100   9   0   0   0  0
 0   3   0  20   0   2   0  1      0   2   0   3   0   0   0  0      0   4   0  40   0   3   0  1
 1   3   0  20   0   2   0  1      1   2   0   3   0   0   0  1      1   1   0  40   0   0   0  1
 1   2   0   2   0   0   0  1      1   1   0   1   0   1   0  1      1   2   0   6 100   0   0  1
 0  20   0   4   0   3   0  1      0  19   0   3   0   3   0  1      0   3   0  60   0   2   0  1
 0   9   0  80   0   3   0  1      0  25   0   6   0   0   0  1      0  16   0   5   0   4   0  1
 0   3   0  70   0   0   0  0      0   4   0  12   0   0   0  0      0  12   0   4   0   0   0  1
"""


def grow(rows: np.ndarray, labels: np.ndarray) -> tuple | float:
    """A decision tree: (column, limit, tree up to the limit, tree above it), or the share of main text at a leaf."""
    if len(set(labels)) < 2:
        return float(labels[0])
    best = None
    for column in range(rows.shape[1]):
        values = np.unique(rows[:, column])
        for limit in (values[1:] + values[:-1]) / 2:
            low = rows[:, column] <= limit
            impurity = sum(part.sum() * labels[part].mean() * (1 - labels[part].mean()) for part in (low, ~low))
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, column, limit, low
    if best is None:
        return float(labels.mean())
    _, column, limit, low = best
    return column, float(limit), grow(rows[low], labels[low]), grow(rows[~low], labels[~low])


@lru_cache(maxsize=1)
def block_tree() -> tuple | float:
    table = np.array(LABELLED.split(), float).reshape(-1, 8)
    return grow(table[:, :7], table[:, 7])


def is_main(tree: tuple | float, block: tuple) -> bool:
    while isinstance(tree, tuple):
        column, limit, low, high = tree
        tree = low if block[column] <= limit else high
    return tree > 0.5


def text_blocks(page: str) -> list[tuple[str, int, int, int]]:
    """Text, place, words and link density of the blocks of a page, in order."""
    blocks, pieces, open_parts = [], [], []
    links = linked = at = 0

    def close() -> None:
        nonlocal linked
        words = html.unescape("".join(pieces)).split()
        if words:
            place = open_parts[-1][1] if open_parts else 0
            blocks.append((" ".join(words), place, len(words), min(100, 100 * linked // len(words))))
        pieces.clear()
        linked = 0

    for token in TOKEN.finditer(page):
        piece = page[at:token.start()]
        at = token.end()
        if piece:
            pieces.append(piece)
            linked += len(piece.split()) if links else 0
        name = (token[2] or "").lower()
        if name == "br":
            pieces.append(" ")
        elif name.lstrip("/") == "a":
            links = int(name == "a")
        elif name and name.lstrip("/") not in INLINE:
            close()
            links = 0
            if name in PARTS:
                outer = open_parts[-1][1] if open_parts else 0
                hints = " ".join("".join(found) for found in ROLE.findall(token[3]))
                named = OUTSIDE.search(hints)
                if outer == 1 and named and named[0].lower() == "header":
                    named = None  # the header of an article is part of it
                wraps_page = name == "form" and not blocks  # as some web frameworks write it
                if name in ASIDE or name == "form" and not wraps_page or name == "header" and outer != 1 or named:
                    outer = -1
                elif name in ("article", "main") and not any(part in (*ASIDE, "article") for part, _ in open_parts):
                    outer = 1  # whatever the wrappers around it are called; an article inside another is a comment or a teaser
                open_parts.append((name, outer))
            elif name[0] == "/" and any(part == name[1:] for part, _ in open_parts):
                while open_parts.pop()[0] != name[1:]:
                    pass
    pieces.append(page[at:])
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The blocks of a page that are main text, joined by line breaks."""
    blocks = text_blocks(page or "")
    sizes = [(0, 0), *((words, density) for _, _, words, density in blocks), (0, 0)]
    return "\n".join(text for i, (text, place, words, density) in enumerate(blocks)
                     if is_main(block_tree(), (place, words, density, *sizes[i], *sizes[i + 2])))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row for each input row.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined
    by one line break.  A null page, or one without main text, has an empty text.
    """
    schema = StructType([StructField("page_id", LongType()), StructField("url", StringType()),
                         StructField("text", StringType()), StructField("n_chars", LongType())])

    def start():
        def row(page_id, url, page):
            text = main_text(page)
            yield page_id, url, text, len(text)
        return row

    return map_rows(pages.withColumn("page_id", F.col("page_id").cast("long")), ["page_id", "url", "html"], schema, start)
