"""Narrative sections of filings as published in HTML."""

from __future__ import annotations

import html
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tags that begin a new block of text; others stand inside one.
BLOCK_TAGS = {"p", "div", "h1", "h2", "h3", "h4", "h5", "h6", "li", "tr", "br"}
#: A comment, a whole script or style element, or a tag, whose quoted attributes may hold ``>``.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
                       | <(?P<raw>script|style)\b.*?(?:</(?P=raw)\s*>|\Z)
                       | <(?P<end>/?)(?P<name>[a-z][a-z0-9]*)(?:[^"'>]|"[^"]*"|'[^']*')*+>
                       | <[!?/][^>]*>""", re.I | re.S | re.X)
HEADING = re.compile(r"item ([0-9]+[a-z]?)\.(.*)", re.I | re.A)


def text_blocks(page: str | None) -> list[str]:
    """The blocks of text of an HTML page, without tables, scripts, styles and comments.

    White space within a block is shrunk to single spaces; empty blocks are left out.
    Tables may be nested; one that is never closed reaches to the end.
    """
    blocks, tables, at = [[]], 0, 0
    page = page or ""
    for tag in _MARKUP.finditer(page):
        if not tables:
            blocks[-1].append(page[at:tag.start()])
        at, name = tag.end(), (tag["name"] or "").lower()
        if name == "table":
            tables = max(tables + (-1 if tag["end"] else 1), 0)
        elif name in BLOCK_TAGS and not tables:
            blocks.append([])
    if not tables:
        blocks[-1].append(page[at:])
    texts = (" ".join(html.unescape("".join(block)).split()) for block in blocks)
    return [text for text in texts if text]


def page_sections(page: str | None) -> list[tuple[str, str, str]]:
    """Item, title and text of every section of an HTML page that has text."""
    blocks = text_blocks(page)
    heads = [(at, head) for at, head in enumerate(map(HEADING.match, blocks)) if head]
    found = []
    for (at, head), (until, _) in zip(heads, [*heads[1:], (len(blocks), None)]):
        title, first = head[2].strip(), at + 1
        if not title:
            title, first = "".join(blocks[first:first + 1]), first + 1
        if text := "\n".join(blocks[first:until]):
            found.append((head[1].upper(), title, text))
    return found


def filing_sections(filings: DataFrame) -> DataFrame:
    """One row per narrative item of each filing, such as 1A, "Risk Factors", with its text.

    A section begins with a block like "Item 1A. Risk Factors"; if the title is missing
    there, the next block is it. Its blocks are joined by line feeds. Headings without
    text, as of items that are tables only, are left out, and so are filings without a
    page. Items that a filing uses twice stay separate. Each filing is read in one
    row, so nothing is shuffled. Pages can be megabytes long, so they go to Python a
    hundred at a time and not in Arrow's batches of ten thousand.
    """
    sections = F.udf(page_sections, "array<struct<item:string,title:string,text:string>>", useArrow=False)
    return (filings.select("filing_id", "cik", "accn", "form", "filed", F.posexplode(sections("html")).alias("section", "s"))
            .select("filing_id", (F.col("section") + 1).alias("section"), "cik", "accn", "form", "filed", "s.*"))
