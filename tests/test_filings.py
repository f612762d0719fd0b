"""Filing sections and their search. Pages and questions are made up for the tests,
some of them badly formed on purpose."""

import math
import os
import re
from collections import Counter
from html.parser import HTMLParser

import pytest

from conftest import sf_dir
from ledgerlake.plans import analyses
from ledgerlake.sources.filings import BLOCK_TAGS, filing_sections, text_blocks
from ledgerlake.sources.tables import read_table

FILING = "filing_id bigint, cik bigint, accn string, form string, filed date, html string"


class Reader(HTMLParser):
    """The standard library's reading of a page, block by block."""

    def __init__(self, page):
        super().__init__(convert_charrefs=True)
        self.blocks, self.hidden = [""], 0
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("table", "script", "style")
        self.blocks += [""] * (tag in BLOCK_TAGS and not self.hidden)

    def handle_endtag(self, tag):
        self.hidden -= tag in ("table", "script", "style")
        self.blocks += [""] * (tag in BLOCK_TAGS and not self.hidden)

    def handle_data(self, data):
        self.blocks[-1] += "" if self.hidden else data


def sections_of(page):
    blocks = [b for b in (" ".join(b.split()) for b in Reader(page).blocks) if b]
    found = []
    for block in blocks:
        head = re.match(r"item ([0-9]+[a-z]?)\.(.*)", block, re.I)
        if head:
            found.append([head[1].upper(), head[2].strip(), []])
        elif found and not found[-1][1]:
            found[-1][1] = block
        elif found:
            found[-1][2].append(block)
    return [(i + 1, item, title, "\n".join(text)) for i, (item, title, text) in enumerate(f for f in found if f[2])]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_sections_as_read_by_the_standard_library(spark, tables):
    base = sf_dir(tables)
    want = sorted((r.filing_id, *s) for r in read_table(spark, base, "filing_documents").collect()
                  if r.html for s in sections_of(r.html))
    got = sorted((r.filing_id, r.section, r.item, r.title, r.text)
                 for r in analyses.filing_sections(spark, base).collect())
    assert got == want != []


def test_blocks_of_odd_pages():
    assert text_blocks(None) == text_blocks("") == text_blocks("<p> &nbsp;<br>") == []
    assert text_blocks("<P>a<b title='1 > 0'>b</b>c<!-- <p>no</p> --> d\n e<p>1 < 2 &amp;amp; 3") == [
        "abc d e", "1 < 2 &amp; 3"]
    assert text_blocks("x<table><tr><td><table>no</table>no</td></tr></table>y<script>if (a<p>b) </script>z") == ["xyz"]
    assert text_blocks("seen<table><tr>never closed") == ["seen"]


def test_headings(spark):
    page = ("<p>before<p>ITEM&nbsp;1a. <i>Risks</i><p>one<br>two<p>Item 2.<p>Item 3.<p>Title<p>three"
            "<p>item 3. Again<p>Item 4 of this report<p>Item 12AB. no heading<p>Item 5. Empty")
    rows = spark.createDataFrame([(1, 2, "a", "10-K", None, page), (2, 2, "b", "10-K", None, None),
                                  (3, 2, "c", "10-K", None, "<p>none")], FILING)
    assert [(r.filing_id, r.section, r.item, r.title, r.text) for r in filing_sections(rows).collect()] == [
        (1, 1, "1A", "Risks", "one\ntwo"), (1, 2, "3", "Title", "three"),
        (1, 3, "3", "Again", "Item 4 of this report\nItem 12AB. no heading")]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_pages_reach_python_in_small_batches(spark):
    pages = spark.createDataFrame([(1, 2, "a", "10-K", None, "<p>Item 1. A<p>b")], FILING)
    assert "BatchEvalPython" in plan(filing_sections(pages)) and "ArrowEvalPython" not in plan(filing_sections(pages))


def answers(sections, questions):
    """Every passage scored for every question."""
    passages = []
    for s in sections:
        spans = [m.span() for m in re.finditer(r"[^\W_]+", s.text)]
        begin = 0
        while spans:
            part = spans[begin:begin + 200]
            words = Counter(s.text[a:b].lower() for a, b in part)
            passages.append((s, begin // 160 + 1, words, s.text[part[0][0]:part[-1][1]]))
            if begin + 200 >= len(spans):
                break
            begin += 160
    holders = Counter(w for _, _, words, _ in passages for w in words)
    mean = sum(sum(words.values()) for _, _, words, _ in passages) / max(len(passages), 1)
    rows = []
    for q in questions:
        found = []
        for s, number, words, text in passages:
            score = sum(math.log(1 + (len(passages) - holders[w] + 0.5) / (holders[w] + 0.5)) * words[w] * 2.2
                        / (words[w] + 1.2 * (0.25 + 0.75 * sum(words.values()) / mean))
                        for w in set(re.findall(r"[^\W_]+", q.question.lower())))
            if score > 0 and q.cik in (None, s.cik):
                found.append((-round(score, 6), s.filing_id, s.section, number, s.accn, s.item, text))
        rows += [(q.question_id, i + 1, *f) for i, f in enumerate(sorted(found)[:10])]
    return rows


def found_by(df):
    return sorted((r.question_id, r.position, -r.score, r.filing_id, r.section, r.passage, r.accn, r.item, r.text)
                  for r in df.collect())
