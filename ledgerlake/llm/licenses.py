"""License notices in whole texts, told apart by conditional compression.

Around every word that speaks of licences, the text is folded to plain words, so
that line breaks and comment marks don't matter, and searched for the wording of
each template. Where several templates claim the same words, their text is
compressed alone and with each template as a raw dictionary: the template that
saves most bytes knows the wording best, and among those close to it the one
with the fewest differing words names the licence.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.words import list_array

#: Usual wordings of short notices, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("OFL-1.1", "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-2.0", "This work is licensed under the GNU Library General Public License, version 2"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0"),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC0-1.0", "Licensed under CC0 1.0"),
    ("proprietary", "All rights reserved"),
]
#: The BSD licences begin alike. The first of these conditions that follows tells which it is.
BSD_CONDITIONS = [
    ("BSD-4-Clause", "all advertising materials mentioning"),
    ("BSD-3-Clause", "endorse or promote products"),
    ("BSD-2-Clause", "redistributions in binary form must reproduce"),
]
#: Characters in which the conditions follow.
BSD_LENGTH = 3000
#: Every notice has one of these.
CUE = re.compile(r"licen[cs]e|reserved|hereby|redistribution|domain|\bCC0?\b", re.IGNORECASE)
#: Characters read on both sides of a cue; more than the longest wording with its line breaks and ``EXTRA`` words.
AROUND = 800
#: "mit" is also a German word: it names the licence in capitals or right before "license".
_WORD = re.compile(r"(?P<mit>\b(?:MIT|[Mm]it(?=\s+[Ll]icen[cs]e))\b)|[Cc][Cc]0|\d+(?:\.\d+)*|[^\W\d_]+")
#: Words that wordings may vary in. Any other word of the template must be there.
FREE = frozenset("a an the this that work software file code form source released distributed license"
                 " under is are to be of terms subject available version v and in with".split())
#: Words that a notice may have between those of its template.
EXTRA = 12
#: A template that saves so many bytes less than the best is still compared word by word.
NEAR = 8

NOTICES = "array<struct<license:string,start:int,end:int,differences:int>>"


def _fold(match: re.Match) -> str:
    """A word as it is compared: 2.0 is 2, and licensed, licence and licenses are license."""
    word = match[0].lower()
    if match["mit"]:
        return "MIT"
    return "license" if word.startswith(("license", "licence")) else word.removesuffix(".0")


class Template:
    """A licence's wording, and where it stands among other words."""

    def __init__(self, license: str, text: str):
        self.license = license
        self.words = [_fold(m) for m in _WORD.finditer(text)]
        needed = [k for k, w in enumerate(self.words) if w not in FREE]
        if len(needed) < 2:
            needed = [k for k, w in enumerate(self.words) if w not in FREE or w == "license"]
        self.needed, self.before, self.after = [self.words[k] for k in needed], self.words[:needed[0]], self.words[needed[-1] + 1:]
        self.primed = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(
            text.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def places(self, at: dict[str, list[int]], numbers: list[int]) -> list[tuple[int, ...]]:
        """Where the needed words follow each other, from their positions and those of all numbers.

        A version is the first number after the name.
        """
        if any(w not in at for w in self.needed):
            return []
        chains = [(p,) for p in at[self.needed[0]]]
        for word in self.needed[1:]:
            ends, longer = [c[-1] for c in chains], []
            for p in at[word]:
                k = bisect_left(ends, p) - 1
                if k >= 0 and p - chains[k][0] < len(self.words) + EXTRA and not (
                        word[0].isdigit() and bisect_left(numbers, p) > bisect_left(numbers, ends[k] + 1)):
                    longer.append((*chains[k], p))
            chains = longer
        return list({c[0]: c for c in reversed(chains)}.values())

    def extent(self, place: tuple[int, ...], words: list[str]) -> tuple[int, int, int]:
        """First word, last word and differing words of the notice, with the free words on both sides."""
        first, last = place[0], place[-1]
        for word in reversed(self.before):
            if first == 0 or words[first - 1] != word:
                break
            first -= 1
        for word in self.after:
            if last + 1 == len(words) or words[last + 1] != word:
                break
            last += 1
        same = sum(b.size for b in SequenceMatcher(None, self.words, words[first:last + 1], autojunk=False).get_matching_blocks())
        return first, last, len(self.words) + last + 1 - first - 2 * same


class Matcher:
    """Finds the notices of a text."""

    def __init__(self):
        self.templates = [Template(*t) for t in TEMPLATES]
        self.plain = zstandard.ZstdCompressor(level=3)

    def notices(self, text: str) -> list[tuple[str, int, int, int]]:
        """``license, start, end, differences`` of every notice, in order."""
        regions = []
        for cue in CUE.finditer(text):
            start, end = max(cue.start() - AROUND, 0), cue.end() + AROUND
            if regions and start <= regions[-1][1]:
                regions[-1][1] = end
            else:
                regions.append([start, end])
        return [n for start, end in regions for n in self._region(text, start, end)]

    def _region(self, text: str, start: int, end: int) -> list[tuple[str, int, int, int]]:
        found = list(_WORD.finditer(text, start, end))
        words, at = [_fold(m) for m in found], defaultdict(list)
        for k, word in enumerate(words):
            at[word].append(k)
        numbers = [k for k, word in enumerate(words) if word[0].isdigit()]
        claims = []
        for template in self.templates:
            for place in template.places(at, numbers):
                first, last, differences = template.extent(place, words)
                # A name and a version far from any cue speak of a product.
                if CUE.search(text, found[max(first - EXTRA, 0)].start(), found[min(last + EXTRA, len(found) - 1)].end()):
                    claims.append((first, last, differences, template, {k for k in place if words[k] not in FREE}))
        notices = []
        for group in _sharing(claims):
            while group:
                first, last, differences, template, own = self._best(
                    group, text[found[min(c[0] for c in group)].start():found[max(c[1] for c in group)].end()])
                begin, stop = found[first].start(), found[last].end()
                license = _bsd(text[stop:stop + BSD_LENGTH]) if template.license == "BSD" else template.license
                notices.append((license, begin, stop, differences))
                group = [c for c in group if not c[4] & own]
        return sorted(notices, key=lambda n: n[1:3])

    def _best(self, claims: list[tuple], text: str) -> tuple:
        """The claim whose template knows the text best."""
        if len(claims) == 1:
            return claims[0]
        data = " ".join(m[0] for m in _WORD.finditer(text)).lower().encode()
        alone = len(self.plain.compress(data))
        saved = [alone - len(c[3].primed.compress(data)) for c in claims]
        near = [k for k in range(len(claims)) if saved[k] >= max(saved) - NEAR]
        return claims[min(near, key=lambda k: (claims[k][2], -saved[k]))]


def _sharing(claims: list[tuple]) -> list[list[tuple]]:
    """Claims in groups that have words in common."""
    done, near = [], []
    for claim in sorted(claims, key=lambda c: min(c[4])):
        own, group, apart = set(claim[4]), [claim], []
        for words, others in near:
            if words & own:
                own, group = own | words, others + group
            elif max(words) < min(claim[4]):
                done.append(others)
            else:
                apart.append((words, others))
        near = [*apart, (own, group)]
    return done + [group for _, group in near]


def _bsd(text: str) -> str:
    """Which BSD licence it is by the conditions after its first sentence; plain BSD if none follow."""
    words = " ".join(m[0] for m in _WORD.finditer(text)).lower().split("redistribution and use")[0]
    return next((license for license, condition in BSD_CONDITIONS if condition in words), "BSD")


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    matcher = Matcher()
    for batch in batches:
        found, bounds = [], [0]
        for text in batch.column(1).to_pylist():
            found += matcher.notices(text or "")
            bounds.append(len(found))
        columns = list(zip(*found, strict=True)) or [[]] * 4
        notices = pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int32()) for c in columns[1:])],
            ["license", "start", "end", "differences"])
        yield pa.RecordBatch.from_arrays([batch.column(0), list_array(notices, np.array(bounds))], names=["doc", "notices"])


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``notices`` (license, start, end, differences), in order.

    Offsets are code points, end exclusive, from the first to the last word of the
    notice, which may reach over lines; ``differences`` counts words added or left
    out. NULL and empty texts have no
    notices; repeated rows and NULL ids each give a row.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_find, f"doc {texts.schema['doc'].dataType.simpleString()}, notices {NOTICES}"
                            ).withColumnRenamed("doc", id_col)
