"""Which licence applies to each file of a source tree.

Passages of a file, each as long as a licence notice, are compared with it by
the cosine of their TF-IDF vectors, so line breaks, comment marks and the text
around a notice don't matter. A file without a notice of its own has the licence
of the nearest directory above it that holds a licence file.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskforge.llm.bytetext import SEPARATORS, layout, prefix_hash, row_of, slices, span_hash, word_spans
from riskforge.session import scratch_path

_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE
ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF
ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""
_ENDORSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_FSF = """Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of
this license document, but changing it is not allowed."""
_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the {} as published by
the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_ISC_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_CC = "You accept and agree to be bound by the terms and conditions of this Creative Commons {} International Public License"

#: Licence texts by SPDX identifier: short ones whole, long ones by the passage that names them.
TEXTS = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", f"{_BSD} {_AS_IS}"),
    ("BSD-3-Clause", f"{_BSD} {_ENDORSE} {_AS_IS}"),
    ("BSD-4-Clause", f"""{_BSD} 3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization. {_ENDORSE} {_AS_IS}"""),
    ("ISC", f"""{_ISC}, provided that the above copyright notice and this permission notice appear in all copies. {_ISC_AS_IS}"""),
    ("0BSD", f"{_ISC}. {_ISC_AS_IS}"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION 1. Definitions."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that "
                "creates, contributes to the creation of, or owns Covered Software."),
    ("MPL-1.1", "MOZILLA PUBLIC LICENSE Version 1.1 1. Definitions. 1.0.1. Commercial Use means distribution or otherwise making "
                "the Covered Code available to a third party."),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC "
                "LICENSE"),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
                  "publish, use, compile, sell, or distribute this software"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("GPL-1.0", f"GNU GENERAL PUBLIC LICENSE Version 1, February 1989 {_FSF}"),
    ("GPL-2.0", f"GNU GENERAL PUBLIC LICENSE Version 2, June 1991 {_FSF}"),
    ("GPL-3.0", f"GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 {_FSF}"),
    ("LGPL-2.0", f"GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 {_FSF}"),
    ("LGPL-2.1", f"GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 {_FSF}"),
    ("LGPL-3.0", f"GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 {_FSF}"),
    ("AGPL-3.0", f"GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 {_FSF}"),
]
_GNU = [("GPL", "GNU General Public License", ["1", "2", "3"]), ("LGPL", "GNU Library General Public License", ["2"]),
        ("LGPL", "GNU Lesser General Public License", ["2", "2.1", "3"]), ("AGPL", "GNU Affero General Public License", ["3"])]
_CC_TERMS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike",
             "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
             "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Names of licences, which stand in a notice with their version.
NAMES = [
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("0BSD", "0BSD"), ("Unlicense", "Unlicense"),
    *[(f"BSD-{n}-Clause", name.format(n)) for n in (2, 3, 4) for name in ("BSD {}-Clause", "{}-Clause BSD")],
    ("BSD-2-Clause", "Simplified BSD License"), ("BSD-3-Clause", "New BSD License"), ("CC0-1.0", "CC0 1.0"),
    ("BSL-1.0", "Boost Software License"), ("Zlib", "zlib License"), ("Artistic-2.0", "Artistic License 2.0"),
    ("EUPL-1.2", "European Union Public Licence v. 1.2"), ("EUPL-1.2", "EUPL v. 1.2"),
    *[(f"{short}-{v}", name.format(v)) for short, long, v in [
        ("Apache", "Apache License", "2.0"), ("MPL", "Mozilla Public License", "2.0"), ("MPL", "Mozilla Public License", "1.1"),
        ("EPL", "Eclipse Public License", "2.0"), ("EPL", "Eclipse Public License", "1.0")]
      for name in (f"{long} version {{}}", f"{long} v. {{}}", f"{long} v{{}}", f"{long} {{}}", f"{short} {{}}", f"{short} v{{}}")],
    *[(f"{short}-{v if '.' in v else v + '.0'}", name.format(v)) for short, long, versions in _GNU for v in versions
      for name in (f"{long} version {{}}", f"{long} v{{}}", f"{long} {{}}", f"version {{}} of the {long}", f"{short} version {{}}",
                   f"{short} v{{}}", f"{short}v{{}}", f"{short} {{}}")],
    *[(f"CC-{short}-{v}", f"{name} {v}") for short, long in _CC_TERMS.items() for v in ("1.0", "2.0", "2.5", "3.0", "4.0")
      for name in (f"CC {short}", f"Creative Commons {long}")],
]
#: Words that tell apart licences whose notices otherwise agree: a notice with them is found only where they stand too.
TELLING = [*dict.fromkeys(name for _, name in NAMES), *dict.fromkeys(long[:long.index(" General") + 8] for _, long, _ in _GNU),
           "version 1", "version 1.1", "version 2", "version 2.1", "version 3", "endorse", "following acknowledgement",
           "appear in all copies", *[f"Identifier: {x}" for x in dict.fromkeys(x for x, _ in NAMES)],
           *[f"Commons {x} 4.0" for x in _CC_TERMS.values()]]
#: Notices by SPDX identifier: licence texts, how works commonly name their licence, and its opening words.
NOTICES = [
    *TEXTS,
    *[(licence, f"under the {name}") for licence, name in NAMES],
    *[(licence, f"SPDX-License-Identifier: {licence}") for licence in dict.fromkeys(licence for licence, _ in NAMES)],
    *[(f"{short}-{v if '.' in v else v + '.0'}", _HEADER.format(long, v)) for short, long, versions in _GNU for v in versions],
    *[(f"CC-{short}-4.0", _CC.format(f"{long} 4.0")) for short, long in _CC_TERMS.items()],
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
]
#: Names, without extension, of files that speak for their directory.
LICENCE_FILES = ["license", "licence", "unlicense", "unlicence", "copying", "copyright", "notice"]
#: Such names with that of a licence before or after them, as in LICENSE-MIT; not those of program files.
LICENCE_FILE = r"(^|/)([^/]*[-_.])?(" + "|".join(LICENCE_FILES) + r")([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|html))?$"


#: Words that begin comment lines in some languages.
_MARKS = np.array([], dtype=np.uint64)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words but comment marks, and for each row the index of its first word (one more at the end)."""
    text, offsets = layout(texts, lower=True)
    starts, ends, first = word_spans(text, offsets, SEPARATORS)
    words = span_hash(prefix_hash(text), starts, ends)
    kept = ~np.isin(words, _MARKS)
    return words[kept], _sums(kept)[first]


def _sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each place (one more at the end)."""
    return np.concatenate([[0], np.cumsum(values)])


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the phrase begins."""
    at = np.flatnonzero(words[:len(words) - len(phrase) + 1] == phrase[0])
    for i, word in enumerate(phrase[1:], 1):
        at = at[words[at + i] == word]
    return at


_MARKS = _words(pa.array(["rem dnl c"]))[0]


class Notices:
    """TF-IDF vectors of the notices over their own words.

    Document frequencies are those among the notices, and any other word weighs
    as much as one that no notice has. So a file's result depends on its text
    alone, not on how many files there are or which licences they have.
    """

    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [name for name, _ in notices]
        words, first = _words(pa.array([x for _, x in notices]))
        self.vocabulary, place = np.unique(words, return_inverse=True)
        self.counts = np.zeros((len(notices), len(self.vocabulary)))
        self.lengths = np.diff(first)
        np.add.at(self.counts, (np.repeat(np.arange(len(notices)), np.diff(first)), place), 1)
        self.idf = 1 + np.log((1 + len(notices)) / (1 + (self.counts > 0).sum(axis=0)))
        self.other = 1 + np.log(1 + len(notices))
        every, bounds = _words(pa.array(TELLING))
        phrases = [x for x in np.split(self.known(every), bounds[1:-1]) if (x >= 0).all()]
        self.telling = [(x, np.flatnonzero(np.isin(np.arange(len(notices)), row_of(first)[_places(place, x)]))) for x in phrases]
        vectors = self.counts * self.idf
        self.vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def known(self, words: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary, -1 for others."""
        place = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[place] == words, place, -1)

    def best(self, words: np.ndarray, first: np.ndarray, threshold: float) -> dict[int, tuple[int, float]]:
        """Of each row with a passage that is similar enough to a notice, the longest such notice and the similarity."""
        known, row, every = self.known(words), row_of(first), np.arange(len(words))
        weight = np.append(self.idf, self.other)[known] ** 2
        weights = _sums(weight)
        needs: dict[int, list[tuple[np.ndarray, int]]] = {}
        present = np.bincount(known + 1, minlength=len(self.vocabulary) + 1)[1:] > 0
        for phrase, notices in self.telling:
            places = _places(known, phrase) if present[phrase].all() else every[:0]
            for notice in notices.tolist():
                needs.setdefault(notice, []).append((places, len(phrase)))
        best: dict[int, tuple[int, float, int]] = {}
        for notice, length in enumerate(self.lengths.tolist()):
            starts = every
            if notice in needs:
                places, size = min(needs[notice], key=lambda x: len(x[0]))
                starts = np.unique(places[:, None] - np.arange(length - size + 1))
                starts = starts[starts >= 0]
            if not len(starts):
                continue
            ends = np.minimum(starts + length, first[row[starts] + 1])
            fits = (ends - starts == length) | (starts == first[row[starts]])
            for places, size in needs.get(notice, []):
                after = np.append(places, len(words))[np.searchsorted(places, starts)]
                fits &= after + size <= ends
            starts, ends = starts[fits], ends[fits]
            if not len(starts):
                continue
            dots = _sums(np.append(self.vectors[notice] * self.idf, 0)[known])
            dots, norms = dots[ends] - dots[starts], weights[ends] - weights[starts]
            # Words that occur twice in a passage only add to its norm, so no similar passage is lost here.
            near = (dots > 0) & (dots ** 2 >= threshold ** 2 * norms * (1 - 1e-9))
            starts, ends, dots, norms = starts[near], ends[near], dots[near], norms[near]
            if not len(starts):
                continue
            norms = norms + self._repeats(known, weight, first, row, starts, ends, length)[starts]
            for r, value in zip(row[starts].tolist(), np.round(dots / np.sqrt(norms), 6).tolist()):
                if value >= threshold:
                    best[r] = max(best.get(r, (0, 0.0, 0)), (length, value, -notice))
        return {r: (-notice, value) for r, (_, value, notice) in best.items()}

    @staticmethod
    def _repeats(known: np.ndarray, weight: np.ndarray, first: np.ndarray, row: np.ndarray, starts: np.ndarray,
                 ends: np.ndarray, length: int) -> np.ndarray:
        """What pairs of equal words add to the squared norm of the passage from each word on."""
        n = len(known) + 1
        inside = np.cumsum(np.bincount(starts, minlength=n) - np.bincount(ends, minlength=n))[:-1] > 0
        places = np.flatnonzero(inside & (known >= 0))
        places = places[np.argsort(known[places], kind="stable")]
        added = np.zeros(n)
        for step in range(1, len(places)):
            a, b = places[:-step], places[step:]
            near = (known[a] == known[b]) & (b - a < length) & (row[a] == row[b])
            if not near.any():
                break
            a, b = a[near], b[near]
            np.add.at(added, np.maximum(b - length + 1, first[row[b]]), 2 * weight[a])
            np.add.at(added, a + 1, -2 * weight[a])
        return np.cumsum(added)


def scan_licences(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text",
                  threshold: float = 0.75, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per file: ``key``, ``path``, licence, similarity and basis.

    ``basis`` is ``own`` if the file has a notice itself and ``inherited`` if a
    directory above gives it; without either, all three are null. Of several
    notices the longest counts, then the most similar; of several licence files in
    a directory, the one whose path sorts first. Null texts have no notice, and files without a
    path inherit nothing.
    """
    spark = files.sparkSession
    own = Notices(notices or NOTICES)
    source = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("text"))
    kind = files.schema[key].dataType.simpleString()

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            best = own.best(*_words(part.column("text")), threshold)
            names = [own.names[best[r][0]] if r in best else None for r in range(part.num_rows)]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), part.column("path"), pa.array(names, pa.string()),
                 pa.array([best[r][1] if r in best else None for r in range(part.num_rows)], pa.float64())],
                names=["key", "path", "licence", "similarity"])

    out = scratch_path(spark, "notices")
    source.mapInArrow(scan, f"key {kind}, path string, licence string, similarity double").write.parquet(out)
    scanned = spark.read.parquet(out).withColumn("folder", F.regexp_replace("path", "/?[^/]*$", ""))

    name = F.lower(F.regexp_extract("path", r"([^/.]*)[^/]*$", 1))
    given = (scanned.filter((name.isin(LICENCE_FILES) | F.lower("path").rlike(LICENCE_FILE)) & F.col("licence").isNotNull()).groupBy("folder")
             .agg(F.min(F.struct("path", "licence", "similarity")).alias("given")).withColumnRenamed("folder", "above"))
    folders = scanned.filter("path is not null").select("folder").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (folders.withColumn("above", F.explode(F.array_distinct(above))).join(given, "above")
               .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    basis = F.when(F.col("licence").isNotNull(), "own").when(F.col("given").isNotNull(), "inherited")
    return scanned.join(nearest, "folder", "left").select(
        F.col("key").alias(key), F.col("path").alias(path), F.coalesce("licence", "given.licence").alias("licence"),
        F.coalesce("similarity", "given.similarity").alias("similarity"), basis.alias("basis"))
