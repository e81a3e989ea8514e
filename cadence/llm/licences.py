"""Licence scans: parts of a text against licence templates by Dice coefficient.

A text is compared line by line, paragraph by paragraph, and as a whole. For
notices inside anything longer, windows of each template's length are compared
too: one wherever a word that a match can't do without would put the notice,
across line and paragraph breaks. Both sides are normalised to
lower-case words; the coefficient is twice the number of shared word pairs
over the number of word pairs of both. A part that is much shorter or longer
than every template, or has none of the words that a match can't do without,
is dropped before its pairs are made. All of it is built-in column functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
THRESHOLD = 0.8

_BSD_TERMS = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.'

#: Licence notices: SPDX-style name and text.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.'),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-2-Clause", _BSD_TERMS + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("CC0-1.0", "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
)


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(text: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    return pairs_of(words(text))


def pairs_of(w: Column) -> Column:
    """The distinct pairs of neighbours in a list of words."""
    zipped = F.arrays_zip(w.alias("a"), F.slice(w, F.lit(2), F.greatest(F.size(w), F.lit(1))).alias("b"))
    return F.array_distinct(F.transform(F.filter(zipped, lambda z: z["b"].isNotNull()), lambda z: F.concat_ws(" ", z["a"], z["b"])))


def size_bounds(pairs: int, threshold: float) -> tuple[float, float]:
    """How many word pairs a text can have that reaches ``threshold`` with a template of ``pairs``."""
    return pairs * threshold / (2 - threshold), pairs * (2 - threshold) / threshold


def anchor_words(notice: str, threshold: float) -> set[str]:
    """Words of a template of which every text that reaches ``threshold`` has one at least.

    A text without a word lacks all of the template's pairs with that word.
    The longest words are taken until a text without any of them would lack
    more pairs than the threshold allows.
    """
    said = _said(notice)
    pairs = set(zip(said, said[1:]))
    spare, lost, anchors = len(pairs) * (1 - threshold / (2 - threshold)), set(), set()
    for w in sorted(set(said), key=lambda w: (-len(w), w)):
        if len(lost) > spare + 1e-9:
            break
        anchors.add(w)
        lost |= {p for p in pairs if w in p}
    return anchors


def _any_of(words: set[str]) -> str:
    """A pattern that finds any of the words at a word's start, trying only those of the right first letter."""
    by_letter = {w[0]: sorted(x[1:] for x in words if x[0] == w[0]) for w in sorted(words)}
    return r"(?<![\p{L}\p{N}])(?:" + "|".join(f"{c}(?:{'|'.join(rest)})" for c, rest in by_letter.items()) + ")"


def _said(notice: str) -> list[str]:
    return [w for w in re.split(r"[\W_]+", notice.lower()) if w]


def _windows(docs: DataFrame, listed: DataFrame, templates, threshold: float) -> DataFrame:
    """(doc_id, licence, dice) of the notices that windows of ``said`` hold, none overlapping a better one."""
    places = [(i, w, at, len(said)) for i, (_, t) in enumerate(templates) for said in [_said(t)] for w in anchor_words(t, threshold) for at, x in enumerate(said) if x == w]
    if not places:
        return docs.select("doc_id", F.lit("").alias("licence"), F.lit(0.0).alias("dice")).where("false")
    longest = max(p[3] for p in places)
    anchors = docs.sparkSession.createDataFrame(places, "template int, word string, offset int, length int").join(listed, "template")
    w = F.col("words")
    hits = F.filter(F.transform(w, lambda x, i: F.struct(i.alias("at"), x.alias("word"))), lambda h: h["word"].isin(sorted({p[1] for p in places})))
    # Each hit takes along the words around it that any template could need.
    near = F.transform(hits, lambda h: F.struct(h["at"].alias("at"), h["word"].alias("word"), F.slice(w, F.greatest(h["at"] - longest, F.lit(0)) + 1, F.lit(2 * longest)).alias("near")))
    found = docs.select("doc_id", words(F.col("said")).alias("words")).select("doc_id", F.explode(near).alias("hit")).select("doc_id", "hit.*")
    start = F.greatest(F.col("at") - F.col("offset"), F.lit(0))
    window = F.slice("near", start - F.greatest(F.col("at") - longest, F.lit(0)) + 1, F.col("length"))
    made = found.join(F.broadcast(anchors), "word").select("doc_id", "template", "licence", "pairs", "length", start.alias("start"), pairs_of(window).alias("own"))
    both = F.size(F.array_intersect("own", "pairs"))
    scored = made.select("doc_id", "template", "licence", "length", "start", both.alias("both"), (2.0 * both / (F.size("own") + F.size("pairs"))).alias("dice"))
    # The more a template explains the better: a short notice can be the beginning of a long one.
    match = F.struct((-F.col("both") * F.col("dice")).alias("order"), "template", "start", (F.col("start") + F.col("length")).alias("end"), "licence", "dice")
    ranked = scored.where(F.col("dice") >= threshold).groupBy("doc_id").agg(F.array_sort(F.collect_set(match)).alias("all"))
    apart = F.aggregate(
        "all", F.slice("all", 1, 0),
        lambda kept, m: F.when(F.exists(kept, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])), kept).otherwise(F.concat(kept, F.array(m))),
    )
    return ranked.select("doc_id", F.explode(apart).alias("m")).select("doc_id", "m.licence", "m.dice")


def scan_licences(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, part, licence, dice): parts of texts that match a template.

    ``part`` numbers the lines, then the paragraphs of several lines, then
    the whole text. Each part has its best template, ties going to the first
    in the list. Notices of a licence that windows hold beyond those of the
    parts follow with a null ``part``. Null and empty texts match nothing, repeated rows match as
    one, and other columns are ignored. ``templates`` are (name, text)
    pairs of a few hundred kilobytes at most; they are broadcast.
    """
    spark = docs.sparkSession
    if sum(len(t) for _, t in templates) > 1 << 20:
        raise ValueError("templates are broadcast and must stay below a million characters")
    listed = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(templates)], "template int, licence string, notice string")
    listed = listed.select("template", "licence", word_pairs(F.col("notice")).alias("pairs")).where(F.size("pairs") > 0)
    sizes = sorted(r[0] for r in listed.select(F.size("pairs")).distinct().collect())
    if not sizes:
        raise ValueError("no template has two words")
    least, most = size_bounds(sizes[0], threshold)[0], size_bounds(sizes[-1], threshold)[1]
    has_anchor = F.rlike(F.lower(F.col("said")), F.lit(_any_of(set().union(*(anchor_words(t, threshold) for _, t in templates)))))
    docs = docs.select("doc_id", F.col("text").cast("string").alias("said")).where(has_anchor)
    text = F.col("said")
    lines, paragraphs = F.split(text, "\n"), F.split(text, r"\n\s*\n")
    several = F.filter(paragraphs, lambda p: F.contains(p, F.lit("\n")))
    whole = F.when(F.size(paragraphs) > 1, F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = docs.select("doc_id", F.posexplode(F.concat(lines, several, whole)).alias("part", "piece")).withColumnRenamed("piece", "said")
    # A word has a letter at least and a distinct pair two words: this bounds the size before words are made.
    short = parts.where((F.length("said") > 2 * least) & has_anchor)
    made = short.select("doc_id", "part", word_pairs(F.col("said")).alias("pairs"))
    sized = made.withColumn("n", F.size("pairs")).where(F.col("n").between(least - 1e-9, most + 1e-9))
    shared = sized.select("doc_id", "part", "n", F.explode("pairs").alias("pair")).join(
        F.broadcast(listed.select("template", "licence", F.size("pairs").alias("m"), F.explode("pairs").alias("pair"))), "pair"
    )
    scored = shared.groupBy("doc_id", "part", "n", "template", "licence", "m").agg(F.count_distinct("pair").alias("both"))
    dice = scored.withColumn("dice", 2.0 * F.col("both") / (F.col("n") + F.col("m"))).where(F.col("dice") >= threshold)
    best = F.max_by(F.struct("licence", "dice"), F.struct("dice", -F.col("template"))).alias("best")
    parted = dice.groupBy("doc_id", "part").agg(best).select("doc_id", "part", "best.*")
    # A licence's n-th notice by parts and its n-th by windows count as one.
    inside = _windows(docs, listed, templates, threshold).select("doc_id", F.lit(None).cast("int").alias("part"), "licence", "dice")
    every = parted.union(inside)
    nth = F.row_number().over(Window.partitionBy("doc_id", "licence", F.col("part").isNull()).orderBy(F.desc("dice"), "part"))
    return every.withColumn("nth", nth).groupBy("doc_id", "licence", "nth").agg(F.min("part").alias("part"), F.max("dice").alias("dice")).select("doc_id", "part", "licence", "dice")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the number of licence notices, the licences found, and the best match with its coefficient."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = scan_licences(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("licence")).alias("licences"),
        F.max_by("licence", F.struct("dice", "licence")).alias("licence"), F.max("dice").alias("dice"),
    )
    none = F.array().cast("array<string>")
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).alias("n_notices"), F.coalesce("licences", none).alias("licences"), "licence", "dice"
    )
