"""Licence notices and licence texts in documents, found by the Dice coefficient over word bigrams.

Every run of words of a document, whatever lines it stands on, is compared with a list of notices.
A run and a notice with a and b distinct word bigrams have a coefficient of at most
2 * min(a, b) / (a + b). So a document must hold most bigrams of a notice to be looked at further,
and only runs of about the notice's size that begin with one of its bigrams are compared. Everything
is a DataFrame expression on one row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cairn.sources.tables import read_table

AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
         "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
         "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
         "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
         "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER "
         "CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
         "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
       "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
       "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
       "with the distribution. ")
BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
MIT_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
             "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: ")
MIT_REST = ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING "
            "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
            "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN "
            "AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR "
            "OTHER DEALINGS IN THE SOFTWARE.")


def gnu_notice(name: str, version: str) -> str:
    """What files under a GNU licence say at their top."""
    return (f"This program is free software: you can redistribute it and/or modify it under the terms of the {name} as "
            f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any "
            "later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
            "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
            f"{name} for more details.")


#: Notices by which works declare their licence, and licence texts; several wordings may share an identifier.
#: The long texts (Apache, GPL, AGPL, MPL) quote their own notice, by which they are found, or have a title here.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "This file is licensed to you under the Apache License, Version 2.0 (the \"License\"); you may not "
                   "use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MIT", MIT_GRANT),
    ("MIT", MIT_GRANT + MIT_REST),
    ("BSD-2-Clause", BSD + AS_IS),
    ("BSD-3-Clause", BSD + BSD_NAMES + AS_IS),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software. Permission is granted to anyone to use this "
             "software for any purpose, including commercial applications, and to alter it and redistribute it freely"),
    ("GPL-2.0", gnu_notice("GNU General Public License", "2")),
    ("GPL-3.0", gnu_notice("GNU General Public License", "3")),
    ("LGPL-2.1", gnu_notice("GNU Lesser General Public License", "2.1")),
    ("LGPL-3.0", gnu_notice("GNU Lesser General Public License", "3")),
    ("AGPL-3.0", gnu_notice("GNU Affero General Public License", "3")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
                "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
)
#: What separates words once a line is in lower case; digits stay, as they tell versions apart.
SEPARATORS = r"[^\p{L}\p{N}]+"


def words(line: Column) -> Column:
    return F.array_remove(F.split(F.lower(line), SEPARATORS), "")


def bigrams(words: Column) -> Column:
    """Each pair of neighbouring words as one string; a line of n words has n - 1."""
    after = F.slice(words, 2, F.greatest(F.size(words), F.lit(1)))
    return F.slice(F.zip_with(words, after, lambda a, b: F.concat_ws(" ", a, b)), 1, F.greatest(F.size(words) - 1, F.lit(0)))


def notice_bigrams(spark: SparkSession, notices) -> list[tuple[str, list[str]]]:
    """(licence, bigrams) of each notice, by the same rule as the texts."""
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "i int, license string, notice string")
    rows = table.select("i", "license", bigrams(words(F.col("notice"))).alias("pairs")).orderBy("i").collect()
    return [(r["license"], r["pairs"]) for r in rows]


def telling_words(table: list[tuple[set[str], int]]) -> list[str]:
    """Words of which a text has at least one if it has the needed number of any notice's bigrams.

    Long words are taken first, as they are rare in other texts.
    """
    chosen: set[str] = set()
    for pairs, needed in table:
        parts = [set(p.split(" ")) for p in pairs]
        for word in sorted(set().union(*parts), key=lambda w: (-len(w), w)):
            if sum(bool(p & chosen) for p in parts) > len(pairs) - needed:
                break
            chosen.add(word)
    return sorted(chosen)


def let(value: Column, use) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def like_notice(pairs: Column, notice: Column) -> Column:
    """For each place where a run of bigrams like the notice can begin, the best run from there on."""
    longest, no = notice["longest"], F.lit(0)

    def mark(pair: Column, i: Column) -> Column:
        # back: how far before this place the same bigram stands, 0 if not within a run's length.
        before = F.slice(pairs, F.greatest(i - longest, no) + 1, F.least(i, longest))
        return F.struct(F.array_contains(notice["pairs"], pair).alias("shared"),
                        F.array_position(F.reverse(before), pair).cast("int").alias("back"))

    def grow(run: Column, at: Column) -> Column:
        new = (at["back"] == 0) | (at["back"] > run["n"])
        own, both = run["own"] + new.cast("int"), run["both"] + (new & at["shared"]).cast("int")
        best = F.struct((2 * both / (own + F.size(notice["pairs"]))).alias("dice"), (-run["n"] - 1).alias("shorter"))
        return F.struct((run["n"] + 1).alias("n"), own.alias("own"), both.alias("both"), F.greatest(run["best"], best).alias("best"))

    none = F.struct(no.alias("n"), no.alias("own"), no.alias("both"),
                    F.struct(F.lit(0.0).alias("dice"), no.alias("shorter")).alias("best"))

    def best_run(marks: Column, start: Column) -> Column:
        found = F.aggregate(F.slice(marks, start + 1, longest), none, grow, lambda run: run["best"])
        return let(found, lambda best: F.struct(
            (-best["dice"]).alias("unlike"), notice["place"].alias("place"), start.alias("first"),
            (start - best["shorter"]).alias("last"), notice["license"].alias("license")))

    def runs(marks: Column) -> Column:
        shared = F.filter(F.transform(marks, lambda m, i: F.when(m["shared"], i)), lambda i: i.isNotNull())
        starts = lambda at: F.filter(at, lambda i, k: F.get(at, k + notice["needed"] - 1) < i + longest)
        return F.transform(let(shared, starts), lambda start: best_run(marks, start))

    return let(F.transform(pairs, mark), runs)


def apart(runs: Column) -> Column:
    """The best run, then the best of those that have no word in common with it, and so on."""
    kind = "array<struct<unlike:double,place:int,first:int,last:int,license:string>>"
    meets = lambda a, b: (a["first"] <= b["last"]) & (b["first"] <= a["last"])
    add = lambda kept, run: F.when(F.exists(kept, lambda k: meets(k, run)), kept).otherwise(F.concat(kept, F.array(run)))
    return F.aggregate(F.sort_array(runs), F.array().cast(kind), add)


def license_lines(docs: DataFrame, notices=NOTICES, least: float = 0.8) -> DataFrame:
    """(doc_id, line_no, license, dice): every run of words of a text that is like a licence notice.

    dice is twice the number of distinct bigrams shared with the notice, divided by the distinct
    bigrams of the run and those of the notice together; it is at least `least`. Of runs that overlap
    the one with the highest value counts, on a tie the notice that is first in `notices`. line_no is
    the line on which the run begins, from 1; the run may go on over further lines. NULL and empty
    texts and notices of one word have nothing to find. Repeated rows are scanned each.
    """
    # Of sizes a and b at most min(a, b) is shared, so a value of `least` needs a / b within these factors.
    low, high = least / (2 - least) - 1e-9, (2 - least) / least + 1e-9
    table = [(name, pairs, sorted(set(pairs)), math.ceil(low * len(set(pairs))))
             for name, pairs in notice_bigrams(docs.sparkSession, notices) if pairs]
    if not table:
        return docs.select("doc_id", F.lit(0).alias("line_no"), F.lit("").alias("license"), F.lit(0.0).alias("dice")).where("false")
    templates = F.array(*[
        F.struct(F.lit(i).alias("place"), F.lit(name).alias("license"), F.array(*map(F.lit, own)).alias("pairs"),
                 F.lit(needed).alias("needed"), F.lit(int(high * len(pairs))).alias("longest"))
        for i, (name, pairs, own, needed) in enumerate(table)])
    every = sorted({p for _, _, own, _ in table for p in own})
    telling = telling_words([(set(own), needed) for _, _, own, needed in table])

    def has_telling_word(text: Column) -> Column:
        found = F.lit(False)
        for word in telling:
            found |= F.contains(text, F.lit(word))
        return found

    def found_in(pairs: Column) -> Column:
        possible = lambda known: F.filter(templates, lambda t: F.size(F.array_intersect(known, t["pairs"])) >= t["needed"])
        likely = let(F.filter(pairs, lambda p: p.isin(every)), possible)
        good = lambda notice: F.filter(like_notice(pairs, notice), lambda run: run["unlike"] <= -least + 1e-9)
        return apart(F.flatten(F.transform(likely, good)))

    by_line = F.transform(F.split("text", "\n"), words)
    line_of = F.flatten(F.transform(by_line, lambda line, i: F.array_repeat(i + 1, F.size(line))))
    found = docs.where(F.exists(F.array(F.lower("text")), has_telling_word)).select(
        "doc_id", "text", let(bigrams(words(F.col("text"))), found_in).alias("found")).where(F.size("found") > 0)
    return found.select("doc_id", line_of.alias("line_of"), F.explode("found").alias("run")).select(
        "doc_id", F.get("line_of", F.col("run.first")).alias("line_no"), "run.license", (-F.col("run.unlike")).alias("dice"))


def run_license_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return license_lines(read_table(spark, data_dir, "documents"))
