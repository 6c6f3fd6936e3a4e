"""Licence scans: the Dice coefficient of word bigrams against licence templates.

A text, each of its paragraphs and lines, and windows of each template's length
over its words are compared with the templates, so a notice is found alone and
inside other prose.  Two sets of bigrams can only be as similar as their sizes
and shared members allow, which rules out most templates before any comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.words import last_index, let

_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED "
          "TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL "
          "THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF "
          "CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER "
          "DEALINGS IN THE SOFTWARE.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be "
        "included in all copies or substantial portions of the Software.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met:")
_BSD_COPIES = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
               "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
               "list of conditions and the following disclaimer in the documentation and/or other materials provided with "
               "the distribution.")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
              "promote products derived from this software without specific prior written permission.")
_BSD_AS_IS = ("THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
              "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
              "PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY "
              "DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, "
              "PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
              "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING "
              "NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
              "POSSIBILITY OF SUCH DAMAGE.")
_ISC = ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.")
_ISC_AS_IS = ("THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
              "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
              "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
              "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
              "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")

_GNU = "it under the terms of the GNU {kind} as published by the Free Software Foundation, either version {version} of the License, " \
       "or (at your option) any later version."
# GNU licences: (SPDX identifier, kind, version, date of the full text)
_GNU_LICENSES = (
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
)
# Creative Commons licences: (elements in the short name, in the full name)
_CC_LICENSES = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

# Wording of common licence notices, short licences and the titles of long ones: (SPDX identifier, text)
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", _MIT),
    ("MIT", f"{_MIT} {_AS_IS}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, "
                   "REPRODUCTION, AND DISTRIBUTION"),
    *((name, f"This work is licensed under the GNU {kind}, version {version}.") for name, kind, version, _ in _GNU_LICENSES),
    *((name, f"This program is free software: you can redistribute it and/or modify {_GNU.format(kind=kind, version=version)}")
      for name, kind, version, _ in _GNU_LICENSES),
    *((name, f"GNU {kind} Version {version}, {date}") for name, kind, version, date in _GNU_LICENSES),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", f"{_BSD} {_BSD_COPIES} {_BSD_NAMES} {_BSD_AS_IS}"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", f"{_BSD} {_BSD_COPIES} {_BSD_AS_IS}"),
    ("ISC", _ISC),
    ("ISC", f"{_ISC} {_ISC_AS_IS}"),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in _CC_LICENSES),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {full} 4.0 International License.")
      for short, full in _CC_LICENSES),
    ("CC0-1.0", "Released under CC0 1.0."),
)
THRESHOLD = 0.85

# What tells licences of nearly the same wording apart, in lower-case words: conditions, kinds, versions and denials
_DECISIVE = (r"\b(?:non ?commercial|share ?alike|no ?deriv|nc|sa|nd|lesser|library|affero|endorse|not|never)"
             r"|(?<=\bversion )\d+(?:\.\d+)?|(?<=[a-z0-9] )\d+\.\d+\b|\b\d(?= clause\b)")
_CHANGED = r"^(?:not|never|t|lesser|library|affero) "  # words before a notice that make it another


_TERM = r"[\p{L}\p{N}]+(?:\.\p{N}+)*"  # a run of letters and digits, with dots between digits


def _terms(text: Column) -> Column:
    """Normalised words: lower case, runs of letters, digits, dots between digits."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.lower)


def _neighbours(terms: Column) -> Column:
    """Pairs of neighbouring words, in order."""
    pairs = F.greatest(F.size(terms) - 1, F.lit(0))
    return F.zip_with(F.slice(terms, F.lit(1), pairs), F.slice(terms, F.lit(2), pairs), lambda a, b: F.concat_ws(" ", a, b))


def _bigrams(terms: Column) -> Column:
    """Distinct pairs of neighbouring words."""
    return F.array_distinct(_neighbours(terms))


def _decisive(pairs: Column) -> Column:
    """The decisive words among pairs of words; a version's final .0 doesn't count."""
    found = F.regexp_extract_all(F.array_join(pairs, "\n"), F.lit(_DECISIVE), F.lit(0))
    return F.array_sort(F.array_distinct(F.transform(found, lambda x: F.regexp_replace(x, r" |\.0$", ""))))


def _best_match(pairs: Column, templates: Column, threshold: float) -> Column:
    """struct(dice, license) of the most similar template that reaches the threshold
    and has the same decisive words; null if none does."""
    span = threshold / (2 - threshold)
    fitting = F.filter(templates, lambda t: (F.size(pairs) >= span * F.size(t["pairs"]))
                       & (F.size(t["pairs"]) >= span * F.size(pairs)))
    compared = F.transform(fitting, lambda t: F.struct(
        (2.0 * F.size(F.array_intersect(pairs, t["pairs"])) / (F.size(pairs) + F.size(t["pairs"]))).alias("dice"),
        t["license"].alias("license"), t["decisive"].alias("decisive")))
    alike = F.filter(compared, lambda m: F.when(m["dice"] >= threshold, m["decisive"] == _decisive(pairs)).otherwise(False))
    return F.array_max(F.transform(alike, lambda m: F.struct(m["dice"].alias("dice"), m["license"].alias("license"))))


def _window_matches(text: Column, templates: Column, threshold: float) -> Column:
    """struct(best, part) of windows of each template's length over the words of a text.

    A window that can reach the threshold holds a certain number of the template's
    bigrams, and may as well begin with one of them, so only such windows are compared."""
    span = threshold / (2 - threshold)

    def of_template(pairs: Column, pieces: Column, t: Column) -> Column:
        least = F.ceil(span * F.size(t["pairs"])).cast("int")
        hits = F.filter(last_index(pairs), lambda i: F.array_contains(t["pairs"], F.get(pairs, i)))

        def is_changed(i: Column) -> Column:
            # from the word before the place where the template would begin
            first = F.greatest(i - F.array_position(t["pairs"], F.get(pairs, i)).cast("int"), F.lit(0))
            return F.exists(F.slice(pairs, first + 1, i - first), lambda pair: pair.rlike(_CHANGED))

        starts = let(hits, lambda at: F.filter(at, lambda i, k: F.when(
            F.get(at, k + least - 1) - i < t["length"], ~is_changed(i)).otherwise(False)))
        return F.transform(starts, lambda i: F.struct(
            _best_match(F.array_distinct(F.slice(pairs, i + 1, t["length"])), F.array(t), threshold).alias("best"),
            F.regexp_replace(F.array_join(F.slice(pieces, i + 1, t["length"] + 1), ""), r"[^\p{L}\p{N}]+$", "")
            .alias("part")))

    # words as written, each with what stands between it and the next
    pieces = F.regexp_extract_all(text, F.lit(_TERM + r"[^\p{L}\p{N}]*"), F.lit(0))
    return let(_neighbours(_terms(text)), lambda pairs: let(pieces, lambda own: F.flatten(
        F.transform(templates, lambda t: of_template(pairs, own, t)))))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, license, dice, matched_text and licenses for every row of ``docs``.

    Takes ``doc_id`` and ``text``.  The first three tell the best match of at least
    ``threshold``, ``licenses`` all that were found, in order of name.  A text that
    differs from a template in a decisive word, such as "not", "NonCommercial" or a
    version, doesn't match it.  A text without a notice, an empty one and null have
    null and an empty list."""
    spark = docs.sparkSession
    wording = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in templates])
    terms = _terms(F.col("t.text"))
    known = (spark.range(1).select(F.explode(wording).alias("t"))
             .select(F.struct("t.license", _bigrams(terms).alias("pairs"), (F.size(terms) - 1).alias("length"),
                              _decisive(_bigrams(terms)).alias("decisive")).alias("t"))
             .agg(F.collect_list("t").alias("templates"))
             .withColumn("wording", F.array_distinct(F.flatten("templates.pairs"))))

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # a part that matches a template holds this share of its bigrams, and so does the text around it
    span = threshold / (2 - threshold)
    likely = let(F.array_intersect(_bigrams(_terms(text)), "wording"), lambda own: F.filter(
        "templates", lambda t: F.size(F.array_intersect(t["pairs"], own)) >= span * F.size(t["pairs"])))
    parts = F.array_distinct(F.concat(F.array(text), F.split(text, r"\n\s*\n"), F.split(text, "\n")))
    near = F.filter(parts, lambda p: p.rlike(r"\S\s+\S"))
    matches = F.transform(near, lambda p: let(_bigrams(_terms(p)), lambda pairs: F.struct(
        _best_match(pairs, F.col("likely"), threshold).alias("best"), p.alias("part"))))
    found = F.when(F.size("likely") > 0, F.filter(F.concat(matches, _window_matches(text, F.col("likely"), threshold)),
                                                  lambda m: m["best"]["dice"] >= threshold)).otherwise(F.array())
    best = F.array_max(F.transform(F.col("found"), lambda m: F.struct(
        m["best"]["dice"].alias("dice"), m["best"]["license"].alias("license"), m["part"].alias("part"))))
    return (docs.select("doc_id", "text").join(F.broadcast(known)).withColumn("likely", likely)
            .select("doc_id", "text", "likely").withColumn("found", found)
            .select("doc_id", "found", best.alias("best"))
            .select("doc_id", F.col("best.license").alias("license"), F.col("best.dice").alias("dice"),
                    F.col("best.part").alias("matched_text"),
                    F.array_sort(F.array_distinct(F.transform("found", lambda m: m["best"]["license"])))
                    .alias("licenses")))
