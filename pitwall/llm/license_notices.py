"""Find licence notices in documents by their likeness to known ones.

A notice is a run of words, wherever lines and sentences end.  It is compared with licence
templates by the Dice coefficient of their sets of word pairs.  Any notice that is like enough to a
template holds some of a few of its pairs, so texts are compared only around those, with
the template laid in line with them and room for words that were put in or left out.
Version numbers don't count in the comparison.  They, and the few words that tell licences of one
family apart, are read from the notice itself.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.expressions import bind

LIKENESS = 0.8

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
    "published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.")
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public License for more details.")
_GNU_TITLE = (
    "GNU {kind} PUBLIC LICENSE Version {version}, {date} Copyright (C) {year} Free Software Foundation, Inc. Everyone is permitted to copy "
    "and distribute verbatim copies of this license document, but changing it is not allowed.")
_BSD_GRANT = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met:")
_BSD_TERMS = (
    " 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
_BSD_NAMES = (
    " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
    "this software without specific prior written permission.")
_BSD_WARRANTY = (
    ' THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT "
    "HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT "
    "LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
    "the following conditions:")
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
    "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
    "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may '
    "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
    'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
    "implied. See the License for the specific language governing permissions and limitations under the License.")
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
    "above copyright notice and this permission notice appear in all copies.")
_ISC_WARRANTY = (
    ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF '
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
    "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_CREATIVE_COMMONS = (
    ("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"), ("BY-SA", "Attribution-ShareAlike"))
_VERSIONED = (
    ("AGPL-3.0", "GNU Affero General Public"), ("Apache-2.0", "Apache"), ("BSL-1.0", "Boost Software"), ("EPL-2.0", "Eclipse Public"),
    ("GPL-3.0", "GNU General Public"), ("LGPL-3.0", "GNU Lesser General Public"), ("MPL-2.0", "Mozilla Public"))
_GNU = (("AGPL-3.0", "Affero General", "3", "19 November 2007", "2007"), ("GPL-2.0", "General", "2", "June 1991", "1989, 1991"),
        ("GPL-3.0", "General", "3", "29 June 2007", "2007"), ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "1991, 1999"),
        ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "2007"))

#: Licences and the notices they are announced with: short notices, file headers, and licence texts.  The GNU, Apache
#: and Mozilla licences are many pages long and are known by how they begin.
TEMPLATES = (
    *((name, form.format(kind=kind, version=version, date=date, year=year)) for name, kind, version, date, year in _GNU
      for form in (_GNU_HEADER, _GNU_HEADER + _GNU_REST, _GNU_TITLE)),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD", _BSD_GRANT + _BSD_TERMS + _BSD_WARRANTY),
    ("BSD", _BSD_GRANT + _BSD_TERMS + _BSD_NAMES + _BSD_WARRANTY),
    ("MIT", _MIT_GRANT),
    ("MIT", _MIT_GRANT + _MIT_REST),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    ("ISC", _ISC_GRANT),
    ("ISC", _ISC_GRANT + _ISC_WARRANTY),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                  "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                  "non-commercial, and by any means."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at "
                "https://www.eclipse.org/legal/epl-2.0/"),
    ("EPL-2.0", "All rights reserved. This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "This work is dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", _BSD_GRANT),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{kind}-4.0", form) for kind, words in _CREATIVE_COMMONS for form in (
        f"Licensed under CC {kind} 4.0.", f"This work is licensed under a Creative Commons {words} 4.0 International License.",
        f"This work is licensed under a Creative Commons {words.replace('Derivatives', 'Derivs')} 3.0 Unported License.")),
    *((name, f"This work is licensed under the {words} License, version {name.split('-')[1]}.") for name, words in _VERSIONED),
    *((name, f"Licensed under the {words} License, Version {name.split('-')[1]}.") for name, words in _VERSIONED),
    *((name, f"Released under the {words} License.") for name, words in (("BSD", "BSD"), ("ISC", "ISC"), ("MIT", "MIT"))),
    ("Unlicense", "Released into the public domain under the Unlicense."),
)

#: What GNU and Creative Commons notices say beyond their family.
_VARIANTS = {"NC": "nc|noncommercial", "ND": "nd|noderivatives|noderivs", "SA": "sa|sharealike"}
_VERSION = (r"(?i)(?:version|\bv|licen[cs]e|universal|cc0|attribution[a-z-]*|\bby(?:[- ](?:nc|nd|sa))*)[\s,.(\"-]*v?[\s.]*([0-9]{1,2}(?:\.[0-9]{1,2})?)(?![0-9])")

_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"
_WORD = r"[\p{L}\p{N}]++[^\p{L}\p{N}]*+"

#: More than the word pairs of any template.
_LONGEST = 1 << 12


def _pairs(text: str) -> list[tuple[str, str]]:
    words = [re.sub(r"^[0-9]{1,2}$", "#", w) for w in re.split(r"[\W_]+", text.lower()) if w]
    return list(zip(words, words[1:]))


def _spare(pairs: list[tuple[str, str]], likeness: float) -> int:
    """How many distinct pairs of a template a notice this much like it can lack."""
    distinct = len(set(pairs))
    return distinct - math.ceil(likeness / (2 - likeness) * distinct - 1e-9)


def _sure_words(pairs: list[tuple[str, str]], likeness: float) -> set[str]:
    """Words of which any notice this much like the template holds at least one."""
    chosen, covered = set(), set()
    held = {w: {pair for pair in pairs if w in pair} for pair in pairs for w in pair}
    # Long words are rare in other texts, and words in many pairs keep the choice small.
    for word in sorted(held, key=lambda w: (-len(held[w]) * (len(w) > 6), -len(w), w)):
        if len(covered) > _spare(pairs, likeness):
            break
        chosen.add(word)
        covered |= held[word]
    return chosen


def _sure_pairs(pairs: list[tuple[str, str]], likeness: float) -> set[tuple[str, str]]:
    """Pairs of which any notice this much like the template holds at least one, long ones that occur once first."""
    return set(sorted(set(pairs), key=lambda p: (pairs.count(p), -len(p[0] + p[1]), p))[:_spare(pairs, likeness) + 1])


def _word_pairs(words: Column) -> Column:
    bare = F.transform(words, lambda w: F.regexp_replace(F.lower(F.regexp_replace(w, _BETWEEN_WORDS, "")), "^[0-9]{1,2}$", "#"))
    return bind(bare, lambda held: F.zip_with(F.slice(held, 1, F.greatest(F.size(held) - 1, F.lit(0))), F.slice(held, 2, F.size(held)),
                                              lambda a, b: F.concat(a, F.lit(" "), b)))


def _named(template: Column, notice: Column) -> Column:
    """The template's licence with the version, and in its family the variant, that the notice names."""
    def says(words: str) -> Column:
        return F.rlike(notice, F.lit(rf"(?i)\b(?:{words})\b"))

    stem = F.regexp_replace(template, "-[0-9.]+$", "")
    gnu = F.when(says("affero|agpl"), "AGPL").when(says("lesser|library|lgpl"), "LGPL").otherwise("GPL")
    commons = F.concat(F.lit("CC-BY"), *[F.when(says(words), f"-{variant}").otherwise("") for variant, words in _VARIANTS.items()])
    family = F.when(stem.isin("AGPL", "GPL", "LGPL"), gnu).when(F.startswith(stem, F.lit("CC-BY")), commons).otherwise(stem)
    version = F.regexp_extract(notice, _VERSION, 1)
    whole = F.when(version == "", F.when(stem.isin("BSL", "CC0"), "-1.0").otherwise("")).when(F.contains(version, F.lit(".")), F.concat(F.lit("-"), version)).otherwise(F.concat(F.lit("-"), version, F.lit(".0")))
    return F.when(stem == template, template).otherwise(F.concat(family, whole))


def _best_run(pairs: Column, template: Column, first: Column, likeness: float) -> Column:
    """The run of pairs most like a template that begins near ``first``: its ``start`` and ``end``.

    A run is like enough if twice its shared pairs, less ``likeness`` for each of its pairs, reach a
    sum that only depends on the template; so the run with the largest such sum is looked for.
    """
    size = F.size(template["pairs"])
    room = F.ceil(size * (1 / likeness - 0.5) * 2 - size).cast("int")
    places = F.sequence(F.greatest(first - room, F.lit(0)), F.least(first + size + room, F.size(pairs)) - 1)

    def add(state: Column, at: Column) -> Column:
        low = F.greatest(at - first - room, F.lit(0))
        near = F.slice(template["pairs"], low + 1, F.greatest(at - first + room - low + 1, F.lit(0)))
        gain = F.when(F.array_contains(near, F.get(pairs, at)), F.lit(2 - likeness)).otherwise(F.lit(-likeness))
        fresh = state["sum"] <= 0
        now = F.struct((F.when(fresh, F.lit(0.0)).otherwise(state["sum"]) + gain).alias("sum"), F.when(fresh, at).otherwise(state["from"]).alias("from"))
        return bind(now, lambda n: F.struct(
            n["sum"].alias("sum"), n["from"].alias("from"), F.greatest(state["best"], n["sum"]).alias("best"),
            F.when(n["sum"] > state["best"], n["from"]).otherwise(state["start"]).alias("start"),
            F.when(n["sum"] > state["best"], at + 1).otherwise(state["end"]).alias("end")))

    none = F.expr("named_struct('sum', 0D, 'from', 0, 'best', 0D, 'start', 0, 'end', 0)")
    return F.aggregate(places, none, add, lambda state: F.struct(state["start"].alias("start"), state["end"].alias("end")))


def license_notices(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    templates: Sequence[tuple[str, str]] = TEMPLATES, likeness: float = LIKENESS) -> DataFrame:
    """List the licence notices of every document.

    Returns the document's id, ``licence``, ``likeness`` (the Dice coefficient, at least the one
    asked for) and the ``notice``, one row per notice.  Of notices that overlap, the one that shares most
    with its template stays (of equals the last by name).  A licence of several versions
    goes by its bare name if the notice states none.  Null and empty texts have none;
    repeated rows and repeated notices are each listed.  Templates need at least two words.
    """
    known = [(name, _pairs(notice)) for name, notice in templates]
    markers = sorted(set().union(*(_sure_words(pairs, likeness) for _, pairs in known)))
    sure: dict[str, list[int]] = {}
    for number, (_, pairs) in enumerate(known):
        chosen = _sure_pairs(pairs, likeness)
        for place, pair in enumerate(pairs):
            if pair in chosen:
                sure.setdefault(" ".join(pair), []).append(number * _LONGEST + place)

    stored = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit(len(set(pairs))).alias("size"),
                                F.array(*[F.lit(" ".join(p)) for p in pairs]).alias("pairs")) for name, pairs in known])
    places = F.create_map(*[part for pair, at in sure.items() for part in (F.lit(pair), F.array(*map(F.lit, at)))])

    def laid(pairs: Column) -> Column:
        """Templates laid over a text in line with the pairs that they share with it."""
        hits = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda h: h["pair"].isin(list(sure)))
        return F.array_distinct(F.flatten(F.transform(hits, lambda h: F.transform(F.element_at(places, h["pair"]), lambda code: F.struct(
            F.floor(code / _LONGEST).cast("int").alias("template"), (h["at"] - code % _LONGEST).alias("first"))))))

    def compared(pairs: Column, at: Column) -> Column:
        def judged(template: Column, run: Column) -> Column:
            held = F.array_distinct(F.slice(pairs, run["start"] + 1, run["end"] - run["start"]))
            return bind(held, lambda h: bind(F.size(F.array_intersect(h, template["pairs"])), lambda shared: F.struct(
                (2 * shared - likeness * (F.size(h) + template["size"])).alias("excess"), template["licence"].alias("licence"),
                (2 * shared / (F.size(h) + template["size"])).alias("likeness"), run["start"].alias("start"), run["end"].alias("end"))))

        return bind(F.get(stored, at["template"]), lambda t: bind(_best_run(pairs, t, at["first"], likeness), lambda run: judged(t, run)))

    def apart(found: Column) -> Column:
        """The best of the notices that overlap."""
        return F.aggregate(F.sort_array(found, asc=False), F.filter(found, lambda _: F.lit(False)), lambda kept, n: F.when(
            F.exists(kept, lambda k: (n["start"] <= k["end"]) & (k["start"] <= n["end"])), kept).otherwise(F.concat(kept, F.array(n))))

    def notices(words: Column) -> Column:
        found = bind(_word_pairs(words), lambda pairs: F.transform(laid(pairs), lambda at: compared(pairs, at)))
        alike = F.array_distinct(F.filter(found, lambda n: n["likeness"] >= likeness - 1e-9))
        whole = F.transform(bind(alike, apart), lambda n: F.struct(
            n["licence"].alias("licence"), n["likeness"].alias("likeness"),
            F.concat(F.array_join(F.slice(words, n["start"] + 1, n["end"] - n["start"]), ""),
                     F.regexp_extract(F.get(words, n["end"]), r"^\S+", 0)).alias("notice")))
        return F.transform(whole, lambda n: F.struct(_named(n["licence"], n["notice"]).alias("licence"), n["likeness"].alias("likeness"),
                                                     n["notice"].alias("notice")))

    marked = bind(F.lower(F.col(text)), lambda held: F.exists(F.array(*map(F.lit, markers)), lambda word: F.contains(held, word)))
    words = F.regexp_extract_all(F.col(text), F.lit(_WORD), F.lit(0))
    return docs.where(marked).select(doc_id, F.explode(bind(words, notices)).alias("at")).select(doc_id, "at.*")
