"""Licence texts and notices found by their canonical digest.

A text is reduced to what licence readers agree on: lower case, no punctuation, no copyright
lines, one spelling for words that have several.  Its digest is looked up among the digests
of known licences, reduced the same way.  A whole document, each of its paragraphs and each of
its lines are looked up, so a notice or source header inside a page is found as well as a
licence file.  The long texts are in ``licence_texts``, one file for each SPDX identifier.

Everything is a DataFrame expression.  The known digests number some thousand, whatever the
corpus, and are broadcast.
"""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopaudit.llm.staging import id_and_text

# Licence names as notices write them, with their SPDX identifiers.
NAMES = {
    "MIT License": "MIT", "ISC License": "ISC", "Apache License, Version 2.0": "Apache-2.0",
    "BSD 2-Clause License": "BSD-2-Clause", "BSD 3-Clause License": "BSD-3-Clause",
    "GNU General Public License, version 2": "GPL-2.0-only",
    "GNU General Public License, version 3": "GPL-3.0-only",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "Mozilla Public License, version 2.0": "MPL-2.0", "Eclipse Public License, version 2.0": "EPL-2.0",
    "Boost Software License, version 1.0": "BSL-1.0", "Unlicense": "Unlicense", "zlib License": "Zlib",
    "CC0 1.0": "CC0-1.0",
    **{f"CC {kind} {version}": f"CC-{kind}-{version}"
       for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND") for version in ("3.0", "4.0")},
}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
       "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
# The names that the Creative Commons headers spell out.
LONG_NAMES = {
    **{f"Creative Commons {name} 4.0 International License": f"CC-{kind}-4.0" for kind, name in _CC.items()},
    **{f"Creative Commons {name.replace('NoDerivatives', 'NoDerivs')} 3.0 Unported License": f"CC-{kind}-3.0"
       for kind, name in _CC.items()},
}
NOTICES = ("{}", "Released under the {}.", "Licensed under the {}.", "Distributed under the {}.",
           "Available under the {}.", "This work is licensed under the {}.", "This work is licensed under a {}.",
           "This project is licensed under the {}.", "This software is released under the {}.")

_WARRANTY_ISC = (
    'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS '
    "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
    "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
    "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE "
    "OF THIS SOFTWARE.")
# Full licence texts, without title and copyright line.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        'and associated documentation files (the "Software"), to deal in the Software without '
        "restriction, including without limitation the rights to use, copy, modify, merge, publish, "
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice "
        "and this permission notice shall be included in all copies or substantial portions of the "
        'Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, '
        "INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, "
        "OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
        "in all copies. " + _WARRANTY_ISC),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted. " + _WARRANTY_ISC),
}
# Titles that a licence file may start with.
_FSF = ("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA",
        "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA")
_CC_CODE = "Creative Commons Legal Code\n"
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License",), "0BSD": ("BSD Zero Clause License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License",
                     'BSD 3-Clause "New" or "Revised" License'),
    "Zlib": ("zlib License", "The zlib/libpng License"), "Unlicense": ("The Unlicense", "Unlicense"),
    "BSL-1.0": ("Boost Software License - Version 1.0 - August 17th, 2003",),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",),
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991",
                     *(f"GNU General Public License Version 2, June 1991\n{at}" for at in _FSF)),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007",),
    "LGPL-2.1-only": ("GNU Lesser General Public License Version 2.1, February 1999",
                      *(f"GNU Lesser General Public License Version 2.1, February 1999\n{at}" for at in _FSF)),
    "LGPL-3.0-only": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "AGPL-3.0-only": ("GNU Affero General Public License Version 3, 19 November 2007",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",), "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "CC0-1.0": (_CC_CODE + "CC0 1.0 Universal", "CC0 1.0 Universal"),
    "CC-BY-3.0": (_CC_CODE + "Attribution 3.0 Unported",),
    "CC-BY-SA-3.0": (_CC_CODE + "Attribution-ShareAlike 3.0 Unported",),
    "CC-BY-SA-4.0": ("Attribution-ShareAlike 4.0 International",),
}

_APACHE = ('Licensed under the Apache License, Version 2.0 (the "License");',
           "you may not use this file except in compliance with the License.",
           "You may obtain a copy of the License at", "http://www.apache.org/licenses/LICENSE-2.0")
_MPL = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_EPL = ("This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License {}2.0 which is available at https://www.eclipse.org/legal/epl-2.0")
# Headers that the licences themselves ask to put into source files, up to each usual paragraph end.
HEADERS = [
    *(("Apache-2.0", " ".join(_APACHE[:n])) for n in (1, 2, 3, 4)),
    *((f"{spdx}-{kind}", f"{this} is free software: you can redistribute it and/or modify it under the terms of "
       f"the GNU {name} as published by the Free Software Foundation{which}")
      for spdx, name, version in (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                                  ("LGPL-2.1", "Lesser General Public License", "2.1"),
                                  ("LGPL-3.0", "Lesser General Public License", "3"),
                                  ("AGPL-3.0", "Affero General Public License", "3"))
      for this in ("This program", "This library", "This file", "This software")
      for kind, which in (("or-later", f"; either version {version} of the License, or (at your option) any later version."),
                          ("only", f"; version {version} of the License."), ("only", f", version {version}."))),
    ("MPL-2.0", _MPL),
    ("MPL-2.0", _MPL + " If a copy of the MPL was not distributed with this file, You can obtain one at "
                       "https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", _EPL.format("")), ("EPL-2.0", _EPL.format("v. ")),
    *(("BSL-1.0", "Distributed under the Boost Software License, Version 1.0." + more) for more in (
        "", " (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)",
        " (See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)")),
    *((spdx, f"This work is licensed under {a} {name}. To view a copy of this license, visit "
             f"http://creativecommons.org/licenses/{spdx[3:-4].lower()}/{spdx[-3:]}/")
      for name, spdx in LONG_NAMES.items() for a in ("a", "the")),
]

# A copyright line names a holder or a year right after the word; clauses do not.
_COPYRIGHT = (r"(?m)^[^\p{L}\n]*(?:(?:copyright|©|\(c\))[ \t]*(?:\(c\)|©|[\d\[<{]|by )[^\n]*"
              r"|all rights reserved[^\p{L}\n]*)$")
# Words that carry no meaning in a notice, and halves of words that are also written as one.
_IDLE = (r"\b(?:the\b|https?\b|creative(?=\s+commons)|(?:version|ver|v)(?=\s*\d)"
         r"|non(?=\s*infringement)|sub(?=\s*licen))")
SPELLINGS = {"licence": "license", "licenced": "licensed", "noncommercial": "nc", "commons": "cc"}


def canonical_lines(text: Column) -> Column:
    """The text as it is compared, with its line breaks."""
    out = F.regexp_replace(F.lower(text), _COPYRIGHT, "")
    out = F.regexp_replace(F.regexp_replace(out, r"[^\p{L}\p{N}\n]+", " "), _IDLE, "")
    for word, spelling in SPELLINGS.items():
        out = F.replace(out, F.lit(word), F.lit(spelling))
    return out


def digest(lines: Column) -> Column:
    """The digest of canonical lines, however they are wrapped."""
    return F.sha2(F.trim(F.regexp_replace(lines, r"\s+", " ")), 256)


def full_texts() -> dict[str, str]:
    """Every full licence text by SPDX identifier, without title and copyright line."""
    files = resources.files("shopaudit.llm").joinpath("licence_texts").iterdir()
    return TEXTS | {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files if f.name.endswith(".txt")}


def _forms(spdx: str, text: str) -> set[str]:
    """``text`` as it is handed on: with a title or none, with or without the advice after its terms."""
    bodies = {text}
    terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
    if end:
        bodies |= {terms, terms + end}
    bodies |= {b.replace("51 Franklin Street, Fifth Floor", "59 Temple Place, Suite 330").replace("02110-1301", "02111-1307")
               for b in bodies}
    if spdx.startswith("BSD-"):
        bodies |= {re.sub(r"(?m)^\d\. ", "* ", b) for b in bodies}
    return {title + "\n\n" + body for body in bodies for title in ("", *TITLES[spdx])}


def known_texts() -> list[tuple[str, str]]:
    """``(licence, text)`` of every notice, source header and full text that is recognised."""
    notices = [(spdx, notice.format(name)) for name, spdx in (NAMES | LONG_NAMES).items() for notice in NOTICES]
    tags = [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in {*NAMES.values(), *TEXTS, *(h[0] for h in HEADERS)}]
    return notices + tags + HEADERS + [(spdx, form) for spdx, text in full_texts().items() for form in _forms(spdx, text)]


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, licences, whole_text)``, one row per document id.

    ``licences`` lists the SPDX identifiers found, sorted, empty if none; ``whole_text`` tells
    whether the entire document is a known text.  Null and empty texts hold no licence; rows
    that share an id are reported together; an empty table gives no rows.
    """
    spark = docs.sparkSession
    known = (spark.createDataFrame(known_texts(), "licence string, text string")
             .select("licence", digest(canonical_lines(F.col("text"))).alias("digest")).distinct())
    plain = id_and_text(docs, id_col, text_col)
    lines = plain.select("doc_id", canonical_lines(F.col("text")).alias("text"))
    # A document of one line is its own paragraph and line, and is looked up once.
    units = lines.select("doc_id", F.posexplode(F.array_distinct(F.concat(
        F.array("text"), F.split("text", r"\n\s*\n"), F.split("text", "\n")))).alias("n", "unit"))
    return (units.withColumn("digest", digest(F.col("unit")))
            .join(F.broadcast(known), "digest", "left")
            .groupBy("doc_id").agg(F.sort_array(F.collect_set("licence")).alias("licences"),
                                   F.max((F.col("n") == 0) & F.col("licence").isNotNull()).alias("whole_text")))
