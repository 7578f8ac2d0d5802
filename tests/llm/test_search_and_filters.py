"""Vector search by brute force; licences, addresses and quality on made-up rows."""

from __future__ import annotations

import math
import random
import textwrap

import numpy as np
from pyspark.sql import functions as F

from samples import ODD_TEXTS, documents, prose
from shopaudit.llm import bit_sliced, licence_digest, rule_quality, url_templates


def test_top_k_equals_brute_force_with_ties_and_odd_vectors(spark):
    rng = random.Random(5)
    good = [(i, [rng.choice((-0.9, -0.26, 0.0, 0.1, 0.49, 1.3)) for _ in range(6)]) for i in range(400)]
    odd = [(1000, None), (1020, [0.1, None, 0.2, 0.3, 0.1, 0.1]), (1040, [float("nan")] * 6),
           (1060, [float("inf")] + [0.0] * 5), (None, [0.5] * 6)]
    table = spark.createDataFrame([(i, v, 1, "b") for i, v in good + odd],
                                  "vec_id long, embedding array<float>, label int, block string")
    got = bit_sliced.top_k(table, F.col("vec_id") % 20 == 0).collect()
    whole = {i: [math.floor(64 * float(np.float32(x))) for x in v] for i, v in good}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        scored = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:20]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    assert sorted(map(tuple, got)) == sorted(want)
    few = bit_sliced.top_k(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert bit_sliced.top_k(table.limit(0), F.col("vec_id") == 0).isEmpty()


def test_licences_are_found_whole_and_as_lines(spark):
    mit = "The MIT License (MIT)\n\nCopyright (c) 2020 Made Up\n\n" + licence_digest.TEXTS["MIT"]
    rows = [(1, mit.upper()), (2, prose(1, 50) + "\nLicensed under the Apache License, Version 2.0\n" + prose(2, 20)),
            (3, "released under the   creative commons by-sa 4.0!"), (4, prose(3, 60)), (5, None), (6, ""),
            (7, "The license is not the MIT License, we think."), (8, "x " * 50_000)]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licence_digest.find_licences(documents(spark, rows)).collect()}
    assert got == {1: (["MIT"], True), 2: (["Apache-2.0"], False), 3: (["CC-BY-SA-4.0"], True),
                   4: ([], False), 5: ([], False), 6: ([], False), 7: ([], False), 8: ([], False)}
    assert licence_digest.find_licences(documents(spark, [])).isEmpty()


def test_full_texts_are_found_however_they_are_wrapped(spark):
    texts = licence_digest.full_texts()
    names = sorted(texts)
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "AGPL-3.0-only", "MPL-2.0",
            "EPL-2.0", "BSL-1.0", "Unlicense", "Zlib", "CC0-1.0", "BSD-2-Clause", "BSD-3-Clause", "MIT", "ISC"} <= {*names}
    rows = [(i, "\n".join(textwrap.fill(line, 61) for line in texts[n].split("\n"))) for i, n in enumerate(names)]
    rows += [(100 + i, f"{licence_digest.TITLES[n][0]}\n\nCopyright (c) 2020 Made Up\nAll rights reserved.\n\n{texts[n]}")
             for i, n in enumerate(names)]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licence_digest.find_licences(documents(spark, rows)).collect()}
    for i, name in enumerate(names):
        assert name in got[i][0] and got[i][1], name
        assert name in got[100 + i][0] and got[100 + i][1], name


def test_source_headers_are_found_inside_a_page(spark):
    apache = """# Copyright 2020 Made Up
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License."""
    gpl = """/*
 * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,"""
    cc = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
    rows = [(i, f"{prose(i, 30)}\n\n{h}\n{prose(9, 30)}") for i, h in enumerate((apache, gpl, cc, "// SPDX-License-Identifier: MIT"))]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licence_digest.find_licences(documents(spark, rows)).collect()}
    assert got == {0: (["Apache-2.0"], False), 1: (["GPL-2.0-or-later"], False), 2: (["CC-BY-NC-4.0"], False),
                   3: (["MIT"], False)}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_pick_the_longest_fit_on_hosts_and_subdomains(spark):
    rows = {1: "http://EXAMPLE.com/en/1?x", 2: "https://www.example.com/en/2", 3: "https://a.www.example.com/en/",
            4: "https://badexample.com/en/1", 5: "https://x.net/es/9#t", 6: "https://x.net", 7: None, 8: "no scheme",
            9: "http://example.com?q=/en/", 10: "http://example.com/EN/", 11: "x://y://z/p", 12: ""}
    pages = spark.createDataFrame([(i, u, "h", 1) for i, u in rows.items()], "page_id long, url string, host string, pages int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_templates.judge_urls(pages, RULES).collect()}
    assert got[1] == ("example.com", "/en/1", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/2", "www.example.com/en/", "allow")
    assert got[3][2:] == ("www.example.com/en/", "allow")
    assert got[4][2:] == ("com/", "allow")
    assert got[5] == ("x.net", "/es/9", "net/es/", "block")
    assert got[6] == ("x.net", "", None, "allow")
    assert got[7] == got[8] == got[12] == ("", "", None, "allow")
    assert got[9] == ("example.com", "", None, "allow")
    assert got[10][2:] == ("com/", "allow")
    assert got[11][:2] == ("y:", "//z/p")
    assert url_templates.judge_urls(pages.limit(0), RULES).isEmpty()


def plain_templates(urls: list[str], rules: dict[str, str]) -> dict[str, tuple[str, float]]:
    """Each address's template and purity, by a tree of Python lists."""
    def purity(rows, above):
        judged = [r[2] for r in rows if r[2]]
        weight = len(rows) - len(judged) + 2
        return (judged.count("block") + weight * above) / (len(judged) + weight)

    def grow(rows, level, name, value):
        branches = {}
        for row in rows:
            if level < len(row[1]):
                branches.setdefault(row[1][level], []).append(row)
            else:
                found[row[0]] = name, value
        judged = [r[2] for b in branches.values() for r in b if r[2]]
        share, merged = judged.count("block") / max(1, len(judged)), {}
        many = len(branches) >= 20 and sum(map(len, branches.values())) < 5 * len(branches)
        for segment, own in branches.items():
            said = [r[2] for r in own if r[2]]
            alike = said and abs(said.count("block") / len(said) - share) <= 2 * (share * (1 - share) / len(said)) ** 0.5
            merged.setdefault("*" if many or alike else segment, []).extend(own)
        for segment, own in merged.items():
            grow(own, level + 1, f"{name}/{segment}", value if len(own) == len(rows) else purity(own, value))

    found, hosts, rows = {}, {}, []
    for url in urls:
        host, _, path = url.removeprefix("http://").partition("/")
        fits = [r for r in rules if (host + "/" + path).startswith(r)]
        places = ["*" if any(c.isdigit() for c in s) else s for s in path.split("/") if s]
        rows.append((url, places, rules[max(fits, key=len)] if fits else None))
        hosts.setdefault(host, []).append(rows[-1])
    for host, own in hosts.items():
        grow(own, 0, host, purity(own, purity(rows, 0.5)))
    return found


def test_addresses_without_a_rule_are_judged_by_their_templates(spark):
    """Made-up hosts: on one nearly all users' pages are blocked, on another only a few pages."""
    urls = [f"http://bad.test/u/{w}/offer/{i}" for i in range(4) for w in ("ann", "bob", "cy", "di", "ed", "flo", "gus", "hal", "ida", "jo")]
    urls += ["http://bad.test/u/new/offer/1", "http://bad.test", "http://good.test/a/1", "http://good.test/a/2", "http://good.test/b/x/3"]
    urls += [f"http://many.test/{chr(97 + i)}{chr(98 + i)}/end" for i in range(24)]
    rules = {f"bad.test/u/{w}": "block" for w in ("ann", "bob", "cy", "di", "ed", "flo", "gus", "hal", "ida", "jo")}
    rules |= {"good.test/a/1": "block", "many.test/ab/": "allow"}
    want = plain_templates(urls, rules)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    got = url_templates.judge_urls(pages, rules).collect()
    assert len(got) == len(urls)
    for row in got:
        template, purity = want[urls[row.page_id]]
        assert row.template == template and abs(row.purity - purity) < 1e-12
    verdicts = {urls[r.page_id]: r.verdict for r in got}
    assert verdicts["http://bad.test/u/new/offer/1"] == "block"
    assert verdicts["http://good.test/a/2"] == verdicts["http://many.test/bc/end"] == "allow"


def test_quality_rules_separate_held_out_texts(spark):
    good = [(i, prose(i, 80 + i % 90)) for i in range(300)]
    bad = [(1000 + i, " | ".join(prose(i, 1) for _ in range(60))) for i in range(150)]
    bad += [(2000 + i, "buy $$$ now!!! " * 20 + prose(i, 5)) for i in range(150)]
    docs = documents(spark, good + bad)
    labels = docs.select("doc_id", (F.col("doc_id") < 1000).cast("int").alias("quality"))
    model = rule_quality.fit_rules(docs, labels.where("doc_id % 3 != 0"))
    assert 0 < len(model.rules) < 60
    scored = rule_quality.score_quality(docs, model)
    assert scored.columns == [*docs.columns, "score"]
    right = [(r.score >= rule_quality.THRESHOLD) == (r.doc_id < 1000) for r in scored.where("doc_id % 3 = 0").collect()]
    assert sum(right) >= 0.97 * len(right)
    odd = rule_quality.score_quality(documents(spark, list(enumerate(ODD_TEXTS))), model).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)
    assert {r.score for r in odd if not r.text} == {next(r.score for r in odd if r.text == "")}


def test_quality_without_labels_or_with_one_kind(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    none = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    ones = docs.select("doc_id", F.lit(1).alias("quality"))
    assert {r.score for r in rule_quality.score_quality(docs, rule_quality.fit_rules(docs, none)).collect()} == {0.5}
    assert all(r.score > 0.99 for r in rule_quality.score_quality(docs, rule_quality.fit_rules(docs, ones)).collect())
