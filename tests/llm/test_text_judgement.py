"""Quality rules, personal data, licence notices and host reputation on rows built here."""

import re
import textwrap

import numpy as np
from pyspark.sql import functions as F

from pitwall.llm.host_reputation import Rule, _domain, _suffix, host_reputation, judge_urls
from pitwall.llm.license_notices import TEMPLATES, license_notices
from pitwall.llm.personal_data import described_spans, personal_spans, without_personal_data
from pitwall.llm.quality_rules import fit_rules, judged, learn_rules, with_counts


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, seeds string")


def test_counts_match_their_definition(spark):
    run = "a b c d e f g h i"
    texts = [None, "", " \t\n", "one two", f"{run}\n{run}\n\n{run}", "x " * 4000, "# a|b & c\n \nq\nq\nq q", f"{run} j {run}"]
    for r in with_counts(frame(spark, texts)).collect():
        text = r["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {x: runs.count(x) for x in set(runs)}
        repeated = {k for i, x in enumerate(runs) if seen[x] > 1 for k in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(words), sum(map(len, words)), len(repeated))
        assert (r["n_symbols"], r["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_rules_single_out_bad_rows():
    rng = np.random.default_rng(1)
    rows = {"n_words": rng.integers(20, 900, 900).astype(float), "symbols_per_word": np.where(np.arange(900) % 4 == 0, 0.5, 0.01)}
    bad = rows["symbols_per_word"] > 0.1
    rules = learn_rules(rows, bad)
    assert [[c.measure for c in rule] for rule in rules] == [["symbols_per_word"]]
    assert learn_rules(rows, np.zeros(900, bool)) == []
    assert learn_rules(rows, rng.random(900) < 0.3) == []


def test_judged_documents_keep_their_columns(spark):
    good, bad = " ".join(f"word{i}" for i in range(40)), " ".join(f"w{i}###" for i in range(40))
    docs = frame(spark, [good + str(i) if i % 3 else bad + str(i) for i in range(90)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)] + [(500, None)], "doc_id long, quality int")
    kept = judged(docs, fit_rules(docs, labels))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(90) if i % 3]


def test_personal_data_by_form(spark):
    # Made-up contact data.
    texts = ["mail a.b+c@mail.example.org, ip 10.0.0.255 or 10.0.0.256", "4111 1111 1111 1111 and 4111 1111 1111 1112", "é +1 (555) 010-9999.",
             None, "", "a@b a@b.c_d@e.f " + "9" * 5000 + " " + "x" * 5000]
    spans = {r["doc_id"]: r["s"] for r in personal_spans(frame(spark, texts)).select("doc_id", described_spans("spans").alias("s")).collect()}
    assert spans == {0: "email:5:27,ip:32:42", 1: "card:0:19", 2: "phone:2:19", 3: "", 4: "", 5: "email:4:9,email:9:15"}
    clean = without_personal_data(frame(spark, texts))
    assert clean.columns == ["doc_id", "text", "seeds"]
    found = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert found[2] == "é [PHONE]." and found[1] == "[CARD] and 4111 1111 1111 1112" and found[3] is None


def test_surroundings_of_seeds_lead_to_other_identifiers(spark):
    # Made-up phone numbers and member numbers.
    seeds = [f"for help please call +1 555 010 {i:04}" for i in range(30)]
    texts = [*seeds, "for help please call AB-99-8877", "the year was AB-99-8877 long"]
    found = [r["s"] for r in personal_spans(frame(spark, texts)).select(described_spans("spans").alias("s"), "doc_id").orderBy("doc_id").collect()]
    assert found[30] == "learned:21:31" and found[31] == ""


def test_identifiers_in_groups_are_learned_whole(spark):
    # Made-up phone, account and member numbers.
    values = ["555 010 9999", "(555) 010-9999", "(555)010 9999", "GB29 NWBK 6016 1331 9268 18", "AB-99-8877", "AB12-3456789-X"]
    seeds = [f"for help please call +1 555 010 {i:04}" for i in range(60)]
    texts = [*seeds, *[f"for help please call {v}, or write." for v in values], *[f"the sum was {v} long" for v in values]]
    found = [r["text"] for r in without_personal_data(frame(spark, texts)).orderBy("doc_id").collect()][len(seeds):]
    assert found == ["for help please call [LEARNED], or write."] * len(values) + texts[-len(values):]


def test_ordinary_numbers_after_mixed_patterns_stay(spark):
    # Made-up phone numbers and stock counts.
    phones = [f"you can call +1 555 010 {i:04}" for i in range(45)]
    stock = [f"you can call {100_000 + 37 * i} parts from the store" for i in range(55)]
    assert [r[0] for r in without_personal_data(frame(spark, stock + phones)).orderBy("doc_id").select("text").limit(55).collect()] == stock


def test_planted_identifiers_are_found_and_others_left(spark):
    # Made-up phone numbers, member numbers and part numbers.
    rng = np.random.default_rng(5)
    openings = ["please call us at", "my member number is", "reach me under", "the part number was", "it weighs about"]
    texts, planted = [], set()
    for i in range(1500):
        opening = openings[rng.integers(5)]
        telling = opening in openings[:3]
        if telling and rng.random() < 0.9:
            value = f"+49 30 {rng.integers(10**6, 10**7)}"
        else:
            value = f"{'QX' if telling else 'PN'}-{rng.integers(10**4, 10**5)}-{rng.integers(10, 99)}"
            if telling:
                planted.add(i)
        texts.append(f"As I said, {opening} {value} today.")
    found = {r["doc_id"] for r in personal_spans(frame(spark, texts)).select("doc_id", described_spans("spans").alias("s")).collect() if "learned" in r["s"]}
    assert len(planted) > 50 and found == planted


def test_trust_passes_on_to_patterns_with_the_same_values(spark):
    # Made-up phone numbers and customer numbers.
    texts = [f"please call +1 555 010 {i:04}" for i in range(60)]
    texts += [f"customer file +1 555 010 {i:04}" for i in range(8)] + [f"weather file +1 555 010 {i:04}" for i in range(8)]
    texts += [f"{words} KD-{i:06}" for i in range(10) for words in ("please call", "customer file")]
    texts += [f"weather file WX-{i:06}" for i in range(10)] + ["customer file KD-777777", "weather file KD-888888"]
    found = [r["s"] for r in personal_spans(frame(spark, texts)).orderBy("doc_id").select(described_spans("spans").alias("s")).collect()]
    assert found[-2] == "learned:14:23" and found[-1] == ""


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def spans_by_form(text):
    """Identifiers by their plain form, with Python's own regular expressions."""
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15)]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, form, valid) in enumerate(forms) for m in re.finditer(form, text) if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_forms_agree_with_plain_expressions(spark):
    rng = np.random.default_rng(8)
    pieces = ["1", "25", "255", "4111111111111111", "0", ".", ".", "@", "a", "é", "-", " ", " ", "+", "(", ")", "+4915112345678", "x.y", "mail@a.b", "\n"]
    texts = ["".join(rng.choice(pieces, rng.integers(1, 30))) for _ in range(600)]
    found = [r["s"] for r in personal_spans(frame(spark, texts)).orderBy("doc_id").select(described_spans(
        F.filter("spans", lambda s: s["rank"] < 4)).alias("s")).collect()]
    assert found == [spans_by_form(t) for t in texts]


def test_licence_notices(spark):
    texts = ["Some prose.\nLicensed under the Apache License, version 2.0\nMore.", "Driving licence under the seat.", None, "",
             "It is free. This work is licensed under the GNU General Public License, version 2.", "Released under the MIT License.\n" * 2]
    found = sorted((r["doc_id"], r["licence"]) for r in license_notices(frame(spark, texts)).collect())
    assert found == [(0, "Apache-2.0"), (4, "GPL-2.0"), (5, "MIT"), (5, "MIT")]


def test_licence_texts_are_found_across_lines(spark):
    by_name = {}
    for name, notice in TEMPLATES:
        by_name.setdefault(name, []).append(notice)
    whole = [(name, max(by_name[name], key=len)) for name in ("MIT", "BSD", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0")]
    wrapped = [(name, "Some code.\n\n# " + "\n# ".join(textwrap.wrap(notice, 78)) + "\n\nimport this") for name, notice in whole]
    short = [("MIT", "This project is released under the MIT License"), ("MIT", "\n".join(textwrap.wrap(by_name["MIT"][0], 78)[:3]))]
    cases = [*whole, *wrapped, *short]
    found = [(r["doc_id"], r["licence"]) for r in license_notices(frame(spark, [t for _, t in cases])).orderBy("doc_id").collect()]
    assert found == [(i, name) for i, (name, _) in enumerate(cases)]


def test_each_licence_goes_by_its_own_name(spark):
    cases = {
        "Photos are licensed under CC BY-ND 4.0, texts are not.": "CC-BY-ND-4.0",
        "It was licensed under CC BY-SA 3.0 last year.": "CC-BY-SA-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This photo is licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License.": "CC-BY-NC-ND-3.0",
        "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "Copyright (c) 2020 Someone\n\nPermission to use, copy, modify, and distribute this software for any purpose with or without fee\n"
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software released\ninto the public domain.": "Unlicense",
        "This program is made available under the terms of the Eclipse Public License 2.0 which is available at\n"
        "https://www.eclipse.org/legal/epl-2.0/": "EPL-2.0",
        "To the extent possible under law, Someone has waived all copyright and related or neighboring rights to this work.": "CC0-1.0",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public\n"
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.": "LGPL-2.1",
        "This work is licensed under the GNU General Public License, version 1.": "GPL-1.0",
        "Released under the ISC License.": "ISC",
        "She was licensed under the Medical Act of 1983 and released under the old terms.": None,
        "The public license of the boat, version 2, was granted free of charge to any person.": None,
    }
    found = {r["doc_id"]: r["licence"] for r in license_notices(frame(spark, list(cases))).collect()}
    assert [found.get(i) for i in range(len(cases))] == list(cases.values())


def test_likeness_is_the_best_of_all_word_windows(spark):
    rng = np.random.default_rng(2)
    template = "one two three four five six seven eight nine ten"
    words = template.split()

    def pairs(run):
        return set(zip(run, run[1:]))

    texts = []
    for _ in range(60):
        inner = [w for w in words if rng.random() > 0.06]
        texts.append(" ".join([*rng.choice(["x", "y", "one", "ten"], 4), *inner, *rng.choice(["x", "y", "two"], 3)]))
    found = {r["doc_id"]: r["likeness"] for r in license_notices(frame(spark, texts), templates=[("L", template)]).collect()}
    for i, text in enumerate(texts):
        run = text.split()
        best = max(2 * len(pairs(run[a:b]) & pairs(words)) / (len(pairs(run[a:b])) + len(words) - 1)
                   for a in range(len(run)) for b in range(a + 2, len(run) + 1))
        assert (i in found) == (best >= 0.8) and found.get(i, 0) <= best + 1e-9


def test_texts_full_of_notices_and_empty_tables(spark):
    texts = ["Released under the MIT License.\n" * 2000, "word " * 200_000]
    assert license_notices(frame(spark, texts)).count() == 2000
    assert license_notices(frame(spark, texts).limit(0)).count() == 0


def test_hosts_borrow_from_their_domain(spark):
    pages = ([("http://bad.spam.com/x", False)] * 40 + [("http://new.spam.com/x", None)] + [("http://www.fine.org/", True)] * 40
             + [("https://one.fine.org/a?b", False), (None, None), ("no address", None), ("http://EN.fine.org", None)])
    rows = spark.createDataFrame([(i, u, g, 0) for i, (u, g) in enumerate(pages)], "page_id long, url string, good boolean, n int")
    share = {r["host"]: r["good_share"] for r in host_reputation(rows).collect()}
    assert share["bad.spam.com"] < share["new.spam.com"] < share[""] < share["one.fine.org"] < share["www.fine.org"]
    judged_rows = {r["page_id"]: r for r in judge_urls(rows, [Rule("block", "org", "/"), Rule("allow", "fine.org", "/a")]).collect()}
    assert len(judged_rows) == len(pages)
    verdicts = [judged_rows[i]["verdict"] for i in (0, 41, 81, 82, 84)]
    assert verdicts == ["block", "block", "allow", "allow", "allow"]
    assert judged_rows[84]["host"] == "en.fine.org" and judged_rows[84]["rule"] is None
    assert judge_urls(rows.limit(0)).count() == 0


def test_registered_domains_under_country_registries(spark):
    hosts = {"www.shop.co.uk": "shop.co.uk", "a.b.com.au": "b.com.au", "a.b.example.de": "example.de", "x.com": "x.com", "news.or.jp": "news.or.jp"}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert [r[0] for r in rows.select(_domain(F.col("host"), _suffix(F.col("host")))).collect()] == list(hosts.values())


def plain_verdict(url, rules):
    """The rule for a url, by plain string methods."""
    rest = (url or "").partition("://")[2]
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host, path = rest[:cut].lower(), re.split(r"[?#]", rest[cut:])[0]
    fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return host, path, max(fits, key=lambda r: len(r.host + r.path), default=None)


def test_rules_agree_with_a_plain_url_parser(spark):
    rng = np.random.default_rng(6)
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("allow", "com", "/fr/"), Rule("block", "com", "/de/")]
    pieces = ["http://", "example.org", "EXAMPLE.org", "a.", "com", ".org", "/", "/es/", "/fr/x", "/de/", "?q=/es/", "#/de/", "://", "b"]
    urls = [None, *["".join(rng.choice(pieces, rng.integers(1, 7))) for _ in range(500)]]
    rows = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, good boolean")
    for r in judge_urls(rows, rules).collect():
        host, path, rule = plain_verdict(urls[r["page_id"]], rules)
        assert (r["host"], r["path"]) == (host, path)
        assert r["rule"] == (rule and rule.host + rule.path) and (not rule or r["verdict"] == rule.verdict)
