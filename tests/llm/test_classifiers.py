"""Language, licence and quality models: held-out accuracy, brute-force statistics, odd rows."""

import re
from collections import Counter

import numpy as np
from corpus_rows import empty_docs, odd_docs, odd_rows, sentence
from hypothesis import given, settings
from hypothesis import strategies as st

from wardline.llm.boosting import fit_trees
from wardline.llm.language import with_known_languages, fit_languages, predict_languages
from wardline.llm.licences import LicenceModel, find_notices, fit_licences, scan_documents
from wardline.llm.quality import document_counts, judge_documents, text_counts
from wardline.llm.tables import read_table


def test_languages_of_held_out_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    found = predict_languages(docs, fit_languages(docs)).where("held_out and lang_pred <> 'und'")
    rows = found.join(docs.where("lang is not null").select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_and_no_rows(spark):
    docs = odd_docs(spark)
    model = fit_languages(docs)
    found = predict_languages(docs, model).collect()
    assert len(found) == len(odd_rows())
    lettered = sum(bool(re.search(r"[^\W\d_]", r[1] or "")) for r in odd_rows())
    assert sum(r.lang_pred != "und" for r in found) == lettered
    kept = with_known_languages(docs, model)
    assert kept.columns == docs.columns and kept.count() == lettered
    assert fit_languages(empty_docs(spark)) is None
    assert predict_languages(empty_docs(spark), model).collect() == []
    assert {r.lang_pred for r in predict_languages(docs, None).collect()} == {"und"}


def test_licence_notices_among_ordinary_text(spark):
    ordinary = [sentence(30, i) for i in range(300)]
    notices = {"MIT": "Distributed under the MIT license", "Apache": "Licensed under the Apache License, Version 2.0",
               "GPL": "released under the GNU General Public License, version 3"}
    rows = [(i, text) for i, text in enumerate(ordinary)]
    rows += [(1000 + i, f"{ordinary[i]}\n{notice}\n{ordinary[i + 1]}") for i, notice in enumerate(notices.values())]
    rows += [(2000, "He renewed his driving license and bought software."), (2001, "Released under the Foo License."),
             (2002, "\n".join(notices.values())), (2003, None), (2004, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.licences for r in scan_documents(docs, fit_licences(docs)).collect()}
    assert {i: x for i, x in found.items() if x} == {
        1000: ["MIT"], 1001: ["Apache"], 1002: ["GPL"], 2001: ["unknown"], 2002: ["Apache", "GPL", "MIT"]}
    assert len(found) == len(rows)


WRAPPED = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "BSD": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "GPL": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version."""}


def test_wrapped_licence_texts():
    model = LicenceModel([sentence(30, i) for i in range(300)])
    for family, text in WRAPPED.items():
        for before in (0, 7, 25, 50):
            for shown in (text, text.replace("\n", "\n * "), text.replace("\n", "\r\n")):
                page = f"{sentence(before, 1)}\n{shown}\n{sentence(40, 2)}"
                assert [f for f, _ in find_notices(page, model)] == [family]
    short = f"{sentence(40, 3)} This project is licensed under the\nterms of the MIT license. {sentence(40, 4)}"
    assert [f for f, _ in find_notices(short, model)] == ["MIT"]
    assert [f for f, _ in find_notices("Released under the MIT License.\n" * 2, model)] == ["MIT", "MIT"]
    assert [f for f, _ in find_notices("\n\n".join(WRAPPED.values()), model)] == list(WRAPPED)


# Made-up lines for the test, as works declare their licences.
SHORT_NOTICES = {
    "SPDX-License-Identifier: MIT": ["MIT"], "MIT License\n\nCopyright (c) 2020": ["MIT"],
    "Distributed under a BSD-style license": ["BSD"], "Published under GPLv3": ["GPL"],
    "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby "
    "granted, provided that the notice appears": ["ISC"],
    "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC"],
    "Available under CC BY 4.0.": ["CC"], "Shared under CC BY-SA 4.0.": ["CC"], "Licensed under CC BY-NC 4.0.": ["CC"],
    "Licensed under the Mozilla Public License, Version 2.0.": ["MPL"],
    "Dual-licensed under MIT and Apache 2.0.": ["Apache", "MIT"],
    "Released under the Foo License.": ["unknown"], "Licensed under the Eclipse Public License 2.0": ["unknown"],
    "This work is not licensed under the MIT License": [], "This is no longer\nreleased under the Apache License": [],
    "He renewed his driving license and bought software.": [], "Er kam mit dem Auto und MIT dem Hund.": [],
    "VON!! MIT!! DER!!": []}


def test_short_notices_headings_and_denials():
    model = LicenceModel([sentence(30, i) for i in range(300)])
    for notice, families in SHORT_NOTICES.items():
        for page in (notice, f"{sentence(30, 1)}\n{notice}\n{sentence(30, 2)}"):
            assert sorted(f for f, _ in find_notices(page, model)) == families, page


def test_notices_in_phrases_that_the_model_never_saw():
    model = LicenceModel([sentence(30, i) for i in range(300)])
    verdicts = [(family, [f for f, _ in model.classify(words)] or ["other"]) for words, family in model.held_out]
    notices = [(family, found) for family, found in verdicts if family != "other"]
    named = [(family, found) for family, found in verdicts if found != ["other"]]
    assert len(notices) > 200 and len(verdicts) - len(notices) > 200
    assert sum(found == [family] for family, found in notices) / len(notices) > 0.9
    assert sum(found == [family] for family, found in named) / len(named) > 0.95


def test_licences_of_odd_and_no_rows(spark):
    model = fit_licences(odd_docs(spark))
    assert all(r.licences == [] and r.certainty is None for r in scan_documents(odd_docs(spark), model).collect())
    assert scan_documents(empty_docs(spark), fit_licences(empty_docs(spark))).collect() == []
    assert [f for f, _ in find_notices("Released under the MIT License.", LicenceModel([]))] == ["MIT"]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "é", " ", " ", "\n", "\t", "#", "\x85", " ", "\x1c", "漢"]), max_size=60))
def test_text_counts_equal_plain_counting(parts):
    assert text_counts("".join(parts))[:5] == plain_counts("".join(parts))


def test_trees_keep_monotonic_directions():
    draw = np.random.default_rng(2)
    rows = draw.random((3000, 3))
    wanted = (rows[:, 0] - rows[:, 1] + 0.5 * np.sin(9 * rows[:, 0]) + 0.3 * draw.standard_normal(3000) > 0).astype(float)
    trees = fit_trees(rows, wanted, [1, -1, 0])
    assert ((trees.score(rows) > 0) == wanted).mean() > 0.8
    for feature, way in ((0, 1), (1, -1)):
        grid = np.repeat(rows[:50], 40, axis=0)
        grid[:, feature] = np.tile(np.linspace(0, 1, 40), 50)
        assert (way * np.diff(trees.score(grid).reshape(50, 40), axis=1) >= -1e-9).all()


def test_quality_of_labelled_documents(spark, sf001):
    docs, labels = read_table(spark, sf001, "documents"), read_table(spark, sf001, "labels")
    train = judge_documents(docs, labels.where("doc_id % 2 = 0"))
    rows = train.join(labels.where("doc_id % 2 = 1 and quality is not null"), "doc_id").where("not base_failed").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.95
    assert not bad or sum(bad) / len(bad) < 0.2


def test_quality_of_odd_and_no_rows(spark):
    labels = spark.createDataFrame([(1, 1, 0), (4, 0, 1), (None, 1, None), (8, None, 0)],
                                   "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        found = judge_documents(odd_docs(spark), known).collect()
        wanted = sorted(plain_counts(r[1] or "") for r in odd_rows())
        assert sorted([r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words] for r in found) == wanted
        for r in found:
            assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
            assert not (r.base_failed and r.kept)
        assert judge_documents(empty_docs(spark), known).collect() == []
    assert document_counts(empty_docs(spark)).collect() == []
