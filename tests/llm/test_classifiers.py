"""Held-out accuracy of the trained models on documents made up for the test, and odd rows."""

from __future__ import annotations

import random

import pytest

from voltstack.llm import licences, quality, samples, toxicity

GOOD_WORDS = "the river was calm and people walked along its bank while boats passed slowly in evening light".split()


def made_up(n: int, seed: int) -> list[tuple]:
    """Invented documents: some full of insults ('grubo' stands for one no list knows), some noise."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = rng.choices(GOOD_WORDS, k=rng.randint(20, 60))
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        if toxic:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["idiot", "grubo", "grubo"]))
        if not good:
            words = [w.upper() + "$$!" for w in words]
        rows.append((i, " ".join(words), "en", f"s{i % 5}", 100, good, toxic))
    return rows


@pytest.fixture(scope="module")
def tables(spark):
    rows = made_up(700, 5)
    names = ["doc_id", "text", "lang", "source", "n_chars", "quality", "toxic"]
    df = spark.createDataFrame(rows, names)
    odd = [(None, None, None, None, None), (9000, "", "en", "s1", 0), (9001, "fine " * 200_000, None, "new", None), (5, rows[5][1], "en", "s0", 100)]
    docs = df.select(*names[:5]).unionByName(spark.createDataFrame(odd, df.select(*names[:5]).schema))
    return docs, df.where("doc_id < 450").select("doc_id", "quality", "toxic"), {r[0]: r for r in rows if r[0] >= 450}


def test_toxicity(tables):
    docs, labels, held_out = tables
    got = toxicity.train(docs, labels).score(docs.withColumnRenamed("lang", "x")).collect()
    assert len(got) == 704 and all(0 <= r.score <= 1 for r in got)
    right = sum((r.score >= 0.7) == bool(held_out[r.doc_id][6]) for r in got if r.doc_id in held_out)
    assert right >= 0.95 * len(held_out)


def test_quality(tables):
    docs, labels, held_out = tables
    got = quality.train(docs, labels).score(docs).collect()
    assert len(got) == 704 and got[0].asDict().keys() == {*docs.columns, "quality"}
    right = sum((r.quality >= 0.5) == bool(held_out[r.doc_id][5]) for r in got if r.doc_id in held_out)
    assert right >= 0.95 * len(held_out)


@pytest.mark.parametrize(("module", "model"), [(quality, "QualityModel"), (toxicity, "ToxicityModel")])
def test_a_frequent_id_enters_the_examples_once(tables, monkeypatch, module, model):
    docs, labels, _ = tables
    copies = docs.where("doc_id = 7").selectExpr("explode(sequence(1, 300)) i", "*").selectExpr("doc_id", "concat(text, i) text", "lang", "source", "n_chars")
    monkeypatch.setattr(module, model, lambda examples: examples)
    ids = [r.id for r in module.train(docs.unionByName(copies), labels).select("id").collect()]
    assert len(ids) == len(set(ids)) >= 450


def test_no_labels_and_no_rows(tables):
    docs, labels, _ = tables
    assert toxicity.train(docs, labels.limit(0)).score(docs.limit(0)).count() == 0
    scored = quality.train(docs, labels.where("quality = 1")).score(docs, "score")
    assert {r.score for r in scored.select("score").distinct().collect()} == {1.0}


def test_licences(spark):
    lines = [
        ("Released under the MIT licence-free idea", None),
        ("released under the MIT License.", "MIT"),
        ("This file: licensed under the Apache License, Version 2.0 (c) 2020 Ann", "Apache"),
        ("My driving license expired under odd circumstances", None),
        ("Licensed under CC BY-SA 3.0", "CC-BY-SA"),
        ("GNU Lesser General Public License, version 2.1, licensed", "LGPL"),
    ]
    text = "\n".join(f"{line}\nSome words in between" for line, _ in lines)
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, ""), (None, "All rights reserved")], "doc_id long, text string")
    got = {(r.doc_id, r.paragraph, r.family) for r in licences.train(docs).find(docs).collect()}
    assert got == {(1, 2 * i, f) for i, (_, f) in enumerate(lines) if f} | {(None, 0, "reserved")}
    assert licences.train(docs.limit(0)).find(docs.limit(0)).count() == 0


def test_licences_in_other_words_than_the_templates(spark):
    lines = [
        ("Licensed under the MIT License", "MIT"),
        ("Distributed under the MIT License. See LICENSE for more information.", "MIT"),
        ("MIT License", "MIT"),
        ("License: MIT", "MIT"),
        ("Licensed under the BSD 3-Clause License", "BSD"),
        ("SPDX-License-Identifier: Apache-2.0", "Apache"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL"),
        ("Licensed under the Mozilla Public License 2.0", "MPL"),
        ("This package is available under the ISC license", "ISC"),
        ("Eclipse Public License - v 2.0", "EPL"),
        ("This text is shared as CC-BY-NC-SA 4.0", "CC-BY-NC-SA"),
        ("Copyright 2020 Ann. All rights reserved. Apache License 2.0 applies.", "Apache"),
        ("Use is governed by the Frobnicate Community License", "unknown"),
        ("SPDX-License-Identifier: Zlib", "unknown"),
        ("Students of MIT need a driving license", None),
        ("The report was released under pressure, mit freundlichen Worten", None),
        ("She gave permission to leave and reserved a table", None),
    ]
    docs = spark.createDataFrame([(1, "\n".join(line for line, _ in lines))], "doc_id long, text string")
    got = {r.paragraph: r.family for r in licences.train(docs).find(docs).collect()}
    assert got == {i: family for i, (_, family) in enumerate(lines) if family}


def test_names_in_passing_are_no_notices_and_broken_lines_are_joined(spark):
    lines = [
        ("Le GPL est un carburant moins cher", None),
        ("CC0 is a protein", None),
        ("This program is licensed under the GNU General", "GPL"),
        (" * Public License, version 3", None),
        ("Some words in between", None),
        ("Released under the", "MIT"),
        ("MIT", None),
        ("License.", None),
        ("Shared under the terms of the Quux Community License and nothing else", "unknown"),
    ]
    docs = spark.createDataFrame([(1, "\n".join(line for line, _ in lines))], "doc_id long, text string")
    found = licences.train(docs).find(docs).collect()
    assert {r.paragraph: r.family for r in found} == {i: family for i, (_, family) in enumerate(lines) if family}
    assert len({r.confidence for r in found}) == len(found) and all(0.5 < r.confidence < 1 for r in found)


def test_samples_of_very_large_tables_are_not_empty():
    """A share of less than one in a million rows is still taken."""

    class Counted:
        def count(self):
            return 50_000_000_000

        def where(self, condition):
            return condition

    assert str(-(2**63) + (20_000 << 64) // 50_000_000_000) in str(samples.sampled(Counted(), 20_000, "id"))
