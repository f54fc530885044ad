"""Find licence notices: a trained classifier names the licence of a paragraph, templates confirm it.

Patterns only pick the paragraphs that are worth judging. A logistic regression over hashed
words and word pairs then tells the licence families, notices of other licences ('unknown') and
ordinary text apart. It is trained on notices made from the templates below, against ordinary
paragraphs of the corpus and sentences that mention a licence's name in passing. How often
it is right at a given probability is learned from examples kept aside. A family counts
only if the paragraph also holds the telling words of one of the family's templates.
"""

from __future__ import annotations

import math
import random
import re
from functools import reduce
from operator import or_

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.llm.samples import fold, sampled
from voltstack.llm.storage import written

# How notices name each licence family.
TITLES = {
    "AGPL": ["GNU Affero General Public License", "AGPL-3.0", "AGPLv3", "GNU AGPL"],
    "Apache": ["Apache License", "Apache-2.0", "Apache License, Version 2.0", "Apache 2.0 license"],
    "BSD": ["BSD License", "BSD 3-Clause License", "BSD-3-Clause", "BSD"],
    "CC0": ["CC0", "CC0 1.0", "Creative Commons Zero public domain dedication"],
    "CC-BY": ["CC BY 4.0", "CC-BY", "Creative Commons Attribution License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC", "Creative Commons Attribution NonCommercial License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "CC-BY-NC-ND", "Creative Commons Attribution NonCommercial NoDerivatives License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "CC-BY-NC-SA", "Creative Commons Attribution NonCommercial ShareAlike License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "CC-BY-ND", "Creative Commons Attribution NoDerivatives License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA", "Creative Commons Attribution ShareAlike License"],
    "EPL": ["Eclipse Public License", "EPL-2.0", "EPL"],
    "GPL": ["GNU General Public License", "GPL-3.0", "GPLv3", "GNU GPL", "GPL"],
    "ISC": ["ISC License", "ISC"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL-2.1", "LGPLv3", "LGPL"],
    "MIT": ["MIT License", "MIT"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "MPL"],
}
# Sentences that stand for a licence without its title.
SENTENCES = {
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose"],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "reserved": ["All rights reserved"],
}
# What notices say around a title.
CARRIERS = [
    "Released under the {}", "Released under {}", "Licensed under the {}", "Licensed under {}", "License: {}",
    "Distributed under the terms of the {}", "Distributed under the {}", "Available under the {}", "Published under the {}",
    "Subject to the terms of the {}", "Use is governed by the {}", "SPDX-License-Identifier: {}", "Shared as {}",
    "Dedicated to the public domain under {}", "You can redistribute it and/or modify it under the terms of the {}",
    "{} applies", "{}, licensed", "{}",
]
# Titles of licences outside the families; the first word is made up.
OTHER_TITLES = ["{} License", "{} Public License", "{} Community License", "{} Software License", "{}"]
# Ordinary mentions: a driving licence, a name that means something else.
MENTIONS = ["license", "licence", "permission", "rights", "reserved", "released under", "available under", "distributed", "public domain"]
FAMILIES = sorted({*TITLES, *SENTENCES})
UNKNOWN, ORDINARY = "unknown", "ordinary"
VARIANTS = 8
MAX_PARAGRAPHS = 3_000
FEATURES = 1 << 13
WORD = re.compile(r"[a-z]+[0-9]?")
# Share of a template's telling weight that a paragraph must hold.
CONFIRMED = 0.75

# 'licence-free' and the like are no licences.
LICENCE = r"licen[cs](?:e|es|ed|ing)(?![\w-])"
GRANTS = ("released", "distributed", "available", "published", "provided", "covered")
GRANTED = f"(?:licen[cs]ed|{'|'.join(GRANTS)})"


def _named(name: str) -> str:
    """Pattern of a name that means a licence only beside a word that says so."""
    between = r"(?:[^\w\n]|v?\d[\w.]*|clause|software|style|expat|new|simplified|modified|revised|version|public){1,12}?"
    before = r"(?:(?:the|terms|conditions|of|either|both|and|or|apache|bsd|isc|mit|[\w.-]*\d[\w.+-]*),? )"
    return "|".join([
        rf"\b(?:{name})\b{between}{LICENCE}",
        rf"licen[cs]e(?:-identifier)?\s*:\W*(?:[\w.+-]+\W+){{0,4}}?(?:{name})\b",
        rf"{GRANTED} under {before}{{0,6}}?(?:{name})(?=\W*$|\s*[.,;:)/]|[ -]v?\d| and\b| or\b)",
    ])


def _commons(*limits: tuple[str, str]) -> str:
    """Pattern of the Creative Commons licence with exactly these ``(code, words)`` besides attribution."""
    codes, words = "".join(f"[ -]{c}" for c, _ in limits), "".join(rf"[\s,-]*{w}" for _, w in limits)
    return (
        rf"\b(?:cc[ -]|licenses/)by{codes}\b(?![ -](?:nc|nd|sa)\b)"
        rf"|creative commons[\s,-]*attribution{words}(?![\s,-]*(?:non|no-?deriv|share))"
    )


NC, ND, SA = ("nc", "non-?commercial"), ("nd", "no-?deriv(?:ative)?s?(?: works)?"), ("sa", "share-?alike")
# Paragraphs worth judging: those that hold a family's name in lower-case text ...
NAMES = {
    "AGPL": r"\bagpl|\baffero\b.{0,20}licen[cs]e",
    "Apache": _named("apache") + r"|\bapache-2\.0\b",
    "BSD": _named("bsd") + r"|\bbsd-[0-4]-clause\b|redistribution and use in source and binary forms",
    "CC0": r"\bcc0\b|creative commons zero|publicdomain/zero",
    "CC-BY": _commons(),
    "CC-BY-NC": _commons(NC),
    "CC-BY-NC-ND": _commons(NC, ND),
    "CC-BY-NC-SA": _commons(NC, SA),
    "CC-BY-ND": _commons(ND),
    "CC-BY-SA": _commons(SA),
    "EPL": _named("epl") + r"|\bepl-\d|eclipse public licen[cs]e",
    "GPL": r"\bgpl(?:v?\d|\b)|(?<!affero |lesser |library )general public licen[cs]e|gnu public licen[cs]e",
    "ISC": _named("isc") + r"|permission to use, copy, modify, and(?:/or)? distribute this software for any purpose",
    "LGPL": r"\blgpl|(?:lesser|library) general public licen[cs]e",
    "MIT": _named("mit") + r"|permission is hereby granted, free of charge, to any person obtaining a copy",
    "MPL": _named("mpl") + r"|\bmpl-\d|mozilla public licen[cs]e",
    "reserved": r"all rights (?:are )?reserved",
}
# ... or speak of a licence, whichever it is.
LICENCE_LIKE = "|".join([
    r"spdx-licen[cs]e-identifier",
    r"\blicen[cs]ed under\b",
    rf"\b(?:{GRANTED}|governed|subject|terms|permitted)\b.{{0,60}}?\b{LICENCE}",
    r"\b(?:public|software|source|free|documentation|font|end[ -]user) licen[cs]e(?![\w-])",
    r"^\W*(?:the )?[\w.-]+(?: [\w.-]+){0,2} licen[cs]e\W*(?:(?:version )?v?[\d.]+)?\W*$",
    r"\bpermission is (?:hereby )?granted\b",
    r"\bredistribut\w+\b.{0,80}?\b(?:permitted|allowed)\b",
    r"\b(?:released|dedicated|placed)\b.{0,30}?\b(?:in|into|to) the public domain\b",
])
# Every paragraph that a pattern above fits holds one of these.
HINTS = (
    "licen", "reserved", "permission", "redistribut", "public domain", "publicdomain", "creative commons", "cc by", "cc-by", "cc0",
    "gpl", "apache-", "bsd-", "mpl-", "epl-", *(f"{verb} under" for verb in GRANTS),
)


def examples(seed: int = 0) -> list[tuple[str, str]]:
    """Made-up paragraphs ``(text, family)``: notices, notices of other licences, and mentions in passing."""
    rng, rows = random.Random(seed), []

    def filler(*lengths: int) -> list[str]:
        return [f"w{rng.randint(0, 999)}" for _ in range(rng.choice(lengths))]

    def add(text: str, family: str) -> None:
        text = re.sub(r"\d", lambda _: str(rng.randint(1, 4)), text) if family != "CC0" else text
        also = ["All rights reserved."] if family != "reserved" and rng.random() < 0.1 else []
        rows.append((" ".join([*filler(0, 0, 2, 6), *also, text, *filler(0, 0, 2, 6)]), family))

    for _ in range(VARIANTS):
        for carrier in CARRIERS:
            for family, titles in TITLES.items():
                for title in titles:
                    if carrier != "{}" or " " in title:
                        add(carrier.format(title), family)
            for title in OTHER_TITLES:
                if carrier != "{}" or " " in title:
                    for _ in range(4):
                        add(carrier.format(title.format(" ".join(filler(1, 1, 2)))), UNKNOWN)
        for family, texts in SENTENCES.items():
            for text in texts * len(CARRIERS):
                add(text, family)
        for mention in [*MENTIONS, *(title for titles in TITLES.values() for title in titles if re.fullmatch(r"\w+", title))]:
            for _ in range(6):
                rows.append((" ".join([*filler(0, 1, 4), mention, *filler(2, 3, 6, 9)]), ORDINARY))
    return rows


def templates() -> list[tuple[str, dict[str, float]]]:
    """For each title and sentence its family and words, a word weighing more the fewer families use it."""
    texts = [(f, set(WORD.findall(t.lower()))) for part in (TITLES, SENTENCES) for f, ts in part.items() for t in ts]
    users = {w: len({f for f, words in texts if w in words}) for _, words in texts for w in words}
    return [(f, {w: math.log(1 + len(FAMILIES) / users[w]) for w in sorted(words)}) for f, words in texts]


def _phrase_breaks() -> str:
    """Pattern of a line break between two neighbouring words of a title or carrier, with the rest of the second line."""
    texts = [*(t for ts in TITLES.values() for t in ts), *(c.replace("{}", "") for c in CARRIERS), *(t for ts in SENTENCES.values() for t in ts)]
    follow: dict[str, set[str]] = {"under": {"the"}, "the": {ts[0].split()[0].lower() for ts in TITLES.values()}}
    for text in texts:
        words = re.findall(r"[a-z]+", text.lower())
        for a, b in zip(words, words[1:]):
            follow.setdefault(a, set()).add(b)
    pairs = "|".join(rf"{a}(?=\s*\n[\s#*/;-]*(?:{'|'.join(sorted(bs))})\b)" for a, bs in sorted(follow.items()))
    return rf"(?i)\b({pairs})(\s*\n[\s#*/;-]*)([^\n]*)"


def _grams(text: Column) -> Column:
    """Words and pairs of neighbouring words of a paragraph."""
    words = F.regexp_extract_all(F.lower(text), F.lit(f"({WORD.pattern})"), 1)
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda p: p.contains(" ")))


def paragraphs(df: DataFrame, id_column: str, text: str) -> DataFrame:
    """The lines of all texts: ``id``, ``paragraph`` (line number from 0) and ``text``.

    A line that breaks off inside a phrase of a notice takes in the next one, which is then empty.
    """
    whole = F.col(text)
    for _ in range(3):  # each pass joins neighbours, so a notice may span eight lines
        whole = F.regexp_replace(whole, F.lit(_phrase_breaks()), F.lit("$1 $3$2"))
    return df.select(F.col(id_column).alias("id"), F.posexplode(F.split(whole, "\n")).alias("paragraph", "text"))


def _hinted(text: Column) -> Column:
    """Whether a pattern can fit; plain substring search is much faster than the patterns."""
    return F.exists(F.array(F.lower(text)), lambda t: reduce(or_, [t.contains(hint) for hint in HINTS]))


class LicenceModel:
    """Classifier, its calibration and the comparison with templates."""

    def __init__(self, spark: SparkSession, others: DataFrame):
        """``others`` has a bounded number of paragraphs (``text``) that are no licence notices."""
        notices = spark.createDataFrame(examples(), "text string, family string")
        rows = notices.unionByName(others.select("text", F.lit(ORDINARY).alias("family")))
        self.classes = [*FAMILIES, UNKNOWN, ORDINARY]
        number = F.array_position(F.array(*map(F.lit, self.classes)), F.col("family")) - 1
        rows = written(rows.select("text", number.cast("double").alias("label"), fold("text").alias("part")).coalesce(2), "notices")
        self.hashed = HashingTF(inputCol="grams", outputCol="features", numFeatures=FEATURES, binary=True)
        learner = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60)
        self.model = learner.fit(self._features(rows.where("part < 0.7")))
        judged = self._judged(rows.where("part >= 0.7")).withColumn("right", (F.col("label") == F.col("prediction")).cast("double"))
        self.odds = VectorAssembler(inputCols=["log_odds"], outputCol="odds")
        scale = LogisticRegression(featuresCol="odds", labelCol="right", predictionCol="is_right", probabilityCol="p_right", rawPredictionCol="raw_right", regParam=1e-3)
        self.calibration = scale.fit(self.odds.transform(judged))

    def _features(self, df: DataFrame) -> DataFrame:
        return self.hashed.transform(df.withColumn("grams", _grams(F.col("text"))))

    def _judged(self, df: DataFrame) -> DataFrame:
        """Add the class ``prediction``, the probabilities of ``each`` class and the ``log_odds`` of the likeliest."""
        df = self.model.transform(self._features(df)).withColumn("each", vector_to_array("probability"))
        highest = F.least(F.array_max("each"), F.lit(1 - 1e-9))
        return df.withColumn("log_odds", F.log(highest / (1 - highest)))

    def _confirmed(self) -> Column:
        """Whether the paragraph holds the telling words of a template of the ``family`` that was predicted."""
        def share(words: dict[str, float]) -> Column:
            held = [F.when(F.array_contains("grams", word), weight).otherwise(0.0) for word, weight in words.items()]
            return reduce(lambda a, b: a + b, held) / sum(words.values())

        return reduce(or_, [(F.col("family") == family) & (share(words) >= CONFIRMED) for family, words in templates()])

    def find(self, df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
        """The licence notices in all texts, one row per paragraph.

        Returns the id, ``paragraph`` (line number from 0), ``family`` and ``confidence`` (how
        likely the classifier is right). Of several licences in a paragraph, the likeliest is
        given; 'reserved' only if there is no other. Notices of other licences, and those that no
        template confirms, have the family 'unknown'. Null and empty texts have no notices.
        """
        lines = paragraphs(df.where(_hinted(F.col(text))), id_column, text).where(_hinted(F.col("text")))
        candidates = lines.where(reduce(or_, [F.lower("text").rlike(p) for p in [*NAMES.values(), LICENCE_LIKE]]))
        judged = self.calibration.transform(self.odds.transform(self._judged(candidates)))
        judged = judged.withColumn("family", F.get(F.array(*map(F.lit, self.classes)), F.col("prediction").cast("int")))
        p_unknown, p_ordinary = (F.get("each", F.lit(self.classes.index(c))) for c in (UNKNOWN, ORDINARY))
        unnamed = F.when((F.col("family") != ORDINARY) & (p_unknown >= p_ordinary), UNKNOWN)
        family = F.when(self._confirmed(), F.col("family")).otherwise(unnamed)
        confidence = F.get(vector_to_array("p_right"), F.lit(1))
        found = judged.select(F.col("id").alias(id_column), "paragraph", family.alias("family"), confidence.alias("confidence"))
        return found.where("family IS NOT NULL")


def train(documents: DataFrame, id_column: str = "doc_id", text: str = "text", limit: int = MAX_PARAGRAPHS) -> LicenceModel:
    """Fit a model; its examples of ordinary text are about ``limit`` paragraphs of ``documents`` at most."""
    some = sampled(documents, limit // 3, id_column)
    lines = paragraphs(some, id_column, text).where(~_hinted(F.col("text")) & ~F.lower("text").rlike("copyright|rights"))
    return LicenceModel(documents.sparkSession, sampled(written(lines, "paragraphs"), limit, "id", "paragraph"))
