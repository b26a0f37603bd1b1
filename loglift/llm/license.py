"""License scan by diagonal voting, in built-in expressions only.

Every pair of neighbouring document words votes for the template positions that hold the same
pair.  Votes on one diagonal (document position minus template position) come from one placement
of the template.  A phrase is present where its diagonal has all votes; a longer notice may be
edited, so the votes of neighbouring diagonals are added up before its span is verified.  Only texts
with a telling pair of some template vote: without one, too few of its pairs are left to find it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglift.llm.text import ROW_KEY, with_row_key, words
from loglift.plans.workspace import cut_lineage

#: Phrases that name a license; they count only where their words stand consecutively.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
#: What Creative Commons licenses add to "attribution", as in their short names and in full.
_TERMS = {"": [""], "-nc": [" noncommercial", " non commercial"], "-sa": [" sharealike", " share alike"],
          "-nd": [" noderivatives", " noderivs", " no derivatives", " no derivs"]}
#: Lines that name a Creative Commons license.  They count word by word too, the longest one at its place.
LINES = [("cc0", "cc0 1 0"), ("cc0", "under cc0"), ("cc0", "cc0 license"), ("cc0", "creative commons zero"),
         ("cc0", "creativecommons org publicdomain zero")]
for _first, _second in [("", ""), ("-nc", ""), ("-sa", ""), ("-nd", ""), ("-nc", "-sa"), ("-nc", "-nd")]:
    _label = f"cc-by{_first}{_second}"
    LINES += [(_label, _label.replace("-", " ")), (_label, "creativecommons org licenses" + _label[2:].replace("-", " "))]
    LINES += [(_label, f"creative commons attribution{a}{b}") for a in _TERMS[_first] for b in _TERMS[_second]]
#: The main paragraphs of common licenses and their notices, found with small edits too.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "to deal in the software without restriction including without limitation the rights to use copy modify merge "
            "publish distribute sublicense and or sell copies of the software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions "
            "of the software"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the "
            "warranties of merchantability fitness for a particular purpose and noninfringement"),
    ("mit", "in no event shall the authors or copyright holders be liable for any claim damages or other liability whether in "
            "an action of contract tort or otherwise arising from out of or in connection with the software"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "unless required by applicable law or agreed to in writing software distributed under the license is "
               "distributed on an as is basis without warranties or conditions of any kind either express or implied"),
    ("apache", "see the license for the specific language governing permissions and limitations under the license"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
               "copyright license to reproduce prepare derivative works of publicly display publicly perform sublicense and "
               "distribute the work"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable "
               "except as stated in this section patent license to make have made use offer to sell sell import and otherwise "
               "transfer the work"),
    ("apache", "you may reproduce and distribute copies of the work or derivative works thereof in any medium with or without "
               "modifications and in source or object form provided that you meet the following conditions"),
    ("apache", "this license does not grant permission to use the trade names trademarks service marks or product names of "
               "the licensor"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", "this program is distributed in the hope that it will be useful but without any warranty without even the implied "
            "warranty of merchantability or fitness for a particular purpose"),
    ("gpl", "you should have received a copy of the gnu general public license along with this program"),
    ("gpl", "the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl", "when we speak of free software we are referring to freedom not price our general public licenses are designed to "
            "make sure that you have the freedom to distribute copies of free software"),
    ("gpl", "you may convey verbatim copies of the program s source code as you receive it in any medium provided that you "
            "conspicuously and appropriately publish on each copy an appropriate copyright notice"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice this list of conditions and the following "
            "disclaimer"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
            "following disclaimer in the documentation and or other materials provided with the distribution"),
    ("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
            "products derived from this software without specific prior written permission"),
    ("bsd", "this software is provided by the copyright holders and contributors as is and any express or implied warranties "
            "including but not limited to the implied warranties of merchantability and fitness for a particular purpose are "
            "disclaimed"),
    ("bsd", "be liable for any direct indirect incidental special exemplary or consequential damages including but not limited "
            "to procurement of substitute goods or services loss of use data or profits or business interruption"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "if a copy of the mpl was not distributed with this file you can obtain one at"),
    ("mpl", "all distribution of covered software in source code form including any modifications that you create or to which "
            "you contribute must be under the terms of this license"),
    ("mpl", "covered software is provided under this license on an as is basis without warranty of any kind either expressed "
            "implied or statutory"),
    ("cc", "the licensor hereby grants you a worldwide royalty free non sublicensable non exclusive irrevocable license to "
           "exercise the licensed rights in the licensed material"),
    ("cc", "by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of "
           "this creative commons"),
    ("cc", "you are free to share copy and redistribute the material in any medium or format"),
]
#: Words too common for a pair with one of them to tell much.
COMMON = set("a all an and any are as at be by for from in is it may not of on one or our that the this to under use we with "
             "you your".split())


def _template_pairs(spark: SparkSession) -> DataFrame:
    rows = []
    for number, (label, text) in enumerate(PHRASES + LINES + NOTICES):
        tokens = text.split()
        rows += [{"template": number, "label": label, "phrase": number < len(PHRASES), "exact": number < len(PHRASES + LINES),
                  "size": len(tokens), "offset": i, "first": a, "second": b} for i, (a, b) in enumerate(zip(tokens, tokens[1:]))]
    schema = ("array<struct<template: int, label: string, phrase: boolean, exact: boolean, size: int, offset: int, "
              "first: string, second: string>>")
    return (spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))
            .withColumn("pair", F.xxhash64("first", "second")))


def _telling_pairs(threshold: float) -> Column:
    """Pairs of which every text with a template has one: more of each template's pairs than may be missing."""
    telling = set()
    for number, (_, text) in enumerate(PHRASES + LINES + NOTICES):
        tokens = text.split()
        pairs = sorted(zip(tokens, tokens[1:]), key=lambda pair: len(COMMON.intersection(pair)))
        missing = 0 if number < len(PHRASES + LINES) else int((1 - threshold) * len(pairs) + 1e-9)
        telling.update(pairs[:missing + 1])
    return F.split(F.lit(",".join(f"{a} {b}" for a, b in sorted(telling))), ",")


def license_mentions(docs: DataFrame, slack: int = 2, threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): license phrases and notices found in the whole text.

    ``slack`` is how many words an edited notice may shift, ``threshold`` the share of its word pairs
    that must be there.  Returns ``row_key``, ``doc_id``, ``n_words``, ``n_base`` (places of phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start), ``base_labels``, ``labels`` and ``score`` (1 for a phrase or line, else
    the best notice's share of pairs).  NULL and empty texts have no words and no labels.
    """
    texts = with_row_key(docs.select("doc_id", "text")).select(ROW_KEY, "doc_id", words(F.col("text")).alias("w"))
    pairs = F.zip_with("w", F.slice("w", 2, F.greatest(F.size("w"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    places = (texts.where(F.arrays_overlap(pairs, _telling_pairs(threshold)))
              .select(ROW_KEY, "w", F.posexplode("w").alias("at", "word"))
              .select(ROW_KEY, "at", "word", F.get("w", F.col("at") + 1).alias("next"))
              .withColumn("pair", F.xxhash64("word", "next")))
    votes = cut_lineage(
        places.join(F.broadcast(_template_pairs(docs.sparkSession)), "pair")
        .where("word = first AND next = second")
        .groupBy(ROW_KEY, "template", "label", "phrase", "exact", "size", (F.col("at") - F.col("offset")).alias("diagonal"))
        .agg(F.count(F.lit(1)).alias("votes"), F.min("at").alias("low"), F.max("at").alias("high")))
    exact = votes.where("phrase AND votes = size - 1").select(
        ROW_KEY, "label", F.lit(True).alias("base"), F.col("diagonal").alias("start"), F.lit(1.0).alias("share"))
    lines = (votes.where("exact AND NOT phrase AND votes = size - 1").groupBy(ROW_KEY, "diagonal")
             .agg(F.max_by("label", "size").alias("label"))
             .select(ROW_KEY, "label", F.lit(False).alias("base"), F.lit(None).cast("int").alias("start"), F.lit(1.0).alias("share")))
    near = Window.partitionBy(ROW_KEY, "template").orderBy("diagonal").rangeBetween(-slack, slack)
    notices = (votes.where("NOT exact")
               .select(ROW_KEY, "label", "size", F.sum("votes").over(near).alias("votes"),
                       (F.max("high").over(near) - F.min("low").over(near) + 2).alias("span"))
               .withColumn("share", F.least(F.lit(1.0), F.col("votes") / (F.col("size") - 1)))
               .where((F.col("share") >= threshold) & (F.col("span") <= F.col("size") + 2 * slack))
               .select(ROW_KEY, "label", F.lit(False).alias("base"), F.lit(None).cast("int").alias("start"), "share"))
    named = lambda which: F.array_join(F.array_sort(F.collect_set(which)), ",")
    found = exact.union(lines).union(notices).groupBy(ROW_KEY).agg(
        F.count("start").alias("n_base"), F.min("start").cast("long").alias("first_word"),
        F.max("start").cast("long").alias("last_word"), named(F.when(F.col("base"), F.col("label"))).alias("base_labels"),
        named(F.col("label")).alias("labels"), F.max("share").alias("score"))
    return (texts.select(ROW_KEY, "doc_id", F.size("w").cast("long").alias("n_words")).join(found, ROW_KEY, "left")
            .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Which licenses each document names or quotes."""
    return license_mentions(spark.read.parquet(f"{root}/documents.parquet")).drop(ROW_KEY)
