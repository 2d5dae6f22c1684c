"""Licence notices in documents, found by likeness to known wordings."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ways to state a licence in one sentence, and the names that stand in them.
SENTENCES = ("Licensed under {}.", "This work is licensed under {}.", "Released under {}.",
             "This software is distributed under the terms of {}.", "This file is subject to the terms and conditions of {}.")
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0",),
    "MIT": ("the MIT License",),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "GPL-2.0": ("the GNU General Public License, version 2",),
    "GPL-3.0": ("the GNU General Public License, version 3",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "CC0-1.0": ("CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "a Creative Commons Attribution-NoDerivatives 4.0 International License"),
}
BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification, are permitted
     provided that the following conditions are met:"""
BSD_CONDITIONS = """ 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
     following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
     and the following disclaimer in the documentation and/or other materials provided with the distribution."""
BSD_THIRD = """ 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
     products derived from this software without specific prior written permission."""
#: Notices that licences ask to be placed in full.
NOTICES = (
    ("reserved", "All rights reserved."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
     compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    *((spdx, f"""This {thing} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU
     {name} License as published by the Free Software Foundation{then} either version {version} of the License, or (at your
     option) any later version.""") for spdx, thing, name, version, mark, then in (
        ("GPL-2.0", "program", "General Public", 2, ";", ";"), ("GPL-3.0", "program", "General Public", 3, ":", ","),
        ("LGPL-3.0", "program", "Lesser General Public", 3, ":", ","), ("LGPL-3.0", "library", "Lesser General Public", 3, ":", ","),
        ("AGPL-3.0", "program", "Affero General Public", 3, ":", ","))),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
     MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights
     to this work."""),
    ("BSD-2-Clause", BSD_OPENING), ("BSD-3-Clause", BSD_OPENING),
    ("BSD-2-Clause", BSD_OPENING + BSD_CONDITIONS), ("BSD-3-Clause", BSD_OPENING + BSD_CONDITIONS + BSD_THIRD),
)


def wordings() -> list[tuple[str, str]]:
    """Every known wording as (license, text)."""
    return [*((spdx, s.format(name)) for spdx, names in NAMES.items() for name in names for s in SENTENCES), *NOTICES]


def text_words(text: Column) -> Column:
    """Lower-case words of letters and digits; line ends and comment marks only part them."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words."""
    first = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.zip_with(first, F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))


def marks(known: list[tuple[str, str]], least: float) -> list[tuple[str, int, str, list[str]]]:
    """Words that give each wording away, as (word, its place, license, the wording's pairs).

    Words of few licences come first.  They are added until a text without any of them can't share
    enough pairs, but words that many licences use, and numbers, are only taken if nothing else is there.
    """
    own = [(spdx, re.findall(r"[^\W_]+", text.lower())) for spdx, text in known]
    users = defaultdict(set)
    for spdx, words in own:
        for word in words:
            users[word].add(spdx)
    many, found = max(1, len({spdx for spdx, _ in own}) // 3), []
    for spdx, words in own:
        pairs, touched = [f"{a} {b}" for a, b in zip(words, words[1:])], set()
        for word in sorted(set(words), key=lambda w: (w.isdigit(), len(users[w]), -len(w), w)) if pairs else ():
            if touched and (word.isdigit() or len(users[word]) > many):
                break
            places = [i for i, w in enumerate(words) if w == word]
            found += [(word, i, spdx, pairs) for i in places]
            touched |= {j for i in places for j in (i - 1, i) if 0 <= j < len(pairs)}
            if len(pairs) - len(touched) < math.ceil(len(pairs) * least / (2 - least)):
                break
    return found


def _best_run(least: float) -> Column:
    """First and last pair of the run whose pairs shared with the wording most outweigh its length."""
    def step(s: Column, x: Column) -> Column:
        fresh = s["sum"] <= 0
        total = F.when(fresh, 0.0).otherwise(s["sum"]) + F.when(x["shared"], 2.0 - least).otherwise(-least)
        start, better = F.when(fresh, x["i"]).otherwise(s["start"]), total > s["best"]
        return F.struct(total.alias("sum"), start.alias("start"), F.when(better, total).otherwise(s["best"]).alias("best"),
                        F.when(better, start).otherwise(s["first"]).alias("first"), F.when(better, x["i"]).otherwise(s["last"]).alias("last"))

    def shared(pair: Column, i: Column) -> Column:
        at = i + F.col("low") - F.col("start")  # where the pair would stand in the wording
        near = F.slice("pairs", F.greatest(at - F.col("slack"), F.lit(0)) + 1, F.greatest(at + F.col("slack") + 1, F.lit(0)))
        return F.struct(i.alias("i"), F.array_contains(near, pair).alias("shared"))

    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("start"), F.lit(0.0).alias("best"), F.lit(0).alias("first"), F.lit(-1).alias("last"))
    return F.aggregate(F.transform("ours", shared), zero, step)


def _once(value: Column) -> Column:
    """``value`` as a generated column: Spark works it out once a row and doesn't copy it into filters on it."""
    return F.explode(F.array(value))


def license_notices(docs: DataFrame, known: list[tuple[str, str]] | None = None, least: float = 0.8,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per notice and licence: doc_id, place (of its first word), license, dice, notice (in plain words).

    A run of words anywhere in a text counts when the Dice coefficient of its word pairs with a known
    wording's is at least ``least``.  Of runs that overlap the one with most pairs in common counts, and
    licences whose wordings tie there are all given.  Only surroundings of words that give a wording away
    are compared (see ``marks``).  ``known`` is a list in the caller's hands, by default ``wordings()``,
    so its table is broadcast.  Null, empty and one-word texts have no pairs and match nothing.
    """
    given = marks(known or wordings(), least)
    theirs = docs.sparkSession.createDataFrame(given, "word string, offset int, license string, pairs array<string>")
    signs = sorted({word for word, *_ in given})
    spots = F.filter(F.transform("words", lambda w, i: F.when(w.isin(signs), F.struct(i.alias("at"), w.alias("word")))), lambda x: x.isNotNull())
    near = (docs.select(F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), text_words(F.col(text_col)).alias("words"))
            .withColumn("spots", _once(spots)).where(F.size("spots") > 0)
            .select("doc_id", "row", "words", F.explode("spots").alias("spot")).select("doc_id", "row", "words", "spot.at", "spot.word")
            .join(F.broadcast(theirs), "word")
            .withColumn("slack", F.floor(F.size("pairs") * (2 - least) / least + 1e-9).cast("int") - F.size("pairs"))
            .withColumn("start", F.col("at") - F.col("offset")).withColumn("low", F.greatest(F.col("start") - F.col("slack"), F.lit(0)))
            .select("doc_id", "row", "at", "license", "pairs", "slack", "start", "low",
                    F.slice("words", F.col("low") + 1, F.col("start") + F.size("pairs") + 1 + F.col("slack") - F.col("low")).alias("region")))
    enough = F.size(F.array_intersect("ours", "pairs")) >= F.size(F.array_distinct("pairs")) * least / (2 - least) - 1e-9
    runs = (near.withColumn("ours", _once(word_pairs(F.col("region")))).where(enough).withColumn("run", _once(_best_run(least)))
            .withColumn("first", F.col("run.first")).withColumn("last", F.col("run.last"))
            .where((F.col("first") + F.col("low") <= F.col("at")) & (F.col("at") <= F.col("last") + F.col("low") + 1))
            .withColumn("own", F.slice("ours", F.col("first") + 1, F.col("last") - F.col("first") + 1))
            .withColumn("common", F.size(F.array_intersect("own", "pairs")))
            .withColumn("both", F.size(F.array_distinct("own")) + F.size(F.array_distinct("pairs")))
            .withColumn("dice", 2 * F.col("common") / F.col("both")).where(F.col("dice") >= least))
    found = F.struct((least * F.col("both") - 2 * F.col("common")).alias("less"), (F.col("low") + F.col("first")).alias("place"),
                     (F.col("low") + F.col("last") + 1).alias("end"), "license", "dice",
                     F.array_join(F.slice("region", F.col("first") + 1, F.col("last") - F.col("first") + 2), " ").alias("notice"))

    def add(kept: Column, x: Column) -> Column:
        beaten = F.exists(kept, lambda k: (k["place"] <= x["end"]) & (x["place"] <= k["end"]) & ((k["less"] < x["less"]) | (k["license"] == x["license"])))
        return F.when(beaten, kept).otherwise(F.array_append(kept, x))

    return (runs.groupBy("row", "doc_id").agg(F.sort_array(F.collect_set(found)).alias("found"))
            .select("doc_id", F.explode(F.aggregate("found", F.slice("found", 1, 0), add)).alias("best"))
            .select("doc_id", "best.place", "best.license", "best.dice", "best.notice"))
