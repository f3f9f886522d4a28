"""Licence notices in texts: which paragraphs hold one, and of which family.

A logistic regression over word n-grams is trained on reworded licence notices. A paragraph it
assigns to a family must also resemble one of the family's notices; if it does not, or if the
model is less sure than it is of true notices, the licence is reported as unknown.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from promotally.llm.storage import read_table

# Notices as they are commonly written, by licence family. "other" are legal phrases that license nothing.
NOTICES = {
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This software is distributed under the terms of the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        "Lizenziert unter der Apache-Lizenz, Version 2.0.",
        "Distribué sous la licence Apache, version 2.0.",
        "Publicado bajo la licencia Apache, versión 2.0."),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
        "SPDX-License-Identifier: MIT",
        "Veröffentlicht unter der MIT-Lizenz.",
        "Ce projet est distribué sous la licence MIT.",
        "Publicado bajo la licencia MIT."),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Veröffentlicht unter der BSD-Lizenz."),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Licensed under the GPL version 2 or later.",
        "SPDX-License-Identifier: GPL-2.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "Dieses Programm steht unter der GNU General Public License.",
        "Ce programme est distribué sous la licence publique générale GNU."),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "You can redistribute this library under the terms of the GNU Lesser General Public License.",
        "SPDX-License-Identifier: LGPL-2.1-or-later"),
    "mpl-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0"),
    "agpl": (
        "This program is licensed under the GNU Affero General Public License, version 3.",
        "You can redistribute it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the GNU Affero General Public License.",
        "Licensed under the AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "SPDX-License-Identifier: ISC"),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution License."),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "public-domain": (
        "This work has been dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain."),
    "all-rights-reserved": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Copyright the authors. All rights reserved.",
        "No part of this publication may be reproduced without the prior written permission of the publisher."),
    "other": (
        "She lost her driving license and had to ask for permission to leave.",
        "The right to vote is protected, and human rights matter to all of us.",
        "The city issued a fishing license to every visitor last year.",
        "Permission to land was granted by the tower after a short delay.",
        "The company holds the copyright and licenses its patents to others.",
        "A licensed plumber repaired the pipes in the public library.",
        "Reading the terms of use takes a long time and nobody does it.",
        "Die Stadt vergab im letzten Jahr viele Lizenzen an Händler und Wirte.",
        "La licence de pêche coûte cher et la ville la donne rarement.",
        "El ayuntamiento dio una licencia de obras a los vecinos.",
        "The software was released last week under great pressure."),
}
OTHER, UNKNOWN = "other", "unknown"
# Every notice has one of these; paragraphs without them need no model.
LEGAL = (r"(?i)li[cz]en[csz]|copyright|all\s+rights|permission|permitted|redistribut|public\s+domain|reproduced"
         r"|vorbehalten|droits\s+réservés|derechos\s+reservados")
# Rewordings made of each notice for training, and the share of words that they drop.
REWORDINGS = 24
DROPPED = 0.15
HASHED_TERMS = 1 << 14
# The share of a notice's word pairs that a paragraph must have to be of its family, and to be a notice at all.
RESEMBLANCE = 0.7
HINT = 0.2
# How sure the model must be that a paragraph licenses anything at all.
LICENSING = 0.8
# The share of true notices that may fall below the least probability.
MISSED = 0.01


def words_in(text: Column) -> Column:
    """Lower-case words of letters, digits and inner dots."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])", " ")
    return F.filter(F.split(plain, " +"), lambda w: w != "")


def _notices(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, text string").withColumn("words", words_in(F.col("text")))


def _examples(spark: SparkSession) -> DataFrame:
    """Each notice with rewordings that lack some of its words; copy 0 is the notice itself."""
    copies = _notices(spark).withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(REWORDINGS))))
    kept = F.filter("words", lambda w, i: (F.col("copy") == 0)
                    | (F.pmod(F.xxhash64(w, i, F.col("copy")), F.lit(1000)) >= int(1000 * DROPPED)))
    return copies.select("family", "copy", kept.alias("words"))


def train(spark: SparkSession) -> tuple[PipelineModel, float]:
    """The classifier of column words, and the least probability at which its answer counts.

    Every fourth rewording is kept from training. The least probability is set on those, so
    that it rejects no more than a share of MISSED of true notices.
    """
    terms = "SELECT *, concat(words, pairs, triples) AS terms FROM __THIS__"
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        NGram(n=2, inputCol="words", outputCol="pairs"), NGram(n=3, inputCol="words", outputCol="triples"),
        SQLTransformer(statement=terms),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=HASHED_TERMS, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60)])
    examples = _examples(spark).cache()
    model = pipeline.fit(examples.where("copy % 4 <> 3"))
    tried = model.transform(examples.where(f"copy % 4 = 3 AND family <> '{OTHER}'")).where("prediction = label")
    least = tried.agg(F.percentile(F.array_max(vector_to_array("probability")), F.lit(MISSED))).first()[0]
    examples.unpersist()
    return model, float(least or 1.0)


def _paragraphs(documents: DataFrame) -> DataFrame:
    """Each line with a legal word, and each block of several lines between blank ones, joined, if it has one.

    Lines carry their number while the text is cut into blocks. row and block tell which lines
    stand together, and joined marks the blocks.
    """
    numbered = F.array_join(F.transform(F.split("text", r"\r?\n"), lambda line, i: F.concat(i.cast("string"), F.lit("\t"), line)), "\n")
    blocks = F.split(numbered, r"\n\d+\t[^\p{L}\p{N}\n]*(?=\n|\z)")
    lines = F.transform(F.filter(F.split("lines", "\n"), lambda line: line != ""), lambda line: F.struct(
        F.substring_index(line, "\t", 1).cast("int").alias("paragraph"),
        F.regexp_replace(line, r"^\d+\t", "").alias("text"), F.lit(False).alias("joined")))
    whole = F.struct(F.col("lines")[0]["paragraph"].alias("paragraph"),
                     F.array_join(F.col("lines")["text"], " ").alias("text"), F.lit(True).alias("joined"))
    return documents.where(F.col("text").rlike(LEGAL)).withColumn("row", F.monotonically_increasing_id()) \
        .select("doc_id", "row", F.posexplode(blocks).alias("block", "lines")).withColumn("lines", lines) \
        .select("doc_id", "row", "block", F.inline(F.when(F.size("lines") > 1, F.concat("lines", F.array(whole)))
                                                   .otherwise(F.col("lines")))) \
        .where(F.col("text").rlike(LEGAL))


def find_notices(documents: DataFrame) -> DataFrame:
    """Each paragraph with a licence notice: doc_id, paragraph, family, probability, resemblance and text.

    Paragraphs are the lines of a text, counted from 0. A notice wrapped over several lines is
    found in their block between blank lines, which is then given joined, under its first line,
    instead of its lines of unknown family. resemblance is the share of word pairs
    of the family's nearest notice. family is "unknown" where the model sees a licence but the
    checks do not confirm which. Paragraphs that share hardly a word pair with the nearest notice are
    none, whatever the model says. A very long line is one paragraph like others. Null and empty texts have no notices, and repeated rows repeat theirs.
    """
    spark = documents.sparkSession
    model, least = train(spark)
    families = model.stages[0].labels
    paragraphs = _paragraphs(documents).withColumn("words", words_in(F.col("text")))
    # The few notices are constants, so they travel in the plan.
    known = F.create_map(*[c for family in families for c in (F.lit(family), F.array(*[
        F.array(*map(F.lit, pairs)) for pairs in _word_pairs(spark, family)]))])
    judged = model.transform(paragraphs.withColumn("family", F.lit(None).cast("string"))) \
        .withColumn("each", vector_to_array("probability")).withColumn("probability", F.array_max("each")) \
        .withColumn("family", F.element_at(F.array(*map(F.lit, families)), F.col("prediction").cast("int") + 1)) \
        .where((F.col("family") != OTHER) & (1 - F.col("each")[families.index(OTHER)] >= LICENSING))
    resemblance = F.array_max(F.transform(known[F.col("family")], lambda notice: F.size(
        F.array_intersect(notice, F.col("pairs"))) / F.size(notice)))
    sure = (F.col("probability") >= least) & (F.col("resemblance") >= RESEMBLANCE)
    together = W.partitionBy("row", "block")
    by_line = F.collect_set(F.when(F.col("sure") & ~F.col("joined"), F.col("family"))).over(together)
    wrapped = F.col("joined") & F.col("sure") & ~F.array_contains("by_line", F.col("family"))
    return judged.withColumn("resemblance", resemblance).where(F.col("resemblance") >= HINT).withColumn("sure", sure) \
        .select("doc_id", "row", "block", "paragraph", "joined", "sure", "family", "probability", "resemblance", "text") \
        .withColumn("by_line", by_line).withColumn("wrapped", wrapped) \
        .withColumn("in_wrapped", F.max("wrapped").over(together)) \
        .where(F.col("wrapped") | ~F.col("joined") & (F.col("sure") | ~F.col("in_wrapped"))) \
        .select("doc_id", "paragraph", F.when(F.col("sure"), F.col("family")).otherwise(UNKNOWN).alias("family"),
                "probability", "resemblance", "text")


def _word_pairs(spark: SparkSession, family: str) -> list[list[str]]:
    """The distinct pairs of neighbouring words of each notice of a family."""
    rows = _notices(spark).where(F.col("family") == family).select("words").collect()
    return [sorted({f"{a} {b}" for a, b in zip(r.words, r.words[1:])}) for r in rows]


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """The licence notices in the corpus."""
    return find_notices(read_table(spark, root, "documents"))
