"""Scanning documents for license notices with MinHash over text windows.

A notice of n five-word shingles is sought in windows of 2n shingles that start
every n, so each occurrence lies whole in one window.  Window and notice meet
in band j if they share the smallest shingle hash under the j-th order.  With
four fifths of a notice in a window their similarity is at least 0.36; 24
bands of one row then meet with probability 1 - 0.64 ** 24, over 0.9999.
What meets is verified by the exact share of the notice's shingles.  Versions of a
license share most of theirs: one is dropped if another explains all its shingles and more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: License notices by SPDX identifier.  A GPL notice that names no version allows any, which is what GPL-1.0-or-later says.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-1.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "Licensed under the Apache 2.0 License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 3 as published by the Free Software Foundation"),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software")'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-SA-3.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
SHINGLE_WORDS = 5
BANDS = 24
MIN_CONTAINMENT = 0.8


def notice_table(spark: SparkSession, notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """The notices as rows of ``license`` and ``notice``; any table of this form can be scanned for."""
    return spark.createDataFrame(list(notices), "license string, notice string")


def shingle_hashes(df: DataFrame, text: str, keep: list[Column]) -> DataFrame:
    """``keep`` and ``hashes``, one per run of five words.  Words are runs of letters and digits in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    return df.select(*keep, words.alias("__words")).select("*", F.expr(
        f"if(size(__words) >= {SHINGLE_WORDS}, transform(sequence(1, size(__words) - {SHINGLE_WORDS - 1}),"
        f" i -> xxhash64(slice(__words, i, {SHINGLE_WORDS}))), array()) AS hashes")).drop("__words")


def band_minima(hashes: str, bands: int) -> Column:
    """Per band the shingle hash that comes first in the band's order.

    Hashes are random numbers, so ordering them after XOR with a constant is a
    random order, and a different one for every constant.
    """
    return F.expr(f"transform(sequence(1, {bands}), j -> struct(j AS band, array_min(transform({hashes}, h -> h ^ xxhash64(j))) ^ xxhash64(j) AS first))")


def scan_notices(df: DataFrame, identity: list[str], text: str, notices: DataFrame,
                 bands: int = BANDS, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Rows of ``identity``, ``license``, ``containment`` and ``first_word``, one per document and license found.

    ``first_word`` counts words from 0 and is where the best window begins.
    ``notices`` is a reference table, not data: its band minima (``bands`` per
    notice) become part of the plan.  NULL, empty and short texts, and notices
    below five words, match nothing.  Rows equal in ``identity`` count as one
    document.  Only ``identity`` and the text are read, so other columns can
    have any name.
    """
    known = (shingle_hashes(notices, "notice", [F.col("license")])
             .select("license", F.array_distinct("hashes").alias("shingles"), F.size("hashes").alias("length"))
             .select("*", F.explode_outer(band_minima("shingles", bands)).alias("m")).where("m.first IS NOT NULL")
             .select("license", "length", "shingles", "m.*").checkpoint())
    told = known.select("length", "first").distinct().collect()
    if not told:
        return df.select(*identity, F.lit("").alias("license"), F.lit(0.0).alias("containment"), F.lit(0).alias("first_word")).limit(0)
    lengths = ", ".join(str(n) for n in sorted({r.length for r in told}))
    firsts = ", ".join(f"{m}L" if m > -2**63 else "-9223372036854775807L - 1L" for m in sorted({r.first for r in told}))
    # A window can only meet a notice at a shingle that is first in one of the notice's bands: others need no signature.
    starts = (f"flatten(transform(filter(transform(hashes, (h, i) -> if(h IN ({firsts}), i, NULL)), i -> i IS NOT NULL),"
              f" i -> flatten(transform(array({lengths}), n -> array(struct(n AS length, i - i % n AS start), struct(n AS length, i - i % n - n AS start))))))")
    windows = (f"transform(filter(array_distinct({starts}), w -> w.start >= 0),"
               " w -> struct(w.length, w.start, slice(hashes, w.start + 1, 2 * w.length) AS part))")
    held = (shingle_hashes(df, text, [F.struct(*identity).alias("doc")]).select("doc", F.expr(f"explode_outer({windows}) AS w"))
            .where("w IS NOT NULL").select("doc", "w.*"))
    signed = held.withColumn("m", F.explode_outer(band_minima("part", bands))).select("*", "m.band", "m.first").drop("m")
    retrieved = signed.join(F.broadcast(known), ["length", "band", "first"])
    shared = F.array_sort(F.array_intersect("part", "shingles"))
    found = (retrieved.select("doc", "license", "start", shared.alias("shared"), F.size("shingles").alias("of"))
             .withColumn("containment", F.size("shared") / F.col("of")).where(F.col("containment") >= min_containment)
             .groupBy("doc", "license").agg(F.max(F.struct("containment", (-F.col("start")).alias("before"))).alias("best"),
                                            F.array_distinct(F.flatten(F.collect_set("shared"))).alias("shared")))
    explained = "exists(all, y -> size(y.shared) > size(x.shared) AND size(array_except(x.shared, y.shared)) = 0)"
    return (found.groupBy("doc").agg(F.collect_list(F.struct("license", "best", "shared")).alias("all"))
            .select("doc", F.expr(f"explode(filter(all, x -> NOT {explained})) AS x"))
            .select("doc.*", "x.license", "x.best.containment", (-F.col("x.best.before")).alias("first_word")))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices found in every document."""
    docs = read_table(spark, folder, "documents")
    return scan_notices(docs, ["doc_id"], "text", notice_table(spark))
