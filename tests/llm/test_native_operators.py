"""Mixing, sharding, line removal and license scans on small made-up rows, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from quarry.llm.licenses import NOTICES, notice_table, scan_notices
from quarry.llm.line_dedup import drop_repeated_lines, values_again, windows_again
from quarry.llm.mixing import mix_sources, prose_weight, word_count
from quarry.llm.sharding import interleave

DOCS = "doc_id long, text string, source string, shard string, target string"


def made_up(spark):
    """Rows with NULLs, ties, repeated rows, an empty text and a long one; two columns are named like results."""
    rows = [(i, "word " * (1 + i * 7 % 40), ["web", "web", "web", "books", None][i % 5], "s", "t") for i in range(400)]
    rows += [(400, None, "web", None, None), (401, "", "books", "", ""), (402, "long " * 30_000, "web", "", ""), (None, "no id", None, None, None)]
    return spark.createDataFrame(rows + rows[:3], DOCS)


def expected_targets(sizes: dict, weights=(5.0, 2.0, 1.0)) -> dict:
    """Reshares the excess over three times a source's size until no source exceeds it."""
    names = sorted(n for n in sizes if n is not None) + [None] * (None in sizes)
    weight = {n: weights[i % 3] for i, n in enumerate(names)}
    capped, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(3 * sizes[n] for n in capped)
        open_weight = sum(weight[n] for n in names if n not in capped)
        target = {n: 3.0 * sizes[n] if n in capped else rest * weight[n] / open_weight for n in names}
        over = {n for n in names if n not in capped and target[n] > 3 * sizes[n]}
        if not over:
            return target
        capped |= over


def test_mix_meets_targets_and_repeats(spark):
    df = made_up(spark).withColumn("size", word_count("text")).withColumn("quality", prose_weight("text"))
    mixed = mix_sources(df, "source", "size", "quality", ["doc_id"])
    rows = mixed.collect()
    assert len(rows) == df.count()
    sizes, taken, longest = Counter(), Counter(), Counter()
    for r in rows:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        longest[r.source] = max(longest[r.source], r.size)
        assert 0 <= r.copies <= 3
    for source, target in expected_targets(sizes).items():
        assert {round(r.target, 3) for r in rows if r.source == source} == {round(target, 3)}
        assert abs(taken[source] - target) <= longest[source] / 2 + 1
    again = mix_sources(df.repartition(7), "source", "size", "quality", ["doc_id"])
    assert Counter((r.doc_id, r.copies) for r in again.collect()) == Counter((r.doc_id, r.copies) for r in rows)
    assert mix_sources(df.limit(0), "source", "size", "quality", ["doc_id"]).count() == 0


def test_better_documents_are_drawn_more_often(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "if(id < 100, 'a', 'b') AS source", "10L AS size", "if(id % 2 = 0, 1.0D, 0.1D) AS quality")
    drawn = mix_sources(df, "source", "size", "quality", ["doc_id"]).where("source = 'b' AND copies < 1").groupBy().agg({"quality": "avg"}).first()[0]
    assert drawn is None or drawn < 0.5


def test_shards_have_equal_counts_and_mixture(spark):
    rows = interleave(made_up(spark), "source", ["doc_id", "text"], shards=16).collect()
    assert len(rows) == 407
    slots, sources = defaultdict(list), defaultdict(Counter)
    for r in rows:
        slots[r.shard].append(r.slot)
        sources[r.source][r.shard] += 1
    assert set(slots) == set(range(16)) and {len(s) for s in slots.values()} <= {25, 26}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    for counts in sources.values():
        assert max(counts[s] for s in range(16)) - min(counts[s] for s in range(16)) <= 2
    assert interleave(made_up(spark).limit(0), "source", ["doc_id"]).count() == 0


def without_repeats(docs: list[tuple], size: int = 3, words: int = 50) -> dict:
    """Plain version: documents in order of id; a window seen before marks its lines.

    From every line on, a window is three lines, and also the shortest run of fewer lines with over 50 words.
    """
    seen, kept = {}, {}
    for key, text in sorted(docs):
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        spans = [full[i:i + size] for i in range(len(full) - size + 1)]
        for at in range(len(full)):
            runs = [full[at:at + n] for n in range(1, size) if at + n <= len(full)]
            spans += [run for run in runs if sum(len(lines[i].split()) for i in run) > words][:1]
        gone = set()
        for span in spans:
            first = seen.setdefault(tuple(lines[i] for i in span), (key, span))
            if first != (key, span):
                gone |= set(span) - set(first[1] if first[0] == key else [])
        kept[key] = "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return kept


def test_repeated_line_windows_go(spark):
    docs = [(1, "a\nb\nc\nd"), (2, "x\nb\nc\nd\ny"), (3, "a\n\nb\nc\nd"), (4, "q\nq\nq\nq\nq\nq"), (5, "b\nc"), (6, "one line"), (7, ""),
            (10, "a\nb\nc\nd"), (9, "k\nx\nb\nc\nd\ny\nz")] + [(20 + i, f"{i}\n{i + 1}\n{i + 2}\n{i + 3}") for i in range(30)]
    df = spark.createDataFrame([(i, t, "keep") for i, t in docs] + [(None, None, "keep"), (2, "x\nb\nc\nd\ny", "copy")], "doc_id long, text string, removed_lines string")
    rows = drop_repeated_lines(df, ["doc_id"], "text").collect()
    assert len(rows) == len(docs) + 2
    expected = without_repeats(docs)
    for r in rows:
        assert r.text == (None if r.doc_id is None else expected[r.doc_id]), r
    assert drop_repeated_lines(df.limit(0), ["doc_id"], "text").count() == 0


def test_long_passages_on_one_or_two_lines_go(spark):
    alone, half, other = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("p", 51), ("h", 30), ("o", 50)))
    docs = [(1, f"one\n{alone}\ntwo"), (2, f"three\n{alone}\nfour"), (3, alone), (4, f"{half}\n\n{half} more"), (5, f"five\n{half}\n{half} more\nsix"),
            (6, other), (7, other), (8, f"{alone}\nseven\n{alone}"), (9, f"eight\n{other}\nnine"), (10, f"{half}\nten")]
    rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], "text").collect()
    assert {r.doc_id: r.text for r in rows} == without_repeats(docs)
    kept = {r.doc_id: r.text for r in rows}
    assert kept[1] == docs[0][1] and kept[2] == "three\nfour" and kept[3] == "" and kept[5] == "five\nsix" and kept[7] == other


def without_repeated_runs(docs: list[tuple]) -> dict:
    """Plain version for texts of one line: every run of 51 words seen before goes, but not where it overlaps its own first occurrence."""
    seen, expected = {}, {}
    for i, text in docs:
        words, gone = text.split(), set()
        for at in range(len(words) - 50):
            doc, first = seen.setdefault(tuple(words[at:at + 51]), (i, at))
            if (doc, first) != (i, at):
                gone |= set(range(max(at, first + 51) if doc == i else at, at + 51))
        expected[i] = " ".join(w for j, w in enumerate(words) if j not in gone)
    return expected


def test_passages_repeated_within_one_text_go(spark):
    """Made-up words: texts with a passage of their own twice, and texts that repeat a few words over and over."""
    docs = []
    for i in range(40):
        passage, apart = [f"p{i}x{j}" for j in range(45 + i % 12)], [f"a{i}x{j}" for j in range(i % 7)]
        docs.append((i, " ".join(["start", *passage, *apart, *passage, "end"])))
        docs.append((100 + i, " ".join([f"r{i}x{j % (i + 1)}" for j in range(49 + 2 * i)])))
    rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], "text").collect()
    assert {r.doc_id: r.text for r in rows} == without_repeated_runs(docs)


def test_passages_within_longer_lines_go(spark):
    """Made-up words: runs of 40 to 70 words that several texts share, at any place in their lines, against all runs of 51 words."""
    rng = random.Random(4)
    shared = [[rng.choice("abcdefgh") + str(rng.randrange(90)) for _ in range(n)] for n in (40, 50, 51, 52, 60, 70)] + [["same"] * 60]
    docs = []
    for i in range(120):
        words = [f"own{i}x{j}" for j in range(rng.randrange(5, 60))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words) + 1)
            words[at:at] = rng.choice(shared)
        docs.append((i, " ".join(words)))
    expected = without_repeated_runs(docs)
    rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], "text").collect()
    assert {r.doc_id: r.text for r in rows} == expected and sum(expected[i] != text for i, text in docs) > 20


def test_windows_are_found_by_spark_alone(spark, capsys):
    """Made-up words: no Python worker reads the texts, and only what occurs again is named."""
    passage = " ".join(f"p{i}" for i in range(80))
    texts = spark.createDataFrame([(1, f"a {passage}"), (2, f"b\nc {passage} d"), (3, " ".join(f"q{i}" for i in range(80)))], "__hash long, text string")
    again = values_again(texts, "text", 3, 50)
    windows = windows_again(texts.join(again, "__hash").withColumnRenamed("__hash", "__rank"), "text", 3, 50, 10)
    windows.explain()
    plan = capsys.readouterr().out
    assert "Generate" in plan and "Python" not in plan and "Arrow" not in plan
    assert {r["__hash"] for r in again.collect()} == {1, 2}
    twice = [r.value for r in windows.groupBy("value").count().where("count = 2").collect()]
    assert len(twice) == 30


def test_white_space_around_a_removed_passage(spark):
    passage = " ".join(f"p{i}" for i in range(51))
    docs = [(1, passage), (2, f"  a {passage} b\n\nc  \n"), (3, f"d\n{passage} e"), (4, f"f {passage}\ng"), (5, f"h\n\n{passage}\n")]
    rows = drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"), ["doc_id"], "text").collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {
        1: (passage, 0), 2: ("  a b\n\nc  \n", 0), 3: ("d\ne", 0), 4: ("f\ng", 0), 5: ("h\n", 1)}


def test_null_ids_keep_their_first_passage(spark):
    df = spark.createDataFrame([(None, "a\nb\nc"), (1, "a\nb\nc\nd")], "doc_id long, text string")
    assert {(r.doc_id, r.text) for r in drop_repeated_lines(df, ["doc_id"], "text").collect()} == {(None, "a\nb\nc"), (1, "d")}


@pytest.mark.parametrize("before", [0, 1, 7, 500])
def test_license_notices_are_found_anywhere(spark, before):
    pad = " ".join(f"w{i}" for i in range(before))
    docs = [(1, f"{pad} Released under the MIT License. more"), (2, f"{pad} this work is licensed under the gnu general public license - version 3 and"),
            (3, pad + " licensed under the general terms of trade"), (4, None), (5, ""), (6, "MIT"),
            (7, f"{pad} Permission is hereby granted, free of charge, to any person obtaining a copy of this software and the documentation files (the 'Software')")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, license string")
    found = {(r.doc_id, r.license) for r in scan_notices(df, ["doc_id"], "text", notice_table(spark)).collect()}
    assert found == {(1, "MIT"), (2, "GPL-3.0")} | ({(7, "MIT")} if near(docs[-1][1]) >= 0.8 else set())
    assert scan_notices(df.limit(0), ["doc_id"], "text", notice_table(spark)).count() == 0
    assert scan_notices(df, ["doc_id"], "text", notice_table(spark).limit(0)).count() == 0


def near(text: str) -> float:
    """Share of the long MIT notice's five-word shingles that the text holds."""
    from quarry.llm.licenses import NOTICES
    import re

    runs = lambda t: {tuple(w[i:i + 5]) for w in [re.findall(r"\w+", t.lower())] for i in range(len(w) - 4)}
    notice = runs(next(t for n, t in NOTICES if n == "MIT" and len(t) > 60))
    return len(notice & runs(text)) / len(notice)


def test_versions_of_a_license_are_told_apart(spark):
    pad = " ".join(f"w{i}" for i in range(37))
    docs = list(enumerate(NOTICES))
    df = spark.createDataFrame([(i, f"{pad} {notice} {pad}") for i, (_, notice) in docs], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in scan_notices(df, ["doc_id"], "text", notice_table(spark)).collect())
    assert found == [(i, name) for i, (name, _) in docs] and {"GPL-2.0", "LGPL-2.1", "ISC"} <= {name for _, name in found}


def test_common_wordings_of_notices(spark):
    gpl = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
    told = [("GPL-2.0", f"{gpl} version 2 as published by the Free Software Foundation."), ("GPL-1.0-or-later", f"{gpl}. It comes without warranty."),
            ("GPL-2.0", f"{gpl} as published by the Free Software Foundation; version 2 of the License."), ("MIT", "This tool is licensed under the MIT License."),
            ("Apache-2.0", "It is licensed under the Apache License 2.0.")]
    df = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(told)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in scan_notices(df, ["doc_id"], "text", notice_table(spark)).collect())
    assert found == [(i, name) for i, (name, _) in enumerate(told)]


@pytest.mark.parametrize("quality", [0.1, 0.5, 1.0])
def test_slots_of_a_draw_stay_small(spark, quality, monkeypatch):
    """Each slot is sorted in one task, whatever the quality of a source's texts."""
    from quarry.llm import mixing

    seen = []
    total = mixing.running_total
    monkeypatch.setattr(mixing, "running_total", lambda df, *a, slot, **k: seen.append(df.groupBy(slot.alias("s")).count()) or total(df, *a, slot=slot, **k))
    df = spark.range(100_000).selectExpr("id AS doc_id", "'a' AS source", "1L AS size", f"{quality}D AS quality")
    mix_sources(df, "source", "size", "quality", ["doc_id"])
    assert seen[0].agg({"count": "max"}).first()[0] < 300


def test_the_draw_follows_the_keys(spark):
    """Where half of a source is taken, it is the half with the smallest exponential keys."""
    from pyspark.sql import functions as F
    from quarry.llm.running import hash_unit

    df = spark.range(3_000).selectExpr("id AS doc_id", "if(id < 2000, 'b', 'a') AS source", "1L AS size", "0.1D + (id % 10) / 11D AS quality")
    rows = (mix_sources(df, "source", "size", "quality", ["doc_id"]).where("source = 'b'")
            .select("copies", "target", (-F.log1p(-hash_unit(17, "doc_id")) / F.col("quality")).alias("key")).collect())
    order = [r.copies for r in sorted(rows, key=lambda r: r.key)]
    assert order == sorted(order, reverse=True) and abs(sum(order) - rows[0].target) <= 1 and len(set(order)) == 2
