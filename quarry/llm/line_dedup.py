"""Removing passages that repeat: three consecutive lines, or any run of over 50 words.

Every three consecutive lines that hold text form a window, and so does every run
of 51 words, wherever in a line it begins.  A window that occurs again anywhere
keeps its first occurrence; the words that later occurrences cover are removed,
overlapping windows merged.  Lines and runs are compared word by word.

Hashing every run of a corpus would multiply it.  About one word in ten is chosen by
its hash, and more where chosen words lie far apart, so that every run holds one with its
neighbours.  These and the line windows are looked up first, and only runs
whose chosen words all occur again are compared.  Of texts that occur more than
once only the first is compared: all windows of its copies are later ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.running import running_sums
from quarry.session import work_dir
from quarry.sources.tables import read_table

WINDOW_LINES = 3
#: A run of more words than this is a passage, however many lines it takes.
PASSAGE_WORDS = 50
#: One in so many words is chosen.
CHOSEN_WORDS = 10
NO_NUMBERS = "CAST(array() AS array<int>)"


def hashed_lines(text: str) -> Column:
    """For every line that holds text the hashes of its words."""
    plain = F.col(text)
    for space in "\t\x0b\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    words = F.transform(F.split(plain, "\n"), lambda line: F.array_remove(F.split(line, " "), ""))
    return F.transform(F.filter(words, lambda line: F.size(line) > 0), lambda line: F.transform(line, lambda word: F.xxhash64(word)))


def numbers(first: str, last: str) -> str:
    """SQL for the numbers from ``first`` to ``last``, none if that is smaller."""
    return f"if({first} <= {last}, sequence({first}, {last}), {NO_NUMBERS})"


def hash_of(array: str, places: list[str]) -> str:
    return f"xxhash64({', '.join(f'get({array}, {place})' for place in places)})"


def with_words(rows: DataFrame, text: str, words: int) -> DataFrame:
    """``text`` replaced by ``__held``, the hashes of each line's words, ``__words``, all of them, ``__lines``, a hash per line, and ``__marks``, the chosen words."""
    held = rows.withColumn("__held", hashed_lines(text)).drop(text).withColumns({
        "__words": F.flatten("__held"), "__lines": F.expr("transform(__held, line -> xxhash64(line))")})
    chosen = f"filter(sequence(0, size(__words) - 1), i -> get(__words, i) % {CHOSEN_WORDS} = 0)"
    return held.withColumn("__marks", F.expr(f"if(size(__words) > {words}, {chosen}, {NO_NUMBERS})"))


def first_texts(keyed: DataFrame, text: str) -> DataFrame:
    """Per distinct text its hash, the smallest ``__key`` that holds it, and ``__rank``, the place of that key among all of them."""
    firsts = keyed.groupBy(F.col("__key.__text_hash").alias("__hash")).agg(F.min("__key").alias("__first"), F.max(F.length(text)).alias("__chars"))
    ranked = running_sums(firsts.withColumns({"__one": F.lit(1).cast("long"), "__all": F.lit(0)}).checkpoint(), ["__all"], "__first", ["__one"])
    return ranked.select("__hash", "__first", "__chars", F.col("upto___one").alias("__rank")).checkpoint()


def values_again(read: DataFrame, text: str, lines: int, words: int) -> DataFrame:
    """Per text (``__hash``) what occurs again, in ``__again``: chosen words with their neighbours by number, line windows as -1, -2 and so on.

    Where no word is chosen for so long that a run might hold none, those far from both ends are looked up too.
    """
    beside = words // 16
    apart = words // 2 - beside
    between = numbers(f"a + {apart + 1}", f"get(__ends, j + 1) - {apart + 1}")
    chosen = f"filter(flatten(transform(__ends, (a, j) -> concat(array(a), {between}))), i -> i >= {beside} AND i + {beside} < size(__words))"
    near = hash_of("__words", [f"i + {k}" for k in range(-beside, beside + 1)])
    asked = (f"concat(transform({numbers('0', f'size(__lines) - {lines}')}, i -> struct(-1 - i AS at, {hash_of('__lines', [f'i + {k}' for k in range(lines)])} AS value)),"
             f" transform(if(size(__words) > {words}, {chosen}, {NO_NUMBERS}), i -> struct(i AS at, {near} AS value)))")
    rows = (with_words(read, text, words).withColumn("__ends", F.expr("concat(array(-1), __marks, array(size(__words)))"))
            .select("__hash", F.explode_outer(F.expr(asked)).alias("v")).where("v IS NOT NULL").select("__hash", "v.*"))
    same = Window.partitionBy("value")
    again = (F.min("__hash").over(same) < F.max("__hash").over(same)) | (F.min("at").over(same) < F.max("at").over(same))
    return rows.withColumn("again", again).where("again").groupBy("__hash").agg(F.collect_set("at").alias("__again"))


def windows_again(held: DataFrame, text: str, lines: int, words: int, bits: int) -> DataFrame:
    """``value``, ``place`` (rank and position) and ``size`` in words of the windows that may occur again.

    A run that repeats holds no chosen word that does not: it lies between two such words, or reaches into their neighbours at most.
    """
    beside, run = words // 16, words + 1
    single = f"array_except(filter(__marks, i -> i >= {beside} AND i + {beside} < size(__words)), __again)"
    starts = numbers(f"greatest(0, a - {beside - 1})", f"least(size(__words), get(__single, j + 1) + {beside}) - {run}")
    begins = "filter(transform(flatten(transform(__held, line -> transform(line, (w, i) -> i = 0))), (first, i) -> if(first, i, NULL)), i -> i IS NOT NULL)"
    found = (with_words(held, text, words).withColumn("__begins", F.expr(f"if(exists(__again, x -> x < 0), {begins}, {NO_NUMBERS})"))
             .withColumn("__single", F.expr(f"concat(array(-1), {single}, array(size(__words)))"))
             .withColumns({"__starts": F.expr(f"flatten(transform(__single, (a, j) -> {starts}))"), "__parts": F.col("__words")}))
    size = 1
    while 4 * size < run:  # hashes of 4, 16 and so on words, from which those of whole runs follow
        found = found.withColumn("__parts", F.expr(f"if(size(__starts) > 0, transform(__parts, (x, i) -> {hash_of('__parts', [f'i + {k * size}' for k in range(4)])}), NULL)"))
        size *= 4
    whole = hash_of("__parts", [f"i + {min(k * size, run - size)}" for k in range(4)])
    first = f"shiftleft(__rank, {bits})"
    begin, end = "get(__begins, -1 - x)", f"coalesce(get(__begins, {lines - 1} - x), size(__words))"
    windows = (f"concat(transform(__starts, i -> struct({whole} AS value, {first} + i AS place, {run} AS size)), transform(filter(__again, x -> x < 0),"
               f" x -> struct({hash_of('__lines', [f'{k - 1} - x' for k in range(lines)])} AS value, {first} + {begin} AS place, {end} - {begin} AS size)))")
    return found.select(F.explode_outer(F.expr(windows)).alias("w")).where("w IS NOT NULL").select("w.*")


def later_windows(occurs: DataFrame, bits: int) -> DataFrame:
    """``__rank``, ``start`` and ``end`` of the words that later occurrences cover.

    A place is a text's rank followed by ``bits`` bits for the position, so the first occurrence has the smallest.
    A window that overlaps its own first occurrence leaves that one's part alone.
    """
    first = F.first("place").over(Window.partitionBy("value", "size").orderBy("place"))
    later = occurs.withColumn("first", first).where("place > first")
    at, kept = (F.col(c).bitwiseAND(F.lit((1 << bits) - 1)).cast("int") for c in ("place", "first"))
    same = F.shiftright("place", bits) == F.shiftright("first", bits)
    return later.select(F.shiftright("place", bits).alias("__rank"), F.when(same, F.greatest(at, kept + F.col("size"))).otherwise(at).alias("start"),
                        (at + F.col("size")).alias("end"))


def as_written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of known size, so that a join sends it around if it is small and shuffles otherwise."""
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def repeated_parts(keyed: DataFrame, text: str, lines: int, words: int) -> DataFrame:
    """Per ``__key`` the word ranges to remove, ``__cut``, or ``__copy`` for a text that occurred before."""
    firsts = first_texts(keyed, text)
    bits = max(1, (firsts.agg(F.max("__chars")).first()[0] or 0).bit_length())
    read = keyed.select(F.col("__key.__text_hash").alias("__hash"), text)
    around = as_written(values_again(read, text, lines, words).join(firsts, "__hash").select("__first", "__rank", "__again"), "windows-again")
    held = keyed.select("__key", text).join(around, F.col("__key") == F.col("__first")).select("__rank", "__again", text)
    ranges = (later_windows(windows_again(held, text, lines, words, bits), bits).groupBy("__rank")
              .agg(F.sort_array(F.collect_list("start")).alias("s"), F.sort_array(F.collect_list("end")).alias("e")))
    named = ranges.join(firsts, "__rank").select(F.col("__first").alias("__key"), F.expr(union_of("s", "e")).alias("__cut"), F.lit(False).alias("__copy"))
    copies = (keyed.select("__key", F.col("__key.__text_hash").alias("__hash")).join(firsts, "__hash").where("__key <> __first")
              .select("__key", F.lit(True).alias("__copy")).distinct())
    return as_written(named.unionByName(copies, allowMissingColumns=True), "repeated-parts")


def union_of(starts: str, ends: str) -> str:
    """SQL for the union of ranges from their sorted starts and sorted ends: it has a gap where as many have ended as have begun."""
    return (f"CAST(arrays_zip(filter({starts}, (x, i) -> i = 0 OR get({ends}, i - 1) < x),"
            f" filter({ends}, (x, i) -> i = size({ends}) - 1 OR get({starts}, i + 1) > x)) AS array<struct<start: int, end: int>>)")


def without_parts(text: str) -> str:
    """SQL for ``text`` without the word ranges ``__cut``; ``__pieces`` are its words, each with the white space after it.

    Of the white space on both sides of a cut, that before it stays if it ends a line, else that after it.
    """
    before = "array_join(slice(__pieces, coalesce(get(__cut, j - 1).end, 0) + 1, c.start - coalesce(get(__cut, j - 1).end, 0)), '')"
    kept = (f"CASE WHEN c.start = 0 THEN '' WHEN c.end < size(__pieces) AND contains(get(__pieces, c.start - 1), '\\n') THEN {before}"
            f" ELSE concat(regexp_replace({before}, '\\\\s+$', ''), regexp_extract(get(__pieces, c.end - 1), '\\\\s*$', 0)) END")
    rest = "array_join(slice(__pieces, element_at(__cut, -1).end + 1, size(__pieces)), '')"
    return f"concat(regexp_extract({text}, '^\\\\s*', 0), array_join(transform(__cut, (c, j) -> {kept}), ''), {rest})"


def drop_repeated_lines(df: DataFrame, identity: list[str], text: str, lines: int = WINDOW_LINES, words: int = PASSAGE_WORDS) -> DataFrame:
    """``df`` with later occurrences of repeated windows cut from ``text``, and ``removed_lines``.

    ``identity`` and the text identify a row.  Rows equal in both count as
    one document and keep or lose the same words.  Texts without a repeated window,
    empty texts and NULL are returned as they are.  A text may end up empty; its row
    stays.  ``removed_lines`` counts the lines that are gone as a whole.
    """
    keyed = df.drop("removed_lines").withColumn("__key", F.struct(*identity, F.xxhash64(text).alias("__text_hash")))
    found = keyed.join(repeated_parts(keyed, text, lines, words), "__key", "left")
    pieces = found.withColumn("__pieces", F.when(F.col("__copy").isNotNull(), F.split(F.regexp_replace(text, r"^\s+", ""), r"(?<=\s)(?=\S)")))
    full = r"\S[^\n]*"
    windows = (F.regexp_count(text, F.lit(full)) >= lines) | (F.size("__pieces") > words)
    cut = pieces.withColumn("__cut", F.when(F.col("__copy") & windows, F.expr("array(struct(0 AS start, size(__pieces) AS end))")).otherwise(F.col("__cut")))
    left = cut.withColumn("__left", F.when(F.size("__cut") > 0, F.expr(without_parts(f"`{text}`"))))
    gone = F.regexp_count(text, F.lit(full)) - F.regexp_count("__left", F.lit(full))
    return (left.withColumn("removed_lines", F.coalesce(gone, F.lit(0))).withColumn(text, F.coalesce("__left", text))
            .select(*keyed.drop("__key").columns, "removed_lines"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that repeat an earlier one."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs, ["doc_id"], "text")
