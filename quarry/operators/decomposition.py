"""Leading singular components of line-by-term count matrices, one matrix per group.

A group of up to ``LINES_AT_ONCE`` lines is solved by one worker, which holds two
small integers per word.  Larger groups are cut into blocks of lines.  Every round
of the iteration sends each block the basis rows of its terms, multiplies there, and
sums the products by term; only matrices as wide as the basis reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import work_dir

#: Lines of a group that one worker holds.
LINES_AT_ONCE = 200_000
#: Lines of a block of a larger group.
BLOCK_LINES = 100_000
MAX_ROUNDS = 300
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Words whose rows are gathered at once.
WORDS_AT_ONCE = 500_000


def run_sums(x: np.ndarray, index: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The rows ``x[index]``, summed over consecutive runs of these lengths."""
    sums = np.zeros((len(lengths), x.shape[1]))
    filled = np.flatnonzero(lengths)
    starts = np.r_[0, np.cumsum(lengths[filled])]
    cuts = np.unique(np.r_[np.searchsorted(starts[:-1], np.arange(0, len(index), WORDS_AT_ONCE)), len(filled)])
    for first, last in zip(cuts[:-1], cuts[1:]):
        rows = np.take(x, index[starts[first]:starts[last]], axis=0, mode="clip")  # the indices are valid; checking them takes most of the time
        sums[filled[first:last]] = np.add.reduceat(rows, starts[first:last] - starts[first], axis=0)
    return sums


class Counts:
    """A sparse count matrix: the term of every word by line, and the line of every word by term."""

    def __init__(self, terms: np.ndarray, lengths: np.ndarray, vocabulary: int):
        self.terms, self.lengths = terms.astype(np.int32), lengths
        lines = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        self.lines = lines[np.argsort(self.terms, kind="stable")]
        self.uses = np.bincount(self.terms, minlength=vocabulary)

    def times(self, x: np.ndarray) -> np.ndarray:
        return run_sums(x, self.terms, self.lengths)

    def transposed_times(self, y: np.ndarray) -> np.ndarray:
        return run_sums(y, self.lines, self.uses)


def orthonormal(y: np.ndarray, basis: list[np.ndarray], least: float) -> np.ndarray:
    """Orthonormal columns for what ``y`` adds to the basis; directions shorter than ``least`` are left out."""
    for shortest in (least, 0.5):  # the second pass removes what rounding left of the basis
        for part in basis:
            y = y - part @ (part.T @ y)
        squares, turn = np.linalg.eigh(y.T @ y)
        kept = squares > max(shortest ** 2, squares.max(initial=0) * 1e-14)
        y = y @ (turn[:, kept] / np.sqrt(squares[kept]))
    return y


def leading_components(counts: Counts, k: int, parts: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """Largest singular values and right vectors of the column-centred counts.

    A block Krylov iteration: every round adds the product of the newest columns
    to the basis.  A basis of ``parts`` blocks is cut to its best two before it goes on.
    """
    n, means = len(counts.lengths), counts.uses / len(counts.lengths)

    def image(x: np.ndarray) -> np.ndarray:
        return counts.times(x) - means @ x

    def back(y: np.ndarray) -> np.ndarray:
        return counts.transposed_times(y) - np.outer(means, y.sum(axis=0))

    wide = k + 2
    # Columns made from the lines give terms of equal counts equal loads.
    newest = orthonormal(back(np.random.default_rng(0).standard_normal((n, wide))), [], 1e-9)
    basis, small = [], np.zeros((0, 0))
    for _ in range(MAX_ROUNDS):
        if not newest.shape[1]:
            break
        basis.append(newest)
        ahead = back(image(newest))
        column = np.concatenate([part.T @ ahead for part in basis])
        before = len(small)
        small = np.block([[small, column[:before]], [column[:before].T, (column[before:] + column[before:].T) / 2]])
        squares, vectors = np.linalg.eigh(small)
        squares, vectors = squares[::-1], vectors[:, ::-1]
        following = orthonormal(ahead, basis, squares[0] * 1e-13)
        missed = np.linalg.norm(following.T @ ahead @ vectors[before:, :k], axis=0)
        if (missed <= np.maximum(squares[:k] * 1e-8, squares[0] * 1e-14)).all():
            break
        if len(basis) >= parts:
            best = vectors[:, :2 * wide]
            ends = np.cumsum([part.shape[1] for part in basis])[:-1]
            basis = [sum(part @ rows for part, rows in zip(basis, np.split(best, ends)))]
            small = np.diag(squares[:2 * wide])
        newest = following
    if not basis:
        return np.zeros(0), np.zeros((len(means), 0))
    ends = np.cumsum([part.shape[1] for part in basis])[:-1]
    found = sum(part @ rows for part, rows in zip(basis, np.split(np.linalg.eigh(small)[1][:, ::-1][:, :wide], ends)))
    _, values, turned = np.linalg.svd(image(found), full_matrices=False)
    return values[:k], (found @ turned.T)[:, :k]


def flat_terms(lines: pa.Table) -> tuple[pa.ChunkedArray, np.ndarray]:
    """All words of the lines in order, and the number of words of each line."""
    chunks = lines["terms"].chunks
    lengths = [pc.fill_null(c.value_lengths(), 0).to_numpy(zero_copy_only=False) for c in chunks]
    return pa.chunked_array([c.flatten() for c in chunks], pa.string()), np.concatenate([np.zeros(0, np.int64), *lengths]).astype(np.int64)


def solved_at_once(k: int, words: int):
    """A function from all lines of one group to its components."""
    def solve(lines: pa.Table) -> pa.Table:
        flat, lengths = flat_terms(lines)
        names = pc.unique(flat)
        names = names.take(pc.sort_indices(names))
        rows = []
        if len(names):
            terms = np.concatenate([pc.index_in(c, value_set=names).to_numpy(zero_copy_only=False) for c in flat.chunks])
            values, vectors = leading_components(Counts(terms, lengths, len(names)), k)
            for component, (value, loads) in enumerate(zip(values, vectors.T), start=1):
                if value <= values[0] * 1e-9 or value <= 1e-9:
                    break
                loads = loads * np.sign(loads[np.abs(loads).round(9).argmax()])  # the first term decides between equal loads
                top = np.lexsort((np.arange(len(names)), -loads.round(9)))[:words]
                rows.append((component, float(value), names.take(pa.array(top)).to_pylist()))
        group = pa.array([lines["group"][0].as_py()] * len(rows), lines.schema.field("group").type)
        columns = list(zip(*rows)) or [(), (), ()]
        return pa.table({"group": group, "component": pa.array(columns[0], pa.int32()), "singular_value": pa.array(columns[1], pa.float64()),
                         "top_terms": pa.array(columns[2], pa.list_(pa.string()))})
    return solve


def block_product(lines: pa.Table, basis: pa.Table) -> pa.Table:
    """What one block of lines adds to the product of the counts, transposed, with the counts and the basis."""
    flat, lengths = flat_terms(lines)
    names = basis["term"].combine_chunks()
    terms = np.concatenate([np.zeros(0, np.int32), *[pc.index_in(c, value_set=names).to_numpy(zero_copy_only=False) for c in flat.chunks]])
    x = pc.list_flatten(basis["x"]).to_numpy().reshape(len(names), -1)
    counts = Counts(terms, lengths, len(names))
    back = counts.transposed_times(counts.times(x)) if len(names) else x
    ends = pa.array(np.arange(len(names) + 1) * x.shape[1], pa.int32())
    return pa.table({"group": basis["of"], "term": basis["term"], "y": pa.ListArray.from_arrays(ends, pa.array(back.ravel()))})


def small_products(state: DataFrame) -> dict:
    """Per group the products of all columns of ``x``, ``y`` and the term means with each other, summed over the terms."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for group, rows in batch.groupby("group"):
                both = np.c_[np.stack(rows["x"]), np.stack(rows["y"]), rows["mean"]]
                sums[group] = sums.get(group, 0) + both.T @ both
        yield pd.DataFrame({"group": list(sums), "product": [p.ravel() for p in sums.values()]})

    found: dict = {}
    schema = f"group {state.schema['group'].dataType.simpleString()}, product array<double>"
    for row in state.select("group", "x", "y", "mean").mapInPandas(partial, schema).toLocalIterator():
        product = np.array(row.product)
        side = round(len(product) ** 0.5)
        found[row.group] = found.get(row.group, 0) + product.reshape(side, side)
    return found


def turned(state: DataFrame, column: str, matrices: dict[object, np.ndarray]) -> DataFrame:
    """``group``, ``term``, ``mean`` and ``x``: each group's rows of ``column`` times its matrix."""
    def turn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, rows in batch.groupby("group"):
                yield rows[["group", "term", "mean"]].assign(x=list(np.stack(rows[column]) @ matrices[group]))

    schema = f"group {state.schema['group'].dataType.simpleString()}, term string, mean double, x array<double>"
    return state.select("group", "term", "mean", column).mapInPandas(turn, schema)


def inverse_root(product: np.ndarray) -> np.ndarray:
    """A matrix that makes columns with this product orthonormal; columns that depend on the others become zero."""
    values, vectors = np.linalg.eigh((product + product.T) / 2)
    kept = values > max(values.max(), 0) * 1e-13
    return vectors * np.where(kept, 1 / np.sqrt(np.where(kept, values, 1)), 0)


class Rounds:
    """Tables of an iteration in a folder of this run.  Each is removed, with the shuffles behind it, once the next one is written."""

    def __init__(self, spark: SparkSession):
        self.spark, self.root, self.count = spark, work_dir(spark, "component_rounds"), 0

    def next(self, df: DataFrame) -> DataFrame:
        kept = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(f"{self.root}/{self.count}")
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, kept)
        if self.count:
            former = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{self.count - 1}")
            former.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(former, True)
        self.count += 1
        return self.spark.read.schema(df.schema).parquet(f"{self.root}/{self.count - 1}")


def solved_in_blocks(lines: DataFrame, k: int, words: int) -> DataFrame:
    """Components of groups of any size; ``lines`` has ``group``, ``terms`` and ``lines`` (of the group)."""
    width = 3 * k + 10
    dealt = lines.withColumn("block", F.pmod(F.hash(F.monotonically_increasing_id()), F.ceil(F.col("lines") / BLOCK_LINES)).cast("int")).checkpoint()
    counts = dealt.select("group", "block", "lines", F.explode("terms").alias("term"))
    used = counts.select("group", "block", "term").distinct().checkpoint()
    rounds = Rounds(lines.sparkSession)
    basis = rounds.next(counts.groupBy("group", "term").agg((F.count("*") / F.first("lines")).alias("mean"))
                        .withColumn("x", F.transform(F.sequence(F.lit(1), F.lit(width)), lambda j: F.xxhash64("term", j) / F.lit(2.0 ** 63))))
    total = {r.group: r.lines for r in dealt.select("group", "lines").distinct().collect()}
    product = f"group {lines.schema['group'].dataType.simpleString()}, term string, y array<double>"
    before: dict = {}
    for number in range(1, MAX_ROUNDS + 1):
        sent = used.join(basis, ["group", "term"]).select(F.col("group").alias("of"), F.col("block").alias("to"), "term", "x")
        partial = dealt.groupBy("group", "block").cogroup(sent.groupBy("of", "to")).applyInArrow(block_product, product)
        image = partial.groupBy("group", "term").agg(F.array(*[F.sum(F.col("y")[j]) for j in range(width)]).alias("y"))
        state = rounds.next(basis.join(image, ["group", "term"]))
        values, ahead, final = {}, {}, {}
        for group, sums in small_products(state).items():
            # Centring takes the lines times the mean times its product with the basis from every row.
            xx, xy, yy = sums[:width, :width], sums[:width, width:-1], sums[width:-1, width:-1]
            mx, my, mm = sums[-1, :width], sums[-1, width:-1], sums[-1, -1]
            n = total[group]
            xy = xy - n * np.outer(mx, mx)
            yy = yy - n * (np.outer(my, mx) + np.outer(mx, my)) + n * n * mm * np.outer(mx, mx)
            root = inverse_root(xx)
            squares, vectors = np.linalg.eigh(root.T @ (xy + xy.T) @ root / 2)
            order = np.argsort(-squares)[:k]
            values[group], final[group] = np.sqrt(np.maximum(squares[order], 0)), (root @ vectors)[:, order]
            onward = inverse_root(yy)
            ahead[group] = np.r_[onward, [-n * mx @ onward]]
        if number == MAX_ROUNDS or before and all(np.allclose(values[g], before[g], rtol=1e-11, atol=1e-9) for g in values):
            break
        before = values
        # The centred image is y less the mean times ``n * mx``, which the mean as one more column takes care of.
        basis = rounds.next(turned(state.withColumn("y", F.concat("y", F.array("mean"))), "y", ahead))
    spread = turned(state, "x", final).select("group", "term", F.posexplode("x").alias("place", "load"))
    strongest = spread.groupBy("group", "place").agg(F.signum(F.min_by("load", F.struct(-F.round(F.abs("load"), 9), "term"))).alias("sign"))
    by_load = Window.partitionBy("group", "place").orderBy(F.desc(F.round(F.col("load") * F.col("sign"), 9)), "term")
    top = (spread.join(strongest, ["group", "place"]).withColumn("rank", F.row_number().over(by_load)).where(F.col("rank") <= words)
           .groupBy("group", "place").agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("t")))
    rows = [(g, j, float(v)) for g, found in values.items() for j, v in enumerate(found) if v > max(found[0] * 1e-7, 1e-7)]
    known = lines.sparkSession.createDataFrame(rows, f"group {lines.schema['group'].dataType.simpleString()}, place int, singular_value double")
    return known.join(top, ["group", "place"]).select("group", (F.col("place") + 1).alias("component"), "singular_value", F.col("t.term").alias("top_terms"))


def line_components(lines: DataFrame, group: str, k: int, words: int) -> DataFrame:
    """``group``, ``component`` (from 1), ``singular_value`` and ``top_terms`` of each group's line-by-term counts.

    ``lines`` has the group and ``terms`` (an array).  Every column of the counts is centred by its mean.  A
    component's largest loading is positive; its ``words`` terms with the largest loadings come first, ties by term.
    Lines without terms count for the means.
    """
    # Lines repeat a small vocabulary, which Parquet stores in a fraction of a checkpoint's size.
    path = work_dir(lines.sparkSession, "component_lines")
    lines.select(F.col(group).alias("group"), "terms").write.parquet(path)
    named = lines.sparkSession.read.parquet(path)
    sizes = named.groupBy("group").agg(F.count("*").alias("lines")).checkpoint()
    large = sizes.where(F.col("lines") > LINES_AT_ONCE)
    schema = f"group {named.schema['group'].dataType.simpleString()}, component int, singular_value double, top_terms array<string>"
    found = named.join(large, "group", "left_anti").groupBy("group").applyInArrow(solved_at_once(k, words), schema)
    if not large.isEmpty():
        found = found.unionByName(solved_in_blocks(named.join(large, "group"), k, words))
    return found.withColumnRenamed("group", group)
