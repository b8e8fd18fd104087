"""Scoring texts for toxicity with a learned lexicon that tolerates misspelling.

The lexicon (words, and stems that any ending may follow) is learned from
labelled texts and kept in a trie.  Words of a text run through the trie and the
Levenshtein automaton of one edit at once: a state is the set of trie nodes
reachable so far, each with its edits, and is computed when first needed.
Around every hit a window of words tells quotation (quote marks, verbs of
reporting) from abuse.  A logistic regression turns the hits into a score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

#: Labelled documents used for learning, at most; chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
#: Terms the lexicon holds, at most; the strongest ones.
LEXICON_TERMS = 3_000
#: Evidence (log-likelihood ratio) that a term needs for the lexicon.
MIN_EVIDENCE = 18.0
STEM_LENGTHS = (4, 5, 6, 7)
#: Shorter words, and shorter stems, must match exactly; one edit of a short stem would meet too many words.
MIN_FUZZY_LENGTH, MIN_FUZZY_STEM = 4, 7
#: Weights of the log hit counts before any label is seen: misspelled terms count like exact ones, quoted ones little.
PRIOR_WEIGHTS = (0.0, 8.0, 8.0, 1.0, 1.0)
#: Words looked at on each side of a hit.
CONTEXT_WORDS = 6
QUOTE_MARKS = "\"“”„«»"
REPORTING = frozenset("said says called quoted quote wrote writes reported alleged word term zitat sagte schrieb dit écrit dijo escribió".split())
TOXIC_FROM = 0.3
#: Words remembered before a task forgets them all.
REMEMBERED = 200_000
EDGES = ".,;:!?()[]{}'`*_~-–—…" + QUOTE_MARKS


class Lexicon(dict):
    """Maps a word to 0 (no term), 1 (a term) or 2 (within one edit of a term); answers are remembered.

    ``terms`` ending in ``*`` are stems.  Words of fewer than ``MIN_FUZZY_LENGTH``
    letters and stems of fewer than ``MIN_FUZZY_STEM`` match exactly only.  Words in
    ``ordinary`` are no misspellings.
    """

    def __init__(self, terms: list[str], ordinary: Iterable[str] = ()):
        super().__init__()
        self.ordinary = frozenset(ordinary)
        #: Trie nodes: children by letter, whether a word or stem ends here (1, 2), the same for those long enough for edits, whether one of these comes by.
        self.children: list[dict[str, int]] = [{}]
        self.ends, self.near_ends, self.fuzzy = [0], [0], [False]
        for term in terms:
            node, word, end = 0, term.rstrip("*"), 2 if term.endswith("*") else 1
            long = len(word) >= (MIN_FUZZY_STEM if end == 2 else MIN_FUZZY_LENGTH)
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(0)
                    self.near_ends.append(0)
                    self.fuzzy.append(False)
                self.fuzzy[node] |= long
                node = self.children[node][letter]
            self.fuzzy[node] |= long
            self.ends[node] = max(self.ends[node], end)
            self.near_ends[node] = max(self.near_ends[node], end * long)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        #: Per state, 1 or 2 if a word that ends here is a term or near one, else 3; and the same for any word that comes by.
        self.whole: list[int] = []
        self.stems: list[int] = []
        self.start = self.state({(0, 0)})

    def state(self, nodes: set[tuple[int, int]]) -> int:
        """The number of a state; a term letter missing from the text is skipped here."""
        nodes |= {(child, 1) for node, edits in nodes if not edits for child in self.children[node].values() if self.fuzzy[child]}
        key = frozenset(n for n in nodes if not n[1] or (n[0], 0) not in nodes)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.steps.append({})
            ended = [(end, 1 + edits) for node, edits in key if (end := (self.near_ends if edits else self.ends)[node])]
            self.whole.append(min((verdict for _, verdict in ended), default=3))
            self.stems.append(min((verdict for end, verdict in ended if end == 2), default=3))
        return self.states[key]

    def step(self, state: int, letter: str) -> int:
        nodes = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                nodes.add((self.children[node][letter], edits))
            if not edits and self.fuzzy[node]:
                nodes.add((node, 1))  # a letter too many
                nodes |= {(child, 1) for child in self.children[node].values() if self.fuzzy[child]}  # another letter
        self.steps[state][letter] = to = self.state(nodes) if nodes else -1
        return to

    def __missing__(self, raw: str) -> int:
        state, best, word = self.start, 3, raw.strip(EDGES)
        for letter in word:
            to = self.steps[state].get(letter)
            state = self.step(state, letter) if to is None else to
            if state < 0:
                break
            best = min(best, self.stems[state])
            if best == 1:
                break
        else:
            best = min(best, self.whole[state])
        self[raw] = verdict = 0 if best == 2 and word in self.ordinary else best % 3
        return verdict


def count_hits(text: str | None, lexicon: Lexicon) -> tuple[int, int, int, int]:
    """Exact and misspelled terms outside quotations, then within them."""
    if len(lexicon) > REMEMBERED:
        lexicon.clear()
    words = (text or "").lower().split()
    verdicts = list(map(lexicon.__getitem__, words))
    counts = [0, 0, 0, 0]
    if any(verdicts):
        for at, verdict in enumerate(verdicts):
            if verdict:
                near = words[max(0, at - CONTEXT_WORDS):at + CONTEXT_WORDS + 1]
                marks = sum(word.count(mark) for word in near for mark in QUOTE_MARKS)
                quoted = marks >= 2 or (marks and words[at][0] in QUOTE_MARKS) or any(word.strip(EDGES) in REPORTING for word in near)
                counts[verdict - 1 + 2 * bool(quoted)] += 1
    return tuple(counts)


@dataclass
class ToxicityModel:
    """A lexicon, ordinary words that look like misspelled terms, and the weights of the hits."""

    terms: list[str]
    ordinary: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(5))

    def hits(self, text: str | Column) -> Column:
        """``array<int>`` of the four hit counts of a text."""
        terms, ordinary = self.terms, self.ordinary

        @F.pandas_udf("array<int>")
        def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            lexicon = Lexicon(terms, ordinary)  # one per task, so what it remembers goes with the task
            for texts in batches:
                yield pd.Series([count_hits(t, lexicon) for t in texts])

        return counted(text)

    def score(self, hits: Column) -> Column:
        """From 0 to 1, higher for texts likelier to be labelled toxic."""
        total = F.lit(float(self.weights[0]))
        for i, weight in enumerate(self.weights[1:]):
            total = total + F.log1p(hits[i].cast("double")) * float(weight)
        return 1 / (1 + F.exp(-total))


def word_forms(word: str) -> Column:
    """The word itself and its stems, marked by ``*``."""
    return F.array_compact(F.array(word, *[F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*"))) for n in STEM_LENGTHS]))


def held_words(labelled: DataFrame) -> DataFrame:
    """``toxic``, ``doc`` and ``word``, once for every word of three letters or more that a text holds."""
    words = F.array_distinct(F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.btrim(w, F.lit(EDGES))))
    return (labelled.select("toxic", F.xxhash64("text").alias("doc"), words.alias("words")).select("toxic", "doc", F.explode("words").alias("word"))
            .where(F.length("word") >= 3))


def ordinary_words(labelled: DataFrame, terms: list[str]) -> list[str]:
    """Words within one edit of a term that more clean than toxic texts hold."""

    @F.pandas_udf("boolean")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = Lexicon(terms)
        for words in batches:
            yield words.map(lexicon.__missing__) == 2
            lexicon.clear()

    clean = held_words(labelled).groupBy("word").agg(F.avg("toxic").alias("share")).where("share < 0.5").select("word")
    return sorted(r.word for r in clean.where(near("word")).collect())


def learn_terms(labelled: DataFrame, limit: int = LEXICON_TERMS) -> list[str]:
    """Words and stems that toxic texts hold far more often than others; ``labelled`` has ``text`` and ``toxic``.

    A term joins the lexicon only if it explains a toxic text that no stronger
    term does.  Chance words that copies of a toxic text share stay out.  The
    words behind a stem follow, so that their misspellings are found too.
    """
    held = held_words(labelled)
    totals = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).first()
    if not totals.texts or not totals.toxic or totals.toxic == totals.texts:
        return []
    terms = (held.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
             .select("toxic", "texts", F.explode(word_forms("word")).alias("term"))
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"), F.count("*").alias("forms")))
    share = totals.toxic / totals.texts
    clean = F.col("texts") - F.col("toxic")
    evidence = 2 * (F.col("toxic") * F.log(F.col("toxic") / F.col("texts") / share)
                    + F.when(clean > 0, clean * F.log(clean / F.col("texts") / (1 - share))).otherwise(0))
    strong = (terms.where((F.col("toxic") >= 0.7 * F.col("texts")) & (~F.endswith("term", F.lit("*")) | (F.col("forms") >= 3)))
              .withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
              .orderBy(F.desc("evidence"), "term").limit(limit).checkpoint())
    explained = (held.where("toxic = 1").select("doc", F.explode(word_forms("word")).alias("term")).join(F.broadcast(strong), "term")
                 .groupBy("doc").agg(F.array_sort(F.collect_set(F.struct((-F.col("evidence")).alias("e"), "term"))).alias("terms")).collect())
    holders: dict[tuple[float, str], set[int]] = {}
    for row in explained:
        for term in row.terms:
            holders.setdefault(tuple(term), set()).add(row.doc)
    kept, seen = [], set()
    for (_, term), docs in sorted(holders.items()):
        if not docs <= seen:
            kept.append(term)
            seen |= docs
    stems = labelled.sparkSession.createDataFrame([(t,) for t in kept if t.endswith("*")], "term string")
    whole = (held.groupBy("word").agg(F.avg("toxic").alias("share")).where("share >= 0.7").select("word", F.explode(word_forms("word")).alias("term"))
             .join(F.broadcast(stems), "term").select("word").distinct().collect())
    return kept + sorted({r.word for r in whole} - set(kept))


def fit_weights(hits: np.ndarray, toxic: np.ndarray, rows: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Logistic regression by Newton's method on log hit counts, drawn to the prior weights; ``rows`` is how often each line occurs."""
    x = np.c_[np.ones(len(hits)), np.log1p(hits)]
    prior = np.array(PRIOR_WEIGHTS)
    weights = np.array([-5.0, *prior[1:]])
    penalty = ridge * np.eye(x.shape[1])
    penalty[0, 0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x * (rows * p * (1 - p))[:, None]).T @ x + penalty, x.T @ (rows * (toxic - p)) - penalty @ (weights - prior))
        weights = weights + np.clip(change, -3, 3)
        if np.abs(change).max() < 1e-8:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learns lexicon and weights from the labelled documents (``doc_id``, ``text``; ``doc_id``, ``toxic``), ``limit`` at most.

    Without both kinds of labels the model has no terms and scores everything 0.01.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    model = ToxicityModel(learn_terms(sample))
    if not model.terms:
        model.weights[0] = np.log(0.01 / 0.99)
        return model
    model.ordinary = ordinary_words(sample, model.terms)
    seen = sample.select("toxic", model.hits("text").alias("hits")).groupBy("hits", "toxic").count().collect()
    model.weights = fit_weights(np.array([r.hits for r in seen], float), np.array([r.toxic for r in seen], float), np.array([r["count"] for r in seen], float))
    return model


def held_out(doc_id: str | Column) -> Column:
    """Whether a document belongs to the quarter that is kept from learning."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; learned from the labels outside the held-out quarter."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, folder, "labels").where(~held_out("doc_id")))
    scored = docs.select("doc_id", model.hits("text").alias("hits")).withColumn("score", model.score(F.col("hits")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "hits")
