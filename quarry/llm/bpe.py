"""Byte-pair encoding by a token automaton, and decoding from its arc labels.

The arcs of the automaton are tokens, its paths the correct encodings.  It
starts with one state that allows every base symbol.  Each merge (a, b) -> c, in
order, is a gadget (Berglund, Martens and van der Merwe, 2024): the state after
``a`` is replaced by a copy without an arc ``b``, and every state with an arc
``a`` gets an arc ``c`` to the state after ``b``.  A word has exactly one path
with its letters, found from left to right.

There is one state after each token.  It is stored as the arcs it lost itself and the
state it copied, since an arc ``c`` exists wherever ``a`` did when ``c`` was made.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from quarry.sources.tables import read_table

WHITE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: How a text is cut into words: contractions, runs of letters, single digits, runs of other symbols.
WORDS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
#: Words and arcs remembered before a task forgets them all.
REMEMBERED = 200_000
#: Texts whose ids are held at once, which bounds memory.
TEXTS_AT_ONCE = 100


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenAutomaton:
    """Encoder for vocabularies whose words end in ``</w>``, built from the text of a tokenizer file."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.ids: dict[str, int] = model["model"]["vocab"]
        self.end: str = model["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.labels = {i: t for t, i in (*self.ids.items(), *self.special.items())}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.words: dict[str, tuple[int, ...]] = {}
        self.arcs: dict[int, bool] = {}
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        made = {a + b for a, b in merges}
        base = [i for t, i in self.ids.items() if t not in made]
        #: For every arc, the first part of the merge that made it and the merge's number.
        self.grown_from = dict.fromkeys(base, (-1, 0))
        #: For the state after every arc, the state it copied and when.
        self.copied_from = dict.fromkeys(base, (-1, 0))
        #: Arcs that a state lost itself, and when.
        self.lost: dict[int, dict[int, int]] = {i: {} for i in base}
        for time, (first, second) in enumerate(merges):
            self.add_merge(self.ids[first], self.ids[second], self.ids[first + second], time)
        self.arc_ids = {t: i for t, i in self.ids.items() if i in self.lost}

    def add_merge(self, a: int, b: int, c: int, time: int) -> None:
        if a in self.lost and b in self.lost and self.allows(a, b):  # else earlier merges use up the symbols
            self.grown_from[c], self.copied_from[c], self.lost[c] = (a, time), (b, time), {}
            self.lost[a][b] = time

    def allows(self, token: int, following: int) -> bool:
        """Whether the state after ``token`` has an arc ``following``.

        It has not if it, or a state it copied, had lost the arc or a part the arc begins
        with by the time that the copy or the larger arc was made.
        """
        state, copied = token, len(self.ids)
        while state >= 0:
            lost, arc, grown = self.lost[state], following, len(self.ids)
            while lost and arc >= 0:
                time = lost.get(arc)
                if time is not None and time < copied and time <= grown:
                    return False
                arc, grown = self.grown_from[arc]
            state, copied = self.copied_from[state]
        return True

    def encode_word(self, word: str) -> tuple[int, ...]:
        """The path whose labels spell the word: every prefix has one last arc, which is looked up in turn."""
        text = word if word.isascii() and word.isprintable() else "".join([self.symbols[b] for b in word.encode()])
        size, ids, arcs = len(text), self.arc_ids, self.arcs
        last, back = [-1] * (size + 1), [0] * (size + 1)
        for stop in range(1, size + 1):
            for start in range(stop - 1, -1, -1):
                token = ids.get(text[start:stop] if stop < size else text[start:] + self.end)
                if token is None:
                    continue
                if start:
                    arc = last[start] << 32 | token
                    if arc not in arcs:
                        self.look_up(arc)
                    if not arcs[arc]:
                        continue
                last[stop], back[stop] = token, start
                break
        path, stop = [], size
        while stop:
            path.append(last[stop])
            stop = back[stop]
        return tuple(reversed(path))

    def look_up(self, arc: int) -> None:
        """Enters in the table whether the token in the lower half of ``arc`` may follow the one in the upper half."""
        if len(self.arcs) >= REMEMBERED:
            self.arcs.clear()
        self.arcs[arc] = self.allows(arc >> 32, arc & 0xFFFFFFFF)

    def encode(self, text: str | None) -> list[int]:
        """Token ids of the text; NULL and empty texts have none.  Names of special tokens in it are those tokens."""
        ids: list[tuple[int, ...]] = []
        for part in self.special_split.split(text or "") if self.special_split else [text or ""]:
            if part in self.special:
                ids.append((self.special[part],))
                continue
            # U+03A3 has another lower case at the end of a word, which the vocabulary does not use.
            words = WORDS.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            for word in set(words).difference(self.words):
                self.words[word] = self.encode_word(word)
            ids += map(self.words.__getitem__, words)
        return list(chain.from_iterable(ids))


@lru_cache(maxsize=2)
def automaton_of(definition: str) -> TokenAutomaton:
    """One automaton per worker process; compiling it takes half a second."""
    return TokenAutomaton(definition)


@lru_cache(maxsize=2)
def labels_of(definition: str) -> pa.Array:
    """The label of every id; decoding needs no automaton."""
    model = json.loads(definition)
    labels = {i: t for t, i in model["model"]["vocab"].items()} | {t["id"]: t["content"] for t in model["added_tokens"]}
    return pa.array([labels.get(i) for i in range(max(labels) + 1)])


def decode_lists(lists: pa.Array, labels: pa.Array) -> pa.Array:
    """The labels of each list's ids, joined by a space."""
    lists = pc.fill_null(lists, [])
    offsets = np.r_[0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))].astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), labels.take(lists.flatten())), " ")


class BpeCodec:
    """Encodes texts and decodes ids with one tokenizer file, which the driver reads."""

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as f:
            self.definition = spark.sparkContext.broadcast(f.read())

    def encode(self, df: DataFrame, text: str, keep: list[str], decoded: bool = False) -> DataFrame:
        """The columns ``keep`` of ``df`` and ``ids``; with ``decoded`` also the text that the ids stand for.

        NULL and empty texts have no ids.  Texts pass through in small groups,
        so memory doesn't grow with the size of a partition.
        """
        definition = self.definition

        def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton, labels = automaton_of(definition.value), labels_of(definition.value)
            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    *kept, texts = batch.slice(at, TEXTS_AT_ONCE).columns
                    ids = pa.array([automaton.encode(t.as_py()) for t in texts], pa.list_(pa.int32()))
                    found = [*kept, ids, *([decode_lists(ids, labels)] if decoded else [])]
                    yield pa.RecordBatch.from_arrays(found, names)
            automaton.words.clear()

        rows = df.select(*keep, F.col(text).alias("__text"))
        schema = StructType([*rows.schema.fields[:-1], StructField("ids", ArrayType(IntegerType())), *([StructField("decoded", StringType())] if decoded else [])])
        names = schema.names
        return rows.mapInArrow(encoded, schema)

    def decode(self, ids: str | Column) -> Column:
        """The labels of the ids, joined by a space; ids outside the vocabulary have no label, NULL gives an empty text."""
        definition = self.definition

        @F.arrow_udf("string")
        def decoded(lists: pa.Array) -> pa.Array:
            return decode_lists(lists, labels_of(definition.value))

        return decoded(ids)


def round_trip(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of ids and decoded text for every document.

    The file defaults to the 49k-word vocabulary in the folder that TOKENIZER_DIR names.
    """
    codec = BpeCodec(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokens = codec.encode(read_table(spark, folder, "documents"), "text", ["doc_id"], decoded=True)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
