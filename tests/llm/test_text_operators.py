"""SimHash, encoding, toxicity, host rules, URL filter and vector search on small made-up rows."""

from __future__ import annotations

import json
import os
import random

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from quarry.llm.bpe import BpeCodec, TokenAutomaton
from quarry.llm.components import connected_components
from quarry.llm.host_rules import host_verdicts, text_counts, with_text_counts
from quarry.llm.simhash import near_duplicates, near_links, simhash
from quarry.llm.toxicity import Lexicon, ToxicityModel, count_hits, train
from quarry.llm.url_filter import judge_urls
from quarry.llm.vector_search import nearest

ODD_TEXTS = [None, "", " \n\t", "a", "ΑΣ ΣΑΣ İstanbul ǅ ﬁ é café\x85x \x1c\x1d 12½²３ 中文字", "<|endoftext|>Hello<|startoftext|> don't I'LL we'Re !!!???",
             "a" * 3000, "!?" * 2000, "hahahahaha mmmmm llll rrrr anananan", "\U0001F600‍\U0001F469 ß ẞ K", "word " * 20_000]


def roots_of(nodes, linked) -> dict:
    """Smallest member of every node's component, by plain search."""
    root = {}
    for start in sorted(nodes):
        reach = [start] if start not in root else []
        while reach:
            one = reach.pop()
            if one not in root:
                root[one] = start
                reach += [n for n in nodes if n not in root and linked(one, n)]
    return root


def test_fingerprint_is_the_majority_of_shingle_bits():
    text = "One two\tTHREE four\nfive two three four É"
    words = "one two three four five two three four É".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    assert simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash("One Two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_near_fingerprints_connect_like_all_pairs(spark):
    rng = random.Random(3)
    values = {0, 7, (1 << 64) - 1}
    for _ in range(12):
        base = rng.getrandbits(64)
        for _ in range(60):  # dense groups, some far enough from each other to need a chain
            base ^= sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 5)))
            values.add(base)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = near_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"))
    got = {r.node: r.root for r in connected_components(links).collect()}
    values = {signed(v) for v in values}
    expected = roots_of(values, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 3)
    assert {v: got.get(v, v) for v in values} == expected


def test_near_duplicates_of_odd_rows(spark):
    docs = list(enumerate(ODD_TEXTS)) + [(100, "a"), (101, "a"), (None, "a"), (102, None)]
    rows = near_duplicates(spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, fingerprint int"), "doc_id", "text").collect()
    assert len(rows) == len(docs)
    component = {r.doc_id: r.component_id for r in rows}
    assert component[100] == component[101] == component[None] == 3 and component[102] == component[1] == component[2] == 0


def test_long_chain_is_one_component(spark):
    links = spark.range(1, 200).selectExpr("id AS a", "id + 1 AS b")
    assert {r.root for r in connected_components(links).collect()} == {1}
    assert connected_components(links.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_tokenizer(spark, tokenizer_file, tables):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    codec = BpeCodec(spark, tokenizer_file)
    encoded = codec.encode(df, "text", ["doc_id"], decoded=True)
    assert encoded.where(codec.decode("ids") != encoded.decoded).count() == 0
    rows = encoded.collect()
    reference = Tokenizer.from_file(tokenizer_file)
    for r in rows:
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == reference.decode(ids, skip_special_tokens=False), texts[r.doc_id]


def test_automaton_follows_merge_order():
    """A made-up vocabulary in which the order of merges decides: every word against merging step by step."""
    merges = [("b", "c"), ("a", "b"), ("a", "a"), ("ab", "a"), ("aa", "bc"), ("a", "c</w>"), ("aba", "b")]
    symbols = [*"abc", *(s + "</w>" for s in "abc")]
    vocab = {t: i for i, t in enumerate(symbols + [a + b for a, b in merges])}
    automaton = TokenAutomaton(json.dumps({"model": {"vocab": vocab, "merges": merges, "end_of_word_suffix": "</w>"}, "added_tokens": []}))

    def merged(word):
        parts = [*word[:-1], word[-1] + "</w>"]
        for a, b in merges:
            i = 0
            while i < len(parts) - 1:
                if (parts[i], parts[i + 1]) == (a, b):
                    parts[i:i + 2] = [a + b]
                i += 1
        return parts

    rng = random.Random(1)
    for _ in range(2000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 12)))
        assert [automaton.labels[i] for i in automaton.encode_word(word)] == merged(word), word


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lexicon_accepts_what_is_one_edit_away():
    terms = ["abcabca", "bbbbbbbb", "cab", "acacaca"]
    lexicon, rng = Lexicon(terms), random.Random(5)
    for _ in range(4000):
        word = list(rng.choice(terms)) if rng.random() < 0.8 else []
        for _ in range(rng.randrange(4)):
            word[rng.randrange(len(word) + 1):][:1] and word.pop(rng.randrange(len(word))) if rng.random() < 0.4 else word.insert(rng.randrange(len(word) + 1), rng.choice("abc"))
        word = "".join(word)
        near = min([edits(word, t) for t in terms if len(t) >= 7 or word == t] or [9])
        assert lexicon[word] == (near + 1 if near < 2 else 0), word
    assert Lexicon(["scoun*"])["scoundrels,"] == 1 and Lexicon([])["x"] == 0


def test_quoted_terms_count_apart():
    lexicon = Lexicon(["blockhead"])
    assert count_hits("you are a blockhead, a real blokhead", lexicon) == (1, 1, 0, 0)
    assert count_hits('He said the word "blockhead" in court', lexicon) == (0, 0, 1, 0)
    assert count_hits(None, lexicon) == (0, 0, 0, 0)


def test_toxicity_is_learned_and_held_out(spark):
    """Made-up labels: texts with one of three insults are toxic."""
    rng = random.Random(2)
    plain = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(900):
        words = rng.choices(plain, k=30)
        toxic = i % 6 == 0
        if toxic:
            words[rng.randrange(30)] = rng.choice(["blockhead", "numbskull", "dimwitted"])
        rows.append((i, " ".join(words), int(toxic)))
    df = spark.createDataFrame(rows + [(2000, None, None), (None, "x", 1)], "doc_id long, text string, toxic int")
    model = train(df.drop("toxic"), df.where("doc_id % 4 <> 2").select("doc_id", "toxic"))
    hits = df.select("doc_id", "toxic", model.hits("text").alias("hits"))
    wrong = hits.withColumn("score", model.score(hits.hits)).where("doc_id < 900 AND (score >= 0.3) <> (toxic = 1)")
    assert set(model.terms) <= {"blockhead", "numbskull", "dimwitted"} | {t for t in model.terms if t.endswith("*")} and wrong.count() == 0
    misspelled = spark.createDataFrame([("w1 w2 blockhaed blokhead w3",)], "text string").select(model.hits("text").alias("hits"))
    assert misspelled.select(model.score(misspelled.hits)).first()[0] >= 0.3
    assert isinstance(train(df, df.limit(0)), ToxicityModel)


def labelled_texts(spark, insults: list[str], ordinary: str = "w0"):
    """Made-up labels: every sixth text holds an insult and is toxic; every third other text holds the ordinary word."""
    rng, rows = random.Random(3), []
    for i in range(900):
        words = rng.choices([f"w{j}" for j in range(300)], k=30)
        words[rng.randrange(30)] = rng.choice(insults) if i % 6 == 0 else ordinary if i % 3 == 0 else "w1"
        rows.append((i, " ".join(words), int(i % 6 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def scores(spark, model: ToxicityModel, words: list[str]) -> dict:
    df = spark.createDataFrame([(w, f"w1 w2 {w} w3") for w in words], "word string, text string").select("word", model.hits("text").alias("hits"))
    return {r.word: r.score for r in df.select("word", model.score(df.hits).alias("score")).collect()}


def test_short_terms_are_found_misspelled(spark):
    df = labelled_texts(spark, ["idiot", "moron", "scum"], "oron")
    found = scores(spark, train(df, df), ["idot", "idiiot", "morom", "scun", "oron", "w4"])
    assert {w for w, score in found.items() if score >= 0.3} == {"idot", "idiiot", "morom", "scun"}


def test_terms_with_several_forms_are_found_misspelled(spark):
    df = labelled_texts(spark, ["blockhead", "blockheads", "blockheaded"])
    found = scores(spark, train(df, df), ["blokhead", "lbockheads", "blockhead", "bleak"])
    assert {w for w, score in found.items() if score >= 0.3} == {"blokhead", "blockhead"}


def test_text_counts_against_plain_definitions():
    rng = random.Random(4)
    for text in [*(t or "" for t in ODD_TEXTS[:9]), *(" ".join(rng.choices(["a", "b", "c#", "d\n", "\n"], k=rng.randrange(40))) for _ in range(300))]:
        words = [w for w in __import__("re").split(r"[\x20\x09-\x0D]+", text) if w]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(runs) < 1000 else None
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        repeated = sum(x in lines[:i] for i, x in enumerate(lines))
        got = text_counts(text)
        assert got[:4] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated)
        assert covered is None or got[4] == len(covered)


def test_small_hosts_are_not_condemned(spark):
    good = "several different words make up this text number {} and it goes on " + " ".join(f"v{i}" for i in range(60))
    rows = [(i, good.format(i), "good") for i in range(200)] + [(300 + i, "short", "bad") for i in range(200)] + [(600, "short", "tiny"), (601, None, None)]
    judged = with_text_counts(spark.createDataFrame(rows, "doc_id long, text string, host string"), "text")
    verdict = {r["__host"]: r.host_failed for r in host_verdicts(judged, "host", "base_failed").collect()}
    assert verdict["+bad"] and not verdict["+good"] and not verdict["+tiny"] and not verdict["-"]
    assert host_verdicts(judged.limit(0), "host", "base_failed").count() == 0


def test_urls(spark):
    urls = {"http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"), "http://b.net/": ("b.net", "/", "net/", "block"),
            "http://xnet/": ("xnet", "/", None, "allow"), "https://q.org/fr/": ("q.org", "/fr/", "org/fr/", "allow"),
            "http://c.com?u=http://z.net/": ("c.com", "", None, "allow"), "http://my-porn.com/a": ("my-porn.com", "/a", None, "block"),
            "http://sussex.com/sextant": ("sussex.com", "/sextant", None, "allow"), "http://free.com/casino": ("free.com", "/casino", None, "block"),
            "http://free.com/free": ("free.com", "/free", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    df = spark.createDataFrame([(u, "x") for u in urls], "url string, host string")
    rows = judge_urls(df, "url").collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert judge_urls(df.limit(0), "url").count() == 0


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 16)).round(4)
    vectors[100:900] = vectors[100]  # one vector many times
    rows = [(i, [float(x) for x in v], 0.0) for i, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [None] * 16), (None, [1.0] * 16)]
    df = spark.createDataFrame(rows + [(i, v, 0.0) for i, v in odd], "vec_id long, embedding array<double>, score double")
    got = {}
    for r in nearest(df.where("vec_id % 20 = 0"), df, 20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 3000, 20):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = sorted((i for i in range(3000) if i != q), key=lambda i: (-scores[i], i))[:20]
        hits += len(set(best) & set(got[q]))
    assert hits / (150 * 20) >= 0.9 and set(got) == set(range(0, 3000, 20))
    assert got[200] == [i for i in range(100, 121) if i != 200][:20]
    assert nearest(df.limit(0), df, 20).count() == 0


def test_one_short_vector_drops_no_others(spark):
    """Made-up vectors, the first of them cut short."""
    rows = [(0, [1.0])] + [(i, [1.0, float(i)]) for i in range(1, 6)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    assert {r.query_id for r in nearest(df, df, 2).collect()} == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_forest_finds_nine_of_ten_neighbours(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder, "embeddings.parquet")
    vectors = spark.read.parquet(path).where("embedding IS NOT NULL AND size(embedding) = 64 AND NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
                                             " AND exists(embedding, x -> x <> 0)").dropDuplicates(["vec_id"])
    rows = vectors.select("vec_id", "embedding").toPandas()
    ids, held = rows.vec_id.to_numpy(), np.stack(rows.embedding).astype(float)
    asked = ids % 20 == 0
    scores = np.where(ids[asked][:, None] == ids, -np.inf, held[asked] @ held.T)
    best = {q: set(ids[np.argsort(-s)[:20]]) for q, s in zip(ids[asked], scores)}
    found = nearest(vectors.where("vec_id % 20 = 0"), vectors, 20).toPandas().groupby("query_id").vec_id.agg(set)
    assert all(len(found[q]) == 20 for q in best)
    assert sum(len(best[q] & found[q]) for q in best) >= 0.95 * 20 * len(best)


def test_equal_vectors_do_not_crowd_out_others(spark):
    draw = np.random.default_rng(2)
    rows = [(i * 3 + j, v) for i, v in enumerate(draw.standard_normal((20, 8)).tolist()) for j in range(3)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert {r["count"] for r in nearest(df, df, 20).groupBy("query_id").count().collect()} == {20}


def test_url_terms_equal_a_plain_search(spark):
    from quarry.llm.url_filter import SOFT_TERMS, STRICT_TERMS

    draw = random.Random(8)
    parts = [*STRICT_TERMS[::3], *SOFT_TERMS[::3], "x", "news", "Porn", "expert", "2"]
    urls = ["http://" + "".join(draw.choice(parts) + draw.choice(["", "-", "/", ".", "?q=", "#"]) for _ in range(draw.randrange(1, 7))) for _ in range(400)]
    urls += ["http://shop.test/en/free?ref=x", None, ""]

    def hits(url, terms):
        text = (url or "").lower().split("?")[0].split("#")[0]
        at = [(t, i) for t in terms for i in range(len(text)) if text.startswith(t, i)]
        return [t for t, i in at if not text[max(0, i - 1):i].isalnum() and not text[i + len(t):i + len(t) + 1].isalnum()]

    got = judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id long, url string"), "url", rules=()).collect()
    for r in got:
        strict, soft = hits(urls[r.id], STRICT_TERMS), set(hits(urls[r.id], SOFT_TERMS))
        assert (r.strict_hits, r.soft_hits, r.verdict) == (len(strict), len(soft), "block" if strict or len(soft) >= 2 else "allow"), urls[r.id]
