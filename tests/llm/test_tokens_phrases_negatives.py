"""Token ids, phrases and hard negatives against plain versions, on small rows that the tests build, odd ones included."""
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from modaflow.llm import byte_bpe, collocations
from modaflow.llm.hard_negatives import VectorTree, hard_negatives

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")
with_vocabulary = pytest.mark.skipif(not os.path.exists(RANKS), reason="no vocabulary file")


# ---------------------------------------------------------------- tokens

def random_texts():
    rng = random.Random(2)
    alphabets = ["ab", "etaoin shrdlu", "aeiouéßñ .,'", "東京大阪 ", "=-_ \t\n", "0123456789.,", "  \x1c\x85 a1"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(1, 80))) for _ in range(400)]
    return texts + ["", "I'm sure they'll say 'so'  \n\n", "<|endoftext|>", "a" * 50_000, " " * 5_000 + "x", "👩‍🚀 é", "\x00\x01"]


@with_vocabulary
def test_tokens_equal_the_public_encoder_and_decode_to_the_text(spark):
    public = tiktoken.Encoding("public", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    texts = random_texts() + [None]
    tokens = byte_bpe.ByteBpe(spark, RANKS)
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string")
    rows = docs.select("doc_id", tokens.encode("text").alias("found")).select("doc_id", "found", tokens.decode("found").alias("back"))
    found = {row.doc_id: row for row in rows.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert found[i].found == (None if text is None else public.encode_ordinary(text))
        assert found[i].back == (None if text is None else text.encode())


@with_vocabulary
def test_tokens_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "text string").select(byte_bpe.ByteBpe(spark, RANKS).encode("text").alias("ids"))
    assert docs.collect() == [] and docs.dtypes == [("ids", "array<int>")]


def test_search_steps_back_where_the_longest_token_is_wrong():
    letters = {bytes([byte]): byte for byte in range(256)}
    # "bc" merges first, so "abc" never becomes "ab" and "c", though "ab" is the longest token at its start.
    encoder = byte_bpe.PieceEncoder({**letters, b"bc": 256, b"ab": 257, b"bcd": 258})
    for text in (b"abc", b"abcd", b"ababcd", b"abab", b"cbcbcd"):
        assert encoder.encode(text) == encoder.merge(text)


def test_vocabulary_must_have_all_bytes(spark, scratch_dir):
    with open(f"{scratch_dir}/ranks", "w") as file:
        file.write("YQ== 0\n")
    with pytest.raises(ValueError, match="no token"):
        byte_bpe.ByteBpe(spark, f"{scratch_dir}/ranks")


# ---------------------------------------------------------------- phrases

def plain_phrases(rows, min_count, top):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for length in range(1, 5):
                counts[lang].update(tuple(words[i:i + length]) for i in range(len(words) - length + 1))
    out = []
    for lang, seen in counts.items():
        frequent = {phrase: a for phrase, a in seen.items() if len(phrase) > 1 and a >= min_count}
        inside = {phrase[i:j] for phrase, a in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                  if j - i < len(phrase) and 100 * a >= 80 * seen[phrase[i:j]]}
        scored = []
        for phrase, a in frequent.items():
            if phrase not in inside:
                score, k = min((2_000_000 * a // (seen[phrase[:k]] + seen[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up_texts():
    rng = random.Random(8)
    words = ["New", "york", "city", "hall", "é", "en", "de", "a", "b", " ", "x1"]
    rows = [("".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ". ", "\n"]) for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "de", None])) for _ in range(150)]
    rows += [("new york city " * 3_000, "en"), ("once upon a time", "en"), ("", "en"), (None, "en"), (None, None), ("und so weiter", "und")]
    return rows + [("the very same text, the very same text", "de")] * 12


@pytest.mark.parametrize("route_bytes", [10 ** 9, 3_000])
def test_phrases_equal_a_plain_count_however_they_are_routed(spark, monkeypatch, route_bytes):
    monkeypatch.setattr(collocations, "_ROUTE_BYTES", route_bytes)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows], "text string, lang string, phrase string, n int").repartition(3)
    found = collocations.collocations(docs, min_count=5, top=20)
    assert sorted(map(tuple, found.collect())) == plain_phrases(rows, 5, 20)


def test_phrases_of_a_length_are_counted_together():
    # One step per phrase length, however many phrases there are.
    rng = np.random.default_rng(5)
    columns = np.minimum(rng.geometric(0.3, (4, 20_000)) - 1, 30).astype(np.int32)
    for k in range(1, 4):
        columns[k] *= columns[k - 1] > 0
    times = rng.integers(1, 4, 20_000)
    shared = np.where(columns[0] == 17, 2, 0).astype(np.int8)
    steps = list(collocations.frequent_prefixes(columns, times, shared, 45))
    assert len(steps) == 4
    for length, (rows, counts) in enumerate(steps, 1):
        wanted = Counter()
        for phrase, n in zip(columns[:length].T.tolist(), times.tolist()):
            if phrase[-1]:
                wanted[tuple(phrase)] += n
        wanted = {phrase: n for phrase, n in wanted.items() if n >= 45 or phrase[0] == 17 and length <= 2}
        assert dict(zip(map(tuple, columns[:length, rows].T.tolist()), counts.tolist())) == wanted and len(rows) == len(wanted)


def test_phrases_of_an_empty_table(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, positives=5, negatives=3):
    vectors = {}
    for row, label, vector in rows:
        if label is not None and vector is not None and all(x is not None and np.isfinite(x) for x in vector):
            vectors[row] = label, [int(np.floor(256 * x)) for x in vector]
    out = []
    for anchor in (row for row in vectors if row % 10 == 0):
        own, query = vectors[anchor]
        ranked = sorted((-sum(a * b for a, b in zip(query, vector)), row) for row, (_, vector) in vectors.items() if row != anchor)
        for minus, positive in [pair for pair in ranked if vectors[pair[1]][0] == own][:positives]:
            window = [(score, row) for score, row in ranked if vectors[row][0] != own and 50 * -minus <= 100 * -score <= 95 * -minus]
            out += [(anchor, positive, rank, row, -minus, -score) for rank, (score, row) in enumerate(window[:negatives], 1)]
    return sorted(out)


def made_up_vectors():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 12))
    rows = [(i, int(rng.integers(4)), (centres[i % 6] + rng.normal(size=12) * 0.6).astype("float32").tolist()) for i in range(700)]
    rows += [(1000 + i, i % 3, rows[20][2]) for i in range(40)]  # copies tie
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.0] * 12, [1.0, -2.0], []]
    return rows + [(2000 + 10 * i, 1, vector) for i, vector in enumerate(odd)] + [(2100, None, rows[0][2])]


def test_negatives_equal_brute_force(spark):
    rows = made_up_vectors()
    table = spark.createDataFrame([(*row, 1) for row in rows + rows[:30]], "vec_id long, label int, embedding array<float>, score int")
    found = hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_negatives_of_empty_and_lonely_tables(spark):
    schema = "vec_id long, label int, embedding array<float>"
    for rows in ([], [(0, 1, [1.0])], [(0, None, None)]):
        assert hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect() == []


def test_tree_search_is_exact_over_many_boxes():
    rng = np.random.default_rng(5)
    vectors = rng.integers(-300, 300, (9_000, 3))
    labels = rng.integers(0, 3, len(vectors))
    tree = VectorTree(np.arange(len(vectors)), labels, vectors)
    for query in vectors[:40]:
        scores = vectors @ query
        windows = [(-np.inf, np.inf), (-5_000, 20_000), (10 ** 9, 10 ** 10)]
        wanted = [sorted((-int(s), i) for i, s in enumerate(scores) if low <= s <= high and labels[i] == 1)[:4] for low, high in windows]
        assert tree.best(query, tree.labels == 1, windows, 4) == [[(-s, i) for s, i in best] for best in wanted]
    large = VectorTree(np.arange(2), np.zeros(2, int), np.array([[2 ** 30, 1], [2 ** 30, 2]]))
    assert large.best(np.array([2 ** 30, 1]), np.ones(2, bool), [(-np.inf, np.inf)], 2) == [[(2 ** 60 + 2, 1), (2 ** 60 + 1, 0)]]
