"""Benchmark search among frequent phrases, language references, and input columns named like helper columns."""
import random

import pytest

import corpus_pipeline
from modaflow.llm import divergence, fair_queue, hyper_language, line_runs, queries, string_tiling
from modaflow.llm.text import hash_words

PHRASE = "which of the following is true about".split()


def brute_leaks(texts, items, min_match=5, min_coverage=0.6):
    """Greedy tiling of every text with every item, by comparing words."""
    found = {}
    for d, text in texts.items():
        for i, item in items.items():
            free_item, free_text = [True] * len(item), [True] * len(text)
            while True:
                best = (min_match - 1, 0, 0)
                for a in range(len(item)):
                    for b in range(len(text)):
                        n = 0
                        while a + n < len(item) and b + n < len(text) and item[a + n] == text[b + n] and free_item[a + n] and free_text[b + n]:
                            n += 1
                        if n > best[0]:
                            best = (n, a, b)
                n, a, b = best
                if n < min_match:
                    break
                free_item[a:a + n], free_text[b:b + n] = [False] * n, [False] * n
            coverage = free_item.count(False) / len(item)
            if coverage >= min_coverage:
                found[d, i] = coverage
    return found


def test_frequent_phrases_lose_no_leak(spark):
    # Made-up items and texts. All have the phrase; some items hold little else, some texts hold parts of items in another order.
    rng = random.Random(8)
    items = {i: PHRASE + [f"w{rng.randrange(12)}" for _ in range(rng.choice([0, 3, 6, 15]))] for i in range(12)}
    texts = {}
    for d in range(60):
        parts = [PHRASE]
        for item in rng.sample(list(items.values()), 2):
            cut = rng.randrange(len(item))
            parts += [item[cut:], item[:cut]] if rng.random() < 0.7 else [[f"x{rng.randrange(99)}"] * 3]
        rng.shuffle(parts)
        texts[d] = [word for part in parts for word in part]
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(words)) for i, words in items.items()], "item_id long, text string")
    found = string_tiling.benchmark_leaks(docs, benchmark).collect()
    expected = brute_leaks(texts, items)
    assert {(r.doc_id, r.item_id) for r in found} == set(expected) and len(found) == len(expected) > 20


def test_a_phrase_that_all_texts_have_leads_to_no_item():
    item = hash_words([word.encode() for word in PHRASE + [f"w{i}" for i in range(18)]])
    seeds = string_tiling.signed(string_tiling.ngram_hashes(item, 5)).tolist()
    assert string_tiling.telling_seeds(item, dict.fromkeys(seeds[:3], 10 ** 6), 5, 0.6) == []
    telling = string_tiling.telling_seeds(item, {seed: 10 ** 6 if i < 3 else 1 for i, seed in enumerate(seeds)}, 5, 0.6)
    assert telling and not set(telling) & set(seeds[:3])


def test_junk_cannot_vouch_for_itself(spark):
    # Made-up texts: sound ones in one language, and junk under a label of its own or none.
    rng = random.Random(2)
    sound = [(i, " ".join(rng.choices("the of and to in is it on as by we he".split(), k=90)) + ".", "aa") for i in range(30)]
    junk = " ".join(f"{rng.random()}#%" for _ in range(90))
    docs = spark.createDataFrame([*sound, (100, junk, "zz"), (101, junk, None)], "doc_id long, text string, lang string")
    judged = {r.doc_id: r for r in divergence.judge_documents(docs, divergence.language_references(docs, max_repeat_percent=100), max_repeat_percent=100).collect()}
    assert all(judged[i].kept for i in range(30))
    assert not judged[100].kept and judged[100].distance == judged[101].distance > 0.5
    few = docs.where("lang = 'zz'")
    assert divergence.language_references(few) is None


HELPERS = ["_doc", "_hash", "_text", "_text_hash", "_from", "_id", "_kept", "_shared", "_judged", "_found", "_good", "_Order", "_words"]


@pytest.fixture(scope="module")
def named(spark):
    rows = [(i, f"some words of text {i}\nand a line", "aa", "s", *[f"{name} {i}" for name in HELPERS]) for i in range(12)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in HELPERS))


@pytest.mark.parametrize("operator", [
    line_runs.drop_shared_lines, lambda docs: fair_queue.fair_mix(docs, queries.word_count("text")),
    lambda docs: hyper_language.identify_language(docs, hyper_language.language_prototypes(docs)),
    lambda docs: divergence.judge_documents(docs, None),
    lambda docs: corpus_pipeline.drop_lines(None, docs, ""), lambda docs: corpus_pipeline.drop_near_duplicates(None, docs, ""),
    lambda docs: corpus_pipeline.mix_sources(None, docs, "")],
    ids=["lines", "mix", "language", "rules", "line stage", "duplicate stage", "mix stage"])
def test_columns_named_like_helpers_stay(named, operator):
    rows = operator(named).collect()
    assert rows and all(row[name] == f"{name} {row.doc_id}" for row in rows for name in HELPERS)
