"""Each corpus operator against a plain version, on small rows that the tests build, odd ones included."""
import math
import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from modaflow.llm import (components, contextual_pii, divergence, fair_queue, hyper_language, jaccard_tiles, line_runs,
                          passage_chains, queries, recurrent_lm, resampling, string_tiling)

SCHEMA = "doc_id long, text string, lang string, source string, size string, kept string, held_out boolean"


def words_of(text):
    return (text or "").encode().lower().split()


def made_up_documents():
    """Random words in two invented languages, with copies, edits, shared lines and odd rows."""
    rng = random.Random(4)
    vocabulary = {"aa": [f"ka{i}" for i in range(60)], "bb": [f"zo{i}x" for i in range(60)]}
    rows = []
    for i in range(60):
        lang = "aa" if i % 2 else "bb"
        words = rng.choices(vocabulary[lang], k=rng.choice([3, 12, 80, 150]))
        lines = [" ".join(words[at:at + 10]) for at in range(0, len(words), 10)]
        if i % 4 == 0:
            lines.insert(1, f"  Shared LINE {lang} ")
        rows.append((i, "\n".join(lines), lang, f"s{i % 3}"))
    for i, copied in enumerate([2, 2, 5, 7, 7, 7, 11]):
        words = rows[copied][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append((100 + i, " ".join(words) if i % 2 else rows[copied][1], rows[copied][2], "s0"))
    rows += [(200, None, None, None), (201, "", "aa", "s1"), (202, " \n\t\n ", None, "s1"), (None, "ka1 ka2 ka3 ka4", "aa", None),
             (203, "É ß 東京 \x1c  ", "bb", "s2"), (204, "ka1 " * 30_000, "aa", "s2"), rows[3], rows[3]]
    return [(*row, "x", "y", False) for row in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components_of_paths_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200), (300, 300)]
    found = {row.node: row.root for row in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_lines_shared_by_many_documents_go(docs, empty):
    rows = made_up_documents()
    seen = Counter(key for row in rows for key in {line.strip(b" \t\n\v\f\r") for line in (row[1] or "").encode().lower().split(b"\n")} if key)
    wanted = Counter()
    for row in rows:
        lines = (row[1] or "").split("\n")
        kept = [line for line in lines if seen.get(line.encode().lower().strip(b" \t\n\v\f\r"), 0) < 5]
        wanted[row[0], "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    found = line_runs.drop_shared_lines(docs, min_docs=5, batches=6)
    assert Counter((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == wanted
    assert any(key[3] for key in wanted)
    assert line_runs.drop_shared_lines(empty).count() == 0


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(docs, empty, words, percent, monkeypatch):
    monkeypatch.setattr(jaccard_tiles, "TILE_SHINGLES", 200)  # so that small clusters are cut into tiles, too
    rows = made_up_documents()
    sets = []
    for row in rows:
        tokens = words_of(row[1])
        sets.append({tuple(tokens[i:i + words]) for i in range(max(len(tokens) - words + 1, 1))} if tokens else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((row[0] for row, other in zip(rows, group) if other == g and row[0] is not None), default=None) for g in group}
    wanted = Counter((row[0], len(s), smallest[g]) for row, s, g in zip(rows, sets, group))
    found = jaccard_tiles.near_duplicates(docs, words, percent)
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == wanted
    assert jaccard_tiles.near_duplicates(empty, words, percent).count() == 0


def test_mix_meets_targets_and_repeats(docs, empty):
    mixed = fair_queue.fair_mix(docs, queries.word_count("text")).collect()
    assert len(mixed) == docs.count() and all(0 <= row.copies <= 3 for row in mixed)
    for source in {row.source for row in mixed}:
        own = [row for row in mixed if row.source == source]
        assert own[0].source_size == sum(row.size for row in own)
        # Equal rows are taken together, and one document is there three times.
        assert abs(sum(row.size * row.copies for row in own) - own[0].target) <= 1.5 * max(row.size for row in own)
    again = fair_queue.fair_mix(docs.repartition(5), queries.word_count("text")).collect()
    assert Counter((r.doc_id, r.copies) for r in again) == Counter((r.doc_id, r.copies) for r in mixed)
    assert fair_queue.fair_mix(empty, queries.word_count("text")).count() == 0


def test_capped_targets_share_the_excess():
    assert fair_queue.capped_targets([10, 90, 0], [5, 2, 1], 3) == [30, 70, 0]
    assert fair_queue.capped_targets([50, 50], [1, 1], 3) == [50, 50]


def test_languages_are_told_apart(docs, empty):
    prototypes = hyper_language.language_prototypes(docs.where("doc_id % 3 > 0"))
    found = hyper_language.identify_language(docs, prototypes).where("doc_id % 3 = 0 and doc_id < 200").collect()
    assert all(row.lang_pred == row.lang for row in found)
    odd = {row.doc_id: row for row in hyper_language.identify_language(docs, prototypes).where("doc_id between 200 and 202").collect()}
    assert all(row.lang_pred == "und" and row.score == 0 for row in odd.values())
    assert hyper_language.identify_language(docs, hyper_language.language_prototypes(empty)).where("lang_pred <> 'und'").count() == 0


def test_quality_counts_and_divergence(docs, empty):
    for row in divergence.judge_documents(docs, divergence.language_references(docs)).collect():
        words = (row.text or "").encode().split()
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert (row.n_words, row.n_repeat_words, row.base_failed) == (len(words), len(repeated), failed)
        assert not (row.kept and failed)
    assert divergence.judge_documents(docs, divergence.language_references(empty)).count() == docs.count()


def test_resampling_rejects_what_the_target_never_says(spark):
    rng = random.Random(1)
    plain = [" ".join(rng.choices("the of and to in is it on".split(), k=40)) for _ in range(400)]
    rows = [(i, text + (" vile nasty awful rotten" if i % 5 == 0 else ""), i % 5 != 0 and i % 2 == 0) for i, text in enumerate(plain)]
    docs = spark.createDataFrame([*rows, (400, None, False), (401, "", False)], "doc_id long, text string, wanted boolean")
    kept = {r.doc_id: r.kept for r in resampling.resample(docs, resampling.importance_weights(docs)).collect()}
    assert not kept[400] and not kept[401]
    assert all(kept[i] == (i % 5 != 0) for i in range(400))


def test_fixed_personal_data_and_contexts(spark, empty):
    # All addresses and numbers are made up for the test.
    texts = [f"please write to person{i}@mail.example.com for details today" for i in range(8)]
    texts += ["please write to person_x(at)mail for details today", "host 10.0.0.256 or 10.0.0.25, card 4111 1111 1111 1111, call +1 (212) 555-0100.", None, ""]
    found = {r.doc_id: r for r in contextual_pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [found[9][f"n_{kind}"] for kind in contextual_pii.KINDS] == [0, 1, 1, 1]
    assert [tuple(span) for span in found[8].spans] == [(16, 0, 32)] and not found[8].base
    assert all(found[i].base == found[i].spans for i in (0, 9, 10, 11))
    assert contextual_pii.find_personal_data(empty).count() == 0


def test_reordered_benchmark_items_are_found(spark, docs, empty):
    item = [f"word{i}" for i in range(24)]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    moved = " ".join(["start", *item[12:], "between", *item[:12], "end"])
    tested = docs.select("doc_id", "text").union(spark.createDataFrame([(900, moved), (901, " ".join(item[:12]))], "doc_id long, text string"))
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in string_tiling.benchmark_leaks(tested, benchmark).collect()] == [(900, 1, 1.0, 2)]
    assert string_tiling.benchmark_leaks(empty, benchmark).count() == 0


def test_only_the_leaking_text_of_an_id_goes(spark, tmp_path):
    item = " ".join(f"word{i}" for i in range(24))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    leaking = [(None, f"start {item} end"), (7, item), (7, item.upper().replace(" ", "  "))]
    clean = [(None, "nothing to see"), (None, None), (7, "another text"), (8, "")]
    docs = spark.createDataFrame(leaking + clean, "doc_id long, text string")
    assert Counter(map(tuple, corpus_pipeline.drop_leaks(spark, docs, str(tmp_path)).collect())) == Counter(clean)


def test_edited_passages_are_found_in_place(spark, empty):
    rng = random.Random(9)
    passage = [f"p{i}" for i in range(90)]
    rows = []
    for i in range(12):
        edited = [word if at % 30 != 7 + i else "edit" for at, word in enumerate(passage)]
        rows.append((i, " ".join([f"q{rng.random()}" for _ in range(20)] + edited + [f"r{rng.random()}" for _ in range(20)])))
    rows += [(50, " ".join(f"u{i}" for i in range(200))), (51, None)]
    found = passage_chains.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id for r in found} | {r.other_id for r in found} == set(range(12))
    assert all(5 <= r.start <= r.end - 50 and r.end <= 125 for r in found)
    assert max(r.end - r.start for r in found) >= 70
    assert passage_chains.shared_passages(empty).count() == 0


@pytest.mark.parametrize("least", [3, 1000])
def test_repeats_are_found_whoever_holds_parts_of_them(spark, monkeypatch, least):
    monkeypatch.setattr(passage_chains, "FREQUENT_FROM", least)
    monkeypatch.setattr(passage_chains, "FIRST_SHARE", 2)
    rng = random.Random(3)
    other = lambda: " ".join(f"q{rng.random()}" for _ in range(20))
    rows = []
    for k in range(20):
        passage = [f"p{k}_{i}" for i in range(55)]
        parts = [passage[at:at + 42] for at in range(14)]
        rows += [(100 * k + i, " ".join([other(), *part, other()])) for i, part in enumerate([passage, passage, *parts])]
    found = passage_chains.shared_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) if r.doc_id < r.other_id else (r.other_id, r.doc_id) for r in found} == {(100 * k, 100 * k + 1) for k in range(20)}


def test_language_model_scores(docs, empty):
    marked = docs.withColumn("held_out", docs.doc_id.isNotNull() & (docs.doc_id % 5 == 1))
    counts, rows = Counter(), made_up_documents()
    tokens = lambda text: [*words_of(text), b"\n"]
    for row in rows:
        if row[0] is None or row[0] % 5 != 1:
            counts.update(tokens(row[1]))
    total = math.log10(counts.total() + 0.5 * (len(counts) + 1))
    wanted = Counter((row[0], len(tokens(row[1])), sum(counts[t] > 0 for t in tokens(row[1])),
                      round(sum(math.log10(counts[t] + 0.5) - total for t in tokens(row[1])), 4)) for row in rows)
    found = recurrent_lm.score_documents(marked).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in found) == wanted
    assert recurrent_lm.score_documents(empty).count() == 0


def test_model_learns_what_follows_what():
    rng = np.random.default_rng(2)
    texts = [(np.arange(60) * step + start) % 20 for step, start in zip(rng.integers(1, 3, 600), rng.integers(0, 20, 600))]
    model = recurrent_lm.GatedModel(np.full(20, 100.0), 1.0)
    before = model.read(texts[500:]).sum()
    for _ in range(40):
        model.read(texts[:500], 0.05)
    assert model.read(texts[500:]).sum() > 0.7 * before


def test_every_part_of_a_text_is_learned_from():
    # Tokens 10 to 19 stand only after the first 16 places.
    texts = [np.concatenate([np.arange(16) % 10, 10 + np.arange(30) % 10])] * 50
    model = recurrent_lm.GatedModel(np.full(20, 100.0), 1.0)
    old = model.weights["embed"].copy()
    for _ in range(2):  # the first time, output weights are still zero and inputs learn nothing
        model.read(texts, 0.05)
    assert (model.weights["embed"][:20] != old[:20]).any(axis=1).all()


def test_thousands_of_words_are_told_apart():
    words = [f"w{i}" for i in range(5000)]
    hashes = recurrent_lm.hash_words([word.encode() for word in words]).view(np.int64)
    vocabulary = recurrent_lm.Vocabulary(hashes, np.arange(5000, 0, -1))
    ids = vocabulary.look_up(" ".join(words))[1]
    assert len(set(ids.tolist())) > 4900  # a few words share a slot
    model = recurrent_lm.GatedModel(vocabulary.modelled, 70.0)
    model.read([ids] * 3, 0.05)
    every = np.arange(len(vocabulary.modelled) + 1)
    state = np.full((len(every), recurrent_lm.HIDDEN), 0.4, np.float32)
    assert np.exp(model.predict(state, every)[0].astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_texts_are_looked_up_together(monkeypatch):
    texts = [None, "", "  E e\tÉ \x1c end\n", "a b a E " * 300, "\n", "a b"] * 200
    words = recurrent_lm.hash_words([b"a", b"b", recurrent_lm.END]).view(np.int64)
    vocabulary, hashed = recurrent_lm.Vocabulary(words, np.array([9, 5, 3])), []
    plain = recurrent_lm.hash_words
    monkeypatch.setattr(recurrent_lm, "hash_words", lambda some: hashed.extend(some) or plain(some))
    found = vocabulary.look_up_all(texts)
    assert len(hashed) < 50  # each different word once for many texts
    for text, (hashes, ids, counts) in zip(texts, found, strict=True):
        tokens = [*words_of(text), recurrent_lm.END]
        assert hashes.tolist() == plain(tokens).view(np.int64).tolist()
        assert counts.tolist() == [{b"a": 9, b"b": 5, recurrent_lm.END: 3}.get(token, -1) for token in tokens]
        assert ids.tolist() == [{b"a": 0, b"b": 1, recurrent_lm.END: 2}.get(token, 3) for token in tokens]


def test_few_tokens_take_all_decisions_at_once(monkeypatch):
    model, calls = recurrent_lm.GatedModel(np.arange(900, 0, -1.0), 500.0), []
    plain = recurrent_lm.CodeTree.decisions
    monkeypatch.setattr(recurrent_lm.CodeTree, "decisions", lambda *args: calls.append(1) or plain(*args))
    model.predict(np.zeros((20, recurrent_lm.HIDDEN), np.float32), np.arange(20) * 40)
    assert len(calls) == 1 and model.tree.depth > 5


def test_context_tells_which_of_many_words_follow(spark):
    # Made-up texts in two languages of 1,500 equally frequent words each.
    rng = random.Random(8)
    rows = [(i, " ".join(f"{'ab'[i % 2]}{rng.randrange(1500)}" for _ in range(150)), i % 10 > 7) for i in range(1500)]
    found = recurrent_lm.score_documents(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").coalesce(1)).where("held_out").collect()
    assert sum(r.score - r.base_score for r in found) > 0.1 * sum(r.n_tokens for r in found)


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = recurrent_lm.GatedModel(np.arange(900, 0, -1.0), 500.0)
    model.weights = {name: rng.standard_normal(w.shape) * 0.3 for name, w in model.weights.items()}
    inputs, targets, state = rng.integers(0, 901, (5, 7)), rng.integers(0, 901, (5, 7)), rng.standard_normal((7, recurrent_lm.HIDDEN))
    gradients = model.gradients(inputs, targets, state)[0]
    for name, weights in model.weights.items():
        at = np.unravel_index(np.argmax(np.abs(gradients[name])), weights.shape)
        old, losses = weights[at], []
        for step in (1e-2, -1e-2):
            weights[at] = old + step
            losses.append(-model.gradients(inputs, targets, state)[2])
        weights[at] = old
        assert gradients[name][at] == pytest.approx((losses[0] - losses[1]) / 2e-2, rel=1e-3)


def test_frequent_seeds_give_the_same_passages(spark, monkeypatch):
    rng = random.Random(6)
    passages = [[f"p{k}_{i}" for i in range(70)] for k in range(2)]
    rows = [(i, " ".join([f"q{rng.random()}" for _ in range(9)] + passages[i % 3 % 2])) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = []
    for least in (1, 1000):
        monkeypatch.setattr(passage_chains, "FREQUENT_FROM", least)
        monkeypatch.setattr(passage_chains, "FIRST_SHARE", 4)
        found.append(Counter(map(tuple, passage_chains.shared_passages(docs).collect())))
    assert found[0] == found[1] and len({row[0] for row in found[0]}) >= 88


def test_edited_passages_of_frequent_phrases_are_found(spark, monkeypatch):
    # Made-up texts: every phrase is in many documents, but only two have the same phrases in a row, with other words between them.
    rng = random.Random(7)
    phrases = [[f"p{k}_{i}" for i in range(14)] for k in range(30)]
    other = lambda: [f"q{rng.random()}" for _ in range(25)]
    rows = [(1000 + i, " ".join(other() + phrases[i % 30] + other())) for i in range(900)]
    for k in range(6):
        for side in "ab":
            passage = [word for phrase in phrases[5 * k:5 * k + 5] for word in [*phrase, f"edit{side}{rng.random()}"]]
            rows.append((10 * k + (side == "b"), " ".join(other() + passage + other())))
    docs, found = spark.createDataFrame(rows, "doc_id long, text string"), []
    for least in (2, 10 ** 9):
        monkeypatch.setattr(passage_chains, "FREQUENT_FROM", least)
        monkeypatch.setattr(passage_chains, "FIRST_SHARE", 2)
        found.append({tuple(sorted((r.doc_id, r.other_id))) for r in passage_chains.shared_passages(docs).collect()})
    assert found[0] == found[1] and len(found[0]) >= 3
