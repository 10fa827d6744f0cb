"""Log-likelihood of whole documents under a gated recurrent language model."""
from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, map_rows, numbered_words, run_starts, signed

HIDDEN = 8
#: Tokens that the model tells apart at most, and the slots they are looked up in, 24 bytes each. The
#: others are one class, in which their own counts decide; these are joined.
FREQUENT, SLOTS = 1 << 17, 1 << 19
#: Rows of weights in each piece in which the tasks hand on what they learn.
PIECE = 128
#: Tokens through which the loss is propagated back at a time; the state runs on from window to window.
WINDOW = 16
#: Decisions of the tree that are computed at a time, so that they stay in the processor's cache.
BLOCK = 1 << 16
#: No word can hold a blank, so this stands for the end of a text.
END = b"\n"


class CodeTree:
    """Binary tree over classes by their counts, so that a class of share p is about -log2(p) decisions deep.

    Classes are ranked by depth. Those below a decision then follow each other, and so do those deeper than any level.
    """

    def __init__(self, counts: np.ndarray) -> None:
        order = np.argsort(-counts, kind="stable")
        depths = np.sort(_code_lengths(counts[order[::-1]].tolist()))
        self.depth = int(depths[-1])
        self.ranks = np.empty(len(counts), np.int64)
        self.ranks[order] = np.arange(len(counts))
        widths = 1 << (self.depth - depths)
        self.codes = np.cumsum(widths) - widths
        #: Per level, the first rank that is deeper, and what turns the start of a code into the number of its decision.
        self.firsts, self.offsets, self.odds, made = [], [], np.zeros(len(counts) - 1), 0
        ranked = counts[order]
        for level in range(self.depth):
            first = int(np.searchsorted(depths, level, side="right"))
            least = int(self.codes[first]) >> (self.depth - level)
            self.firsts.append(first)
            self.offsets.append(made - least)
            nodes, right = self.decisions(self.codes[first:], level, made - least)
            count = (1 << level) - least
            ones, both = np.bincount(nodes - made, ranked[first:] * right), np.bincount(nodes - made, ranked[first:])
            self.odds[made:made + count] = np.log(ones / (both - ones))
            made += count
        self.firsts, self.offsets = np.array(self.firsts, np.int64), np.array(self.offsets, np.int64)

    def decisions(self, codes: np.ndarray, levels: np.ndarray | int, offsets: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Number of the decision that each code takes at its level, which has this offset, and 1 where it turns right."""
        turns = codes >> (self.depth - 1 - levels)
        return (turns >> 1) + offsets, turns & 1


def _code_lengths(counts: list[float]) -> list[int]:
    """Depth of each class in a Huffman tree over ascending ``counts``."""
    n, leaf, inner = len(counts), 0, len(counts)
    weights, above = list(counts), [0] * (2 * n - 1)
    for new in range(n, 2 * n - 1):
        total = 0.0
        for _ in range(2):
            if leaf < n and (inner == new or weights[leaf] <= weights[inner]):
                least, leaf = leaf, leaf + 1
            else:
                least, inner = inner, inner + 1
            above[least] = new
            total += weights[least]
        weights.append(total)
    depths = [0] * (2 * n - 1)
    for node in range(2 * n - 3, -1, -1):
        depths[node] = depths[above[node]] + 1
    return depths[:n]


class GatedModel:
    """A GRU over token ids with a tree-structured softmax, trained by truncated backpropagation."""

    def __init__(self, counts: np.ndarray, rare: float, seed: int = 3) -> None:
        """``counts`` of the tokens told apart, by id, and of all ``rare`` ones, whose id follows, shape the tree."""
        rng = np.random.default_rng(seed)
        self.others = len(counts)
        self.tree = CodeTree(np.maximum(np.append(counts, rare), 0.5))
        normal = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        self.weights = {
            "embed": normal(self.others + 2, HIDDEN), "input": normal(HIDDEN, 3 * HIDDEN), "gates": normal(HIDDEN, 2 * HIDDEN),
            "state": normal(HIDDEN, HIDDEN), "bias": np.zeros((1, 3 * HIDDEN), np.float32),
            # The last column is the bias of each decision.
            "tree": np.column_stack([np.zeros((self.others, HIDDEN)), self.tree.odds]).astype(np.float32),
        }
        self.moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        #: How often each row of the weights was updated.
        self.updates = {name: np.zeros(len(w), np.float32) for name, w in self.weights.items()}
        self.steps = 0

    def run(self, inputs: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, dict]:
        """States after each input, and what backpropagation needs. ``inputs`` has a row per step, and the results a column per text."""
        w, (steps, lanes) = self.weights, inputs.shape
        embedded = w["embed"].take(inputs, 0).transpose(0, 2, 1).copy()
        driven = w["input"].T @ embedded
        driven += w["bias"].T
        states = np.empty((steps + 1, HIDDEN, lanes), np.float32)
        gates, fresh = np.empty((steps, 2 * HIDDEN, lanes), np.float32), np.empty((steps, HIDDEN, lanes), np.float32)
        states[0] = state.T
        to_gates, to_state = w["gates"].T.copy(), w["state"].T.copy()
        for before, after, drive, gate, new in zip(states, states[1:], driven, gates, fresh):
            turned = to_gates @ before
            turned += drive[:2 * HIDDEN]
            np.exp(np.negative(turned, out=turned), out=turned)
            turned += 1
            gate[:] = np.reciprocal(turned, out=turned)
            turned = to_state @ (gate[HIDDEN:] * before)
            turned += drive[2 * HIDDEN:]
            new[:] = np.tanh(turned, out=turned)
            np.subtract(before, new, out=after)
            after *= gate[:HIDDEN]
            after += new
        return states, {"embedded": embedded, "gates": gates, "fresh": fresh}

    def predict(self, states: np.ndarray, targets: np.ndarray, gradients: dict | None = None,
                touched: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each target, and the loss gradient of its state if ``gradients`` are wanted."""
        weights, tree, count = self.weights["tree"], self.tree, len(targets)
        ranks = tree.ranks[targets]
        order = np.argsort(ranks)
        ranks = ranks[order]
        codes, some = tree.codes[ranks], np.ones((count, HIDDEN + 1), states.dtype)
        some[:, :HIDDEN] = states[order]
        logs, back = np.zeros(count, np.float32), np.zeros_like(some)
        rows, moves = [np.zeros(0, np.int64)], [np.zeros((0, HIDDEN + 1), some.dtype)]
        firsts = np.searchsorted(ranks, tree.firsts)
        firsts = firsts[firsts < count]
        together = BLOCK // max(count, 1) + 1
        for level in range(0, len(firsts), together):
            # The targets that are deeper than each of these levels, level by level, so that equal decisions follow each other.
            starts = firsts[level:level + together]
            sizes = count - starts
            ends = np.cumsum(sizes)
            at = np.arange(ends[-1]) + np.repeat(count - ends, sizes)
            levels = np.arange(level, level + len(starts))
            nodes, right = tree.decisions(codes[at], np.repeat(levels, sizes), np.repeat(tree.offsets[levels], sizes))
            own, here = weights.take(nodes, 0), some.take(at, 0)
            scores = np.einsum("ij,ij->i", own, here)
            right = right.astype(bool)
            np.negative(scores, out=scores, where=right)
            against = np.exp(np.minimum(scores, 60, out=scores), out=scores)
            either = 1 + against
            lost = np.log(either)
            if gradients is not None:
                wrong = np.divide(against, either, out=against)
                np.negative(wrong, out=wrong, where=right)
                own *= wrong[:, None]
                here *= wrong[:, None]
                runs = run_starts(nodes)
                rows.append(nodes[runs])
                moves.append(np.add.reduceat(here, runs))
            for start, size, end in zip(starts.tolist(), sizes.tolist(), ends.tolist()):
                logs[start:] -= lost[end - size:end]
                if gradients is not None:
                    back[start:] += own[end - size:end]
        if gradients is not None:
            touched["tree"], gradients["tree"] = np.concatenate(rows), np.concatenate(moves)
        out, into = np.empty_like(logs), np.empty_like(states)
        out[order], into[order] = logs, back[:, :HIDDEN]
        return out, into

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients of the summed loss over one window, the state after it, and its log-likelihood."""
        out, touched, state, total = self.touched_gradients(inputs, targets, state)
        for name, rows in touched.items():
            full = np.zeros_like(self.weights[name])
            full[rows] = out[name]
            out[name] = full
        return out, state, total

    def touched_gradients(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray) -> tuple[dict, dict, np.ndarray, float]:
        """As ``gradients``, but of large weights only the rows that the window uses, whose numbers come second."""
        w, out, touched = self.weights, {}, {}
        states, kept = self.run(inputs, state)
        known = targets >= 0
        logs, back = self.predict(states[1:].transpose(0, 2, 1)[known], targets[known], out, touched)
        steps, lanes = inputs.shape
        into = np.zeros((steps, lanes, HIDDEN), np.float32)
        into[known] = back
        into = into.transpose(0, 2, 1).copy()
        before, fresh, gates = states[:-1], kept["fresh"], kept["gates"]
        update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        # How far each part of a step moves with the state after it.
        by_fresh = (1 - update) * (1 - fresh * fresh)
        by_gates = gates * (1 - gates)
        by_gates[:, :HIDDEN] *= before - fresh
        by_gates[:, HIDDEN:] *= before
        driven, d_state = np.empty((steps, 3 * HIDDEN, lanes), np.float32), np.zeros((HIDDEN, lanes), np.float32)
        for t in range(steps - 1, -1, -1):
            drive = driven[t]
            d_state += into[t]
            np.multiply(d_state, by_fresh[t], out=drive[2 * HIDDEN:])
            d_reset = w["state"] @ drive[2 * HIDDEN:]
            np.multiply(d_state, by_gates[t, :HIDDEN], out=drive[:HIDDEN])
            drive[HIDDEN:2 * HIDDEN] = d_reset * by_gates[t, HIDDEN:]
            d_state *= update[t]
            d_reset *= reset[t]
            d_state += d_reset
            d_state += (w["gates"] @ drive[:2 * HIDDEN]).astype(np.float32, copy=False)
        across = lambda values, gradients: (values @ gradients.transpose(0, 2, 1)).sum(0)
        out["gates"], out["state"] = across(before, driven[:, :2 * HIDDEN]), across(reset * before, driven[:, 2 * HIDDEN:])
        out["input"], out["bias"] = across(kept["embedded"], driven), driven.sum((0, 2))[None]
        ids = inputs.ravel()
        order = np.argsort(ids)
        ids = ids[order]
        starts = run_starts(ids)
        touched["embed"] = ids[starts]
        out["embed"] = np.add.reduceat((w["input"] @ driven).transpose(0, 2, 1).reshape(-1, HIDDEN).take(order, 0), starts)
        return out, touched, states[-1].T, float(logs.sum())

    def update(self, gradients: dict, touched: dict, count: int, rate: float) -> None:
        """One Adam step on the mean gradient of ``count`` tokens. Of large weights only the ``touched`` rows move."""
        self.steps += 1
        scale = rate * (1 - 0.99 ** self.steps) ** 0.5 / (1 - 0.9 ** self.steps)
        for name, gradient in gradients.items():
            weights = self.weights[name]
            if name not in self.moments:
                self.moments[name] = np.zeros_like(weights), np.zeros_like(weights)
            means, squares = self.moments[name]
            rows = touched[name] if name in touched else np.arange(len(weights))
            gradient = gradient / count
            mean, square = means.take(rows, 0) * 0.9, squares.take(rows, 0) * 0.99
            mean += 0.1 * gradient
            gradient *= gradient
            square += 0.01 * gradient
            means[rows], squares[rows] = mean, square
            np.sqrt(square, out=square)
            square += 1e-8
            mean /= square
            weights[rows] -= scale * mean
            self.updates[name][rows] += 1

    def read(self, texts: list[np.ndarray], rate: float | None = None) -> np.ndarray:
        """Natural log-likelihood of each text, rare tokens as one class; learns from the texts if ``rate`` is set.

        ``texts`` hold token ids. All texts advance together, window by
        window, and each carries its state along, whatever its length. Every window is learned from.
        """
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order])
        flat = np.concatenate([np.zeros(0, np.int64), *(texts[i] for i in order)])
        starts = np.cumsum(lengths) - lengths
        total, state = np.zeros(len(texts)), np.zeros((len(texts), HIDDEN), np.float32)
        last = np.full(len(texts), self.others + 1)
        for at in range(0, int(lengths.max(initial=0)), WINDOW):
            lanes = int(np.searchsorted(-lengths, -at))
            steps = at + np.arange(min(WINDOW, int(lengths[0]) - at))[:, None]
            inside = steps < lengths[:lanes]
            targets = np.where(inside, flat[np.where(inside, starts[:lanes] + steps, 0)], -1)
            inputs = np.maximum(np.concatenate([last[None, :lanes], targets[:-1]]), 0)
            last = targets[-1]
            if rate is None:
                states, _ = self.run(inputs, state[:lanes])
                logs = np.zeros(targets.shape)
                logs[inside] = self.predict(states[1:].transpose(0, 2, 1)[inside], targets[inside])[0]
                total[:lanes] += logs.sum(0)
                state = states[-1].T
            else:
                gradients, touched, state, _ = self.touched_gradients(inputs, targets, state[:lanes])
                self.update(gradients, touched, int(inside.sum()), rate * min(1.0, int(inside.sum()) / 2000))
        out = np.zeros(len(texts))
        out[order] = total
        return out


class Vocabulary:
    """Frequent tokens by hash, with their counts and model ids.

    Every token has one slot. Of tokens with the same slot only the most frequent stays.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray) -> None:
        """Takes the tokens in descending order of their counts."""
        slots, first = np.unique(hashes & (SLOTS - 1), return_index=True)
        self.hashes, self.counts, self.ids = np.zeros(SLOTS, np.int64), np.full(SLOTS, -1), np.full(SLOTS, len(slots))
        self.hashes[slots], self.counts[slots] = hashes[first], counts[first]
        self.ids[slots[np.argsort(first)]] = np.arange(len(slots))
        self.modelled = counts[np.sort(first)].astype(float)

    def look_up(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, model id and count of each token; the count is -1 if it is not held here."""
        return self.look_up_all([text])[0]

    def look_up_all(self, texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """As ``look_up``, for each text."""
        out = []
        for hashes, tokens, ends in _tokens(texts):
            slots = hashes & (SLOTS - 1)
            found = (self.hashes[slots] == hashes) & (self.counts[slots] > 0)
            ids, counts = np.where(found, self.ids[slots], len(self.modelled)), np.where(found, self.counts[slots], -1)
            hashes, ids, counts = hashes[tokens], ids[tokens], counts[tokens]
            out += [(hashes[start:end], ids[start:end], counts[start:end]) for start, end in zip([0, *ends], ends)]
        return out


def _tokens(texts: list[str | None], together: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray, list[int]]]:
    """For some texts at a time: hashes of their different tokens, the number of each token among these, and where each text ends."""
    for start in range(0, len(texts), together):
        # As words are in lower case, a capital letter can stand for the end of a text.
        some = [(text or "").encode("utf-8", "replace").lower() for text in texts[start:start + together]]
        words, tokens = numbered_words(b" E ".join([*some, b""]))
        end = pc.index(words, "E").as_py()
        hashes = hash_words(words.cast(pa.large_binary()).to_numpy(zero_copy_only=False))
        hashes[end] = hash_words([END])[0]
        yield signed(hashes), tokens, (np.flatnonzero(tokens == end) + 1).tolist()


def score_documents(docs: DataFrame, rounds: int = 3, rate: float = 0.02) -> DataFrame:
    """Scores every document with a model that learns from the rows where ``held_out`` is false.

    Tokens are words with A-Z in lower case, then one end. Returns one row per row of ``docs`` with
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``, the log10
    probability under smoothed token frequencies, and ``score``, that under the recurrent model. The model
    predicts frequent tokens one by one and all others as a class, in which their smoothed frequencies decide.
    A null or empty text is one end. With nothing to learn from, all tokens are unknown.

    Training reads each learning document once, in ``rounds`` parts. In each part every task trains on its
    documents from the same start, and what they learn is averaged by updates.
    """
    docs = docs.select("doc_id", "held_out", "text", F.xxhash64("doc_id", "text").alias("row"))
    learning = docs.where("not held_out")
    counts = stored(map_rows(learning.select("text"), _count_tokens, "token long, n long", slice_rows=10_000)
                    .groupBy("token").agg(F.sum("n").alias("n")))
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(FREQUENT).toPandas()
    vocabulary = Vocabulary(top["token"].to_numpy(np.int64), top["n"].to_numpy(np.int64))
    rare = tokens - vocabulary.modelled.sum()
    model = GatedModel(vocabulary.modelled, rare)
    for part in range(rounds):
        _train_round(learning.where(F.pmod("row", F.lit(rounds)) == part).select("text"), vocabulary, model, rate)

    base_log, rare_log = np.log10(tokens + 0.5 * (distinct + 1)), np.log10(rare + 0.5 * (distinct - len(vocabulary.modelled) + 1))

    def score(rows: pa.RecordBatch) -> dict:
        found = vocabulary.look_up_all(rows["text"].to_pylist())
        logs = model.read([ids for _, ids, _ in found]) / np.log(10)
        seen = [np.log10(counts[counts >= 0] + 0.5).sum() for _, _, counts in found]
        return {"doc_id": rows["doc_id"], "held_out": rows["held_out"], "row": rows["row"],
                "n_tokens": [len(ids) for _, ids, _ in found], "n_known": [int((counts >= 0).sum()) for _, _, counts in found],
                "base": [float(s - base_log * len(ids)) for s, (_, ids, _) in zip(seen, found)],
                "model": [float(a - rare_log * (counts < 0).sum()) for a, (_, _, counts) in zip(logs, found)],
                "others": [hashes[counts < 0] for hashes, _, counts in found]}

    scored = stored(map_rows(docs, score, "doc_id long, held_out boolean, row long, n_tokens long, n_known long, "
                                          "base double, model double, others array<long>", slice_rows=4000))
    others = (scored.select("row", F.explode("others").alias("token")).join(counts, "token", "left")
              .groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("logs"), F.count("n").alias("known")))
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))
    others = others.join(copies, "row").select("row", (F.col("logs") / F.col("copies")).alias("logs"),
                                               (F.col("known") / F.col("copies")).cast("long").alias("known"))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).alias("train_tokens"), (F.col("base") + logs).alias("base_score"), (F.col("model") + logs).alias("score"))


def _count_tokens(rows: pa.RecordBatch) -> dict:
    found = [(hashes, np.bincount(tokens)) for hashes, tokens, _ in _tokens(rows["text"].to_pylist())]
    tokens, counts = (np.concatenate(values) for values in zip((np.zeros(0, np.int64), np.zeros(0, np.int64)), *found))
    order = np.argsort(tokens)
    starts = run_starts(tokens[order])
    return {"token": tokens[order][starts], "n": np.add.reduceat(counts[order], starts) if len(starts) else counts}


def _train_round(texts: DataFrame, vocabulary: Vocabulary, model: GatedModel, rate: float) -> None:
    """Moves each row of the weights of ``model`` by the mean of how far the tasks that use it move it, weighted by their updates."""
    schema = "name string, at long, rows binary, updates binary, moves binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = {name: w.copy() for name, w in model.weights.items()}
        for batch in batches:
            model.read([ids for _, ids, _ in vocabulary.look_up_all(batch["text"].to_pylist())], rate)
        yield pieces({(name, at): (model.updates[name][at:at + PIECE], w[at:at + PIECE] - before[name][at:at + PIECE])
                      for name, w in model.weights.items() for at in range(0, len(w), PIECE)})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                rows, updates, moves = read_piece(**row)
                if (row["name"], row["at"]) not in totals:
                    totals[row["name"], row["at"]] = np.zeros(PIECE), np.zeros((PIECE, moves.shape[1]))
                count, total = totals[row["name"], row["at"]]
                count[rows] += updates
                total[rows] += moves * updates[:, None]
        yield pieces({key: (count, total / np.maximum(count, 1)[:, None]) for key, (count, total) in totals.items()})

    def pieces(found: dict[tuple, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        out = []
        for (name, at), (updates, moves) in found.items():
            rows = np.flatnonzero(updates)
            if len(rows):
                out.append({"name": name, "at": at, "rows": rows.astype(np.uint8).tobytes(), "updates": updates[rows].astype(np.float32).tobytes(),
                            "moves": moves[rows].astype(np.float16).tobytes()})
        return pa.RecordBatch.from_pylist(out, arrow_schema)

    def read_piece(rows: bytes, updates: bytes, moves: bytes, **_) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = np.frombuffer(rows, np.uint8).astype(np.int64)
        return rows, np.frombuffer(updates, np.float32), np.frombuffer(moves, np.float16).reshape(len(rows), -1).astype(np.float32)

    learned = texts.mapInArrow(train, schema).repartition(16, "name", "at").mapInArrow(average, schema)
    for row in learned.collect():
        rows, _, moves = read_piece(**row.asDict())
        model.weights[row.name][row.at + rows] += moves
