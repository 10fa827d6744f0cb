"""Personal data in texts: fixed patterns, and identifiers that stand where known ones stand."""
from __future__ import annotations

import re
import string
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, lower_words, map_rows, mix, signed

KINDS = ("email", "ip", "card", "phone")
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# An address inside a run of digits would also be found from the run's start, so only starts are tried: a long run takes linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Slots of the filter that tells which contexts are patterns, whatever their number: 2 MB.
FILTER_SLOTS = 1 << 24


def luhn_valid(digits: str) -> bool:
    """Whether the checksum of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(d * 2 - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each e-mail address: the mailbox letters before an ``@``, and the domain after it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_MAILBOX))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, place in ``KINDS`` and end of each e-mail, IP address, card and phone number, in order."""
    found = []
    found += [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = "".join(_DIGIT.findall(m[0]))
            if 12 <= len(digits) <= 19 and luhn_valid(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _contexts(hashes: np.ndarray) -> np.ndarray:
    """Hashes of three contexts for each gap: two words before, two words after, and one on each side.

    ``hashes`` has two rows of words to the left and two to the right, nearest words in the middle.
    """
    far_left, left, right, far_right = hashes
    a, b, c = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93), np.uint64(0xCA5A826395121157)
    return np.stack([mix(far_left * a + left * b + np.uint64(1)), mix(right * a + far_right * b + np.uint64(2)),
                     mix(left * a + right * c + np.uint64(3))])


def _around(text: str, spans: list[tuple[int, int, int]]) -> np.ndarray:
    """The three contexts of each span: whole words before the one it starts in, and after the one it ends in."""
    if not spans:
        return np.empty((0, 3), np.uint64)
    starts = [word.start() for word in _WORD.finditer(text)]
    hashes = hash_words([b"", b"", *lower_words(text), b"", b""])
    first = np.array([bisect_right(starts, start) - 1 for start, _, _ in spans])
    last = np.array([bisect_right(starts, end - 1) - 1 for _, _, end in spans])
    return _contexts(np.stack([hashes[first], hashes[first + 1], hashes[last + 3], hashes[last + 4]])).T


def _is_identifier(word: str) -> bool:
    return len(word) >= 5 and (bool(_DIGIT.search(word)) or "@" in word or "_" in word)


def find_personal_data(docs: DataFrame, min_seeds: int = 3, min_confidence: float = 0.8, rounds: int = 3) -> DataFrame:
    """Finds e-mails, IP addresses, cards and phone numbers, and what else stands in their contexts.

    Matches of the fixed patterns are the seeds. A context of at least ``min_seeds`` different seeds becomes
    a pattern, with the kind it has seen most. Over all documents, each pattern's confidence is the
    share of its places that hold a known identifier; the unknown identifiers (words with a digit, ``@`` or ``_``)
    get the score of the patterns around them, which in turn raises other patterns, for ``rounds`` rounds.
    Unknown ones with a pattern of at least ``min_confidence`` are found as well.

    Returns one row per row of ``docs``: ``doc_id``, a count for each kind (``n_email`` and so on, seeds only),
    ``base``, the seeds, and ``spans``, everything found, as arrays of ``start``, ``kind`` and ``end`` in order. Positions
    are code points. A null text holds nothing. Repeated rows get equal results.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    spans = "array<struct<start: int, kind: int, end: int>>"

    def seeds(rows: pa.RecordBatch) -> dict:
        texts = [text or "" for text in rows["text"].to_pylist()]
        found = [fixed_spans(text) for text in texts]
        return {"doc_id": rows["doc_id"], "row": rows["row"],
                "base": [[{"start": s, "kind": k, "end": e} for s, k, e in each] for each in found],
                "places": [[{"kind": k, "item": item, "context": int(context)} for (s, k, e), contexts in zip(each, signed(np.ascontiguousarray(_around(text, each))))
                            for item in [int(signed(hash_words([text[s:e].encode("utf-8", "replace")]))[0])]
                            for context in contexts] for text, each in zip(texts, found)]}

    base = stored(map_rows(docs, seeds, f"doc_id long, row long, base {spans}, "
                                        "places array<struct<kind: int, item: long, context: long>>"))
    places = base.select(F.explode("places").alias("p")).select("p.*")
    by_kind = places.groupBy("context", "kind").agg(F.count("*").alias("n"), F.approx_count_distinct("item").alias("items"))
    patterns = stored(by_kind.groupBy("context").agg(F.max_by("kind", F.struct("n", "kind")).alias("kind"),
                                                     F.sum("n").alias("n_seeds"), F.sum("items").alias("items"))
                      .where(F.col("items") >= min_seeds))
    slots = patterns.select(F.pmod("context", F.lit(FILTER_SLOTS)).alias("slot")).distinct().toPandas()["slot"]
    filled = np.zeros(FILTER_SLOTS, bool)
    filled[slots.to_numpy(np.int64)] = True
    broadcast = docs.sparkSession.sparkContext.broadcast(np.packbits(filled, bitorder="little"))

    def occurrences(rows: pa.RecordBatch) -> dict:
        out: dict[str, list] = {name: [] for name in ("row", "context", "item", "start", "end", "n")}
        plain = []
        for row, text in zip(rows["row"].to_pylist(), rows["text"].to_pylist()):
            hashes = hash_words([b"", b"", *lower_words(text), b"", b""])
            contexts = _contexts(np.stack([hashes[:-4], hashes[1:-3], hashes[3:-1], hashes[4:]]))
            slot = (contexts % np.uint64(FILTER_SLOTS)).astype(np.int64)
            which, at = np.nonzero((broadcast.value[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
            if not len(at):
                continue
            plain.append(contexts[which, at])
            if not (_DIGIT.search(text) or "@" in text or "_" in text):
                continue
            words, known = list(_WORD.finditer(text)), fixed_spans(text)
            for context, i in zip(signed(contexts[which, at]).tolist(), at.tolist()):
                word = words[i][0].strip(".,;:!?\"'()")
                start = words[i].start() + words[i][0].find(word)
                if _is_identifier(word) and not any(s < start + len(word) and start < e for s, _, e in known):
                    item = int(signed(hash_words([word.encode("utf-8", "replace")]))[0])
                    for name, value in zip(out, (row, context, item, start, start + len(word), 0)):
                        out[name].append(value)
        if plain:
            contexts, counts = np.unique(np.concatenate(plain), return_counts=True)
            out["context"] += signed(contexts).tolist()
            out["n"] += counts.tolist()
            for name in ("row", "item", "start", "end"):
                out[name] += [None] * len(contexts)
        return out

    seen = stored(map_rows(docs.select("row", "text"), occurrences,
                           "row long, context long, item long, start int, end int, n long")
                  .join(patterns.select("context", "kind"), "context"))
    totals = seen.where("item is null").groupBy("context").agg(F.sum("n").alias("places"))
    graph = stored(seen.where("item is not null").groupBy("context", "item").agg(F.count("*").alias("n")))
    known = patterns.join(totals, "context", "left").withColumn("places", F.greatest("n_seeds", F.coalesce("places", F.lit(0))))
    confidence = stored(known.select("context", "kind", "places", "n_seeds", (F.col("n_seeds") / F.col("places")).alias("score")))
    for _ in range(rounds):
        items = graph.join(confidence, "context").groupBy("item").agg(F.max("score").alias("item_score"))
        more = graph.join(items, "item").groupBy("context").agg(F.sum(F.col("n") * F.col("item_score")).alias("more"))
        confidence = stored(confidence.join(more, "context", "left").select(
            "context", "kind", "places", "n_seeds",
            F.least(F.lit(1.0), (F.col("n_seeds") + F.coalesce("more", F.lit(0.0))
                                 * (F.col("n_seeds") / F.col("places"))) / F.col("places")).alias("score")))
    new = (seen.where("item is not null").join(confidence.select("context", "score"), "context")
           .where(F.col("score") >= min_confidence).groupBy("row", "start", "end").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
           .groupBy("row").agg(F.collect_set(F.struct("start", "kind", "end")).alias("new")))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return (base.join(new, "row", "left")
            .select("doc_id", *counts, "base",
                    F.array_sort(F.concat("base", F.coalesce("new", F.array().cast(spans)))).alias("spans")))


def spans_text(column: str):
    """Spans as ``kind:start:end``, joined by commas."""
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(column, lambda span: F.concat_ws(":", F.get(name, span["kind"]), span["start"], span["end"])), ",")
