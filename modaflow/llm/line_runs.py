"""Removal of lines that many documents share, with levelled sorted runs of line hashes."""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modaflow.llm.storage import stored
from modaflow.llm.text import hash_words, keep_names, map_rows, row_function, signed

BLANKS = b" \t\n\v\f\r"


class LineRuns:
    """Counts in how many documents each line occurs, batch by batch.

    Every batch becomes a run: line hashes in order, each with its number of documents.
    ``fanout`` runs of a level are merged into one run of the next, so a batch meets few runs
    however many came before. Lines that reached ``min_docs`` move to the settled run. A new
    batch is merge-anti-joined with it first, since such lines need no more counting.
    """

    def __init__(self, min_docs: int, fanout: int = 4) -> None:
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []
        self.settled: DataFrame | None = None

    def add(self, lines: DataFrame) -> None:
        """Adds a batch with columns ``line`` (hash) and ``n_docs``; a line may have several rows."""
        self._push(0, self._run([lines]))

    def frequent(self) -> DataFrame:
        """Hashes of the lines found in at least ``min_docs`` documents so far."""
        runs = [run for level in self.levels for run in level]
        self.levels = []
        if runs:
            self._push(0, self._run(runs))
        return self.settled.select("line")

    def _run(self, parts: list[DataFrame]) -> DataFrame:
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        if self.settled is not None:
            rows = rows.join(self.settled.hint("merge"), "line", "left_anti")
        return stored(rows.groupBy("line").agg(F.sum("n_docs").alias("n_docs")).sortWithinPartitions("line"))

    def _push(self, level: int, run: DataFrame) -> None:
        done = run.where(F.col("n_docs") >= self.min_docs)
        self.settled = stored(done if self.settled is None else self.settled.unionByName(done))
        run = run.where(F.col("n_docs") < self.min_docs)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) >= self.fanout:
            merged, self.levels[level] = self._run(self.levels[level]), []
            self._push(level + 1, merged)


def line_keys(text: str | None) -> list[bytes]:
    """Each line stripped of blanks at both ends, with A-Z lower-cased."""
    return [line.strip(BLANKS) for line in (text or "").encode("utf-8", "replace").lower().split(b"\n")]


@keep_names
def drop_shared_lines(docs: DataFrame, min_docs: int = 10, batches: int = 4) -> DataFrame:
    """Drops every line whose key occurs in at least ``min_docs`` documents, from all of them.

    Returns the rows of ``docs`` with the remaining lines as ``text`` and two more columns,
    ``n_lines`` before dropping and ``n_dropped``; existing columns of these names are replaced.
    A key is the line without blanks at its ends and with A-Z in lower case. Blank lines always
    stay. A null or empty text is one empty line and comes back as an empty text. Equal rows count
    as a document each. Keys are compared by 64-bit hash.

    ``batches`` only sets how many runs the documents are counted in; the result is the same.
    """
    keys = docs.select("text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).alias("batch"),
                       F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_hash"))
    lines = stored(map_rows(keys, _distinct_lines, "batch int, _doc long, _hash long, line long"))
    runs = LineRuns(min_docs)
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch).groupBy("line").agg(F.count("*").alias("n_docs")))
    found = (lines.join(runs.frequent(), "line", "left_semi").groupBy("_doc", "_hash")
             .agg(F.collect_set("line").alias("_shared")))
    keep = row_function(_keep_lines, "text string, n_lines long, n_dropped long")
    rows = docs.drop("n_lines", "n_dropped").withColumn("_text_hash", F.xxhash64("text"))
    rows = rows.join(found.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("_text_hash") == F.col("_hash")), "left")
    rows = rows.withColumn("_kept", keep("text", "_shared"))
    return (rows.withColumn("text", F.col("_kept.text")).withColumn("n_lines", F.col("_kept.n_lines"))
            .withColumn("n_dropped", F.col("_kept.n_dropped")).drop("_text_hash", "_doc", "_hash", "_shared", "_kept"))


def _distinct_lines(rows) -> dict:
    out: dict[str, list] = {"batch": [], "_doc": [], "_hash": [], "line": []}
    for text, batch, doc, hashed in zip(*(column.to_pylist() for column in rows.columns)):
        keys = list({key for key in line_keys(text) if key})
        out["line"] += signed(hash_words(keys)).tolist()
        for name, value in (("batch", batch), ("_doc", doc), ("_hash", hashed)):
            out[name] += [value] * len(keys)
    return out


def _keep_lines(text: str | None, shared) -> tuple[str, int, int]:
    lines = (text or "").split("\n")
    if shared is None:
        return text or "", len(lines), 0
    gone = set(shared.tolist())
    keys = line_keys(text)
    hashes = signed(hash_words(keys)).tolist()
    kept = [line for line, key, value in zip(lines, keys, hashes) if not key or value not in gone]
    return "\n".join(kept), len(lines), len(lines) - len(kept)
