"""Ranked search of whole documents for many short texts at once, without an index of the documents.

The terms of all items go into one Aho-Corasick automaton, each between two
spaces, so that only whole terms match.  Every task runs the automaton over the
text of its documents and reads off how often each term occurs.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sigflow.llm.common import saved

# A term is a run of digits, letters A to Z and characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Bytes as the automaton reads them: A-Z in lower case, all that is no part of a term a space.
_PLAIN = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
# Stands for a null doc_id, which comes last among equal scores.
_NO_ID = (1 << 63) - 1
_ROWS, _PENDING = 1024, 1 << 18


def terms_of(text: Column) -> Column:
    """The distinct terms of a text, with A-Z in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(TERM), F.lit(0)))


def automaton_of(terms: list[str]) -> ahocorasick.Automaton:
    """Finds each term between two spaces and gives its place in `terms`; it reads UTF-8 bytes, a character each."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.encode().decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def count_terms(automaton: ahocorasick.Automaton, text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """All terms of the text with repeats, the numbers of those that the automaton knows, and how often each occurs."""
    plain = b" " + (text or "").encode().translate(_PLAIN) + b" "
    spaces = np.frombuffer(plain, np.uint8) == 32
    found = np.fromiter(map(itemgetter(1), automaton.iter(plain.decode("latin-1"))), np.int64)
    return int(np.count_nonzero(spaces[:-1] > spaces[1:])), *np.unique(found, return_counts=True)


def _frequencies(docs: DataFrame, automaton, n_terms: int) -> tuple[np.ndarray, int, int]:
    """In how many documents each term occurs, how many have any term at all, and the terms of all with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, every, total = automaton.value, np.zeros(n_terms, np.int64), 0, 0
        for batch in batches:
            for text in batch.column(0):
                n, terms, _ = count_terms(known, text.as_py())
                holding[terms] += 1
                every, total = every + (n > 0), total + n
        numbers = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([*numbers.tolist(), None], pa.int64()), pa.array([*holding[numbers].tolist(), every], pa.int64()),
                                          pa.array([None] * len(numbers) + [total], pa.int64())], ["term", "documents", "all_terms"])

    counted = docs.select("text").mapInArrow(count, "term long, documents long, all_terms long")
    found, every, total = np.zeros(n_terms, np.int64), 0, 0
    for row in counted.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("all_terms").alias("all_terms")).collect():
        if row.term is None:
            every, total = row.documents, row.all_terms
        else:
            found[row.term] = row.documents
    return found, every, total


class BestDocuments:
    """The `top` best `(score, doc_id)` of each item so far: highest score first, then lowest doc_id."""

    def __init__(self, n_items: int, top: int):
        self.top, self.pending = top, 0
        self.least = np.ones(n_items, np.int64)  # what a document must score to come in
        self.rows = [np.empty((3, 0), np.int64)]

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        items = np.flatnonzero(scores >= self.least)
        self.rows.append(np.stack([items, -scores[items], np.full(len(items), doc_id)]))
        self.pending += len(items)
        if self.pending > max(_PENDING, 4 * self.top * len(self.least)):
            self.best()

    def best(self) -> np.ndarray:
        """`item, -score, doc_id` of all that are in, in order."""
        rows = np.concatenate(self.rows, axis=1)
        rows = rows[:, np.lexsort(rows[::-1])]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = -last[1]
        self.rows, self.pending = [rows[:, place < self.top]], 0
        return self.rows[0]


def _search(docs: DataFrame, items: list, top: int) -> DataFrame:
    """`item_id, doc_id, score`: the best documents of every task for each of the items `(item_id, terms)`."""
    terms = sorted({term for item in items for term in item.terms})
    number = {term: i for i, term in enumerate(terms)}
    pairs = np.array(sorted((number[term], i) for i, item in enumerate(items) for term in item.terms), np.int64).reshape(-1, 2)
    first, item_of = np.searchsorted(pairs[:, 0], np.arange(len(terms) + 1)), pairs[:, 1]
    ids = [item.item_id for item in items]
    context = docs.sparkSession.sparkContext
    automaton = context.broadcast(automaton_of(terms))
    holding, every, total = _frequencies(docs, automaton, len(terms))
    weight = np.floor(1000 * np.log((2 * every + 2) / (2 * holding + 1))).astype(np.int64)
    matrix = context.broadcast((weight, first, item_of, ids))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, (weight, first, item_of, ids) = automaton.value, matrix.value
        best = BestDocuments(len(ids), top)
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                n, found, times = count_terms(known, text.as_py())
                if len(found):
                    points = weight[found] * (1_000_000_000 * times // (1000 * times + 8 * (10 + 90 * n * every // total)))
                    # Each term's points go to the items that hold it.
                    width = first[found + 1] - first[found]
                    at = np.arange(width.sum()) + np.repeat(first[found] - np.cumsum(width) + width, width)
                    scores = np.zeros(len(ids), np.int64)
                    np.add.at(scores, item_of[at], np.repeat(points, width))
                    best.add(_NO_ID if doc_id.as_py() is None else doc_id.as_py(), scores)
        rows = best.best()
        for at in range(0, rows.shape[1], _ROWS):
            item, score, doc_id = rows[:, at:at + _ROWS].tolist()
            yield pa.RecordBatch.from_arrays([pa.array([ids[i] for i in item], pa.int64()), pa.array(doc_id, pa.int64()),
                                              pa.array([-s for s in score], pa.int64())], ["item_id", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10, run_terms: int = 1 << 20) -> DataFrame:
    """`item_id, rank, doc_id, score`: for each item the `top` documents that its terms fit best.

    A term counts more the fewer documents hold it, and its repeats in a
    document count less and less, the more so in a short one.  Only scores above
    0 are ranked; of equal ones the lower doc_id comes first, a null one last.
    Items of one item_id count as one text.  Null and empty texts have no terms.
    Repeated rows of `docs` are ranked each; columns but `doc_id`, `item_id` and
    `text` are left out.

    All items are searched in two readings of the documents: the first counts
    how many hold each term, the second scores them and keeps each task's best.
    Beyond `run_terms` terms, all items counted, they are searched in several
    runs, so that the automaton of a run stays bounded.
    """
    wanted = saved(items.select(F.col("item_id").cast("long"), F.explode(terms_of(F.col("text"))).alias("term")).distinct(), "item-terms")
    runs = -(-wanted.count() // run_terms)
    found = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for run in range(runs):
        part = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(runs)) == run).groupBy("item_id").agg(F.collect_list("term").alias("terms")).collect()
        if part:
            found = found.union(_search(docs, part, top))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.select("item_id", rank.alias("rank"), "doc_id", "score").where(F.col("rank") <= top).select(
        "item_id", "rank", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")).alias("doc_id"), "score")
