"""Documents that hold benchmark passages, word for word or paraphrased, by latent semantic retrieval."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from sigflow.llm.common import hashed_words, in_chunks, saved

TERM_BITS = 18  # words are told apart by so many bits of their hash
BLOCK = 16  # words; a window is two neighbouring blocks
PASSAGE = 64  # words; longer benchmark items are cut into passages of this length
LEAK_SCHEMA = "doc_id long, item_id long, start int, overlap double, cosine double"


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of every term over all documents.

    Each task counts its documents term by term; the driver receives one row for
    each of the 2^18 terms, whatever the corpus.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(1 << TERM_BITS, np.int64), 0
        for batch in batches:
            for _, texts in in_chunks(batch.column(0).to_pylist()):
                words, owner = hashed_words(texts)
                pairs = np.unique((owner << TERM_BITS) | _terms(words))
                found += np.bincount(pairs & ((1 << TERM_BITS) - 1), minlength=len(found))
                n += len(texts)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"term": np.append(used, -1), "n": np.append(found[used], n)})

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((1 << TERM_BITS) + 1)
    counts[rows["term"]] = rows["n"]
    total, counts = max(counts[-1], 1), counts[:-1]
    return np.log((total + 1) / (counts + 0.5)).clip(min=0).astype(np.float32)


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """`item_id, passage, words, answer` of every item, cut into passages of at most 64 words.

    `words` are hashed.  The answer is the item's `answer` where it has such a
    column, else the last quarter of its last passage.
    """
    answers = "answer" in benchmark.columns

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for item_id, text, answer in zip(frame["item_id"], frame["text"], frame["answer"]):
                words = hashed_words([text])[0].astype(np.int64)
                given = hashed_words([answer])[0].astype(np.int64)
                for at in range(0, len(words), PASSAGE):
                    # The last passage reaches back, so that none is a mere scrap.
                    part = words[max(0, min(at, len(words) - PASSAGE)):at + PASSAGE]
                    rows.append((item_id, at // PASSAGE, part, given if len(given) else part[-max(1, len(part) // 4):]))
            yield pd.DataFrame(rows, columns=["item_id", "passage", "words", "answer"])

    return benchmark.select("item_id", "text", (F.col("answer") if answers else F.lit(None).cast("string")).alias("answer")).mapInPandas(
        cut, "item_id long, passage int, words array<long>, answer array<long>")


@dataclass(frozen=True)
class LatentSpace:
    """Each term's row in `basis` (-1: the last row, of zeros), weighted term vectors, unit vectors of the passages, and the first one's number."""

    place: np.ndarray
    basis: np.ndarray
    passages: np.ndarray
    first: int


def latent_space(passages: list[np.ndarray], weights: np.ndarray, first: int) -> LatentSpace:
    """The space of the right singular vectors of the passages' TF-IDF matrix.

    It has as many dimensions as there are passages, so it holds each of them whole.
    """
    rows = [_terms(words) for words in passages]
    terms = np.unique(np.concatenate(rows))
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    matrix = np.stack([np.bincount(place[row], weights[row], len(terms)) for row in rows])
    axes = np.linalg.svd(matrix, full_matrices=False)[2].T
    vectors = matrix @ axes
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    basis = np.vstack([axes * weights[terms][:, None], np.zeros((1, axes.shape[1]))])
    return LatentSpace(place, basis.astype(np.float32), vectors.astype(np.float32), first)


def common_subsequence(words: list[int], text: list[int]) -> int:
    """The length of the longest common subsequence, with one bit for each of `words`."""
    places: dict[int, int] = {}
    for i, word in enumerate(words):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(words)) - 1
    for word in text:
        if met := row & places.get(word, 0):
            row = (row + met | row - met) & full
    return len(words) - row.bit_count()


@dataclass(frozen=True)
class Limits:
    """When a window is looked at, and when a passage counts as found."""

    cosine: float = 0.45
    copied: float = 0.75  # share of the passage's words found in order
    paraphrased: float = 0.5  # the same, if the answer is there too
    answered: float = 0.8  # share of the answer's words found in order


def near_windows(words: np.ndarray, owner: np.ndarray, weights: np.ndarray, spaces: list[LatentSpace],
                 least: float) -> Iterator[tuple[int, int, float]]:
    """Windows and passages whose cosine is `least` or more: the window's first word, the passage, and the cosine.

    A window's terms outside a space's vocabulary have no part in its latent
    vector, but count for its length.  So the share of its weight that lies
    inside bounds the cosine, and only windows above that bound are projected.
    """
    terms = _terms(words)
    last = np.flatnonzero(np.append(np.diff(owner), 1)) + 1
    starts = np.concatenate([np.arange(a, b, BLOCK) for a, b in zip(np.append(0, last[:-1]), last)])
    follows = np.append(owner[starts[1:]] == owner[starts[:-1]], False)  # the next block is of the same text

    def in_windows(blocks: np.ndarray) -> np.ndarray:
        windows = blocks.copy()
        windows[follows] += blocks[1:][follows[:-1]]
        return windows

    squares, sizes = weights[terms] ** 2, np.diff(np.append(starts, len(words)))
    length = in_windows(np.add.reduceat(squares, starts))
    for space in spaces:
        place = space.place[terms]
        inside = in_windows(np.add.reduceat(np.where(place >= 0, squares, 0), starts))
        chosen = (inside >= least ** 2 * length) & (inside > 0)
        if not chosen.any():
            continue
        needed = chosen | np.append(False, (chosen & follows)[:-1])
        rows = np.zeros((len(starts), space.basis.shape[1]), np.float32)
        rows[needed] = np.add.reduceat(space.basis[place[np.repeat(needed, sizes)]], np.append(0, np.cumsum(sizes[needed])[:-1]))
        cosines = in_windows(rows)[chosen] @ space.passages.T / np.sqrt(length[chosen])[:, None]
        window, passage = np.nonzero(cosines >= least)
        yield from zip(starts[chosen][window], passage + space.first, cosines[window, passage])


def in_runs(passages: Iterable[Row], most: int) -> Iterator[list[Row]]:
    """Runs of at most so many passages; those of one item stay together, even if they are more."""
    run: list[Row] = []
    for _, item in groupby(passages, key=lambda row: row["item_id"]):
        rows = list(item)
        if run and len(run) + len(rows) > most:
            yield run
            run = []
        run += rows
    if run:
        yield run


def find_leaks(docs: DataFrame, benchmark: DataFrame, rank: int = 256, limits: Limits = Limits(), spaces: int = 8) -> DataFrame:
    """`doc_id, item_id, start, overlap, cosine`: benchmark items found in documents, one row for each pair.

    `start` is the word at which the best matching window begins, `overlap` the
    share of the passage found there in order.  Every document is read whole, in
    windows of 32 words that begin every 16.  Windows near a passage in latent
    space are candidates; each is then compared word by word with the text
    around it.  Case does not count.  Null and empty texts and items match
    nothing.  Repeated rows give repeated results.

    Every `rank` passages have a latent space of their own, which holds them
    whole however many others there are.  The documents are searched once for
    every `spaces` of these, so neither the driver nor a task holds more of the
    benchmark at a time.
    """
    found, weights = [], None
    for run in in_runs(benchmark_passages(benchmark).orderBy("item_id", "passage").toLocalIterator(), rank * spaces):
        weights = term_weights(docs) if weights is None else weights
        found.append(_search(docs, run, weights, rank, limits))
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], LEAK_SCHEMA)


def _search(docs: DataFrame, known: list[Row], weights: np.ndarray, rank: int, limits: Limits) -> DataFrame:
    """The leaks of these passages, written before the passages are taken back from the tasks."""
    words = [np.array(row["words"], np.int64).view(np.uint64) for row in known]
    spaces = [latent_space(words[at:at + rank], weights, at) for at in range(0, len(words), rank)]
    shared = docs.sparkSession.sparkContext.broadcast((
        weights, spaces, *([row[name] for row in known] for name in ("item_id", "words", "answer"))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, spaces, items, passages, answers = shared.value
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for first, texts in in_chunks(batch.column(1).to_pylist()):
                words, owner = hashed_words(texts)
                if not len(words):
                    continue
                signed, bounds, best = words.astype(np.int64), np.searchsorted(owner, np.arange(len(texts) + 1)), {}
                for at, passage, cosine in near_windows(words, owner, weights, spaces, limits.cosine):
                    doc, wanted = int(owner[at]), passages[passage]
                    around = signed[max(bounds[doc], at - len(wanted)):min(bounds[doc + 1], at + 2 * BLOCK + len(wanted))].tolist()
                    overlap = common_subsequence(wanted, around) / len(wanted)
                    if overlap >= limits.copied or overlap >= limits.paraphrased and common_subsequence(
                            answers[passage], around) >= limits.answered * len(answers[passage]):
                        found = (overlap, float(cosine), int(bounds[doc] - at))
                        best[doc, items[passage]] = max(found, best.get((doc, items[passage]), found))
                rows += [(ids[first + doc], item, -at, overlap, cosine) for (doc, item), (overlap, cosine, at) in best.items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.int64(), pa.int32(), pa.float64(), pa.float64()))], ["doc_id", "item_id", "start", "overlap", "cosine"])

    found = saved(docs.select("doc_id", "text").mapInArrow(search, LEAK_SCHEMA), "leaks")
    shared.destroy()
    return found
