"""Language identification by ranked n-gram profiles."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_NO_LETTERS = regex.compile(r"\P{L}+")
_BITS = 21  # of a code point
_PIECE = 1 << 18  # letters or n-grams counted at a time


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of one to three letters in a text, packed into integers, and their counts.

    Letters are lower-cased and anything between words counts as one space.  A
    space may begin or end an n-gram, but not stand in its middle or alone.
    Long texts are counted piece by piece.
    """
    words = _NO_LETTERS.sub(" ", text.lower()).strip() if text else ""
    if not words:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    parts = []
    for at in range(0, len(codes) - 2, _PIECE):
        first, second, third = (codes[at + i:at + i + _PIECE] for i in (0, 1, 2))
        first, second = first[:len(third)], second[:len(third)]
        pairs = (first << _BITS) | second
        inner = second != 32
        parts.append(np.unique(np.concatenate([second[inner], pairs, ((pairs << _BITS) | third)[inner]]), return_counts=True))
    return parts[0] if len(parts) == 1 else _merged(parts)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = zip(*parts)
    merged, where = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(where, np.concatenate(counts), len(merged)).astype(np.int64)


def total_counts(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts and their counts; those of a few hundred texts are added up at a time."""
    parts, size = [], 0
    for text in texts:
        parts.append(ngram_counts(text))
        size += len(parts[-1][0])
        if size >= _PIECE:
            parts, size = [_merged(parts)], 0
    return _merged(parts)


@dataclass(frozen=True)
class Profiles:
    """Each language's most frequent n-grams: `ranks[i, j]` is the place of `keys[i]` in language j's list."""

    languages: list[str]
    keys: np.ndarray
    ranks: np.ndarray
    length: int

    def judge(self, text: str | None) -> tuple[str, float]:
        """The language whose ranks are least out of place, and how much of the greatest distance is left."""
        keys, counts = ngram_counts(text)
        if not len(keys) or not self.languages:
            return UNDETERMINED, 0.0
        top = keys[np.argsort(-counts, kind="stable")[:self.length]]
        at = np.minimum(np.searchsorted(self.keys, top), len(self.keys) - 1)
        ranks = np.where((self.keys[at] == top)[:, None], self.ranks[at], -1)
        apart = np.where(ranks < 0, self.length, np.abs(ranks - np.arange(len(top))[:, None]))
        distance = apart.sum(axis=0)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.length * len(top)))


def learn_profiles(labelled: DataFrame, length: int = 300) -> Profiles:
    """Profiles from the `text` and `lang` of all labelled documents; rows without a language are left out.

    The driver receives `length` rows for each language.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                keys, counts = total_counts(texts)
                yield pd.DataFrame({"lang": lang, "ngram": keys, "n": counts})

    by_rank = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    rows = (labelled.where("lang is not null").select("text", "lang").mapInPandas(count, "lang string, ngram long, n long")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
            .withColumn("place", F.row_number().over(by_rank)).where(F.col("place") <= length).toPandas())
    languages = sorted(rows["lang"].unique())
    keys = np.unique(rows["ngram"].to_numpy(np.int64))
    ranks = np.full((len(keys), len(languages)), -1)
    ranks[np.searchsorted(keys, rows["ngram"]), np.searchsorted(languages, rows["lang"])] = rows["place"] - 1
    return Profiles(languages, keys, ranks, length)


def identify(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """`docs` with `lang_pred` and `score` (0 to 1), judged from the whole `text` alone.

    A text that is null or has no letter is undetermined (`und`), with score 0.
    Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.judge(t) for t in texts], columns=["lang_pred", "score"])

    result = judged("text")  # Spark runs it once for both columns
    return docs.withColumns({name: result.getField(name) for name in ("lang_pred", "score")})


def score_limits(judged: DataFrame) -> dict[str, float]:
    """For each language, the score under which a text is in none of the learned languages.

    `judged` has the `lang`, `lang_pred` and `score` of all labelled documents.
    The limit is half the median score of those that are judged as labelled.
    Clean texts of any length score well above it; other languages and random
    letters below it, even in the same script.  A few wrong labels do not move it.
    Scores count by their first four digits, so that a language has few of them.
    """
    scores = judged.where("lang = lang_pred").groupBy("lang", F.round("score", 4).alias("score")).agg(F.count(F.lit(1)).alias("n"))
    medians = scores.groupBy("lang").agg(F.percentile("score", F.lit(0.5), F.col("n")).alias("median"))
    return {r["lang"]: r["median"] / 2 for r in medians.collect()}
