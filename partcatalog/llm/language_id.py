"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent character n-grams in order.  A
document's own list is compared with each profile by the out-of-place
distance: how far each n-gram is from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, hash_below, map_texts, record_batch

UNKNOWN = "und"
# Labelled documents per language that a profile is learned from.
SAMPLE_PER_LANGUAGE = 2000
PROFILE_SIZE = 400
DOCUMENT_SIZE = 300
# Stands for what separates words; no letter has this code point.
BREAK = 1
# Code points per step; bounds memory for long texts.
STEP = 1 << 20


@cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)], bool)


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams (1 to 3 characters of lower-cased words, a word's ends
    marked) as integers, and their counts.  No letters: none."""
    codes = np.frombuffer((" " + text.lower() + " ").encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    codes = np.where(letters()[codes], codes, BREAK)
    codes = codes[np.concatenate(([True], (codes[1:] != BREAK) | (codes[:-1] != BREAK)))]
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for i in range(0, len(codes) - 1, STEP):
        part = codes[i : i + STEP + 2]
        own = part[:STEP]
        two = (own[: len(part) - 1] << 21) | part[1 : len(own) + 1]
        three = (two[: len(part) - 2] << 21) | part[2 : len(two) + 2]
        grams = np.concatenate((own[own != BREAK], two, three[(three >> 21) & 0x1FFFFF != BREAK]))
        new, n = np.unique(grams, return_counts=True)
        found, where = np.unique(np.concatenate((found, new)), return_inverse=True)
        counts = np.bincount(where, np.concatenate((counts, n)), len(found)).astype(np.int64)
    return found, counts


def top_ngrams(text: str, size: int) -> np.ndarray:
    """The most frequent n-grams of a text in order; ties to the smaller code."""
    found, counts = ngrams(text)
    return found[np.argsort(-counts, kind="stable")[:size]]


def learn_profiles(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """A profile for every non-null ``lang`` of ``docs``: its ``size`` most
    frequent n-grams over the whole texts of at most ``sample`` documents,
    picked by a hash of the doc_id.  Documents without text are not used.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    # One row per language, as many as there are profiles in the end.
    totals = F.broadcast(usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")))
    counted = usable.select("doc_id", "lang").join(totals, "lang")
    near = counted.where(hash_below(sample, F.col("n"))).select("doc_id", "lang")
    chosen = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= sample)
    # At most ``sample`` ids per language, so this side stays small.
    texts = usable.select("doc_id", "lang", "text").join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"])
    columns = {"lang": "string", "gram": "long", "n": "long"}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                grams, n = ngrams(text.as_py())
                yield record_batch(columns, [[lang.as_py()] * len(grams), grams, n])

    totals = texts.select("lang", "text").mapInArrow(count, ddl(columns)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").select("lang", "gram").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Profiles:
    """Language profiles arranged for scoring."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> None:
        self.names = sorted(profiles)
        self.size = size
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.places = np.full((len(self.grams) + 1, len(self.names)), -1, np.int64)
        for k, name in enumerate(self.names):
            self.places[np.searchsorted(self.grams, profiles[name]), k] = np.arange(len(profiles[name]))

    def best(self, text: str) -> tuple[str, float]:
        """The closest language and how close it is (1: the same order, 0: no
        n-gram in common); ``und`` and 0 for a text without letters."""
        own = top_ngrams(text, DOCUMENT_SIZE)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[(at == len(self.grams)) | (self.grams[np.minimum(at, len(self.grams) - 1)] != own)] = len(self.grams)
        places = self.places[at]
        apart = np.where(places < 0, self.size, np.minimum(np.abs(places - np.arange(len(own))[:, None]), self.size))
        distance = apart.sum(axis=0)
        k = int(distance.argmin())
        return self.names[k], 1.0 - float(distance[k]) / (self.size * len(own))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], carry: bool = False) -> DataFrame:
    """``(doc_id, lang_pred, score)`` of every whole text.  Null texts and
    texts without letters get ``und`` and 0; ties go to the first name.
    With ``carry``, the column ``document`` holds the whole input row."""

    def measure() -> Callable[[bytes], tuple]:
        known = Profiles(profiles)
        return lambda text: known.best(text.decode())

    return map_texts(docs, measure, {"lang_pred": "string", "score": "double"}, carry)
