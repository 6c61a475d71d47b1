"""Passages that repeat across documents, found by collinear chaining.

Documents that share word seeds are compared as pairs of a document and an
earlier one.  Their common seeds are chained: a chain keeps the order in both
texts and pays for gaps, and a Fenwick tree finds the best chain to extend.  The
text around each chain is then aligned word by word, so a passage may differ in
single words.  A chain whose match goes on beyond the text cut out for it is
aligned again with more text, until its end is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partcatalog.llm.texts import ddl, id_and_text, record_batch, shingles, words
from partcatalog.session import new_work_path

SEED_WORDS = 5
# Of every run of this many seeds the smallest is kept, so texts that share
# SEED_WORDS + SEED_RUN - 1 words in a row share a kept seed.
SEED_RUN = 8
MIN_WORDS = 50
MIN_SIMILARITY = 0.8
TEXTS = 2048  # texts whose seeds are held at once
SEED_SCORE = 30.0
GAP_COST = 0.05  # per byte passed over in either text
SAME_RUN = 200  # bytes between seeds that are joined without chaining
BREAK = 400  # bytes without a seed that an earlier document holds
FLANK = 700  # further bytes around a chain that are cut out for its alignment at first
WIDEN = 8  # how many times more bytes are cut out when a match goes on beyond them
NEAR, FAR = 8, 64  # words that an alignment may skip at once

SEED = {"deal": "long", "doc_id": "long", "place": "long", "other_id": "long", "other_place": "long"}
LINK = {"doc_id": "long", "place": "long", "other_id": "long", "other_place": "long"}
CHAIN = {"doc_id": "long", "begin": "long", "end": "long", "other_id": "long", "other_begin": "long", "other_end": "long"}
# Where the fragments of the chain start, in bytes after begin and other_begin.
CHAIN |= {"starts": "array<int>", "other_starts": "array<int>"}
# Bytes before begin and after end up to which seeds without a break are known to
# earlier documents.  A match can hardly go on beyond them.  Both are 0 for a chain
# inside a longer one, as the passage of that one most likely covers it.
CHAIN |= {"before": "long", "after": "long"}
# A passage, or a chain to align again, which has no n_words yet.
ALIGNED = {**CHAIN, "n_words": "long", "similarity": "double"}


def text_seeds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Kept seeds of a text, at all of their places, and the bytes at which they start."""
    hashes, starts, _ = words(text.lower())
    if len(hashes) < MIN_WORDS:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    seeds = shingles(hashes, SEED_WORDS)
    runs = np.lib.stride_tricks.sliding_window_view(seeds, SEED_RUN)
    kept = np.unique(runs.argmin(axis=1) + np.arange(len(runs)))
    return seeds[kept].view(np.int64), starts[kept]


def _seed_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seeds of all texts.  Among ``TEXTS`` texts, only the smallest doc_id stands
    for a seed; the others are linked to its first place at once, so of the
    documents that share a seed, few reach the shuffle under it."""
    for batch in (whole.slice(i, TEXTS) for whole in batches for i in range(0, whole.num_rows, TEXTS)):
        found = [text_seeds(text.as_py()) for text in batch.column(1)]
        if not found:
            continue
        seeds, places = (np.concatenate(part) for part in zip(*found, strict=True))
        ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(s) for s, _ in found])
        order = np.lexsort((places, ids, seeds))
        seeds, places, ids = seeds[order], places[order], ids[order]
        new = np.ones(len(seeds), bool)
        new[1:] = seeds[1:] != seeds[:-1]
        first = np.maximum.accumulate(np.where(new, np.arange(len(seeds)), 0))
        stands = ids == ids[first]
        spread = np.where(stands, seeds, seeds ^ ids * 0x9E3779B97F4A7C1)
        others = pa.array(ids[first], mask=stands), pa.array(places[first], mask=stands)
        yield record_batch(SEED, [spread, ids, places, *others])


def _link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by seed, doc_id and place: link every place in a document to
    the first place in the first document."""
    last = np.zeros((3, 0), np.int64)
    for batch in batches:
        linked = batch.filter(batch.column(3).is_valid())
        rows = batch.filter(batch.column(3).is_null())
        if linked.num_rows:
            yield record_batch(LINK, linked.columns[1:])
        if rows.num_rows:
            rows = np.concatenate((last, np.stack([c.to_numpy() for c in rows.columns[:3]])), axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = rows[0, 1:] != rows[0, :-1]
            first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
            later = rows[1] != rows[1, first]
            later[: last.shape[1]] = False
            last = rows[:, first[-1:]]
            first = first[later]
            yield record_batch(LINK, [rows[1, later], rows[2, later], rows[1, first], rows[2, first]])


def chains(places: np.ndarray, others: np.ndarray) -> list[tuple[int, int, int, int, list[tuple[int, int]]]]:
    """Best chains of the seeds that two documents share: first and last place
    in either text, and where each fragment starts in both.  Chains of a single
    seed are left out."""
    order = np.argsort(places, kind="stable")
    places, others = places[order], others[order]
    # Neighbouring seeds at the same distance in both texts are one fragment.
    cut = np.ones(len(places) + 1, bool)
    cut[1:-1] = (np.diff(places) != np.diff(others)) | (np.diff(places) > SAME_RUN)
    edges = np.flatnonzero(cut)
    firsts, lasts = edges[:-1], edges[1:] - 1
    if len(firsts) == 1:
        x, y = int(places[0]), int(others[0])
        return [(x, int(places[-1]), y, int(others[-1]), [(x, y)])] if len(places) > 1 else []
    x0, x1 = places[firsts].tolist(), places[lasts].tolist()
    y0, y1 = others[firsts].tolist(), others[lasts].tolist()
    own = ((lasts - firsts + 1) * SEED_SCORE - 2 * GAP_COST * (places[lasts] - places[firsts])).tolist()
    rank = {y: i + 1 for i, y in enumerate(sorted(set(y1)))}
    below = np.searchsorted(sorted(rank), y0, "left").tolist()
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, back = own[:], [-1] * len(own)
    ends = sorted(range(len(own)), key=x1.__getitem__)
    e = 0
    for i in range(len(own)):
        while e < len(ends) and x1[ends[e]] < x0[i]:  # fragments that end before this one begins
            j = ends[e]
            entry, r = (score[j] + GAP_COST * (x1[j] + y1[j]), j), rank[y1[j]]
            while r < len(tree):
                tree[r] = max(tree[r], entry)
                r += r & -r
            e += 1
        best, r = (-np.inf, -1), below[i]
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * (x0[i] + y0[i])
        if gain > 0:
            score[i], back[i] = own[i] + gain, best[1]
    found, used = [], [False] * len(own)
    for i in sorted(range(len(own)), key=lambda k: -score[k]):
        last, seeds = i, 0
        starts = []
        while i >= 0 and not used[i]:
            used[i], seeds = True, seeds + int(lasts[i] - firsts[i]) + 1
            starts.append((x0[i], y0[i]))
            i = back[i]
        if seeds > 1:
            found.append((starts[-1][0], x1[last], starts[-1][1], y1[last], starts[::-1]))
    return found


def _joined(found: list[tuple[int, int, int, int, list[tuple[int, int]]]]) -> list[tuple[int, int, int, int, list[tuple[int, int]]]]:
    """Chains of two documents, those that lie close together in both texts made
    one, so that text which repeats many times is not read again for each copy."""
    out: list[tuple[int, int, int, int, list[tuple[int, int]]]] = []
    for x0, x1, y0, y1, starts in sorted(found):
        if out:
            a0, a1, b0, b1, before = out[-1]
            if x0 <= a1 + 2 * FLANK and b0 - 2 * FLANK <= y1 and y0 <= b1 + 2 * FLANK:
                before.extend(starts)
                out[-1] = (a0, max(a1, x1), min(b0, y0), max(b1, y1), before)
                continue
        out.append((x0, x1, y0, y1, starts))
    return out


def _known_stretches(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every seed, where the stretch of known seeds around it begins and ends."""
    order = np.lexsort((places, docs))
    docs, places = docs[order], places[order]
    cut = np.ones(len(places) + 1, bool)
    cut[1:-1] = (docs[1:] != docs[:-1]) | (np.diff(places) > BREAK)
    edges = np.flatnonzero(cut)
    begins, ends = np.empty_like(places), np.empty_like(places)
    begins[order] = np.repeat(places[edges[:-1]], np.diff(edges))
    ends[order] = np.repeat(places[edges[1:] - 1], np.diff(edges))
    return begins, ends


def _outermost(found: list[tuple]) -> list[bool]:
    """Which chains, sorted by document, lie inside no other chain of their document."""
    order = sorted(range(len(found)), key=lambda i: (found[i][0], found[i][1], -found[i][2]))
    outer = [True] * len(found)
    doc = reached = None
    for i in order:
        if found[i][0] != doc:
            doc, reached = found[i][0], -1
        outer[i] = found[i][2] > reached
        reached = max(reached, found[i][2])
    return outer


def _chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by document and earlier document: chain the seeds of each pair."""
    held = np.zeros((4, 0), np.int64)

    def chained(rows: np.ndarray) -> pa.RecordBatch:
        begins, ends = _known_stretches(rows[0], rows[1])
        edges = np.flatnonzero((rows[0, 1:] != rows[0, :-1]) | (rows[2, 1:] != rows[2, :-1])) + 1
        out = []
        for a, b in zip([0, *edges], [*edges, rows.shape[1]], strict=True):
            if b - a > 1:
                doc, other = int(rows[0, a]), int(rows[2, a])
                for x0, x1, y0, y1, starts in _joined(chains(rows[1, a:b], rows[3, a:b])):
                    own, earlier = [x - x0 for x, _ in starts], [y - y0 for _, y in starts]
                    first, last = a + np.searchsorted(rows[1, a:b], (x0, x1))
                    out.append((doc, x0, x1, other, y0, y1, own, earlier, x0 - int(begins[first]), int(ends[last]) - x1))
        out = [row if outer else (*row[:-2], 0, 0) for row, outer in zip(out, _outermost(out), strict=True)]
        return record_batch(CHAIN, list(zip(*out, strict=True)) or [[]] * len(CHAIN))

    for batch in batches:
        held = np.concatenate((held, np.stack([c.to_numpy() for c in batch.columns])), axis=1)
        if held.shape[1]:
            start = int(np.argmax(held[0] == held[0, -1]))  # the last document may go on in the next batch
            if start:
                yield chained(held[:, :start])
                held = held[:, start:]
    if held.shape[1]:
        yield chained(held)


class CutShortError(Exception):
    """The match may go on where a text was cut."""


def _runs(a: np.ndarray, b: np.ndarray, a_cut: bool = False, b_cut: bool = False) -> list[tuple[int, int, int]]:
    """Matching runs (start in a, start in b, length) from the start of both
    texts on, passing over small differences.  Raises ``CutShortError`` if they
    come near the end of a text that goes on there."""
    i = j = 0
    runs = []
    while i < len(a) and j < len(b):
        n, step = 0, 32
        while True:
            x, y = a[i + n : i + n + step], b[j + n : j + n + step]
            size = min(len(x), len(y))
            differ = x[:size] != y[:size]
            at = int(differ.argmax()) if size else 0
            if size and not differ[at]:
                n, step = n + size, step * 4
            else:
                n += at
                break
        if n:
            runs.append((i, j, n))
        i, j = i + n, j + n
        for reach in (NEAR, FAR):
            equal = a[i : i + reach + 2, None] == b[None, j : j + reach + 2]
            again = equal[:-2, :-2] & equal[1:-1, 1:-1] & equal[2:, 2:]
            where = np.argwhere(again)
            if len(where):
                dx, dy = where[np.argmin(where.max(axis=1) * 1000 + where.sum(axis=1))]
                i, j = i + int(dx), j + int(dy)
                break
        else:
            break
    if a_cut and i + FAR + 2 > len(a) or b_cut and j + FAR + 2 > len(b):
        raise CutShortError
    return runs


def _similar(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, float]]:
    """Passages among matching runs.  Counted from its start, at least
    MIN_SIMILARITY of a passage's words are equal at every point.  It ends where
    it is furthest ahead of that share; the next one may start right there."""
    price = MIN_SIMILARITY / (1 - MIN_SIMILARITY)
    found = []
    k = 0
    while k < len(runs):
        x0, y0, _ = x1, y1, _ = runs[k]
        score = best = 0.0
        equal = 0
        for at in range(k, len(runs)):
            x, y, n = runs[at]
            score -= price * max(x - x1, y - y1)
            if score <= 0 and equal:
                break
            score, equal, x1, y1 = score + n, equal + n, x + n, y + n
            if score > best:
                best, end, equal_at_best, k = score, (x1, y1), equal, at + 1
        if end[0] - x0 >= MIN_WORDS:
            found.append((x0, end[0], y0, end[1], equal_at_best / max(end[0] - x0, end[1] - y0)))
    return found


def align(
    a: np.ndarray, b: np.ndarray, starts: list[tuple[int, int]], a_cut: tuple[bool, bool] = (False, False), b_cut: tuple[bool, bool] = (False, False)
) -> list[tuple[int, int, int, int, float]]:
    """Similar passages around the shared words ``a[i]``, ``b[j]`` of ``starts``:
    first and end word in either text and the share of equal words.

    Every start is aligned, unless a passage covers it or an earlier alignment
    came through it and so has judged it.  ``a_cut`` and ``b_cut`` tell whether
    more text stands before and after the words given; if a match may go on
    there, ``CutShortError`` is raised.
    """
    found: list[tuple[int, int, int, int, float]] = []
    passed: dict[int, list[tuple[int, int]]] = {}
    for i, j in starts:
        if any(p[0] <= i < p[1] for p in found) or any(x <= i < end for x, end in passed.get(i - j, ())):
            continue
        before = [(i - x - n, j - y - n, n) for x, y, n in reversed(_runs(a[:i][::-1], b[:j][::-1], a_cut[0], b_cut[0]))]
        runs = before + [(i + x, j + y, n) for x, y, n in _runs(a[i:], b[j:], a_cut[1], b_cut[1])]
        for x, y, n in runs:
            passed.setdefault(x - y, []).append((x, x + n))
        found += [p for p in _similar(runs) if not any(q[0] <= p[0] and p[1] <= q[1] for q in found)]
    return found


def _whole_words(piece: bytes, start: int, wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple[bool, bool]]:
    """Words that lie whole in a ``piece`` cut out of a text at byte ``start``,
    their places in the text, and whether the text goes on before and after."""
    hashes, begins, ends = words(piece.lower())
    cut = start > 0, len(piece) == wanted
    first = int(cut[0] and len(begins) and begins[0] == 0)
    last = len(hashes) - int(cut[1] and len(ends) and ends[-1] == len(piece))
    return hashes[first:last], begins[first:last] + start, ends[first:last] + start, cut


def _align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Passages of every chain, or the chain itself if its text was cut too short."""
    for batch in batches:
        out = []
        for values in zip(*batch.columns, strict=True):  # one by one, as texts may be long
            row = {name: value.as_py() for name, value in zip(batch.schema.names, values, strict=True)}
            if row["own"] is None or row["other"] is None:
                continue
            a, a_from, a_to, a_cut = _whole_words(row["own"], row["own_from"], row["own_wanted"])
            b, b_from, b_to, b_cut = _whole_words(row["other"], row["other_from"], row["other_wanted"])
            i = np.searchsorted(a_from, np.array(row["starts"]) + row["begin"])
            j = np.searchsorted(b_from, np.array(row["other_starts"]) + row["other_begin"])
            try:
                found = align(a, b, list(zip(i.tolist(), j.tolist(), strict=True)), a_cut, b_cut)
            except CutShortError:
                out.append((*[row[name] for name in CHAIN], None, None))
                continue
            for x0, x1, y0, y1, share in found:
                own, first = (int(a_from[x0]), int(a_to[x1 - 1])), (int(b_from[y0]), int(b_to[y1 - 1]))
                out.append((row["doc_id"], *own, row["other_id"], *first, *[None] * 4, x1 - x0, share))
        yield record_batch(ALIGNED, list(zip(*out, strict=True)) or [[]] * len(ALIGNED))


def _align_chains(texts: DataFrame, found: DataFrame, flank: int) -> DataFrame:
    """Align chains within the known stretches around them and ``flank`` more
    bytes, in both texts."""

    def side(name: str, doc: str, begin: str, end: str) -> F.Column:
        start = F.greatest(F.col(begin) - F.col("before") - flank, F.lit(0))
        wanted = F.col(end) + F.col("after") + flank - start
        return F.struct(F.lit(name).alias("side"), F.col(doc).alias("id"), start.alias("from"), wanted.alias("wanted"))

    sides = F.array(side("own", "doc_id", "begin", "end"), side("other", "other_id", "other_begin", "other_end"))
    wanted = found.withColumn("s", F.explode(sides)).select(*CHAIN, "s.*")
    piece = F.substring("text", (F.col("from") + 1).cast("int"), F.col("wanted").cast("int"))
    pieces = wanted.join(texts.withColumnRenamed("doc_id", "id"), "id").select(*CHAIN, "side", "from", "wanted", piece.alias("piece"))
    both = pieces.groupBy(*CHAIN).agg(
        *[
            F.max(F.when(F.col("side") == name, F.col(column))).alias(alias)
            for name in ("own", "other")
            for column, alias in (("piece", name), ("from", f"{name}_from"), ("wanted", f"{name}_wanted"))
        ]
    )
    return both.mapInArrow(_align_batches, ddl(ALIGNED))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per passage of at least ``MIN_WORDS`` words that an earlier
    document (smaller doc_id) also holds, up to differences in a fifth of the
    words.  Every copy of a passage in the later document has its row.

    ``begin`` and ``end`` are bytes of the UTF-8 text, at which words begin and
    end; ``first_*`` is the same passage in the earlier document.  A-Z count as
    a-z.  Rows with a null doc_id, null or short texts and repeats inside one
    document give no rows; copies of a whole document are one passage.  A passage
    that mostly repeats itself, such as one word over and over, has too few seeds
    to be found.
    """
    spark = docs.sparkSession
    folder = new_work_path(spark, "passages")
    texts = id_and_text(docs).where("doc_id is not null")
    seeds = texts.mapInArrow(_seed_batches, ddl(SEED)).repartition("deal").sortWithinPartitions("deal", "doc_id", "place")
    links = seeds.mapInArrow(_link_batches, ddl(LINK)).where("other_id < doc_id")
    pairs = links.repartition("doc_id").sortWithinPartitions("doc_id", "other_id", "place")
    left = pairs.mapInArrow(_chain_batches, ddl(CHAIN))
    flank, passages = FLANK, []
    while True:
        path = f"{folder}/{len(passages)}"
        _align_chains(texts, left, flank).write.parquet(f"{path}/aligned")
        aligned = spark.read.parquet(f"{path}/aligned")
        passages.append(aligned.where("n_words is not null"))
        # A chain inside a passage has nothing to add.  The others are written
        # apart, so that Spark knows how few they are when it joins them.
        known = passages[-1].select(F.col("doc_id").alias("id"), F.col("begin").alias("from"), F.col("end").alias("to"))
        cut_short = aligned.where("n_words is null").select(*CHAIN)
        covered = F.expr("id = doc_id AND from <= begin AND end <= to")
        cut_short.join(known, covered, "left_anti").write.parquet(f"{path}/left")
        left = spark.read.parquet(f"{path}/left")
        if left.isEmpty():
            break
        flank *= WIDEN
    first = [F.col(f"other_{name}").alias(f"first_{alias}") for name, alias in (("id", "doc_id"), ("begin", "begin"), ("end", "end"))]
    return reduce(DataFrame.unionByName, passages).select("doc_id", "begin", "end", "n_words", "similarity", *first).distinct()


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` without the passages that an earlier document holds.  Other
    columns stay, whatever their names; a document that loses all of its words is
    dropped, while one that had none stays."""
    spark = docs.sparkSession
    folder = new_work_path(spark, "cuts")
    found = repeated_passages(docs).groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", "end"))).alias("cuts"))
    # Written, so that Spark knows their size and moves no text to join few cuts.
    found.write.parquet(folder)
    spans = spark.read.parquet(folder)
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document"))
    cut = rows.join(spans, F.col("document.doc_id") == F.col("doc_id"), "left")
    text = F.col("document.text")
    data = text.cast("binary")
    # Pieces between the cuts: from the end of all cuts so far to the next one.
    state = F.aggregate(
        "cuts",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit(b"").alias("kept")),
        lambda s, c: F.struct(
            F.greatest(s["at"], c["end"]).alias("at"),
            F.concat(s["kept"], F.substring(data, (s["at"] + 1).cast("int"), F.greatest(c["begin"] - s["at"], F.lit(0)).cast("int"))).alias("kept"),
        ),
    )
    rest = F.concat(state["kept"], F.substring(data, (state["at"] + 1).cast("int"), F.length(data)))
    shorter = cut.select("document", "cuts", F.when(F.col("cuts").isNull(), text).otherwise(F.trim(rest.cast("string"))).alias("shorter"))
    kept = shorter.where(F.col("cuts").isNull() | F.col("shorter").rlike(r"\S"))
    return kept.select(*[(F.col("shorter") if name == "text" else F.col(f"document.`{name}`")).alias(name) for name in docs.columns])
