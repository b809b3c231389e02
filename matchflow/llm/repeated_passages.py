"""Removing passages that an earlier text already holds.

A window is a fixed number of consecutive words.  Every word of a window whose words
also stand earlier (in a smaller id, or further up in the same text) is removed.

Most windows occur once, and a count-min sketch finds out which.  Each window is counted
through its anchor: the run of ``ANCHOR`` words inside it with the least fingerprint.  Equal
windows have equal anchors, and neighbouring windows mostly share one, so the sketch
counts a seventh of the positions.  It can only overestimate.  Windows whose anchor
it has seen twice are then grouped exactly, by 128 bits of fingerprint, and no
repeated window is lost.

Windows are dealt out by anchor, several to a row.  Anchors that hold too many
rows for one task are dealt out window by window.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.fingerprints import Prefixes, split_words, word_values
from matchflow.llm.memo import map_batches
from matchflow.llm.skew import frequent_from, join_by_use
from matchflow.session import new_work_folder

ANCHOR = 8
# The sketch is kept and merged in slices of this many counters.
SLICE = 2 ** 20
ROWS_AT_ONCE = 2000


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` (a minimum or maximum) of every ``size`` neighbours."""
    done = 1
    while 2 * done <= size:
        values, done = best(values[:-done], values[done:]), 2 * done
    return best(values[:len(values) - (size - done)], values[size - done:]) if done < size else values


@dataclass
class Windows:
    """All windows of some texts, laid end to end: where each starts, its text, its place
    there, its fingerprint and its anchor; and each anchor once per position."""

    text: np.ndarray
    start: np.ndarray
    key: np.ndarray
    anchor: np.ndarray
    anchors: np.ndarray


def windows(texts: pa.Array, size: int) -> Windows:
    """The windows of ``size`` words in every text."""
    words, lengths = split_words(texts)
    if len(words) < size:
        return Windows(*[np.zeros(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64, np.uint64)])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    inside = owner[:len(owner) - size + 1] == owner[size - 1:]  # not reaching into the next text
    first, second = word_values(words)
    grams, span = Prefixes(second).runs(ANCHOR), size - ANCHOR + 1
    least = np.where(inside, sliding(grams, span, np.minimum), np.uint64(0))
    edge = np.zeros(span - 1, np.uint64)
    chosen = sliding(np.concatenate([edge, least, edge]), span, np.maximum) == grams
    at = np.flatnonzero(inside)
    text = owner[at]
    return Windows(text, at - (ends - lengths)[text], Prefixes(first).runs(size)[at], least[at], grams[chosen])


class Sketch:
    """Two rows of counters that stop at two, as bits for "seen" and "seen again"."""

    def __init__(self, bits: int):
        self.bits = bits

    def slots(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each anchor's counter in both rows."""
        down = np.uint64(64 - self.bits)
        other = (anchors * np.uint64(0xD6E8FEB86659FD93)) >> down
        return anchors >> down, other + np.uint64(2 ** self.bits)

    def slices(self, anchors: np.ndarray) -> Iterator[tuple[int, bytes, bytes]]:
        """The slices of a sketch that has counted ``anchors``, as packed bits."""
        used, times = np.unique(np.concatenate(self.slots(anchors)), return_counts=True)
        parts = (used // np.uint64(SLICE)).astype(np.int64)
        for part in np.unique(parts).tolist():
            low, high = np.searchsorted(parts, [part, part + 1])
            place = (used[low:high] % np.uint64(SLICE)).astype(np.int64)
            seen, again = np.zeros(SLICE, bool), np.zeros(SLICE, bool)
            seen[place], again[place[times[low:high] > 1]] = True, True
            yield part, np.packbits(seen).tobytes(), np.packbits(again).tobytes()

    def repeated(self, again: np.ndarray, anchors: np.ndarray) -> np.ndarray:
        """Whether both counters of each anchor have reached two."""
        hits = [again[s >> np.uint64(3)] >> (np.uint8(7) - (s & np.uint64(7)).astype(np.uint8)) & 1
                for s in self.slots(anchors)]
        return (hits[0] & hits[1]).astype(bool)


def _merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Combine the slices of many sketches: a counter seen by two of them has reached two."""
    merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part, *bits in zip(*(column.to_pylist() for column in batch.columns)):
            seen, again = (np.frombuffer(b, np.uint8) for b in bits)
            if part in merged:
                old_seen, old_again = merged[part]
                seen, again = seen | old_seen, again | old_again | (seen & old_seen)
            merged[part] = seen, again
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(merged), pa.int64()), pa.array([s.tobytes() for s, _ in merged.values()], pa.binary()),
         pa.array([a.tobytes() for _, a in merged.values()], pa.binary())], ["slice", "seen", "again"])


def count_anchors(texts: DataFrame, size: int, sketch: Sketch) -> np.ndarray:
    """The merged "seen again" bits of every anchor of ``texts``.

    They pass through the driver, so ``sketch.bits`` bounds them.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def flush() -> pa.RecordBatch:
            rows = list(zip(*sketch.slices(np.concatenate(waiting)))) or [(), (), ()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(rows, (pa.int64(), pa.binary(), pa.binary()))],
                ["slice", "seen", "again"])

        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                found = windows(batch.column(0).slice(at, ROWS_AT_ONCE), size).anchors
                waiting.append(found)
                held += len(found)
                if held > 8_000_000:
                    yield flush()
                    waiting, held = [], 0
        if held:
            yield flush()

    schema = "slice bigint, seen binary, again binary"
    merged = texts.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(_merge, schema)
    again = np.zeros(2 * 2 ** sketch.bits // 8, np.uint8)
    for row in merged.select("slice", "again").toLocalIterator():
        again[row[0] * SLICE // 8:][:SLICE // 8] = np.frombuffer(row[1], np.uint8)
    return again


def _first_of_each(keys: tuple[np.ndarray, ...]) -> np.ndarray:
    """True where a row of ``keys`` stands for the first time."""
    order = np.lexsort((np.arange(len(keys[0])), *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order[1:]] != k[order[:-1]] for k in keys])
    first = np.zeros(len(order), bool)
    first[order[new]] = True
    return first


def likely_repeats(texts: DataFrame, size: int, sketch: Sketch, again: np.ndarray) -> DataFrame:
    """``(anchor, id, of, start, keys)``: neighbouring windows with one anchor that the
    sketch has seen twice, as the place of the first and the fingerprints of all.

    Texts are taken in batches, and of equal windows in a batch only the first goes on to be
    compared with other batches.  The others are known to be repeats: they come as rows
    without an anchor, with their places in ``starts``.
    """
    shared = texts.sparkSession.sparkContext.broadcast(again)
    kinds = pa.int64(), None, pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int32())

    def rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        order = pc.sort_indices(batch, [("id", "ascending"), ("of", "ascending")], null_placement="at_start")
        sorted_rows = [batch.column(k).take(order) for k in range(3)]
        number = sorted_rows[0].dictionary_encode(null_encoding="encode").indices.to_numpy(), sorted_rows[1].to_numpy()
        once = pa.array(_first_of_each(number))  # equal rows are one text, not a repeated one
        ids, of, text = (column.filter(once) for column in sorted_rows)
        found = windows(text, size)
        likely = np.flatnonzero(sketch.repeated(shared.value, found.anchor))
        key, anchor, start, text = (x[likely] for x in (found.key, found.anchor, found.start, found.text))
        new = _first_of_each((key, anchor))
        late, late_text = start[~new], text[~new]
        key, anchor, start, text = key[new], anchor[new], start[new], text[new]

        def runs(*changes: np.ndarray) -> np.ndarray:
            """Where a row differs from the one before, and the end."""
            return np.flatnonzero(np.concatenate([[True], np.logical_or.reduce(changes), [True]]))

        def lists(values: np.ndarray, edges: np.ndarray, kind: pa.DataType) -> pa.Array:
            return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(values, kind))

        if len(key):
            edges = runs(anchor[1:] != anchor[:-1], text[1:] != text[:-1], start[1:] != start[:-1] + 1)
            at = edges[:-1]
            yield anchor[at].view(np.int64), ids.take(pa.array(text[at])), of.take(pa.array(text[at])), start[at], \
                lists(key.view(np.int64), edges, pa.int64()), None
        if len(late):
            edges = runs(late_text[1:] != late_text[:-1])
            owner = pa.array(late_text[edges[:-1]])
            yield None, ids.take(owner), of.take(owner), None, None, lists(late, edges, pa.int32())

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_AT_ONCE):
                for row in rows(whole.slice(at, ROWS_AT_ONCE)):
                    count = len(row[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(count, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x, kind)
                         for x, kind in zip(row, kinds)], ["anchor", "id", "of", "start", "keys", "starts"])

    return texts.select("id", "of", "text").mapInArrow(
        find, f"anchor bigint, id {texts.schema['id'].dataType.simpleString()}, of bigint, start int, "
              "keys array<bigint>, starts array<int>")


def _not_first(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in order of anchor, id and place, the windows that stand further up."""
    anchor, before, seen = None, None, set()
    for batch in batches:
        rows, starts = [], []
        places = zip(*(batch.column(k).to_pylist() for k in range(4)))
        for k, (place, keys) in enumerate(zip(places, batch.column(4).to_pylist())):
            if place == before:
                continue  # the same row again, not another text
            if place[0] != anchor:
                anchor, seen = place[0], set()
            before, late = place, []
            for offset, key in enumerate(keys, place[3]):
                if key in seen:
                    late.append(offset)
                seen.add(key)
            if late:
                rows.append(k)
                starts.append(late)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1).take(pa.array(rows, pa.int64())), batch.column(2).take(pa.array(rows, pa.int64())),
             pa.array(starts, pa.list_(pa.int32()))], ["id", "of", "starts"])


def later_windows(stored: DataFrame) -> DataFrame:
    """``(id, of, starts)``: the windows of ``stored`` (see ``likely_repeats``) that also stand earlier."""
    settled = stored.filter(F.col("anchor").isNull()).select("id", "of", "starts")
    likely = stored.filter(F.col("anchor").isNotNull()).drop("starts")
    id_type = likely.schema["id"].dataType.simpleString()
    counts = likely.groupBy("anchor").agg(F.count(F.lit(1)).alias("uses"))
    limit = frequent_from(likely.count())
    often = F.broadcast(counts.filter(F.col("uses") >= limit).select("anchor"))
    rare = likely.join(often, "anchor", "left_anti").repartition("anchor") \
        .sortWithinPartitions("anchor", "id", "of", "start") \
        .mapInArrow(_not_first, f"id {id_type}, of bigint, starts array<int>")

    single = likely.join(often, "anchor", "left_semi").select(
        "anchor", "id", "of", "start", F.posexplode("keys").alias("offset", "key")).select(
        "anchor", "key", F.struct("id", "of", (F.col("start") + F.col("offset")).alias("start")).alias("place"))
    first = single.groupBy("anchor", "key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("uses"))
    late = join_by_use(single, first.filter("uses > 1"), ["anchor", "key"], "uses", limit) \
        .filter("place > first").select("place.id", "place.of", F.array("place.start").alias("starts"))
    return settled.unionByName(rare).unionByName(late)


def drop_repeated_passages(df: DataFrame, size: int = 20, id_column: str = "doc_id", text_column: str = "text",
                           most_bits: int = 26) -> DataFrame:
    """Per row: the id, ``n_words``, ``n_removed`` and ``kept``, the words that stay, joined by
    one space.

    Words are separated by ASCII white space.  ``size`` is at least ``ANCHOR``.  The sketch
    grows with the texts up to two rows of ``2**most_bits`` counters; beyond that more windows
    are compared exactly, with the same result.  NULL texts have no words.  A NULL id comes
    before all others.  Equal rows count as one text and get equal results; different
    texts under one id are told apart.  Other columns are dropped.
    """
    spark = df.sparkSession
    texts = df.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("of"),
                      F.col(text_column).alias("text"))
    chars = texts.agg(F.sum(F.length("text").cast("bigint"))).first()[0] or 0
    sketch = Sketch(min(max(int(chars // 16).bit_length(), 20), most_bits))
    stored = new_work_folder(spark, "likely-repeats")
    likely_repeats(texts, size, sketch, count_anchors(texts, size, sketch)) \
        .write.option("compression", "zstd").parquet(stored)
    late = (later_windows(spark.read.parquet(stored)).groupBy("id", "of")
            .agg(F.flatten(F.collect_list("starts")).alias("starts"))
            .withColumnsRenamed({"id": "late_id", "of": "late_of"}))

    def cut(rows: dict) -> dict:
        out = {"id": rows["id"], "n_words": [], "n_removed": [], "kept": []}
        for text, starts in zip(rows["text"], rows["starts"]):
            words = (text or "").encode().split()
            out["n_words"].append(len(words))
            if starts:
                change = np.bincount(starts, minlength=len(words) + 1)
                change[size:] -= change[:-size].copy()
                words = [w for w, late in zip(words, np.cumsum(change[:-1]).tolist()) if not late]
            out["n_removed"].append(out["n_words"][-1] - len(words))
            out["kept"].append(b" ".join(words).decode())
        return out

    marked = texts.join(late, F.col("id").eqNullSafe(F.col("late_id")) & (F.col("of") == F.col("late_of")), "left")
    return map_batches(marked.select("id", "text", "starts"), cut,
                       f"id {df.schema[id_column].dataType.simpleString()}, n_words bigint, n_removed bigint, kept string") \
        .withColumnRenamed("id", id_column)
