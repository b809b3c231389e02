"""Scoring texts with a context-tree-weighted byte model.

Each byte is eight binary decisions, and each decision is predicted from the
bytes before it, zero to five of them.  In every context a Krichevsky-Trofimov
estimator counts the zeros and ones, and the tree mixes "stop at this context"
with "look one byte further back" in proportion to how well either would have
coded the training texts.

Every context of the training texts has its nodes, however rare it is.  The contexts
that end in the same three bytes form a branch, and Spark deals the branches out over
its tasks.  Only the nodes of at most two bytes of context, whose number the alphabet
bounds, are mixed in one place.  The scores of the commonest grams are sent to
all workers; the other grams meet theirs in a join.

Beside the model stands a plain word model with add-one smoothing.  The counts of
the commonest words are sent along; all other words meet theirs in a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchflow.llm.components import keep
from matchflow.llm.memo import Memo, map_batches

DEPTH = 5
# Contexts of so many bytes and fewer are mixed in one place, longer ones in branches.
TRUNK = 2
GRAMS_A_TASK = 2 ** 18
# The scores of at most about so many grams are sent along.
COMMON_GRAMS = 2 ** 21
# A word is common if it makes up one part in so many of the training tokens.
COMMON_WORDS = 2 ** 21
# Never part of UTF-8: stands before the first byte and ends the text.
EDGE = b"\xff"
END_WORD = b""
_PART_BYTES = 4_000_000
# Scoring holds several numbers for each byte beside the common grams.
_SCORED_BYTES = 500_000


def _word_key(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word) - 2 ** 63


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, starts)``: for every byte and end of the texts, the ``DEPTH`` bytes
    before it and itself as one integer, and where each text starts."""
    edge = EDGE * DEPTH
    data = np.frombuffer(edge + edge.join(texts) + edge, np.uint8)
    grams = np.zeros(len(data) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = grams << 8 | data[k:len(grams) + k]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes + DEPTH - 1) - (sizes + DEPTH - 1)
    scored = np.ones(len(grams), bool)
    for k in range(1, DEPTH):
        scored[(starts + sizes + k - 1)[starts + sizes + k - 1 < len(grams)]] = False
    return grams[scored], np.cumsum(sizes) - sizes


def _parts(texts: Iterable[bytes], most: int = _PART_BYTES) -> Iterator[list[bytes]]:
    """Lists of texts of about ``most`` bytes, so that long texts do not pile up."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > most:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sums of the values of each."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def count_corpus(texts: DataFrame) -> DataFrame:
    """``(word, key, n, uses)`` over all rows of ``text`` and ``held_out``: each word of the
    training texts and each byte gram of all texts, its uses in training, and all its uses."""
    def rows(word: bool, keys: np.ndarray, n: np.ndarray, uses: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(keys), word)), *(pa.array(x, pa.int64()) for x in (keys, n, uses))],
            ["word", "key", "n", "uses"])

    def word_rows(words: Counter) -> pa.RecordBatch:
        n = np.array(list(words.values()), np.int64)
        return rows(True, np.array([_word_key(w) for w in words], np.int64), n, n)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter = Counter()
        none = np.zeros(0, np.int64)
        grams = none, none, none
        for batch in batches:
            found = list(zip(*(c.to_pylist() for c in batch.columns)))
            for held_out in (False, True):
                for part in _parts((t or "").encode().lower() for t, h in found if h == held_out):
                    if not held_out:
                        for text in part:
                            words.update(text.split())
                        words[END_WORD] += len(part)
                    new, uses = np.unique(_grams(part)[0], return_counts=True)
                    grams = _sums(*map(np.concatenate, zip(grams, (new, uses * (not held_out), uses))))
                    if len(words) > 500_000:
                        yield word_rows(words)
                        words.clear()
                    if len(grams[0]) > 2_000_000:
                        yield rows(False, *grams)
                        grams = none, none, none
        yield word_rows(words)
        yield rows(False, *grams)

    return (texts.select("text", "held_out").mapInArrow(count, "word boolean, key bigint, n bigint, uses bigint")
            .groupBy("word", "key").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, moved up by eight for small arguments."""
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the estimator gives to so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - np.log(np.pi)


def _decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each of the eight decisions about the last byte: context and node, and the bit."""
    byte = grams & 255
    for k in range(8):
        yield grams >> 8 << 8 | 1 << k | byte >> 8 - k, byte >> 7 - k & 1


def longest_contexts(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """``(nodes, deeper, zeros, ones)`` of the contexts of ``DEPTH`` bytes, from distinct
    grams and their uses: ``deeper`` is the log probability without stopping here."""
    grams, n = grams[n > 0], n[n > 0]
    # No two of the eight decisions share a node, so each is summed alone.
    each = [_sums(node, n * (1 - bit), n * bit) for node, bit in _decisions(grams)]
    nodes, zeros, ones = _sums(*map(np.concatenate, zip(*each)))
    return nodes, _log_kt(zeros, ones), zeros, ones


def mix(level: tuple[np.ndarray, ...], depths: range) -> tuple[list[tuple[np.ndarray, ...]], tuple[np.ndarray, ...]]:
    """The nodes of all ``depths``, which fall from that of ``level``, shortest contexts
    first, and the level above them.  A node holds the weight of stopping there and the
    estimate for a one.  Estimates above a half are less by 1, so that what is left for a
    zero keeps its digits, however often only ones were seen."""
    found = []
    for depth in depths:
        nodes, deeper, zeros, ones = level
        stop = _log_kt(zeros, ones)
        total = np.logaddexp(stop, deeper) - np.log(2)
        found.insert(0, (nodes, np.exp(stop - np.log(2) - total).astype(np.float32),
                         (np.where(ones > zeros, -zeros - 0.5, ones + 0.5) / (zeros + ones + 1)).astype(np.float32)))
        # Without its oldest byte a context is its parent's.
        level = _sums(nodes & (1 << 8 * depth) - 1, total, zeros, ones)
    return found, level


class ContextTree:
    """``nodes[d]`` holds the nodes of the contexts of ``d`` bytes."""

    def __init__(self, nodes: list[tuple[np.ndarray, ...]]):
        self.nodes = nodes

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each gram's last byte after the bytes before it."""
        out = np.zeros(len(grams))
        for node, bit in _decisions(grams):
            one, known = np.full(len(grams), 0.5), np.zeros(len(grams), bool)
            for depth in range(len(self.nodes) - 1, -1, -1):
                keys, weight, estimate = self.nodes[depth]
                if not len(keys):
                    continue
                wanted = node & (1 << 8 * (depth + 1)) - 1
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                here = keys[at] == wanted
                own = estimate[at].astype(np.float64)
                own += own < 0
                mixed = np.where(known, weight[at] * own + (1 - weight[at]) * one, own)
                one = np.where(here, mixed, one)
                known |= here
            out += np.log10(np.where(bit == 1, one, 1 - one))
        return out


class GramScores:
    """Looks grams up in a table with one place for each hash, so that only the
    grams that are new or were pushed out are searched for among all common ones.
    Grams that are not common have no number as their score.  ``grams`` are in order, and
    the last is larger than any looked up, so every search ends inside."""

    def __init__(self, grams: np.ndarray, scores: np.ndarray, bits: int = 21):
        self.grams, self.scores = grams, scores
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.float32)

    def search(self, grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.grams, grams)
        return np.where(self.grams[at] == grams, self.scores[at], np.float32(np.nan))

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        place = (grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).view(np.int64)
        out = self.values[place]
        missing = np.flatnonzero(self.keys[place] != grams)
        if len(missing):
            new, where = np.unique(grams[missing], return_inverse=True)
            scores = self.search(new)
            out[missing] = scores[where]
            self.keys[place[missing]] = grams[missing]
            # Two new grams may share a place: the one that stayed gives the value.
            taken = np.unique(place[missing])
            self.values[taken] = scores[np.searchsorted(new, self.keys[taken])]
        return out


def score_grams(grams: DataFrame) -> DataFrame:
    """``(key, uses, score)`` of all grams, from their ``key``, ``n`` and ``uses``."""
    tasks = -(-grams.count() // GRAMS_A_TASK) or 1
    branches = grams.repartition(tasks, F.shiftright("key", 8).bitwiseAND((1 << 8 * (TRUNK + 1)) - 1))

    def read(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
        parts = [[c.to_numpy() for c in b.columns] for b in batches]
        return [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0, np.int64)] * 3

    def grow(keys: np.ndarray, n: np.ndarray) -> tuple:
        return mix(longest_contexts(keys, n), range(DEPTH, TRUNK, -1))

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, _ = read(batches)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in grow(keys, n)[1]], ["node", "deeper", "zeros", "ones"])

    level = (branches.mapInArrow(sums, "node bigint, deeper double, zeros bigint, ones bigint")
             .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("deeper", "zeros", "ones")]).toArrow())
    trunk = grams.sparkSession.sparkContext.broadcast(
        mix(_sums(*(c.to_numpy() for c in level.columns)), range(TRUNK, -1, -1))[0])

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, uses = read(batches)
        found = ContextTree(trunk.value + grow(keys, n)[0]).log10(keys)
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(uses), pa.array(found.astype(np.float32))],
                                         ["key", "uses", "score"])

    return branches.mapInArrow(scores, "key bigint, uses bigint, score float")


def common_grams(scores: DataFrame) -> pa.Table:
    """The ``key`` and ``score`` of the most used grams, about ``COMMON_GRAMS`` at most."""
    distinct = scores.count()
    if distinct > COMMON_GRAMS:
        least = scores.agg(F.percentile_approx("uses", 1 - COMMON_GRAMS / distinct)).first()[0]
        scores = scores.filter(F.col("uses") > least)
    return scores.select("key", "score").toArrow()


def score(df: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id, ``held_out``, ``n_tokens`` (words and one end), ``n_known``,
    ``train_tokens``, ``base_score`` (the word model) and ``score`` (the context
    tree), both log10 probabilities of the lower-cased text, and ``bits_per_byte``.

    The models learn from the rows where ``held_out`` is not true.  NULL texts are
    empty: only their end is scored.  Without any training text every byte decision is even.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                     F.col(text_column).alias("text"))
    counts = keep(count_corpus(rows))
    words = counts.filter("word").select("key", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    common = words.filter(F.col("n") * COMMON_WORDS >= train_tokens).toArrow()
    gram_scores = keep(score_grams(counts.filter("not word").select("key", "n", "uses")))
    sent = common_grams(gram_scores)
    # Sorted once here, so that no worker needs a copy beside what is sent.
    order = np.argsort(sent["key"].to_numpy())
    shared = spark.sparkContext.broadcast((
        np.append(sent["key"].to_numpy()[order], 2 ** 62), np.append(sent["score"].to_numpy()[order], np.float32(np.nan)),
        common["key"].to_numpy(), np.log10(common["n"].to_numpy() + 1.0)))
    state: dict = {}

    def batch(rows: dict) -> dict:
        if not state:
            common_keys, common_scores, keys, logs = shared.value
            known = dict(zip(keys.tolist(), logs.tolist()))
            state["grams"] = GramScores(common_keys, common_scores)
            # The log count of a common word, or the key of another.
            state["words"] = Memo(lambda w: known.get(key := _word_key(w), key), limit=300_000)
        grams, word = state["grams"], state["words"]
        out = {k: [] for k in ("n_bytes", "n_tokens", "n_known", "logs", "score", "rare", "rare_grams")}
        for part in _parts(((t or "").encode().lower() for t in rows["text"]), _SCORED_BYTES):
            found, starts = _grams(part)
            scores = grams(found)
            rare_at = np.flatnonzero(np.isnan(scores))
            scores[rare_at] = 0
            out["score"] += np.add.reduceat(scores, starts, dtype=np.float64).tolist()
            out["rare_grams"] += np.split(found[rare_at], np.searchsorted(rare_at, starts[1:]))
            for text in part:
                values = [*map(word.__getitem__, text.split()), word[END_WORD]]
                rare = [v for v in values if type(v) is int]
                out["n_bytes"].append(len(text))
                out["n_tokens"].append(len(values))
                out["n_known"].append(len(values) - len(rare))
                out["logs"].append(sum(v for v in values if type(v) is float))
                out["rare"].append(rare)
        word.trim()
        return {"id": rows["id"], "held_out": rows["held_out"], **out}

    id_type = df.schema[id_column].dataType.simpleString()
    scored = keep(map_batches(rows, batch, f"id {id_type}, held_out boolean, n_bytes bigint, n_tokens bigint, "
                                           "n_known bigint, logs double, score double, rare array<bigint>, "
                                           "rare_grams array<bigint>")
                  .withColumn("row", F.monotonically_increasing_id()))
    rest = (scored.select("row", F.explode("rare").alias("key")).join(words, "key")
            .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs")))
    rest_grams = (scored.select("row", F.explode("rare_grams").alias("key"))
                  .join(gram_scores.select("key", F.col("score").cast("double").alias("gram_score")), "key")
                  .groupBy("row").agg(F.sum("gram_score").alias("more_score")))
    every = float(np.log10(train_tokens + distinct + 1.0))
    zero = F.lit(0)
    total = F.col("score") + F.coalesce("more_score", zero)
    return scored.join(rest, "row", "left").join(rest_grams, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", zero) - F.col("n_tokens") * every).alias("base_score"), total.alias("score"),
        (-total * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"))
