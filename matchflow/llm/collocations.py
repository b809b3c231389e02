"""Phrases whose words stand together more often than chance explains.

Runs of up to five words are counted by their fingerprints, so the shuffle moves a
few numbers per run and no text.  Each count carries a pointer to a text that holds
the run, and only the frequent runs are read back from there as words.

A run can only be frequent if every shorter run inside it is.  Words are counted first,
then pairs of frequent words, then longer runs of frequent pairs; tables of bits
tell the scans which are frequent.  A second, independent fingerprint shows whether two
different runs were counted as one.  Such runs are counted again by their text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchflow.llm.fingerprints import BitTable, Prefixes, split_words, word_values
from matchflow.llm.memo import map_batches
from matchflow.session import new_work_folder

LONGEST = 5
# A-Z in lower case, tabs as spaces, and every sign or line break that ends a piece as "\n".
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
# Stands between pieces.  No word can hold it.
BREAK = "."
ROWS_AT_ONCE = 2000

Runs = Iterator[tuple[int, np.ndarray, np.ndarray]]


class Pieces:
    """The words of some texts, each piece and text closed by ``BREAK``."""

    def __init__(self, langs: list[str], texts: list[str | None], print_bits: int = 64):
        marked = [(text or "").encode().translate(PLAIN).replace(b"\n", b" . ") + b" ." for text in texts]
        self.words, lengths = split_words(pa.array(marked, pa.string()))
        self.owner = np.repeat(np.arange(len(lengths)), lengths)
        self.dropped = np.uint64(64 - print_bits)
        first, self.second = word_values(self.words)
        self.first = Prefixes(first)
        is_break = self.words.dictionary_encode()
        breaks = [k for k, word in enumerate(is_break.dictionary.to_pylist()) if word == BREAK]
        self.real = is_break.indices.to_numpy(zero_copy_only=False) != (breaks[0] if breaks else -1)
        # The same words in another language are another phrase.
        self.lang = np.array([xxhash.xxh3_64_intdigest(lang) for lang in langs], np.uint64)[self.owner]

    def prints(self, n: int) -> np.ndarray:
        """The fingerprint of the run of ``n`` words at every place, language included."""
        runs = self.first.runs(n)
        # Multiplying mixes the bits, as tables of bits look at the highest only.
        mixed = (runs + self.lang[:len(runs)]) * np.uint64(0xD6E8FEB86659FD93)
        return mixed >> self.dropped << self.dropped

    def runs(self, lengths: Iterable[int], frequent: BitTable | None = None) -> Runs:
        """``(n, places, fingerprints)`` of the runs that lie within a piece.  With ``frequent``,
        only those made of words (for pairs) or pairs (for longer runs) in it."""
        lengths = list(lengths)
        part = 2 if lengths[0] > 2 else 1
        good = self.real
        if part == 2:
            good = good[:-1] & good[1:]
        if frequent is not None:
            good = good & frequent.holds(self.prints(part))
        whole, width = good, part
        for n in lengths:
            while width < n:
                whole, width = whole[:-1] & good[len(good) - len(whole) + 1:], width + 1
            at = np.flatnonzero(whole)
            yield n, at, self.prints(n)[at]


def _scan(texts: DataFrame, print_bits: int, find: Callable[[Pieces], Runs]) -> DataFrame:
    """``(print, check, uses, of)`` for every run that ``find`` yields, added up within
    each task; ``of`` points to one text that holds it."""
    names = ["print", "check", "uses", "of"]

    def total(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        prints, check, of = map(np.concatenate, zip(*parts))
        order = np.argsort(prints, kind="stable")
        prints, check, of = prints[order], check[order], of[order]
        new = np.ones(len(prints), bool)
        new[1:] = (prints[1:] != prints[:-1]) | (check[1:] != check[:-1])
        new = np.flatnonzero(new)
        columns = prints[new].view(np.int64), check[new].view(np.int64), np.diff(np.append(new, len(prints))), of[new]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                pieces = Pieces(batch.column(0).to_pylist(), batch.column(1).to_pylist(), print_bits)
                of, second = batch.column(2).to_numpy(), Prefixes(pieces.second)
                for n, at, prints in find(pieces):
                    waiting.append((prints, second.runs(n)[at], of[pieces.owner[at]]))
                    held += len(at)
                if held > 3_000_000:
                    yield total(waiting)
                    waiting, held = [], 0
        if held:
            yield total(waiting)

    return texts.select("lang", "text", "of").mapInArrow(count, "print bigint, check bigint, uses bigint, of bigint")


def _frequent(counts: DataFrame, least: int) -> DataFrame:
    """Runs with at least ``least`` uses, stored; ``mixed`` if different runs share the print."""
    path = new_work_folder(counts.sparkSession, "frequent-runs")
    (counts.repartition("print").groupBy("print")
     .agg(F.sum("uses").alias("uses"), F.min("of").alias("of"), F.min("check").alias("check"),
          (F.min("check") != F.max("check")).alias("mixed"))
     .filter(F.col("uses") >= least).write.parquet(path))
    return counts.sparkSession.read.parquet(path)


def _read_back(texts: DataFrame, frequent: DataFrame, print_bits: int) -> DataFrame:
    """``(lang, phrase, words, uses)`` of frequent runs, read from the texts they point to."""
    path = new_work_folder(texts.sparkSession, "run-pointers")
    frequent.groupBy("of").agg(F.collect_list("print").alias("prints"), F.collect_list("check").alias("checks")) \
        .write.parquet(path)
    pointers = texts.sparkSession.read.parquet(path)

    def phrases(rows: dict) -> dict:
        out = {"print": [], "lang": [], "phrase": [], "words": []}
        for lang, text, prints, checks in zip(*(rows[c] for c in ("lang", "text", "prints", "checks"))):
            pieces, wanted = Pieces([lang], [text], print_bits), dict(zip(prints, checks))
            second, values = Prefixes(pieces.second), np.array(prints, np.int64).view(np.uint64)
            for n, at, found in pieces.runs(range(1, LONGEST + 1)):
                hit = np.isin(found, values)
                pairs = found[hit].view(np.int64), second.runs(n)[at[hit]].view(np.int64), at[hit]
                for value, check, start in zip(*(x.tolist() for x in pairs)):
                    if wanted.get(value) == check:
                        del wanted[value]
                        row = value, lang, " ".join(pieces.words.slice(start, n).to_pylist()), n
                        for column, x in zip(out.values(), row):
                            column.append(x)
        return out

    # Copies of a text share one pointer, so one of them is read.
    read = map_batches(texts.dropDuplicates(["of"]).join(pointers, "of").select("lang", "text", "prints", "checks"), phrases,
                       "print bigint, lang string, phrase string, words int")
    return read.dropDuplicates(["print"]).join(frequent.select("print", "uses"), "print") \
        .select("lang", "phrase", "words", "uses")


def _count_texts(texts: DataFrame, mixed: DataFrame, print_bits: int, least: int) -> DataFrame:
    """Count the runs with a print in ``mixed`` by their text instead."""
    prints = np.sort(mixed.select("print").toPandas()["print"].to_numpy(np.int64).view(np.uint64))

    def count(rows: dict) -> dict:
        out = {"lang": [], "phrase": [], "words": []}
        for lang, text in zip(rows["lang"], rows["text"]):
            pieces = Pieces([lang], [text], print_bits)
            for n, at, found in pieces.runs(range(1, LONGEST + 1)):
                for start in at[np.isin(found, prints)].tolist():
                    for column, x in zip(out.values(), (lang, " ".join(pieces.words.slice(start, n).to_pylist()), n)):
                        column.append(x)
        return out

    return (map_batches(texts.select("lang", "text"), count, "lang string, phrase string, words int")
            .groupBy("lang", "phrase", "words").agg(F.count(F.lit(1)).alias("uses")).filter(F.col("uses") >= least))


def frequent_phrases(texts: DataFrame, least: int, print_bits: int = 64) -> DataFrame:
    """``(lang, phrase, words, uses)``: every run of one to five words that occurs at least
    ``least`` times in its language.  ``texts`` has ``lang``, ``text`` and ``of``, a hash of both."""
    words = _frequent(_scan(texts, print_bits, lambda p: p.runs([1])), least)
    known = texts.sparkSession.sparkContext.broadcast(BitTable(words, "print"))
    pairs = _frequent(_scan(texts, print_bits, lambda p: p.runs([2], known.value)), least)
    paired = texts.sparkSession.sparkContext.broadcast(BitTable(pairs, "print"))
    longer = _frequent(_scan(texts, print_bits, lambda p: p.runs(range(3, LONGEST + 1), paired.value)), least)
    runs = words.unionByName(pairs).unionByName(longer)
    mixed = runs.groupBy("print").agg(F.bool_or("mixed").alias("mixed"), F.count(F.lit(1)).alias("n")) \
        .filter("mixed or n > 1").select("print")
    found = _read_back(texts, runs.join(mixed, "print", "left_anti"), print_bits)
    # With 64-bit prints this needs some 2**32 different runs for a single case.
    if mixed.isEmpty():
        return found
    return found.unionByName(_count_texts(texts, mixed, print_bits, least))


def word_totals(texts: DataFrame) -> DataFrame:
    """``(lang, n)``: all words of each language."""
    words = F.regexp_count("text", F.lit(r"[^ \t.,;:!?\n\x0B\f\r]+")).cast("bigint")
    return texts.groupBy("lang").agg(F.coalesce(F.sum(words), F.lit(0)).alias("n"))


def best_phrases(phrases: DataFrame, totals: DataFrame, top: int) -> DataFrame:
    """Score ``phrases`` (see ``frequent_phrases``), drop those inside a longer one, rank the rest."""
    part = F.split("phrase", " ", -1)
    uses = phrases.select("lang", F.col("phrase").alias("part"), "uses")
    cuts = (phrases.filter("words > 1").withColumn("k", F.explode(F.expr("sequence(1, words - 1)")))
            .select("lang", "phrase", F.col("uses").alias("a"), "k",
                    F.array_join(F.slice(part, F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice(part, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right")))
    scored = (cuts.join(uses.withColumnsRenamed({"part": "left", "uses": "l"}), ["lang", "left"])
              .join(uses.withColumnsRenamed({"part": "right", "uses": "r"}), ["lang", "right"])
              .join(totals, "lang")
              .withColumn("score", F.expr("(cast(a as decimal(19)) * cast(1000 as decimal(4)) * cast(n as decimal(15)))"
                                          " div (cast(l as decimal(19)) * cast(r as decimal(19)))")))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # A phrase within a longer one of equal uses is also within one that is longer by one word.
    short = F.col("words") - 1
    inner = (phrases.filter("words > 2")
             .select("lang", "uses", F.explode(F.array(F.slice(part, F.lit(1), short), F.slice(part, F.lit(2), short)))
                     .alias("inner"))
             .groupBy("lang", F.array_join("inner", " ").alias("phrase")).agg(F.max("uses").alias("inside")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.join(inner, ["lang", "phrase"], "left").filter("inside is null or inside < a")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def collocations(df: DataFrame, least: int = 100, top: int = 2000, text_column: str = "text",
                 lang_column: str = "lang", print_bits: int = 64) -> DataFrame:
    """The ``top`` phrases of two to five words of each language: ``lang``, ``rank``, ``phrase``,
    its uses ``a``, the uses ``l`` and ``r`` of its two parts, the language's words ``n``
    and ``score``, the whole part of ``1000 * a * n / (l * r)`` at the cut where that is least.

    Text is taken in pieces between signs and line breaks, with A-Z in lower case.  Phrases
    with fewer than ``least`` uses are left out, and so are those that only occur
    inside one longer phrase.  NULL languages count as ``und`` and NULL texts as
    empty; repeated rows count again.  Equal scores go by uses, then by phrase.
    """
    texts = df.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    texts = texts.withColumn("of", F.xxhash64("lang", "text"))
    path = new_work_folder(df.sparkSession, "frequent-phrases")
    frequent_phrases(texts, least, print_bits).write.parquet(path)
    phrases = df.sparkSession.read.parquet(path)
    return best_phrases(phrases, word_totals(texts), top)
