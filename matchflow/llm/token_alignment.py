"""Aligning the tokens of two vocabularies over the same text.

Both token sequences cover the same bytes.  Wherever tokens of both end at the same
byte, a group closes; within a group, tokens are linked if their bytes overlap.

No token of either vocabulary reaches across some places in a text: before white space that
follows another character, and mostly between a word and the sign behind it.  There a
text falls into units, which repeat and are aligned once per worker.  Any stretch of a text is a ``Fragment``: an open head, the groups of its whole
units, and an open tail.  Joining two fragments is associative, so chunks of a very long
text are aligned by separate tasks and joined pair by pair, in a tree.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.byte_bpe import SPLIT
from matchflow.llm.id_files import BYTE_OF
from matchflow.llm.memo import map_batches
from matchflow.session import new_work_folder

SIGNS = "!\"#$%&'()*+,-./:;<=>?@[\\]^`{|}~"
# Every character that Unicode counts as white space.
SPACE = "\\t-\\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
COLUMNS = "n_a bigint, n_b bigint, n_groups bigint, groups string, links binary"


@dataclass(frozen=True, slots=True)
class Groups:
    """Closed groups: as text (``a1,a2|b1;a3|b2``), their links as little-endian 64-bit
    pair numbers, and how many tokens they hold.  ``same`` is false if the tokens of
    the two vocabularies stand for different bytes."""

    text: str = ""
    links: bytes = b""
    n_a: int = 0
    n_b: int = 0
    same: bool = True


def joined(parts: list[Groups]) -> Groups:
    return Groups(";".join([p.text for p in parts if p.text]), b"".join([p.links for p in parts]),
                  sum([p.n_a for p in parts]), sum([p.n_b for p in parts]), all([p.same for p in parts]))


class Aligner:
    """Aligns a byte-level vocabulary file (a) with a SentencePiece model file (b)."""

    def __init__(self, byte_file: str, piece_file: str, limit: int = 200_000):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        entries = Tokenizer.from_file(byte_file).get_vocab(with_added_tokens=False)
        ranks = {bytes(BYTE_OF[c] for c in token): i for token, i in entries.items() if all(c in BYTE_OF for c in token)}
        ranks = {token: i for token, i in ranks.items() if token != b"<|endoftext|>"}
        self.encode_a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.a_size = {i: len(token) for token, i in ranks.items()}
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)]
        self.b_size = list(map(len, self.b_bytes))
        # A line break is a token of its own, so what follows it is encoded as it stands.
        self.after_break = len(self.b.encode("\n"))
        self.split = re.compile(self._unit_pattern(pieces)).findall
        self.units: dict[str, Groups] = {}
        self.limit = limit

    def _unit_pattern(self, pieces: list[str]) -> str:
        """A word or a run of other characters, with the white space before it."""
        pairs = {(a, b) for i, piece in enumerate(pieces) if not self.b.is_byte(i) and not self.b.is_control(i)
                 for a, b in zip(piece, piece[1:])}
        # Letters and digits that pieces join to a sign, such as a raised digit, are no word.
        mixed = "".join(sorted({a for a, b in pairs if a.isalnum() and b in SIGNS}))
        # Nor is there an end before white space that pieces join to the character before.
        stuck = "".join(sorted({b for a, b in pairs if re.match(f"[^{SPACE}▁]", a) and re.match(f"[{SPACE}]", b)}))
        more = f"(?:[{stuck}][{SPACE}]*[^{SPACE}]*)*" if stuck else ""
        return (rf"[{SPACE}]*(?:[^\W_{mixed}]+(?=[ \n{re.escape(SIGNS)}]|\Z)|[^{SPACE}]+{more})|[{SPACE}]+")

    def learn(self, units: set[str]) -> None:
        """Align the units that are not known yet."""
        new = [unit for unit in units if unit not in self.units]
        # The second vocabulary puts a space before every text that is not empty.
        own = [unit[0] == " " and len(unit) > 1 for unit in new]
        texts = [unit[1:] if spaced else "\n" + unit for unit, spaced in zip(new, own)]
        for unit, spaced, b in zip(new, own, self.b.encode(texts, num_threads=1) if texts else []):
            self.units[unit] = self._align(unit, self.encode_a(unit), b if spaced else b[self.after_break:])

    def trim(self) -> None:
        """Forget the units when there are too many to keep."""
        if len(self.units) > self.limit:
            self.units.clear()

    def _align(self, unit: str, a: list[int], b: list[int]) -> Groups:
        if b"".join([self.b_bytes[i] for i in b]) != unit.encode():
            return Groups(same=False)
        size_a, size_b, width = self.a_size, self.b_size, len(self.b_size)
        text, links = "", []
        i = j = first_a = first_b = 0
        ahead = size_a[a[0]] - size_b[b[0]]  # bytes by which the current token of a ends later
        while True:
            links.append(a[i] * width + b[j])
            if ahead == 0:
                i, j = i + 1, j + 1
                text += f";{','.join(map(str, a[first_a:i]))}|{','.join(map(str, b[first_b:j]))}"
                if i == len(a):
                    return Groups(text[1:], array("q", links).tobytes(), len(a), len(b))
                first_a, first_b = i, j
                ahead = size_a[a[i]] - size_b[b[j]]
            elif ahead < 0:
                i += 1
                ahead += size_a[a[i]]
            else:
                j += 1
                ahead -= size_b[b[j]]

    def stretches(self, texts: list[str]) -> list[list[Groups]]:
        """The groups of every unit of each text."""
        split = [self.split(text) for text in texts]
        self.learn(set().union(*split))
        return [[self.units[unit] for unit in units] for units in split]

    def groups(self, text: str) -> Groups:
        """The groups of a stretch that begins and ends where units do."""
        return joined(self.stretches([text])[0])


@dataclass(frozen=True)
class Fragment:
    """A stretch of text: ``head`` up to its first unit end, the closed groups, and ``tail``
    from the last unit end on.  Without a unit end it is all ``head`` and ``closed`` is None."""

    head: str
    closed: Groups | None = None
    tail: str = ""

    @classmethod
    def of(cls, text: str, aligner: Aligner) -> Fragment:
        head, *units = aligner.split(text) or [""]
        if not units:
            return cls(head)
        return cls(head, joined(aligner.stretches(["".join(units[:-1])])[0]), units[-1])

    def then(self, other: Fragment, aligner: Aligner) -> Fragment:
        """This stretch and the one right after it as one."""
        if self.closed is None:
            return Fragment(self.head + other.head, other.closed, other.tail)
        if other.closed is None:
            return Fragment(self.head, self.closed, self.tail + other.head)
        middle = aligner.groups(self.tail + other.head)
        return Fragment(self.head, joined([self.closed, middle, other.closed]), other.tail)

    def whole(self, aligner: Aligner) -> Groups:
        """The groups of a stretch that is a whole text, with the space before it."""
        ends = [aligner.groups(" " + self.head)]
        return joined(ends if self.closed is None else [*ends, self.closed, aligner.groups(self.tail)])


@lru_cache(maxsize=2)
def aligner_of(byte_file: str, piece_file: str) -> Aligner:
    return Aligner(byte_file, piece_file)


def vocabulary_size(piece_file: str) -> int:
    """The number of ids of a SentencePiece model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()


def _columns(found: Iterable[Groups]) -> dict[str, list]:
    """The output columns of whole texts; texts whose bytes differ have no tokens."""
    kept = [g if g.same else Groups() for g in found]
    return {"n_a": [g.n_a for g in kept], "n_b": [g.n_b for g in kept],
            "n_groups": [g.text.count("|") for g in kept], "groups": [g.text for g in kept],
            "links": [g.links for g in kept]}


def align(df: DataFrame, byte_file: str, piece_file: str, id_column: str = "doc_id", text_column: str = "text",
          chunk_chars: int = 65_536, fan_in: int = 16) -> DataFrame:
    """Per row: the id, tokens of both vocabularies, ``n_groups``, ``groups`` as text and
    ``links`` as little-endian 64-bit pair numbers (first id * size of the second vocabulary
    + second id).

    The first vocabulary encodes a space and the text; the second adds the space itself.
    NULL and empty texts, and texts that the second vocabulary does not give back
    byte by byte, have no tokens.  Repeated rows stay; other columns are dropped.
    Texts longer than ``chunk_chars`` are aligned in chunks, of which ``fan_in`` are joined
    at a time.
    """
    def short(rows: dict) -> dict:
        aligner = aligner_of(byte_file, piece_file)
        found = [joined(parts) for parts in aligner.stretches([" " + text if text else "" for text in rows["text"]])]
        aligner.trim()
        return {"id": rows["id"], **_columns(found)}

    def chunk(rows: dict) -> dict:
        aligner = aligner_of(byte_file, piece_file)
        found = [Fragment.of(text, aligner) for text in rows["chunk"]]
        aligner.trim()
        closed = [f.closed or Groups() for f in found]
        return {k: rows[k] for k in ("id", "of", "part")} | {
            "head": [f.head for f in found], "split": [f.closed is not None for f in found],
            "groups": [g.text for g in closed], "links": [g.links for g in closed], "n_a": [g.n_a for g in closed],
            "n_b": [g.n_b for g in closed], "same": [g.same for g in closed], "tail": [f.tail for f in found]}

    def one_of(rows: pd.DataFrame) -> Fragment:
        aligner = aligner_of(byte_file, piece_file)
        fragments = [Fragment(r.head, Groups(r.groups, r.links, r.n_a, r.n_b, r.same) if r.split else None, r.tail)
                     for r in rows.sort_values("part").itertuples()]
        return reduce(lambda left, right: left.then(right, aligner), fragments)

    def join(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.sort_values("part")
        one = one_of(rows)
        g = one.closed or Groups()
        out = rows.iloc[:1].assign(part=rows["part"].iloc[0] // fan_in, head=one.head, split=one.closed is not None,
                                   groups=g.text, n_a=g.n_a, n_b=g.n_b, same=g.same, tail=one.tail)
        out["links"] = [g.links]
        return out

    def finish(group: pd.DataFrame) -> pd.DataFrame:
        found = one_of(group).whole(aligner_of(byte_file, piece_file))
        return pd.DataFrame({"id": group["id"].iloc[:1].array, "of": group["of"].iloc[:1].array, **_columns([found])})

    kind = df.schema[id_column].dataType.simpleString()
    texts = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    whole = map_batches(texts.filter(size <= chunk_chars), short, f"id {kind}, {COLUMNS}", rows=500)

    parts = -(-(texts.agg(F.max(size)).first()[0] or 0) // chunk_chars)
    if parts <= 1:
        return whole.withColumnRenamed("id", id_column)
    long = texts.filter(size > chunk_chars).select("id", F.xxhash64("text").alias("of"), "text")
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = (long.select("id", "of", "text", F.posexplode(starts).alias("part", "start"))
              .select("id", "of", "part", F.expr(f"substring(text, start + 1, {chunk_chars})").alias("chunk"))
              .dropDuplicates(["id", "of", "part"]))
    schema = (f"id {kind}, of bigint, part int, head string, split boolean, groups string, links binary, "
              "n_a bigint, n_b bigint, same boolean, tail string")
    fragments = map_batches(chunks, chunk, schema, rows=100)
    while parts > fan_in:
        fragments = fragments.groupBy("id", "of", F.floor(F.col("part") / fan_in)).applyInPandas(join, schema)
        parts = -(-parts // fan_in)
    # The last join also finishes the texts, since a further Python step would need workers of its own.
    done = fragments.groupBy("id", "of").applyInPandas(finish, f"id {kind}, of bigint, {COLUMNS}").withColumnsRenamed(
        {"id": "done_id", "of": "done_of"})
    found = long.select("id", "of").join(done, F.col("id").eqNullSafe(F.col("done_id")) & (F.col("of") == F.col("done_of")))
    return whole.unionByName(found.select(*whole.columns)).withColumnRenamed("id", id_column)


def _document_counts(stored: DataFrame) -> DataFrame:
    """``(pair, docs)``: in how many rows each pair is linked, stored."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0

        def total() -> pa.RecordBatch:
            pairs, docs = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(docs, pa.int64())], ["pair", "docs"])

        for batch in batches:
            for links in batch.column(0):
                waiting.append(np.unique(np.frombuffer(links.as_buffer(), "<i8")))
                held += len(waiting[-1])
            if held > 8_000_000:
                yield total()
                waiting, held = [], 0
        if held:
            yield total()

    path = new_work_folder(stored.sparkSession, "pair-counts")
    (stored.select("links").mapInArrow(count, "pair bigint, docs bigint").repartition("pair")
     .groupBy("pair").agg(F.sum("docs").alias("docs")).write.parquet(path))
    return stored.sparkSession.read.parquet(path)


def link_scores(aligned: DataFrame, second_size: int, held_pairs: int = 1_000_000) -> DataFrame:
    """``aligned`` (see ``align``) with ``links`` replaced by ``n_links``, ``n_best`` and ``count_sum``.

    A pair's count is the number of rows that hold it linked.  ``n_best`` counts the links
    whose count no other pair of the same first id exceeds; ``count_sum`` adds up the
    counts of all links.  Every task knows the ``held_pairs`` commonest pairs; the
    links of others are looked up by a join.  ``second_size`` is the size of the second
    vocabulary.
    """
    spark = aligned.sparkSession
    path = new_work_folder(spark, "aligned-tokens")
    aligned.withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    pairs = _document_counts(stored)
    first = F.expr(f"pair div {second_size}")
    # One row per id of the first vocabulary.
    best = pairs.groupBy(first.alias("first")).agg(F.max("docs").alias("best"))
    levels = sorted(pairs.groupBy(F.length(F.bin("docs")).alias("bits")).count().collect(), reverse=True)
    least, held = 1, 0
    for level in levels:
        held += level["count"]
        if held > held_pairs:
            least = 2 ** level["bits"]
            break
    common = pairs.filter(F.col("docs") >= least).toPandas().sort_values("pair")
    top = best.toPandas()
    most = np.zeros(int(top["first"].max()) + 1 if len(top) else 1, np.int64)
    most[top["first"].to_numpy(np.int64)] = top["best"]
    known = spark.sparkContext.broadcast((common["pair"].to_numpy(np.int64), common["docs"].to_numpy(np.int64), most))
    kept = [c for c in stored.columns if c != "links"]

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, docs, most = known.value
        for batch in batches:
            out = {"n_links": [], "n_best": [], "count_sum": [], "rare": []}
            for value in batch.column(batch.num_columns - 1):
                links = np.frombuffer(value.as_buffer(), "<i8")
                at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
                hit = pair[at] == links if len(pair) else np.zeros(len(links), bool)
                uses = docs[at[hit]]
                row = len(links), int((uses == most[links[hit] // second_size]).sum()), int(uses.sum()), links[~hit]
                for column, x in zip(out.values(), row):
                    column.append(x)
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], *(pa.array(c, t) for c, t in zip(out.values(), kinds))], [*kept, *out])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in stored.select(*kept).schema)
    scored = stored.select(*kept, "links").mapInArrow(
        score, f"{fields}, n_links bigint, n_best bigint, count_sum bigint, rare array<bigint>")
    if least > 1:
        rest = (scored.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair")
                .agg(F.count(F.lit(1)).alias("times")).join(pairs.filter(F.col("docs") < least), "pair")
                .withColumn("first", first).join(best, "first").groupBy("row")
                .agg(F.sum(F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"),
                     F.sum(F.col("times") * F.col("docs")).alias("rare_sum")))
        scored = scored.join(rest, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))}).drop("rare_best", "rare_sum")
    return scored.drop("row", "rare")
