"""Token ids as compact binary files.

Ids are numbered anew by how often the corpus uses them, so the commonest 256
take one byte and the next 65,280 two.  Each text is stored as two byte
strings: ``data`` holds the little-endian bytes of its numbers without leading
zeros, and ``control`` holds two bits per number that give its length.  With the
lengths apart from the data, numpy decodes a whole text by table lookups.

Files are Parquet in ascending id order, with the table of numbers beside
them, so Spark commits, retries and reads them on any store.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchflow.llm.fingerprints import split_words
from matchflow.llm.memo import map_batches

# For each control byte the lengths of its four numbers, lowest bits first.
LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1
# For each length the bits that belong to the number.
MASKS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

# The byte that each character of a byte-level vocabulary stands for: itself if it can be
# printed, else the next one from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in _PRINTED} | {
    chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in _PRINTED)}


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """``(control, data)`` of an array of numbers below 2**32."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    codes = np.zeros(-(-len(numbers) // 4) * 4, np.uint8)
    size = codes[:len(numbers)]
    for edge in (0xFF, 0xFFFF, 0xFFFFFF):
        size += numbers > edge
    width = int(size.max(initial=0)) + 1
    data = numbers.view(np.uint8).reshape(-1, 4)[:, :width][np.arange(width) <= size[:, None]]
    a, b, c, d = codes.reshape(-1, 4).T
    return (a | b << 2 | c << 4 | d << 6).tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers stored by ``pack``."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    start = np.cumsum(size, dtype=np.int64) - size
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = padded[start].astype(np.uint32)
    for k in range(1, int(size.max(initial=1))):
        numbers |= padded[start + k].astype(np.uint32) << np.uint32(8 * k)
    return numbers & MASKS[size]


class WordIds:
    """Ids of words between white space, for a vocabulary that drops white space,
    ignores case and separates letters from signs.

    Tokens that end a word carry a mark in this vocabulary.  Written as a closing zero byte,
    it makes the vocabulary a plain table of byte ranks, by which all new words of
    letters are merged in one call.  Other words go through the tokenizer itself.
    """

    SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^`{|}~"
    # Letters that stay one letter in lower case and normal form.
    PLAIN_LETTER = re.compile(r"[a-zA-Z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]")

    def __init__(self, tokenizer_file: str, limit: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.id_bytes = 2 if self.tokenizer.get_vocab_size() <= 2 ** 16 else 4
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>")
                                   for i in range(self.tokenizer.get_vocab_size())])
        ranks = {}
        for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items():
            whole = token.removesuffix("</w>")
            if all(c in BYTE_OF for c in whole):
                ranks[bytes(BYTE_OF[c] for c in whole) + b"\0" * (whole != token)] = i
        self.merge = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks,
                                       special_tokens={}).encode_ordinary
        self.limit = limit
        self.parts: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def stored(self, ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, f"<u{self.id_bytes}").tobytes()

    def _cut(self, word: str) -> tuple[str, ...]:
        """``word`` in parts that are encoded alike wherever they stand."""
        if "<|" in word:  # perhaps a special token, which is found before case is dropped
            return word,
        # Only ASCII is put in lower case here: other letters may first join with the marks
        # behind them.
        text = word.lower() if word.isascii() else word
        stem = text.rstrip(self.SIGNS)
        if stem and len(stem) < len(text) and self.PLAIN_LETTER.match(stem[-1]):
            return stem, text[len(stem):]
        return text,

    def _learn_parts(self, parts: list[str]) -> None:
        words = [part for part in parts if part.isalpha()]
        plain = [part for part in words if not part.isascii()]
        normal = self.tokenizer.normalizer.normalize_str(" ".join(plain)).split(" ")
        # Normal form can end in a mark, which the tokenizer splits off.
        other = {a: b for a, b in zip(plain, normal) if b.isalpha()} if len(plain) == len(normal) else {}
        words = [part for part in words if part.isascii() or part in other]
        ids = np.array(self.merge("".join([other.get(word, word) + "\0" for word in words])), np.int64)
        data, ends = self.stored(ids), ((np.flatnonzero(self.ends_word[ids]) + 1) * self.id_bytes).tolist()
        self.parts.update(zip(words, [data[a:b] for a, b in zip([0, *ends], ends)]))
        for part in parts:
            if part not in self.parts:
                self.parts[part] = self.stored(self.tokenizer.encode(part, add_special_tokens=False).ids)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text.  Each different word is looked up once."""
        words, counts = split_words(pa.array(texts, pa.string()))
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = {word: self._cut(word) for word in distinct if word not in self.words}
        self._learn_parts([part for part in {part for parts in new.values() for part in parts}
                           if part not in self.parts])
        for word, parts in new.items():
            self.words[word] = self.parts[parts[0]] if len(parts) == 1 else self.parts[parts[0]] + self.parts[parts[1]]
        found = [self.words[word] for word in distinct]
        size = np.array(list(map(len, found)), np.int64) // self.id_bytes
        ids = np.frombuffer(b"".join(found), f"<u{self.id_bytes}")
        # Lay each word's ids out where the word stands.
        word = coded.indices.to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(size[word])])
        shift = (np.cumsum(size) - size)[word] - ends[:-1]
        data = ids[np.arange(ends[-1]) + np.repeat(shift, size[word])].tobytes()
        edges = (ends[np.concatenate([[0], np.cumsum(counts)])] * self.id_bytes).tolist()
        return [data[a:b] for a, b in zip(edges, edges[1:])]

    def trim(self) -> None:
        """Forget what there is too much of to keep."""
        for known in (self.words, self.parts):
            if len(known) > self.limit:
                known.clear()


@lru_cache(maxsize=2)
def word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


def encode_words(df: DataFrame, tokenizer_file: str, end_id: int, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``(id, ids, id_bytes)``: the token ids of each text and ``end_id``, as little-endian
    unsigned integers of ``id_bytes`` bytes, which the vocabulary's size decides.  For
    tokenizers that split at white space and drop it.  NULL and empty texts
    hold only the end id."""
    def batch(rows: dict) -> dict:
        words = word_ids(tokenizer_file)
        end = words.stored([end_id])
        ids = [found + end for found in words.encode(rows["text"])]
        words.trim()
        return {"id": rows["id"], "ids": ids, "id_bytes": [words.id_bytes] * len(ids)}

    id_type = df.schema[id_column].dataType.simpleString()
    slim = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_batches(slim, batch, f"id {id_type}, ids binary, id_bytes int").withColumnRenamed("id", id_column)


def frequency_order(ids: DataFrame) -> np.ndarray:
    """All used ids, most frequent first (ties: smaller id first), counted over
    every text.  As long as the vocabulary at most, so it fits the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            kind = f"<u{batch.column(1)[0].as_py()}"
            seen = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind))
            if len(seen) > len(total):
                total = np.pad(total, (0, len(seen) - len(total)))
            total[:len(seen)] += seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["token_id", "uses"])

    counts = (ids.select("ids", "id_bytes").mapInArrow(count, "token_id bigint, uses bigint")
              .groupBy("token_id").agg(F.sum("uses").alias("uses")).toPandas())
    order = np.lexsort((counts["token_id"], -counts["uses"]))
    return counts["token_id"].to_numpy(np.int64)[order]


def write_id_files(ids: DataFrame, folder: str, id_column: str = "doc_id") -> None:
    """Write the texts' ids (see ``encode_words``) to ``folder`` in ascending id order.

    ``ids`` is read three times, so pass a stored table.  The rows are dealt out
    by ranges of the id and sorted within each, which puts no more than one
    range into a task.
    """
    spark = ids.sparkSession
    order = frequency_order(ids)
    number = np.zeros(int(order.max(initial=0)) + 1, np.uint32)
    number[order] = np.arange(len(order), dtype=np.uint32)

    def store(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        for batch in batches:
            rows = {"part": [], "start": [], "n_tokens": [], "control": [], "data": []}
            for value, size in zip(batch.column(1), batch.column(2).to_pylist()):
                numbers = number[np.frombuffer(value.as_buffer(), f"<u{size}")]
                for name, x in zip(rows, (part, offset, len(numbers), *pack(numbers))):
                    rows[name].append(x)
                offset += len(numbers)
            types = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(rows.values(), types))],
                [id_column, *rows])

    id_type = ids.schema[id_column].dataType.simpleString()
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ids.select(id_column, "ids", "id_bytes").repartitionByRange(parts, id_column).sortWithinPartitions(id_column)
     .mapInArrow(store, f"{id_column} {id_type}, part int, start bigint, n_tokens bigint, "
                        "control binary, data binary")
     .write.parquet(f"{folder}/texts"))
    spark.createDataFrame([(order.astype("<u4").tobytes(),)], "token_ids binary") \
        .write.parquet(f"{folder}/numbers")


def read_id_files(spark: SparkSession, folder: str, id_column: str = "doc_id") -> DataFrame:
    """Read the files back: id, ``start`` (ids of all texts before it),
    ``n_tokens`` and ``ids`` as little-endian unsigned 32-bit integers."""
    order = np.frombuffer(spark.read.parquet(f"{folder}/numbers").first()[0], "<u4")
    texts = spark.read.parquet(f"{folder}/texts")
    # One row per written range; its running total places the range.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (texts.groupBy("part").agg(F.sum("n_tokens").alias("size"))
              .select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base")))

    def batch(rows: dict) -> dict:
        ids = [order[unpack(*x)].tobytes() for x in zip(rows["control"], rows["data"], rows["n_tokens"])]
        return {k: rows[k] for k in ("id", "part", "start", "n_tokens")} | {"ids": ids}

    id_type = texts.schema[id_column].dataType.simpleString()
    schema = f"id {id_type}, part int, start bigint, n_tokens bigint, ids binary"
    decoded = map_batches(texts.withColumnRenamed(id_column, "id"), batch, schema)
    return (decoded.join(F.broadcast(ranges), "part")
            .select(F.col("id").alias(id_column), (F.col("start") + F.col("base")).alias("start"),
                    "n_tokens", "ids"))
