"""Exact token counts at every prefix of a text.

For a byte-pair vocabulary the last token of a prefix decides everything
before it: the encoding of ``text[:i]`` is the encoding of ``text[:j]`` plus
one token ``text[j:i]``, and exactly one token fits, namely the one that
byte-pair merging leaves apart from the token before it.  Dynamic programming
over the prefixes therefore gives ``count[i] = count[j] + 1`` for every ``i``
in one pass.  The counts are kept as one signed byte per character (the change
from the prefix before), and they answer the later questions without encoding
again: how many tokens a truncated text has, and how much text a budget holds.

The text is first cut where no vocabulary piece can span, so each word's steps
are worked out once per worker and then looked up.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchflow.llm.memo import Memo, map_batches


@lru_cache(maxsize=2)
def _library(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


class PrefixCounter:
    """Token counts of all prefixes under a SentencePiece BPE model file."""

    def __init__(self, model_file: str):
        model = _library(model_file)
        kinds = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        # SentencePiece writes a space as U+2581; here it stays a space.
        self.rank = {model.id_to_piece(i).replace("▁", " "): -model.get_score(i)
                     for i in range(model.get_piece_size()) if not any(k(i) for k in kinds)}
        self.longest = max(map(len, self.rank))
        self.apart = Memo(lambda pair: self.merge(pair[0] + pair[1]) == list(pair))
        # Pieces that merging never arrives at cannot be anyone's last token.
        self.cost = {piece: 1 for piece in self.rank if self.merge(piece) == [piece]}
        self.steps = Memo(self.unit_steps)
        self.units = re.compile(self._unit_pattern())

    def _unit_pattern(self) -> str:
        """Cuts between characters that no piece holds side by side: before a
        space and, where the vocabulary allows it, where letters begin or end."""
        pairs = {p[k:k + 2] for p in self.rank for k in range(len(p) - 1)}
        if any(a != " " and b == " " for a, b in pairs):
            return r"(?s:.+)"
        other = ""  # letters that pieces join to signs, such as a raised digit
        while True:
            letter = re.compile(rf"[^\W\d_{other}]")
            mixed = {x for a, b in pairs if a != " " and bool(letter.match(a)) != bool(letter.match(b))
                     for x in a + b if letter.match(x)}
            if not mixed:
                return rf" *[^\W\d_{other}]+| *(?:[^\w ]+|[\d_{other}]+)+| +"
            if len(mixed) + len(other) > 50:
                return r" +[^ ]*|[^ ]+"
            other += "".join(sorted(mixed))

    def merge(self, text: str) -> list[str]:
        """Plain byte-pair merging: best-ranked neighbours first, leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            rank, at = min((self.rank.get(a + b, np.inf), k)
                           for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == np.inf:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def unit_steps(self, unit: str) -> bytes:
        """The change in token count at each character of ``unit``."""
        cost, apart, longest = self.cost, self.apart, self.longest
        count, last = [0], [""]
        for i in range(1, len(unit) + 1):
            for j in range(i - 1, max(0, i - longest) - 1, -1):
                piece = unit[j:i]
                if piece in cost:
                    tokens = cost[piece]
                elif i - j == 1:
                    # A character outside the vocabulary is written as its bytes.
                    tokens = len(piece.encode("utf-8", "surrogatepass"))
                else:
                    continue
                if j == 0 or apart[last[j], piece]:
                    break
            count.append(count[j] + tokens)
            last.append(piece)
        return bytes((b - a) & 255 for a, b in zip(count, count[1:]))

    def text_steps(self, text: str) -> np.ndarray:
        """One signed byte per character of ``text``; their running sum is the
        token count of every prefix."""
        if not text:
            return np.zeros(0, np.int8)
        units = self.units.findall(" " + text.replace("▁", " "))
        steps = np.frombuffer(b"".join(map(self.steps.__getitem__, units)), np.int8)
        # The model puts a space before the text; the first character carries it.
        first = steps[:1] + steps[1:2]
        return np.concatenate([first, steps[2:]])

    def trim(self) -> None:
        for memo in (self.steps, self.apart):
            memo.trim()


@lru_cache(maxsize=2)
def prefix_counter(model_file: str) -> PrefixCounter:
    return PrefixCounter(model_file)


def tokens_before(steps: np.ndarray, n_chars: int) -> int:
    """Tokens of the text truncated to ``n_chars`` characters."""
    return int(steps[:n_chars].sum(dtype=np.int64))


def chars_within(steps: np.ndarray, budget: int) -> int:
    """The longest prefix, in characters, that encodes to at most ``budget`` tokens."""
    counts = np.cumsum(steps, dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def count_tokens(df: DataFrame, model_file: str, budget: int, id_column: str = "doc_id",
                 text_column: str = "text", keep_steps: bool = False) -> DataFrame:
    """Per row: the id, ``n_bytes``, ``n_tokens``, ``over_limit`` (more than
    ``budget`` tokens) and ``fitting_chars``, the longest prefix within it.

    ``keep_steps`` adds ``prefix_steps``, the stored per-character counts.  A
    NULL text is empty and has no tokens; repeated rows stay; other columns
    are dropped.  One pass over the rows, no shuffle.
    """
    def batch(rows: dict) -> dict:
        counter = prefix_counter(model_file)
        out = {k: [] for k in ("n_bytes", "n_tokens", "over_limit", "fitting_chars", "prefix_steps")}
        for text in rows["text"]:
            text = text or ""
            steps = counter.text_steps(text)
            n = tokens_before(steps, len(steps))
            out["n_bytes"].append(len(text.encode()))
            out["n_tokens"].append(n)
            out["over_limit"].append(n > budget)
            out["fitting_chars"].append(len(steps) if n <= budget else chars_within(steps, budget))
            out["prefix_steps"].append(steps.tobytes() if keep_steps else None)
        counter.trim()
        return {"id": rows["id"], **out}

    id_type = df.schema[id_column].dataType.simpleString()
    slim = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = (f"id {id_type}, n_bytes bigint, n_tokens bigint, over_limit boolean, "
              "fitting_chars bigint" + (", prefix_steps binary" if keep_steps else ""))
    return map_batches(slim, batch, schema).withColumnRenamed("id", id_column)


def count_whole(df: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row the id and ``n_tokens`` alone, for uses that never cut a text by its
    characters: encoding once costs less than the counts of all prefixes."""
    def batch(rows: dict) -> dict:
        encode = _library(model_file).encode
        return {"id": rows["id"], "n_tokens": [len(encode(text or "")) for text in rows["text"]]}

    id_type = df.schema[id_column].dataType.simpleString()
    slim = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return map_batches(slim, batch, f"id {id_type}, n_tokens bigint").withColumnRenamed("id", id_column)
