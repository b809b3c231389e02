"""Token counts, encoding and id files against the tokenizers' own libraries."""

import os
import random

import numpy as np
import pytest

from tokenizers import Tokenizer

from matchflow.llm import byte_bpe, id_files, token_counts
from matchflow.session import new_work_folder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES = os.path.join(FOLDER, "piece_bpe_32k.model")
RANKS = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
WORDS = os.path.join(FOLDER, "word_bpe_49k.json")
LETTERS = "abcdetherino   ▁.,\n\t'Àéß123日😀(s_<>"


def made_up_texts(count: int, longest: int) -> list[str]:
    pick = random.Random(3)
    return ["".join(pick.choices(LETTERS, k=pick.randint(0, longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def table(spark):
    texts = [None, "", " ", "<|endoftext|> Word, word. TAR\u0130H\u0130!", "x" * 40_000 + " end " * 9_000, *made_up_texts(60, 80)]
    rows = [(k, t, "extra") for k, t in enumerate(texts)] + [(1, "", "a repeated row")]
    return spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")


def test_every_prefix_has_the_library_count():
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    counter = token_counts.prefix_counter(PIECES)
    for text in made_up_texts(150, 30):
        steps = counter.text_steps(text)
        counts = [token_counts.tokens_before(steps, i) for i in range(len(text) + 1)]
        assert counts == [len(library.encode(text[:i])) for i in range(len(text) + 1)]
        fits = token_counts.chars_within(steps, 5)
        assert counts[fits] <= 5 and all(c > 5 for c in counts[fits + 1:])


def test_token_count_rows(table):
    rows = token_counts.count_tokens(table, PIECES, 10).collect()
    assert len(rows) == table.count()
    assert all(r.n_tokens == 0 and not r.over_limit for r in rows if r.doc_id in (0, 1))
    whole = token_counts.count_whole(table, PIECES).collect()
    assert sorted(map(tuple, whole)) == sorted((r.doc_id, r.n_tokens) for r in rows)


def test_stitched_chunks_equal_one_pass():
    pick = random.Random(4)
    for text in made_up_texts(2_000, 120):
        step, overlap = pick.choice([10, 17]), pick.choice([4, 8])
        count = max(1, -(-len(text) // step))
        chunks = [text[k * step:(k + 1) * step + overlap] for k in range(count)]
        found = [byte_bpe.boundaries(c, k == count - 1) for k, c in enumerate(chunks)]
        assert byte_bpe.stitch(chunks, found, step) == byte_bpe._splitter().findall(text)


def test_encoding_equals_the_library_and_decodes_to_the_text(table):
    import base64

    import tiktoken

    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    rows = byte_bpe.decode(byte_bpe.encode(table, RANKS, chunk_chars=1_000, overlap=50), RANKS).collect()
    assert len(rows) == table.count()
    for row in rows:
        assert row.token_ids == library.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded) == texts[row.doc_id].encode()


def test_packed_numbers_round_trip():
    numbers = np.array([0, 1, 255, 256, 65_535, 65_536, 2 ** 24 - 1, 2 ** 24, 2 ** 32 - 1], np.uint32)
    for end in range(len(numbers) + 1):
        control, data = id_files.pack(numbers[:end])
        assert (id_files.unpack(control, data, end) == numbers[:end]).all()


def test_id_files_return_every_text_in_order(spark, table):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    unique = table.dropDuplicates(["doc_id"])
    folder = new_work_folder(spark, "test-id-files")
    id_files.write_id_files(id_files.encode_words(unique, WORDS, 2), folder)
    rows = sorted(id_files.read_id_files(spark, folder).collect())
    texts, start = {r.doc_id: r.text or "" for r in unique.collect()}, 0
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = library.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_empty_tables(table):
    none = table.limit(0)
    assert token_counts.count_tokens(none, PIECES, 10).count() == 0
    assert byte_bpe.encode(none, RANKS).count() == 0


def test_word_ids_equal_the_tokenizer_for_letters_that_change_shape():
    texts = ["H\u0331. x", "T\u0308 W\u030a! Y\u030a J\u030c", "\u0130. \u0130\u0307!", "\u0958. \u0958", "\u03a3. \u039f\u03a3!",
             "it's 'S <|endoftext|> <|ENDOFTEXT|>. a<|startoftext|>b", "x\u0338= \u2260", "a\x1cb\x85c 12.5, 3rd", "", None]
    tokenizer = Tokenizer.from_file(WORDS)
    found = id_files.WordIds(WORDS).encode(texts)
    assert [np.frombuffer(ids, "<u2").tolist() for ids in found] == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
