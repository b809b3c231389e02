"""Every operator and pipeline stage on NULLs, repeated rows, clashing column names and
empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from matchflow.llm import byte_bpe, context_tree, id_files, line_spread, packing, \
    quality_rules, repeated_passages, simhash, token_alignment, token_counts
from matchflow.session import new_work_folder

FOLDER = os.environ["TOKENIZER_DIR"]
PIECES, RANKS, WORDS, BYTES = (os.path.join(FOLDER, name) for name in (
    "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "byte_bpe_50k.json"))
# Names that the operators use themselves.
CLASHING = ["id", "row", "line", "site", "words", "kept", "print", "key", "n_tokens", "part", "removed_lines"]


def id_file_rows(df):
    folder = new_work_folder(df.sparkSession, "odd-id-files")
    id_files.write_id_files(id_files.encode_words(df, WORDS, 2), folder)
    return id_files.read_id_files(df.sparkSession, folder)


ONE_ROW_EACH = {
    "token counts": lambda df: token_counts.count_tokens(df, PIECES, 10),
    "whole token counts": lambda df: token_counts.count_whole(df, PIECES),
    "byte-level encoding": lambda df: byte_bpe.decode(byte_bpe.encode(df, RANKS), RANKS),
    "id files": id_file_rows,
    "quality rules": quality_rules.judge,
    "scores": lambda df: context_tree.score(df, F.col("doc_id") % 2 == 0),
    "near duplicates": simhash.near_duplicates,
    "line spread": line_spread.drop_spread_lines,
    "repeated passages": repeated_passages.drop_repeated_passages,
    "token alignment": lambda df: token_alignment.link_scores(token_alignment.align(df, BYTES, PIECES), 32_000),
}


@pytest.fixture(scope="module")
def odd(spark):
    # Made-up prose: 60 different words, so that the texts pass the quality rules.
    prose = " ".join(f"word{k}" for k in range(60)) + "."
    rows = [(1, prose, "en", "a", 9), (1, prose, "en", "a", 9), (2, None, None, None, None), (None, prose, "en", "b", 1),
            (None, None, None, None, None), (3, "", "", "", 0), (4, " \n\t\n", "en", "c", 4), (5, prose * 600, "en", "d", 7),
            (6, prose.upper(), "en", None, 1)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    return df.select("*", *[F.lit("clash").alias(name) for name in CLASHING])


@pytest.mark.parametrize("name", ONE_ROW_EACH)
def test_every_row_gives_one_row(odd, name):
    found = ONE_ROW_EACH[name](odd).select("doc_id").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in odd.select("doc_id").collect())
    assert ONE_ROW_EACH[name](odd.limit(0)).count() == 0


def test_stages_keep_the_columns_and_give_defined_rows(spark, odd):
    docs, left = odd, []
    for _, stage in corpus_pipeline.STAGES:
        path = new_work_folder(spark, "odd-stage")
        stage(spark, docs, "").write.parquet(path)
        result = spark.read.parquet(path)
        assert stage(spark, docs.limit(0), "").count() == 0
        if stage is not corpus_pipeline.STAGES[-1][1]:
            assert result.columns == odd.columns
            docs = result
        left.append(sorted(str(r.doc_id) for r in result.select("doc_id").distinct().collect()))
    # The long text repeats itself.  Document 6 differs from 1 in case alone.
    assert left == [["1", "6", "None"], ["1", "6", "None"], ["1", "None"], ["1", "None"]]


def test_packing_repeated_and_missing_ids(spark):
    df = spark.createDataFrame([(1, 5), (1, 5), (None, 7), (2, None)], "doc_id bigint, n_tokens bigint")
    assert packing.pack_rows(df, "n_tokens").agg(F.sum("n_tokens")).first()[0] == 17
    assert packing.pack_rows(df.limit(0), "n_tokens").count() == 0
