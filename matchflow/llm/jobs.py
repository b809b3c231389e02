"""The corpus operators applied to the stored tables of a folder.

Every job takes ``(spark, folder)`` and works on whole texts of a whole table:
``documents``, ``embeddings`` or ``pages``.  Jobs that need a vocabulary look for
its file in ``tokenizers``, by default the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchflow.llm import byte_bpe, collocations, context_tree, hash_forest, id_files, line_spread, packing, \
    page_wrappers, quality_rules, repeated_passages, simhash, token_alignment, token_counts
from matchflow.session import new_work_folder
from matchflow.sources.tables import read_table

TOKEN_BUDGET = 4096
END_ID = 2


def _vocabulary(name: str, tokenizers: str | None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def _delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job has just written."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def document_token_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document, and how much of it a budget of 4,096 tokens holds."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"),
                                     _vocabulary("piece_bpe_32k.model", tokenizers), TOKEN_BUDGET)


def document_encoding_digests(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of ids and bytes."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(read_table(spark, folder, "documents"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_id_files(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents' token ids as compact files and read them back."""
    ids, files = new_work_folder(spark, "token-ids"), new_work_folder(spark, "id-files")
    id_files.encode_words(read_table(spark, folder, "documents"),
                          _vocabulary("word_bpe_49k.json", tokenizers), END_ID) \
        .write.option("compression", "zstd").parquet(ids)
    id_files.write_id_files(spark.read.parquet(ids), files)
    _delete(spark, ids)
    return id_files.read_id_files(spark, files).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    return hash_forest.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdicts of every document."""
    return quality_rules.judge(read_table(spark, folder, "documents").select("doc_id", "text")) \
        .drop("text", "cleaned")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, learning from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return context_tree.score(read_table(spark, folder, "documents"), held_out)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack documents by their token counts into sequences of permitted lengths."""
    counted = token_counts.count_whole(docs, _vocabulary("piece_bpe_32k.model", tokenizers))
    return packing.pack_rows(counted, "n_tokens")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizers)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return line_spread.drop_spread_lines(read_table(spark, folder, "documents")) \
        .select("doc_id", "text", "removed_lines")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return page_wrappers.extract_text(read_table(spark, folder, "pages")) \
        .withColumn("n_chars", F.length("text").cast("bigint"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in passages of 20 words that stand earlier, and a
    digest of the text that stays."""
    return repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents")) \
        .withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two vocabularies meet in every document."""
    pieces = _vocabulary("piece_bpe_32k.model", tokenizers)
    aligned = token_alignment.align(read_table(spark, folder, "documents"),
                                    _vocabulary("byte_bpe_50k.json", tokenizers), pieces)
    digest = F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256))
    return token_alignment.link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"),
                                       token_alignment.vocabulary_size(pieces))
