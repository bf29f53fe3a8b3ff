"""The operators of this package applied to the ``documents``, ``benchmark`` and ``embeddings`` tables of a folder.

Tokenizer files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chiplab.llm import (importance_sampling, language_id, language_model, lexical_search, near_duplicates,
                         neighbour_graph, packing, personal_data, product_search, sharding, source_mixing, token_counts,
                         token_files)
from chiplab.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 1024-token context."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in compact token files, as read back from them."""
    return token_files.token_file_digest(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a language model that hasn't seen a seventh of them."""
    docs = read_table(spark, folder, "documents").withColumn("fold", language_id.fold("doc_id", 7))
    return language_model.score(docs, "fold <> 2")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, by shared word pairs."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), shingle_words=2)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of one and a half epochs takes, sources weighing 5, 2, 1 in turn."""
    return source_mixing.mix(read_table(spark, folder, "documents"), weights=[5, 2, 1]).drop("times")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document by a model that hasn't seen a quarter of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", language_id.fold("doc_id", 4) == 2)
    found = language_id.identify(docs, language_id.fit(docs.where("not held_out")))
    return found.select("doc_id", (language_id.fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 16 shards of near equal size."""
    return sharding.shard(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def largest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    return product_search.top_products(read_table(spark, folder, "embeddings"), "vec_id % 50 = 0")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector among all others."""
    return neighbour_graph.nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id % 100 = 0")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how closely their words follow those of the ``benchmark`` texts."""
    return importance_sampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How many addresses and numbers of persons each document holds, and where."""
    return personal_data.span_digest(read_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each ``benchmark`` text best by its terms."""
    index = lexical_search.build_index(read_table(spark, folder, "documents"))
    return lexical_search.search(index, read_table(spark, folder, "benchmark"))
