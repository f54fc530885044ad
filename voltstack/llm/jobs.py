"""The operators of this package applied to whole tables.

Each job takes ``(spark, tables_dir)``, reads its input from ``tables_dir`` as Parquet
(``documents.parquet``, ``embeddings.parquet``, ``pages.parquet``, ``labels.parquet``,
``benchmark.parquet``) and returns one result row per document, page or match. Vocabulary files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltstack.llm import ann, bpe, lexical, licences, mixing, quality, repeats, sharding, simhash, topk, toxicity, warc_zip
from voltstack.llm.storage import run_folder
from voltstack.llm.vectors import usable

SHARDS = 24
TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffle all documents into 24 shards with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.shuffle_into_shards(docs, SHARDS, ["doc_id", "text_crc32", "size"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    return encoding_digests(_table(spark, tables_dir, "documents"))


def encoding_digests(docs: DataFrame, *others: str, keep_ids: bool = False) -> DataFrame:
    """Per document: the columns ``others``, number of tokens, digest of the ids and digest of the decoded text."""
    return bpe.encode(docs.select("doc_id", *others, "text"), tokenizer_path(), decoded="text").select(
        "doc_id",
        *others,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
        *["ids"] * keep_ids,
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels.

    Documents whose id has a CRC-32 of remainder 1 by 3 are held out: their labels are never read.
    """
    documents, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(documents, labels.where(~held_out))
    scored = model.score(documents.select("doc_id", "text"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of good quality of every document, and whether it is good enough to keep."""
    documents = _table(spark, tables_dir, "documents")
    scored = quality.train(documents, _table(spark, tables_dir, "labels")).score(documents)
    return scored.select("doc_id", "quality", (F.col("quality") >= GOOD_FROM).alias("keep"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order all documents so that sources alternate by target weight.

    Targets lie between the sources' shares of the corpus and equal shares.
    """
    documents = _table(spark, tables_dir, "documents")
    return mixing.mix(documents, mixing.tempered_weights(documents)).select("doc_id", "source", "slot")


def most_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest integer inner product for each 20th vector id, exactly."""
    vectors = usable(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    whole = vectors.withColumn("vector", F.transform("vector", lambda x: F.floor(x * 64).cast("double")))
    found = topk.top_k(whole, whole.where("id % 20 = 0"), 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About the 5 nearest vectors by cosine for each 50th vector id."""
    vectors = usable(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", nonzero=True)
    found = ann.nearest(vectors, vectors.where("id % 50 = 0"), 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page as a WARC record into ZIP archives on shared storage and read all of them back."""
    pages = _table(spark, tables_dir, "pages")
    archives = warc_zip.write_archives(pages, run_folder(spark, "page-archives"), "2024-01-01T00:00:00Z")
    return warc_zip.read_archives(archives).select(
        F.expr("try_cast(substr(record_id, 10) AS long)").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.expr("try_cast(substr(refers_to, 10) AS long)").alias("refers_to"),
    )


def find_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in all documents, one row per paragraph that holds one."""
    documents = _table(spark, tables_dir, "documents")
    return licences.train(documents).find(documents)


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match the words of each benchmark item best."""
    return lexical.search(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur elsewhere, as a digest."""
    left = repeats.remove_repeats(_table(spark, tables_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
