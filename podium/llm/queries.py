"""Jobs over a folder of tables (documents, pages, embeddings) that apply the
operators of this package and return one digest row per result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import jaccard, language, licences, neighbours, packing, quality, segmentation, token_files, url_filter
from podium.llm.exact_dedup import DigestIndex
from podium.llm.storage import new_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
VOCABULARY = 50_257
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _count(ids: str) -> Column:
    return (F.length(ids) / 4).cast("long")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its shingle count and near-duplicate group."""
    return jaccard.near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text, from a new index."""
    folder = new_folder(spark, "text-digests")
    index = DigestIndex(spark, f"text_digests_{folder[-32:]}", folder)
    found = index.add(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packing.pack_documents(documents, tokenizer_path(), end_id=1).select(
        "doc_id", "start", _count("ids").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    files = token_files.write_token_files(documents, tokenizer_path(), end_id=2, vocabulary=VOCABULARY)
    return token_files.read_token_files(files).select(
        "doc_id", "start", _count("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth is held out of fitting."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(documents.where(~held_out))
    return documents.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), language.language_of(model)("text").alias("found")
    ).select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document and whether it is good enough to keep."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    score = quality.quality_of(quality.fit_quality_model(documents))
    return documents.select("doc_id", score("text").alias("quality")).withColumn("keep", F.col("quality") >= quality.KEEP)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with the rule that allows or blocks its url."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(list(URL_RULES.items()), "rule string, verdict string")
    return url_filter.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return licences.licence_notices(documents, licences.fit_licence_model(documents))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best segmentations of every document: score, number of pieces,
    checksums of the ids and of the text decoded from them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = segmentation.segmentations(documents, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))
    return found.select(
        "doc_id", "rank", "score", _count("ids").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("text_crc32"),
    )
