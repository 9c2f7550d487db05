"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, reads a whole table and returns one row per record with a
short digest of what its operator made of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import archive_files, bpe, chat_format, main_text, near_duplicates, personal_data, quality, repeated_passages, source_mix, token_alignment, token_files, vector_search
from feedpulse.session import dataset_tables, fresh_shared_path

TOKENIZER_FILE = "word_bpe_49k.json"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_json(folder: str | None = None) -> str:
    """The tokenizer file's contents; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return vector_search.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates it belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents").select("doc_id", "text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics of every document and whether line-first cleaning keeps it."""
    return quality.quality(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text", "clean_text")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share long passages with others, and where those stand."""
    return repeated_passages.repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes, with the source's size and target."""
    planned = source_mix.plan_mix(_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the strict finds, and all spans."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find(docs, personal_data.train(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, personal_data.KINDS), F.sha2(_listed("base_spans"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encode every document and decode it again: token count and digests of ids and text."""
    rules = tokenizer_json()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), rules)
    return bpe.decode(encoded, rules).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def store_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the token ids of every document as coded files and read them back: place, count and checksum."""
    path = fresh_shared_path(spark, "token-corpus")
    token_files.write_corpus(_table(spark, data_dir, "documents"), path, tokenizer_json(), end_id=2)
    return token_files.read_corpus(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``); digests of what can be read back from the result."""
    chats = chat_format.format_chats(messages.withColumn("parts", chat_format.text_parts("text")))
    read = chats.select("conv_id", "formatted", chat_format.read_turns("formatted").alias("turns"), chat_format.loss_text("segments").alias("trained"))
    said = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def align_tokenizers(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers line up in each of ``doc_id, text``; files as in ``TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return token_alignment.score_documents(docs, a.read(), b.read())


def document_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alignment of two tokenizers over the documents table."""
    return align_tokenizers(_table(spark, data_dir, "documents"))


def rewrite_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored web archives, write their records to new archive files, and return what these hold.

    Files that can't be read to their end are listed in the table ``damaged_archives``, with the number of good records.
    """
    root = dataset_tables(spark, data_dir)
    records = archive_files.read_files(_table(spark, data_dir, "web_archives"))
    archive_files.write_files(records).write.mode("overwrite").parquet(f"{root}/web_archives")
    damaged = records.where("head IS NULL").select("file_id", (F.col("record_number") - 1).alias("good_records"))
    damaged.write.mode("overwrite").parquet(f"{root}/damaged_archives")
    return archive_files.describe(archive_files.read_files(spark.read.parquet(f"{root}/web_archives")))
