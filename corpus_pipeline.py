"""From raw documents to token ids: the corpus pipeline, stage by stage.

Each stage is a function of (spark, docs, data_dir); its result is written as Parquet and read
again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.llm import bpe, jobs, near_duplicates, personal_data, quality, source_mix
from feedpulse.session import fresh_shared_path


def _with_text(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """The given columns, with ``text`` as the text and its length brought up to date."""
    new = {"text": F.col(text).alias("text"), "n_chars": F.length(text).cast("long").alias("n_chars")}
    return docs.select(*(new.get(c, F.col(c)) for c in columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that quality rules reject, and failing lines from the others."""
    return _with_text(quality.quality(docs).where("kept"), docs.columns, "clean_text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return _with_text(personal_data.redact(docs, personal_data.train(docs)), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for, in shuffled shards."""
    return source_mix.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids in place of texts."""
    return bpe.encode(docs, jobs.tokenizer_json())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each stage keeps rests in the shared folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
