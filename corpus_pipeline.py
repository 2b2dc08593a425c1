"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the one before it kept, and ``data_dir`` for the tables
it compares them with. ``run`` stores every stage's result before the next one reads it, so
a lost executor never costs more than the stage at work.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankstats.llm.contamination import contaminated_passages
from rankstats.llm.neardup import near_duplicates
from rankstats.llm.pieces import encode_pieces, read_model
from rankstats.llm.pseudonyms import secret_key, with_pseudonyms
from rankstats.llm.quality import THRESHOLD, score_documents
from rankstats.llm.tables import limit_batches, small_side, written

# Least similarity of near duplicates, in hundredths.
SIMILAR = 80


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    limit_batches(spark)
    scored = score_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"), "_quality")
    return scored.filter(F.col("_quality") >= THRESHOLD).drop("_quality")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    limit_batches(spark)
    copies = written(near_duplicates(docs, SIMILAR).filter("doc_id <> component_id").select("doc_id"))
    return docs.join(small_side(copies, 48), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, copied or edited."""
    limit_batches(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = written(contaminated_passages(docs, items).select("doc_id").distinct())
    return docs.join(small_side(leaks, 48), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data, and correct the length where the text changed."""
    safe = with_pseudonyms(docs, "text", secret_key(spark), "_found")
    length = F.when(F.col("_found") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return safe.withColumn("n_chars", length).select(docs.columns)


def encode_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids as ``ids``."""
    limit_batches(spark)
    return docs.withColumn("ids", encode_pieces("text", read_model()))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", replace_personal_data),
    ("token ids", encode_text),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
