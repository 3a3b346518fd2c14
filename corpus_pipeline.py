"""Prepare a corpus for training: filter, remove near copies, cut benchmark passages, mix sources, write token ids.

``STAGES`` lists the steps; each takes (spark, docs, base_dir) and returns a
DataFrame. All but the last return the columns of ``documents`` (doc_id, text,
lang, source, n_chars). ``run`` applies them in order to the documents of a
folder and writes each stage's result as Parquet for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, jobs, mixing, quality, similar_documents, token_files
from eventlens.operators.joins import broadcast_if_small
from eventlens.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_text(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose perplexity lies outside the limits of their language."""
    return quality.judge_quality(docs.select(*COLUMNS), jobs.trusted_documents(spark, base_dir)).where("kept").select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of similar documents, and once where rows repeat it."""
    docs = docs.select(*COLUMNS)
    classes = similar_documents.similar_documents(docs)
    folder = run_folder(spark, "document_classes")
    classes.write.parquet(folder)
    classes = spark.read.schema(classes.schema).parquet(folder)
    limit = similar_documents.BROADCAST_IDS
    surplus = broadcast_if_small(classes.where("not (doc_id <=> class_id)").select("doc_id").distinct(), limit)
    firsts = classes.where("doc_id <=> class_id").groupBy("doc_id").count()
    repeated = broadcast_if_small(firsts.where("count > 1").select("doc_id"), limit)
    kept = docs.join(surplus, docs["doc_id"] == surplus["doc_id"], "left_anti")
    again = kept["doc_id"].eqNullSafe(repeated["doc_id"])
    once = kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, again, "left_anti").unionByName(once)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts and drop documents of which nothing else remains."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    found = decontaminate.find_passages(docs.select(*COLUMNS), benchmark)
    text = F.when(F.col("n_hit") > 0, F.col("clean_text")).otherwise(F.col("text"))
    remains = (F.col("n_hit") == 0) | (F.col("n_hit") < F.col("n_words"))
    return found.where(remains).select(
        "doc_id", text.alias("text"), "lang", "source", F.when(F.col("n_hit") > 0, F.length(text)).otherwise(F.col("n_chars")).alias("n_chars")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take from each source what its weight asks for; documents come once for each pass that takes from them."""
    docs = docs.select(*COLUMNS)
    documents, takings = mixing.mix_sources(docs)
    return mixing.mixed_texts(docs, documents, takings).withColumn("n_chars", F.length("text").cast("long"))


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the token ids of all texts as ORC files and list the documents as read back from them."""
    folder = run_folder(spark, "corpus_tokens")
    token_files.write_token_files(docs, folder, jobs.tokenizer_file())
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_each_class),
    ("benchmark passages", cut_benchmark_passages),
    ("source mix", mix_to_targets),
    ("token files", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        out = stage(spark, docs, base_dir)
        out.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(out.schema).parquet(f"{folder}/{number}")
    return docs
