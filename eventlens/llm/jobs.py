"""Ready-made corpus jobs: each takes (spark, base_dir) and applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm import decontaminate, mixing, page_text, quality, similar_documents, suffix_tree, token_files, url_rules, vector_search, warc
from eventlens.session import run_folder


# Rules of the page crawl: action, host with its subdomains, and path prefix.
CRAWL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that are labelled as good and not toxic."""
    return _table(spark, base_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode all documents, write them as ORC token files, and report each document as read back."""
    folder = run_folder(spark, "document_token_files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), folder, tokenizer_file())
    return token_files.with_checksums(token_files.read_token_files(spark, folder))


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that lie inside a benchmark passage, and a digest of the items concerned."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_passages(docs, _table(spark, base_dir, "benchmark"), keep_text=False)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class, number of links and number of copies of each document, for shingle sets at least 0.8 alike."""
    return similar_documents.similar_documents(_table(spark, base_dir, "documents"))


def page_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and report each page as read back."""
    folder = run_folder(spark, "page_archives")
    warc.write_archives(_table(spark, base_dir, "pages"), folder)
    records = warc.read_records(spark, folder, payloads=False)
    return warc.resolved(records).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the mix of all sources as shards of packed blocks; returns the words they take of each document."""
    docs = _table(spark, base_dir, "documents")
    documents, takings = mixing.mix_sources(docs)
    blocks = mixing.write_blocks(docs, documents, takings, run_folder(spark, "source_mix"))
    return mixing.taken_words(documents, blocks).select("doc_id", "size", "source_size", "target", "taken")


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector, by inner product."""
    index = vector_search.index_vectors(_table(spark, base_dir, "embeddings"))
    folder = run_folder(spark, "nearest_vectors")
    index.write.parquet(folder)
    return vector_search.nearest(spark.read.schema(index.schema).parquet(folder), F.col("vec_id") % 20 == 0)


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict of the crawl rules on every page's URL, and of blocked words where none fits."""
    rules = url_rules.prefix_rules(spark, CRAWL_RULES).unionByName(url_rules.word_rules(spark, url_rules.BLOCKED_WORDS))
    judged = url_rules.judge_urls(_table(spark, base_dir, "pages").select("page_id", "url"), rules)
    return judged.select("page_id", "host", "path", "rule", "verdict", "word_rule")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of each document under a model of the trusted ones, and whether its language's limits keep it."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "lang", "text")
    return quality.judge_quality(docs, trusted_documents(spark, base_dir), keep_text=False)


def page_main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page."""
    extracted = page_text.extract_main_text(_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probability of every document under a suffix tree that learns from six sevenths of them."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = suffix_tree.fit(docs.where(~held_out), run_folder(spark, "document_scores"))
    return suffix_tree.score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
