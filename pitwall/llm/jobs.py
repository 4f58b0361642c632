"""The operators applied to the corpus tables.

Each job takes a session and the folder with the tables ``documents``, ``pages``, ``benchmark`` and
``labels``, and reads whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (benchmark_overlap, host_reputation, length_buckets, license_notices, main_text, manifest,
                         near_copies, personal_data, quality_rules, repeated_passages, source_mixing, uniform_shards)
from pitwall.llm.host_reputation import Rule

#: Hosts and paths that are judged by hand; the longest rule that fits decides.
URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

SHARDS = 40
#: What a row takes in a shard besides its text, in bytes.
ROW_OVERHEAD = 16

def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def document_of_page(url: Column) -> Column:
    """The id of the document made from a page: the number that ends its path."""
    return F.regexp_extract(host_reputation.path_of(url), r"^/[^/]+/([0-9]{1,18})(?:/|\.html)?$", 1).try_cast("long")


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents repeat benchmark items, with small edits allowed."""
    return benchmark_overlap.benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by rules and by the labelled quality of its host's pages."""
    labels = read_table(spark, root, "labels").groupBy(F.col("doc_id").alias("labelled")).agg(
        F.min((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    pages = read_table(spark, root, "pages").select("page_id", "url").withColumn("labelled", document_of_page(F.col("url")))
    return host_reputation.judge_urls(pages.join(labels, "labelled", "left"), URL_RULES)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in padded batches with the least padding."""
    return length_buckets.packed_batches(read_table(spark, root, "documents"))


def find_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of fifty words or more that several documents share."""
    return repeated_passages.repeated_passages(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """A uniform shuffle of all documents into shards with equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return uniform_shards.uniform_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    found = personal_data.personal_spans(read_table(spark, root, "documents"))
    learned = personal_data.KINDS.index("learned")
    by_form = F.filter("spans", lambda s: s["rank"] < learned)
    ranks = F.transform("spans", lambda s: s["rank"])
    counts = [(F.size(ranks) - F.size(F.array_remove(ranks, rank))).cast("long").alias(f"n_{kind}")
              for rank, kind in enumerate(personal_data.KINDS[:learned])]
    return found.select("doc_id", *counts, F.sha2(personal_data.described_spans(by_form), 256).alias("base_sha256"),
                        personal_data.described_spans(F.col("spans")).alias("spans"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that every document belongs to."""
    return near_copies.near_copies(read_table(spark, root, "documents"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page, by a model trained on pages whose document is known."""
    pages = read_table(spark, root, "pages")
    sample = (pages.select("page_id", "html", document_of_page(F.col("url")).alias("doc_id")).where("doc_id is not null")
              .where(F.length("html") <= main_text.TRAINING_CHARS)
              .orderBy(F.xxhash64("page_id"), "page_id").limit(main_text.TRAINING_PAGES))
    known = read_table(spark, root, "documents").select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    model = main_text.fit_pages(known)
    return (pages.select("page_id", "url", main_text.main_text(F.col("html"), model).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def find_license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in documents, with the licence each is most like."""
    return license_notices.license_notices(read_table(spark, root, "documents"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts of every document, and whether it passes fixed limits and the learned rules."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    rules = quality_rules.fit_rules(docs, read_table(spark, root, "labels"))
    return quality_rules.with_counts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.failed_limits().alias("base_failed"), quality_rules.accepted(rules).alias("kept"))


def verified_documents(docs: DataFrame) -> DataFrame:
    """Every document's hashes and proof, and whether its text as ``received`` still leads to the root."""
    def row_hash(text: str) -> Column:
        return manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), F.col(text))

    leaves = docs.select("doc_id", "source", row_hash("text").alias("leaf"), row_hash("received").alias("received_leaf"))
    return (manifest.merkle_manifest(leaves)
            .select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"),
                    manifest.folded(F.col("received_leaf"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources weigh 1, 2, 3, 1, 2 and so on."""
    weight = F.col("place") % 3 + 1
    sizes, sources, mix = source_mixing.mixed_sources(read_table(spark, root, "documents"), weight)
    taken = mix.groupBy("doc_id").agg(F.sum(F.col("end") - F.col("begin")).alias("taken"))
    targets = sources.select("tree", F.col("size").alias("source_size"), "target")
    return (sizes.join(targets, "tree").join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
