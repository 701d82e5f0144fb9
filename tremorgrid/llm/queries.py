"""Predefined corpus queries over a data directory, each a function of (spark, data_dir).

The directory contains the Parquet tables documents (doc_id, text), labels (doc_id, quality),
benchmark (item_id, text), pages (page_id, url, html) and embeddings (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorgrid.llm.decontamination import contamination_report
from tremorgrid.llm.extraction import fit_block_labeller
from tremorgrid.llm.frames import read_table
from tremorgrid.llm.jaccard import JaccardSimilarity, near_duplicate_groups
from tremorgrid.llm.lines import dedup_lines
from tremorgrid.llm.packing import pack_chunks, tokenize_into_chunks
from tremorgrid.llm.quality import IS_HELD_OUT, MIN_SCORE, fit_quality_model
from tremorgrid.llm.search import build_index, quantize_vectors
from tremorgrid.llm.sharding import shuffle_into_shards, write_shards
from tremorgrid.llm.urls import UrlRule, classify_urls
from tremorgrid.scratch import scratch_path

URL_RULES = (
    UrlRule(allow=True, host="com"),
    UrlRule(allow=False, host="example.com", path="/en/"),
    UrlRule(allow=True, host="www.example.com", path="/en/"),
    UrlRule(allow=False, host="net", path="/es/"),
    UrlRule(allow=False, host="net", path="/fr/"),
)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    chunks = tokenize_into_chunks(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: matched word count and matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, n) for n in ("documents", "benchmark")
    )
    item_ids_expr = "array_join(sort_array(CAST(item_ids AS array<string>)), ',')"
    return contamination_report(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        f"sha2({item_ids_expr}, 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by `URL_RULES`, falling back to a model trained on their labels."""
    classified = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "accept_probability"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by integer inner product, except self."""
    vectors = quantize_vectors(read_table(spark, data_dir, "embeddings"), steps=64)
    neighbours = build_index(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)
    return neighbours.withColumn("score", F.col("score").try_cast("bigint"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 20% holdout set."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(documents, labels.where(f"NOT {IS_HELD_OUT}"))
    return model.score(documents.select("doc_id", "text")).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {MIN_SCORE}D) AS predicted",
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shuffled documents to 24 shards of equal row count and return a manifest."""
    sharded = shuffle_into_shards(read_table(spark, data_dir, "documents"), shards=24)
    return write_shards(
        sharded, f"{scratch_path(spark, 'shards')}/documents"
    ).selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a Jaccard threshold of 0.85 on 4-word shingles."""
    documents = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(
        documents, JaccardSimilarity(shingle_words=4, percent=85)
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing boilerplate such as menus, ads and comments."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (
        fit_block_labeller(pages)
        .extract(pages)
        .selectExpr("*", "bigint(length(text)) n_chars")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across the corpus, keeping the first occurrence."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
