"""Queries that run the corpus operators with production settings on a directory of tables.

Each function takes ``(spark, data_dir)``. Where SQL can express a query, a ``*_SQL`` constant holds the DuckDB version.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.llm.boilerplate import remove_boilerplate
from gridbook.llm.embeddings import dedup_embeddings
from gridbook.llm.jaccard import group_near_duplicates
from gridbook.llm.language import identify_language, train_language_model
from gridbook.llm.mixing import mix_sources, word_count
from gridbook.llm.pieces import encode_pieces
from gridbook.llm.sharding import shuffle_into_shards
from gridbook.llm.token_counts import count_tokens
from gridbook.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, url_path
from gridbook.llm.vocabulary import resolve_vocabulary_path
from gridbook.sources.tables import read_table

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
SHARDS = 8
MIN_SITES = 10
MIX = {"target_entropy": 0.95, "max_epochs": 2.0, "budget_share": 0.9}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using ``URL_RULES``, falling back to host reputation.

    The trailing number in a page's path is its document id. A page is bad if that document is labeled toxic or low quality.
    """
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(
        url_path(F.col("url")), r"/(\d+)(\.html|/)?\z", 1
    ).try_cast("bigint")
    labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 0 OR toxic = 1 AS bad"
    )
    classified_df = classify_urls(
        pages_df,
        pages_df.withColumn("doc_id", doc_id).join(labels_df, "doc_id"),
        URL_RULES,
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "bad_share", "bad_bound"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% ``held_out`` split from model training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_language(
        documents, train_language_model(documents.where(~is_held_out))
    ).select(
        "doc_id",
        F.coalesce(is_held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
        "bits_per_byte",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group same-label vectors with cosine similarity >= 0.93, returning each vector's link count and component."""
    grouped_df = dedup_embeddings(
        read_table(spark, data_dir, "embeddings"), 0.93, within=["label"]
    )
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, flag those that exceed the context window, and measure the longest prefix that fits."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(WORD_TOKENIZER),
        CONTEXT_TOKENS,
    )
    return counts_df.selectExpr(
        "doc_id",
        "CAST(coalesce(octet_length(text), 0) AS bigint) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
        "fit_chars",
        "fit_tokens",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a temperature-sampled training mix, with one row for each time a document is sampled."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), word_count(F.col("text")), **MIX
    )


def shard_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly shuffle documents into shards of equal row count, returning their positions and text checksums.

    Null text is treated as empty, so its size is 1 and its checksum is 0.
    """
    sharded_df = shuffle_into_shards(
        read_table(spark, data_dir, "documents"), SHARDS, ["doc_id", "text"]
    )
    return sharded_df.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and check that the ids decode back to the original text."""
    encoded_df = encode_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(PIECE_MODEL),
        verify=True,
    )
    return encoded_df.select("doc_id", "n_tokens", "token_ids", "round_trip")


def cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that appear in at least ``MIN_SITES`` distinct sources."""
    cleaned_df = remove_boilerplate(read_table(spark, data_dir, "documents"), MIN_SITES)
    return cleaned_df.select("doc_id", "text", "removed_lines")


CLEANED_TEXTS_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, source, text FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare
    FROM (SELECT row_no, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM numbered))),
spread AS (SELECT bare, bare != '' AND count(DISTINCT source) >= {MIN_SITES} AS goes FROM lines GROUP BY bare),
cleaned AS (
    SELECT row_no, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
           count(*) FILTER (goes) AS removed
    FROM lines JOIN spread USING (bare) GROUP BY row_no)
SELECT doc_id, cleaned.text, CAST(coalesce(removed, 0) AS integer) AS removed_lines
FROM numbered LEFT JOIN cleaned USING (row_no)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs whose 4-word shingles have Jaccard similarity >= 0.85."""
    grouped_df = group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85, width=4
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id")
