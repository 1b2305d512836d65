"""Queries that run the operators with their production settings on a directory of corpus tables.

The directory contains `<table>.parquet` for these tables:

    documents     doc_id, text, lang, source
    labels        doc_id, quality, toxic: 0 or 1, for a subset of the documents
    pages         page_id, url, html
    benchmark     item_id, text
    embeddings    vec_id, embedding
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunlake.llm.columns import url_path
from dunlake.llm.decontamination import flag_contaminated
from dunlake.llm.html_text import extract_main_text
from dunlake.llm.language import identify_languages, train_language_profiles
from dunlake.llm.mixing import Mix, cyclic_weights, document_sizes, mix_sources
from dunlake.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from dunlake.llm.pseudo_likelihood import score_documents, train_masked_model
from dunlake.llm.search import is_finite, top_k
from dunlake.llm.token_store import read_tokens, write_tokens
from dunlake.llm.url_filter import (
    ALLOW,
    BLOCK,
    MANUAL_RULE_SCHEMA,
    classify_urls,
    mine_rules,
)
from dunlake.sources.parquet import read_table
from dunlake.sources.records import from_records
from dunlake.sources.scratch import new_scratch_path

# Manual URL rules: (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# Mixing weights, assigned to the sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return read_table(spark, f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using `URL_RULES`, falling back to rules mined from the labels.

    The last number in a URL's path is used as the `doc_id` join key. The URL is unwanted if that document is
    labelled as toxic or low quality.
    """
    pages = read_corpus_table(spark, corpus_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, corpus_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 OR quality = 0 AS unwanted"
    )
    doc_id = F.try_element_at(
        F.regexp_extract_all(url_path("url"), F.lit("[0-9]+"), 0), F.lit(-1)
    ).try_cast("long")
    mined_rules = mine_rules(pages.withColumn("doc_id", doc_id).join(labels, "doc_id"))
    return classify_urls(
        pages, from_records(spark, URL_RULES, MANUAL_RULE_SCHEMA), mined_rules
    ).drop("url")


def stored_token_digests(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as token files, and read back each document's `start`, `n_tokens` and `ids_crc32`.

    `output_dir` defaults to a scratch path, and `tokenizer_dir` to the `TOKENIZER_DIR` environment variable.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_tokens(docs, output_dir, tokenizer_path, END_OF_DOCUMENT, parse_special=True)
    return (
        read_tokens(spark, output_dir, packed=True)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run `stored_token_digests` on all documents."""
    return stored_token_digests(read_corpus_table(spark, corpus_dir, "documents"))


def word_pair_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    return cluster_near_duplicates(
        read_corpus_table(spark, corpus_dir, "documents"),
        SimilarityConfig(words=2, percent=80),
    )


def nearest_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is divisible by 20.

    Components are first quantized to `floor(64 * value)`, which makes the scores exact integers.
    """
    finite = read_corpus_table(spark, corpus_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    vectors = finite.withColumn(
        "embedding",
        F.transform("embedding", lambda value: F.floor(64 * value.cast("double"))),
    )
    return top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False)
    )
    docs = read_corpus_table(spark, corpus_dir, "documents")
    predictions = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return extract_main_text(read_corpus_table(spark, corpus_dir, "pages"))


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        read_corpus_table(spark, corpus_dir, "documents"),
        read_corpus_table(spark, corpus_dir, "benchmark"),
    )


def document_likelihoods(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the whole corpus."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return score_documents(docs, train_masked_model(docs))


def weighted_mix(docs: DataFrame) -> Mix:
    """Mix sources by `SOURCE_WEIGHTS`, with a budget of 1.5 times the corpus size and at most two epochs."""
    sizes = document_sizes(docs)
    return mix_sources(
        sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def mixed_word_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the number of words that `weighted_mix` samples from each document."""
    return weighted_mix(read_corpus_table(spark, corpus_dir, "documents")).taken()
