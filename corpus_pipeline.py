"""Convert raw documents to token files: language ID, near-deduplication, decontamination, mixing and tokenization.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <tables> <output>

Each stage is written to Parquet and read back by the next, which allows inspection and truncates lineage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from dunlake.llm.decontamination import drop_contaminated
from dunlake.llm.language import filter_by_language_score, train_language_profiles
from dunlake.llm.near_duplicates import drop_near_duplicates
from dunlake.llm.queries import read_corpus_table, stored_token_digests, weighted_mix
from dunlake.session import build_session
from dunlake.sources.parquet import read_table
from dunlake.sources.scratch import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by language, using profiles trained on rows with a `lang`. Drop null texts and those without letters."""
    return filter_by_language_score(docs, train_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group (80% five-word shingle overlap). Null and blank texts are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing 80% of a benchmark item's five-word shingles. Null and blank texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the mixture weights. Drop null and blank texts."""
    return weighted_mix(docs).whole_documents(docs)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files, then read back its `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    return stored_token_digests(docs, output)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's result.

    Stage tables and the `tokens` directory are written under `output` (default: a scratch path) and must not already
    exist. All stages except the last preserve extra columns. Empty input produces an empty result.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        options = {"output": f"{output}/tokens"} if stage is encode else {}
        result = stage(spark, docs, sf_dir, **options)
        result.write.parquet(f"{output}/{name}")
        docs = read_table(spark, f"{output}/{name}", result.schema)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder for the stages' tables and the token files"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output).selectExpr(
        "count(*)", "sum(n_tokens)"
    ).show()
