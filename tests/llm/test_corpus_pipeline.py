from __future__ import annotations

from collections import Counter
from itertools import accumulate

import corpus_pipeline
from tests.llm.support import open_corpus_database, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"


def write_tables(spark, corpus_dir, documents, benchmark_items):
    table(spark, documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_consumes_previous_stage_output(spark, corpus, tmp_path):
    query = (
        "SELECT text, lang FROM documents WHERE n_chars > 2000 ORDER BY doc_id LIMIT 20"
    )
    samples = enumerate(open_corpus_database(corpus).sql(query).fetchall())
    # Make every text unique, then inject duplicates, a synthetic benchmark item and rows with no detectable language.
    clean_docs = [
        (n, text.replace(". ", f" {n}. "), lang, ["a", "b", None][n % 3])
        for n, (text, lang) in samples
    ]
    question = "Which river flows through the old town of the northern valley?"
    no_language_docs = [
        (100, None, "en", "a"),
        (101, "", None, "a"),
        (102, "12 34", "en", None),
    ]
    duplicate_docs = [
        clean_docs[0],
        (103, *clean_docs[1][1:]),
        (104, f"{clean_docs[2][1]} again", *clean_docs[2][2:]),
    ]
    contaminated_doc = (105, f"{clean_docs[3][1][:500]} {question}", *clean_docs[3][2:])
    corpus_dir = write_tables(
        spark,
        tmp_path,
        [*clean_docs, *no_language_docs, *duplicate_docs, contaminated_doc],
        [(1, question)],
    )

    tokenized_docs = (
        corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")
        .orderBy("start")
        .collect()
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    identified_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        sorted(row.doc_id for row in df.collect()) for df in stage_dfs
    )

    clean_ids = list(range(len(clean_docs)))
    assert (identified_ids, deduplicated_ids, decontaminated_ids) == (
        [0, *clean_ids, 103, 104, 105],
        [*clean_ids, 105],
        clean_ids,
    )
    assert (
        set(mixed_ids) <= set(clean_ids)
        and len(mixed_ids) > len(clean_docs)
        and max(Counter(mixed_ids).values()) == 2
    )
    assert all(
        df.dtypes == table(spark, [], DOCUMENTS_SCHEMA).dtypes for df in stage_dfs
    )
    assert [row.doc_id for row in tokenized_docs] == mixed_ids
    assert [row.start for row in tokenized_docs] == list(
        accumulate((row.n_tokens for row in tokenized_docs[:-1]), initial=0)
    )


def test_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )
