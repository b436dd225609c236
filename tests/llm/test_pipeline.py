"""Each pipeline stage's output feeds the next stage, and every query handles empty tables."""

import inspect
import random
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_prose,
    write_corpus_tables,
)
from threadmill.llm import decontamination, latent, queries


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(8)
    clean_rows = [
        (doc_id, random_prose(rng, 300, lang), lang, f"s{doc_id % 2}")
        for doc_id, lang in enumerate(["xa", "xb"] * 10)
    ]
    benchmark_item = random_prose(rng, 30)
    text_before_secret = random_prose(rng, 80)
    dirty_rows = [
        (20, clean_rows[0][1] + " Copy.", "xa", "s0"),
        (
            21,
            f"{random_prose(rng, 99)} {benchmark_item} {random_prose(rng, 99)}",
            "xa",
            "s0",
        ),
        # This is a dummy password for testing.
        (22, f"{text_before_secret} password=made-up", None, None, 0),
    ]
    edge_case_rows = [row for row in make_edge_case_rows() if row[0] not in (903, 904)]
    data_dir = write_corpus_tables(tmp_path, [], [(1, benchmark_item)])
    docs = documents(spark, clean_rows + dirty_rows + edge_case_rows)

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        outputs[name] = collect_sorted_rows(docs, "doc_id", "text", "n_chars")

    ids = {name: [row[0] for row in rows] for name, rows in outputs.items()}
    assert ids["language_id"] == [None, *range(23), 906, 907, 907]
    assert ids["near_dedup"] == [None, *range(20), 21, 22, 906, 907]
    assert (
        ids["decontamination"] == ids["secret_scan"] == [None, *range(20), 22, 906, 907]
    )
    redacted_text = f"{text_before_secret} password=<SECRET>"
    assert set(outputs["secret_scan"]) - set(outputs["decontamination"]) == {
        (22, redacted_text, len(redacted_text))
    }
    assert set(outputs["source_mix"]) == set(outputs["secret_scan"])
    assert all(ids["source_mix"].count(doc_id) == 2 for doc_id in range(20))


def test_decontamination_stage_fits_on_all_documents(spark, tmp_path, monkeypatch):
    def spy_item_index(items, idf, directions, options):
        fitted_directions.append(directions)
        return original_item_index(items, idf, directions, options)

    fitted_directions = []
    original_item_index = decontamination.ItemIndex
    monkeypatch.setattr(decontamination, "ItemIndex", spy_item_index)
    texts = [f"word{i}" for i in range(12_000)]
    data_dir = write_corpus_tables(tmp_path, [], [*enumerate(texts[:200])])
    corpus_pipeline.remove_benchmark_leaks(
        spark, documents(spark, [*enumerate(texts)]), data_dir
    )
    features = latent.Passages(latent.extract_terms(pa.array(texts))).features.max(
        axis=1
    )
    assert np.count_nonzero(fitted_directions[0][features].any(axis=1)) == len(texts)


def test_empty_tables_give_empty_results(spark, tmp_path):
    jobs = [job for _, job in inspect.getmembers(queries, inspect.isfunction)]
    jobs = [
        job
        for job in jobs
        if list(inspect.signature(job).parameters) == ["spark", "data_dir"]
    ]
    data_dir = write_corpus_tables(tmp_path, [])
    with ThreadPoolExecutor(4) as pool:
        results = list(
            pool.map(
                lambda job: job(spark, data_dir).collect(), [corpus_pipeline.run, *jobs]
            )
        )
    assert len(results) > 10 and not any(results)
