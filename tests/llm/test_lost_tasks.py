"""Test that results are unchanged when tasks fail after most of their work and are retried."""

import random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows
from tests.llm.corpora import documents, random_prose
from tests.llm.test_alignment import pair
from threadmill.llm.alignment import TokenAlignment
from threadmill.llm.katz import KatzModel
from threadmill.llm.mixing import assign_cyclic_weights, plan_mix
from threadmill.llm.near_duplicates import near_duplicate_groups
from threadmill.llm.repeated_windows import remove_repeated_windows
from threadmill.llm.secret_scan import BlobLedger, Rule
from threadmill.llm.sentence_spans import remove_repeated_spans
from threadmill.llm.spelling import count_words, extract_words
from threadmill.llm.vector_search import VectorIndex


def search_by_length(corpus):
    vectors = corpus.selectExpr(
        "doc_id AS vec_id", "array(length(text) - 500, doc_id) AS vector"
    )
    return VectorIndex.build(vectors).search(vectors, k=2)


OPERATORS = {
    "counts": lambda corpus: KatzModel.fit_and_score(
        corpus, F.col("doc_id") > 3, order=2
    )[1],
    "windows": lambda corpus: remove_repeated_windows(corpus, window=50),
    "secrets": lambda corpus: BlobLedger(corpus.sparkSession)
    .scan(corpus, rules=[Rule("word", "kati[a-z]*")])
    .findings,
    "mix": lambda corpus: plan_mix(
        corpus, assign_cyclic_weights(corpus, [1]), total_share=0.5
    ),
    "copies": near_duplicate_groups,
    "sentences": remove_repeated_spans,
    "words": lambda corpus: count_words(extract_words(corpus), min_count=2),
    "tokens": lambda corpus: TokenAlignment.of(corpus, pair()).link_statistics(),
    "vectors": search_by_length,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_double_count(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    corpus = documents(
        spark,
        [(doc_id, random_prose(random.Random(doc_id % 9), 60)) for doc_id in range(12)],
    )
    assert collect_sorted_rows(
        OPERATORS[name](corpus.mapInArrow(fail_first_attempt, corpus.schema))
    ) == collect_sorted_rows(OPERATORS[name](corpus))
