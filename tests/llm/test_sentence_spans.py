"""Sentence span deduplication keeps only the first occurrence, matching a single-pass, set-based reference."""

import random
import re

from tests.helpers import assert_same_rows
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_rows,
    random_prose,
    read_rows,
)
from threadmill.llm.queries import repeated_sentences
from threadmill.llm.sentence_spans import SpanConfig, remove_repeated_spans


def reference_split_sentences(text: str) -> list[str]:
    sentences = [""]
    for word, whitespace in re.findall(r"([^\x20\x09-\x0D]+)([\x20\x09-\x0D]*)", text):
        sentences[-1] += word + whitespace
        if "\n" in whitespace or re.search(r"""[.!?]["')\]]?\Z""", word):
            sentences.append("")
    return list(filter(None, sentences))


def reference_span_dedup(rows: list[tuple], shape: SpanConfig) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        sentences, removed = reference_split_sentences(text or ""), set()
        words = [tuple(tokenize_lowercase(sentence)) for sentence in sentences]
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(words[start:end])
                if sum(map(len, span)) >= (
                    shape.min_words
                    if len(span) >= shape.sentences
                    else shape.enough_words
                ):
                    removed.update(range(start, end) if span in seen else ())
                    seen.add(span)
                    break
        leading_whitespace = text and text[: len(text) - len("".join(sentences))]
        deduped_text = text and leading_whitespace + "".join(
            sentence for i, sentence in enumerate(sentences) if i not in removed
        )
        results[doc_id, text] = (
            doc_id,
            len(sentences),
            len(removed),
            sum(len(words[i]) for i in removed),
            deduped_text,
        )
    return [results[row] for row in rows]


def test_keeps_first_occurrence(spark):
    rows = [
        (2, 'New. A b! "C d?" e f\nEnd'),
        (1, 'a  b! "c d?" E f'),
        (3, " Go. Go. Go. Go."),
        (4, "a b! other."),
    ]
    deduped_df = remove_repeated_spans(
        documents(spark, rows), SpanConfig(sentences=3, min_words=3, enough_words=9)
    )
    expected = [
        (1, 3, 0, 0, rows[1][1]),
        (2, 5, 3, 6, "New. End"),
        (3, 4, 3, 3, " Go. "),
        (4, 2, 0, 0, rows[3][1]),
    ]
    assert_same_rows(deduped_df.collect(), expected)


def test_handles_scripts_without_spaces(spark):
    passage = "今天天气很好。他问：「你要去哪里？」我们一起去公园散步吧！"
    rows = [(1, passage), (2, f"新的开头。{passage}结尾 end"), (3, "今天天气很好。")]
    expected = [
        (1, 3, 0, 0, passage),
        (2, 5, 3, 28, "新的开头。结尾 end"),
        (3, 1, 0, 0, rows[2][1]),
    ]
    assert_same_rows(remove_repeated_spans(documents(spark, rows)).collect(), expected)


def test_handles_high_frequency_passage_and_edge_cases(spark, as_if_large):
    rng = random.Random(4)
    passage = random_prose(rng, 55)
    rows = [
        (doc_id, f"{random_prose(rng, 40)[:-1]} {passage} {random_prose(rng, 40)}")
        for doc_id in range(50)
    ] + make_edge_case_rows()
    expected = reference_span_dedup(rows, SpanConfig())
    assert [row[0] for row in expected if row[2]] == list(range(1, 50))
    assert_same_rows(remove_repeated_spans(documents(spark, rows)).collect(), expected)


def test_query_matches_single_pass_reference(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir)]
    assert_same_rows(
        repeated_sentences(spark, sample_dir).collect(),
        reference_span_dedup(rows, SpanConfig()),
    )
