"""Group spelling variants using an edit-distance join with asymmetric q-chunks (Qin et al., 2011).

In each pair, the shorter word contributes two disjoint chunks and the other its positional q-grams. One edit
changes at most one chunk and shifts the other by at most one position, so words one edit apart always share
a chunk's *bucket*. Only q-grams within that shift of a chunk are generated, since no others could match.

Thousands of words may share a chunk such as "tion". Removing the shared chunk leaves matching words one
edit apart, so the remainders are chunked again until every bucket is small. Buckets are never truncated,
and every candidate pair is verified against the full words.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadmill.llm.frames import StepScratch, keep, sanitize_text
from threadmill.operators.keys import union_all
from threadmill.operators.skew import lookup
from threadmill.operators.trees import resolve_roots

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"

# A bucket is joined once its size and its candidate pairs per member are within these limits.
MAX_BUCKET_SIZE = 2_000
CANDIDATES_PER_MEMBER = 16

_SHORT_WORD_LENGTH = 64


def extract_words(documents: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each run of letters in each full text, with ASCII letters lowercased.

    Null or empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    lowercased = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(lowercased, F.lit(pattern), 0)
    return documents.select(
        F.col("doc_id").cast("long"), F.explode(words).alias("word")
    )


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Return each non-null ``word`` that meets ``min_length`` and ``min_count``, with its row count ``n``."""
    eligible = occurrences.select("word").filter(F.length("word") >= min_length)
    return (
        eligible.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: int = 2
) -> DataFrame:
    """Map each word from ``count_words`` to its canonical spelling.

    Words are neighbours if they differ by one inserted, deleted or substituted code point. Returns ``word``;
    ``form``, its most frequent neighbour (lexicographically smallest on ties) if that is at least ``min_ratio``
    times as frequent, otherwise null; ``root``, the end of the ``form`` chain, or the word itself if it has
    no form; ``n``; ``n_near``, the neighbour count; and ``form_n``. Words may have any length. The result is
    empty if there are no words.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form has to be more frequent than its variants, or following forms might never end"
        )
    with StepScratch(occurrences.sparkSession) as steps:
        words = steps.save(count_words(occurrences, min_length, min_count))
        neighbours = find_one_edit_pairs(words, steps).selectExpr(
            "inline(array((word, n, other, other_n), (other AS word, other_n AS n, word AS other, n AS other_n)))"
        )
        best_form = F.min(
            F.when(
                F.col("other_n") >= min_ratio * F.col("n"),
                F.struct(-F.col("other_n"), "other"),
            )
        )
        by_word = union_all([words, neighbours]).groupBy("word", "n")
        with_forms = steps.save(
            by_word.agg(
                F.count("other").alias("n_near"), best_form.alias("best")
            ).selectExpr(
                "word", "best.other AS form", "n", "n_near", "-best.col1 AS form_n"
            )
        )
        roots = resolve_roots(
            with_forms.selectExpr("word AS id", "form AS parent", "word AS top"), steps
        )
        with_roots = with_forms.join(
            roots.selectExpr("id AS word", "top AS root"), "word"
        )
        return keep(with_roots.select("word", "form", "root", "n", "n_near", "form_n"))


def find_one_edit_pairs(words: DataFrame, steps: StepScratch) -> DataFrame:
    """Given distinct words, return each pair one edit apart once, as ``word``, ``n``, ``other`` and ``other_n``."""
    members, pair_dfs = _bucket_by_length(words), []
    while True:
        members, metrics = steps.save_measured(
            _filter_matched_buckets(_explode_signatures(members), steps),
            crowded=F.count_if("is_crowded"),
        )
        pair_dfs.append(steps.save(_verified(members.filter("NOT is_crowded"))))
        if not metrics["crowded"]:
            return union_all(pair_dfs).distinct()
        members = members.filter("is_crowded")


def _bucket_by_length(words: DataFrame) -> DataFrame:
    """Bucket each word by its length on the chunked side, and by its length and length - 1 on the q-gram side.

    ``rest`` is the unmatched remainder of the word, and ``size`` is the remainder's length on the chunked side.
    """
    sides_expr = "inline(array((true, length(word)), (false, length(word)), (false, length(word) - 1)))"
    members = words.selectExpr(
        "word", "n", "word AS rest", f"{sides_expr} AS (is_chunked, size)"
    )
    return members.filter("size >= 0").withColumn("bucket", F.xxhash64("size"))


def _explode_signatures(members: DataFrame) -> DataFrame:
    """Explode each member into two rows, bucketed by its chunks or by the q-grams that could match a chunk.

    An unedited first chunk keeps its position, while the second shifts by the difference in length.
    """
    rest, size = F.col("rest"), F.col("size")
    q = F.shiftright(size, 1)
    shift = F.length(rest) - size
    exploded = members.select(
        "*",
        F.posexplode(F.array(F.lit(1), size - q + 1 + shift)).alias(
            "chunk", "position"
        ),
    )
    return exploded.select(
        "word",
        "n",
        "is_chunked",
        F.overlay(rest, F.lit(""), "position", q).alias("rest"),
        (size - q).alias("size"),
        F.xxhash64("bucket", "chunk", F.substr(rest, "position", q)).alias("bucket"),
    )


def _filter_matched_buckets(signatures: DataFrame, steps: StepScratch) -> DataFrame:
    """Keep rows whose bucket contains both join sides, and flag oversized buckets with ``is_crowded``.

    A bucket with one code point left is never flagged: it cannot be split, and the alphabet bounds its size.
    """
    n_candidates = F.count_if("is_chunked") * F.count_if(~F.col("is_chunked"))
    n_members = F.count("*")
    is_oversized = (n_members > MAX_BUCKET_SIZE) | (
        n_candidates > CANDIDATES_PER_MEMBER * n_members
    )
    buckets = signatures.groupBy("bucket").agg(
        (n_candidates > 0).alias("is_shared"),
        (is_oversized & (F.min("size") > 1)).alias("is_crowded"),
    )
    matched_buckets = steps.save(buckets.filter("is_shared").drop("is_shared"))
    return lookup(signatures, matched_buckets, ["bucket"], "inner", spread_by=["word"])


def _verified(members: DataFrame) -> DataFrame:
    chunked_side = members.filter("is_chunked").select("bucket", "word", "n")
    gram_side = members.filter("NOT is_chunked").selectExpr(
        "bucket", "word AS other", "n AS other_n"
    )
    word, other = F.col("word"), F.col("other")
    is_ordered = (word < other) | (F.length(word) < F.length(other))
    return (
        chunked_side.join(gram_side, "bucket")
        .filter(is_ordered & _is_one_edit_apart(word, other))
        .drop("bucket")
    )


def _is_one_edit_apart(word: Column, other: Column) -> Column:
    """Check for an edit distance of 1, assuming the words differ and ``other`` is at least as long.

    Long words are compared directly because Spark's ``levenshtein`` is quadratic in word length.
    """
    char_matches = F.zip_with(
        F.split(word, ""),
        F.split(other, ""),
        lambda left, right: left.eqNullSafe(right),
    )
    edit_pos = F.array_position(char_matches, False).cast("int")
    suffixes_match = F.substr(
        word, edit_pos + 1 - (F.length(other) - F.length(word))
    ) == F.substr(other, edit_pos + 1)
    return F.when(
        F.length(other) <= _SHORT_WORD_LENGTH, F.levenshtein(word, other, 1) == 1
    ).otherwise(suffixes_match)
