"""Incremental secret scans over every version of every file, with a content-addressed ledger.

File histories repeat the same content across paths and revisions, and most of it has already been
scanned. Each text is therefore keyed by its SHA-256 hash, its *blob*, and the ledger records the
findings of each rule version for each blob, including clean results. A scan processes only the
(blob, rule version) pairs missing from the ledger, then joins all findings back to every path.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadmill.folders import Folder
from threadmill.llm.frames import (
    StepScratch,
    keep,
    map_batches,
    sanitize_text,
    write_table,
)
from threadmill.operators.skew import can_broadcast, lookup
from threadmill.workspace import new_folder

LEDGER_SETTING = "spark.threadmill.secret_ledger"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule that reports ``group`` from the leftmost non-overlapping matches of ``pattern``.

    The group must have at least ``min_length`` characters, even if ``whole_match`` reports the full match.
    The pattern must behave the same in RE2 and in Python's ``re`` with ``re.ASCII``. The latter
    backtracks, so a long subpattern that may fail must not be able to restart within the text it consumed.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def find(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        span_group = 0 if self.whole_match else self.group
        return [
            match.span(span_group)
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


_ASSIGNMENT_PATTERN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

BASE_RULES = (
    Rule("assign", _ASSIGNMENT_PATTERN, min_length=6, group=2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Published credential formats that appear without an identifying keyword next to them.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\r\n ]*(?:-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("web_token", r"(?:^|[^\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})", group=1),
    Rule(
        "service_token",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Rule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 4, 1),
)

RULES = BASE_RULES + FORMAT_RULES

_LEDGER_ENTRY_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: bigint, end: bigint>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class ScanResult:
    """The ``findings`` for all paths and the number of (blob, rule version) pairs that had to be scanned."""

    findings: DataFrame
    n_scanned_pairs: int


class BlobLedger:
    """A folder that records which rule versions have scanned which blobs, along with their findings.

    It stores offsets but no text. Each scan adds one table, which is ignored until fully written.
    ``uri`` defaults to the session's ``spark.threadmill.secret_ledger`` setting. If neither is set,
    an empty ledger is created in the cluster's shared folder.
    """

    def __init__(self, spark: SparkSession, uri: str | None = None):
        self._spark = spark
        uri = uri or spark.conf.get(LEDGER_SETTING, None)
        self._folder = Folder(spark, uri) if uri else new_folder(spark, "blob-ledger")

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the versions of the ``rules`` that ran and their ``findings``."""
        tables = [self._folder / name for name in self._folder.names()]
        committed_uris = [
            table.uri for table in tables if (table / "_SUCCESS").exists()
        ]
        return self._spark.read.schema(_LEDGER_ENTRY_SCHEMA).parquet(*committed_uris)

    def scan(
        self,
        versions: DataFrame,
        path: Sequence[str] = ("doc_id",),
        rules: Sequence[Rule] = RULES,
    ) -> ScanResult:
        """Find the secrets in the ``text`` of every row; the ``path`` columns identify its location and revision.

        The findings have one row per input row, including duplicate rows and null paths: the path
        columns, the ``blob`` in hex, and ``spans`` of ``kind``, ``start`` and exclusive ``end`` in
        code points. Spans are sorted by start, then by rule order. Null text is treated as empty and
        has no spans. Long texts are scanned in full, in linear time. Empty input produces no findings.
        """
        hashed = versions.select(
            F.struct(*path).alias("path"), sanitize_text()
        ).withColumn("blob", _blob_hash())
        paths = keep(hashed.drop("text"))
        n_scanned_pairs = self._catch_up(hashed, paths, rules)
        findings = self._with_spans(paths, rules)
        return ScanResult(
            findings.select("path.*", F.lower(F.hex("blob")).alias("blob"), "spans"),
            n_scanned_pairs,
        )

    def _catch_up(
        self, hashed: DataFrame, paths: DataFrame, rules: Sequence[Rule]
    ) -> int:
        """Scan the pairs missing from the ledger, reading each blob's text from one path to avoid skew from duplicates.

        If the pending blobs are too large to broadcast, only texts that match some rule are shuffled for the join.
        """
        versions = F.lit([rule.version for rule in rules]).cast("array<string>")
        applied_rules = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_list("rules")).alias("seen"))
        )
        pending = (
            paths.groupBy("blob")
            .agg(F.min(F.xxhash64("path")).alias("supplier"))
            .join(applied_rules, "blob", "left")
            .select(
                "blob",
                "supplier",
                F.coalesce(F.array_except(versions, "seen"), versions).alias("rules"),
            )
            .filter(F.size("rules") > 0)
        )
        with StepScratch(self._spark) as steps:
            pending, metrics = steps.save_measured(
                pending, pairs=F.sum(F.size("rules"))
            )
            if metrics["pairs"]:
                to_scan = hashed.select(
                    "blob", F.xxhash64("path").alias("supplier"), "text"
                )
                if can_broadcast(pending):
                    pending = F.broadcast(pending)
                else:
                    to_scan = to_scan.withColumn(
                        "text",
                        F.when(
                            _matches_any_rule(F.col("text"), rules), F.col("text")
                        ).otherwise(""),
                    )
                to_scan = to_scan.join(pending, ["blob", "supplier"]).select(
                    "blob", "rules", "text"
                )
                scanned = map_batches(
                    to_scan,
                    partial(_scan_batch, rules=tuple(rules)),
                    _LEDGER_ENTRY_SCHEMA,
                )
                write_table(scanned, (self._folder / f"scan-{uuid.uuid4().hex}").uri)
        return metrics["pairs"] or 0

    def _with_spans(self, rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
        rank = F.array_position(
            F.lit([rule.version for rule in rules]).cast("array<string>"), F.col("rule")
        )
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        ranked = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rank", rank.cast("int"))
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rank", "end")))
        spans = F.transform(
            sorted_spans,
            lambda span: F.struct(F.element_at(kinds, span.rank), span.start, span.end),
        )
        spans_by_blob = keep(
            ranked.filter("rank > 0")
            .groupBy("blob")
            .agg(spans.cast(_SPANS_TYPE).alias("spans"))
        )
        joined = lookup(rows, spans_by_blob, ["blob"], spread_by=["path"])
        return joined.withColumn(
            "spans", F.coalesce("spans", F.array().cast(_SPANS_TYPE))
        )


def redact(
    documents: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[Rule] = RULES,
    mask: str = "<SECRET>",
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret in the documents with ``mask``; adjacent or overlapping secrets share one mask.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged. In redacted
    rows, ``length_column`` is updated to the new character count if the column exists. Text of any
    length is masked in one pass, and clean texts are never shuffled.
    """
    doc_id_hash = F.xxhash64("doc_id").alias("place")
    findings = ledger.scan(
        documents.select(doc_id_hash, "text"), ["place"], rules
    ).findings
    flagged = keep(findings.filter(F.size("spans") > 0).distinct())
    rows = documents.select(
        F.struct("*").alias("row"),
        doc_id_hash,
        F.sha2(sanitize_text(), 256).alias("blob"),
    )
    if can_broadcast(flagged):
        joined = rows.join(F.broadcast(flagged), ["place", "blob"], "left")
    else:
        is_candidate = _matches_any_rule(sanitize_text("row.text"), rules)
        candidates = rows.filter(is_candidate).join(flagged, ["place", "blob"], "left")
        joined = candidates.unionByName(
            rows.filter(~is_candidate), allowMissingColumns=True
        )
    spans, masked = F.col("spans"), F.col("masked")
    joined = joined.withColumn(
        "masked",
        _mask_spans(F.when(spans.isNotNull(), sanitize_text("row.text")), spans, mask),
    )
    redacted = F.col("row").withField("text", masked)
    if length_column in documents.columns:
        redacted = redacted.withField(
            length_column,
            F.length(masked).cast(documents.schema[length_column].dataType),
        )
    return joined.select(
        F.when(spans.isNull(), F.col("row")).otherwise(redacted).alias("row")
    ).select("row.*")


def _blob_hash() -> Column:
    return F.unhex(F.sha2("text", 256))


def _matches_any_rule(text: Column, rules: Sequence[Rule]) -> Column:
    """Check whether any rule's pattern occurs in the text, using a single RE2 pass."""
    combined_pattern = "|".join(f"(?:{rule.pattern})" for rule in rules)
    return F.arrow_udf(
        lambda texts: pc.match_substring_regex(texts, combined_pattern), "boolean"
    )(text)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    def mask_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                row_spans and mask.join(_iter_unmasked_parts(row_text, row_spans))
                for row_text, row_spans in pairs
            ],
            pa.string(),
        )

    return F.arrow_udf(mask_batch, "string")(text, spans)


def _iter_unmasked_parts(text: str, spans: list[dict]) -> Iterator[str]:
    """Yield the text before, between and after the spans, which must be sorted by start offset."""
    yield text[: spans[0]["start"]]
    max_end = spans[0]["end"]
    for span in spans:
        if span["start"] > max_end:
            yield text[max_end : span["start"]]
        max_end = max(max_end, span["end"])
    yield text[max_end:]


def _scan_batch(batch: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    """Prefilter the texts with RE2 in linear time, then extract match offsets only from those that match."""
    findings: list[list[tuple]] = [[] for _ in range(len(batch))]
    rows = pc.list_parent_indices(batch["rules"]).to_numpy()
    versions = batch["rules"].flatten()
    for rule in rules:
        pending_rows = rows[np.asarray(pc.equal(versions, rule.version))]
        for row in pending_rows[
            np.asarray(
                pc.match_substring_regex(batch["text"].take(pending_rows), rule.pattern)
            )
        ]:
            findings[row] += [
                (rule.version, *span) for span in rule.find(batch["text"][row].as_py())
            ]
    return batch.select(["blob", "rules"]).append_column(
        "findings", pa.array(findings, _FINDINGS_TYPE)
    )
