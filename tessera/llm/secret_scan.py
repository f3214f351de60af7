"""Secret scanning of a document history with an incremental ledger of text blobs.

Every version of every document is addressed by the SHA-256 of its text.  The ledger, a folder
of Parquet files, holds the findings for each pair of blob and rule version.  A run scans only
pairs that the ledger lacks, appends them, and joins the findings back to all documents that
carry the blob, so copies and unchanged versions cost a lookup.

NULL texts count as empty.  One writer at a time may use a ledger; a run that dies before it
has appended is simply repeated.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_VERSION = "2"

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"
KINDS = ("assign", "access", "hex")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: A run of 24 or more; shorter runs are dropped anyway, so the pattern need not visit them.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")


def find_secrets(text: str) -> list[dict]:
    """Spans (code points, end exclusive) of assigned secrets, access key ids and long hex strings,
    by start, then in the order of ``KINDS``."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        found = pa.array([find_secrets(t.as_py()) for t in batch.column("text")], spans)
        yield pa.RecordBatch.from_arrays([batch.column("blob"), found], ["blob", "spans"])


def read_ledger(spark, ledger: str, rules_version: str = RULES_VERSION) -> DataFrame | None:
    """(blob, spans) of all blobs scanned under ``rules_version``; None before the first run."""
    try:
        return spark.read.parquet(ledger).where(F.col("rules") == rules_version).select("blob", "spans")
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def scan_history(docs: DataFrame, ledger: str) -> DataFrame:
    """``docs`` with ``secrets``: the spans found in ``text``, from the ledger at ``ledger``."""
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    # Copies are merged on the map side, so a text held by a third of all rows travels once per task.
    blobs = docs.select(blob.alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    known = read_ledger(spark, ledger)
    unseen = blobs if known is None else blobs.join(known, "blob", "left_anti")
    unseen.mapInArrow(_scan, f"blob binary, spans {SPANS}").withColumn("rules", F.lit(RULES_VERSION)).write.mode(
        "append").parquet(ledger)
    findings = read_ledger(spark, ledger).select(F.col("blob").alias("_blob"), F.col("spans").alias("secrets"))
    return docs.drop("secrets").withColumn("_text_blob", blob).join(findings, F.col("_text_blob") == F.col("_blob")).drop(
        "_text_blob", "_blob")
