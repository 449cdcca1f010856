"""Secret scans of versioned files with a ledger of blobs already scanned.

Every historical version of a file is named by the hash of its content.  A
blob is scanned once per rule version, whatever number of paths and versions
hold it, and findings are joined back to all of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = ("blob_id string, rules array<string>, "
                 "spans array<struct<rule:string,kind:string,start:long,`end`:long>>")


@dataclass(frozen=True)
class Rule:
    """One kind of secret.  Change ``version`` with the pattern, so that blobs are scanned anew.

    Matches are leftmost and do not overlap; those shorter than ``shortest``
    characters, counted in ``group``, are dropped afterwards.
    """

    kind: str
    version: int
    pattern: str
    shortest: int = 1
    group: int = 0
    flags: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = [
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         shortest=12, group=2, flags=re.IGNORECASE | re.ASCII),
    Rule("access", 1, r"AKIA[A-Z0-9]+", shortest=18),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
]


def _ledger(spark: SparkSession, folder: str) -> DataFrame:
    """All findings so far; an empty table before the first scan."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER_SCHEMA)


def scan_versions(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """Scan the contents that the ledger does not cover, and report findings for every row.

    ``versions`` has ``path``, ``version`` and ``content``; a NULL content is
    an empty one.  ``ledger`` is a folder in shared storage that this function
    appends to.  Returns ``path``, ``version``, ``blob_id`` and ``spans``
    (rule, kind, start and end in code points, end exclusive) ordered by start
    and then by the order of ``rules``, one row per input row.
    """
    spark = versions.sparkSession
    names = [rule.name for rule in rules]
    files = versions.select("path", "version", F.coalesce("content", F.lit("")).alias("content"))
    named = files.withColumn("blob_id", F.sha2("content", 256))
    covered = (_ledger(spark, ledger).select("blob_id", F.explode("rules").alias("rule"))
               .groupBy("blob_id").agg(F.collect_set("rule").alias("covered")))
    wanted = F.array(*[F.lit(n) for n in names])
    holder = F.struct("path", "version")
    missing = (named.groupBy("blob_id").agg(F.min(holder).alias("holder"))
               .join(covered, "blob_id", "left")
               .select(F.col("blob_id").alias("new_id"), "holder",
                       F.array_except(wanted, F.coalesce("covered", F.array().cast("array<string>")))
                       .alias("rules"))
               .where(F.size("rules") > 0))
    unseen = (named.join(missing, (named["blob_id"] == missing["new_id"])
                         & F.struct(named["path"], named["version"]).eqNullSafe(missing["holder"]))
              .select("blob_id", "rules", "content"))
    unseen.mapInArrow(_scanner(rules), LEDGER_SCHEMA).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, n in enumerate(names) for x in (F.lit(n), F.lit(i))])
    findings = (_ledger(spark, ledger).where(F.size("spans") > 0)
                .select("blob_id", F.explode(F.array_distinct("spans")).alias("span"))
                .where(F.col("span.rule").isin(names)).distinct()
                .groupBy("blob_id").agg(F.array_sort(F.collect_list(F.struct(
                    F.col("span.start").alias("start"), order[F.col("span.rule")].alias("place"),
                    F.col("span.end").alias("end"), F.col("span.rule").alias("rule"),
                    F.col("span.kind").alias("kind")))).alias("spans")))
    no_spans = F.array().cast("array<struct<rule:string,kind:string,start:long,`end`:long>>")
    return named.select("path", "version", "blob_id").join(findings, "blob_id", "left").select(
        "path", "version", "blob_id",
        F.coalesce(F.transform("spans", lambda s: F.struct(s["rule"], s["kind"], s["start"], s["end"])),
                   no_spans).alias("spans"))


def _scanner(rules: list[Rule]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = {r.name: (r, re.compile(r.pattern, r.flags)) for r in rules}
        span_type = pa.list_(pa.struct([("rule", pa.string()), ("kind", pa.string()),
                                        ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = []
            for names, content in zip(batch.column(1).to_pylist(), batch.column(2)):
                text, found = content.as_py(), []
                for name in names:
                    rule, pattern = patterns[name]
                    found += [{"rule": name, "kind": rule.kind, "start": m.start(), "end": m.end()}
                              for m in pattern.finditer(text)
                              if m.end(rule.group) - m.start(rule.group) >= rule.shortest]
                spans.append(found)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, span_type)],
                                             ["blob_id", "rules", "spans"])

    return run
