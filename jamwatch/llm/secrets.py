"""Secret scan with a ledger of text versions that were scanned before.

Every version of every text is addressed by the SHA-256 of its content.  The
ledger holds, per content address and rule version, what that rule found.  A run
scans only the pairs of content and rule version that the ledger lacks, appends
them, and joins the findings back to every path that holds the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jamwatch.session import new_run_folder

SPANS = "array<struct<start:int,end:int>>"
#: Matches of a text that are placed together.
RUN = 256
LEDGER = f"blob_id string, rule string, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are leftmost and do not overlap; those whose group ``group`` is
    shorter than ``least`` characters are dropped afterwards.  Raise ``version``
    with every change, so that known contents are scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Looking behind skips the rest of a run that is too short.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Where ``rule`` matches, as code-point offsets with an exclusive end, in order."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    # The text is gap, match, gap, match, ...: lengths add up to positions.
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.char_length).alias("gap"),
        F.transform(matches, F.char_length).alias("long"),
        F.transform(tested, F.char_length).alias("tested"),
    )

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + piece["gap"]
        end = begin + piece["long"]
        one = F.array(F.struct(begin.alias("start"), end.alias("end")))
        kept = F.when(piece["tested"] >= rule.least, F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct(F.coalesce(end, begin).alias("at"), kept.alias("spans"))

    def run(state: Column, some: Column) -> Column:
        own = F.aggregate(some, F.struct(state["at"].alias("at"), F.array().cast(SPANS).alias("spans")), step)
        return F.struct(own["at"].alias("at"), F.concat(state["runs"], F.array(own["spans"])).alias("runs"))

    # Spans are gathered in runs, as every added one copies the list it joins.
    runs = F.transform(F.array(pieces), lambda every: F.transform(
        F.sequence(F.lit(1), F.size(every), F.lit(RUN)), lambda at: F.slice(every, at, RUN)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("runs"))
    found = F.flatten(F.aggregate(F.get(runs, 0), start, run, lambda state: state["runs"]))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), found).otherwise(F.array().cast(SPANS))


def scan_unseen(contents: DataFrame, ledger: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Ledger rows for each pair of content and rule version that ``ledger`` lacks.

    ``contents`` has ``blob_id`` and ``text`` and may repeat a content.
    """
    known = ledger.groupBy("blob_id").agg(F.collect_set("rule").alias("known"))
    wanted = F.array(*(F.lit(rule.key) for rule in rules))
    open_rules = F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
    unseen = (
        contents.groupBy("blob_id").agg(F.first("text").alias("text"))
        .join(known, "blob_id", "left")
        .withColumn("open", open_rules)
        .where(F.size("open") > 0)
    )
    found = F.array(
        *(F.when(F.array_contains("open", rule.key),
                 F.struct(F.lit(rule.key).alias("rule"), find_spans(F.col("text"), rule).alias("spans")))
          for rule in rules)
    )
    return unseen.select("blob_id", F.inline(F.filter(found, lambda x: x.isNotNull())))


def scan_versions(
    versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = RULES, text_col: str = "text"
) -> DataFrame:
    """``versions`` with ``blob_id`` and ``findings`` instead of the text.

    ``findings`` lists kind, start and end of every span, by start and then in
    the order of ``rules``.  ``versions`` is the whole history: one row per path
    and version, with any other columns.  A null text counts as empty; repeated
    rows each get their findings.  The ledger at ``ledger_path`` is a Parquet
    table that only this function appends to; it is created by the first run.
    Its rows may repeat after an interrupted run, which changes no result.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    addressed = versions.withColumn("blob_id", F.sha2(text, 256))
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    ledger = spark.read.schema(LEDGER).parquet(ledger_path)
    contents = addressed.select("blob_id", text.alias("text"))
    scan_unseen(contents, ledger, rules).write.mode("append").parquet(ledger_path)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.key), F.lit(i))))
    kinds = F.create_map(*(x for r in rules for x in (F.lit(r.key), F.lit(r.kind))))
    found = (
        spark.read.schema(LEDGER).parquet(ledger_path)
        .where(F.col("rule").isin([r.key for r in rules]) & (F.size("spans") > 0))
        .select("blob_id", order[F.col("rule")].alias("rank"), kinds[F.col("rule")].alias("kind"), F.inline("spans"))
        .groupBy("blob_id")
        .agg(F.sort_array(F.collect_set(F.struct("start", "rank", "kind", "end"))).alias("findings"))
    )
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    listed = F.transform("findings", lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return addressed.drop(text_col).join(found, "blob_id", "left").withColumn("findings", F.coalesce(listed, none))


def secret_report(documents: DataFrame, ledger_path: str | None = None) -> DataFrame:
    """Counts and spans of the secrets in every document.

    ``base_sha256`` is the digest of the assign, access and hex spans, each
    written kind:start:end; ``spans`` lists the spans of all rules.  Without
    ``ledger_path`` the run starts a new ledger in the shared checkpoint folder.
    """
    path = ledger_path or new_run_folder(documents.sparkSession, "secret-ledger")
    scanned = scan_versions(documents.select("doc_id", "text"), path)
    base = [rule.kind for rule in RULES[:3]]

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return scanned.select(
        "doc_id", *map(count, base),
        F.sha2(written(F.filter("findings", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
        "blob_id",
    )
