"""Secrets in documents, told apart by how many owners hold them.

Fixed patterns find assignments of passwords and keys, access keys and long
hex strings. Beside them, long mixed strings of letters and digits are
candidates. A corpus-wide count of the distinct repositories and owners of
each candidate separates examples that everybody copies from strings that only
one owner has, which look like live credentials.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

ASSIGNMENT = (
    r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
)
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_STRING = r"[0-9a-f]{24,}"
# A candidate that no fixed pattern names: 20 or more key characters in a row.
KEY_STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "live")
_MARK, _OTHER = "\u0001", "\u0002"


def _matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end, value), in code points.

    Marks are set around each match; cutting the text at the marks then gives
    the parts between and inside matches in turn, and their lengths add up to
    positions. Marks already in the text are exchanged first for a character
    that no pattern holds either.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("found"), F.lit(False).alias("inside"))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + F.length(part)
        found = F.struct(seen["at"].alias("start"), end.alias("end"), part.alias("value"))
        return F.struct(
            end.alias("at"),
            F.when(seen["inside"], F.concat(seen["found"], F.array(found))).otherwise(seen["found"]).alias("found"),
            (~seen["inside"]).alias("inside"),
        )

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(text.rlike(pattern), F.aggregate(F.split(marked, _MARK), start, step, lambda s: s["found"])).otherwise(none)


def _kind(found: Column, kind: str, value=lambda x: x) -> Column:
    order = F.lit(KINDS.index(kind))
    return F.transform(
        found,
        lambda m: F.struct(m["start"].alias("start"), order.alias("kind"), m["end"].alias("end"), value(m["value"]).alias("value")),
    )


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(text, ",")


def find_secrets(documents: DataFrame, repository: str = "doc_id", owner: str = "source", most_owners: int = 1) -> DataFrame:
    """Secrets of each document, one row per input row.

    Returns doc_id, base (array of the spans that the fixed patterns give),
    spans (those and the candidates that count as live), n_live, n_copied
    (spans whose value more than `most_owners` owners hold) and rarest (fewest
    owners of any value in the document). A span has start, kind (index into
    KINDS), end and value. Spans come by start, then kind.

    A candidate is live when it holds letters and digits, no other span covers
    it, and at most `most_owners` owners have it in the whole corpus. Null
    text counts as empty, a null owner as one owner; rows that repeat a doc_id
    are scanned one by one. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    assigned = F.filter(_matches(text, ASSIGNMENT), lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 6)
    candidates = F.filter(
        _matches(text, KEY_STRING), lambda m: m["value"].rlike("[0-9]") & m["value"].rlike("[A-Za-z]{2}")
    )
    scanned = (
        documents.select(
            "doc_id",
            F.col(repository).cast("string").alias("repository"),
            F.col(owner).cast("string").alias("owner"),
            _kind(assigned, "assign", lambda v: F.regexp_extract(v, ASSIGNMENT, 2)).alias("assign"),
            _kind(_matches(text, ACCESS_KEY), "access").alias("access"),
            _kind(_matches(text, HEX_STRING), "hex").alias("hex"),
            _kind(candidates, "live").alias("live"),
        )
        .withColumn("base", F.sort_array(F.concat("assign", "access", "hex")))
        .withColumn("live", F.filter("live", lambda c: ~F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", "repository", "owner", "base", "live")
        .checkpoint()
    )

    found = scanned.select("row", "repository", "owner", F.explode(F.concat("base", "live")).alias("span")).withColumn(
        "hash", F.sha2(F.col("span.value"), 256)
    )
    # one row per value and holder first, so that a value copied everywhere shrinks before it meets in one task
    held = (
        found.groupBy("hash", "owner").agg(F.approx_count_distinct("repository").alias("repositories"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = (F.col("span.kind") == KINDS.index("live")) & (F.col("owners") <= most_owners)
    judged = (
        found.join(held, "hash")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(live, F.col("span"))).alias("added"),
            F.count_if(live).alias("n_live"),
            F.count_if(F.col("owners") > most_owners).alias("n_copied"),
            F.min("owners").alias("rarest"),
            F.max("repositories").alias("most_repositories"),
        )
    )
    none = F.array().cast(scanned.schema["base"].dataType)
    return scanned.join(judged, "row", "left").select(
        "doc_id",
        "base",
        F.sort_array(F.concat("base", F.coalesce("added", none))).alias("spans"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_live", "n_copied")],
        "rarest",
        "most_repositories",
    )


def secret_report(found: DataFrame) -> DataFrame:
    """Counts per kind and written spans (kind:start:end, comma-joined) of `find_secrets`."""
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(k))).cast("long").alias(f"n_{k}")
    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.col("spans")).alias("spans"),
        "n_live",
        "n_copied",
        "rarest",
    )
