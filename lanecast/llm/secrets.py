"""Secret scan with corpus-wide ownership frequency.

Patterns find candidate credentials.  A value that many owners hold is an
example copied from documentation; one that few hold is likely to be live.
All of it is DataFrame work: spans come from splitting a text at its matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import decided, document_key, stored

# Kind, pattern, the group that holds the value, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
    ("vendor", r"\b(?:gh[opsu]_[A-Za-z0-9]{36}|xox[abprs]-[A-Za-z0-9-]{16,}|eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,})", 0, 20),
)


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """Matches of one pattern, leftmost first and not overlapping, as structs."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )
    empty = F.array().cast("array<struct<start: int, end: int, kind: string, value: bigint, size: int>>")
    placed = F.aggregate(
        F.filter(parts, lambda p: p.match.isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda found, p: F.struct(
            (found.at + F.length(p.gap) + F.length(p.match)).alias("at"),
            F.concat(
                found.spans,
                F.array(
                    F.struct(
                        (found.at + F.length(p.gap)).alias("start"),
                        (found.at + F.length(p.gap) + F.length(p.match)).alias("end"),
                        F.lit(kind).alias("kind"),
                        F.xxhash64(p.value).alias("value"),
                        F.length(p.value).alias("size"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda found: F.filter(found.spans, lambda s: s["size"] >= least),
    )
    return F.when(text.rlike(pattern), placed).otherwise(empty)


def secret_spans(documents: DataFrame, repository: Column, owner: Column, most_owners: int = 2) -> DataFrame:
    """``(doc_id, secrets)`` for every row of ``documents(doc_id, text)``.

    ``secrets`` lists spans in order of start: ``start`` and ``end`` in code
    points (end exclusive), ``kind``, in how many distinct repositories and
    with how many owners the same value occurs, and ``live``: whether at most
    ``most_owners`` hold it.  ``id`` and ``digest`` identify the row.

    A null or empty text has no secrets.  Repeated rows get the same result.
    A null repository or owner isn't counted, so a value without any is live.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = F.concat(*(_spans(text, *pattern) for pattern in PATTERNS))
    keys = [F.col("doc_id"), document_key().alias("id"), F.xxhash64(F.col("text")).alias("digest")]
    found = stored(documents.select(*keys, repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), spans.alias("spans")), "candidates")

    each = found.where(F.size("spans") > 0).select("id", "digest", "repository", "owner", F.inline("spans"))
    held = each.select("value", "repository", "owner").distinct()
    held = held.groupBy("value").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))
    judged = each.drop("repository", "owner").distinct().join(held, "value").select(
        "id", "digest", F.struct("start", "end", "kind", "repositories", "owners", (F.col("owners") <= most_owners).alias("live")).alias("span")
    )
    per_document = judged.groupBy("id", "digest").agg(F.array_sort(F.collect_list("span")).alias("secrets"))
    none = F.array().cast(per_document.schema["secrets"].dataType)
    return found.select("doc_id", "id", "digest").join(per_document, ["id", "digest"], "left").withColumn("secrets", F.coalesce("secrets", none)).select("doc_id", "secrets", "id", "digest")


def masked(text: Column, secrets: Column, mask: str = "[secret]") -> Column:
    """``text`` with every live secret replaced by ``mask``; overlapping spans become one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        F.filter(secrets, lambda s: s.live),
        start,
        lambda done, s: F.when(
            s.start >= done.at, F.struct(s.end.alias("at"), F.concat(done.out, F.substring(text, done.at + 1, s.start - done.at), F.lit(mask)).alias("out"))
        ).otherwise(F.struct(F.greatest(done.at, s.end).alias("at"), done.out.alias("out"))),
        lambda done: F.concat(done.out, F.substring(text, done.at + 1, F.length(text))),
    )


def without_live_secrets(documents: DataFrame, repository: Column, owner: Column) -> DataFrame:
    """``documents`` with live secrets masked in ``text``; ``n_chars`` follows if there is one."""
    found = secret_spans(documents, repository, owner).where(F.exists("secrets", lambda s: s.live))
    found = stored(found.select("id", "digest", F.col("secrets").alias("_secrets")), "live")
    clean = decided(documents, found).withColumn("text", F.when(F.col("_secrets").isNull(), F.col("text")).otherwise(masked(F.col("text"), F.col("_secrets"))))
    if "n_chars" in documents.columns:
        clean = clean.withColumn("n_chars", F.when(F.col("_secrets").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(documents.schema["n_chars"].dataType))
    return clean.select(*documents.columns)
