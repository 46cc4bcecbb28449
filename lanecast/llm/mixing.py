"""Document rates that bring a corpus to target domain weights.

A classifier fitted on labelled documents gives every document a soft
membership in each domain.  Projected-gradient least squares then finds
nonnegative rates (how often to use a document) for which the expected tokens
of each domain match the targets.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm.tables import document_key, stored


def domain_memberships(documents: DataFrame, labels: DataFrame, domains: list[str], sample: int = 10_000, features: int = 4096) -> DataFrame:
    """``(doc_id, id, digest, n_tokens, membership)``: tokens and domain probabilities of every document.

    ``labels(doc_id, domain)`` names the domain of some documents; at most
    ``sample`` of them, drawn by a hash of their id, are used.  Words are
    separated by white space and hashed to ``features`` columns.
    """
    words = F.filter(F.split(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"\s+"), lambda w: w != "")
    keys = ["doc_id", "id", "digest"]
    texts = documents.select("doc_id", document_key().alias("id"), F.xxhash64(F.col("text")).alias("digest"), words.alias("words"))
    hashed = HashingTF(numFeatures=features, inputCol="words", outputCol="features")
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    drawn = labels.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", number.cast("double").alias("label"))
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "label").limit(sample)
    examples = stored(hashed.transform(texts.join(F.broadcast(drawn), "doc_id")).select("label", "features"), "examples")
    seen = sorted(int(r.label) for r in examples.select("label").distinct().collect())
    size = F.size("words").cast("long").alias("n_tokens")
    if len(seen) < 2:
        share = [1.0 if i in seen else 0.0 for i in range(len(domains))] if seen else [1 / len(domains)] * len(domains)
        return texts.select(*keys, size, F.array(*map(F.lit, share)).alias("membership"))
    model = LogisticRegression(family="multinomial", maxIter=30, regParam=0.01).fit(examples.coalesce(4).cache())
    scored = model.transform(hashed.transform(texts)).select(*keys, size, vector_to_array("probability").alias("membership"))
    missing = len(domains) - model.numClasses
    return scored.withColumn("membership", F.concat("membership", F.array(*[F.lit(0.0)] * missing))) if missing else scored


def mixing_rates(documents: DataFrame, labels: DataFrame, targets: dict[str, float], tokens: int | None = None, tolerance: float = 1e-4) -> DataFrame:
    """``(doc_id, n_tokens, membership, rate, gap)`` for every row of ``documents(doc_id, text)``.

    ``id`` and ``digest`` follow and identify the row.

    ``targets`` gives each domain's share of ``tokens`` (all tokens of the
    corpus if None).  Rates start at 1 and follow the gradient of the squared
    gap between expected and wanted tokens, never below 0, until every gap is
    under ``tolerance`` of the total or the largest stops shrinking.  ``gap``
    is the largest that remains, as a share of all tokens; the same in every
    row.  A domain that no document belongs to can't be matched and is left out.

    Null and empty texts have no tokens; they get a rate like others of their
    membership, which changes nothing.  Repeated rows count as often as they
    occur.  Labels of unknown domains or documents are ignored.  Without
    usable labels all domains are equally likely.
    """
    domains = sorted(targets)
    rows = stored(domain_memberships(documents, labels, domains), "memberships")
    share = [F.col("membership")[i] for i in range(len(domains))]

    def expected(rate: Column) -> list[float]:
        sums = rows.agg(*(F.sum(rate * F.col("n_tokens") * p) for p in share), F.sum("n_tokens")).first()
        return [float(x or 0) for x in sums]

    rows = rows.withColumn("rate", F.lit(1.0))
    *now, total = expected(F.col("rate"))
    wanted = [targets[d] / sum(targets.values()) * (tokens or total) for d in domains]
    reachable = [i for i, x in enumerate(now) if x > 0]
    # How much the rates of one domain's documents change another's tokens.  Dividing by it makes a full
    # step safe, as rates held at 0 can only make the change smaller, and rare domains move as fast as others.
    shared = [F.sum(F.col("n_tokens") * share[i] * share[j]) for i in reachable for j in reachable]
    effect = np.linalg.pinv(np.array(rows.agg(*shared).first(), float).reshape(len(reachable), -1), hermitian=True) if reachable else None
    miss = lambda sums: max((abs(sums[i] - wanted[i]) for i in reachable), default=0.0) / (total or 1.0)
    gap, taken = miss(now), 0
    while gap > tolerance:
        slope = effect @ [now[i] - wanted[i] for i in reachable]
        rate = F.greatest(F.lit(0.0), F.col("rate") - sum((share[i] * float(x) for i, x in zip(reachable, slope, strict=True)), F.lit(0.0)))
        *following, _total = expected(rate)
        if miss(following) > 0.999 * gap:
            break
        now, gap, taken = following, miss(following), taken + 1
        rows = rows.withColumn("rate", rate)
        if taken % 10 == 0:
            # The next steps start from written rates instead of repeating all steps before them.
            rows = stored(rows, "rates")
    return rows.select("doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), "membership").alias("membership"), "rate", F.lit(gap).alias("gap"), "id", "digest")
