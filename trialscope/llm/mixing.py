"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words. A document is first given as many
certain whole copies as its source's target allows. The rest of the target is
filled by a sample without replacement whose size is fixed in words: each
document has an inclusion probability, namely the fraction of a copy that is
left, and documents are taken in ascending order of their random odds divided
by their inclusion odds (Pareto order sampling, Rosen 1997).

No source is gathered or sorted as a whole. Ranks fall into fixed bins whose
sizes are summed map-side, running totals over the bins find the one bin in
which a source's target is reached, and only documents of that bin are sorted.
Everything is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.common import WORD_PATTERN, stored, table
from trialscope.operators.relational import dense_index

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
_BINS = 1 << 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source ``(source, source_size)``.

    Sources in ascending order, null last, take the weights in turn and share
    the total size by weight. A target stops at ``max_copies`` times its
    source's size, and the excess is shared among the others by weight until
    none is above its limit. Only one row of totals per pass reaches the
    driver.
    """
    ordered = dense_index(sources, [F.asc_nulls_last("source")], "number")
    turn = F.pmod(F.col("number") - 1, F.lit(len(weights)))
    weighted = stored(ordered.select("source", "source_size", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")).alias("weight")), "mixing")
    limit = (F.col("source_size") * max_copies).cast("double")
    total = weighted.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    share, capped = 0.0, -1
    while True:
        above = F.col("weight") * F.lit(share) > limit
        n, fixed, free = weighted.agg(F.count_if(above), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)),
                                      F.sum(F.when(~above, F.col("weight")))).first()
        if n == capped or not free:
            break
        share, capped = (total - fixed) / free, n
    return weighted.withColumn("target", F.least(F.col("weight") * F.lit(share), limit)).drop("weight")


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES,
                seed: int = 0, preference: Column | None = None) -> DataFrame:
    """``(doc_id, source, size, source_size, target, copies)`` of every row of ``docs``.

    ``size`` is the number of words and ``copies`` how often the mix takes the
    document, from 0 to ``max_copies``. ``preference`` is a positive weight per
    row that raises a document's expected copies within its source. The choice
    depends only on ``seed`` and the documents, so reruns agree. A source's
    words stop short of its target by less than one document, and one more
    document of about the missing size closes that gap. Documents of a source
    without words are not taken. A null source is a source of its own,
    and an empty table gives an empty result.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("pref")), "mixing")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                          F.sum(F.col("size") * F.col("pref")).alias("pref_size"))
    targets = source_targets(sources.select("source", "source_size"), weights, max_copies)
    per_source = stored(targets.alias("t").join(sources.alias("s"), F.col("t.source").eqNullSafe(F.col("s.source")))
                        .select("t.source", "t.source_size", "target", "pref_size"), "mixing")

    expected = F.least(F.coalesce(F.try_divide(F.col("target") * F.col("pref"), F.col("pref_size")), F.lit(0.0)),
                       F.lit(float(max_copies)))
    # 53 hashed bits give the uniform number; the half keeps it off 0 and 1.
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    placed = (sized.alias("d").join(per_source.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
              .select("doc_id", "d.source", "size", "source_size", "target",
                      expected.alias("expected"), uniform.alias("u"))
              .withColumn("whole", F.floor(F.col("expected") + F.lit(1e-9)))
              .withColumn("part", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0))))
    odds = F.try_divide(F.col("u") * (1 - F.col("part")), (1 - F.col("u")) * F.col("part"))
    ranked = placed.withColumn("rank", F.when(F.col("part") > 1e-9, odds)).withColumn(
        "bin", F.floor(F.col("rank") / (1 + F.col("rank")) * _BINS))

    sums = stored(ranked.groupBy("source", "bin").agg(
        F.sum("size").alias("bin_size"), F.sum(F.col("size") * F.col("whole")).alias("sure"),
        F.first("target").alias("target")), "mixing")
    over_source = Window.partitionBy("source")
    upto = over_source.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    bins = (sums.withColumn("open", F.col("target") - F.sum("sure").over(over_source)).where(F.col("bin").isNotNull())
            .withColumn("before", F.sum("bin_size").over(upto) - F.col("bin_size")))
    # The bin that a source's open words end in; all bins before it are taken whole.
    last = stored(bins.where(F.col("before") < F.col("open")).groupBy("source").agg(
        F.max("bin").alias("last_bin"), F.max("open").alias("open"), F.max("before").alias("before")), "mixing")

    placed = ranked.alias("d").join(last.alias("l"), F.col("d.source").eqNullSafe(F.col("l.source")), "left").select(
        "d.*", "last_bin", "open", "before")
    at_end = F.col("bin") == F.col("last_bin")
    in_bin = (Window.partitionBy("source").orderBy("rank", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    ended = placed.where(at_end).withColumn("before", F.col("before") + F.sum("size").over(in_bin) - F.col("size"))
    rest = placed.where(F.coalesce(~at_end, F.lit(True)))
    keep = ["doc_id", "source", "size", "source_size", "target", "whole", "part", "rank"]
    take = lambda df, sampled: df.select(*keep, F.coalesce(sampled, F.lit(False)).alias("sampled"))
    chosen = stored(take(rest, F.col("bin") < F.col("last_bin")).unionByName(
        take(ended, F.col("before") + F.col("size") <= F.col("open"))), "mixing")

    copies = F.col("whole") + F.col("sampled").cast("int")
    gaps = stored(chosen.groupBy("source").agg(
        (F.first("target") - F.sum(F.col("size") * copies)).alias("gap")), "mixing")
    # One more document closes the gap: of those not sampled, the one whose size is nearest to it.
    off = F.abs(F.col("size") - F.col("gap"))
    closing = stored(
        chosen.alias("c").join(gaps.alias("g"), F.col("c.source").eqNullSafe(F.col("g.source")))
        .where(~F.col("sampled") & (F.col("part") > 1e-9) & (off < F.col("gap")))
        .groupBy("c.source").agg(F.min(F.struct(off.alias("off"), F.col("rank"), F.col("doc_id"))).alias("best"))
        .select(F.col("best.doc_id").alias("doc_id")).distinct(), "mixing").withColumn("closes", F.lit(1))
    return chosen.join(closing, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target",
        (copies + F.coalesce("closes", F.lit(0))).cast("int").alias("copies"))


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    return mix_sources(table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
