"""Word n-grams of free text, generated and counted inside Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.operators.relational import materialize
from trialscope.operators.spread import join_back

# A word is a maximal run of Unicode letters or decimal digits; everything
# else separates words.
WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def words(col: str) -> F.Column:
    """The lower-cased words of a text column, in order."""
    return F.regexp_extract_all(F.lower(F.col(col)), F.lit(WORD_PATTERN), 0)


def word_ngrams(df: DataFrame, col: str, sizes: Sequence[int] = tuple(range(2, 9)),
                keep: Sequence[str] = ()) -> DataFrame:
    """One row per n-gram occurrence: ``ngrams`` (its size) and ``mygram``.

    All sizes come out of one generator pass over each text, and texts shorter
    than a size yield nothing for it.
    """
    sizes_arr = F.array(*[F.lit(int(n)) for n in sizes])
    w = words(col)
    grams = F.flatten(F.transform(sizes_arr, lambda n: F.transform(
        F.when(F.size(F.col("__w")) >= n, F.sequence(F.lit(1), F.size(F.col("__w")) - n + 1))
        .otherwise(F.array().cast("array<int>")),
        lambda i: F.struct(n.alias("ngrams"), F.array_join(F.slice(F.col("__w"), i, n), " ").alias("mygram")))))
    return (df.select(*keep, w.alias("__w"))
            .select(*keep, F.inline(grams)))


def ngram_counts(df: DataFrame, col: str, sizes: Sequence[int] = tuple(range(2, 9)),
                 by: Sequence[str] = ()) -> DataFrame:
    """Occurrences ``n`` per (size, n-gram) and their share ``m`` of all occurrences of that size.

    Counting is a hash aggregation with map-side combining, so a very common
    n-gram costs one partial count per task. Corpus-wide, the per-size totals
    form a table with one row per size and are broadcast back; with ``by``
    the counts and totals are per group and the totals are shuffled.
    """
    keys = [*by, "ngrams"]
    counts = word_ngrams(df, col, sizes, keep=by).groupBy(*keys, "mygram").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("__total"))
    totals = F.broadcast(totals) if not by else totals
    return (counts.join(totals, keys)
            .withColumn("m", F.col("n") / F.col("__total")).drop("__total"))


def candidate_ngrams(marked: DataFrame, sizes: Sequence[int], keep: Sequence[str] = ()) -> DataFrame:
    """N-grams of more than two words all of whose word pairs are marked.

    ``marked`` has the words of a text (``words``) and the sorted places of
    its marked pairs (``places``, from 1). All pairs from place ``p`` to
    ``p + n - 2`` are marked if the place ``n - 2`` entries later is just that.
    """
    places, sizes_arr = F.col("places"), F.array(*[F.lit(int(n)) for n in sizes])
    grams = F.flatten(F.transform(places, lambda p, j: F.transform(
        F.filter(sizes_arr, lambda n: F.get(places, j + n - 2) == p + n - 2),
        lambda n: F.struct(n.alias("ngrams"), F.array_join(F.slice(F.col("words"), p, n), " ").alias("mygram")))))
    return marked.select(*keep, F.inline(grams))


def frequent_ngram_counts(df: DataFrame, col: str, sizes: Sequence[int], above: int,
                          by: Sequence[str] = ()) -> DataFrame:
    """The rows of ``ngram_counts`` with ``n`` over ``above``, without counting every n-gram.

    An n-gram can't be more frequent than any word pair in it. Pairs are
    counted first, and longer n-grams are made only where all their pairs are
    frequent, so the many rare ones are never sent. The share ``m`` needs only
    the number of all n-grams, which follows from the texts' lengths.
    """
    short, long = [n for n in sizes if n < 2], [n for n in sizes if n > 2]
    texts = materialize(df.select(*by, words(col).alias("words"), F.monotonically_increasing_id().alias("__text")))
    lengths = F.array(*[F.struct(F.lit(int(n)).alias("ngrams"), F.greatest(
        F.size("words") - int(n) + 1, F.lit(0)).cast("long").alias("k")) for n in sizes])
    totals = texts.select(*by, F.inline(lengths)).groupBy(*by, "ngrams").agg(F.sum("k").alias("__total"))
    pair_texts = F.transform(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))),
                             lambda w, i: F.concat_ws(" ", w, F.get(F.col("words"), i + 1)))
    pairs = texts.select(*by, "__text", F.posexplode(pair_texts).alias("place", "mygram"))
    frequent = materialize(pairs.groupBy(*by, "mygram").agg(F.count("*").alias("n")).where(F.col("n") > above))
    found = frequent.select(*by, F.lit(2).alias("ngrams"), "mygram", "n").where(F.lit(2 in sizes))
    if long:
        places = join_back(pairs, frequent, [*by, "mygram"], "inner", rows="n").groupBy("__text").agg(
            F.array_sort(F.collect_list(F.col("place") + 1)).alias("places"))
        longer = candidate_ngrams(texts.join(places, "__text"), long, by)
        found = found.unionByName(longer.groupBy(*by, "ngrams", "mygram").agg(F.count("*").alias("n"))
                                  .where(F.col("n") > above))
    if short:
        single = texts.select(*by, F.lit(1).alias("ngrams"), F.explode("words").alias("mygram"))
        found = found.unionByName(single.groupBy(*by, "ngrams", "mygram").agg(F.count("*").alias("n"))
                                  .where(F.col("n") > above))
    totals = totals if by else F.broadcast(totals)  # one row for each size
    return found.join(totals, [*by, "ngrams"]).withColumn("m", F.col("n") / F.col("__total")).drop("__total")
