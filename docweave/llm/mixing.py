"""Mix sources to target weights by Poisson replication.

Every source gets a repetition rate: the rows it should have over the rows it
has. A document's number of copies is Poisson distributed with that mean. It
comes from inverting the distribution at a number that a hash of the document
and a seed fixes, so a task that runs again makes the same copies, and no
source has to be gathered anywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.llm.common import saved

SEED = 17
# Sources whose rates are sent to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 20_000


def tempered_weights(sizes: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Weights that favour small sources: size to a power below 1. Takes and keeps `source`, needs `rows`."""
    return sizes.select("source", F.pow("rows", F.lit(exponent)).alias("weight"))


def repetition_rates(docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0) -> DataFrame:
    """Per source: `source`, `rows`, and `rate`, the mean number of copies of its documents.

    The mixture has `epochs` times as many rows as `docs`, shared out by
    `weights` (`source`, `weight`), which need not sum to 1. Sources without
    a weight, or with one that is null or not above 0, are left out of the
    mixture (rate 0); weights of absent sources are ignored. Documents without
    a source form one source of their own.
    """
    sizes = saved(docs.groupBy("source").agg(F.count("*").alias("rows")), "source-sizes")
    wanted = (tempered_weights(sizes) if weights is None else weights).toDF("wanted_source", "weight")
    weight = F.greatest(F.coalesce("weight", F.lit(0.0)), F.lit(0.0)).cast("double").alias("weight")
    found = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted_source")), "left").select("source", "rows", weight)
    rows, weights = found.agg(F.sum("rows"), F.sum("weight")).first()
    return found.select("source", "rows", (F.col("weight") * (epochs * (rows or 0) / (weights or 1.0)) / F.col("rows")).alias("rate"))


def poisson_steps(rates: DataFrame) -> DataFrame:
    """Add `steps`: the probability of at most 0, 1, 2, ... copies, up to where nothing is left in double precision."""
    last = F.ceil(F.col("rate") + 10 * F.sqrt("rate") + 25)
    rows = rates.select("source", "rate", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("k"))
    upto = Window.partitionBy("source").orderBy("k")
    log_factorial = F.sum(F.log(F.greatest("k", F.lit(1)))).over(upto)
    log_power = F.when(F.col("k") == 0, 0.0).otherwise(F.col("k") * F.log("rate"))
    chance = F.when(F.col("rate") > 0, F.exp(log_power - F.col("rate") - log_factorial))
    chance = chance.otherwise(F.when(F.col("k") == 0, 1.0).otherwise(0.0))
    rows = rows.select("source", "rate", "k", chance.alias("chance"))
    rows = rows.select("source", "rate", F.struct("k", F.sum("chance").over(upto).alias("p")).alias("step"))
    steps = rows.groupBy("source", "rate").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return steps.select("source", "rate", F.col("steps.p").alias("steps"))


def uniform(*columns: Column, seed: int) -> Column:
    """A number between 0 and 1, both excluded, that depends on the columns and the seed alone."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / float(1 << 52)


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, epochs: float = 1.0, seed: int = SEED, copy_column: str | None = "copy"
) -> DataFrame:
    """Copies of documents in the wanted mixture of sources, in one global random order.

    Gives the columns of `docs` and `copy_column`, which numbers the copies of a
    row from 1 and replaces an own column of that name; None leaves the numbers
    out. Rows that are equal in id and text get equally many copies. Weights
    are as in `repetition_rates`. An empty table gives an empty mixture.
    """
    steps = saved(poisson_steps(repetition_rates(docs, weights, epochs)), "source-rates")
    few = steps.count() <= BROADCAST_SOURCES
    steps = F.broadcast(steps) if few else steps
    # Documents travel as one value, so that their columns may have any name.
    packed = docs.select(F.struct(*[docs[c] for c in docs.columns if c != copy_column]).alias("doc"))
    joined = packed.join(steps, F.col("doc.source").eqNullSafe(F.col("source")))
    place = uniform(F.col("doc.doc_id"), F.col("doc.text"), seed=seed)
    copies = joined.select("doc", F.size(F.filter("steps", lambda p: p < place)).alias("copies")).where("copies > 0")
    copies = copies.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    mixed = copies.withColumn("place", F.xxhash64(F.lit(seed + 1), "doc.doc_id", "doc.text", "copy"))
    mixed = mixed.repartition("place").sortWithinPartitions("place")
    return mixed.select("doc.*", *([F.col("copy").alias(copy_column)] if copy_column else []))
