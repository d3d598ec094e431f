"""Mix sources to target weights by capped water-filling.

Each source gets words in proportion to its weight, but no more than a maximum
number of epochs over what it holds; what a clamped source cannot take goes to the
others by weight. The level at which the targets sum to the wanted total is found
in closed form from running sums over the sources. Whole epochs repeat every
document; the rest of an epoch takes documents in the order of a seeded hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import stored_copy
from tillroll.sources.tables import read_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_EPOCHS = 2
SEED = 42
_SLICE_BITS = 12


def word_count(text: Column) -> Column:
    """Number of words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def _draw(id_column: str, seed: int) -> Column:
    """A number of 0 to 2^62 - 1 that depends only on the id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_column).cast("string")), 2)


def source_targets(
    sources: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = SHARE,
    max_epochs: float = MAX_EPOCHS,
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Sources in code point order, null last, take ``weights`` in turn. Targets sum to
    ``share`` of all sizes unless every source is at its cap of ``max_epochs``. The
    windows see one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sources.withColumn("_n", F.row_number().over(by_name) - 1)
        .withColumn("_weight", F.get(cycle, F.col("_n") % len(weights)))
        .withColumn("_cap", F.col("source_size") * float(max_epochs))
        .withColumn("_total", F.sum("source_size").over(everything) * float(share))
        .withColumn("_fills_at", F.col("_cap") / F.col("_weight"))
    )
    # Sources fill up in this order as the level rises; those before a row are full.
    filling = Window.orderBy("_fills_at", "_n")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    ranked = ranked.withColumn(
        "_level",
        (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
        / F.sum("_weight").over(after),
    )
    level = F.min(F.when(F.col("_level") <= F.col("_fills_at"), F.struct("_fills_at", "_level")))
    ranked = ranked.withColumn("_level", level.over(everything)["_level"])
    target = F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap")))
    return ranked.select("source", "source_size", target.alias("target"))


def _cuts(sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Per source the ``cut`` below which draws are taken, so that the sizes taken come
    as near as they can to the source's ``quota``, and their sum ``taken``.

    The cut is found in two steps, so that a source with most of the rows is never
    sorted in one task: sums of 4,096 slices of the draws, then the documents of the
    one slice in which the quota is reached.
    """
    sliced = sizes.withColumn("slice", F.shiftright("draw", 62 - _SLICE_BITS))
    sums = sliced.groupBy("source", "slice").agg(F.sum("size").alias("in_slice"))
    upto = Window.partitionBy("source").orderBy("slice")
    sums = stored_copy(sums.withColumn("upto", F.sum("in_slice").over(upto)), "slice-sums")
    reached = (
        quotas.join(sums, quotas["source"].eqNullSafe(sums["source"]))
        .where("upto - in_slice <= quota and quota < upto")
        .select(
            quotas["source"].alias("name"),
            F.col("slice").alias("last"),
            F.expr("upto - in_slice").alias("before"),
            "quota",
        )
    )
    reached = stored_copy(reached, "reached-slices")
    same = sliced["source"].eqNullSafe(reached["name"]) & (sliced["slice"] == reached["last"])
    order = Window.partitionBy("name").orderBy("draw")
    inside = sliced.join(reached, same).withColumn("upto", F.sum("size").over(order) + F.col("before"))
    # A document is in when at least half of it still fits.
    fits = F.expr("upto - size / 2 <= quota")
    inside = inside.groupBy("name").agg(
        F.max(F.when(fits, F.col("draw") + 1)).alias("in_last"),
        F.max(F.when(fits, F.col("upto"))).alias("taken_last"),
        F.first("last").alias("last"),
        F.first("before").alias("before"),
    )
    everything = sums.groupBy("source").agg(F.sum("in_slice").alias("total"))
    found = quotas.join(everything, quotas["source"].eqNullSafe(everything["source"]), "left")
    found = found.join(inside, quotas["source"].eqNullSafe(inside["name"]), "left")
    whole = F.col("quota") >= F.col("total")
    start = F.shiftleft(F.col("last"), 62 - _SLICE_BITS)
    return found.select(
        quotas["source"],
        F.coalesce("in_last", start, F.when(whole, 1 << 62), F.lit(0)).alias("cut"),
        F.coalesce("taken_last", "before", F.when(whole, F.col("total")), F.lit(0)).alias("taken"),
    )


def mix_plan(sizes: DataFrame, **options) -> DataFrame:
    """Per source: its target, the whole epochs and the cuts of the last one.

    ``sizes`` has ``source``, ``size`` and ``draw``. A document is taken ``epochs`` times,
    and once more when its draw is below ``large_cut`` (if its size is above
    ``large_size``) or ``cut``. Large documents, each over a fiftieth of the last epoch, are
    drawn first and the small ones then fill what is left, so that one long text does not
    move a source far from its target.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(per_source, **options)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    targets = targets.withColumn("epochs", epochs)
    targets = targets.withColumn("rest", F.expr("target - epochs * source_size"))
    targets = targets.withColumn("large_size", F.col("rest") / 50)
    targets = stored_copy(targets, "source-targets")
    limits = targets.select(F.col("source").alias("name"), "large_size", "rest", "source_size")
    sized = sizes.join(limits, sizes["source"].eqNullSafe(limits["name"]))
    large, small = sized.where("size > large_size"), sized.where("size <= large_size")
    quotas = large.groupBy("source").agg(
        F.expr("sum(size) * first(rest) / first(source_size)").alias("quota")
    )
    first = _cuts(large.select("source", "size", "draw"), stored_copy(quotas, "large-quotas"))
    first = stored_copy(first, "large-cuts").toDF("name", "large_cut", "large_taken")
    targets = targets.join(first, targets["source"].eqNullSafe(first["name"]), "left").drop("name")
    targets = targets.withColumn("quota", F.expr("rest - coalesce(large_taken, 0)"))
    targets = stored_copy(targets, "small-quotas")
    second = _cuts(small.select("source", "size", "draw"), targets.select("source", "quota"))
    second = stored_copy(second, "small-cuts").toDF("name", "cut", "taken")
    joined = targets.join(second, targets["source"].eqNullSafe(second["name"]), "left")
    return joined.select(
        "source",
        "source_size",
        "target",
        "epochs",
        "large_size",
        F.coalesce("large_cut", F.lit(0)).alias("large_cut"),
        F.coalesce("cut", F.lit(0)).alias("cut"),
    )


def mix_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = SEED,
    **options,
) -> DataFrame:
    """``document`` (the row as a struct), ``size``, ``source_size``, ``target``, ``copies``
    and ``taken`` per row.

    ``copies`` says how often the mix repeats the document and ``taken`` how many words
    that gives. A null source is a source of its own; null and blank texts have size
    0. Rows that repeat an id are drawn together.
    """
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col(source_column).alias("source"),
        word_count(F.col(text_column)).alias("size"),
        _draw(id_column, seed).alias("draw"),
    )
    sizes = stored_copy(rows.select("source", "size", "draw"), "document-sizes")
    # One row per source; read back from disk, so Spark sees its size and broadcasts it
    # only while it is small.
    plan = stored_copy(mix_plan(sizes, **options), "mix-plan").withColumnRenamed("source", "name")
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("limit", F.expr("if(size > large_size, large_cut, cut)"))
        .withColumn("copies", F.col("epochs") + (F.col("draw") < F.col("limit")).cast("int"))
        .withColumn("taken", F.col("copies") * F.col("size"))
        .select("document", "size", "source_size", "target", "copies", "taken")
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The documents of a mix, each as often as its ``copies`` says."""
    once = mixed.where("copies > 0")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return once.select("document", copies.alias("copy")).select("document.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, without the texts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    numbers = ["size", "source_size", "target", "taken"]
    return mix_documents(docs).select("document.doc_id", *numbers)
