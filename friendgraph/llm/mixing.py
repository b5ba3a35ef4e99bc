"""Interleave the documents of several sources so that they follow target weights.

Every source's documents are cut into blocks. With weight ``w``, a source's block
``i`` is released at time ``floor(i / w)`` and due at ``ceil((i + 1) / w)``, counted
in blocks of the whole mixture (Pfair windows). Placing the released block that is
due first, again and again, meets every due time, so at any point of the mixture
each source has supplied its share to within one block.

Weights are whole numbers, so the order repeats after their sum. Only that one cycle
is scheduled, with weights made smaller if it would be long; every document's place
follows from it by arithmetic. The mixture
goes on until every document has been placed once; sources that run out before
start again with their first document, so nothing is left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from friendgraph.sources.tables import load_table

# Documents that a source supplies at a time.
BLOCK_DOCS = 4
# Most slots of one cycle, shared out by weight; more make the weights finer. With many sources there are more.
CYCLE_SLOTS = 1000
SLOTS_PER_SOURCE = 4
# Times that a document appears at most, unless the caller gives the weights.
MOST_EPOCHS = 8
# Source sizes are flattened by this power for the default weights: small sources gain.
FLATTENING = 0.7
# Parts in which a source's documents are numbered side by side.
NUMBERED_PARTS = 256


def flattened_weights(sizes: DataFrame, power: float = FLATTENING, slots: int = CYCLE_SLOTS) -> DataFrame:
    """``(source, weight)``: whole-number weights in proportion to ``n_docs ** power``, 1 at least."""
    raised = sizes.select("source", F.pow("n_docs", F.lit(power)).alias("_raised"))
    total = raised.agg(F.sum("_raised").alias("_total"))
    share = F.round(F.col("_raised") / F.col("_total") * slots).cast("bigint")
    return raised.crossJoin(F.broadcast(total)).select("source", F.greatest(F.lit(1), share).alias("weight"))


def _cycle(weights: Column, slots: Column) -> Column:
    """For each slot of a cycle, the 0-based place in ``weights`` of the source that fills it.

    The state holds the blocks placed so far for each source. A slot goes to the
    released block that is due first, on a tie to the earlier source.
    """

    def place(state: Column, now: Column) -> Column:
        def waiting(placed: Column, i: Column) -> Column:
            weight = F.get(state["weights"], i)
            released = (placed < weight) & (F.floor(placed * slots / weight) <= now)
            return F.when(released, F.struct(F.ceil((placed + 1) * slots / weight).alias("due"), i.alias("i")))

        def fill(chosen: Column) -> Column:
            placed = F.transform(state["placed"], lambda p, i: F.when(i == chosen, p + 1).otherwise(p))
            return F.struct(placed.alias("placed"), state["weights"].alias("weights"), F.concat(state["order"], F.array(chosen)).alias("order"))

        # Named through an array of one, so that the source is looked for once a slot.
        chosen = F.array_min(F.transform(state["placed"], waiting))["i"]
        return F.get(F.transform(F.array(chosen), fill), F.lit(0))

    start = F.struct(
        F.transform(weights, lambda _: F.lit(0).cast("bigint")).alias("placed"), weights.alias("weights"), F.array().cast("array<int>").alias("order")
    )
    return F.reduce(F.sequence(F.lit(0).cast("bigint"), slots - 1), start, place)["order"]


def cycle_slots(weights: DataFrame) -> DataFrame:
    """``(source, weight, cycle, slots)``: the slots that each source fills in every ``cycle`` slots.

    ``weights`` is ``(source, weight)`` with positive whole numbers, one row a source. If
    they add up to more than a cycle's most slots, each is rounded to its share of these.
    """
    total = weights.agg(F.sum("weight").alias("_total"), F.greatest(F.lit(CYCLE_SLOTS), SLOTS_PER_SOURCE * F.count(F.lit(1))).alias("_most"))
    share = F.greatest(F.lit(1), F.round(F.col("weight") / F.col("_total") * F.col("_most"))).cast("bigint")
    weights = weights.crossJoin(F.broadcast(total)).select("source", F.when(F.col("_total") > F.col("_most"), share).otherwise(F.col("weight")).alias("weight"))
    listed = weights.agg(F.sort_array(F.collect_list(F.struct("source", "weight"))).alias("sources"), F.sum("weight").alias("cycle"))
    ordered = listed.where("cycle > 0").withColumn("order", _cycle(F.col("sources.weight"), F.col("cycle")))
    slots = ordered.select("sources", "cycle", F.posexplode("order").alias("slot", "i"))
    slots = slots.groupBy("i", "cycle").agg(F.sort_array(F.collect_list("slot")).alias("slots"), F.first("sources").alias("sources"))
    return slots.select(F.col("sources")[F.col("i")]["source"].alias("source"), F.size("slots").alias("weight"), "cycle", "slots")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_docs: int = BLOCK_DOCS,
    most_epochs: int | None = None,
) -> DataFrame:
    """All columns of ``docs`` with ``mix_position`` and ``mix_epoch``, which replace columns of these names.

    Sorted by ``mix_position`` the rows are the mixture, counted from 0 without gaps
    but for a last unfinished cycle and for sources that have ended. A source ends when
    its documents have appeared ``most_epochs`` times. Unless stated, that is
    ``MOST_EPOCHS`` with default weights, and sources never end with given ones. ``mix_epoch`` is 0 for a document's first
    appearance, and every row has exactly one. ``weights`` is ``(source, weight)`` with
    positive whole numbers; by default sources are weighted by their flattened size.
    Documents without a source form one of their own. Sources missing from
    ``weights`` get weight 1, as nothing is left out; an empty table stays empty.
    """
    kept = [c for c in docs.columns if c.lower() not in ("mix_position", "mix_epoch")]
    # Whole rows travel in one column, so that none of theirs can be taken for one of the mixture's.
    row = F.struct(*[docs[c] for c in kept])
    # A source key that is never null, and a part that spreads a large source.
    key = F.coalesce(F.concat(F.lit("="), docs[source_col].cast("string")), F.lit(""))
    keyed = docs.select(row.alias("row"), docs[id_col].alias("id"), key.alias("source"), F.pmod(F.xxhash64(docs[id_col]), F.lit(NUMBERED_PARTS)).alias("part"))

    parts = keyed.groupBy("source", "part").agg(F.count(F.lit(1)).alias("rows"))
    sources = parts.groupBy("source").agg(F.sum("rows").alias("n_docs"))
    if weights is None:
        chosen, most_epochs = flattened_weights(sources), most_epochs or MOST_EPOCHS
    else:
        named = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source"), F.col("weight").cast("bigint"))
        chosen = sources.join(named, "source", "left").select("source", F.coalesce("weight", F.lit(1)).alias("weight"))
    plan = sources.join(cycle_slots(chosen), "source")

    # The mixture ends when the last source has placed its last document for the first time.
    place = lambda n: _position(n, F.col("weight"), F.col("cycle"), F.col("slots"), block_docs)
    plan = plan.withColumn("end", F.max(place(F.col("n_docs") - 1)).over(Window.partitionBy(F.lit(0))))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("rows").over(earlier), F.lit(0))).drop("rows").join(plan, "source")

    within = Window.partitionBy("source", "part").orderBy("id")
    numbered = keyed.join(parts, ["source", "part"]).withColumn("number", F.col("before") + F.row_number().over(within) - 1)
    # A source supplies at most one block more than its share of the mixture.
    supplied = ((F.col("end") / (F.col("cycle") * block_docs)).cast("bigint") + 1) * F.col("weight") * block_docs
    last_epoch = F.floor(supplied / F.col("n_docs"))
    if most_epochs:
        last_epoch = F.least(last_epoch, F.lit(most_epochs - 1).cast("bigint"))
    epochs = numbered.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), last_epoch)))
    placed = epochs.withColumn("mix_position", place(F.col("number") + F.col("mix_epoch") * F.col("n_docs"))).where("mix_position <= end")
    return placed.select("row.*", "mix_position", "mix_epoch")


def _position(number: Column, weight: Column, cycle: Column, slots: Column, block_docs: int) -> Column:
    """Place in the mixture of a source's document ``number``, counted over all its epochs."""
    block = F.floor(number / block_docs)
    slot = F.floor(block / weight) * cycle + F.get(slots, F.pmod(block, weight).cast("int"))
    return slot * block_docs + F.pmod(number, F.lit(block_docs))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their places in a mixture weighted by flattened source size."""
    return mix_sources(load_table(spark, tables_dir, "documents"))
