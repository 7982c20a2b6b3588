"""Mix document sources to target weights, in DataFrame functions only.

Documents get hash-random keys. Within each source the keys are dealt into
ranges, sums by range and then inside a single range give the prefix sum at
which the source's budget is used up, and that key becomes the source's cut:
documents before it are taken once more than those after it. Sources whose
budget exceeds their size are repeated whole as often as it takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketheat.llm.common import WORD, free_name
from marketheat.llm.numbering import BLOCK_BITS, with_running
from marketheat.session import materialize

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
_RANGE_BITS = 16  # hash keys are dealt into 2**16 ranges


def words(text: Column) -> Column:
    """The number of words in a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Each source's share of all words: ``source``, ``source_size`` and ``target``.

    Sources in order of their names, null last, weigh ``weights`` in turn. No
    target exceeds ``most`` times its source's size; the excess goes to the
    others by weight. So every target is the smaller of its limit and its
    weight times one common level. The level follows from running sums over
    the sources in the order in which they reach their limits. ``sizes`` is
    one row for each source: ``source`` and ``source_size``.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    every = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("limit", F.col("source_size") * most).withColumn("level", left / weight_left)
    level = F.max(F.when(F.col("limit") / F.col("weight") > F.col("level"), F.col("level"))).over(every)
    return levels.select("source", "source_size", F.least(F.col("limit").cast("double"), level * F.col("weight")).alias("target"))


def cuts(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Where each source's budget ends.

    ``sized`` has ``source``, ``size`` and ``key``. Returns for each source
    its size and target, how often all of it is taken (``epochs``), the key
    up to which documents are taken once more (``cut``), and of the documents
    with just that key the share ``part / whole`` that is taken once more.
    """
    ranged = sized.withColumn("range", F.shiftright("key", 64 - _RANGE_BITS))
    ranges = materialize(ranged.groupBy("source", "range").agg(F.sum("size").alias("size")))
    budgets = targets(ranges.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    budgets = budgets.withColumn("epochs", epochs).withColumn("rest", F.floor("target") - F.col("epochs") * F.col("source_size"))
    budgets = materialize(budgets)  # a row for each source: the planner sees its size and broadcasts it if it is small

    def ending(sums: DataFrame, place: str, rest: str) -> DataFrame:
        """Of each source's sums in the order of ``place`` the one in which ``rest`` is used up."""
        until = F.sum("size").over(Window.partitionBy("source").orderBy(place))
        found = sums.withColumn("until", until).where((F.col(rest) < F.col("until")) & (F.col(rest) >= F.col("until") - F.col("size")))
        return found.withColumn("rest", F.col(rest) - F.col("until") + F.col("size"))

    in_range = ending(with_source(ranges, budgets.select("source", "rest")), "range", "rest").select("source", "range", "rest")
    around = ranged.alias("d").join(in_range.alias("r"), F.expr("d.source <=> r.source AND d.range = r.range")).select("d.source", "key", "size", "rest")
    by_key = around.groupBy("source", "key").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
    at_key = ending(by_key, "key", "rest").select("source", F.col("key").alias("cut"), F.col("rest").alias("part"), F.col("size").alias("whole"))
    return materialize(with_source(budgets.drop("rest"), at_key, "left"))


def with_source(rows: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    same = rows["source"].eqNullSafe(sources["source"])
    return rows.join(sources, same, how).drop(sources["source"])


def with_taken_again(rows: DataFrame) -> DataFrame:
    """``rows`` with ``again``: how many of their ``size`` words are taken beyond the whole epochs.

    ``rows`` have their source's limits. Those just at the cut share what is
    left by running sums, so even a million copies of a short document
    together take just that. They are stored for it; the others aren't moved.
    """
    at_cut = F.coalesce(F.col("key") == F.col("cut"), F.lit(False))
    place, until = free_name(rows, "place"), free_name(rows, "until")
    sharing = materialize(rows.where(at_cut).withColumn(place, F.monotonically_increasing_id()))
    summed = with_running(sharing, ["source"], F.shiftright(place, BLOCK_BITS), [place], {until: F.col("size")})

    def due(size: Column) -> Column:
        return F.floor(size.cast("decimal(19,0)") * F.col("part") / F.col("whole"))

    shared = summed.withColumn("again", (due(F.col(until)) - due(F.col(until) - F.col("size"))).cast("long")).drop(place, until)
    before = F.when(F.col("key") < F.col("cut"), F.col("size")).otherwise(0).cast("long")
    return rows.where(~at_cut).withColumn("again", before).unionByName(shared)


def random_key(doc_id: str, text: str) -> Column:
    return F.xxhash64(F.col(doc_id), F.col(text))


def mix_plan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """How many words of every document the mix takes, repeats counted.

    Returns the id, ``size``, ``source_size``, ``target`` and ``taken``. At a
    source's cut only part of a document is taken, so that the source meets
    its target to the word; repeated rows there share that part word by word. The result
    depends on the rows alone, not on their order or partitions.
    """
    sized = docs.select(F.col(doc_id).alias("id"), F.col(source).alias("source"), words(F.col(text)).alias("size"), random_key(doc_id, text).alias("key"))
    sized = materialize(sized)
    taken = F.col("epochs") * F.col("size") + F.col("again")
    return with_taken_again(with_source(sized, cuts(sized, weights, most))).select(F.col("id").alias(doc_id), "size", "source_size", "target", taken.alias("taken"))


def mix(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """The mixed corpus: ``docs`` with rows repeated or left out; the document at a source's cut keeps its first words.

    Texts aren't shuffled: every row is compared with its source's cut.
    Documents without words are left out.
    """
    sized = docs.select(F.col(source).alias("source"), words(F.col(text)).alias("size"), random_key(doc_id, text).alias("key"))
    limits = cuts(materialize(sized), weights, most)
    row, copy = free_name(docs, "row"), free_name(docs, "copy_words")
    rows = docs.select(F.struct(*docs.columns).alias(row), F.col(source).alias("source"), random_key(doc_id, text).alias("key"))
    budgeted = with_taken_again(with_source(rows, limits).withColumn("size", words(F.col(row)[text])))
    again = F.col("again")
    whole = F.when(F.col("size") > 0, F.col("epochs") + (again == F.col("size")).cast("long")).otherwise(0).cast("int")
    copies = F.concat(F.array_repeat(F.lit(-1).cast("long"), whole), F.when((again > 0) & (again < F.col("size")), F.array(again)).otherwise(F.array().cast("array<long>")))
    mixed = budgeted.select(row, F.explode(copies).alias(copy))
    cut = F.when(F.col(copy) < 0, F.col(row)[text]).otherwise(first_words(F.col(row)[text], F.col(copy)))
    return mixed.select(*[(cut if c == text else F.col(row)[c]).alias(c) for c in docs.columns])


def first_words(text: Column, n: Column) -> Column:
    """The beginning of a text up to its ``n``-th word, white space kept."""
    parts = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")
