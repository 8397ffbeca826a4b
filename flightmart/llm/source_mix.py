"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's
target over its size. The expected copies are summed up in a fixed order, one
random offset per source is added, and a document is emitted once for each
whole number that the running sum crosses in it. The order is by size, so the
words taken come close to the target whatever the sizes are.

The running sum is a multiple of a document's place in its source. Places are
counted in three steps (sizes of a source, blocks of a size, documents of a
block), so no task sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.tables import WORD, stored, text_of

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
BLOCK_ROWS = 100_000


def _source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Targets of the sources from one row (source, source_size, n_docs) per source.

    Sources that reach their cap of ``most`` times their size stop there and
    the rest is shared out again by weight. In the order of cap over weight
    the sources that stop come first, so running sums find them.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    ranked = sizes.withColumns({"weight": weight, "cap": F.col("source_size") * float(most)})
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    total = F.sum("source_size").over(everything) * float(share)
    rate = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    ranked = ranked.withColumn("rate", rate)
    stops = F.col("cap") <= F.col("rate") * F.col("weight")
    # The first source that does not stop sets the rate of all that follow; later rates are lower.
    final = F.max(F.when(~stops, F.col("rate"))).over(everything)
    return ranked.withColumn("target", F.when(stops, F.col("cap")).otherwise(final * F.col("weight"))).select(
        "source", "source_size", "target")


def mix_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
               most: float = MOST_COPIES, seed: int = 7, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often each document enters the mix.

    ``docs`` needs doc_id, text and source; other columns are ignored. Sources
    in code point order, null last, weigh ``weights`` in turn and share
    ``share`` times the words of all documents; none gets over ``most`` times
    its own words. Returns a row per row of ``docs``: doc_id, size (words),
    source_size, target (of the source), taken (words times copies), copies, and
    tie, a hash of doc_id and text that tells apart rows that share a doc_id.
    Null texts have size 0. Reruns over the same rows give the same copies;
    rows that repeat a doc_id share their copies in an order fixed by their text.
    """
    rows = stored(docs.select(
        "doc_id", "source", F.regexp_count(text_of(), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("tie"),
    ), "sizes")
    by_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_source = stored(by_source, "source-sizes")
    n_rows = by_source.agg(F.sum("n_docs")).first()[0] or 0
    n_blocks = max(1, -(-n_rows // block_rows))

    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(n_blocks)))
    in_block = rows.groupBy("source", "size", "block").agg(F.count("*").alias("n"))
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    start = lambda window: F.coalesce(F.sum("n").over(window), F.lit(0))
    of_size = in_block.groupBy("source", "size").agg(F.sum("n").alias("n")).select(
        "source", "size", start(before("source").orderBy("size")).alias("size_start"))
    starts = in_block.withColumn("block_start", start(before("source", "size").orderBy("block"))).drop("n")

    targets = _source_targets(by_source, weights, share, most)
    offset = F.pmod(F.xxhash64(F.col("b.source"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    plan = stored(
        starts.alias("b").join(of_size.alias("s"), _same("b", "s", "source", "size"))
        .join(targets.alias("t"), _same("b", "t", "source"))
        .select("b.source", "b.size", "b.block", "t.source_size", "t.target", offset.alias("offset"),
                (F.col("size_start") + F.col("block_start")).alias("start")),
        "mix-plan",
    )
    place = F.row_number().over(Window.partitionBy("source", "size", "block").orderBy("doc_id", "tie"))
    placed = rows.withColumn("place", place)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    reached = lambda at: F.floor(F.col("offset") + expected * at)
    at = F.col("start") + F.col("place")
    # Rounding in long running sums must not add a copy over the whole number above the expected ones.
    copies = F.least(reached(at) - reached(at - 1), F.ceil(expected)).cast("long")
    return (
        placed.alias("d").join(plan.alias("b"), _same("d", "b", "source", "size", "block"))
        .select("d.doc_id", "d.size", "b.source_size", "b.target", (F.col("d.size") * copies).alias("taken"),
                copies.alias("copies"), "d.tie")
    )


def _same(a: str, b: str, *keys: str) -> Column:
    """Rows ``a`` and ``b`` agree in ``keys``, null equal to null."""
    out = F.lit(True)
    for key in keys:
        out = out & F.col(f"{a}.{key}").eqNullSafe(F.col(f"{b}.{key}"))
    return out


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as :func:`mix_copies` says.

    Rows are matched by doc_id and text. Repeats of the same document count as
    one, each getting the most copies that any of them has.
    """
    copies = (
        mix_copies(docs, **options).groupBy("doc_id", "tie").agg(F.max("copies").alias("copies")).where("copies > 0")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("c.doc_id")) & (F.xxhash64("d.doc_id", "d.text") == F.col("c.tie"))
    return (
        docs.alias("d").join(copies.alias("c"), same)
        .select(F.struct("d.*").alias("row"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("c.copies"))))
        .select("row.*")
    )
