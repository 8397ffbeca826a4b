"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed size. Equal blocks are sorted together
and get one integer name; then adjacent pairs of names are named again, and so
on, until each text has a single name. Two texts have the same name exactly
when they are equal: names come from comparing the blocks, not from hashing.

A block that no other text has at the same place needs no name, since its text
is unique. So only blocks that repeat are sorted and stored, and most texts
leave after the first step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tables import WHITE, stored, text_of

BLOCK_CHARS = 8192


def _named(items: DataFrame, keys: list[str]) -> DataFrame:
    """``items`` with column ``name``: one integer per value of ``keys`` that repeats, else null.

    The repeated values are counted with a map-side combine, so a value that a
    third of the rows share is one row per task before the shuffle. Each part
    is then sorted and numbered on its own: a sort across parts would sample
    whole blocks to the driver.
    """
    names = (
        items.groupBy(*keys).count().where("count > 1").drop("count")
        .sortWithinPartitions(*keys)
        .select(*keys, F.monotonically_increasing_id().alias("name"))
    )
    return items.join(stored(names, "block-names"), keys, "left")


def _text_names(blocks: DataFrame) -> DataFrame:
    """Names (doc_id, text_sha256, text_name) of the texts of several blocks that repeat."""
    level = stored(
        blocks.where("n_blocks > 1").select("doc_id", "text_sha256", "n_blocks", "pos", "name").distinct(), "names"
    )
    width = level.agg(F.max("n_blocks")).first()[0] or 1
    left, right = (F.max(F.when(F.col("pos") % 2 == side, F.col("name"))) for side in (0, 1))
    step = 1
    while step < width:
        # At this level a text has ceil(n_blocks / step) names; the last one may have no partner.
        alone = (F.col("pos") * 2 + 1) * step >= F.col("n_blocks")
        pairs = (
            level.groupBy("doc_id", "text_sha256", "n_blocks", F.floor(F.col("pos") / 2).alias("half"))
            .agg(left.alias("left"), right.alias("right"))
            .withColumnRenamed("half", "pos")
            .withColumn("right", F.coalesce("right", F.when(alone, F.lit(-1))))
            .where("left is not null and right is not null")
        )
        level = stored(_named(pairs, ["n_blocks", "pos", "left", "right"]).where("name is not null")
                       .drop("left", "right"), "names")
        step *= 2
    return level.select("doc_id", "text_sha256", F.col("name").alias("text_name"))


def copy_groups(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Find the groups of documents whose texts are equal apart from ASCII white space.

    Returns a row per row of ``docs`` (columns doc_id and text; others are
    ignored): doc_id, keep_id, group_size, kept, text_sha256. Of each group the
    row with the longest original text stays, then the one with the smallest
    doc_id. A null text counts as empty. Rows that share doc_id and text are
    counted one by one in group_size and are kept or dropped together; a null
    doc_id sorts first.
    """
    text = docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", F.length("text").alias("n_chars"), F.regexp_replace("text", WHITE, "").alias("bare")
    )
    cut = F.when(F.length("bare") <= block_chars, F.array("bare")).otherwise(
        F.regexp_extract_all("bare", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    blocks = text.select(
        "doc_id", "n_chars", F.sha2("bare", 256).alias("text_sha256"), cut.alias("cut")
    ).select(
        "doc_id", "n_chars", "text_sha256", F.size("cut").alias("n_blocks"), F.posexplode("cut").alias("pos", "block")
    )
    blocks = stored(_named(blocks, ["n_blocks", "pos", "block"]).drop("block"), "blocks")

    whole = _text_names(blocks)
    rows = blocks.where("pos = 0").alias("r").join(
        whole.alias("w"),
        F.col("r.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("r.text_sha256") == F.col("w.text_sha256")),
        "left",
    ).select("r.doc_id", "n_chars", "r.text_sha256", "n_blocks",
             F.when(F.col("n_blocks") == 1, F.col("name")).otherwise(F.col("text_name")).alias("name"))
    # A text without a name has no equal but rows that repeat the same document.
    unnamed = F.col("name").isNull()
    rows = stored(rows.withColumns({
        "name": F.coalesce("name", F.lit(-1)),
        "own_id": F.when(unnamed, F.coalesce("doc_id", F.lit(-1))).otherwise(F.lit(0)),
        "own_text": F.when(unnamed, F.col("text_sha256")).otherwise(F.lit("")),
    }), "named-texts")
    keys = ["n_blocks", "name", "own_id", "own_text"]
    groups = stored(
        rows.groupBy(*keys)
        .agg(F.count("*").alias("size"), F.min(F.struct(-F.col("n_chars"), F.col("doc_id"))).alias("best"))
        .where("size > 1").select(*keys, "size", F.col("best.doc_id").alias("best_id"), F.lit(True).alias("shared")),
        "copy-groups",
    )
    keep_id = F.when(F.col("shared"), F.col("best_id")).otherwise(F.col("doc_id"))
    return rows.join(groups, keys, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", F.lit(1).cast("long")).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that :func:`copy_groups` drops.

    Rows are told apart by id and text, so a text stays if another one with the same id is a copy.
    """
    bare = F.sha2(F.regexp_replace(text_of(), WHITE, ""), 256)
    dropped = stored(copy_groups(docs).where("not kept").select(
        F.col("doc_id").alias("gone_id"), F.col("text_sha256").alias("gone_text")).distinct(), "dropped")
    return docs.join(dropped, docs["doc_id"].eqNullSafe(dropped["gone_id"]) & (bare == dropped["gone_text"]), "left_anti")
