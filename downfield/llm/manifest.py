"""A Merkle manifest of a table: one digest for all of it, and a proof for every row.

Every row's digest is a leaf. Runs of neighbouring nodes are hashed into parents, level
by level, until one root is left. Whoever knows the root can check any row with the
digests of the siblings along its way up.

Trees are climbed in stretches of LEVELS levels, so that a stretch starts from a chunk of
neighbouring nodes that one window holds, however many rows a tree has. All nodes of a
level stand at a fixed distance within the window: lag and lead at that distance give the
siblings, and the first row of each run hashes the parent. On the way down, the same
distances hand the siblings on to the rows below. Only one row of a chunk climbs further.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from downfield.session import stored

LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values in turn: '-' for null, else the length in bytes, ':' and the value."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``_at``, the position of each row in the whole table by the given columns, nulls first.

    Rows are sorted in ranges, so no task holds more than its share; equal rows are told apart
    by where they are stored, and may spread over several ranges. rows must be a stored table.
    """
    keys = [F.col(c).asc_nulls_first() for c in order] + [F.col("_tie")]
    sort = rows.withColumn("_tie", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    placed = stored(sort.drop("_tie").withColumn("_place", F.monotonically_increasing_id()), "sorted")
    part = F.shiftright("_place", 33)
    before = placed.groupBy(part.alias("_part")).count().select(  # a row for each range
        "_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_before"))
    return placed.withColumn("_part", part).join(F.broadcast(before), "_part").withColumn(
        "_at", F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)).drop("_part", "_place", "_before")


def climb(nodes: DataFrame, width: int = 2, levels: int = LEVELS) -> DataFrame:
    """Add ``path`` and ``root`` to nodes: tree, at (from 0 in its tree), size (nodes of its tree) and node (its digest).

    path lists, from the bottom up, the digests of the siblings before and after the node's way
    to the root, joined. A tree of one node is its own root. Other columns of nodes pass through.
    """
    span = width**levels
    chunk = F.expr(f"at div {span}")
    window = Window.partitionBy("tree", "_chunk").orderBy("at")
    work = nodes.withColumn("_chunk", chunk).withColumn("_h", F.col("node"))
    slot = lambda level: F.expr(f"at div {width**level} % {width}")
    for level in range(levels):
        step = width**level
        first, some = F.expr(f"at % {step} = 0"), F.col("size") > step  # at such rows stand the nodes of this level
        near = {k: F.coalesce((F.lag if k < 0 else F.lead)("_h", abs(k) * step).over(window), F.lit("")) for k in range(1 - width, width) if k}
        inside = lambda k: F.when(first & some & (slot(level) + k).between(0, width - 1), near[k]).otherwise("")
        work = work.withColumns({f"_before{level}": F.concat(F.lit(""), *map(inside, range(1 - width, 0))),
                                 f"_after{level}": F.concat(F.lit(""), *map(inside, range(1, width)))})
        work = work.withColumn("_h", F.when(first & some & (slot(level) == 0), F.sha2(F.concat("_h", f"_after{level}"), 256)).otherwise(F.col("_h")))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    work = work.withColumn("path", nothing)
    for level in reversed(range(levels)):
        step = width**level
        above = reduce(lambda rest, k: rest.when(slot(level) == k, F.lag("path", k * step).over(window)), range(1, width), F.when(slot(level) == 0, F.col("path")))
        own = F.array(F.struct(F.col(f"_before{level}").alias("before"), F.col(f"_after{level}").alias("after")))
        work = work.withColumn("path", above).withColumn(
            "path", F.when(F.expr(f"at % {step} = 0") & (F.col("size") > step), F.concat(own, "path")).otherwise(F.col("path")))
    work = stored(work.select(*nodes.columns, "_chunk", "path", "_h"), "climbed")
    tops = work.where(F.col("at") == F.col("_chunk") * span).select(
        "tree", F.col("_chunk").alias("at"), F.ceil(F.col("size") / span).cast("long").alias("size"), F.col("_h").alias("node"))
    if not tops.where("size > 1").isEmpty():
        tops = climb(tops, width, levels)
    else:
        tops = tops.withColumns({"path": nothing, "root": F.col("node")})
    tops = tops.select("tree", F.col("at").alias("_chunk"), F.col("path").alias("_path"), "root")
    return work.join(tops, ["tree", "_chunk"]).select(*nodes.columns, F.concat("path", "_path").alias("path"), "root")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to, given the siblings on its way."""
    return F.aggregate(path, leaf, lambda node, near: F.sha2(F.concat(near["before"], node, near["after"]), 256))


def manifest(leaves: DataFrame, tree: str, order: str, width: int = 2) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` (from leaf to root) to leaves, which have a ``leaf`` digest.

    Rows with one value of the column tree, null included, form a tree, ordered by the column order, equal
    ones by their digests. The trees' roots, ordered by that value, form the tree above. Columns of leaves
    with these names are replaced. An empty table has no root and gives no rows.
    """
    columns = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = stored(leaves.select(F.struct(*columns).alias("row"), F.col(tree).alias("_name"), F.col(order).alias("_order"),
                                F.col("leaf").alias("node")), "leaves")
    rows = stored(numbered(rows, ["_name", "_order", "node"]), "numbered-leaves")
    trees = rows.groupBy("_name").agg(F.min("_at").alias("tree"), F.count("*").alias("size"))  # the first position names a tree
    same = F.col("_name").eqNullSafe(F.col("_of"))
    nodes = rows.join(trees.withColumnRenamed("_name", "_of"), same).select(
        "row", "tree", (F.col("_at") - F.col("tree")).alias("at"), "size", "node")
    low = climb(nodes, width).select("row", "tree", F.col("path").alias("low"), F.col("root").alias("subroot"))
    low = stored(low, "subtrees")
    tops = stored(low.groupBy("tree").agg(F.first("subroot").alias("node")), "subroots")
    tops = numbered(tops, ["tree"]).select(F.col("tree").alias("_tree"), F.lit(0).alias("tree"), F.col("_at").alias("at"),
                                           F.lit(tops.count()).cast("long").alias("size"), "node")
    high = climb(tops, width).select(F.col("_tree").alias("tree"), "path", "root")
    return low.join(high, "tree").select("row.*", "subroot", "root", F.concat("low", "path").alias("path"))


def prove_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of ``documents`` with a tree for each language, and a trial of its proofs.

    In about every seventh row, n_chars is raised by one after the manifest is made: its proof must fail.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in FIELDS]
    leaves = docs.select("doc_id", "lang", row_digest(*map(F.col, FIELDS)).alias("leaf"), F.when(chosen, row_digest(*changed)).alias("found"))
    proved = manifest(leaves, "lang", "doc_id").withColumn("folded_root", fold(F.coalesce("found", "leaf"), F.col("path")))
    proof = F.array_join(F.transform("path", lambda near: F.concat(near["before"], near["after"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(proof, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
