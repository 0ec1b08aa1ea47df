"""A hash tree over a table, so that any row can be checked without the others.

Every row is a leaf.  A group's leaves, in order, are hashed in runs of sixteen until
one node is left, the group's root; the groups' roots are hashed likewise.  Whoever
holds the last root can check a row with the siblings on its way up.

A level of a block of 256 neighbouring nodes is kept as one string of hexadecimal
digests, 64 characters each.  Parents are hashes of its substrings, and a node's
siblings are what stands beside it in such a substring.  A block is reduced to one
node, and these are the next pass's nodes, until every group is reduced to its root.
On the way back each block hands the siblings above it to its own nodes.  A group may
have any number of rows: no task holds more than a block of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.tables import materialize, read_table

DIGEST = 64
#: Nodes hashed into one parent.
RUN = 16
#: Nodes of a block: two levels of runs.
BLOCK = RUN * RUN

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 over all values, each as its UTF-8 length, a colon and the value, or `-` if null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def _placed(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Number each group's rows from 0 in the column place; `size` is how many there are.

    A global sort deals neighbouring rows to one task, which numbers them; each
    task's share of a group then starts where the shares before it end.
    """
    numbered = materialize(rows.sort(group, *order).withColumn("at", F.monotonically_increasing_id()), "ordered-rows")
    task = F.shiftright("at", 33).alias("task")
    earlier = Window.partitionBy(group).orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    shares = numbered.groupBy(group, task).agg(F.min("at").alias("begin"), F.count("*").alias("n")).select(
        group, "task", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("begin")).alias("shift"),
        F.sum("n").over(Window.partitionBy(group)).alias("size"))
    return numbered.withColumn("task", task).join(shares, [group, "task"]).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _run(level: Column, run: Column) -> Column:
    return F.substring(level, run * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda run: F.sha2(_run(level, run), 256)), "")


def _siblings(level: Column, place: Column) -> Column:
    """What stands left and right of a node in its run."""
    run = _run(level, F.floor(place / RUN).cast("int"))
    at = (place % RUN) * DIGEST
    return F.struct(F.substring(run, F.lit(1), at).alias("left"),
                    F.substring(run, at + DIGEST + 1, F.lit(RUN * DIGEST)).alias("right"))


def _blocks(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Blocks of nodes (tree, place, size, node) with both levels and the node they are reduced to."""
    member = F.struct("place", "node", *kept)
    whole = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"), "size").agg(
        F.sort_array(F.collect_list(member)).alias("members")).withColumn(
        "low", F.array_join(F.col("members.node"), ""))
    # A group that is down to one node is not hashed again.
    return (whole.withColumn("high", F.when(F.col("size") > 1, _parents(F.col("low"))))
            .withColumn("top", F.when(F.col("size") > RUN, _parents(F.col("high"))).otherwise(
                F.coalesce("high", "low"))))


def _with_paths(nodes: DataFrame, kept: list[str]) -> DataFrame:
    """Each node with its tree's root and its siblings on every level up to there."""
    blocks = materialize(_blocks(nodes, kept), "hashed-blocks")
    if blocks.filter("block > 0").isEmpty():
        above = blocks.withColumns({"root": F.col("top"), "above": F.array().cast(_PATH)})
    else:
        tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
                             F.col("top").alias("node"))
        higher = _with_paths(tops, []).select("tree", F.col("place").alias("block"), "root", F.col("path").alias("above"))
        above = blocks.join(higher, ["tree", "block"])
    inside = (F.col("member.place") % BLOCK).cast("int")
    none = F.array().cast(_PATH)
    low = F.when(F.col("size") > 1, F.array(_siblings(F.col("low"), inside))).otherwise(none)
    high = F.when(F.col("size") > RUN, F.array(_siblings(F.col("high"), F.floor(inside / RUN).cast("int")))).otherwise(none)
    return above.select("*", F.explode("members").alias("member")).select(
        "tree", "member.*", "root", F.concat(low, high, "above").alias("path"))


def merkle_manifest(rows: DataFrame, group: str, order: str, leaf: Column, claimed: Column | None = None) -> DataFrame:
    """Prove every row of a table: one row per input row.

    Columns: `order`, leaf, subroot (its group's root), root (over the groups, sorted,
    null first), proof_sha256 (digest of all siblings from the leaf up), folded_root and
    verified.  `claimed` is the digest of a copy whose rows are to be checked; where it
    is null, and by default, the leaf itself is folded.  Rows that are equal in `order`
    are placed by their digest.  A null group is one of its own.  An empty table gives
    no rows.
    """
    # A letter before each name keeps null apart from the empty name, and first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("key"), leaf.alias("node"),
                         (F.lit(None).cast("string") if claimed is None else claimed).alias("claimed"))
    paths = materialize(
        _with_paths(_placed(leaves, "tree", ["key", "node"]), ["key", "claimed"]), "proofs-in-groups")
    roots = paths.select("tree", F.col("root").alias("node")).distinct().select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), "node")
    upper = _with_paths(_placed(roots, "tree", ["name"]), ["name"]).select(
        F.col("name").alias("tree"), F.col("root").alias("last"), F.col("path").alias("above"))
    path = F.concat("path", "above")
    fold = lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256)
    folded = F.aggregate(path, F.coalesce("claimed", "node"), fold)
    return paths.join(upper, "tree").select(
        F.col("key").alias(order), F.col("node").alias("leaf"), F.col("root").alias("subroot"),
        F.col("last").alias("root"),
        F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as a hash tree by source, checked against a copy that has lost some capitals.

    The copy's text is in lower case (A-Z) where the checksum of doc_id divides by five.
    """
    docs = read_table(spark, data_dir, "documents")
    columns = lambda text: [docs["doc_id"], docs["source"], docs["lang"], docs["n_chars"], text]
    altered = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 5 == 0
    return merkle_manifest(
        docs, "source", "doc_id", row_digest(*columns(docs["text"])),
        F.when(altered, row_digest(*columns(F.translate("text", _CAPITALS, _CAPITALS.lower())))))
