"""The tree of beginnings that conversations share.

Training on many conversations repeats the work on what they have in common.  The tree shows it: a
node is a distinct sequence of first turns, and its members are the conversations that start with it.

Most beginnings belong to one conversation only.  A count-min sketch of all beginnings finds them: it
never counts too low, so where it says one, the rest of the conversation is a tail of its own and is
finished where it stands.  Only beginnings that may be shared are shuffled and grouped exactly.

A conversation of any length is spread over many tasks.  Its turns are sorted into parts, running
totals are made within each part, and what earlier parts add up to is joined to the later ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.mixing import word_count
from shelfwise.llm.storage import saved

#: Cells in each of the sketch's two rows: eight for each beginning, up to this many.
MOST_CELLS = 1 << 26
BLOCK = 1 << 16
SALTS = 32


def _running(rows: DataFrame, order: list[str], totals: dict[str, str], backwards: bool = False) -> DataFrame:
    """Replace columns by their running total (``sum`` or ``bit_xor``) along each conversation.

    ``order`` sorts the rows of a ``conv_id`` within a ``part``, and the parts follow each other.
    """
    total = {name: getattr(F, kind) for name, kind in totals.items()}
    turned = F.desc if backwards else F.asc
    inside = Window.partitionBy("conv_id", "part").orderBy(*map(turned, order)).rowsBetween(Window.unboundedPreceding, 0)
    parts = Window.partitionBy("conv_id").orderBy(turned("part"))
    before = parts.rowsBetween(Window.unboundedPreceding, -1)
    # At most one conversation runs on from one part into the next, so this has fewer rows than there are parts.
    carried = (rows.groupBy("conv_id", "part").agg(*[f(name).alias(name) for name, f in total.items()])
               .select("conv_id", "part", F.row_number().over(parts).alias("nth"), *[f(name).over(before).alias(f"{name}_before") for name, f in total.items()])
               .where("nth > 1").drop("nth"))

    def whole(name: str) -> Column:
        here, earlier = F.col(name), F.coalesce(f"{name}_before", F.lit(0))
        return (here + earlier if totals[name] == "sum" else here.bitwiseXOR(earlier)).cast("long")

    run = rows.withColumns({name: f(name).over(inside) for name, f in total.items()})
    return run.join(F.broadcast(carried), ["conv_id", "part"], "left").withColumns({name: whole(name) for name in totals}).select(*rows.columns)


def _beginnings(turns: DataFrame) -> DataFrame:
    """``conv_id, part, depth, x, y, up_x, up_y, words, is_last``: every conversation's beginnings.

    ``x`` and ``y`` identify the first ``depth`` turns, ``up_x`` and ``up_y`` those before the last of them.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["turn", "x", "y", "nth"]
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
        word_count().alias("words"), F.monotonically_increasing_id().alias("nth"))
    sorted_rows = saved(rows.repartitionByRange("conv_id", *order).withColumn("part", F.spark_partition_id()), "turns")
    one = F.lit(1).cast("long")
    numbered = _running(sorted_rows.withColumn("depth", one), order, {"depth": "sum"})
    # A turn's hash depends on its place.  The beginning's is the exclusive or of its turns'.
    own = numbered.select("conv_id", "part", "depth", "words", *[F.xxhash64("depth", c).alias(c) for c in ("x", "y")])
    own = saved(own.withColumns({"up_x": F.col("x"), "up_y": F.col("y"), "is_last": one}), "hashed-turns")
    ended = _running(_running(own, ["depth"], {"x": "bit_xor", "y": "bit_xor"}), ["depth"], {"is_last": "sum"}, backwards=True)
    return saved(ended.withColumns({"up_x": F.col("x").bitwiseXOR(F.col("up_x")), "up_y": F.col("y").bitwiseXOR(F.col("up_y")),
                                    "is_last": F.col("is_last") == 1}), "beginnings")


def _repeated_cells(beginnings: DataFrame, cells: int) -> np.ndarray:
    """The sketch, reduced to one bit per cell: whether at least two beginnings fell into it.

    Every task counts its own beginnings, up to two per cell, and blocks of cells are added up.
    """
    size = min(BLOCK, cells)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(2 * cells, "u1")
        for frame in frames:
            for row, column in enumerate(("x", "y")):
                cell, times = np.unique(frame[column].to_numpy() & (cells - 1), return_counts=True)
                seen[row * cells + cell] = np.minimum(seen[row * cells + cell] + times, 2)
        blocks = seen.reshape(-1, size)
        for n in np.flatnonzero(blocks.any(axis=1)).tolist():
            yield pd.DataFrame({"block": [n], "seen": [blocks[n].tobytes()]})

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, total = None, None
        for frame in frames:
            for n, seen in zip(frame["block"], frame["seen"], strict=True):
                if n != block:
                    if block is not None:
                        yield pd.DataFrame({"block": [block], "seen": [np.packbits(total > 1).tobytes()]})
                    block, total = n, np.zeros(size, "u1")
                total = np.minimum(total + np.frombuffer(seen, "u1"), 2)
        if block is not None:
            yield pd.DataFrame({"block": [block], "seen": [np.packbits(total > 1).tobytes()]})

    schema = "block int, seen binary"
    repeated = np.zeros((2 * cells // size, size // 8), "u1")
    counted = beginnings.select("x", "y").mapInPandas(count, schema).repartition("block").sortWithinPartitions("block")
    for row in counted.mapInPandas(add, schema).toLocalIterator():
        repeated[row["block"]] = np.frombuffer(row["seen"], "u1")
    return repeated.reshape(2, -1)


def _alone(beginnings: DataFrame, most_cells: int) -> Column:
    """1 where the sketch proves that a beginning has one conversation, else 0."""
    cells = max(8, min(most_cells, 1 << (8 * beginnings.count()).bit_length()))
    sketch = beginnings.sparkSession.sparkContext.broadcast(_repeated_cells(beginnings, cells))

    @F.pandas_udf("long")
    def alone(x: pd.Series, y: pd.Series) -> pd.Series:
        twice = np.ones(len(x), bool)
        for bits, digest in zip(sketch.value, (x, y), strict=True):
            cell = digest.to_numpy() & (cells - 1)
            twice &= (bits[cell >> 3] >> (7 - (cell & 7)).astype("u1") & 1).astype(bool)
        return pd.Series((~twice).astype("i8"))

    return alone("x", "y")


def _ids_digest(ended: DataFrame) -> DataFrame:
    """``x, y, ends_sha256``: the digest of each node's ``conv_id``s, ascending and joined by commas.

    Ids are joined in ranges first.  The digest then reads one range after another.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    ranges = ended.groupBy("x", "y", F.shiftright("conv_id", 12).alias("range")).agg(ids)

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for frame in frames:
            done = []
            for x, y, ids in zip(frame["x"], frame["y"], frame["ids"], strict=True):
                if (x, y) == node:
                    sha.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, sha.hexdigest()))
                node, sha = (x, y), sha256(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"]).astype({"x": "i8", "y": "i8"})
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=["x", "y", "ends_sha256"])

    return ranges.repartition("x", "y").sortWithinPartitions("x", "y", "range").mapInPandas(
        digest, "x long, y long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = MOST_CELLS) -> DataFrame:
    """One row for every node of the tree of beginnings; the root stands for no turns at all.

    ``turns`` holds ``conv_id, turn, role, text``.  ``conversations`` lists the ``conv_id`` of all
    conversations, if some have no turns.  Columns: ``conv_id``, the smallest member; ``depth``;
    ``parent_conv_id``; ``n_convs``, the members; ``n_children``; ``n_leaves``, the childless nodes below
    or here; ``saved_tokens``, the words below or here that need not be read again; ``ends_sha256``, a
    digest of the members that have no further turn.

    Turns are sorted by ``turn``, null first, and those with the same ``turn`` by a hash of their
    content.  A null role or text is empty.  Repeated rows are turns each.  Rows without ``conv_id`` and
    other columns are left out.  No conversations give no rows.
    """
    spark = turns.sparkSession
    found = _beginnings(turns)
    marked = found.withColumn("alone", _alone(found, most_cells)).withColumn("so_far", F.col("alone"))
    marked = saved(_running(marked, ["depth"], {"so_far": "sum"}), "screened")
    grouped = (F.col("so_far") == 0) | (F.col("so_far") == 1) & (F.col("alone") == 1)
    no_ids, own_id = F.sha2(F.lit(""), 256), F.sha2(F.col("conv_id").cast("string"), 256)
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = marked.where(~grouped).select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("is_last"), 0).otherwise(1).alias("n_children"),
        one.alias("n_leaves"), zero.alias("saved_tokens"), F.when(F.col("is_last"), own_id).otherwise(no_ids).alias("ends_sha256"))

    # A tail's first beginning is grouped with the shared ones, so that each has its whole surroundings.
    shared = marked.where(grouped)
    tail_follows = F.max((F.col("alone") == 1) & ~F.col("is_last")).cast("long").alias("tail_follows")
    nodes = saved(shared.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y"),
        F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"), tail_follows), "nodes")
    salt = F.pmod("x", F.lit(SALTS)).alias("salt")  # a node may have very many children
    children = saved(nodes.where("depth > 1").groupBy("up_x", "up_y", salt).agg(F.count(F.lit(1)).alias("children")), "children")
    number = children.groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(F.sum("children").alias("children"))
    parents = nodes.select(F.col("x").alias("up_x"), F.col("y").alias("up_y"), F.col("conv_id").alias("parent_conv_id")).join(
        children.drop("children"), ["up_x", "up_y"])
    nodes = saved(nodes.join(number, ["x", "y"], "left").withColumns({
        "leaf": F.col("children").isNull().cast("long"), "saved": (F.col("n_convs") - 1) * F.col("words"),
        "n_children": F.coalesce("children", F.lit(0)) + F.col("tail_follows")}), "counted-nodes")

    # What a node adds to the nodes above it runs up along its smallest member.
    given = nodes.select("conv_id", "depth", "leaf", "saved")
    along = shared.select("conv_id", "part", "depth", "x", "y").join(given, ["conv_id", "depth"], "left").fillna(0, ["leaf", "saved"])
    below = _running(along, ["depth"], {"leaf": "sum", "saved": "sum"}, backwards=True).groupBy("x", "y").agg(
        F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))

    with_turns = found.where("depth = 1").select("conv_id")
    ids = with_turns if conversations is None else conversations.select("conv_id").where("conv_id is not null").distinct()
    turnless = ids.join(with_turns, "conv_id", "left_anti").select(zero.alias("x"), zero.alias("y"), "conv_id")
    first, members = ids.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    top = nodes.agg(F.count_if(F.col("depth") == 1), F.coalesce(F.sum("leaf"), F.lit(1)), F.coalesce(F.sum("saved"), F.lit(0))).first()
    columns = "x long, y long, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    root = spark.createDataFrame([(0, 0, first, 0, None, members, *top)] if members else [], columns)

    parent = F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.col("parent_conv_id")).cast("long").alias("parent_conv_id")
    rows = (nodes.withColumn("salt", salt).join(parents, ["up_x", "up_y", "salt"], "left").join(below, ["x", "y"])
            .select("x", "y", "conv_id", "depth", parent, "n_convs", "n_children", "n_leaves", "saved_tokens"))
    ends = _ids_digest(shared.where("is_last").select("x", "y", "conv_id").union(turnless))
    rows = rows.union(root).join(ends, ["x", "y"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", no_ids))
    return rows.select(*tails.columns).union(tails)
