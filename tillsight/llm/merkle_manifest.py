"""A manifest that proves which rows a dataset holds.

Every row is a leaf digest. The leaves of a branch, such as a language, are
combined in order into one digest, and the branches' digests into the root. A
row is verified with the root and the digests beside its path alone.

The digests between leaves and root are stored by content: each one leads to
its children. To keep the number of exchanges small, a stored row holds a
subtree of up to ``DIGITS`` levels under its digest. A leaf's proof is found
from the root downwards: the digits of the leaf's rank select a child at each
level, and the other children are collected. Requests that share the upper part
of their path descend it once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.columns import per_salt, salt, salts_seen
from tillsight.operators.ordering import with_sorted_position
from tillsight.session import materialize

# Children of a node, and levels of a stored subtree. A subtree has some
# kilobytes, so that a batch of them fits in memory.
FANOUT = 2
DIGITS = 6
WIDTH = FANOUT**DIGITS
DIGEST_BYTES = 32
# Columns that a leaf digest covers.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

STORED_SCHEMA = (
    "branch string, rank long, size long, depth int, digest binary, "
    "nodes array<struct<digest: binary, children: binary>>"
)
STEPS = "array<struct<before: binary, after: binary>>"
PATH_SCHEMA = f"branch string, rank long, top binary, digest binary, steps {STEPS}"


def digest_of(digests: Column) -> Column:
    """SHA-256 of concatenated binary digests, taken as lower-case hexadecimal text."""
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def leaf_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields: each one's length in bytes, a colon and its
    text, or a hyphen for null."""
    texts = [f.cast("string") for f in fields]
    parts = [
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
        for t in texts
    ]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def branch_of(column: str) -> Column:
    """Text that names a row's branch and sorts as the column does, null first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _combine(nodes: list[bytes], size: int) -> tuple[bytes, int, list[dict]]:
    """The digest above ``nodes``, the levels up to it, and the nodes between,
    for a branch that has ``size`` nodes beside one another."""
    stored, depth = [], 0
    while size > 1 and depth < DIGITS:
        runs = [b"".join(nodes[k : k + FANOUT]) for k in range(0, len(nodes), FANOUT)]
        nodes = [sha256(run.hex().encode()).digest() for run in runs]
        stored += [{"digest": d, "children": run} for d, run in zip(nodes, runs)]
        size, depth = -(-size // FANOUT), depth + 1
    return nodes[0], depth, stored


def _combine_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["branch", "rank", "size", "depth", "digest", "nodes"]
    node = pa.struct([("digest", pa.binary()), ("children", pa.binary())])
    types = [pa.string(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(node)]
    for batch in batches:
        for start in range(0, batch.num_rows, 64):
            rows = []
            for row in batch.slice(start, 64).to_pylist():
                digest, depth, stored = _combine([n["digest"] for n in row["run"]], row["size"])
                size = -(-row["size"] // WIDTH)
                rows.append((row["branch"], row["above"], size, depth, digest, stored))
            columns = [pa.array(values, t) for values, t in zip(zip(*rows), types)]
            yield pa.record_batch(columns, names)


def _write_tree(nodes: DataFrame, path: str) -> int:
    """Store the tree over each branch's ``nodes`` (branch, rank, size, digest)
    in ``path`` and return the number of stored levels, one at least."""
    spark = nodes.sparkSession
    largest, level = nodes.agg(F.max("size")).first()[0] or 0, 0
    while level == 0 or largest > 1:
        runs = nodes.groupBy("branch", F.floor(F.col("rank") / WIDTH).alias("above")).agg(
            F.first("size").alias("size"),
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).alias("run"),
        )
        runs.mapInArrow(_combine_runs, STORED_SCHEMA).write.parquet(f"{path}/level={level}")
        nodes = _stored(spark, path, level).select("branch", "rank", "size", "digest")
        largest, level = -(-largest // WIDTH), level + 1
    return level


def _stored(spark: SparkSession, path: str, level: int) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{path}/level={level}")


def _descend_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The path of every requested node below each row's digest."""
    step = pa.struct([("before", pa.binary()), ("after", pa.binary())])
    names = ["branch", "rank", "top", "digest", "steps"]
    types = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.list_(step)]
    for batch in batches:
        for start in range(0, batch.num_rows, 16):
            rows = []
            for row in batch.slice(start, 16).to_pylist():
                children = {n["digest"]: n["children"] for n in row["nodes"] or ()}
                for rank in row["ranks"]:
                    node, steps = row["digest"], list(row["steps"])
                    for level in reversed(range(row["depth"] or 0)):
                        at = rank // FANOUT**level % FANOUT * DIGEST_BYTES
                        run = children[node]
                        node = run[at : at + DIGEST_BYTES]
                        steps.append({"before": run[:at], "after": run[at + DIGEST_BYTES :]})
                    rows.append((row["branch"], rank, row["top"], node, steps))
            columns = [pa.array(values, t) for values, t in zip(zip(*rows), types)]
            yield pa.record_batch(columns, names)


def _descend(path: str, levels: int, tops: DataFrame, requests: DataFrame) -> DataFrame:
    """For each request (branch, rank): the steps to that leaf, and ``top``, the
    highest digest of its branch.

    ``tops`` has the branches' highest digests, and the steps that lead there.
    """
    top = F.col("digest").alias("top")
    found = tops.select("branch", F.lit(0).cast("long").alias("above"), top, "digest", "steps")
    for level in reversed(range(levels)):
        rank = F.floor(F.col("rank") / WIDTH**level)
        wanted = requests.groupBy("branch", F.floor(rank / WIDTH).alias("above")).agg(
            F.collect_set(rank).alias("ranks")
        )
        # Equal subtrees have equal digests and are stored under each of their places.
        subtrees = (
            _stored(tops.sparkSession, path, level)
            .where("depth > 0")
            .groupBy("digest")
            .agg(F.first("depth").alias("depth"), F.first("nodes").alias("nodes"))
        )
        below = wanted.join(found, ["branch", "above"]).join(subtrees, "digest", "left")
        found = below.mapInArrow(_descend_runs, PATH_SCHEMA)
        if level:
            found = found.withColumnRenamed("rank", "above")
    return found.drop("digest")


def write_manifest(leaves: DataFrame, path: str) -> DataFrame:
    """Write the manifest of ``leaves`` to ``path`` and return every leaf's proof.

    ``leaves`` has the columns ``branch``, ``doc_id`` and ``leaf``; further ones
    are kept. A branch's leaves are in ascending order of doc_id, null first;
    rows that repeat a doc_id follow by digest. A node without siblings is hashed
    on its own until its branch has one digest; a lone leaf is its branch's digest.
    An empty table has no root and gives an empty result.

    Added columns: ``subroot`` (the branch's digest), ``root``, and ``steps``: the
    digests before and after the path at every level, from the leaf to the root.
    """
    # Sorting samples its input first; the digests are not computed again for that.
    leaves = materialize(leaves, "leaves")
    placed, _ = with_sorted_position(leaves, ["branch", "doc_id", "leaf"])
    placed = placed.withColumn("salt", salt(F.col("position")))
    sizes = placed.groupBy("branch").agg(
        F.min("position").alias("first"), F.count("*").alias("size"), salts_seen().alias("seen")
    )
    ranked = placed.join(per_salt(sizes), ["branch", "salt"]).withColumn(
        "rank", F.col("position") - F.col("first")
    )
    ranked.drop("salt", "position", "first").write.parquet(f"{path}/leaves")
    ranked = leaves.sparkSession.read.parquet(f"{path}/leaves")

    levels = _write_tree(
        ranked.select("branch", "rank", "size", F.col("leaf").alias("digest")), f"{path}/branches"
    )
    subroots = _stored(leaves.sparkSession, f"{path}/branches", levels - 1)
    ordered, n_branches = with_sorted_position(
        subroots.select(F.col("branch").alias("name"), "digest"), ["name"], "rank"
    )
    ordered = ordered.withColumns({"branch": F.lit(""), "size": F.lit(n_branches).cast("long")})
    top_levels = _write_tree(ordered, f"{path}/top")
    root = _stored(leaves.sparkSession, f"{path}/top", top_levels - 1).select(
        "branch", "digest", F.array().cast(STEPS).alias("steps")
    )
    above = _descend(f"{path}/top", top_levels, root, ordered).drop("branch", "top")
    tops = above.join(
        ordered.select("rank", F.col("name").alias("branch"), "digest"), "rank"
    ).drop("rank")
    proofs = _descend(f"{path}/branches", levels, tops, ranked).select(
        "branch", "rank", F.col("top").alias("subroot"), F.reverse("steps").alias("steps")
    )
    proven = ranked.drop("size").join(proofs, ["branch", "rank"]).drop("rank")
    return proven.withColumn("root", root.select("digest").scalar())


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf digest and the steps of its proof."""
    return F.aggregate(
        steps, leaf, lambda node, step: digest_of(F.concat(step.before, node, step.after))
    )
