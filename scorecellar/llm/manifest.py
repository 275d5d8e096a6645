"""Merkle manifest: a root digest for a dataset and a witness (inclusion proof) for each row.

Each group of rows, such as a language, has a binary tree whose root is its ``subroot``, and a tree
over the subroots gives the ``root``. A node is the SHA-256 of its children's concatenated hex
digests; the last node of a level may have a single child.

Witnesses are built incrementally. Leaves are pushed onto a stack of open subtrees, each of which
tracks the partial witnesses of its leaves. Whenever two siblings merge, the witnesses on both sides
grow by one step. Tasks do this for aligned blocks of leaves, and the block roots are then combined
recursively in the same way, so skewed group sizes are not a problem.
"""

import hashlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorecellar.llm.arrays import to_list_array
from scorecellar.llm.rows import pack_rows, unpack_rows
from scorecellar.operators.lookup import Lookup
from scorecellar.operators.ordering import with_row_number
from scorecellar.runtime import pin, pin_with_metrics, ship_package

BLOCK_HEIGHT = 12

_WITNESS_SCHEMA = "witness array<struct<sibling: binary, on_left: boolean>>, top string"


def record_digest(fields: Sequence[Column | str]) -> Column:
    """Return a row's leaf hash: SHA-256 over its fields, each ``<bytes>:<text>`` or ``-`` if null.

    The length prefixes ensure that different rows never have the same encoding.
    """

    def encode_field(field: Column | str) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(encode_field, fields)), 256)


def build_manifest(docs: DataFrame, fields: Sequence[str], by: str) -> DataFrame:
    """Build one entry per row: ``doc_id``, ``by``, ``leaf`` and the :func:`with_witnesses` columns.

    Texts are read once, and only their digests are shuffled.
    """
    return with_witnesses(
        docs.select("doc_id", by, record_digest(fields).alias("leaf")), by
    )


def with_witnesses(
    leaves: DataFrame, by: str, block_height: int = BLOCK_HEIGHT
) -> DataFrame:
    """Add each leaf's zero-based ``position`` in its group, ``witness``, ``subroot`` and ``root``.

    Groups are sorted by the ``by`` column in ascending byte order, and their leaves by ``doc_id``
    and then digest. Nulls sort first in both. Duplicate rows each get a leaf. A single leaf is its
    own subroot, and a single subroot is the root. ``block_height`` controls how the work is
    partitioned and does not affect the result.

    A witness has one step per level up to the root: the ``sibling`` digest as bytes (empty if the
    node has no sibling) and whether that sibling is ``on_left``.
    """
    if block_height < 1:
        raise ValueError("a block needs at least two leaves")
    ship_package(leaves.sparkSession)
    packed = pin(
        pack_rows(leaves, group=F.col(by), doc_id=F.col("doc_id"), node=F.col("leaf"))
    )
    numbered = with_row_number(packed, "serial", ["group", "doc_id", "node"])
    # A tree's ID is the row number of its first leaf.
    tree_aggs = F.min("serial").alias("tree"), F.count("*").alias("width")
    trees = Lookup.of(numbered.groupBy("group").agg(*tree_aggs), "group")
    position = (F.col("serial") - F.col("tree")).alias("position")
    leaf_nodes = trees.join(numbered).select("row", "node", "tree", "width", position)
    leaf_witnesses = _with_subtree_witnesses(leaf_nodes, block_height)

    subroots, metrics = pin_with_metrics(
        leaf_witnesses.where(F.col("position") == 0).select(
            F.col("tree").alias("below"), "top"
        ),
        n=F.count("*"),
    )
    subroot_nodes = with_row_number(subroots, "serial", ["below"]).select(
        "below",
        F.col("top").alias("node"),
        F.lit(0).alias("tree"),
        F.lit(metrics["n"]).alias("width"),
        (F.col("serial") - 1).alias("position"),
    )
    subroot_witnesses = _with_subtree_witnesses(subroot_nodes, block_height).select(
        "below", "witness", "top"
    )
    return unpack_rows(
        Lookup.of(subroot_witnesses.toDF("tree", "onward", "root"), "tree").join(
            leaf_witnesses, keys=leaf_nodes
        ),
        position=F.col("position"),
        witness=F.concat("witness", "onward"),
        subroot=F.col("top"),
        root=F.col("root"),
    )


def compute_root_from_witness(leaf: Column | str, witness: Column | str) -> Column:
    """Recompute the Merkle root from a leaf and its witness. Returns null for a null witness."""

    def hash_with_sibling(node: Column, step: Column) -> Column:
        sibling = F.lower(F.hex(step.sibling))
        children = F.when(step.on_left, F.concat(sibling, node)).otherwise(
            F.concat(node, sibling)
        )
        return F.sha2(children, 256)

    return F.aggregate(witness, leaf, hash_with_sibling)


def verify_rows(
    docs: DataFrame, fields: Sequence[str], manifest: DataFrame, trusted_root: str
) -> DataFrame:
    """Return each row's ``doc_id`` and ``verified``: whether it is in the dataset, unmodified.

    Only the root is trusted, so forging a manifest entry along with its row still fails
    verification. Any subset of the dataset can be verified without the rest.
    """
    digests = pin(docs.select("doc_id", record_digest(fields).alias("leaf")))
    matched_entries = Lookup.of(digests.select("leaf").distinct(), "leaf").join(
        manifest, "left_semi"
    )
    verified_leaves = (
        matched_entries.where(
            compute_root_from_witness("leaf", "witness") == trusted_root
        )
        .select("leaf")
        .distinct()
    )
    joined = Lookup.of(verified_leaves.withColumn("proven", F.lit(True)), "leaf").join(
        digests
    )
    return joined.select("doc_id", F.isnotnull("proven").alias("verified"))


class _Subtree(NamedTuple):
    """An open subtree: its height, its root digest's index, and its leaf range ``[first, stop)``."""

    height: int
    node: int
    first: int
    stop: int


class MerkleTreeBuilder:
    """Builds the tree over up to ``2 ** max_height`` leaves, and all witnesses, in one pass."""

    def __init__(self, max_height: int):
        # Index 0 is the empty digest, used as a placeholder for a missing sibling.
        self._digests = [""]
        self._open: list[_Subtree] = []
        self._siblings = np.zeros((max_height, 2**max_height), np.int32)

    def append(self, leaf: str) -> None:
        position = self._open[-1].stop if self._open else 0
        self._open.append(self._subtree(leaf, 0, position, position + 1))
        while self._last_has_sibling():
            self._raise_last()

    def close(self, min_height: int = 0) -> tuple[str, pa.Array]:
        """Finalize the tree, padded to at least ``min_height``, and return its root and witnesses."""
        while len(self._open) > 1 or self._open[0].height < min_height:
            self._raise_last()
        (root,) = self._open
        digests = pa.array(list(map(bytes.fromhex, self._digests)))
        siblings = digests.take(self._siblings[: root.height, : root.stop].T.ravel())
        on_left = np.arange(root.stop)[:, None] >> np.arange(root.height) & 1 == 1
        steps = pa.StructArray.from_arrays(
            [siblings, on_left.ravel()], ["sibling", "on_left"]
        )
        return self._digests[root.node], to_list_array(
            steps, np.full(root.stop, root.height)
        )

    def _last_has_sibling(self) -> bool:
        return len(self._open) > 1 and self._open[-2].height == self._open[-1].height

    def _raise_last(self) -> None:
        """Replace the last open subtree, and its sibling if it has one, with their parent."""
        if self._last_has_sibling():
            right, left = self._open.pop(), self._open.pop()
        else:
            left = self._open.pop()
            right = _Subtree(left.height, 0, left.stop, left.stop)
        self._siblings[left.height, left.first : left.stop] = right.node
        self._siblings[left.height, right.first : right.stop] = left.node
        children = self._digests[left.node] + self._digests[right.node]
        parent = hashlib.sha256(children.encode()).hexdigest()
        self._open.append(
            self._subtree(parent, left.height + 1, left.first, right.stop)
        )

    def _subtree(self, digest: str, height: int, first: int, stop: int) -> _Subtree:
        self._digests.append(digest)
        return _Subtree(height, len(self._digests) - 1, first, stop)


def _with_subtree_witnesses(nodes: DataFrame, block_height: int) -> DataFrame:
    """Add each node's ``witness`` and the root digest of its tree (``top``).

    ``nodes`` must have ``node`` (the digest), ``tree``, ``position`` and ``width`` (leaf count).
    """
    block_size = 2**block_height
    blocks = nodes.withColumn("block", F.shiftright("position", block_height))
    schema = StructType([*blocks.schema, *StructType.fromDDL(_WITNESS_SCHEMA)])

    def build_block_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        builder = MerkleTreeBuilder(block_height)
        for node in block["node"].to_pylist():
            builder.append(node)
        # In a multi-block tree, the last block must be padded to the same height as the others.
        root, witnesses = builder.close(
            block_height if block["width"][0].as_py() > block_size else 0
        )
        roots = pa.repeat(root, block.num_rows)
        return block.append_column("witness", witnesses).append_column("top", roots)

    block_witnesses = blocks.groupBy("tree", "block").applyInArrow(
        build_block_tree, schema
    )
    block_witnesses, metrics = pin_with_metrics(block_witnesses, widest=F.max("width"))
    if (metrics["widest"] or 0) <= block_size:
        return block_witnesses.drop("block")

    block_roots = block_witnesses.where(
        (F.col("position") % block_size == 0) & (F.col("width") > block_size)
    ).select(
        "tree",
        F.col("block").alias("position"),
        F.shiftright(F.col("width") + block_size - 1, block_height).alias("width"),
        F.col("top").alias("node"),
    )
    upper_witnesses = _with_subtree_witnesses(block_roots, block_height).select(
        "tree", "position", "witness", "top"
    )
    # Each block has at most block_size rows, so this join has no hot key.
    joined = block_witnesses.join(
        upper_witnesses.toDF("tree", "block", "onward", "peak"),
        ["tree", "block"],
        "left",
    )
    updated_columns = {
        "witness": F.coalesce(F.concat("witness", "onward"), "witness"),
        "top": F.coalesce("peak", "top"),
    }
    return joined.withColumns(updated_columns).drop("block", "onward", "peak")
