"""Build a Merkle manifest for a corpus: a global root, a subroot per source, and an inclusion proof per document.

Each source's leaves are split into *superblocks*: complete subtrees small enough for one task. The small upper trees
(over each source's superblocks, and over the sources) are reduced level by level with joins. Each superblock is then
cogrouped with only the outer nodes on its path to the root, so a single task can reduce its leaves, concatenate the
local and outer proof segments, and recompute the root from each proof. Texts are hashed map-side and never shuffled.

Digests are lowercase hex SHA-256. A parent's digest is the hash of its children's concatenated hex digests.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    posexplode,
    sha2,
    sort_array,
    struct,
    zip_with,
)

from riskloom.llm.batches import get_partition_count
from riskloom.operators.ordering import running_totals
from riskloom.runtime import materialize

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

# Each proof is a few kilobytes, so limit a task to about this many leaves (or outer proofs of superblocks).
_PROOFS_PER_TASK = 32_768

_DIGEST_LENGTH = 64
_SUPERBLOCK = ("tree", "superblock")
_MANIFEST_SCHEMA = (
    "doc_id string, tree string, leaf string, subroot string, root string, "
    "siblings array<string>, places array<int>, folded_root string"
)


def leaf_digest(fields: Iterable[str | Column] = LEAF_FIELDS) -> Column:
    """Hash a row's fields, encoding each as ``<byte length>:<text>``, or as ``-`` if null."""
    texts = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = (
        coalesce(concat(octet_length(text).cast("string"), lit(":"), text), lit("-"))
        for text in texts
    )
    return sha2(concat(*encoded), 256)


def compute_root_from_proof(
    leaf: Column, siblings: str | Column = "siblings", places: str | Column = "places"
) -> Column:
    """Recompute the root from a leaf and its stored proof, to verify a document without the rest of the corpus."""
    steps = zip_with(
        siblings,
        places,
        lambda digests, position: struct(
            digests.alias("others"), position.alias("place")
        ),
    )

    def hash_parent(digest: Column, step: Column) -> Column:
        return sha2(
            overlay(step["others"], digest, step["place"] * _DIGEST_LENGTH + 1, 0), 256
        )

    return aggregate(steps, leaf, hash_parent)


def build_merkle_manifest(
    docs: DataFrame,
    leaf_to_verify: Column | None = None,
    *,
    fields: Sequence[str] = LEAF_FIELDS,
    fan_out: int = 16,
    local_levels: int = 3,
) -> DataFrame:
    """Return ``doc_id, source, leaf, subroot, root``, the proof, ``folded_root`` and ``verified`` for each row.

    Leaves are sorted by ``doc_id`` within each source, and subroots by source in byte order. Each group of ``fan_out``
    consecutive nodes is hashed into a parent, including a trailing group of one, until a single node remains. A proof
    has one entry per level, from the leaf up: the concatenated sibling digests (``siblings``) and the node's position
    among them (``places``). ``folded_root`` is recomputed from the proof and ``leaf_to_verify``, the leaf digest of a
    copy being checked. If that is null or omitted, the row's own leaf is used.

    A null source is treated as a separate source and sorts first, as does a null id within its source. Rows with the
    same id are sorted by leaf, and each duplicate row gets its own leaf. Null, empty and very long texts are hashed
    without truncation, and null hashes differently from any text. A single leaf is its own root with an empty proof,
    and empty input returns no rows. Other columns are ignored regardless of name. ``local_levels`` controls the
    superblock size and does not affect the result.
    """
    if fan_out < 2 or local_levels < 1:
        raise ValueError(
            "a parent needs room for two children, and a superblock at least one level"
        )
    superblock_size = fan_out**local_levels
    hashed = docs.select(
        "doc_id",
        # Non-null key with the same sort order as the source.
        coalesce(concat(lit("+"), col("source").cast("string")), lit("")).alias("tree"),
        leaf_digest(fields).alias("digest"),
        (lit(None) if leaf_to_verify is None else leaf_to_verify)
        .cast("string")
        .alias("presented"),
        monotonically_increasing_id().alias("arrival"),
    )
    hashed = materialize(hashed)
    num_partitions = max(
        get_partition_count(hashed.count(), _PROOFS_PER_TASK),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    grouped_leaves = (
        _number_nodes(hashed, ["doc_id", "digest", "presented", "arrival"])
        .drop("arrival")
        # Cast ids to string, since pandas coerces an integer column containing nulls to float.
        .withColumns(
            {
                "doc_id": col("doc_id").cast("string"),
                "superblock": expr(f"number div {superblock_size}"),
            }
        )
        .repartition(num_partitions, *_SUPERBLOCK)
        .groupBy(*_SUPERBLOCK)
    )

    def build_local_levels(leaves: pd.DataFrame) -> list[list[str]]:
        levels = [leaves.sort_values("number")["digest"].tolist()]
        remaining = leaves["size"].iat[0]
        while remaining > 1 and len(levels) <= local_levels:
            starts, remaining = range(0, len(levels[-1]), fan_out), get_partition_count(
                remaining, fan_out
            )
            levels.append(
                [
                    _digest("".join(levels[-1][start : start + fan_out]))
                    for start in starts
                ]
            )
        return levels

    def compute_superblock_root(key, leaves):
        return pd.DataFrame(
            [
                (
                    *key,
                    get_partition_count(leaves["size"].iat[0], superblock_size),
                    *build_local_levels(leaves)[-1],
                )
            ]
        )

    def build_superblock_manifest(leaves, outer_proof):
        return _build_manifest_rows(
            leaves.sort_values("number"),
            build_local_levels(leaves)[:-1],
            outer_proof.iloc[0],
            fan_out,
        )

    superblock_roots = materialize(
        grouped_leaves.applyInPandas(
            compute_superblock_root,
            "tree string, number long, size long, digest string",
        )
    )
    grouped_proofs = (
        _build_outer_proofs(superblock_roots, fan_out)
        .repartition(num_partitions, *_SUPERBLOCK)
        .groupBy(*_SUPERBLOCK)
    )
    manifest = grouped_leaves.cogroup(grouped_proofs).applyInPandas(
        build_superblock_manifest, _MANIFEST_SCHEMA
    )
    return manifest.select(
        col("doc_id").cast(hashed.schema[0].dataType).alias("doc_id"),
        expr("if(tree = '', NULL, substring(tree, 2))").alias("source"),
        *manifest.columns[2:],
        (col("folded_root") == col("root")).alias("verified"),
    )


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _number_nodes(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add a zero-based index (``number``) and node count (``size``) per ``tree``, avoiding a single-task sort."""
    counted = running_totals(nodes, ["tree"], order, {"nodes": lit(1)})
    return counted.select(
        *nodes.columns,
        (col("cum_nodes") - 1).alias("number"),
        col("total_nodes").alias("size"),
    )


def _build_proof_paths(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Return the tree root (``top``) and the proof path for each ``(tree, number)`` in a materialized level."""
    empty_proof = (
        "CAST(array() AS array<string>) AS siblings",
        "CAST(array() AS array<int>) AS places",
    )
    roots = nodes.where("size = 1").selectExpr(
        "tree", "number", "digest AS top", *empty_proof
    )
    non_roots = nodes.where("size > 1")
    if non_roots.isEmpty():
        return roots
    sibling_groups = non_roots.groupBy(
        "tree", expr(f"number div {fan_out} AS run"), "size"
    ).agg(
        sort_array(collect_list(struct("number", "digest")))["digest"].alias("children")
    )
    parents = sibling_groups.selectExpr(
        "tree",
        "run AS number",
        f"(size - 1) div {fan_out} + 1 AS size",
        "sha2(array_join(children, ''), 256) AS digest",
        "children",
    )
    parents = materialize(parents)
    children = parents.join(
        _build_proof_paths(parents, fan_out), ["tree", "number"]
    ).select("*", posexplode("children"))
    return children.selectExpr(
        "tree",
        f"number * {fan_out} + pos AS number",
        "top",
        "array_prepend(siblings, array_join(filter(children, (child, place) -> place <> pos), '')) AS siblings",
        "array_prepend(places, pos) AS places",
    ).union(roots)


def _build_outer_proofs(superblock_roots: DataFrame, fan_out: int) -> DataFrame:
    """Return each superblock's ``subroot``, ``root`` and the proof segment shared by all its leaves."""
    superblock_proofs = materialize(_build_proof_paths(superblock_roots, fan_out))
    subroots = superblock_roots.where("number = 0").join(
        superblock_proofs, ["tree", "number"]
    )
    subroots = subroots.selectExpr(
        "tree AS source", "size AS superblocks", "'' AS tree", "top AS digest"
    )
    subroots = materialize(_number_nodes(subroots, ["source"]))
    # Salt the join to avoid skew from large sources: replicate each source's proof per range of superblocks ("slab").
    source_proofs = subroots.join(
        _build_proof_paths(subroots, fan_out), ["tree", "number"]
    ).selectExpr(
        "source AS tree",
        f"explode(sequence(0, (superblocks - 1) div {_PROOFS_PER_TASK})) AS slab",
        "struct(top, siblings, places) AS above",
    )
    outer_proofs = superblock_proofs.withColumn(
        "slab", expr(f"number div {_PROOFS_PER_TASK}")
    ).join(source_proofs, ["tree", "slab"])
    return outer_proofs.selectExpr(
        "tree",
        "number AS superblock",
        "top AS subroot",
        "above.top AS root",
        "siblings || above.siblings AS siblings",
        "places || above.places AS places",
    )


def _build_manifest_rows(
    leaves: pd.DataFrame,
    levels: Sequence[Sequence[str]],
    outer_proof: pd.Series,
    fan_out: int,
) -> pd.DataFrame:
    """Build a superblock's manifest rows from its sorted leaves, the ``levels`` below its root and its outer proof."""
    proofs = [
        (
            list(outer_proof["siblings"]),
            [int(position) for position in outer_proof["places"]],
        )
    ]
    for level in reversed(levels):
        parent_proofs, proofs = proofs, []
        for index in range(len(level)):
            parent, position = divmod(index, fan_out)
            sibling_digests = "".join(
                [
                    *level[index - position : index],
                    *level[index + 1 : index - position + fan_out],
                ]
            )
            proofs.append(
                (
                    [sibling_digests, *parent_proofs[parent][0]],
                    [position, *parent_proofs[parent][1]],
                )
            )

    def recompute_root(
        digest: str, siblings: Sequence[str], places: Sequence[int]
    ) -> str:
        for sibling_digests, position in zip(siblings, places):
            digest = _digest(
                sibling_digests[: position * _DIGEST_LENGTH]
                + digest
                + sibling_digests[position * _DIGEST_LENGTH :]
            )
        return digest

    leaves_to_verify = leaves["presented"].where(
        leaves["presented"].notna(), leaves["digest"]
    )
    return leaves[["doc_id", "tree"]].assign(
        leaf=leaves["digest"],
        subroot=outer_proof["subroot"],
        root=outer_proof["root"],
        siblings=[siblings for siblings, _ in proofs],
        places=[places for _, places in proofs],
        folded_root=[
            recompute_root(digest, *proof)
            for digest, proof in zip(leaves_to_verify, proofs)
        ],
    )
