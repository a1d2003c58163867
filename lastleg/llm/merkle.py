"""A Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs. Built-in functions only.

The rows of a group, such as a language, are the leaves of one tree, and the groups' subroots are the leaves of another.
A leaf's rank, written in digits to the base of the fan-out, is its path. Within a block of a few such digits they are
grouped away one after the other, each time nesting the children in their parent, until the block is a single struct.
The blocks' hashes are the next tier's leaves, which are hundreds of times fewer.

Proofs come back down the same way. A block's own proof rides through the rollup as one more of its rows, and unfolding
the nested struct hands it on to every leaf with the siblings met on the way. So no proof is ever joined to anything,
and no task holds more than a block, however large a group is.

Digests are SHA-256 in lower-case hex, and a node's is that of its children's digests as text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    least,
    lit,
    struct,
)

from lastleg.llm.steps import rank_within_group, checkpoint

_BLOCK_LEAVES = 512
_EMPTY_PROOF_SQL = (
    "CAST(array() AS array<struct<position: int, siblings: array<string>>>)"
)


@dataclass(frozen=True)
class Manifest:
    """The `root`, which is None for an empty table, and the `entries`.

    An entry has a row's `doc_id`, its `leaf`, its group's `subroot`, the `root`, what was `carried` for it, and its
    `proof`: from the leaf up, the `position` of the node in its run, and the run's other digests as `siblings`.
    """

    root: str | None
    entries: DataFrame


def leaf_digest(columns: Sequence[str]) -> Column:
    """The digest of the values as text, each after its number of UTF-8 bytes and a colon. Null is a dash."""
    values = [f"string(`{name}`)" for name in columns]
    return expr(
        f"""sha2(concat({", ".join(f"nvl(octet_length({v}) || ':' || {v}, '-')" for v in values)}), 256)"""
    )


def compute_root_from_proof(leaf: str, proof: str) -> Column:
    """The root to which a proof leads from a leaf. It is the manifest's only if the row is the one that was listed."""
    run = "array_insert(step.siblings, step.position + 1, digest)"
    return expr(
        f"aggregate({proof}, {leaf}, (digest, step) -> sha2(array_join({run}, ''), 256))"
    )


def build_manifest(
    documents: DataFrame,
    columns: Sequence[str],
    group: str,
    fanout: int = 8,
    carry: Column | None = None,
) -> Manifest:
    """Hash the `columns` of every row, and build one tree over them by way of a subtree for each value of `group`.

    Leaves ascend by `doc_id`, null last, and then by digest. Groups ascend as UTF-8 text, null first. While a level has
    several nodes, each run of `fanout` becomes one, even a last run of a single node. So a lone leaf is its own
    subroot.

    Every row is a leaf, also a repeated one, and null differs from empty in any column. Other columns are ignored
    whatever their names. Texts are read once, whole, and only their digests go further.
    """
    if fanout < 2:
        raise ValueError("a node must be allowed two children")
    carried = (lit("") if carry is None else carry).alias("carried")
    leaf = struct(
        leaf_digest(columns).alias("digest"),
        col("doc_id").cast("long").alias("doc_id"),
        carried,
    )
    leaves = checkpoint(
        documents.select(col(group).cast("string").alias("tree"), leaf.alias("node"))
    )
    groups = _build_tiers(
        rank_within_group(
            leaves, "tree", [asc_nulls_last("node.doc_id"), "node.digest"], "rank"
        ),
        fanout,
    )
    subroots = groups[-1].selectExpr(
        "'' AS tree", "struct(node.digest, tree AS name) AS node"
    )
    top = _build_tiers(
        rank_within_group(subroots, "tree", ["node.name"], "rank"), fanout
    )

    root = top[-1].selectExpr("max(node.digest)").first()[0]
    proven = _propagate_proofs(
        top,
        top[-1].selectExpr(
            "tree", "rank", f"{_EMPTY_PROOF_SQL} AS proof", "'' AS subroot"
        ),
        fanout,
    )
    of_groups = checkpoint(
        proven.selectExpr(
            "node.name AS tree", "0L AS rank", "proof", "node.digest AS subroot"
        )
    )
    entries = _propagate_proofs(groups, of_groups, fanout).withColumn(
        "root", lit(root).cast("string")
    )
    described = (
        "node.doc_id",
        "node.digest AS leaf",
        "subroot",
        "root",
        "node.carried",
        "proof",
    )
    return Manifest(root, entries.selectExpr(*described))


def audit(
    documents: DataFrame,
    columns: Sequence[str],
    group: str,
    received: Mapping[str, str],
    fanout: int = 8,
) -> DataFrame:
    """Hold each row as it was received against the manifest of the rows as they should be.

    `received` names, for some of the `columns`, another column with the value that was received. The entries get the
    `folded_root` to which their proof leads from the received row, and are `verified` if that is the root.
    """
    as_received = leaf_digest([received.get(name, name) for name in columns])
    entries = build_manifest(
        documents, columns, group, fanout, carry=as_received
    ).entries
    folded = entries.withColumn(
        "folded_root", compute_root_from_proof("carried", "proof")
    ).drop("carried")
    return folded.selectExpr("*", "folded_root = root AS verified")


def verify_copy(
    received: DataFrame, manifest: Manifest, columns: Sequence[str]
) -> DataFrame:
    """Hold a copy of a dataset against its published entries and a trusted root. The originals are not needed.

    Every `doc_id` on either side, null too, gets its numbers of rows `listed`, `received` and `matched`, and the first
    `verdict` that applies: 'unproven' if one of its proofs does not lead to the root, 'missing' if no row came,
    'unlisted' if none should have, 'changed' if its rows differ in content or number, and else 'intact'. Other columns
    are ignored, and two empty tables give no row.

    Both sides are counted by partial aggregates and never joined, so a crowd of rows under one id stays spread out.
    A proof shows only that a row belongs. To know that no entry was dropped or doubled together with its row, build
    the copy's own manifest and compare the roots.
    """
    is_proven = coalesce(
        compute_root_from_proof("leaf", "proof") == lit(manifest.root), lit(False)
    )
    entries = manifest.entries.select("doc_id", "leaf", is_proven.alias("is_proven"))
    rows = received.select(
        col("doc_id").cast("long"), leaf_digest(columns).alias("leaf")
    )
    sides = (
        "count(is_proven) AS listed",
        "count_if(is_proven) AS proven",
        "count_if(is_proven IS NULL) AS received",
    )
    leaves = (
        entries.unionByName(rows, allowMissingColumns=True)
        .groupBy("doc_id", "leaf")
        .agg(*map(expr, sides))
    )
    totals = (
        F.sum(name).alias(name) for name in ("listed", "proven", "received", "matched")
    )
    documents = (
        leaves.withColumn("matched", least("proven", "received"))
        .groupBy("doc_id")
        .agg(*totals)
    )
    verdict = """CASE
        WHEN proven < listed THEN 'unproven'
        WHEN received = 0 THEN 'missing'
        WHEN listed = 0 THEN 'unlisted'
        WHEN matched < greatest(listed, received) THEN 'changed'
        ELSE 'intact' END AS verdict"""
    return documents.selectExpr("doc_id", "listed", "received", "matched", verdict)


def _levels_per_block(fanout: int) -> int:
    return max(1, round(math.log(_BLOCK_LEAVES, fanout)))


def _build_tiers(leaves: DataFrame, fanout: int) -> list[DataFrame]:
    """The tiers of `tree`, `rank` and `node`, from the leaves up to one that has a single node for each tree."""
    tiers = [checkpoint(leaves)]
    while len(tiers) == 1 or not tiers[-1].filter("rank > 0").isEmpty():
        blocks = _aggregate_blocks(tiers[-1], fanout)
        tiers.append(
            checkpoint(blocks.selectExpr("tree", "rank", "struct(node.digest) AS node"))
        )
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], proven: DataFrame, fanout: int
) -> DataFrame:
    """Hand the `proof` and `subroot` of each node of the last tier down to the leaves."""
    for nodes in reversed(tiers[:-1]):
        riders = proven.selectExpr(
            "tree",
            f"rank * {fanout ** _levels_per_block(fanout)} AS rank",
            "proof",
            "subroot",
        )
        proven = _explode_blocks(
            _aggregate_blocks(
                nodes.unionByName(riders, allowMissingColumns=True), fanout
            ),
            fanout,
        )
    return proven


def _aggregate_blocks(nodes: DataFrame, fanout: int) -> DataFrame:
    """Each block as one `node` with its `children` nested inside, and with any other value that one of its rows has."""
    digits = [f"digit_{level}" for level in range(_levels_per_block(fanout))]
    riding = [
        f"any_value({name}, true) AS {name}"
        for name in nodes.columns
        if name not in ("tree", "rank", "node")
    ]
    spelt = [
        f"int(rank div {fanout**level} % {fanout}) AS {digit}"
        for level, digit in enumerate(digits)
    ]
    rows = nodes.selectExpr(
        "* EXCEPT (rank)", f"rank div {fanout ** len(digits)} AS block", *spelt
    )
    rows = rows.repartition("tree", "block")
    while digits:
        gathered = f"collect_list(struct({digits.pop(0)} AS digit, node)) FILTER (WHERE node IS NOT NULL)"
        children = (
            f"array_sort({gathered}, (a, b) -> a.digit - b.digit).node AS children"
        )
        # Ranks have no gaps, so a first run of one node is all that its level has.
        is_parent = " OR ".join(
            ["size(children) > 1", *(f"{name} > 0" for name in ("block", *digits))]
        )
        digest = f"if({is_parent}, sha2(array_join(children.digest, ''), 256), children[0].digest)"
        node = f"named_struct('digest', {digest}, 'is_parent', {is_parent}, 'children', children) AS node"
        rows = rows.groupBy("tree", "block", *reversed(digits)).agg(
            *map(expr, [children, *riding])
        )
        rows = rows.selectExpr("* EXCEPT (children)", node)
    return rows.withColumnRenamed("block", "rank")


def _explode_blocks(blocks: DataFrame, fanout: int) -> DataFrame:
    """The leaves of rolled-up blocks, each with its way up through the block in front of the block's `proof`."""
    step = "named_struct('position', place, 'siblings', filter(node.children.digest, (_, other) -> other != place))"
    child = f"""named_struct(
        'node', child,
        'rank', rank * {fanout} + place,
        'proof', if(node.is_parent, concat(array({step}), proof), proof))"""
    for _ in range(_levels_per_block(fanout)):
        blocks = blocks.selectExpr(
            "tree",
            "subroot",
            f"inline(transform(node.children, (child, place) -> {child}))",
        )
    return blocks
