"""A Merkle manifest of a dataset: one root hash for all rows, and a proof for each of them.

Rows are hashed into leaves. The leaves of each part of the data form a binary tree of their own, and the
roots of the parts form one more tree, whose root stands for the whole dataset. The siblings of the nodes
between a leaf and the root are its proof: whoever holds the root can tell from them alone whether a row
is unchanged.

Trees are cut into blocks of 1,024 leaves. A block is one row of a table, and its root is a leaf of the next
level, up to one block. The nodes of a block are stored in the van Emde Boas layout: the tree is split at
half its height, the upper half comes first, then the lower subtrees one after the other, each laid out in
the same way. Nodes that a proof reads together so lie together, whatever the size of a cache line or page.

Digests are SHA-256. A node hashes the hexadecimal text of its one or two children.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.operators.profile import global_rank
from featurelab.session import materialize

BLOCK_BITS = 10
DIGEST = 32
HEX = 2 * DIGEST


@lru_cache(maxsize=64)
def layout(height: int) -> list[list[int]]:
    """The address of every node of a complete tree: ``layout(h)[level][k]``, level 0 being the leaves."""
    if height == 0:
        return [[0]]
    low = height // 2
    top, bottom = layout(height - low - 1), layout(low)
    size = 2 ** (low + 1) - 1
    start = 2 ** (height - low) - 1
    lower = [[start + tree * size + at for tree in range(2 ** (height - low)) for at in row] for row in bottom]
    return lower + top


def height_of(leaves: int) -> int:
    """The number of levels above that many leaves."""
    return (leaves - 1).bit_length()


def _node(children: str) -> str:
    return sha256(children.encode("ascii")).hexdigest()


def build_nodes(leaves: list[str], height: int) -> str:
    """All nodes of a tree in the van Emde Boas layout, as hexadecimal text; missing nodes are zeros."""
    place = layout(height)
    nodes = ["0" * HEX] * (2 ** (height + 1) - 1)
    row = leaves
    for level in range(height + 1):
        for k, digest in enumerate(row):
            nodes[place[level][k]] = digest
        row = [_node("".join(row[k: k + 2])) for k in range(0, len(row), 2)]
    return "".join(nodes)


def siblings(nodes: str, leaf: int, leaves: int, height: int) -> str:
    """The proof of a leaf within its tree, from the bottom up.

    Each level adds ``<`` and the sibling if it stands to the left, ``>`` and the sibling if it stands to
    the right, or ``=`` if there is none.
    """
    place = layout(height)
    steps = []
    for level in range(height):
        other = leaf ^ 1
        if other < leaves:
            at = place[level][other] * HEX
            steps.append(("<" if other < leaf else ">") + nodes[at: at + HEX])
        else:
            steps.append("=")
        leaf, leaves = leaf >> 1, (leaves + 1) >> 1
    return "".join(steps)


def fold(digest: str, proof: str) -> str:
    """The root that a leaf and its proof lead to."""
    at = 0
    while at < len(proof):
        side = proof[at]
        other = proof[at + 1: at + 1 + HEX] if side != "=" else ""
        digest = _node(other + digest if side == "<" else digest + other)
        at += 1 + len(other)
    return digest


def _per_block(function: Callable, schema: pa.Schema) -> Callable:
    """Apply ``function`` from one block, as a dictionary, to a dictionary of columns."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(function(batch.slice(k, 1).to_pylist()[0]), schema=schema)
    return compute


def _built(block: dict) -> dict:
    leaves = [m["digest"].hex() for m in block["members"]]
    height = min(BLOCK_BITS, height_of(block["leaves"]))
    nodes = build_nodes(leaves, height)
    at = layout(height)[height][0] * HEX
    return {"tree": [block["tree"]], "block": [block["block"]], "leaves": [block["leaves"]],
            "nodes": [bytes.fromhex(nodes)], "root": [bytes.fromhex(nodes[at: at + HEX])]}


_BUILT = pa.schema([("tree", pa.int64()), ("block", pa.int64()), ("leaves", pa.int64()), ("nodes", pa.binary()),
                    ("root", pa.binary())])


def _blocks(leaves: DataFrame) -> DataFrame:
    """One row with all nodes for each block of the leaves (tree, leaves, place, digest)."""
    grouped = leaves.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.first("leaves").alias("leaves"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("members"))
    return materialize(grouped.select("tree", "block", "leaves", "members").mapInArrow(
        _per_block(_built, _BUILT), "tree long, block long, leaves long, nodes binary, root binary"), "manifest_blocks")


def build_levels(leaves: DataFrame) -> list[DataFrame]:
    """The block tables of all levels, from the leaves up; the last one has one block for each tree.

    ``leaves`` has the number of a tree, the number of its leaves, the place of a leaf from 0, and its digest.
    """
    levels = [_blocks(leaves)]
    while levels[-1].where(F.col("leaves") > 2**BLOCK_BITS).limit(1).count():
        roots = levels[-1].select("tree", F.shiftright(F.col("leaves") + (2**BLOCK_BITS - 1), BLOCK_BITS).alias("leaves"),
                                  F.col("block").alias("place"), F.col("root").alias("digest"))
        # A tree that is down to one block goes up unchanged: one leaf is its own root.
        levels.append(_blocks(roots))
    return levels


def _steps(block: dict) -> dict:
    first = block["block"] << BLOCK_BITS
    here = min(2**BLOCK_BITS, block["leaves"] - first)
    nodes, height = block["nodes"].hex(), min(BLOCK_BITS, height_of(block["leaves"]))
    return {"tree": [block["tree"]] * here, "place": list(range(first, first + here)),
            "above": [siblings(nodes, k, here, height) + block["above"] for k in range(here)]}


_STEPS = pa.schema([("tree", pa.int64()), ("place", pa.int64()), ("above", pa.string())])


def block_proofs(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The blocks of the lowest level, each with the proof of its root: column ``above``.

    ``above`` has the proofs of the trees' own roots in a tree over them: (tree, above).
    """
    top = levels[-1].join(above, "tree")
    for lower in reversed(levels[:-1]):
        proofs = top.select("tree", "block", "leaves", "nodes", "above").mapInArrow(
            _per_block(_steps, _STEPS), "tree long, place long, above string")
        top = lower.join(proofs.withColumnRenamed("place", "block"), ["tree", "block"])
    return top


_SIDES = str.maketrans("", "", "<>=")


def _audited(block: dict) -> dict:
    members, above = block["members"], block["above"]
    first = block["block"] << BLOCK_BITS
    nodes, height = block["nodes"].hex(), min(BLOCK_BITS, height_of(block["leaves"]))
    here = len(members)
    above_hex = above.translate(_SIDES).encode("ascii")
    roots: dict[str, str] = {}
    proofs, folded = [], []
    for m in members:
        proof = siblings(nodes, m["place"] - first, here, height)
        proofs.append(sha256(proof.translate(_SIDES).encode("ascii") + above_hex).hexdigest())
        block_root = fold(m["shown"].hex(), proof)
        if block_root not in roots:
            roots[block_root] = fold(block_root, above)
        folded.append(roots[block_root])
    return {"tree": [block["tree"]] * here, "row": [m["row"] for m in members],
            "leaf": [m["digest"].hex() for m in members], "proof_sha256": proofs, "folded_root": folded}


def field(column: Column) -> Column:
    """A value as text that no other value has: ``-`` for null, else its length in bytes, a colon and itself."""
    text = column.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def row_digest(*columns: Column) -> Column:
    return F.unhex(F.sha2(F.concat(*[field(c) for c in columns]).cast("binary"), 256))


def audit(rows: DataFrame, part: str, key: str, digest: Column, shown: Column) -> DataFrame:
    """Build the manifest of ``rows`` and check every row, as it is shown now, against the root.

    ``part`` tells the trees apart and orders their roots, null first; ``key`` orders the leaves of a tree.
    ``digest`` is the hash of a row when the manifest was made, ``shown`` that of the row that is checked.
    Returns the key, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (the hash of the siblings),
    ``folded_root`` and ``verified``. Rows with equal keys stand in the order of their hashes, so repeated
    rows are leaves of their own; a null key comes first. No rows give no result.
    """
    plain = rows.select(F.col(part).alias("part"), F.col(key).alias("row"), digest.alias("digest"), shown.alias("shown"))
    ranked = global_rank(plain, ["part", "row", "digest", "shown"], "rank")
    parts = ranked.groupBy("part").agg(F.min("rank").alias("first"), F.count(F.lit(1)).alias("leaves"))
    parts = materialize(parts.withColumn("tree", F.row_number().over(Window.orderBy("part")).cast("long") - 1), "manifest_parts")
    leaves = ranked.join(parts, ranked["part"].eqNullSafe(parts["part"])).select(
        "tree", "leaves", (F.col("rank") - F.col("first")).alias("place"), "digest", "row", "shown")

    levels = build_levels(leaves)
    subroots = levels[-1].select("tree", "root")
    whole = build_levels(subroots.select(F.lit(0).cast("long").alias("tree"), F.lit(parts.count()).cast("long").alias("leaves"),
                                         F.col("tree").alias("place"), F.col("root").alias("digest")))
    root = whole[-1].select(F.lower(F.hex("root")).alias("root"))
    above = block_proofs(whole, whole[-1].select("tree", F.lit("").alias("above"))).select(
        "tree", "block", "leaves", "nodes", "above").mapInArrow(_per_block(_steps, _STEPS), "tree long, place long, above string")
    proofs = block_proofs(levels, above.select(F.col("place").alias("tree"), "above"))

    members = leaves.groupBy("tree", F.shiftright("place", BLOCK_BITS).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("place", "digest", "row", "shown"))).alias("members"))
    row_type = rows.schema[key].dataType
    schema = f"tree long, row {row_type.simpleString()}, leaf string, proof_sha256 string, folded_root string"
    out = pa.schema([("tree", pa.int64()), ("row", _arrow_type(row_type)), ("leaf", pa.string()),
                     ("proof_sha256", pa.string()), ("folded_root", pa.string())])
    checked = (proofs.join(members, ["tree", "block"]).select("tree", "block", "leaves", "nodes", "above", "members")
               .mapInArrow(_per_block(_audited, out), schema))
    named = materialize(subroots.select("tree", F.lower(F.hex("root")).alias("subroot")).join(root), "manifest_roots")
    return checked.join(named, "tree").select(
        F.col("row").alias(key), "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def _arrow_type(data_type) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(data_type)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, checked against documents of which some were tampered with.

    Where 7 divides the checksum of a document's id, one character was added to its count.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    now = F.col("n_chars") + F.coalesce(tampered, F.lit(False)).cast("int")
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    shown = [*before[:3], now, before[4]]
    return audit(docs, "lang", "doc_id", row_digest(*before), row_digest(*shown))
