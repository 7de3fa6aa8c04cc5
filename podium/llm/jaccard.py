"""Near-duplicate groups by an exact Jaccard join on word shingles.

Tokens are shingle hashes, ordered from rare to frequent. Two sets that are
alike enough must share tokens among the first few of both (their prefixes), so
only documents that meet there are compared. Where a document's prefix holds
frequent tokens, and many candidates are to be expected, the prefix is made
longer and that many more shared tokens are asked for before two whole sets are
compared.

Equal sets count as one node, so exact copies cost nothing more. Groups of near
copies are not expanded to pairs: each document is first compared with the most
central one that it meets, and only what this leaves in different components
goes on to the exhaustive search.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.components import connected_components
from podium.llm.features import small_batches
from podium.llm.shingles import WIDTH, mix, shingle_sets
from podium.llm.storage import stored, temporary_tables
from podium.operators.joins import broadcast_if_small

THRESHOLD = 75
# Tokens whose frequencies order the prefixes; all others count as rare. The
# order decides how many candidates there are, never which links are found.
FREQUENT_TOKENS = 1 << 18
# Tokens that are counted together in a task before their counts are passed on.
BLOCK_TOKENS = 1 << 21
LONGEST_MATCH = 8
# Cost of comparing two sets, in prefix tokens read.
COMPARE_COST = 50
BROADCAST_ROWS = 1_000_000


def _node(tokens: np.ndarray) -> int:
    """One 64-bit value for a whole set."""
    total = np.sum(mix(tokens), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(tokens))).view(np.int64)[0])


def _survey(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document its node and size; per block of tokens, those found twice.

    Any token that is frequent in the collection meets itself in some block:
    the pairs that a token missed here can cause are, by expectation, fewer
    than the blocks.
    """

    def batch(**columns: object) -> pa.RecordBatch:
        types = {"doc": pa.int64(), "node": pa.int64(), "size": pa.int32(), "token": pa.int64(), "found": pa.int64()}
        rows = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[k], t) if k in columns else pa.nulls(rows, t) for k, t in types.items()], list(types)
        )

    def repeated(block: list[np.ndarray]) -> pa.RecordBatch:
        tokens, found = np.unique(np.concatenate(block), return_counts=True)
        return batch(token=tokens[found > 1].view(np.int64), found=found[found > 1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: dict[int, np.ndarray] = {}
        held = 0
        for docs in small_batches(batches):
            nodes, sizes = [], []
            for tokens in shingle_sets(docs.column(1), width):
                node = _node(tokens)
                nodes.append(node)
                sizes.append(len(tokens))
                if node not in block:
                    block[node] = tokens
                    held += len(tokens)
                if held > BLOCK_TOKENS:
                    yield repeated(list(block.values()))
                    block, held = {}, 0
            yield batch(doc=docs.column(0), node=nodes, size=sizes)
        if block:
            yield repeated(list(block.values()))

    return run


def _ordered_sets(
    frequent: np.ndarray, found: np.ndarray, width: int, threshold: int, whole: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each set once per task: its tokens from rare to frequent (all, or its
    prefix) and the number of prefix tokens to share."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for docs in small_batches(batches):
            rows, ids = [], []
            for doc, tokens in zip(docs.column(0), shingle_sets(docs.column(1), width), strict=True):
                node, size = _node(tokens), len(tokens)
                if not size or node in seen:
                    continue
                seen.add(node)
                at = np.minimum(np.searchsorted(frequent, tokens), max(len(frequent) - 1, 0))
                times = np.where(frequent[at] == tokens, found[at], 0) if len(frequent) else np.zeros(size, np.int64)
                order = np.argsort(times, kind="stable")
                basic = size - -(-threshold * size // 100) + 1
                shares = np.arange(1, min(LONGEST_MATCH, size - basic + 1) + 1)
                met = np.cumsum(times[order])[basic + shares - 2]
                share = int(shares[np.argmin(met + COMPARE_COST * met / shares)])
                rows.append(tokens[order[: size if whole else basic + share - 1]].view(np.int64))
                ids.append((doc.as_py(), node, size, share))
            if len(seen) > BLOCK_TOKENS:
                seen.clear()
            if rows:
                offsets = np.concatenate(([0], np.cumsum([len(x) for x in rows])))
                doc_ids, nodes, sizes, shares_ = zip(*ids, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, pa.int64()),
                        pa.array(nodes, pa.int64()),
                        pa.array(sizes, pa.int32()),
                        pa.array(shares_, pa.int32()),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(rows))),
                    ],
                    ["doc", "node", "size", "share", "tokens"],
                )

    return run


def _least_overlap(sizes: Column, threshold: int) -> Column:
    """Tokens that two sets with so many tokens together must share."""
    return F.ceil(sizes * threshold / (100 + threshold) - 1e-6)


def _basic_prefix(size: Column, threshold: int) -> Column:
    """Tokens of which two sets that link must share at least one."""
    return size - F.ceil(size * threshold / 100) + 1


def _can_match(a: str, b: str, threshold: int) -> Column:
    """Whether two sets can be alike if their first shared token stands at
    these places."""
    rest = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return rest >= _least_overlap(F.col(f"{a}.size") + F.col(f"{b}.size"), threshold)


def near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: int = THRESHOLD,
    width: int = WIDTH,
) -> DataFrame:
    """Group documents whose shingle sets are alike.

    Two documents link when 100 * shared >= threshold * all distinct shingles
    of both. Returns (id, n_shingles, component_id) per row, where component_id
    is the smallest id that links reach. Null and wordless texts have no
    shingles and stand alone. Rows that repeat an id give a row each. Other
    columns are ignored; an empty table gives an empty result. Ids are longs.
    Sets are told apart by 64-bit values.
    """
    with temporary_tables(documents.sparkSession):
        return stored(_grouped(documents, id_column, text_column, threshold, width), "near-duplicates", lasting=True)


def _grouped(documents: DataFrame, id_column: str, text_column: str, threshold: int, width: int) -> DataFrame:
    docs = documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
    survey = stored(
        docs.mapInArrow(_survey(width), "doc long, node long, size int, token long, found long"), "survey"
    )
    counts = (
        survey.where("token is not null").groupBy("token").agg(F.sum("found").alias("found"))
        .orderBy(F.desc("found"), "token").limit(FREQUENT_TOKENS).toArrow()
    )
    frequent = counts.column(0).to_numpy().view(np.uint64)
    order = np.argsort(frequent)
    frequent, found = frequent[order], counts.column(1).to_numpy()[order]
    schema = "doc long, node long, size int, share int, tokens array<long>"

    prefixes = stored(docs.mapInArrow(_ordered_sets(frequent, found, width, threshold, False), schema), "prefixes")
    owners = prefixes.groupBy("node").agg(F.min("doc").alias("doc"))
    met = _meetings(prefixes, threshold)

    def links(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) of nodes that link, found from their whole sets."""
        pairs = stored(_sharing_prefixes(stored(pairs, "pairs"), prefixes, threshold), "close-pairs")
        wanted = owners.join(_nodes(pairs), "node", "left_semi").select("doc")
        sets = stored(
            docs.join(broadcast_if_small(stored(wanted, "wanted"), BROADCAST_ROWS), "doc", "left_semi")
            .mapInArrow(_ordered_sets(frequent, found, width, threshold, True), schema)
            .dropDuplicates(["node"]),
            "sets",
        )
        shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
        return (
            _with_sets(pairs, sets)
            .where(100 * shared >= threshold * (F.col("size_a") + F.col("size_b") - shared))
            .select("a", "b")
        )

    with temporary_tables(documents.sparkSession):
        components = connected_components(links(_central_pairs(met, threshold)), lasting=True)
    with temporary_tables(documents.sparkSession):
        joined = components.select(F.col("node").alias("a"), F.col("root").alias("b"))
        components = connected_components(
            joined.unionByName(links(_remaining_pairs(met, components, threshold))), lasting=True
        )

    nodes = survey.where("node is not null")
    groups = (
        nodes.where("size > 0").groupBy("node").agg(F.min("doc").alias("doc"))
        .join(components, "node", "left").withColumn("root", F.coalesce("root", "node"))
    )
    # Stored apart, so that Spark can split the join where a component is large.
    groups = stored(groups, "groups")
    smallest = stored(groups.groupBy("root").agg(F.min("doc").alias("component_id")), "smallest")
    labels = groups.join(smallest, "root").select("node", "component_id")
    return nodes.join(labels, "node", "left").select(
        F.col("doc").alias(id_column),
        F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc")).alias("component_id"),
    )


def _nodes(pairs: DataFrame) -> DataFrame:
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return broadcast_if_small(stored(nodes, "nodes"), BROADCAST_ROWS)


def _with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with both nodes' columns, suffixed by _a and _b."""
    for x in "ab":
        own = sets.select([F.col(c).alias(f"{c}_{x}") for c in sets.columns])
        pairs = pairs.join(own, F.col(x) == F.col(f"node_{x}"))
    return pairs


def _sharing_prefixes(pairs: DataFrame, prefixes: DataFrame, threshold: int) -> DataFrame:
    """The pairs that share as many prefix tokens as both sets ask for, and
    enough to link even if all that follows is shared."""
    known = prefixes.join(_nodes(pairs), "node", "left_semi").dropDuplicates(["node"])
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    rest = F.greatest(F.col("size_a") - F.size("tokens_a"), F.col("size_b") - F.size("tokens_b"))
    return (
        _with_sets(pairs, known)
        .where(shared >= F.least("share_a", "share_b"))
        .where(shared + rest >= _least_overlap(F.col("size_a") + F.col("size_b"), threshold))
        .select("a", "b")
    )


def _is_index(threshold: int) -> Column:
    """Whether the smaller of two sets that link can first meet the other here."""
    return F.col("place") <= F.col("size") - F.ceil(F.col("size") * 2 * threshold / (100 + threshold) - 1e-6)


def _meetings(prefixes: DataFrame, threshold: int) -> DataFrame:
    """The prefix tokens at which nodes that may link meet: token, node, size
    and place from 0."""
    basic = F.slice("tokens", F.lit(1), _basic_prefix(F.col("size"), threshold).cast("int"))
    postings = prefixes.select("node", "size", F.posexplode(basic).alias("place", "token"))
    # Every prefix token passes this shuffle. Columns that are alike in most
    # rows stand together, as they compress better so.
    shared = stored(
        postings.groupBy("token")
        .agg(
            F.max(_is_index(threshold)).alias("index"), F.min("size").alias("least"), F.max("size").alias("most"),
            F.count("*").alias("rows"), F.min("node").alias("lo"), F.max("node").alias("hi"),
        )
        .where("lo != hi and index").where((F.col("rows") > 2) | (F.col("least") * 100 >= F.col("most") * threshold))
        .select("token"),
        "shared",
    )
    return stored(
        postings.join(broadcast_if_small(shared, BROADCAST_ROWS), "token").select("token", "node", "size", "place").distinct(),
        "met",
    )


def _central_pairs(met: DataFrame, threshold: int) -> DataFrame:
    """Each node with the central node that it meets at the most tokens."""
    # The most central node has the token earliest, by its own length.
    early = (F.col("place") * 65535 / F.col("size")).cast("long").alias("early")
    central = met.groupBy("token").agg(F.min(F.struct(early, "node", "size", "place")).alias("c")).select("token", "c.*")
    return (
        met.alias("x").join(central.alias("y"), "token")
        .where("x.node != y.node").where(_can_match("x", "y", threshold))
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b")).count()
        .groupBy("a").agg(F.max(F.struct("count", "b")).alias("best")).select("a", "best.b")
    )


def _remaining_pairs(met: DataFrame, components: DataFrame, threshold: int) -> DataFrame:
    """All pairs of nodes in different components that may still link.

    Of two sets, the smaller one must hold a shared token in a shorter prefix.
    At each token, the largest component isn't paired with itself.
    """
    labelled = met.join(components, "node", "left").withColumn("label", F.coalesce("root", "node"))
    by_label = labelled.groupBy("token", "label").count()
    largest = (
        by_label.groupBy("token").agg(F.max(F.struct("count", "label")).alias("top"), F.count("*").alias("labels"))
        .where("labels > 1").select("token", F.col("top.label").alias("largest"))
    )
    rows = stored(
        labelled.join(largest, "token")
        .select("token", "node", "size", "place", "label", _is_index(threshold).alias("index"), (F.col("label") == F.col("largest")).alias("top")),
        "rest",
    )
    x, y = F.struct("x.size", "x.node"), F.struct("y.size", "y.node")
    return (
        rows.where("not top").alias("x").join(rows.alias("y"), "token")
        .where("x.label != y.label and (y.top or x.node < y.node)")
        .where(F.when(x < y, F.col("x.index")).otherwise(F.col("y.index")))
        .where(_can_match("x", "y", threshold))
        .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
    )
