"""Groups of nearly equal vectors, found by refining a neighbour graph.

Every vector keeps a short list of its most similar vectors.  First lists come
from sorting all vectors by random-hyperplane codes, several times over, and
comparing those that stand together.  Then neighbours of neighbours are
compared, round by round, until hardly any list improves (NN-descent).  Vectors
travel as one byte per component for this; links are confirmed in double
precision.

A list that holds links alone is saturated: it may be too short for all links
of its vector.  Such lists are enlarged to everything their links lead to.
Within such a group, vectors close enough to the middle surely link with each
other, so only the others are compared, in blocks of bounded size.

A bounded sample of vectors is compared with all others to audit how many links
the graph led to; while too few, lists grow and refinement goes on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendkpi.llm.components import connected_components
from lendkpi.session import checkpointed

LEAST_COSINE = 0.9
NEIGHBOURS = 6
ORDERS = 4
ROUNDS = 6
#: Rounds end when fewer than this share of the lists improves.
SETTLED = 0.02
#: Vectors compared with all others to audit the graph, and the share of their links that it must lead to.
AUDITED = 400
LEAST_RECALL = 0.97
#: How far a cosine of byte vectors may be off, as far as candidates go.
ROUNDING = 0.02
BLOCK = 512
PLANES = 60


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """Vectors of length 1 in doubles as (id, unit), for those that can link.

    Left out are null and zero vectors, those with null or non-finite
    components, those of another dimension than most, and rows without id.
    Repeated ids count once.
    """
    usual = vectors.agg(F.mode(F.size("embedding"))).first()[0]

    def scale(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            most = np.abs(x).max(axis=1)
            x, ids = x[(most > 0) & (most < np.inf)], batch.column(0).filter(pa.array((most > 0) & (most < np.inf)))
            # Scaled by the largest component first, so that squares neither vanish nor overflow.
            x = x / np.abs(x).max(axis=1, keepdims=True)
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            bounds = np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(bounds, x.ravel())], ["id", "unit"])

    usable = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") == (usual or 0)) & (F.size("embedding") > 0))
    doubles = usable.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("x"))
    return doubles.mapInArrow(scale, "id long, unit array<double>").dropDuplicates(["id"])


def _matrix(lists: pa.Array) -> np.ndarray:
    """Arrays of one length as rows; null components become NaN."""
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False).reshape(len(lists), -1)


def _from_bytes(codes: pa.Array) -> np.ndarray:
    """Byte vectors as rows of length 1."""
    rows = np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _byte_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            x = _matrix(batch.column(1))
            codes = np.rint(x * (127 / np.abs(x).max(axis=1, keepdims=True))).astype(np.int8)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([c.tobytes() for c in codes], pa.binary())], ["id", "code"])


def _best(rows: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The k most similar others of every row, as (id, other id, cosine)."""
    for start in range(0, len(rows), BLOCK):
        part, own = rows[start : start + BLOCK], ids[start : start + BLOCK]
        if len(part) > 1:
            cosine = part @ part.T
            np.fill_diagonal(cosine, -2)
            most = min(k, len(part) - 1)
            top = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
            yield np.repeat(own, most), own[top].ravel(), np.take_along_axis(cosine, top, axis=1).ravel()


EDGES = "a long, b long, cosine float"


def _edges(parts) -> Iterator[pa.RecordBatch]:
    for a, b, cosine in parts:
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine.astype(np.float32))], ["a", "b", "cosine"])


def first_neighbours(codes: DataFrame, k: int, seed: int) -> DataFrame:
    """Edges between vectors that stand within one block of an order by random-hyperplane code."""

    def sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = _from_bytes(batch.column(1))
            planes = np.random.default_rng(seed).standard_normal((ORDERS, rows.shape[1], PLANES)).astype(np.float32)
            for order in range(ORDERS):
                signs = (rows @ planes[order] > 0).astype(np.int64)
                key = signs @ (np.int64(1) << np.arange(PLANES, dtype=np.int64)[::-1]) + (order << PLANES)
                yield pa.RecordBatch.from_arrays([pa.array(key), *batch.columns], ["key", "id", "code"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield from _edges(_best(_from_bytes(batch.column(1)), batch.column(0).to_numpy(), k))

    keyed = codes.mapInArrow(sort_keys, "key long, id long, code binary")
    # The id splits equal keys, so copies of one vector never crowd a single part.
    ordered = keyed.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ordered.select("id", "code").mapInArrow(compare, EDGES)


def best_lists(edges: DataFrame, k: int) -> DataFrame:
    """The k most similar neighbours of every vector, as (id, near: array of cosine and neighbour)."""
    found = F.collect_set(F.struct((-F.col("cosine")).alias("far"), F.col("b").alias("to")))
    return edges.groupBy(F.col("a").alias("id")).agg(F.slice(F.array_sort(found), 1, k).alias("near"))


def neighbours_of_neighbours(codes: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Better edges among the neighbours of each vector whose list has changed, in either direction.

    At most `k` vectors that name another as neighbour are gathered with it;
    which ones follows from a hash.  This bounds each comparison, and links that
    it misses belong to saturated lists, which are enlarged later.
    """
    edges = lists.select("id", "changed", F.explode("near.to").alias("to"))
    back = edges.where("changed").select(F.col("to").alias("at"), F.col("id").alias("member"))
    turn = Window.partitionBy("at").orderBy(F.xxhash64("member", "at"))
    back = back.withColumn("turn", F.row_number().over(turn)).where(F.col("turn") <= k).drop("turn")
    forth = edges.where("changed").select(F.col("id").alias("at"), F.col("to").alias("member"))
    own = lists.where("changed").select(F.col("id").alias("at"), F.col("id").alias("member"))
    worst = F.when(F.size("near") >= k, -F.element_at("near", -1)["far"]).otherwise(-1.0).cast("float")
    known = codes.join(lists.select("id", worst.alias("worst")), "id", "left")
    members = forth.unionByName(back).unionByName(own).distinct().join(known, F.col("member") == F.col("id"))
    gathered = members.groupBy("at").agg(F.collect_list(F.struct("member", "worst", "code")).alias("m"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            sizes = np.diff(groups.offsets.to_numpy())
            if not sizes.sum():
                continue
            items = groups.flatten()
            ids = items.field(0).to_numpy()
            worst = items.field(1).fill_null(-1.0).to_numpy(zero_copy_only=False)
            rows = _from_bytes(items.field(2))
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes[sizes > 1]):
                at = starts[sizes == size][:, None] + np.arange(size)
                near = rows[at]
                cosine = near @ near.transpose(0, 2, 1)
                better = (cosine > worst[at][:, :, None]) & ~np.eye(size, dtype=bool)
                group, a, b = np.nonzero(better)
                yield from _edges([(ids[at[group, a]], ids[at[group, b]], cosine[group, a, b])])

    return gathered.select("m").mapInArrow(compare, EDGES).distinct()


def refine(codes: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """Rounds of comparing neighbours of neighbours, until hardly any list improves."""
    total = lists.count()
    for _ in range(ROUNDS):
        better = neighbours_of_neighbours(codes, lists, k)
        old = lists.select(F.col("id").alias("a"), F.inline("near")).select("a", F.col("to").alias("b"), (-F.col("far")).alias("cosine"))
        merged = best_lists(old.unionByName(better), k).withColumnRenamed("near", "now")
        lists = checkpointed(
            merged.join(lists.select("id", "near"), "id", "left").select(
                "id", F.col("now").alias("near"), (~F.col("now.to").eqNullSafe(F.col("near.to"))).alias("changed")
            )
        )
        if lists.where("changed").count() <= SETTLED * total:
            break
    return lists


def _cosine(a: str | Column, b: str | Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)


def confirmed_links(units: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Neighbours whose cosine in double precision reaches `least`, as (a, b)."""
    close = lists.select("id", F.inline("near")).where(-F.col("far") >= least - ROUNDING)
    pairs = close.select(F.least("id", "to").alias("a"), F.greatest("id", "to").alias("b")).distinct()
    left, right = (units.select(F.col("id").alias(c), F.col("unit").alias(f"unit_{c}")) for c in "ab")
    return pairs.join(left, "a").join(right, "b").where(_cosine("unit_a", "unit_b") >= least).select("a", "b")


def count_links(units: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Exact number of links of every vector within its group, as (id, component, n_links).

    Two vectors within half the widest angle of their group's middle surely
    link.  Only vectors further out are compared, each with its whole group, in
    blocks of at most some thousands of vectors.
    """
    near = math.cos(math.acos(least) / 2 - 1e-6)
    placed = units.join(groups.select(F.col("node").alias("id"), "component"), "id")
    middle = placed.groupBy("component").agg(
        F.count("*").alias("size"), vector_to_array(Summarizer.mean(array_to_vector("unit"))).alias("middle")
    )
    length = F.sqrt(_cosine("middle", "middle"))
    placed = checkpointed(
        placed.join(middle, "component").select(
            "id", "component", "size", "unit", (_cosine("unit", "middle") >= near * length).alias("inner")
        )
    )
    inner = placed.where("inner").groupBy("component").agg(F.count("*").alias("n_inner"))
    sure = placed.where("inner").join(inner, "component").select("id", "component", (F.col("n_inner") - 1).alias("n"))
    return (
        sure.unionByName(_links_of_outer(placed, least))
        .groupBy("id", "component")
        .agg(F.sum("n").cast("bigint").alias("n_links"))
    )


def _links_of_outer(placed: DataFrame, least: float, block: int = 4 * BLOCK) -> DataFrame:
    """Links between vectors away from their group's middle and the whole group, counted for both sides."""
    outer = placed.where("NOT inner").groupBy("component").agg(F.count("*").alias("n_outer"))
    parts = lambda n: F.ceil(F.col(n) / block)
    dealt = placed.join(outer, "component")
    part = lambda n: F.pmod(F.xxhash64("id"), parts(n))
    rest = dealt.select(
        "component", part("size").alias("i"), F.explode(F.sequence(F.lit(0), parts("n_outer") - 1)).alias("j"),
        "id", "unit", "inner", F.lit(False).alias("asks"),
    )
    asking = dealt.where("NOT inner").select(
        "component", F.explode(F.sequence(F.lit(0), parts("size") - 1)).alias("i"), part("n_outer").alias("j"),
        "id", "unit", "inner", F.lit(True).alias("asks"),
    )

    def count(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_numpy()
        unit = _matrix(group.column("unit").combine_chunks())
        ids, inner = group.column("id").to_numpy(), group.column("inner").to_numpy()
        linked = (unit[asks] @ unit[~asks].T >= least) & (ids[asks][:, None] != ids[~asks])
        # An inner vector is never asked about itself, so its outer links are counted from this side.
        n = np.concatenate([linked.sum(axis=1), np.where(inner[~asks], linked.sum(axis=0), 0)])
        return pa.table({"id": np.concatenate([ids[asks], ids[~asks]]), "component": np.repeat(group.column("component").to_numpy()[:1], len(n)), "n": n})

    return rest.unionByName(asking).groupBy("component", "i", "j").applyInArrow(count, "id long, component long, n long")


def audited_recall(units: DataFrame, groups: DataFrame, least: float) -> float:
    """Share of the links of a bounded sample of vectors whose both ends the graph put in one group."""
    sample = units.orderBy(F.xxhash64("id")).limit(AUDITED).collect()
    if not sample:
        return 1.0
    ids, asked = np.array([r.id for r in sample]), np.array([r.unit for r in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = np.nonzero(asked @ _matrix(batch.column(1)).T >= least)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(batch.column(0).to_numpy()[b])], ["a", "b"])

    links = units.mapInArrow(compare, "a long, b long").where("a <> b")
    of = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))
    both = links.join(of("a"), "a", "left").join(of("b"), "b", "left")
    met = F.coalesce(F.col("group_a") == F.col("group_b"), F.lit(False))
    row = both.agg(F.count("*").alias("n"), F.count_if(met).alias("found")).first()
    return row.found / row.n if row.n else 1.0


def group_near_vectors(vectors: DataFrame, least: float = LEAST_COSINE, neighbours: int = NEIGHBOURS, seed: int = 7) -> DataFrame:
    """Per vector: vec_id, n_links, component_id and whether it is kept as its group's representative.

    Two vectors link when their cosine is at least `least`.  `component_id` is the
    smallest vec_id that links lead to, the vector's own included; that vector
    is kept.  Vectors that are null, zero, of an unusual dimension or hold null
    or non-finite components link with nothing, as do rows without vec_id,
    which are kept.  Repeated rows of one vec_id count as one vector, and each
    gets its result.  An empty table stays empty.
    """
    units = checkpointed(unit_vectors(vectors))
    codes = checkpointed(units.mapInArrow(_byte_codes, "id long, code binary"))
    k = neighbours
    lists = checkpointed(best_lists(first_neighbours(codes, k, seed), k).withColumn("changed", F.lit(True)))
    while True:
        lists = refine(codes, lists, k)
        groups = checkpointed(connected_components(confirmed_links(units, lists, least)))
        if k >= 8 * neighbours or audited_recall(units, groups, least) >= LEAST_RECALL:
            break
        k, seed = 2 * k, seed + 1
        old = lists.select(F.col("id").alias("a"), F.inline("near")).select("a", F.col("to").alias("b"), (-F.col("far")).alias("cosine"))
        lists = checkpointed(best_lists(old.unionByName(first_neighbours(codes, k, seed)), k).withColumn("changed", F.lit(True)))
    counted = count_links(units, groups, least).withColumnRenamed("id", "vec_id")
    component = F.coalesce("component", "vec_id")
    return (
        vectors.select("vec_id")
        .join(counted, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            component.alias("component_id"),
            F.col("vec_id").eqNullSafe(component).alias("kept"),
        )
    )
