"""Joining documents whose word shingles overlap, by prefixes under several token orders.

Two documents whose shingle sets have a Jaccard similarity of t or more share
at least one of the first (1 - t) n + 1 shingles of each, under any order of
all shingles that both follow.  The orders used here put the rarest shingles
first, so that shared boilerplate comes last; they differ in how they rank
equally rare ones.  Candidates must meet in the prefixes of every order before
their sets are compared.

A document with more than (1 - t) n shingles that no other one holds has no
partner.  Counting one hash class of the shingles shows that for most
documents at little cost; only the others are looked at in full.

Links are wanted for groups, so a shingle's holders are first compared with
one of them only.  What that leaves unconnected is then compared in full, so
large groups of near copies cost one comparison each and no link is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lendkpi.llm.components import connected_components
from lendkpi.llm.tables import bound_batches, small_side, stored
from lendkpi.llm.words import chunks, mix, shingle_hashes, split_words
from lendkpi.session import checkpointed

SHINGLE_WORDS = 4
PERCENT = 85
ORDERS = 3

_KIND = "n bigint, low bigint, high bigint, sample array<bigint>"


def _sets(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """Distinct shingle hashes of each text; a text of fewer words is one shingle, one without words has none."""
    out = []
    for part in chunks(texts):
        words = split_words(part)
        windows = shingle_hashes(words.hash, shingle)
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
            if b - a >= shingle:
                out.append(np.unique(windows[a : b - shingle + 1]))
            else:
                out.append(shingle_hashes(words.hash[a:b], b - a) if b > a else windows[:0])
    return out


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    values = np.concatenate([*arrays, np.empty(0, arrays[0].dtype if arrays else np.int64)])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, kind))


def sampled_share(percent: int) -> float:
    """Share of all shingles in the class counted first: well over the share that rules out any partner."""
    return min(1.0, (100 - percent) / 60)


def _sketcher(shingle: int, percent: int):
    below = np.uint64(int(sampled_share(percent) * (1 << 32)))

    @arrow_udf(_KIND)
    def sketch(texts: pa.Array) -> pa.Array:
        sets = _sets(texts, shingle)
        sums = [[int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (s, mix(s))] for s in sets]
        sample = [s[(s & np.uint64(0xFFFFFFFF)) < below].view(np.int64) for s in sets]
        columns = [[len(s) for s in sets], [a for a, _ in sums], [b for _, b in sums]]
        return pa.StructArray.from_arrays(
            [*(pa.array(c, pa.int64()) for c in columns), _lists(sample, pa.int64())], ["n", "low", "high", "sample"]
        )

    return sketch


def _set_reader(shingle: int):
    @arrow_udf("array<bigint>")
    def shingle_set(texts: pa.Array) -> pa.Array:
        return _lists([s.view(np.int64) for s in _sets(texts, shingle)], pa.int64())

    return shingle_set


def _prefix(percent: int) -> Column:
    """Shingles of a set of n among which any set similar enough has one too."""
    return F.col("n") - F.ceil(F.col("n") * percent / 100) + 1


def _may_have_partner(sets: DataFrame, tokens: str, percent: int) -> DataFrame:
    """Ids of the sets of which too few `tokens` are theirs alone to rule out a partner."""
    holders = sets.select("id", F.explode(tokens).alias("token")).groupBy("token")
    single = holders.agg(F.count("*").alias("holders"), F.min("id").alias("id")).where("holders = 1")
    alone = single.groupBy("id").agg(F.count("*").alias("alone"))
    few = F.coalesce("alone", F.lit(0)) < _prefix(percent)
    return sets.select("id", "n").join(alone, "id", "left").where(few).select("id").distinct()


def _prefixes(sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """Per document, the prefix tokens of each order that another document holds too: (id, n, ahead, prefix_0, ...).

    Tokens of one document alone come first; `ahead` counts them.  Where they fill the prefix, the
    document can have no partner and is left out.
    """
    tokens = sets.select("id", F.explode("tokens").alias("token"))
    shared = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    found = tokens.join(shared, "token").groupBy("id").agg(F.collect_list(F.struct("holders", "token")).alias("held"))
    found = found.join(sets.select("id", "n"), "id").withColumn("ahead", F.greatest(F.col("n") - F.size("held"), F.lit(0)))
    found = found.withColumn("take", (_prefix(percent) - F.col("ahead")).cast("int")).where("take > 0")

    def front(k: int) -> Column:
        rank = lambda x: F.struct(x["holders"], F.xxhash64(x["token"], F.lit(k)), x["token"].alias("token"))
        return F.slice(F.array_sort(F.transform("held", rank)), F.lit(1), F.col("take"))["token"]

    return found.select("id", "n", "ahead", *[front(k).alias(f"prefix_{k}") for k in range(orders)])


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether two sets can still be similar enough when the tokens ahead of their first common one are not shared."""
    na, nb = F.col(f"{a}.n"), F.col(f"{b}.n")
    common = F.least(na - F.col(f"{a}.place"), nb - F.col(f"{b}.place"))
    return 100 * common >= percent * (na + nb - common)


def _meeting(pairs: DataFrame, fronts: DataFrame, percent: int, orders: int) -> DataFrame:
    """The distinct pairs (a, b) whose sizes allow the similarity and whose prefixes meet under every further order."""
    held = [f"prefix_{k}" for k in range(1, orders)]
    sides = [
        fronts.select(F.col("id").alias(side), F.struct("n", *held).alias(f"of_{side}")) for side in ("a", "b")
    ]
    both = pairs.distinct().join(sides[0], "a").join(sides[1], "b")
    na, nb = F.col("of_a.n"), F.col("of_b.n")
    both = both.where(100 * F.least(na, nb) >= percent * F.greatest(na, nb))
    for name in held:
        both = both.where(F.arrays_overlap(f"of_a.{name}", f"of_b.{name}"))
    return both.select("a", "b")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets are similar enough."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("tokens").alias(f"set_{name}"))
    both = small_side(pairs).join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * common >= percent * (F.size("set_a") + F.size("set_b") - common)).select("a", "b")


def _similar_sets(sets: DataFrame, percent: int, orders: int) -> DataFrame:
    """Connected components (node, component) of the sets, given as id, n and tokens."""
    fronts = checkpointed(_prefixes(sets, percent, orders))

    def links_among(pairs: DataFrame) -> DataFrame:
        return checkpointed(_verified(_meeting(pairs, fronts, percent, orders), sets, percent))

    holders = fronts.select("id", "n", "ahead", F.posexplode("prefix_0").alias("pos", "token"))
    holders = holders.select("token", F.struct("id", "n", (F.col("ahead") + F.col("pos")).alias("place")).alias("x"))
    pivots = holders.groupBy("token").agg(F.min("x").alias("pivot"))
    starred = holders.join(pivots, "token").where((F.col("x.id") > F.col("pivot.id")) & _can_link("x", "pivot", percent))
    links = links_among(starred.select(F.col("x.id").alias("a"), F.col("pivot.id").alias("b")))
    components = connected_components(links)

    # Each pair still to compare has at least one side outside the component of its token's pivot.
    named = fronts.select("id").join(components, F.col("id") == F.col("node"), "left")
    named = checkpointed(named.select("id", F.coalesce("component", "id").alias("group")))
    mains = pivots.join(named, F.col("pivot.id") == F.col("id")).select("token", "pivot.id", F.col("group").alias("main"))
    mains = mains.withColumnRenamed("id", "main_id")
    grouped = holders.join(named, F.col("x.id") == F.col("id")).select("token", "x", "group")
    grouped = checkpointed(grouped.join(mains, "token"))
    outside = grouped.where("group <> main").select("token", F.col("x").alias("y"), F.col("group").alias("other_group"))
    rest = outside.join(grouped.where("x.id <> main_id"), "token").where(
        F.expr("group <> other_group AND (group = main OR x.id < y.id)") & _can_link("x", "y", percent)
    )
    more = links_among(rest.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    return components if more.isEmpty() else connected_components(links.unionByName(more))


def _repeated(rows: DataFrame, key: str) -> DataFrame | None:
    """The values of `key` that several rows have; None if there are none."""
    found = small_side(rows.groupBy(key).agg(F.count("*").alias("rows")).where("rows > 1").select(key))
    return None if found.isEmpty() else found


def group_similar(
    documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS, orders: int = ORDERS
) -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest doc_id that links reach.

    Two documents link when their sets of `shingle`-word shingles (ASCII
    letters in lower case) have a Jaccard similarity of `percent` % or more.  A
    text of fewer words is one shingle; a null or wordless text has none, links
    with nothing and is its own component.  Rows with the same doc_id and text
    count once for the links, and each gets its row in the result.
    """
    bound_batches(documents.sparkSession)
    documents = documents.select(F.col("doc_id").alias("id"), "text")
    sketches = documents.select("id", _sketcher(shingle, percent)("text").alias("s")).select("id", "s.*")
    with stored(sketches, "sketches") as kept:
        equal = ["n", "low", "high"]
        firsts = kept.where("n > 0").groupBy(*equal).agg(F.min("id").alias("first"))
        members = checkpointed(kept.select("id", *equal).join(firsts, equal, "left").select("id", "n", "first"))
        copies = small_side(members.where("id <> first").select("id"))
        several = kept.where("n > 0").join(copies, "id", "left_anti")
        wanted = small_side(_may_have_partner(several, "sample", percent))
    texts = documents.join(wanted, "id", "left_semi")
    if _repeated(members, "id") is not None:
        texts = texts.dropDuplicates(["id"])
    sets = texts.select("id", _set_reader(shingle)("text").alias("tokens"))
    with stored(sets.select("id", F.size("tokens").cast("bigint").alias("n"), "tokens"), "sets") as kept:
        wanted = small_side(_may_have_partner(kept, "tokens", percent))
        components = _similar_sets(kept.join(wanted, "id", "left_semi"), percent, orders)
    return members.join(components, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component", "first", "id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each group of similar ones: the one with the smallest doc_id, with its columns unchanged.

    Of several rows with that doc_id, one stays.
    """
    groups = checkpointed(group_similar(documents, percent, shingle).select("doc_id", "component_id"))
    dropped = groups.where("component_id <> doc_id").select("doc_id")
    kept = documents.join(small_side(dropped), "doc_id", "left_anti")
    repeated = _repeated(groups.where("component_id = doc_id"), "doc_id")
    if repeated is not None:
        once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
        kept = kept.join(repeated, "doc_id", "left_anti").unionByName(once)
    return kept.select(*[F.col(f"`{c}`") for c in documents.columns])
