"""Link documents whose sets of word n-grams have a high Jaccard similarity.

Candidates come from PartEnum signatures.  Two similar sets of about equal size
differ in few elements.  The element domain is cut into more groups of parts
than differences can spoil, and each set gets a signature for every choice of
parts of a group: similar sets always share one, others hardly ever.

Documents with equal sets count once.  Sets that share a signature meet in a
group, where short sketches and sizes rule out most pairs that are not similar.
What is left connects sets to small families.  Within families the texts
themselves are compared, in blocks of bounded size, with early exit for pairs
that are linked already.  So no link is missed, no list of pairs is ever made,
and a family of any size is spread over many tasks.

Sets and signatures are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.components import connected_components
from feedlens.llm.marks import possibly_among
from feedlens.llm.packing import packed, unpacked
from feedlens.llm.storage import stored
from feedlens.llm.words import mix, word_slices
from feedlens.sources.tables import read_table

PARTS = 3  # parts in a group
SPOILED = 1  # parts of a group that may differ
BLOCK_SETS = 10_000  # a family's sets are sent once for each of its blocks
BLOCK_BYTES = 8_000_000
LEAST_TASKS = 200  # small families are dealt over at least so many tasks
RUN_SHINGLES = 2_000_000  # shingles of the sets whose signatures travel together
SLICE_SHINGLES = 2_000_000  # signatures of so many shingles are compared at once
LEAST_SHARDS = 24  # beyond so many slices, several of them share a task
SHARD_SLICES = 8  # at most
SIGNATURE_BITS = 44  # chance collisions only add sets to compare


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The distinct hashed ``width``-word shingles of each text, sorted.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    factors = mix(np.arange(width, dtype=np.uint64), salt=width) | np.uint64(1)
    for part in word_slices(texts):
        rows = max(len(part.hashes) - width + 1, 0)
        shingles = np.zeros(rows, np.uint64)
        for i, factor in enumerate(factors):
            shingles += part.hashes[i:i + rows] * factor
        shingles = mix(shingles)
        for start, end in zip(part.bounds[:-1], part.bounds[1:], strict=True):
            if end - start >= width:
                ordered = np.sort(shingles[start:end - width + 1])
                yield ordered[np.append(True, ordered[1:] != ordered[:-1])]
            elif end > start:
                yield mix((part.hashes[start:end] * factors[:end - start]).sum(keepdims=True), salt=int(end - start))
            else:
                yield np.empty(0, np.uint64)


def set_hash(shingles: np.ndarray) -> int:
    """One signed number for a whole set."""
    return int(mix(mix(shingles, salt=9).sum(keepdims=True), salt=len(shingles)).view(np.int64)[0])


@cache
def size_bands(percent: int, size: int) -> tuple[tuple[int, int], ...]:
    """Number and largest allowed difference of the two size bands a set of ``size`` takes part in.

    A band ends where its smallest size could no longer be similar, so similar
    sets lie in the same band or in neighbouring ones.
    """
    number, first = 0, 1
    while first * 100 // percent < size:
        number, first = number + 1, first * 100 // percent + 1
    following = first * 100 // percent + 1
    ends = first * 100 // percent, following * 100 // percent
    return tuple((number + i, 2 * end * (100 - percent) // (100 + percent)) for i, end in enumerate(ends))


def signatures(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The PartEnum signatures of non-empty sets, and the position of the set each belongs to.

    Sets of at least ``percent`` similarity share a signature.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    shingles, owners = np.concatenate([np.empty(0, np.uint64), *sets]), np.repeat(np.arange(len(sets)), sizes)
    places, values = mix(shingles, salt=21), mix(shingles, salt=22)
    chosen = [list(c) for c in combinations(range(PARTS), PARTS - SPOILED)]
    bands = np.array([size_bands(percent, int(n)) for n in sizes], np.int64).reshape(-1, 2, 2)
    found, of_set = [], []
    for band, differences in (bands[:, i].T for i in (0, 1)):
        salts = mix(band.astype(np.uint64), salt=23)
        # Differences spoil at most differences // (SPOILED + 1) groups, so two groups are always good.
        groups = differences // (SPOILED + 1) + 2
        first = np.cumsum(groups) - groups
        part = (places % (groups * PARTS).astype(np.uint64)[owners]).astype(np.int64) + (first * PARTS)[owners]
        sums, filled = np.zeros(groups.sum() * PARTS, np.uint64), np.bincount(part, minlength=groups.sum() * PARTS)
        np.add.at(sums, part, values)
        sums, filled, of_group = sums.reshape(-1, PARTS), filled.reshape(-1, PARTS), np.repeat(np.arange(len(sets)), groups)
        content = np.stack([sums[:, c].sum(1) for c in chosen], 1)
        empty = np.stack([filled[:, c].sum(1) == 0 for c in chosen], 1)
        where = ((np.arange(len(content)) - first[of_group])[:, None] * len(chosen) + np.arange(len(chosen))).astype(np.uint64)
        # Of two good groups one has elements, unless the set leaves parts of two groups empty.
        sparse = np.bincount(of_group, empty.any(1), len(sets)) >= 2
        kept = (~empty | sparse[of_group][:, None]) & (differences > 0)[of_group][:, None]
        found.append(mix(mix(content + salts[of_group][:, None]) + where * np.uint64(0x9E3779B97F4A7C15))[kept])
        of_set.append(np.broadcast_to(of_group[:, None], kept.shape)[kept])
        # Sets that may not differ at all have one signature, for the whole set.
        whole = np.zeros(len(sets), np.uint64)
        np.add.at(whole, owners, values)
        equal = np.flatnonzero(differences == 0)
        found.append(mix(whole[equal] + salts[equal], salt=24))
        of_set.append(equal)
    return np.concatenate(found), np.concatenate(of_set)


def sketch(shingles: np.ndarray, words: int) -> np.ndarray:
    """Whether the number of shingles in each of 64 * ``words`` parts is odd, as bits; ``words`` is a power of two.

    Sets differ in at least as many shingles as their sketches in bits.
    """
    parts = (mix(shingles, salt=31) & np.uint64(words * 64 - 1)).astype(np.int64)
    return np.packbits((np.bincount(parts, minlength=words * 64) & 1).astype(np.uint8)).view(np.uint64)


def sketch_words(size: int) -> int:
    """Words of a sketch with at least one bit for each shingle."""
    return 1 << max((size - 1) // 64, 0).bit_length()


def folded(bits: np.ndarray, words: int) -> np.ndarray:
    """The shorter sketch of the same set."""
    while len(bits) > words:
        bits = bits[:len(bits) // 2] ^ bits[len(bits) // 2:]
    return bits


def document_sets(docs: DataFrame, width: int) -> DataFrame:
    """doc_id, hash of its shingle set (NULL without words), the set's size, and its sketch led by the size."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_hash(s) if len(s) else None, len(s), np.append(np.uint64(len(s)), sketch(s, sketch_words(len(s)))).tobytes())
                    for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([h for h, _, _ in sets], pa.int64()),
                                              pa.array([n for _, n, _ in sets], pa.int64()), pa.array([b for _, _, b in sets], pa.binary())],
                                             ["doc_id", "set", "n_shingles", "sketch"])

    number = F.lit(0).cast("long")
    schema = docs.select("doc_id", F.when(number == 1, number).alias("set"), number.alias("n_shingles"),
                         F.lit(b"").alias("sketch")).schema
    return docs.select("doc_id", "text").mapInArrow(describe, schema)


def candidate_groups(docs: DataFrame, width: int, percent: int, slices: int) -> DataFrame:
    """Groups (family, set) of sets such that sets sharing a signature are in one group.

    A group is named by its smallest set and holds all sets that share a
    signature of which that set is the smallest owner.  The signatures are cut
    into ``slices`` ranges.  They travel in sorted, compressed runs, and ranges
    that go to the same task share one list of sets, which would otherwise take
    more room than the signatures once there are many ranges.
    """
    together = min(max(slices // LEAST_SHARDS, 1), SHARD_SLICES)
    slices = -(-slices // together) * together

    def run(sets: dict[int, np.ndarray]) -> pa.RecordBatch:
        ids, (found, owners) = np.fromiter(sets, np.int64, len(sets)), signatures(list(sets.values()), percent)
        found >>= np.uint64(64 - SIGNATURE_BITS)
        order = np.argsort(found)
        found, owners = found[order], owners[order]
        bounds = np.searchsorted(found * np.uint64(slices) >> np.uint64(SIGNATURE_BITS), np.arange(slices + 1, dtype=np.uint64))
        rows = []
        for first in range(0, slices, together):
            cuts = bounds[first:first + together + 1]
            own, at = np.unique(owners[cuts[0]:cuts[-1]], return_inverse=True)
            rows.append((first // together, [packed(np.diff(found[a:b], prepend=np.uint64(0))) for a, b in pairwise(cuts)],
                         [packed(at[a - cuts[0]:b - cuts[0]]) for a, b in pairwise(cuts)], packed(ids[own])))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["shard", "steps", "owners", "ids"])

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, size = {}, 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                if len(shingles) and (key := set_hash(shingles)) not in sets:
                    sets[key] = shingles
                    size += len(shingles)
                if size >= RUN_SHINGLES:
                    yield run(sets)
                    sets, size = {}, 0
        if sets:
            yield run(sets)

    def meet(table: pa.Table) -> pa.Table:
        ids = [unpacked(x) for x in table.column("ids").to_pylist()]
        return pa.concat_tables([meet_slice(*(pc.list_element(table.column(c), i).to_pylist() for c in ("steps", "owners")), ids)
                                 for i in range(together)])

    def meet_slice(steps: list[bytes], owners: list[bytes], ids: list[np.ndarray]) -> pa.Table:
        found = np.concatenate([np.cumsum(unpacked(x)) for x in steps])
        sets = np.concatenate([own[unpacked(x)] for x, own in zip(owners, ids, strict=True)])
        order = np.argsort(found)
        found, sets = found[order], sets[order]
        first = np.flatnonzero(np.append(True, found[1:] != found[:-1])[:len(found)])
        family = np.repeat(np.minimum.reduceat(sets, first), np.diff(np.append(first, len(sets)))) if len(sets) else sets
        pairs = np.stack([family, sets], 1)[family != sets]
        pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
        return pa.table({"family": pairs[:, 0], "set": pairs[:, 1]})

    signed = docs.select("text").mapInArrow(sign, "shard long, steps array<binary>, owners array<binary>, ids binary")
    groups = stored(signed.groupBy("shard").applyInArrow(meet, "family long, set long").distinct(), "candidate-groups")
    return groups.unionByName(groups.select("family", F.col("family").alias("set")).distinct())


def sketch_distances(sketches: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function that counts the bits in which the sketch of one set differs from those of others.

    Each pair is compared in the longest form that both sketches have.  In a form
    made for much smaller sets half of all bits would be set, and all large sets look alike.
    """
    words = np.array([len(x) for x in sketches], np.int64)
    forms = {int(n): (np.cumsum(words >= n) - 1, np.stack([folded(x, n) for x in sketches if len(x) >= n])) for n in np.unique(words)}

    def distances(i: int, others: np.ndarray) -> np.ndarray:
        common = np.minimum(words[others], words[i])
        found = np.zeros(len(others), np.int64)
        for n in set(common.tolist()):
            place, bits = forms[n]
            chosen = common == n
            found[chosen] = np.bitwise_count(bits[place[others[chosen]]] ^ bits[place[i]]).sum(1)
        return found

    return distances


def linked_sets(sketches: list[np.ndarray], sizes: np.ndarray, side: np.ndarray, percent: int,
                similar: Callable[[int, int], bool] = lambda i, j: True) -> Iterator[tuple[int, int]]:
    """Pairs of positions with similar sets, enough of them to connect all that are linked.

    ``side`` is 0 or 1; if both occur, only pairs across sides are compared.
    Sketches rule out most pairs at once; ``similar`` decides on the others.
    """
    across = side.min(initial=0) != side.max(initial=0)
    label, distances = np.arange(len(sketches)), sketch_distances(sketches)
    for i in range(len(sketches) - 1):
        rest = np.arange(i + 1, len(sketches))
        most = (100 - percent) * (sizes[i] + sizes[rest]) // (100 + percent)
        open_ = (label[rest] != label[i]) & (np.abs(sizes[rest] - sizes[i]) <= most)
        if across:
            open_ &= side[rest] != side[i]
        rest, most = rest[open_], most[open_]
        for j in rest[distances(i, rest) <= most]:
            if label[j] != label[i] and similar(i, j):
                label[label == label[j]] = label[i]
                yield i, int(j)


def links_within(members: DataFrame, payload: DataFrame, on: str,
                 linked: Callable[[pa.Array, np.ndarray, np.ndarray], Iterator[tuple[int, int]]]) -> DataFrame:
    """(node, root) pairs that ``linked`` finds within families.

    ``members`` (family, set, weight and the column ``on``) is joined with
    ``payload`` (key, content) where ``on`` is the key.  Small families share tasks.  A large family
    is cut into blocks, with a task for each two blocks, and for each alone.
    ``linked`` gets the contents of a family's sets, their hashes and their sides.
    """
    members = stored(members, "family-members")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("weight") / BLOCK_BYTES)).cast("int")
    sizes = stored(members.groupBy("family").agg(blocks.alias("blocks"), F.sum("weight").alias("bytes")), "family-sizes")
    bins = LEAST_TASKS + int(sizes.where("blocks = 1").agg(F.sum("bytes")).first()[0] or 0) * 2 // BLOCK_BYTES
    tasks = F.when(F.col("blocks") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("family"), F.lit(bins)).alias("part"), F.lit(-1).alias("low"), F.lit(-1).alias("high")))
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.col("family").alias("part"), F.least(F.col("block"), other).alias("low"), F.greatest(F.col("block"), other).alias("high"))))
    placed = (members.join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
              .select(F.col(on).alias("at"), "set", "family", "block", F.explode(tasks).alias("task")))

    def compare(table: pa.Table) -> pa.Table:
        families, blocks, ids = (table.column(c).to_numpy() for c in ("family", "block", "set"))
        content, alone = table.column("content").combine_chunks(), table.column("task")[0].as_py()["low"] < 0
        order = np.lexsort((ids, families))
        nodes, roots = [], []
        for rows in np.split(order, np.flatnonzero(np.diff(families[order])) + 1):
            side = np.zeros(len(rows), int) if alone else (blocks[rows] != blocks[rows].min()).astype(int)
            for i, j in linked(content.take(pa.array(rows)), ids[rows], side):
                nodes.append(ids[rows[i]])
                roots.append(ids[rows[j]])
        return pa.table({"node": pa.array(nodes, pa.int64()), "root": pa.array(roots, pa.int64())})

    payload = possibly_among(payload, "key", members.select(on))
    return (payload.join(placed, F.col("key").eqNullSafe(F.col("at"))).select("task", "family", "set", "block", "content")
            .groupBy("task").applyInArrow(compare, "node long, root long"))


def likely_links(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, root) pairs that connect all similar sets of each group, and few others, judged by sketches and sizes."""
    def linked(content: pa.Array, ids: np.ndarray, side: np.ndarray) -> Iterator[tuple[int, int]]:
        raw = [np.frombuffer(x, np.uint64) for x in content.to_pylist()]
        return linked_sets([x[1:] for x in raw], np.array([x[0] for x in raw], np.int64), side, percent)

    weights = sets.select("set", F.length("sketch").alias("weight"))
    return links_within(groups.join(weights, "set"), sets.select(F.col("set").alias("key"), F.col("sketch").alias("content")), "set", linked)


def verified_links(docs: DataFrame, families: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, root) pairs of similar sets that connect all similar sets of each family."""
    def linked(content: pa.Array, ids: np.ndarray, side: np.ndarray) -> Iterator[tuple[int, int]]:
        found = list(shingle_sets(content, width))
        # Rows of other documents with the same doc_id are not the member.
        right = np.array([i for i, (s, h) in enumerate(zip(found, ids, strict=True)) if len(s) and set_hash(s) == h], np.int64)
        right = right[np.append(True, ids[right][1:] != ids[right][:-1])[:len(right)]]
        found = [found[i] for i in right]
        sizes = np.array([len(s) for s in found], np.int64)

        def similar(i: int, j: int) -> bool:
            small, large = sorted((found[i], found[j]), key=len)
            common = int((np.append(large, 0)[np.searchsorted(large, small)] == small).sum())
            return 100 * common >= percent * (len(small) + len(large) - common)

        for i, j in linked_sets([sketch(s, sketch_words(len(s))) for s in found], sizes, side[right], percent, similar):
            yield int(right[i]), int(right[j])

    members = families.join(sets.select("set", "member", (8 * F.col("size")).alias("weight")), "set")
    return links_within(members, docs.select(F.col("doc_id").alias("key"), F.col("text").alias("content")), "member", linked)


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of word shingles.

    Two documents are linked if 100 * common >= percent * union of their
    distinct ``width``-word shingles (A-Z as a-z).  Returns doc_id, n_shingles
    and ``component_id``, the smallest doc_id that links lead to, the own one
    included.  Documents without words are linked with nothing.
    """
    described = stored(document_sets(docs, width), "document-sets")
    sets = stored(described.where("set IS NOT NULL").groupBy("set").agg(
        F.min("doc_id").alias("member"), F.max("n_shingles").alias("size"), F.max("sketch").alias("sketch")), "distinct-sets")
    slices = (sets.agg(F.sum("size")).first()[0] or 0) // SLICE_SHINGLES + 1
    likely = connected_components(likely_links(candidate_groups(docs, width, percent, slices), sets, percent))
    families = likely.unionByName(likely.select(F.col("root").alias("node"), "root").distinct())
    linked = connected_components(verified_links(
        docs, families.select(F.col("node").alias("set"), F.col("root").alias("family")), sets, width, percent))
    # One row per set: its component, named by the smallest document in it.
    sets = sets.join(linked.withColumnRenamed("node", "set"), "set", "left").select("set", "member", F.coalesce("root", "set").alias("root"))
    names = sets.groupBy("root").agg(F.min("member").alias("component_id"))
    named = sets.join(names, "root").select(F.col("set").alias("of_set"), "component_id")
    return described.join(named, F.col("set") == F.col("of_set"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents grouped by three-word shingles of at least 90 percent similarity."""
    return similar_documents(read_table(spark, tables_dir, "documents"), width=3, percent=90)
