"""Documents whose sets of word n-grams are similar, joined exactly by partitioning the universe of n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tictrail.llm.blocks import (
    ASKED,
    BLOCK,
    BLOCK_BYTES,
    BUCKET_BYTES,
    KEY,
    LEAST_BUCKETS,
    Question,
    answered,
    frequency,
    in_blocks,
    seen_twice,
    texts,
)
from tictrail.llm.hashing import RunHashes, mix, runs, slices, word_hashes, words
from tictrail.llm.repeated_words import apart
from tictrail.session import shared_dir

#: Words of a shingle, and the least similarity (intersection over union) of linked sets, in hundredths.
SHINGLE, SIMILARITY = 5, 75
#: Segments of the universe for each member of the largest set of a size band.
SEGMENTS = 0.5
#: Rounds in which each document is compared with one central document before all open pairs are.
HUB_ROUNDS = 2
#: Tasks over which the keys of one component are spread.
SHARES = 16


def shingle_sets(table: pa.Table, shingle: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: the first text, the distinct shingle hashes, and where each text's begin (and the last's end)."""
    _, raw, bounds = texts(table)
    lower = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    for a, b in slices(np.diff(bounds), 1 << 20):
        data, within = apart(lower[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a])
        start, end = words(data)
        of_text = np.searchsorted(start, within)
        sizes = np.diff(of_text)
        hashes = RunHashes(word_hashes(data, start, end))
        number = np.where(sizes >= shingle, sizes - shingle + 1, np.minimum(sizes, 1))
        first = runs(of_text[:-1], of_text[:-1] + number)
        text = np.repeat(np.arange(b - a), number)
        found = hashes.of(first, first + np.minimum(sizes, shingle)[text])
        order = np.lexsort((found, text))
        found, text = found[order], text[order]
        new = np.ones(len(found), bool)
        new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
        yield a, found[new], np.searchsorted(text[new], np.arange(b - a + 1))


def signatures(members: np.ndarray, bounds: np.ndarray, similarity: int) -> tuple[np.ndarray, ...]:
    """Signatures of sets: for each its set, its cut of the universe, how many of that cut decide, and its value.

    A band holds the pairs whose larger set has from 2^j to 2^(j+1) - 1
    members, and cuts the universe into segments.  If two sets differ in at
    most d members, at most d segments differ.  So of the filled segments of a
    set with more than d of them, ordered from rare to frequent, the first
    d + 1 contain one that the other set shares, and by the same order it is
    among the first d + 1 of that set too.  A set with too few filled segments
    is cut again more finely, until one of the two has enough.
    """
    sizes = np.diff(bounds)
    most = sizes * 100 // similarity
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    band = np.frexp(np.maximum(sizes, 1))[1] - 1
    for up in (0, 1):
        level = band + up
        active = np.flatnonzero((sizes > 0) & (most >= (1 << level)))
        fineness = 0
        while len(active):
            largest = (2 << level[active]) - 1
            other = np.minimum(largest, most[active])
            differ = (sizes[active] + other) * (100 - similarity) // (100 + similarity)
            segments = (np.ceil(SEGMENTS * largest).astype(np.int64) + 1) << fineness
            base = np.cumsum(segments) - segments
            of_set = np.repeat(np.arange(len(active)), sizes[active])
            values = mix(members[runs(bounds[active], bounds[active + 1])] + np.uint64(0x51ED27 * (fineness + 1)))
            place = base[of_set] + (values % segments[of_set].astype(np.uint64)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            place = place[order]
            cuts = np.flatnonzero(np.diff(place, prepend=-1))
            sums = np.add.reduceat(values[order], cuts) if len(cuts) else values[:0]
            place, owner = place[cuts], of_set[order][cuts]
            salt = (level[active][owner] * 64 + fineness).astype(np.uint64) << np.uint64(40)
            out.append((active[owner], differ[owner] + 1, mix(sums + mix(salt + (place - base[owner]).astype(np.uint64)))))
            filled = np.bincount(owner, minlength=len(active))
            active, fineness = active[filled <= differ], fineness + 1
    cut = np.repeat(np.arange(len(out)), [len(o[0]) for o in out])
    owner, number, value = (np.concatenate([o[i] for o in out]) for i in range(3))
    return owner, cut, number, value


def _candidates(docs: DataFrame, shingle: int, similarity: int) -> tuple[DataFrame, DataFrame]:
    """One row per document with its set's size and hash; and the distinct sets that may have a partner."""
    blocked, n_blocks, n_buckets = in_blocks(docs, ["doc_id", "text"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch]).sort_by(KEY)
            sizes, sums = [], []
            for _, members, bounds in shingle_sets(table, shingle):
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(members + np.uint64(1)))])
                sizes.append(np.diff(bounds))
                sums.append(mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64))
            columns = [table["doc_id"].combine_chunks(), table[KEY].combine_chunks()]
            columns += [pa.array(np.concatenate([*x, np.zeros(0, np.int64)]), pa.int64()) for x in (sizes, sums)]
            columns = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in columns]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", KEY, "n_shingles", "_set"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    described = (
        blocked.select("doc_id", "text", KEY)
        .mapInArrow(describe, f"doc_id {id_type}, {KEY} long, n_shingles long, _set long")
        .checkpoint()
    )
    # Equal sets are one from here on, told by the row with the least key.
    chosen = described.where("n_shingles > 0").groupBy("_set", "n_shingles").agg(F.min(KEY).alias("_bucket"))
    chosen = chosen.select(
        F.pmod("_bucket", F.lit(n_blocks)).cast("long").alias(BLOCK),
        "_bucket",
        F.lit(0).alias("_step"),
        F.lit(b"").cast("binary").alias("_data"),
    )
    by_block = blocked.groupBy(BLOCK)

    def sets_of(table: pa.Table, known: pa.Table) -> Iterator[tuple]:
        """Keys, members, bounds, and signatures of the chosen rows of a block, slice by slice."""
        wanted = known.filter(pa.compute.equal(known["_step"], 0))["_bucket"]
        table = table.filter(pa.compute.is_in(table[KEY], wanted)).sort_by(KEY)
        keys = table[KEY].to_numpy()
        for first, members, bounds in shingle_sets(table, shingle):
            yield keys[first : first + len(bounds) - 1], members, bounds, signatures(members, bounds, similarity)

    def question(parts: list[tuple]) -> Question:
        values = np.concatenate([*(p[3][3] for p in parts), np.zeros(0, np.uint64)])
        return Question(values[:, None], n_buckets, halved=True)

    def ask(table: pa.Table, known: pa.Table) -> pa.Table:
        block = table[BLOCK][0].as_py() if len(table) else 0
        return question(list(sets_of(table, known))).rows(block, 1)

    def choose(table: pa.Table, known: pa.Table) -> pa.Table:
        parts = list(sets_of(table, known))
        times = question(parts).answers(known, 1)
        at = 0
        out = {"key": [], "n": [], "members": [], "signatures": []}
        for keys, members, bounds, (owner, cut, number, value) in parts:
            own = times[at : at + len(value)]
            at += len(value)
            order = np.lexsort((value, own, cut, owner))
            owner, cut, number, value, own = (x[order] for x in (owner, cut, number, value, own))
            new = (np.diff(owner, prepend=-1) != 0) | (np.diff(cut, prepend=-1) != 0)
            starts = np.flatnonzero(new)
            place = np.arange(len(cut)) - np.repeat(starts, np.diff(np.append(starts, len(cut))))
            shared = (place < number) & (own > 1)
            for i in np.unique(owner[shared]).tolist():
                a, b = np.searchsorted(owner, [i, i + 1])
                out["key"].append(int(keys[i]))
                out["n"].append(int(bounds[i + 1] - bounds[i]))
                out["members"].append(members[bounds[i] : bounds[i + 1]].view(np.int64))
                out["signatures"].append(value[a:b][shared[a:b]].view(np.int64))
        types = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        return pa.table({k: pa.array(v, t) for (k, v), t in zip(out.items(), types, strict=True)})

    asked = by_block.cogroup(chosen.groupBy(BLOCK)).applyInArrow(ask, ASKED)
    known = chosen.unionByName(answered(asked, 1, frequency, np.uint32))
    schema = "key long, n long, members array<long>, signatures array<long>"
    return described, by_block.cogroup(known.groupBy(BLOCK)).applyInArrow(choose, schema).checkpoint()


def parities(members: np.ndarray, bounds: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """For each set, bits that tell whether an odd number of its members falls on them.

    Two such sketches of one length differ in no more bits than the sets do in
    members.  There are 2 to 4 bits for each member counted in `sizes`, in whole
    words of 64, so sizes less than twice apart have equal or doubled lengths.
    """
    n_words = np.maximum(1, 1 << np.frexp(np.maximum(sizes, 1) / 32 - 1e-9)[1].clip(0)).astype(np.int64)
    ends = np.cumsum(n_words)
    of_set = np.repeat(np.arange(len(sizes)), np.diff(bounds))
    bit = (mix(members + np.uint64(0xB175)) % (64 * n_words[of_set]).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(64 * (ends - n_words)[of_set] + bit, minlength=64 * int(n_words.sum())) & 1
    return np.split(np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64), ends[:-1]) if len(sizes) else []


def folded(parity: np.ndarray) -> np.ndarray:
    """The sketch of half the length; none if there is only one word."""
    half = len(parity) // 2
    return parity[:half] ^ parity[half : 2 * half]


def _promising(sets: DataFrame, similarity: int) -> DataFrame:
    """The sets where a link is possible, with `common`, the number of their members that another set holds too.

    No intersection is larger than `common`, which settles most sets that
    share a passage, or a family of copies, without being similar enough.
    From here on `members` holds only those in common; `parity` is their sketch
    and `folded` the one of half the length.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    volume = sets.agg(F.sum("n")).first()[0] or 0
    n_blocks, n_buckets = max(parts, 8 * volume // BLOCK_BYTES), max(LEAST_BUCKETS, 8 * volume // BUCKET_BYTES)
    by_block = sets.withColumn(BLOCK, F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("long")).groupBy(BLOCK)

    def question(table: pa.Table) -> Question:
        members = pa.concat_arrays([c.flatten() for c in table["members"].chunks] or [pa.array([], pa.int64())])
        return Question(members.to_numpy(zero_copy_only=False).view(np.uint64)[:, None], n_buckets, halved=True)

    def ask(table: pa.Table) -> pa.Table:
        return question(table.sort_by("key")).rows(table[BLOCK][0].as_py(), 1)

    def count(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        held = question(table).answers(answers, 1).astype(bool)
        n = table["n"].to_numpy()
        ends = np.cumsum(n)
        shared = np.concatenate([[0], np.cumsum(held)])
        common = shared[ends] - shared[ends - n]
        chosen = 100 * common >= similarity * n
        members = pa.concat_arrays([c.flatten() for c in table["members"].chunks] or [pa.array([], pa.int64())])
        members = members.to_numpy(zero_copy_only=False)[held & np.repeat(chosen, n)]
        bounds = np.concatenate([[0], np.cumsum(common[chosen])])
        sketches = parities(members.view(np.uint64), bounds, n[chosen])
        longs = pa.list_(pa.int64())
        table = table.filter(pa.array(chosen))
        return pa.table(
            {
                "key": table["key"],
                "n": table["n"],
                "members": pa.array(np.split(members, bounds[1:-1]) if len(table) else [], longs),
                "signatures": table["signatures"],
                "common": pa.array(common[chosen], pa.int64()),
                "parity": pa.array(sketches, longs),
                "folded": pa.array([folded(p) for p in sketches], longs),
            }
        )

    answers = answered(by_block.applyInArrow(ask, ASKED), 1, seen_twice, np.uint32)
    schema = "key long, n long, members array<long>, signatures array<long>, common long, parity array<long>, folded array<long>"
    return by_block.cogroup(answers.groupBy(BLOCK)).applyInArrow(count, schema).checkpoint()


def _possible(n: str, common: str, other_n: str, other_common: str, similarity: int) -> Column:
    """Whether two sets can be similar enough, by their sizes and common members."""
    most = F.least(common, other_common)
    return 100 * most >= similarity * (F.col(n) + F.col(other_n) - most)


def _differing(parity: str, folded: str, other_parity: str, other_folded: str) -> Column:
    """The number of bits in which the sketches of two sets differ; 0 if their lengths are too far apart."""
    bits = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return (
        F.when(F.size(parity) == F.size(other_parity), bits(parity, other_parity))
        .when(F.size(folded) == F.size(other_parity), bits(folded, other_parity))
        .when(F.size(parity) == F.size(other_folded), bits(parity, other_folded))
        .otherwise(0)
    )


def _compared(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """The pairs (a, b) with the size of their intersection and whether they are similar enough."""
    of = lambda x: sets.select(F.col("key").alias(x), F.col("n").alias(f"_n{x}"), F.col("members").alias(f"_m{x}"))
    both = pairs.join(of("a"), "a").join(of("b"), "b")
    common = F.size(F.array_intersect("_ma", "_mb"))
    similar = 100 * common >= similarity * (F.col("_na") + F.col("_nb") - common)
    return both.select("a", "b", common.cast("long").alias("inside"), similar.alias("similar")).checkpoint()


def components(links: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """(key, component): the least key reachable from each key of the links (a, b).

    `start` may give components known so far; keys without links keep them.
    Each round takes the least component among the neighbours and then that
    component's own, so long chains shrink quickly.
    """
    both = links.union(links.select("b", "a")).distinct().checkpoint()
    now = both.select(F.col("a").alias("key")).distinct().withColumn("component", F.col("key"))
    if start is not None:
        edges = start.where("key <> component").select(F.col("key").alias("a"), F.col("component").alias("b"))
        both = both.union(edges).union(edges.select("b", "a")).distinct().checkpoint()
        now = both.select(F.col("a").alias("key")).distinct().withColumn("component", F.col("key"))
    shares = F.array(*map(F.lit, range(SHARES)))
    while True:
        near = both.join(now, both["b"] == now["key"]).groupBy(F.col("a").alias("key")).agg(F.min("component").alias("_near"))
        step = now.join(near, "key").select("key", F.least("component", "_near").alias("_to"), F.col("component").alias("_was"))
        # Only components that moved themselves matter; each is sent to several tasks, as most keys may share one.
        above = step.where("_to < key").select(F.col("key").alias("_k"), F.col("_to").alias("_above"), F.explode(shares).alias("_share"))
        share = F.pmod(F.xxhash64("key"), F.lit(SHARES)).cast("int")
        new = step.join(above, (F.col("_to") == F.col("_k")) & (share == F.col("_share")), "left").select(
            "key", F.least("_to", F.coalesce("_above", "_to")).alias("component"), "_was"
        ).checkpoint()
        now = new.select("key", "component")
        if new.where("component <> _was").isEmpty():
            return now


def _groups(sets: DataFrame, similarity: int) -> DataFrame:
    """(key, component) of all sets that are linked with another one."""
    rarity = (1 - F.col("common") / F.col("n")).alias("rarity")
    held = sets.select("key", "n", "common", rarity, F.explode("signatures").alias("signature"))
    spark = sets.sparkSession
    known = spark.createDataFrame([], "key long, component long")
    tests = []
    for _ in range(HUB_ROUNDS):
        # In a family of copies, the original has the fewest members of its own; nearly all copies are linked with it.
        now = held.join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
        best = now.groupBy("signature", "component").agg(F.min(F.struct("rarity", "key", "n", "common")).alias("hub"))
        two = best.groupBy("signature").agg(
            F.min(F.struct("hub", "component")).alias("one"), F.max("component").alias("_most"), F.min("component").alias("_least")
        )
        two = two.where("_most <> _least").select("signature", "one")
        near = now.join(two, "signature").where("component <> one.component").where(
            _possible("n", "common", "one.hub.n", "one.hub.common", similarity)
        )
        pairs = near.groupBy(F.col("key").alias("a")).agg(F.min("one.hub").alias("_hub")).select("a", F.col("_hub.key").alias("b"))
        tests.append(_compared(pairs, sets, similarity))
        known = components(tests[-1].where("similar").select("a", "b"), known)
    # What is left: pairs under one signature that no chain of links connects yet.  One of the two is outside the
    # largest component there, so the many members of a family are compared with those outside it, not with each other.
    sizes = known.groupBy("component").agg(F.count("*").alias("_size"))
    now = held.join(known, "key", "left").withColumn("component", F.coalesce("component", "key"))
    parts = now.select("signature", "component").distinct().join(sizes, "component", "left")
    open_ = parts.groupBy("signature").agg(
        F.max(F.struct(F.coalesce("_size", F.lit(1)).alias("size"), "component")).alias("_main"), F.count("*").alias("_parts")
    )
    open_ = open_.where("_parts > 1").select("signature", F.col("_main.component").alias("main"))
    hubs = tests[0].select(F.col("b").alias("key")).distinct().join(sets.select("key", "n"), "key")
    near = tests[0].select(F.col("a").alias("key"), F.col("b").alias("hub"), "inside")
    own = hubs.join(near.select("key"), "key", "left_anti").select("key", F.col("key").alias("hub"), F.col("n").alias("inside"))
    about = sets.select("key", "parity", "folded").join(near.union(own), "key", "left")
    left = now.join(open_, "signature").join(about, "key")
    left = left.select("signature", "main", "key", "n", "common", "component", "hub", "inside", "parity", "folded").checkpoint()
    other = left.drop("main").toDF("signature", "_key", "_n", "_common", "_component", "_hub", "_inside", "_parity", "_folded")
    left = left.where("component <> main")
    # Two sets compared with one hub share at most what both have of it, and of what both have besides it.
    beside = F.least("inside", "_inside") + F.least(F.col("common") - F.col("inside"), F.col("_common") - F.col("_inside"))
    most = F.when(F.col("hub") == F.col("_hub"), F.least(beside, "common", "_common")).otherwise(F.least("common", "_common"))
    # Nor do they share more than the differing bits of their sketches leave.
    alike = F.col("common") + F.col("_common") - _differing("parity", "folded", "_parity", "_folded")
    least = similarity * (F.col("n") + F.col("_n"))
    pairs = left.join(
        other,
        (left["signature"] == other["signature"])
        & (F.col("component") != F.col("_component"))
        & ((F.col("key") < F.col("_key")) | (F.col("_component") == F.col("main")))
        & ((100 + similarity) * most >= least)
        & ((100 + similarity) * alike >= 2 * least),
    ).select(F.least("key", "_key").alias("a"), F.greatest("key", "_key").alias("b"))
    tested = [t.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) for t in tests]
    for done in tested:
        pairs = pairs.distinct().join(done, ["a", "b"], "left_anti")
    return components(_compared(pairs, sets, similarity).where("similar").select("a", "b"), known)


def _grouped(docs: DataFrame, shingle: int, similarity: int) -> DataFrame:
    """doc_id, row key, n_shingles and component_id of every row."""
    shared_dir(docs.sparkSession)
    described, sets = _candidates(docs, shingle, similarity)
    groups = _groups(_promising(sets, similarity), similarity)
    # Equal sets have one key in the groups; it stands for all of their documents.
    filled = described.where("n_shingles > 0")
    same = filled.groupBy("_set", "n_shingles").agg(F.min(KEY).alias("key"), F.min("doc_id").alias("_id"), F.count("*").alias("_copies"))
    joined = same.join(groups, "key", "left").where("_copies > 1 or component is not null")
    least = joined.withColumn("component", F.coalesce("component", "key")).checkpoint()
    ids = least.groupBy("component").agg(F.min("_id").alias("component_id"))
    named = least.join(ids, "component").select("_set", "n_shingles", "component_id", "component")
    return described.join(named, ["_set", "n_shingles"], "left").select(
        "doc_id", KEY, "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.col("component").alias("_group")
    )


def similar_documents(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams: doc_id, n_shingles, component_id.

    A document's set holds its distinct sequences of `shingle` words (A-Z in
    lower case), or all words as one if there are fewer; it is empty without
    words or text.  Two documents are linked when the intersection of their
    sets is at least `similarity` hundredths of the union; empty sets are
    linked with nothing.  component_id is the least doc_id reachable by links,
    the document's own included; null ids come last.  Every row gives one row.
    """
    return _grouped(docs, shingle, similarity).select("doc_id", "n_shingles", "component_id")


def one_of_each_group(docs: DataFrame, shingle: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The documents without those that have a similar one before them, by doc_id; see `similar_documents`.

    One row of each group stays, with all its columns; a repeated row counts
    as a similar one.  Documents without words all stay.
    """
    known = _grouped(docs, shingle, similarity).where("_group is not null")
    first = known.groupBy("_group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", KEY)).alias("_first"))
    gone = known.join(first, "_group").where(F.col(KEY) != F.col(f"_first.{KEY}")).select(KEY)
    repeated = known.groupBy(KEY).agg(F.count("*").alias("_rows")).where("_rows > 1").select(KEY).checkpoint()
    kept = docs.withColumn(KEY, F.xxhash64("doc_id", "text")).join(gone, KEY, "left_anti")
    if not repeated.isEmpty():
        single = kept.join(repeated, KEY, "left_semi").dropDuplicates([KEY])
        kept = kept.join(repeated, KEY, "left_anti").unionByName(single)
    return kept.select(*docs.columns)


def similar_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the size of its set and its group."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
