"""Groups of near-duplicate documents from SetSketch registers.

A document is the set of its word shingles. Each register of its sketch holds
the smallest hash of the set on an exponential scale, truncated to 16 bits, so
sketches of parts merge and similar sets share registers. Documents that agree
in a band of registers are candidates. How two sketches differ gives the most
likely similarity, and full sets confirm every link.

A group of near copies may be huge, so its pairs are never listed. Members are
first compared with a few hubs of their bands, which joins nearly all of a
group. Only pairs that are still in different groups are then looked at one by
one, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.llm.suffix_dedup import PIECE, Hashes, mixed
from tagtally.plans.tables import publish

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
STEP, SCALE, TOP = 1.001, 20.0, 2 ** 16 - 1  # base of the exponential scale, rate of the minima, largest register
SEEDS, FACTORS = np.random.default_rng(9).integers(0, 2 ** 64, (2, REGISTERS), dtype=np.uint64) | np.uint64(1)
BLANKS = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
BLOCK_BYTES = 2_000_000  # shingles of one band's members that are compared with each other at once


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each run of non-blank bytes, with A-Z lower-cased."""
    text, out, start = text.lower(), [], 0
    while start < len(text):
        stop = min(start + PIECE, len(text))
        if stop < len(text):
            stop = max(text.rfind(b, start, stop) for b in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) + 1
            if stop <= start:  # a word longer than a piece
                word = text[start:].split(None, 1)[0]
                out.append(np.frombuffer(hashlib.blake2b(word, digest_size=8).digest(), dtype=np.uint64))
                start += text[start:].index(word) + len(word)
                continue
        part = np.frombuffer(text, dtype=np.uint8, count=stop - start, offset=start)
        inside = np.concatenate([[False], ~BLANKS[part], [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        out.append(Hashes(part).of(edges[::2], edges[1::2]).view(np.uint64))
        start = stop
    return np.concatenate(out) if out else np.empty(0, dtype=np.uint64)


def shingles_of(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; a shorter text is one shingle, one without words none."""
    words = word_hashes(text)
    if not len(words):
        return words
    count, total = max(1, len(words) - size + 1), np.uint64(0)
    for offset in range(min(size, len(words))):
        total = mixed(total + words[offset:offset + count])
    return np.unique(total)


def sketch(shingles: np.ndarray) -> np.ndarray:
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 512):
        least = np.minimum(least, ((shingles[i:i + 512, None] ^ SEEDS) * FACTORS).min(axis=0))
    minima = -np.log1p(-(least.astype(np.float64) + 1) / 2.0 ** 64 * (1 - 1e-16)) / SCALE
    return np.clip(np.floor(1 - np.log(minima) / np.log(STEP)), 0, TOP).astype(np.uint16)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a, size_b) -> np.ndarray:
    """Jaccard similarity under which registers would most likely be larger, smaller and equal as often as they are."""
    up, down = (a > b).sum(axis=-1), (a < b).sum(axis=-1)
    equal = REGISTERS - up - down
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)
    middle = equal * (u * u + v * v) + up * v * v + down * u * u
    return (middle - np.sqrt(np.maximum(middle ** 2 - 4 * REGISTERS * equal * (u * v) ** 2, 0))) / (2 * REGISTERS * u * v)


def _sketches(size):
    def run(batches):
        for batch in batches:
            counts, digests, bands = [], [], []
            for text in batch.column(1):
                own = shingles_of(text.as_py(), size)
                counts.append(len(own))
                digests.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                bands.append(sketch(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                                              pa.array(bands, pa.binary())], ["doc_id", "n_shingles", "digest", "registers"])
    return run


def _sets(size):
    def run(batches):
        for batch in batches:
            sets = [shingles_of(text.as_py(), size) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([s.tobytes() for s in x], pa.binary()) for x in (sets, map(sketch, sets)))],
                                             ["id", "shingles", "registers"])
    return run


def in_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each value of ``b``, whether it is in the sorted set ``a``."""
    return a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b if len(a) else np.zeros(len(b), dtype=bool)


def _confirm(percent):
    def run(batches):
        for batch in batches:
            kept = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (a, b))
                common = int(in_common(a, b).sum())
                kept.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["group_a", "group_b"]).filter(pa.array(kept, pa.bool_()))
    return run


def links_between(groups, sets, registers, one, other, band: int, percent: int) -> list[tuple[int, int]]:
    """Pairs of groups that a link joins, between the members ``one`` and ``other`` of a band.

    Members whose groups have become one are not compared any more. Of the rest,
    the likeliest come first, and only pairs that no full set could link are passed over.
    """
    least = percent / 100 - 5 * np.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)
    before, groups, links = groups, groups.copy(), []
    sizes = np.array([len(s) for s in sets])
    for i in one:
        js = other[groups[other] != groups[i]]
        likely = likely_similarity(registers[i], registers[js], sizes[i], sizes[js])
        # A pair that agrees in several bands is only looked at in the first.
        first = (registers[js] == registers[i]).reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1)
        kept = (likely >= least) & (first == band)
        js = js[kept][np.argsort(-likely[kept])]
        while len(js):
            now, js = js[:64], js[64:]
            hits = in_common(sets[i], np.concatenate([sets[j] for j in now]))
            common = np.add.reduceat(hits, np.cumsum(sizes[now]) - sizes[now], dtype=np.int64)
            for j in now[100 * common >= percent * (sizes[i] + sizes[now] - common)]:
                if groups[j] != groups[i]:
                    links.append((int(before[i]), int(before[j])))
                    groups[groups == groups[j]] = groups[i]
            js = js[groups[js] != groups[i]]
    return links


def _link_blocks(percent):
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                members = batch.column("members")[row].values
                groups, second = (members.field(f).to_numpy(zero_copy_only=False) for f in ("grp", "second"))
                sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in members.field("shingles")]
                registers = np.array([np.frombuffer(r.as_buffer(), dtype=np.uint16) for r in members.field("registers")])
                everyone = np.arange(len(groups))
                one, other = (everyone, everyone) if batch.column("same_block")[row].as_py() else (everyone[~second], everyone[second])
                links = links_between(groups, sets, registers, one, other, batch.column("band")[row].as_py(), percent)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*links) if links else ([], []))], ["a", "b"])
    return run


def connected(links: DataFrame, most_steps: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(id, root) of all linked ids, and the links left between roots.

    ``root`` is the smallest id that links lead to. Each step shrinks every chain
    of links; after ``most_steps`` some may be left, and then roots are only partly joined.
    """
    links, steps = links.select("a", "b"), []
    while not steps or not (len(steps) == most_steps or links.isEmpty()):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Every id points to its smallest neighbour, unless it is smaller itself. Only links between different roots remain.
        step = both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("root")).checkpoint()
        steps.append(step)
        first, second = (step.select(F.col("id").alias(f"id_{c}"), F.col("root").alias(f"root_{c}")) for c in "ab")
        links = (links.join(first, F.col("a") == F.col("id_a")).join(second, F.col("b") == F.col("id_b"))
                 .where("root_a != root_b").select(F.col("root_a").alias("a"), F.col("root_b").alias("b")).distinct().checkpoint())
    out = steps[0]
    for step in steps[1:]:
        out = led_on(out, "root", step)
    return out, links


def led_on(df: DataFrame, group: str, roots: DataFrame) -> DataFrame:
    """``df`` with the column ``group`` replaced by the group's root, where it has one."""
    return (df.join(roots.select(F.col("id").alias("_id"), F.col("root").alias("_root")), F.col(group) == F.col("_id"), "left")
            .withColumn(group, F.coalesce("_root", group)).drop("_id", "_root"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, rounds: int = 2, hubs: int = 3) -> DataFrame:
    """Put documents whose shingle sets are alike, directly or through others, into groups.

    Two documents are linked if their sets' intersection is at least ``percent``
    per cent of the union. Words are runs of non-blank characters with A-Z
    lower-cased. Returns doc_id, n_shingles, component_id (the smallest doc_id of
    the group) and kept (whether that is the document itself). Documents without
    words, or with a null text, are linked with nothing. doc_id is an integer; rows
    with the same doc_id count as one document, and a row without one is never
    linked but kept. A link at the limit escapes the bands in about 3 of a million cases.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text)
    sketches = publish(spark, texts.mapInArrow(
        _sketches(shingle_words), "doc_id bigint, n_shingles bigint, digest binary, registers binary"), "sketches")

    # Copies collapse: from here on an id stands for all documents with the same set.
    sets = sketches.where("doc_id IS NOT NULL AND digest IS NOT NULL").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("registers").alias("registers"))
    sets = publish(spark, sets, "distinct-sets")
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
        i.alias("band"), F.xxhash64(i, F.substring(F.col("registers"), i * 2 * ROWS + 1, F.lit(2 * ROWS))).alias("key"))))
    keys = sets.select("id", band.alias("b")).select("id", "b.band", "b.key")
    shared = keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select("key").checkpoint()
    members = publish(spark, keys.join(shared, "key").select("key", "band", "id"), "band-members")
    involved = members.select("id").distinct().withColumnRenamed("id", "_id")
    full = publish(spark, texts.join(involved, F.col("doc_id") == F.col("_id"), "left_semi").dropDuplicates(["doc_id"])
                   .mapInArrow(_sets(shingle_words), "id bigint, shingles binary, registers binary"), "shingle-sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(full.select(F.col("id").alias(f"id_{side}"), F.col("shingles").alias(f"shingles_{side}")),
                               F.col(side) == F.col(f"id_{side}"))
        return (pairs.select("group_a", "group_b", "shingles_a", "shingles_b")
                .mapInArrow(_confirm(percent), "group_a bigint, group_b bigint").toDF("a", "b"))

    # From here on links join groups, which stand for all their members.
    left = spark.createDataFrame([], "a long, b long")
    current = members.withColumn("grp", F.col("id"))
    for turn in range(rounds):
        order = lambda c: F.xxhash64(c, F.lit(turn))
        hub = current.groupBy("key").agg(F.min(F.struct(order("id").alias("o"), "id", "grp")).alias("hub")).checkpoint()
        pairs = (current.join(hub, "key").where("grp != hub.grp").groupBy(F.col("id").alias("a"), F.col("grp").alias("group_a"))
                 .agg(F.slice(F.array_sort(F.collect_set("hub")), 1, hubs).alias("hubs"))
                 .select("a", "group_a", F.explode("hubs").alias("hub"))
                 .select("a", "group_a", F.col("hub.id").alias("b"), F.col("hub.grp").alias("group_b")))
        roots, left = connected(left.unionByName(confirmed(pairs)).checkpoint(), most_steps=2)
        current = led_on(current, "grp", roots).checkpoint()

    # Bands that still hold several groups: compare across groups, block by block.
    sized = full.select(F.col("id").alias("_id"), "shingles", "registers", F.octet_length("shingles").alias("bytes"))
    open_keys = (current.join(sized.select("_id", "bytes"), F.col("id") == F.col("_id")).groupBy("key")
                 .agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.sum("bytes").alias("bytes"))
                 .where("low != high").select("key", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")).checkpoint())
    blocked = (current.join(open_keys, "key").withColumn("mine", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .withColumn("one", F.least("mine", "other")).withColumn("two", F.greatest("mine", "other")))
    blocks = (blocked.join(sized, F.col("id") == F.col("_id")).groupBy("key", "band", "one", "two")
              .agg(F.collect_list(F.struct("grp", "shingles", "registers", (F.col("mine") == F.col("two")).alias("second"))).alias("members"))
              .select("band", (F.col("one") == F.col("two")).alias("same_block"), "members"))
    roots, _ = connected(left.unionByName(blocks.mapInArrow(_link_blocks(percent), "a bigint, b bigint")).checkpoint())

    groups = led_on(current.groupBy("id").agg(F.min("grp").alias("root")), "root", roots)
    labels = led_on(sets.select(F.col("digest").alias("_digest"), F.col("id").alias("root")), "root", groups)
    return (sketches.join(labels, F.col("digest") == F.col("_digest"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
