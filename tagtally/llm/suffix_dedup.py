"""Finding and removing passages that repeat anywhere in a corpus, by sorting suffixes.

Sorted suffixes bring repeated strings next to each other. Sorting every suffix
would need many times the corpus, so suffixes are taken at anchors that the text
itself selects, about one in 60 bytes: whatever windows two passages share, they
select the same anchors. All windows with the same anchor form a record with two
tokens, a hash of the bytes that all of its windows hold and a hash of the bytes
that any of them holds.

Sampled splitters range-partition the records by their tokens. Each bucket is
sorted by multikey quicksort, neighbours are compared, and what lies at bucket
boundaries is compared across them. Records equal in both tokens repeat whole.
Those equal only in the first may repeat in part, at the edges of a passage; one
of each kind is cut into smaller records, down to single windows, and these are
sorted the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagtally.plans.tables import publish

ANCHOR = 40  # bytes hashed at each position to choose anchors
PART = 8  # windows in a record of the second sort
PIECE = 1 << 17  # bytes hashed at once, which bounds memory for long texts
BYTE_CODES = np.random.default_rng(5).integers(0, 2 ** 64, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(PIECE + 1, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


POWERS, INVERSES = _powers(BASE), _powers(pow(BASE, -1, 2 ** 64))


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a buffer of at most PIECE bytes."""

    def __init__(self, buffer: np.ndarray):
        self.sums = np.zeros(len(buffer) + 1, dtype=np.uint64)
        np.cumsum(BYTE_CODES[buffer] * POWERS[:len(buffer)], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * INVERSES[starts]).view(np.int64)

    def all(self, length: int) -> np.ndarray:
        return mixed((self.sums[length:] - self.sums[:-length]) * INVERSES[:len(self.sums) - length])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def anchored_records(buffer: np.ndarray, ends: np.ndarray, length: int):
    """(lead, rest, first, n, at) of the windows in a buffer of joined texts.

    ``ends`` holds the end of its text for each byte. A record covers the ``n``
    windows from ``first`` on; their anchor lies ``at`` bytes after ``first``.
    """
    hashes = Hashes(buffer)
    leads = hashes.all(ANCHOR)
    low = np.uint64(PIECE - 1)
    # Position in the low bits: the minimum then says where it is, and ties go to the leftmost.
    least = sliding_minimum((leads & ~low) | np.arange(len(leads), dtype=np.uint64), length - ANCHOR + 1)
    windows = np.flatnonzero(np.arange(len(least)) + length <= ends[:len(least)])
    if not len(windows):
        return None
    anchors = (least[windows] & low).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(anchors) != 0) | (np.diff(windows) != 1)]))
    first, n = windows[new], np.diff(np.append(new, len(windows)))
    return leads[anchors[new]].view(np.int64), hashes.of(first, first + n - 1 + length), first, n, anchors[new] - first


def pieces(texts: list[bytes], length: int):
    """(buffer, ends, row of each text, its start in the buffer, its start in the text), long texts in overlapping pieces."""
    chunk, size = [], 0
    for row, text in enumerate(texts):
        for start in range(0, max(1, len(text) - length + 1), PIECE - length + 1):
            part = text[start:start + PIECE]
            if len(part) < length:
                continue
            if size + len(part) > PIECE:
                yield _joined(chunk)
                chunk, size = [], 0
            chunk.append((row, start, part))
            size += len(part)
    if chunk:
        yield _joined(chunk)


def _joined(chunk):
    sizes = np.array([len(part) for _, _, part in chunk])
    ends = np.cumsum(sizes)
    return (np.frombuffer(b"".join(part for _, _, part in chunk), dtype=np.uint8), np.repeat(ends, sizes),
            np.array([row for row, _, _ in chunk]), ends - sizes, np.array([start for _, start, _ in chunk]))


KEYS = ["doc_id", "text_crc"]  # the checksum tells texts apart that share an id
RECORD = "lead bigint, rest bigint, first int, n int, at int"


def _table(batch, rows, names, columns):
    """The key columns of ``rows`` with numpy ``columns`` beside them."""
    rows = pa.array(rows)
    return pa.RecordBatch.from_arrays([batch.column(k).take(rows) for k in KEYS] + [pa.array(c) for c in columns], KEYS + names)


def _records(length):
    def run(batches):
        for batch in batches:
            for buffer, ends, rows, starts, offsets in pieces(batch.column("text").to_pylist(), length):
                found = anchored_records(buffer, ends, length)
                if found:
                    lead, rest, first, n, at = found
                    text = np.searchsorted(starts, first, side="right") - 1
                    yield _table(batch, rows[text], ["lead", "rest", "first", "n", "at"],
                                 [lead, rest, (first - starts[text] + offsets[text]).astype(np.int32), n.astype(np.int32), at.astype(np.int32)])
    return run


def multikey_order(keys: list[np.ndarray]) -> np.ndarray:
    """Order of rows by several tokens; a token is looked at only where all before it tie."""
    order = np.argsort(keys[0])
    tied_since = np.zeros(len(order), dtype=bool)
    for before, key in zip(keys, keys[1:]):
        tied_since[1:] |= before[order][1:] != before[order][:-1]
        run = np.cumsum(tied_since)
        tied = np.flatnonzero(np.bincount(run)[run] > 1)
        rows = order[tied]
        order[tied] = rows[np.lexsort((key[rows], run[tied]))]
    return order


def _compare(batches):
    """Sort a bucket and keep the records that a neighbour resembles, and those at the bucket's ends."""
    batches = [batch for batch in batches if batch.num_rows]
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    lead, rest = table.column("lead").to_numpy(), table.column("rest").to_numpy()
    order = multikey_order([lead, rest])
    lead, rest = lead[order], rest[order]
    new_lead = np.concatenate([[True], lead[1:] != lead[:-1]])
    head = new_lead | np.concatenate([[True], rest[1:] != rest[:-1]])
    same = np.cumsum(head) - 1
    group = np.cumsum(new_lead) - 1
    whole = np.bincount(same)[same] > 1
    partly = np.bincount(group[head])[group] > 1
    edge = (same == 0) | (same == same[-1])
    kept = np.flatnonzero(whole | (partly & head) | edge)
    out = table.take(pa.array(order[kept]))
    for name, flags in (("whole", whole), ("partly", partly), ("head", head), ("edge", edge)):
        out = out.append_column(name, pa.array(flags[kept]))
    yield from out.to_batches(max_chunksize=50_000)


def matched(records: DataFrame, buckets: int, name: str) -> DataFrame:
    """Records that repeat (``whole``) or stand for others that they repeat in part (``refine``)."""
    spark = records.sparkSession
    schema = ", ".join(f"`{n}` {t}" for n, t in records.dtypes) + ", whole boolean, partly boolean, head boolean, edge boolean"
    found = publish(spark, records.repartitionByRange(buckets, "lead", "rest", *KEYS, "first").mapInArrow(_compare, schema), name)
    # Only records at the ends of buckets can have partners in another one, two kinds in each bucket at most.
    ends = found.where("edge").groupBy("lead", "rest").agg(F.count("*").alias("copies"))
    ends = ends.withColumn("kinds", F.count("*").over(Window.partitionBy("lead"))).where("copies > 1 OR kinds > 1")
    joined = found.join(ends, ["lead", "rest"], "left")
    across = lambda column: F.col("edge") & (F.coalesce(column, F.lit(0)) > 1)
    return joined.select(*KEYS, "first", "n", "at", *(["base"] if "base" in records.columns else []),
                         (F.col("whole") | across("copies")).alias("whole"),
                         (F.col("head") & (F.col("partly") | across("kinds"))).alias("refine")).where("whole OR refine")


def _contexts(length):
    """The bytes of a text that the windows of each of its records to refine cover."""
    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py()
                parts = batch.column("parts")[row].as_py()
                for i in range(0, len(parts), 10_000):
                    some = parts[i:i + 10_000]
                    yield _table(batch, np.full(len(some), row), ["base", "n", "at", "bytes"], [
                        pa.array([p["first"] for p in some], pa.int32()), pa.array([p["n"] for p in some], pa.int32()),
                        pa.array([p["at"] for p in some], pa.int32()),
                        pa.array([text[p["first"]:p["first"] + p["n"] - 1 + length] for p in some], pa.binary())])
    return run


def _buffers(batch):
    """(rows, hashes, where each row's bytes start) for as many rows at once as fit into a piece."""
    sizes = np.array([len(b.as_buffer()) for b in batch.column("bytes")], dtype=np.int64)
    first = 0
    while first < len(sizes):
        total = np.cumsum(sizes[first:])
        n = max(1, int(np.searchsorted(total, PIECE, side="right")))
        data = np.frombuffer(b"".join(batch.column("bytes")[first:first + n].to_pylist()), dtype=np.uint8)
        yield np.arange(first, first + n), Hashes(data), total[:n] - sizes[first:first + n]
        first += n


def _parts(length):
    """Records of at most PART windows, cut at the same distances from the anchor in every copy."""
    def run(batches):
        for batch in batches:
            at, n, base = (batch.column(c).to_numpy() for c in ("at", "n", "base"))
            for rows, hashes, offsets in _buffers(batch):
                for near in range(0, length, PART):
                    low = np.maximum(near, at[rows] - n[rows] + 1)
                    high = np.minimum(near + PART - 1, at[rows])
                    some = np.flatnonzero(low <= high)
                    if not len(some):
                        continue
                    chosen, start = rows[some], offsets[some]
                    core = start + at[chosen] - near
                    first = at[chosen] - high[some]
                    count = (high - low)[some] + 1
                    yield _table(batch, chosen, ["lead", "rest", "first", "n", "at", "base"], [
                        hashes.of(core, core + length - PART + 1),
                        hashes.of(start + first, start + first + count - 1 + length),
                        (base[chosen] + first).astype(np.int32), count.astype(np.int32), np.zeros(len(some), np.int32), base[chosen]])
    return run


def _windows(length):
    """Records of single windows."""
    def run(batches):
        for batch in batches:
            parts, base = batch.column("parts"), batch.column("base").to_numpy()
            for rows, hashes, offsets in _buffers(batch):
                pairs = [(k, p["first"] + i) for k, row in enumerate(rows) for p in parts[row].as_py() for i in range(p["n"])]
                which, first = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
                start = offsets[which] + first - base[rows[which]]
                value = hashes.of(start, start + length)
                yield _table(batch, rows[which], ["lead", "rest", "first", "n", "at"], [
                    value, value, first.astype(np.int32), *np.array([[1], [0]], np.int32).repeat(len(first), axis=1)])
    return run


def _cut(batches):
    for batch in batches:
        kept, spans = [], []
        for text, found in zip(batch.column("text"), batch.column("found")):
            text, runs = text.as_py(), []
            for span in sorted((s["start"], s["end"]) for s in found.as_py() or []):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1] = (runs[-1][0], max(span[1], runs[-1][1]))
                else:
                    runs.append(span)
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([len(t.as_buffer()) for t in batch.column("text")], pa.int64()), pa.array(kept, pa.binary()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "n_bytes", "kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = 200, bucket_bytes: int = 1 << 25) -> DataFrame:
    """Cut every ``length``-byte string that starts at two or more places out of all texts.

    Texts are compared as UTF-8 bytes, within a document as well as between
    documents; no string crosses from one into the next, and all are judged on the
    texts as given. Returns per document: doc_id, n_bytes, kept (the bytes left,
    joined) and removed (array of start and end of each cut, longest runs). A null
    text is empty. Rows that repeat a document count as its copies, so they lose
    all strings of ``length`` bytes or more. ``length`` must exceed 47.

    ``bucket_bytes`` is the amount of text whose records a task sorts in memory.
    """
    if length < ANCHOR + PART:
        raise ValueError(f"length must be at least {ANCHOR + PART}")
    spark, id_type = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", F.crc32(text).alias("text_crc"), text.alias("text"))
    buckets = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // bucket_bytes + 1
    keys = f"doc_id {id_type}, text_crc bigint, "
    by_key = lambda a, b: a.doc_id.eqNullSafe(b.key_id) & (a.text_crc == b.key_crc)
    renamed = {"doc_id": "key_id", "text_crc": "key_crc"}

    whole = matched(texts.mapInArrow(_records(length), keys + RECORD), buckets, "anchored-records")
    wanted = whole.where("refine").groupBy(*KEYS).agg(F.collect_list(F.struct("first", "n", "at")).alias("parts")).withColumnsRenamed(renamed)
    contexts = publish(spark, texts.join(wanted, by_key(texts, wanted)).select(*KEYS, "text", "parts")
                       .mapInArrow(_contexts(length), keys + "base int, n int, at int, bytes binary"), "contexts")
    parts = matched(contexts.mapInArrow(_parts(length), keys + RECORD + ", base int"), buckets, "partial-records")
    wanted = (parts.where("refine").groupBy(*KEYS, "base").agg(F.collect_set(F.struct("first", "n")).alias("parts"))
              .withColumnsRenamed(renamed | {"base": "key_base"}))
    near = contexts.join(wanted, by_key(contexts, wanted) & (contexts.base == wanted.key_base)).select(*KEYS, "base", "bytes", "parts")
    single = matched(near.mapInArrow(_windows(length), keys + RECORD), buckets, "single-windows")

    spans = [found.where("whole").select(*KEYS, F.col("first").cast("long").alias("start"),
                                         (F.col("first") + F.col("n") - 1 + length).cast("long").alias("end"))
             for found in (whole, parts, single)]
    cuts = (spans[0].unionByName(spans[1]).unionByName(spans[2]).groupBy(*KEYS)
            .agg(F.collect_set(F.struct("start", "end")).alias("found")).withColumnsRenamed(renamed))
    return texts.join(cuts, by_key(texts, cuts), "left").select("doc_id", "text", "found").mapInArrow(
        _cut, f"doc_id {id_type}, n_bytes bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")
