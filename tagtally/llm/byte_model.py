"""Scoring texts with prediction by partial matching over bytes.

The model is a trie of byte contexts: how often each byte followed each run of
up to five others in the learning texts. A byte is predicted from the longest
context. One never seen there escapes to the next shorter context, with a
probability estimated from how many different bytes the context has had, and
bytes already ruled out are excluded from the shorter one's counts.

The trie grows with the corpus and is never held in one place. Texts are dealt
into blocks. Each block reports the distinct byte strings in its texts. Strings
are then regrouped by the end of their contexts, which brings all that decides
their probabilities together, and each block gets back those it asked for. An end
shared by very many strings is split by the byte before it, and the counts of its
short contexts are sent to all its parts. Word counts for a plain unigram baseline
travel the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagtally.plans.tables import publish

ORDER = 5
LOCAL = 2  # grams are grouped by at least so many last bytes of their contexts
END, START = 254, 255  # bytes that UTF-8 never uses
SYMBOLS = 255  # all byte values but START
CHUNK = 1 << 20
FOUND = "block int, gram bigint, word binary, n bigint"


def grams_of(text: bytes) -> np.ndarray:
    """Each byte of a text, and its end, as a number holding the byte behind its ORDER predecessors."""
    data = np.frombuffer(bytes([START]) * ORDER + text + bytes([END]), dtype=np.uint8).astype(np.int64)
    grams = np.zeros(len(text) + 1, dtype=np.int64)
    for i in range(ORDER + 1):
        grams = (grams << 8) | data[i:i + len(grams)]
    return grams


class Counts:
    """Counts of numbers, merged now and then so that memory follows the distinct ones."""

    def __init__(self):
        self.keys, self.n = np.empty(0, np.int64), np.empty(0, np.int64)
        self.waiting, self.size = [], 0

    def add(self, keys: np.ndarray):
        self.waiting.append(keys)
        self.size += len(keys)
        if self.size > CHUNK:
            self.merge()

    def merge(self):
        new, n = np.unique(np.concatenate([np.empty(0, np.int64), *self.waiting]), return_counts=True)
        self.waiting, self.size = [], 0
        keys, place = np.unique(np.concatenate([self.keys, new]), return_inverse=True)
        self.n = np.bincount(place, np.concatenate([self.n, n]), len(keys)).astype(np.int64)
        self.keys = keys


def _found(table: pa.Table) -> pa.Table:
    """Distinct grams and words of a block, with their counts in its learning texts."""
    block = table.column("block")[0].as_py()
    learnt, others, words = Counts(), Counts(), {b"": 0}
    for text, learn in zip(table.column("text"), table.column("learn").to_pylist()):
        text = text.as_py().lower()
        for i in range(0, len(text) + 1, CHUNK):  # long texts piecewise, each piece with the context before it
            grams = grams_of(text) if len(text) < CHUNK else grams_of(text[max(0, i - ORDER):i + CHUNK])[min(i, ORDER):]
            (learnt if learn else others).add(grams if i + CHUNK > len(text) or len(text) < CHUNK else grams[:-1])
        for word in text.split():
            words[word] = words.get(word, 0) + learn
        words[b""] += learn  # the end of a text
    learnt.merge()
    others.merge()
    unseen = np.setdiff1d(others.keys, learnt.keys, assume_unique=True)
    n = len(learnt.keys) + len(unseen)
    grams = pa.table({"block": pa.array(np.full(n, block, np.int32)), "gram": np.concatenate([learnt.keys, unseen]),
                      "word": pa.nulls(n, pa.binary()), "n": np.concatenate([learnt.n, np.zeros(len(unseen), np.int64)])})
    tokens = pa.table({"block": pa.array(np.full(len(words), block, np.int32)), "gram": pa.nulls(len(words), pa.int64()),
                       "word": pa.array(words.keys(), pa.binary()), "n": pa.array(words.values(), pa.int64())})
    return pa.concat_tables([grams, tokens])


def finder(keys: np.ndarray):
    """A function saying where numbers are in sorted ``keys``, which must hold them.

    It looks into a hash table first; of keys that share a slot, only one is
    there, and a binary search finds the others.
    """
    shift = np.uint64(62 - len(keys).bit_length())
    slots = lambda x: (x.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> shift
    table = np.zeros(1 << (64 - int(shift)), dtype=np.int32)
    table[slots(keys)] = np.arange(len(keys))

    def find(wanted: np.ndarray) -> np.ndarray:
        at = table[slots(wanted)]
        others = np.flatnonzero(keys[at] != wanted)
        at[others] = np.searchsorted(keys, wanted[others])
        return at
    return find


def _score(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Sums over the texts of a block of what its grams and words are worth."""
    is_gram = known.column("gram").is_valid()
    grams = known.filter(is_gram)
    keys, worth = grams.column("gram").to_numpy(), grams.column("worth").to_numpy()
    order = np.argsort(keys)
    find, worth = finder(keys[order]), worth[order].astype(np.float64)
    tokens = known.filter(pa.compute.invert(is_gram))
    counts = dict(zip(tokens.column("word").to_pylist(), tokens.column("count").to_pylist()))
    out = []
    for text in texts.column("text"):
        text = text.as_py().lower()
        score = 0.0
        for i in range(0, len(text) + 1, CHUNK):
            own = grams_of(text[max(0, i - ORDER):i + CHUNK])[min(i, ORDER):]
            own = own if i + CHUNK > len(text) else own[:-1]
            score += float(worth[find(own)].sum())
        seen = np.fromiter((counts[w] for w in (*text.split(), b"")), dtype=np.float64)
        out.append((len(seen), int((seen > 0).sum()), float(np.log10(seen + 0.5).sum()), score))
    columns = list(zip(*out)) if out else [[]] * 4
    return pa.table([texts.column("doc_id"), texts.column("learn"), *(pa.array(c, t) for c, t in zip(
        columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
        names=["doc_id", "learn", "n_tokens", "n_known", "word_logs", "score"])


def tail(grams: np.ndarray, length: int) -> np.ndarray:
    return grams & ((1 << 8 * length) - 1)


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(keys, return_inverse=True)
    return unique, np.bincount(place, n, len(unique))


def found_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number is in sorted keys, and whether it is there at all."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), dtype=bool)


def gram_logs(grams: np.ndarray, n: np.ndarray, spread: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 of each gram's last byte given those before it.

    ``n`` counts the grams in the learning texts, 0 for those only asked for.
    ``spread`` has the corpus counts of the bytes behind contexts whose grams are
    not all here, by the contexts' length from 0 on. Counts behind other contexts
    are summed up from ``grams``, which must hold every gram that ends in them.
    """
    learnt = n > 0
    seen = [summed(tail(grams[learnt], k + 1), n[learnt]) for k in range(ORDER + 1)]
    for k, (keys, counts) in enumerate(spread):
        whole = ~np.isin(seen[k][0] >> 8, keys >> 8)
        seen[k] = summed(np.concatenate([seen[k][0][whole], keys]), np.concatenate([seen[k][1][whole], counts]))
    logs, done = np.zeros(len(grams)), np.zeros(len(grams), dtype=bool)
    # Of the bytes that longer contexts rule out: their count in the shorter one, and their number.
    taken, kinds = np.zeros(len(grams)), np.zeros(len(grams))
    for k in range(ORDER, -1, -1):
        keys, counts = seen[k]
        if not len(keys):
            continue
        contexts, starts = np.unique(keys >> 8, return_index=True)
        total, different = np.add.reduceat(counts, starts), np.diff(np.append(starts, len(keys)))
        below = np.add.reduceat(seen[k - 1][1][found_in(seen[k - 1][0], tail(keys, k))[0]], starts) if k else np.zeros(1)
        own, hit = found_in(keys, tail(grams, k + 1))
        context, known = found_in(contexts, tail(grams, k + 1) >> 8)
        left, new = total[context] - taken, different[context] - kinds
        open_ = ~done & known & (new > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            logs += np.where(open_, np.log10(np.where(hit, counts[own], new) / (left + new)), 0.0)
        done |= hit
        taken, kinds = np.where(known, below[context], 0), np.where(known, different[context], 0)
    return np.where(done, logs, logs - np.log10(np.maximum(SYMBOLS - kinds, 1)))


def _logs(spread):
    def run(table: pa.Table) -> pa.Table:
        grams = table.column("gram").to_numpy()
        return pa.table({"gram": grams, "worth": gram_logs(grams, table.column("n").to_numpy(), spread.value).astype(np.float32)})
    return run


def gram_probabilities(counted: DataFrame, per_bucket: int = 200_000, most_buckets: int = 1024) -> DataFrame:
    """``gram_logs`` of a table with each gram once and its count ``n``: gram, worth.

    Grams are grouped by the last LOCAL bytes of their contexts, in buckets of about
    ``per_bucket`` or, once there are ``most_buckets``, of more. Ends with more grams
    than an average bucket are split by one more byte, up to whole contexts. There are
    fewer than ``most_buckets`` such ends of each length, and at most 255 bytes follow
    each, which bounds what goes through Spark's driver.
    """
    rows = counted.count()
    buckets = min(64 + rows // per_bucket, most_buckets)

    def last(length: int, skipped: int = 8) -> Column:
        return F.shiftright("gram", skipped).bitwiseAND(F.lit((1 << 8 * length) - 1))

    def counts(grams: DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
        found = grams.where("n > 0").groupBy(last(length + 1, 0).alias("key")).agg(F.sum("n").alias("n"))
        return summed(*np.array(found.collect(), dtype=np.int64).reshape(-1, 2).T)

    pairs = counts(counted, LOCAL - 1)  # 65,536 rows at most
    spread = [*(summed(tail(pairs[0], k + 1), pairs[1]) for k in range(LOCAL - 1)), pairs]
    most, large, end = rows / buckets, counted, last(LOCAL)
    for length in range(LOCAL, ORDER):
        ends = [r.end for r in large.groupBy(last(length).alias("end")).count().where(F.col("count") > most).collect()]
        if not ends:
            break
        large = large.where(last(length).isin(ends))
        spread.append(counts(large, length))
        end = F.when(last(length).isin(ends), last(length + 1)).otherwise(end)
    return counted.groupBy(F.pmod(F.xxhash64(end), F.lit(buckets)).alias("bucket")).applyInArrow(
        _logs(counted.sparkSession.sparkContext.broadcast(spread)), "gram bigint, worth float")


def score_texts(docs: DataFrame, learn: Column, block_bytes: int = 32_000_000) -> DataFrame:
    """log10 probability of every whole text under a model of the texts where ``learn`` holds.

    A-Z is lower-cased first. Returns per document: doc_id, learn, score (the byte
    model's), and for comparison n_tokens (words and one end), n_known (tokens that
    also occur in learning texts), train_tokens and base_score (unigram model with
    half a count added to each token). A null text is empty and only has its end;
    a null ``learn`` means no. Repeated doc_ids keep a row each.

    Tasks work on blocks of about ``block_bytes`` of text.
    """
    spark, id_type = docs.sparkSession, dict(docs.dtypes)["doc_id"]
    blocks = (docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0] // block_bytes) + 1
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), text.alias("text"),
                        F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int").alias("block"))
    texts = texts.repartitionById(blocks, "block")  # a task each; hashed, several could meet in one
    found = publish(spark, texts.groupBy("block").applyInArrow(_found, FOUND), "found-strings")
    grams = found.where("gram IS NOT NULL")
    worth = gram_probabilities(publish(spark, grams.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts"))
    words = found.where("word IS NOT NULL")
    counts = publish(spark, words.groupBy("word").agg(F.sum("n").alias("count")), "word-counts")
    n, kinds = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    asked = (grams.select("block", "gram").join(worth, "gram").select("block", "gram", F.lit(None).cast("binary").alias("word"), "worth", F.lit(None).cast("bigint").alias("count"))
             .unionByName(words.select("block", "word").join(counts, "word").select(
                 "block", F.lit(None).cast("bigint").alias("gram"), "word", F.lit(None).cast("float").alias("worth"), "count")))
    scored = texts.groupBy("block").cogroup(asked.repartitionById(blocks, "block").groupBy("block")).applyInArrow(
        _score, f"doc_id {id_type}, learn boolean, n_tokens bigint, n_known bigint, word_logs double, score double")
    whole = float(np.log10(n + 0.5 * (kinds + 1)))
    return scored.select("doc_id", "learn", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"),
                         (F.col("word_logs") - F.col("n_tokens") * whole).alias("base_score"), "score")
