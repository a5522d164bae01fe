"""Scoring texts for insults with a subsequence string kernel.

Two words are alike if they share subsequences of four letters; each gap makes
a shared subsequence count less. So an insult is still recognised with letters
put in between or with another ending, and punctuation inside a word is skipped
altogether. Neighbouring words are also compared written as one, so an insult may
be split by blanks or consist of several harmless words. A support vector machine
over this kernel learns which of these are toxic from labelled texts. Nystroem landmarks keep it small: the kernel is
approximated by similarities to a few landmark words, and since the decision is
linear in those, it folds into one weight for each subsequence.
"""

from __future__ import annotations

import re
from itertools import combinations, zip_longest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN, DECAY = 6, 0.7  # longest subsequence with its gaps, and what each letter of that length costs
OFFSETS = [(0, *c) for c in combinations(range(1, SPAN), 3)]
BLANK, START, END = 32, 30, 31
# a-z in either case are 1 to 26, bytes after the first of non-ASCII letters 27 to 29, white space is BLANK.
CODES = bytes(BLANK if b in b" \t\n\r\x0b\x0c" else (b | 32) - 96 if 65 <= b <= 90 or 97 <= b <= 122 else 27 + b % 3
              for b in range(256))
SKIPPED = bytes(b for b in range(256) if b not in b" \t\n\r\x0b\x0c" and not (65 <= b <= 90 or 97 <= b <= 122 or 128 <= b < 192))
LONGEST = 64  # longer words are cut into pieces of this length
SPELLED = re.compile(rb"(?<![^ ])[^ ](?: +[^ ](?![^ ]))+")  # single letters with blanks between them
MOST_JOINED = 50_000  # words whose neighbours are joined at once


def coded_words(text: bytes) -> list[bytes]:
    """The text's words as letter codes, without anything that is no letter; single letters in a row are one word."""
    words = [w for w in SPELLED.sub(lambda m: m[0].replace(b" ", b""), text.translate(CODES, SKIPPED)).split(b" ") if w]
    if max(map(len, words), default=0) <= LONGEST:
        return words
    return [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]


def subsequences(words: list[bytes]):
    """(first letters' positions, subsequence numbers, weight) for each pattern of gaps, and where words start."""
    edge = bytes(SPAN)
    letters = np.frombuffer(edge.join(bytes([START]) + w + bytes([END]) for w in words) + edge, dtype=np.uint8).astype(np.int64)
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 2
    starts = np.concatenate([[0], np.cumsum(lengths[:-1] + SPAN)])
    norm = np.sqrt(sum(DECAY ** (2 * o[3] + 2) * np.maximum(lengths - o[3], 0) for o in OFFSETS) + 1e-12)

    def patterns():
        n = len(letters) - SPAN
        for o in OFFSETS:
            at = np.flatnonzero((letters[:n] > 0) & (letters[o[3]:n + o[3]] > 0))
            number = (letters[at] << 15) | (letters[at + o[1]] << 10) | (letters[at + o[2]] << 5) | letters[at + o[3]]
            yield at, number, DECAY ** (o[3] + 1)
    return patterns(), starts, norm


def decide(words: list[bytes], weights: np.ndarray, bias: float) -> np.ndarray:
    """The machine's decision value for each word."""
    patterns, starts, norm = subsequences(words)
    total = np.zeros(int(starts[-1]) + len(words[-1]) + 2 + SPAN, dtype=np.float64)
    for at, number, weight in patterns:
        total[at] += weight * weights[number]
    return np.add.reduceat(total, starts) / norm + bias


def decide_joined(texts: list[list[bytes]], weights: np.ndarray, bias: float) -> np.ndarray:
    """The largest decision value in each text for neighbouring words written as one, -3 where there are none.

    These are every two words, and every three that a subsequence can reach across.
    Running sums over the letters, one for each length of subsequences, give the
    same values as ``decide`` without writing the words out.
    """
    counts = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    words = [w for text in texts for w in text]
    out = np.full(len(texts), -3.0)
    if len(words) < 2:
        return out
    owner = np.repeat(np.arange(len(texts)), counts)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    ends = np.cumsum(sizes) + SPAN
    starts = ends - sizes
    edge = bytes(SPAN)
    letters = np.frombuffer(edge + b"".join(words) + edge, dtype=np.uint8).astype(np.int32)
    second, third, first = letters << 10, letters << 5, letters << 15
    n = len(letters) - SPAN
    sums, opening, closing, both = ({d: 0.0 for d in range(3, SPAN)} for _ in range(4))
    for _, i, j, d in OFFSETS:
        weight = DECAY ** (d + 1)
        sums[d] += weight * weights[first[:n] | second[i:n + i] | third[j:n + j] | letters[d:n + d]]
        after_start = START << 15 | second[starts + i - 1] | third[starts + j - 1]
        opening[d] += weight * weights[after_start | letters[starts + d - 1]]
        both[d] += weight * weights[after_start | END]
        closing[d] += weight * weights[first[ends - d] | second[ends - d + i] | third[ends - d + j] | END]
    sums = {d: np.concatenate([[0.0], np.cumsum(x, dtype=np.float64)]) for d, x in sums.items()}
    for more in (1, 2):
        one = np.flatnonzero(owner[:-more] == owner[more:])
        if more == 2:
            one = one[sizes[one + 1] <= SPAN - 2]
        if not len(one):
            continue
        start, end = starts[one], ends[one + more]
        size, total, norm = end - start, 0.0, 1e-12
        for d in range(3, SPAN):
            total += (sums[d][np.maximum(end - d, start)] - sums[d][start]
                      + np.where(d <= size, opening[d][one] + closing[d][one + more], 0) + np.where(d == size + 1, both[d][one], 0))
        for o in OFFSETS:
            norm += DECAY ** (2 * o[3] + 2) * np.maximum(size + 2 - o[3], 0)
        np.maximum.at(out, owner[one], total / np.sqrt(norm) + bias)
    return out


def similarities(words: list[bytes], landmarks: list[bytes]) -> np.ndarray:
    """Kernel values of each word with each landmark."""
    used, vectors, norms = expanded(landmarks)
    place = np.full(1 << 20, len(used))
    place[used] = np.arange(len(used))
    table = np.vstack([vectors.T, np.zeros((1, len(landmarks)))])
    out = []
    for i in range(0, len(words), 1000):
        patterns, starts, norm = subsequences(words[i:i + 1000])
        block = np.zeros((len(starts), len(landmarks)))
        for at, number, weight in patterns:
            np.add.at(block, np.searchsorted(starts, at, side="right") - 1, weight * table[place[number]])
        out.append(block / norm[:, None] / norms)
    return np.concatenate(out)


def expanded(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences in ``words``, each word's weight for each of them, and the words' norms."""
    patterns, starts, norm = subsequences(words)
    patterns = list(patterns)
    used = np.unique(np.concatenate([number for _, number, _ in patterns]))
    vectors = np.zeros((len(words), len(used)))
    for at, number, weight in patterns:
        np.add.at(vectors, (np.searchsorted(starts, at, side="right") - 1, np.searchsorted(used, number)), weight)
    return used, vectors, norm


def fit_machine(toxic: list[bytes], clean: list[bytes], n_landmarks: int = 160, cost: float = 10.0) -> tuple[np.ndarray, float]:
    """Weights for each subsequence and a bias, from example words; the first landmarks are the first toxic words."""
    half = n_landmarks // 2
    landmarks = toxic[:half] + clean[:half]
    among = similarities(landmarks, landmarks)
    values, vectors = np.linalg.eigh((among + among.T) / 2)
    kept = values > 1e-6 * values.max()
    root = vectors[:, kept] / np.sqrt(values[kept])
    x = np.column_stack([similarities(toxic + clean, landmarks) @ root, np.ones(len(toxic) + len(clean))])
    y = np.array([1.0] * len(toxic) + [-1.0] * len(clean))
    c = cost * np.where(y > 0, len(y) / (2 * len(toxic)), len(y) / (2 * len(clean)))
    w = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps on the squared hinge loss
        inside = y * (x @ w) < 1
        a = x[inside] * c[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + np.eye(len(w)), a.T @ y[inside])
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    used, expansion, norms = expanded(landmarks)
    weights = np.zeros(1 << 20)
    weights[used] = ((root @ w[:-1]) / norms) @ expansion
    return weights, float(w[-1])


def _examples(insults=None):
    """Each text's distinct words with a number for their neighbours, so that copies of a sentence count once.

    With ``insults``, the joined words are returned in place of the words, except those around an insult.
    """
    def run(batches):
        for batch in batches:
            words, around, toxic = [], [], []
            for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                own = coded_words(text.as_py())
                padded = [b"", *own, b""]
                if insults is None:
                    seen = {w: crc32(a + b" " + b) for a, w, b in zip(padded, own, padded[2:])}
                else:
                    seen = {}
                    for i in range(1, len(own)):
                        for n in (2, 3):
                            part = padded[i:i + n]
                            if i + n <= len(own) + 1 and (n == 2 or len(part[1]) <= SPAN - 2) and insults.isdisjoint(part):
                                seen[b"".join(part)] = crc32(padded[i - 1] + b" " + padded[i + n])
                words += seen.keys()
                around += seen.values()
                toxic += [label] * len(seen)
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(around, pa.int64()), pa.array(toxic, pa.int32())],
                                             ["word", "around", "toxic"])
    return run


def _strongest(machine):
    def run(batches):
        weights, bias = machine.value
        known: dict[bytes, float] = {}
        for batch in batches:
            top, second, kinds, joined, waiting, n_waiting = [], [], [], [], [], 0
            for text in batch.column("_text"):
                words = coded_words(text.as_py())
                own = set(words)
                if new := [w for w in own if w not in known]:
                    for i in range(0, len(new), 20_000):
                        known.update(zip(new[i:i + 20_000], decide(new[i:i + 20_000], weights, bias).tolist()))
                best = sorted((known[w] for w in own), reverse=True)[:2] + [-3.0, -3.0]
                top.append(max(best[0], -3.0))
                second.append(max(best[1], -3.0))
                kinds.append(float(np.log1p(len(own))))
                if len(known) > 300_000:
                    known.clear()
                if len(words) > MOST_JOINED:  # parts that share two words
                    parts = [words[i:i + MOST_JOINED + 2] for i in range(0, len(words), MOST_JOINED)]
                    top[-1] = max(top[-1], *(float(decide_joined([part], weights, bias)[0]) for part in parts))
                    words = []
                waiting.append(words)
                n_waiting += len(words)
                if n_waiting > MOST_JOINED:
                    joined.append(decide_joined(waiting, weights, bias))
                    waiting, n_waiting = [], 0
            top = np.maximum(top, np.concatenate([*joined, decide_joined(waiting, weights, bias)]))
            kept = [i for i, name in enumerate(batch.schema.names) if name != "_text"]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + [pa.array(v, pa.float64()) for v in (top, second, kinds)],
                                             [batch.schema.names[i] for i in kept] + ["top", "second", "kinds"])
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, may_learn: Column, threshold: float = 0.3,
                   max_labelled: int = 6_000, max_words: int = 20_000, least_contexts: int = 4) -> DataFrame:
    """Toxicity of every whole text: doc_id, score (0 to 1), predicted (1 from ``threshold`` on).

    ``labels`` has doc_id and toxic (0 or 1). Only labelled rows where ``may_learn``
    holds are learnt from, about ``max_labelled`` of them at most, chosen by a hash
    of doc_id. Words seen in at least ``least_contexts`` different contexts of
    toxic texts, and hardly in others, are toxic examples; words of other texts are
    clean ones, ``max_words`` in all. Neighbouring words without such a word among
    them are examples too, a fifth as many, and need twice the contexts. A part of the sample is kept back to turn the
    two strongest words of a text into a probability.

    A null text counts as empty. Without examples of both kinds, every score is
    the share of toxic labels, or 0 without labels. Repeated doc_ids keep a row each.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("_text")
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    learnt = docs.where(may_learn).select("doc_id", text).join(known, F.col("doc_id") == F.col("_id"))
    usable = known.join(docs.where(may_learn).select("doc_id"), F.col("doc_id") == F.col("_id"), "left_semi")
    n, n_toxic = usable.agg(F.count("*"), F.coalesce(F.sum("_toxic"), F.lit(0))).first()
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    within = min(1.0, max_labelled / max(n, 1))
    sample = learnt.where(share < within).select("_text", "_toxic", (share < within * 0.7).alias("_fit")).checkpoint()
    order = F.xxhash64("word")
    examples = "word binary, around bigint, toxic int"
    fit = sample.where("_fit").select("_text", "_toxic")

    def learn(least: int, most: int, *joined: frozenset) -> tuple[list[bytes], list[bytes]]:
        is_toxic = (F.col("bad") >= least) & (F.col("bad") > 10 * F.col("good"))
        words = (fit.mapInArrow(_examples(*joined), examples)
                 .groupBy("word").agg(F.count_distinct(F.when(F.col("toxic") == 1, F.col("around"))).alias("bad"),
                                      F.count_distinct(F.when(F.col("toxic") == 0, F.col("around"))).alias("good")).checkpoint())
        toxic = [bytes(r.word) for r in words.where(is_toxic).orderBy(F.desc("bad"), order).limit(most // 10).collect()]
        # Half of the clean examples are the commonest words, the others stand for the many rare ones.
        clean_words = words.where("good > 0").where(~is_toxic)
        return toxic, [bytes(r.word) for by in (F.desc("good"), order)
                       for r in clean_words.orderBy(by, order).limit(most * 9 // 20).collect()]

    toxic, clean = learn(least_contexts, max_words)
    # There are so many joined words that some are in a few toxic texts only by chance.
    insults, least = frozenset(toxic), 2 * least_contexts
    toxic_joined, clean_joined = learn(least, max_words // 5, insults)
    if not (toxic or toxic_joined) or not clean:
        return docs.select("doc_id", F.lit(n_toxic / max(n, 1)).alias("score")).withColumn(
            "predicted", (F.col("score") >= threshold).cast("int"))
    toxic = [w for pair in zip_longest(toxic, toxic_joined) for w in pair if w]
    mixed = [w for pair in zip(clean, clean[len(clean) // 2:]) for w in pair] + clean_joined
    weights, bias = fit_machine(toxic, list(dict.fromkeys(mixed)))
    machine = docs.sparkSession.sparkContext.broadcast((weights.astype(np.float32), bias))
    columns = ["top", "second", "kinds"]
    doubles = ", top double, second double, kinds double"
    kept_back = VectorAssembler(inputCols=columns, outputCol="features").transform(
        sample.where(~F.col("_fit")).select(F.col("_toxic").cast("double").alias("label"), "_text")
        .mapInArrow(_strongest(machine), "label double" + doubles))
    # Scored in parallel, then in one order, so that the sums of the fit always agree.
    in_order = kept_back.repartition(1).sortWithinPartitions("label", *columns).checkpoint()
    fitted = LogisticRegression(regParam=1e-3, maxIter=50).fit(in_order)
    odds = sum((F.col(c) * float(w) for c, w in zip(columns, fitted.coefficients)), F.lit(float(fitted.intercept)))
    return (docs.select("doc_id", text).mapInArrow(_strongest(machine), f"doc_id {dict(docs.dtypes)['doc_id']}" + doubles)
            .select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
