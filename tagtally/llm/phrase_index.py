"""A positional inverted index over the corpus, searched for exact and near phrases.

The index is written once and can serve any number of searches. It is partitioned
by document: a row lists the words of one document, each with its positions. A
phrase is looked up from its rarest word on, by intersecting the words' posting
lists shifted by their offsets. The phrases come in blocks of bounded size, and
each block is searched for in the whole index.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtally.plans.tables import publish

# Lower-cases A-Z, keeps digits, a-z and all non-ASCII bytes, and turns everything else into blanks.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
KEYS = ["doc_id", "row", "n_words"]
PIECE = 1 << 23  # bytes of text indexed at a time


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def windows_of(text: bytes, length: int) -> list[list[bytes]]:
    """Every run of ``length`` words; a shorter text is one window, one without words none."""
    words = words_of(text)
    return [words[i:i + length] for i in range(max(1, len(words) - length + 1))] if words else []


def _windows(length):
    def run(batches):
        for batch in batches:
            items, words = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for window in windows_of(text, length):
                    items.append(item)
                    words.append(window)
            yield pa.RecordBatch.from_arrays([pa.array(items, pa.string()), pa.array(words, pa.list_(pa.binary()))],
                                             ["item_id", "words"])
    return run


class Phrases:
    """A block of phrases with its vocabulary, as sent to every task."""

    def __init__(self, rows: list[tuple[str, list[bytes]]]):
        self.items = sorted({item for item, _ in rows})
        number = {item: i for i, item in enumerate(self.items)}
        owners: dict[tuple[bytes, ...], set[int]] = {}
        for item, words in rows:
            owners.setdefault(tuple(words), set()).add(number[item])
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for words in owners for w in words}))}
        self.phrases = [(np.array([self.vocabulary[w] for w in words]), sorted(items)) for words, items in owners.items()]


def _index(batches):
    """Each document's words in any order, with the places where they stand."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
        cuts = [0, *(np.flatnonzero(np.diff(ends // PIECE)) + 1), len(batch)]
        for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:])):
            words = [words_of(text.as_py()) for text in part.column("text")]
            n = np.array([len(w) for w in words], dtype=np.int64)
            coded = pa.array([w for own in words for w in own], pa.binary()).dictionary_encode()
            codes, doc = coded.indices.to_numpy(), np.repeat(np.arange(len(n)), n)
            place = np.arange(len(codes)) - np.repeat(np.cumsum(n) - n, n)
            order = np.lexsort((codes, doc))  # keeps the places of a word in ascending order
            codes, doc = codes[order], doc[order]
            first = np.flatnonzero(np.r_[True, (np.diff(codes) != 0) | (np.diff(doc) != 0)][:len(codes)])
            of_doc = pa.array(np.searchsorted(doc[first], np.arange(len(n) + 1)), pa.int32())
            places = pa.ListArray.from_arrays(pa.array(np.append(first, len(codes)), pa.int32()), pa.array(place[order], pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("row"), pa.array(n), pa.ListArray.from_arrays(of_doc, coded.dictionary.take(pa.array(codes[first]))),
                 pa.ListArray.from_arrays(of_doc, places)], ["doc_id", "row", "n_words", "words", "places"])


def index_words(docs: DataFrame) -> DataFrame:
    """Store the index of ``docs`` (doc_id, text): doc_id, row, n_words, words, places.

    ``row`` tells rows apart that share a doc_id, ``words`` has each word of the
    document once and ``places`` the numbers of the words where it stands. A null
    or empty text has no words. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.monotonically_increasing_id().alias("row"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    return publish(docs.sparkSession, texts.mapInArrow(
        _index, f"doc_id {dict(docs.dtypes)['doc_id']}, row bigint, n_words bigint, words array<binary>, places array<array<int>>"), "word-index")


class Postings:
    """Posting lists of the searched terms in a batch of the index, whose documents follow each other with gaps."""

    def __init__(self, batch: pa.RecordBatch, starts: np.ndarray, vocabulary: pa.Array):
        words, places = batch.column("words"), batch.column("places")
        terms = pc.fill_null(pc.index_in(words.flatten(), value_set=vocabulary), -1).to_numpy()
        lists = places.flatten()
        n = pc.list_value_length(lists).to_numpy()
        begin = np.repeat(starts, pc.list_value_length(words).to_numpy())
        terms, positions = np.repeat(terms, n), np.repeat(begin, n) + lists.flatten().to_numpy()
        known = np.flatnonzero(terms >= 0)
        terms = terms[known]
        self.positions = positions[known][np.argsort(terms, kind="stable")]
        self.ends = np.cumsum(np.bincount(terms, minlength=len(vocabulary)))
        self.counts = np.diff(self.ends, prepend=0)

    def of(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term] - self.counts[term]:self.ends[term]]

    def exact(self, phrase: np.ndarray) -> np.ndarray:
        """First positions of a phrase whose terms all occur, starting from its rarest term."""
        order = np.argsort(self.counts[phrase], kind="stable")
        starts = self.of(phrase[order[0]]) - order[0]
        for offset in order[1:]:
            if not len(starts):
                break
            own, wanted = self.of(phrase[offset]), starts + offset
            starts = starts[own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted]
        return starts

    def near(self, phrase: np.ndarray, reach: int) -> np.ndarray:
        """Positions of the rarest term with all the phrase's words at most ``reach`` words away, in any order.

        A term that the phrase repeats must be there as often.
        """
        terms, times = np.unique(phrase, return_counts=True)
        order = np.argsort(self.counts[terms], kind="stable")
        found = self.of(terms[order[0]])
        for term, least in zip(terms[order], times[order]):
            if not len(found):
                break
            own = self.of(term)
            around = np.searchsorted(own, found + reach, side="right") - np.searchsorted(own, found - reach)
            found = found[around >= least]
        return found


def _search(phrases, length, reach, short_inside):
    margin = max(length, reach) + 1

    def run(batches):
        block = phrases.value
        vocabulary = pa.array(list(block.vocabulary), pa.binary())
        for batch in batches:
            n = batch.column("n_words").to_pylist()
            starts = margin + np.concatenate([[0], np.cumsum(np.array(n[:-1], dtype=np.int64) + margin)]).astype(np.int64)
            postings = Postings(batch, starts, vocabulary)
            spans: list[set] = [set() for _ in n]
            items: list[set] = [set() for _ in n]
            close: list[set] = [set() for _ in n]
            for phrase, owners in block.phrases:
                if not postings.counts[phrase].min():
                    continue
                hits = postings.exact(phrase)
                rows = np.searchsorted(starts, hits, side="right") - 1
                for row, first in zip(rows.tolist(), (hits - starts[rows]).tolist()):
                    if len(phrase) == length or short_inside or len(phrase) == n[row]:
                        spans[row].add((first, first + len(phrase)))
                        items[row].update(owners)
                if reach:
                    for row in np.unique(np.searchsorted(starts, postings.near(phrase, reach), side="right") - 1).tolist():
                        if len(phrase) == length or short_inside or len(phrase) == n[row]:
                            close[row].update(owners)
            names = block.items
            yield pa.RecordBatch.from_arrays([
                *(batch.column(name) for name in KEYS),
                pa.array([[{"start": a, "end": b} for a, b in merged(s)] for s in spans],
                         pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                *(pa.array([[names[i] for i in sorted(s)] for s in found], pa.list_(pa.string())) for found in (items, close))],
                [*KEYS, "spans", "items", "near_items"])
    return run


def merged(spans) -> list[tuple[int, int]]:
    """Sorted, with touching or overlapping spans made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_phrases(docs: DataFrame, items: DataFrame, length: int = 10, reach: int = 0,
                 block_windows: int = 50_000, short_inside: bool = True) -> DataFrame:
    """Index ``docs`` and search them for passages of ``items``; see ``search_index``."""
    return search_index(index_words(docs), items, length, reach, block_windows, short_inside)


def search_index(index: DataFrame, items: DataFrame, length: int = 10, reach: int = 0,
                 block_windows: int = 50_000, short_inside: bool = True) -> DataFrame:
    """Which passages of ``items`` (item_id, text) occur in which documents of a stored ``index``.

    Words are runs of digits, letters and non-ASCII characters with A-Z
    lower-cased. Each run of ``length`` words of an item is a phrase, and so is
    an item of fewer words; without ``short_inside``, such an item only matches
    a document of as many words. Returns per document: doc_id, n_words,
    spans (array of start and end word numbers covered by exact matches, which may
    overlap if several blocks found them), items (sorted ids of the items matched
    exactly) and near_items (with ``reach`` above 0: those with a phrase whose words
    all lie within ``reach`` words of its rarest one). A null text has no words and
    an item without id takes no part. Each indexed row comes back as one row,
    whatever its doc_id.

    About ``block_windows`` phrases are searched at a time, so memory stays
    bounded however many items there are. An item's windows may spread over blocks.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    windows = (items.where("item_id IS NOT NULL").select(F.col("item_id").cast("string").alias("item_id"), text.alias("text"))
               .mapInArrow(_windows(length), "item_id string, words array<binary>").checkpoint())
    blocks = windows.count() // block_windows + 1
    context = index.sparkSession.sparkContext
    schema = (f"doc_id {dict(index.dtypes)['doc_id']}, row bigint, n_words bigint, spans array<struct<start:bigint,end:bigint>>, "
              "items array<string>, near_items array<string>")
    found = None
    for block in range(blocks):
        rows = windows.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(blocks)) == block).collect()
        phrases = context.broadcast(Phrases([(r.item_id, [bytes(w) for w in r.words]) for r in rows]))
        part = index.mapInArrow(_search(phrases, length, reach, short_inside), schema)
        found = part if found is None else found.unionByName(part)
    if blocks > 1:
        flat = lambda name: F.array_sort(F.array_distinct(F.flatten(F.collect_list(name)))).alias(name)
        found = found.groupBy(*KEYS).agg(flat("spans"), flat("items"), flat("near_items"))
    return found.drop("row")


def words_covered(spans="spans"):
    """Number of words in an array of sorted, possibly overlapping spans."""
    state = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("done"))
    return F.aggregate(spans, state, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["done"]), F.lit(0))).alias("n"),
        F.greatest(a["done"], s["end"]).alias("done")), lambda a: a["n"])
