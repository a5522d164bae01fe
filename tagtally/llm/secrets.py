"""Finding credentials and telling live-looking ones from copied examples.

Patterns find candidate values in each text. How widely a value is spread over
the corpus then decides what it is: one that many owners carry is an example out
of documentation, one that stays with its owner looks live. Long opaque tokens
that no pattern names are ordinary text unless they, too, stay with an owner.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# name, pattern, group holding the value, least length of the value
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
KINDS = tuple(p[0] for p in PATTERNS)
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[a-z+/_-]*[A-Z0-9])[A-Za-z0-9+/_-]{24,}={0,2}")
SPAN = "struct<kind:string,start:int,end:int,value:binary>"


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every pattern's matches, by start and then in pattern order."""
    spans = [(m.start(), order, kind, m.end(), m[group])
             for order, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [(kind, start, end, value) for start, _, kind, end, value in sorted(spans)]


def find_opaque(text: str, known: list[tuple[str, int, int, str]]) -> list[tuple[str, int, int, str]]:
    """Long tokens mixing lower case, upper case and digits that touch none of the ``known`` spans."""
    return [("opaque", m.start(), m.end(), m[0]) for m in OPAQUE.finditer(text)
            if re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]) and re.search("[0-9]", m[0])
            and not any(m.start() < end and start < m.end() for _, start, end, _ in known)]


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, _ in spans)


def _scan(batches):
    for batch in batches:
        *about, texts = batch.columns
        found, counts, digests = [], {k: [] for k in KINDS}, []
        for text in texts:
            text = text.as_py() or ""
            spans = find_spans(text)
            kinds = [s[0] for s in spans]
            for k in KINDS:
                counts[k].append(kinds.count(k))
            digests.append(hashlib.sha256(joined(spans).encode()).hexdigest())
            found.append([{"kind": k, "start": a, "end": b, "value": hashlib.sha256(v.encode()).digest()[:16]}
                          for k, a, b, v in spans + find_opaque(text, spans)])
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.binary())])
        yield pa.RecordBatch.from_arrays(
            [*about, *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(digests),
             pa.array(found, pa.list_(span))],
            ["doc_id", "owner", "repository", "content", *(f"n_{k}" for k in KINDS), "base_sha256", "found"])


def scan_secrets(docs: DataFrame, owner: Column, repository: Column, example_owners: int = 3,
                 example_repositories: int = 5) -> DataFrame:
    """Scan every whole text and judge each value by its spread over the corpus.

    A value is an example once it is seen with ``example_owners`` distinct owners
    or in ``example_repositories`` distinct repositories, else it is live. Texts
    copied as a whole count once, for the least of their owners. Returns
    per document: doc_id, n_assign, n_access, n_hex, base_sha256 (digest of the
    pattern spans), n_live (pattern spans with live values) and found, an array of
    kind, start, end and live, in code points: all pattern spans, and opaque tokens
    where live. A null text is empty; a null owner or repository counts as one of
    its own. doc_id must be unique; rows where it is null have no opaque spans and
    no live ones.
    """
    id_type = dict(docs.dtypes)["doc_id"]
    scanned = (docs.select("doc_id", F.coalesce(owner.cast("string"), F.lit("")).alias("owner"),
                           F.coalesce(repository.cast("string"), F.lit("")).alias("repository"),
                           F.xxhash64("text").alias("content"), "text")
               .mapInArrow(_scan, f"doc_id {id_type}, owner string, repository string, content bigint, "
                                  + ", ".join(f"n_{k} bigint" for k in KINDS)
                                  + f", base_sha256 string, found array<{SPAN}>").checkpoint())
    values = scanned.select("doc_id", "owner", "repository", "content", F.explode("found").alias("s")).select(
        "doc_id", "owner", "repository", "content", F.col("s.value").alias("value"))
    # A text that was copied as a whole is one sighting. Copies of one example collapse before the shuffle;
    # afterwards a value has few rows per owner and repository.
    sighted = values.groupBy("value", "content").agg(F.min(F.struct("owner", "repository")).alias("by"))
    spread = (sighted.groupBy("value", "by.owner", "by.repository").agg(F.lit(1).alias("_"))
              .groupBy("value").agg(F.count_distinct("owner").alias("owners"), F.count("*").alias("repositories"))
              .where((F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
              .select("value").checkpoint())
    live = (values.join(spread, "value").groupBy("doc_id").agg(F.collect_set("value").alias("live_values"))
            .withColumnRenamed("doc_id", "_id"))
    none = F.array().cast("array<binary>")
    judged = scanned.join(live, F.col("doc_id") == F.col("_id"), "left").withColumn(
        "found", F.transform("found", lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
            F.array_contains(F.coalesce("live_values", none), s["value"]).alias("live"))))
    return judged.select(
        "doc_id", *(f"n_{k}" for k in KINDS), "base_sha256",
        F.size(F.filter("found", lambda s: s["live"] & (s["kind"] != "opaque"))).cast("long").alias("n_live"),
        F.array_sort(F.filter("found", lambda s: s["live"] | (s["kind"] != "opaque")),
                     lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                     .otherwise(_order(a["kind"]) - _order(b["kind"]))).alias("found"))


def _order(kind: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, (*KINDS, "opaque"))), kind).cast("int")


def mask_secrets(docs: DataFrame, found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace the live spans of ``found`` in the texts of ``docs``; overlapping spans become one mask.

    ``n_chars``, where ``docs`` has it, is set to the new length of changed texts.
    """
    spans = found.select(F.col("doc_id").alias("id"), F.filter("found", lambda s: s["live"]).alias("live")).where(F.size("live") > 0)
    text = F.col("doc.text")
    # state: text so far and the position up to which the old text is dealt with
    state = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    masked = F.aggregate("live", state, lambda a, s: F.struct(
        F.when(s["start"] >= a["done"], F.concat(
            a["text"], F.substring(text, a["done"] + 1, s["start"] - a["done"]), F.lit(mask)))
        .otherwise(a["text"]).alias("text"), F.greatest(a["done"], s["end"]).alias("done")),
        lambda a: F.concat(a["text"], F.substring(text, a["done"] + 1, F.length(text))))
    # The document's own columns stay in a struct, so that none can clash with those of the spans.
    joined_docs = (docs.select(F.struct("*").alias("doc")).join(spans, F.col("doc.doc_id") == F.col("id"), "left")
                   .select("doc", F.when(F.col("live").isNotNull(), masked).alias("new")))
    out = {c: F.col("doc")[c] for c in docs.columns}
    out["text"] = F.coalesce("new", text)
    if "n_chars" in out:
        out["n_chars"] = F.when(F.col("new").isNotNull(), F.length("new").cast(docs.schema["n_chars"].dataType)).otherwise(out["n_chars"])
    return joined_docs.select(*[c.alias(name) for name, c in out.items()])
