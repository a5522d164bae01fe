"""The manifest, the prefix trie and the language identifier against plain
versions on made-up rows with nulls, repeated rows and long threads."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tagtally.llm import language, merkle_log, prefix_trie


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def test_log_positions_follow_from_subtree_sizes():
    for leaves in (1, 2, 8, 9, 64, 65, 300, 512):
        height = merkle_log.levels(leaves)
        names = [f"{i:064d}" for i in range(leaves)]
        log = merkle_log.completed(names, height)
        assert len(log) == len(set(log)) == sum(-(-leaves // 8 ** k) for k in range(height + 1))
        for level, nodes in enumerate(plain_levels(names)):
            assert [log[merkle_log.log_position(level, i, leaves)] for i in range(len(nodes))] == nodes


def test_manifest_proves_every_row(spark):
    # One group spans several tiles, one has a single row; a group and some texts are null, and a row is repeated.
    rows = [(i, None if i % 50 == 3 else f"text é {i}", "big", "x") for i in range(1100)]
    rows += [(5000, "lone", "a", "x"), (6000, "null group", None, "x"), (6001, "", None, "x"), (6001, "", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, tree string")
    leaf = merkle_log.row_digest("doc_id", "text")
    copy = merkle_log.row_digest("doc_id", F.when(F.col("doc_id") % 7 == 0, F.lit("changed")).otherwise(F.col("text")))
    found = merkle_log.manifest(docs, F.col("part"), F.col("doc_id"), leaf, copy).select(
        "key", "leaf", "subroot", "root", merkle_log.proof_text().alias("proof"), merkle_log.folded_root(F.col("copy")).alias("folded")).collect()
    assert len(found) == len(rows)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    by_group = {g: [digest(field(i), field(t)) for i, t, p, _ in rows if p == g] for g in (None, "a", "big")}
    trees = {g: plain_levels(leaves) for g, leaves in by_group.items()}
    top = plain_levels([t[-1][0] for t in trees.values()])
    at = {leaf: (g, i) for g, leaves in by_group.items() for i, leaf in enumerate(leaves)}
    for r in found:
        group, place = at[r.leaf]
        proof = ""
        for levels, i in ((trees[group], place), (top, list(trees).index(group))):
            for nodes in levels[:-1]:
                run = i // 8 * 8
                proof += "".join(n for j, n in enumerate(nodes[run:run + 8], run) if j != i)
                i //= 8
        if r.key != 6001:  # either copy of the repeated row may stand first
            assert r.proof == proof
        assert (r.subroot, r.root) == (trees[group][-1][0], top[-1][0])
        assert (r.folded == r.root) == (r.key % 7 != 0)
    assert merkle_log.manifest(docs.where("false"), F.col("part"), F.col("doc_id"), leaf).count() == 0


def plain_trie(threads):
    members, children, totals = defaultdict(list), defaultdict(set), {}
    for conv, turns in threads.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [totals[c] for c in children[node]]
        totals[node] = (sum(b[0] for b in below) or 1, sum(b[1] for b in below) + words * (len(members[node]) - 1))
    return {(min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), *totals[n],
             sha256(",".join(str(c) for c in sorted(m) if len(threads[c]) == len(n)).encode()).hexdigest()) for n, m in members.items()}


def test_trie_matches_a_plain_one(spark, monkeypatch):
    monkeypatch.setattr(prefix_trie, "CELL", 7)  # so that these short threads are cut into cells, too
    pick, threads = random.Random(3), {}
    for conv in range(60):
        base = threads.get(pick.randrange(conv), [])[:pick.randrange(12)] if conv else []
        threads[conv] = base + [(pick.choice(("user", "")), pick.choice(("", "a b", "c", "d\te f"))) for _ in range(pick.randrange(5))]
    threads[100] = threads[101] = [("user", str(i)) for i in range(40)]
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in threads.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "left out", 1)], "conv_id long, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in threads], "conv_id long")
    found = prefix_trie.conversation_trie(turns, ids).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_trie(threads)


def test_trie_of_nothing_is_empty(spark):
    nothing = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.conversation_trie(nothing).count() == 0


def test_languages_are_told_apart(spark):
    # Made-up languages: each joins its own syllables to words.
    syllables = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "un", "gr", "est"], "cc": ["żó", "łą", "ść", "ny"]}

    def text(lang, seed, n):
        pick = random.Random(f"{lang}{seed}")
        return " ".join("".join(pick.choices(syllables[lang], k=pick.randint(1, 4))) for _ in range(n))
    rows = [(i, text(lang, i, 3 + i % 60), lang, 0.5) for i in range(120) for lang in syllables]
    odd = [(1000, None, "aa", 0.5), (1001, "", "aa", 0.5), (1002, "12 + 3 = 15!", "bb", 0.5), (1003, text("cc", 1, 20_000), None, 0.5)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score double")
    found = language.identify_languages(docs, F.col("doc_id") % 4 != 2).join(docs.select("doc_id", "lang").distinct(), "doc_id").collect()
    by_id = {r.doc_id: r for r in found if r.doc_id >= 1000}
    assert [by_id[i].lang_pred for i in range(1000, 1004)] == ["und", "und", "und", "cc"]
    assert all(0 <= r.score <= 1 for r in found)
    told = language.identify_languages(docs.select(F.struct("doc_id", "lang").alias("doc_id"), "text", "lang"), F.col("doc_id.doc_id") % 4 != 2)
    held_out = told.where("doc_id.doc_id % 4 = 2 AND doc_id.doc_id < 1000")
    assert held_out.where("doc_id.lang <> lang_pred").count() <= 0.02 * held_out.count()
    strange = docs.select("doc_id", F.when(F.col("doc_id") == 0, "qqq www zzz xxx jjj qqq").otherwise(F.col("text")).alias("text"), "lang")
    assert language.identify_languages(strange, F.col("doc_id") > 0).where("doc_id = 0 AND rejected").count() == 3


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    assert {tuple(r) for r in language.identify_languages(docs, F.lit(True)).collect()} == {(1, "und", 0.0, True), (2, "und", 0.0, True)}
    assert language.identify_languages(docs.where("false"), F.lit(True)).count() == 0
