"""Co-watched titles against a brute-force count, with short and very long
lists and several title blocks. Users and titles are made up for the test."""

import itertools
import random
from collections import Counter

from tagtally.operators.cowatch import shared_completions, co_watched_titles


def brute(pairs):
    by_user = {}
    for u, a in pairs:
        by_user.setdefault(u, set()).add(a)
    c = Counter()
    for titles in by_user.values():
        for a, b in itertools.combinations(sorted(titles), 2):
            c[(a, b)] += 1
    return c


def test_shared_completions_of_short_and_long_lists(spark):
    rng = random.Random(5)
    pairs = {(u, rng.randrange(60)) for u in range(40) for _ in range(rng.randrange(1, 6))}
    pairs |= {(999, a) for a in range(55)}          # a bulk user with nearly every title
    pairs |= {(998, a) for a in range(0, 60, 2)}
    df = spark.createDataFrame(sorted(pairs), "user_id bigint, anime_id bigint")
    want = brute(pairs)
    for titles, users, tasks in ((20, 4, 1), (15, 1000, 50), (1000, 5, 4), (1000, 1000, 4)):
        got = {(r.a, r.b): r.shared for r in shared_completions(df, titles, users, tasks).collect()}
        assert got == dict(want), (titles, users, tasks)
    assert shared_completions(df.limit(0)).count() == 0


def test_top_partners_order_and_symmetry(spark):
    rows = [(u, a, 1, "Completed") for u, a in [(1, 10), (1, 11), (2, 10), (2, 11), (3, 10), (3, 12), (4, 13)]]
    rows.append((5, 10, 1, "Watching"))
    state = spark.createDataFrame(rows, "user_id bigint, anime_id bigint, update_id bigint, status string")
    got = [(r.anime_id, r.rank, r.other_id, r.shared_users) for r in co_watched_titles(state).collect()]
    assert sorted(got) == [(10, 1, 11, 2), (10, 2, 12, 1), (11, 1, 10, 2), (12, 1, 10, 1)]


def test_best_partners_over_several_blocks_and_pieces(spark):
    rng = random.Random(8)
    pairs = {(u, rng.randrange(50)) for u in range(60) for _ in range(rng.randrange(1, 9))} | {(99, a) for a in range(50)}
    counts = brute(pairs)
    partners = {}
    for (a, b), n in counts.items():
        partners.setdefault(a, []).append((-n, b))
        partners.setdefault(b, []).append((-n, a))
    want = sorted((a, i + 1, b, -n) for a, found in partners.items() for i, (n, b) in enumerate(sorted(found)[:3]))
    state = spark.createDataFrame([(*p, "Completed") for p in sorted(pairs)], "user_id bigint, anime_id bigint, status string")
    for sizes in ((8, 5), (8, 10 ** 6), (1000, 40)):
        assert sorted(tuple(r) for r in co_watched_titles(state, 3, *sizes).collect()) == want, sizes


def test_only_the_best_partners_leave_a_task(spark):
    # Made-up lists: five users with the same 400 titles make 79,800 pairs.
    rows = [(u, a, "Completed") for u in range(5) for a in range(400)]
    top = co_watched_titles(spark.createDataFrame(rows, "user_id bigint, anime_id bigint, status string"), 2, 50)
    assert top.count() == 800
    plan = top._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("MapInPandas")]
