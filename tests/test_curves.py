import random

from chiplab.operators.curves import descending_totals


def _brute(rows):
    """Per group: totals at or above each score, and the next lower score's counts."""
    out = {}
    for g in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: -r[1])
        for i, (_, s, pos, neg) in enumerate(grp):
            above = [r for r in grp if r[1] >= s]
            nxt = grp[i + 1] if i + 1 < len(grp) else None
            out[(g, s)] = (sum(r[2] for r in above), sum(r[3] for r in above),
                           nxt[2] if nxt else None, nxt[3] if nxt else None, i == 0, nxt is None)
    return out


def test_descending_totals_with_crowded_scores(spark):
    rng = random.Random(7)
    rows = []
    for g in ("a", "b"):
        # most scores crowd just below 1, a few spread out, one group has a single score
        scores = {1 - rng.random() * 1e-6 for _ in range(150)} | {rng.random() for _ in range(20)} | {0.0, 1.0}
        rows += [(g, s, rng.randint(0, 3), rng.randint(0, 3)) for s in scores]
    rows.append(("c", 0.5, 2, 1))
    df = spark.createDataFrame(rows, "g string, score double, pos long, neg long")
    want = _brute(rows)
    for buckets in (4, 1024):
        got = {(r.g, r.score): (r.cum_pos, r.cum_neg, r.next_pos, r.next_neg, r.is_first, r.is_last)
               for r in descending_totals(df, ["g"], "score", ["pos", "neg"], buckets).collect()}
        assert got == want
