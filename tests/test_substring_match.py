"""The n-gram substring join finds exactly the first matching pattern, like a brute-force scan."""

from __future__ import annotations

import random

from ledgerlens.operators.substring_match import first_substring_match


def test_matches_brute_force(spark):
    rnd = random.Random(11)
    alphabet = "ABCDE "
    texts = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 12))) for _ in range(400)})
    patterns = [("".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 5))), p) for p in range(60)]
    t = spark.createDataFrame([(x,) for x in texts], "text string")
    p = spark.createDataFrame(patterns, "pat string, pos int")
    got = {r.text: r.pos for r in first_substring_match(t, "text", p, "pat", ["pos"]).collect()}
    expected = {}
    for x in texts:
        hits = [pos for pat, pos in patterns if pat and pat in x]
        if hits:
            expected[x] = min(hits)
    assert got == expected
