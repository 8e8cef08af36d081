"""Connected groups equal those of a union-find over the same links."""

import random

from tests.helpers import rows_of, write_table
from tributary.operators.components import connected
from tributary.plans import logins


def groups(links):
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return sorted(((x, root(x)) for x in parent), key=repr)


def test_groups_equal_union_find(spark):
    draw = random.Random(2)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(120)]
    star = [("hub", f"s{i}") for i in range(50)]
    rest = [(f"n{draw.randrange(200)}", f"n{draw.randrange(200)}") for _ in range(120)]
    links = [*chain, *star, *rest, ("alone", "alone"), star[0], star[0][::-1]]
    draw.shuffle(links)
    frame = spark.createDataFrame([*links, (None, "x"), ("y", None)], "a string, b string")
    assert rows_of(connected(frame)) == groups(links)
    assert connected(frame.limit(0)).count() == 0


def campaigns(rows):
    counts = {}
    for _, user, ip, kind, _ in set(rows):
        if kind == "fail" and user is not None and ip is not None:
            counts[ip, user] = counts.get((ip, user), 0) + 1
    links = [((0, ip), (1, user)) for (ip, user), n in counts.items() if n >= 3]
    return sorted((("account" if k else "ip", name, first) for (k, name), (_, first) in groups(links)), key=repr)


def test_campaigns_equal_union_find(spark, scratch, data_dir):
    # Made-up attempts; an address and an account share the name "x".
    seen = [("a1", "u1"), ("a2", "u1"), ("a2", "u2"), ("a3", "u3"), ("x", "x"), ("a0", "x"), (None, "u1"), ("a9", None)]
    rows = [(i, user, ip, "fail", None) for i, (ip, user) in enumerate(seen * 3)]
    rows += [(100 + i, "u3", "a1", kind, 5) for i, kind in enumerate(["fail", "fail", "FAIL", "success"])] + [(100, "u3", "a1", "fail", 5)]
    folder = write_table(spark, scratch, "login_events", rows)
    assert rows_of(logins.login_attack_campaigns(spark, folder)) == campaigns(rows)
    for name in ("sf0.01", "odd"):
        table = [tuple(r) for r in logins._logins(spark, f"{data_dir}/{name}").collect()]
        assert rows_of(logins.login_attack_campaigns(spark, f"{data_dir}/{name}")) == campaigns(table)
