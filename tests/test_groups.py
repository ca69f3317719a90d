"""Linked groups against a plain search, with long chains and one very common value."""

from __future__ import annotations

import random
from collections import defaultdict

from telesight.operators.groups import linked_groups
from telesight.plans.reports import same_person_ids


def test_groups_match_a_plain_search(spark):
    rng = random.Random(3)
    rows = [(rng.randint(0, 300), rng.randint(0, 250)) for _ in range(260)]
    rows += [(1000 + i, 1000 + i // 2) for i in range(60)] + [(1001 + i, 2000 + i // 2) for i in range(60)]  # a chain
    rows += [(3000 - i, 9999) for i in range(400)] + [(None, 1), (5000, None), (5001, None)]
    holders, links = defaultdict(set), defaultdict(set)
    for key, value in rows:
        if key is not None and value is not None:
            holders[value].add(key)
            links[key].add(value)
    want, seen = {}, set()
    for start in sorted(links):
        group, todo = set(), [start] if start not in seen else []
        while todo:
            key = todo.pop()
            if key not in group:
                group.add(key)
                todo += [k for value in links[key] for k in holders[value]]
        seen |= group
        want |= {k: start for k in group if len(group) > 1}
    got = linked_groups(spark.createDataFrame(rows, "key long, value long"), "key", "value", "head").collect()
    assert len(got) == len(want) and {r.key: r.head for r in got} == want


def test_ids_of_one_person(spark):
    # Made-up profiles: 1 and 2 share one address, 2 and 3 another.
    rows = [(2, "Ann Bos", "Laan 1"), (1, " ann BOS ", "laan 1"), (2, "Ann Bos", "Weg 2"), (3, "Ann Bos", "Weg 2 "), (4, "Ann  Bos", "Weg 2"),
            (5, None, "Weg 2"), (6, None, "Weg 2"), (7, " ", "Weg 3"), (8, " ", "Weg 3"), (9, "É", "x"), (10, "é", "x"), (None, "Ann Bos", "Laan 1"), (11, "Z", "q"), (11, "Z", "q")]
    profiles = spark.createDataFrame([(*row, 1.0) for row in rows], "id long, name string, address string, sales_amount double")
    assert sorted(tuple(r) for r in same_person_ids(profiles).collect()) == [(1, 1), (2, 1), (3, 1)]
    assert same_person_ids(profiles.limit(0)).collect() == []
