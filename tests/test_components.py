"""Identity clusters and renewal chains equal a brute-force union-find."""

import datetime as dt
import random

from pyspark.sql import functions as F

from coverwise import jobs
from coverwise.plans import portfolio
from tests.conftest import data_dir


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_identity_clusters_match_union_find(spark):
    raw = data_dir("odd")
    rows = jobs.layers(spark, raw).bronze_customers.filter(F.col("customer_id").isNotNull()).collect()
    uf = UnionFind()
    by_key = {}
    for r in rows:
        uf.find(r.customer_id)
        if r.name is not None and r.dob is not None:
            by_key.setdefault(("n", r.name.strip(" ").lower(), r.dob), []).append(r.customer_id)
        a = r.address_struct
        if a is not None and all(getattr(a, f) is not None for f in ("street", "city", "state", "zip")):
            key = ("a",) + tuple(getattr(a, f).strip(" ").lower() for f in ("street", "city", "state", "zip"))
            by_key.setdefault(key, []).append(r.customer_id)
    for ids in by_key.values():
        for other in ids[1:]:
            uf.union(ids[0], other)
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in jobs.customer_identity_clusters(spark, raw).collect()}
    sizes = {}
    for i in uf.parent:
        sizes[uf.find(i)] = sizes.get(uf.find(i), 0) + 1
    assert got == {i: (uf.find(i), sizes[uf.find(i)]) for i in uf.parent}


def test_renewal_chains_match_union_find(spark):
    raw = data_dir("sf0.01")
    pol = jobs.layers(spark, raw).bronze_policies.filter(
        F.col("policy_id").isNotNull() & F.col("customer_id").isNotNull() & F.col("vehicle_id").isNotNull()
        & F.col("start_date").isNotNull()).collect()
    nodes = {}
    for r in pol:
        far = dt.date(9999, 12, 31)
        cur = nodes.get(r.policy_id)
        cand = (r.start_date, r.end_date or far, r)
        if cur is None or (cand[0], -(cand[1] - far).days) < (cur[0], -(cur[1] - far).days):
            nodes[r.policy_id] = cand
    uf = UnionFind()
    items = [(pid, v[2].customer_id, v[2].vehicle_id, v[0], None if v[1] == dt.date(9999, 12, 31) else v[1])
             for pid, v in nodes.items()]
    for pid, *_ in items:
        uf.find(pid)
    for a in items:
        if a[4] is None:
            continue
        for b in items:
            if b[0] != a[0] and b[1] == a[1] and b[2] == a[2] and \
                    a[4] - dt.timedelta(days=30) <= b[3] <= a[4] + dt.timedelta(days=31):
                uf.union(a[0], b[0])
    got = {r.policy_id: (r.chain_id, r.chain_length, r.chain_position)
           for r in jobs.policy_renewal_chains(spark, raw).collect()}
    members = {}
    for pid, _, _, start, _ in items:
        members.setdefault(uf.find(pid), []).append((start, pid))
    expected = {}
    for root, chain in members.items():
        for pos, (_, pid) in enumerate(sorted(chain), start=1):
            expected[pid] = (root, len(chain), pos)
    assert got == expected


def test_fleet_renewals_need_few_links(spark):
    rng = random.Random(5)
    day = dt.date(2022, 1, 1)
    # made-up terms: few and many on one label, short, backwards and open-ended ones among them
    rows = []
    for vehicle, n, spread in [("a", 40, 3000), ("b", 40, 900), ("c", 60, 90), ("d", 3, 40)]:
        for _ in range(n):
            start = day + dt.timedelta(days=rng.randrange(spread))
            end = None if rng.random() < 0.1 else start + dt.timedelta(days=rng.choice([-40, 0, 5, 30, 100, 365]))
            rows.append((len(rows) + 1, 1, vehicle, start, end, "AUTO"))
    terms = spark.createDataFrame(rows, "policy_id long, customer_id long, vehicle_id string, start_date date, end_date date, policy_type string")
    uf, renewed = UnionFind(), set()
    for a, _, vehicle, _, end, _ in rows:
        uf.find(a)
        for b, _, other, start, _, _ in rows:
            if a != b and vehicle == other and end and -30 <= (start - end).days <= 31:
                uf.union(a, b)
                renewed.add(a)
    assert portfolio.renewal_links(terms).count() <= 3 * len(rows)
    assert {r.policy_id: r.chain_id for r in portfolio.policy_renewal_chains(terms).collect()} == {r[0]: uf.find(r[0]) for r in rows}
    last = max(r[3] for r in rows)
    judged = {r[0] for r in rows if r[4] and r[4] + dt.timedelta(days=31) <= last}
    found = portfolio.policy_lapse_rates(terms).agg(F.sum("ended"), F.sum("renewed")).first()
    assert tuple(found) == (len(judged), len(judged & renewed))
