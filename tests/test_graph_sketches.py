"""Contact groups against a union-find over the same customers; sketches against exact answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from cardwise.operators.contacts import shared_contact_groups
from cardwise.operators.sketches import (
    approx_distinct_cards_per_branch, approx_frequent_cards, approx_value_quantiles_by_type,
)
from cardwise.plans.catalog import card_warehouse
from tests.conftest import data_dir


def _union_find_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owner = {}
    for ssn, phone, email in rows:
        find(ssn)
        for key in ([("p", phone)] if phone is not None else []) + (
            [("e", email.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))]
            if email is not None else []):
            if key in owner:
                union(ssn, owner[key])
            else:
                owner[key] = ssn
    members = {}
    for ssn, *_ in rows:
        members.setdefault(find(ssn), []).append(ssn)
    out = {}
    for group in members.values():
        if len(group) > 1:
            for s in group:
                out[s] = (min(group), len(group))
    return out


def test_groups_match_union_find_on_odd_rows(spark):
    c = card_warehouse(spark, data_dir("odd")).customers
    expected = _union_find_groups([(r.ssn, r.cust_phone, r.cust_email) for r in c.collect()])
    got = {r.ssn: (r.group_id, r.group_size) for r in shared_contact_groups(c).collect()}
    assert got == expected


def test_long_chain_is_one_group(spark):
    # A chain 1-2-3-...-12 alternating shared phones and e-mails (made-up contacts).
    rows = []
    for i in range(1, 13):
        phone = f"(555)000-{(i + 1) // 2:04d}"
        email = f"user{i // 2}@EXAMPLE.com" if i % 2 else f"USER{i // 2}@example.com"
        rows.append((i, phone, email))
    rows.append((99, None, None))
    c = spark.createDataFrame(rows, "ssn int, cust_phone string, cust_email string")
    got = {r.ssn: (r.group_id, r.group_size) for r in shared_contact_groups(c).collect()}
    assert got == _union_find_groups(rows)
    assert set(got.values()) == {(1, 12)}


def test_sketch_guarantees(spark):
    t = card_warehouse(spark, data_dir("sf0.01")).transactions
    values = {}
    for r in t.where("transaction_type IS NOT NULL AND transaction_value IS NOT NULL").select("transaction_type", "transaction_value").collect():
        values.setdefault(r.transaction_type, []).append(r.transaction_value)
    for r in approx_value_quantiles_by_type(t).collect():
        vs = sorted(values[r.transaction_type])
        n = len(vs)
        assert r.transaction_count == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x < v for x in vs) <= (q + 0.01) * n

    exact = {r.branch_code: r.n for r in t.where("branch_code IS NOT NULL").groupBy("branch_code").agg(F.countDistinct("cust_cc_no").alias("n")).collect()}
    for r in approx_distinct_cards_per_branch(t).collect():
        assert abs(r.card_count_estimate - exact[r.branch_code]) <= 0.05 * max(exact[r.branch_code], 1)

    cards = Counter(r.cust_cc_no for r in t.where("cust_cc_no IS NOT NULL").select("cust_cc_no").collect())
    n = sum(cards.values())
    got = {r.cust_cc_no: r.share_pct_estimate for r in approx_frequent_cards(t).collect()}
    for card, k in cards.items():
        share = 100.0 * k / n
        if share >= 1.0:
            assert card in got and abs(got[card] - share) <= 0.1 * share
        if share < 0.9:
            assert card not in got
