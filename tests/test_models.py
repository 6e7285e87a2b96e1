"""Queries without an exact SQL statement: checked against brute force,
error bounds or held-out accuracy."""

import itertools
import math
import random

from pyspark.sql import functions as F

from cobasket.operators.baskets import baskets, basket_sizes
from cobasket.operators.counting import copurchase_counts
from cobasket.operators.embeddings import embedding_cosine, product_embeddings, rating_blocks
from cobasket.operators.graph import connected_components
from cobasket.operators.itemsets import _candidates, frequent_itemsets
from cobasket.operators.sketches import (
    basket_size_quantiles,
    distinct_pairs_estimate,
    heavy_pairs,
    partner_count_estimates,
)
from cobasket.plans import analytics

SCHEMA = "order_id bigint, product_id bigint"


def _random_rows(seed, orders=300, products=40):
    rng = random.Random(seed)
    rows = []
    for o in range(orders):
        k = rng.choice([1, 2, 3, 4, 6, 10])
        picks = [rng.choice([1, 2, 3]) if rng.random() < 0.4 else rng.randint(1, products) for _ in range(k)]
        rows += [(o, p) for p in picks]
    return rows


def _baskets_py(rows):
    b = {}
    for o, p in rows:
        b.setdefault(o, set()).add(p)
    return b


def test_frequent_itemsets_match_brute_force(spark):
    rows = _random_rows(1)
    df = spark.createDataFrame(rows, SCHEMA)
    bs = _baskets_py(rows)
    threshold = 12
    got = {tuple(r.items): r.freq for r in frequent_itemsets(baskets(df), len(bs), threshold).collect()}
    expect = {}
    for size in range(1, 6):
        cands = {c for items in bs.values() for c in itertools.combinations(sorted(items), size)}
        for c in cands:
            f = sum(1 for items in bs.values() if set(c) <= items)
            if f >= threshold:
                expect[c] = f
    assert got == expect


def test_connected_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(45)]
    edges = [(min(a, b), max(a, b)) for a, b in edges if a != b]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in {x for e in edges for x in e}:
        members.setdefault(find(v), []).append(v)
    expect = {v: min(vs) for vs in members.values() for v in vs}
    df = spark.createDataFrame(edges, "item1 bigint, item2 bigint")
    got = {r.product_id: r.cluster_id for r in connected_components(df).collect()}
    assert got == expect


def test_sketches_within_bounds(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/order_items.parquet")
    b = baskets(items)
    exact = copurchase_counts(items)
    n_pairs = exact.count()
    est = distinct_pairs_estimate(b).first()
    assert abs(est.distinct_pairs_est - n_pairs) <= 0.05 * n_pairs
    assert est.pair_occurrences == exact.agg(F.sum("count")).first()[0]

    partners = {}
    for r in exact.collect():
        partners[r.item1] = partners.get(r.item1, 0) + 1
        partners[r.item2] = partners.get(r.item2, 0) + 1
    got = {r.product_id: r.partners_est for r in partner_count_estimates(b).collect()}
    assert set(got) == set(partners)
    assert all(abs(got[p] - partners[p]) <= 0.05 * partners[p] for p in partners)


def test_heavy_pairs_keep_every_pair_above_threshold(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/order_items.parquet")
    b = baskets(items)
    n = b.count()
    t = -(-n // 1000)
    exact = {(r.item1, r.item2): r["count"] for r in copurchase_counts(items).collect()}
    got = {(r.item1, r.item2): r.est_count for r in heavy_pairs(b, t).collect()}
    assert {k for k, c in exact.items() if c >= t} <= set(got)
    assert all(exact[k] >= t / 2 and abs(v - exact[k]) <= 0.05 * exact[k] for k, v in got.items())


def test_quantiles_within_rank_bounds(spark, small_dir):
    items = spark.read.parquet(f"{small_dir}/order_items.parquet")
    sizes = sorted(r.basket_size for r in basket_sizes(items).collect())
    n = len(sizes)
    for r in basket_size_quantiles(basket_sizes(items)).collect():
        at_most = sum(1 for s in sizes if s <= r.basket_size)
        at_least = sum(1 for s in sizes if s >= r.basket_size)
        assert at_most >= (r.q - 0.01) * n and at_least >= (1 - r.q - 0.01) * n


def test_embeddings_rank_held_out_partners_above_strangers(spark):
    # Two made-up product families that are bought within themselves only.
    rng = random.Random(11)
    rows = []
    for o in range(600):
        family = range(1, 21) if o % 2 else range(21, 41)
        rows += [(o, p) for p in rng.sample(list(family), 4)]
    df = spark.createDataFrame(rows, SCHEMA)
    counts = copurchase_counts(df)
    emb = product_embeddings(counts, rank=8, iterations=10)
    same = spark.createDataFrame([(1, 2), (3, 4), (21, 22), (23, 24)], "item1 bigint, item2 bigint")
    other = spark.createDataFrame([(1, 22), (3, 24), (2, 21), (4, 23)], "item1 bigint, item2 bigint")
    def mean(d):
        return embedding_cosine(emb, d).agg(F.avg("cosine")).first()[0]

    assert mean(same) > mean(other) + 0.3


def test_registered_sketch_queries_run(spark, small_dir):
    assert analytics.approx_basket_size_quantiles(spark, small_dir).count() == 4
    assert analytics.product_clusters(spark, small_dir).where("cluster_id > product_id").count() == 0
    assert not math.isnan(analytics.approx_distinct_pairs(spark, small_dir).first()[0])


def test_embedding_blocks_grow_with_the_ratings():
    assert rating_blocks(0) == rating_blocks(1_000_000) == 10
    assert rating_blocks(800_000_000) == 200


def test_sets_grow_only_from_frequent_parts(spark):
    sets = spark.createDataFrame([([1, 2],), ([1, 3],), ([2, 4],)], "items array<long>")
    assert [r["items"] for r in _candidates(sets).collect()] == [[1, 2, 3]]
