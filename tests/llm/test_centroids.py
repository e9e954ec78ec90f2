"""Exact k-means against a plain version with Python integers."""

import hashlib
import math

import numpy as np

from shelfcast.llm import centroids


def plain_clusters(rows, count=40, rounds=5):
    kept = [(i, [math.floor(256 * float(v)) for v in x]) for i, x in rows
            if x is not None and len(x) == 64 and all(v is not None and math.isfinite(v) for v in x)]
    order = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [x for _, x in order[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(x, c)), k) for k, c in enumerate(centres)) for _, x in kept]

    for _ in range(rounds):
        found = assign()
        for k in range(len(centres)):
            if members := [x for (_, x), (_, own) in zip(kept, found) if own == k]:
                centres[k] = [sum(v) // len(members) for v in zip(*members)]
    found = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    inertia = [sum(d for d, own in found if own == k) for k in range(len(centres))]
    return sorted((i, k, d, inertia[k], sum(inertia), digests[k]) for (i, _), (d, k) in zip(kept, found))


def odd_vectors():
    """Made-up vectors with groups, ties, repeats, and rows that can't be used."""
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 64))
    rows = [(i, [float(np.float32(v)) for v in centres[i % 6] + rng.normal(size=64) * 0.3]) for i in range(300)]
    rows += [(300 + i, [0.0] * 64) for i in range(5)] + [(7, rows[7][1]), (310, None), (311, [1.0] * 63), (312, [float("nan")] + [0.0] * 63),
                                                        (313, [None] + [0.0] * 63), (314, [float("inf")] + [0.0] * 63), (315, [])]
    return rows


def written(spark, rows, folder):
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_clusters_equal_plain_integers(spark, tmp_path):
    rows = odd_vectors()
    got = sorted(tuple(r) for r in centroids.clusters_at(spark, written(spark, rows, tmp_path)).collect())
    assert got == plain_clusters(rows)


def test_few_or_no_vectors(spark, tmp_path):
    rows = odd_vectors()[:3]
    assert sorted(tuple(r) for r in centroids.clusters_at(spark, written(spark, rows, tmp_path / "few")).collect()) == plain_clusters(rows)
    assert centroids.clusters_at(spark, written(spark, [], tmp_path / "none")).collect() == []


def test_bounds_leave_out_most_centroids_only():
    """Far groups are told apart by bounds alone, and near ones never wrongly."""
    rng = np.random.default_rng(1)
    x = rng.integers(-300, 300, (500, 64))
    centres = np.concatenate([x[:30], x[:10]])  # repeated centroids are ties
    axes = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    number, distance = centroids.nearest(x, centres, axes)
    full = ((x[:, None] - centres) ** 2).sum(2)
    assert (number == full.argmin(1)).all() and (distance == full.min(1)).all()
