"""K-means with bounds against a comparison of every vector with every centroid in each round."""

import hashlib

import numpy as np

from arrivals_warehouse.llm.centroids import clustered, losses
from arrivals_warehouse.llm.queries import embedding_clusters


def by_all_distances(rows, k, rounds, scale=256):
    order = sorted(range(len(rows)), key=lambda r: (hashlib.sha256(f"2:{'' if rows[r][0] is None else rows[r][0]}".encode()).hexdigest(), rows[r][1]))
    x = np.floor(scale * np.array([v for _, v in rows])).astype(np.int64)
    centroids = x[order[:k]]
    for step in range(rounds + 1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        own = distances.argmin(axis=1)
        if step < rounds:
            centroids = np.array([x[own == j].sum(axis=0) // (own == j).sum() if (own == j).any() else c for j, c in enumerate(centroids)])
    least = distances.min(axis=1)
    return sorted((n is not None, n, int(c), int(d), int(least[own == c].sum()), int(least.sum()), centroids[c].tolist()) for (n, _), c, d in zip(rows, own, least))


def clumps(count, size, seed=1):
    """Made-up vectors around a few centres, with repeated rows and ids."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, size)) * 3
    x = (centres[random.integers(0, 6, count)] + random.normal(size=(count, size)) * 0.3).round(3)
    x[: count // 20] = x[0]
    return [(int(k % (count - 3)) if k else None, [float(v) for v in row]) for k, row in enumerate(x)]


def test_clusters_match_a_full_comparison(spark):
    for count, size, k, rounds in ((600, 5, 9, 6), (5, 3, 9, 2), (40, 4, 1, 2)):
        rows = clumps(count, size)
        odd = [(900, None), (901, [0.0] * (size + 1)), (902, [None] + [1.0] * (size - 1)), (903, [float("nan")] * size), (904, [float("inf")] * size), (905, [1e30] * size)]
        vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").selectExpr("*", "7 as id", "'y' as x").repartition(3)
        found = clustered(vectors, k, rounds, size=size).collect()
        assert sorted((r[0] is not None, *r) for r in found) == by_all_distances(rows, k, rounds)
        assert clustered(vectors.where("false"), k, rounds, size=size).count() == 0


def test_large_components_stay_exact(spark):
    rows = [(k, [float(v) * 10_000 for v in x]) for k, (_, x) in enumerate(clumps(60, 3))]
    found = clustered(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 4, 3, size=3).collect()
    assert sorted((True, *r) for r in found) == by_all_distances(rows, 4, 3)


def test_losses_bound_every_point_of_a_sphere_and_are_less_than_the_moves():
    random = np.random.default_rng(4)
    for _ in range(50):
        old = random.normal(size=(5, 3))
        new, radius = old + random.normal(size=(5, 3)) * random.choice([0.01, 1, 3]), random.random(5) * random.choice([0.1, 2])
        found, moves = losses(old, new, radius), np.sqrt(((new - old) ** 2).sum(axis=1))
        assert (found <= moves * (1 + 1e-6)).all()
        away = random.normal(size=(500, 3))
        for i in range(5):
            points = old[i] + radius[i] * away / np.sqrt((away**2).sum(axis=1))[:, None]
            lost = np.sqrt(((points[:, None] - old) ** 2).sum(axis=2)) - np.sqrt(((points[:, None] - new) ** 2).sum(axis=2))
            assert (lost.max(axis=0) <= found[i] + 1e-9).all()
    apart = losses(np.array([[0.0, 0], [10, 0]]), np.array([[0.0, 0], [10, 3]]), np.array([1.0, 1]))
    assert apart[0, 1] < 1.5


def test_query_returns_digests_of_centroids(spark, tmp_path):
    rows = clumps(90, 64)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = embedding_clusters(spark, str(tmp_path))
    assert found.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
    rows = [(n, [float(np.float32(v)) for v in x]) for n, x in rows]
    want = [(*r[:6], hashlib.sha256(",".join(map(str, r[6])).encode()).hexdigest()) for r in by_all_distances(rows, 40, 5)]
    assert sorted((r[0] is not None, *r) for r in found.collect()) == want
