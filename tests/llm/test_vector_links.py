"""Links between vectors against brute force."""

import numpy as np
import pytest

from shelfcast.llm import vectorlinks


def plain_links(rows, threshold=0.9):
    """Number of links and smallest linked id of every row, comparing all pairs."""
    def unit(x):
        if not x or any(v is None or not np.isfinite(v) for v in x) or not any(x):
            return None
        return np.array(x, float) / np.linalg.norm(x)

    units = [unit(x) for _, x in rows]
    links = {i: set() for i in range(len(rows))}
    for size in {len(u) for u in units if u is not None}:
        at = [i for i, u in enumerate(units) if u is not None and len(u) == size]
        cosine = np.stack([units[i] for i in at]) @ np.stack([units[i] for i in at]).T
        for a, b in zip(*np.nonzero(cosine >= threshold)):
            if a != b:
                links[at[a]].add(at[b])
    result = []
    seen = {}
    for i in range(len(rows)):
        if i not in seen:
            group, todo = {i}, [i]
            while todo:
                new = links[todo.pop()] - group
                group |= new
                todo += new
            seen.update(dict.fromkeys(group, min(rows[j][0] for j in group)))
        result.append((rows[i][0], len(links[i]), seen[i]))
    return sorted(result)


def crowded_vectors():
    """Made-up vectors: lone ones, pairs just above and below the threshold, a tight and a loose group, exact copies, odd rows."""
    rng = np.random.default_rng(3)
    units = rng.normal(size=(900, 32))
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    rows = [*units]
    for i in range(60):  # cosine from 0.88 to 0.93
        other = rng.normal(size=32)
        other -= (other @ units[i]) * units[i]
        c = 0.88 + 0.05 * i / 60
        rows.append(c * units[i] + np.sqrt(1 - c * c) * other / np.linalg.norm(other))
    rows += [units[100] + rng.normal(size=32) * 0.03 for _ in range(400)]
    rows += [units[101] + rng.normal(size=32) * 0.07 for _ in range(700)]
    rows += [units[102] * (1 + i) for i in range(150)]
    vectors = [(i, [float(np.float32(v)) for v in x]) for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0] * 16, [1.0] * 16, [float("inf")] * 32]
    return vectors + [(5000 + i, x) for i, x in enumerate(odd)] + [vectors[3]]


def written(spark, rows, folder):
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, component long").write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_links_equal_brute_force(spark, tmp_path):
    rows = crowded_vectors()
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vectorlinks.vector_links_at(spark, written(spark, rows, tmp_path)).collect())
    want = plain_links(rows)
    assert got == want
    assert any(0 < n < 700 for i, n, _ in want if 1360 <= i < 2060)  # the loose group isn't linked throughout


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.0] * 4)], [(4, [1.0, 2.0]), (3, [2.0, 4.0])]])
def test_few_vectors(spark, tmp_path, rows):
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vectorlinks.vector_links_at(spark, written(spark, rows, tmp_path)).collect())
    assert got == plain_links(rows)
