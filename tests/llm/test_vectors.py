"""Vector operators against brute force, with odd rows."""

import numpy as np

from reportfold.llm import components, pivots, top_k


def _rows():
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 16))
    near = base[rng.integers(0, 60, 200)] + 0.03 * rng.normal(size=(200, 16))
    x = np.concatenate([base, near, near[:5]])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    return rows + [(900, None, 1), (901, [], 1), (902, [0.0] * 16, 1), (903, [float("nan")] * 16, 1), (904, x[0].tolist(), None), (905, [1.0, None], 0)]


def test_near_vectors(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = {r.vec_id: r for r in pivots.near_vectors(df).collect()}
    assert len(got) == len(rows) and all(got[i].n_links == 0 and got[i].kept for i in range(900, 906))
    x = np.array([r[1] for r in rows if r[0] < 900])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    want = linked.sum(axis=1) - 1
    have = np.array([got[i].n_links for i in range(len(x))])
    assert (have <= want).all() and have.sum() >= 0.98 * want.sum() > 0
    assert pivots.near_vectors(df.limit(0)).count() == 0


def test_top_k_with_ties_and_huge_values(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-3, 4, (400, 5))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(400, [1 << 40] * 5), (None, [1] * 5), (401, [1, 2])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = {}
    for r in top_k.top_k(df, df.where("vec_id < 30 or vec_id = 401"), 7).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = [(i, v) for i, v in rows if i is not None and len(v) == 5]
    for q in range(30):
        scores = sorted((-sum(int(a) * int(b) for a, b in zip(rows[q][1], v)), i) for i, v in whole if i != q)[:7]
        assert got[q] == [(i, -s) for s, i in scores]
    assert 401 not in got and top_k.top_k(df.limit(0), df, 3).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_repeated_vectors_count_once(spark):
    from reportfold.llm import top_k

    rows = [(i, [i, 1]) for i in range(30)] * 25
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<bigint>").repartition(4)
    found = top_k.top_k(vectors, vectors.where("vec_id = 3"), 20).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(i + 1, 29 - i) for i in range(20)]
