"""Nearest neighbours over vectors of doubles and of integers, with further columns."""

import numpy as np
import pytest

from mizan.llm.vector_search import nearest_neighbours


@pytest.mark.parametrize("kind", ["double", "int", "decimal(12,6)"])
def test_scores_are_those_of_the_original_vectors(spark, kind):
    values = np.round(np.random.default_rng(4).normal(size=(120, 6)) * 100, 6 if kind != "int" else 0)
    rows = [(i, [float(x) for x in v], 1, "mark") for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, first int, part string")
    table = table.withColumn("embedding", table.embedding.cast(f"array<{kind}>"))
    found = {}
    for r in nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=3).collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for query in range(0, 120, 20):
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:3]
        assert [(rank, i) for rank, i, _ in sorted(found[query])] == list(enumerate(best, 1))
        assert np.allclose([s for *_, s in sorted(found[query])], scores[best], rtol=1e-12)
