"""Embedding near-duplicates against all pairs, with odd vectors. All vectors are made up."""

import numpy as np

from shelfscan.llm.components import local_roots
from shelfscan.llm.embedding_dedup import embedding_groups


def test_links_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((120, 32))
    near = base[:60] + 0.1 * rng.standard_normal((60, 32))
    crowd = base[0] + 0.05 * rng.standard_normal((80, 32))
    rows = np.round(np.concatenate([base, near, crowd, base[:10], 3 * base[10:12]]), 5)
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] + [1.0] * 31, [1.0, 2.0]]
    data = [(k, v.tolist()) for k, v in enumerate(rows)] + [(1000 + k, v) for k, v in enumerate(odd)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    roots = local_roots(len(rows), *np.nonzero(close))
    for block in (4096, 16):
        found = {r.vec_id: r for r in embedding_groups(frame, block_rows=block).collect()}
        assert len(found) == len(data)
        missed = sum(close[k].sum() - found[k].n_links for k in range(len(rows)))
        assert 0 <= missed <= 0.02 * close.sum()
        assert np.mean([found[k].component_id == roots[k] for k in range(len(rows))]) > 0.98
        assert all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))
    assert embedding_groups(frame.limit(0)).count() == 0
