import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from rehabtally.llm.mixing import assign_cyclic_weights, mix_sources, resample_sources
from tests.support import make_df, collect_sorted_tuples

SIZE_SCHEMA = "doc_id long, source string, words long"
WEIGHT_SCHEMA = "source string, weight double"


def test_weights_cycle_in_code_point_order_with_null_last(spark, either_scale):
    sources = ["b", None, "é", "B", "", "~", "b"]
    weights = assign_cyclic_weights(
        make_df(spark, "source string", zip(sources)), [1, 2, 3]
    )
    assert dict(weights.collect()) == {"": 1, "B": 2, "b": 3, "~": 1, "é": 2, None: 3}


def test_exponentially_tilted_sampling_rates_meet_capped_targets(spark, either_scale):
    rng = random.Random(1)
    sources = ["big"] * 3000 + ["middle"] * 900 + ["small"] * 300 + [None] * 20
    rows = [
        (n, source, int(rng.lognormvariate(4, 1))) for n, source in enumerate(sources)
    ]
    weights = make_df(
        spark,
        WEIGHT_SCHEMA,
        [("big", 1.0), ("middle", 2.0), ("small", 1.0), (None, 3.0)],
    )
    rows_by_source = defaultdict(list)
    for row in mix_sources(
        make_df(spark, SIZE_SCHEMA, rows), weights, col("words")
    ).collect():
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    remaining_budget = sum(sizes.values()) - 3 * sizes[None] - 3 * sizes["small"]
    targets = {"big": remaining_budget / 3, "middle": 2 * remaining_budget / 3}
    for source, source_rows in rows_by_source.items():
        target = targets.get(source, 3 * sizes[source])
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target)
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, rel=1e-5
        )
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert all(
            math.floor(r.rate) <= r.copies <= math.ceil(r.rate) <= 3
            for r in source_rows
        )
        tilt_params = [
            math.log(row.rate) / row.size
            for row in source_rows
            if row.size and row.rate < 3
        ]
        assert tilt_params == pytest.approx(tilt_params[:1] * len(tilt_params))


def test_resampling_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [
        (1, "a", 10),
        (None, "a", 10),
        (2, "a", None),
        (3, "b", 0),
        (4, "unweighted", 20),
    ]
    docs = make_df(spark, SIZE_SCHEMA, rows)
    weights = make_df(spark, WEIGHT_SCHEMA, [("a", 1.0), ("b", 1.0)])
    for input_df in (docs, docs.repartition(3, "words")):
        sampled_ids = collect_sorted_tuples(
            resample_sources(input_df, weights, col("words")), "doc_id"
        )
        assert sampled_ids == [(None,), (None,), (1,), (1,), (2,), (3,)]
