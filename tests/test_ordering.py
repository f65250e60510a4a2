import random
from itertools import accumulate

import numpy as np
import pytest

from tests.builders import make_df, rows
from tests.compare import LARGE_SCALE_CONF
from trafficsift.operators.distributions import describe, exact_quantiles, robust_scale
from trafficsift.operators.ordering import LARGE_GROUP_ORDERING, SMALL_GROUP_ORDERING
from trafficsift.session import configured


@pytest.fixture(autouse=True)
def many_blocks(spark):
    with configured(spark, LARGE_SCALE_CONF):
        yield


@pytest.mark.parametrize(
    "ordering", [SMALL_GROUP_ORDERING, LARGE_GROUP_ORDERING], ids=["windows", "blocks"]
)
def test_lag_and_running_totals_match_python_reference(spark, ordering):
    rng = random.Random(3)
    values = {
        "hot": [rng.choice([None, -2, 1, 5]) for _ in range(300)],
        "a": [7],
        "z": [1, 2],
    }
    values["hot"][40:140] = [None] * 100
    records = [
        (key, position, x)
        for key, group in values.items()
        for position, x in enumerate(group)
    ]
    rng.shuffle(records)
    df = make_df(spark, records, "key string, place int, x int")

    lagged_df = ordering.previous(df, ["key"], ["place"], "x")
    totals_df = ordering.running_totals(df, ["key"], ["place"], "x")
    expected_previous, expected_sums = [], []
    for key, group in sorted(values.items()):
        sums = list(accumulate(x or 0 for x in group))
        expected_previous += [None, *group[:-1]]
        expected_sums += [(running_total, sums[-1]) for running_total in sums]
    assert [row[3] for row in rows(lagged_df)] == expected_previous
    assert [row[3:] for row in rows(totals_df)] == expected_sums


def test_lag_is_null_for_exactly_one_duplicate_row(spark):
    duplicates_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "'k' AS key", "1 AS x"
    )
    lagged_df = LARGE_GROUP_ORDERING.previous(duplicates_df, ["key"], ["x"], "x")
    assert len(lagged_df.inputFiles()) > 1
    assert rows(lagged_df.groupBy("previous_x").count()) == [(None, 1), (1, 399)]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    values = np.concatenate([np.zeros(200), rng.lognormal(size=301), -rng.random(50)])
    probabilities = [0, 0.25, 0.5, 0.98, 0.995, 1]
    df = make_df(spark, [(x,) for x in [*values, None]], "x double")
    actual = exact_quantiles(df, ["x"], probabilities).first().quantiles
    assert actual == pytest.approx(np.quantile(values, probabilities), rel=1e-12)


def test_describe_handles_single_value_and_all_null_columns(spark):
    df = make_df(spark, [(3, None)], "one int, none int")
    assert rows(describe(df, df.columns)) == [
        ("none", 0, *[None] * 7),
        ("one", 1, 3, None, 3, 3, 3, 3, 3),
    ]


def test_robust_scale_preserves_rare_boolean_flag(spark):
    df = make_df(spark, [(n, n == 20) for n in range(21)], "n int, flag boolean")
    assert rows(robust_scale(df, df.columns)) == [
        ((n - 10) / 10, n == 20) for n in range(21)
    ]
