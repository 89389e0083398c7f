import pytest

from starcast.operators.scaling import Scaler
from starcast.plans import features
from starcast.session import create_literal_df
from starcast.sources.store import Store
from starcast.sources.tables import Tables


@pytest.mark.parametrize(
    ("training", "scoring", "expected"),
    [
        ([1, 3, None], [2, 5, 0, None], [0.5, 2.0, -0.5, None]),
        ([-3, -1], [-2], [0.5]),
        ([7, 7], [7, 9], [0.0, 2.0]),
        ([None, None], [1], [None]),
    ],
)
def test_scales_by_training_range_without_clipping(spark, training, scoring, expected):
    def create_df(values):
        return create_literal_df(spark, [(value,) for value in values], {"x": "bigint"})

    scaled_df = Scaler.fit(create_df(training), ["x"]).transform(create_df(scoring))
    assert [row.x for row in scaled_df.collect()] == expected and scaled_df.dtypes == [
        ("x", "double")
    ]


def test_scaler_round_trips_through_stored_bounds(spark, tmp_path, awkward_tables):
    features.minmax_fit(spark, awkward_tables, str(tmp_path))
    restored = Scaler.from_bounds(
        Store(spark, str(tmp_path)).read(features.SCALING_BOUNDS)
    )
    fitted = Scaler.fit(features.build_training_inputs(Tables(spark, awkward_tables)))
    assert restored == fitted and restored.inputs == fitted.inputs
