"""Compare the approximate queries with exact ranks and counts."""

import numpy as np
import pytest

from tests.support import get_sample_dir, select
from windlake.analytics.queries import approx_duration_curve, approx_wind_quantiles
from windlake.quality.queries import approx_feed_cardinality


@pytest.fixture(params=["sample", "messy", "empty"])
def folder(request, messy_folder, empty_folder):
    folders = {
        "sample": get_sample_dir("sf0.01"),
        "messy": messy_folder,
        "empty": empty_folder,
    }
    return folders[request.param]


def assert_within_rank_error(value, values, quantile):
    lowest_rank = np.sum(values < value) + 1
    highest_rank = np.sum(values <= value)
    tolerance = 0.002 * len(values) + 1
    assert lowest_rank <= highest_rank
    assert lowest_rank - tolerance <= quantile * len(values) <= highest_rank + tolerance


def test_wind_quantiles_are_within_rank_error(spark, folder):
    groups = select(
        folder,
        """SELECT id_subsistema, ano_mes, list(val_ventoverificado) FROM raw_plants
        WHERE flg_dadoventoinvalido = 0 AND ano_mes IS NOT NULL
            AND val_ventoverificado BETWEEN 0 AND 40 GROUP BY ALL""",
    )
    wind_speeds = {
        (subsystem, month): values for subsystem, month, values in groups.to_numpy()
    }
    for row in approx_wind_quantiles(spark, folder).collect():
        values = wind_speeds.pop((row.id_subsistema, row.ano_mes))
        assert row.n_rows == len(values)
        for pct in (10, 50, 90, 99):
            assert_within_rank_error(row[f"p{pct}"], values, pct / 100)
    assert not wind_speeds


def test_duration_curves_are_decreasing_and_within_rank_error(spark, folder):
    groups = select(
        folder,
        """SELECT core, list(val_geracaoverificada) FROM valid_rows
        WHERE val_geracaoverificada IS NOT NULL GROUP BY ALL""",
    )
    outputs = dict(groups.to_numpy())
    curves = approx_duration_curve(spark, folder).toPandas().sort_values("exceeded_pct")
    for core, curve in curves.groupby("core"):
        values = outputs.pop(core)
        assert list(curve.exceeded_pct) == list(range(5, 100, 5))
        assert set(curve.n_rows) == {len(values)}
        assert curve.verified_mw.is_monotonic_decreasing
        for point in curve.itertuples():
            assert_within_rank_error(
                point.verified_mw, values, 1 - point.exceeded_pct / 100
            )
    assert not outputs


def test_cardinalities_are_close_to_exact_counts(spark, folder):
    readings = select(
        folder,
        """SELECT strftime(file_month, '%Y-%m') AS load_month, core || din_instante AS reading
        FROM raw_plants WHERE core IS NOT NULL AND din_instante IS NOT NULL""",
    )
    estimates = approx_feed_cardinality(spark, folder).collect()
    assert sorted(row.load_month for row in estimates) == sorted(
        set(readings.load_month)
    )
    for row in estimates:
        monthly_readings = readings.reading[readings.load_month == row.load_month]
        cumulative_readings = readings.reading[readings.load_month <= row.load_month]
        assert row.n_rows == len(monthly_readings)
        assert row.approx_readings == pytest.approx(
            monthly_readings.nunique(), rel=0.02
        )
        assert row.approx_readings_to_date == pytest.approx(
            cumulative_readings.nunique(), rel=0.02
        )
