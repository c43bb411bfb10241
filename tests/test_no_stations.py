"""Jobs over histories in which no station qualifies."""

import pytest

from tessera.plans import clustering, regression
from tessera.sources.tables import SCHEMAS


@pytest.fixture()
def empty_dir(spark, scratch):
    for name in "station_history", "stations":
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("job", ["regression_inputs", "fit_ols", "r2_scores", "drop_one_importance", "estimate_seasonal_curves", "station_split", "coefficient_regression"])
def test_regressions_return_no_rows(spark, empty_dir, job):
    assert getattr(regression, job)(spark, empty_dir).count() == 0


def test_clustering_says_that_there_are_no_points(spark, empty_dir):
    with pytest.raises(ValueError, match="no points"):
        clustering.station_clustering(spark, empty_dir)
