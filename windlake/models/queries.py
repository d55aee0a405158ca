"""Entry points that run each model on a directory of input tables.

Predictive models are trained on data before `cutoff` and applied to the rest.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from windlake.models.anomalies import score_plant_days
from windlake.models.clustering import cluster_wind_profiles
from windlake.models.forecast import forecast_output
from windlake.models.imputation import impute_wind_from_neighbours
from windlake.models.power import predict_output
from windlake.models.risk import predict_curtailment_risk
from windlake.models.weibull import fit_weibull
from windlake.periods import LATEST_MONTH
from windlake.sources.inputs import InputTables


def weibull_wind_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a two-parameter Weibull distribution to each plant's wind speeds."""
    return fit_weibull(InputTables(spark, data_dir).plants)


def learned_power_curve(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_MONTH
) -> DataFrame:
    """Predict each reading's unrestricted output from wind, to check the official estimate."""
    inputs = InputTables(spark, data_dir)
    return predict_output(inputs.plants, inputs.complexes, cutoff)


def curtailment_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_MONTH
) -> DataFrame:
    """Predict the day-ahead curtailment probability for each complex and half-hour slot."""
    return predict_curtailment_risk(InputTables(spark, data_dir).complexes, cutoff)


def generation_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_MONTH
) -> DataFrame:
    """Forecast each project's output six hours ahead."""
    inputs = InputTables(spark, data_dir)
    return forecast_output(inputs.plants, inputs.registry, cutoff)


def impute_invalid_wind(
    spark: SparkSession, data_dir: str, cutoff: date = LATEST_MONTH
) -> DataFrame:
    """Estimate each plant's wind speed from its neighbours, to replace faulty sensor readings."""
    return impute_wind_from_neighbours(InputTables(spark, data_dir).plants, cutoff)


def wind_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster complexes into four groups by daily wind profile, to find complementary sites."""
    return cluster_wind_profiles(InputTables(spark, data_dir).plants)


def abnormal_plant_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag plant-days with outages or derating otherwise masked by wind and restrictions."""
    inputs = InputTables(spark, data_dir)
    return score_plant_days(inputs.plants, inputs.complexes)
