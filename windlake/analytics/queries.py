"""Analytics query entry points. Each runs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from windlake.analytics import curtailment, losses, networks, output, wind
from windlake.sources.inputs import InputTables


def portfolio_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the portfolio's share of all wind generation, by subsystem and month."""
    inputs = InputTables(spark, data_dir)
    return output.market_share(inputs.plants, inputs.registry)


def rolling_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project's half-hourly output with trailing one-day and one-week energy totals."""
    inputs = InputTables(spark, data_dir)
    return output.compute_rolling_energy(inputs.plants, inputs.registry)


def generation_ramps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each plant's output changes between consecutive half-hour slots."""
    return output.compute_ramp_stats(InputTables(spark, data_dir).plants)


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each plant's output to half-hour slots, interpolating gaps of up to two hours."""
    return output.interpolate_output_gaps(InputTables(spark, data_dir).plants)


def daily_energy_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each project's P50, P75 and P90 daily energy exceedance levels."""
    inputs = InputTables(spark, data_dir)
    return output.energy_exceedance(inputs.plants, inputs.registry)


def approx_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the output each plant exceeds for given percentages of the time."""
    return output.duration_curves(InputTables(spark, data_dir).plants)


def approx_wind_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wind speed quantiles across all plants, by subsystem and month."""
    return wind.wind_quantiles(InputTables(spark, data_dir).plants)


def power_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's measured output by wind speed, excluding restricted periods."""
    inputs = InputTables(spark, data_dir)
    return wind.binned_power_curves(inputs.plants, inputs.complexes)


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the grid operator's estimates against metered output, by project and month."""
    inputs = InputTables(spark, data_dir)
    return wind.estimate_errors(inputs.plants, inputs.complexes, inputs.registry)


def curtailment_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum grid-wide lost energy by state and month, pivoted by restriction reason."""
    return curtailment.losses_by_state(InputTables(spark, data_dir).complexes)


def curtailment_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each state's curtailment by weekday and hour."""
    return curtailment.weekly_profile(InputTables(spark, data_dir).complexes)


def curtailment_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group restricted half-hour slots into episodes with start, end, duration and lost energy."""
    return curtailment.find_restriction_episodes(InputTables(spark, data_dir).complexes)


def top_curtailed_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten complexes by lost energy for each month."""
    return curtailment.top_complexes_by_loss(InputTables(spark, data_dir).complexes)


def plant_curtailment_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio plant's shortfall from its estimate while its complex is restricted."""
    inputs = InputTables(spark, data_dir)
    return losses.plant_shortfalls(inputs.plants, inputs.complexes, inputs.registry)


def lost_energy_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the lost energy of shared complexes to projects without double counting."""
    inputs = InputTables(spark, data_dir)
    return losses.allocate_losses(inputs.plants, inputs.complexes, inputs.registry)


def unseen_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find restrictions on portfolio complexes that are never loaded into the warehouse."""
    inputs = InputTables(spark, data_dir)
    return losses.restrictions_without_readings(
        inputs.plants, inputs.complexes, inputs.registry
    )


def asof_restriction_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join readings that have no exact match to the last known state of their complex."""
    inputs = InputTables(spark, data_dir)
    return losses.match_restrictions_asof(
        inputs.plants, inputs.complexes, inputs.registry
    )


def shared_complex_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group projects that are connected through shared complexes."""
    inputs = InputTables(spark, data_dir)
    return networks.group_projects_by_shared_complex(inputs.plants, inputs.registry)


def linked_complex_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group complex names that are connected through shared plants."""
    return networks.group_linked_complex_names(InputTables(spark, data_dir).plants)
