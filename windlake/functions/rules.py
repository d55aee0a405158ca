"""Validation rules for physical limits on readings, shared by the audit and streaming alerts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, greatest, inline, lit, struct, when

from windlake.functions.measures import MAX_WIND, MIN_WIND, canonical, is_plausible_wind
from windlake.schema import LIMITED_GENERATION, REFERENCE_GENERATION, VERIFIED, WIND


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A named row-level check with its violation condition, observed value and limit."""

    name: str
    broken: Column
    observed: Column
    limit: Column


def plant_rules() -> list[ValidationRule]:
    """Return the plant rules: non-negative generation and non-null, plausible wind speed."""
    verified = canonical(VERIFIED)
    wind = canonical(WIND)
    violated_bound = when(wind < MIN_WIND, MIN_WIND).when(wind > MAX_WIND, MAX_WIND)
    return [
        ValidationRule("negative_generation", verified < 0, verified, lit(0.0)),
        ValidationRule(
            "wind_out_of_range",
            wind.isNull() | ~is_plausible_wind(wind),
            wind,
            violated_bound,
        ),
    ]


def complex_rules() -> list[ValidationRule]:
    """Return the rules for complexes: limited generation must not exceed reference generation."""
    limited = canonical(LIMITED_GENERATION)
    reference = canonical(REFERENCE_GENERATION)
    return [
        ValidationRule("limit_over_reference", limited > reference, limited, reference)
    ]


def violates_any_rule(rules: list[ValidationRule]) -> Column:
    """Check whether a row violates at least one of the rules."""
    return greatest(lit(False), *(rule.broken for rule in rules))


def find_rule_violations(df: DataFrame, rules: list[ValidationRule]) -> DataFrame:
    """Return one row per violation, adding `rule_name`, `observed` and `limit_value` columns."""
    rule_results = [
        struct(
            lit(rule.name).alias("rule_name"),
            rule.broken.alias("broken"),
            rule.observed.alias("observed"),
            rule.limit.alias("limit_value"),
        )
        for rule in rules
    ]
    invalid_rows = df.filter(violates_any_rule(rules))
    return (
        invalid_rows.select("*", inline(array(*rule_results)))
        .filter("broken")
        .drop("broken")
    )
