"""Connected components of projects and of complex names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct, lit, nullif

from windlake.functions.names import name_key, plant_core
from windlake.operators.components import COMPONENT, with_component
from windlake.operators.frames import filter_not_null
from windlake.operators.scoping import get_portfolio_assignments
from windlake.schema import CODE, COMPLEX, CORE_CODE, NAME_KEY, PROJECT
from windlake.sources.scratch import materialize


def group_projects_by_shared_complex(
    plants: DataFrame, registry: DataFrame
) -> DataFrame:
    """Group the projects that share complexes. Restriction totals within a group overlap."""
    assignments = get_portfolio_assignments(plants, registry).select(
        PROJECT, _non_empty_name_key()
    )
    edges = materialize(assignments.distinct(), "project-complexes")
    components = _compute_component_stats(edges, PROJECT, NAME_KEY)
    return components.toDF(PROJECT, "group_id", "n_projects", "n_complexes")


def group_linked_complex_names(plants: DataFrame) -> DataFrame:
    """Group the complex names that share plants, to track renamed and regrouped complexes."""
    raw_pairs = plants.select(CODE, COMPLEX).distinct()
    assignments = raw_pairs.select(
        _non_empty_name_key(), plant_core(CODE).alias(CORE_CODE)
    )
    edges = filter_not_null(
        materialize(assignments.distinct(), "name-plants"), NAME_KEY, CORE_CODE
    )
    components = _compute_component_stats(edges, NAME_KEY, CORE_CODE)
    return components.toDF(NAME_KEY, "family_id", "n_names", "n_plants")


def _non_empty_name_key() -> Column:
    """Return the normalized complex name key, or null if it is empty."""
    return nullif(name_key(COMPLEX), lit("")).alias(NAME_KEY)


def _compute_component_stats(
    edges: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Return each member with its component ID and the component's member and link counts."""
    labeled_edges = with_component(edges, member_col, link_col)
    component_sizes = labeled_edges.groupBy(COMPONENT).agg(
        count_distinct(member_col).alias("n_members"),
        count_distinct(link_col).alias("n_links"),
    )
    members = labeled_edges.select(member_col, COMPONENT).distinct()
    return members.join(component_sizes, COMPONENT).select(
        member_col, COMPONENT, "n_members", "n_links"
    )
