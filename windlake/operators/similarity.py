"""Find all pairs of names within edit distance 2 without a cross join.

Each target name is split into a fixed number of segments. Two edits affect at most two of them, so
with the right two segments excluded, the rest appears unchanged in the misspelled name: the head
at its start, the tail at its end, and the middle shifted by at most one character. Both sides hash
these unchanged parts into signatures (blocking keys), and only names that share one are compared.

Many names may differ only in the text a signature excludes (the residual), such as a numeric
suffix, which makes that signature a hot key. The residuals of a true match are also within two
edits, so a hot signature is split by stripping the residuals' common prefix and suffix and
repeating the procedure on them, until at most two characters are excluded.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    reverse,
    sequence,
    size,
    substring,
    when,
    xxhash64,
)

from windlake.operators.frames import repartition_across_cores, union_all
from windlake.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

_NUM_SEGMENTS = 12

# A signature is hot if it generates more than this many candidate pairs per name that has it.
_MAX_PAIRS_PER_NAME = 8


def fuzzy_join(
    probes: DataFrame, probe_col: str, targets: DataFrame, target_col: str
) -> DataFrame:
    """Return all probe-target pairs within Levenshtein distance 2, with their `edit_distance`.

    A probe has nine times as many signatures as a target, so pass the smaller table as `probes`.
    """
    candidates = generate_candidate_pairs(
        probes.select(probe_col), targets.select(target_col)
    ).toDF(probe_col, target_col)
    distance = levenshtein(probe_col, target_col, MAX_EDIT_DISTANCE)
    return (
        candidates.withColumn("edit_distance", distance)
        .filter("edit_distance >= 0")
        .distinct()
    )


def generate_candidate_pairs(probes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the pairs to compare from two single-column DataFrames; may contain duplicates."""

    def init_signatures(names: DataFrame, is_probe: bool) -> DataFrame:
        columns = {"is_probe": lit(is_probe), "signature": lit(0), "open": col("name")}
        return names.toDF("name").withColumns(columns)

    def select_side(signatures: DataFrame, is_probe: bool, alias: str) -> DataFrame:
        side_df = signatures.filter(col("is_probe") == is_probe)
        return side_df.select("signature", col("name").alias(alias))

    pending_df = init_signatures(probes, True).union(init_signatures(targets, False))
    pair_dfs = []
    while True:
        signatures = materialize(_generate_signatures(pending_df), "signatures")
        hot_signatures = materialize(
            _find_hot_signatures(signatures), "crowded-signatures"
        )
        non_hot_probes = select_side(signatures, True, "probe").join(
            hot_signatures, "signature", "left_anti"
        )
        pair_dfs.append(
            non_hot_probes.join(
                select_side(signatures, False, "target"), "signature"
            ).drop("signature")
        )
        if hot_signatures.isEmpty():
            return union_all(pair_dfs)
        pending_df = _strip_common_affixes(signatures, hot_signatures)


def _find_hot_signatures(signatures: DataFrame) -> DataFrame:
    """Return the signatures to split, with their residuals' common `prefix` and `suffix` length."""
    n_probes = count_if("is_probe")
    n_targets = count_if(~col("is_probe"))
    is_splittable = F.max(when(~col("is_probe"), F.length("open"))) > MAX_EDIT_DISTANCE
    is_hot = is_splittable & (
        n_probes * n_targets > _MAX_PAIRS_PER_NAME * (n_probes + n_targets)
    )
    hot_keys = (
        signatures.groupBy("signature").agg(is_hot.alias("crowded")).filter("crowded")
    )

    def min_max(text: Column) -> Column:
        return array(F.min(text), F.max(text))

    def common_prefix_length(pair: Column, max_length: Column) -> Column:
        lengths = sequence(lit(0), max_length)
        return (
            size(F.filter(lengths, lambda n: left(pair[0], n) == left(pair[1], n))) - 1
        )

    return (
        signatures.join(hot_keys, "signature", "left_semi")
        .groupBy("signature")
        .agg(
            F.min(F.length("open")).alias("shortest"),
            min_max(col("open")).alias("forward"),
            min_max(reverse("open")).alias("backward"),
        )
        .withColumn("prefix", common_prefix_length(col("forward"), col("shortest")))
        .withColumn(
            "suffix",
            common_prefix_length(col("backward"), col("shortest") - col("prefix")),
        )
        .select("signature", "prefix", "suffix")
    )


def _strip_common_affixes(
    signatures: DataFrame, hot_signatures: DataFrame
) -> DataFrame:
    """Strip each hot signature's common prefix and suffix, and deduplicate identical groups."""
    length = F.length("open") - col("prefix") - col("suffix")
    stripped_residual = substring("open", col("prefix") + 1, length)
    stripped_df = (
        signatures.join(hot_signatures, "signature")
        .withColumn("open", stripped_residual)
        .select(signatures.columns)
    )
    checksum = F.sum(xxhash64("name", "is_probe", "open").cast("decimal(19)")).alias(
        "content"
    )
    group_checksums = stripped_df.groupBy("signature").agg(checksum)
    distinct_groups = group_checksums.groupBy("content").agg(
        F.min("signature").alias("signature")
    )
    return stripped_df.join(distinct_groups, "signature", "left_semi")


def _generate_signatures(names: DataFrame) -> DataFrame:
    """Rehash each `signature` with all but two segments of its residual (`open`), for every pair.

    The two excluded segments become the new residual. In a probe, each of them may be one
    character longer or shorter.
    """
    last_segment = lit(_NUM_SEGMENTS - 1)
    shifts = when(col("is_probe"), lit([-1, 0, 1])).otherwise(lit([0]))
    combinations = (
        repartition_across_cores(names)
        .withColumn("first", explode(sequence(lit(0), last_segment - 1)))
        .withColumn("second", explode(sequence(col("first") + 1, last_segment)))
        .withColumn("first_shift", explode(shifts))
        .withColumn("second_shift", explode(shifts))
    )
    first = col("first")
    second = col("second")
    first_shift = col("first_shift")
    total_shift = first_shift + col("second_shift")
    target_length = F.length("open") - total_shift

    def segment_start(segment: Column) -> Column:
        return floor(segment * target_length / _NUM_SEGMENTS).cast("int")

    def slice_residual(begin: Column, end: Column) -> Column:
        return substring("open", begin + 1, end - begin)

    head_end = segment_start(first)
    tail_begin = segment_start(second + 1) + total_shift
    middle_begin = segment_start(first + 1) + first_shift
    middle_end = segment_start(second) + first_shift
    unchanged_parts = [
        slice_residual(lit(0), head_end),
        slice_residual(middle_begin, middle_end),
        slice_residual(tail_begin, F.length("open")),
    ]
    excluded_text = concat(
        slice_residual(head_end, middle_begin), slice_residual(middle_end, tail_begin)
    )
    next_residual = when(middle_begin < middle_end, excluded_text)
    return combinations.select(
        "name",
        "is_probe",
        xxhash64("signature", target_length, first, second, *unchanged_parts).alias(
            "signature"
        ),
        next_residual.otherwise(slice_residual(head_end, tail_begin)).alias("open"),
    ).distinct()
