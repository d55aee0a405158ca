"""Mix data sources to target weights using only built-in DataFrame functions.

Each source is read in hash order for as many epochs as its budget requires, and the last epoch is
cut off at the exact word. The cutoff is found with prefix sums over ranges of the hash key. Only
keys and sizes are shuffled; each document then compares its key with its source's cutoff.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    octet_length,
    regexp_count,
    sequence,
    shiftright,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from windlake.llm.frames import (
    WHITESPACE_CHARS,
    WORD_PATTERN,
    broadcast_if_small,
    get_shuffle_partitions,
    stored,
)
from windlake.operators.numbering import add_row_numbers

_RANGES_PER_PARTITION = 8


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan with the cutoff for each source.

    `cuts` has one row per `source`: `source_size`, `target`, the number of full `epochs`, and the
    `cut` (key and size) of the document where the partial epoch ends after `cut_words` words.
    """

    sizes: DataFrame
    cuts: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return the word allocation for each input row.

        Columns are `doc_id`, `size`, `source_size`, `target`, `taken` (words sampled) and `source`.
        """
        joined = _join_on_source(self.sizes, self.cuts)
        return joined.select(
            "doc_id", "size", "source_size", "target", _words_taken(), "source"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per document and zero-based `epoch` sampling it.

        `n_words` is the word count of the row's text, which is truncated for a cutoff document.
        Documents without words are dropped. Existing `epoch` and `n_words` columns are overwritten.
        """
        keyed_docs = docs.select(
            struct("*").alias("row"), *_doc_sampling_columns(self.seed)
        )
        joined = _join_on_source(keyed_docs, self.cuts)
        size, taken = col("size"), col("taken")
        # Filtering on `taken` instead would make Spark count the words a second time.
        epochs = when(taken > 0, sequence(lit(0), ceil(taken / size).cast("int") - 1))
        exploded = joined.select("row", "size", _words_taken()).withColumn(
            "epoch", explode(epochs)
        )
        n_words = least(size, taken - col("epoch") * size)
        text = col("row.text")
        text = when(n_words < size, _truncate_to_words(text, n_words)).otherwise(text)
        row = col("row").withField("text", text).withField("epoch", col("epoch"))
        return exploded.select(inline(array(row.withField("n_words", n_words))))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Allocate a budget of `budget_share` times the corpus word count across sources.

    `weights` has `source` and `weight`. Null is treated as its own source, and sources without a
    positive weight get no budget. Each target is capped at `max_epochs` times the source's size,
    and the excess is redistributed by weight. Each source contributes its target rounded to a whole
    word. Null texts have size 0, and null or duplicate ids need no special handling. Rows with the
    same id and text are sampled together: at a cutoff they split the remaining words evenly,
    rounded down. Results are deterministic regardless of partitioning. Long texts are counted in
    full, other columns are ignored, and empty input produces an empty mix.
    """
    sizes = stored(docs.select("doc_id", *_doc_sampling_columns(seed)), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = _join_on_source(totals, source_weights).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    targets = _allocate_word_budget(
        stored(weighted, "mix-sources"), budget_share, max_epochs
    )

    budget = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    budgets = targets.withColumns(
        {
            "epochs": call_function("div", budget, epoch_size),
            "rest": budget % epoch_size,
        }
    )
    remaining = col("rest") - col("words_before")
    cutoff_docs = (
        _join_on_source(
            compute_word_offsets(sizes),
            broadcast_if_small(budgets, _source_row_bytes()),
        )
        .filter((remaining >= 0) & (remaining < col("size") * col("copies")))
        .select(
            "source",
            struct("key", "size").alias("cut"),
            call_function("div", remaining, col("copies")).alias("cut_words"),
        )
    )
    cutoffs = stored(_join_on_source(budgets, cutoff_docs).drop("rest"), "mix-cuts")
    return MixPlan(sizes, broadcast_if_small(cutoffs, _source_row_bytes()), seed)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources in code point order, with nulls last."""
    sources = docs.select(col("source").cast("string")).distinct()
    sources = sources.withColumn("missing", isnull("source"))
    numbered = add_row_numbers(sources, ["missing", "source"], "place", start=0)
    weight = get(
        lit(list(map(float, weights))), (col("place") % len(weights)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def compute_word_offsets(sizes: DataFrame) -> DataFrame:
    """Return `copies` and the source offset `words_before` per distinct (`source`, `key`, `size`).

    Keys are uniformly distributed, so their top bits partition even the largest source into
    balanced ranges. The offset is the prefix sum within a range plus that of the range totals.
    """
    range_bits = (get_shuffle_partitions(sizes) * _RANGES_PER_PARTITION).bit_length()
    with_range = sizes.withColumn("range", shiftright("key", 64 - range_bits))

    source_window = Window.partitionBy("source").orderBy("range")
    range_starts = (
        with_range.groupBy("source", "range")
        .agg(F.sum("size").alias("words"))
        .withColumn("start", F.sum("words").over(source_window) - col("words"))
    )
    range_window = Window.partitionBy("source", "range").orderBy("key", "size")
    n_words = col("size") * col("copies")
    local_offsets = (
        with_range.groupBy("source", "range", "key", "size")
        .agg(F.count("*").alias("copies"))
        .withColumn("within", F.sum(n_words).over(range_window) - n_words)
    )
    words_before = (col("start") + col("within")).alias("words_before")
    return _join_on_source(local_offsets, range_starts, "range").select(
        "source", "key", "size", "copies", words_before
    )


def _allocate_word_budget(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling.

    The words per unit of weight are increased until the uncapped sources absorb the budget.
    """
    cap = (col("source_size") * max_epochs).cast("double")
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= cap)
        remaining = budget_share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            target = least(cap, weight * level).alias("target")
            return sources.select("source", "source_size", target)
        level = next_level


def _doc_sampling_columns(seed: int) -> list[Column]:
    return [
        col("source").cast("string").alias("source"),
        coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
    ]


def _words_taken() -> Column:
    sort_key = struct("key", "size")
    cutoff = col("cut")
    partial_epoch_words = when(sort_key < cutoff, col("size")).when(
        sort_key == cutoff, col("cut_words")
    )
    return (col("epochs") * col("size") + partial_epoch_words.otherwise(0)).alias(
        "taken"
    )


def _truncate_to_words(text: Column, count: Column) -> Column:
    words = split(text, f"(?<=[^{WHITESPACE_CHARS}])(?=[{WHITESPACE_CHARS}])")
    return array_join(F.slice(words, 1, count.cast("int")), "")


def _source_row_bytes() -> Column:
    return 128 + coalesce(octet_length("source"), lit(0))


def _join_on_source(left: DataFrame, right: DataFrame, *extra_keys: str) -> DataFrame:
    """Perform a null-safe left join on `source` and any extra join keys."""
    aliases = {key: f"other_{key}" for key in ("source", *extra_keys)}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )
