"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only built-in Spark functions.

Each source contributes as many full epochs as fit its target. The remainder is a weighted sample without
replacement: each document's sampling key is an exponential variate divided by its quality, and documents are
selected in key order until their cumulative size reaches the source's remaining budget.

To avoid sorting an entire source, keys are bucketed into narrow bands. A prefix sum over the band totals finds
the band where the budget runs out, and a prefix sum over that band's documents finds the cutoff key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    e,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.functions.names import unique_column_name
from tallyhouse.llm.expressions import word_count
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.scratch import materialize, release

_MIN_QUALITY = 1e-9
_NOT_PROSE = r"[0-9#$%&*+/<=>@\[\\\]^_{|}~]"
_FULL_LENGTH = 300


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    `weights` maps sources to weights; unlisted sources get 0. A sequence is instead assigned cyclically to the
    sources in code point order, nulls last. The total budget is `volume` times the corpus size. Each source is
    capped at `max_epochs` epochs, and any shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def weight(self, source: Column, rank: Column) -> Column:
        if isinstance(self.weights, Mapping):
            cases = (
                when(source.eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return coalesce(*cases, lit(0.0))
        return lit([float(weight) for weight in self.weights])[rank % len(self.weights)]


def prose_quality(text: Column | str) -> Column:
    """Return a quality score of at most 1 that penalizes very short texts and a high ratio of digits and symbols."""
    n_bytes = octet_length(text)
    prose_ratio = 1 - try_divide(regexp_count(text, lit(_NOT_PROSE)), n_bytes)
    return F.pow(prose_ratio, 8) * least(n_bytes / _FULL_LENGTH, lit(1.0))


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return each row's id, `size`, `source_size`, source `target`, sampled size (`taken`), `repeats` and `log_key`.

    `size` defaults to the word count of `text`, and `quality` to its `prose_quality`. Documents are never split,
    so a source misses its target by at most half a document. Sampling keys are hashed from the id and size, so
    the plan is deterministic. Texts are read once, and only per-source and per-band totals are shuffled.

    Null is treated as a regular source. Rows with a null or zero size are never selected. Rows with a null or
    non-positive quality are ranked last. Rows with the same id, size and quality get the same key and are
    selected or skipped together. Other columns are ignored, and empty input produces an empty plan.
    """
    metrics = _materialize_metrics(
        docs, _row_metrics(config, size, quality, id_col, source_col)
    )
    with_cutoffs = lookup(
        metrics, _compute_cutoffs(metrics, config), ["source"]
    ).withColumn("row", struct("*"))
    row = col("row")
    return with_cutoffs.withColumn("repeats", _repeat_count(row, row)).select(
        col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        expr("repeats * size as taken"),
        "repeats",
        _log_key(row).alias("log_key"),
    )


def mix_sources(
    docs: DataFrame,
    config: MixConfig,
    size: Column | None = None,
    quality: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Return the mixed dataset, with each row unchanged and repeated as many times as `plan_mix` specifies.

    Texts are read twice but never shuffled, since a row's repeat count follows from its key and its source's cutoff.
    """
    metrics_expr = _row_metrics(config, size, quality, id_col, source_col)
    metrics = _materialize_metrics(docs, metrics_expr)
    cutoffs = _compute_cutoffs(metrics, config)
    release(metrics)
    join_col, row_col, cutoff_col, copy_col = (
        unique_column_name(docs, name) for name in ("source", "row", "cutoff", "copy")
    )
    source_cutoffs = cutoffs.select(
        col("source").alias(join_col), struct("*").alias(cutoff_col)
    )
    joined = lookup(
        docs.withColumn(join_col, metrics_expr["source"]),
        source_cutoffs,
        [join_col],
        spread_by=[id_col],
    )
    # Use a generator to evaluate the metrics once; a projection would be inlined at every field reference.
    joined = joined.withColumn(row_col, explode(array(metrics_expr)))
    copies = array_repeat(lit(True), _repeat_count(col(row_col), col(cutoff_col)))
    return joined.withColumn(copy_col, explode(copies)).drop(
        join_col, row_col, cutoff_col, copy_col
    )


def _row_metrics(
    config: MixConfig,
    size: Column | None,
    quality: Column | None,
    id_col: str,
    source_col: str,
) -> Column:
    """Build a struct of `id`, `source`, `size`, `quality` and `draw`. `source` is a struct so joins are null-safe."""
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    quality = (
        prose_quality("text")
        if quality is None
        else nanvl(quality.cast("double"), lit(0.0))
    )
    return struct(
        col(id_col).alias("id"),
        struct(col(source_col).alias("name")).alias("source"),
        size.alias("size"),
        least(greatest(quality, lit(_MIN_QUALITY)), lit(1 / _MIN_QUALITY)).alias(
            "quality"
        ),
        xxhash64(lit(config.seed), id_col).alias("draw"),
    )


def _materialize_metrics(docs: DataFrame, metrics_expr: Column) -> DataFrame:
    return materialize(docs.select(metrics_expr.alias("row")).select("row.*"), "sizes")


def _log_key(row: Column) -> Column:
    """Return the log of the sampling key, an exponential variate divided by the row's quality."""
    uniform = (
        shiftrightunsigned(xxhash64(row["draw"], row["size"]), 12) + 0.5
    ) / 2.0**52
    return log(-log(uniform) / row["quality"])


def _band(log_key: Column, n_rows: Column) -> Column:
    """Return a log key's band. Key density is at most 1/e for any qualities, so bands hold up to ~sqrt(n) rows."""
    return floor(log_key * sqrt(n_rows) / e())


def _repeat_count(row: Column, cutoff: Column) -> Column:
    key = _log_key(row)
    is_sampled = (_band(key, cutoff["n_rows"]) < cutoff["last_band"]) | (
        key <= cutoff["last_key"]
    )
    return when(
        row["size"] > 0, cutoff["epochs"] + when(is_sampled, 1).otherwise(0)
    ).otherwise(0)


def _exclusive_cumsum(
    value_col: str, order_by: Sequence[Column | str], *partition_by: str
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(preceding_rows), lit(0))


def _compute_targets(metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `n_rows`, `source_size`, `target`, full `epochs` and remaining size to sample (`rest`).

    Sources reach their caps in order of cap-to-weight ratio. Capping each prefix of that order leaves the other
    sources a budget per unit weight, and the maximum of these is the correct allocation. The unpartitioned
    windows process only one row per source.
    """
    all_sources = Window.partitionBy()
    rank = row_number().over(all_sources.orderBy(asc_nulls_last("source.name"))) - 1
    cap_order = [asc_nulls_last("cap_per_weight"), "rank"]
    remaining_budget = config.volume * F.sum("source_size").over(
        all_sources
    ) - _exclusive_cumsum("cap", cap_order)
    remaining_weight = F.sum("weight").over(all_sources) - _exclusive_cumsum(
        "weight", cap_order
    )
    budget_per_weight = when(
        col("weight") > 0, try_divide(remaining_budget, remaining_weight)
    ).otherwise(0.0)
    return (
        metrics.groupBy("source")
        .agg(count("*").alias("n_rows"), F.sum("size").alias("source_size"))
        .withColumns(
            {"rank": rank, "cap": col("source_size") * float(config.max_epochs)}
        )
        .withColumn("weight", config.weight(col("source.name"), col("rank")))
        .withColumn("cap_per_weight", try_divide("cap", "weight"))
        .withColumn("per_weight", budget_per_weight)
        .withColumn(
            "target",
            least("cap", col("weight") * F.max("per_weight").over(all_sources)),
        )
        .withColumn(
            "epochs", expr("int(coalesce(floor(try_divide(target, source_size)), 0))")
        )
        .selectExpr(
            "source",
            "n_rows",
            "source_size",
            "target",
            "epochs",
            "target - epochs * source_size as rest",
        )
    )


def _compute_cutoffs(metrics: DataFrame, config: MixConfig) -> DataFrame:
    """Return the targets with each source's cutoff band (`last_band`) and the last key selected in it (`last_key`)."""
    targets = materialize(_compute_targets(metrics, config), "targets")
    keyed = (
        lookup(metrics.filter("size > 0"), targets, ["source"])
        .withColumn("key", _log_key(struct("draw", "size", "quality")))
        .withColumn("band", _band(col("key"), col("n_rows")))
    )
    cutoff_bands = materialize(
        keyed.groupBy("source", "rest", "band")
        .agg(F.sum("size").alias("size"))
        .withColumn("room", col("rest") - _exclusive_cumsum("size", ["band"], "source"))
        .filter("room >= 0 and room < size")
        .select("source", "band", "room"),
        "bands",
    )
    cutoff_keys = (
        lookup(keyed, cutoff_bands, ["source", "band"])
        .groupBy("source", "band", "room", "key")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits",
            _exclusive_cumsum("size", ["key"], "source") + col("size") / 2
            <= col("room"),
        )
        .groupBy("source")
        .agg(
            F.max("band").alias("last_band"),
            F.max(when(col("fits"), col("key"))).alias("last_key"),
        )
    )
    cutoffs = materialize(targets.join(cutoff_keys, "source", "left"), "cutoffs")
    release(targets, cutoff_bands)
    return cutoffs
