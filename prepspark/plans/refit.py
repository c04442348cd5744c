"""Apply a preparation to new batches, reusing fill values and bounds but refitting encoders and scalers per batch."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from prepspark.errors import PlanError
from prepspark.functions.families import nullify_non_finite
from prepspark.functions.sql import column, quoted
from prepspark.operators.grouped import (
    FITTED_STATISTICS,
    group_mappings,
    group_statistics,
    scalers,
)
from prepspark.operators.long_form import melt
from prepspark.operators.skew import KeySalting
from prepspark.operators.steps import FittedStage, Refit
from prepspark.plans.preparation import Preparation
from prepspark.session import run_concurrently
from prepspark.sources import files
from prepspark.sources.outputs import DATASET, Output
from prepspark.sources.scratch import materialize
from prepspark.sources.tables import create_empty_table

_BATCHES_TABLE = "batches"
_ENCODING_VALUE_COLUMNS = {"label": "code", "frequency": "share"}
# One-hot encoders are never refitted, so the schema stays consistent across batches.
_REFITTABLE_STRATEGIES = {
    "encoding": set(_ENCODING_VALUE_COLUMNS),
    "transformation": set(scalers("x")),
}


def with_refitted_stages(
    preparation: Preparation, stages: Mapping[str, Mapping[str, str]]
) -> Preparation:
    """Append encoding or scaling strategies to a preparation without fitting them."""
    refit_stages = []
    for stage, strategies in stages.items():
        if not set(strategies.values()) <= _REFITTABLE_STRATEGIES.get(stage, set()):
            raise PlanError(
                f"Only these strategies can be fitted per batch: {_REFITTABLE_STRATEGIES}"
            )
        refit_stages.append(
            FittedStage(
                stage,
                tuple(Refit(name, strategy) for name, strategy in strategies.items()),
            )
        )
    return replace(preparation, stages=(*preparation.stages, *refit_stages))


def rerun_with_refit(df: DataFrame, preparation: Preparation, batch: str) -> DataFrame:
    """Apply a preparation, refitting label encoders, frequency encoders and scalers per value of the `batch` column."""
    stages = preparation.stages_for(df)
    df = nullify_non_finite(df)
    batch_salting = KeySalting.measure(df, [batch])
    for stage in stages:
        refit_strategies = {
            step.column: step.strategy
            for step in stage.steps
            if step.strategy in _REFITTABLE_STRATEGIES.get(stage.name, ())
        }
        df = replace(
            stage,
            steps=tuple(
                step for step in stage.steps if step.column not in refit_strategies
            ),
        ).apply(df)
        if refit_strategies:
            df = (_encode_per_batch if stage.name == "encoding" else _scale_per_batch)(
                df, batch, refit_strategies, batch_salting
            )
    return df


def publish_batches(df: DataFrame, batch: str, job_dir: str) -> DataFrame:
    """Write `df` partitioned by batch, replacing only the partitions it contains, and return the full dataset.

    Each version stores a manifest mapping every batch to its latest version, so superseded partitions are never read.
    """
    spark = df.sparkSession
    output = Output(df.sparkSession, job_dir)
    with output.publish() as version:
        version.write_table(DATASET, df.hint("rebalance", batch), partition_by=batch)
        written_partitions = (
            name
            for name in files.list_names(spark, version.path(DATASET))
            if "=" in name
        )
        manifest = _read_batch_versions(output) | dict.fromkeys(
            written_partitions, output.name_of(version)
        )
        version.write_records(
            _BATCHES_TABLE,
            ({"batch": name, "version": manifest[name]} for name in sorted(manifest)),
        )
    return read_batches(spark, job_dir, df.schema)


def read_batches(spark: SparkSession, job_dir: str, schema: StructType) -> DataFrame:
    """Read the latest version of every batch into one DataFrame."""
    paths_by_root: dict[str, list[str]] = defaultdict(list)
    for name, version in _read_batch_versions(Output(spark, job_dir)).items():
        root = f"{job_dir}/{version}/{DATASET}"
        paths_by_root[root].append(f"{root}/{name}")
    version_dfs = (
        spark.read.schema(schema).option("basePath", root).parquet(*paths)
        for root, paths in paths_by_root.items()
    )
    return reduce(DataFrame.unionByName, version_dfs, create_empty_table(spark, schema))


def _read_batch_versions(output: Output) -> dict[str, str]:
    """Return a mapping from each batch's partition directory name to the name of its latest version."""
    latest_version = output.newest()
    return (
        {
            record["batch"]: record["version"]
            for record in latest_version.read_records(_BATCHES_TABLE)
        }
        if latest_version
        else {}
    )


def _encode_per_batch(
    df: DataFrame, batch: str, strategies: Mapping[str, str], batch_salting: KeySalting
) -> DataFrame:
    def fit_encoder(name: str) -> tuple[DataFrame, KeySalting]:
        categories_df = df.select(column(batch), column(name).alias("_category"))
        mapping_df = group_mappings(
            categories_df, [batch], ["_category"], batch_salting
        )
        lookup_df = mapping_df.select(
            column(batch),
            "_category",
            col(_ENCODING_VALUE_COLUMNS[strategies[name]]).alias("_encoded"),
        )
        return lookup_df, KeySalting.from_counts(
            mapping_df, [batch, "_category"], "value_count"
        )

    encoders = run_concurrently(
        df.sparkSession, *(partial(fit_encoder, name) for name in strategies)
    )
    encoded_df = df
    for name, (lookup_df, category_salting) in zip(strategies, encoders):
        joined_df = category_salting.join(
            encoded_df.withColumn("_category", column(name)),
            lookup_df,
            [batch, "_category"],
            "left",
        )
        encoded_df = joined_df.withColumn(name, col("_encoded")).select(
            *map(column, df.columns)
        )
    return encoded_df


def _scale_per_batch(
    df: DataFrame, batch: str, strategies: Mapping[str, str], batch_salting: KeySalting
) -> DataFrame:
    robust_predicates = [
        f"feature = {index}"
        for index, strategy in enumerate(strategies.values())
        if strategy == "robust_scaler"
    ]
    long_df = melt(df, list(strategies), quoted(batch))
    stats_df = group_statistics(
        long_df,
        [batch, "feature"],
        batch_salting,
        " OR ".join(robust_predicates) or "false",
    )
    batch_stats_df = stats_df.groupBy(column(batch)).agg(
        *(
            expr(
                f"first(IF(feature = {index}, struct({', '.join(FITTED_STATISTICS)}), NULL), true) AS _fit{index}"
            )
            for index in range(len(strategies))
        )
    )
    scaled_columns = {
        name: expr(scalers(f"double({quoted(name)})", f"_fit{index}.")[strategy])
        for index, (name, strategy) in enumerate(strategies.items())
    }
    joined_df = batch_salting.join(
        df, materialize(batch_stats_df, "scalers"), [batch], "left"
    )
    return joined_df.withColumns(scaled_columns).select(*map(column, df.columns))
