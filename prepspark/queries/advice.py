"""Suggest rule-based preprocessing strategies for a table without applying them."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from prepspark.functions.names import looks_like_identifier
from prepspark.functions.rounding import percent
from prepspark.operators.classes import ClassBalance
from prepspark.operators.statistics import TableStats
from prepspark.plans.rules import Rules
from prepspark.queries.columns import GAUGES, MEASURES
from prepspark.sources.tables import read_table, create_small_table, summarise_tables


def suggest_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which of the seven stages each of three tables needs, and the columns that trigger them."""
    targets = {
        "passengers": "survived",
        "orders": "o_orderstatus",
        "air_readings": None,
    }

    def build_suggestions(table: str, df: DataFrame) -> list[tuple]:
        balance = targets[table] and ClassBalance.measure(df, targets[table])
        return [astuple(entry) for entry in Rules().stages(TableStats(df), balance)]

    return summarise_tables(
        spark,
        data_dir,
        targets,
        build_suggestions,
        "stage STRING, selected BOOLEAN, evidence ARRAY<STRING>",
    )


def suggest_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an imputation strategy for each column with missing values, based on null rate, skew and outliers."""

    def build_suggestions(_: str, df: DataFrame) -> list[tuple]:
        stats = TableStats(df)
        strategies = Rules().imputation(stats)
        missing = stats.missing_counts()
        return [
            (name, percent(missing[name], stats.row_count()), strategy)
            for name, strategy in strategies.items()
        ]

    schema = "column_name STRING, missing_pct DOUBLE, strategy STRING"
    return summarise_tables(
        spark, data_dir, ["passengers", "air_readings"], build_suggestions, schema
    )


def suggest_outlier_handling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a strategy for each `air_readings` column with outliers, excluding IDs and the target."""
    stats = TableStats(read_table(spark, data_dir, "air_readings"))
    strategies = Rules().outliers(
        stats, spared=["pm25", *filter(looks_like_identifier, stats.df.columns)]
    )
    rows = [
        (name, dist.outlier_pct, strategies[name])
        for name, dist in stats.distributions(list(strategies)).items()
    ]
    return create_small_table(
        spark, rows, "column_name STRING, outlier_pct DOUBLE, strategy STRING"
    )


def suggest_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an encoding for each text column based on its cardinality, and report the output column count."""

    def build_suggestions(_: str, df: DataFrame) -> list[tuple]:
        stats = TableStats(df)
        strategies = Rules().encoding(stats)
        distinct_counts = {
            name: freq.distinct_count
            for name, freq in stats.frequencies(list(strategies)).items()
        }
        return [
            (
                name,
                n,
                strategies[name],
                {"drop": 0, "onehot": n}.get(strategies[name], 1),
            )
            for name, n in distinct_counts.items()
        ]

    schema = (
        "column_name STRING, distinct_count BIGINT, strategy STRING, output_columns INT"
    )
    return summarise_tables(
        spark, data_dir, ["passengers", "air_readings"], build_suggestions, schema
    )


def suggest_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a scaler for each numeric `inspections` column based on its role, skew and outliers."""
    stats = TableStats(read_table(spark, data_dir, "inspections"))
    strategies = Rules().scaling(
        stats,
        spared=["service_hours", *filter(looks_like_identifier, stats.df.columns)],
    )
    rows = [
        (name, dist.outliers, strategies[name])
        for name, dist in stats.distributions(list(strategies)).items()
    ]
    return create_small_table(
        spark, rows, "column_name STRING, outlier_count BIGINT, strategy STRING"
    )


def suggest_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each of three tables needs dimensionality reduction, based on width and feature correlation."""
    features = {
        "inspections": GAUGES,
        "air_readings": MEASURES[:-1],
        "lineitem": ["l_quantity", "l_discount", "l_tax"],
    }

    def build_suggestions(table: str, df: DataFrame) -> list[tuple]:
        return [astuple(Rules().reduction(TableStats(df), features[table]))]

    schema = "column_count INT, few_rows BOOLEAN, correlated_pairs INT, strategy STRING, k INT"
    return summarise_tables(spark, data_dir, features, build_suggestions, schema)
