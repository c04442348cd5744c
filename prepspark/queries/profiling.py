"""Read-only data profiling queries."""

from __future__ import annotations

from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession

from prepspark.functions.families import numeric_columns, text_columns
from prepspark.functions.rounding import percent
from prepspark.operators import charts
from prepspark.operators.encoding import Categories
from prepspark.operators.long_form import melt_vectors
from prepspark.operators.matrices import correlations
from prepspark.operators.outliers import fit_outliers
from prepspark.operators.profile import (
    format_numeric_stats,
    find_target_candidates,
    target_kind,
)
from prepspark.operators.quantiles import compute_feature_quartiles
from prepspark.operators.statistics import Moments, TableStats, compute_feature_moments
from prepspark.plans.jobs import profile_job
from prepspark.queries.columns import NUM_BANDS, MEASURES
from prepspark.session import run_concurrently
from prepspark.sources.tables import (
    read_raw_table,
    read_table,
    create_small_table,
    summarise_tables,
)


def profile_only_run(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Publish the full `passengers` profile and return each column's type family, missing count and cardinality."""
    profile = profile_job(read_raw_table(spark, data_dir, "passengers"), job_dir)
    schema = """column_name STRING, column_no INT, family STRING, row_count BIGINT, missing_count BIGINT,
        missing_pct DOUBLE, distinct_count BIGINT, cardinality STRING, target_kind STRING"""
    return create_small_table(spark, profile.records(), schema)


def profile_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the `air_readings` columns with missing values, flagging the first ten for the chart."""
    stats = TableStats(read_table(spark, data_dir, "air_readings"))
    missing = [
        (name, pos, count)
        for pos, (name, count) in enumerate(stats.missing_counts().items(), 1)
        if count
    ]
    rows = [
        (
            name,
            column_no,
            count,
            percent(count, stats.row_count()),
            index < charts.MISSING_CHART_COLUMNS,
        )
        for index, (name, column_no, count) in enumerate(missing)
    ]
    schema = "column_name STRING, column_no INT, missing_count BIGINT, missing_pct DOUBLE, in_chart BOOLEAN"
    return create_small_table(spark, rows, schema)


def profile_data_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the shape, column types, missing values and duplicate rows of three tables."""

    def summarise_table(_: str, df: DataFrame) -> list[tuple]:
        stats = TableStats(df)
        issue_counts = sum(stats.missing_counts().values()), stats.duplicate_rows()
        return [
            (
                stats.row_count(),
                len(df.columns),
                numeric_columns(df),
                text_columns(df),
                *issue_counts,
            )
        ]

    schema = """row_count BIGINT, column_count INT, numeric_columns ARRAY<STRING>, text_columns ARRAY<STRING>,
        missing_cells BIGINT, duplicate_rows BIGINT"""
    return summarise_tables(
        spark,
        data_dir,
        ["air_readings", "passenger_batches", "lineitem"],
        summarise_table,
        schema,
    )


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact moments, median, range and outlier count of each measure."""
    distributions = TableStats(
        read_table(spark, data_dir, "air_readings")
    ).distributions(MEASURES)
    schema = """column_name STRING, value_count BIGINT, mean_value DOUBLE, median_value DOUBLE, std_value DOUBLE,
        min_value DOUBLE, max_value DOUBLE, skewness DOUBLE, kurtosis DOUBLE, outlier_count BIGINT"""
    return create_small_table(
        spark,
        (
            {"column_name": name, **format_numeric_stats(distributions[name])}
            for name in MEASURES
        ),
        schema,
    )


def profile_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent values of each text column in `passengers`."""
    passengers_df = read_table(spark, data_dir, "passengers")
    rows = [
        (name, rank, category, count, frequencies.distinct_count)
        for name, frequencies in TableStats(passengers_df)
        .frequencies(text_columns(passengers_df))
        .items()
        for rank, (category, count) in enumerate(frequencies.top_values, 1)
    ]
    schema = "column_name STRING, place INT, category STRING, value_count BIGINT, distinct_count BIGINT"
    return create_small_table(spark, rows, schema)


def profile_target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find low-cardinality columns that could serve as class labels in three large tables."""

    def build_candidate_rows(_: str, df: DataFrame) -> list[tuple]:
        return [
            (
                name,
                df.columns.index(name) + 1,
                count,
                target_kind(count),
                count == 2 and name in numeric_columns(df),
            )
            for name, count in find_target_candidates(df).items()
        ]

    schema = "column_name STRING, column_no INT, distinct_count INT, target_kind STRING, numeric_binary BOOLEAN"
    return summarise_tables(
        spark,
        data_dir,
        ["inspections", "air_readings", "lineitem"],
        build_candidate_rows,
        schema,
    )


def profile_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, range and exact quartiles of each band in `spectra`."""
    spectra_df = read_table(spark, data_dir, "spectra")
    long_df = melt_vectors(
        spectra_df, f"CAST(slice(bands, 1, {NUM_BANDS}) AS ARRAY<DOUBLE>)"
    )
    row_count, moments, quartiles = run_concurrently(
        spark,
        spectra_df.count,
        lambda: compute_feature_moments(long_df),
        lambda: compute_feature_quartiles(long_df, NUM_BANDS),
    )

    def build_row(band: int) -> tuple:
        stats = moments.get(band, Moments())
        quantiles = (
            stats.minimum,
            *quartiles.get(band, (None, None, None)),
            stats.maximum,
        )
        return (
            band + 1,
            stats.count,
            row_count - stats.count,
            stats.mean,
            stats.sample_deviation,
            *quantiles,
        )

    schema = """band_no INT, value_count BIGINT, missing_count BIGINT, mean_value DOUBLE, std_value DOUBLE,
        min_value DOUBLE, q1 DOUBLE, median_value DOUBLE, q3 DOUBLE, max_value DOUBLE"""
    return create_small_table(spark, map(build_row, range(NUM_BANDS)), schema)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures, using the rows where both are present."""
    pairs = correlations(read_table(spark, data_dir, "air_readings"), MEASURES)
    schema = "column_a STRING, column_b STRING, pair_count BIGINT, correlation DOUBLE"
    return create_small_table(spark, map(astuple, pairs), schema)


def histogram_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 12-bin histogram of each measure, with heights normalised to its tallest bin."""
    histograms = charts.column_charts(
        TableStats(read_table(spark, data_dir, "air_readings")), MEASURES
    )
    schema = "column_name STRING, bar_no INT, left_edge DOUBLE, value_count BIGINT, height DOUBLE"
    return create_small_table(
        spark, _histogram_records(histograms), schema
    ).withColumnRenamed("bar_no", "bin_no")


def histogram_outlier_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of the first four measures with outliers, before and after winsorizing."""
    raw_stats = TableStats(read_table(spark, data_dir, "air_readings"))
    outlier_columns = [
        name
        for name, dist in raw_stats.distributions(MEASURES).items()
        if dist.outliers
    ]
    chart_columns = outlier_columns[: charts.STAGE_CHART_COLUMNS]
    clipped_stats = fit_outliers(
        raw_stats, dict.fromkeys(chart_columns, "winsorize")
    ).stats_after(raw_stats)
    before, after = run_concurrently(
        spark,
        lambda: charts.column_charts(raw_stats, chart_columns),
        lambda: charts.column_charts(clipped_stats, chart_columns),
    )
    schema = "column_name STRING, phase STRING, bar_no INT, left_edge DOUBLE, value_count BIGINT, height DOUBLE"
    bars_df = create_small_table(
        spark,
        _histogram_records(before, "before") + _histogram_records(after, "after"),
        schema,
    )
    return bars_df.withColumnRenamed("bar_no", "bin_no")


def histogram_encoding_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart four text columns: top values before label encoding, and histograms of the codes after.

    Both charts come from the category counts, so the rows are read once and never joined with the codes.
    """
    columns = ["sex", "port", "hometown", "occupation"]
    categories = Categories(read_table(spark, data_dir, "passengers"), columns)
    vocab_sizes = [categories.vocabularies[name].distinct_count for name in columns]
    ranges = {
        feature: (0, size - 1) for feature, size in enumerate(vocab_sizes) if size
    }
    codes_df = (
        categories.with_codes(columns)
        .filter("code IS NOT NULL")
        .withColumnRenamed("code", "x")
    )
    before, after = run_concurrently(
        spark,
        lambda: charts.compute_category_bars(categories.counts),
        lambda: charts.compute_histograms(codes_df, ranges, "value_count"),
    )
    rows = [
        bar
        for phase, bars_by_feature in (("before", before), ("after", after))
        for bar in _histogram_records(
            {columns[feature]: bars for feature, bars in bars_by_feature.items()}, phase
        )
    ]
    schema = "column_name STRING, phase STRING, bar_no INT, category STRING, value_count BIGINT, height DOUBLE"
    return create_small_table(spark, rows, schema)


def _histogram_records(
    histograms: dict[str, list[charts.Bar]], phase: str | None = None
) -> list[dict]:
    return [
        {"column_name": name, "phase": phase, **asdict(bar)}
        for name, bars in histograms.items()
        for bar in bars
    ]
