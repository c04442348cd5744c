"""Encode categorical features and scale numeric features."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from prepspark.functions.sql import array, text, vector
from prepspark.operators.encoding import encode, fit_encoding
from prepspark.operators.scaling import fit_scaling, scale
from prepspark.operators.statistics import TableStats
from prepspark.queries.columns import GAUGES, MEASURES
from prepspark.session import run_concurrently
from prepspark.sources.outputs import (
    Output,
    resolve_job_folder,
    publish_dataset,
    publish_reports,
)
from prepspark.sources.tables import read_raw_table, read_table, create_small_table


def encode_onehot(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write the passengers with port and occupation one-hot encoded, and return each row's indicator flags."""
    passengers = read_table(spark, data_dir, "passengers")
    stage = fit_encoding(
        TableStats(passengers), {"port": "onehot", "occupation": "onehot"}
    )
    published = publish_dataset(
        stage.apply(passengers), job_dir, actions=stage.records()
    )
    active_labels = array(
        f"{array(map(text, [None, *step.labels]))}[int(array_position({step.flags}, 1))]"
        for step in stage.steps
    )
    flags = ", ".join(step.flags for step in stage.steps)
    return published.selectExpr(
        "passenger_id",
        f"concat({flags}) AS flags",
        f"array_compact({active_labels}) AS hot_columns",
    )


def encode_label(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Label-encode text columns, including high-cardinality ones, with dense sorted codes and write the mappings."""
    columns = ["sex", "hometown", "ticket", "full_name"]
    passengers = read_table(spark, data_dir, "passengers").select(
        "passenger_id", *columns
    )
    stage = fit_encoding(TableStats(passengers), dict.fromkeys(columns, "label"))
    with Output(spark, resolve_job_folder(spark, job_dir)).publish() as version:
        run_concurrently(
            spark,
            *(
                partial(version.write_table, step.column, step.mapping(spark))
                for step in stage.steps
            ),
        )
    return stage.apply(passengers).withColumnsRenamed(
        {name: f"{name}_code" for name in columns}
    )


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode station, sensor model and wind direction as their relative frequency in the readings."""
    column_mapping = {
        "station_id": "station_share",
        "sensor_model": "model_share",
        "wind_dir": "wind_share",
    }
    readings = read_raw_table(spark, data_dir, "air_readings").select(
        "reading_id", *column_mapping
    )
    return encode(
        readings, dict.fromkeys(column_mapping, "frequency")
    ).withColumnsRenamed(column_mapping)


def encode_mixed_layout(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Write the orders encoded with mixed strategies, and summarise the output columns."""
    strategies = {
        "o_orderstatus": "label",
        "o_custkey": "frequency",
        "o_orderpriority": "onehot",
        "o_orderdate": "drop",
        "o_orderkey": "keep",
        "o_totalprice": "keep",
    }
    orders = read_table(spark, data_dir, "orders")
    stage = fit_encoding(TableStats(orders), strategies)
    published = publish_dataset(stage.apply(orders), job_dir, actions=stage.records())
    priority_step = stage.step_for("o_orderpriority")
    labels = dict(zip(priority_step.names, priority_step.labels))
    rows = [
        (
            column_no,
            labels.get(name, name),
            strategies.get(name, "onehot"),
            moments.count,
            moments.mean,
        )
        for column_no, (name, moments) in enumerate(
            TableStats(published).moments(published.columns).items(), 1
        )
    ]
    return create_small_table(
        spark,
        rows,
        "column_no INT, column_name STRING, strategy STRING, value_count BIGINT, mean_value DOUBLE",
    )


def scale_standard(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Scale each gauge column to zero mean and unit variance, and report the fitted means and standard deviations."""
    scaled = _scale_and_report(
        read_table(spark, data_dir, "inspections"), GAUGES, "standard_scaler", job_dir
    )
    return scaled.selectExpr("inspection_id", f"{vector(GAUGES)} AS features")


def scale_minmax(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Min-max scale the line item amounts to [0, 1], and report their original ranges."""
    amount_columns = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
    line_items = read_table(spark, data_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", *amount_columns
    )
    return _scale_and_report(line_items, amount_columns, "minmax_scaler", job_dir)


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centre each measurement column on its median and divide by its IQR to limit the effect of faulty readings."""
    readings = read_raw_table(spark, data_dir, "air_readings").select(
        "reading_id", *MEASURES
    )
    return scale(readings, dict.fromkeys(MEASURES, "robust_scaler"))


def scale_log(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Log-transform the right-skewed measurement columns, and report the shift applied to each."""
    skewed_columns = ["visibility", "wind_max", "rain", "pm25"]
    readings = read_table(spark, data_dir, "air_readings").select(
        "reading_id", *skewed_columns
    )
    return _scale_and_report(readings, skewed_columns, "log_transform", job_dir)


def _scale_and_report(
    df: DataFrame, columns: list[str], strategy: str, job_dir: str | None
) -> DataFrame:
    stage = fit_scaling(TableStats(df), dict.fromkeys(columns, strategy))
    publish_reports(df.sparkSession, job_dir, actions=stage.records())
    return stage.apply(df)
