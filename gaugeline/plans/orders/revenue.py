"""Revenue per customer and per country. All sums are exact decimals."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
)

from gaugeline.operators.frames import union_all
from gaugeline.plans.orders.rates import usable_rates, with_base_amount
from gaugeline.session import new_scratch_path
from gaugeline.sources.catalog import create_database, register_table, scan_table
from gaugeline.sources.tables import ORDERS, RATES
from gaugeline.streaming.deliveries import Delivery, for_each_delivery
from gaugeline.streaming.run import Run

CUSTOMER = ("c_id", "c_name")


def revenue_by_customer(orders: DataFrame, *, country: str = "FRANCE") -> DataFrame:
    """Sum revenue per customer in a country, without currency conversion."""
    by_customer = orders.where(col("c_country") == country).groupBy(*CUSTOMER)
    return by_customer.agg(F.sum("revenue").alias("rev_sum"))


def catalog_revenue(
    spark: SparkSession,
    *,
    catalog: str = "spark_catalog",
    database: str = "default",
    table: str = "orders",
    country: str = "FRANCE",
) -> DataFrame:
    """Sum revenue per customer in a country, reading orders from a catalog table."""
    return revenue_by_customer(
        scan_table(spark, catalog, database, table), country=country
    )


def base_revenue_by_customer(
    orders: DataFrame, rates: DataFrame, *, country: str = "FRANCE"
) -> DataFrame:
    """Sum base-currency revenue per customer and count the orders that could not be converted."""
    converted = with_base_amount(orders.where(col("c_country") == country), rates)
    return converted.groupBy(*CUSTOMER).agg(
        count("*").alias("n_orders"),
        count_if(col("base_amount").isNull()).alias("n_unconverted"),
        F.sum("base_amount").alias("base_revenue"),
    )


def maintain_country_revenue(orders: DataFrame, rates: DataFrame, run: Run) -> None:
    """Incrementally maintain base-currency revenue per country in the `totals` table.

    Either stream may lag the other. Orders are stored in `ledger`; when a rate arrives late, the
    affected orders are retracted at the old rates and added back at the new ones.
    """

    def process_batch(delivery: Delivery) -> None:
        new_orders = delivery["orders"]
        new_rates = delivery["rates"]
        old_rates = delivery.carried("rates", new_rates)
        all_rates = old_rates.unionByName(new_rates)
        affected_orders = _filter_affected_orders(
            delivery.carried("ledger", new_orders), new_rates
        )
        deltas = union_all(
            _build_revenue_deltas(
                new_orders.unionByName(affected_orders), all_rates, sign="+"
            ),
            _build_revenue_deltas(affected_orders, old_rates, sign="-"),
        )
        by_country = delivery.resume("totals", deltas).groupBy("c_country")
        sums = (F.sum(name).alias(name) for name in ("n_orders", "base_revenue"))
        delivery.carry("totals", by_country.agg(*sums))
        delivery.update("rates", new_rates)
        delivery.update("ledger", new_orders)

    valid_orders = orders.drop(*CUSTOMER).dropna(
        subset=["revenue", "currency", "ordered_at"]
    )
    for_each_delivery(
        {"orders": valid_orders, "rates": usable_rates(rates)}, run, process_batch
    )


def _filter_affected_orders(ledger: DataFrame, new_rates: DataFrame) -> DataFrame:
    """Return the orders placed at or after the earliest new rate, usually a small set.

    The cutoff is collected and inlined as a literal so the scan can skip older ledger files.
    """
    (cutoff_us,) = new_rates.agg(F.min(unix_micros("r_proctime"))).first()
    return ledger.where(
        col("ordered_at") >= timestamp_micros(lit(cutoff_us).cast("bigint"))
    )


def _build_revenue_deltas(
    orders: DataFrame, rates: DataFrame, *, sign: str
) -> DataFrame:
    converted = with_base_amount(orders, rates).where("base_amount IS NOT NULL")
    return converted.selectExpr(
        "c_country", f"{sign}1L AS n_orders", f"{sign}base_amount AS base_revenue"
    )


def country_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the orders table in a new database and return revenue per French customer."""
    database = f"sales_{uuid.uuid4().hex[:12]}"
    create_database(spark, database, new_scratch_path(spark, "sales"))
    register_table(spark, database, "orders", ORDERS.location(data_dir), ORDERS.schema)
    return catalog_revenue(
        spark, catalog=spark.catalog.currentCatalog(), database=database
    )


def converted_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return base-currency revenue per French customer, converted at historical rates."""
    return base_revenue_by_customer(
        ORDERS.read(spark, data_dir), RATES.read(spark, data_dir)
    )


def stream_converted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate base-currency revenue per country from the order and rate streams."""
    run = Run.in_scratch(spark, "country-revenue")
    maintain_country_revenue(
        ORDERS.stream(spark, data_dir), RATES.stream(spark, data_dir), run
    )
    return run.table(spark, "totals").read()
