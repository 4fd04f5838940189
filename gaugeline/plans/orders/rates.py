"""Point-in-time lookups and joins on a versioned table of exchange rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros, unix_millis

from gaugeline.functions.time import HOUR, SECOND
from gaugeline.operators.versions import temporal_join
from gaugeline.sources.catalog import register_lookup, register_view
from gaugeline.sources.tables import ORDERS, RATES
from gaugeline.streaming.callbacks import KeyedStream, join_streams
from gaugeline.streaming.run import Run


def usable_rates(rates: DataFrame) -> DataFrame:
    """Drop quotes with a missing currency or rate."""
    return rates.dropna(subset=["r_currency", "r_rate"])


def register_rates(rates: DataFrame) -> None:
    """Register the SQL view `rate_versions` and the table function `rates_at(time)`."""
    view = "rate_versions"
    register_view(
        usable_rates(rates), view, ("seq", "r_currency", "r_rate", "r_proctime")
    )
    register_lookup(
        rates.sparkSession,
        "rates_at",
        view,
        key="r_currency",
        time="r_proctime",
        tie_break="seq",
    )


def look_up_rates(rates: DataFrame, *, at: str = "2024-03-05T12:00:00Z") -> DataFrame:
    """Look up every currency's rate as of the timestamp `at`."""
    register_rates(rates)
    query = (
        "SELECT r_currency, r_rate, r_proctime FROM rates_at(CAST(:at AS timestamp))"
    )
    return rates.sparkSession.sql(query, args={"at": at})


def with_base_amount(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the rate as of order time and the exact `base_amount`, or nulls if no rate applies."""
    rate_history = usable_rates(rates).withColumns(
        {"currency": col("r_currency"), "quoted_us": unix_micros("r_proctime")}
    )
    joined = temporal_join(
        orders.withColumn("ordered_us", unix_micros("ordered_at")),
        rate_history,
        ["currency"],
        ("ordered_us", "order_id"),
        ("quoted_us", "seq"),
        ["r_rate", "r_proctime"],
    )
    base_amount = col("revenue") * col("r_rate").cast("decimal(19,0)")
    return joined.withColumn("base_amount", base_amount).drop("ordered_us")


def convert_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each order at the exchange rate as of order time, dropping orders without a rate."""
    converted = with_base_amount(orders, rates).where("r_rate IS NOT NULL")
    return converted.select(
        "order_id", "currency", "r_rate", "r_proctime", "base_amount"
    )


def publish_order_quotes(
    orders: DataFrame,
    rates: DataFrame,
    run: Run,
    *,
    size_ms: int = HOUR,
    delay_ms: int = 10 * SECOND,
) -> None:
    """Join orders to all quotes with the same currency and window; write the amounts to `pairs`."""

    def price_order(order: Column, quote: Column) -> dict[str, Column]:
        return {
            "order_id": order.order_id,
            "rate_seq": quote.seq,
            "currency": order.currency,
            "r_rate": quote.r_rate,
            "base_amount": order.revenue * quote.r_rate.cast("decimal(19,0)"),
        }

    order_events = orders.select("order_id", "revenue", "currency", "ordered_at")
    left = KeyedStream(order_events, ["currency"], unix_millis("ordered_at"))
    right = KeyedStream(
        usable_rates(rates), ["r_currency"], unix_millis("r_proctime"), distinct=True
    )
    join_streams(left, right, size_ms, price_order, run, delay_ms=delay_ms)


def rate_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every currency's rate as of 2024-03-05 12:00 UTC using SQL."""
    return look_up_rates(RATES.read(spark, data_dir))


def orders_at_historic_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order at the exchange rate in effect when it was placed."""
    return convert_orders(ORDERS.read(spark, data_dir), RATES.read(spark, data_dir))


def order_quote_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join of orders and rate quotes on currency and hourly window."""
    run = Run.in_scratch(spark, "order-quotes")
    publish_order_quotes(
        ORDERS.stream(spark, data_dir), RATES.stream(spark, data_dir), run
    )
    return run.read(spark, "pairs").select(
        "order_id", "rate_seq", "currency", "window_end_ms", "r_rate", "base_amount"
    )
