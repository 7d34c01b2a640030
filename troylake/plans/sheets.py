"""Unpivot wide spreadsheet extracts to long format and compute the supply and demand balance."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from troylake.functions.dates import period_of_label
from troylake.functions.numbers import is_finite, strict_double
from troylake.plans.marts import aggregate_yearly_supply

SHEET_LABELS = ("target_table", "market_id", "topic")
HEADER_LABEL = "Item"
TOTAL_LABEL = "Total"
BALANCE_TOPICS = ("supply", "demand")


def unpivot(sheet_rows: DataFrame) -> DataFrame:
    """Unpivot sheets to one row per numeric cell that has an item label and a period header.

    The header is a sheet's first row that starts with ``Item``. Titles above it, totals, notes and
    cells that aren't finite numbers are dropped. The file format limits a sheet's size, which also
    bounds the window partition used to forward-fill the header.
    """
    label = F.trim(F.get("cells", 0))
    periods = F.transform("cells", lambda cell: period_of_label(F.trim(cell)))
    preceding_window = (
        Window.partitionBy("target_table")
        .orderBy("row_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    header = F.first(F.when(label == HEADER_LABEL, periods), ignorenulls=True).over(
        preceding_window
    )
    return (
        sheet_rows.withColumns({"item_label": label, "periods": header})
        .where(~F.col("item_label").isin("", TOTAL_LABEL))
        .select(
            "*",
            F.posexplode(F.arrays_zip("periods", "cells")).alias("column_no", "cell"),
        )
        .select(
            "target_table",
            "row_no",
            "column_no",
            "market_id",
            "topic",
            "item_label",
            "cell.periods.*",
            strict_double(F.trim("cell.cells")).alias("amount"),
        )
        .where(F.col("grain").isNotNull() & is_finite(F.col("amount")))
    )


def supply_demand_balance(amounts: DataFrame, supply_estimate: DataFrame) -> DataFrame:
    """Compute reported supply minus demand per market and year, and join the supply estimate.

    Supply is reported yearly and demand quarterly. The balance is null unless all four quarters
    are present.
    """
    is_supply = (F.col("topic") == "supply") & (F.col("grain") == "year")
    is_demand = (F.col("topic") == "demand") & (F.col("grain") == "quarter")
    amount = F.col("amount")
    quarter_count = F.size(F.collect_set(F.when(is_demand, F.quarter("period_start"))))
    balance = F.when(
        F.col("demand_quarters") == 4, F.col("supply_tonnes") - F.col("demand_tonnes")
    )
    return (
        amounts.where(is_supply | is_demand)
        .groupBy("market_id", F.year("period_start").alias("market_year"))
        .agg(
            F.sum(F.when(is_supply, amount)).alias("supply_tonnes"),
            F.sum(F.when(is_demand, amount)).alias("demand_tonnes"),
            quarter_count.alias("demand_quarters"),
        )
        .withColumn("balance_tonnes", balance)
        .join(
            aggregate_yearly_supply(supply_estimate),
            ["market_id", "market_year"],
            "left",
        )
        .withColumnRenamed("total_mining_production_tonnes", "estimated_supply_tonnes")
    )
