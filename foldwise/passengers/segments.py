"""Passenger segments for model error analysis."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.passengers.columns import KEY
from foldwise.passengers.features import SPENDING_TOTALS, with_spending_totals

SEGMENT_COLUMNS = ("home_planet", "cryo_sleep")
DETAIL_COLUMNS = (*SEGMENT_COLUMNS, "age", *SPENDING_TOTALS)


def select_passenger_details(passengers: DataFrame) -> DataFrame:
    """Select the raw passenger attributes and spending totals to join to predictions."""
    return with_spending_totals(passengers).select(KEY, *DETAIL_COLUMNS)


def error_segment(outcome: Column) -> Column:
    """Label false negatives and, as an easy baseline, Europa cryo-sleep true positives; null otherwise."""
    is_europa_cryo_sleep = (F.col("home_planet") == "Europa") & F.col("cryo_sleep")
    return F.when(outcome == "FN", "false_negative").when(
        (outcome == "TP") & is_europa_cryo_sleep, "europa_cryo_hit"
    )
