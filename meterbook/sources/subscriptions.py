"""Flat-rate monthly plans, recorded once per billing period at full cost with no token usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import add_months, col, date_add, expr, last_day, least, lit

from meterbook.functions.clock import TimeRange, to_utc_date, utc_midnight
from meterbook.functions.validity import rejection
from meterbook.operators.frames import latest_per_key
from meterbook.schema import DERIVED_ESTIMATE, SUBSCRIPTION
from meterbook.sources.base import Capabilities, Reader, Source


def get_renewal_date(month_start: Column) -> Column:
    """Return UTC midnight on the plan's billing day, clamped to the last day of the given month."""
    billing_day = expr("least(greatest(billing_day, 1), 31)")
    return utc_midnight(
        least(date_add(month_start, billing_day - 1), last_day(month_start))
    )


class Subscriptions(Source):
    """Emits each plan's charge for the billing period that contains the end of the window.

    With ``past_periods``, emits a charge for every period that overlaps the window.
    """

    source_system = SUBSCRIPTION
    capabilities = Capabilities("month", DERIVED_ESTIMATE)

    def __init__(self, past_periods: bool = False) -> None:
        self._past_periods = past_periods

    def inputs(self, read: Reader) -> DataFrame:
        return read("subscription_plans")

    def parse(self, inputs: DataFrame) -> DataFrame:
        reason = expr("""CASE WHEN plan_name IS NULL THEN 'no_name'
                    WHEN provider IS NULL THEN 'no_provider' END""")
        rejection_col = rejection(
            reason, "plan_id", expr("to_json(struct(*))"), 1, origin="user_id"
        )
        return inputs.filter("enabled").withColumn("rejection", rejection_col)

    def normalize(self, records: DataFrame, window: TimeRange) -> DataFrame:
        billable_df = records.filter("rejection IS NULL AND monthly_cost_usd > 0").drop(
            "rejection"
        )
        plans_df = latest_per_key(billable_df, ["user_id", "plan_name"], ["plan_id"])

        range_start = window.start if self._past_periods else window.end
        first_month = to_utc_date(range_start).replace(day=1)
        end_date = to_utc_date(window.end)
        month_diff = (
            12 * (end_date.year - first_month.year) + end_date.month - first_month.month
        )
        # Offsets start at -1 because the period containing range_start may begin a month earlier.
        month_start = add_months(lit(first_month), "month_no")
        periods_df = plans_df.selectExpr(
            "*", f"explode(sequence(-1, {month_diff})) AS month_no"
        ).withColumns(
            {
                "window_start": get_renewal_date(month_start),
                "window_end": get_renewal_date(add_months(month_start, 1)),
            }
        )
        overlaps_range = (col("window_end") > range_start) & (
            col("window_start") <= window.end
        )
        return periods_df.filter(overlaps_range).selectExpr(
            "provider",
            "coalesce(nullif(plan_title, ''), plan_name) AS model",
            "concat('subscription:', plan_name) AS model_id",
            "window_start",
            "window_end",
            "monthly_cost_usd AS cost_usd",
            "user_id",
        )
