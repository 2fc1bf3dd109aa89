"""Scoring of sales prediction requests with a saved model bundle.

Requests come from a form: numbers arrive as text and may be anything.
Validation is column expressions; a bad request gets an error message and a
null prediction, and never fails the job. Scoring is a narrow map: the
model is applied to each partition with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_request_number, request_number_is_valid
from orderlens.operators.modeling import predict

INVALID_NUMBERS = "Please enter valid numeric values for quantity and profit."


def utc_month(ts) -> F.Column:
    """Month (1 to 12) of a timestamp in UTC, whatever the session time zone."""
    return F.month(F.to_utc_timestamp(ts, F.current_timezone())).cast("int")


def checked_requests(requests: DataFrame, month: int | None = None) -> DataFrame:
    """Requests with parsed numbers, month and an error column; region and
    category pass through unchanged. The month is the request's UTC month,
    or ``month`` when given (for example to score as of a fixed month).

    Quantity and profit must both be decimal or exponent numbers (or nan,
    which becomes null) and finite; otherwise both are null and error holds
    the message.
    """
    ok = request_number_is_valid("quantity") & request_number_is_valid("profit")
    return requests.select(
        "request_id",
        "region",
        "category",
        F.when(ok, parse_request_number("quantity")).alias("quantity"),
        F.when(ok, parse_request_number("profit")).alias("profit"),
        (F.lit(month).cast("int") if month is not None else utc_month(F.col("requested_at"))).alias("order_month"),
        F.when(~ok, F.lit(INVALID_NUMBERS)).alias("error"),
    )


def validate_score_requests(requests: DataFrame, month: int | None = None) -> DataFrame:
    """(request_id, quantity, profit, order_month, error) per request."""
    return checked_requests(requests, month).drop("region", "category")


def score_requests(requests: DataFrame, bundle, month: int | None = None) -> DataFrame:
    """Predicted sales per request, floored at 0 and rounded half up to cents.

    Null region or category take the training mode and null numbers the
    training median; a value unseen in training sets no indicator.
    """
    scored = predict(bundle.model, checked_requests(requests, month))
    prediction = F.when(
        F.col("error").isNull(), F.round(F.greatest(F.col("prediction"), F.lit(0.0)), 2)
    )
    return scored.select(
        "request_id",
        "region",
        "category",
        "quantity",
        "profit",
        "order_month",
        prediction.cast("double").alias("prediction"),
        F.lit(bundle.model_name).alias("model_name"),
        "error",
    )
