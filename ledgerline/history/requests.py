"""Classify the logged run requests for the daily job by outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    desc,
    struct,
    to_date,
    when,
)

from ledgerline.operators.sequence import preceding_rows_window
from ledgerline.schemas import RUN_REQUEST

RUN = "run"
REPEATED = "repeated"
REFUSED = "refused"


def classify_run_requests(requests: DataFrame) -> DataFrame:
    """Add `run_date` and `outcome` to each request, evaluating requests in arrival order.

    The run date defaults to the day before the request was made. A request is refused if a later
    date was already requested. Otherwise the first request for a date runs and the rest are repeats.
    """
    dated_requests = requests.withColumns(
        {
            "run_date": coalesce("ref_date", date_sub(to_date("requested_at"), 1)),
            "turn": struct("requested_at", "request_id"),
        }
    )
    # One row per calendar day, which bounds the size of both the window and the broadcast.
    first_requests = (
        dated_requests.groupBy("run_date")
        .agg(F.min("turn").alias("first_turn"))
        .withColumn(
            "overtaken",
            F.min("first_turn").over(preceding_rows_window([], [desc("run_date")])),
        )
    )
    outcome = (
        when(col("overtaken") < col("turn"), REFUSED)
        .when(col("turn") == col("first_turn"), RUN)
        .otherwise(REPEATED)
    )
    joined = dated_requests.join(broadcast(first_requests), "run_date")
    return joined.select(*RUN_REQUEST.columns, "run_date", outcome.alias("outcome"))
