"""A client's contact history at the time of each call, from the client's own earlier calls.

The calls before a client's first call in a campaign are that campaign's prior
calls.  Calls are sorted by client and time over many tasks, so a client with
very many calls is spread over several; counts and the last call pass from task
to task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.operators.ordered import earlier_tasks, join_carried, sorted_rows, within_task

NEVER = 999


def contact_features(calls: DataFrame) -> DataFrame:
    """``(row_id, campaign, pdays, previous, poutcome)`` of every call.

    ``calls`` holds ``row_id``, ``client_ref``, ``campaign_code``, ``called_at``
    and ``y``.  ``campaign`` numbers the client's calls in the campaign;
    ``previous`` counts the prior calls, ``pdays`` is the number of whole days
    since the last one and ``poutcome`` its outcome.
    """
    client, campaign = ("client_ref",), ("client_ref", "campaign_code")
    call = F.struct("called_at", "y")
    rows = sorted_rows(calls, ("client_ref", "called_at", "row_id"), "calls-in-order")

    shares = rows.groupBy(*client, "task").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("place", call.alias("call"))).alias("last"))
    earlier = earlier_tasks(client)
    carried = shares.select(*client, "task", F.sum("n").over(earlier).alias("calls_before"),
                            F.max("last").over(earlier)["call"].alias("last_before")).filter("calls_before is not null")
    own = within_task(client)
    known = join_carried(rows.withColumns({"seen": F.row_number().over(own) - 1, "before": F.lag(call).over(own)}), carried, client)
    history = F.struct((F.col("seen") + F.coalesce("calls_before", F.lit(0))).alias("previous"),
                       F.coalesce("before", "last_before").alias("prior"))
    known = known.withColumn("history", history)

    # Only clients whose calls reach over several tasks, at most one a task, have campaigns to carry on.
    spread = known.join(carried.select(*client).distinct(), "client_ref", "left_semi")
    firsts = spread.groupBy(*campaign, "task").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("place", "history")).alias("first"))
    earlier = earlier_tasks(campaign)
    begun = firsts.select(*campaign, "task", F.sum("n").over(earlier).alias("nth_before"),
                          F.min("first").over(earlier)["history"].alias("begun")).filter("nth_before is not null")
    own = within_task(campaign)
    known = known.withColumns({"nth": F.row_number().over(own), "here": F.first("history").over(own)})
    found = F.coalesce("begun", "here")
    prior = F.col("found.prior")
    return join_carried(known, begun, campaign).withColumn("found", found).select(
        "row_id", (F.col("nth") + F.coalesce("nth_before", F.lit(0))).cast("bigint").alias("campaign"),
        F.coalesce(F.timestamp_diff("DAY", prior["called_at"], F.col("called_at")), F.lit(NEVER)).cast("bigint").alias("pdays"),
        F.col("found.previous").cast("bigint").alias("previous"),
        F.when(prior.isNull(), "nonexistent").when(prior["y"] == "yes", "success").when(prior["y"] == "no", "failure")
        .otherwise("unknown").alias("poutcome"))
