"""Match input rows to existing records without a many-to-many join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from recordsync.functions.text import normal_text
from recordsync.operators.sequence import OrderedGroups
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage


def count_matches(
    probes: DataFrame, records: DataFrame, created_before: bool
) -> DataFrame:
    """Add to each probe row the ``match_count`` and ``least_id`` of the records with the same key.

    Probes have ``row_id``, ``match_key`` and ``asked_at``; records have ``id``,
    ``match_key`` and ``created_date``. With ``created_before``, only records created strictly before
    ``asked_at`` match; otherwise, only those created at or after it. Null keys never match.

    A placeholder value can be a hot key on both sides, which makes a join quadratic. Instead, both
    sides are unioned into one timeline per key, and each probe takes the running count at its timestamp.
    """
    # Positions are doubled so that a probe sorts just before records with the same timestamp.
    probes = stage(probes.withColumn("position", unix_micros("asked_at") * 2), "probes")
    keyed_probes = probes.where("match_key IS NOT NULL")
    candidates = skew_aware_join(
        records,
        keyed_probes.select("match_key").distinct(),
        ["match_key"],
        ["id"],
        "semi",
    )
    events = candidates.selectExpr(
        "match_key", "unix_micros(created_date) * 2 + 1 AS position", "id"
    ).unionByName(
        keyed_probes.select("match_key", "position"), allowMissingColumns=True
    )
    position_counts = stage(
        events.groupBy("match_key", "position").agg(
            count("id").alias("records"), F.min("id").alias("id")
        ),
        "moments",
    )
    timelines = OrderedGroups(position_counts, ["match_key"], "position")
    running_agg = timelines.preceding if created_before else timelines.following
    match_stats = (
        running_agg(
            position_counts, match_count=(F.sum, "records"), least_id=(F.min, "id")
        )
        .where("records = 0")
        .select("match_key", "position", "match_count", "least_id")
    )
    joined = skew_aware_join(probes, match_stats, ["match_key", "position"], ["row_id"])
    return joined.fillna({"match_count": 0}).drop("position")


def match_by_email(df: DataFrame, jobs: DataFrame, target: DataFrame) -> DataFrame:
    """Match rows without an id by email to the target records that existed when their load was submitted.

    ``action`` is insert for no match, update for exactly one (with its id in ``record_id``), and review
    for multiple matches.
    """
    match_key = normal_text(col("email")).alias("match_key")
    submit_times = jobs.select("load_id", col("submitted_at").alias("asked_at"))
    new_rows = df.where("id IS NULL").select("row_id", "load_id", match_key)
    probes = skew_aware_join(
        new_rows, submit_times, ["load_id"], ["row_id"], "inner"
    ).drop("load_id")
    return count_matches(
        probes, target.select("id", match_key, "created_date"), created_before=True
    ).selectExpr(
        "row_id",
        "match_count",
        "CASE match_count WHEN 0 THEN 'insert' WHEN 1 THEN 'update' ELSE 'review' END AS action",
        "if(match_count = 1, least_id, NULL) AS record_id",
    )
