"""Predict the outcomes of later loads from the service's results for earlier ones.

Features describe the format of a value, not the value itself. They therefore generalize
to unseen people and accounts, and the model holds no personal data.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    length,
    transform,
    when,
)

from recordsync.functions.results import error_cause
from recordsync.functions.text import named
from recordsync.models.classifier import TokenClassifier
from recordsync.operators.outcomes import LoadLog
from recordsync.operators.skew import skew_aware_join
from recordsync.sources.storage import stage

# Format checks that a service might apply to a value. Each pattern yields a boolean feature.
_FORMAT_PATTERNS = (
    r"\A[^@]*+@[^@]*+\z",
    r"@[^@.\s]++\.[^@\s]++\z",
    r"\A[^@\s]",
    r"\s",
    r"\S",
    r"\A[\p{Alnum}]++\z",
)
# Length buckets grow by 20%, which is fine-grained enough to learn a field's length limit.
_LENGTH_STEP = 1.2
_OPERATION_TOKEN = "array_append(tokens, hash(operation, has_id)) AS tokens"


def _format_tokens(value: Column, field_no: Column) -> Column:
    """Return tokens for a value's format and length bucket, computed the same way for values of any size."""
    is_date = when(
        value.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        value.try_cast("date").isNotNull(),
    )
    format_flags = array(
        is_date, *(value.rlike(pattern) for pattern in _FORMAT_PATTERNS)
    )
    length_bucket = F.log(_LENGTH_STEP, length(value) + 1).cast("int")
    return array(
        F.hash(2 * field_no, format_flags.cast("string")),
        F.hash(2 * field_no + 1, length_bucket),
    )


def tokenize_values(df: DataFrame) -> DataFrame:
    """Reduce each row to ``has_id`` and ``tokens`` for the format of each field, hashed to keep them small.

    All fields share one expression: a copy per field would generate too much code for the JVM to compile.
    """
    values = array(
        *(
            named(name).cast("string")
            for name in sorted(set(df.columns) - {"row_id", "load_id"})
        )
    )
    tokens = flatten(transform(values, _format_tokens))
    return df.select(
        "row_id", "load_id", expr("id IS NOT NULL AS has_id"), tokens.alias("tokens")
    )


def tokenize_errors() -> Column:
    """Return tokens for the codes, causes and count of a rejected row's ``errors``."""
    error_tokens = concat(
        expr("transform(errors.code, code -> hash('code', code))"),
        transform("errors.message", lambda message: F.hash(error_cause(message))),
    )
    count_token = expr(
        "array(hash('errors', least(coalesce(array_size(errors), 0), 3)))"
    )
    return concat(count_token, coalesce(error_tokens, array()))


def predict_rejection_risk(
    log: LoadLog, cutoff: datetime, model_folder: str
) -> DataFrame:
    """Predict the ``risk`` that attempt 1 rejects each row of the valid loads submitted at or after ``cutoff``.

    The model is trained on loads before the cutoff; no response to a later load is used.
    """
    is_before_cutoff = col("submitted_at") < cutoff

    def build_training_data() -> DataFrame:
        train_log = replace(log, jobs=log.jobs.where(is_before_cutoff))
        labels = (
            train_log.first_attempt()
            .where("NOT in_doubt")
            .selectExpr("row_id", "operation", "NOT success AS label")
        )
        return labels.join(tokenize_values(log.rows), "row_id").selectExpr(
            _OPERATION_TOKEN, "label"
        )

    classifier = TokenClassifier.stored(
        log.rows.sparkSession, model_folder, build_training_data
    )
    loads_to_score = log.loads.where(~is_before_cutoff).select("load_id", "operation")
    features = skew_aware_join(
        tokenize_values(log.rows), loads_to_score, ["load_id"], ["row_id"], "inner"
    )
    return classifier.score(
        features.selectExpr("row_id", "load_id", _OPERATION_TOKEN), "risk"
    )


def retry_chance(log: LoadLog, cutoff: datetime, model_folder: str) -> DataFrame:
    """Predict the ``chance`` that attempt 2 accepts each rejected row of the loads submitted at or after ``cutoff``.

    The model is trained on the retries of earlier loads; only attempt 1 of later loads is used.
    """
    is_before_cutoff = col("submitted_at") < cutoff
    outcomes = log.first_attempt().where("status = 'rejected'")
    features = outcomes.select(
        "row_id", "load_id", "submitted_at", "status", tokenize_errors().alias("tokens")
    )
    rejected = stage(features, "rejections")

    def build_training_data() -> DataFrame:
        retried = log.retry(rejected.where(is_before_cutoff), 2, "tokens")
        return retried.where("NOT in_doubt").selectExpr("tokens", "success AS label")

    classifier = TokenClassifier.stored(
        log.rows.sparkSession, model_folder, build_training_data
    )
    return classifier.score(
        rejected.where(~is_before_cutoff).select("row_id", "load_id", "tokens"),
        "chance",
    )
