from collections import Counter, defaultdict
from itertools import product

import pytest

from recordsync.jobs import learning, relations
from recordsync.jobs.definitions import get_job_sql
from recordsync.models.causes import group_messages
from recordsync.models.classifier import TokenClassifier
from recordsync.models.forecasts import tokenize_values
from recordsync.sources.schemas import RESULTS_TYPE
from tests.helpers import connect_duckdb, make_df, collect_tuples, utc, write_table


def area_under_curve(scores, labels):
    positive = Counter(scores[key] for key, label in labels.items() if label)
    negative = Counter(scores[key] for key, label in labels.items() if not label)
    u_statistic = sum(
        ((p > n) + (p == n) / 2) * positive[p] * negative[n]
        for p in positive
        for n in negative
    )
    return u_statistic / positive.total() / negative.total()


def get_holdout_statuses(data_dir, job_name):
    """Return a mapping of row ID to status for the loads held out from training."""
    sql = f"""SELECT row_id, status FROM ({get_job_sql(job_name)}) JOIN load_jobs USING (load_id)
              WHERE submitted_at >= TIMESTAMPTZ '{learning.CUTOFF}'"""
    return dict(connect_duckdb(data_dir).sql(sql).fetchall())


def test_rejection_model_meets_holdout_auc_and_is_reused(
    spark, data_dir, tmp_path, monkeypatch
):
    risks = dict(
        collect_tuples(
            learning.predict_load_rejections(spark, data_dir, str(tmp_path)),
            "row_id",
            "risk",
        )
    )
    statuses = get_holdout_statuses(data_dir, "load_correlate")
    assert risks.keys() == statuses.keys() and all(
        0 <= risk <= 1 for risk in risks.values()
    )
    labels = {
        row_id: status == "rejected"
        for row_id, status in statuses.items()
        if status != "in_doubt"
    }
    assert area_under_curve(risks, labels) >= 0.7

    monkeypatch.delattr(TokenClassifier, "train")
    assert (
        dict(
            collect_tuples(
                learning.predict_load_rejections(spark, data_dir, str(tmp_path)),
                "row_id",
                "risk",
            )
        )
        == risks
    )


def test_retry_model_meets_holdout_auc(spark, data_dir):
    probabilities = dict(
        collect_tuples(
            learning.predict_retry_success(spark, data_dir), "row_id", "chance"
        )
    )
    assert probabilities.keys() == {
        row_id
        for row_id, status in get_holdout_statuses(data_dir, "load_correlate").items()
        if status == "rejected"
    }
    retry_statuses = get_holdout_statuses(data_dir, "load_retry")
    labels = {
        row_id: status == "accepted"
        for row_id, status in retry_statuses.items()
        if status != "in_doubt"
    }
    assert area_under_curve(probabilities, labels) >= 0.8


def test_predictions_run_in_session_with_prior_observations(spark, data_dir):
    relations.account_top_parents(spark, data_dir)
    for predict in (learning.predict_load_rejections, learning.predict_retry_success):
        assert collect_tuples(predict(spark, data_dir))


def test_models_learn_known_rules_from_synthetic_data(spark, tmp_path):
    """Emails without ``@`` are always rejected, and every fifth row hits a lock error on the first attempt."""
    edge_case_names = [None, "", " ", "😀", "x" * 5_000]
    jobs, rows, responses = [], [], []

    def make_result(message):
        return {
            "success": message is None,
            "errors": message and [{"message": message}, None],
        }

    def get_error_message(index):
        return (
            "Bad address: x"
            if index % 3 == 0
            else f"Locked for {index} ms" if index % 5 == 0 else None
        )

    for load_id, submitted_at in enumerate([utc("2025-11-01"), learning.CUTOFF]):
        jobs.append({"load_id": load_id, "submitted_at": submitted_at})
        for index in range(300):
            email = f"p{index}.example" if index % 3 == 0 else f"p{index}@x.example"
            values = {"email": email, "last_name": edge_case_names[index // 15 % 5]}
            rows.append(
                {"row_id": 1000 * load_id + index, "load_id": load_id, **values}
            )
    initial_errors = [get_error_message(index) for index in range(300)]
    retry_errors = [
        None if "Locked" in message else message
        for message in initial_errors
        if message
    ]
    for load_id, (attempt, messages) in product(
        (0, 1), [(1, initial_errors), (2, retry_errors)]
    ):
        batch = {
            "response_id": len(responses),
            "load_id": load_id,
            "attempt": attempt,
            "batch_no": 0,
        }
        responses.append(
            {**batch, "results": [make_result(message) for message in messages]}
        )
    for table_name, table_rows in {
        "load_jobs": jobs,
        "load_rows": rows,
        "bulk_results": responses,
    }.items():
        write_table(tmp_path, table_name, table_rows)

    risks = dict(
        collect_tuples(
            learning.predict_load_rejections(spark, str(tmp_path)), "row_id", "risk"
        )
    )
    assert (
        area_under_curve(
            risks,
            {
                1000 + index: message is not None
                for index, message in enumerate(initial_errors)
            },
        )
        > 0.8
    )
    probabilities = dict(
        collect_tuples(
            learning.predict_retry_success(spark, str(tmp_path)), "row_id", "chance"
        )
    )
    retry_labels = {
        1000 + index: "Locked" in message
        for index, message in enumerate(initial_errors)
        if message
    }
    assert (
        probabilities.keys() == retry_labels.keys()
        and area_under_curve(probabilities, retry_labels) == 1
    )


@pytest.mark.parametrize(
    "job", [learning.predict_load_rejections, learning.predict_retry_success]
)
def test_edge_case_rows_are_scored_without_training_data(spark, awkward_dir, job):
    scores = [
        score
        for *_, score in collect_tuples(
            job(spark, awkward_dir, cutoff=learning.CUTOFF.replace(year=2000))
        )
    ]
    assert scores and all(score == pytest.approx(0.5) for score in scores)


def test_message_groups_match_error_codes(spark, data_dir):
    grouped = collect_tuples(learning.group_error_causes(spark, data_dir))
    group_by_message = {message: group for message, _, group in grouped}
    sql = """SELECT e.message, e.code
             FROM (SELECT unnest(r.errors) AS e FROM (SELECT unnest(results) AS r FROM bulk_results))
             WHERE e.message IS NOT NULL"""
    errors = connect_duckdb(data_dir).sql(sql).fetchall()
    assert {message: count for message, count, _ in grouped} == Counter(
        message for message, _ in errors
    )
    assert set(group_by_message.values()) <= set(range(20))
    code_counts_by_group = defaultdict(Counter)
    for message, code in errors:
        if code is not None:
            code_counts_by_group[group_by_message[message]][code] += 1
    majority_count = sum(
        max(counts.values()) for counts in code_counts_by_group.values()
    )
    assert majority_count >= 0.9 * sum(
        counts.total() for counts in code_counts_by_group.values()
    )


def test_messages_with_same_template_share_a_group(spark):
    # Synthetic messages; "name" is a placeholder for a token unique to one message per template.
    templates = [
        "Record {number} is locked by {name}",
        "No parent called {name}",
        "Row {number}: value too long",
    ]
    cause_by_message = {
        template.format(number=number, name="".join(letters)): cause
        for number, letters in enumerate(product("abcdefghijk", repeat=3))
        for cause, template in enumerate(templates)
    }
    results = [{"errors": [{"message": message}]} for message in cause_by_message]
    grouped = collect_tuples(
        group_messages(make_df(spark, [(results,)], f"results {RESULTS_TYPE}"))
    )
    assert (
        len({(cause_by_message[message], group) for message, _, group in grouped}) == 3
    )
    assert {group for *_, group in grouped} == {0, 1, 2}


@pytest.mark.parametrize(
    "messages",
    [[], ["", "42", None], [f"cause{'x' * n} went wrong" for n in range(40)]],
)
def test_edge_case_messages_are_assigned_a_group(spark, messages):
    responses_df = make_df(
        spark,
        [
            ([{"errors": [{"message": message} for message in messages]}, None],),
            (None,),
        ],
        f"results {RESULTS_TYPE}",
    )
    grouped = collect_tuples(group_messages(responses_df, max_groups=3))
    assert {message for message, *_ in grouped} == set(messages) - {None}
    assert all(0 <= group < 3 for *_, group in grouped)


def test_tokens_distinguish_long_values_by_format_and_length(spark):
    # Synthetic email address.
    email = "a" * 60 + "@mail.example.org"
    values = [email, email.replace("@", "."), "n" * 70, "n" * 90, "n" * 200]
    df = make_df(
        spark,
        [(1, 1, None, value) for value in values],
        "row_id long, load_id long, id string, name string",
    )
    assert len(
        {tuple(tokens) for (tokens,) in collect_tuples(tokenize_values(df), "tokens")}
    ) == len(values)


def test_alphanumeric_codes_are_part_of_message_template(spark):
    errors = [
        {"message": f"{code}: {n}"}
        for code in ("E101x", "E202x", "E303x")
        for n in range(300)
    ]
    responses_df = make_df(spark, [([{"errors": errors}],)], f"results {RESULTS_TYPE}")
    groups = collect_tuples(group_messages(responses_df), "message", "group_id")
    assert (
        len({(message[:5], group) for message, group in groups})
        == len({group for _, group in groups})
        == 3
    )
