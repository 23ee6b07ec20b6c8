"""The error log of the broker's client library, one JSON object per line."""

from pyspark.sql import DataFrame

from tapehouse.functions import clock, json_objects, aliased_columns
from tapehouse.operators.timeline import Timeline, latest, lag_value

_FIELDS = {
    "level": json_objects.TEXT,
    "timestamp": json_objects.TEXT,
    "taskName": json_objects.TEXT,
    "message": json_objects.nested_field(
        {"API": json_objects.TEXT, "error": json_objects.TEXT}
    ),
}

_LOGGED_AT = r"""if(
    timestamp RLIKE r'\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}[+-]\d{4}\z',
    try_cast(replace(timestamp, ',', '.') AS TIMESTAMP_LTZ),
    NULL
)"""


def errors(log: DataFrame) -> DataFrame:
    """The error lines as ``line_id, endpoint, task, error, ts``; what cannot be read is null."""
    return (
        json_objects.with_json_fields(log, "log_line", _FIELDS)
        .filter("level = 'ERROR'")
        .select(
            "line_id",
            *aliased_columns(
                endpoint="message.API",
                task="taskName",
                error="message.error",
                ts=_LOGGED_AT,
            ),
        )
    )


def find_malformed_lines(log: DataFrame) -> DataFrame:
    """The lines that are not JSON objects."""
    return json_objects.filter_non_objects(log, "log_line")


def summarize(log: DataFrame) -> DataFrame:
    """How often, and from when to when, each task met each error at each endpoint."""
    grouped = errors(log).groupBy("endpoint", "task", "error")
    return grouped.agg(
        *aliased_columns(n_errors="count(*)", first_ts="min(ts)", last_ts="max(ts)")
    )


def detect_outages(
    log: DataFrame, max_pause_seconds: int = 60, min_errors: int = 5
) -> DataFrame:
    """Bursts of errors per endpoint, with the number of tasks hit and the most frequent error."""
    timed = errors(log).filter("endpoint IS NOT NULL AND ts IS NOT NULL")
    goes_on = f"{clock.seconds_between('previous_ts', 'ts')} <= {max_pause_seconds}"
    lines = (
        Timeline.of(timed, ["endpoint"], ["ts", "line_id"], log.count(), costly=True)
        .running(previous_ts=lag_value("ts"))
        .running(started_at=latest(f"if({goes_on}, NULL, ts)"))
        .rows
    )
    burst = ["endpoint", "started_at"]
    # Counting per task and per error first means that no task has to hold a burst's distinct values.
    tallies = lines.groupingSets(
        [[*burst, "task"], [*burst, "error"]], *burst, "task", "error"
    ).agg(
        *aliased_columns(
            per_error="grouping(error) = 0", n="count(*)", last_ts="max(ts)"
        )
    )
    bursts = tallies.groupBy(*burst).agg(
        *aliased_columns(
            ended_at="max(last_ts)",
            n_errors="sum(n) FILTER (WHERE per_error)",
            n_tasks="count(task)",
            top_error="min_by(error, struct(-n, error)) FILTER (WHERE error IS NOT NULL)",
        )
    )
    return bursts.filter(f"n_errors >= {min_errors}")
