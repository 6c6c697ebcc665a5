"""Run history as an append-only event log, folded into the current run table with set operations.

Events apply in ``seq`` order. A run starts with its first valid RUNNING event; each later
SUCCESS or FAILED event for it overwrites status, finish time and metrics (even with null), while
``params`` and ``scaler_path`` change only when the event carries a value. Each run's events fold
independently, so the fold is one ``groupBy(run_id)`` with conditional ``min_by``/``max_by``
instead of a replay loop: one shuffle for any number of runs, and the same aggregates are the
state of the streaming fold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json import is_json_container, json_int_field, json_string_field
from larder.schema import FINISH_STATUSES, MAX_ERROR_MESSAGE, MAX_SCALER_PATH, RUN_COMMANDS, RUN_STATUSES


def params_ok(c: str = "params") -> Column:
    """``params`` is null or a JSON object or array."""
    return F.col(c).isNull() | is_json_container(c)


def valid_start() -> Column:
    """A RUNNING event that may start a run."""
    return (
        (F.col("status") == "RUNNING")
        & F.col("command").isin(*RUN_COMMANDS)
        & F.col("scaler_path").isNotNull()
        & params_ok()
    )


def finish_event() -> Column:
    """A SUCCESS or FAILED event with acceptable params (it still needs a started run)."""
    return F.col("status").isin(*FINISH_STATUSES) & params_ok()


def run_starts(events: DataFrame) -> DataFrame:
    """The first valid start event of each run: run_id, start_seq, command, started_at, params,
    scaler_path. Pre-aggregated per run, so repeated start events never meet in one task."""
    first = F.min_by(F.struct("seq", "command", "event_at", "params", "scaler_path"), F.col("seq"))
    return (
        events.filter(valid_start())
        .groupBy("run_id")
        .agg(first.alias("s"))
        .select(
            "run_id",
            F.col("s.seq").alias("start_seq"),
            F.col("s.command").alias("command"),
            F.col("s.event_at").alias("started_at"),
            F.col("s.params").alias("start_params"),
            F.col("s.scaler_path").alias("start_scaler_path"),
        )
    )


FOLD_STATE = ["start", "last_finish", "last_params", "last_scaler"]


def fold_aggregates() -> list[Column]:
    """Per-run aggregates that decide the current state, whatever order events arrive in: the
    first valid start, the latest finish event, the latest finish carrying params and the latest
    carrying a scaler path. A finish applies exactly when it comes after the start, so these
    maxima suffice; the same aggregates serve as the state of the streaming fold."""
    start = valid_start()
    fin = finish_event()
    return [
        F.min_by(
            F.struct("seq", "command", "event_at", "params", "scaler_path"), F.when(start, F.col("seq"))
        ).alias("start"),
        F.max_by(
            F.struct("seq", "status", "event_at", "rows_in", "best_k", "best_silhouette", "error_message"),
            F.when(fin, F.col("seq")),
        ).alias("last_finish"),
        F.max_by(
            F.struct("seq", "params"), F.when(fin & F.col("params").isNotNull(), F.col("seq"))
        ).alias("last_params"),
        F.max_by(
            F.struct("seq", "scaler_path"), F.when(fin & F.col("scaler_path").isNotNull(), F.col("seq"))
        ).alias("last_scaler"),
    ]


def finish_fold(folded: DataFrame) -> DataFrame:
    """The run table from per-run fold aggregates: runs that started, with the finish fields
    taken from events that came after the start."""
    started = folded.filter(F.col("start").isNotNull())
    s = F.col("start.seq")
    applied = F.coalesce(F.col("last_finish.seq") > s, F.lit(False))

    def fin(name: str) -> Column:
        return F.when(applied, F.col(f"last_finish.{name}"))

    return started.select(
        "run_id",
        F.col("start.command").alias("command"),
        F.when(applied, F.col("last_finish.status")).otherwise(F.lit("RUNNING")).alias("status"),
        F.col("start.event_at").alias("started_at"),
        fin("event_at").alias("finished_at"),
        fin("rows_in").cast("bigint").alias("rows_in"),
        fin("best_k").cast("int").alias("best_k"),
        fin("best_silhouette").cast("double").alias("best_silhouette"),
        F.when(F.coalesce(F.col("last_params.seq") > s, F.lit(False)), F.col("last_params.params"))
        .otherwise(F.col("start.params"))
        .alias("params"),
        F.when(F.coalesce(F.col("last_scaler.seq") > s, F.lit(False)), F.col("last_scaler.scaler_path"))
        .otherwise(F.col("start.scaler_path"))
        .alias("scaler_path"),
        F.substring(fin("error_message"), 1, MAX_ERROR_MESSAGE).alias("error_message"),
    )


def current_runs(events: DataFrame) -> DataFrame:
    """One row per started run with its current state (the run table): one aggregate per run,
    one shuffle."""
    return finish_fold(events.groupBy("run_id").agg(*fold_aggregates()))


def registered_runs(events: DataFrame) -> DataFrame:
    """Distinct run ids that have a valid start event."""
    return events.filter(valid_start()).select("run_id").distinct()


def rejected_events(events: DataFrame) -> DataFrame:
    """Every event the history refuses, with the first failing reason."""
    starts = run_starts(events).select("run_id", "start_seq")
    e = events.join(starts, on="run_id", how="left")
    started_before = F.col("start_seq").isNotNull() & (F.col("start_seq") < F.col("seq"))
    bad_params = F.col("params").isNotNull() & ~is_json_container("params")
    reason = (
        F.when(~F.coalesce(F.col("status").isin(*RUN_STATUSES), F.lit(False)), F.lit("invalid_status"))
        .when(
            F.col("status") == "RUNNING",
            F.when(~F.coalesce(F.col("command").isin(*RUN_COMMANDS), F.lit(False)), F.lit("invalid_command"))
            .when(bad_params, F.lit("invalid_params"))
            .when(F.col("scaler_path").isNull(), F.lit("missing_scaler_path"))
            .when(started_before, F.lit("already_started")),
        )
        .otherwise(
            F.when(~started_before, F.lit("unknown_run")).when(bad_params, F.lit("invalid_params"))
        )
    )
    return e.select("seq", "run_id", "status", reason.alias("reason")).filter(F.col("reason").isNotNull())


def run_constraint_violations(events: DataFrame) -> DataFrame:
    """Counts of events breaking each rule of the run table; always six rows."""
    running = F.col("status") == "RUNNING"
    checks = {
        "status_invalid": ~F.coalesce(F.col("status").isin(*RUN_STATUSES), F.lit(False)),
        "command_invalid": running & ~F.coalesce(F.col("command").isin(*RUN_COMMANDS), F.lit(False)),
        "params_not_json": F.col("params").isNotNull() & ~is_json_container("params"),
        "scaler_path_missing": running & F.col("scaler_path").isNull(),
        "scaler_path_too_long": F.coalesce(F.char_length("scaler_path") > MAX_SCALER_PATH, F.lit(False)),
        "error_too_long": F.coalesce(F.char_length("error_message") > MAX_ERROR_MESSAGE, F.lit(False)),
    }
    return count_checks(events, checks)


def count_checks(df: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """One row per named check with the number of rows for which it holds (one aggregate)."""
    wide = df.agg(*[F.count_if(c).cast("bigint").alias(n) for n, c in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    return wide.selectExpr(f"stack({len(checks)}, {stack}) as (check_name, rows)")


def train_candidates(runs: DataFrame) -> DataFrame:
    """Successful train runs whose params hold a string ``model_path`` at the top level."""
    return runs.withColumn("model_path", json_string_field("params", "model_path")).filter(
        (F.col("command") == "train") & (F.col("status") == "SUCCESS") & F.col("model_path").isNotNull()
    )


def latest_train_run(runs: DataFrame, run_id: int | None = None) -> DataFrame:
    """The candidate train run with the highest id (or the named one): run_id, model_path,
    scaler_path. At most one row; the caller decides whether none is an error."""
    c = train_candidates(runs)
    if run_id is not None:
        c = c.filter(F.col("run_id") == F.lit(int(run_id)))
    return c.orderBy(F.col("run_id").desc()).limit(1).select("run_id", "model_path", "scaler_path")


def predict_train_link(runs: DataFrame) -> DataFrame:
    """Predict runs with the train run and model path named in their params."""
    return runs.filter(F.col("command") == "predict").select(
        "run_id",
        "status",
        json_int_field("params", "train_run_id").alias("train_run_id"),
        json_string_field("params", "model_path").alias("model_path"),
    )
