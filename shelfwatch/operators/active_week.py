"""Incremental updates to the active week, the week currently being collected.

Files are applied in order of the dates in their names, and each contributes the rows of its dominant week. A file for
the active week is merged into the active rows; a file for any other week overwrites them. A `stint` identifies a run
of consecutive files with the same dominant week.

Stints are assigned first, using only the file summaries (one record per file). The rows of any number of files can
then be processed in a single pass.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from shelfwatch.functions.dates import week_start
from shelfwatch.operators.copies import deduplicate
from shelfwatch.operators.daily import (
    file_summaries,
    deduplicate_observations,
    valid_rows,
)
from shelfwatch.operators.frames import create_local_df
from shelfwatch.operators.medians import median_from_counts
from shelfwatch.operators.observations import OBSERVATION_KEYS, count_prices
from shelfwatch.operators.series import weekly_medians

STEP_SCHEMA = "file_name string, week_start date, position int, stint int"


class DailyFile(NamedTuple):
    """Metadata for a daily file. Instances sort in processing order."""

    file_date: date
    file_name: str
    latest_date: date
    week_start: date
    week_latest_date: date


class Step(NamedTuple):
    """One file in the load plan. Stint 0 extends the active rows stored before the first step."""

    file_name: str
    week_start: date
    position: int
    stint: int


def collect_dated_files(daily: DataFrame) -> list[DailyFile]:
    """Collect sorted metadata for files with a date in their name and at least one valid row."""
    summaries = file_summaries(daily).select(*DailyFile._fields).dropna().collect()
    return sorted(DailyFile(*summary) for summary in summaries)


def skip_covered_files(
    files: Iterable[DailyFile], watermark: date | None, active_week: date | None
) -> tuple[list[DailyFile], date | None]:
    """Return the files with data after the watermark, and the updated watermark (the active rows' latest date)."""
    new_files = []
    for file in files:
        if watermark is None or file.latest_date > watermark:
            watermark = (
                max(watermark, file.week_latest_date)
                if file.week_start == active_week
                else file.week_latest_date
            )
            active_week = file.week_start
            new_files.append(file)
    return new_files, watermark


def plan_steps(
    files: Iterable[DailyFile], active_week: date | None = None
) -> list[Step]:
    """Assign each file a position and stint, starting from the stored `active_week`."""
    steps = []
    stint = 0
    for position, file in enumerate(files):
        stint += file.week_start != active_week
        active_week = file.week_start
        steps.append(Step(file.file_name, file.week_start, position, stint))
    return steps


def rows_for_steps(
    daily: DataFrame, steps: Sequence[Step], stored: DataFrame | None = None
) -> DataFrame:
    """Return each step's rows with `position` and `stint`, including the `stored` rows if any step extends them."""
    plan = create_local_df(
        daily.sparkSession, (step._asdict() for step in steps), STEP_SCHEMA
    )
    file_rows = daily.filter(col("file_name").isin([step.file_name for step in steps]))
    rows = (
        valid_rows(file_rows)
        .withColumn("week_start", week_start("price_date"))
        .join(plan, ["file_name", "week_start"])
    )
    if stored is None or all(step.stint > 0 for step in steps):
        return rows
    return rows.unionByName(
        stored.selectExpr("*", "-1 AS position", "0 AS stint"), allowMissingColumns=True
    )


def final_active_rows(
    daily: DataFrame, steps: Sequence[Step], stored: DataFrame | None = None
) -> DataFrame:
    """Return the active rows after the last step, keeping each observation's first occurrence in the last stint."""
    last_stint = [step for step in steps if step.stint == steps[-1].stint]
    return deduplicate_observations(
        rows_for_steps(daily, last_stint, stored), order=("position", "row_id")
    )


def final_medians(
    daily: DataFrame, steps: Sequence[Step], stored: DataFrame | None = None
) -> DataFrame:
    """Compute weekly medians after all steps, using the latest stint for each category and week."""
    keys = [*OBSERVATION_KEYS, "stint"]
    observations = deduplicate(rows_for_steps(daily, steps, stored).select(*keys), keys)
    return (
        weekly_medians(observations, ["category", "stint"])
        .groupBy("category", "week_start")
        .agg(
            *(
                max_by(name, "stint").alias(name)
                for name in ("observation_count", "median_price")
            )
        )
    )


def running_medians(daily: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Compute the category medians of the active rows after each step.

    An observation is included from the step where it first appears to the end of its stint. Only aggregated price
    counts, not individual observations, are exploded across those steps.
    """
    stint_ends = {step.stint: step.position for step in steps}
    plan = create_local_df(
        daily.sparkSession,
        ({**step._asdict(), "stint_end": stint_ends[step.stint]} for step in steps),
        f"{STEP_SCHEMA}, stint_end int",
    )
    observations = (
        rows_for_steps(daily, steps)
        .groupBy("stint", *OBSERVATION_KEYS)
        .agg(F.min("position").alias("position"))
    )
    price_counts = (
        count_prices(observations, ["category", "position"])
        .join(plan, "position")
        .selectExpr(
            "category",
            "price",
            "weight",
            "explode(sequence(position, stint_end)) AS position",
        )
    )
    medians = median_from_counts(price_counts, ["category", "position"]).join(
        plan, "position"
    )
    return medians.select(
        "file_name", "category", "week_start", "observation_count", "median_price"
    )
