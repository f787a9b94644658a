"""Streaming inference with saved models, and incremental updates of segment centroids."""

import json
from dataclasses import dataclass, replace
from datetime import timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.errors import MissingInputError
from meterlake.functions.sql_text import literal
from meterlake.functions.times import whole_seconds
from meterlake.models.classes import compute_class_stats
from meterlake.models.fares import FareModel, build_fare_cohort
from meterlake.models.kmeans import with_nearest_centroid
from meterlake.models.segments import (
    MEANS_SCHEMA,
    SCALED_FEATURES,
    SegmentModel,
    build_segment_cohort,
    with_scaled_features,
)
from meterlake.operators.enrichment import prepare
from meterlake.operators.frames import aggregate, create_inline_table, with_columns
from meterlake.sources.files import Location
from meterlake.streaming.runner import StreamJob
from meterlake.streaming.sinks import read_output, create_table_sink
from meterlake.workspace import temporary_table

SCORED_TRIPS_TABLE = "scored_trips"
SEGMENT_STATES_DIR = "segment_states"

HALF_LIFE = timedelta(days=7)


def start_fare_scoring(
    messages: DataFrame, job: StreamJob, model: FareModel
) -> StreamingQuery:
    """Score each message eligible for the fare model and append its features and prediction."""
    scored = model.predict(build_fare_cohort(prepare(messages), "message_id"))
    return job.start(
        SCORED_TRIPS_TABLE, create_table_sink(scored, job.path(SCORED_TRIPS_TABLE))
    )


def read_scored_trips(job: StreamJob) -> DataFrame:
    """Read the messages scored so far."""
    schema = (
        "message_id bigint, trip_distance double, trip_duration_min double, passenger_count double,"
        " pickup_hour int, pickup_weekday int, payment_type bigint, total_amount double, prediction double"
    )
    return read_output(job, SCORED_TRIPS_TABLE, schema)


@dataclass(frozen=True)
class SegmentState:
    """Streaming k-means state: the current model and the latest receipt time processed, in epoch seconds."""

    model: SegmentModel
    as_of: int | None = None

    def after(self, cohort: DataFrame, half_life: timedelta) -> "SegmentState":
        """Return the state updated with new trips, one receipt date at a time so that a backlog matches daily runs.

        The trips are first written to a table partitioned by day, so each step reads only one partition.
        """
        state = self
        receipt_columns = {
            "received": whole_seconds("received_at"),
            "day": "date(received_at)",
        }
        with temporary_table(with_columns(cohort, **receipt_columns), "day") as trips:
            daily_bounds = aggregate(
                trips, "day", first="min(received)", last="max(received)"
            )
            for day, min_received, max_received in sorted(daily_bounds.collect()):
                state = state._moved(
                    trips.filter(f"day = {literal(day)}"),
                    min_received,
                    max_received,
                    half_life,
                )
        return state

    def _moved(
        self,
        trips: DataFrame,
        min_received: int,
        max_received: int,
        half_life: timedelta,
    ) -> "SegmentState":
        """Update each centroid to the weighted mean of its previous trips and the new trips assigned to it.

        A trip's weight halves with every ``half_life`` since its receipt. Decay is based on elapsed time
        rather than micro-batch count, so the decay rate is independent of the trigger interval.
        """
        previous_as_of = min_received if self.as_of is None else self.as_of
        as_of = max(previous_as_of, max_received)
        half_life_secs = half_life.total_seconds()
        labelled = with_nearest_centroid(
            with_scaled_features(trips, self.model.scaling),
            SCALED_FEATURES,
            {"cluster": self.model.centres},
        )
        weighted = with_columns(
            labelled,
            weight=f"pow(0.5D, ({as_of} - received) / {literal(half_life_secs)})",
        )
        cluster_stats = compute_class_stats(
            weighted.filter("weight > 0"), SCALED_FEATURES, ["cluster"], "weight"
        )["cluster"]

        centroids = self.model.centres.copy()
        weights = self.model.weights * 0.5 ** (
            (as_of - previous_as_of) / half_life_secs
        )
        for cluster, weight, mean in zip(
            cluster_stats.labels, cluster_stats.sizes, cluster_stats.means
        ):
            weights[cluster] += weight
            centroids[cluster] += (
                (mean - centroids[cluster]) * weight / weights[cluster]
            )
        return SegmentState(
            replace(self.model, centres=centroids, weights=weights), as_of
        )

    def save(self, file: Location) -> None:
        file.publish_text(json.dumps({**self.model.to_dict(), "as_of": self.as_of}))

    @classmethod
    def load(cls, file: Location) -> "SegmentState":
        state_dict = json.loads(file.read_text())
        return cls(SegmentModel.from_dict(state_dict), state_dict["as_of"])


def start_segment_refresh(
    messages: DataFrame,
    job: StreamJob,
    model: SegmentModel,
    half_life: timedelta = HALF_LIFE,
) -> StreamingQuery:
    """Update a fitted segment model's centroids as trips arrive. Feature scaling is not refitted.

    The state is saved once after each micro-batch, in a file that can also be loaded as a ``SegmentModel``.
    """

    def get_state_file(completed_batches: int) -> Location:
        return Location(
            job.spark, job.path(f"{SEGMENT_STATES_DIR}/{completed_batches:012}.json")
        )

    def update_centroids(batch_df: DataFrame, batch_id: int) -> None:
        if not get_state_file(batch_id + 1).exists():
            SegmentState.load(get_state_file(batch_id)).after(batch_df, half_life).save(
                get_state_file(batch_id + 1)
            )

    if not get_state_file(0).exists():
        SegmentState(model).save(get_state_file(0))
    cohort = build_segment_cohort(prepare(messages), "received_at")
    return job.start(
        SEGMENT_STATES_DIR, cohort.writeStream.foreachBatch(update_centroids)
    )


def read_current_segments(job: StreamJob) -> DataFrame:
    """Read each segment's unscaled centroid, decayed trip count and scaled distance from its initial centroid."""
    state_dir = Location(job.spark, job.path(SEGMENT_STATES_DIR))
    state_files = state_dir.names()
    if not state_files:
        raise MissingInputError(f"No segments are kept in {job.folder}")
    initial, current = (
        SegmentState.load(state_dir / name).model
        for name in (state_files[0], state_files[-1])
    )
    rows = [
        (
            cluster,
            weight,
            *current.scaling.undo(centroid),
            np.linalg.norm(centroid - initial_centroid),
        )
        for cluster, (weight, centroid, initial_centroid) in enumerate(
            zip(current.weights, current.centres, initial.centres)
        )
    ]
    return create_inline_table(
        job.spark,
        rows,
        f"cluster int, weight double, {MEANS_SCHEMA}, centre_shift double",
    )
