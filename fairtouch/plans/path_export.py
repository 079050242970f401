"""Export of the path CSV files that the main job reads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from fairtouch.operators.histories import (
    encode_history_journeys,
    find_malformed_histories,
)
from fairtouch.operators.journeys import (
    JOURNEY_KEY,
    encode_journeys,
    build_window_journeys,
)
from fairtouch.options import PathOptions
from fairtouch.runtime import materialize, materialize_with_metrics, run_concurrently
from fairtouch.sources.csv_files import write_paths
from fairtouch.sources.files import Folder, require_no_path_overlap
from fairtouch.sources.tables import QUARANTINE, read_with_schema, write_table

_DIGEST = "_digest"


def export_event_paths(
    spark: SparkSession, input_path: str, output_path: str, options: PathOptions
) -> None:
    """Overwrite ``output_path`` with the paths built from a Parquet table of raw events.

    Paths with a channel name containing the separator go to the ``_quarantine`` subfolder, which
    is ignored when the output folder is read.
    """
    require_no_path_overlap(spark, input_path, output_path)
    events = build_window_journeys(
        read_with_schema(spark, input_path, "touch_events"), options
    )
    _write_export(materialize(encode_journeys(events, JOURNEY_KEY)), output_path)


def deliver_event_paths(
    events: DataFrame, landing_dir: str, options: PathOptions
) -> bool:
    """Publish one window's export as a subfolder of ``landing_dir``, which may be a streaming source.

    Returns whether the window is new. An already delivered window is skipped so it is never
    credited twice. Raises ``ValueError`` if its paths have changed since that delivery.
    """
    digest = expr("zeroifnull(sum(decimal(hash(user_pathr, timeline))))")
    paths = encode_journeys(build_window_journeys(events, options), JOURNEY_KEY)
    paths, metrics = materialize_with_metrics(paths, paths=count("*"), digest=digest)
    fingerprint = "{paths} paths, digest {digest}".format(**metrics)
    folder = Folder(events.sparkSession, landing_dir)
    name = f"from-{options.window.start_ms}-until-{options.window.finish_ms}"
    if folder.has(name):
        if folder.read_text(f"{name}/{_DIGEST}") != fingerprint:
            raise ValueError(f"{folder.child(name)} was delivered with other paths")
        return False

    def write_delivery(staging_dir: str) -> None:
        _write_export(paths, staging_dir)
        Folder(events.sparkSession, staging_dir).publish_text(_DIGEST, fingerprint)

    folder.publish_folder(name, write_delivery)
    return True


def export_history_paths(
    histories: DataFrame, output_root: str, start_ms: int
) -> DataFrame:
    """Write journeys from archived histories to the CSV folders ``converting`` and ``open``.

    Malformed histories go to ``quarantine/histories``, and journeys with a channel name containing
    the separator go to ``quarantine/journeys``. Returns the exported journeys.
    """
    journeys = materialize(encode_history_journeys(histories, start_ms))
    paths = _drop_ambiguous(journeys)
    quarantine_dir = f"{output_root}/{QUARANTINE}"
    overwrite_table = partial(write_table, replace=True)
    writes = [
        partial(write_paths, paths.filter("converted"), f"{output_root}/converting"),
        partial(write_paths, paths.filter("NOT converted"), f"{output_root}/open"),
        partial(
            overwrite_table,
            find_malformed_histories(histories),
            f"{quarantine_dir}/histories",
        ),
        partial(
            overwrite_table, journeys.filter("ambiguous"), f"{quarantine_dir}/journeys"
        ),
    ]
    run_concurrently(histories.sparkSession, writes)
    return paths


def _write_export(paths: DataFrame, folder: str) -> None:
    write_paths(_drop_ambiguous(paths), folder)
    paths.filter("ambiguous").write.parquet(f"{folder}/_{QUARANTINE}")


def _drop_ambiguous(paths: DataFrame) -> DataFrame:
    return paths.filter(~col("ambiguous")).drop("ambiguous")
