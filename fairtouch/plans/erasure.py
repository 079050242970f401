"""User erasure from the stored events and identity links, covering all linked user IDs."""

import json
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, expr, pmod, xxhash64, zeroifnull

from fairtouch import settings
from fairtouch.operators.credit import journey_shares
from fairtouch.operators.events import add_channel_keys
from fairtouch.operators.journeys import JOURNEY_KEY, USER_KEY, get_converting_events
from fairtouch.operators.skew import Lookup
from fairtouch.reports.audiences import resolve_identities
from fairtouch.runtime import materialize, run_concurrently
from fairtouch.sources.files import Folder
from fairtouch.sources.ledger import get_partition_values

_TABLES = ("events", "links")
_REPORT, _LAYOUT = "report", "layout.json"
_STAGED = "_staged"
_PLANS = "_plans"
_RECEIPTS = "receipts"


class ErasableStore:
    """Store for user-bucketed ``events`` and ``links``, their channel ``report`` and ``receipts``.

    An erasure stages the retained rows of the affected buckets before overwriting them. If it is
    interrupted, either the tables are unchanged and all identity links can still be resolved, or
    the next call completes the overwrite. Each erasure also overwrites the staging data, so no
    erased rows remain, and no file records the erased IDs. Assumes a single writer.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._folder = Folder(spark, root)

    def fill(self, events: DataFrame, links: DataFrame) -> None:
        """Initialize the store with both tables and their report. No-op if already initialized."""
        if self._folder.has(_LAYOUT):
            return
        num_buckets = settings.KEY_BUCKETS.get(self._spark)
        tables = dict(zip(_TABLES, (events, links)))
        report = _compute_channel_credit(events).withColumn(
            "credit_before", col("credit")
        )
        writes = [
            partial(
                self._write,
                df.withColumn("bucket", _user_bucket(num_buckets)),
                name,
                "static",
            )
            for name, df in tables.items()
        ]
        run_concurrently(self._spark, [*writes, partial(self._write, report, _REPORT)])
        schemas = {name: df.schema.toDDL() for name, df in tables.items()}
        self._folder.publish_text(
            _LAYOUT, json.dumps({"buckets": num_buckets, **schemas})
        )

    def erase(self, requests: DataFrame) -> dict[str, int]:
        """Erase each ``user_id`` in ``requests`` and all IDs linked to it.

        Returns the receipt: the number of rows deleted per table. This operation is idempotent.
        """
        for pending_plan in set(self._folder.names(_PLANS)) - set(
            self._folder.names(_RECEIPTS)
        ):
            self._finish(pending_plan)
        user_ids = requests.select(col("user_id").cast("long")).dropna().distinct()
        requested = Lookup(user_ids, digest=zeroifnull(bit_xor(xxhash64("user_id"))))
        file_name = (
            f"{requested.row_count}-{requested.metrics['digest'] % 2**64:016x}.json"
        )
        if not self._folder.has(f"{_RECEIPTS}/{file_name}"):
            self._stage(requested, file_name)
            self._finish(file_name)
        return json.loads(self._folder.read_text(f"{_RECEIPTS}/{file_name}"))

    def read(self, table: str) -> DataFrame:
        """Read the ``events`` or ``links`` table."""
        return self._scan(table).drop("bucket")

    def report(self) -> DataFrame:
        """Return each channel's credit at initialization and after all erasures."""
        return self._spark.read.parquet(self._folder.child(_REPORT)).selectExpr(
            "channel",
            "double(credit_before) AS credit_before",
            "double(credit) AS credit_after",
        )

    def _stage(self, requested: Lookup, file_name: str) -> None:
        identities = materialize(resolve_identities(self.read("links")))
        persons = Lookup(
            requested.join(identities, USER_KEY, "semi").select("person_id").distinct()
        )
        linked_ids = persons.join(identities, ["person_id"], "semi").select(*USER_KEY)
        ids_to_erase = Lookup(linked_ids.union(requested.table).distinct())
        buckets = get_partition_values(
            ids_to_erase.table, _user_bucket(self._layout()["buckets"])
        )
        # Both IDs in a link belong to the same person, so matching on the first is sufficient.
        bucket_filter = col("bucket").isin(buckets)
        tables = {table: self._scan(table).filter(bucket_filter) for table in _TABLES}
        erased_rows = {
            table: ids_to_erase.join(df, USER_KEY, "semi")
            for table, df in tables.items()
        }

        erased_credit = _compute_channel_credit(
            erased_rows["events"]
        ).withColumnRenamed("credit", "lost")
        report = (
            self._spark.read.parquet(self._folder.child(_REPORT))
            .join(erased_credit, "channel", "left")
            .withColumn("credit", _to_decimal(expr("credit - zeroifnull(lost)")))
            .drop("lost")
        )
        writes = [
            partial(
                self._write,
                ids_to_erase.join(df, USER_KEY, "anti"),
                f"{_STAGED}/{table}",
                "static",
            )
            for table, df in tables.items()
        ]
        run_concurrently(
            self._spark, [*writes, partial(self._write, report, f"{_STAGED}/{_REPORT}")]
        )
        removed_counts = {table: df.count() for table, df in erased_rows.items()}
        plan = {"buckets": buckets, "removed": removed_counts}
        self._folder.publish_text(f"{_PLANS}/{file_name}", json.dumps(plan))

    def _finish(self, file_name: str) -> None:
        plan = json.loads(self._folder.read_text(f"{_PLANS}/{file_name}"))
        for table in _TABLES:
            retained = self._scan(table, f"{_STAGED}/{table}")
            self._write(retained, table, "dynamic")
            # Dynamic partition overwrite skips buckets with no retained rows, so clear them here.
            for bucket in plan["buckets"]:
                folder = f"{table}/bucket={bucket}"
                if self._folder.has(folder) and not self._folder.has(
                    f"{_STAGED}/{folder}"
                ):
                    self._write(retained.drop("bucket").limit(0), folder)
        self._write(
            self._spark.read.parquet(self._folder.child(f"{_STAGED}/{_REPORT}")),
            _REPORT,
        )
        self._folder.publish_text(
            f"{_RECEIPTS}/{file_name}", json.dumps(plan["removed"])
        )

    def _layout(self) -> dict:
        return json.loads(self._folder.read_text(_LAYOUT))

    def _scan(self, table: str, folder: str | None = None) -> DataFrame:
        reader = self._spark.read.schema(f"{self._layout()[table]}, bucket int")
        return reader.parquet(self._folder.child(folder or table))

    def _write(
        self, df: DataFrame, folder: str, overwrite_mode: str | None = None
    ) -> None:
        """Overwrite a table. In ``dynamic`` mode, overwrite only the buckets present in ``df``."""
        writer = df.write
        if overwrite_mode:
            writer = df.hint("rebalance", "bucket").write.partitionBy("bucket")
            writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.parquet(self._folder.child(folder), mode="overwrite")


def _user_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("user_id"), num_buckets)


def _compute_channel_credit(events: DataFrame) -> DataFrame:
    shares = journey_shares(
        get_converting_events(add_channel_keys(events)), JOURNEY_KEY
    )
    return shares.groupBy("channel").agg(
        _to_decimal(F.sum(_to_decimal(col("share")))).alias("credit")
    )


def _to_decimal(credit: Column) -> Column:
    """Cast credit to decimal so that subtracting the full amount yields exactly 0."""
    return credit.cast("decimal(32, 18)")
