"""Match shipments to orders with a stream-stream join, regardless of which arrives first."""

from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, lit, struct, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter

from stockwarden.actions import cached
from stockwarden.functions.parsing import is_blank
from stockwarden.operators.rows import aggregate_by, union_all
from stockwarden.operators.skew import (
    find_hot_keys,
    skew_aware_join,
    replicate_for_salts,
    salt_hot_keys,
    with_salt_count,
)
from stockwarden.sources.files import child, exists, rename
from stockwarden.sources.schemas import ORDERS, SHIPMENTS, to_ddl
from stockwarden.sources.scratch import materialize
from stockwarden.sources.stored import StoredTable
from stockwarden.streaming.job import StreamJob, append_batch

MATCH_WINDOW = timedelta(days=30)

_WATERMARK_DELAY = "1 day"
_END_OF_TIME = datetime(9000, 1, 1, tzinfo=UTC)
_ARRIVAL_COLUMNS = {"feed": "string"} | ORDERS.typed_columns | SHIPMENTS.typed_columns
_COPY_COLUMNS = {
    "po_id": "string",
    "order_qty": "double",
    "expected_delivery_date": "date",
    "landed_at": "timestamp",
    "micros": "bigint",
    "order_salt": "int",
    "shipment_salt": "int",
}
_HAS_PO_ID = f"NOT {is_blank('po_id')}"

# Spark adds intervals in local days, so the time range used for state eviction has an extra day
# and the exact window is compared in microseconds.
_JOIN_CONDITION = f"""
    shipped.po_id = ordered.po_id AND NOT shipped.is_tick
    AND shipped.shipment_salt = ordered.shipment_salt AND shipped.order_salt = ordered.order_salt
    AND ordered.landed_at >= shipped.landed_at - INTERVAL {MATCH_WINDOW.days + 1} DAYS
    AND ordered.landed_at <= shipped.landed_at + INTERVAL {MATCH_WINDOW.days + 1} DAYS
    AND abs(ordered.micros - shipped.micros) <= {MATCH_WINDOW // timedelta(microseconds=1)}
"""


class ShipmentMatching(StreamJob):
    """Joins each shipment to the orders with its `po_id` that land within `MATCH_WINDOW` of it.

    Unmatched shipments are emitted, and state is evicted, once both feeds have moved past that
    window. An idle feed stalls the watermark unless `advance_clock` sends a heartbeat.
    """

    feeds = (ORDERS, SHIPMENTS)

    _COLUMNS = {
        "shipment_id": "string",
        "po_id": "string",
        "received_date": "date",
        "quantity_received": "double",
        "matched": "boolean",
        "order_qty": "double",
        "expected_delivery_date": "date",
        "computed_delay_days": "int",
    }

    @property
    def matches(self) -> StoredTable:
        """One row per matched pair, plus one per shipment with no order in the match window."""
        return self._table("matches", self._COLUMNS, "batch_id")

    def advance_clock(self, instant: datetime) -> None:
        """Write a heartbeat declaring that all future rows on both feeds land after `instant`."""
        self._clock.append(self.spark.range(1).select(lit(instant).alias("landed_at")))

    def finish(self) -> None:
        """Close both feeds permanently and flush the remaining unmatched shipments."""
        self.run_available()
        self.advance_clock(_END_OF_TIME)
        self.run_available(flush=True)

    @property
    def overtaken(self) -> StoredTable:
        """Late rows from either `feed` that arrived behind the watermark and could not match."""
        return self._table("overtaken", _ARRIVAL_COLUMNS, "batch_id")

    def writers(self) -> list[DataStreamWriter]:
        orders_df = self._arriving(ORDERS)
        shipments_df = self._arriving(SHIPMENTS)
        shipment_columns = [name for name in self._COLUMNS if name in SHIPMENTS.columns]
        # A shipment without a join key can never match, so emit it immediately.
        missing_key_df = shipments_df.filter(is_blank("po_id")).selectExpr(
            *shipment_columns, "false AS matched"
        )
        orders_df = orders_df.filter(_HAS_PO_ID)
        shipments_df = shipments_df.filter(_HAS_PO_ID)

        hot_keys = self._busy_ids()
        left_df = self._timed(
            _salt_shipments(
                shipments_df.select(*shipment_columns, "landed_at"), *hot_keys
            )
        )
        replicas_df = self.spark.readStream.schema(to_ddl(_COPY_COLUMNS)).parquet(
            self._copies("*.parquet")
        )
        # Keep salts non-nullable, as elsewhere: replicas must not change the state schema.
        replicas_df = replicas_df.fillna(0, ["order_salt", "shipment_salt"]).selectExpr(
            "*", "false is_tick"
        )
        right_df = self._timed(_salt_orders(orders_df, *hot_keys), replicas_df)
        joined_df = left_df.alias("shipped").join(
            right_df.alias("ordered"), expr(_JOIN_CONDITION), "left"
        )
        matches_df = joined_df.selectExpr(
            "shipped.*",
            "ordered.po_id IS NOT NULL AS matched",
            "order_qty",
            "expected_delivery_date",
            "datediff(received_date, expected_delivery_date) AS computed_delay_days",
        )
        arrivals_df = _union_allow_missing(
            orders_df.withColumn("feed", lit(ORDERS.name)),
            shipments_df.withColumn("feed", lit(SHIPMENTS.name)),
        ).select(struct(*_ARRIVAL_COLUMNS).alias("arrival"))
        output_df = _union_allow_missing(
            matches_df.drop("landed_at"), missing_key_df, arrivals_df
        )
        write_batch = partial(self._store, has_copies=not hot_keys[0].isEmpty())
        return [self._batch_sink("matches", output_df, "append", write_batch)]

    def result(self) -> DataFrame:
        """Return the matched and unmatched shipments."""
        return self.matches.read().drop("batch_id")

    def _busy_ids(self) -> list[DataFrame]:
        """Return each feed's hot keys: order IDs, such as placeholders, too frequent for one task.

        Their rows are salted, and the other feed's rows for those keys are replicated to each salt.
        This determines the state layout, so hot keys are stored with the checkpoint. Shipments are
        scanned on every start; orders, whose IDs should be unique, only on the first.
        """
        columns = {
            "feed": "string",
            "po_id": "string",
            "salts": "int",
            "since": "bigint",
        }
        table = StoredTable(self.spark, child(self.checkpoint, "busy_ids"), columns)
        batch_id = self._next_batch("matches")
        if batch_id is not None and not exists(
            self.spark, self._copies(f"{batch_id}.parquet")
        ):
            is_on_time = f"NOT {self._is_overtaken('matches', batch_id, 'landed_at')}"
            detected_df = union_all(
                find_hot_keys(
                    self._landed(feed).filter(f"{is_on_time} AND {_HAS_PO_ID}"),
                    ORDERS.key,
                )
                .withColumn("feed", lit(feed.name))
                .withColumn("since", lit(batch_id).cast("long"))
                for feed in (self.feeds if batch_id == 0 else (SHIPMENTS,))
            )
            inserts_df = materialize(
                detected_df.join(table.read(), ["feed", "po_id"], "left_anti")
            )
            if not inserts_df.isEmpty():
                table.append(inserts_df)
            new_hot_keys_df = table.read().filter(f"since = {batch_id} AND since > 0")
            if not new_hot_keys_df.isEmpty():
                self._copy_waiting_orders(
                    new_hot_keys_df.select("po_id", "salts"), batch_id
                )
        hot_keys_df = table.read().select("feed", "po_id", "salts")
        return [
            hot_keys_df.filter(f"feed = '{feed.name}'").drop("feed")
            for feed in self.feeds
        ]

    def _copy_waiting_orders(self, new_hot_keys_df: DataFrame, batch_id: int) -> None:
        """Replicate the buffered orders of each new hot key from salt 0 to its other salts.

        Replicas get a `landed_at` ahead of the watermark but keep the `micros` used for matching.
        """
        reader = self.spark.read.format("statestore").option("joinSide", "right")
        buffered_df = reader.load(child(self.checkpoint, "matches")).select("value.*")
        salted_df = replicate_for_salts(
            buffered_df.drop("shipment_salt"),
            new_hot_keys_df,
            ORDERS.key,
            "shipment_salt",
        )
        landing_micros = greatest(
            "micros", lit(self._watermark("matches", batch_id) + 1)
        )
        replicas_df = salted_df.filter("shipment_salt > 0").withColumn(
            "landed_at", timestamp_micros(landing_micros)
        )
        replicas_df.select(*_COPY_COLUMNS).write.parquet(
            self._copies("draft"), mode="overwrite"
        )
        rename(self.spark, self._copies("draft"), self._copies(f"{batch_id}.parquet"))

    def _copies(self, name: str) -> str:
        return child(self.checkpoint, "copied_orders", name)

    @property
    def _clock(self) -> StoredTable:
        return StoredTable(
            self.spark, child(self.checkpoint, "clock"), {"landed_at": "timestamp"}
        )

    def _timed(self, df: DataFrame, *replica_dfs: DataFrame) -> DataFrame:
        """Union a feed with heartbeats and any replicas, then set a watermark on landing time."""
        heartbeats_df = self._follow(self._clock.path, self._clock.columns).selectExpr(
            "*",
            "true AS is_tick",
            "'' AS po_id",
            "-1 AS shipment_salt",
            "-1 AS order_salt",
        )
        events_df = _union_allow_missing(
            df.selectExpr("*", "false AS is_tick"), heartbeats_df
        )
        combined_df = _union_allow_missing(
            events_df.selectExpr("*", "unix_micros(landed_at) AS micros"), *replica_dfs
        )
        return combined_df.withWatermark("landed_at", _WATERMARK_DELAY)

    def _store(self, df: DataFrame, batch_id: int, has_copies: bool) -> None:
        is_late = self._is_overtaken("matches", batch_id, "arrival.landed_at")
        # An earlier filter would be pushed down and drop heartbeats before they move the watermark.
        is_result = "arrival IS NULL AND is_tick IS NOT TRUE"
        with cached(df.filter(f"{is_result} OR {is_late}")) as batch_df:
            matches_df = batch_df.filter(is_result)
            append_batch(
                self.matches,
                _deduplicate_unmatched(matches_df) if has_copies else matches_df,
                batch_id,
            )
            append_batch(
                self.overtaken, batch_df.filter(is_late).select("arrival.*"), batch_id
            )


def _union_allow_missing(*dfs: DataFrame) -> DataFrame:
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _salt_shipments(
    df: DataFrame, order_hot_keys_df: DataFrame, shipment_hot_keys_df: DataFrame
) -> DataFrame:
    df = salt_hot_keys(df, shipment_hot_keys_df, ORDERS.key, "shipment_salt")
    df = replicate_for_salts(df, order_hot_keys_df, ORDERS.key, "order_salt")
    return with_salt_count(df, order_hot_keys_df, ORDERS.key).withColumnRenamed(
        "_salts", "parts"
    )


def _salt_orders(
    df: DataFrame, order_hot_keys_df: DataFrame, shipment_hot_keys_df: DataFrame
) -> DataFrame:
    df = salt_hot_keys(df, order_hot_keys_df, ORDERS.key, "order_salt")
    return replicate_for_salts(df, shipment_hot_keys_df, ORDERS.key, "shipment_salt")


def _deduplicate_unmatched(matches_df: DataFrame) -> DataFrame:
    """Emit a replicated shipment as unmatched once, and only if no replica matched an order.

    All replicas of a shipment expire in the same batch.
    """
    is_unmatched_replica = expr("NOT matched AND parts IS NOT NULL")
    replicas_df = matches_df.filter(is_unmatched_replica)
    join_keys = ["po_id", "micros"]
    salt_coverage_df = aggregate_by(
        replicas_df, join_keys, by_all="count(DISTINCT order_salt) = max(parts)"
    )
    first_replicas_df = replicas_df.filter("order_salt = 0")
    unmatched_df = skew_aware_join(
        first_replicas_df, salt_coverage_df.filter("by_all"), join_keys, "left_semi"
    )
    return matches_df.filter(~is_unmatched_replica).unionByName(unmatched_df)
