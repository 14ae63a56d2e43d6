"""Streaming market activity aggregations that handle out-of-order and duplicate lines."""

from pyspark.sql import DataFrame

from deedworks.fields import PARCEL_FIELDS, select_staged_fields
from deedworks.functions.codes import filter_with_department, with_parcel_codes
from deedworks.functions.expressions import aliased_exprs
from deedworks.functions.values import parse_decimal
from deedworks.model.rollups import FLAT, HOUSE
from deedworks.sources.store import TableStore
from deedworks.streaming.job import StreamJob
from deedworks.streaming.upserts import UpsertTable

_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_TRANSFER_KEYS = ("idpar", "coddep", "date_mutation")


class MonthlyActivity(StreamJob):
    """Maintains exact monthly counts of lines and transfers, where a transfer is one parcel on one day.

    Spark's state store holds each transfer's running counts of lines and dwelling lines, and a batch looks up
    only its own transfers. A transfer is new if its count in the batch equals its running count, so redeliveries
    do not inflate the transfer counts. Unlike deduplication, counting pre-aggregates hot keys before the shuffle.
    """

    fields = select_staged_fields("date_mutation", "code_type_local", *PARCEL_FIELDS)
    output_mode = "update"
    settings = _ROCKSDB_STATE_STORE_CONF

    def transform(self, stream: DataFrame) -> DataFrame:
        lines = with_parcel_codes(filter_with_department(stream)).selectExpr(
            *_TRANSFER_KEYS,
            "1L AS lines",
            f"if(code_type_local IN ({HOUSE}, {FLAT}), 1L, 0L) AS homes",
        )
        totals = lines.groupBy(*_TRANSFER_KEYS).agg(
            *aliased_exprs(lines_so_far="sum(lines)", homes_so_far="sum(homes)")
        )
        return lines.unionByName(totals, allowMissingColumns=True)

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        count_exprs = {
            "n_lines": "sum(lines)",
            "n_transfers": "bigint(sum(lines) = max(lines_so_far))",
            "n_dwelling_transfers": "bigint(sum(homes) > 0 AND sum(homes) = max(homes_so_far))",
        }
        transfers = batch.groupBy(*_TRANSFER_KEYS).agg(*aliased_exprs(**count_exprs))
        counts = transfers.selectExpr(
            "coddep", "trunc(date_mutation, 'MM') AS month_start", *count_exprs
        )
        if "monthly_activity" in store:
            counts = counts.union(store.read("monthly_activity"))
        sum_exprs = aliased_exprs(
            **{column: f"sum({column})" for column in count_exprs}
        )
        store.replace(
            "monthly_activity", counts.groupBy("coddep", "month_start").agg(*sum_exprs)
        )

    def result(self, store: TableStore) -> DataFrame:
        return store.read("monthly_activity")


class ParcelLastSale(StreamJob):
    """Maintains each parcel's latest and previous sale dates and its latest price.

    This is a streaming aggregation: a parcel's state is its set of dates, bounded by the number of calendar
    days, and a batch emits only the parcels that it updated. State is stored off-heap in RocksDB.
    """

    fields = select_staged_fields(
        "file_name",
        "no_ligne",
        "received_at",
        "date_mutation",
        "valeur_fonciere",
        *PARCEL_FIELDS,
    )
    output_mode = "update"
    settings = _ROCKSDB_STATE_STORE_CONF
    parcels = UpsertTable("parcel_last_sale", ["idpar"])

    def transform(self, stream: DataFrame) -> DataFrame:
        latest_expr = "max(struct(date_mutation, received_at, file_name, ~no_ligne, valeur_fonciere))"
        parcels = with_parcel_codes(filter_with_department(stream)).groupBy("idpar")
        states = parcels.agg(
            *aliased_exprs(
                dates="sort_array(collect_set(date_mutation), false)",
                latest=latest_expr,
            )
        )
        return states.select(
            "idpar",
            *aliased_exprs(
                n_dates="bigint(size(dates))",
                last_date="get(dates, 0)",
                previous_date="get(dates, 1)",
                last_price=parse_decimal("latest.valeur_fonciere"),
            ),
        )

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        self.parcels.merge(store, batch)

    def result(self, store: TableStore) -> DataFrame:
        return self.parcels.read(store)
