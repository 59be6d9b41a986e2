"""A star schema with stable integer surrogate keys for customers, products and sellers.

Reporting tools inner join facts to dimensions, dropping rows whose id is null, unknown or not yet
exported. Here each such id gets an *inferred member*: a placeholder whose attributes are filled in
under the same surrogate key once its record arrives. Null ids map to key 0.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, explode_outer, lit, struct

from salesmart.functions.columns import zero_if_null
from salesmart.functions.ids import pack_ids, unpack_ids
from salesmart.operators.frames import literal_rows, union_by_name
from salesmart.operators.ordered import OrderedGroups, running_sum
from salesmart.operators.sliced_lookup import COPARTITION_SETTINGS, sliced_lookup
from salesmart.plans.mart.dimensions import (
    build_dim_customer,
    build_dim_product,
    build_dim_seller,
)
from salesmart.plans.mart.facts import FACT, get_or_materialize_fact
from salesmart.session import session_settings
from salesmart.sources.scratch import SLICE_COLUMN, materialize
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse

KEYED_LAYER = "keyed"

_DIMENSIONS = {
    "customer": build_dim_customer,
    "product": build_dim_product,
    "seller": build_dim_seller,
}


def staged_records(staging: Staging) -> dict[str, DataFrame]:
    """Return the source records for each dimension, keyed by dimension name."""
    return {name: build(staging) for name, build in _DIMENSIONS.items()}


class KeyedMart:
    """The three dimensions and the item fact in a warehouse's ``keyed`` layer."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse

    def load(
        self, load_number: int, fact: DataFrame, records: Mapping[str, DataFrame]
    ) -> None:
        """Upsert the dimension members and overwrite the fact.

        ``fact`` should be materialized; if it is not already sliced, a sliced copy is written.
        Records with the same id must be identical. If an export is late, pass an empty
        DataFrame: existing members are retained with their last known attributes.

        Dimensions are written first, so the fact never references a missing key, and both
        interrupted and completed loads can be rerun. Loads must not run concurrently.
        """
        if SLICE_COLUMN not in fact.columns:
            fact = materialize(fact, sliced_rows=fact.count())
        key_lookups = {}
        for name in _DIMENSIONS:
            table, natural_key, surrogate_key = (
                f"{KEYED_LAYER}.dim_{name}",
                f"{name}_id",
                f"{name}_key",
            )
            existing = self._known_members(
                table, surrogate_key, records[name], load_number
            )
            incoming_ids = union_by_name(
                df.select(natural_key) for df in (records[name], fact)
            )
            members = union_by_name(
                [
                    existing,
                    _build_inferred_members(
                        existing, incoming_ids, surrogate_key, load_number
                    ),
                ]
            )
            dimension = self.warehouse.write(
                table, _with_attributes(members, records[name], natural_key)
            )
            key_lookups[natural_key] = dimension.select(natural_key, surrogate_key)
        coalesced_keys = {
            f"{name}_key": zero_if_null(f"{name}_key") for name in _DIMENSIONS
        }
        with session_settings(fact.sparkSession, COPARTITION_SETTINGS):
            keyed_fact = sliced_lookup(fact, **key_lookups).withColumns(coalesced_keys)
            self.warehouse.write(f"{KEYED_LAYER}.{FACT}", keyed_fact)

    def members(self) -> DataFrame:
        """Return every stored dimension member with the number of fact rows that reference it."""
        fact = self.warehouse.read(f"{KEYED_LAYER}.{FACT}")

        def summarize_dimension(name: str) -> DataFrame:
            surrogate_key = f"{name}_key"
            members = self.warehouse.read(f"{KEYED_LAYER}.dim_{name}")
            member_counts = pack_ids(members).join(
                fact.groupBy(surrogate_key).count(), surrogate_key, "left"
            )
            return unpack_ids(member_counts, members).select(
                lit(name).alias("dimension"),
                col(f"{name}_id").alias("natural_id"),
                col(surrogate_key).alias("member_key"),
                "first_load",
                "is_placeholder",
                zero_if_null("count").alias("fact_rows"),
            )

        return union_by_name(map(summarize_dimension, _DIMENSIONS))

    def _known_members(
        self, table: str, surrogate_key: str, records: DataFrame, load_number: int
    ) -> DataFrame:
        """Return the existing members, or only the null-id member on the initial load."""
        if self.warehouse.version(table):
            return self.warehouse.read(table)
        null_member = {
            surrogate_key: 0,
            "first_load": load_number,
            "is_placeholder": True,
        }
        return union_by_name(
            [literal_rows(self.warehouse.spark, [null_member]), records.limit(0)]
        )


def _build_inferred_members(
    existing: DataFrame, incoming_ids: DataFrame, surrogate_key: str, load_number: int
) -> DataFrame:
    """Build an inferred member for each new id, with sequential keys after the current maximum."""
    (max_key,) = existing.agg(F.max(surrogate_key)).first()
    new_ids = (
        pack_ids(incoming_ids.dropna())
        .distinct()
        .join(pack_ids(existing), incoming_ids.columns, "left_anti")
    )
    ordered_ids = OrderedGroups.all_sliced(
        unpack_ids(new_ids, incoming_ids), [], incoming_ids.columns
    )
    return ordered_ids.with_columns(rank=running_sum(lit(1))).rows.select(
        *incoming_ids.columns,
        (col("rank") + max_key).alias(surrogate_key),
        lit(load_number).alias("first_load"),
        lit(True).alias("is_placeholder"),
    )


def _with_attributes(
    members: DataFrame, records: DataFrame, natural_key: str
) -> DataFrame:
    """Overwrite each member's attributes from its matching source record, if any (SCD Type 1)."""
    attributes = [name for name in records.columns if name != natural_key]
    # Unlike distinct, deduplicating with groupBy leaves the records partitioned by the join key.
    distinct_records = collect_set(struct(*attributes)).alias("record")
    updates = pack_ids(records).groupBy(natural_key).agg(distinct_records)
    record = col("record")
    latest_attributes = coalesce(record, struct(*attributes))
    updated_members = (
        pack_ids(members)
        .join(updates, natural_key, "left")
        .withColumn("record", explode_outer(record))
        .withColumn("is_placeholder", col("is_placeholder") & record.isNull())
        .withColumns({name: latest_attributes[name] for name in attributes})
        .drop("record")
    )
    return unpack_ids(updated_members, members)


def surrogate_key_mart(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, load_number: int = 1
) -> DataFrame:
    """Load the staged tables into a mart with stable surrogate keys and return its members.

    Subsequent loads into the same ``out_dir`` preserve existing keys. ``load_number`` is recorded
    as the ``first_load`` of the members added by this load.
    """
    staging = Staging(spark, data_dir)
    mart = KeyedMart(Warehouse.at(spark, out_dir))
    mart.load(
        load_number,
        get_or_materialize_fact(staging, sliced=True),
        staged_records(staging),
    )
    return mart.members()
