"""Schemas and type casts for the marketplace's exports and feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.functions.casts import CASTS


@dataclass(frozen=True)
class Field:
    """A raw string column of an export, with its type and name in the typed layer."""

    raw_name: str
    target_type: str = "text"
    renamed: str | None = None
    carried: bool = True

    @property
    def name(self) -> str:
        """The column's name in the typed layer."""
        return self.renamed or self.raw_name

    @property
    def typed_sql(self) -> str:
        """The SQL expression that casts the raw column to its target type."""
        if self.target_type == "text":
            return self.raw_name
        return CASTS[self.target_type](self.raw_name)


@dataclass(frozen=True)
class Export:
    """The schema of an exported table."""

    fields: tuple[Field, ...]

    @property
    def raw_names(self) -> list[str]:
        """The column names required in the export's header."""
        return [field.raw_name for field in self.fields]

    @property
    def raw_schema(self) -> str:
        """The all-string DDL schema of the staged table."""
        return ", ".join(f"{name} string" for name in self.raw_names)

    @property
    def converted(self) -> list[Field]:
        """The fields that are cast to a non-string type."""
        return [field for field in self.fields if field.target_type != "text"]

    @property
    def typed_select(self) -> list[str]:
        """The select list of the typed view."""
        return [
            f"{field.typed_sql} AS {field.name}"
            for field in self.fields
            if field.carried
        ]

    def typed(self, staged_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Cast staged columns to their target types, keeping all rows and ``passthrough_cols``."""
        return staged_df.selectExpr(*self.typed_select, *passthrough_cols)


def _export(*fields: Field | str) -> Export:
    return Export(
        tuple(Field(field) if isinstance(field, str) else field for field in fields)
    )


# The nine exports. Raw names match the file headers, including the misspelling "lenght".
EXPORTS = {
    "customers": _export(
        "customer_id",
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
    ),
    "orders": _export(
        "order_id",
        "customer_id",
        "order_status",
        Field("order_purchase_timestamp", "timestamp", "order_purchase_ts"),
        Field("order_approved_at", "timestamp", "order_approved_ts"),
        Field(
            "order_delivered_carrier_date", "timestamp", "order_delivered_carrier_ts"
        ),
        Field(
            "order_delivered_customer_date", "timestamp", "order_delivered_customer_ts"
        ),
        Field(
            "order_estimated_delivery_date", "timestamp", "order_estimated_delivery_ts"
        ),
    ),
    "order_items": _export(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        Field("shipping_limit_date", "timestamp", "shipping_limit_ts"),
        Field("price", "double"),
        Field("freight_value", "double"),
    ),
    "order_payments": _export(
        "order_id",
        "payment_sequential",
        "payment_type",
        Field("payment_installments", "integer"),
        Field("payment_value", "double"),
    ),
    "order_reviews": _export(
        "review_id",
        "order_id",
        Field("review_score", "integer"),
        Field("review_comment_title", carried=False),
        Field("review_comment_message", carried=False),
        Field("review_creation_date", "timestamp", "review_creation_ts"),
        Field("review_answer_timestamp", "timestamp", "review_answer_ts"),
    ),
    "products": _export(
        "product_id",
        "product_category_name",
        Field("product_name_lenght", "integer", "product_name_length"),
        Field("product_description_lenght", "integer", "product_description_length"),
        Field("product_photos_qty", "integer"),
        Field("product_weight_g", "integer"),
        Field("product_length_cm", "integer"),
        Field("product_height_cm", "integer"),
        Field("product_width_cm", "integer"),
    ),
    "sellers": _export(
        "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"
    ),
    "category_translation": _export(
        "product_category_name", "product_category_name_english"
    ),
    "geolocation": _export(
        "geolocation_zip_code_prefix",
        Field("geolocation_lat", "double"),
        Field("geolocation_lng", "double"),
        "geolocation_city",
        "geolocation_state",
    ),
}

# Feeds arrive continuously and have typed metadata columns alongside their raw string columns.
FEED_SCHEMAS = {
    "order_updates": (
        "update_id bigint, changed_at timestamp_ntz, received_at timestamp_ntz, "
        f"is_deleted boolean, {EXPORTS['orders'].raw_schema}"
    ),
    "review_files": "file_id bigint, file_name string, received_at timestamp_ntz, csv_text string",
}

RAW_SCHEMAS = {
    name: export.raw_schema for name, export in EXPORTS.items()
} | FEED_SCHEMAS
