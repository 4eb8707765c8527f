"""Schema definitions and validation for the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from encore.columns import VALIDITY_FLAGS
from encore.errors import SchemaError

_TEXT = StringType()
_TIME = TimestampNTZType()
_NUMBER = DoubleType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


SCHEMAS = {
    "performances": _build_schema(
        event_id=_TEXT, org_mnemonic=_TEXT, start_datetime=_TIME, event_name=_TEXT
    ),
    "event_categories": _build_schema(
        new_event_id=_NUMBER, updated_event_category=_TEXT
    ),
    "ticket_purchaser": _build_schema(
        ticket_id=_TEXT,
        org_mnemonic=_TEXT,
        event_id=_TEXT,
        external_link_id=_TEXT,
        price=_NUMBER,
        transaction_datetime=_TIME,
        loaded_at=_TIME,
    ),
    "ticket_history": _build_schema(
        ticket_id=_TEXT,
        org_mnemonic=_TEXT,
        customer_id=_TEXT,
        event_id=_TEXT,
        price_code=_TEXT,
        status=_TEXT,
        transaction_datetime=_TIME,
        loaded_at=_TIME,
    ),
    "identity_map": _build_schema(customer_id=_TEXT, external_link_id=_TEXT),
    "mobile_comms": _build_schema(
        external_link_id=_TEXT,
        org_mnemonic=_TEXT,
        communication_id=_TEXT,
        status=_TEXT,
        datetime=_TIME,
        loaded_at=_TIME,
    ),
    "donor": _build_schema(
        external_link_id=_TEXT,
        org_mnemonic=_TEXT,
        received_date=_TIME,
        payment_amount=_NUMBER,
        pledge_amount=_NUMBER,
        loaded_at=_TIME,
    ),
    "touchpoints": _build_schema(
        note_id=_TEXT,
        org_mnemonic=_TEXT,
        external_link_id=_TEXT,
        touchpoint_type=_TEXT,
        create_datetime=_TIME,
        note_text=_TEXT,
        loaded_at=_TIME,
    ),
    "customer_profiles": _build_schema(
        external_link_id=_TEXT,
        org_mnemonic=_TEXT,
        gender=_TEXT,
        birth_date=DateType(),
        **dict.fromkeys(VALIDITY_FLAGS, BooleanType()),
        distance_to_venue_miles=_NUMBER,
        marital_status=_TEXT,
        is_parent=BooleanType(),
        household_size=IntegerType(),
        household_income=_NUMBER,
        education_level=_TEXT,
    ),
    "purchase_feed": _build_schema(
        feed_id=LongType(),
        org_mnemonic=_TEXT,
        ticket_id=_TEXT,
        event_id=_TEXT,
        external_link_id=_TEXT,
        price=_TEXT,
        transaction_datetime=_TEXT,
    ),
    "score_log": _build_schema(
        external_link_id=_TEXT,
        org_mnemonic=_TEXT,
        product_line=_TEXT,
        season=IntegerType(),
        scoring_date=_TIME,
        probability=_NUMBER,
    ),
    "profile_attributes": _build_schema(
        org_mnemonic=_TEXT,
        external_link_id=_TEXT,
        attr_name=_TEXT,
        attr_value=_NUMBER,
        updated_at=_TIME,
    ),
}

# Fact tables, which are loaded incrementally.
FACT_TABLES = tuple(
    table for table, schema in SCHEMAS.items() if "loaded_at" in schema.names
)

# Each table's event-time column, as opposed to its load timestamp.
TIME_COLUMNS = {
    "performances": "start_datetime",
    "ticket_purchaser": "transaction_datetime",
    "ticket_history": "transaction_datetime",
    "mobile_comms": "datetime",
    "donor": "received_date",
    "touchpoints": "create_datetime",
}


def check_schema(
    table: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise ``SchemaError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    errors = []
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"column {field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"column {field.name} is {actual_types[field.name]}, expected {expected_type}"
            )
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
