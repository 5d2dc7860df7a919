"""Declared schemas for the input tables."""

from pyspark.sql.types import (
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

# The eight rental fields, in standard column order.
RENTAL_FIELDS: dict[str, DataType] = {
    "rental_id": LongType(),
    "user_id": LongType(),
    "vehicle_id": LongType(),
    "pickup_location": LongType(),
    "dropoff_location": LongType(),
    "rental_start_time": TimestampNTZType(),
    "rental_end_time": TimestampNTZType(),
    "total_amount": DoubleType(),
}

# Fields required to compute the KPIs.
REQUIRED_FIELDS = tuple(name for name in RENTAL_FIELDS if name != "dropoff_location")

# Identifier fields. In external deliveries, these may contain arbitrary strings.
ID_FIELDS = (
    "rental_id",
    "user_id",
    "vehicle_id",
    "pickup_location",
    "dropoff_location",
    "location_id",
)

# Fields that can differ between versions of the same rental.
VERSION_FIELDS = tuple(name for name in RENTAL_FIELDS if name != "rental_id")

MASTER_TABLES = ("users", "vehicles", "locations")
CORE_TABLES = ("rental_transactions", *MASTER_TABLES)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_id_type(schema: StructType | str, id_type: str) -> StructType:
    """Return the schema with its bigint ID and location fields set to ``id_type``. String fields are unchanged."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {field.name: field.dataType for field in fields}
    numeric_id_fields = (name for name in ID_FIELDS if types.get(name) == LongType())
    return build_schema(
        **types | dict.fromkeys(numeric_id_fields, DataType.fromDDL(id_type))
    )


SCHEMAS: dict[str, StructType] = {
    "rental_transactions": build_schema(
        **RENTAL_FIELDS, received_at=TimestampNTZType()
    ),
    "users": build_schema(
        user_id=LongType(),
        full_name=StringType(),
        email=StringType(),
        phone=StringType(),
        licence_number=StringType(),
        signup_date=DateType(),
    ),
    "vehicles": build_schema(
        vehicle_id=LongType(),
        vehicle_type=StringType(),
        brand=StringType(),
        model_year=IntegerType(),
        description=StringType(),
    ),
    "locations": build_schema(
        location_id=LongType(),
        location_name=StringType(),
        city=StringType(),
        region_name=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    "rental_corrections": build_schema(
        correction_id=LongType(),
        change_type=StringType(),
        changed_at=TimestampNTZType(),
        **RENTAL_FIELDS
    ),
    "rental_uploads": build_schema(
        row_id=LongType(),
        upload_date=DateType(),
        **dict.fromkeys(RENTAL_FIELDS, StringType())
    ),
    "rental_file_lines": build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "vehicle_service_periods": build_schema(
        vehicle_id=LongType(),
        in_service_date=DateType(),
        out_of_service_date=DateType(),
    ),
}
