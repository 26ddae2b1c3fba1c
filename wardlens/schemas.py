"""Declared schemas of the input tables and of the intermediate files passed between jobs."""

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
    TimestampType,
)

_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Coordinates and timestamps stay strings here, to distinguish malformed values from missing ones.
RAW_COMPLAINTS = _build_schema(
    line_no=_LONG,
    file_date=_DATE,
    complaint_id=_LONG,
    created_at=_STRING,
    category=_STRING,
    latitude=_STRING,
    longitude=_STRING,
    ward=_STRING,
    description=_STRING,
    severity=_STRING,
    status=_STRING,
    department=_STRING,
    resolved_at=_STRING,
    is_synthetic=_BOOLEAN,
)
# The columns supplied by the source, excluding the two lineage columns.
COMPLAINT_DATA_COLUMNS = [
    name for name in RAW_COMPLAINTS.names if name not in ("line_no", "file_date")
]
# The bulk transform also accepts files with a precomputed resolution time.
COMPLAINTS_WITH_RESOLUTION_TIME = StructType(
    [*RAW_COMPLAINTS, StructField("resolution_time_days", _DOUBLE)]
)

STAGING = _build_schema(
    **{field.name: field.dataType for field in RAW_COMPLAINTS}
    | dict(
        created_at=_TIMESTAMP,
        resolved_at=_TIMESTAMP,
        latitude=_DOUBLE,
        longitude=_DOUBLE,
    ),
    staged_at=_TIMESTAMP,
)

RAW_WARDS = _build_schema(
    line_no=_LONG, ward_code=_STRING, name=_STRING, population=_INT
)
RAW_LOCATIONS = _build_schema(
    line_no=_LONG,
    file_no=_LONG,
    ward_code=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    address=_STRING,
)

COMPLAINTS = _build_schema(
    complaint_id=_LONG,
    citizen_id=_LONG,
    category_id=_LONG,
    department_id=_LONG,
    location_id=_LONG,
    description=_STRING,
    severity=_STRING,
    status=_STRING,
    is_synthetic=_BOOLEAN,
    created_at=_TIMESTAMP,
    resolved_at=_TIMESTAMP,
)
LOCATIONS = _build_schema(
    location_id=_LONG,
    ward_id=_LONG,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    address=_STRING,
)
WARDS = _build_schema(ward_id=_LONG, ward_code=_STRING, name=_STRING, population=_INT)
CATEGORIES = _build_schema(category_id=_LONG, name=_STRING, default_department_id=_LONG)
DEPARTMENTS = _build_schema(department_id=_LONG, name=_STRING, description=_STRING)

COMPLAINT_REQUESTS = _build_schema(
    request_id=_LONG,
    received_at=_TIMESTAMP,
    verb=_STRING,
    user_id=_LONG,
    complaint_id=_LONG,
    category_id=_LONG,
    location_id=_LONG,
    description=_STRING,
    is_synthetic=_BOOLEAN,
    status=_STRING,
    severity=_STRING,
    note=_STRING,
)
COMPLAINT_EVENTS = _build_schema(
    log_offset=_LONG, logged_at=_TIMESTAMP, payload=_STRING
)
PREDICTION_REQUESTS = _build_schema(
    request_id=_LONG,
    received_at=_TIMESTAMP,
    route=_STRING,
    category=_STRING,
    department=_STRING,
    severity=_STRING,
    ward_code=_STRING,
    repeat_count=_INT,
    category_30d_count=_INT,
    ward_30d_count=_INT,
    ward_workload=_INT,
    description_length=_INT,
    hour_of_day=_INT,
    day_of_week=_INT,
    month=_INT,
)
PREDICTIONS = _build_schema(
    line_no=_LONG,
    run_date=_DATE,
    complaint_id=_LONG,
    predicted_severity=_STRING,
    predicted_resolution_days=_DOUBLE,
)

# The star schema. ``refresh_no`` identifies the refresh that inserted a row.
DIM_DATE = _build_schema(
    date_key=_INT,
    full_date=_DATE,
    day=_INT,
    month=_INT,
    year=_INT,
    quarter=_INT,
    day_of_week=_INT,
    is_weekend=_BOOLEAN,
)
DIM_LOCATION = _build_schema(
    location_key=_LONG,
    location_id=_LONG,
    ward_code=_STRING,
    ward_name=_STRING,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
    population=_INT,
    refresh_no=_INT,
)
DIM_CATEGORY = _build_schema(
    category_key=_LONG, category_id=_LONG, category_name=_STRING, refresh_no=_INT
)
DIM_DEPARTMENT = _build_schema(
    department_key=_LONG, department_id=_LONG, department_name=_STRING, refresh_no=_INT
)
FACT_COMPLAINTS = _build_schema(
    complaint_key=_LONG,
    complaint_id=_LONG,
    date_key=_INT,
    location_key=_LONG,
    category_key=_LONG,
    department_key=_LONG,
    severity_score=_DOUBLE,
    resolution_time_days=_DOUBLE,
    predicted_severity=_STRING,
    predicted_resolution_days=_DOUBLE,
    run_date=_DATE,
    status=_STRING,
    is_repeat_complaint=_BOOLEAN,
    is_synthetic=_BOOLEAN,
    citizen_id=_LONG,
    created_at=_TIMESTAMP,
    resolved_at=_TIMESTAMP,
    refresh_no=_INT,
)

FEATURES = _build_schema(
    line_no=_LONG,
    complaint_id=_LONG,
    created_at=_TIMESTAMP,
    category=_STRING,
    description=_STRING,
    ward=_STRING,
    department=_STRING,
    severity=_STRING,
    status=_STRING,
    resolved_at=_TIMESTAMP,
    repeat_count=_LONG,
    ward_category_count=_LONG,
    category_30d_count=_LONG,
    ward_30d_count=_LONG,
    description_length=_INT,
    hour_of_day=_INT,
    day_of_week=_INT,
    month=_INT,
    ward_workload=_LONG,
    resolution_time_days=_DOUBLE,
    latitude=_DOUBLE,
    longitude=_DOUBLE,
)

SCHEMAS_BY_TABLE_NAME = {
    "raw_complaints": RAW_COMPLAINTS,
    "raw_wards": RAW_WARDS,
    "raw_locations": RAW_LOCATIONS,
    "complaints": COMPLAINTS,
    "locations": LOCATIONS,
    "wards": WARDS,
    "categories": CATEGORIES,
    "departments": DEPARTMENTS,
    "complaint_requests": COMPLAINT_REQUESTS,
    "complaint_events": COMPLAINT_EVENTS,
    "prediction_requests": PREDICTION_REQUESTS,
    "prior_predictions": PREDICTIONS,
    "staging": STAGING,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "dim_category": DIM_CATEGORY,
    "dim_department": DIM_DEPARTMENT,
    "fact_complaints": FACT_COMPLAINTS,
}
