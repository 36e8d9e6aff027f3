"""Column definitions for the incident table and schemas for its raw inputs."""

from collections.abc import Mapping

TEXT = "string"
NUMBER = "decimal(38,9)"
TIME = "timestamp_ntz"

# The export's display headers in file order, mapped to their data types. The misspellings
# "Sytem" and "Perfomance" come from the publisher.
HEADER_TYPES = {
    "Incident Number": TEXT,
    "Exposure Number": NUMBER,
    "ID": TEXT,
    "Address": TEXT,
    "Incident Date": TIME,
    "Call Number": TEXT,
    "Alarm DtTm": TIME,
    "Arrival DtTm": TIME,
    "Close DtTm": TIME,
    "City": TEXT,
    "zipcode": TEXT,
    "Battalion": TEXT,
    "Station Area": TEXT,
    "Box": TEXT,
    "Suppression Units": NUMBER,
    "Suppression Personnel": NUMBER,
    "EMS Units": NUMBER,
    "EMS Personnel": NUMBER,
    "Other Units": NUMBER,
    "Other Personnel": NUMBER,
    "First Unit On Scene": TEXT,
    "Estimated Property Loss": NUMBER,
    "Estimated Contents Loss": NUMBER,
    "Fire Fatalities": NUMBER,
    "Fire Injuries": NUMBER,
    "Civilian Fatalities": NUMBER,
    "Civilian Injuries": NUMBER,
    "Number of Alarms": NUMBER,
    "Primary Situation": TEXT,
    "Mutual Aid": TEXT,
    "Action Taken Primary": TEXT,
    "Action Taken Secondary": TEXT,
    "Action Taken Other": TEXT,
    "Detector Alerted Occupants": TEXT,
    "Property Use": TEXT,
    "Area of Fire Origin": TEXT,
    "Ignition Cause": TEXT,
    "Ignition Factor Primary": TEXT,
    "Ignition Factor Secondary": TEXT,
    "Heat Source": TEXT,
    "Item First Ignited": TEXT,
    "Human Factors Associated with Ignition": TEXT,
    "Structure Type": TEXT,
    "Structure Status": TEXT,
    "Floor of Fire Origin": NUMBER,
    "Fire Spread": TEXT,
    "No Flame Spread": TEXT,
    "Number of floors with minimum damage": NUMBER,
    "Number of floors with significant damage": NUMBER,
    "Number of floors with heavy damage": NUMBER,
    "Number of floors with extreme damage": NUMBER,
    "Detectors Present": TEXT,
    "Detector Type": TEXT,
    "Detector Operation": TEXT,
    "Detector Effectiveness": TEXT,
    "Detector Failure Reason": TEXT,
    "Automatic Extinguishing System Present": TEXT,
    "Automatic Extinguishing Sytem Type": TEXT,
    "Automatic Extinguishing Sytem Perfomance": TEXT,
    "Automatic Extinguishing Sytem Failure Reason": TEXT,
    "Number of Sprinkler Heads Operating": NUMBER,
    "Supervisor District": TEXT,
    "neighborhood_district": TEXT,
    "point": TEXT,
    "data_as_of": TIME,
    "data_loaded_at": TIME,
}

HEADER_COLUMNS = {header: header.lower().replace(" ", "_") for header in HEADER_TYPES}
COLUMN_TYPES = {HEADER_COLUMNS[header]: dtype for header, dtype in HEADER_TYPES.items()}
COLUMNS = tuple(COLUMN_TYPES)

KEY = "id"
AREA_COLUMNS = ("battalion", "neighborhood_district", "supervisor_district")
# Grouping keys for the mart aggregations.
MART_GROUP_COLUMNS = ("incident_date", *AREA_COLUMNS)
# Feed records arrive in ascending order of these columns.
ARRIVAL_ORDER_COLUMNS = ("logical_date", "page_no", "record_id")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string for the given columns."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())


INCIDENT_SCHEMA = to_ddl(COLUMN_TYPES)
EXPORT_SCHEMA = to_ddl({"row_id": "bigint", **dict.fromkeys(COLUMNS, TEXT)})
EXPORT_FILE_SCHEMA = "file_id bigint, file_name string, csv_text string"
FEED_SCHEMA = "record_id bigint, logical_date date, page_no int, fetched_at timestamp_ntz, payload string"
PAGE_SCHEMA = (
    "page_id bigint, pull_id bigint, page_offset int, page_limit int, "
    "fetched_at timestamp_ntz, response_text string"
)
RUN_RESULT_SCHEMA = (
    "run_id string, node_name string, kind string, status string, "
    "run_started_at timestamp_ntz, started_at timestamp_ntz, duration_seconds double, "
    "row_count bigint, failures bigint, error_text string"
)
MODEL_EDGE_SCHEMA = "node_name string, depends_on string, captured_at timestamp_ntz"
CALLOUT_SCHEMA = (
    "callout_id bigint, alarm_dttm timestamp_ntz, address string, point string"
)
