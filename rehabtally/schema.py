"""Record schema, input table schemas and domain constants."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Maps each header in the clinics' record sheet to its target column.
SHEET_HEADERS = {
    "HastaNo": "patient_id",
    "Yas": "age",
    "Cinsiyet": "sex",
    "KanGrubu": "blood_type",
    "Uyruk": "nationality",
    "KronikHastalik": "conditions",
    "Bolum": "department",
    "Alerji": "allergies",
    "Tanilar": "diagnoses",
    "TedaviAdi": "treatment",
    "TedaviSuresi": "sessions_text",
    "UygulamaYerleri": "sites",
    "UygulamaSuresi": "minutes_text",
}
# Headers required to assign a sheet's rows to episodes.
KEY_HEADERS = ("HastaNo", "TedaviAdi", "TedaviSuresi")

# The labels "unknown" and "other" in Turkish, the language of the source data.
UNKNOWN = "Bilinmiyor"
OTHER = "Diğer"

# Default number of sessions in a course that has not been customized.
STANDARD_SESSIONS = 15

RECORD_COLUMNS = tuple(SHEET_HEADERS.values())
INTEGER_COLUMNS = ("patient_id", "age")

COURSE_KEY = ("patient_id", "treatment")
EPISODE_KEY = (*COURSE_KEY, "sessions")
MEASURES = ("age", "minutes", "condition_count")
TEXT_ATTRIBUTES = tuple(
    c for c in RECORD_COLUMNS if c not in (*INTEGER_COLUMNS, "treatment")
)


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


_RECORD_FIELDS = [
    StructField(name, LongType() if name in INTEGER_COLUMNS else StringType())
    for name in RECORD_COLUMNS
]

VISIT_SCHEMA = StructType(_fields(row_id=LongType()) + _RECORD_FIELDS)

FEED_SCHEMA = StructType(
    _fields(
        message_id=LongType(),
        row_id=LongType(),
        entered_at=TimestampType(),
        sent_at=TimestampType(),
        voided=BooleanType(),
    )
    + _RECORD_FIELDS
)

REFERRAL_SCHEMA = StructType(
    _fields(referral_id=LongType(), referred_at=TimestampType())
    + [field for field in _RECORD_FIELDS if field.name != "sessions_text"]
)

WORKBOOK_SCHEMA = StructType(
    _fields(
        workbook_id=LongType(),
        file_name=StringType(),
        uploaded_at=TimestampType(),
        content=BinaryType(),
    )
)


def require_columns(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> None:
    """Raise a single ValueError listing all ``schema`` columns missing or mistyped in ``df``."""
    actual_types = dict(df.dtypes)
    errors = []
    for field in schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            if field.name not in optional:
                errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise ValueError("Unexpected input columns: " + "; ".join(errors))
