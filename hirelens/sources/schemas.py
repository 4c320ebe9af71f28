"""Table schemas and the schema validation applied to every job input."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return ``schema`` with the given nullable columns appended."""
    return StructType([*schema, *struct_of(**columns)])


# A posting as sent by the collector. ``profession`` is its title, ``profession_id`` identifies the search that
# found it and ``dt`` is the date it was collected for.
COLLECTED_POSTING = struct_of(
    vacancy_id=BIGINT,
    city_id=BIGINT,
    profession_id=BIGINT,
    profession=STRING,
    salary_currency=STRING,
    salary_from=DOUBLE,
    salary_to=DOUBLE,
    experience=STRING,
    schedule=STRING,
    skills=ArrayType(STRING),
    dt=DATE,
)

# ``dt_t`` is the date the posting was first published.
POSTING = extend_schema(COLLECTED_POSTING, dt_t=DATE)

VACANCIES = extend_schema(POSTING, loaded_at=TIMESTAMP)

METRICS = struct_of(
    city_id=BIGINT,
    profession_id=BIGINT,
    dt=DATE,
    cnt=BIGINT,
    **{f"{level}_cnt": BIGINT for level in EXPERIENCE_LEVELS.values()},
    avg_salary=DOUBLE,
    **{f"{level}_avg_salary": DOUBLE for level in EXPERIENCE_LEVELS.values()},
    **{f"{schedule}_schedule_cnt": BIGINT for schedule in SCHEDULES.values()},
)

# Additive partial aggregates (counts and sums) from which metrics mart rows are computed.
METRIC_TOTALS = struct_of(
    **{field.name: field.dataType for field in METRICS if field.dataType != DOUBLE},
    home_currency_rows=BIGINT,
    salary_sum=DOUBLE,
    salary_rows=BIGINT,
    **{f"{level}_salary_sum": DOUBLE for level in EXPERIENCE_LEVELS.values()},
    **{f"{level}_salary_rows": BIGINT for level in EXPERIENCE_LEVELS.values()},
)

SKILLS = struct_of(
    city_id=BIGINT, profession_id=BIGINT, dt=DATE, name=STRING, cnt=BIGINT
)

MARTS = {"metrics": METRICS, "skills": SKILLS}

TABLES = {
    "vacancies": VACANCIES,
    "professions": struct_of(profession_id=BIGINT, name=STRING, en_name=STRING),
    "profession_versions": struct_of(
        version_id=BIGINT,
        profession_id=BIGINT,
        name=STRING,
        en_name=STRING,
        valid_from=DATE,
        valid_to=DATE,
    ),
    "vacancy_feed": struct_of(
        line_id=BIGINT, request_id=BIGINT, received_at=TIMESTAMP, payload=STRING
    ),
    "collector_requests": struct_of(
        request_id=BIGINT,
        profession=STRING,
        city_id=BIGINT,
        dt=DATE,
        requested_at=TIMESTAMP,
        status_code=INT,
    ),
    "areas": struct_of(area_id=BIGINT, parent_id=BIGINT, name=STRING, kind=STRING),
    "currency_rates": struct_of(
        currency=STRING, rate_date=DATE, rur_per_unit=DOUBLE, published_at=TIMESTAMP
    ),
    "metrics_mart": METRICS,
    "skills_mart": SKILLS,
}


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to their declared types.

    Numeric types are widened, since databases often store ids as ``integer`` and salaries as ``numeric``. Any other
    mismatch raises a :class:`SchemaError` that lists every offending column. Undeclared columns are dropped.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in schema:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif not _can_widen(actual_types[field.name], field.dataType):
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def _can_widen(actual_type: DataType, expected_type: DataType) -> bool:
    if isinstance(actual_type, NullType):
        return True
    if expected_type == DOUBLE:
        return isinstance(actual_type, NumericType)
    if expected_type in (BIGINT, INT) and isinstance(
        actual_type, (ShortType, IntegerType)
    ):
        return True
    return actual_type.simpleString() == expected_type.simpleString()
