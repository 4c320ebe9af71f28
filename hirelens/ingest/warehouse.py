"""Load postings into a star schema with stable surrogate keys, for reporting tools that cannot query arrays.

``facts`` has one row per input row, with ``title_id`` referencing its title and ``skill_cnt`` counting its skills (null
for a null array). ``bridge`` has one row per array element. The ``title`` and ``skill`` dimensions assign an id to each
distinct value, without normalization. Each batch writes its rows for all four tables atomically, as one folder::

    <target>/batch-000002/facts/part-....parquet
"""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import with_row_numbers
from hirelens.periods import RUN_DATE
from hirelens.sources import (
    Location,
    files,
    materialize,
    read_table,
    release,
    scratch_folder,
)
from hirelens.sources.schemas import (
    BIGINT,
    INT,
    STRING,
    VACANCIES,
    extend_schema,
    struct_of,
)

PASSTHROUGH_SCHEMA = StructType(
    [field for field in VACANCIES if field.name not in ("profession", "skills")]
)
FACT_KEY = ["batch", "row_no"]
DIMENSION_SCHEMA = struct_of(value=STRING, value_id=BIGINT, first_batch=INT)
SCHEMAS = {
    "facts": extend_schema(
        PASSTHROUGH_SCHEMA, batch=INT, row_no=BIGINT, title_id=BIGINT, skill_cnt=INT
    ),
    "bridge": struct_of(batch=INT, row_no=BIGINT, position=INT, skill_id=BIGINT),
    "title": DIMENSION_SCHEMA,
    "skill": DIMENSION_SCHEMA,
}

# The table that references each dimension through the foreign key ``<dimension>_id``.
REFERENCING_TABLES = {"title": "facts", "skill": "bridge"}

SECOND_BATCH_FROM = datetime.combine(RUN_DATE, time(), UTC)


def read_warehouse(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read one of the four warehouse tables across all loaded batches."""
    batches = [
        name for name in files.list_names(spark, target) if name.startswith("batch-")
    ]
    return spark.read.schema(SCHEMAS[table]).parquet(
        *(f"{target}/{batch}/{table}" for batch in batches)
    )


def load_batch(vacancies: DataFrame, target: str, batch_id: int) -> None:
    """Append ``vacancies`` as batch ``batch_id``, unless it is already loaded. Existing rows and ids never change."""
    spark = vacancies.sparkSession
    batch_path = f"{target}/batch-{batch_id:06}"

    def write_batch(staging_path: str) -> None:
        batch_rows = materialize(
            vacancies.withColumns(
                {"batch": F.lit(batch_id), "row_no": F.monotonically_increasing_id()}
            )
        )
        references = {
            "title": batch_rows.withColumns(
                {"value": F.col("profession"), "skill_cnt": F.array_size("skills")}
            ),
            "skill": batch_rows.select(
                *FACT_KEY, F.posexplode("skills").alias("position", "value")
            ),
        }

        def write_and_read_back(table: str, df: DataFrame) -> DataFrame:
            df.select(*SCHEMAS[table].names).write.parquet(f"{staging_path}/{table}")
            return spark.read.schema(SCHEMAS[table]).parquet(f"{staging_path}/{table}")

        for dimension, table in REFERENCING_TABLES.items():
            dim_rows = read_warehouse(spark, target, dimension)
            dim_rows = dim_rows.union(
                write_and_read_back(
                    dimension,
                    _build_new_dimension_rows(
                        references[dimension], dim_rows, batch_id
                    ),
                )
            )
            id_lookup = dim_rows.select(
                "value", F.col("value_id").alias(f"{dimension}_id")
            )
            written = write_and_read_back(
                table, lookup_join(references[dimension], id_lookup, ["value"], "left")
            )
            matched_count = lookup_join(
                written, id_lookup.drop("value"), [f"{dimension}_id"], "semi"
            ).count()
            if matched_count != (
                expected_count := references[dimension].dropna(subset="value").count()
            ):
                raise ValueError(
                    f"{table}: {matched_count} of {expected_count} rows refer to an existing {dimension}"
                )
        release(batch_rows)

    if not files.exists(spark, batch_path):
        files.publish(spark, batch_path, write_batch)


def restore_vacancies(spark: SparkSession, target: str) -> DataFrame:
    """Reconstruct the postings from the star schema, exactly as they were loaded."""

    def join_dimension_values(dimension: str) -> DataFrame:
        value_lookup = read_warehouse(spark, target, dimension).select(
            "value", F.col("value_id").alias(f"{dimension}_id")
        )
        return lookup_join(
            read_warehouse(spark, target, REFERENCING_TABLES[dimension]),
            value_lookup,
            [f"{dimension}_id"],
            "left",
        )

    ordered_skills = F.sort_array(F.collect_list(F.struct("position", "value")))[
        "value"
    ].alias("elements")
    facts = join_dimension_values("title").join(
        join_dimension_values("skill").groupBy(*FACT_KEY).agg(ordered_skills),
        FACT_KEY,
        "left",
    )
    skills = F.expr("if(skill_cnt = 0, array(), elements)")
    return facts.withColumns({"profession": F.col("value"), "skills": skills}).select(
        *VACANCIES.names
    )


def count_dimension_usage(
    spark: SparkSession, target: str, dimension: str
) -> DataFrame:
    """Count the referencing fact rows (``row_cnt``) and total occurrences (``use_cnt``) of each dimension value."""
    fact_count = (
        F.count_distinct(*FACT_KEY)
        if REFERENCING_TABLES[dimension] == "bridge"
        else F.count("*")
    )
    usage = read_warehouse(spark, target, REFERENCING_TABLES[dimension]).groupBy(
        F.col(f"{dimension}_id").alias("value_id")
    )
    usage = usage.agg(fact_count.alias("row_cnt"), F.count("*").alias("use_cnt"))
    value_counts = read_warehouse(spark, target, dimension).join(usage, "value_id")
    return value_counts.select(
        F.lit(dimension).alias("dimension"),
        *DIMENSION_SCHEMA.names,
        "row_cnt",
        "use_cnt",
    )


def postings_warehouse_load(
    spark: SparkSession,
    source: Location,
    target: str | None = None,
    second_from: datetime = SECOND_BATCH_FROM,
) -> DataFrame:
    """Load the postings into fact, dimension and bridge tables in two batches, and report dimension value usage."""
    target = target or scratch_folder(spark, "warehouse")
    vacancies = read_table(spark, source, "vacancies")
    in_first_batch = F.coalesce(F.col("loaded_at") < second_from, F.lit(False))
    for batch_id, batch_filter in enumerate((in_first_batch, ~in_first_batch), start=1):
        load_batch(vacancies.where(batch_filter), target, batch_id)
    return DataFrame.union(
        *(
            count_dimension_usage(spark, target, dimension)
            for dimension in REFERENCING_TABLES
        )
    )


def _build_new_dimension_rows(
    references: DataFrame, dim_rows: DataFrame, batch_id: int
) -> DataFrame:
    """Return the values missing from a dimension, with sequential ids starting after its current maximum."""
    [(max_id,)] = dim_rows.agg(F.zeroifnull(F.max("value_id"))).collect()
    new_values = materialize(
        references.select("value").dropna().distinct().join(dim_rows, "value", "anti")
    )
    numbered = with_row_numbers(new_values, ["value"])
    return numbered.withColumns(
        {"value_id": F.col("position") + max_id + 1, "first_batch": F.lit(batch_id)}
    )
