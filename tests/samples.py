"""Test data builders. All rows are synthetic, and many are deliberately corrupt."""

import json
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelens.periods import DAY, FIRST_COLLECTED_DAY, FIRST_MART_RUN, RUN_DATE, WEEK
from hirelens.sources.schemas import COLLECTED_POSTING, TABLES
from hirelens.vocabulary import EXPERIENCE_LEVELS, SCHEDULES

NOON = datetime(2024, 6, 5, 12, tzinfo=UTC)

TITLES = (
    "Data-Engineer",
    "Senior DATA ENGINEER (Java)",
    "JavaScript developer",
    "Джава-разработчик / Java",
    "Аналитик данных",
    "Бизнес-аналитик, analyst",
    "Аналитк",
    "Aналитик",
    "data engineer",
    "dataengineer",
    "dtaa engineer",
    "C++ developer",
    "ASP.NET developer",
    "Cargo handler\n(night)",
    "Go 🚀 go go",
    "Night porter",
    "night  porter 24/7",
    "x" * 3000 + " data engineer",
    "",
    "  ",
    None,
)

SKILLS = (
    *(
        "SQL",
        "sql ",
        " Sql",
        "Python",
        "Java",
        "Git",
        "Excel",
        "1С",
        "C#",
        "C",
        "🚀",
        "｡",
        "\tsql",
    ),
    *(
        "PostgreSQL",
        "postgresql",
        "POSTGRESQL",
        "PostgreSQL ",
        " postgresql",
        "Работа в команде",
        "",
        " ",
        None,
    ),
)


def posting(
    vacancy_id: int | None = 1, title: str | None = "data engineer", **columns
) -> dict:
    """Build a valid posting dated in the week before the run date, with ``columns`` overriding the defaults."""
    return {
        "vacancy_id": vacancy_id,
        "city_id": 1,
        "profession_id": 1,
        "profession": title,
        "salary_currency": "RUR",
        "salary_from": 100.0,
        "salary_to": 200.0,
        "experience": "noExperience",
        "schedule": "fullDay",
        "skills": ["sql"],
        "dt": RUN_DATE - 3 * DAY,
        "dt_t": RUN_DATE - 4 * DAY,
        "loaded_at": midnight(RUN_DATE - 2 * DAY),
    } | columns


def make_profession(
    profession_id: int | None, name: str | None, en_name: str | None = None
) -> dict:
    return {"profession_id": profession_id, "name": name, "en_name": en_name}


def make_feed_line(
    line_id: int, payload: str | None = '{"vacancy_id": 1}', **columns
) -> dict:
    return {
        "line_id": line_id,
        "request_id": 1,
        "received_at": NOON,
        "payload": payload,
    } | columns


def request(request_id: int, **columns) -> dict:
    search_params = {"profession": "java", "city_id": 1, "dt": NOON.date()}
    return {
        "request_id": request_id,
        **search_params,
        "requested_at": NOON,
        "status_code": 200,
    } | columns


def make_mart_row(profession_id: int = 1, dt: date = RUN_DATE, **columns) -> dict:
    return {"city_id": 1, "profession_id": profession_id, "dt": dt, "cnt": 99} | columns


def midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


PROFESSIONS = (make_profession(1, "data engineer"), make_profession(2, "java", "джава"))


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def make_table_df(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the declared schema of ``table``. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the DDL schema given in ``columns``."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(base_dir: Path | str, **tables: Iterable[Mapping]) -> str:
    """Append one Parquet file to each of the named tables under ``base_dir``."""
    for table, rows in tables.items():
        path = Path(base_dir, f"{table}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(table, rows), path / f"{uuid4().hex}.parquet")
    return str(base_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all tables with nulls, duplicates, ties, invalid values and skew (a third of postings share one ID)."""
    rng = random.Random(seed)
    vacancies = [_random_posting(rng) for _ in range(2400)]
    vacancies += [
        row | {"vacancy_id": 9000 + n, "dt": RUN_DATE - n * DAY}
        for n, row in enumerate(vacancies[:60] * 2)
    ]
    vacancies += [row | {"salary_to": 1.5} for row in vacancies[:40]]
    vacancies += [
        posting(7000 + n, "Java", skills=["Kotlin", "Java", "Git"], city_id=2)
        for n in range(40)
    ]
    vacancies += [
        posting(8000 + n, skills=["postgresq" if n else "postgres"]) for n in range(4)
    ]
    feed_lines = [_random_feed_line(rng, line_id) for line_id in range(300)]
    mart_rows = [_random_mart_row(rng) for _ in range(150)]
    phrases = [
        *(
            ("data engineer", None),
            ("java", "джава"),
            ("аналитик", "analyst"),
            ("аналитик данных", "analyst"),
        ),
        *(
            ("", None),
            (None, None),
            ("Data", "data-engineer"),
            ("go", "go"),
            ("c++", ".net"),
            (" developer", "  "),
        ),
    ]
    # Area 2 is nested in a city, 6 and 7 form a cycle, 4 has an unknown parent and city 9 is missing.
    parent_ids = {
        1: 10,
        2: 1,
        3: 6,
        4: 99,
        5: None,
        6: 7,
        7: 6,
        10: 11,
        11: 12,
        12: 13,
        13: None,
    }
    return {
        "vacancies": vacancies + rng.sample(vacancies, 100),
        "professions": [
            make_profession(n, *pair) for n, pair in enumerate(phrases, start=1)
        ],
        "vacancy_feed": feed_lines + rng.sample(feed_lines, 30),
        "collector_requests": [
            _random_request(rng, request_id) for request_id in range(60)
        ],
        "areas": [
            {"area_id": a, "parent_id": p, "name": f"area {a % 5}", "kind": "city"}
            for a, p in parent_ids.items()
        ],
        "currency_rates": [_random_exchange_rate(rng) for _ in range(80)],
        "metrics_mart": mart_rows + mart_rows[:20],
        "skills_mart": [
            row | {"city_id": rng.choice([1, 2, None])}
            for row in mart_rows[40:] + mart_rows[-20:]
        ],
        "profession_versions": [
            _random_profession_version(rng, version_id, phrases)
            for version_id in range(25)
        ],
    }


def _random_posting(rng: random.Random) -> dict:
    day = rng.choice(
        [
            FIRST_COLLECTED_DAY + rng.randrange(160) * DAY,
            RUN_DATE - rng.randrange(16) * DAY,
        ]
    )
    return {
        "vacancy_id": rng.choices([2**40, rng.randrange(900), None], [33, 62, 5])[0],
        "city_id": rng.choice([1, 1, 1, 2, 3, 4, 5, 9, None]),
        "profession_id": rng.choice([1, 2, 3, 99, None]),
        "profession": rng.choice(TITLES),
        "salary_currency": rng.choices(
            ["RUR", "USD", "EUR", "rur", None], [70, 10, 8, 4, 8]
        )[0],
        "salary_from": rng.choice(
            [10_000.0, 50_000.0, 50_000.5, 90_000.0, 30.0, 0.0, -0.0, -5.0, None]
        ),
        "salary_to": rng.choice(
            [10_000.0, 70_000.0, 110_000.0, 150_000.25, 4e6, 50.0, 0.0, None]
        ),
        "experience": rng.choice([*EXPERIENCE_LEVELS, "noexperience", "", None]),
        "schedule": rng.choice([*SCHEDULES, "remote ", None]),
        "skills": rng.choice(
            [None, *(rng.choices(SKILLS, k=size) for size in (0, 1, 3, 5, 8))]
        ),
        "dt": rng.choices(
            [day, date(1969, 12, 30), date(2042, 2, 2), None], [94, 1, 1, 4]
        )[0],
        "dt_t": rng.choice([day, day - 20 * DAY, None]),
        "loaded_at": midnight(day)
        + timedelta(hours=rng.choice([0, 23, 24, 30, 200, 900])),
    }


def _random_feed_line(rng: random.Random, line_id: int) -> dict:
    row = _random_posting(rng)
    fields = {name: row[name] for name in COLLECTED_POSTING.names if rng.random() < 0.9}
    corruptions = [
        {"city_id": "1"},
        {"dt": "2024-02-30"},
        {"skills": [1]},
        {"extra": {"vacancy_id": True}},
    ]
    fields |= rng.choice([{}, {}, {"shedule": "shift"}, rng.choice(corruptions)])
    text = json.dumps(fields, default=str, ensure_ascii=rng.random() < 0.5)
    payload = rng.choices(
        [text, text[:-1], text + text, f"[{text}]", "", None], [88, 3, 3, 2, 2, 2]
    )[0]
    received_at = NOON + timedelta(
        minutes=rng.choice([-1, 0, 30, 60, 61, 719, 750]),
        microseconds=rng.choice([0, 1]),
    )
    return make_feed_line(
        line_id,
        payload,
        request_id=rng.choice([3, rng.randrange(70), None]),
        received_at=received_at,
    )


def _random_request(rng: random.Random, request_id: int) -> dict:
    return request(
        request_id,
        profession=rng.choice(["java", "Java", "", None]),
        city_id=rng.randrange(6),
        requested_at=NOON + timedelta(minutes=rng.choice([0, 700])),
        status_code=rng.choice([200, 299, 199, 300, 500, None]),
    )


def _random_profession_version(
    rng: random.Random, version_id: int, phrases: list[tuple]
) -> dict:
    valid_from = FIRST_MART_RUN + rng.randrange(200) * DAY
    period = {
        "valid_from": valid_from,
        "valid_to": valid_from + rng.choice([0, 3, 7, 40, 90]) * DAY,
    }
    return {
        "version_id": version_id,
        **make_profession(rng.choice([1, 2, 3, 6, 99]), *rng.choice(phrases)),
        **period,
    }


def _random_exchange_rate(rng: random.Random) -> dict:
    return {
        "currency": rng.choice(["USD", "USD", "KZT", "RUR"]),
        "rate_date": date(2024, 2, 1) + rng.randrange(17) * WEEK,
        "rur_per_unit": rng.choice([88.5, 90.0, 93.25, 0.0, None]),
        "published_at": NOON + rng.randrange(2) * DAY,
    }


def _random_mart_row(rng: random.Random) -> dict:
    return make_mart_row(
        rng.choice([1, 3, 5, 99]),
        rng.choice(
            [FIRST_MART_RUN + rng.randrange(30) * WEEK, RUN_DATE, RUN_DATE - DAY]
        ),
        city_id=rng.choice([1, 2, 8]),
        cnt=rng.randrange(3),
        avg_salary=rng.choice([10.5, None]),
        name=rng.choice(["SQL", "sql", None]),
    )
