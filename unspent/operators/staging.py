"""Staging, current-version merges and the student dimension.

* ``stage_*`` keep every delivered row (repeats included) and add the UTC
  calendar date of the event; they feed the data checks.
* ``current_*`` keep the newest load of each key: the inputs of all models.
* ``student_dimension`` keeps students whose delivered rows all agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STUDENT_ATTRIBUTES = ("country_code", "acquisition_channel", "persona", "first_subject")


def stage_students(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.to_date("join_ts").alias("join_date"),
        "student_id",
        "join_ts",
        *STUDENT_ATTRIBUTES,
    )


def stage_payments(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.to_date("payment_ts").alias("payment_date"),
        "payment_id",
        "student_id",
        "payment_ts",
        "hours",
        "price_per_hour_usd",
    )


def stage_lessons(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.to_date("booking_ts").alias("booking_date"),
        "lesson_id",
        "student_id",
        "booking_ts",
        "hours_booked",
    )


def newest_by_key(raw: DataFrame, *key: str, version: str = "loaded_at") -> DataFrame:
    """One row per ``key``, of one or more columns: the row with the greatest ``version``.

    Rows equal in (key, version) are identical copies, so taking every column
    from its own ``max_by`` yields one consistent row.  Per-column ``max_by``
    keeps fixed-width aggregation buffers, so the aggregate is hash-based and
    combines map-side: a key with many re-deliveries never gathers its rows
    in one place.
    """
    others = [c for c in raw.columns if c not in (*key, version)]
    return raw.groupBy(*key).agg(
        *[F.max_by(c, version).alias(c) for c in others], F.max(version).alias(version)
    ).select(*key, *others, version)


def current_payments(raw: DataFrame) -> DataFrame:
    cur = newest_by_key(raw, "payment_id")
    return cur.select(
        "payment_id", "student_id", "payment_ts", "hours", "price_per_hour_usd", "loaded_at"
    )


def current_lessons(raw: DataFrame) -> DataFrame:
    cur = newest_by_key(raw, "lesson_id")
    return cur.select("lesson_id", "student_id", "booking_ts", "hours_booked", "loaded_at")


def _student_row() -> Column:
    return F.struct("join_ts", *STUDENT_ATTRIBUTES)


def student_dimension(raw_students: DataFrame) -> DataFrame:
    """One row per student whose delivered rows are all identical.

    A student with two different rows cannot be resolved (there is no load
    time) and is left out; ``check_unique`` reports it.  Equality is tested as
    min(row) <=> max(row) in one partial aggregate instead of a distinct.
    """
    agg = raw_students.groupBy("student_id").agg(
        F.min(_student_row()).alias("_lo"), F.max(_student_row()).alias("_hi")
    )
    return agg.where(F.col("_lo").eqNullSafe(F.col("_hi"))).select(
        "student_id", *[F.col(f"_lo.{c}").alias(c) for c in ("join_ts", *STUDENT_ATTRIBUTES)]
    )



def clean_student_text(students: DataFrame) -> DataFrame:
    """Student rows with text in one spelling, so that equal values compare equal.

    Campaign tags after the first ``|`` of a channel are cut, outer white space goes, countries
    become upper case (GB is written UK), the rest lower case, and empty text becomes NULL.
    """
    def trimmed(text: Column) -> Column:
        return F.btrim(text, F.lit(" \t\r\n"))

    country = F.upper(trimmed(F.col("country_code")))
    cleaned = {
        "country_code": F.when(country == "GB", "UK").otherwise(country),
        "acquisition_channel": F.lower(trimmed(F.substring_index("acquisition_channel", "|", 1))),
        "persona": F.lower(trimmed(F.col("persona"))),
        "first_subject": F.lower(trimmed(F.col("first_subject"))),
    }
    return students.select(
        "student_id", "join_ts", *[F.nullif(c, F.lit("")).alias(name) for name, c in cleaned.items()]
    )


def conformed_students(students: DataFrame) -> DataFrame:
    """One row per student: each cleaned attribute where all rows that give one agree.

    A column whose rows disagree is NULL and named in ``conflicts``.  Smallest and largest
    value tell both, so the aggregate combines map-side whatever a student's number of rows.
    """
    columns = ("join_ts", *STUDENT_ATTRIBUTES)
    bounds = clean_student_text(students).groupBy("student_id").agg(
        *[f(c).alias(f"_{f.__name__}_{c}") for c in columns for f in (F.min, F.max)]
    )

    def agree(c: str) -> Column:
        return F.col(f"_min_{c}") == F.col(f"_max_{c}")

    conflicts = F.array_compact(F.array(*[F.when(~agree(c), c) for c in sorted(columns)]))
    return bounds.select(
        "student_id",
        *[F.when(agree(c), F.col(f"_min_{c}")).alias(c) for c in columns],
        conflicts.alias("conflicts"),
    )


# Independent DuckDB statements of the staging queries, over the raw tables
# registered as views; used to cross-check the DataFrame plans.  Instants are
# normalised to naive UTC so dates do not depend on the connection's zone.
CURRENT_ROWS_SQL_CTE = """
current_payments AS (
    SELECT payment_id, student_id, timezone('UTC', payment_ts) AS payment_ts, hours,
           price_per_hour_usd, timezone('UTC', loaded_at) AS loaded_at
    FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
current_lessons AS (
    SELECT lesson_id, student_id, timezone('UTC', booking_ts) AS booking_ts, hours_booked,
           timezone('UTC', loaded_at) AS loaded_at
    FROM lessons
    QUALIFY row_number() OVER (PARTITION BY lesson_id ORDER BY loaded_at DESC) = 1
),
student_dimension AS (
    SELECT student_id, any_value(join_ts) AS join_ts, any_value(country_code) AS country_code,
           any_value(acquisition_channel) AS acquisition_channel, any_value(persona) AS persona,
           any_value(first_subject) AS first_subject
    FROM (SELECT DISTINCT student_id, timezone('UTC', join_ts) AS join_ts, country_code,
                 acquisition_channel, persona, first_subject FROM students)
    GROUP BY student_id
    HAVING count(*) = 1
)"""

CURRENT_PAYMENTS_SQL = f"WITH {CURRENT_ROWS_SQL_CTE}\nSELECT * FROM current_payments"
CURRENT_LESSONS_SQL = f"WITH {CURRENT_ROWS_SQL_CTE}\nSELECT * FROM current_lessons"
STUDENT_DIMENSION_SQL = f"WITH {CURRENT_ROWS_SQL_CTE}\nSELECT * FROM student_dimension"

STAGE_STUDENTS_SQL = """SELECT CAST(timezone('UTC', join_ts) AS DATE) AS join_date, student_id,
       timezone('UTC', join_ts) AS join_ts, country_code, acquisition_channel, persona,
       first_subject
FROM students"""
STAGE_PAYMENTS_SQL = """SELECT CAST(timezone('UTC', payment_ts) AS DATE) AS payment_date, payment_id,
       student_id, timezone('UTC', payment_ts) AS payment_ts, hours, price_per_hour_usd
FROM payments"""
STAGE_LESSONS_SQL = """SELECT CAST(timezone('UTC', booking_ts) AS DATE) AS booking_date, lesson_id,
       student_id, timezone('UTC', booking_ts) AS booking_ts, hours_booked
FROM lessons"""

# Independent DuckDB statement of the conformed students.
CONFORMED_STUDENTS_SQL = """WITH cleaned AS (
    SELECT student_id, join_ts,
           nullif(regexp_replace(upper(trim(country_code, e' \\t\\r\\n')), '^GB$', 'UK'), '') AS country_code,
           nullif(lower(trim(split_part(acquisition_channel, '|', 1), e' \\t\\r\\n')), '') AS acquisition_channel,
           nullif(lower(trim(persona, e' \\t\\r\\n')), '') AS persona,
           nullif(lower(trim(first_subject, e' \\t\\r\\n')), '') AS first_subject
    FROM students
)
SELECT student_id,
       CASE WHEN count(DISTINCT join_ts) = 1 THEN any_value(join_ts) END AS join_ts,
       CASE WHEN count(DISTINCT country_code) = 1 THEN any_value(country_code) END AS country_code,
       CASE WHEN count(DISTINCT acquisition_channel) = 1 THEN any_value(acquisition_channel) END
           AS acquisition_channel,
       CASE WHEN count(DISTINCT persona) = 1 THEN any_value(persona) END AS persona,
       CASE WHEN count(DISTINCT first_subject) = 1 THEN any_value(first_subject) END AS first_subject,
       list_filter([
           CASE WHEN count(DISTINCT acquisition_channel) > 1 THEN 'acquisition_channel' END,
           CASE WHEN count(DISTINCT country_code) > 1 THEN 'country_code' END,
           CASE WHEN count(DISTINCT first_subject) > 1 THEN 'first_subject' END,
           CASE WHEN count(DISTINCT join_ts) > 1 THEN 'join_ts' END,
           CASE WHEN count(DISTINCT persona) > 1 THEN 'persona' END
       ], lambda x: x IS NOT NULL) AS conflicts
FROM cleaned GROUP BY student_id"""
