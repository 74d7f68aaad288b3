"""Payment export files from the second billing source.

The exports arrive as text lines (``file_name, line_number, line``).  Line 1
of each file is its header; columns are bound by header name, never by
position, because some files reorder them or add a ``currency`` column.
Every data line is typed or set aside with a reason:

* ``bad_header``  -- the file's header lacks a required column, repeats a
  name or names an unknown one: every line of the file is rejected;
* ``field_count`` -- the line has more or fewer fields than the header;
* ``bad_value``   -- a field does not parse.

Splitting and parsing are built-in string functions, so the work stays in
the JVM and spreads over all lines; each line meets its file's header in one
join on ``file_name``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unspent.operators.staging import CURRENT_ROWS_SQL_CTE

REQUIRED = ("payment_id", "student_id", "payment_ts", "hours", "price_per_hour_usd")
OPTIONAL = ("currency",)

# \z is the very end of the text; $ would also match before a final carriage return.
INTEGER = r"^[+-]?[0-9]+\z"
TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
PRICE = r"^[0-9]+(\.[0-9]{0,4})?\z"

LINES_SCHEMA = "file_name string, line_number bigint, line string"

EXPORT_COLUMNS = (
    "file_name",
    "line_number",
    "payment_id",
    "student_id",
    "payment_ts",
    "hours",
    "price_per_hour_usd",
)


def _fields(line: Column) -> Column:
    """Fields of a line, split on commas outside quotes; quotes enclosing a whole field are removed.

    The pieces between quotes lie outside and inside quotes in turn, and hold no quote
    themselves.  So a quote followed by ``c`` can stand for a splitting comma and one
    followed by ``q`` for a quote of the line, whatever the text is.  An unclosed quote
    reaches to the end of the line.
    """
    pieces = F.split(line, '"', -1)
    marked = F.array_join(
        F.transform(
            pieces,
            lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit('"c'))).otherwise(piece),
        ),
        '"q',
    )
    return F.transform(
        F.transform(F.split(marked, '"c', -1), lambda f: F.replace(f, F.lit('"q'), F.lit('"'))),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.substring(f, F.lit(2), F.length(f) - 2),
        ).otherwise(f),
    )


def _headers(lines: DataFrame) -> DataFrame:
    """One row per file, however often its header was delivered: names and acceptability."""
    names = F.split(F.col("line"), ",", -1)
    allowed = F.array(*[F.lit(c) for c in REQUIRED + OPTIONAL])
    ok = (
        F.forall(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: F.array_contains(names, c))
        & (F.size(F.array_distinct(names)) == F.size(names))
        & F.forall(names, lambda n: F.array_contains(allowed, n))
    )
    first = lines.where(F.col("line_number") == 1).groupBy("file_name").agg(F.min("line").alias("line"))
    return first.select("file_name", names.alias("_header"), ok.alias("_header_ok"))


def _typed(fields: Column, header: Column) -> tuple[dict[str, Column], Column]:
    """Typed values bound by header name, and a flag that all of them parse."""
    def raw(name: str) -> Column:
        pos = F.array_position(header, name).cast("int")
        return F.when(pos > 0, F.try_element_at(fields, pos))

    values: dict[str, Column] = {}
    checks: list[Column] = []

    def integer(name: str) -> None:
        v = raw(name)
        parsed = F.when(v.rlike(INTEGER), v.try_cast("long"))
        values[name] = parsed
        checks.append((v == "") | parsed.isNotNull())

    for name in ("payment_id", "student_id", "hours"):
        integer(name)
    ts = raw("payment_ts")
    ts_parsed = F.when(ts.rlike(TIMESTAMP), F.try_to_timestamp(ts, F.lit(TIMESTAMP_FORMAT)))
    values["payment_ts"] = ts_parsed
    checks.append((ts == "") | ts_parsed.isNotNull())
    price = raw("price_per_hour_usd")
    price_parsed = F.when(price.rlike(PRICE), price.try_cast("decimal(12,4)"))
    values["price_per_hour_usd"] = price_parsed
    checks.append((price == "") | price_parsed.isNotNull())
    good = checks[0]
    for c in checks[1:]:
        good = good & c
    return values, good


def classify_lines(lines: DataFrame, header_lines: DataFrame | None = None) -> DataFrame:
    """Every line with its file's header, its typed values and a ``reason`` (NULL = good).

    ``_kind`` is 'header', 'empty' or 'data'.  ``header_lines`` holds the first lines of
    the files where they did not arrive together with ``lines``.
    """
    headers = _headers(lines if header_lines is None else header_lines)
    rows = lines.join(headers, on="file_name", how="left")
    fields = _fields(F.col("line"))
    rows = rows.withColumn("_fields", fields)
    values, parses = _typed(F.col("_fields"), F.col("_header"))
    kind = (
        F.when(F.col("line_number") == 1, "header")
        .when(F.col("line") == "", "empty")
        .otherwise("data")
    )
    reason = (
        F.when(~F.coalesce(F.col("_header_ok"), F.lit(False)), "bad_header")
        .when(F.col("_kind") != "data", F.lit(None).cast("string"))
        .when(F.size("_fields") != F.size("_header"), "field_count")
        .when(~parses, "bad_value")
    )
    return (
        rows.withColumn("_kind", kind)
        .withColumn("reason", reason)
        .select(
            "file_name",
            "line_number",
            "line",
            "_kind",
            "reason",
            *[values[c].alias(c) for c in REQUIRED],
        )
    )


def load_payment_csv(lines: DataFrame) -> DataFrame:
    """Typed payments from the good data lines; a line sent twice yields two rows."""
    return good_lines(classify_lines(lines))


def good_lines(classified: DataFrame) -> DataFrame:
    """The typed payments among classified lines."""
    return classified.where((F.col("_kind") == "data") & F.col("reason").isNull()).select(*EXPORT_COLUMNS)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """The unchanged text of rejected lines, with the reason."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_number", "line", "reason")


def payment_csv_rejects(lines: DataFrame) -> DataFrame:
    return rejected_lines(classify_lines(lines))


def merge_payment_sources(current_payments: DataFrame, exported: DataFrame) -> DataFrame:
    """One row per payment_id from both sources; the main billing source wins.

    Among export lines of one payment the greatest (file_name, line_number)
    wins, picked with ``max_by`` (combined map-side).
    """
    cols = ("student_id", "payment_ts", "hours", "price_per_hour_usd")
    newest = (
        exported.where(F.col("payment_id").isNotNull())
        .groupBy("payment_id")
        .agg(F.max_by(F.struct(*cols), F.struct("file_name", "line_number")).alias("_r"))
        .select("payment_id", *[F.col(f"_r.{c}").alias(c) for c in cols])
    )
    main = current_payments.select("payment_id", *cols)
    only_exported = newest.join(main.select("payment_id"), on="payment_id", how="left_anti")
    return main.withColumn("source", F.lit("payments")).unionByName(
        only_exported.withColumn("source", F.lit("export"))
    )


def payment_quarantine(current_payments: DataFrame, students: DataFrame) -> DataFrame:
    """Current payments that would give NULL or misleading breakage, with every reason."""
    known = students.select("student_id").distinct().withColumn("_known", F.lit(True))
    same = (
        current_payments.where(F.col("student_id").isNotNull() & F.col("payment_ts").isNotNull())
        .groupBy("student_id", "payment_ts")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select("student_id", "payment_ts", F.lit(True).alias("_same"))
    )
    rows = current_payments.join(known, on="student_id", how="left").join(
        same, on=["student_id", "payment_ts"], how="left"
    )
    codes = [
        ("null_student", F.col("student_id").isNull()),
        ("unknown_student", F.col("student_id").isNotNull() & F.col("_known").isNull()),
        ("null_time", F.col("payment_ts").isNull()),
        ("null_hours", F.col("hours").isNull()),
        ("non_positive_hours", F.col("hours") <= 0),
        ("null_price", F.col("price_per_hour_usd").isNull()),
        ("non_positive_price", F.col("price_per_hour_usd") <= 0),
        ("same_instant", F.coalesce(F.col("_same"), F.lit(False))),
    ]
    found = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(code)) for code, cond in codes]), lambda c: c.isNotNull())
    )
    return rows.select("payment_id", found.alias("reasons")).where(F.size("reasons") > 0)


# Independent DuckDB statement of the payment quarantine over the raw tables.
PAYMENT_QUARANTINE_SQL = """WITH current_payments AS (
    SELECT * FROM payments
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC) = 1
),
flagged AS (
    SELECT p.payment_id,
           list_sort(list_filter([
               CASE WHEN p.student_id IS NULL THEN 'null_student' END,
               CASE WHEN p.student_id IS NOT NULL
                     AND p.student_id NOT IN (SELECT student_id FROM students) THEN 'unknown_student' END,
               CASE WHEN p.payment_ts IS NULL THEN 'null_time' END,
               CASE WHEN p.hours IS NULL THEN 'null_hours' END,
               CASE WHEN p.hours <= 0 THEN 'non_positive_hours' END,
               CASE WHEN p.price_per_hour_usd IS NULL THEN 'null_price' END,
               CASE WHEN p.price_per_hour_usd <= 0 THEN 'non_positive_price' END,
               CASE WHEN p.student_id IS NOT NULL AND p.payment_ts IS NOT NULL
                     AND count(*) OVER (PARTITION BY p.student_id, p.payment_ts) > 1
                    THEN 'same_instant' END
           ], lambda x: x IS NOT NULL)) AS reasons
    FROM current_payments p
)
SELECT payment_id, reasons FROM flagged WHERE len(reasons) > 0"""


# Independent DuckDB statements of the export load: fields are extracted with
# a quote-aware pattern instead of a split, then bound by header position.
EXPORT_LINES_SQL_CTE = r"""
headers AS (
    SELECT file_name, string_split(line, ',') AS header
    FROM payment_csv_lines WHERE line_number = 1
),
header_ok AS (
    SELECT file_name, header,
           list_has_all(header, ['payment_id', 'student_id', 'payment_ts', 'hours',
                                 'price_per_hour_usd'])
           AND len(list_distinct(header)) = len(header)
           AND list_has_all(['payment_id', 'student_id', 'payment_ts', 'hours',
                             'price_per_hour_usd', 'currency'], header) AS ok
    FROM headers
),
fields AS (
    SELECT l.file_name, l.line_number, l.line, h.header, COALESCE(h.ok, false) AS ok,
           list_transform(regexp_extract_all(l.line, '(?:^|,)("[^"]*"|[^,]*)', 1),
                          lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"')
                                              AND ends_with(f, '"')
                                         THEN f[2:length(f) - 1] ELSE f END) AS f
    FROM payment_csv_lines l LEFT JOIN header_ok h USING (file_name)
),
bound AS (
    SELECT *,
           f[list_position(header, 'payment_id')] AS v_id,
           f[list_position(header, 'student_id')] AS v_student,
           f[list_position(header, 'payment_ts')] AS v_ts,
           f[list_position(header, 'hours')] AS v_hours,
           f[list_position(header, 'price_per_hour_usd')] AS v_price
    FROM fields
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(v_id, '[+-]?[0-9]+') THEN TRY_CAST(v_id AS BIGINT) END AS payment_id,
           CASE WHEN regexp_full_match(v_student, '[+-]?[0-9]+') THEN TRY_CAST(v_student AS BIGINT) END AS student_id,
           CASE WHEN regexp_full_match(v_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}[.][0-9]{3}')
                THEN try_strptime(v_ts, '%Y-%m-%d %H:%M:%S.%g') END AS payment_ts,
           CASE WHEN regexp_full_match(v_hours, '[+-]?[0-9]+') THEN TRY_CAST(v_hours AS BIGINT) END AS hours,
           CASE WHEN regexp_full_match(v_price, '[0-9]+([.][0-9]{0,4})?')
                THEN TRY_CAST(v_price AS DECIMAL(12, 4)) END AS price_per_hour_usd
    FROM bound
),
classified AS (
    SELECT *,
           CASE WHEN NOT ok THEN 'bad_header'
                WHEN line_number = 1 OR line = '' THEN NULL
                WHEN len(f) <> len(header) THEN 'field_count'
                WHEN (v_id <> '' AND payment_id IS NULL) OR (v_student <> '' AND student_id IS NULL)
                  OR (v_ts <> '' AND payment_ts IS NULL) OR (v_hours <> '' AND hours IS NULL)
                  OR (v_price <> '' AND price_per_hour_usd IS NULL) THEN 'bad_value'
           END AS reason
    FROM typed
)"""

LOAD_PAYMENT_CSV_SQL = f"""WITH {EXPORT_LINES_SQL_CTE}
SELECT file_name, line_number, payment_id, student_id, payment_ts, hours, price_per_hour_usd
FROM classified WHERE reason IS NULL AND line_number <> 1 AND line <> ''"""

PAYMENT_CSV_REJECTS_SQL = f"""WITH {EXPORT_LINES_SQL_CTE}
SELECT file_name, line_number, line, reason FROM classified WHERE reason IS NOT NULL"""

MERGE_PAYMENT_SOURCES_SQL = f"""WITH {CURRENT_ROWS_SQL_CTE},{EXPORT_LINES_SQL_CTE},
exported AS (
    SELECT * FROM classified
    WHERE reason IS NULL AND line_number <> 1 AND line <> '' AND payment_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY file_name DESC, line_number DESC) = 1
)
SELECT payment_id, student_id, payment_ts, hours, price_per_hour_usd, 'payments' AS source
FROM current_payments
UNION ALL
SELECT payment_id, student_id, payment_ts, hours, price_per_hour_usd, 'export'
FROM exported WHERE payment_id NOT IN (SELECT payment_id FROM current_payments)"""
