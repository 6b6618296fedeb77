"""Employee database: profiles, top salaries, title status and publishing.

Jobs marked "database" read and write through JDBC with connection
settings supplied by the caller.  Reads of large tables are split into
parallel ranges of ``emp_no``.  The open-ended end date 9999-01-01 marks a
salary or title still in force; anything else -- a past date, a future date
or NULL -- counts as ended.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.expressions import equals_date, first_match
from campusflow.operators.history import add_nearest
from campusflow.operators.relational import top_k
from campusflow.operators.sketches import approx_quantiles
from campusflow.session import run_dir, unique_name
from campusflow.sources.catalog import save_external_table, temp_view
from campusflow.sources.files import read_parquet, write_csv, write_parquet
from campusflow.sources.jdbc import (JdbcConnection, TableExistsError, describe_table,
                                     quote_column, read_query, read_table,
                                     sql_string_literal, write_table,
                                     write_table_guarded)
from campusflow.sources.schemas import describe_schema
from campusflow.sources.tables import load_table

log = logging.getLogger(__name__)

OPEN_END = "9999-01-01"

TITLE_COLUMN_TYPES = "title VARCHAR(64)"


@dataclass(frozen=True)
class DbRead:
    """How to split a database scan: a numeric column and a partition count."""

    partition_column: str | None = "emp_no"
    num_partitions: int = 8


# ---- database jobs -------------------------------------------------------------

def employees_profile(spark: SparkSession, conn: JdbcConnection,
                      table: str = "employees", split: DbRead = DbRead()) -> DataFrame:
    """Columns and row count of a database table, one row per column.

    The count runs over the parallel range scan and fetches no columns.
    """
    df = read_table(spark, conn, table, split.partition_column, split.num_partitions)
    rows = df.count()
    return (describe_schema(spark, df.schema)
            .select("position", "column_name", "data_type",
                    F.lit(rows).cast("bigint").alias("row_count")))


def highest_salaries(salaries: DataFrame, k: int = 10000) -> DataFrame:
    """The k highest salary rows; ties broken by emp_no, then from_date."""
    return top_k(salaries, k, [F.desc("salary"), F.asc("emp_no"), F.asc("from_date")])


def top_salaries_export(spark: SparkSession, conn: JdbcConnection, csv_dir: str,
                        k: int = 10000, table: str = "salaries",
                        target: str = "aces", split: DbRead = DbRead()) -> DataFrame:
    """The k highest salary rows, to database table ``target`` and Snappy CSV.

    The ranking is computed once and saved, so both sinks and the returned
    rows are the same set even though the scan is split across tasks.
    """
    salaries = read_table(spark, conn, table, split.partition_column, split.num_partitions)
    staged = f"{csv_dir}/_ranked"
    write_parquet(highest_salaries(salaries, k), staged)
    ranked = read_parquet(spark, staged)
    write_table(ranked, conn, target, mode="overwrite")
    write_csv(ranked, f"{csv_dir}/csv", compression="snappy")
    return ranked.orderBy(F.desc("salary"), F.asc("emp_no"), F.asc("from_date"))


DB_TABLES = ("employees", "salaries", "titles")


def employee_db_offload(spark: SparkSession, conn: JdbcConnection, out_dir: str,
                        split: DbRead = DbRead()) -> DataFrame:
    """Copy the employee database to Parquet and account for every row.

    Each table goes to ``out_dir/<table>``; salary and title rows whose
    ``emp_no`` is no employee's go to ``out_dir/quarantine/<table>``.  A rerun
    replaces both.  Every table is read from the database once, into a scratch
    copy, so that a change during the run can't lose or repeat a row.  Returns
    the rows read, written and rejected per table, counted in what was stored.
    """
    scratch = run_dir(spark, "employee-db")
    copies = {}
    for name in DB_TABLES:
        write_parquet(read_table(spark, conn, name, split.partition_column, split.num_partitions),
                      f"{scratch}/{name}")
        copies[name] = read_parquet(spark, f"{scratch}/{name}")
    known = copies["employees"].select("emp_no")
    report = []
    for name, copy in copies.items():
        kept, rejected = (copy, copy.limit(0)) if name == "employees" else (
            copy.join(known, "emp_no", "left_semi"), copy.join(known, "emp_no", "left_anti"))
        stored = []
        for rows, folder in ((kept, f"{out_dir}/{name}"), (rejected, f"{out_dir}/quarantine/{name}")):
            write_parquet(rows, folder)
            stored.append(read_parquet(spark, folder, copy.schema).count())
        report.append((name, copy.count(), *stored))
    return spark.createDataFrame(
        report, "table_name STRING, rows_read BIGINT, rows_written BIGINT, rows_rejected BIGINT")


def title_holders(spark: SparkSession, conn: JdbcConnection,
                  title: str = "Senior Engineer", table: str = "titles",
                  split: DbRead = DbRead()) -> DataFrame:
    """Rows of exactly one title.

    The database filters first.  Many databases ignore trailing spaces or case
    when they compare, so the title's bytes are compared again here.
    """
    cols = ", ".join(quote_column(spark, conn, c) for c in ("emp_no", "title", "from_date", "to_date"))
    sql = (f"SELECT {cols} FROM {table} "
           f"WHERE {quote_column(spark, conn, 'title')} = {sql_string_literal(title)}")
    held = read_query(spark, conn, sql, split.partition_column, split.num_partitions)
    return held.where(F.col("title").cast("binary") == F.lit(title).cast("binary"))


def label_status(titles: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    """Label each spell ``current`` (ends at ``open_end``) or ``left``."""
    status = first_match([(equals_date("to_date", open_end), "current")], "left")
    return titles.select("emp_no", "title", "from_date", "to_date", status.alias("status"))


def title_status(spark: SparkSession, conn: JdbcConnection,
                 title: str = "Senior Engineer", open_end: str = OPEN_END,
                 table: str = "titles", split: DbRead = DbRead()) -> DataFrame:
    """Holders of one title, each spell labelled current or left."""
    return label_status(title_holders(spark, conn, title, table, split), open_end)


def title_status_counts(spark: SparkSession, conn: JdbcConnection,
                        title: str = "Senior Engineer", open_end: str = OPEN_END,
                        table: str = "titles", split: DbRead = DbRead()) -> DataFrame:
    """Number of spells per status for one title."""
    return title_status(spark, conn, title, open_end, table, split).groupBy("status").count()


LEAVER_TABLES = ("left_table", "left_tempview", "left_df")


def publish_leavers(spark: SparkSession, conn: JdbcConnection, table_path: str,
                    title: str = "Senior Engineer", open_end: str = OPEN_END,
                    table: str = "titles", database: str = "campusflow",
                    split: DbRead = DbRead()) -> DataFrame:
    """Publish the ``left`` spells through a saved table, a view and a frame.

    The rows go to an external table stored at ``table_path``; the saved
    table, a temporary view over it and the frame itself are each written to
    the database (tables ``left_table``, ``left_tempview``, ``left_df``),
    replacing earlier tables.  Returns the published rows.
    """
    leavers = (title_status(spark, conn, title, open_end, table, split)
               .where(F.col("status") == "left").drop("status"))
    saved = save_external_table(leavers, unique_name("leavers"), table_path, database)
    frame = spark.table(saved)
    view = temp_view(frame, unique_name("leavers_view"))
    write_table(spark.table(saved), conn, LEAVER_TABLES[0],
                column_types=TITLE_COLUMN_TYPES)
    write_table(spark.table(view), conn, LEAVER_TABLES[1],
                column_types=TITLE_COLUMN_TYPES)
    write_table(frame, conn, LEAVER_TABLES[2], column_types=TITLE_COLUMN_TYPES)
    return frame


def guarded_db_write(spark: SparkSession, conn: JdbcConnection, rows: DataFrame,
                     target: str = "left_df") -> DataFrame:
    """Try to write ``rows`` to an existing table in a mode that must refuse.

    The refusal is logged and the table read back; raises if the table
    changed or the write was not refused.
    """
    before = read_table(spark, conn, target, None, None)
    snapshot_dir = run_dir(spark, "guarded-before")
    write_parquet(before, snapshot_dir)
    snapshot = read_parquet(spark, snapshot_dir)
    try:
        write_table_guarded(rows, conn, target, column_types=TITLE_COLUMN_TYPES)
    except TableExistsError as err:
        log.warning("guarded write refused: %s", err)
    else:
        raise RuntimeError(f"write to existing table {target} was not refused")
    after = read_table(spark, conn, target, None, None)
    # Equal row counts and an empty multiset difference in one direction
    # prove the two tables hold the same rows; one comparison suffices.
    changed = (after.count() != snapshot.count()
               or not snapshot.exceptAll(after).isEmpty())
    if changed:
        raise RuntimeError(f"table {target} changed during a refused write")
    return after


def db_table_describe(spark: SparkSession, conn: JdbcConnection,
                      table: str = "aces") -> DataFrame:
    """Columns of a database table, with the types the database reports."""
    return describe_table(spark, conn, table)


# ---- jobs over a data folder ---------------------------------------------------

def in_force(df: DataFrame, open_end: str = OPEN_END) -> DataFrame:
    return df.where(equals_date("to_date", open_end))


def pay_with_titles(salaries: DataFrame, titles: DataFrame) -> DataFrame:
    """Each salary row with every title held during at least one of its days.

    Periods leave out their end date; a title without one has not ended.
    Salary rows without a title keep their own dates.
    """
    pay = salaries.select("emp_no", F.col("from_date").alias("salary_from"), "salary",
                          F.col("to_date").alias("salary_to"))
    held = titles.select(F.col("emp_no").alias("holder"), "title",
                         F.col("from_date").alias("title_from"), F.col("to_date").alias("title_to"))
    # greatest and least skip NULLs, which is right for open ends and missing titles.
    start, end = F.greatest("salary_from", "title_from"), F.least("salary_to", "title_to")
    return (pay.join(held, (F.col("emp_no") == F.col("holder")) & (start < end), "left")
            .select("emp_no", "salary_from", "title", "title_from", "salary",
                    start.alias("valid_from"), end.alias("valid_to")))


def pay_history_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who earned what in which job and when."""
    return pay_with_titles(load_table(spark, data_dir, "salaries"),
                           load_table(spark, data_dir, "titles"))


def pay_at_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each employee earned when a title began, and after the next pay change."""
    titles = load_table(spark, data_dir, "titles").select("emp_no", "title", "from_date")
    return add_nearest(titles, load_table(spark, data_dir, "salaries"), "emp_no", "from_date",
                       before={"salary": F.col("salary"), "paid_since": F.col("from_date")},
                       after={"next_salary": F.col("salary")})


def current_salaries(spark: SparkSession, data_dir: str, open_end: str = OPEN_END) -> DataFrame:
    """Salary rows still in force."""
    return in_force(load_table(spark, data_dir, "salaries"), open_end).select(
        "emp_no", "salary", "from_date")


def salary_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, minimum and maximum salary per starting year."""
    return (load_table(spark, data_dir, "salaries")
            .groupBy(F.year("from_date").alias("year"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").alias("avg_salary"),
                 F.min("salary").alias("min_salary"), F.max("salary").alias("max_salary")))


def current_title_counts(spark: SparkSession, data_dir: str,
                         open_end: str = OPEN_END) -> DataFrame:
    """Title spells still held, per title as stored."""
    return (in_force(load_table(spark, data_dir, "titles"), open_end)
            .groupBy("title").agg(F.count(F.lit(1)).alias("holders")))


def hires_by_year_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employees hired per year and gender."""
    return (load_table(spark, data_dir, "employees")
            .groupBy(F.year("hire_date").alias("hire_year"), "gender")
            .agg(F.count(F.lit(1)).alias("hires")))


def salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the salaries in force."""
    q = approx_quantiles("salary", [0.25, 0.5, 0.75], accuracy=100000)
    return (in_force(load_table(spark, data_dir, "salaries")).agg(q.alias("_q"))
            .select(F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def latest_salary_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's most recent salary row, and whether it is still paid."""
    salaries = load_table(spark, data_dir, "salaries")
    latest = (salaries.groupBy("emp_no")
              .agg(F.max_by(F.struct("salary", "from_date", "to_date"), "from_date")
                   .alias("_r")))
    return latest.select("emp_no", "_r.salary", "_r.from_date", "_r.to_date",
                         equals_date("_r.to_date", OPEN_END).alias("still_paid"))


# Salary bands, upper bounds exclusive.
SALARY_BANDS = ((50000, "Under 50k"), (75000, "50k-75k"), (100000, "75k-100k"))


def salary_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary rows in force per salary band, with their mean salary."""
    band = first_match([(F.col("salary") < b, label) for b, label in SALARY_BANDS],
                       "100k and over")
    return (in_force(load_table(spark, data_dir, "salaries"))
            .groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("salary").alias("avg_salary")))


# ---- expected results as SQL, over views employees, salaries, titles ------------------------

PAY_HISTORY_WITH_TITLES_SQL = """
SELECT s.emp_no, s.from_date AS salary_from, t.title, t.from_date AS title_from, s.salary,
       CASE WHEN t.from_date > s.from_date THEN t.from_date ELSE s.from_date END AS valid_from,
       CASE WHEN t.to_date < s.to_date THEN t.to_date ELSE s.to_date END AS valid_to
FROM salaries s LEFT JOIN titles t
  ON t.emp_no = s.emp_no AND s.from_date < s.to_date AND t.from_date < s.to_date
 AND (t.to_date IS NULL OR (s.from_date < t.to_date AND t.from_date < t.to_date))
"""

PAY_AT_PROMOTION_SQL = """
SELECT t.emp_no, t.title, t.from_date, b.salary, b.from_date AS paid_since, a.salary AS next_salary
FROM titles t
ASOF LEFT JOIN salaries b ON t.emp_no = b.emp_no AND t.from_date >= b.from_date
ASOF LEFT JOIN salaries a ON t.emp_no = a.emp_no AND t.from_date < a.from_date
"""

EMPLOYEE_DB_OFFLOAD_SQL = """
SELECT 'employees' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, 0 AS rows_rejected
FROM employees
UNION ALL
SELECT 'salaries', COUNT(*), COUNT(e.emp_no), COUNT(*) - COUNT(e.emp_no)
FROM salaries LEFT JOIN employees e USING (emp_no)
UNION ALL
SELECT 'titles', COUNT(*), COUNT(e.emp_no), COUNT(*) - COUNT(e.emp_no)
FROM titles LEFT JOIN employees e USING (emp_no)
"""

EMPLOYEES_PROFILE_SQL = """
SELECT position, column_name, data_type, (SELECT COUNT(*) FROM employees) AS row_count
FROM (VALUES (1, 'emp_no', 'bigint'), (2, 'birth_date', 'date'),
             (3, 'first_name', 'string'), (4, 'last_name', 'string'),
             (5, 'gender', 'string'), (6, 'hire_date', 'date'))
     AS t(position, column_name, data_type)
"""

TOP_SALARIES_EXPORT_SQL = """
SELECT emp_no, salary, from_date, to_date FROM salaries
ORDER BY salary DESC, emp_no, from_date LIMIT 10000
"""

TITLE_STATUS_SQL = """
SELECT emp_no, title, from_date, to_date,
       CASE WHEN to_date = DATE '9999-01-01' THEN 'current' ELSE 'left' END AS status
FROM titles WHERE title = 'Senior Engineer'
"""

TITLE_STATUS_COUNTS_SQL = """
SELECT CASE WHEN to_date = DATE '9999-01-01' THEN 'current' ELSE 'left' END AS status,
       COUNT(*) AS count
FROM titles WHERE title = 'Senior Engineer' GROUP BY 1
"""

PUBLISH_LEAVERS_SQL = """
SELECT emp_no, title, from_date, to_date FROM titles
WHERE title = 'Senior Engineer' AND to_date IS DISTINCT FROM DATE '9999-01-01'
"""

CURRENT_SALARIES_SQL = """
SELECT emp_no, salary, from_date FROM salaries WHERE to_date = DATE '9999-01-01'
"""

SALARY_STATS_BY_YEAR_SQL = """
SELECT CAST(year(from_date) AS INTEGER) AS year, COUNT(*) AS rows,
       AVG(salary) AS avg_salary, MIN(salary) AS min_salary, MAX(salary) AS max_salary
FROM salaries GROUP BY 1
"""

CURRENT_TITLE_COUNTS_SQL = """
SELECT title, COUNT(*) AS holders FROM titles WHERE to_date = DATE '9999-01-01'
GROUP BY title
"""

HIRES_BY_YEAR_GENDER_SQL = """
SELECT CAST(year(hire_date) AS INTEGER) AS hire_year, gender, COUNT(*) AS hires
FROM employees GROUP BY 1, 2
"""

LATEST_SALARY_PER_EMPLOYEE_SQL = """
SELECT emp_no, salary, from_date, to_date, to_date = DATE '9999-01-01' AS still_paid
FROM (SELECT *, row_number() OVER (PARTITION BY emp_no ORDER BY from_date DESC) AS rn
      FROM salaries) WHERE rn = 1
"""

SALARY_BAND_COUNTS_SQL = """
SELECT CASE WHEN salary < 50000 THEN 'Under 50k' WHEN salary < 75000 THEN '50k-75k'
            WHEN salary < 100000 THEN '75k-100k' ELSE '100k and over' END AS band,
       COUNT(*) AS rows, AVG(salary) AS avg_salary
FROM salaries WHERE to_date = DATE '9999-01-01' GROUP BY 1
"""
