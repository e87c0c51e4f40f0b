"""Customer quality: CSV lines plus a schema file -> cleaned, typed, rule-checked customers.

The input is raw CSV lines with their file name and line number (``customer_csv`` shape:
``line_id, file_name, line_no, value``) or CSV files on disk. Each file's first line is a
header. Fields bind by position to the names of the schema file; five of them are
numbers. Every step is a column expression, so a line is parsed, cleaned, cast, rounded
and judged inside one task with no shuffle; only the reports group.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldline.functions.csvtext import split_plain, split_quoted
from fieldline.functions.email import is_valid_email
from fieldline.functions.numbers import parse_number, round_half_even_columns
from fieldline.functions.text import clean_field, null_if_token, strip_whitespace
from fieldline.operators.difference import changed_rows
from fieldline.operators.lookup import computed_once
from fieldline.operators.quality import Rule, RuleViolation, annotate
from fieldline.operators.ranks import global_rank
from fieldline.session import materialize, run_instant, work_path
from fieldline.sinks.files import json_line, list_files, move_path, path_exists, remove_own_path, write_marker
from fieldline.sources.files import read_csv_lines, read_schema_file, schema_names_from_table
from fieldline.sources.tables import read_table

# The numeric fields of a customer, parsed to doubles and rounded to three places.
NUMERIC_FIELDS = (
    "avg_session_length",
    "time_on_app",
    "time_on_website",
    "length_of_membership",
    "yearly_amount_spent",
)
# The four usage figures that explain the yearly spend.
USAGE_FIELDS = NUMERIC_FIELDS[:4]
EMAIL_ERROR = "email id is not correct"
ROUND_PLACES = 3
# Share of a sum's terms that the rounding of a fit may leave as a difference.
ROUNDING_SHARE = 1e-9

LINE_KEYS = ("line_id", "file_name", "line_no")


def schema_names(spark: SparkSession, data_dir: str) -> list[str]:
    """Field names in position order from the ``csv_schema`` table."""
    return schema_names_from_table(read_table(spark, data_dir, "csv_schema"))


def customer_lines(spark: SparkSession, data_dir: str, table: str = "customer_csv") -> DataFrame:
    return read_table(spark, data_dir, table, ["line_id", "file_name", "line_no", "value"])


def data_lines(lines: DataFrame) -> DataFrame:
    """Drop the header: line 1 of each file. Blank lines and lines equal to a header stay."""
    return lines.where(F.col("line_no") != 1)


def _field_rows(lines: DataFrame, fields: Column) -> DataFrame:
    return data_lines(lines).select("line_id", F.posexplode(fields).alias("pos", "raw")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("position"), "raw"
    )


def plain_fields(lines: DataFrame) -> DataFrame:
    """Data lines split at every comma (quotes do not protect commas)."""
    return data_lines(lines).select("line_id", split_plain("value").alias("fields"))


def null_token_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and plain-split field: raw text and its null-token value."""
    return _field_rows(lines, split_plain("value")).withColumn("value", null_if_token("raw"))


def cleaned_fields(lines: DataFrame) -> DataFrame:
    """One row per data line and plain-split field: raw text and its cleaned value."""
    return _field_rows(lines, split_plain("value")).withColumn("value", clean_field("raw"))


def bound_fields(lines: DataFrame, names: Sequence[str], quoted: bool = True, headers: bool = True) -> DataFrame:
    """Data lines split into fields and bound by position to ``names``; extras dropped.

    Keeps the line keys present (``line_id, file_name, line_no``), adds ``field_count``
    and one raw text column per name (null where the line has too few fields). With
    ``headers=False`` the lines hold no header rows (the reader already dropped them).
    """
    keys = [k for k in LINE_KEYS if k in lines.columns]
    fields = split_quoted("value") if quoted else split_plain("value")
    source = data_lines(lines) if headers else lines
    df = source.select(*keys, fields.alias("_fields"))
    return df.select(
        *keys,
        F.size("_fields").cast("int").alias("field_count"),
        *[F.get("_fields", i).alias(name) for i, name in enumerate(names)],
    )


def customer_records(
    lines: DataFrame,
    names: Sequence[str],
    quoted: bool = True,
    numeric: Sequence[str] = NUMERIC_FIELDS,
    email_field: str = "email",
    places: int = ROUND_PLACES,
    headers: bool = True,
) -> DataFrame:
    """Cleaned, typed customer rows with ``error`` and ``rule`` of the first broken rule.

    Rules, in order: fewer fields than names, a null field, an unparsable number, a bad
    e-mail. Numbers that cannot be parsed are null; good numbers are rounded.
    """
    bound = bound_fields(lines, names, quoted, headers)
    keys = [k for k in LINE_KEYS if k in bound.columns]
    cleaned = bound.select(
        *keys, "field_count", *[clean_field(name).alias(name) for name in names]
    )
    parsed = cleaned.select(
        *keys,
        "field_count",
        *[parse_number(name).alias(f"_num_{name}") if name in numeric else F.col(name) for name in names],
        *[F.col(name).alias(f"_text_{name}") for name in numeric],
    )
    n = len(names)
    # Rules look at the parsed numbers, not the rounded ones, so a filter on ``error``
    # is pushed below the rounding stages without copying them into the filter.
    rules = [
        Rule("field_count", F.col("field_count") >= n, f"expected {n} fields, found fewer"),
        Rule("null_field", ~_any([F.col(f"_text_{c}" if c in numeric else c).isNull() for c in names]),
             "a field is null or a null token"),
        Rule("bad_number", ~_any([F.col(f"_num_{c}").isNull() for c in numeric]), "a numeric field is not a number"),
        Rule("bad_email", is_valid_email(email_field), EMAIL_ERROR),
    ]
    judged = computed_once(annotate(parsed, rules, error_col="error", rule_col="rule"))
    out = round_half_even_columns(
        judged.select(
            *keys, "field_count",
            *[F.col(f"_num_{name}").alias(name) if name in numeric else F.col(name) for name in names],
            "error", "rule",
        ),
        [name for name in names if name in numeric],
        places,
    )
    return out


def _any(conds: Sequence[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | c
    return out


def _records(spark: SparkSession, data_dir: str, quoted: bool = True) -> tuple[DataFrame, list[str]]:
    names = schema_names(spark, data_dir)
    return customer_records(customer_lines(spark, data_dir), names, quoted=quoted), names


def accepted_rows(records: DataFrame, names: Sequence[str]) -> DataFrame:
    return records.where(F.col("error").isNull()).select(*names)


def rejected_rows(records: DataFrame, names: Sequence[str], run_date: _dt.date) -> DataFrame:
    return records.where(F.col("error").isNotNull()).select(
        *names, "error", F.lit(run_date).cast("date").alias("date_inserted")
    )


def customer_schema(names: Sequence[str], numeric: Sequence[str] = NUMERIC_FIELDS) -> T.StructType:
    return T.StructType(
        [T.StructField(n, T.DoubleType() if n in numeric else T.StringType()) for n in names]
    )


def reject_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType(
        customer_schema(names).fields
        + [T.StructField("error", T.StringType()), T.StructField("date_inserted", T.DateType())]
    )


# ---------------------------------------------------------------------------------------
# Jobs that write: accepted JSON lines and a dead-letter folder, from one pass.


def write_quality_outputs(
    spark: SparkSession,
    records: DataFrame,
    names: Sequence[str],
    output_dir: str,
    run_date: _dt.date,
    fatal_rules: Sequence[str] = (),
) -> tuple[str, str]:
    """Write ``good-outputs`` and ``bad-outputs`` JSON lines below ``output_dir`` in one pass.

    Rows breaking a rule in ``fatal_rules`` abort the job: the pass is written to a
    staging folder first, and when any fatal row shows up there the staging folder is
    removed and ``RuleViolation`` raised, so nothing reaches the outputs.
    """
    output_dir = output_dir.rstrip("/")
    staging = f"{output_dir}/_staging-{_dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    good = json_line({n: F.col(n) for n in names})
    bad = json_line(
        {**{n: F.col(n) for n in names}, "error": F.col("error"), "date_inserted": F.lit(run_date).cast("date")}
    )
    route = (
        F.when(F.col("error").isNull(), F.lit("good"))
        .when(F.col("rule").isin(*fatal_rules) if fatal_rules else F.lit(False), F.lit("fatal"))
        .otherwise(F.lit("bad"))
    )
    line = F.when(F.col("error").isNull(), good).otherwise(bad)
    (
        records.select(line.alias("value"), route.alias("route"))
        .write.partitionBy("route")
        .text(staging)
    )
    if path_exists(spark, f"{staging}/route=fatal"):
        fatal = spark.read.text(f"{staging}/route=fatal").limit(1).collect()
        remove_own_path(spark, staging)
        detail = fatal[0][0] if fatal else ""
        raise RuleViolation(f"customer data breaks a required rule: {detail}")
    good_dir, bad_dir = f"{output_dir}/good-outputs", f"{output_dir}/bad-outputs"
    for route_name, target in (("good", good_dir), ("bad", bad_dir)):
        src = f"{staging}/route={route_name}"
        if path_exists(spark, src):
            move_path(spark, src, target)
        else:
            spark.createDataFrame([], "value STRING").write.text(target)
    remove_own_path(spark, staging)
    return good_dir, bad_dir


def read_outputs(spark: SparkSession, good_dir: str, bad_dir: str, names: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    good = spark.read.schema(customer_schema(names)).json(good_dir)
    bad = spark.read.schema(reject_schema(names)).json(bad_dir)
    return good, bad


def customer_quality_job(
    spark: SparkSession,
    input_path: str | Sequence[str],
    schema_path: str,
    output_dir: str,
    as_of: _dt.datetime | None = None,
) -> tuple[str, str]:
    """The customer quality job over CSV files: plain comma split, stopping at broken fields.

    A line with too few fields, a null field or an unparsable number fails the run and
    nothing is written; lines with a bad e-mail go to ``bad-outputs`` with the error and
    the run date; all others go to ``good-outputs``. Arguments: input path(s), schema
    file, output folder.
    """
    names = read_schema_file(spark, schema_path)
    lines = read_csv_lines(spark, input_path)
    records = customer_records(lines, names, quoted=False, headers=False)
    return write_quality_outputs(
        spark, records, names, output_dir, run_instant(as_of).date(),
        fatal_rules=("field_count", "null_field", "bad_number"),
    )


def customer_quality_tables_job(
    spark: SparkSession,
    lines: DataFrame,
    names: Sequence[str],
    output_dir: str,
    quoted: bool,
    as_of: _dt.datetime | None = None,
) -> tuple[str, str]:
    """Quality job over a lines table; ``quoted=False`` stops at a broken field."""
    fatal = () if quoted else ("field_count", "null_field", "bad_number")
    records = customer_records(lines, names, quoted=quoted)
    return write_quality_outputs(spark, records, names, output_dir, run_instant(as_of).date(), fatal_rules=fatal)


# ---------------------------------------------------------------------------------------
# Reports over the customer_csv / csv_schema tables.


def csv_header_skip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer line except line 1 of each file."""
    return data_lines(customer_lines(spark, data_dir)).select("line_id", "file_name", "value")


def csv_plain_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return plain_fields(customer_lines(spark, data_dir))


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_token_fields(customer_lines(spark, data_dir))


def csv_field_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaned_fields(customer_lines(spark, data_dir))


def csv_schema_bind(spark: SparkSession, data_dir: str) -> DataFrame:
    names = schema_names(spark, data_dir)
    return bound_fields(customer_lines(spark, data_dir), names).drop("file_name", "line_no")


def numeric_field_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data line and numeric field: cleaned text, parsed number, ok flag."""
    names = schema_names(spark, data_dir)
    bound = bound_fields(customer_lines(spark, data_dir), names)
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), clean_field(n).alias("text")) for n in NUMERIC_FIELDS])
    exploded = bound.select("line_id", F.inline(pairs))
    number = parse_number("text")
    return exploded.select("line_id", "name", "text", number.alias("number")).withColumn(
        "ok", F.col("number").isNotNull()
    )


def round_three_places(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = numeric_field_parse(spark, data_dir).where(F.col("number").isNotNull())
    rounded = round_half_even_columns(
        parsed.select("line_id", "name", "number", F.col("number").alias("rounded")), ["rounded"], ROUND_PLACES
    )
    return rounded.select("line_id", "name", "number", "rounded")


def email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    names = schema_names(spark, data_dir)
    bound = bound_fields(customer_lines(spark, data_dir), names)
    email = clean_field(names[0])
    return bound.select("line_id", email.alias("email")).withColumn("valid", is_valid_email("email"))


def customer_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers under the quote-aware rules, every rule failure routed to rejects.

    Runs the writing job into a fresh folder below the shared checkpoint folder and
    returns the accepted JSON lines read back.
    """
    good, _ = _run_tables_job(spark, data_dir)
    return good


def customer_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dead-letter side of ``customer_accepted``: cleaned fields, reason and run date."""
    _, bad = _run_tables_job(spark, data_dir)
    return bad


def _run_tables_job(spark: SparkSession, data_dir: str, quoted: bool = True) -> tuple[DataFrame, DataFrame]:
    names = schema_names(spark, data_dir)
    out = work_path(spark, "customer-quality")
    # The job that stops at a broken field reads the files that were checked before delivery.
    lines = customer_lines(spark, data_dir, "customer_csv" if quoted else "customer_csv_clean")
    good_dir, bad_dir = customer_quality_tables_job(spark, lines, names, out, quoted)
    return read_outputs(spark, good_dir, bad_dir, names)


def customer_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers of the strict job: plain split, stopping at a broken field."""
    good, _ = _run_tables_job(spark, data_dir, quoted=False)
    return good


def accepted_customers(spark: SparkSession, data_dir: str, with_keys: bool = False) -> DataFrame:
    """Accepted customer rows computed lazily (no write), optionally with line keys."""
    records, names = _records(spark, data_dir)
    keys = list(LINE_KEYS) if with_keys else []
    return records.where(F.col("error").isNull()).select(*keys, *names)


def customer_load_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines read, header lines, data lines, accepted and rejected, in one pass."""
    names = schema_names(spark, data_dir)
    lines = customer_lines(spark, data_dir)
    header = F.col("line_no") == 1
    # Judge every line in the same scan; header rows are judged too but never counted.
    judged = customer_records(lines, names, headers=False).withColumn("ok", F.col("error").isNull())
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(header).alias("header_lines"),
        F.count_if(~header).alias("data_lines"),
        F.count_if(~header & F.col("ok")).alias("accepted"),
        F.count_if(~header & ~F.col("ok")).alias("rejected"),
    )


def customer_reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = _records(spark, data_dir)
    return records.where(F.col("rule").isNotNull()).groupBy("rule").agg(F.count(F.lit(1)).alias("lines"))


def customer_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: its header line and whether it names the schema's fields in order."""
    names = schema_names(spark, data_dir)
    lines = customer_lines(spark, data_dir)
    first = F.min(F.when(F.col("line_no") == 1, F.struct("line_id", "value")))
    per_file = lines.groupBy("file_name").agg(first.getField("value").alias("header"))
    parts = F.transform(F.split("header", ",", -1), lambda p: strip_whitespace(p))
    expected = F.array(*[F.lit(n) for n in names])
    return per_file.withColumn("header_ok", F.coalesce(parts == expected, F.lit(False)))


def customer_duplicate_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    accepted = accepted_customers(spark, data_dir)
    return (
        accepted.groupBy("email")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("yearly_amount_spent").alias("spend_values"))
        .where(F.col("rows") >= 2)
    )


# Percentiles reported for the yearly spend.
SPEND_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_spend_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of yearly spend (NaN excluded), one row per q.

    ``percentile_approx`` keeps a mergeable sketch per partition; its rank error is
    at most n / accuracy.
    """
    spend = accepted_customers(spark, data_dir).select("yearly_amount_spent").where(
        ~F.isnan("yearly_amount_spent")
    )
    qs = F.array(*[F.lit(q) for q in SPEND_QUANTILES])
    agg = spend.agg(F.percentile_approx("yearly_amount_spent", qs, accuracy).alias("v"))
    return agg.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("value"))))


def finite_figures(rows: DataFrame) -> DataFrame:
    """Customers whose five figures are all finite."""
    finite = F.lit(True)
    for c in NUMERIC_FIELDS:
        finite = finite & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return rows.where(finite)


def fit_spend(rows: DataFrame):
    """Least-squares model of yearly spend on the four usage figures plus an intercept.

    Spark ML's normal-equation solver aggregates the Gram matrix in one distributed pass;
    only the 5 x 5 system is solved on the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    features = VectorAssembler(inputCols=list(USAGE_FIELDS), outputCol="features").transform(rows)
    return LinearRegression(
        featuresCol="features", labelCol="yearly_amount_spent", solver="normal",
        regParam=0.0, elasticNetParam=0.0, standardization=False, fitIntercept=True,
    ).fit(features)


def spend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intercept and one coefficient for each usage figure, with the share of variance explained."""
    # The fit and its summary read the rows several times; keep them for its duration.
    rows = finite_figures(accepted_customers(spark, data_dir).select(*NUMERIC_FIELDS)).persist()
    try:
        model = fit_spend(rows)
        r2 = float(model.summary.r2)
    finally:
        rows.unpersist()
    terms = [("intercept", float(model.intercept), r2)] + [
        (name, float(v), r2) for name, v in zip(USAGE_FIELDS, model.coefficients.toArray())
    ]
    return spark.createDataFrame(terms, "term STRING, coefficient DOUBLE, r2 DOUBLE")


def spend_outliers(customers: DataFrame) -> DataFrame:
    """Customers whose spend differs from the fitted one by more than three times the spread.

    The spread is the root of the mean squared difference over all rows with finite figures.
    Differences that rounding alone can explain never count, so an exact relation has no outliers.
    """
    rows = materialize(finite_figures(customers.select("email", *NUMERIC_FIELDS)))
    if rows.isEmpty():
        return rows.select("email", "yearly_amount_spent", F.lit(0.0).alias("expected"), F.lit(0.0).alias("difference"))
    model = fit_spend(rows)
    terms = [F.lit(float(model.intercept))] + [F.col(c) * float(v) for c, v in zip(USAGE_FIELDS, model.coefficients.toArray())]
    size = F.abs("yearly_amount_spent") + sum((F.abs(t) for t in terms[1:]), F.abs(terms[0]))
    judged = rows.select("email", "yearly_amount_spent", sum(terms[1:], terms[0]).alias("expected"), size.alias("size"))
    judged = judged.withColumn("difference", F.col("yearly_amount_spent") - F.col("expected"))
    spread = judged.agg(F.sqrt(F.avg(F.col("difference") * F.col("difference")))).scalar()
    far = F.abs("difference") > F.greatest(3 * spread, F.col("size") * ROUNDING_SHARE)
    return judged.where(far).select("email", "yearly_amount_spent", "expected", "difference")


def customer_spend_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customers whose yearly spend is far from what their usage leads to expect."""
    return spend_outliers(accepted_customers(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster accepted customers by their four usage figures (k-means on standardised values).

    One row per segment: its size and the mean of each usage figure.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    cols = list(USAGE_FIELDS)
    rows = accepted_customers(spark, data_dir).select(*cols)
    finite = F.lit(True)
    for c in cols:
        finite = finite & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    # k-means iterates over the rows; keep them for the fit and the summary, which has
    # one row per segment and is built before the rows are released.
    rows = rows.where(finite).persist()
    try:
        pipeline = Pipeline(stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed),
        ])
        assigned = pipeline.fit(rows).transform(rows)
        summary = assigned.groupBy(F.col("segment").cast("int").alias("segment")).agg(
            F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"avg_{c}") for c in cols]
        )
        segments = summary.collect()
    finally:
        rows.unpersist()
    return spark.createDataFrame(segments, summary.schema)


# Reference SQL (DuckDB, tables registered as views under their names).

CSV_HEADER_SKIP_SQL = """
SELECT line_id, file_name, value FROM customer_csv WHERE line_no <> 1
"""

CSV_PLAIN_SPLIT_SQL = """
SELECT line_id, string_split(value, ',') AS fields FROM customer_csv WHERE line_no <> 1
"""

CSV_NULL_TOKENS_SQL = """
SELECT line_id, CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS raw,
       CASE WHEN lower(unnest(f)) IN ('', 'null', 'none', 'na') THEN NULL ELSE unnest(f) END AS value
FROM (SELECT line_id, string_split(value, ',') AS f FROM customer_csv WHERE line_no <> 1)
"""

CUSTOMER_HEADER_CHECK_SQL = """
WITH f AS (SELECT DISTINCT file_name FROM customer_csv),
h AS (SELECT file_name, arg_min(value, line_id) AS header FROM customer_csv WHERE line_no = 1 GROUP BY file_name),
names AS (SELECT list(name ORDER BY position) AS expected FROM csv_schema)
SELECT f.file_name, h.header,
       coalesce(list_transform(string_split(h.header, ','),
                lambda x: regexp_replace(x, '^[\\s\\x0b\\x1c-\\x1f\\x85\\pZ]+|[\\s\\x0b\\x1c-\\x1f\\x85\\pZ]+$', '', 'g'))
                = (SELECT expected FROM names), false) AS header_ok
FROM f LEFT JOIN h USING (file_name)
"""


# ---------------------------------------------------------------------------------------
# Current-state and incremental loads.

EMAIL_ORDER = ["file_name", "line_no", "line_id"]


def merge_customers_by_email(spark: SparkSession, accepted: DataFrame, state_dir: str, batch_id: str | None = None) -> DataFrame:
    """Merge accepted rows (with line keys) into the customer table keyed by e-mail.

    The latest line wins: greatest (file_name, line_no, line_id). The merge is
    idempotent, so rerunning the same files leaves the table unchanged.
    """
    from fieldline.operators.merge import merge_latest

    return merge_latest(spark, accepted, state_dir, ["email"], EMAIL_ORDER, batch_id=batch_id)


def customer_upsert_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all accepted customers, one batch per file group, into a fresh customer table."""
    names = schema_names(spark, data_dir)
    accepted = accepted_customers(spark, data_dir, with_keys=True)
    state = work_path(spark, "customers-by-email")
    table = merge_customers_by_email(spark, accepted, state, batch_id="all-files")
    return table.select(*names)


def customer_spend_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's place by yearly spend, highest first, and the share of customers up to it.

    Infinity comes first, minus infinity after all finite numbers and NaN last; equal
    spends are ordered by e-mail.
    """
    customers = customer_upsert_by_email(spark, data_dir).select("email", "yearly_amount_spent")
    spend = F.col("yearly_amount_spent") + 0.0  # -0.0 becomes 0.0
    ranked = global_rank(customers, [F.isnan(spend).asc(), spend.desc(), F.col("email").asc()], "spend_rank")
    return ranked.select("*", (F.col("spend_rank") / customers.count()).alias("top_share"))


def customer_delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted customer rows added, removed or changed between two full deliveries."""
    names = schema_names(spark, data_dir)

    def accepted(table: str) -> DataFrame:
        rows = accepted_rows(customer_records(customer_lines(spark, data_dir, table), names), names)
        return rows.select(*[(F.col(n) + 0.0).alias(n) if n in NUMERIC_FIELDS else F.col(n) for n in names])

    return changed_rows(accepted("customer_csv"), accepted("customer_csv_next"), "email", names)


class LoadStopped(RuntimeError):
    """Raised by ``incremental_customer_load`` when asked to stop early (used to test restarts)."""


def incremental_customer_load(
    spark: SparkSession,
    lines: DataFrame,
    names: Sequence[str],
    output_dir: str,
    as_of: _dt.datetime | None = None,
    stop_before_commit: bool = False,
) -> int:
    """Load the customer files that no earlier load completed; return their number.

    All of them are judged in one pass. The load is written to ``loads/<run>``: ``files``
    lists its input files, ``customers`` holds their rows and the route (accepted, rejected).
    The marker ``completed/<run>``, written last, makes it count, so a load that stops at any
    point adds nothing to the output and the next one takes its files again. No file is
    moved, which object stores could only do piece by piece. An input file must be whole
    before it is listed in ``lines``.
    """
    output_dir = output_dir.rstrip("/")
    instant = run_instant(as_of)
    run = f"{instant:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    folder, may_count = f"{output_dir}/loads/{run}", False
    new = lines.select("file_name").distinct()
    if list_files(spark, f"{output_dir}/completed"):
        new = new.join(_loaded(spark, output_dir, "files"), "file_name", "left_anti")
    try:
        new.write.parquet(f"{folder}/files")
        new = spark.read.parquet(f"{folder}/files")
        count = new.count()
        if count:
            records = customer_records(lines.join(new, "file_name", "left_semi"), names)
            accepted = F.col("error").isNull()
            records.select(
                "file_name", "line_no", *names, "error",
                F.when(~accepted, F.lit(instant.date())).alias("date_inserted"),
                F.when(accepted, "accepted").otherwise("rejected").alias("route"),
            ).write.parquet(f"{folder}/customers")
            if stop_before_commit:
                raise LoadStopped(f"stopped before {count} files were completed")
            may_count = True  # even if writing the marker seems to fail
            write_marker(spark, f"{output_dir}/completed/{run}")
    finally:
        if not may_count:
            remove_own_path(spark, folder)
    return count


def _loaded(spark: SparkSession, output_dir: str, part: str) -> DataFrame:
    output_dir = output_dir.rstrip("/")
    runs = [path.rsplit("/", 1)[-1] for path in list_files(spark, f"{output_dir}/completed")]
    return spark.read.parquet(*[f"{output_dir}/loads/{run}/{part}" for run in runs])


def load_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per completed input file: its accepted and rejected rows and the loads that completed it."""
    rows = _loaded(spark, output_dir, "customers").groupBy("file_name").agg(
        F.count_if(F.col("route") == "accepted").alias("accepted"),
        F.count_if(F.col("route") == "rejected").alias("rejected"),
    )
    loads = _loaded(spark, output_dir, "files").groupBy("file_name").agg(F.count(F.lit(1)).alias("loads"))
    none = F.lit(0).cast("bigint")
    return loads.join(rows, "file_name", "left").select(
        "file_name", F.coalesce("accepted", none).alias("accepted"), F.coalesce("rejected", none).alias("rejected"), "loads"
    )


def customer_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load that stops before it completes, the same load again, and one that finds nothing new."""
    names = schema_names(spark, data_dir)
    lines = customer_lines(spark, data_dir)
    out = work_path(spark, "customer-incremental")
    try:
        incremental_customer_load(spark, lines, names, out, stop_before_commit=True)
    except LoadStopped:
        pass
    while incremental_customer_load(spark, lines, names, out):
        pass
    return load_counts(spark, out)
