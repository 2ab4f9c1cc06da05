"""Table maintenance as set-based jobs producing the next snapshot.

Each job reads the current table and a batch of requests and writes the
next snapshot to a new folder (Parquet tables are never rewritten in
place), together with a report of what it did not apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.ordering import sequential_index
from tillroll.operators.transfers import settle
from tillroll.sources.schemas import CUSTOMER_COLUMNS
from tillroll.sources.storage import new_location, write_parquet
from tillroll.sources.tables import as_tables

UPDATE_KINDS = {"rename": "first_name", "email": "email"}


def _normalised_kind(requests: DataFrame) -> DataFrame:
    return requests.withColumn("_kind", F.lower(F.trim("kind")))


def customer_request_report(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests that change nothing: unknown kinds and updates of unknown customers."""
    req = _normalised_kind(requests)
    known = customers.select(F.col("id").alias("customer_id"), F.lit(True).alias("_known"))
    unknown_kind = req.filter(~F.col("_kind").isin("rename", "email", "new") | F.col("_kind").isNull())
    unknown_customer = (
        req.filter(F.col("_kind").isin(*UPDATE_KINDS))
        .join(known, "customer_id", "left")
        .filter(F.col("_known").isNull())
    )
    cols = ["seq", "kind", "customer_id"]
    return unknown_kind.select(*cols, F.lit("unknown_kind").alias("reason")).unionByName(
        unknown_customer.select(*cols, F.lit("unknown_customer").alias("reason"))
    )


def latest_updates(requests: DataFrame) -> DataFrame:
    """Per customer, the highest-seq rename and email request as (seq, value) structs."""
    req = _normalised_kind(requests).filter(F.col("_kind").isin(*UPDATE_KINDS))
    return req.groupBy("customer_id").agg(
        *[
            F.max(F.when(F.col("_kind") == kind, F.struct("seq", F.col(col).alias("value")))).alias(f"_{col}")
            for kind, col in UPDATE_KINDS.items()
        ]
    )


def apply_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Set first_name and email from the latest requests, NULL values included."""
    joined = customers.join(updates.withColumnRenamed("customer_id", "id"), "id", "left")
    out = []
    for c in CUSTOMER_COLUMNS:
        if c in UPDATE_KINDS.values():
            out.append(F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.value")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def sign_ups(customers: DataFrame, requests: DataFrame, base_id: DataFrame | None = None, also: tuple[str, ...] = ()) -> DataFrame:
    """New customers from 'new' requests, ids M+1, M+2, ... in ascending seq; with the request's columns ``also``.

    M is the largest existing id (or ``base_id``'s single value). The dense
    numbering is a distributed sequential index, not a single-task window.
    """
    new = _normalised_kind(requests).filter(F.col("_kind") == "new")
    indexed = sequential_index(new.select("seq", *[c for c in CUSTOMER_COLUMNS if c != "id"], *also), ["seq"])
    top = base_id if base_id is not None else customers.agg(F.max("id").alias("_m"))
    return indexed.crossJoin(F.broadcast(top)).select(
        (F.coalesce(F.col("_m"), F.lit(0)) + F.col("idx")).cast("bigint").alias("id"),
        *[c for c in CUSTOMER_COLUMNS if c != "id"],
        *also,
    )


def next_customers(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """The customers snapshot after a batch of rename, email and sign-up requests."""
    known = customers.select(F.col("id").alias("customer_id"))
    updates = latest_updates(requests.join(known, "customer_id", "left_semi"))
    return apply_updates(customers, updates).unionByName(sign_ups(customers, requests))


def apply_customer_requests(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Merge the customer request batch and write the next customers snapshot.

    Writes ``<output>/customers`` and ``<output>/report`` (requests for
    unknown customers or kinds) and returns the snapshot read back.
    """
    t = as_tables(spark, source)
    out = output or new_location(spark, "customers_snapshot")
    write_parquet(customer_request_report(t["customers"], t["customer_requests"]), f"{out}/report")
    return write_parquet(next_customers(t["customers"], t["customer_requests"]), f"{out}/customers")


APPLY_CUSTOMER_REQUESTS_SQL = """
WITH req AS (SELECT *, lower(trim(kind)) AS k FROM customer_requests),
ren AS (SELECT customer_id, first_name FROM req WHERE k = 'rename'
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1),
em AS (SELECT customer_id, email FROM req WHERE k = 'email'
       QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) = 1)
SELECT c.id, c.birth_dt,
       CASE WHEN r.customer_id IS NOT NULL THEN r.first_name ELSE c.first_name END AS first_name,
       c.last_name, c.phone,
       CASE WHEN e.customer_id IS NOT NULL THEN e.email ELSE c.email END AS email, c.gender
FROM customers c LEFT JOIN ren r ON r.customer_id = c.id LEFT JOIN em e ON e.customer_id = c.id
UNION ALL
SELECT (SELECT max(id) FROM customers) + row_number() OVER (ORDER BY seq) AS id,
       birth_dt, first_name, last_name, phone, email, gender
FROM req WHERE k = 'new'
"""


def customer_versions(customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Every version of each customer, with the time from and to which it was valid.

    A request that leaves its value as it was makes no version. One customer's requests
    are put in order by one task, as they are few.
    """
    known = _normalised_kind(requests).filter(F.col("_kind").isin(*UPDATE_KINDS)).select("seq", "_kind", F.col("customer_id").alias("id"), "first_name", "email", "requested_at")
    base = customers.withColumns({"seq": F.lit(None).cast("long"), "_kind": F.lit("base"), "requested_at": F.lit(None).cast("timestamp_ntz")})
    events = base.unionByName(known.join(customers.select("id"), "id", "left_semi"), allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("seq"))
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    fixed = [c for c in CUSTOMER_COLUMNS if c not in ("id", *UPDATE_KINDS.values())]
    state = events.select(
        "id", "seq", "requested_at",
        *[F.last(F.when(F.col("_kind").isin("base", kind), F.struct(c)), ignorenulls=True).over(until)[c].alias(c) for kind, c in UPDATE_KINDS.items()],
        *[F.first(c).over(until).alias(c) for c in fixed],
    )
    same = [F.col(c).eqNullSafe(F.lag(c).over(order)) for c in UPDATE_KINDS.values()]
    changed = state.withColumn("_same", F.col("seq").isNotNull() & same[0] & same[1]).filter("not _same")
    added = sign_ups(customers, requests, also=("requested_at",)).withColumn("seq", F.lit(None).cast("long"))
    return changed.drop("_same").unionByName(added).select(
        F.col("id").alias("customer_id"),
        F.row_number().over(order).alias("version"),
        *[c for c in CUSTOMER_COLUMNS if c != "id"],
        F.col("requested_at").alias("valid_from"),
        F.lead("requested_at").over(order).alias("valid_to"),
    )


def customer_history(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Write the history of all customers over the request batch and return it read back.

    A report finds the name and email valid at a moment by valid_from and valid_to;
    the versions without valid_to are the customers as they are after the batch.
    """
    t = as_tables(spark, source)
    return write_parquet(customer_versions(t["customers"], t["customer_requests"]), output or new_location(spark, "customer_history"))


CUSTOMER_HISTORY_SQL = """
WITH req AS (SELECT *, lower(trim(kind)) AS k FROM customer_requests),
ev AS (SELECT id, 0 AS seq, NULL::TIMESTAMP AS since FROM customers
       UNION ALL SELECT customer_id, seq, requested_at FROM req
       WHERE k IN ('rename', 'email') AND customer_id IN (SELECT id FROM customers)),
st AS (SELECT ev.*, c.birth_dt, c.last_name, c.phone, c.gender,
         coalesce((SELECT max(struct_pack(s := r.seq, v := r.first_name)) FROM req r WHERE r.k = 'rename' AND r.customer_id = ev.id AND r.seq <= ev.seq),
                  struct_pack(s := -1, v := c.first_name)).v AS first_name,
         coalesce((SELECT max(struct_pack(s := r.seq, v := r.email)) FROM req r WHERE r.k = 'email' AND r.customer_id = ev.id AND r.seq <= ev.seq),
                  struct_pack(s := -1, v := c.email)).v AS email
       FROM ev JOIN customers c ON c.id = ev.id),
ch AS (SELECT *, lag(first_name) OVER w AS f0, lag(email) OVER w AS e0, row_number() OVER w AS n FROM st WINDOW w AS (PARTITION BY id ORDER BY seq)),
kept AS (SELECT id, seq, since, birth_dt, first_name, last_name, phone, email, gender FROM ch
         WHERE n = 1 OR first_name IS DISTINCT FROM f0 OR email IS DISTINCT FROM e0
         UNION ALL SELECT (SELECT max(id) FROM customers) + row_number() OVER (ORDER BY seq), seq, requested_at,
                birth_dt, first_name, last_name, phone, email, gender FROM req WHERE k = 'new')
SELECT id AS customer_id, row_number() OVER w AS version, birth_dt, first_name, last_name, phone, email, gender,
       since AS valid_from, lead(since) OVER w AS valid_to
FROM kept WINDOW w AS (PARTITION BY id ORDER BY seq)
"""


def delete_inactive_customers(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Keep customers with at least one receipt row and write the next snapshot."""
    t = as_tables(spark, source)
    buyers = t["receipts"].filter(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id")).distinct()
    kept = t["customers"].join(buyers, "id", "left_semi")
    return write_parquet(kept, output or new_location(spark, "customers_snapshot"))


DELETE_INACTIVE_CUSTOMERS_SQL = """
SELECT * FROM customers WHERE id IN (SELECT customer_id FROM receipts)
"""


def _settled(t):
    return settle(t["accounts"], t["transfer_requests"])


def transfer_funds(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Apply the transfer batch in seq order and write the next accounts snapshot.

    Writes ``<output>/outcomes`` (one row per request) and
    ``<output>/accounts``; returns the accounts snapshot read back.
    """
    t = as_tables(spark, source)
    out = output or new_location(spark, "accounts_snapshot")
    outcomes, balances = _settled(t)
    write_parquet(outcomes, f"{out}/outcomes")
    accounts = t["accounts"].select("id", "last_name").join(balances, "id").select("id", "last_name", "balance")
    return write_parquet(accounts, f"{out}/accounts")


def transfer_outcomes(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """For every transfer request: accepted or rejected, why, and the payer's balance after."""
    t = as_tables(spark, source)
    outcomes, _ = _settled(t)
    return write_parquet(outcomes, output or new_location(spark, "transfer_outcomes"))


def append_log(spark: SparkSession, messages, log_path: str) -> DataFrame:
    """Append messages, stamped with the current local time, to a log table.

    ``messages`` is a list of strings or a DataFrame whose first column holds
    them. Appending never rewrites earlier log files.
    """
    if isinstance(messages, DataFrame):
        rows = messages.select(F.col(messages.columns[0]).cast("string").alias("message"))
    else:
        rows = spark.createDataFrame([(m,) for m in messages], "message string")
    stamped = rows.withColumn("created_at", F.localtimestamp())
    stamped.write.mode("append").parquet(log_path)
    return spark.read.schema("message string, created_at timestamp_ntz").parquet(log_path)


def grade_of(score) -> F.Column:
    """Letter grade: 90 and up A, 80 B, 70 C, otherwise (NULL included) F."""
    return F.when(score >= 90, "A").when(score >= 80, "B").when(score >= 70, "C").otherwise("F")


def assign_grades(grades: DataFrame, scores: DataFrame) -> DataFrame:
    """Set ``final_grade`` from scores for existing (student_id, subject) rows only.

    ``scores`` holds student_id, subject, score and optionally seq; with
    several scores for one key the highest seq wins. Keys without a grades
    row are ignored; grades rows without a score keep their grade.
    """
    keys = ["student_id", "subject"]
    order = F.col("seq") if "seq" in scores.columns else F.lit(0)
    latest = scores.groupBy(*keys).agg(F.max(F.struct(order.alias("_o"), F.col("score"))).alias("_s"))
    joined = grades.join(latest, keys, "left")
    return joined.select(
        *keys,
        F.when(F.col("_s").isNotNull(), grade_of(F.col("_s.score"))).otherwise(F.col("final_grade")).alias("final_grade"),
    )


def grades_snapshot(spark: SparkSession, source, output: str | None = None) -> DataFrame:
    """Grade the ``grades`` table by the batch of ``score_requests`` and write the next snapshot.

    Applying the same batch to the snapshot again changes nothing.
    """
    t = as_tables(spark, source)
    return write_parquet(assign_grades(t["grades"], t["score_requests"]), output or new_location(spark, "grades_snapshot"))


GRADES_SNAPSHOT_SQL = """
WITH s AS (SELECT student_id, subject, score FROM score_requests
           QUALIFY row_number() OVER (PARTITION BY student_id, subject ORDER BY seq DESC) = 1)
SELECT g.student_id, g.subject,
       CASE WHEN s.student_id IS NULL THEN g.final_grade WHEN s.score >= 90 THEN 'A'
            WHEN s.score >= 80 THEN 'B' WHEN s.score >= 70 THEN 'C' ELSE 'F' END AS final_grade
FROM grades g LEFT JOIN s ON s.student_id = g.student_id AND s.subject = g.subject
"""


def generate_numbers(spark: SparkSession, start: int, end: int) -> DataFrame:
    """The integers start..end as column ``id`` (none when start > end), generated in parallel."""
    return spark.range(start, end + 1).select(F.col("id").cast("int").alias("id"))
