"""SQL building blocks shared by the reference SQL texts of the queries.

Each query module keeps, next to its DataFrame code, a SQL text stating what
the query returns; the tests run those texts in DuckDB over the same tables
(registered as views under their table names) and compare the results. The
texts use a different method from the Spark code on purpose: window counts
instead of per-column min/max agreement, ``age()`` instead of month-day
arithmetic.
"""

# Receipts counted once per id: distinct rows, then ids left with one row.
CLEAN_RECEIPTS_CTE = """clean_receipts AS (
    SELECT * FROM (SELECT DISTINCT * FROM receipts)
    QUALIFY count(*) OVER (PARTITION BY id) = 1
)"""

# Receipt lines with exact repeated rows counted once.
DISTINCT_LINES_CTE = """lines AS (SELECT DISTINCT * FROM receipt_lines)"""


def with_clean(body: str) -> str:
    return f"WITH {CLEAN_RECEIPTS_CTE}\n{body}"


def with_clean_and_lines(body: str) -> str:
    return f"WITH {CLEAN_RECEIPTS_CTE},\n{DISTINCT_LINES_CTE}\n{body}"


def with_lines(body: str) -> str:
    return f"WITH {DISTINCT_LINES_CTE}\n{body}"


def money_div_sql(num: str, den: str) -> str:
    """num / den rounded half away from zero to cents, exactly.

    DuckDB divides decimals in floating point, which misrounds exact halves
    such as 2339.47 / 2; this works in whole cents instead.
    """
    cents = f"(abs({num}) * 100)::HUGEINT"
    q = f"(({cents} * 2 + ({den})) // (2 * ({den})))"
    return f"(sign({num}) * {q})::DECIMAL(38,0) * 0.01::DECIMAL(3,2)"
