"""Declared schemas of the retail tables, as DDL strings.

Tables are always read with these schemas, never inferred, so that a feed
whose files drift in type fails at read time instead of deep in a plan.
"""

RECEIPTS = (
    "id string, dt timestamp_ntz, customer_id bigint, store_id bigint, "
    "qnty bigint, cheque_sum decimal(10,2)"
)
RECEIPT_LINES = (
    "id string, dt timestamp_ntz, customer_id bigint, store_id bigint, "
    "art_id bigint, qnty decimal(10,3)"
)
CUSTOMERS = (
    "id bigint, birth_dt date, first_name string, last_name string, "
    "phone string, email string, gender bigint"
)
STORES = (
    "id bigint, name string, city_id bigint, frmt bigint, square decimal(10,2), "
    "open_dt date, close_dt date"
)
PRODUCTS = "id bigint, category_id bigint, brand_id bigint, price decimal(10,2), unit string"
STORE_FORMATS = "id bigint, name string"
CITIES = "id bigint, name string, population bigint"
CATEGORIES = "id bigint, name string"
BRANDS = "id bigint, name string"
ACCOUNTS = "id bigint, last_name string, balance bigint"
TRANSFER_REQUESTS = (
    "seq bigint, from_id bigint, to_id bigint, amount decimal(12,2), "
    "requested_at timestamp_ntz"
)
CUSTOMER_REQUESTS = (
    "seq bigint, kind string, customer_id bigint, first_name string, last_name string, "
    "birth_dt date, phone string, email string, gender bigint, requested_at timestamp_ntz"
)
GRADES = "student_id bigint, subject string, final_grade string"
SCORE_REQUESTS = "seq bigint, student_id bigint, subject string, score bigint"
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SCHEMAS = {
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "customers": CUSTOMERS,
    "stores": STORES,
    "products": PRODUCTS,
    "store_formats": STORE_FORMATS,
    "cities": CITIES,
    "categories": CATEGORIES,
    "brands": BRANDS,
    "accounts": ACCOUNTS,
    "transfer_requests": TRANSFER_REQUESTS,
    "customer_requests": CUSTOMER_REQUESTS,
    "grades": GRADES,
    "score_requests": SCORE_REQUESTS,
    "documents": DOCUMENTS,
}

RECEIPT_COLUMNS = ["id", "dt", "customer_id", "store_id", "qnty", "cheque_sum"]
LINE_COLUMNS = ["id", "dt", "customer_id", "store_id", "art_id", "qnty"]
CUSTOMER_COLUMNS = ["id", "birth_dt", "first_name", "last_name", "phone", "email", "gender"]
