"""Write deliberately corrupted or empty copies of the input tables. All modifications are synthetic."""

from pathlib import Path

from tests.support import connect

# The non-nullable columns of each table.
REQUIRED_COLUMNS = {
    "oltp_orders": ["order_id"],
    "oltp_order_details": ["order_id"],
    "oltp_customers": ["customer_id"],
    "oltp_products": ["product_id"],
    "oltp_suppliers": ["supplier_id"],
    "oltp_employees": ["employee_id"],
    "oltp_shippers": ["shipper_id"],
    "oltp_categories": ["category_id"],
    "silver_fact_rows": ["order_id", "run_at", "file_path", "modified_at"],
    "silver_dim_rows": ["row_id", "dim_name", "run_at", "file_path", "modified_at"],
    "api_pages": ["response_id", "pull_id", "page_no", "fetched_at"],
    "bucket_files": ["file_path", "modified_at", "content"],
    "silver_files": ["file_path", "run_at", "modified_at", "content"],
    "gold_dim_rows": ["surrogate_key", "dim_name"],
    "gold_fact_rows": ["order_id"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey"],
    "customer": ["c_custkey"],
    "part": ["p_partkey"],
    "supplier": ["s_suppkey"],
}

CORRUPTION_SQL = """
    INSERT INTO oltp_order_details FROM oltp_order_details WHERE rowid % 9 = 0;
    INSERT INTO silver_fact_rows FROM silver_fact_rows WHERE rowid % 9 = 0;
    UPDATE oltp_order_details SET order_id = (SELECT min(order_id) FROM oltp_orders) WHERE rowid % 3 = 0;
    UPDATE oltp_orders SET customer_id = '' WHERE rowid % 50 = 1;
    UPDATE oltp_orders SET ship_city = 'Ōsaka 😀', ship_postal_code = '' WHERE rowid % 70 = 2;
    UPDATE oltp_orders SET ship_address = ' "a";' || chr(13) || chr(10) || '\\' WHERE rowid % 60 = 3;
    UPDATE oltp_customers SET fax = '(555) 010-0000' WHERE rowid % 3 = 0;
    UPDATE oltp_employees SET reports_to = 8 WHERE employee_id = 2;
    UPDATE oltp_employees SET reports_to = employee_id WHERE employee_id = 12;
    INSERT INTO gold_fact_rows FROM gold_fact_rows WHERE rowid % 9 = 0;
    UPDATE gold_dim_rows SET dim_name = 'dim_unknown' WHERE rowid % 41 = 0;
    UPDATE bucket_files SET content = content || encode(chr(10) || 'cut;off' || chr(13) || chr(10) || chr(10))
        WHERE rowid % 4 = 0 AND octet_length(content) > 0 AND NOT starts_with(file_path, 'ledger/');
    UPDATE bucket_files SET file_path = replace(file_path, '.csv', ' Łódź.csv')
        WHERE rowid % 2 = 0 AND starts_with(file_path, 'drop/');
    UPDATE api_pages SET body = body || ',1]' WHERE rowid % 19 = 4;
    UPDATE api_pages SET body = '{"x": 1, "x": 2, ' || body[2:] WHERE rowid % 5 = 0;
    UPDATE silver_dim_rows SET dim_name = 'dim_unknown' WHERE rowid % 41 = 0;
    UPDATE silver_dim_rows SET run_at = TIMESTAMP '2025-03-09 02:30:00', modified_at = '2025-03-09 02:31:00'
        WHERE rowid % 23 = 0;
    UPDATE silver_dim_rows SET run_at = (SELECT min(run_at) FROM silver_dim_rows) WHERE rowid % 3 = 1;
    UPDATE silver_fact_rows SET run_at = (SELECT min(run_at) FROM silver_fact_rows) WHERE rowid % 3 = 1;
"""


def write_damaged_copy(source, target):
    """Copy the tables, injecting nulls, duplicates, key skew, cycles, malformed text and runs that share files."""
    with _load_tables(source) as connection:
        for table, required_columns in REQUIRED_COLUMNS.items():
            for column in set(connection.table(table).columns).difference(
                required_columns
            ):
                connection.sql(
                    f"UPDATE {table} SET {column} = NULL WHERE hash(rowid, '{column}') % 17 = 0"
                )
        connection.execute(CORRUPTION_SQL)
        _save_tables(connection, target, "true")


def write_empty_copy(source, target):
    with _load_tables(source) as connection:
        _save_tables(connection, target, "false")


def _load_tables(source):
    connection = connect(source)
    connection.execute("CREATE SCHEMA copies; USE copies")
    for table in REQUIRED_COLUMNS:
        connection.sql(f"CREATE TABLE {table} AS FROM main.{table}")
    return connection


def _save_tables(connection, target, condition):
    for table in REQUIRED_COLUMNS:
        connection.sql(
            f"COPY (FROM {table} WHERE {condition}) TO '{Path(target) / table}.parquet'"
        )
