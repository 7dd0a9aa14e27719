"""Sales star schema: order line fact with customer, product, supplier, employee, shipper and category.

Warehouse tables and surrogate keys have Portuguese names, which downstream reports depend on.
"""

from starforge.model import (
    ColumnMatrix,
    Dimension,
    Fact,
    Join,
    JoinTree,
    Link,
    StarModel,
)

# Allowlist of database tables for the ingest stage.
ALLOWED_TABLES = (
    "customers",
    "employees",
    "categories",
    "products",
    "suppliers",
    "orders",
    "shippers",
    "region",
    "territories",
    "order_details",
)

SOURCES = {
    "orders": {
        "order_id": "bigint",
        "customer_id": "string",
        "employee_id": "bigint",
        "ship_via": "bigint",
        "order_date": "date",
        "required_date": "date",
        "shipped_date": "date",
        "freight": "double",
        "ship_address": "string",
        "ship_city": "string",
        "ship_postal_code": "string",
        "ship_country": "string",
    },
    "order_details": {
        "order_id": "bigint",
        "product_id": "bigint",
        "unit_price": "double",
        "quantity": "bigint",
        "discount": "double",
    },
    "customers": {
        "customer_id": "string",
        "company_name": "string",
        "contact_name": "string",
        "address": "string",
        "phone": "string",
        "fax": "string",
    },
    "products": {
        "product_id": "bigint",
        "product_name": "string",
        "supplier_id": "bigint",
        "category_id": "bigint",
        "quantity_per_unit": "string",
        "unit_price": "double",
        "units_in_stock": "bigint",
        "units_on_order": "bigint",
        "reorder_level": "bigint",
        "discontinued": "bigint",
    },
    "suppliers": {
        "supplier_id": "bigint",
        "contact_name": "string",
        "contact_title": "string",
        "city": "string",
        "region": "string",
        "postal_code": "string",
        "country": "string",
        "phone": "string",
        "fax": "string",
    },
    "employees": {
        "employee_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "city": "string",
        "region": "string",
        "postal_code": "string",
        "country": "string",
        "reports_to": "bigint",
    },
    "shippers": {"shipper_id": "bigint", "company_name": "string", "phone": "string"},
    "categories": {"category_id": "bigint", "category_name": "string"},
}

ORDER_LINES_JOIN = Join("order_details", on=("order_id",), to_many=True)

# Join each lookup where the row count is lowest: order lookups before the fan-out to lines, and product
# lookups before the join to lines. Lines are then shuffled at most twice, by order and by product.
JOINS = JoinTree(
    "orders",
    (
        Join("shippers", on=("ship_via",), right_on=("shipper_id",)),
        Join("customers", on=("customer_id",)),
        Join("employees", on=("employee_id",)),
        ORDER_LINES_JOIN,
        Join(
            "products",
            on=("product_id",),
            joins=(
                Join("categories", on=("category_id",)),
                Join("suppliers", on=("supplier_id",)),
            ),
        ),
    ),
)

# The six dimensions. Tracked attributes are overwritten when they change (SCD Type 1).
CUSTOMERS = Dimension(
    "dim_clientes",
    natural_key=("customer_id",),
    surrogate_key="id_dim_clientes",
    attributes=("company_name", "contact_name", "address", "phone", "fax"),
    tracked=("company_name", "contact_name", "phone", "fax"),
)
PRODUCTS = Dimension(
    "dim_produtos",
    natural_key=("product_id",),
    surrogate_key="id_dim_produto",
    attributes=("product_name", "discontinued"),
    tracked=("product_name", "discontinued"),
)
_SUPPLIER_ATTRIBUTES = tuple(
    name for name in SOURCES["suppliers"] if name != "supplier_id"
)
SUPPLIERS = Dimension(
    "dim_fornecedores",
    natural_key=("supplier_id",),
    surrogate_key="id_dim_fornecedores",
    attributes=_SUPPLIER_ATTRIBUTES,
    tracked=_SUPPLIER_ATTRIBUTES,
)
EMPLOYEES = Dimension(
    "dim_funcionarios",
    natural_key=("employee_id",),
    surrogate_key="id_dim_funcionarios",
    attributes=(
        "first_name",
        "last_name",
        "full_name",
        "city",
        "region",
        "postal_code",
        "country",
    ),
    tracked=("city", "region", "postal_code", "country"),
    derived={"full_name": "concat(first_name, ' ', last_name)"},
)
SHIPPERS = Dimension(
    "dim_entregadores",
    natural_key=("shipper_id",),
    surrogate_key="id_dim_entregadores",
    attributes=("company_name_shipper", "phone_shipper"),
    tracked=("company_name_shipper", "phone_shipper"),
)
CATEGORIES = Dimension(
    "dim_categorias",
    natural_key=("category_id",),
    surrogate_key="id_dim_categorias",
    attributes=("category_name",),
    tracked=("category_name",),
)
DIMENSIONS = (CUSTOMERS, PRODUCTS, SUPPLIERS, EMPLOYEES, SHIPPERS, CATEGORIES)

# Freight is at order grain and stock is at product grain. Both repeat on every line, so they are
# non-additive: summing them over this fact table overcounts.
ORDER_LINES = Fact(
    "fato_pedidos",
    links=tuple(map(Link, DIMENSIONS)),
    measures=(
        "shipped_date",
        "freight",
        "unit_price",
        "quantity",
        "discount",
        "units_in_stock",
        "units_on_order",
    ),
    carried=("order_id", "order_date"),
    slice_column="order_date",
    load_time_column="dtcarga",
    calendar="dim_calendario",
    export_by=(EMPLOYEES.surrogate_key,),
)

# Each entry is (wide table column, alias, *target tables). The suffixes depend on the join order.
COLUMN_MATRIX = ColumnMatrix.of(
    ("order_id", None, "fato_pedidos"),
    ("order_date", None, "fato_pedidos"),
    ("shipped_date", None, "fato_pedidos"),
    ("freight", None, "fato_pedidos"),
    ("unit_price_x", "unit_price", "fato_pedidos"),
    ("quantity", None, "fato_pedidos"),
    ("discount", None, "fato_pedidos"),
    ("units_in_stock", None, "fato_pedidos"),
    ("units_on_order", None, "fato_pedidos"),
    ("customer_id", None, "fato_pedidos", "dim_clientes"),
    ("product_id", None, "fato_pedidos", "dim_produtos"),
    ("supplier_id", None, "fato_pedidos", "dim_fornecedores"),
    ("employee_id", None, "fato_pedidos", "dim_funcionarios"),
    ("shipper_id", None, "fato_pedidos", "dim_entregadores"),
    ("category_id", None, "fato_pedidos", "dim_categorias"),
    ("company_name_y", "company_name", "dim_clientes"),
    ("contact_name_x", "contact_name", "dim_clientes"),
    ("address", None, "dim_clientes"),
    ("phone_y", "phone", "dim_clientes"),
    ("fax_x", "fax", "dim_clientes"),
    ("product_name", None, "dim_produtos"),
    ("discontinued", None, "dim_produtos"),
    ("contact_name_y", "contact_name", "dim_fornecedores"),
    ("contact_title", None, "dim_fornecedores"),
    ("city_y", "city", "dim_fornecedores"),
    ("region_y", "region", "dim_fornecedores"),
    ("postal_code_y", "postal_code", "dim_fornecedores"),
    ("country_y", "country", "dim_fornecedores"),
    ("phone", None, "dim_fornecedores"),
    ("fax_y", "fax", "dim_fornecedores"),
    ("first_name", None, "dim_funcionarios"),
    ("last_name", None, "dim_funcionarios"),
    ("city_x", "city", "dim_funcionarios"),
    ("region_x", "region", "dim_funcionarios"),
    ("postal_code_x", "postal_code", "dim_funcionarios"),
    ("country_x", "country", "dim_funcionarios"),
    ("company_name_x", "company_name_shipper", "dim_entregadores"),
    ("phone_x", "phone_shipper", "dim_entregadores"),
    ("category_name", None, "dim_categorias"),
)

SALES = StarModel(
    sources=SOURCES,
    joins=JOINS,
    matrix=COLUMN_MATRIX,
    dimensions=DIMENSIONS,
    facts=(ORDER_LINES,),
    watched=("orders", "order_details"),
)

SILVER_FACT_SCHEMA = SALES.silver_schema(ORDER_LINES.name)
