from dataclasses import replace

import pytest

from starforge import ColumnMatrix, Join, JoinTree, Link
from starforge.errors import ModelError
from starforge.model.config import load_matrix, load_model
from starforge.sales import model as sales
from starforge.wholesale.star import MODEL_FILE
from tests.shop import CUSTOMERS, SALES, SHOP, SOURCES


def test_column_suffixes_follow_join_order():
    origins = sales.JOINS.columns(sales.SOURCES)
    phone_sources = {
        name: origin.table
        for name, origin in origins.items()
        if origin.column == "phone"
    }
    assert phone_sources == {
        "phone_x": "shippers",
        "phone_y": "customers",
        "phone": "suppliers",
    }


def test_suffixed_column_name_collision_raises():
    tree = JoinTree("a", (Join("b", on=("id",)),))
    with pytest.raises(ModelError, match="name_x"):
        tree.columns({"a": ["id", "name", "name_x"], "b": ["id", "name"]})


def test_matrix_selects_columns_only_on_exact_marker(tmp_path):
    csv_path = tmp_path / "matrix.csv"
    csv_path.write_text(
        "colunas;renomear;one;two\nb;bee;x;x\na;;x;X\nc;; x;yes\n", encoding="utf-8-sig"
    )
    matrix = load_matrix(csv_path)
    assert list(matrix.selection("one").items()) == [("bee", "b"), ("a", "a")]
    assert matrix.selection("two") == {"bee": "b"}


@pytest.mark.parametrize(
    "change, complaint",
    [
        (
            {"matrix": ColumnMatrix.of(("colour", None, "sale"))},
            "wide table lacks colour",
        ),
        (
            {"joins": JoinTree("orders", (Join("lines", on=("day",)),))},
            "lines lacks day",
        ),
        (
            {"joins": JoinTree("orders", (Join("orders", on=("day",)),))},
            "orders more than once",
        ),
        ({"dimensions": (replace(CUSTOMERS, tracked=("fax",)),)}, "customer lacks fax"),
        ({"dimensions": ()}, "model lacks customer"),
        ({"facts": (replace(SALES, slice_column="order_id"),)}, "sliced by a date"),
        ({"facts": (replace(SALES, measures=("tax",)),)}, "silver sale lacks tax"),
        (
            {"facts": (replace(SALES, links=(Link(CUSTOMERS, ("order_id",)),)),)},
            "key types",
        ),
    ],
)
def test_inconsistent_model_fails_validation(change, complaint):
    with pytest.raises(ModelError, match=complaint):
        replace(SHOP, **change)


def test_source_schemas_must_match_declared_types():
    SHOP.check_sources(SOURCES)
    with pytest.raises(ModelError, match="lines lacks amount bigint"):
        SHOP.check_sources(
            SOURCES | {"lines": {"order_id": "bigint", "amount": "double"}}
        )


def test_flat_names_are_prefixed_only_on_collision():
    names = sales.ORDER_LINES.flat_names(sales.CUSTOMERS)
    assert (names["phone"], names["address"]) == ("dim_clientes_phone", "address")


def test_load_model_parses_joins_and_links_with_different_key_names():
    model = load_model(MODEL_FILE)
    assert model.joins.joins[1] == Join(
        "lineitem", ("o_orderkey",), ("l_orderkey",), to_many=True
    )
    link = model.facts[0].links[0]
    assert (link.columns, link.dimension.natural_key) == (
        ("o_custkey",),
        ("c_custkey",),
    )
