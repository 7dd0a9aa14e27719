import shlex

import pytest

from starforge import Warehouse
from starforge.cli import main
from starforge.definitions import load_sql_definition
from starforge.sales.model import ORDER_LINES, SALES
from tests.support import assert_matches_sql, connect, write_file


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(command):
        main(shlex.split(command))
        return capsys.readouterr().out

    return invoke_cli


@pytest.fixture
def fact_rows(small_tables):
    return len(
        connect(small_tables).sql(load_sql_definition("silver_build")).fetchall()
    )


def test_pipeline_stages_run_end_to_end(spark, run, small_tables, fact_rows, tmp_path):
    raw_args = f"--raw {tmp_path}/raw --raw-format utf8"
    silver_args = f"--silver {tmp_path}/silver"
    assert (
        run(
            f"ingest-database --database {small_tables} --table-prefix oltp_ {raw_args}"
        ).count("landed|")
        == 8
    )
    # Synthetic product list with one malformed record.
    write_file(tmp_path / "drop/list.csv", b"product_id;product_name\n-1;Tea\nx;Jam\n")
    ingest_output = run(
        f"ingest-folder --folder {tmp_path}/drop --table products {raw_args}"
    )
    assert "landed 1 records, quarantined 1" in ingest_output
    assert [run(f"silver {raw_args} {silver_args}") for _ in range(2)] == [
        "built\n",
        "skipped: nothing new\n",
    ]

    gold_args = f"--warehouse {tmp_path}/gold"
    assert f"exported {fact_rows} rows of fato_pedidos" in run(
        f"gold {silver_args} {gold_args}"
    )
    assert run(f"check {gold_args}").count("true|") == 6
    query = "SELECT count(*) FROM fato_pedidos JOIN dim_produtos USING (id_dim_produto)"
    assert f"{fact_rows}|" in run(f"sql {gold_args} '{query}'")
    run(f"register {gold_args} --catalog-database sales")
    assert spark.table("sales.fato_pedidos").count() == fact_rows
    assert (
        run(f"repair {gold_args}") + run(f"backfill {raw_args} {gold_args}")
        == "merged 0 members, removed 0 rows\n"
    )
    unused_dirs = run(f"unused {gold_args}").splitlines()
    assert all("/_replaced/" in path for path in unused_dirs) and any(
        "/ledger/" in path for path in unused_dirs
    )


def test_refresh_with_skip_unchanged_does_not_reexport_rows(
    run, small_tables, fact_rows, tmp_path
):
    source_args = f"--database {small_tables} --table-prefix oltp_"
    storage_args = (
        f"--raw {tmp_path}/raw --silver {tmp_path}/silver --warehouse {tmp_path}/gold"
    )
    refresh_command = (
        f"refresh {source_args} {storage_args} --raw-format parquet --skip-unchanged"
    )
    assert f"exported {fact_rows} rows" in run(refresh_command)
    assert "exported 0 rows" in run(refresh_command)


def test_check_fails_on_adopted_fact_with_missing_dimension_members(
    spark, run, tmp_path
):
    empty_warehouse = Warehouse(spark, SALES, str(tmp_path / "blank"))
    orphan_fact_df = (
        spark.range(1)
        .toDF("order_id")
        .unionByName(empty_warehouse.read_fact(ORDER_LINES), True)
    )
    for name, df in (
        empty_warehouse.read_dimensions(ORDER_LINES)
        | {ORDER_LINES.name: orphan_fact_df}
    ).items():
        df.write.parquet(str(tmp_path / f"old/{name}.parquet"))
    run(f"adopt --tables {tmp_path}/old --warehouse {tmp_path}/gold")
    with pytest.raises(SystemExit, match="faults"):
        run(f"check --warehouse {tmp_path}/gold")


def test_named_job_writes_to_new_output_dir(spark, run, small_tables, tmp_path):
    output_dir = str(tmp_path / "calendar")
    run(f"run calendar_dimension --tables {small_tables} --output {output_dir}")
    result = spark.read.parquet(output_dir).toArrow()
    assert_matches_sql(result, load_sql_definition("calendar_dimension"), small_tables)


def test_help_lists_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert "sales_cube: Store sales by year" in capsys.readouterr().out


def test_draft_schema_infers_types_from_files(run, tmp_path):
    # Synthetic price list.
    write_file(tmp_path / "list.csv", b"code;price;since\n007;1.5;2024-02-29\n8;2;\n")
    assert (
        run(f"draft-schema --folder {tmp_path}")
        == "code: string\nprice: double\nsince: date\n"
    )


def test_catalog_discovery_requires_owner(run):
    with pytest.raises(SystemExit, match="--owner"):
        run("discover --database jdbc:postgresql://example.invalid/shop")
