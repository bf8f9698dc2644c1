"""End-to-end tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from rowtide import cli
from rowtide.layers.warehouse import Warehouse
from rowtide.storage.table import ResetRefusedError
from tests.support import change, land, rows


def test_pipeline_run_and_maintenance_commands(spark, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]
    land(
        tmp_path / "landing", "new.json", change("c", 1, 40 * 86_400), change("d", 2, 9)
    )
    land(
        tmp_path / "old", "old.json", change("c", 2, 0), change("c", 3, 0, productno=11)
    )
    session = spark.newSession()
    session.conf.set(cli.SOURCE_CONF_KEY, str(tmp_path / "landing"))

    cli.main(["backfill", *warehouse_args, "--landing", str(tmp_path / "old")], session)
    cli.main(["run", *warehouse_args], session)
    cli.main(["compact", *warehouse_args], session)
    cli.main(["purge", *warehouse_args, "30"], session)
    cli.main(["publish", *warehouse_args, "operated_shop"], session)
    with pytest.raises(ResetRefusedError):
        cli.main(["refresh", *warehouse_args, "gold"], session)
    sales_df = session.table("operated_shop.product_sales")
    assert rows(sales_df, "productno", "total_quantity_sold") == [(10, 4), (11, 4)]
    assert Warehouse(spark, warehouse_args[1]).silver.tombstones().isEmpty()

    capsys.readouterr()
    cli.main(["superseded", *warehouse_args], session)
    assert not capsys.readouterr().out, "the flow has not yet passed the rewrites"
    land(
        tmp_path / "landing",
        "later.json",
        change("c", 4, 0, customerno=71, colour="red"),
    )
    cli.main(
        ["run", *warehouse_args, "--learn-schema", "--database", "operated_shop"],
        session,
    )
    cli.main(["superseded", *warehouse_args], session)
    assert len(capsys.readouterr().out.splitlines()) == 5
    cli.main(["schema", *warehouse_args], session)
    assert "colour" in capsys.readouterr().out
    cli.main(["erase", *warehouse_args, "--database", "operated_shop", "70"], session)
    assert capsys.readouterr().out, "folders of earlier runs are left to the caller"
    assert rows(session.table("operated_shop.order_lines"), "id") == [("4",)]
    cli.main(["log", *warehouse_args], session)
    assert "compact" in capsys.readouterr().out


def test_run_requires_landing_directory(spark, tmp_path):
    with pytest.raises(SystemExit, match="--landing"):
        cli.main(["run", "--warehouse", str(tmp_path)], spark)


def test_builtin_job_is_listed_and_writes_output(spark, tmp_path, odd_dir, capsys):
    cli.main(["jobs"])
    assert "expectation_metrics" in capsys.readouterr().out
    cli.main(
        ["job", "expectation_metrics", odd_dir, "--output", str(tmp_path / "out")],
        spark,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 8
