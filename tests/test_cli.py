"""The command line runs a query by its module path with name=value parameters."""

from __future__ import annotations

import os
import tempfile

from tillroll.__main__ import main


def test_cli_shows_and_writes(spark, data_root, capsys):
    folder = os.path.join(data_root, "sf0.001")
    main(["plans.customers.customers_of_min_age", folder, "min_age=40", "as_of=2025-09-01"])
    assert "customers" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "result")
    main(["plans.stores.busiest_store", folder, "first=2025-03-01", "last=2025-03-31", "--output", out])
    assert spark.read.parquet(out).columns == ["store_id", "receipts", "items"]
