"""The command line builds a warehouse from extracts and verifies it."""

from __future__ import annotations

from wharf.__main__ import _read_properties, main


def test_build_then_verify(spark, small, db, capsys):
    assert main(["build", "--extracts", small, "--schema", "shop", "--database", db]) == 0
    assert "order_detail" in capsys.readouterr().out
    assert main(["verify", "--extracts", small, "--schema", "shop", "--database", db]) == 0


def test_properties_file(tmp_path):
    path = tmp_path / "jdbc.properties"
    # Made-up credentials for the test.
    path.write_text("# source\nuser = etl\npassword=made=up\n\n")
    assert _read_properties(str(path)) == {"user": "etl", "password": "made=up"}
