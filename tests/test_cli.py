"""Tests for the command-line interface."""

import pytest

from forecourt import cli
from tests import made_up
from tests.helpers import add_tables, column, read_output_table


def test_train_from_csv_files_then_score(spark, tmp_path, capsys):
    exports_dir = tmp_path / "exports"
    out_dir = tmp_path / "out"
    exports_dir.mkdir()
    (exports_dir / "cars.csv").write_text(
        made_up.to_csv(made_up.ads(100, fault_rate=0)), "utf-8"
    )
    requests = [
        made_up.make_request(1),
        made_up.make_request(2, year=2030),
        made_up.make_request(3, year=2031),
    ]
    dir_args = [
        add_tables(tmp_path, valuation_requests=requests),
        "--out-dir",
        str(out_dir),
    ]

    train_args = [
        "run_all_stages",
        *dir_args,
        "--stage",
        "train",
        "--listing-files",
        str(exports_dir),
    ]
    assert cli.main(train_args) == 0
    assert "train_r2_log" in capsys.readouterr().out

    options = [
        "--model-dir",
        f"{out_dir}/price_model",
        "--settings",
        '{"max_year": 2030}',
    ]
    assert (
        cli.main(
            ["score_requests", *dir_args, *options, "--result-dir", f"{out_dir}/result"]
        )
        == 0
    )
    errors = column(
        read_output_table(spark, out_dir, "result"), "error", by="request_id"
    )
    assert errors == {1: None, 2: None, 3: "invalid_year"}


def test_known_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert cli.main(["score_requests", str(tmp_path)]) == 1
    assert "No model is saved" in capsys.readouterr().err


def test_unknown_settings_are_rejected(capsys):
    with pytest.raises(SystemExit):
        cli.main(["drop_audit", "data", "--settings", '{"smothing": 3}'])
    assert "smothing" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.all_jobs()) <= set(capsys.readouterr().out.split())
