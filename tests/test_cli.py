"""End-to-end tests for the command-line interface."""

import pytest
from tests.helpers import column
from tickvane.cli import main
from tickvane.operators.log_reports import RECORD_COLUMNS


def run(command: str, **options) -> None:
    assert (
        main(
            [
                *command.split(),
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )


def test_missing_input_exits_with_error_message(spark, tmp_path, capsys):
    assert (
        main(["drift", f"--quotes={tmp_path}/absent", f"--output={tmp_path}/drift"])
        == 1
    )
    assert f"The table quotes is not at {tmp_path}/absent." in capsys.readouterr().err
