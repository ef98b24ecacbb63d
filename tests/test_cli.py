"""The command line finds every query function."""

from tessera.cli import main


def test_list_prints(capsys):
    assert main(["list"]) == 0
    assert "poi_exposure" in capsys.readouterr().out
