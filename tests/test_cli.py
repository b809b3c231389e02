"""The command line, driven through its main function."""

import pytest

from matchflow.__main__ import main


def test_prepare_train_predict(spark, sf001, tmp_path, capsys):
    history = spark.read.parquet(f"{sf001}/match_history.parquet")
    history.drop("source_file").write.option("header", "true").csv(str(tmp_path / "csv"))
    assert main(["prepare", "--csv", str(tmp_path / "csv"), "--output", str(tmp_path / "prepared")]) == 0
    assert "prepared" in capsys.readouterr().out
    assert main(["train", "--prepared", str(tmp_path / "prepared"), "--model", str(tmp_path / "model")]) == 0
    with pytest.raises(Exception):
        main(["train", "--prepared", str(tmp_path / "prepared"), "--model", str(tmp_path / "model")])
    assert main(["predict", "--model", str(tmp_path / "model"), "--home", "Nobody", "--away", "Somebody"]) == 0
    out = capsys.readouterr().out
    assert "Nobody vs Somebody:" in out


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    assert "prepare_history:" in capsys.readouterr().out
