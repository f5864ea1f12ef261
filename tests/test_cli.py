from pathlib import Path

import pytest

from holdfast.cli import main
from holdfast.plans import expected_sql

CONF = Path(__file__).parents[1] / "conf"


def test_train_score_and_promote_with_sample_configs(
    spark, tiny_tables, tmp_path, monkeypatch, capsys
):
    monkeypatch.setenv("DATA_DIR", tiny_tables)
    monkeypatch.setenv("WORK_DIR", str(tmp_path))
    main(["train", str(CONF / "train.yml")])
    assert "test_roc_auc_score" in capsys.readouterr().out

    main(["score", str(CONF / "score.yml")])
    request_count = (
        spark.read.parquet(f"{tiny_tables}/scoring_requests.parquet").distinct().count()
    )
    assert f"wrote {request_count} predictions" in capsys.readouterr().out

    main(["consume", str(CONF / "score_topic.yml")])
    assert "caught up" in capsys.readouterr().out
    output_dfs = (
        spark.read.parquet(f"{tmp_path}/topic-scoring/{name}")
        for name in ("predictions", "quarantine")
    )
    requests_df = spark.read.parquet(f"{tiny_tables}/topic_records.parquet").filter(
        "topic = 'score-requests'"
    )
    assert sum(df.count() for df in output_dfs) == requests_df.count()

    main(["stage", f"{tmp_path}/store", "cancellation", "1", "Production"])
    assert capsys.readouterr().out.startswith("1 Production")

    main(["train", str(CONF / "train.yml")])
    main(["promote", str(CONF / "promote.yml")])
    assert "std_error=0.0, promoted=False" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, sample, original, mistake, message",
    [
        (
            "train",
            "train.yml",
            "max_depth",
            "max_dept",
            "unsupported settings for ForestSettings",
        ),
        (
            "train",
            "train.yml",
            "label:",
            "# label:",
            "missing settings for TrainingSettings",
        ),
        ("score", "score.yml", "output:", "# output:", "missing settings for score"),
        (
            "consume",
            "score_topic.yml",
            "scoring:",
            "scorng:",
            "unsupported settings for consume",
        ),
        (
            "consume",
            "score_topic.yml",
            "[score-requests]",
            "score-requests",
            "list of names",
        ),
        (
            "consume",
            "score_topic.yml",
            "[score-requests]",
            "[requests]",
            "lacks the payload's topic",
        ),
    ],
)
def test_invalid_config_raises_descriptive_error(
    spark, tmp_path, command, sample, original, mistake, message
):
    text = (CONF / sample).read_text().replace(original, mistake)
    (tmp_path / sample).write_text(
        text.replace("${DATA_DIR}", str(tmp_path)).replace("${WORK_DIR}", str(tmp_path))
    )
    with pytest.raises(ValueError, match=message):
        main([command, str(tmp_path / sample)])


def test_run_and_check_storage_commands(spark, tiny_tables, tmp_path, capsys):
    main(
        [
            "run",
            "fit_medians",
            tiny_tables,
            "--work-dir",
            str(tmp_path),
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).count() == 6
        and (tmp_path / "medians").is_dir()
    )
    main(["run", "accuracy", tiny_tables])
    main(["check-storage", str(tmp_path / "probe"), "--format", "orc"])
    stdout = capsys.readouterr().out
    assert "accuracy_score" in stdout and "read back 1000 rows" in stdout
