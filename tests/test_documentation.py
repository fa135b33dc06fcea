"""Tests that the README examples run and its job list is complete. All personal data is synthetic."""

import re
from pathlib import Path

from lakeward import cli
from lakeward.sources.tables import read_table
from tests.comparing import rows_of

REPO_ROOT = Path(__file__).parent.parent
README = (REPO_ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_lists_every_job():
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in README] == []


def test_example_load_config_runs_without_alerts(
    spark, awkward_dir, tmp_path, monkeypatch
):
    for name, value in {
        "DATA_DIR": awkward_dir,
        "LAKE_DIR": str(tmp_path),
        "LAKE_SALT": "made up",
    }.items():
        monkeypatch.setenv(name, value)
    cli.main(["load", str(REPO_ROOT / "examples" / "load.json")])
    metrics = dict(
        read_table(spark, str(tmp_path / "logs"), "run_metrics")
        .select("metric", "value")
        .collect()
    )
    assert (metrics["row_count"], metrics["success_percent"], metrics["success"]) == (
        10_000,
        100,
        1,
    )
    assert not (tmp_path / "logs" / "alerts.parquet").exists()


def test_readme_python_example_publishes_people_with_pii_protected(spark, tmp_path):
    csv_path = tmp_path / "people.csv"
    csv_path.write_text("person_id,full_name,email,salary\n1,Ann,ann@ex.example,10\n")
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(
        example,
        {"spark": spark, "lake": str(tmp_path / "lake"), "delivery": str(csv_path)},
    )
    assert rows_of(spark.table("curated.people")) == [
        ("6b86b273ff34fce1", "XXX", "49915e0d@ex.example")
    ]
