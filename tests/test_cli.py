from dataclasses import replace
from pathlib import Path

import pytest

from tests.support import NOON, SECOND, collect_values, write_dataset
from tillstream.cli import main
from tillstream.plans.index import get_named_queries
from tillstream.settings import Settings, load_settings


def test_example_settings_match_defaults(tmp_path):
    example = load_settings(Path(__file__).parents[1] / "settings.example.toml")
    rules = replace(example.rules, required_fields=tuple(example.rules.required_fields))
    assert (
        replace(example, rules=rules)
        == load_settings(tmp_path / "missing.toml")
        == Settings()
    )


def test_database_password_is_read_from_env_and_hidden_in_repr(tmp_path, monkeypatch):
    # Dummy password for this test.
    monkeypatch.setenv("SHOP_DB_PASSWORD", "not-a-real-password")
    path = tmp_path / "settings.toml"
    path.write_text(
        '[database]\nurl = "jdbc:derby:x"\nproperties.password = "${SHOP_DB_PASSWORD}"'
    )
    settings = load_settings(path)
    assert settings.database.properties == {"password": "not-a-real-password"}
    assert "not-a-real-password" not in repr(settings)


@pytest.mark.parametrize("text", ["[pase]", "[pace]\npase = 1"])
def test_rejects_unknown_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError, match="pase"):
        load_settings(tmp_path / "settings.toml")


def test_named_queries_are_listed_and_documented(capsys):
    main(["list"])
    listing = capsys.readouterr().out
    query_docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(
        encoding="utf-8"
    )
    assert "Stream the landing files into the store" in listing
    assert all(
        name in listing and f"`{name}`" in query_docs for name in get_named_queries()
    )


def test_cli_end_to_end_from_producer_to_reports(spark, command_line, tmp_path, capsys):
    product = {"product_id": "P", "product_name": "Mug", "product_category": "Cups"}
    action = {"product_id": "P", "event_type": "purchase", "price": 5.0}
    actions = [
        action | {"action_id": n, "user_no": n, "occurred_at": NOON + n * SECOND}
        for n in range(3)
    ]
    tables = {"user_actions": actions, "product_catalog": [product]}
    data_dir = write_dataset(tmp_path / "data", tables)
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'landing.folder = "{tmp_path}/landing"\nstore.folder = "{tmp_path}/store"\n'
        "rules.clock = 2024-01-10T12:00:01Z\n"
    )

    def run_cli(*args):
        main(["--settings", str(settings_path), *map(str, args)])
        return capsys.readouterr().out

    def run_and_read_output(*args):
        run_cli(*args, "--output", tmp_path / args[0])
        return spark.read.parquet(str(tmp_path / args[0]))

    run_cli("produce", data_dir)
    run_cli("ingest", "--once", "--metrics")
    assert "inserted=0, duplicates_skipped=2" in run_cli("backfill")

    settings_path.write_text(
        settings_path.read_text() + "rules.future_allowance_seconds = 60"
    )
    assert "Released 1 records" in run_cli("replay")
    assert collect_values(
        run_and_read_output("ageing"), "quarantined", "still_open"
    ) == [(1, 0)]
    assert (
        "Archived 0 files" in run_cli("archive")
        and run_and_read_output("waiting").isEmpty()
    )
    assert run_cli("compact").count("commit=") == 2

    assert "100.0" in run_cli("report")
    matches_df = run_and_read_output(
        "lookup", "--product-id", "P", "--start", "2024-01-10 12:00:02"
    )
    assert collect_values(matches_df, "user_id") == ["USER_000002"]
    assert collect_values(
        run_and_read_output("sql", "SELECT sum(price) AS paid FROM user_events"), "paid"
    ) == [15]
    assert collect_values(run_and_read_output("totals"), "purchases") == [3]
    assert collect_values(
        run_and_read_output("follow", "sessions", "--once"), "events"
    ) == [1, 1, 1]
    assert run_and_read_output("query", "derive_event_id", data_dir).count() == 3
    assert "Wrote 2 files" in run_cli(
        "export", tmp_path / "exported", "--rows-per-file", 2
    )
