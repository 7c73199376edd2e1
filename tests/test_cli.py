import pytest

from rowferry.cli import main
from rowferry.config import ReplicationConfig


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("rowferry.cli.build_session", lambda master: spark)


@pytest.mark.parametrize(
    "load", ["lossless = true", "staging_folder = '{folder}/staging'"]
)
def test_verify_passes_only_when_replica_matches_source(
    data_root, target, tmp_path, load
):
    config_path = tmp_path / "forum.toml"
    config_path.write_text(f"""
        source = {{ kind = "files", folder = "{data_root}/sf0.001" }}
        target = {{ kind = "parquet", folder = "{target.folder}" }}
        load = {{ {load.format(folder=tmp_path)} }}

        [tables]
        forum_users = {{}}
        forum_posts = {{ key = ["id"], identity = "id", ranges = 2 }}
    """)
    assert main(["verify", str(config_path)]) == 1
    assert main(["replicate", str(config_path)]) == 0
    assert main(["verify", str(config_path)]) == 0
    users = target.table("forum_users")
    users.append(users.read().limit(1))
    assert main(["verify", str(config_path)]) == 1


def test_reads_password_from_environment(spark, tmp_path, monkeypatch):
    # The host and credentials are dummy values.
    monkeypatch.setenv("TARGET_PASSWORD", "not-real")
    config_path = tmp_path / "login.toml"
    config_path.write_text("""
        source = { kind = "catalog", namespace = "default" }
        tables = {}

        [target]
        kind = "jdbc"
        url = "jdbc:postgresql://db.invalid/forum"
        properties = { user = "someone" }
        password_variable = "TARGET_PASSWORD"
    """)
    options = ReplicationConfig.from_file(spark, str(config_path)).target.options
    assert (options["user"], options["password"]) == ("someone", "not-real")


@pytest.mark.parametrize(
    "settings",
    [
        "not toml",
        "tables = {}",
        "tables = {}\ntarget = { kind = 'files', folder = 'b' }",
        "tables = {}\ntarget = { kind = 'tape' }",
        "tables = { t = { keys = [] } }\ntarget = { kind = 'parquet', folder = 'b' }",
        "tables = {}\ntarget = { kind = 'parquet', folder = 'b' }\nload = { chunk_rows = 5 }",
        "tables = {}\ntarget = { kind = 'parquet', folder = 'b' }\ntranslate_schema = true",
    ],
)
def test_rejects_invalid_config_with_one_line_error(tmp_path, capsys, settings):
    config_path = tmp_path / "bad.toml"
    config_path.write_text(f"source = {{ kind = 'files', folder = 'a' }}\n{settings}")
    assert main(["replicate", str(config_path)]) == 2
    assert capsys.readouterr().err.startswith("BadConfiguration: ")


def test_jobs_are_listed_and_run_by_name(spark, data_root, tmp_path, capsys):
    assert main(["jobs"]) == 0
    assert "top_users_by_reputation" in capsys.readouterr().out
    output_path = str(tmp_path / "top")
    assert (
        main(
            [
                "run",
                "top_users_by_reputation",
                f"{data_root}/sf0.001",
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 10
    assert main(["run", "top_users_by_reputation", str(tmp_path)]) == 2
