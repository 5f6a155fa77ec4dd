"""Test the CLI end to end, from vendor file ingestion to reporting."""

from types import SimpleNamespace

import pytest

from pricelake.cli import parse_arguments
from pricelake.sources.warehouse import Warehouse
from tests.comparison import collect_tuples
from tests.tables import RUN_DATE, day, write_prices, write_tables


@pytest.fixture
def pricelake(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session. `@name` expands to `tmp_path/name`."""

    def run_command(command: str) -> None:
        args = parse_arguments(
            [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        )
        args.run(spark, args)

    return run_command


def test_daily_workflow_from_downloads_to_reports(spark, pricelake, tmp_path):
    correction = (1, RUN_DATE, 1, 1, day(31), 30.0, 6.0, "desk")
    write_tables(tmp_path, staged_facts=[correction])
    (tmp_path / "downloads").mkdir()
    bars_csv = "Date,Close,Volume\n2024-01-02,40,5\n2024-02-01,37,6\n"
    (tmp_path / "downloads" / "ZS=F.csv").write_text(bars_csv)

    def read_output(relative_path: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_tuples(
                spark.read.parquet(str(tmp_path / relative_path)).select(*columns)
            )
        )

    pricelake(
        "collect-downloads --downloads @downloads --raw @raw --run-date 2024-12-20"
    )
    pricelake("run-etl --raw @raw --processed @processed --warehouse @star")
    pricelake("query --name reports.monthly_change --data @star --output @report")
    assert read_output("report", "mes", "variacao_pct") == [
        ("2024-01", None),
        ("2024-02", -7.5),
    ]

    pricelake("publish-curated --warehouse @star --curated @curated")
    pricelake(
        "apply-corrections --staged @staged_facts.parquet --warehouse @star --curated @curated"
    )
    assert read_output("curated/precos_mensais.parquet", "preco_medio") == [
        (30,),
        (40,),
    ]

    pricelake("compact-facts --warehouse @star --months 202402")
    pricelake(
        "write-dashboard --warehouse @star --output @panels --period 2024-02-01 2024-02-02"
    )
    assert read_output("panels/headline.parquet", "registros", "preco_medio") == [
        (1, 30.0)
    ]


def test_stream_board_reads_fact_table_and_preserves_other_files(
    spark, pricelake, tmp_path
):
    source_dir = write_prices(tmp_path / "stored", {"soja": [1, 2, None]})
    Warehouse(spark, f"{tmp_path}/star").copy_from(source_dir)
    pricelake(
        "stream-board --inbox @star/fato_preco.parquet --checkpoint @state --warehouse @star "
        "--output @star"
    )

    board_df = spark.read.parquet(f"{tmp_path}/star/price_board.parquet")
    assert collect_tuples(board_df.select("commodity", "last_date", "preco_atual")) == [
        ("soja", day(2), 2)
    ]
    assert (tmp_path / "star" / "fato_preco.parquet").exists()


def test_stream_bars_uses_current_date_unless_run_date_is_set(monkeypatch):
    argv = "stream-bars --inbox in --checkpoint state --raw raw".split()
    default_args = parse_arguments(argv)
    fixed_date_args = parse_arguments([*argv, "--run-date", "2024-12-20"])
    monkeypatch.setattr("pricelake.cli.date", SimpleNamespace(today=lambda: day(0)))
    assert (default_args.today(), fixed_date_args.today()) == (day(0), RUN_DATE)


def test_invalid_usage_exits_with_error_message(pricelake):
    with pytest.raises(SystemExit, match="no query reports.nothing"):
        pricelake("query --name reports.nothing --data @star")
    with pytest.raises(SystemExit, match="jdbc.url"):
        pricelake("send-to-database --warehouse @star")
