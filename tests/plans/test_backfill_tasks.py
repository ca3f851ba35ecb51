import pyarrow.parquet as pq

from spokelake.operators import shuffles
from spokelake.plans.backfill import TimeGrid, backfill_history
from spokelake.sources.raw_folder import RawFolder
from tests.builders import at, body, payload, payloads, make_station_entry, table


def test_large_partition_is_split_across_tasks_on_first_run_and_rerun(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shuffles, "ROWS_PER_TASK", 100)
    stations = [make_station_entry(id=f"s{i}") for i in range(20)]
    payloads_df = payloads(spark, payload(1, body(stations=stations)))
    networks_df = table(spark, "network_id string", [("net",)])
    major_cities_df = table(spark, "city string", [("Bray",)])
    raw = RawFolder(spark, str(tmp_path / "raw"))

    for _ in range(2):
        backfill_history(
            payloads_df, networks_df, major_cities_df, TimeGrid(at(), at(days=1)), raw
        )
        files = (tmp_path / "raw").glob("date=*/city=*/*.parquet")
        row_counts = [pq.read_metadata(file).num_rows for file in files]
        assert sum(row_counts) == 20 * 48 and max(row_counts) < sum(row_counts) / 2
