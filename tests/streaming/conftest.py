import pytest

from spokelake.streaming.micro_batches import read_parquet_stream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows and runs a streaming query until it catches up.

    The query resumes from its checkpoint on each call. With `twice`, the last commit log entry is
    then deleted to simulate a crash just before the commit, and the query is restarted so that it
    replays the same micro-batch.
    """
    landing_dir = str(tmp_path / "landing")
    checkpoint_dir = tmp_path / "checkpoint"

    def append_and_process(start_query, df, twice=False):
        df.write.mode("append").parquet(landing_dir)
        start_query(
            read_parquet_stream(spark, landing_dir, df.schema), str(checkpoint_dir)
        ).awaitTermination()
        if twice:
            commits_dir = checkpoint_dir / "commits"
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
                (commits_dir / filename).unlink(missing_ok=True)
            replay_query = start_query(
                read_parquet_stream(spark, landing_dir, df.schema), str(checkpoint_dir)
            )
            replay_query.awaitTermination()
            assert replay_query.recentProgress[0].batchId == last_batch_id

    return append_and_process
