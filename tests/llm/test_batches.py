import pyarrow as pa

from skytally.llm.batches import (
    BATCH_BYTES_SETTING,
    configure_arrow_batch_size,
    releasing_memory,
)
from tests.support import values


def test_small_batches_preserve_all_rows(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)

    @releasing_memory
    def count_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    large_texts = session.range(20, numPartitions=1).selectExpr(
        "lpad(id, 1 << 20, 'x') AS text"
    )
    counts = [n for (n,) in values(large_texts.mapInArrow(count_rows, "n bigint"), "n")]
    assert sum(counts) == 20 and max(counts) <= 4


def test_explicit_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "1000")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_SETTING) == "1000"
