import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tillkeeper.llm.batches import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches

MAX_TEXT_BYTES = 2**16


@pytest.mark.parametrize("own_limit", [None, 2 * BATCH_BYTES])
def test_batch_size_uses_default_limit_unless_session_overrides_it(spark, own_limit):
    session = spark.newSession()
    if own_limit:
        session.conf.set(BATCH_BYTES_SETTING, own_limit)

    def count_rows(batches):
        return (pa.record_batch({"n_rows": [len(batch)]}) for batch in batches)

    texts_df = session.range(300, numPartitions=1).select(
        F.lpad("id", MAX_TEXT_BYTES, "x").alias("text")
    )
    batch_sizes = [
        row.n_rows for row in map_batches(texts_df, count_rows, "n_rows long").collect()
    ]
    assert sum(batch_sizes) == 300
    assert max(batch_sizes) == (own_limit or BATCH_BYTES) // MAX_TEXT_BYTES
