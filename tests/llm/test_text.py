"""Tables of large rows, which must reach Python a few rows at a time."""

import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loglift.llm.text import stored, tidy_session


def test_large_rows_are_read_a_few_at_a_time(spark):
    rows = spark.range(0, 96, 1, 1).select("id", F.expr("cast(repeat('x', 1 << 20) as binary)").alias("data"))
    kept = stored(rows, "large", tidy_session(spark), together=8)

    def sizes(batches):
        for batch in batches:
            batch["size"] = batch["data"].map(len).sum()
            yield batch[["size"]].head(1)

    found = [r.size for r in kept.mapInPandas(sizes, "size long").collect()]
    assert sum(found) == 96 << 20 and max(found) <= 34 << 20
    folder = kept.inputFiles()[0].removeprefix("file://").rpartition("/")[0]
    groups = [meta.row_group(i).num_rows for meta in map(pq.read_metadata, glob.glob(f"{folder}/*.parquet")) for i in range(meta.num_row_groups)]
    assert max(groups) <= 8
