"""What stays on disk once a table is written."""

import time
from concurrent.futures import ThreadPoolExecutor

from sessionrec.sources import storage


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}


def test_a_written_table_leaves_no_shuffle_files(spark, events_of):
    before = shuffle_files(spark)
    counts = events_of([(s, s % 7, s, 0) for s in range(100)]).repartition(4, "session").groupBy("aid").count()
    stored = storage.materialize(counts, spark, "counts")
    for _ in range(50):  # Spark deletes them in the background.
        if not shuffle_files(spark) - before:
            break
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert stored.count() == 7


def test_writes_in_threads_restore_the_setting(spark, events_of):
    before = spark.conf.get(storage.SHUFFLE_CLEANUP)
    events = events_of([(s, s % 7, s, 0) for s in range(20)])
    with ThreadPoolExecutor(4) as pool:
        stored = list(pool.map(lambda i: storage.materialize(events.groupBy("aid").count(), spark, f"part_{i}"), range(8)))
    assert [df.count() for df in stored] == [7] * 8
    assert spark.conf.get(storage.SHUFFLE_CLEANUP) == before
