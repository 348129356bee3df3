"""What storing intermediate tables leaves on disk."""

import time
from pathlib import Path

from ledgerlens.llm.storage import Scratch


def shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {file for folder in disk.localDirsString() for file in Path(folder).rglob("shuffle_*.data")}


def test_shuffle_files_go_when_a_table_is_stored(spark):
    before = shuffle_files(spark)
    with Scratch(spark, "test") as scratch:
        table = scratch.store(spark.range(1000).repartition(3, "id"))
        for _ in range(50):
            if left := shuffle_files(spark) - before:
                time.sleep(0.1)
        assert not left and table.count() == 1000
