"""Mean views are an exact floor, however many titles share a tag."""

import subprocess
import sys
import tempfile

from pyspark.sql import functions as F

from tagtally.operators.tags import floor_mean


def test_floor_of_large_totals(spark):
    df = spark.createDataFrame([(14_999_999, 3_000_000), (-1, 3), (9, 3)], "total long, n long")
    assert [r[0] for r in df.select(floor_mean(F.col("total"), F.col("n"))).collect()] == [4, -1, 3]


def test_checkpoint_folder_in_a_plain_session():
    code = ("from pyspark.sql import SparkSession; from tagtally.session import checkpoint_root\n"
            "s = SparkSession.builder.master('local[1]').config('spark.ui.enabled', 'false').getOrCreate()\n"
            "checkpoint_root(s); assert s.range(3).checkpoint().count() == 3")
    import os
    env = os.environ | {"SPARK_CONF_DIR": tempfile.mkdtemp(prefix="tagtally-conf-"), "PYTHONPATH": os.getcwd()}
    assert subprocess.run([sys.executable, "-c", code], env=env, timeout=120).returncode == 0
