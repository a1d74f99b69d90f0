import subprocess
import sys

SCRIPT = """
from pyspark.sql import SparkSession
from runledger.llm.storage import saved
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
print("rows", saved(spark.range(3), "numbers").count())
"""


def test_local_session_without_checkpoint_folder():
    done = subprocess.run([sys.executable, "-c", SCRIPT], capture_output=True, text=True, timeout=120)
    assert "rows 3" in done.stdout, done.stderr[-2000:]
