"""The library on a Spark installation without any configuration."""

import os
import subprocess
import sys

JOB = """
from fleetlens.session import build_session, cut, scratch_path

spark = build_session("local[2]")
first = scratch_path(spark, "a")
assert cut(spark.range(5)).count() == 5
assert os.path.dirname(first) == os.path.dirname(scratch_path(spark, "b"))
"""


def test_jobs_run_without_a_named_checkpoint_folder(tmp_path):
    found = subprocess.run([sys.executable, "-c", "import os" + JOB], env=os.environ | {"SPARK_CONF_DIR": str(tmp_path)},
                           capture_output=True, text=True, timeout=300)
    assert found.returncode == 0, found.stderr[-2000:]
